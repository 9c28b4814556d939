"""Parse raw string columns into typed values. Malformed input returns null instead of raising an error."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    TimestampNTZType,
)

# Matches a date, a space or T, hours and minutes, then optional seconds and fraction. No time zone is allowed.
LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d+)?)?\z"


def parse_local_time(text: str) -> Column:
    """Parse a local timestamp. A plain cast would also accept bare dates and silently discard time zones."""
    return expr(
        f"if({text} RLIKE r'{LOCAL_TIME_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"
    )


def parse_boolean(text: str) -> Column:
    """Parse ``true`` or ``false``, ignoring case and outer spaces. A plain cast would also accept ``yes`` or ``1``."""
    return expr(
        f"CASE lower(trim({text})) WHEN 'true' THEN true WHEN 'false' THEN false END"
    )


def parse_number(text: str) -> Column:
    """Parse a finite double. A plain cast would also accept ``NaN``, ``Infinity`` and ``12d``."""
    return expr(
        f"if(substring(rtrim({text}), -1) <= '9' AND abs(try_cast({text} AS double)) < double('Infinity'),"
        f" try_cast({text} AS double), NULL)"
    )


_PARSERS = {
    TimestampNTZType(): parse_local_time,
    BooleanType(): parse_boolean,
    DoubleType(): parse_number,
}


def parse_columns(fields: Iterable[StructField]) -> dict[str, Column]:
    """Return ``withColumns`` expressions that convert string columns to the types of ``fields``."""
    return {
        field.name: (
            _PARSERS[field.dataType](field.name)
            if field.dataType in _PARSERS
            else expr(f"try_cast({field.name} AS {field.dataType.simpleString()})")
        )
        for field in fields
        if field.dataType != StringType()
    }
