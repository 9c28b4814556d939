"""Read CSV files with an explicit schema, matching columns by header name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spokeline.errors import SchemaError
from spokeline.files import Location
from spokeline.functions.parsing import parse_columns
from spokeline.schemas import DOUBLE, LONG, STRING, build_schema
from spokeline.sources.csv_batches import parse_csv_records

# Quotes are escaped by doubling. There is no other escape character, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    # Spark applies a schema by position. This makes it fail when a file's header does not match.
    "enforceSchema": False,
    # With a sentinel that matches no field, an empty field is null and a quoted empty field is an empty string.
    "nullValue": "\0null\0",
}


def read_csv(
    sources: Sequence[Location],
    schema: StructType,
    base_dir: Location,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the ``schema`` columns from files or directories that share one header, in any column order.

    Extra columns and a byte-order mark are ignored, and IDs remain strings. ``partition_columns`` come from
    Hive-style directory names such as ``source_month=2025-01`` under ``base_dir``.
    """
    first_line = next(filter(None, (source.first_line() for source in sources)), None)
    if first_line is None:
        return base_dir.spark.createDataFrame(
            [], build_schema(schema, **dict.fromkeys(partition_columns, STRING))
        )
    (header,) = parse_csv_records([first_line])
    if missing_columns := [name for name in schema.names if name not in header]:
        raise SchemaError(
            f"{base_dir.path}: the header lacks {', '.join(missing_columns)}"
        )

    # Spark's reader is fastest for numbers, but too lenient with timestamps and too strict with booleans.
    numeric_types = {
        field.name: field.dataType
        for field in schema
        if field.dataType in (DOUBLE, LONG)
    }
    read_schema = build_schema(
        **{
            name: numeric_types.get(name, STRING)
            for name in (*header, *partition_columns)
        }
    )
    line_separator = "\r\n" if first_line.endswith("\r") else "\n"
    options = {
        "lineSep": line_separator,
        "basePath": base_dir.path,
        "maxColumns": len(header) + 1,
    }
    reader = base_dir.spark.read.schema(read_schema).options(**_READ_OPTIONS, **options)
    raw_df = reader.csv([source.path for source in sources]).selectExpr(
        *schema.names, *partition_columns
    )
    return raw_df.withColumns(
        parse_columns(field for field in schema if field.name not in numeric_types)
    )
