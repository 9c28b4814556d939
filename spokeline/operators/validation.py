"""Schema validation and row-level data quality checks."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from spokeline.errors import SchemaError
from spokeline.schemas import TableSpec


def all_not_null(columns: Iterable[str]) -> str:
    """Return a SQL predicate that is true when all ``columns`` are non-null."""
    return "(" + " AND ".join(f"{name} IS NOT NULL" for name in columns) + ")"


def with_failure_reason(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Add a ``reason`` column naming the first SQL condition in ``checks`` that a row fails, or null if all pass."""
    cases = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in checks.items()
    )
    return df.selectExpr("*", f"CASE {cases} END AS reason")


def validate_schema(df: DataFrame, schema: StructType, dataset_name: str) -> None:
    """Raise :class:`SchemaError` unless ``df`` has every column in ``schema`` with the expected type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{dataset_name}: {'; '.join(mismatches)}")


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast columns to match the table schema. A null in a required column fails the load."""
    input_columns = set(df.columns)
    if missing := [
        name
        for name in spec.schema.names
        if name not in input_columns and name not in spec.optional
    ]:
        raise SchemaError(
            f"{spec.name}: required columns are absent: {', '.join(missing)}"
        )

    def cast_column(name: str, data_type: str) -> str:
        expr = f"cast({name if name in input_columns else 'NULL'} AS {data_type})"
        if name not in spec.optional:
            expr = f"coalesce({expr}, raise_error('{spec.name}.{name} is required'))"
        return f"{expr} AS {name}"

    return df.selectExpr(
        *(
            cast_column(field.name, field.dataType.simpleString())
            for field in spec.schema
        )
    )
