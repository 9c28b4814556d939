"""Test helpers for comparing tables, building synthetic inputs, and injecting job failures."""

import io
import json
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.operators.features import FeatureBuilder, locate_stations
from spokeline.operators.weather import city_weather
from spokeline.plans import sql
from spokeline.schemas import (
    HOLIDAY_SCHEMA,
    STATION_SCHEMA,
    TRIP_SCHEMA,
    WEATHER_READING_SCHEMA,
)
from spokeline.sources.landed import LANDED_TABLES
from spokeline.sources.weather import HISTORY_ARRAYS

BOM = "\N{BYTE ORDER MARK}"


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(query: str, landing_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against the landed tables in ``landing_dir``, with optional per-table overrides."""
    with duckdb.connect() as connection:
        for table in LANDED_TABLES:
            path = Path(landing_dir) / f"{table}.parquet"
            if table in overrides:
                connection.register(table, overrides[table])
            else:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def expected_rows(
    statement_name: str, landing_dir: str, **overrides: pa.Table
) -> pa.Table:
    """Run one of the library's named SQL statements in DuckDB and return the result."""
    return run_sql(sql.statement(statement_name), landing_dir, **overrides)


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort rows by non-float columns first, so that floating-point error cannot change the order."""
    flat_columns = [
        column for column in table.columns if not pa.types.is_nested(column.type)
    ]
    sort_keys = [
        column for column in flat_columns if not pa.types.is_floating(column.type)
    ]
    sort_keys += [
        pc.round(column, 5)
        for column in flat_columns
        if pa.types.is_floating(column.type)
    ]
    key_table = pa.table(
        {str(position): column for position, column in enumerate(sort_keys)}
    )
    return table.take(
        pc.sort_indices(
            key_table, [(name, "ascending") for name in key_table.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, including duplicates and ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_rows(actual).columns, _sort_rows(expected).columns
    ):
        assert (
            pa.types.is_nested(actual_col.type) or actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            for actual_value, expected_value in zip(
                actual_col.to_pylist(), expected_col.to_pylist()
            ):
                assert (
                    actual_value == expected_value
                ), f"{name}: {actual_value!r}, expected {expected_value!r}"


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or a single column as sorted values. Nulls sort first."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def trip(
    ride_id: str | None,
    start: str = "2025-01-10 08:00",
    end: str | None = None,
    **changes: object,
) -> dict:
    """Build a delivered trip record with valid defaults. ``changes`` overrides individual fields."""
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": parse_timestamp(start),
        "ended_at": (
            parse_timestamp(end) if end else parse_timestamp(start).replace(minute=59)
        ),
        "start_station_id": "1.10",
        "end_station_id": "2.20",
        "member_casual": "member",
        "source_month": start[:7],
        **changes,
    }


def make_trip_csv(*trips: Mapping) -> str:
    lines = [
        TRIP_SCHEMA.names,
        *([str(row[name] or "") for name in TRIP_SCHEMA.names] for row in trips),
    ]
    return "".join(",".join(line) + "\n" for line in lines)


def make_zip(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_trip_archive(*trips: Mapping) -> bytes:
    return make_zip({"rides.csv": make_trip_csv(*trips)})


def make_archive_df(
    spark: SparkSession,
    *contents: bytes | None,
    month: str = "202501",
    first_id: int = 0,
) -> DataFrame:
    """Build one month's archives with the same landing timestamp, so that the id determines which is newer."""
    rows = [
        (n, f"{month}-rides.zip", parse_timestamp("2026-01-01"), content)
        for n, content in enumerate(contents, first_id)
    ]
    return make_dataframe(spark, rows, LANDED_TABLES["trip_archives"][0])


def make_document_df(
    spark: SparkSession, table: str, *bodies: str | None, first_id: int = 0
) -> DataFrame:
    """Build documents with the same fetch timestamp, so that the id determines which is newer."""
    rows = [
        (n, parse_timestamp("2026-01-01"), body)
        for n, body in enumerate(bodies, first_id)
    ]
    return make_dataframe(spark, rows, LANDED_TABLES[table][0])


def make_weather_document(
    location: str | None, times: list, rain: list, **arrays: list | None
) -> str:
    """Build a weather JSON document in which every measurement except precipitation defaults to 1."""
    hourly = (
        {"time": times}
        | dict.fromkeys(HISTORY_ARRAYS, [1] * len(times))
        | {"precipitation": rain}
        | arrays
    )
    return json.dumps(
        {"location": {"name": location, "lat": 40.7, "lon": -74}, "hourly": hourly}
    )


def make_feature_builder(spark: SparkSession) -> FeatureBuilder:
    """Create a builder with two stations, 08:00 weather on the 10th of Jan-Mar 2025, and a holiday on 10 January."""
    stations = make_dataframe(
        spark,
        [("1.10", "North", 40.76, -73.98), ("2.20", "South", 40.74, -73.99)],
        STATION_SCHEMA,
    )
    readings = [
        (parse_timestamp(f"2025-0{month}-10 08:00"), "site", *[1.0] * 8)
        for month in (1, 2, 3)
    ]
    holidays = make_dataframe(
        spark,
        [(parse_timestamp("2025-01-10").date(), "Test Day", 2025, "state")],
        HOLIDAY_SCHEMA,
    )
    return FeatureBuilder(
        locate_stations(stations),
        city_weather(make_dataframe(spark, readings, WEATHER_READING_SCHEMA)),
        holidays,
    )


@contextmanager
def stopping(
    owner: type, method: str, after: Callable[..., object] = lambda *args: None
) -> Iterator[None]:
    """Patch ``owner.method`` to call ``after`` and then raise, and assert that the block fails with that error."""

    def inject_failure(*args, **kwargs):
        after(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
