"""Parse station records from JSON feeds and manually uploaded CSV files."""

import functools
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline, regexp_replace

from spokeline.functions.parsing import parse_columns
from spokeline.schemas import LONG, STATION_SCHEMA, STRING, TIMESTAMP_NTZ, build_schema
from spokeline.sources.csv_batches import read_csv_batches, prepend_constant_columns
from spokeline.sources.documents import STRICT_JSON_OPTIONS, parse_documents

_NUMERIC_SHORT_NAME_PATTERN = (
    r'("short_name"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
)


def parse_station_feeds(feeds_df: DataFrame) -> DataFrame:
    """Parse each feed and validate that ``data.stations`` is an array, leaving its elements as JSON strings.

    Numeric IDs are quoted first, because parsing would turn ``1990.10`` into ``1990.1``.
    """
    feeds_df = feeds_df.withColumn(
        "body", regexp_replace("body", _NUMERIC_SHORT_NAME_PATTERN, '$1"$2"')
    )
    return parse_documents(
        feeds_df,
        "data STRUCT<stations ARRAY<STRING>>",
        {"no station list": "document.data.stations IS NOT NULL"},
    )


def feed_stations(parsed_df: DataFrame) -> DataFrame:
    """Explode valid feeds into one row per station with a non-empty ``short_name``, keeping duplicates.

    Elements are parsed individually, so a malformed element does not invalidate the rest of its feed.
    """
    elements_df = parsed_df.filter("reason IS NULL").selectExpr(
        "feed_id", "fetched_at", "explode(document.data.stations) AS element"
    )
    stations_df = elements_df.select(
        "feed_id",
        "fetched_at",
        inline(array(from_json("element", STATION_SCHEMA, STRICT_JSON_OPTIONS))),
    )
    return stations_df.filter("short_name != ''")


def file_stations(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV record, matching columns by each file's header. Strings are preserved exactly."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, landed_at, body in zip(*batch.columns):
                for records in read_csv_batches(
                    functools.partial(_to_buffered_reader, body.as_py()),
                    STATION_SCHEMA.names,
                ):
                    yield prepend_constant_columns(
                        records, {"file_id": file_id, "landed_at": landed_at}
                    )

    raw_schema = build_schema(
        file_id=LONG,
        landed_at=TIMESTAMP_NTZ,
        **dict.fromkeys(STATION_SCHEMA.names, STRING)
    )
    binary_df = files_df.selectExpr("file_id", "landed_at", "binary(body)")
    return binary_df.mapInArrow(parse_partition, raw_schema).withColumns(
        parse_columns(STATION_SCHEMA)
    )


def _to_buffered_reader(content: bytes) -> io.BufferedReader:
    return io.BufferedReader(io.BytesIO(content))
