"""Readers for landing zone inputs, either a directory of Parquet tables or raw files."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring_index, xxhash64

from spokeline import schemas
from spokeline.errors import MissingInputError
from spokeline.execution import run_concurrently
from spokeline.files import Location
from spokeline.operators.validation import validate_schema
from spokeline.schemas import BINARY, LONG, STRING, TIMESTAMP_NTZ, build_schema

# Maps each landed table to its schema and upstream producer.
LANDED_TABLES = {
    "trips": (schemas.DELIVERED_TRIP_SCHEMA, "ingest-trips"),
    "trip_archives": (
        build_schema(
            archive_id=LONG, file_name=STRING, landed_at=TIMESTAMP_NTZ, content=BINARY
        ),
        "the trip download",
    ),
    "stations": (schemas.STATION_SCHEMA, "refresh-stations"),
    "station_feeds": (
        build_schema(feed_id=LONG, fetched_at=TIMESTAMP_NTZ, body=STRING),
        "the weekly station fetch",
    ),
    "station_files": (
        build_schema(file_id=LONG, landed_at=TIMESTAMP_NTZ, body=STRING),
        "a delivery by hand",
    ),
    "weather_hours": (schemas.WEATHER_READING_SCHEMA, "refresh-weather"),
    "weather_archives": (
        build_schema(fetch_id=LONG, fetched_at=TIMESTAMP_NTZ, body=STRING),
        "the weather history fetch",
    ),
    "weather_forecasts": (
        build_schema(forecast_id=LONG, fetched_at=TIMESTAMP_NTZ, body=STRING),
        "the forecast fetch",
    ),
    "trip_requests": (schemas.REQUEST_SCHEMA, "the trip planner"),
    "holiday_rules": (
        schemas.HOLIDAY_RULE_SCHEMA,
        "the calendar's maintainers, for refresh-holidays",
    ),
}


class Landed:
    """A folder with one ``<table>.parquet`` file or directory per landed table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(LANDED_TABLES[table][0]).parquet(
            self._path(table)
        )

    def __contains__(self, table: str) -> bool:
        return (self.folder / f"{table}.parquet").exists()

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream that includes both existing and newly arriving files."""
        self._path(table)
        reader = self.spark.readStream.schema(LANDED_TABLES[table][0])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob pattern because the file stream source rejects a plain path to a single file.
        return reader.parquet(f"{self.folder.path}/{{{table}.parquet}}")

    def verify(self, *tables: str) -> None:
        """Validate each table's files against its declared schema, since a scan would read missing columns as null."""

        def make_validator(table: str):
            return lambda: validate_schema(
                self.spark.read.parquet(self._path(table)),
                LANDED_TABLES[table][0],
                table,
            )

        run_concurrently(self.spark, *map(make_validator, tables))

    def _path(self, table: str) -> str:
        location = self.folder / f"{table}.parquet"
        if not location.exists():
            raise MissingInputError(location.path, LANDED_TABLES[table][1])
        return location.path


def read_landed_files(spark: SparkSession, pattern: str, table: str) -> DataFrame:
    """Read raw files into the schema of the landed table ``table``, one row per file.

    A file's ID is a hash of its path, and its timestamp is its modification time in UTC. Archives can be
    arbitrarily large, so they have a ``path`` instead of ``content`` and are opened by the task that extracts them.
    """
    schema, producer = LANDED_TABLES[table]
    try:
        files_df = spark.read.format("binaryFile").load(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(pattern, producer) from None

    file_id = xxhash64("path").alias(schema.names[0])
    modified_at = expr(
        "timestampadd(MICROSECOND, unix_micros(modificationTime), timestamp_ntz '1970-01-01 00:00:00')"
    )
    if "content" in schema.names:
        file_name = substring_index("path", "/", -1).alias("file_name")
        return files_df.select(
            file_id, file_name, modified_at.alias("landed_at"), "path", "length"
        )
    return files_df.select(
        file_id,
        modified_at.alias(schema.names[1]),
        col("content").cast("string").alias("body"),
    )
