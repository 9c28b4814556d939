"""Read trip records from ZIP archives of CSV files."""

import csv
import functools
import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spokeline.execution import materialize, repartition_across_cores
from spokeline.functions.parsing import parse_columns
from spokeline.schemas import LONG, STRING, TIMESTAMP_NTZ, TRIP_SCHEMA, build_schema
from spokeline.sources.csv_batches import read_csv_batches, prepend_constant_columns

# Members whose base name starts with this prefix (case-insensitive) belong to a neighbouring system and are skipped.
EXCLUDED_PREFIX = "jc-"
# Larger archive files are split across tasks; each task reads the members that start in its byte range.
SPLIT_BYTES = 64 << 20

_ARCHIVE_COLUMNS = ("archive_id", "landed_at", "source_month")
_UNPACKED_SCHEMA = build_schema(
    archive_id=LONG,
    landed_at=TIMESTAMP_NTZ,
    source_month=STRING,
    member_name=STRING,
    reason=STRING,
    **dict.fromkeys(TRIP_SCHEMA.names, STRING),
)
_TIMESTAMP_COLUMNS = ("started_at", "ended_at")
# Errors raised by corrupt archives or unsupported ZIP variants. Any other error fails the task.
_CONTENT_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    NotImplementedError,
    UnicodeError,
    csv.Error,
)


@dataclass(frozen=True)
class UnpackedArchives:
    """The records and parsing diagnostics extracted from a set of archives."""

    records: DataFrame
    """One typed row per CSV record, including duplicates, with its archive, member and source month."""
    skipped: DataFrame
    """Skipped archives, with the reason: ``unpublished`` or ``unreadable: ...``."""
    unreadable_times: DataFrame
    """Unparseable timestamp values, counted per archive, member and column."""


def _open_archive(split: dict[str, pa.Scalar]):
    if "content" in split:
        return io.BytesIO(split["content"].as_py())
    fs, path = FileSystem.from_uri(
        quote(split["path"].as_py().replace("s3a://", "s3://"), safe=":/@")
    )
    return fs.open_input_file(path)


def _unpack_split(
    split: dict[str, pa.Scalar], excluded_prefix: str
) -> Iterator[pa.RecordBatch]:
    def add_metadata(
        batch: pa.RecordBatch, member_name: str | None = None, reason: str | None = None
    ):
        metadata = {
            "member_name": pa.scalar(member_name, pa.string()),
            "reason": pa.scalar(reason, pa.string()),
        }
        return prepend_constant_columns(
            batch, {name: split[name] for name in _ARCHIVE_COLUMNS} | metadata
        )

    null_record = pa.record_batch(
        {name: pa.nulls(1, pa.string()) for name in TRIP_SCHEMA.names}
    )
    if not split["length"].is_valid:
        yield add_metadata(null_record, reason="unpublished")
        return

    byte_range = range(split["first_byte"].as_py(), split["end_byte"].as_py())
    # An I/O error on an external file does not imply corruption, so let it fail the task for Spark to retry.
    corruption_errors = (
        (*_CONTENT_ERRORS, OSError) if "content" in split else _CONTENT_ERRORS
    )
    try:
        with _open_archive(split) as file, zipfile.ZipFile(file) as archive:
            for member in archive.infolist():
                if not 0 <= member.header_offset < split["length"].as_py():
                    raise zipfile.BadZipFile(f"{member.filename} lies outside the file")
                name = posixpath.basename(member.filename).lower()
                if (
                    member.header_offset in byte_range
                    and name.endswith(".csv")
                    and not name.startswith(excluded_prefix)
                ):
                    if member.flag_bits & 1:
                        raise zipfile.BadZipFile(f"{member.filename} is encrypted")
                    for batch in read_csv_batches(
                        functools.partial(archive.open, member), TRIP_SCHEMA.names
                    ):
                        yield add_metadata(batch, member.filename)
    except corruption_errors as error:
        yield add_metadata(null_record, reason=f"unreadable: {error}")


def compute_archive_splits(
    archives_df: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Split archives into byte ranges. Archives with inline ``content`` get one split to avoid copying their bytes."""
    month_expr = "concat(substring(file_name, 1, 4), '-', substring(file_name, 5, 2)) AS source_month"
    if "content" in archives_df.columns:
        full_range_exprs = (
            "length(content) AS length",
            "0 AS first_byte",
            "length(content) AS end_byte",
        )
        return repartition_across_cores(archives_df).selectExpr(
            "*", month_expr, *full_range_exprs
        )
    start_expr = (
        f"explode(sequence(0L, greatest(length - 1, 0L), {split_bytes}L)) AS first_byte"
    )
    splits_df = archives_df.selectExpr("*", month_expr, start_expr).selectExpr(
        "*", f"first_byte + {split_bytes} AS end_byte"
    )
    return splits_df.repartition(max(splits_df.count(), 1))


def unpack_archives(
    archives_df: DataFrame,
    excluded_prefix: str = EXCLUDED_PREFIX,
    split_bytes: int = SPLIT_BYTES,
) -> UnpackedArchives:
    """Read the seven trip columns, by header name, from every ``.csv`` member of every archive.

    ``archives_df`` has ``archive_id``, ``file_name`` (starting with ``yyyyMM``), ``landed_at`` and either
    ``content`` or ``path`` and ``length``. Members are streamed rather than loaded into memory. An archive with
    a corrupt member is skipped entirely, so a partial delivery is never mistaken for a complete one.
    """

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                yield from _unpack_split(
                    dict(zip(batch.schema.names, values)), excluded_prefix.lower()
                )

    raw_df = compute_archive_splits(archives_df, split_bytes).mapInArrow(
        unpack_partition, _UNPACKED_SCHEMA
    )
    typed_df = raw_df.withColumns(
        {f"unread_{name}": col(name) for name in _TIMESTAMP_COLUMNS}
        | parse_columns(TRIP_SCHEMA)
    )
    unparsed_columns = {
        f"unread_{name}": expr(f"if({name} IS NULL, unread_{name}, NULL)")
        for name in _TIMESTAMP_COLUMNS
    }
    unpacked_df = materialize(typed_df.withColumns(unparsed_columns))
    failures_df = unpacked_df.filter("reason IS NOT NULL")
    skipped_df = materialize(
        failures_df.select("archive_id", "source_month", "reason").distinct()
    )
    valid_df = unpacked_df.drop("reason").join(
        skipped_df.select("archive_id"), "archive_id", "left_anti"
    )

    unparsed_df = valid_df.selectExpr(
        "archive_id",
        "member_name",
        *(f"unread_{name} AS {name}" for name in _TIMESTAMP_COLUMNS),
    )
    unparsed_df = unparsed_df.unpivot(
        ["archive_id", "member_name"], list(_TIMESTAMP_COLUMNS), "time_column", "text"
    )
    return UnpackedArchives(
        records=valid_df.drop(*unparsed_columns),
        skipped=skipped_df,
        unreadable_times=unparsed_df.filter("text IS NOT NULL")
        .groupBy(*unparsed_df.columns)
        .count(),
    )
