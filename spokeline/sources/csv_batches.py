"""Executor-side CSV parsing, for files that Spark's reader cannot access or whose headers vary by file."""

import csv
import re
import sys
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from io import BufferedIOBase

import pyarrow as pa
import pyarrow.csv as arrow_csv

_BLOCK_BYTES = 4 << 20


def parse_csv_records(lines: Iterable[str]) -> Iterator[list[str]]:
    """Parse lines into CSV records, with no limit on field size."""
    csv.field_size_limit(sys.maxsize)
    return csv.reader(lines)


def read_csv_batches(
    open_file: Callable[[], BufferedIOBase], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Stream the given columns of a UTF-8 CSV file as strings, in Arrow batches of a few megabytes.

    Missing columns and empty fields are null, blank lines are skipped, and records with too few or too many
    fields are padded or truncated. Invalid UTF-8 raises :class:`UnicodeError`. If a record is too long for the
    block size, the read is retried with larger blocks, skipping the records already emitted.
    """
    emitted_counts = Counter()
    block_bytes = _BLOCK_BYTES
    while True:
        read_counts = Counter()
        try:
            with open_file() as stream:
                for record_type, batch in _parse_batches(stream, columns, block_bytes):
                    yield batch.slice(
                        max(emitted_counts[record_type] - read_counts[record_type], 0)
                    )
                    read_counts[record_type] += len(batch)
            return
        except pa.ArrowInvalid as error:
            # A column count mismatch only raises if the record cannot be decoded for ``buffer_ragged_row``.
            if re.search(r"invalid UTF8|Expected \d+ columns", str(error)):
                raise UnicodeError("a record is not UTF-8") from error
            if "straddl" not in str(error):
                raise
        emitted_counts = emitted_counts | read_counts
        block_bytes = 4 * block_bytes


def prepend_constant_columns(
    batch: pa.RecordBatch, constants: Mapping[str, pa.Scalar]
) -> pa.RecordBatch:
    """Prepend constant columns, such as file metadata, to a record batch."""
    constant_arrays = [pa.repeat(value, batch.num_rows) for value in constants.values()]
    return pa.record_batch(
        constant_arrays + batch.columns, names=[*constants, *batch.schema.names]
    )


def _parse_batches(
    stream: BufferedIOBase, columns: Sequence[str], block_bytes: int
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield batches tagged ``regular`` or ``ragged`` (wrong field count), preserving file order within each type."""
    header = next(
        filter(
            None,
            parse_csv_records(
                line.decode("utf-8-sig") for line in iter(stream.readline, b"")
            ),
        ),
        None,
    )
    if header is None or not stream.peek(1):
        return

    schema = pa.schema([(name, pa.string()) for name in columns])
    ragged_rows: deque[str] = deque()

    def buffer_ragged_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows.append(row.text)
        return "skip"

    def flush_ragged_rows() -> Iterator[tuple[str, pa.RecordBatch]]:
        if ragged_rows:
            records = [
                next(parse_csv_records([ragged_rows.popleft()]))
                for _ in range(len(ragged_rows))
            ]
            rows = [
                {name: value or None for name, value in zip(header, fields)}
                for fields in records
            ]
            yield "ragged", pa.RecordBatch.from_pylist(rows, schema)

    for batch in arrow_csv.open_csv(
        stream,
        arrow_csv.ReadOptions(
            column_names=header, block_size=block_bytes, use_threads=False
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=buffer_ragged_row
        ),
        arrow_csv.ConvertOptions(
            column_types=schema,
            include_columns=columns,
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
        ),
    ):
        yield "regular", batch
        yield from flush_ragged_rows()
    yield from flush_ragged_rows()
