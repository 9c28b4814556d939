"""Read and write WARC 1.1 web archives, compressed per record with a Zstandard dictionary (``.warc.zst``).

Each archive starts with a skippable frame that holds the dictionary, and each record is a separate frame, which
allows random access by offset. Tasks read and write the files directly through PyArrow file systems.
"""

import hashlib
import io
import itertools
import struct
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import left, lit, sha2, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline.execution import materialize
from spokeline.files import Location
from spokeline.llm.blocks import BLOCK_BYTES, split_into_blocks
from spokeline.llm.joins import salted_join
from spokeline.llm.sampling import bounded_sample
from spokeline.operators.grouping import aggregate

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 << 20
COMPRESSION_LEVEL = 3

DICTIONARY_BYTES = 110 << 10
# Limits on the dictionary training sample: number of records and bytes per record.
SAMPLE_RECORDS, SAMPLE_BYTES = 1000, 16 << 10

# The magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)

MANIFEST_FILE = "manifest.parquet"
_MANIFEST_SCHEMA = "name string, records long, bytes long"
_RECORD_SCHEMA = """page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long,
    payload_digest string, archive string, offset long"""
_PAGE_URN_PREFIX = "urn:spokeline:page:"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))


def write_archives(
    pages: DataFrame,
    directory: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``directory`` and return its manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``MIN_REVISIT_BYTES`` are
    deduplicated: the smallest ``page_id`` is written as a response and the others as revisit records. Duplicate rows
    are all written, and a row with a null id is always a response. URLs are percent-encoded outside visible ASCII,
    and a null URL becomes ``about:blank``. The manifest lists only files from successful tasks, so files left by
    failed attempts are never read.
    """
    location = Location(pages.sparkSession, directory).absolute()
    root = location.path
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(string(url), 'about:blank') AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    dictionary = _build_dictionary(pages, date)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dict_data=compression_dict, write_checksum=True
        )
        blocks = (
            batch[block].to_pylist()
            for batch in batches
            for block in split_into_blocks(batch["payload"])
        )
        frames = (
            compressor.compress(_serialize_record(page, date))
            for block in blocks
            for page in block
        )
        for first_frame in frames:
            entry = _write_archive(
                root, dictionary, itertools.chain([first_frame], frames), archive_bytes
            )
            yield pa.RecordBatch.from_pylist([entry])

    _mark_revisits(pages).mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        (location / MANIFEST_FILE).path
    )
    return _read_manifest(location)


def read_archives(
    spark: SparkSession, directory: str, keep_payloads: bool = True
) -> DataFrame:
    """Read the archives in ``directory`` into one row per record, with its ``archive`` name and frame ``offset``.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) describe the full payload. A revisit record has a null
    ``payload``, and ``refers_to`` identifies the page that stores it. A truncated file or a digest mismatch raises
    an error. If ``keep_payloads`` is false, payloads are still verified but returned as null.
    """
    location = Location(spark, directory).absolute()
    root = location.path
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for offset, record in _read_frames(
                f"{root}/{entry['name']}", entry["bytes"]
            ):
                rows.append(
                    _parse_record(record, keep_payloads)
                    | {"archive": entry["name"], "offset": offset}
                )
                buffered_bytes += len(record)
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = _read_manifest(location)
    num_tasks = manifest.selectExpr(
        f"coalesce(sum(bytes) div {ARCHIVE_BYTES}, 0)"
    ).first()[0]
    return manifest.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism)
    ).mapInArrow(read_partition, _RECORD_SCHEMA)


def _read_manifest(directory: Location) -> DataFrame:
    return directory.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (directory / MANIFEST_FILE).path
    )


def _mark_revisits(pages: DataFrame) -> DataFrame:
    """Add the payload ``digest`` and, for revisits, the ``original`` page. Payloads are never shuffled by digest alone."""
    pages = pages.withColumn("digest", sha2("payload", 256))
    candidates = pages.where(
        f"length(payload) >= {MIN_REVISIT_BYTES} AND page_id IS NOT NULL"
    ).drop("payload")
    candidates = materialize(candidates)
    originals = aggregate(
        candidates, ["digest"], "min(struct(page_id, url)) AS original", "count(*) AS n"
    ).where("n > 1")
    revisits = salted_join(candidates, originals, "digest", spread_by="page_id").where(
        "page_id != original.page_id"
    )
    return pages.join(
        revisits.select("page_id", "digest", "original").distinct(),
        ["page_id", "digest"],
        "left",
    )


def _build_dictionary(pages: DataFrame, date: str) -> bytes:
    """Train a compression dictionary on a sample of records. Return empty bytes if there are too few to train on."""
    truncated = pages.withColumn("payload", substring("payload", 1, SAMPLE_BYTES))
    sample = bounded_sample(
        truncated.withColumn("url", left("url", lit(SAMPLE_BYTES))),
        "page_id",
        SAMPLE_RECORDS,
    )
    sample = sample.selectExpr("*", "sha2(payload, 256) AS digest", "NULL AS original")
    records = sorted(
        _serialize_record(page.asDict(), date) for page in sample.collect()
    )
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _serialize_record(page: Mapping, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    record_id = (
        uuid.uuid4().urn
        if page["page_id"] is None
        else f"{_PAGE_URN_PREFIX}{page['page_id']}"
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _VISIBLE_ASCII),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = f"<{_PAGE_URN_PREFIX}{original['page_id']}>"
        fields["WARC-Refers-To-Target-URI"] = quote(original["url"], _VISIBLE_ASCII)
        fields["WARC-Refers-To-Date"] = date
    warc_header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (warc_header.encode(), block)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_page_id(record_id: str) -> int | None:
    urn = record_id.strip("<>")
    return (
        int(urn.removeprefix(_PAGE_URN_PREFIX))
        if urn.startswith(_PAGE_URN_PREFIX)
        else None
    )


def _parse_record(record: bytes, keep_payload: bool) -> dict:
    fields, body = _split_header(record)
    response_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(fields["WARC-Record-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": _parse_page_id(fields.get("WARC-Refers-To", "")),
        "payload": payload if is_response and keep_payload else None,
        "payload_bytes": (
            len(payload) if is_response else int(response_fields["Content-Length"])
        ),
        "payload_digest": digest,
    }


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style location, which is not percent-encoded."""
    if urlsplit(location).scheme == "file":
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(location.replace("s3a://", "s3://", 1), ":/@"))


def _write_archive(
    directory: str, dictionary: bytes, frames: Iterator[bytes], archive_bytes: int
) -> dict:
    """Write one archive file, uniquely named so that task attempts cannot collide, and return its manifest entry."""
    file_system, path = _resolve_file_system(directory)
    file_system.create_dir(path)
    name = f"pages-{uuid.uuid4().hex}.warc.zst"
    num_records = 0
    with file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    ) as archive:
        if dictionary:
            archive.write(
                DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(dictionary)) + dictionary
            )
        for frame in frames:
            archive.write(frame)
            num_records += 1
            if archive.tell() >= archive_bytes:
                break
        return {"name": name, "records": num_records, "bytes": archive.tell()}


def _read_frames(location: str, size: int) -> Iterator[tuple[int, bytes]]:
    """Stream the offset and decompressed content of each record's frame from a file of ``size`` bytes."""
    file_system, path = _resolve_file_system(location)
    with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as archive:
        dictionary = None
        if archive.peek(4).startswith(DICTIONARY_FRAME_MAGIC):
            dictionary_data = archive.read(struct.unpack("<4xI", archive.read(8))[0])
            dictionary = zstandard.ZstdCompressionDict(dictionary_data)
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        while (offset := archive.tell()) < size:
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not (compressed := archive.read(8192)):
                    raise ValueError(
                        f"{location} is cut off in the record at byte {offset}"
                    )
                parts.append(frame.decompress(compressed))
            archive.seek(-len(frame.unused_data), io.SEEK_CUR)
            yield offset, b"".join(parts)
