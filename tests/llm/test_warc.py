import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from spokeline.llm import queries, sql
from spokeline.llm.warc import read_archives, write_archives
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, sample_rows, query_duckdb
from tests.support import assert_same_rows, data_dir, make_dataframe, values

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return records


def test_round_trips_edge_case_pages(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ] * 2
    urls = [None, "", "http://example.test/é x\r\nWARC-Type: forged"]
    pages = [(100 - n, urls[n % 3], text) for n, text in enumerate(texts)]
    pages_df = make_dataframe(spark, [*pages, pages[9]], PAGE_SCHEMA)
    output_dir = str(tmp_path / "with space")
    write_archives(
        pages_df.selectExpr("*", "1 AS digest", "2 AS original", "3 AS payload"),
        output_dir,
        archive_bytes=500,
    )

    records_df = read_archives(spark, output_dir)
    assert values(records_df, *RECORD_COLUMNS) == expected_records([*pages, pages[9]])
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    assert all(
        row.payload == (None if row.refers_to else payloads[row.page_id])
        for row in records_df.collect()
    )
    assert set(values(records_df, "url")) == {
        "about:blank",
        "",
        "http://example.test/%C3%A9%20x%0D%0AWARC-Type:%20forged",
    }


def test_record_supports_random_access_using_embedded_zstd_dictionary(spark, tmp_path):
    pages_df = make_dataframe(spark, sample_rows("pages"), PAGE_SCHEMA)
    write_archives(pages_df, str(tmp_path), datetime(2025, 1, 2, tzinfo=UTC))
    (tmp_path / "pages-of-a-lost-task.warc.zst").write_bytes(b"half a file")
    row = index_by_id(read_archives(spark, str(tmp_path)), "page_id")[77]

    archive = (tmp_path / row["archive"]).read_bytes()
    magic, dictionary_size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + dictionary_size])
    ).decompressobj()
    record = decompressor.decompress(archive[row["offset"] :])
    assert record.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and record.endswith(row["payload"] + b"\r\n\r\n")
    assert b"WARC-Date: 2025-01-02T00:00:00Z\r\n" in record
    assert len(archive) - row["offset"] - len(decompressor.unused_data) < 0.9 * len(
        zstandard.compress(record)
    )

    (tmp_path / row["archive"]).write_bytes(archive[: row["offset"]])
    with pytest.raises(Exception, match="is cut off"):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("pages", [[], [(None, None, "x" * 200), (1, None, "x" * 200)]])
def test_handles_null_ids_and_too_few_pages_to_train_dictionary(spark, tmp_path, pages):
    write_archives(make_dataframe(spark, pages, PAGE_SCHEMA), str(tmp_path))
    records_df = read_archives(spark, str(tmp_path))
    assert values(records_df, "page_id", "record_type") == [
        (page[0], "response") for page in pages
    ]


def test_query_matches_reference_sql(spark):
    expected = query_duckdb(sql.ARCHIVED_PAGES, "pages", "sf0.1")
    assert_same_rows(queries.archived_pages(spark, data_dir("sf0.1")), expected)
