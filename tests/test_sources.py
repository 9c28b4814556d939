"""Tests for source readers. All archives, files and documents, including the corrupt ones, are synthetic."""

import io
import json
import random
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeline.errors import MissingInputError, SchemaError
from spokeline.files import Location
from spokeline.schemas import STATION_SCHEMA, TRIP_SCHEMA
from spokeline.sources.csv_batches import read_csv_batches
from spokeline.sources.csv_files import read_csv
from spokeline.sources.documents import get_invalid_documents
from spokeline.sources.landed import Landed, read_landed_files
from spokeline.sources.stations import feed_stations, file_stations, parse_station_feeds
from spokeline.sources.trip_archives import unpack_archives
from spokeline.sources.weather import (
    forecast_hours,
    history_hours,
    parse_forecasts,
    parse_weather_history,
)
from tests import brute_force
from tests.event_log import recording
from tests.support import (
    BOM,
    make_archive_df,
    parse_timestamp,
    make_document_df,
    trip,
    make_trip_csv,
    values,
    make_weather_document,
    make_zip,
)

TRAILING_TEXTS = [
    ', "x": 1',
    ', "x": null',
    ', "complete": true} junk',
    ', "x": null}} junk',
    '}, "x": {"y": 1',
    "}}",
]


def batches_of(text: str, columns: list[str]) -> list[pa.RecordBatch]:
    return list(
        read_csv_batches(lambda: io.BufferedReader(io.BytesIO(text.encode())), columns)
    )


@given(
    st.lists(st.lists(st.text('ab ,"\\\r\né0', max_size=4), max_size=4), max_size=6),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from(["", BOM]),
)
def test_read_csv_batches_matches_standard_library(records, line_ending, bom):
    def quote_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        )

    text = bom + line_ending.join(
        ",".join(map(quote_field, record)) for record in [["y", "other", "x"], *records]
    )
    columns = ["x", "y", "absent"]
    actual = [row for batch in batches_of(text, columns) for row in batch.to_pylist()]
    assert sorted(actual, key=repr) == sorted(
        brute_force.parse_csv_records(text, columns), key=repr
    )


def test_read_csv_batches_streams_multi_block_file():
    batches = batches_of(
        "id,note\n"
        + "".join(f'{n:07d},"one line\nand more: {n}"\n' for n in range(400_000)),
        ["id"],
    )
    assert len(batches) > 2
    assert pa.Table.from_batches(batches)["id"].to_pylist() == [
        f"{n:07d}" for n in range(400_000)
    ]


def test_csv_readers_handle_very_long_fields_records_and_headers(spark, tmp_path):
    header = f"{'h' * 200_000},ride_id,short_name,name,lat,lon\n"
    long_field = "x" * (20 << 20)
    regular_rows = [
        ",A,1,,,\n",
        f'"{long_field}",B,2,,,\n',
        f",C,3,{long_field[: 1 << 20]},,\n",
    ]
    ragged_rows = [",D,4\n", f",E,5,,,,{long_field[: 1 << 20]}\n"]
    body = "".join([header, ragged_rows[0], *regular_rows, ragged_rows[1]])

    unpacked = unpack_archives(
        make_archive_df(
            spark, make_zip({"a.csv": body, "b.csv": make_trip_csv(trip("F"))})
        )
    )
    assert (values(unpacked.records, "ride_id"), unpacked.skipped.count()) == (
        list("ABCDEF"),
        0,
    )
    assert values(
        file_stations(make_document_df(spark, "station_files", body)), "short_name"
    ) == list("12345")
    (tmp_path / "a.csv").write_text("".join([header, *regular_rows]))
    folder = Location(spark, str(tmp_path))
    assert values(read_csv([folder], STATION_SCHEMA, folder), "length(name)") == [
        None,
        None,
        1 << 20,
    ]


def test_records_before_oversized_record_are_not_duplicated():
    short_rows = "".join(
        f"{n},{'x' * 1000}\n" if n % 1000 else f"{n}\n" for n in range(20_000)
    )
    batches = batches_of(
        f"id,note\n{short_rows}long,{'x' * (40 << 20)}\n{short_rows}", ["id"]
    )
    assert sorted(pa.Table.from_batches(batches)["id"].to_pylist()) == sorted(
        [*map(str, range(20_000))] * 2 + ["long"]
    )


def test_csv_files_are_read_by_column_name(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    (tmp_path / "a.csv").write_bytes(
        f'{BOM}lon,extra,lat,name,short_name\r\n-74,x,40.5,"A, B",4000.10\r\n'.encode()
    )
    assert read_csv([folder], STATION_SCHEMA, folder).collect() == [
        ("4000.10", "A, B", 40.5, -74)
    ]
    with pytest.raises(SchemaError, match="lacks ride_id"):
        read_csv([folder], TRIP_SCHEMA, folder)

    (tmp_path / "b.csv").write_bytes(
        b"lat,extra,lon,name,short_name\r\n40.5,x,-74,C,1\r\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv([folder], STATION_SCHEMA, folder).collect()


def test_unpack_archives_skips_non_csv_and_jersey_city_members(spark):
    names = [
        "a.csv",
        "d/B.CSV",
        "jc-d/c.csv",
        "d/JC-1.csv",
        "jc-2.csv",
        "notes.txt",
        "a.csv.bak",
    ]
    content = make_zip(
        {name: make_trip_csv(trip(name)) for name in names}
        | {"empty.csv": "", "header.csv": "ride_id\n"}
    )
    records_df = unpack_archives(make_archive_df(spark, content)).records
    assert values(records_df, "member_name") == ["a.csv", "d/B.CSV", "jc-d/c.csv"]


def test_unpack_archives_selects_columns_by_name_and_reports_unparseable_timestamps(
    spark,
):
    lines = [
        "end_station_id,extra,ride_id,started_at",
        '0412.050,x," A ",2025-01-02T03:04',
        "",
        '"",x,B,not recorded',
    ]
    unpacked = unpack_archives(
        make_archive_df(spark, make_zip({"a.csv": BOM + "\r\n".join(lines)}))
    )
    assert values(unpacked.records, "source_month", *TRIP_SCHEMA.names) == [
        (
            "2025-01",
            " A ",
            None,
            parse_timestamp("2025-01-02 03:04"),
            None,
            None,
            "0412.050",
            None,
        ),
        ("2025-01", "B", None, None, None, None, None, None),
    ]
    assert values(unpacked.unreadable_times, "time_column", "text", "count") == [
        ("started_at", "not recorded", 1)
    ]


def test_archive_with_corrupt_member_is_skipped_entirely(spark):
    valid_zip = make_zip(
        {"a.csv": make_trip_csv(trip("A")), "b.csv": make_trip_csv(trip("BBBB"))},
        zipfile.ZIP_STORED,
    )
    bad_stream_zip = make_zip(
        {"a.csv": make_trip_csv(trip("A"))}, zipfile.ZIP_BZIP2
    ).replace(b"BZh", b"XXX")
    bad_encoding_zips = [
        make_zip({"a.csv": text})
        for text in (b"ride_id\n\xff\n", b"\xff\nA\n", b"ride_id\n\xff,ragged\n")
    ]
    corrupt_zips = (
        b"",
        b"<html>",
        valid_zip[:-30],
        valid_zip.replace(b"BBBB", b"XXXX"),
        bad_stream_zip,
        *bad_encoding_zips,
    )
    archives_df = make_archive_df(spark, valid_zip, None, *corrupt_zips)
    unpacked = unpack_archives(archives_df, split_bytes=100)
    assert values(unpacked.records, "archive_id", "ride_id") == [(0, "A"), (0, "BBBB")]
    reasons = values(unpacked.skipped, "archive_id", "split(reason, ':')[0]")
    assert reasons == list(
        enumerate(["unpublished"] + ["unreadable"] * len(corrupt_zips), 1)
    )


@pytest.mark.parametrize("split_bytes", [500, 1 << 20])
def test_archive_files_are_split_across_tasks_without_loss_or_duplicates(
    spark, tmp_path, split_bytes
):
    ride_ids = [f"R{n:02d}" for n in range(20)]
    (tmp_path / "202503 rides.zip").write_bytes(
        make_zip(
            {f"{ride_id}.csv": make_trip_csv(trip(ride_id)) for ride_id in ride_ids}
        )
    )
    archives_df = read_landed_files(spark, f"{tmp_path}/*.zip", "trip_archives")
    records_df = unpack_archives(archives_df, split_bytes=split_bytes).records
    assert values(records_df, "ride_id", "source_month") == [
        (ride_id, "2025-03") for ride_id in ride_ids
    ]


def test_archive_stored_in_table_is_shuffled_at_most_once(spark):
    ride_ids = [random.Random(n).randbytes(3000).hex() for n in range(20)]
    content = make_zip(
        {f"{n}.csv": make_trip_csv(trip(ride_id)) for n, ride_id in enumerate(ride_ids)}
    )
    with recording(spark) as metrics:
        unpacked = unpack_archives(
            make_archive_df(spark, content), split_bytes=len(content) // 16
        )
    assert metrics.bytes_shuffled() < 1.1 * len(content)
    assert values(unpacked.records, "ride_id") == sorted(ride_ids)


def test_numeric_station_id_preserves_original_text(spark):
    stations_json = '{"short_name" : 1990.10 }, {"name": "\\"short_name\\": 1.0,", "short_name":1e3}'
    parsed_df = parse_station_feeds(
        make_document_df(
            spark, "station_feeds", '{"data": {"stations": [' + stations_json + "]}}"
        )
    )
    assert values(feed_stations(parsed_df), "short_name", "name") == [
        ("1990.10", None),
        ("1e3", '"short_name": 1.0,'),
    ]


def test_parse_station_feeds(spark):
    stations = [
        {"short_name": "0", "name": " Café ", "lat": 41, "lon": -74.5, "capacity": 3},
        {"short_name": "1.10", "lat": "north", "lon": 1},
        {"short_name": ""},
        {"short_name": None},
        {"name": "no id"},
        None,
        7,
    ]
    valid_body = json.dumps({"data": {"stations": stations}})
    bodies = [
        valid_body,
        valid_body[:-2],
        valid_body + "x",
        None,
        "",
        '{"error": 1}',
        *(valid_body + suffix for suffix in TRAILING_TEXTS),
    ]
    parsed_df = parse_station_feeds(make_document_df(spark, "station_feeds", *bodies))
    assert values(feed_stations(parsed_df), *STATION_SCHEMA.names) == [
        ("0", " Café ", 41, -74.5),
        ("1.10", None, None, 1),
    ]
    assert values(get_invalid_documents(parsed_df), "feed_id") == list(
        range(1, len(bodies))
    )


def test_parse_station_files(spark):
    body = (
        BOM
        + 'lon,note,name,short_name,lat\r\n-74,x,"A, ""B""\r\nC\\",0412.050,40.5\r\nwest,x,"", 7 ,NaN\r\n'
    )
    stations_df = file_stations(
        make_document_df(spark, "station_files", body, "short_name,name,lat,lon\n", "")
    )
    assert values(stations_df, *STATION_SCHEMA.names) == [
        (" 7 ", None, None, None),
        ("0412.050", 'A, "B"\r\nC\\', 40.5, -74),
    ]


@pytest.mark.parametrize(
    "table, parse, hours",
    [
        ("weather_archives", parse_weather_history, history_hours),
        ("weather_forecasts", parse_forecasts, forecast_hours),
    ],
)
def test_invalid_weather_document_is_rejected_entirely(spark, table, parse, hours):
    times = ["2025-03-09T02:00", "2025-03-09T01:00"]
    valid_body = make_weather_document("site", times, [1, None])
    invalid_bodies = [
        None,
        valid_body[:-1],
        valid_body + valid_body,
        *(valid_body + suffix for suffix in TRAILING_TEXTS),
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        '{"error": true}',
        make_weather_document("site", [], []),
        make_weather_document("site", times, [1]),
        make_weather_document("site", times, [1, "2"]),
        make_weather_document("site", times, [1, float("nan")]),
        make_weather_document("site", times, [1, 2], snowfall=None),
        make_weather_document("site", [times[0], times[0]], [1, 2]),
        make_weather_document("site", [times[0], None], [1, 2]),
        make_weather_document("site", [times[0], "2025-02-30T00:00"], [1, 2]),
        make_weather_document("site", [times[0], "2025-03-09T01:00:00"], [1, 2]),
    ]
    parsed_df = parse(make_document_df(spark, table, valid_body, *invalid_bodies))
    assert values(hours(parsed_df), "datetime", "precipitation_mm") == [
        (parse_timestamp(times[1]), None),
        (parse_timestamp(times[0]), 1),
    ]
    assert get_invalid_documents(parsed_df).count() == len(invalid_bodies)


def test_weather_history_document_requires_location(spark):
    documents_df = make_document_df(
        spark,
        "weather_archives",
        make_weather_document(None, ["2025-01-01T00:00"], [0]),
    )
    assert values(parse_weather_history(documents_df), "reason") == ["no location"]


def test_missing_input_error_names_upstream_producer(spark, tmp_path):
    with pytest.raises(MissingInputError, match="refresh-stations"):
        Landed(spark, str(tmp_path))["stations"]
    with pytest.raises(MissingInputError, match="delivery by hand"):
        read_landed_files(spark, str(tmp_path / "stations.csv"), "station_files")


def test_verify_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.sql("SELECT 1990.1D AS short_name, 'A' AS name, 1D AS lat").write.parquet(
        str(tmp_path / "stations.parquet")
    )
    with pytest.raises(
        SchemaError, match="short_name should be string but is double; lon .* is absent"
    ):
        Landed(spark, str(tmp_path)).verify("stations")
