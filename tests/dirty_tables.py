"""Copy the landed tables and inject synthetic dirty data: hot keys, nulls, and edge-case strings and timestamps."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spokeline.sources.landed import LANDED_TABLES
from tests.support import parse_timestamp

FILES_PER_TABLE = 3
EDGE_CASE_TEXTS = [
    "",
    " ",
    " a ",
    'a "b"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\\b",
    "#a",
    "null",
    "Été 🚲",
]
# Timestamps in New York's DST gap and overlap, and on day, month and year boundaries.
EDGE_CASE_TIMESTAMPS = [
    parse_timestamp("2025-03-09 02:30:00.25"),
    parse_timestamp("2025-11-02 01:30"),
    parse_timestamp("2025-06-01 00:00"),
    parse_timestamp("2025-05-31 23:55"),
    parse_timestamp("2025-12-31 23:59:59.999999"),
    parse_timestamp("2026-01-01 00:00"),
    parse_timestamp("2026-02-28 23:59:59.999"),
    parse_timestamp("2026-03-08 02:00"),
]


def _inject_nulls(
    rows: list[dict], columns: list[str], rng: random.Random
) -> list[dict]:
    return [
        row | {name: None for name in columns if rng.random() < 0.01} for row in rows
    ]


def _make_dirty_trips(trips: list[dict], rng: random.Random) -> list[dict]:
    trips = rng.sample(trips, 8000)
    template = next(
        row
        for row in trips
        if None not in row.values() and row["source_month"] == "2025-07"
    )
    hot_route = {
        name: template[name] for name in ("start_station_id", "end_station_id")
    }
    trips = [row | hot_route if rng.random() < 0.3 else row for row in trips]
    trips += [template] * 500
    trips += [
        template
        | {"ride_id": "HOT", "ended_at": template["ended_at"] + timedelta(seconds=n)}
        for n in range(500)
    ]
    trips += [
        template | {"ride_id": text, "rideable_type": text, "member_casual": text}
        for text in EDGE_CASE_TEXTS
    ]
    trips += [
        template | {"ride_id": f"S{n}", "start_station_id": text}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    for n, timestamp in enumerate(EDGE_CASE_TIMESTAMPS):
        time_fields = {
            "started_at": timestamp,
            "ended_at": timestamp + timedelta(minutes=5),
            "source_month": f"{timestamp:%Y-%m}",
        }
        trips.append(template | time_fields | {"ride_id": f"T{n}"})
    corrections = [
        row | {"source_month": "2026-03", "started_at": template["started_at"]}
        for row in trips[:200]
    ]
    return _inject_nulls(
        trips + corrections, [name for name in template if name != "source_month"], rng
    )


def _make_dirty_requests(requests: list[dict], rng: random.Random) -> list[dict]:
    unique_requests = list({row["request_id"]: row for row in requests}.values())
    template = next(row for row in unique_requests if None not in row.values())
    hot_key_requests = [
        template
        | {
            "request_id": -n,
            "selected_time": template["selected_time"]
            + timedelta(minutes=7 * n - 4000),
        }
        for n in range(1, 900)
    ]
    nullable_columns = [
        name for name in template if name not in ("request_id", "requested_at")
    ]
    unique_requests = _inject_nulls(
        unique_requests + hot_key_requests, nullable_columns, rng
    )
    return unique_requests + unique_requests[:100] + unique_requests[:1] * 300


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Write a dirty copy of each table, in random row order, as a directory of Parquet part files."""
    rng = random.Random(7)
    for name in LANDED_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name == "trips":
            rows = _make_dirty_trips(rows, rng)
        elif name == "trip_requests":
            rows = _make_dirty_requests(rows, rng)
        elif name == "weather_hours":
            rows = _inject_nulls(
                rows, ["temperature_2m", "precipitation_mm", "snowfall"], rng
            )
        rng.shuffle(rows)
        (target_dir / f"{name}.parquet").mkdir()
        for part in range(FILES_PER_TABLE):
            part_table = pa.Table.from_pylist(rows[part::FILES_PER_TABLE], table.schema)
            pq.write_table(
                part_table, target_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
