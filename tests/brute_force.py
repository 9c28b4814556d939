"""Slow, pure-Python reference implementations of the loads that cannot be expressed in SQL."""

import csv
import io
import math
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow.parquet as pq

from spokeline.schemas import STATION_SCHEMA, TRIP_SCHEMA
from tests.support import BOM


def read_landed_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def parse_csv_records(text: str, columns: Sequence[str]) -> list[dict]:
    reader = csv.DictReader(io.StringIO(text.removeprefix(BOM), newline=""))
    return [{name: record.get(name) or None for name in columns} for record in reader]


def _parse_timestamp(text: str | None) -> datetime | None:
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(r"[\d-]{10}[ T][\d:.]{5,}", text or "")
            else None
        )
    except ValueError:
        return None


def _parse_float(text: str | None) -> float | None:
    try:
        return float(text) if text and math.isfinite(float(text)) else None
    except ValueError:
        return None


def read_archive_batches(folder: str) -> list[list[dict]]:
    """Return one batch of records per readable archive, oldest archive first."""
    batches = []
    for row in sorted(
        read_landed_rows(folder, "trip_archives"),
        key=lambda row: (row["landed_at"], row["archive_id"]),
    ):
        if not zipfile.is_zipfile(io.BytesIO(row["content"] or b"")):
            continue
        archive = zipfile.ZipFile(io.BytesIO(row["content"]))
        month = f"{row['file_name'][:4]}-{row['file_name'][4:6]}"
        batches.append(
            [
                {
                    "archive_id": row["archive_id"],
                    "member_name": member,
                    "source_month": month,
                }
                | record
                | {
                    name: _parse_timestamp(record[name])
                    for name in ("started_at", "ended_at")
                }
                for member in archive.namelist()
                if re.search(r"(^|/)(?!jc-)[^/]*\.csv$", member, re.IGNORECASE)
                for record in parse_csv_records(
                    archive.read(member).decode(), TRIP_SCHEMA.names
                )
            ]
        )
    return batches


def read_station_file_batches(folder: str) -> list[list[dict]]:
    files = sorted(
        read_landed_rows(folder, "station_files"),
        key=lambda row: (row["landed_at"], row["file_id"]),
    )
    batches = (parse_csv_records(file["body"], STATION_SCHEMA.names) for file in files)
    return [
        [
            row | {"lat": _parse_float(row["lat"]), "lon": _parse_float(row["lon"])}
            for row in batch
        ]
        for batch in batches
    ]


def upsert_batches(
    batches: Iterable[list[dict]], columns: Sequence[str], optional: Sequence[str] = ()
) -> dict[str, dict]:
    """Upsert the batches in order, using the first of ``columns`` as the key."""
    table = {}
    for batch in batches:
        versions_by_key = defaultdict(set)
        for row in batch:
            if all(row[name] is not None for name in columns if name not in optional):
                versions_by_key[row[columns[0]]].add(
                    tuple(row[name] for name in columns)
                )
        table |= {
            key: dict(zip(columns, *versions))
            for key, versions in versions_by_key.items()
            if len(versions) == 1
        }
    return table
