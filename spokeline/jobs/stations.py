"""Upsert the station table from feeds and manually delivered files. Stations are never deleted.

Each station row records its source delivery, so deliveries can arrive out of order or be replayed.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.execution import checkpoint, run_concurrently
from spokeline.operators.deliveries import union_batches
from spokeline.operators.stations import (
    FEED_DELIVERY_COLUMNS,
    FILE_DELIVERY_COLUMNS,
    validate_stations,
)
from spokeline.schemas import (
    STAGED_STATIONS,
    STATION_SCHEMA,
    STATION_DELIVERY_SCHEMA,
    STATION_TABLE,
)
from spokeline.sources.documents import get_invalid_documents
from spokeline.sources.landed import read_landed_files
from spokeline.sources.stations import feed_stations, file_stations, parse_station_feeds
from spokeline.storage.store import Store, compute_load_id


def read_feeds(store: Store, feeds: DataFrame, load_id: str | None = None) -> DataFrame:
    """Parse ``feeds`` into station rows, quarantining malformed feeds."""
    parsed = checkpoint(parse_station_feeds(feeds))
    store.set_aside(
        "station_feeds",
        get_invalid_documents(parsed),
        load_id or compute_load_id(feeds, *FEED_DELIVERY_COLUMNS),
    )
    return feed_stations(parsed)


def read_stored_stations(store: Store) -> DataFrame:
    """Return the latest record for every station ever ingested."""
    return store.table(STATION_TABLE).read().select(STATION_SCHEMA.names)


def refresh_stations(
    store: Store, feeds: DataFrame, seed_stations: DataFrame | None = None
) -> None:
    """Upsert ``feeds`` into the station table, and stage the latest feed so far as the active station snapshot.

    ``seed_stations`` are treated as older than any delivery.
    """
    load_id = compute_load_id(feeds, *FEED_DELIVERY_COLUMNS)
    validation = validate_stations(read_feeds(store, feeds, load_id)).checkpointed()
    run_concurrently(
        store.spark,
        lambda: _stage_snapshot(store, validation.accepted()),
        lambda: store.set_aside("feed_stations", validation.rejected(), load_id),
        lambda: _upsert_stations(
            store, validation.accepted(), FEED_DELIVERY_COLUMNS, seed_stations
        ),
    )


def load_station_files(
    store: Store, files: DataFrame, seed_stations: DataFrame | None = None
) -> None:
    """Upsert CSV ``files`` into the station table. The most recently landed file takes precedence."""
    validation = validate_stations(
        checkpoint(file_stations(files)), FILE_DELIVERY_COLUMNS
    )
    run_concurrently(
        store.spark,
        lambda: store.set_aside(
            "file_stations",
            validation.rejected(),
            compute_load_id(files, *FILE_DELIVERY_COLUMNS),
        ),
        lambda: _upsert_stations(
            store, validation.accepted(), FILE_DELIVERY_COLUMNS, seed_stations
        ),
    )


def load_station_csv(store: Store, path: str) -> None:
    """Upsert the CSV files matching ``path``, a file path or glob pattern, into the station table."""
    load_station_files(store, read_landed_files(store.spark, path, "station_files"))


def _stage_snapshot(store: Store, accepted: DataFrame) -> None:
    """Stage the latest feed that has stations, unless the existing snapshot is from a newer feed."""
    staged = store.staged(STAGED_STATIONS)
    marker = store.root / "station_snapshot.json"
    (latest_feed,) = accepted.selectExpr(
        "max(struct(string(fetched_at), feed_id))"
    ).first()
    if latest_feed is None:
        if not staged.exists():
            staged.write(accepted)
    elif list(latest_feed) >= json.loads(
        marker.exists() and marker.read_text() or "[]"
    ):
        marker.write_text(json.dumps(latest_feed))
        staged.write(
            accepted.filter(
                f"string(fetched_at) = '{latest_feed[0]}' AND feed_id = {latest_feed[1]}"
            )
        )


def _upsert_stations(
    store: Store,
    accepted: DataFrame,
    delivery_cols: Sequence[str],
    seed_stations: DataFrame | None,
) -> None:
    batches = [
        accepted.withColumnsRenamed(
            dict(zip(delivery_cols, STATION_DELIVERY_SCHEMA.names))
        )
    ]
    if seed_stations is not None:
        batches.append(seed_stations.select(STATION_SCHEMA.names))
    store.table(STATION_TABLE).upsert(
        union_batches(batches), newer_by=STATION_DELIVERY_SCHEMA.names
    )
