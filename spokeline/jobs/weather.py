"""Reload each site's weather history from its latest fetched document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from spokeline.execution import checkpoint, materialize, run_concurrently
from spokeline.functions.clock import month_label
from spokeline.operators.deliveries import get_latest_per_key
from spokeline.operators.validation import all_not_null, with_failure_reason
from spokeline.operators.weather import with_rain_history
from spokeline.schemas import (
    STAGED_WEATHER,
    WEATHER_SCHEMA,
    WEATHER_READING_SCHEMA,
    WEATHER_SOURCE_TABLE,
    WEATHER_TABLE,
)
from spokeline.sources.documents import get_invalid_documents
from spokeline.sources.weather import (
    extract_history_locations,
    history_hours,
    parse_weather_history,
)
from spokeline.storage.store import Store, compute_load_id

_VERSION_COLUMNS = ("fetched_at", "fetch_id")
# Read up to this many sites directly by partition path; above that, use a full scan and a semi join.
_MAX_NAMED_SITES = 100


def _site_dir_name() -> Column:
    """Build a sanitized directory name from ``location``. The hash suffix prevents collisions."""
    return expr(
        "concat(left(regexp_replace(location, '[^A-Za-z0-9]', '_'), 40), '_', left(md5(location), 16))"
    )


def read_history(
    store: Store, fetches: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Parse and checkpoint history documents, quarantining invalid ones with their failure reason."""
    parsed_df = checkpoint(parse_weather_history(fetches))
    store.set_aside(
        "weather_documents",
        get_invalid_documents(parsed_df),
        load_id or compute_load_id(fetches, *_VERSION_COLUMNS),
    )
    return parsed_df


def read_staged_weather(store: Store, locations: DataFrame | None = None) -> DataFrame:
    """Read the staged time series, including null measurements, optionally filtered to ``locations``."""
    staged = store.staged(STAGED_WEATHER)
    if locations is None:
        return staged.read().select(WEATHER_SCHEMA.names)
    sites_df = materialize(locations.select(_site_dir_name().alias("site")).distinct())
    sites = [site for (site,) in sites_df.take(_MAX_NAMED_SITES + 1)]
    if len(sites) <= _MAX_NAMED_SITES and (
        existing_sites := [site for site in sites if site and staged.has_part(site)]
    ):
        return staged.read(existing_sites).select(WEATHER_SCHEMA.names)
    return (
        staged.read().join(sites_df, "site", "left_semi").select(WEATHER_SCHEMA.names)
    )


def refresh_weather(
    store: Store, fetches: DataFrame, fallback_readings: DataFrame | None = None
) -> None:
    """Overwrite the full time series of every location whose latest valid document is in ``fetches``.

    ``fallback_readings`` are used for locations that have never had a document. Rain history is computed over
    each full series, which is then staged by location and month and loaded from those files. Rows with a
    null measurement stay in the staged files but are excluded from the table.
    """
    load_id = compute_load_id(fetches, *_VERSION_COLUMNS)
    source_table = store.table(WEATHER_SOURCE_TABLE)
    table = store.table(WEATHER_TABLE)
    parsed_df, *_ = run_concurrently(
        store.spark,
        lambda: read_history(store, fetches, load_id),
        source_table.create,
        table.create,
    )
    latest_fetches = materialize(
        get_latest_per_key(
            extract_history_locations(parsed_df).unionByName(source_table.read()),
            ["location"],
            _VERSION_COLUMNS,
        )
    )

    readings = history_hours(
        parsed_df.join(latest_fetches, list(_VERSION_COLUMNS), "left_semi")
    ).select(WEATHER_READING_SCHEMA.names)
    if fallback_readings is not None:
        readings = readings.unionByName(
            fallback_readings.join(latest_fetches, "location", "left_anti")
        )
    refreshed_locations = _stage(store, readings)

    validated_df = checkpoint(
        with_failure_reason(
            read_staged_weather(store, refreshed_locations),
            {"missing_value": all_not_null(WEATHER_SCHEMA.names)},
        )
    )
    run_concurrently(
        store.spark,
        lambda: store.set_aside(
            "weather", validated_df.filter("reason IS NOT NULL"), load_id
        ),
        lambda: table.replace_groups(
            validated_df.filter("reason IS NULL"), refreshed_locations
        ),
        lambda: source_table.upsert(latest_fetches),
    )


def _stage(store: Store, readings: DataFrame) -> DataFrame:
    """Stage the readings, clear stale month partitions for their sites, and return the locations written."""
    staged = store.staged(STAGED_WEATHER)
    readings = readings.withColumns(
        {"site": _site_dir_name(), "month_label": month_label("datetime")}
    )
    already_staged = staged.exists()
    _, written_partitions = run_concurrently(
        store.spark,
        lambda: staged.write(with_rain_history(readings)),
        lambda: materialize(
            readings.select("location", "site", "month_label").distinct()
        ),
    )
    if already_staged:
        site_partitions = staged.outputs().join(written_partitions, "site", "left_semi")
        staged.clear(
            checkpoint(
                site_partitions.join(
                    written_partitions, ["site", "month_label"], "left_anti"
                )
            )
        )
    return written_partitions.select("location")
