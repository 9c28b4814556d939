"""Build the feature table and backfill it by month."""

import functools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spokeline.errors import MissingInputError
from spokeline.execution import materialize, run_concurrently
from spokeline.functions.clock import month_label
from spokeline.jobs.holidays import report_missing_holidays
from spokeline.jobs.weather import read_staged_weather
from spokeline.operators.features import (
    FeatureBuilder,
    rebalance_scan,
    locate_stations,
    get_rejected_trips,
    compute_row_funnel,
    with_rejection_reasons,
)
from spokeline.operators.grouping import (
    aggregate,
    create_key_table,
    fill_missing_keys,
    repeat_rows,
)
from spokeline.operators.holidays import DEFAULT_YEARS, build_holiday_calendar
from spokeline.operators.validation import validate_schema
from spokeline.operators.weather import average_across_sites, city_weather
from spokeline.operators.zones import Grid, with_city_cells
from spokeline.schemas import (
    DELIVERED_TRIP_SCHEMA,
    FEATURE_TABLE,
    STAGED_FEATURES,
    STAGED_HOLIDAYS,
    STAGED_STATIONS,
    STAGED_WEATHER,
    TRIP_SCHEMA,
)
from spokeline.sources.landed import Landed
from spokeline.storage.store import Store

MONTHS_PER_BATCH = 24

log = logging.getLogger(__name__)


def builder_from_landed(
    landing_zone: Landed,
    grid: Grid = with_city_cells,
    years: Sequence[int] = DEFAULT_YEARS,
) -> FeatureBuilder:
    """Create a feature builder from the stations, weather readings and holiday rules in the landing zone."""
    return FeatureBuilder(
        locate_stations(landing_zone["stations"], grid),
        city_weather(landing_zone["weather_hours"]),
        build_holiday_calendar(landing_zone["holiday_rules"], years),
    )


def build_landed_features(landing_zone: Landed, *passthrough_cols: str) -> DataFrame:
    """Build features for the landed trips as a single lazy plan, so downstream steps read only what they need."""
    return builder_from_landed(landing_zone).features(
        landing_zone["trips"], *passthrough_cols
    )


def builder_from_staged(
    store: Store, city_sites: DataFrame | None = None, grid: Grid = with_city_cells
) -> FeatureBuilder:
    """Create a feature builder from the staged active stations, weather and holidays.

    Weather is averaged across ``city_sites``, or across all sites if omitted.
    """
    return FeatureBuilder(
        locate_stations(store.staged(STAGED_STATIONS).read(), grid),
        average_across_sites(read_staged_weather(store, city_sites)),
        store.staged(STAGED_HOLIDAYS).read(),
    )


def list_source_months(trips: DataFrame) -> list[str]:
    """Return the sorted distinct source months of ``trips``. Their number is bounded, so collecting is safe."""
    return sorted(
        month for (month,) in trips.select("source_month").distinct().collect()
    )


def publish_funnel(store: Store, funnel: DataFrame) -> dict[str, int]:
    """Publish and log the loaded, dropped and kept trip counts, and return the kept count per month."""
    counts = sorted(
        store.publish("feature_funnel", funnel)
        .select("source_month", "loaded", "kept")
        .collect()
    )
    for month, loaded, kept in counts:
        log.info(
            "%s: %d trips loaded, %d dropped, %d kept",
            month,
            loaded,
            loaded - kept,
            kept,
        )
    return {month: kept for month, _, kept in counts}


def quarantine_and_count_trips(
    store: Store, builder: FeatureBuilder, trips: DataFrame, load: str
) -> None:
    """Quarantine rejected trips and publish the funnel in a single pass, without building features.

    The columns of valid trips are nulled out so that partial aggregation reduces them to one count per month
    in each task.
    """
    validate_schema(trips, DELIVERED_TRIP_SCHEMA, "trips")
    validated = with_rejection_reasons(trips, builder.stations, builder.city_weather)
    masked_cols = (
        expr(f"if(reason IS NULL, NULL, {name}) AS {name}")
        for name in TRIP_SCHEMA.names
    )
    counts = materialize(
        aggregate(
            validated, [*masked_cols, "source_month", "reason"], "count(*) AS copies"
        )
    )
    rejected = repeat_rows(counts.filter("reason IS NOT NULL"), "copies")
    run_concurrently(
        store.spark,
        lambda: store.set_aside("features", rejected, load),
        lambda: publish_funnel(store, compute_row_funnel(counts, "copies")),
    )


def validate_lookups(
    store: Store, builder: FeatureBuilder, months: Sequence[str]
) -> None:
    """Raise if a month has no weather, which would empty it, and report months outside the holiday calendar."""
    readings = builder.city_weather.filter("temperature_2m IS NOT NULL")
    weather_months = {
        month
        for (month,) in readings.select(month_label("datetime")).distinct().collect()
    }
    if missing := [month for month in months if month not in weather_months]:
        raise MissingInputError(
            f"the weather of {', '.join(missing)}", STAGED_WEATHER.made_by
        )
    first_days = create_key_table(store.spark, "month_label", months).selectExpr(
        "try_cast(month_label AS date) AS day"
    )
    report_missing_holidays(store, builder.holidays, first_days, "day")


def replace_feature_months(
    store: Store, builder: FeatureBuilder, trips: DataFrame, months: Sequence[str]
) -> None:
    """Stage the features for ``months`` as CSV, then overwrite those months of the feature table from the files.

    Trips are read and validated once; the features, rejected rows and funnel all derive from that pass. Features
    are computed in the tasks that write the staged files, so feature rows are never shuffled.
    """
    validate_schema(trips, DELIVERED_TRIP_SCHEMA, "trips")
    validated = materialize(
        builder.checked(trips.filter(col("source_month").isin(list(months))))
    )
    features = builder.features(
        rebalance_scan(validated.filter("reason IS NULL")),
        "source_month AS month_label",
    )
    staged = store.staged(STAGED_FEATURES)
    kept_counts, *_ = run_concurrently(
        store.spark,
        lambda: publish_funnel(store, compute_row_funnel(validated)),
        lambda: store.set_aside(
            "features", get_rejected_trips(validated), f"{months[0]}_{months[-1]}"
        ),
        lambda: staged.write(features, is_balanced=True),
    )
    if empty_months := [month for month in months if not kept_counts.get(month)]:
        staged.clear(create_key_table(store.spark, "month_label", empty_months))
    # Staged files are small, so the scan partitions are already balanced.
    store.table(FEATURE_TABLE).replace_months(staged.read(months), months, True)


def backfill_features(
    store: Store,
    builder: FeatureBuilder,
    trips: DataFrame,
    months: Sequence[str],
    months_per_step: int = MONTHS_PER_BATCH,
    run_id: str | None = None,
    check_lookups: bool = True,
) -> None:
    """Overwrite ``months`` of the feature table, batching months so that each pass fully uses the cluster.

    Rerunning an interrupted backfill with the same ``run_id`` skips completed batches. If ``check_lookups``
    is false, a month with no weather data is emptied, just like a month with no trips.
    """
    builder, _ = run_concurrently(
        store.spark, builder.materialized, store.table(FEATURE_TABLE).create
    )
    if check_lookups:
        validate_lookups(store, builder, months)
    for start in range(0, len(months), months_per_step):
        batch = months[start : start + months_per_step]
        replace_batch = functools.partial(
            replace_feature_months, store, builder, trips, batch
        )
        store.once(run_id, f"features_{batch[0]}_{batch[-1]}", replace_batch)


def summarize_features(store: Store, months: Sequence[str]) -> DataFrame:
    """Return one row of feature table statistics for each of ``months``. Empty months have zero counts."""
    count_cols = ("feature_rows", "rides", "member_rows", "raining_rows")
    features = (
        store.table(FEATURE_TABLE)
        .read(months)
        .withColumn("month_label", month_label("started_at"))
    )
    # Compute the distinct count separately; otherwise every other aggregate would be shuffled once per ride.
    ride_counts = aggregate(
        features, ["month_label"], "count(DISTINCT ride_id) AS rides"
    )
    stats = aggregate(
        features,
        ["month_label"],
        "count(*) AS feature_rows",
        "count_if(is_member) AS member_rows",
        "count_if(is_raining) AS raining_rows",
        "min(started_at) AS first_start",
        "max(started_at) AS last_start",
        "avg(log_duration) AS mean_log_duration",
        "avg(euclidean_dist_m) AS mean_euclidean_dist_m",
    )
    summary = stats.join(ride_counts, "month_label").select(
        *dict.fromkeys(["month_label", *count_cols, *stats.columns])
    )
    return fill_missing_keys(summary, "month_label", months).fillna(0, count_cols)
