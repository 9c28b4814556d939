"""Apply late-arriving trip archives and weather revisions to the feature table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from spokeline.execution import materialize, run_concurrently
from spokeline.functions.clock import month_label
from spokeline.jobs.features import backfill_features
from spokeline.jobs.trips import get_archive_load_name, ingest_archives
from spokeline.jobs.weather import read_staged_weather
from spokeline.operators.features import (
    FeatureBuilder,
    rebalance_scan,
    get_rejected_trips,
)
from spokeline.operators.grouping import aggregate, fill_missing_keys
from spokeline.operators.weather import average_across_sites
from spokeline.schemas import (
    DELIVERED_TRIP_SCHEMA,
    FEATURE_TABLE,
    STAGED_WEATHER,
    TRIP_TABLE,
)
from spokeline.storage.store import Store

log = logging.getLogger(__name__)


def update_features(store: Store, builder: FeatureBuilder, archives: DataFrame) -> None:
    """Ingest newly landed ``archives`` and upsert features from the latest record of each ride they contain.

    The trip table is the source of truth for the latest record, so an older archive never overrides a newer one
    and an interrupted run is safe to retry. A ride's existing feature rows are replaced across all months, or
    deleted if its latest record is rejected. Other rides are unchanged.
    """
    load_id = get_archive_load_name(archives)
    ride_ids = materialize(ingest_archives(store, archives, load_id).select("ride_id"))
    latest = (
        store.table(TRIP_TABLE)
        .read()
        .join(ride_ids, "ride_id", "left_semi")
        .select(DELIVERED_TRIP_SCHEMA.names)
    )
    validated = materialize(builder.checked(latest))
    features = builder.features(rebalance_scan(validated.filter("reason IS NULL")))
    rejected = get_rejected_trips(validated)
    run_concurrently(
        store.spark,
        lambda: store.set_aside("features", rejected, load_id),
        lambda: store.table(FEATURE_TABLE).upsert(
            features, removed=rejected, is_unique=True, is_balanced=True
        ),
    )


def apply_weather_revision(
    store: Store,
    trips: DataFrame,
    stations: DataFrame,
    holidays: DataFrame,
    sites: DataFrame,
    months: Sequence[str],
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild ``months`` of the feature table with the staged weather for ``sites`` and return a per-month report.

    A month is skipped (status ``stopped``) if any site has no staged weather for it. It keeps its existing rows,
    does not block other months, and is listed with those sites in the ``missing_weather`` report. ``stations``
    must be the output of ``locate_stations``. Rerunning an interrupted run with the same ``run_id`` skips
    completed steps and preserves the original ``rows_before``.
    """
    weather = materialize(read_staged_weather(store, sites))
    table = store.table(FEATURE_TABLE)
    missing = store.publish(
        "missing_weather",
        _find_missing_weather(weather, sites, months),
        "month_label",
        "location",
    )
    missing_counts = aggregate(missing, ["month_label"], "count(*) AS missing_sites")
    skipped_months = dict(missing_counts.collect())
    for month, count in sorted(skipped_months.items()):
        log.warning(
            "%s is stopped: %d sites lack its weather; it is made by %s",
            month,
            count,
            STAGED_WEATHER.made_by,
        )

    def aggregate_by_month(*agg_exprs: str) -> DataFrame:
        return aggregate(
            table.read(months),
            [month_label("started_at").alias("month_label")],
            *agg_exprs
        )

    def count_rows() -> DataFrame:
        return aggregate_by_month("count(*) AS rows_before")

    before = (
        store.first_outcome("rows_before_revision", run_id, count_rows)
        if run_id
        else materialize(count_rows())
    )
    builder = FeatureBuilder(stations, average_across_sites(weather), holidays)
    ready_months = sorted({*months} - {*skipped_months})
    backfill_features(
        store, builder, trips, ready_months, run_id=run_id, check_lookups=False
    )

    after = aggregate_by_month(
        "count(*) AS rows_after",
        "count_if(is_raining) AS raining_rows",
        "avg(actual_temp) AS mean_actual_temp",
        "avg(mins_since_rain) AS mean_mins_since_rain",
    )
    report = fill_missing_keys(missing_counts, "month_label", months).join(
        before, "month_label", "left"
    )
    report = report.join(after, "month_label", "left")
    report = report.fillna(
        0, ["missing_sites", "rows_before", "rows_after", "raining_rows"]
    )
    status_expr = "if(missing_sites = 0, 'rebuilt', 'stopped') AS status"
    report = report.selectExpr("month_label", status_expr, *report.columns[1:])
    return store.publish("weather_revision", report, "month_label")


def _find_missing_weather(
    weather: DataFrame, sites: DataFrame, months: Sequence[str]
) -> DataFrame:
    month_col = explode(lit(list(months)).cast("array<string>")).alias("month_label")
    expected = sites.select("location").distinct().select(month_col, "location")
    actual = weather.select(
        month_label("datetime").alias("month_label"), "location"
    ).distinct()
    return expected.join(actual, expected.columns, "left_anti").withColumn(
        "made_by", lit(STAGED_WEATHER.made_by)
    )
