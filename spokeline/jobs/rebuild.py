"""Run all five load jobs in dependency order, from landed archives and feeds to the feature table."""

from collections.abc import Sequence

from spokeline.execution import run_concurrently
from spokeline.jobs.features import backfill_features, builder_from_staged
from spokeline.jobs.holidays import refresh_holidays
from spokeline.jobs.stations import refresh_stations
from spokeline.jobs.trips import ingest_trips
from spokeline.jobs.weather import refresh_weather
from spokeline.operators.holidays import DEFAULT_YEARS
from spokeline.operators.zones import Grid, with_city_cells
from spokeline.schemas import STAGED_TRIPS
from spokeline.sources.landed import Landed
from spokeline.storage.store import Store


def rebuild(
    store: Store,
    landing_zone: Landed,
    years: Sequence[int] = DEFAULT_YEARS,
    grid: Grid = with_city_cells,
    run_id: str | None = None,
) -> None:
    """Run the four source loads concurrently, then build features from their staged output.

    Features use the latest station snapshot, so trips at retired stations are dropped. Weather comes from the
    sites in ``weather_hours``. Rerunning an interrupted run with the same ``run_id`` skips completed loads.
    """
    landing_zone.verify(
        "station_feeds",
        "stations",
        "weather_archives",
        "weather_hours",
        "holiday_rules",
        "trip_archives",
    )
    loads = {
        "stations": lambda: refresh_stations(
            store, landing_zone["station_feeds"], landing_zone["stations"]
        ),
        "weather": lambda: refresh_weather(
            store, landing_zone["weather_archives"], landing_zone["weather_hours"]
        ),
        "holidays": lambda: refresh_holidays(
            store, landing_zone["holiday_rules"], years
        ),
        "trips": lambda: ingest_trips(store, landing_zone["trip_archives"]),
    }
    run_concurrently(
        store.spark,
        *(lambda step=step: store.once(run_id, step, loads[step]) for step in loads)
    )

    staged_trips = store.staged(STAGED_TRIPS)
    builder = builder_from_staged(store, landing_zone["weather_hours"], grid)
    backfill_features(
        store,
        builder,
        staged_trips.read(),
        staged_trips.parts(),
        run_id=run_id,
        check_lookups=False,
    )
