"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from spokeline.errors import MissingInputError, SchemaError, UnfinishedMergeError
from spokeline.execution import scratch_scope
from spokeline.functions.clock import month_range
from spokeline.jobs import (
    features,
    holidays,
    rebuild,
    revisions,
    scoring,
    stations,
    training,
    trips,
    views,
    weather,
)
from spokeline.learning.boosting import BoostingParams
from spokeline.learning.tuning import TUNED_PARAMS
from spokeline.operators.datasets import TEST_YEAR, TRAIN_YEAR, split_by_year
from spokeline.operators.features import FeatureBuilder
from spokeline.operators.holidays import DEFAULT_YEARS, get_new_york_rules
from spokeline.operators.validation import validate_schema
from spokeline.operators.world_zones import with_world_cells
from spokeline.operators.zones import Grid, with_city_cells
from spokeline.plans.catalogue import discover_queries
from spokeline.schemas import (
    FEATURE_TABLE,
    HOLIDAY_TABLE,
    POINT_REQUEST_SCHEMA,
    STAGED_TRIPS,
    TABLES,
)
from spokeline.session import build_session
from spokeline.sources.landed import Landed, read_landed_files
from spokeline.storage.store import Store, plain_name
from spokeline.streaming.requests import stream_responses
from spokeline.streaming.trips import (
    stream_archives,
    stream_departures,
    stream_features,
    stream_trip_rows,
)
from spokeline.streaming.weather import stream_rain_history

GRIDS = {"city": with_city_cells, "world": with_world_cells}
STREAMS = ("archives", "trips", "features", "departures", "weather", "requests")


def month(text: str) -> str:
    """Parse and validate a ``yyyy-MM`` command-line argument."""
    return month_range(text)[0]


_MODEL_OPTIONS = {
    "--learn-rate": {"type": float},
    "--max-tree-depth": {"type": int},
    "--l1-reg": {"type": float},
    "--l2-reg": {"type": float},
    "--max-trees": {"type": int},
    "--min-leaf-rows": {"type": int},
    "--max-bins": {"type": int, "help": "per continuous feature"},
    "--min-progress": {
        "type": float,
        "help": "stop once a tree removes no more than this share of the error",
    },
    "--no-early-stop": {
        "dest": "min_progress",
        "action": "store_const",
        "const": None,
        "help": "grow all trees",
    },
}
_OPTIONS = {
    "--files": {
        "metavar": "PATTERN",
        "help": "read these raw files instead of the landed table",
    },
    "--first-month": {
        "type": month,
        "metavar": "YYYY-MM",
        "help": "default: all months",
    },
    "--last-month": {
        "type": month,
        "metavar": "YYYY-MM",
        "help": "default: the first month",
    },
    "--months-per-step": {
        "type": int,
        "default": features.MONTHS_PER_BATCH,
        "help": "months replaced in one pass",
    },
    "--years": {
        "type": int,
        "nargs": "+",
        "default": DEFAULT_YEARS,
        "help": "the years of the holiday calendar",
    },
    "--train-year": {"type": int, "default": TRAIN_YEAR},
    "--test-year": {"type": int, "default": TEST_YEAR},
    "--grid": {
        "choices": GRIDS,
        "help": "the zones of this store, fixed at first use; default: city",
    },
    "--run-id": {
        "help": "name the run, so that starting it again skips the steps it finished"
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "such as '1 minute'; default: catch up and stop",
    },
    "--model": {
        "type": plain_name,
        "default": training.MODEL_NAME,
        "help": "the model's name in the store",
    },
    "--no-tuning": {
        "action": "store_true",
        "help": "implied by a learning rate, depth or penalty",
    },
    "--saved-codes": {
        "action": "store_true",
        "help": "use the codes of encode-zones; implies --no-tuning",
    },
    "--requests": {
        "required": True,
        "metavar": "PATH",
        "help": "a Parquet table of requests between coordinates",
    },
    **{
        option: {**kwargs, "default": argparse.SUPPRESS}
        for option, kwargs in _MODEL_OPTIONS.items()
    },
    "statement": {"help": "SQL over the store's tables, views and reports"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": discover_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


@dataclass(frozen=True)
class Commands:
    """Subcommand handlers, bound to a store and the parsed arguments of one invocation."""

    store: Store
    args: argparse.Namespace

    def ingest_trips(self) -> None:
        """Unpack, stage and merge ZIP archives of trips."""
        trips.ingest_trips(
            self.store,
            self._input("trip_archives"),
            self.args.first_month,
            self.args.last_month,
        )

    def merge_trips(self) -> None:
        """Stage and merge trips that are already unpacked."""
        trips.stage_trips(self.store, self._landed["trips"])
        trips.merge_trips(self.store, self._landed["trips"])

    def apply_corrections(self) -> None:
        """Upsert archives into the stored trips and show row counts by outcome."""
        trips.apply_corrections(self.store, self._input("trip_archives")).groupBy(
            "outcome"
        ).count().show()

    def refresh_stations(self) -> None:
        """Merge JSON station feeds and stage the latest as the snapshot."""
        stations.refresh_stations(
            self.store, self._input("station_feeds"), self._if_landed("stations")
        )

    def load_stations(self) -> None:
        """Merge station CSV files."""
        stations.load_station_files(
            self.store, self._input("station_files"), self._if_landed("stations")
        )

    def refresh_weather(self) -> None:
        """Overwrite each site's weather history with its latest document."""
        weather.refresh_weather(
            self.store,
            self._input("weather_archives"),
            self._if_landed("weather_hours"),
        )

    def refresh_holidays(self) -> None:
        """Rebuild the holiday calendar from the landed rules, falling back to the New York rules."""
        holidays.refresh_holidays(self.store, self._holiday_rules(), self.args.years)

    def backfill_features(self) -> None:
        """Backfill months of the feature table from the staged trips, stations, weather and holidays."""
        (staged_trips, months), months_per_batch = (
            self._staged_trips(),
            self.args.months_per_step,
        )
        features.backfill_features(
            self.store,
            self._builder(),
            staged_trips,
            months,
            months_per_batch,
            self.args.run_id,
        )

    def update_features(self) -> None:
        """Ingest newly landed archives and propagate late-arriving and corrected rides to the feature table."""
        revisions.update_features(
            self.store, self._builder().materialized(), self._input("trip_archives")
        )

    def revise_weather(self) -> None:
        """Rebuild months of the feature table with the staged weather, blocking months missing from any site."""
        (staged_trips, months), builder = self._staged_trips(), self._builder()
        if (site_weather := self._if_landed("weather_hours")) is None:
            site_weather = weather.read_staged_weather(self.store)
        lookups = builder.stations, builder.holidays, site_weather
        revisions.apply_weather_revision(
            self.store, staged_trips, *lookups, months, self.args.run_id
        ).show(len(months))

    def compact(self) -> None:
        """Compact each table's pending changes into its base files to minimize read cost."""
        for table in map(self.store.table, TABLES):
            if table.folder.exists():
                table.compact()

    def rebuild(self) -> None:
        """Run all five loads in dependency order."""
        rebuild.rebuild(
            self.store, self._landed, self.args.years, self._grid(), self.args.run_id
        )

    def publish_views(self) -> None:
        """Publish the training sets as views over the feature table."""
        views.publish_training_views(
            self.store, self.args.train_year, self.args.test_year
        )

    def encode_zones(self) -> None:
        """Fit zone encodings on the training year and save them for reuse across models."""
        training.save_zone_codes(
            self.store, split_by_year(self._features(), self.args.train_year)[0]
        )

    def train(self) -> None:
        """Train and save a duration model with the given hyperparameters, or else tune, train, save and evaluate."""
        args = self.args
        features_df = self._features()
        years = (self.args.train_year, self.args.test_year)
        overrides = {
            field.name: getattr(args, field.name)
            for field in fields(BoostingParams)
            if field.name in args
        }
        params = BoostingParams(**overrides)
        if args.no_tuning or args.saved_codes or overrides.keys() & TUNED_PARAMS:
            zone_codes = (
                training.load_zone_codes(self.store) if args.saved_codes else None
            )
            training.train(
                self.store,
                split_by_year(features_df, *years)[0],
                params,
                args.model,
                zone_codes,
            )
        else:
            views.publish_training_views(self.store, *years)
            training.train_and_evaluate(
                self.store, features_df, *years, params=params, model_name=args.model
            ).show()

    def evaluate(self) -> None:
        """Evaluate a saved model on the feature table and publish its reports, without training."""
        args = self.args
        training.evaluate(
            self.store, self._features(), args.model, args.train_year, args.test_year
        ).show()

    def score(self) -> None:
        """Score the landed trip requests with a saved model."""
        scoring_context = self._desk()
        requests = self._landed["trip_requests"]
        holidays.report_missing_holidays(
            self.store, scoring_context.holidays, requests, "selected_time"
        )
        predictions = scoring.score_requests(
            scoring_context, requests, self._model_path
        )
        predictions.selectExpr(
            "count(*) AS valid_requests", "count(predicted_minutes) AS predicted"
        ).show()

    def score_points(self) -> None:
        """Score requests between any two coordinates, in any year, with a saved model."""
        requests = self.store.spark.read.parquet(self.args.requests)
        validate_schema(requests, POINT_REQUEST_SCHEMA, self.args.requests)
        inputs = requests, self._input("weather_forecasts"), self._holiday_rules()
        predictions = scoring.score_points(
            self.store, *inputs, self._model_path, self._grid()
        )
        predictions.selectExpr(
            "count(*) AS valid_requests", "count(predicted_seconds) AS predicted"
        ).show()

    def sql(self) -> None:
        """Run a SQL statement over the store's tables, views and reports."""
        session_store = Store.open(
            self.store.spark.newSession(), self.store.root.path, self.store.database
        )
        session_store.spark.catalog.setCurrentDatabase(session_store.database)
        session_store.spark.sql(self.args.statement).show(truncate=False)

    def stream(self) -> None:
        """Start or resume a stream over a landed table."""
        store = self.store
        read_stream = self._landed.stream
        trigger_interval = self.args.every
        stream_factories = {
            "archives": lambda: stream_archives(
                store, read_stream("trip_archives"), trigger_interval
            ),
            "trips": lambda: stream_trip_rows(
                store, read_stream("trips"), trigger_interval
            ),
            "features": lambda: stream_features(
                store, read_stream("trips"), self._builder(), trigger_interval
            ),
            "departures": lambda: stream_departures(
                store, read_stream("trips"), trigger_interval
            ),
            "weather": lambda: stream_rain_history(
                store, read_stream("weather_hours"), trigger_interval
            ),
            "requests": lambda: stream_responses(
                self._desk(),
                read_stream("trip_requests"),
                self._model_path,
                trigger_interval,
            ),
        }
        stream_factories[self.args.stream]().awaitTermination()

    def query(self) -> None:
        """Run a named query over the landed tables and publish its result as the report query_NAME."""
        result = discover_queries()[self.args.query](
            self.store.spark, self._landed.folder.path
        )
        self.store.publish(f"query_{self.args.query}", result).show()

    @property
    def _landed(self) -> Landed:
        if not self.args.data:
            raise SystemExit(
                f"{self.args.command} needs --data"
                + (" or --files" if "files" in self.args else "")
            )
        return Landed(self.store.spark, self.args.data)

    @property
    def _model_path(self) -> str:
        return self.store.model_path(self.args.model)

    def _input(self, table: str) -> DataFrame:
        return (
            read_landed_files(self.store.spark, self.args.files, table)
            if self.args.files
            else self._landed[table]
        )

    def _if_landed(self, table: str) -> DataFrame | None:
        return self._landed[table] if self.args.data and table in self._landed else None

    def _holiday_rules(self) -> DataFrame:
        rules = self._if_landed("holiday_rules")
        return get_new_york_rules(self.store.spark) if rules is None else rules

    def _staged_trips(self) -> tuple[DataFrame, list[str]]:
        staging_table = self.store.staged(STAGED_TRIPS)
        first_month = self.args.first_month
        months = month_range(first_month, self.args.last_month) if first_month else None
        return staging_table.read(months), months or staging_table.parts()

    def _features(self) -> DataFrame:
        return self.store.table(FEATURE_TABLE).read()

    def _grid(self) -> Grid:
        """Return the store's grid, fixed at first use. Another grid's zones would silently be treated as unseen."""
        grid_file = self.store.root / "grid"
        if not grid_file.exists():
            grid_file.write_text(self.args.grid or "city")
        grid_name = grid_file.read_text()
        if self.args.grid not in (None, grid_name):
            raise SystemExit(
                f"{self.args.command}: this store uses the {grid_name} grid"
            )
        return GRIDS[grid_name]

    def _builder(self) -> FeatureBuilder:
        return features.builder_from_staged(
            self.store, self._if_landed("weather_hours"), self._grid()
        )

    def _desk(self) -> scoring.RequestDesk:
        stations_df = stations.read_stored_stations(self.store)
        holidays_df = self.store.table(HOLIDAY_TABLE).read()
        forecasts = self._landed["weather_forecasts"]
        return scoring.RequestDesk.prepare(
            self.store, stations_df, forecasts, holidays_df, self._grid()
        )


_COMMANDS: dict[Callable[[Commands], None], tuple[str, ...]] = {
    Commands.ingest_trips: ("--files", "--first-month", "--last-month"),
    Commands.merge_trips: (),
    Commands.apply_corrections: ("--files",),
    Commands.refresh_stations: ("--files",),
    Commands.load_stations: ("--files",),
    Commands.refresh_weather: ("--files",),
    Commands.refresh_holidays: ("--years",),
    Commands.backfill_features: (
        "--first-month",
        "--last-month",
        "--months-per-step",
        "--grid",
        "--run-id",
    ),
    Commands.update_features: ("--files", "--grid"),
    Commands.revise_weather: ("--first-month", "--last-month", "--run-id"),
    Commands.compact: (),
    Commands.rebuild: ("--years", "--grid", "--run-id"),
    Commands.publish_views: ("--train-year", "--test-year"),
    Commands.encode_zones: ("--train-year",),
    Commands.train: (
        "--train-year",
        "--test-year",
        "--model",
        "--no-tuning",
        "--saved-codes",
        *_MODEL_OPTIONS,
    ),
    Commands.evaluate: ("--train-year", "--test-year", "--model"),
    Commands.score: ("--model",),
    Commands.score_points: ("--requests", "--files", "--model"),
    Commands.sql: ("statement",),
    Commands.stream: ("stream", "--every", "--grid", "--model"),
    Commands.query: ("query",),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="spokeline", description="Bike-share trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, grid=None)
        subparser.add_argument(
            "--store",
            required=True,
            metavar="FOLDER",
            help="where the jobs keep their outputs",
        )
        subparser.add_argument(
            "--database", help="the catalog database of the store's tables"
        )
        subparser.add_argument(
            "--data", metavar="FOLDER", help="the landed Parquet tables"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If an input is missing or invalid, exit with a one-line message instead of a traceback."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spokeline").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.job(Commands(Store(spark, args.store, args.database), args))
    except (MissingInputError, SchemaError, UnfinishedMergeError) as error:
        raise SystemExit(f"{args.command}: {error}") from None
