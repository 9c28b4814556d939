"""Predict the duration of planned trips. An invalid request or forecast never fails the batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from spokeline.execution import checkpoint, materialize, run_concurrently
from spokeline.learning.duration_model import DurationModel
from spokeline.operators import requests as request_steps
from spokeline.operators.holidays import (
    build_covering_calendar,
    filter_federal_holidays,
)
from spokeline.operators.zones import Grid, with_city_cells
from spokeline.schemas import PREDICTION_COLUMN
from spokeline.sources.documents import get_invalid_documents
from spokeline.sources.weather import forecast_hours, parse_forecasts
from spokeline.storage.store import Store, compute_load_id


def read_forecasts(store: Store, raw_forecasts: DataFrame) -> DataFrame:
    """Parse and checkpoint forecast documents, quarantining invalid ones with their rejection reason."""
    parsed, load_id = run_concurrently(
        store.spark,
        lambda: checkpoint(parse_forecasts(raw_forecasts)),
        lambda: compute_load_id(raw_forecasts, "forecast_id"),
    )
    store.set_aside("forecasts", get_invalid_documents(parsed), load_id)
    return parsed


@dataclass(frozen=True)
class RequestDesk:
    """Scores requests using lookup tables reused across batches: station names, parsed forecasts and holidays."""

    store: Store
    places: DataFrame
    forecasts: DataFrame
    holidays: DataFrame

    @classmethod
    def prepare(
        cls,
        store: Store,
        stations: DataFrame,
        forecasts: DataFrame,
        holidays: DataFrame,
        grid: Grid = with_city_cells,
    ) -> "RequestDesk":
        """Materialize the lookups, keeping only federal holidays. ``grid`` must match the one used in training."""
        lookups = run_concurrently(
            store.spark,
            lambda: materialize(request_steps.build_station_lookup(stations, grid)),
            lambda: read_forecasts(store, forecasts),
            lambda: materialize(filter_federal_holidays(holidays)),
        )
        return cls(store, *lookups)

    def features(self, requests: DataFrame, load: str | None = None) -> DataFrame:
        """Build model features for valid requests, and quarantine invalid ones with their rejection reason."""
        validated, load = run_concurrently(
            self.store.spark,
            lambda: materialize(request_steps.validate_requests(requests, self.places)),
            lambda: load or compute_load_id(requests, "request_id"),
        )
        self.store.set_aside(
            "requests", request_steps.get_invalid_requests(validated), load
        )
        valid = request_steps.get_valid_requests(validated)
        used_forecasts = self.forecasts.join(
            valid.select("forecast_id").distinct(), "forecast_id", "left_semi"
        )
        return request_steps.request_features(
            valid, forecast_hours(used_forecasts), self.holidays
        )

    def answers(
        self, requests: DataFrame, model: DurationModel, load: str | None = None
    ) -> DataFrame:
        """Return the predicted duration in minutes, the distance and the weather for each valid request."""
        return request_steps.answers(model.predict(self.features(requests, load)))


def score_requests(
    scorer: RequestDesk, requests: DataFrame, model_path: str
) -> DataFrame:
    """Score a batch of requests with a saved model and publish the predictions as ``request_answers``."""
    model = DurationModel.load(scorer.store.spark, model_path)
    return scorer.store.publish("request_answers", scorer.answers(requests, model))


def score_points(
    store: Store,
    requests: DataFrame,
    forecasts: DataFrame,
    holiday_rules: DataFrame,
    model_path: str,
    grid: Grid = with_city_cells,
) -> DataFrame:
    """Predict trip durations between arbitrary coordinates in any year, and publish them as ``point_answers``.

    ``requests`` must match ``schemas.POINT_REQUEST_SCHEMA``; no station is required. Each output row contains the
    19 features and ``predicted_seconds``. Requests missing either position or the time are quarantined with their
    rejection reason.
    """
    model, validated, parsed_forecasts, load_id = run_concurrently(
        store.spark,
        lambda: DurationModel.load(store.spark, model_path),
        lambda: materialize(request_steps.validate_point_requests(requests)),
        lambda: read_forecasts(store, forecasts),
        lambda: compute_load_id(requests, "request_id"),
    )
    store.set_aside("point_requests", validated.filter("reason IS NOT NULL"), load_id)
    routes = materialize(
        request_steps.with_endpoint_cells(
            validated.filter("reason IS NULL").drop("reason"), grid
        )
    )
    holidays = filter_federal_holidays(
        build_covering_calendar(holiday_rules, routes, "selected_time")
    )
    scored = model.predict(
        request_steps.request_features(
            routes, forecast_hours(parsed_forecasts), holidays
        )
    )
    seconds_expr = f"exp({PREDICTION_COLUMN}) AS predicted_seconds"
    return store.publish(
        "point_answers",
        scored.selectExpr(f"* EXCEPT ({PREDICTION_COLUMN})", seconds_expr),
    )
