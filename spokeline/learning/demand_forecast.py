"""Forecast hourly departures per district from calendar and weather features.

Most districts have no departures in most hours, so the model has two stages that each pool many counts. A
Poisson regression predicts citywide departures per hour, which are then allocated to districts by their
historical share of that time slot (hour of day on a working or non-working day).
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from spokeline.execution import materialize
from spokeline.operators.datasets import TEST_YEAR, TRAIN_YEAR
from spokeline.operators.grouping import aggregate

# Pseudo-count that smooths a district's share of a time slot towards its overall share.
PRIOR_DEPARTURES = 200

_REGRESSOR_EXPRS = {
    "warmth": "coalesce(temperature_2m, 0) / 10",
    "warmth_squared": "pow(coalesce(temperature_2m, 0) / 10, 2)",
    "no_temperature": "double(temperature_2m IS NULL)",
    "wetness": "log1p(greatest(precipitation_mm, 0))",
    "any_rain": "double((precipitation_mm > 0) IS TRUE)",
    "season_sine": "sin(2 * pi() * dayofyear(date(datetime)) / 365)",
    "season_cosine": "cos(2 * pi() * dayofyear(date(datetime)) / 365)",
}


def _forecast_city_demand(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    def build_city_features(demand: DataFrame) -> DataFrame:
        group_keys = ["datetime", "slot", "temperature_2m", "precipitation_mm"]
        hourly_df = aggregate(demand, group_keys, "sum(departures) AS label")
        return hourly_df.withColumns(
            {name: F.expr(expr) for name, expr in _REGRESSOR_EXPRS.items()}
        )

    train_features = materialize(build_city_features(train_df))
    if train_features.filter("label > 0").isEmpty():
        return build_city_features(test_df).selectExpr("datetime", "0D AS prediction")
    stages = [
        OneHotEncoder(inputCol="slot", outputCol="slots", handleInvalid="keep"),
        VectorAssembler(inputCols=["slots", *_REGRESSOR_EXPRS], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", regParam=1e-3, tol=1e-3),
    ]
    return (
        Pipeline(stages=stages)
        .fit(train_features)
        .transform(build_city_features(test_df))
        .select("datetime", "prediction")
    )


def forecast_departures(
    demand: DataFrame, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR
) -> DataFrame:
    """Forecast hourly departures per district for the test year, with each district's training mean as a baseline."""
    slot_expr = (
        "hour(datetime) + if(is_holiday OR weekday(datetime) >= 5, 24, 0) AS slot"
    )
    demand = materialize(demand.selectExpr("*", slot_expr))
    train_df, test_df = (
        demand.filter(f"year(datetime) = {year}") for year in (train_year, test_year)
    )

    counts = aggregate(
        train_df, ["zone", "slot"], "sum(departures) AS in_slot", "count(*) AS hours"
    )
    total_departures = train_df.selectExpr("sum(departures)").scalar()
    zone_stats = aggregate(
        counts,
        ["zone"],
        "sum(in_slot) AS in_zone",
        "sum(in_slot) / sum(hours) AS baseline_departures",
    )
    zone_stats = zone_stats.withColumn(
        "usual_share", try_divide("in_zone", total_departures)
    )
    slot_stats = counts.selectExpr(
        "zone", "slot", "in_slot", "sum(in_slot) OVER (PARTITION BY slot) AS in_city"
    )
    share_expr = f"(coalesce(in_slot, 0) + {PRIOR_DEPARTURES} * usual_share) / (coalesce(in_city, 0) + {PRIOR_DEPARTURES})"
    return (
        test_df.join(_forecast_city_demand(train_df, test_df), "datetime")
        .join(zone_stats, "zone", "left")
        .join(slot_stats, ["zone", "slot"], "left")
        .withColumn(
            "predicted_departures", F.expr(f"coalesce(prediction * {share_expr}, 0)")
        )
        .select(
            "zone",
            "datetime",
            "departures",
            "baseline_departures",
            "predicted_departures",
        )
    )
