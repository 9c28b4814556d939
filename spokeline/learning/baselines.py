"""Simple predictors of trip duration, as yardsticks for the boosted trees, and a backtest of retraining."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, lit, ln

from spokeline.execution import checkpoint, materialize, run_concurrently
from spokeline.functions.labels import (
    LONGEST_TRIP_BUCKET,
    TRIP_LENGTH_BUCKETS,
    trip_length_bucket,
)
from spokeline.learning import evaluation
from spokeline.learning.boosting import BoostingParams
from spokeline.learning.duration_model import DurationModel
from spokeline.operators.deliveries import union_batches
from spokeline.operators.grouping import (
    aggregate,
    exact_median,
    skew_join,
    fill_missing_keys,
)
from spokeline.schemas import LABEL_COLUMN, MODEL_FEATURES, PREDICTION_COLUMN

ROUTE_KEYS = ["origin_h3_r8", "dest_h3_r8", "is_ebike"]
LINEAR_TERMS = (
    "log_distance",
    "is_ebike",
    "is_member",
    "is_weekend",
    "is_rush_hour",
    "actual_temp",
    "precipitation_mm",
    "windspeed",
)


def predict_route_average(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Predict the training mean of the same zones and bike type, or the overall mean for a new route."""
    routes = materialize(
        aggregate(
            train,
            ROUTE_KEYS,
            f"sum({LABEL_COLUMN}) AS route_sum",
            "count(*) AS route_rows",
        )
    )
    overall = routes.selectExpr("sum(route_sum) / sum(route_rows)").scalar()
    predicted = coalesce(expr("route_sum / route_rows"), overall)
    matched = skew_join(rows, routes, ROUTE_KEYS, "route_rows", "left")
    return matched.withColumn(PREDICTION_COLUMN, predicted).drop(
        "route_sum", "route_rows"
    )


def evaluate_route_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Errors of :func:`predict_route_average` per trip-length bucket and for ``all`` trips."""
    scored = checkpoint(
        predict_route_average(train, test.select(*ROUTE_KEYS, LABEL_COLUMN)).select(
            LABEL_COLUMN, PREDICTION_COLUMN
        )
    )
    buckets = array(trip_length_bucket(LABEL_COLUMN), lit("all"))
    grouped = scored.select("*", explode(buckets).alias("trip_length_bucket"))
    metrics = aggregate(
        grouped,
        ["trip_length_bucket"],
        "count(*) AS num_trips",
        f"{evaluation.MAE} AS mae_log",
        f"sqrt({evaluation.MSE}) AS rmse_log",
        f"{evaluation.MAPE} AS mape_pct",
        f"avg({evaluation.ERROR_SECONDS} / 60) AS avg_error_minutes",
        f"{evaluation.R2_SCORE} AS r2_score",
        f"{evaluation.EXPLAINED_VARIANCE} AS explained_variance",
    )
    misses = grouped.selectExpr(
        "trip_length_bucket", f"abs({evaluation.ERROR}) AS miss"
    ).dropna()
    summary = metrics.join(
        exact_median(misses, ["trip_length_bucket"], "miss"),
        "trip_length_bucket",
        "left",
    )
    listed = fill_missing_keys(
        summary,
        "trip_length_bucket",
        [*TRIP_LENGTH_BUCKETS, LONGEST_TRIP_BUCKET, "all"],
    )
    return listed.filter("num_trips > 0 OR trip_length_bucket = 'all'").selectExpr(
        "trip_length_bucket",
        "coalesce(num_trips, 0) AS num_trips",
        "mae_log",
        "median AS median_absolute_error",
        "rmse_log",
        "mape_pct",
        "avg_error_minutes",
        "r2_score",
        "explained_variance",
    )


def fit_linear_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Least-squares coefficients of log duration on :data:`LINEAR_TERMS`, with their error on ``test``.

    Round trips are left out of both sets, as they have no log distance.
    """

    def design(rows: DataFrame) -> DataFrame:
        one_way = rows.filter("euclidean_dist_m > 0").withColumn(
            "log_distance", ln("euclidean_dist_m")
        )
        return one_way.selectExpr(
            LABEL_COLUMN, *(f"double({term}) AS {term}" for term in LINEAR_TERMS)
        )

    vectors = checkpoint(design(train)).select(
        LABEL_COLUMN, array_to_vector(array(*LINEAR_TERMS)).alias("features")
    )
    coefficients = dict.fromkeys(["intercept", *LINEAR_TERMS], 0.0)
    if not vectors.isEmpty():
        # The tolerance matters only when terms are collinear and the solver falls back on iterating.
        fit = LinearRegression(
            labelCol=LABEL_COLUMN, solver="normal", tol=1e-14, maxIter=1000
        ).fit(vectors)
        coefficients = dict(
            zip(coefficients, [fit.intercept, *map(float, fit.coefficients)])
        )

    fitted = " + ".join(f"{value}D * {term}" for term, value in coefficients.items())
    pairs = ", ".join(f"'{term}', {value}D" for term, value in coefficients.items())
    error = (
        design(test)
        .withColumn("intercept", lit(1))
        .selectExpr(f"avg(abs({fitted} - {LABEL_COLUMN})) AS test_mae")
    )
    return error.selectExpr(
        f"stack({len(coefficients)}, {pairs}) AS (term, coefficient)", "test_mae"
    )


def run_monthly_backtest(
    features: DataFrame,
    months: Sequence[str],
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """For each month, fit a fresh model on everything before it and measure it on that month alone."""
    rows = materialize(features.selectExpr("started_at", LABEL_COLUMN, *MODEL_FEATURES))

    def test_month(month: str) -> DataFrame:
        start = f"timestamp_ntz '{month}-01'"
        train = rows.filter(f"started_at < {start}")
        test = rows.filter(
            f"started_at >= {start} AND started_at < {start} + INTERVAL 1 MONTH"
        )
        train_rows = train.count()
        sizes = (
            f"'{month}' AS month_label",
            f"{train_rows}L AS train_rows",
            "count(*) AS test_rows",
        )
        if train_rows == 0 or test.isEmpty():
            return test.selectExpr(
                *sizes,
                *(
                    f"double(NULL) AS {name}"
                    for name in ("baseline_mae", "mae", "bias")
                ),
            )
        model = DurationModel.fit_stored(train, params)
        return model.predict(test).selectExpr(
            *sizes,
            f"{evaluation.constant_baseline_mae(model.train_mean)} AS baseline_mae",
            f"{evaluation.MAE} AS mae",
            f"avg({evaluation.ERROR}) AS bias",
        )

    return union_batches(
        run_concurrently(
            rows.sparkSession,
            *(lambda month=month: test_month(month) for month in months),
        )
    )
