"""Evaluation reports for scored DataFrames with ``log_duration`` and ``predicted_log_duration`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokeline.functions.labels import trip_length_bucket
from spokeline.operators.grouping import aggregate
from spokeline.schemas import LABEL_COLUMN, PREDICTION_COLUMN

SEGMENT_DIMENSIONS = (
    "is_member",
    "is_ebike",
    "is_rush_hour",
    "is_holiday",
    "is_raining",
    "origin_h3_r7",
)
SPOT_CHECK_ROWS = 40

ERROR = f"({PREDICTION_COLUMN} - {LABEL_COLUMN})"
ERROR_SECONDS = f"(exp({PREDICTION_COLUMN}) - exp({LABEL_COLUMN}))"
MAE = f"avg(abs({ERROR}))"
MSE = f"avg({ERROR} * {ERROR})"
MAPE = f"100 * avg(abs({ERROR_SECONDS}) / exp({LABEL_COLUMN}))"
# Merging partial variances of a constant column can give a tiny floating-point error instead of zero.
LABEL_VARIANCE = (
    f"if(min({LABEL_COLUMN}) = max({LABEL_COLUMN}), 0D, var_pop({LABEL_COLUMN}))"
)
R2_SCORE = f"1 - try_divide({MSE}, {LABEL_VARIANCE})"
# With zero bias the error variance equals the MSE, so cap it to keep rounding from pushing it higher.
EXPLAINED_VARIANCE = f"1 - try_divide(least(var_pop({ERROR}), {MSE}), {LABEL_VARIANCE})"


def constant_baseline_mae(prediction: float) -> str:
    """Return a SQL expression for the MAE of a constant prediction, the baseline a model must beat."""
    return f"avg(abs({LABEL_COLUMN} - {prediction}D))"


def log_metrics(scored: DataFrame) -> DataFrame:
    """Compute standard regression metrics in log seconds. The median is approximate, with rank error up to 0.0001."""
    squared_log_error = (
        f"avg(pow(log1p({PREDICTION_COLUMN}) - log1p({LABEL_COLUMN}), 2))"
    )
    return scored.selectExpr(
        "count(*) AS test_rows",
        f"{LABEL_VARIANCE} AS label_variance",
        f"{MAE} AS mean_absolute_error",
        f"{MSE} AS mean_squared_error",
        f"if(min({PREDICTION_COLUMN}) > -1, {squared_log_error}, NULL) AS mean_squared_log_error",
        f"percentile_approx(abs({ERROR}), 0.5, 10000) AS median_absolute_error",
        f"{R2_SCORE} AS r2_score",
        f"{EXPLAINED_VARIANCE} AS explained_variance",
    )


def original_scale_metrics(scored: DataFrame) -> DataFrame:
    """Compute MAPE on actual durations, plus log-scale metrics. ``r_squared`` is explained variance, so it ignores bias."""
    return scored.selectExpr(
        "count(*) AS test_rows",
        f"{LABEL_VARIANCE} AS label_variance",
        f"sqrt({MSE}) AS rmse_log",
        f"{MAE} AS mae_log",
        f"{MAPE} AS mape_pct",
        f"{EXPLAINED_VARIANCE} AS r_squared",
    )


def errors_by_trip_length(scored: DataFrame) -> DataFrame:
    """Compare mean actual and predicted minutes by actual trip length. A negative error means underprediction."""
    return aggregate(
        scored.withColumn("trip_length_bucket", trip_length_bucket(LABEL_COLUMN)),
        ["trip_length_bucket"],
        "count(*) AS num_trips",
        f"round(avg(exp({LABEL_COLUMN}) / 60), 2) AS avg_actual_minutes",
        f"round(avg(exp({PREDICTION_COLUMN}) / 60), 2) AS avg_predicted_minutes",
        f"round(avg({ERROR_SECONDS} / 60), 2) AS avg_error_minutes",
        f"{MAE} AS mae_log",
    )


def compute_errors_by_segment(
    scored: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Compute MAE and bias for each value of each column in ``dimensions``, in a single pass."""
    segments_df = scored.selectExpr(
        LABEL_COLUMN,
        PREDICTION_COLUMN,
        *(f"string({name}) AS {name}" for name in dimensions),
    )
    return aggregate(
        segments_df.unpivot(
            [LABEL_COLUMN, PREDICTION_COLUMN], list(dimensions), "dimension", "segment"
        ),
        ["dimension", "segment"],
        "count(*) AS num_trips",
        f"avg({LABEL_COLUMN}) AS mean_log_duration",
        f"{MAE} AS mae",
        f"avg({ERROR}) AS bias",
    )


def spot_check(scored: DataFrame, rows: int = SPOT_CHECK_ROWS) -> DataFrame:
    """Return the first ``rows`` predictions by ``ride_id`` alongside the actual durations, in readable units."""
    sort_cols = ("ride_id", LABEL_COLUMN, PREDICTION_COLUMN)
    return (
        scored.select(*sort_cols)
        .orderBy(*sort_cols)
        .limit(rows)
        .selectExpr(
            f"bigint(row_number() OVER (ORDER BY {', '.join(sort_cols)})) AS row_no",
            "ride_id",
            f"round({LABEL_COLUMN}, 4) AS actual_log",
            f"round({PREDICTION_COLUMN}, 4) AS predicted_log",
            f"round(exp({LABEL_COLUMN}), 1) AS actual_seconds",
            f"round(exp({PREDICTION_COLUMN}), 1) AS predicted_seconds",
            f"round(exp({LABEL_COLUMN}) / 60, 2) AS actual_minutes",
            f"round(exp({PREDICTION_COLUMN}) / 60, 2) AS predicted_minutes",
            f"round({ERROR_SECONDS} / 60, 2) AS error_minutes",
            f"round(100 * abs({ERROR_SECONDS}) / exp({LABEL_COLUMN}), 2) AS abs_pct_error",
        )
    )
