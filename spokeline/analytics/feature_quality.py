"""Feature quality checks: collinearity, sparsity, hash collisions, drift and training-serving skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, posexplode

from spokeline.execution import checkpoint, materialize
from spokeline.functions.geo import od_encoded
from spokeline.operators.grouping import (
    aggregate,
    fill_missing_keys,
    log_bucket,
    with_prefix_sums,
)
from spokeline.operators.holidays import flag_holidays
from spokeline.operators.nearest import find_nearest_sites
from spokeline.operators.weather import attach_weather_as_of
from spokeline.schemas import LABEL_COLUMN, WEATHER_FEATURES

CORRELATION_PAIRS = {
    "corr_actual_vs_apparent": ("actual_temp", "apparent_temp"),
    "corr_snowfall_vs_snow_depth": ("snowfall", "snow_depth"),
    "corr_euclidean_vs_manhattan": ("euclidean_dist_m", "manhattan_dist_m"),
}
ZONE_FEATURES = (
    *(
        f"{endpoint}_h3_r{resolution}"
        for endpoint in ("origin", "dest")
        for resolution in (7, 8, 9)
    ),
    "od_pair_r8",
    "od_pair_r9",
)
CONTINUOUS_FEATURES = (
    LABEL_COLUMN,
    "euclidean_dist_m",
    "dist_ratio",
    *WEATHER_FEATURES,
)
SERVING_SKEW_FEATURES = ("is_holiday", *WEATHER_FEATURES)

_SPLITS = ("train", "test")
_SPLIT_COUNTS = tuple(f"count_if(split = '{split}') AS {split}" for split in _SPLITS)


def compute_correlations(
    features: DataFrame, pairs: Mapping[str, tuple[str, str]] = CORRELATION_PAIRS
) -> DataFrame:
    """Return one row with each named pair's Pearson correlation. A constant column yields null instead of an error."""
    return features.selectExpr(
        *(
            f"if(min({x}) < max({x}) AND min({y}) < max({y}),"
            f" try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL) AS {name}"
            for name, (x, y) in pairs.items()
        )
    )


def compute_sparsity(
    train_test_df: DataFrame, columns: Sequence[str] = ZONE_FEATURES
) -> DataFrame:
    """Summarize each column's training cardinality and rows per value, and count test rows with unseen values."""
    feature_values = train_test_df.unpivot("split", list(columns), "feature", "value")
    # n rows produce fewer than sqrt(2n) distinct counts, which bounds the aggregation state of this exact median.
    summary = aggregate(
        aggregate(feature_values, ["feature", "value"], *_SPLIT_COUNTS),
        ["feature"],
        "count_if(train > 0) AS train_values",
        "count_if(train = 1) AS single_values",
        "median(nullif(train, 0)) AS median_rows",
        "nullif(max(train), 0) AS max_rows",
        "sum(if(train = 0, test, 0)) AS unseen_test_rows",
    )
    return fill_missing_keys(summary, "feature", columns).fillna(
        0, ["train_values", "single_values", "unseen_test_rows"]
    )


def find_hash_collisions(zoned_trips: DataFrame) -> DataFrame:
    """Return hash codes shared by multiple zone pairs. Each hash bucket holds about a millionth of the pairs."""
    pair_counts = aggregate(zoned_trips, ["od_pair_r9"], "count(*) AS trips")
    hash_buckets = aggregate(
        pair_counts,
        [od_encoded("od_pair_r9").cast("long").alias("od_code")],
        "count(*) AS pair_count",
        "sort_array(collect_list(od_pair_r9)) AS pairs",
        "sum(trips) AS trips",
    )
    return hash_buckets.filter("pair_count > 1")


def compute_drift(
    train_test_df: DataFrame, columns: Sequence[str] = CONTINUOUS_FEATURES
) -> DataFrame:
    """Compute each column's mean and standard deviation per split, and the Kolmogorov-Smirnov distance between splits.

    The distance is exact for values rounded to 6 decimal places. The input is scanned once to count each
    distinct value; all statistics are derived from those counts.
    """
    feature_values = train_test_df.select(
        "split", posexplode(array(*columns)).alias("feature_no", "value")
    )
    value_counts = checkpoint(
        aggregate(feature_values, ["feature_no", "value"], *_SPLIT_COUNTS)
    )
    totals = materialize(
        aggregate(
            value_counts,
            ["feature_no"],
            *(f"sum({split}) AS {split}_rows" for split in _SPLITS),
            *(
                f"try_divide(sum({split} * value), sum({split})) AS {split}_mean"
                for split in _SPLITS
            ),
        )
    )
    moments = aggregate(
        value_counts.join(totals, "feature_no"),
        ["feature_no", "train_mean", "test_mean"],
        *(
            f"sqrt(try_divide(sum({split} * pow(value - {split}_mean, 2)), sum({split}))) AS {split}_stddev"
            for split in _SPLITS
        ),
    )

    rounded_counts = value_counts.withColumn("value", F.round("value", 6)).withColumn(
        "band", log_bucket("value")
    )
    histogram = aggregate(
        rounded_counts,
        ["feature_no", "band", "value"],
        *(f"sum({split}) AS {split}" for split in _SPLITS),
    )
    cumulative_counts = with_prefix_sums(
        histogram, ["feature_no"], ["band", "value"], *_SPLITS
    ).join(totals, "feature_no")
    cdf_diff_expr = "try_divide(train_before + train, train_rows) - try_divide(test_before + test, test_rows)"
    ks_distances = aggregate(
        cumulative_counts, ["feature_no"], f"max(abs({cdf_diff_expr})) AS ks_distance"
    )

    summary = moments.join(ks_distances, "feature_no").withColumn(
        "feature", lit(list(columns))[col("feature_no")]
    )
    return fill_missing_keys(summary.drop("feature_no"), "feature", columns)


def compute_serving_skew(
    features: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    serving_holidays: DataFrame,
) -> DataFrame:
    """Measure training-serving skew by recomputing the features of historical trips with the serving logic.

    Serving uses one location's weather over the last day and its own holiday calendar, whereas training uses the
    citywide mean with full history. ``features`` must include ``start_station_id``; the weather site nearest
    that station is used as a proxy for the forecast.
    """
    sites = aggregate(
        readings,
        ["location"],
        "min_by(lat, datetime) AS lat",
        "min_by(lon, datetime) AS lon",
    )
    nearest_sites = materialize(
        find_nearest_sites(stations, "short_name", sites, "location").toDF(
            "start_station_id", "location"
        )
    )
    training_features = features.selectExpr(
        "start_station_id",
        "started_at",
        *(f"double({name}) AS trained_{name}" for name in SERVING_SKEW_FEATURES),
    )
    serving_features = attach_weather_as_of(
        training_features.join(nearest_sites, "start_station_id"),
        readings,
        "location",
        "started_at",
    )
    differences = flag_holidays(
        serving_features, serving_holidays, "started_at"
    ).selectExpr(
        *(
            f"double({name}) - trained_{name} AS {name}"
            for name in SERVING_SKEW_FEATURES
        )
    )
    thresholded_differences = differences.unpivot(
        [], list(SERVING_SKEW_FEATURES), "feature", "difference"
    ).withColumn("difference", expr("if(abs(difference) <= 1e-6, 0, difference)"))
    summary = aggregate(
        thresholded_differences,
        ["feature"],
        "count(difference) AS compared",
        "count_if(difference != 0) AS differing",
        "avg(difference) AS mean_difference",
        "avg(abs(difference)) AS mean_abs_difference",
        "max(abs(difference)) AS max_abs_difference",
    )
    return fill_missing_keys(summary, "feature", SERVING_SKEW_FEATURES).fillna(
        0, ["compared", "differing"]
    )
