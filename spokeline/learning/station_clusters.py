"""K-means clustering of stations by time of use, to identify types such as residential, office and leisure."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spokeline.execution import materialize
from spokeline.functions.clock import HOUR_BUCKETS, hour_bucket, is_weekend
from spokeline.operators.grouping import aggregate

CLUSTERS = 4

_TIME_SLOT_CONDITIONS = [
    f"{day_filter} AND bucket = '{bucket}'"
    for day_filter in ("NOT weekend", "weekend")
    for bucket in HOUR_BUCKETS
]
_MAX_ATTEMPTS = 20


def build_usage_profiles(trips_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return each station's ``departures`` and their shares across the four hour buckets, weekdays then weekends."""
    starts_df = trips_df.selectExpr(
        "start_station_id AS short_name", "started_at"
    ).dropna()
    departures_df = starts_df.withColumns(
        {"weekend": is_weekend("started_at"), "bucket": hour_bucket("hour(started_at)")}
    )
    share_exprs = ", ".join(
        f"count_if({condition}) / count(*)" for condition in _TIME_SLOT_CONDITIONS
    )
    profiles_df = aggregate(
        departures_df,
        ["short_name"],
        "count(*) AS departures",
        f"array({share_exprs}) AS profile",
    )
    return profiles_df.join(stations_df, "short_name", "left_semi")


def _assign_clusters(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Add ``cluster_id``. To avoid empty clusters, fit on distinct profiles and retry with a new seed if one occurs."""
    distinct_df = materialize(profiles_df.groupBy("profile").count())
    num_clusters = min(num_clusters, distinct_df.count())
    if num_clusters < 2:
        return profiles_df.withColumn("cluster_id", lit(0))
    vector = array_to_vector(col("profile"))
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster_id",
        initMode="random",
        maxIter=500,
        tol=1e-6,
    )
    for seed in range(_MAX_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(distinct_df.withColumn("features", vector))
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(profiles_df.withColumn("features", vector)).drop(
                "features"
            )
    raise RuntimeError(
        f"k-means left a group empty in each of {_MAX_ATTEMPTS} attempts"
    )


def cluster_stations(profiles_df: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Add each station's k-means ``cluster_id`` and its Euclidean distance from the cluster centroid."""
    clustered_df = _assign_clusters(materialize(profiles_df), num_clusters)
    slots = range(len(_TIME_SLOT_CONDITIONS))
    centroids_df = aggregate(
        clustered_df,
        ["cluster_id"],
        *(f"avg(profile[{slot}]) AS centre_{slot}" for slot in slots),
    )
    squared_distance = " + ".join(
        f"pow(profile[{slot}] - centre_{slot}, 2)" for slot in slots
    )
    return clustered_df.join(centroids_df, "cluster_id").selectExpr(
        *profiles_df.columns,
        "bigint(cluster_id) AS cluster_id",
        f"sqrt({squared_distance}) AS centre_distance",
    )
