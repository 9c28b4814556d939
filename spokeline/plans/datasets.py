"""Queries for training and test datasets and feature quality checks."""

from pyspark.sql import DataFrame, SparkSession

from spokeline.analytics import feature_quality
from spokeline.execution import materialize
from spokeline.jobs import training
from spokeline.jobs.features import (
    builder_from_landed,
    build_landed_features,
    list_source_months,
)
from spokeline.jobs.views import publish_training_views
from spokeline.operators import datasets
from spokeline.operators.deliveries import union_batches
from spokeline.operators.holidays import filter_federal_holidays, build_holiday_calendar
from spokeline.plans.features import trip_zone_pairs
from spokeline.schemas import CATEGORICAL_FEATURES, FEATURE_TABLE, LABEL_COLUMN
from spokeline.sources.landed import Landed
from spokeline.storage.store import Store


def split_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the training year and the test year as views, and summarise each."""
    training.publish_datasets(build_landed_features(Landed(spark, data_dir)))
    return union_batches(
        spark.table(f"{split}_features").selectExpr(
            f"'{split}' AS split",
            "count(*) AS feature_rows",
            "min(started_at) AS first_start",
            "max(started_at) AS last_start",
            "avg(log_duration) AS mean_log_duration",
        )
        for split in ("train", "test")
    )


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the train and test splits as views, and return the label and 19 model features for both."""
    features = build_landed_features(Landed(spark, data_dir))
    training.publish_datasets(features)
    return datasets.select_model_inputs(
        datasets.with_split(features), "split", "ride_id"
    )


def stratified_tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% training sample, stratified by month, day, hour, bike type and rider type."""
    train_df, _ = datasets.split_by_year(build_landed_features(Landed(spark, data_dir)))
    return training.create_tuning_sample(train_df)


def sample_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of the tuning sample across its strata."""
    return training.publish_sample_distribution(
        Store.scratch(spark), stratified_tuning_sample(spark, data_dir)
    )


def publish_lasting_views(
    spark: SparkSession, data_dir: str, later_from: str = "2025-07"
) -> DataFrame:
    """Return the row count and mean label of the six training views before and after loading later months.

    The second set of statistics is read from a new session.
    """
    store = Store.scratch(spark)
    landing = Landed(spark, data_dir)
    table = store.table(FEATURE_TABLE)
    builder = builder_from_landed(landing).materialized()
    trips = landing["trips"]
    table.overwrite(builder.features(trips.filter(trips["source_month"] < later_from)))
    view_names = publish_training_views(store)

    def summarize_views(view_store: Store, stage: str) -> DataFrame:
        views = {
            name: view_store.spark.sql(f"SELECT * FROM {view_store.database}.{name}")
            for name in view_names
        }
        return materialize(
            union_batches(
                view.selectExpr(
                    f"'{stage}' AS stage",
                    f"'{name}' AS view_name",
                    "count(*) AS row_count",
                    f"avg({LABEL_COLUMN if LABEL_COLUMN in view.columns else 'double(NULL)'}) AS mean_log_duration",
                )
                for name, view in views.items()
            )
        )

    stats_before = summarize_views(store, "before")
    later_trips = trips.filter(trips["source_month"] >= later_from)
    table.replace_months(builder.features(later_trips), list_source_months(later_trips))
    return stats_before.union(
        summarize_views(Store.open(spark.newSession(), store.root.path), "after")
    )


def encode_zone_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved category code of each origin and destination zone, with its row count per split."""
    features = datasets.with_split(build_landed_features(Landed(spark, data_dir)))
    features = materialize(
        features.select("split", LABEL_COLUMN, *CATEGORICAL_FEATURES)
    )
    return training.save_zone_codes(
        Store.scratch(spark), features.filter("split = 'train'")
    ).usage(features)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations for three potentially redundant feature pairs."""
    return feature_quality.compute_correlations(
        build_landed_features(Landed(spark, data_dir))
    )


def zone_sparsity_by_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which zone resolutions and zone pairs are too sparse or too coarse for training."""
    return feature_quality.compute_sparsity(
        datasets.with_split(build_landed_features(Landed(spark, data_dir)))
    )


def od_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone pairs with colliding hash codes, which the model cannot distinguish by that feature."""
    return feature_quality.find_hash_collisions(trip_zone_pairs(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the label and each continuous feature between the training and test years."""
    return feature_quality.compute_drift(
        datasets.with_split(build_landed_features(Landed(spark, data_dir)))
    )


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in the holiday and weather features of actual trips."""
    landing = Landed(spark, data_dir)
    return feature_quality.compute_serving_skew(
        build_landed_features(landing, "start_station_id"),
        landing["stations"],
        landing["weather_hours"],
        filter_federal_holidays(build_holiday_calendar(landing["holiday_rules"])),
    )
