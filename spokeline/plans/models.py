"""Tuning, training and evaluation. Training is deterministic, so every query here uses the same final model."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spokeline.execution import checkpoint, materialize, run_concurrently
from spokeline.functions.clock import month_range
from spokeline.jobs import training
from spokeline.jobs.features import build_landed_features
from spokeline.learning import baselines, evaluation
from spokeline.learning.boosting import BoostingParams
from spokeline.operators.datasets import select_model_inputs, split_by_year
from spokeline.operators.deliveries import union_batches
from spokeline.plans.datasets import stratified_tuning_sample
from spokeline.schemas import LABEL_COLUMN, PREDICTION_COLUMN
from spokeline.sources.landed import Landed
from spokeline.storage.store import Store

REGULARIZED_PARAMS = BoostingParams(l1_reg=2.0, l2_reg=5.0)
COMPARED_MODELS = {
    "deep": BoostingParams(
        learn_rate=0.2, max_tree_depth=8, max_trees=30, min_progress=None
    ),
    "shallow": replace(
        REGULARIZED_PARAMS,
        learn_rate=0.01,
        max_tree_depth=3,
        max_trees=20,
        min_progress=None,
    ),
}


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_by_year(build_landed_features(Landed(spark, data_dir)))


def _train_and_predict(
    store: Store, data_dir: str, params: BoostingParams = BoostingParams()
) -> DataFrame:
    train_df, test_df = _load_train_test(store.spark, data_dir)
    return training.train(store, train_df, params).predict(test_df)


def _run_evaluation(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    store = Store.scratch(spark)
    return training.publish_evaluation(
        store, report, _train_and_predict(store, data_dir)
    )


def tune_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten trials of learning rate, depth and regularization on the tuning sample and return their errors."""
    return training.tune(
        Store.scratch(spark), stratified_tuning_sample(spark, data_dir)
    )


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best saved tuning trials, with their hyperparameters flattened into columns."""
    store = Store.scratch(spark)
    training.tune(store, stratified_tuning_sample(spark, data_dir))
    return training.publish_best_trials(store)


def train_duration_model(
    spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Train, save and reload the final model, then predict every trip in the test year."""
    return _train_and_predict(Store.scratch(spark), data_dir, params).select(
        "ride_id", LABEL_COLUMN, PREDICTION_COLUMN
    )


def train_regularized_model(
    spark: SparkSession, data_dir: str, params: BoostingParams = REGULARIZED_PARAMS
) -> DataFrame:
    """Train a model with L1 and L2 regularization and return its leaves with the test MAE after each tree."""
    train_df, test_df = _load_train_test(spark, data_dir)
    model = training.train(Store.scratch(spark), train_df, params)
    test_df = checkpoint(select_model_inputs(test_df))
    learning_curve_df = model.learning_curve(test_df).withColumnRenamed(
        "mae", "test_mae"
    )
    baseline_mae = test_df.selectExpr(
        evaluation.constant_baseline_mae(model.train_mean)
    ).scalar()
    return (
        model.leaves()
        .join(learning_curve_df, "tree_id", "left")
        .withColumn("baseline_mae", baseline_mae)
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features, then tune, train, save and evaluate a model, and return a one-row summary."""
    return training.train_and_evaluate(
        Store.scratch(spark), build_landed_features(Landed(spark, data_dir))
    )


def compare_saved_models(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str, BoostingParams] = COMPARED_MODELS,
) -> DataFrame:
    """Train and save each named model configuration, then reload and evaluate it on the train and test years."""
    store = Store.scratch(spark)
    features_df = materialize(
        select_model_inputs(
            build_landed_features(Landed(spark, data_dir)), "ride_id", "started_at"
        )
    )
    train_df, _ = split_by_year(features_df)
    zone_codes = training.save_zone_codes(store, train_df)

    def train_then_evaluate(name: str) -> DataFrame:
        training.train(store, train_df, models[name], name, zone_codes, is_stored=True)
        return training.evaluate(store, features_df, name)

    return union_batches(
        run_concurrently(
            spark, *(lambda name=name: train_then_evaluate(name) for name in models)
        )
    )


def evaluate_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's standard regression metrics on the test year, in log seconds."""
    return _run_evaluation(spark, data_dir, "log_metrics")


def evaluate_original_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's test error as a percentage of actual duration, along with its log-scale errors."""
    return _run_evaluation(spark, data_dir, "original_scale_metrics")


def evaluate_by_trip_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final model's over- and underprediction by trip length."""
    return _run_evaluation(spark, data_dir, "errors_by_trip_length")


def prediction_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 40 test predictions with their actual durations, in seconds and minutes."""
    return _run_evaluation(spark, data_dir, "prediction_spot_check")


def model_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final model's error and bias by rider type, bike type, rush hour, holiday, rain and district."""
    return evaluation.compute_errors_by_segment(
        _train_and_predict(Store.scratch(spark), data_dir)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split count and gain for each of the saved final model's 19 features."""
    store, (train_df, _) = Store.scratch(spark), _load_train_test(spark, data_dir)
    return training.publish_importance(store, training.train(store, train_df))


def route_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error of a baseline that predicts each route's training mean, by trip length and overall."""
    return baselines.evaluate_route_baseline(*_load_train_test(spark, data_dir))


def linear_duration_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of log duration to estimate the effects of distance, bike type, rider type and weather."""
    return baselines.fit_linear_baseline(*_load_train_test(spark, data_dir))


def monthly_model_backtest(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2026-01",
    last_month: str = "2026-03",
) -> DataFrame:
    """Backtest monthly retraining with an expanding window, predicting each month from all earlier months."""
    return baselines.run_monthly_backtest(
        build_landed_features(Landed(spark, data_dir)),
        month_range(first_month, last_month),
    )
