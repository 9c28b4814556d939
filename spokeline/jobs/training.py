"""Tune, train, save and evaluate the trip duration model from the feature table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from spokeline.execution import checkpoint, materialize, run_concurrently
from spokeline.learning import evaluation, tuning
from spokeline.learning.boosting import BoostingParams
from spokeline.learning.duration_model import DurationModel
from spokeline.learning.encoding import CategoryCodes
from spokeline.operators.datasets import (
    STRATA_COLUMNS,
    TEST_YEAR,
    TRAIN_YEAR,
    select_model_inputs,
    sample_distribution,
    split_by_year,
    stratified_sample,
    with_split,
)
from spokeline.operators.grouping import aggregate, fill_missing_keys
from spokeline.schemas import LABEL_COLUMN, PREDICTION_COLUMN
from spokeline.storage.store import Store, register_views

MODEL_NAME = "trip_duration"

# Reports on the scored test set: name -> (report function, sort columns).
EVALUATION_REPORTS = {
    "log_metrics": (evaluation.log_metrics, ()),
    "original_scale_metrics": (evaluation.original_scale_metrics, ()),
    "errors_by_trip_length": (
        evaluation.errors_by_trip_length,
        ("avg_actual_minutes",),
    ),
    "prediction_spot_check": (evaluation.spot_check, ("row_no",)),
}


def publish_datasets(
    features: DataFrame, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Register the ``<split>_features`` and ``<split>_input`` views and return the train and test sets."""
    train_df, test_df = split_by_year(features, train_year, test_year)
    register_views(
        {
            "train_features": train_df,
            "test_features": test_df,
            "train_input": select_model_inputs(train_df, "ride_id"),
            "test_input": select_model_inputs(test_df),
        }
    )
    return train_df, test_df


def create_tuning_sample(train: DataFrame) -> DataFrame:
    """Draw a stratified sample and register it, without ``ride_id``, as the ``tuning_sample`` view."""
    sample = stratified_sample(select_model_inputs(train, "ride_id"))
    register_views({"tuning_sample": sample.drop("ride_id")})
    return sample


def publish_sample_distribution(store: Store, sample: DataFrame) -> DataFrame:
    """Publish the sample's distribution across strata, sorted by stratum."""
    return store.publish(
        "drawn_sample_distribution", sample_distribution(sample), *STRATA_COLUMNS
    )


def tune(
    store: Store, sample: DataFrame, candidates: list[BoostingParams] | None = None
) -> DataFrame:
    """Run hyperparameter trials (ten from the default search space unless given) and publish ``tuning_trials``."""
    return store.publish(
        "tuning_trials",
        tuning.run_trials(sample, candidates or tuning.SearchSpace().draw()),
    )


def publish_best_trials(store: Store) -> DataFrame:
    """Publish the top five saved trials, lowest error first."""
    trials = store.report("tuning_trials", made_by="train")
    return store.publish("best_trials", tuning.best_trials(trials), "trial_rank")


def save_zone_codes(store: Store, train_df: DataFrame) -> CategoryCodes:
    """Fit the zone codes, save them separately from the model, and return the reloaded codes for :func:`train`."""
    CategoryCodes.learn(train_df).save((store.root / "zone_codes").path)
    return load_zone_codes(store)


def load_zone_codes(store: Store) -> CategoryCodes:
    """Load the zone codes last saved by :func:`save_zone_codes`."""
    return CategoryCodes.load(store.spark, (store.root / "zone_codes").path)


def train(
    store: Store,
    rows: DataFrame,
    params: BoostingParams = BoostingParams(),
    name: str = MODEL_NAME,
    codes: CategoryCodes | None = None,
    is_stored: bool = False,
) -> DurationModel:
    """Fit and save the model ``name``, then reload it so that evaluation uses the artifact that will be served.

    Set ``is_stored`` if ``rows`` is already materialized in files, to avoid copying it for training.
    """
    path = store.model_path(name)
    fit = DurationModel.fit_stored if is_stored else DurationModel.fit
    fit(rows, params, codes).save(path)
    return load_saved_model(store, name)


def load_saved_model(store: Store, name: str = MODEL_NAME) -> DurationModel:
    """Load the latest model saved in the store under ``name``."""
    return DurationModel.load(store.spark, store.model_path(name))


def publish_evaluation(
    store: Store, name: str, scored_df: DataFrame, prefix: str = ""
) -> DataFrame:
    """Publish one of :data:`EVALUATION_REPORTS`."""
    report_fn, sort_columns = EVALUATION_REPORTS[name]
    return store.publish(prefix + name, report_fn(scored_df), *sort_columns)


def evaluate(
    store: Store,
    features: DataFrame,
    name: str = MODEL_NAME,
    train_year: int = TRAIN_YEAR,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Evaluate a saved model without retraining and return its hyperparameters and error metrics per split.

    The summary is published as ``<name>_evaluation``, and each test set report as ``<name>_<report>``.
    """
    model = load_saved_model(store, name)
    predictions = model.predict(with_split(features, train_year, test_year))
    scored_df = materialize(
        predictions.select("split", "ride_id", LABEL_COLUMN, PREDICTION_COLUMN)
    )
    metrics = aggregate(
        scored_df,
        ["split"],
        "count(*) AS scored_rows",
        f"{evaluation.constant_baseline_mae(model.train_mean)} AS baseline_mae",
        f"sqrt(avg(pow({LABEL_COLUMN} - {model.train_mean}D, 2))) AS baseline_rmse",
        f"{evaluation.MAE} AS mae",
        f"sqrt({evaluation.MSE}) AS rmse",
    )
    summary = fill_missing_keys(metrics, "split", ["train", "test"]).fillna(
        0, ["scored_rows"]
    )
    param_exprs = (
        *tuning.params_to_columns(model.params),
        f"{len(model.ensemble.trees)}L AS trees",
    )
    summary = summary.selectExpr(
        f"'{name}' AS model_name", "split", *param_exprs, *metrics.columns[1:]
    )
    scored_test_df = scored_df.filter("split = 'test'")
    prefix = f"{name}_"
    published = run_concurrently(
        store.spark,
        lambda: store.publish(f"{prefix}evaluation", summary),
        *(
            lambda report=report: publish_evaluation(
                store, report, scored_test_df, prefix
            )
            for report in EVALUATION_REPORTS
        ),
    )
    return published[0]


def publish_importance(store: Store, model: DurationModel) -> DataFrame:
    """Publish feature importances in descending order of weight."""
    return store.publish(
        "feature_importance",
        model.feature_importance(),
        desc("importance_weight"),
        "feature",
    )


def train_and_evaluate(
    store: Store,
    features: DataFrame,
    train_year: int = TRAIN_YEAR,
    test_year: int = TEST_YEAR,
    candidates: list[BoostingParams] | None = None,
    params: BoostingParams = BoostingParams(),
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Tune on the sample, train on the full training year, publish all reports and return a summary row.

    The test year is scored once, after the model is final, and all reports share those predictions. ``params``
    supplies the final model's untuned hyperparameters.
    """
    train_df, test_df = publish_datasets(features, train_year, test_year)
    train_df = materialize(select_model_inputs(train_df, "ride_id"))
    sample = checkpoint(create_tuning_sample(train_df))
    params = tuning.get_best_params(tune(store, sample, candidates), params)
    model = train(store, train_df, params, model_name, is_stored=True)

    scored_df = checkpoint(
        model.predict(test_df).select("ride_id", LABEL_COLUMN, PREDICTION_COLUMN)
    )
    summary = scored_df.selectExpr(
        f"{train_df.count()}L AS train_rows",
        f"{sample.count()}L AS sample_rows",
        "count(*) AS test_rows",
        *tuning.params_to_columns(params),
        f"{evaluation.constant_baseline_mae(model.train_mean)} AS baseline_mae",
        f"{evaluation.MAE} AS mae",
        f"sqrt({evaluation.MSE}) AS rmse",
    )
    published = run_concurrently(
        store.spark,
        lambda: store.publish("training_summary", summary),
        lambda: publish_sample_distribution(store, sample),
        lambda: publish_best_trials(store),
        lambda: publish_importance(store, model),
        *(
            lambda name=name: publish_evaluation(store, name, scored_df)
            for name in EVALUATION_REPORTS
        ),
    )
    return published[0]
