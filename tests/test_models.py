"""Test an end-to-end training run from features to a saved model, plus its reports and scoring."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from spokeline.errors import MissingInputError
from spokeline.execution import materialize
from spokeline.jobs import training
from spokeline.jobs.features import build_landed_features
from spokeline.jobs.scoring import RequestDesk, score_requests
from spokeline.learning import baselines, duration_model, evaluation
from spokeline.learning.binning import training_set
from spokeline.learning.boosting import BoostingParams
from spokeline.learning.duration_model import DurationModel
from spokeline.operators.datasets import STRATA_COLUMNS, split_by_year
from spokeline.operators.holidays import build_holiday_calendar
from spokeline.plans import models
from spokeline.schemas import (
    RESPONSE_TABLE,
    CATEGORICAL_FEATURES,
    LABEL_COLUMN,
    MODEL_FEATURES,
    PREDICTION_COLUMN,
)
from spokeline.sources.landed import Landed
from spokeline.storage.store import Store
from spokeline.storage.tables import Table
from spokeline.streaming.requests import stream_responses
from tests.support import assert_same_rows, data_dir, expected_rows, stopping, values


@pytest.fixture(scope="module")
def features(spark):
    return materialize(build_landed_features(Landed(spark, data_dir("sf0.01"))))


@pytest.fixture(scope="module")
def trained(spark, features, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("trained")))
    training.train_and_evaluate(store, features)
    return store


@pytest.fixture(scope="module")
def model(trained):
    return training.load_saved_model(trained)


@pytest.fixture(scope="module")
def scored(model, features):
    return model.predict(split_by_year(features)[1]).toArrow().to_pandas()


@pytest.fixture(scope="module")
def desk(spark, trained, dirty_dir):
    landing_zone = Landed(spark, dirty_dir)
    holidays_df = build_holiday_calendar(landing_zone["holiday_rules"])
    return RequestDesk.prepare(
        trained,
        landing_zone["stations"],
        landing_zone["weather_forecasts"],
        holidays_df,
    )


@pytest.fixture(scope="module")
def answers(spark, desk, dirty_dir):
    requests_df = Landed(spark, dirty_dir)["trip_requests"]
    return score_requests(
        desk, requests_df, desk.store.model_path(training.MODEL_NAME)
    ).toArrow()


def report(store: Store, name: str) -> list:
    return store.report(name, made_by="train").collect()


def test_final_model_uses_best_trial_and_beats_mean_baseline(
    trained, model, features, scored
):
    (summary,) = report(trained, "training_summary")
    trials = report(trained, "tuning_trials")
    best_trial = min(trials, key=lambda trial: trial.hparam_tuning_evaluation_metrics)
    train_labels = (
        split_by_year(features)[0].select(LABEL_COLUMN).toPandas()[LABEL_COLUMN]
    )

    assert sorted(trial.trial_id for trial in trials) == list(range(1, 11))
    assert (
        best_trial.hparam_tuning_evaluation_metrics.mean_absolute_error
        <= 0.7 * best_trial.baseline_mae
    )
    assert (
        model.params == BoostingParams(*best_trial.hyperparameters)
        and summary[3:7] == best_trial.hyperparameters
    )
    assert summary[:3] == (len(train_labels), best_trial.sample_rows, len(scored))
    assert summary.baseline_mae == pytest.approx(
        (scored[LABEL_COLUMN] - train_labels.mean()).abs().mean()
    )
    assert summary.mae <= min(summary.rmse, 0.7 * summary.baseline_mae)


def test_metrics_match_their_definitions(trained, scored):
    y_true = scored[LABEL_COLUMN].to_numpy()
    y_pred = scored[PREDICTION_COLUMN].to_numpy()
    errors = y_pred - y_true
    mae = abs(errors).mean()
    mse = (errors**2).mean()
    explained_variance = 1 - errors.var() / y_true.var()
    msle = ((np.log1p(y_pred) - np.log1p(y_true)) ** 2).mean()
    mape = 100 * abs(np.expm1(errors)).mean()
    (log_metrics,), (original_scale_metrics,) = report(trained, "log_metrics"), report(
        trained, "original_scale_metrics"
    )

    median = log_metrics.median_absolute_error
    assert (abs(errors) <= median).mean() == pytest.approx(0.5, abs=0.001)
    assert tuple(log_metrics) == pytest.approx(
        (
            len(y_true),
            y_true.var(),
            mae,
            mse,
            msle,
            median,
            1 - mse / y_true.var(),
            explained_variance,
        )
    )
    assert tuple(original_scale_metrics) == pytest.approx(
        (len(y_true), y_true.var(), mse**0.5, mae, mape, explained_variance)
    )
    assert log_metrics.r2_score >= 0.4


def test_trip_length_report_and_spot_check(trained, scored):
    actual = np.exp(scored[LABEL_COLUMN]) / 60
    predicted = np.exp(scored[PREDICTION_COLUMN]) / 60
    errors = (predicted - actual).groupby(np.digitize(actual, [5, 10, 20, 40]))
    buckets = sorted(
        report(trained, "errors_by_trip_length"), key=lambda row: row.avg_actual_minutes
    )
    assert [row.num_trips for row in buckets] == list(errors.size())
    assert [row.avg_error_minutes for row in buckets] == pytest.approx(
        list(errors.mean()), abs=0.0051
    )

    first_rows = scored.sort_values(["ride_id", LABEL_COLUMN]).head(40)
    spot_check_rows = sorted(report(trained, "prediction_spot_check"))
    assert [row[:2] for row in spot_check_rows] == list(
        enumerate(first_rows.ride_id, 1)
    )
    assert [row.predicted_seconds for row in spot_check_rows] == pytest.approx(
        list(np.exp(first_rows[PREDICTION_COLUMN])), abs=0.051
    )


def test_published_reports_are_sorted(spark, trained, model, features):
    importance = training.publish_importance(trained, model).collect()
    assert sorted(row.feature for row in importance) == sorted(MODEL_FEATURES)
    assert importance == sorted(
        spark.table("feature_importance").collect(),
        key=lambda row: -row.importance_weight,
    )
    assert (
        max(
            importance, key=lambda row: row.importance_weight * row.importance_gain
        ).feature
        == "euclidean_dist_m"
    )
    strata = [
        row[: len(STRATA_COLUMNS)]
        for row in training.publish_sample_distribution(trained, features).collect()
    ]
    assert strata == sorted(strata)


def test_weighted_segment_mae_equals_overall_mae(model, features, scored):
    segments_df = evaluation.compute_errors_by_segment(
        model.predict(split_by_year(features)[1])
    )
    overall_df = segments_df.groupBy("dimension").agg(
        expr("sum(mae * num_trips) / sum(num_trips) AS mae")
    )
    assert values(overall_df, "mae") == pytest.approx(
        [(scored[PREDICTION_COLUMN] - scored[LABEL_COLUMN]).abs().mean()] * 6
    )


def test_constant_bias_lowers_r2_but_not_explained_variance(spark):
    biased_df = spark.range(5).selectExpr(
        f"double(id) AS {LABEL_COLUMN}", f"id + 1D AS {PREDICTION_COLUMN}"
    )
    assert values(
        evaluation.log_metrics(biased_df), "r2_score", "explained_variance"
    ) == [(0.5, 1)]
    for df in (biased_df.limit(1), biased_df.limit(0)):
        assert values(evaluation.log_metrics(df), "r2_score", "explained_variance") == [
            (None, None)
        ]


def test_saved_model_overwrites_previous_version_and_scores_unseen_zones(
    spark, model, features, tmp_path
):
    with pytest.raises(MissingInputError, match="train"):
        DurationModel.load(spark, str(tmp_path))
    new_model = DurationModel.fit(
        features, BoostingParams(max_tree_depth=3, max_trees=2)
    )
    for version in (model, new_model):
        version.save(str(tmp_path))
    unseen_zone_df = features.withColumn("origin_h3_r8", lit("8:999:999"))
    reloaded_predictions = (
        DurationModel.load(spark, str(tmp_path)).predict(unseen_zone_df).toArrow()
    )
    assert_same_rows(reloaded_predictions, new_model.predict(unseen_zone_df))
    assert np.isfinite(reloaded_predictions[PREDICTION_COLUMN].to_numpy()).all()


def test_high_cardinality_and_unseen_zones_get_distinct_codes_and_bins(spark):
    constant_exprs = (
        f"0D AS {name}" for name in MODEL_FEATURES if name not in CATEGORICAL_FEATURES
    )
    zone_exprs = (
        "format_string('8:%03d', id % 500) AS origin_h3_r8",
        "'8:0' AS dest_h3_r8",
    )
    df = spark.range(5000).selectExpr(
        f"5D + id % 2 AS {LABEL_COLUMN}", *zone_exprs, *constant_exprs
    )
    model = DurationModel.fit(
        df,
        BoostingParams(learn_rate=1, max_tree_depth=1, max_trees=3, min_progress=None),
    )
    assert len(model.ensemble.trees) == 3
    assert model.predict(df).selectExpr(evaluation.MAE).first()[0] < 1e-6

    origin_codes_df = model.codes.table.where("feature = 'origin_h3_r8'")
    assert (
        values(origin_codes_df, "code")
        == values(origin_codes_df, "place")
        == list(range(501))
    )
    assert model.codes.unseen["origin_h3_r8"] == (500, 250)
    with training_set(
        model.codes.apply(df),
        ["origin_h3_r8_place", "hour"],
        LABEL_COLUMN,
        4,
        model.codes.sizes(),
    ) as binned:
        assert list(np.searchsorted(binned.edges[0], range(501))) == list(range(501))


def test_leaf_values_apply_l1_and_l2_regularization(spark, features):
    leaves = (
        models.train_regularized_model(spark, data_dir("sf0.01"))
        .toPandas()
        .sort_values("tree_id")
    )
    soft_thresholded = np.sign(leaves.residual_sum) * np.maximum(
        abs(leaves.residual_sum) - 2, 0
    )
    np.testing.assert_allclose(
        leaves.leaf_value, 0.2 * soft_thresholded / (leaves.leaf_rows + 5)
    )
    assert set(leaves.groupby("tree_id").leaf_rows.sum()) == {
        split_by_year(features)[0].count()
    }
    assert (
        leaves.test_mae.iloc[-1]
        <= 0.7 * leaves.baseline_mae.iloc[-1]
        < leaves.test_mae.iloc[0]
    )


@pytest.mark.parametrize("collinear", [False, True])
def test_linear_baseline_matches_least_squares_fit(features, collinear):
    df = (
        features.withColumns({"is_member": col("is_ebike"), "windspeed": lit(3.0)})
        if collinear
        else features
    )
    fit = baselines.fit_linear_baseline(df, df).toPandas()
    pdf = df.where("euclidean_dist_m > 0").toArrow().to_pandas()
    design_matrix = pdf.assign(log_distance=np.log(pdf.euclidean_dist_m), intercept=1)[
        fit.term
    ].to_numpy(float)
    expected_predictions = (
        design_matrix @ np.linalg.lstsq(design_matrix, pdf[LABEL_COLUMN])[0]
    )
    np.testing.assert_allclose(
        design_matrix @ fit.coefficient, expected_predictions, atol=1e-6
    )
    assert list(fit.test_mae) == pytest.approx(
        [abs(expected_predictions - pdf[LABEL_COLUMN]).mean()] * 9
    )


def test_backtest_trains_only_on_earlier_months(features):
    first_month, february, future_month = sorted(
        baselines.run_monthly_backtest(
            features, ["2025-01", "2026-02", "2026-07"]
        ).collect()
    )
    assert (
        first_month.train_rows,
        first_month.mae,
        future_month.test_rows,
        future_month.mae,
    ) == (0, None, 0, None)
    assert february.train_rows == features.where("started_at < '2026-02-01'").count()
    assert (
        february.test_rows
        == features.where("year(started_at) = 2026 AND month = 2").count()
    )
    assert abs(february.bias) <= february.mae <= 0.7 * february.baseline_mae


def test_backtest_does_not_checkpoint_training_data_per_month(features):
    with mock.patch.object(
        duration_model, "checkpoint", wraps=duration_model.checkpoint
    ) as checkpoint_spy:
        backtest_df = baselines.run_monthly_backtest(
            features, ["2026-01", "2026-02"], BoostingParams(0.5, 2, max_trees=2)
        )
    assert checkpoint_spy.call_count == 0
    assert backtest_df.where("mae < baseline_mae").count() == 2


def test_prediction_is_null_only_for_requests_with_missing_features(answers, dirty_dir):
    responses_pdf = answers.to_pandas().set_index("request_id").sort_index()
    inputs_pdf = (
        expected_rows("request_features", dirty_dir)
        .to_pandas()
        .set_index("request_id")
        .sort_index()
    )
    assert responses_pdf.predicted_minutes.isna().equals(inputs_pdf.isna().any(axis=1))
    np.testing.assert_allclose(
        responses_pdf.distance_km, inputs_pdf.euclidean_dist_m / 1000, atol=0.0051
    )
    assert responses_pdf.dropna().rank().corr().predicted_minutes.distance_km > 0.7


def test_streaming_responses_match_batch_after_restart(spark, desk, answers, dirty_dir):
    def run_stream():
        requests_df = Landed(spark, dirty_dir).stream(
            "trip_requests", files_per_batch=1
        )
        stream_responses(
            desk, requests_df, desk.store.model_path(training.MODEL_NAME)
        ).awaitTermination()

    with stopping(Table, "append_batch", after=Table.append_batch):
        run_stream()
    run_stream()
    assert_same_rows(desk.store.table(RESPONSE_TABLE).read(), answers)
