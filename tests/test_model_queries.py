"""Check each output column of the model-dependent named queries against its definition."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest

from spokeline.learning import tuning
from spokeline.learning.boosting import BoostingParams
from spokeline.learning.duration_model import DurationModel
from spokeline.plans import models, requests, streams
from spokeline.schemas import LABEL_COLUMN, MODEL_FEATURES, PREDICTION_COLUMN
from tests.support import assert_same_rows, data_dir, expected_rows

FOLDER = data_dir("sf0.01")


@pytest.fixture(scope="module")
def features():
    return expected_rows("build_trip_features", FOLDER).to_pandas()


@pytest.fixture(scope="module")
def train(features):
    return features[features.started_at.dt.year == 2025]


@pytest.fixture(scope="module")
def model(spark, train):
    return DurationModel.fit(
        spark.createDataFrame(train[[LABEL_COLUMN, *MODEL_FEATURES]])
    )


@pytest.fixture(scope="module")
def scored(spark, model, features):
    test_pdf = features[features.started_at.dt.year == 2026].drop(columns="started_at")
    pdf = model.predict(spark.createDataFrame(test_pdf)).toArrow().to_pandas()
    return pdf.assign(
        y=pdf[LABEL_COLUMN],
        p=pdf[PREDICTION_COLUMN],
        d=pdf[PREDICTION_COLUMN] - pdf[LABEL_COLUMN],
    )


@pytest.fixture
def fitted_once(model, train):
    """Patch DurationModel.fit to reuse the fitted model. Training is deterministic, so refitting would give the same one."""

    def fake_fit(df, params, codes):
        assert (params, codes) == (BoostingParams(), None)
        assert df.selectExpr("count(*)", f"avg({LABEL_COLUMN})").first() == (
            len(train),
            pytest.approx(train[LABEL_COLUMN].mean()),
        )
        return model

    with mock.patch.object(DurationModel, "fit", fake_fit):
        yield


def result(spark, query, *index_columns: str) -> pd.DataFrame:
    pdf = query(spark, FOLDER).toArrow().to_pandas()
    return pdf.set_index(list(index_columns)).sort_index() if index_columns else pdf


def assert_close(actual: pd.DataFrame, expected: dict, tolerance: float = 1e-9) -> None:
    for name, expected_values in expected.items():
        np.testing.assert_allclose(
            actual[name], expected_values, atol=tolerance, err_msg=name
        )


def test_train_duration_model(spark, scored, train):
    result_df = models.train_duration_model(spark, FOLDER)
    assert_same_rows(result_df, spark.createDataFrame(scored[result_df.columns]))
    assert (
        scored.d.abs().mean()
        <= 0.7 * (scored.y - train[LABEL_COLUMN].mean()).abs().mean()
    )


def test_log_and_original_scale_metrics(spark, fitted_once, scored):
    y_true = scored.y
    y_pred = scored.p
    errors = scored.d
    common_metrics = {"test_rows": len(y_true), "label_variance": y_true.var(ddof=0)}
    mae = errors.abs().mean()
    mse = (errors**2).mean()
    explained_variance = 1 - errors.var() / y_true.var()
    assert dict(result(spark, models.evaluate_log_metrics).iloc[0]) == pytest.approx(
        common_metrics
        | {
            "mean_absolute_error": mae,
            "mean_squared_error": mse,
            "mean_squared_log_error": (
                (np.log1p(y_pred) - np.log1p(y_true)) ** 2
            ).mean(),
            "median_absolute_error": pytest.approx(errors.abs().median(), abs=0.001),
            "r2_score": 1 - mse / y_true.var(ddof=0),
            "explained_variance": explained_variance,
        }
    )
    original_scale_metrics = {
        "rmse_log": mse**0.5,
        "mae_log": mae,
        "mape_pct": 100 * abs(np.expm1(errors)).mean(),
        "r_squared": explained_variance,
    }
    assert dict(result(spark, models.evaluate_original_scale).iloc[0]) == pytest.approx(
        common_metrics | original_scale_metrics
    )


def test_evaluate_by_trip_length(spark, fitted_once, scored):
    pdf = scored.assign(
        actual=np.exp(scored.y) / 60,
        predicted=np.exp(scored.p) / 60,
        miss=scored.d.abs(),
    )
    buckets = pdf.groupby(np.digitize(pdf.actual, [5, 10, 20, 40]))
    actual = buckets.actual.mean()
    predicted = buckets.predicted.mean()
    result_pdf = result(spark, models.evaluate_by_trip_length)
    assert list(result_pdf.trip_length_bucket) == [
        "under 5 min",
        "5–10 min",
        "10–20 min",
        "20–40 min",
        "over 40 min",
    ]
    assert_close(
        result_pdf, {"num_trips": buckets.size(), "mae_log": buckets.miss.mean()}
    )
    expected_means = {
        "avg_actual_minutes": actual,
        "avg_predicted_minutes": predicted,
        "avg_error_minutes": predicted - actual,
    }
    assert_close(result_pdf, expected_means, 0.0051)


def test_prediction_spot_check(spark, fitted_once, scored):
    first_rows = scored.sort_values(["ride_id", "y"]).head(40)
    result_pdf = result(spark, models.prediction_spot_check)
    actual = np.exp(first_rows.y)
    predicted = np.exp(first_rows.p)
    assert list(zip(result_pdf.row_no, result_pdf.ride_id)) == list(
        enumerate(first_rows.ride_id, 1)
    )
    assert_close(
        result_pdf,
        {"actual_log": first_rows.y, "predicted_log": first_rows.p},
        0.000051,
    )
    assert_close(
        result_pdf, {"actual_seconds": actual, "predicted_seconds": predicted}, 0.051
    )
    assert_close(
        result_pdf,
        {"actual_minutes": actual / 60, "predicted_minutes": predicted / 60},
        0.0051,
    )
    expected_errors = {
        "error_minutes": (predicted - actual) / 60,
        "abs_pct_error": 100 * abs(predicted / actual - 1),
    }
    assert_close(result_pdf, expected_errors, 0.0051)


def test_model_error_by_segment(spark, fitted_once, scored):
    result_pdf = result(spark, models.model_error_by_segment, "dimension", "segment")
    dimensions = [
        "is_ebike",
        "is_holiday",
        "is_member",
        "is_raining",
        "is_rush_hour",
        "origin_h3_r7",
    ]
    assert list(result_pdf.index.unique("dimension")) == dimensions
    for dimension in dimensions:
        segments = scored.assign(miss=scored.d.abs()).groupby(
            scored[dimension].astype(str).str.lower()
        )
        assert list(result_pdf.loc[dimension].index) == list(segments.groups)
        expected_means = {
            "mean_log_duration": segments.y.mean(),
            "mae": segments.miss.mean(),
            "bias": segments.d.mean(),
        }
        assert_close(
            result_pdf.loc[dimension], {"num_trips": segments.size(), **expected_means}
        )


def test_feature_importance_matches_split_statistics_from_training_data(
    spark, fitted_once, model, train
):
    encoded_pdf = (
        model.codes.apply(spark.createDataFrame(train[[LABEL_COLUMN, *MODEL_FEATURES]]))
        .toArrow()
        .to_pandas()
    )
    matrix, residuals = (
        encoded_pdf[list(model.ensemble.features)].to_numpy(float).T,
        encoded_pdf[LABEL_COLUMN] - model.train_mean,
    )
    splits = []
    for tree in model.ensemble.trees:
        leaves = tree.leaves_of(matrix)
        for level, (feature_indices, thresholds) in enumerate(
            zip(tree.features, tree.thresholds)
        ):
            parents, children = (
                residuals.groupby(leaves >> tree.depth - depth)
                for depth in (level, level + 1)
            )
            parent_sse, child_sse = (
                nodes.var(ddof=0) * nodes.size() for nodes in (parents, children)
            )
            for node in np.flatnonzero(np.isfinite(thresholds)):
                gain = parent_sse[node] - child_sse[2 * node] - child_sse[2 * node + 1]
                splits.append(
                    (
                        MODEL_FEATURES[feature_indices[node]],
                        gain,
                        len(parents.indices[node]),
                    )
                )
        residuals = residuals - tree.values[leaves]

    by_feature = pd.DataFrame(splits, columns=["feature", "gain", "cover"]).groupby(
        "feature"
    )
    expected = (
        by_feature.mean()
        .assign(weight=by_feature.size())
        .reindex(sorted(MODEL_FEATURES), fill_value=0)
    )
    assert_close(
        result(spark, models.feature_importance, "feature"),
        expected.add_prefix("importance_"),
        1e-5,
    )


def test_tuning_best_trials_and_end_to_end_training(spark, train, scored):
    sample_labels = expected_rows("stratified_tuning_sample", FOLDER).to_pandas()[
        LABEL_COLUMN
    ]
    trials_df = models.tune_duration_model(spark, FOLDER)
    ranked_trials = sorted(
        trials_df.collect(),
        key=lambda row: (row.hparam_tuning_evaluation_metrics, row.trial_id),
    )
    baseline_mae = (sample_labels - sample_labels.mean()).abs().mean()
    assert sorted(row.trial_id for row in ranked_trials) == list(range(1, 11))
    assert (
        all(
            row[3:] == (len(sample_labels), pytest.approx(baseline_mae))
            for row in ranked_trials
        )
        and ranked_trials[0][2][0] <= 0.7 * baseline_mae
    )

    def fake_run_trials(sample_df, candidates):
        candidate_values = [
            tuple(getattr(params, name) for name in tuning.TUNED_PARAMS)
            for params in candidates
        ]
        assert (sample_df.count(), candidate_values) == (
            len(sample_labels),
            [row.hyperparameters for row in sorted(ranked_trials)],
        )
        return trials_df

    with mock.patch.object(tuning, "run_trials", fake_run_trials):
        best_trials = models.best_trials(spark, FOLDER).collect()
        (summary,) = models.train_and_evaluate(spark, FOLDER).collect()
    assert best_trials == [
        (rank, row[0], *row[1], *row[2])
        for rank, row in enumerate(ranked_trials[:5], 1)
    ]
    assert summary[:7] == (
        len(train),
        len(sample_labels),
        len(scored),
        *ranked_trials[0].hyperparameters,
    )
    assert summary.baseline_mae == pytest.approx(
        (scored.y - train[LABEL_COLUMN].mean()).abs().mean()
    )
    assert summary.mae <= min(summary.rmse, 0.7 * summary.baseline_mae)
    assert spark.table("original_scale_metrics").first()[2:4] == pytest.approx(
        (summary.rmse, summary.mae)
    )

    labels_by_view = {
        "train_input": train[LABEL_COLUMN],
        "test_input": scored.y,
        "tuning_sample": sample_labels,
    }
    for name, labels in labels_by_view.items():
        assert spark.table(name).columns == ["ride_id"] * (name == "train_input") + [
            LABEL_COLUMN,
            *MODEL_FEATURES,
        ]
        assert spark.sql(f"SELECT sum({LABEL_COLUMN}) FROM {name}").first()[
            0
        ] == pytest.approx(labels.sum())


def test_linear_duration_baseline_fits_on_train_year_and_evaluates_on_test_year(
    spark, train, scored
):
    result_pdf = result(spark, models.linear_duration_baseline)

    def build_regression_inputs(pdf: pd.DataFrame) -> tuple[np.ndarray, pd.Series]:
        pdf = pdf[pdf.euclidean_dist_m > 0]
        design_matrix = pdf.assign(
            log_distance=np.log(pdf.euclidean_dist_m), intercept=1
        )[result_pdf.term]
        return design_matrix.to_numpy(float), pdf[LABEL_COLUMN]

    coefficients, (design_matrix, labels) = np.linalg.lstsq(
        *build_regression_inputs(train)
    )[0], build_regression_inputs(scored)
    assert_close(
        result_pdf,
        {
            "coefficient": coefficients,
            "test_mae": abs(design_matrix @ coefficients - labels).mean(),
        },
        1e-6,
    )


def test_monthly_model_backtest(spark, features):
    result_pdf = result(spark, models.monthly_model_backtest, "month_label")
    months = features.started_at.dt.strftime("%Y-%m")
    assert list(result_pdf.index) == ["2026-01", "2026-02", "2026-03"]
    for month, row in result_pdf.iterrows():
        train_labels = features[LABEL_COLUMN][months < month]
        test_labels = features[LABEL_COLUMN][months == month]
        assert tuple(row[:3]) == pytest.approx(
            (
                len(train_labels),
                len(test_labels),
                (test_labels - train_labels.mean()).abs().mean(),
            )
        )
        assert abs(row.bias) <= row.mae <= 0.7 * row.baseline_mae


@pytest.mark.parametrize(
    "query", [requests.score_trip_requests, streams.stream_request_scoring]
)
def test_request_scoring_matches_model_predictions(spark, fitted_once, model, query):
    expected_pdf = (
        model.predict(spark.createDataFrame(expected_rows("request_features", FOLDER)))
        .toArrow()
        .to_pandas()
    )
    expected_pdf = expected_pdf.set_index("request_id").sort_index()
    result_pdf = result(spark, query, "request_id")
    assert (
        result_pdf.index.equals(expected_pdf.index)
        and result_pdf.predicted_minutes.isna().any()
    )
    expected_values = {
        "predicted_minutes": np.exp(expected_pdf[PREDICTION_COLUMN]) / 60,
        "distance_km": expected_pdf.euclidean_dist_m / 1000,
    }
    assert_close(result_pdf, expected_values, 0.0051)
    assert_close(
        result_pdf,
        expected_pdf[["actual_temp", "precipitation_mm", "windspeed", "snowfall"]],
    )


def test_score_between_points(spark, fitted_once, model):
    expected_df = model.predict(
        spark.createDataFrame(expected_rows("point_request_features", FOLDER))
    )
    result_df = requests.score_between_points(spark, FOLDER)
    assert_same_rows(
        result_df,
        expected_df.selectExpr(
            *result_df.columns[:-1], f"exp({PREDICTION_COLUMN}) AS predicted_seconds"
        ),
    )
    assert (
        result_df.select("predicted_seconds", "euclidean_dist_m")
        .dropna()
        .toPandas()
        .rank()
        .corr()
        .iloc[0, 1]
        > 0.7
    )


def test_compare_saved_models(spark, train, scored):
    result_pdf = result(spark, models.compare_saved_models, "model_name", "split")
    for split, labels in {"train": train[LABEL_COLUMN], "test": scored.y}.items():
        deep = result_pdf.loc["deep", split]
        shallow = result_pdf.loc["shallow", split]
        baseline_errors = labels - train[LABEL_COLUMN].mean()
        baseline_metrics = (
            len(labels),
            baseline_errors.abs().mean(),
            (baseline_errors**2).mean() ** 0.5,
        )
        assert tuple(deep[:8]) == pytest.approx((0.2, 8, 0, 0, 30, *baseline_metrics))
        assert tuple(shallow[:8]) == pytest.approx(
            (0.01, 3, 2, 5, 20, *baseline_metrics)
        )
        assert deep.mae <= 0.7 * deep.baseline_mae < shallow.mae < shallow.baseline_mae
    train_metrics = result_pdf.xs("train", level="split")
    assert (
        train_metrics.rmse
        >= (1 - train_metrics.learn_rate) ** train_metrics.trees
        * train_metrics.baseline_rmse
    ).all()
