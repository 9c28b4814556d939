from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from spokeline.learning.binning import training_set
from spokeline.learning.boosting import BoostingParams, fit_boosted_trees
from spokeline.learning.ensemble import Ensemble
from spokeline.learning.tuning import (
    TUNED_PARAMS,
    SearchSpace,
    get_best_params,
    best_trials,
)
from tests.event_log import recording
from tests.support import make_dataframe, values

FEATURES = ["smooth", "step", "flag", "noise", "constant"]
PARAMS = BoostingParams(
    max_tree_depth=4, l1_reg=2.0, l2_reg=5.0, max_trees=30, min_progress=0
)


def make_synthetic_data(num_rows: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "smooth": rng.uniform(-3, 3, num_rows),
            "step": rng.integers(0, 24, num_rows),
            "flag": rng.random(num_rows) < 0.3,
            "noise": rng.lognormal(5, 3, num_rows),
            "constant": 0.0,
        }
    )
    return pdf.assign(
        y=np.sin(pdf.smooth) * (1 + pdf.flag)
        + (pdf.step > 16)
        + rng.normal(0, 0.1, num_rows)
    )


@pytest.fixture(scope="module")
def train():
    return make_synthetic_data(6000, seed=1)


@pytest.fixture(scope="module")
def training(spark, train):
    with training_set(spark.createDataFrame(train), FEATURES, "y") as binned:
        yield binned


@pytest.fixture(scope="module")
def ensemble(training):
    return fit_boosted_trees(training, PARAMS)


def test_leaf_statistics_match_residuals_of_previous_trees(ensemble, train):
    matrix = train[FEATURES].to_numpy(float).T
    residuals = train.y.to_numpy() - ensemble.base
    assert len(ensemble.trees) == PARAMS.max_trees
    for tree in ensemble.trees:
        leaves = tree.leaves_of(matrix)
        counts = np.bincount(leaves, minlength=16)
        sums = np.bincount(leaves, residuals, minlength=16)
        soft_thresholded = np.sign(sums) * np.maximum(abs(sums) - 2, 0)
        np.testing.assert_array_equal(tree.rows, counts)
        np.testing.assert_allclose(tree.residual_sums, sums, atol=1e-6)
        np.testing.assert_allclose(
            tree.values, 0.2 * soft_thresholded / (counts + 5), atol=1e-9
        )
        assert counts[counts > 0].min() >= PARAMS.min_leaf_rows
        residuals = residuals - tree.values[leaves]


def test_stump_selects_optimal_split(training, train):
    def squared_error(feature: int, threshold: float) -> float:
        groups = train.y.groupby(train[FEATURES[feature]] > threshold)
        return ((train.y - groups.transform("mean")) ** 2).sum()

    (stump,) = fit_boosted_trees(
        training, BoostingParams(max_tree_depth=1, max_trees=1)
    ).trees
    (split,) = (node for node in stump.to_nodes() if "gain" in node)
    min_error = min(
        squared_error(feature, edge)
        for feature, edges in enumerate(training.edges)
        for edge in edges
    )
    assert squared_error(split["feature_no"], split["threshold"]) == pytest.approx(
        min_error
    )
    assert split["gain"] == pytest.approx(squared_error(0, np.inf) - min_error)


def test_holdout_error_is_comparable_to_mllib(spark, ensemble, train):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train, test = (
        assembler.transform(spark.createDataFrame(pdf))
        for pdf in (train, make_synthetic_data(3000, seed=2))
    )
    # MLlib fits twice the residual, so halving stepSize gives the same effective learning rate.
    mllib_gbt = GBTRegressor(
        labelCol="y",
        maxIter=PARAMS.max_trees,
        maxDepth=4,
        stepSize=0.1,
        maxBins=64,
        seed=1,
    )
    scored = (
        mllib_gbt.fit(train).transform(test).withColumn("ours", ensemble.prediction())
    )
    ensemble_mae, mllib_mae = scored.selectExpr(
        "avg(abs(ours - y))", "avg(abs(prediction - y))"
    ).first()
    assert ensemble_mae < 1.05 * mllib_mae


def test_model_is_independent_of_row_order_and_partitioning(spark, training, train):
    params = BoostingParams(max_tree_depth=2, max_trees=2)
    with training_set(
        spark.createDataFrame(train).repartition(20, "noise"), FEATURES, "y"
    ) as shuffled:
        shuffled_model = fit_boosted_trees(
            replace(shuffled, blocks=shuffled.blocks.repartition(20), tasks=20), params
        )
    for tree, shuffled_tree in zip(
        fit_boosted_trees(training, params).trees, shuffled_model.trees, strict=True
    ):
        assert tree.to_nodes() == shuffled_tree.to_nodes()


def test_nodes_round_trip_and_match_feature_importance(spark, ensemble, train):
    nodes = ensemble.nodes(spark)
    restored = Ensemble.from_nodes(nodes, FEATURES, ensemble.base)
    assert (
        spark.createDataFrame(train)
        .where(restored.prediction() != ensemble.prediction())
        .count()
        == 0
    )

    importance = {
        row.feature: row for row in ensemble.feature_importance(spark).collect()
    }
    assert (
        sum(row.importance_weight for row in importance.values())
        == nodes.where("threshold IS NOT NULL").count()
    )
    assert (
        max(
            importance.values(),
            key=lambda row: row.importance_weight * row.importance_gain,
        ).feature
        == "smooth"
    )
    assert importance["constant"] == ("constant", 0, 0, 0)


def test_min_leaf_rows_is_enforced_on_small_datasets(spark):
    with training_set(
        spark.createDataFrame(make_synthetic_data(130, seed=3)), FEATURES, "y"
    ) as binned:
        (tree,) = fit_boosted_trees(
            binned, BoostingParams(max_tree_depth=3, max_trees=1, min_leaf_rows=50)
        ).trees
    assert len(tree.rows[tree.rows > 0]) == 2 and tree.rows[tree.rows > 0].min() >= 50


def test_constant_label_stops_after_one_tree_and_null_features_predict_null(spark):
    with training_set(
        make_dataframe(spark, [(1.0, 5.0), (2.0, 5.0)], "x double, y double"),
        ["x"],
        "y",
    ) as binned:
        model = fit_boosted_trees(binned, BoostingParams(max_tree_depth=2))
    assert len(model.trees) == 1
    assert values(
        make_dataframe(spark, [(None,), (1e300,)], "x double").withColumn(
            "p", model.prediction()
        ),
        "p",
    ) == [None, 5]


@pytest.mark.parametrize(
    "rows, message",
    [([], "no training rows"), ([(1.0, 1.0), (None, 1.0)], "have a null")],
)
def test_empty_or_null_training_data_is_rejected(spark, rows, message):
    with pytest.raises(ValueError, match=message), training_set(
        make_dataframe(spark, rows, "x double, y double"), ["x"], "y"
    ):
        pass


def test_search_trials_are_deterministic_distinct_and_within_bounds():
    space = SearchSpace()
    trials = space.draw()
    assert trials == space.draw() and len(set(trials)) == 10
    for param in TUNED_PARAMS:
        (low, high), sampled = getattr(space, param), {
            getattr(trial, param) for trial in trials
        }
        assert low <= min(sampled) < max(sampled) <= high


def test_trial_ties_are_broken_by_lowest_trial_id(spark):
    trials = spark.range(1, 8).selectExpr(
        "id AS trial_id",
        "struct(id / 100 AS learn_rate, id AS max_tree_depth, 0D AS l1_reg, 1D AS l2_reg) AS hyperparameters",
        "struct(abs(id - 4.5D) AS mean_absolute_error) AS hparam_tuning_evaluation_metrics",
    )
    assert values(best_trials(trials), "trial_rank", "trial_id") == [
        (1, 4),
        (2, 5),
        (3, 3),
        (4, 6),
        (5, 2),
    ]
    assert get_best_params(trials) == BoostingParams(0.04, 4, 0.0, 1.0)


@pytest.mark.parametrize("tasks", [1, 3])
def test_tasks_return_splits_instead_of_histograms(spark, training, tasks):
    repartitioned = replace(
        training, blocks=training.blocks.repartition(tasks), tasks=tasks
    )
    with recording(spark) as metrics:
        fit_boosted_trees(repartitioned, BoostingParams(max_tree_depth=8, max_trees=2))
    assert metrics.largest_result() < 25_000
