"""Tests for the size of task results sent to the driver during tuning, using a synthetic sample."""

import pytest

from spokeline.jobs import training
from spokeline.learning import binning, tuning
from spokeline.learning.boosting import BoostingParams
from spokeline.schemas import CATEGORICAL_FEATURES, LABEL_COLUMN, MODEL_FEATURES
from tests.event_log import recording

CANDIDATE_PARAMS = [
    BoostingParams(learn_rate, 8, max_trees=1) for learn_rate in (0.1, 0.2)
]


@pytest.fixture
def sample(spark):
    feature_exprs = (
        f"{'string' if name in CATEGORICAL_FEATURES else 'double'}(pmod(xxhash64(id, '{name}'), 50)) AS {name}"
        for name in MODEL_FEATURES
    )
    label_expr = f"({' + '.join(f'double({name})' for name in MODEL_FEATURES)}) / 97 AS {LABEL_COLUMN}"
    return (
        spark.range(0, 6000, numPartitions=3)
        .selectExpr(*feature_exprs)
        .selectExpr(label_expr, "*")
    )


def test_multi_task_trials_do_not_collect_histograms(spark, sample, monkeypatch):
    monkeypatch.setattr(binning, "MIN_ROWS_PER_TASK", 2000)
    with recording(spark) as metrics:
        trials = tuning.run_trials(sample, CANDIDATE_PARAMS).collect()
    assert [(trial.trial_id, trial.sample_rows) for trial in trials] == [
        (1, 6000),
        (2, 6000),
    ]
    assert metrics.largest_result() < 50_000


def test_best_trials_are_published_without_collecting_histograms(spark, store, sample):
    with recording(spark) as metrics:
        training.tune(store, sample, CANDIDATE_PARAMS)
        best_trials = training.publish_best_trials(store).collect()
    assert [(trial.trial_rank, trial.trial_id) for trial in best_trials] == [
        (1, 2),
        (2, 1),
    ]
    assert metrics.largest_result() < 50_000
