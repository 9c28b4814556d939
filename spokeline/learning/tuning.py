"""Reproducible hyperparameter search over learning rate, tree depth and L1/L2 regularization."""

import random
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from spokeline.execution import checkpoint, run_concurrently
from spokeline.learning.binning import training_set
from spokeline.learning.boosting import BoostingParams, fit_boosted_trees
from spokeline.learning.encoding import CategoryCodes
from spokeline.schemas import LABEL_COLUMN, MODEL_FEATURES

TRIALS = 10
TREES_PER_TRIAL = 100
TUNED_PARAMS = ("learn_rate", "max_tree_depth", "l1_reg", "l2_reg")


@dataclass(frozen=True)
class SearchSpace:
    """Lower and upper bounds for each tuned hyperparameter."""

    learn_rate: tuple[float, float] = (0.01, 0.2)
    max_tree_depth: tuple[int, int] = (3, 8)
    l1_reg: tuple[float, float] = (0.0, 2.0)
    l2_reg: tuple[float, float] = (0.0, 5.0)

    def draw(
        self, num_trials: int = TRIALS, max_trees: int = TREES_PER_TRIAL, seed: int = 0
    ) -> list[BoostingParams]:
        """Draw a Latin hypercube sample: split each range into ``num_trials`` strata and sample each exactly once."""
        rng = random.Random(seed)

        def sample_strata(low: float, high: float) -> list[float]:
            strata = rng.sample(range(num_trials), num_trials)
            return [
                low + (high - low) * (stratum + rng.random()) / num_trials
                for stratum in strata
            ]

        depths = map(
            int, sample_strata(self.max_tree_depth[0], self.max_tree_depth[1] + 1)
        )
        samples = zip(
            sample_strata(*self.learn_rate),
            depths,
            sample_strata(*self.l1_reg),
            sample_strata(*self.l2_reg),
        )
        return [BoostingParams(*values, max_trees=max_trees) for values in samples]


def params_to_columns(params: BoostingParams) -> list[str]:
    """Return the tuned hyperparameters as aliased SQL literals."""
    return [
        f"{params.learn_rate}D AS learn_rate",
        f"{params.max_tree_depth}L AS max_tree_depth",
        f"{params.l1_reg}D AS l1_reg",
        f"{params.l2_reg}D AS l2_reg",
    ]


def run_trials(
    sample_df: DataFrame, candidates: list[BoostingParams], at_once: int = TRIALS
) -> DataFrame:
    """Fit each candidate on ``sample_df`` and return its in-sample error, one row per trial, numbered from 1.

    Up to ``at_once`` trials run concurrently. They share a cached, binned copy of the sample, so they must use the
    same ``max_bins``. A single final pass scores all trials. ``baseline_mae`` is the MAE of predicting the sample mean.
    """
    sample_df = checkpoint(sample_df.selectExpr(LABEL_COLUMN, *MODEL_FEATURES))
    codes = CategoryCodes.learn(sample_df)
    encoded_df = codes.apply(sample_df)
    (max_bins,) = {params.max_bins for params in candidates}
    with training_set(
        encoded_df, codes.names(MODEL_FEATURES), LABEL_COLUMN, max_bins, codes.sizes()
    ) as training:
        fit_tasks = (
            lambda params=params: fit_boosted_trees(training, params)
            for params in candidates
        )
        ensembles = run_concurrently(
            sample_df.sparkSession, *fit_tasks, at_once=at_once
        )

    scored_df = encoded_df.withColumns(
        {
            f"trial_{trial_id}": model.prediction()
            for trial_id, model in enumerate(ensembles, 1)
        }
    )
    trial_exprs = (
        f"""struct(
            {trial_id}L AS trial_id,
            struct({', '.join(params_to_columns(params))}) AS hyperparameters,
            struct(avg(abs(trial_{trial_id} - {LABEL_COLUMN})) AS mean_absolute_error) AS hparam_tuning_evaluation_metrics)"""
        for trial_id, params in enumerate(candidates, 1)
    )
    return scored_df.selectExpr(
        f"inline(array({', '.join(trial_exprs)}))",
        "count(*) AS sample_rows",
        f"avg(abs({LABEL_COLUMN} - {training.mean}D)) AS baseline_mae",
    )


def best_trials(trials_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` trials with the lowest MAE, with structs flattened. Ties go to the earlier trial."""
    mae_expr = "hparam_tuning_evaluation_metrics.mean_absolute_error AS mae"
    best_df = (
        trials_df.selectExpr("trial_id", "hyperparameters.*", mae_expr)
        .orderBy("mae", "trial_id")
        .limit(top_n)
    )
    return best_df.selectExpr(
        "bigint(row_number() OVER (ORDER BY mae, trial_id)) AS trial_rank", "*"
    )


def get_best_params(
    trials_df: DataFrame, base_params: BoostingParams = BoostingParams()
) -> BoostingParams:
    """Return the best trial's hyperparameters. Untuned ones, such as ``max_trees``, come from ``base_params``."""
    return replace(
        base_params, **best_trials(trials_df, 1).select(*TUNED_PARAMS).first().asDict()
    )
