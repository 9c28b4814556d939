"""Train/test splits, model input selection and stratified sampling for tuning."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, md5, struct

from spokeline.execution import checkpoint, materialize
from spokeline.functions.clock import hour_bucket
from spokeline.operators.grouping import (
    aggregate,
    repeat_rows,
    log_bucket,
    with_prefix_sums,
)
from spokeline.schemas import LABEL_COLUMN, MODEL_FEATURES

TRAIN_YEAR = 2025
TEST_YEAR = 2026
SAMPLE_FRACTION = Fraction(1, 10)
STRATA_COLUMNS = ("month", "is_weekend", "hour_bucket", "is_ebike", "is_member")


def _start_year_predicate(year: int) -> str:
    # A range predicate is pushed down to the Parquet scan; year(started_at) would not be.
    return f"(started_at >= timestamp_ntz '{year}-01-01' AND started_at < timestamp_ntz '{year + 1}-01-01')"


def split_by_year(
    features: DataFrame, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and test sets by the year of ``started_at``."""
    return features.filter(_start_year_predicate(train_year)), features.filter(
        _start_year_predicate(test_year)
    )


def with_split(
    features: DataFrame, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR
) -> DataFrame:
    """Select both years in one pass and add a ``split`` column set to ``train`` or ``test``."""
    filtered = features.filter(
        f"{_start_year_predicate(train_year)} OR {_start_year_predicate(test_year)}"
    )
    return filtered.selectExpr(
        f"if({_start_year_predicate(train_year)}, 'train', 'test') AS split", "*"
    )


def select_model_inputs(features: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select any ``passthrough_cols``, such as ``ride_id``, followed by the label and the model features."""
    return features.selectExpr(*passthrough_cols, LABEL_COLUMN, *MODEL_FEATURES)


def stratified_sample(
    inputs: DataFrame,
    fraction: Fraction = SAMPLE_FRACTION,
    strata: Sequence[str] = STRATA_COLUMNS,
) -> DataFrame:
    """Sample exactly ``fraction`` of each stratum, rounded up so that even the rarest stratum is represented.

    Rows are selected in order of the MD5 of ``ride_id``, with ties broken by the label and the other
    columns, so the sample is deterministic and independent of input order.

    To avoid sorting whole strata, rows are counted in 256 shards keyed by the first two hex digits of the hash to find
    the shard where each stratum reaches its quota. Earlier shards are kept in full; only that boundary shard is ranked.
    """
    strata = list(strata)
    hashed = inputs.withColumns(
        {
            "hour_bucket": hour_bucket("hour"),
            "shard": expr("substring(md5(ride_id), 1, 2)"),
        }
    )
    stratum_size = f"sum(n) OVER (PARTITION BY {', '.join(strata)})"
    boundary_shards = (
        with_prefix_sums(
            aggregate(hashed, [*strata, "shard"], "count(*) AS n"),
            strata,
            ["shard"],
            "n",
        )
        .selectExpr(
            "*",
            f"({stratum_size} * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator} AS quota",
        )
        .filter("n_before < quota AND n_before + n >= quota")
        .selectExpr(*strata, "shard AS last_shard", "quota - n_before AS wanted")
    )
    candidates = checkpoint(
        hashed.join(materialize(boundary_shards), strata).filter("shard <= last_shard")
    )

    boundary_rows = aggregate(
        candidates.filter("shard = last_shard"),
        candidates.columns,
        "count(*) AS copies",
    )
    sort_keys = {
        "hash_band": expr("substring(md5(ride_id), 1, 5)"),
        "ride_band": struct(md5("ride_id"), col("ride_id"), log_bucket(LABEL_COLUMN)),
        "whole_row": expr(
            f"struct({LABEL_COLUMN} AS label, {', '.join(inputs.columns)})"
        ),
    }
    ranked = with_prefix_sums(
        boundary_rows.withColumns(sort_keys), strata, list(sort_keys), "copies"
    )
    selected = ranked.filter("copies_before < wanted").selectExpr(
        *inputs.columns, "least(copies, wanted - copies_before) AS copies"
    )
    return (
        candidates.filter("shard < last_shard")
        .selectExpr(*inputs.columns)
        .union(repeat_rows(selected, "copies"))
    )


def sample_distribution(
    sample: DataFrame, strata: Sequence[str] = STRATA_COLUMNS
) -> DataFrame:
    """Return each stratum's row count and percentage of the sample. The unpartitioned window covers at most 384 strata."""
    counts = aggregate(
        sample.withColumn("hour_bucket", hour_bucket("hour")),
        strata,
        "count(*) AS sampled_rows",
    )
    return counts.selectExpr(
        "*",
        "round(100D * sampled_rows / sum(sampled_rows) OVER (), 4) AS pct_of_sample",
    )
