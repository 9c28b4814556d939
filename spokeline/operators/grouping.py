"""Skew-resistant exact ranks, running totals and medians that avoid processing a whole group in one task.

A window or an exact percentile over a key handles each key in a single task, and the busiest station or
stratum can hold a large share of all rows. These operators split each group into ordered buckets, process
the buckets in parallel, and combine only the bucket totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, expr, lit

from spokeline.execution import materialize, get_shuffle_partitions

# Buckets have a relative width of about 0.2%, and a roughly constant width for values below 0.001.
BUCKETS_PER_LOG_UNIT = 512
BUCKET_FLOOR = 0.001

_MAX_COPIES_PER_ROW = 10_000


def aggregate(
    df: DataFrame, keys: Sequence[str | Column], *agg_exprs: str
) -> DataFrame:
    """Group by ``keys`` and apply SQL aggregate expressions, such as ``"count(*) AS trips"``."""
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def create_key_table(spark: SparkSession, key: str, values: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single column ``key`` containing ``values``."""
    return spark.range(1).select(
        explode(lit(list(values)).cast("array<string>")).alias(key)
    )


def fill_missing_keys(
    summary_df: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Return a summary row for each of ``values``, filled with nulls for keys missing from ``summary_df``."""
    return create_key_table(summary_df.sparkSession, key, values).join(
        summary_df, key, "left"
    )


def log_bucket(value_col: str) -> Column:
    """Return an integer bucket id that is non-decreasing in ``value_col``. The log scale suits any unit."""
    return expr(
        f"floor(signum({value_col}) * log1p(abs({value_col}) / {BUCKET_FLOOR}D) * {BUCKETS_PER_LOG_UNIT})"
    )


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Add ``<column>_before`` for each of ``sum_cols``: its sum over the preceding rows with the same ``keys``.

    ``order_cols`` runs from coarse to fine, such as a value's bucket and then the value. The window is
    partitioned by all but the last of them, so a task sorts only within a bucket.
    """
    *coarse_cols, sort_col = order_cols
    bucket_keys = [*keys, *coarse_cols]
    partition_clause = f"PARTITION BY {', '.join(bucket_keys)}" if bucket_keys else ""
    window_spec = f"{partition_clause} ORDER BY {sort_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    local_sums_df = df.selectExpr(
        "*",
        *(
            f"coalesce(sum({name}) OVER ({window_spec}), 0) AS {name}_before"
            for name in sum_cols
        ),
    )
    if not coarse_cols:
        return local_sums_df

    totals_df = aggregate(
        df, bucket_keys, *(f"sum({name}) AS {name}" for name in sum_cols)
    )
    offsets_df = with_prefix_sums(totals_df, keys, coarse_cols, *sum_cols)
    # Use null-safe equality: ``=`` would add null filters to one side only, making Spark compute ``df`` twice.
    join_condition = expr(
        " AND ".join(f"own.{name} <=> whole.{name}" for name in bucket_keys)
    )
    return (
        local_sums_df.alias("own")
        .join(offsets_df.alias("whole"), join_condition)
        .selectExpr(
            *(f"own.{name} AS {name}" for name in df.columns),
            *(
                f"own.{name}_before + whole.{name}_before AS {name}_before"
                for name in sum_cols
            ),
        )
    )


def with_text_rank(
    df: DataFrame, keys: Sequence[str], text_col: str, prefix_length: int
) -> DataFrame:
    """Add a zero-based ``rank`` by the code-point order of ``text_col``, which must be unique within ``keys``."""
    bucketed_df = df.selectExpr(
        "*", f"substring({text_col}, 1, {prefix_length}) AS band", "1L AS one"
    )
    return with_prefix_sums(bucketed_df, keys, ["band", text_col], "one").selectExpr(
        *df.columns, "one_before AS rank"
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``size`` and the exact ``median`` of ``value_col``. Keys and values must be non-null.

    The median of an even number of values is the mean of the middle two. ``df`` is read twice: bucket counts
    identify the one or two buckets containing the median, and only their distinct values are sorted.
    """
    bucket_keys = [*keys, "band"]
    bucketed_df = df.select(*keys, value_col, log_bucket(value_col).alias("band"))
    contains_median = "n_before < size div 2 + 1 AND n_before + n >= (size + 1) div 2"

    median_buckets_df = materialize(
        with_prefix_sums(
            aggregate(bucketed_df, bucket_keys, "count(*) AS n"), keys, ["band"], "n"
        )
        .selectExpr("*", f"sum(n) OVER (PARTITION BY {', '.join(keys)}) AS size")
        .filter(contains_median)
        .selectExpr(*bucket_keys, "size", "n_before AS below_band")
    )
    # Spark pushes the semi-join below the aggregation if it can broadcast; otherwise hot values are aggregated first.
    counts_df = aggregate(bucketed_df, [*bucket_keys, value_col], "count(*) AS n").join(
        median_buckets_df, bucket_keys, "left_semi"
    )
    middle_values_df = (
        with_prefix_sums(
            counts_df.join(median_buckets_df, bucket_keys),
            bucket_keys,
            [value_col],
            "n",
        )
        .withColumn("n_before", expr("n_before + below_band"))
        .filter(contains_median)
    )
    return aggregate(
        middle_values_df,
        keys,
        "max(size) AS size",
        f"(min({value_col}) + max({value_col})) / 2 AS median",
    )


def skew_join(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    size_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a stored table with one row and ``size_col`` per group, salting skewed keys across all tasks.

    A key is skewed if it has more than a quarter of an average task's rows, so there are at most four per task.
    Only these keys are broadcast; their rows are salted by a hash of all their columns.
    """
    keys = list(keys)
    num_salts = 4 * get_shuffle_partitions(df)
    is_skewed = f"{size_col} * {num_salts} > {groups_df.selectExpr(f'coalesce(sum({size_col}), 0)').first()[0]}"
    skewed_keys_df = broadcast(
        groups_df.filter(is_skewed).selectExpr(*keys, f"{num_salts} AS salts")
    )
    salt_expr = f"pmod(xxhash64({', '.join(df.columns)}), coalesce(salts, 1)) AS salt"
    replicated_df = groups_df.selectExpr(
        "*", f"explode(sequence(0L, if({is_skewed}, {num_salts - 1}, 0))) AS salt"
    )
    salted_df = df.join(skewed_keys_df, keys, "left").selectExpr(*df.columns, salt_expr)
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, splitting large counts across tasks. Counts must be positive."""
    output_cols = [name for name in df.columns if name != count_col]
    chunks_df = df.selectExpr(
        *output_cols,
        f"explode(sequence({count_col}, 1, -{_MAX_COPIES_PER_ROW})) AS remaining",
    )
    return (
        chunks_df.hint("rebalance")
        .selectExpr(
            *output_cols,
            f"explode(sequence(1, least(remaining, {_MAX_COPIES_PER_ROW}))) AS copy",
        )
        .drop("copy")
    )
