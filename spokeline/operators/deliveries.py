"""Deduplicate delivered rows to one row per key, handling duplicates, conflicts and corrections.

All operators use plain aggregations, so a key with millions of rows is partially aggregated before the shuffle.
"""

import functools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokeline.execution import checkpoint, materialize
from spokeline.operators.grouping import aggregate
from spokeline.operators.validation import with_failure_reason


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def _min_max_per_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the min and max struct of ``value_cols`` per key. They are equal only if all the key's rows match."""
    version_expr = f"struct({', '.join(value_cols)})"
    return aggregate(
        df, keys, f"min({version_expr}) AS least", f"max({version_expr}) AS greatest"
    )


def deduplicate_strict(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, dropping exact duplicates and failing the job if a key has conflicting rows."""
    value_cols = [name for name in df.columns if name not in keys]
    error_expr = (
        f"raise_error(concat_ws(' ', 'differing rows for the key', {', '.join(keys)}))"
    )
    deduped_df = _min_max_per_key(df, keys, value_cols).selectExpr(
        *keys, f"if(least = greatest, least, {error_expr}) AS version"
    )
    return deduped_df.select(*keys, "version.*")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], newer_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``newer_by``. Other columns break ties, so the result is deterministic."""
    order_cols = [
        *newer_by,
        *(name for name in df.columns if name not in (*keys, *newer_by)),
    ]
    latest_df = aggregate(df, keys, f"max(struct({', '.join(order_cols)})) AS version")
    return latest_df.selectExpr(
        *(name if name in keys else f"version.{name}" for name in df.columns)
    )


@dataclass(frozen=True)
class Screening:
    """The validation result for a set of deliveries; see :func:`validate_deliveries`."""

    rows: DataFrame
    verdicts: DataFrame
    keys: list[str]

    def checkpointed(self) -> "Screening":
        """Checkpoint ``verdicts`` to avoid recomputation when a job needs both accepted and rejected rows."""
        return replace(self, verdicts=checkpoint(self.verdicts))

    def accepted(self) -> DataFrame:
        """Return the valid rows, one per key and delivery."""
        return self.verdicts.filter("agreed").select(*self.keys, "version.*")

    def rejected(self) -> DataFrame:
        """Return the invalid and conflicting rows, each with its rejection ``reason``."""
        conflicting_keys_df = materialize(
            self.verdicts.filter("NOT agreed").select(self.keys)
        )
        conflicting_df = self.rows.filter("reason IS NULL").join(
            conflicting_keys_df, self.keys, "left_semi"
        )
        return self.rows.filter("reason IS NOT NULL").unionByName(
            conflicting_df.withColumn("reason", lit("conflicting"))
        )


def validate_deliveries(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    delivery_cols: Sequence[str],
    checks: Mapping[str, str],
) -> Screening:
    """Validate and deduplicate the rows of each delivery.

    Rows that fail a check are rejected, and the rest are deduplicated. If a key has conflicting ``value_cols``
    within one delivery, the correct row cannot be determined, so all of them are rejected.
    """
    validated_df = with_failure_reason(df, checks)
    keys = [key, *delivery_cols]
    min_max_df = _min_max_per_key(
        validated_df.filter("reason IS NULL"), keys, value_cols
    )
    return Screening(
        validated_df,
        min_max_df.selectExpr(*keys, "least AS version", "least = greatest AS agreed"),
        keys,
    )
