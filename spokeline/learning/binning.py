"""Bin training rows, pack them into blocks and cache them for repeated boosting passes."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, posexplode

from spokeline.execution import checkpoint
from spokeline.operators.grouping import BUCKET_FLOOR, BUCKETS_PER_LOG_UNIT, log_bucket

# Applies to continuous features. Categorical features get one bin per value, regardless of cardinality.
MAX_BINS = 64
# Smaller tasks are not worth the scheduling overhead; larger ones are expensive to retry.
MIN_ROWS_PER_TASK = 40_000
MAX_ROWS_PER_TASK = 16_000_000

BLOCK_SCHEMA = "bins binary, bin_type string, targets binary"


@dataclass(frozen=True)
class TrainingSet:
    """Binned data in ``blocks`` of a few thousand rows. ``edges[f][b]`` is the upper edge of bin ``b`` of feature ``f``."""

    blocks: DataFrame
    tasks: int
    features: tuple[str, ...]
    edges: list[np.ndarray]
    size: int
    mean: float
    variance: float


def cast_to_doubles(columns: Iterable[str]) -> list[Column]:
    """Cast numeric and boolean columns to double, the only type the tasks handle."""
    return [expr(f"double({name})") for name in columns]


def to_feature_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack double columns into a features-by-rows matrix, converting nulls to NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def encode_block(bins: np.ndarray, targets: np.ndarray) -> pa.RecordBatch:
    """Serialize a block of training rows as one Spark row, to avoid per-row conversion on each pass."""
    return pa.record_batch(
        {
            "bins": [bins.tobytes()],
            "bin_type": [bins.dtype.str],
            "targets": [targets.tobytes()],
        }
    )


def decode_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's features-by-rows bin matrix and its targets."""
    for batch in batches:
        for bins, bin_type, packed_targets in zip(*batch.columns):
            targets = np.frombuffer(packed_targets.as_buffer())
            yield np.frombuffer(bins.as_buffer(), bin_type.as_py()).reshape(
                -1, len(targets)
            ), targets


def compute_bin_edges(
    rows: DataFrame, features: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Compute upper edges for up to ``max_bins`` roughly equal-frequency bins per feature. The last edge is infinite.

    Rows are counted per log-scale bucket, so the range of a double bounds the number of buckets. Unlike a quantile
    sketch, the counts do not depend on partitioning, so the same data always produces the same model.
    """
    values = rows.select(
        posexplode(array(cast_to_doubles(features))).alias("feature_no", "value")
    )
    counts = (
        values.groupBy("feature_no", log_bucket("value").alias("band"))
        .count()
        .toArrow()
        .to_pandas()
    )
    edges = []
    for _, bucket_counts in counts.sort_values("band").groupby("feature_no"):
        buckets = bucket_counts["band"].to_numpy()
        cumulative_counts = bucket_counts["count"].cumsum().to_numpy()
        bins_filled = (
            np.arange(1, len(buckets) + 1)
            if len(buckets) <= max_bins
            else cumulative_counts * max_bins // cumulative_counts[-1]
        )
        is_bin_boundary = np.diff(bins_filled, prepend=0)[:-1] > 0
        log_midpoints = (buckets[:-1] + 1 + buckets[1:])[is_bin_boundary] / (
            2 * BUCKETS_PER_LOG_UNIT
        )
        edges.append(
            np.append(
                np.sign(log_midpoints) * np.expm1(np.abs(log_midpoints)) * BUCKET_FLOOR,
                np.inf,
            )
        )
    return edges


def _pack_blocks(
    rows: DataFrame, features: Sequence[str], label: str, edges: Sequence[np.ndarray]
) -> DataFrame:
    bin_type = np.min_scalar_type(max(map(len, edges)) - 1)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, targets = to_feature_matrix(batch.columns)
            bins = [
                np.searchsorted(feature_edges, column).astype(bin_type)
                for feature_edges, column in zip(edges, columns)
            ]
            yield encode_block(np.stack(bins), targets)

    return rows.select(cast_to_doubles([*features, label])).mapInArrow(
        pack_batches, BLOCK_SCHEMA
    )


@contextmanager
def training_set(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    max_bins: int = MAX_BINS,
    categories: Mapping[str, int] | None = None,
) -> Iterator[TrainingSet]:
    """Bin ``rows`` and cache them until the context exits. Features and label must be finite numbers or booleans.

    ``categories`` maps each categorical feature, indexed from 0, to its cardinality. Each value gets its own bin.
    """
    if max_bins < 2:
        raise ValueError("max_bins must be at least 2")
    all_finite_expr = " AND ".join(
        f"abs(double({name})) < double('Infinity')" for name in (label, *features)
    )
    row_count, valid_count, mean, variance = rows.selectExpr(
        "count(*)", f"count_if({all_finite_expr})", f"avg({label})", f"var_pop({label})"
    ).first()
    if row_count == 0:
        raise ValueError("there are no training rows")
    if valid_count < row_count:
        raise ValueError(
            f"{row_count - valid_count} training rows have a null or infinite value"
        )

    edges_by_feature = {
        name: np.append(np.arange(cardinality - 1) + 0.5, np.inf)
        for name, cardinality in (categories or {}).items()
    }
    continuous_features = [name for name in features if name not in edges_by_feature]
    edges_by_feature |= dict(
        zip(continuous_features, compute_bin_edges(rows, continuous_features, max_bins))
    )
    edges = [edges_by_feature[name] for name in features]
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(math.ceil(row_count / MIN_ROWS_PER_TASK), num_cores),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    # Checkpoint before repartitioning, because a retried task could produce different block boundaries.
    blocks = (
        checkpoint(_pack_blocks(rows, features, label, edges))
        .repartition(num_tasks)
        .persist()
    )
    try:
        yield TrainingSet(
            blocks, num_tasks, tuple(features), edges, row_count, mean, variance
        )
    finally:
        blocks.unpersist()
