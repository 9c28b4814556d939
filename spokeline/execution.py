"""Utilities for persisting intermediate results and running Spark actions concurrently.

Intermediate results are written to the shared directory set by ``spark.checkpoint.dir``, so losing an executor
only loses its running tasks. Broadcast hints are used only for DataFrames whose size is bounded or was counted;
Spark broadcasts other DataFrames only when they are below ``spark.sql.autoBroadcastJoinThreshold``.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spokeline.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Random IDs and measurements compress poorly with Snappy, Spark's default codec.
PARQUET_CODEC = "zstd"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_scope_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope_end", default=None
)


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="spokeline-")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current :func:`scratch_scope`, or else the application's shared directory."""
    parent = (
        _scope.get()
        or f"{get_shared_dir(spark).rstrip('/')}/spokeline-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory and delete it on exit. DataFrames created in the scope must not outlive it."""
    scratch_dir = Location(spark, new_scratch_path(spark, "scope"))
    scratch_dir.make_folder()
    fs, path = scratch_dir.resolve()
    with ExitStack() as stack:
        stack.callback(fs.delete, path, True)
        stack.callback(_scope.reset, _scope.set(scratch_dir.path))
        stack.callback(_scope_exit_stack.reset, _scope_exit_stack.set(stack))
        yield


def register_scope_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the current :func:`scratch_scope` exits. No-op outside a scope."""
    if stack := _scope_exit_stack.get():
        stack.callback(callback)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to reliable storage so that downstream steps can reuse it without recomputation."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Unlike :func:`checkpoint`, this gives the optimizer its true size.

    Use this for lookup tables derived from large inputs: if the result is small, Spark broadcasts it
    without first shuffling the other side of the join.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for inputs with few but expensive rows, such as documents."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list:
    """Run independent actions in a thread pool, wait for all of them and return their results in order."""
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
