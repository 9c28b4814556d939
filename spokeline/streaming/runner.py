"""Helpers for starting streaming queries that checkpoint to the store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokeline.execution import scratch_scope
from spokeline.storage.store import Store


def get_batch_load_id(stream_name: str, batch_id: int) -> str:
    """Return the load ID for a micro-batch's quarantined rows. It is deterministic, so a replay overwrites them."""
    return f"{stream_name}_{batch_id}"


def start_stream(
    store: Store,
    name: str,
    source: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start or resume stream ``name`` with trigger interval ``every``. If unset, process available data and stop."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            process_batch(batch_df, batch_id)

    writer = source.writeStream.foreachBatch(process_batch_with_cleanup).option(
        "checkpointLocation", store.stream_path(name)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
