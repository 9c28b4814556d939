"""Streaming scoring of trip requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from spokeline.execution import materialize
from spokeline.jobs.scoring import RequestDesk
from spokeline.learning.duration_model import DurationModel
from spokeline.operators.grouping import aggregate
from spokeline.schemas import RESPONSE_TABLE
from spokeline.streaming.runner import get_batch_load_id, start_stream

_NUM_ID_RANGES = 16


def _build_id_range_filter(batch_df: DataFrame) -> str:
    """Build a predicate of a few ranges covering the batch's request IDs, so the scan can skip unrelated files."""
    min_id, max_id = batch_df.selectExpr("min(request_id)", "max(request_id)").first()
    if min_id is None:
        return "false"
    bucket = expr(f"request_id div {(max_id - min_id) // _NUM_ID_RANGES + 1}")
    ranges = aggregate(
        batch_df, [bucket], "min(request_id)", "max(request_id)"
    ).collect()
    return " OR ".join(
        f"request_id BETWEEN {low} AND {high}" for _, low, high in ranges
    )


def stream_responses(
    scorer: RequestDesk, requests: DataFrame, model_path: str, every: str | None = None
) -> StreamingQuery:
    """Score each valid request exactly once with a saved model, even if it is duplicated or arrives late."""
    model = DurationModel.load(scorer.store.spark, model_path)
    table = scorer.store.table(RESPONSE_TABLE)
    table.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        request_ids = materialize(batch_df.select("request_id"))
        # Read only earlier batches so that a replay does not deduplicate against its own previous attempt.
        scored_ids = (
            table.read(before_batch=batch_id)
            .select("request_id")
            .filter(_build_id_range_filter(request_ids))
        )
        duplicate_ids = scored_ids.join(request_ids, "request_id", "left_semi")
        unscored_df = batch_df.join(duplicate_ids, "request_id", "left_anti")
        table.append_batch(
            scorer.answers(unscored_df, model, get_batch_load_id("requests", batch_id)),
            batch_id,
        )

    return start_stream(scorer.store, "requests", requests, process_batch, every)
