"""Streaming ingestion of hourly weather readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokeline.execution import materialize
from spokeline.functions.clock import to_epoch_hour, month_label
from spokeline.operators.grouping import aggregate
from spokeline.operators.weather import RECENT_RAIN_ROWS, extend_rain_history
from spokeline.schemas import RAIN_HISTORY_TABLE, RAIN_READING_SCHEMA
from spokeline.storage.store import Store
from spokeline.streaming.runner import start_stream

# Initial lookback window, before a batch's earliest reading, for finding each location's preceding rows.
LOOKBACK_INTERVAL = "INTERVAL 6 HOURS"


def stream_rain_history(
    store: Store, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each location's rain history. A late reading also recomputes the rows after it.

    A location's state is its last three stored rows before the batch. Older history is read only for locations
    that are new or have too few rows within ``LOOKBACK_INTERVAL``.
    """
    table = store.table(RAIN_HISTORY_TABLE)
    table.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_locations = materialize(
            aggregate(batch_df, ["location"], "min(datetime) AS changed_from")
        )
        lookback_start_df = changed_locations.selectExpr(
            f"min(changed_from) - {LOOKBACK_INTERVAL} AS time"
        )
        start_month, start_hour = lookback_start_df.select(
            month_label("time"), to_epoch_hour("time")
        ).first()
        if start_hour is None:
            return
        recent_df = materialize(
            table.read(first_month=start_month)
            .filter(f"hour_no >= {start_hour}")
            .join(changed_locations, "location")
        )
        state_df = _get_rows_before_change(recent_df)
        incomplete_locations = materialize(
            changed_locations.join(
                state_df.filter(f"rows_back = {RECENT_RAIN_ROWS}"),
                "location",
                "left_anti",
            )
        )
        if not incomplete_locations.isEmpty():
            older_df = (
                table.read()
                .filter(f"hour_no < {start_hour}")
                .join(incomplete_locations, "location")
            )
            state_df = _get_rows_before_change(recent_df.unionByName(older_df))
        subsequent_df = recent_df.filter("datetime >= changed_from").join(
            batch_df, ["location", "datetime"], "left_anti"
        )
        series_df = subsequent_df.select(RAIN_READING_SCHEMA.names).unionByName(
            batch_df.distinct()
        )
        table.upsert(
            materialize(extend_rain_history(state_df, series_df)).withColumn(
                "hour_no", to_epoch_hour("datetime")
            )
        )

    return start_stream(
        store,
        "weather",
        readings.select(RAIN_READING_SCHEMA.names),
        process_batch,
        every,
    )


def _get_rows_before_change(history_df: DataFrame) -> DataFrame:
    row_number_expr = (
        "row_number() OVER (PARTITION BY location ORDER BY datetime DESC) AS rows_back"
    )
    return (
        history_df.filter("datetime < changed_from")
        .selectExpr("*", row_number_expr)
        .filter(f"rows_back <= {RECENT_RAIN_ROWS}")
    )
