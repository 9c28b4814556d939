"""Read executed query plans and task metrics from the Spark event log."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

EVENT_LOG_CONF = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxMetadataStringLength": "300",
}


@dataclass
class ExecutionMetrics:
    """The final physical plan of every query, including writes, and task metrics grouped by stage."""

    plans: dict[int, dict] = field(default_factory=dict)
    tasks: dict[int, list[dict]] = field(default_factory=lambda: defaultdict(list))

    def nodes(self) -> Iterator[dict]:
        stack = list(self.plans.values())
        while stack:
            node = stack.pop()
            stack += node["children"]
            yield node

    def scans(self, path: str) -> int:
        return sum(
            path in node["metadata"].get("Location", "") for node in self.nodes()
        )

    def rows_read(self) -> int:
        return sum(
            task["Input Metrics"]["Records Read"]
            for stage in self.tasks.values()
            for task in stage
        )

    def rows_written(self) -> int:
        return sum(
            task["Output Metrics"]["Records Written"]
            for stage in self.tasks.values()
            for task in stage
        )

    def bytes_shuffled(self) -> int:
        tasks = (task for stage in self.tasks.values() for task in stage)
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )

    def largest_result(self) -> int:
        """Return the size of the largest task result, in bytes."""
        return max(
            task["Result Size"] for stage in self.tasks.values() for task in stage
        )

    def rows_received(self) -> list[list[int]]:
        """Return the number of shuffle records read by each task, grouped by stage."""
        return [
            [task["Shuffle Read Metrics"]["Total Records Read"] for task in stage]
            for stage in self.tasks.values()
        ]


@contextmanager
def recording(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Capture execution metrics for a ``with`` block. The yielded object is populated when the block exits."""
    wait_for_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob(
        f"{spark.sparkContext.applicationId}*"
    )
    wait_for_events()
    metrics = ExecutionMetrics()
    start_offset = log_path.stat().st_size
    yield metrics
    wait_for_events()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for event in map(json.loads, log_file):
            if "sparkPlanInfo" in event:
                metrics.plans[event["executionId"]] = event["sparkPlanInfo"]
            elif "Task Metrics" in event:
                metrics.tasks[event["Stage ID"]].append(event["Task Metrics"])
