"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokeline.plans import (
    datasets,
    features,
    ingestion,
    models,
    reports,
    requests,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: query
        for module in (
            ingestion,
            features,
            datasets,
            models,
            requests,
            reports,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
    }
