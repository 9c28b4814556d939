"""Connected components for graphs that consist mostly of star subgraphs, some of them very large."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokeline.execution import materialize
from spokeline.llm.joins import salted_join
from spokeline.operators.grouping import aggregate

LINKS_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest id in its component, as ``root``. Roots themselves are omitted.

    ``edges`` should be materialized and have two id columns.

    Alternates large-star and small-star steps (Kiveris et al., SoCC 2014). Before each iteration, every task
    contracts its bounded partition of the edges, like a partial aggregation. No step increases the edge count.
    """
    edges, num_partitions = edges.toDF("node", "root"), max(
        math.ceil(edges.count() / LINKS_PER_TASK), 1
    )
    while True:
        edges = materialize(
            edges.repartition(num_partitions).mapInArrow(
                _contract_partition, "node long, root long"
            )
        )
        if _is_star_forest(edges):
            return edges
        large_star = _with_min_neighbour(
            edges.union(edges.select("root", "node"))
        ).filter("root > node")
        small_star = _with_min_neighbour(
            materialize(
                large_star.selectExpr("root AS node", "least(node, least) AS root")
            )
        )
        edges = small_star.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return salted_join(
        edges,
        aggregate(edges, ["node"], "min(root) AS least"),
        "node",
        spread_by="root",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, true AS points), (root AS id, false AS points)))"
    )
    return (
        aggregate(endpoints, ["id"], "any(points) AND count(*) > 1 AS unsettled")
        .filter("unsettled")
        .count()
        == 0
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    node_ids, endpoints = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edge_arrays]), return_inverse=True
    )
    roots = np.arange(len(node_ids))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = node_ids[roots] != node_ids
    yield pa.record_batch(
        {"node": node_ids[is_non_root], "root": node_ids[roots[is_non_root]]}
    )
