"""Graph algorithms implemented as iterative joins. Nodes have an ``id``; edges have a ``source`` and a ``target``."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokeline.execution import checkpoint, materialize
from spokeline.operators.grouping import aggregate

# Each iteration reads the previous state once, so several fit into one plan before the lineage is truncated.
_CHECKPOINT_INTERVAL = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each node's weighted PageRank ``score`` and its total outgoing edge ``weight`` as ``outflow``.

    Dangling nodes (zero outflow) distribute their score evenly over all nodes. Their total score is tracked
    in a virtual node with a null id and updated through its edges, so each iteration needs only one join.
    """
    edges = materialize(edges)
    outflows_df = aggregate(edges, [expr("source AS id")], "sum(weight) AS outflow")
    nodes = materialize(nodes.join(outflows_df, "id", "left").fillna(0, ["outflow"]))
    node_count, dangling_count = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(outflow = 0)"
    ).first()

    virtual_node_df = nodes.sparkSession.range(1).selectExpr(
        "NULL AS target", f"{dangling_count}D / {node_count} AS share"
    )
    uniform_df = nodes.selectExpr(
        "id AS target", f"1D / {node_count} AS share"
    ).unionByName(virtual_node_df)
    normalized_edges_df = edges.join(nodes, expr("source = id")).selectExpr(
        "source", "target", "weight / outflow AS share"
    )
    virtual_edges_df = normalized_edges_df.join(
        nodes, expr("target = id AND outflow = 0")
    ).selectExpr("source", "NULL AS target", "share")
    transitions_df = materialize(
        normalized_edges_df.unionByName(virtual_edges_df)
        .selectExpr("*", "0D AS restart")
        .unionByName(
            uniform_df.selectExpr(
                "NULL AS source", "*", f"{1 - damping}D * share AS restart"
            )
        )
    )

    scores_df = uniform_df.selectExpr("target AS id", "share AS score")
    for iteration in range(1, iterations + 1):
        contributions_df = scores_df.join(transitions_df, expr("id <=> source"))
        scores_df = aggregate(
            contributions_df,
            [expr("target AS id")],
            f"sum({damping}D * score * share + restart) AS score",
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores_df = checkpoint(scores_df)
    return nodes.join(scores_df, "id")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``component``, labelled by its minimum id, and the component ``size``. Edges are undirected.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each iteration maps every node to
    the minimum of itself and its neighbours under a new random ordering. The graph shrinks by a constant factor
    per iteration, so even a long chain converges in a logarithmic number of iterations.
    """
    mappings = []
    for iteration in itertools.count():
        undirected_df = edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        distinct_edges_df = materialize(
            undirected_df.filter("source != target").distinct()
        )
        if distinct_edges_df.isEmpty():
            break
        min_hash_endpoint = f"if(xxhash64(source, {iteration}) <= xxhash64(target, {iteration}), source, target)"
        candidates_df = distinct_edges_df.selectExpr(
            "explode(array(source, target)) AS id", f"{min_hash_endpoint} AS offer"
        )
        mapping_df = materialize(
            aggregate(
                candidates_df,
                ["id"],
                f"min(struct(xxhash64(offer, {iteration}), offer)).offer AS root",
            )
        )
        mappings.append(mapping_df)
        edges = distinct_edges_df
        for endpoint in ("source", "target"):
            edges = (
                edges.join(mapping_df.toDF(endpoint, "root"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )

    # Compose the mappings in reverse order so that small tables are joined before large ones.
    *earlier_mappings, roots_df = nodes.selectExpr("id", "id AS root"), *mappings
    for mapping_df in reversed(earlier_mappings):
        composed_df = mapping_df.join(
            roots_df.toDF("root", "later_root"), "root", "left"
        )
        roots_df = composed_df.selectExpr("id", "coalesce(later_root, root) AS root")
    components_df = aggregate(
        roots_df, ["root"], "min(id) AS component", "count(*) AS size"
    )
    return roots_df.join(components_df, "root").drop("root")


def shortest_paths(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum total ``length`` from any of ``origins`` to each reachable node, as ``distance``.

    Edges must have positive lengths and must not be self-loops. Relaxation runs until convergence, so there is
    no hop limit; each iteration relaxes only the edges of nodes whose distance improved in the previous one.
    """
    edges = edges.select("source", "target", "length")
    # A zero-length self-loop carries each node's best distance into the next iteration.
    self_loops_df = (
        origins.select("id")
        .union(edges.select("target"))
        .distinct()
        .selectExpr("id", "id", "0D")
    )
    edges = materialize(edges.union(self_loops_df))

    distances_df = origins.selectExpr("id", "0D AS distance", "true AS improved")
    while not distances_df.filter("improved").isEmpty():
        for _ in range(_CHECKPOINT_INTERVAL):
            distances_df = aggregate(
                distances_df.join(
                    edges, expr("id = source AND (improved OR source = target)")
                ),
                [expr("target AS id")],
                "min(distance + length) AS distance",
                "NOT min(distance + length) <=> min(if(source = target, distance, NULL)) AS improved",
            )
        distances_df = checkpoint(distances_df)
    return distances_df.drop("improved")
