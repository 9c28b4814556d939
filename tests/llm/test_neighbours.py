import math

import numpy as np
import pytest

from spokeline.execution import scratch_scope
from spokeline.llm import neighbours, queries
from spokeline.llm.neighbours import BitCodeIndex, BitCodes, random_rotation
from tests.llm.support import sample_rows
from tests.support import data_dir, make_dataframe, values

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def recall(results: list[tuple], vectors: np.ndarray, query_ids: range) -> float:
    cosines = l2_normalize(vectors[query_ids]) @ l2_normalize(vectors).T
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert all(
        abs(score - cosines[query_ids.index(query_id), neighbour_id]) < 1e-12
        for query_id, _, neighbour_id, score in results
    )
    cosines[np.arange(len(query_ids)), query_ids] = -2
    true_neighbours = np.argsort(-cosines, axis=1, kind="stable")[:, :5]
    return np.mean(
        [
            neighbour_id in true_neighbours[query_ids.index(query_id)]
            for query_id, _, neighbour_id, _ in results
        ]
    )


@pytest.mark.parametrize(("dimension", "offset"), [(64, 0), (64, 3), (300, 0)])
def test_estimates_are_unbiased_and_error_bounds_hold_and_prune_candidates(
    dimension, offset
):
    query, *unit_vectors = l2_normalize(
        np.random.default_rng(1).normal(offset, 1, (8000, dimension))
    )
    estimates, bounds = BitCodes.of(
        np.array(unit_vectors), random_rotation(dimension, 0)
    ).estimate(query)
    cosines = unit_vectors @ query
    assert abs(np.mean(estimates - cosines)) < 0.1 * np.std(cosines)
    assert np.mean(cosines <= estimates + bounds) > 0.98
    assert np.mean(estimates + bounds >= np.sort(cosines)[-5]) < 0.25


def test_recall_across_multiple_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_SHARD", 10_000)
    vectors = (
        np.random.default_rng(2).normal(size=(2000, 24))
        * np.geomspace(0.01, 100, 2000)[:, None]
    )
    embeddings_df = make_dataframe(
        spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    neighbours_df = BitCodeIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 4 = 0")
    )
    assert (
        recall(
            values(neighbours_df, *neighbours_df.columns), vectors, range(0, 2000, 4)
        )
        > 0.97
    )


def test_saved_index_is_usable_after_scratch_cleanup(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "VALUES_PER_SHARD", 3000)
    vectors = np.random.default_rng(3).normal(size=(500, 16))
    embeddings_df = make_dataframe(
        spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    with scratch_scope(spark):
        BitCodeIndex.build(embeddings_df, seed=7).save(str(tmp_path))
    neighbours_df = BitCodeIndex.load(spark, str(tmp_path)).search(
        embeddings_df.filter("vec_id % 10 = 0")
    )
    assert (
        recall(
            values(neighbours_df, *neighbours_df.columns), vectors, range(0, 500, 10)
        )
        > 0.97
    )


def test_handles_invalid_vectors_ties_duplicates_and_mixed_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 2.0]),
        *((n, [1.0, 2.0]) for n in range(10, 70)),
        (11, [1.0, 2.0]),
    ]
    rows += [(80, [1e300, 0.0, 0.0]), (81, [-1e-300, 0.0, 0.0]), (90, [1.0])]
    embeddings_df = make_dataframe(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "0 AS shard", "0 AS score", "0 AS dimension"
    )
    neighbours_df = BitCodeIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id NOT BETWEEN 13 AND 69"), k=2
    )
    ties = [
        (10, 1, 11),
        (10, 2, 12),
        (11, 1, 10),
        (11, 2, 12),
        (12, 1, 10),
        (12, 2, 11),
    ]
    expected = [
        *((*tie, pytest.approx(1)) for tie in ties),
        (80, 1, 81, -1),
        (81, 1, 80, -1),
    ]
    assert values(neighbours_df, *neighbours_df.columns) == expected
    assert (
        BitCodeIndex.build(embeddings_df.limit(0)).search(embeddings_df).collect() == []
    )


def test_query_meets_recall_target(spark):
    rows = sorted(sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"])
    neighbours_df = queries.nearest_neighbours(spark, data_dir("sf0.1"))
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        recall(
            values(neighbours_df, *neighbours_df.columns),
            vectors,
            range(0, len(rows), 50),
        )
        > 0.97
    )
