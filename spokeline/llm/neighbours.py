"""Approximate nearest-neighbour search by cosine similarity using RaBitQ (Gao and Long, SIGMOD 2024).

Vectors are hash-partitioned into shards of bounded size. Within a shard, each unit vector is centred on the shard
centroid, randomly rotated and quantized to sign bits plus three correction scalars. A query estimates similarities
with popcounts, then computes exact ones only for vectors whose upper bound reaches its current top k.
Every query block is searched against every shard; only each shard's top k per query are shuffled downstream.

Null and zero vectors, vectors with a null or non-finite component, and rows with a null ``vec_id`` are dropped. Only
vectors of the same dimension are compared. Rows are deduplicated by ``vec_id``, keeping the greatest embedding.
"""

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size

from spokeline.execution import materialize, get_shuffle_partitions
from spokeline.files import Location
from spokeline.llm.joins import hash_bucket
from spokeline.operators.grouping import aggregate

# Shorter vectors are padded before rotation, which tightens the error bound.
MIN_CODE_BITS = 256
QUERY_BITS = 4
# Error bound in standard deviations of the estimation error; it holds about 99% of the time.
CONFIDENCE = 2.4

# Target number of vector components per index shard and per query block.
VALUES_PER_SHARD = 1 << 20

_SHARD_SCHEMA = "dimension int, shard long, ids binary, vectors binary, centre binary, codes binary, corrections binary"


@dataclass(frozen=True)
class BitCodeIndex:
    """RaBitQ index: a materialized table with one row per shard, the shard count, and the rotation seed."""

    table: DataFrame
    shards: int
    seed: int

    @classmethod
    def build(cls, embeddings: DataFrame, seed: int = 0) -> "BitCodeIndex":
        """Index all valid (``vec_id``, ``embedding``) rows. No training sample is needed."""
        vectors, num_shards = _partition_embeddings(embeddings, "shard")
        table = vectors.groupBy("dimension", "shard").applyInArrow(
            lambda rows: _encode_shard(rows, seed), _SHARD_SCHEMA
        )
        return cls(materialize(table), num_shards, seed)

    def save(self, folder: str) -> None:
        """Save the index to a new ``folder`` for use by other applications. The metadata file is written last."""
        location = Location(self.table.sparkSession, folder)
        self.table.write.parquet((location / "shards.parquet").path)
        (location / "index.json").write_text(
            json.dumps({"shards": self.shards, "seed": self.seed})
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BitCodeIndex":
        """Load an index written by :meth:`save`."""
        location = Location(spark, folder)
        metadata = json.loads((location / "index.json").read_text())
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(
                (location / "shards.parquet").path
            ),
            **metadata,
        )

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Find up to ``k`` approximate nearest neighbours per query, excluding the query's own ``vec_id``.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine similarity
        of the original vectors. Ties go to the smaller ``vec_id``.
        """
        if k < 1:
            raise ValueError("k must be positive")
        (queries, num_blocks), seed, keys = (
            _partition_embeddings(queries, "block"),
            self.seed,
            ("dimension", "shard", "block"),
        )
        index_side = self.table.withColumn(
            "block", expr(f"explode(sequence(0L, {num_blocks - 1}))")
        )
        query_side = queries.withColumn(
            "shard", expr(f"explode(sequence(0L, {self.shards - 1}))")
        )
        # Each (shard, block) pair is small but CPU-heavy, so set the partition count to stop AQE coalescing by size.
        num_partitions = min(
            2 * num_blocks * self.shards,
            max(get_shuffle_partitions(queries), self.shards),
        )
        index_side, query_side = (
            df.repartition(num_partitions, *keys).groupBy(*keys)
            for df in (index_side, query_side)
        )
        candidates = index_side.cogroup(query_side).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, seed),
            "query_id long, vec_id long, score double",
        )
        rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return candidates.selectExpr("query_id", rank_sql, "vec_id", "score").filter(
            f"rank <= {k}"
        )


@dataclass(frozen=True)
class BitCodes:
    """Quantized unit vectors: bit-packed ``codes`` and ``corrections`` (scale, error factor, centroid dot product)."""

    rotation: np.ndarray
    centre: np.ndarray
    codes: np.ndarray
    corrections: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, rotation: np.ndarray) -> "BitCodes":
        num_bits = rotation.shape[1]
        centroid = unit_vectors.mean(axis=0)
        rotated = (unit_vectors - centroid) @ rotation
        norms = np.linalg.norm(rotated, axis=1)
        projections = np.abs(rotated).sum(axis=1) / math.sqrt(num_bits)
        scales = np.divide(
            norms**2,
            projections,
            out=np.zeros(len(unit_vectors)),
            where=projections > 0,
        )
        errors = np.sqrt(np.maximum(scales**2 - norms**2, 0) / (num_bits - 1))
        return cls(
            rotation,
            centroid,
            _pack_bits(rotated > 0).T.copy(),
            np.stack([scales, errors, unit_vectors @ centroid]),
        )

    def estimate(self, unit_query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's estimated cosine similarity to ``unit_query`` and the error bound of that estimate."""
        num_bits, (scales, errors, centroid_dots) = (
            self.rotation.shape[1],
            self.corrections,
        )
        rotated = (unit_query - self.centre) @ self.rotation
        max_level = (1 << QUERY_BITS) - 1
        max_abs = max(np.abs(rotated).max(), 1e-12)
        quantized = np.rint((rotated / max_abs + 1) / 2 * max_level).astype(np.uint8)

        # Each query bit plane is a sign vector, so its dot product with a code follows from their Hamming distance.
        distances = np.zeros(self.codes.shape[1], np.int32)
        for plane in range(QUERY_BITS):
            popcounts = np.bitwise_count(
                self.codes ^ _pack_bits(quantized >> plane & 1)[:, None]
            )
            distances += popcounts.sum(axis=0, dtype=np.int32) << plane
        code_dots = (max_level * num_bits - 2 * distances) * (
            max_abs / max_level / math.sqrt(num_bits)
        )

        estimates = (
            scales * code_dots
            + centroid_dots
            + (unit_query - self.centre) @ self.centre
        )
        rounding_std = max_abs / max_level / math.sqrt(3)
        return (
            estimates,
            CONFIDENCE
            * np.sqrt(errors**2 * (rotated @ rotated) + (scales * rounding_std) ** 2)
            + 1e-9,
        )


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a random matrix with orthonormal rows that maps vectors of size ``dimension`` into the code space."""
    num_bits = max(64 * math.ceil(dimension / 64), MIN_CODE_BITS)
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimension))
    )
    return (q * np.sign(np.diag(r))).T


def _partition_embeddings(
    embeddings: DataFrame, bucket_col: str
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with their hash bucket in ``bucket_col``, and the bucket count."""
    df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    no_null_or_inf = "array_contains(embedding, double('inf')) IS FALSE"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {no_null_or_inf} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    )
    num_values = valid_df.selectExpr(
        "coalesce(sum(cardinality(embedding)), 0)"
    ).first()[0]
    num_buckets = max(math.ceil(num_values / VALUES_PER_SHARD), 1)
    vectors = aggregate(valid_df, ["vec_id"], "max(embedding) AS embedding")
    return (
        vectors.withColumns(
            {
                "dimension": size("embedding"),
                bucket_col: hash_bucket(num_buckets, "vec_id"),
            }
        ),
        num_buckets,
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Scale each embedding by a power of two, which avoids overflow and underflow in norms and preserves cosines."""
    vectors = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _encode_shard(rows: pa.Table, seed: int) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = _to_scaled_matrix(rows)
    bit_codes = BitCodes.of(
        vectors / np.linalg.norm(vectors, axis=1)[:, None],
        random_rotation(vectors.shape[1], seed),
    )
    shard = rows.select(["dimension", "shard"]).slice(0, 1)
    arrays = (
        rows["vec_id"].to_numpy(),
        vectors,
        bit_codes.centre,
        bit_codes.codes,
        bit_codes.corrections,
    )
    for name, values in zip(
        ("ids", "vectors", "centre", "codes", "corrections"), arrays
    ):
        shard = shard.append_column(name, pa.array([values.tobytes()]))
    return shard


def _search_shard(shard: pa.Table, queries: pa.Table, k: int, seed: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(queries):
        shard_row = shard.to_pylist()[0]
        ids = np.frombuffer(shard_row["ids"], np.int64)
        vectors = np.frombuffer(shard_row["vectors"]).reshape(len(ids), -1)
        bit_codes = BitCodes(
            random_rotation(shard_row["dimension"], seed),
            np.frombuffer(shard_row["centre"]),
            np.frombuffer(shard_row["codes"], np.uint64).reshape(-1, len(ids)),
            np.frombuffer(shard_row["corrections"]).reshape(-1, len(ids)),
        )
        for query_id, query in zip(
            queries["vec_id"].to_pylist(), _to_scaled_matrix(queries)
        ):
            top_k, scores = _rerank_top_k(
                bit_codes, vectors, query, np.flatnonzero(ids != query_id), k
            )
            results.append((np.full(len(top_k), query_id), ids[top_k], scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _rerank_top_k(
    bit_codes: BitCodes,
    vectors: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune candidates by their error bounds, then return the indices and exact similarities of the top ``k``."""
    query_norm = np.linalg.norm(query)

    def compute_cosines(indices: np.ndarray) -> np.ndarray:
        return (vectors[indices] * query).sum(axis=1) / (
            np.linalg.norm(vectors[indices], axis=1) * query_norm
        )

    if len(candidates) > 4 * k:
        estimates, bounds = (
            values[candidates] for values in bit_codes.estimate(query / query_norm)
        )
        shortlist = candidates[np.argpartition(estimates, -4 * k)[-4 * k :]]
        candidates = np.union1d(
            shortlist,
            candidates[estimates + bounds >= np.sort(compute_cosines(shortlist))[-k]],
        )
    scores = compute_cosines(candidates)
    top_k = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_k], scores[top_k]
