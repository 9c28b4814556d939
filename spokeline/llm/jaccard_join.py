"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (PPJoin+; Xiao et al., WWW 2008).

Texts are split on ASCII whitespace, with A-Z lowercased. Each document becomes the set of its distinct shingles of
``shingle_words`` words. A shorter document has one shingle, and one with null text or no words has none and never
matches. Two documents match when their intersection is at least ``percent`` percent of their union.

Identical sets are first deduplicated to one representative. The remaining sets are joined on their rarest shingles,
subject to the length and positional filters. Each distinct pair then goes through the suffix filter and is verified once.

Results are keyed by ``doc_id``: rows with a null id are ignored, and of the rows sharing an id only the one with the
largest set is used. :func:`drop_near_duplicates` evaluates every row.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)

from spokeline.execution import materialize, get_shuffle_partitions
from spokeline.llm.blocks import iter_and_release_memory
from spokeline.llm.components import find_connected_components
from spokeline.llm.joins import (
    broadcast_if_small,
    fits_broadcast,
    hash_bucket,
    salted_join,
)
from spokeline.llm.shingle_sets import TOKEN_FREQUENCY, build_shingle_sets
from spokeline.operators.deliveries import get_latest_per_key
from spokeline.operators.grouping import aggregate

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# Performance tuning only. These values never affect the result.
DOCUMENTS_PER_SLICE = 200
SET_BYTES_PER_CELL = 16 << 20
CHEAP_PAIRS_PER_POSTING = 200
SUFFIX_DEPTH = 2

_VERIFIED_PAIR_SCHEMA = "probe_id long, doc_id long, similarity double"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class JaccardJoin:
    """Similarity self-join of ``docs``. The constructor eagerly reads the texts and materializes their shingle sets."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        percent: int = MIN_SIMILARITY_PERCENT,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingle_words must be positive and percent between 1 and 100"
            )
        self.percent = percent
        # SQL expression for a token's number of salt buckets (slices), so that a hot token does not land on one task.
        self._slices = f"least(ceil({TOKEN_FREQUENCY} / {DOCUMENTS_PER_SLICE}), {4 * get_shuffle_partitions(docs)})"
        texts = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
        sets = build_shingle_sets(
            texts.filter("doc_id IS NOT NULL"), shingle_words, percent
        )
        fingerprint_expr = "if(size > 0 AND length(shared) = 8 * size, unhex(md5(shared)), NULL) AS fingerprint"
        self._sets = _materialize_and_clean_shuffle(
            sets.selectExpr("*", fingerprint_expr)
        )
        has_duplicate_ids, set_bytes = self._sets.selectExpr(
            "count(*) > count(DISTINCT doc_id)",
            "coalesce(sum(8 * size) FILTER (WHERE cardinality(prefix) > 0), 0)",
        ).first()
        self._cells = max(
            math.ceil(set_bytes / SET_BYTES_PER_CELL),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        if has_duplicate_ids:
            self._sets = _materialize_and_clean_shuffle(
                get_latest_per_key(self._sets, ["doc_id"], newer_by=["size"])
            )

        fingerprints = self._sets.filter("fingerprint IS NOT NULL").select(
            "doc_id", "fingerprint"
        )
        representatives = aggregate(
            fingerprints, ["fingerprint"], "min(doc_id) AS representative"
        )
        duplicates = salted_join(
            fingerprints, representatives, "fingerprint", spread_by="doc_id"
        ).filter("doc_id != representative")
        self._copies = materialize(duplicates.select("doc_id", "representative"))

    def membership(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``representative``, the smallest ``doc_id`` with the same set."""
        return self._per_document(self._copies, "representative")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives, as ``left_id`` < ``right_id`` with their ``similarity``.

        Near-duplicates of one text all match each other. :meth:`components` groups them without listing the pairs.
        """
        postings = self._postings()
        candidates = materialize(
            self._candidates(postings, postings, "probe.doc_id < other.doc_id")
        )
        return (
            self._verified(candidates)
            .filter("similarity IS NOT NULL")
            .toDF("left_id", "right_id", "similarity")
        )

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in its connected component.

        Pairs that are already connected need no comparison. In the first pass, and while many pairs remain, documents
        are compared with only one pivot per prefix shingle, which clusters near-duplicates in linear work. The final
        pass compares all candidates that are still in different components, so no match is missed.
        """
        base_postings = self._postings()
        postings = base_postings.withColumn("component", col("doc_id"))
        candidates = self._with_pivots(
            _find_cross_component_tokens(postings, attempt=0), postings
        )
        verified_pairs = _materialize_and_clean_shuffle(
            self._verified(materialize(candidates))
        )
        prev_pair_count = math.inf
        is_final_pass = False
        for attempt in itertools.count(1):
            edges = verified_pairs.filter("similarity IS NOT NULL").select(
                "probe_id", "doc_id"
            )
            roots = find_connected_components(edges.union(self._copies))
            if is_final_pass:
                break
            postings_with_roots = base_postings.join(
                broadcast_if_small(roots.toDF("doc_id", "root")), "doc_id", "left"
            )
            postings = postings_with_roots.selectExpr(
                *base_postings.columns, "coalesce(root, doc_id) AS component"
            )
            cross_component_tokens = materialize(
                _find_cross_component_tokens(postings, attempt)
            )
            pair_count, posting_count = cross_component_tokens.selectExpr(
                "sum(pairs)", "sum(members)"
            ).first()
            if pair_count is None:
                break
            is_final_pass = (
                pair_count <= CHEAP_PAIRS_PER_POSTING * posting_count
                or pair_count > 0.75 * prev_pair_count
            )
            prev_pair_count = pair_count
            candidates = (
                self._across_components if is_final_pass else self._with_pivots
            )(cross_component_tokens, postings)
            verified_pairs = verified_pairs.union(
                _materialize_and_clean_shuffle(
                    self._verified(
                        materialize(_exclude_rejected_pairs(candidates, verified_pairs))
                    )
                )
            )
        return self._per_document(roots, "component_id")

    def _per_document(self, id_mapping: DataFrame, name: str) -> DataFrame:
        mapped_sets = self._sets.join(id_mapping.toDF("doc_id", name), "doc_id", "left")
        return mapped_sets.selectExpr(
            "doc_id", "size AS n_shingles", f"coalesce({name}, doc_id) AS {name}"
        )

    def _postings(self) -> DataFrame:
        """Build the inverted index, with one row per representative and prefix token that can produce a match.

        ``remaining`` counts the shingles from that token onward. A token is ``early`` if enough remain to match a set
        of equal or greater size. The first token shared by two matching sets is early in the smaller one, so texts
        that share only boilerplate never become candidates.
        """
        sets = self._sets.filter("cardinality(prefix) > 0").join(
            broadcast_if_small(self._copies), "doc_id", "left_anti"
        )
        shared_count_expr = (
            f"cardinality(prefix) + ({self.percent} * size + 99) div 100 - 1 AS shared"
        )
        postings = sets.selectExpr(
            "doc_id", "size", shared_count_expr, "posexplode(prefix) AS (place, token)"
        ).selectExpr(
            "token",
            f"pmod(xxhash64(doc_id), {self._slices}) AS slice",
            "doc_id",
            "size",
            "shared - place AS remaining",
        )
        postings = postings.selectExpr(
            "*",
            f"{100 + self.percent} * remaining >= {2 * self.percent} * size AS early",
        )
        joinable_tokens = aggregate(
            postings, ["token"], "count(*) > 1 AND any(early) AS useful"
        ).filter("useful")
        return _materialize_and_clean_shuffle(
            postings.join(
                self._in_all_slices(joinable_tokens), ["token", "slice"], "left_semi"
            )
        )

    def _in_all_slices(self, token_rows: DataFrame) -> DataFrame:
        return token_rows.withColumn(
            "slice", expr(f"explode(sequence(0, {self._slices} - 1))")
        )

    def _with_pivots(self, contested: DataFrame, postings: DataFrame) -> DataFrame:
        return self._candidates(
            contested.select("token", "pivot.*"),
            postings,
            "probe.component != other.component",
        )

    def _across_components(
        self, contested: DataFrame, postings: DataFrame
    ) -> DataFrame:
        """Return all cross-component candidate pairs.

        Only documents outside a token's largest component (``host``) probe, which avoids self-joining that component.
        """
        postings_with_host = postings.join(
            self._in_all_slices(contested.select("token", "host")), ["token", "slice"]
        )
        unique_pair_condition = (
            "other.component = probe.host OR probe.component < other.component"
        )
        return self._candidates(
            postings_with_host.filter("component != host"),
            postings,
            unique_pair_condition,
        )

    def _candidates(
        self, probes: DataFrame, postings: DataFrame, pair_condition: str
    ) -> DataFrame:
        """Return distinct pairs that share a prefix token and pass ``pair_condition`` and the length and positional filters."""
        percent = self.percent
        join_conditions = (
            "probe.token = other.token AND probe.slice = other.slice AND probe.meets_early = other.early",
            pair_condition,
            f"100 * least(probe.size, other.size) >= {percent} * greatest(probe.size, other.size)",
            f"{100 + percent} * least(probe.remaining, other.remaining) >= {percent} * (probe.size + other.size)",
        )
        probes = probes.withColumn(
            "meets_early", expr("explode(if(early, array(true, false), array(true)))")
        )
        joined = (
            self._in_all_slices(probes)
            .alias("probe")
            .join(postings.alias("other"), list(map(expr, join_conditions)))
        )
        joined = _with_pair_key(
            joined.selectExpr("probe.doc_id AS probe_id", "other.doc_id AS doc_id")
        )
        return aggregate(
            joined,
            ["low", "high"],
            "min(probe_id) AS probe_id",
            "max(doc_id) AS doc_id",
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Compute ``similarity`` for materialized candidate pairs. It is null for pairs below the threshold.

        Sets are hash-partitioned into buckets (cells) of bounded size. A probe's set is shuffled once to each bucket
        that contains any of its candidates, regardless of how many it contains.
        """
        sets = self._sets.select("doc_id", "size", "shared")
        cell = hash_bucket(self._cells, "doc_id").alias("cell")
        probes = aggregate(
            candidates, ["probe_id", cell], "collect_list(doc_id) AS partners"
        )
        probes = probes.withColumnRenamed("probe_id", "doc_id")
        build_ids = candidates.select("doc_id")
        if fits_broadcast(candidates):
            probes = broadcast(probes)
            build_ids = broadcast(build_ids)
        build_sets = sets.join(build_ids, "doc_id", "left_semi").select("*", cell)
        cell_rows = build_sets.unionByName(
            sets.join(probes, "doc_id"), allowMissingColumns=True
        )
        sorted_rows = cell_rows.repartition("cell").sortWithinPartitions(
            "cell", expr("partners IS NOT NULL")
        )
        percent = self.percent
        return sorted_rows.mapInArrow(
            lambda batches: iter_and_release_memory(_verify_cells(batches, percent)),
            _VERIFIED_PAIR_SCHEMA,
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each connected component, preserving all columns.

    Identical rows are deduplicated, and different texts that share an id are evaluated independently. A hash of the
    text breaks ties. Rows without words never match, so they are all kept.
    """
    if docs.selectExpr("count(*) > count(DISTINCT doc_id)").first()[0]:
        return _deduplicate_by_row_number(docs, shingle_words, percent)
    components = JaccardJoin(docs, shingle_words, percent).components()
    duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _deduplicate_by_row_number(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Deduplicate using surrogate keys when ``doc_id`` has nulls or duplicates.

    The keys are materialized so that a task retry cannot change them.
    """
    keyed_docs = materialize(
        docs.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("doc_id")
        )
    )
    components = JaccardJoin(
        keyed_docs.select("doc_id", "row.text"), shingle_words, percent
    ).components()
    rank_expr = "struct(row.doc_id IS NULL, row.doc_id AS own_id, xxhash64(row.text), doc_id) AS rank"
    ranked = components.join(keyed_docs.selectExpr("doc_id", rank_expr), "doc_id")
    retained_ids = materialize(
        aggregate(ranked, ["component_id"], "min(rank).doc_id AS doc_id").select(
            "doc_id"
        )
    )
    return keyed_docs.join(
        broadcast_if_small(retained_ids), "doc_id", "left_semi"
    ).select("row.*")


def _materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with shuffle file cleanup enabled, so large shuffles free their disk space immediately."""
    conf = rows.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def _find_cross_component_tokens(postings: DataFrame, attempt: int) -> DataFrame:
    """Return the tokens that occur in multiple components. ``host`` is the component with the most postings for a token.

    On the first attempt, ``pivot`` is the document with the smallest fraction of rarer shingles, which is likely the
    original of its cluster. Later attempts choose the pivot by hash.
    """
    priority_expr = f"xxhash64(doc_id, {attempt})" if attempt else "-remaining / size"
    pivot_expr = f"min(struct({priority_expr} AS priority, doc_id, component, size, remaining, early)) AS pivot"
    component_stats = aggregate(
        postings,
        ["token", "component"],
        "count(*) AS n",
        "count_if(early) AS n_early",
        pivot_expr,
    )
    return aggregate(
        component_stats,
        ["token"],
        "max(struct(n, component)).component AS host",
        "min(pivot) AS pivot",
        "sum(n) AS members",
        "double(sum(n)) * least(sum(n) - max(n), sum(n_early)) AS pairs",
    ).filter("pairs > 0")


def _with_pair_key(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "*", "least(probe_id, doc_id) AS low", "greatest(probe_id, doc_id) AS high"
    )


def _exclude_rejected_pairs(candidates: DataFrame, verdicts: DataFrame) -> DataFrame:
    return candidates.join(
        _with_pair_key(verdicts.filter("similarity IS NULL")),
        ["low", "high"],
        "left_anti",
    )


def _verify_cells(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    current_cell, build_sets = None, {}
    for batch in batches:
        similarities = []
        for cell, doc_id, size, shared_tokens, candidate_ids in zip(
            *(batch[name].to_pylist() for name in ("cell", "doc_id", "size")),
            batch["shared"],
            batch["partners"],
        ):
            if cell != current_cell:
                current_cell, build_sets = cell, {}
            tokens = np.frombuffer(shared_tokens.as_py(), np.int64)
            if candidate_ids.is_valid:
                similarities += [
                    _verify_jaccard(size, tokens, *build_sets[other_id], percent)
                    for other_id in candidate_ids.as_py()
                ]
            else:
                build_sets[doc_id] = size, tokens
        probe_ids = batch["doc_id"].take(batch["partners"].value_parent_indices())
        columns = [
            probe_ids,
            batch["partners"].flatten(),
            pa.array(similarities, pa.float64()),
        ]
        yield pa.record_batch(columns, ["probe_id", "doc_id", "similarity"])


def _verify_jaccard(
    size: int,
    tokens: np.ndarray,
    other_size: int,
    other_tokens: np.ndarray,
    percent: int,
) -> float | None:
    """Return the Jaccard similarity of two sets from their sizes and shared tokens, or None if it is below ``percent``."""
    min_overlap = -(-percent * (size + other_size) // (100 + percent))
    max_distance = len(tokens) + len(other_tokens) - 2 * min_overlap
    if (
        suffix_distance_bound(tokens, other_tokens, max_distance, SUFFIX_DEPTH)
        > max_distance
    ):
        return None
    overlap = np.count_nonzero(
        tokens.take(tokens.searchsorted(other_tokens), mode="clip") == other_tokens
    )
    return overlap / (size + other_size - overlap) if overlap >= min_overlap else None


def suffix_distance_bound(
    left: np.ndarray, right: np.ndarray, max_distance: int, depth: int
) -> int:
    """Return the suffix filter's lower bound on the symmetric difference size (Hamming distance) of two sorted suffixes.

    Both are split at the middle token of ``right``, and each pair of halves differs by at least the difference
    in their lengths. Recursion stops after ``depth`` levels, or once the bound exceeds ``max_distance``.
    """
    bound = abs(len(left) - len(right))
    if depth == 0 or bound > max_distance or not len(left) or not len(right):
        return bound
    middle = len(right) // 2
    split_idx = int(left.searchsorted(right[middle]))
    found = int(split_idx < len(left) and left[split_idx] == right[middle])
    bound = (
        1
        - found
        + suffix_distance_bound(
            left[:split_idx], right[:middle], max_distance, depth - 1
        )
    )
    return bound + suffix_distance_bound(
        left[split_idx + found :], right[middle + 1 :], max_distance - bound, depth - 1
    )
