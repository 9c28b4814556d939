"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

Words are case-insensitive alphanumeric runs, and seeds are the benchmark's word trigrams. The first pass over the
corpus computes each seed's document frequency. The second joins passages to items on these seeds. A passage is aligned
with an item (Smith-Waterman) if its seeds are jointly rare enough or cover enough of the item.

The search never shuffles the corpus. The benchmark is sent to the tasks one chunk of about ``PART_BYTES`` of text at a
time, so a larger benchmark needs more passes but no more memory.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, size, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from spokeline.execution import materialize
from spokeline.llm.blocks import (
    Words,
    split_into_blocks,
    sizes_to_offsets,
    enumerate_groups,
    map_texts,
    find_runs,
    iter_and_release_memory,
)
from spokeline.llm.joins import broadcast_if_small, hash_bucket
from spokeline.schemas import DOUBLE, LONG, build_schema

SEED_WORDS = 3
# Align a passage if its seeds would co-occur by chance in at most one in this many documents.
RARE_INVERSE_FREQUENCY = 100_000
# Also align it if it contains this fraction of the item's seeds, since the seeds of a widely copied item are not rare.
SEED_COVERAGE = 0.2

MATCH, MISMATCH, GAP = 2, -1, -1
MIN_SIMILARITY = 0.5
LONG_MATCH_WORDS = 13

PART_BYTES = 8 << 20
JOINED_AT_ONCE = 1_000_000

# Translation table that keeps letters, digits and all non-ASCII bytes, and maps everything else to spaces.
_PUNCTUATION_TRANSLATION = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_MATCHES_TYPE = ArrayType(
    build_schema(
        item_id=LONG, score=LONG, similarity=DOUBLE, first_word=LONG, end_word=LONG
    )
)


def find_benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return one row for each document row and benchmark ``item_id`` that it matches.

    ``score`` is the best local alignment score (the earliest alignment wins ties), and ``similarity`` is that score
    divided by the score of a verbatim copy. A match must reach ``min_similarity`` or the score of ``LONG_MATCH_WORDS``
    consecutive matching words. It spans the document's zero-based word range [``first_word``, ``end_word``).

    Null texts are treated as empty. Items with fewer than ``SEED_WORDS`` words are indistinguishable from ordinary
    text and never match. Duplicate items count once, duplicate documents are each reported, and null ids are preserved.
    """
    match_dfs = (
        materialize(
            docs.select("doc_id", matches.alias("matches")).select(
                "doc_id", inline("matches")
            )
        )
        for matches in _build_match_columns(docs, benchmark, min_similarity)
    )
    return functools.reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Drop rows whose text matches a benchmark item, preserving all columns.

    Rows that share a ``doc_id`` are evaluated independently. The first benchmark chunk is applied as a plain filter,
    however many rows it drops. Only subsequent chunks need an anti join.
    """
    match_columns = _build_match_columns(docs, benchmark, min_similarity)
    clean_docs = docs.where(size(next(match_columns)) == 0)
    join_key = struct("doc_id", xxhash64("text").alias("version"))
    for matches in match_columns:
        contaminated_keys = materialize(
            docs.where(size(matches) > 0).select(join_key.alias("key")).distinct()
        )
        clean_docs = clean_docs.join(
            broadcast_if_small(contaminated_keys),
            join_key == contaminated_keys["key"],
            "left_anti",
        )
    return clean_docs


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment of two word sequences, and its start and end in ``passage``.

    Each cell packs its score and its alignment's start column as ``score * scale + start``, so no traceback matrix
    is needed. Gaps within a row are computed as a running maximum, which vectorizes the whole row.
    """
    scale = len(passage) + 1
    zero_score_row = np.arange(scale)
    gap_penalties = zero_score_row * GAP * scale
    row, best = zero_score_row, (0, 0, 0)
    for word in item:
        cells = np.maximum(zero_score_row, row + GAP * scale)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        end = int((row // scale).argmax())
        score, start = divmod(int(row[end]), scale)
        if score > best[0]:
            best = score, start, end
    return best


def _words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    return Words.of(normalized, _PUNCTUATION_TRANSLATION)


@dataclass(frozen=True)
class SeedIndex:
    """Inverted index from sorted, distinct ``seeds`` to benchmark items.

    Each seed's posting list is a slice of ``holders``, delimited by the offsets in ``holder_borders``.
    """

    item_ids: list[int | None]
    words: Words
    seeds: np.ndarray
    holders: np.ndarray
    holder_borders: np.ndarray
    may_be_seed: np.ndarray
    rarity: np.ndarray | None = None

    @classmethod
    def of(cls, items: pa.Table) -> "SeedIndex":
        words = _words(items["text"].combine_chunks())
        item_indices, _, hashes = words.ngrams(SEED_WORDS)
        is_full_ngram = np.diff(words.borders)[item_indices] >= SEED_WORDS
        seeds, seed_indices = np.unique(hashes[is_full_ngram], return_inverse=True)
        seed_indices, postings = np.divmod(
            np.unique(seed_indices * len(items) + item_indices[is_full_ngram]),
            len(items),
        )
        may_be_seed = np.zeros(16 << len(seeds).bit_length(), bool)
        may_be_seed[seeds & len(may_be_seed) - 1] = True
        posting_offsets = np.searchsorted(seed_indices, np.arange(len(seeds) + 1))
        return cls(
            items["item_id"].to_pylist(),
            words,
            seeds,
            postings,
            posting_offsets,
            may_be_seed,
        )

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and seed index of every seed occurrence in a block."""
        text_indices, positions, hashes = words.ngrams(SEED_WORDS)
        candidates = np.flatnonzero(
            self.may_be_seed[(hashes & len(self.may_be_seed) - 1).view(np.int64)]
        )
        seed_indices = np.searchsorted(self.seeds, hashes[candidates])
        is_hit = self.seeds.take(seed_indices, mode="clip") == hashes[candidates]
        return (
            text_indices[candidates[is_hit]],
            positions[candidates[is_hit]],
            seed_indices[is_hit],
        )

    def passages(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, item index and word range of each candidate passage for alignment.

        Consecutive seeds in a passage are at most one item length apart. When seeds shared by many items occur
        often, the items are joined one shard at a time to limit the join size.
        """
        text_indices, positions, seed_indices = self.hits(words)
        num_shards = math.ceil(
            np.diff(self.holder_borders)[seed_indices].sum() / JOINED_AT_ONCE
        )
        for shard_id in range(num_shards):
            in_shard = self.holders % num_shards == shard_id
            shard = replace(
                self,
                holders=self.holders[in_shard],
                holder_borders=sizes_to_offsets(in_shard)[self.holder_borders],
            )
            yield from shard._joined_passages(text_indices, positions, seed_indices)

    def _joined_passages(
        self, text_indices: np.ndarray, positions: np.ndarray, seed_indices: np.ndarray
    ) -> Iterator[tuple]:
        hit_indices, posting_positions = enumerate_groups(
            self.holder_borders[seed_indices + 1] - self.holder_borders[seed_indices]
        )
        item_indices = self.holders[
            self.holder_borders[seed_indices[hit_indices]] + posting_positions
        ]
        order = np.lexsort(
            (positions[hit_indices], item_indices, text_indices[hit_indices])
        )
        item_indices = item_indices[order]
        hit_indices = hit_indices[order]
        text_indices = text_indices[hit_indices]
        positions = positions[hit_indices]
        seed_indices = seed_indices[hit_indices]
        item_lengths = np.diff(self.words.borders)[item_indices]

        is_passage_start = np.ones(len(hit_indices), bool)
        is_passage_start[1:] = (
            (np.diff(text_indices) != 0)
            | (np.diff(item_indices) != 0)
            | (np.diff(positions) > item_lengths[1:])
        )
        passage_ids = np.cumsum(is_passage_start) - 1
        starts, hit_counts = find_runs(passage_ids)
        passage_ids, distinct_seeds = np.divmod(
            np.unique(passage_ids * len(self.seeds) + seed_indices), len(self.seeds)
        )
        is_rare = np.bincount(passage_ids, self.rarity[distinct_seeds]) >= math.log(
            RARE_INVERSE_FREQUENCY
        )
        has_coverage = np.bincount(passage_ids) >= SEED_COVERAGE * (
            item_lengths[starts] - SEED_WORDS + 1
        )
        for start, hit_count in zip(
            starts[is_rare | has_coverage], hit_counts[is_rare | has_coverage]
        ):
            margin = 2 * item_lengths[start]
            yield text_indices[start], item_indices[start], max(
                positions[start] - margin, 0
            ), positions[start + hit_count - 1] + margin

    def copies(self, texts: pa.Array, min_similarity: float) -> pa.Array:
        words = _words(texts)
        best_matches = [{} for _ in range(len(texts))]
        for text_idx, item_idx, passage_start, passage_end in self.passages(words):
            item_words = self.words.of_text(item_idx)
            score, start, end = smith_waterman(
                item_words, words.of_text(text_idx)[passage_start:passage_end]
            )
            similarity = score / (MATCH * len(item_words))
            is_match = similarity >= min_similarity or score >= MATCH * LONG_MATCH_WORDS
            if is_match and (
                item_idx not in best_matches[text_idx]
                or score > best_matches[text_idx][item_idx][1]
            ):
                best_matches[text_idx][item_idx] = (
                    self.item_ids[item_idx],
                    score,
                    similarity,
                    passage_start + start,
                    passage_start + end,
                )
        return pa.array(
            [list(matches.values()) for matches in best_matches],
            to_arrow_type(_MATCHES_TYPE),
        )


def _build_match_columns(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float
) -> Iterator[Column]:
    """Yield one column per benchmark chunk, listing each text's matches in it. Always yields at least one column."""
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    ).where("text IS NOT NULL")
    num_chunks = max(
        math.ceil(
            items.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
            / PART_BYTES
        ),
        1,
    )
    for chunk_id in range(num_chunks):
        index = SeedIndex.of(
            items.where(hash_bucket(num_chunks, "item_id", "text") == chunk_id)
            .distinct()
            .toArrow()
        )
        yield _build_match_column(
            replace(index, rarity=_rarity(docs, index)), min_similarity
        )


def _build_match_column(index: SeedIndex, min_similarity: float) -> Column:
    return map_texts(
        lambda: functools.partial(index.copies, min_similarity=min_similarity),
        _MATCHES_TYPE,
    )


def _rarity(docs: DataFrame, index: SeedIndex) -> np.ndarray:
    """Compute each seed's inverse document frequency (IDF), smoothed so that all seeds are rare in a small corpus."""
    seed_count = len(index.seeds)

    def count_docs_per_seed(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(seed_count, np.int64)
        for batch in batches:
            for block in split_into_blocks(batch["text"]):
                text_indices, _, seed_indices = index.hits(_words(batch["text"][block]))
                np.add.at(
                    doc_counts,
                    np.unique(text_indices * seed_count + seed_indices) % seed_count,
                    1,
                )
        yield pa.record_batch(
            {"seed": np.flatnonzero(doc_counts), "holders": doc_counts[doc_counts > 0]}
        )

    corpus = docs.selectExpr("coalesce(string(text), '') AS text")
    partial_counts = corpus.mapInArrow(
        lambda batches: iter_and_release_memory(count_docs_per_seed(batches)),
        "seed long, holders long",
    )
    total_counts = (
        partial_counts.groupBy("seed").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_frequencies = np.ones(seed_count)
    doc_frequencies[total_counts["seed"].to_numpy()] = total_counts[
        "holders"
    ].to_numpy()
    return np.log((docs.count() + RARE_INVERSE_FREQUENCY) / doc_frequencies)
