"""Count tokens under a unigram language model, using a trie to share the Viterbi computation across prefixes.

Each text is split on spaces into pre-tokens, each prefixed with the SentencePiece word boundary marker. The best
segmentation of a prefix does not depend on what follows it, so each trie node computes its forward (Viterbi) score
once for all pre-tokens in its subtree. A pre-token's terminal node stores its token count.
"""

import itertools
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from spokeline.llm.blocks import (
    sizes_to_offsets,
    enumerate_groups,
    to_flat_buffer,
    map_texts,
    split_by_size,
)

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Maximum total size of the distinct pre-tokens in one trie. Bounds memory use without affecting the counts.
TRIE_BYTES = 3 << 19

_CHARACTER_BITS = 21
_UTF8_LENGTH_BOUNDARIES = 0, 0x80, 0x800, 0x10000


@dataclass(frozen=True)
class UnigramVocabulary:
    """Log-probabilities of the pieces, plus the per-byte fallback score for out-of-vocabulary characters."""

    pieces: Mapping[str, float]
    byte_score: float

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramVocabulary":
        """Load the vocabulary from a SentencePiece model.

        A unigram model provides log-probabilities directly. A BPE model provides only merge ranks, which are
        converted to probabilities using Zipf's law, so the resulting counts only approximate the true BPE counts.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            total = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-math.log(rank * total) for rank in range(1, len(ids) + 1)]
        return cls(dict(zip(model.id_to_piece(ids), scores)), min(scores) - 10)


@dataclass(frozen=True)
class Trie:
    """An array-backed character trie. Nodes are numbered breadth-first from the root (0), sorted within each level."""

    parents: np.ndarray
    characters: np.ndarray
    level_borders: np.ndarray
    terminals: np.ndarray
    """The node at which each string ends."""

    @classmethod
    def of(cls, strings: pa.Array) -> "Trie":
        """Build a trie from non-empty strings. In sorted order, each adds nodes from where it diverges from the previous."""
        order = pc.sort_indices(strings).to_numpy()
        strings = strings.take(order)
        lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        characters = np.frombuffer(
            to_flat_buffer(strings)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        string_ids, depths = enumerate_groups(lengths)

        prev_lengths = np.append(0, lengths[:-1])[string_ids]
        diverges = (depths >= prev_lengths) | (
            characters != characters[np.arange(len(string_ids)) - prev_lengths]
        )
        new_nodes = np.flatnonzero(
            np.maximum.accumulate(np.where(diverges, string_ids, -1)) == string_ids
        )
        new_nodes = new_nodes[np.argsort(depths[new_nodes], kind="stable")]
        node_keys = depths[new_nodes] * len(strings) + string_ids[new_nodes]

        # A string's node at a given depth is the last node added at that depth by this string or an earlier one.
        terminals = np.empty(len(strings), np.int64)
        terminals[order] = np.searchsorted(
            node_keys, (lengths - 1) * len(strings) + np.arange(len(strings)), "right"
        )
        parents = np.searchsorted(node_keys, node_keys - len(strings), "right")
        level_offsets = 1 + sizes_to_offsets(np.bincount(depths[new_nodes]))
        return cls(
            np.append(0, parents),
            np.append(0, characters[new_nodes]),
            level_offsets,
            terminals,
        )


class UnigramTokenCounter:
    """Counts the tokens in the most likely segmentation, breaking ties by fewest tokens.

    Scores are complex numbers: the real part is the log-probability and the imaginary part is the negated token
    count. NumPy adds both parts in one operation and compares them lexicographically.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        reversed_trie = Trie.of(
            pa.array([piece[::-1] for piece in vocabulary.pieces], pa.string())
        )
        self._steps = pa.array(
            reversed_trie.parents[1:] << _CHARACTER_BITS | reversed_trie.characters[1:]
        )
        self._piece_scores = np.full(len(reversed_trie.parents), np.nan, complex)
        self._piece_scores[reversed_trie.terminals] = (
            np.array(list(vocabulary.pieces.values())) - 1j
        )
        self._byte_score = vocabulary.byte_score - 1j

    def forward_scores(self, trie: Trie) -> np.ndarray:
        """Return each node's Viterbi score: the best sum of an ancestor's score and that of the piece between them."""
        ends, starts, piece_scores = map(np.concatenate, zip(*self._pieces_in(trie)))
        order = np.argsort(ends, kind="stable")
        starts = starts[order]
        piece_scores = piece_scores[order]
        offsets = sizes_to_offsets(np.bincount(ends))
        scores = np.zeros(len(trie.parents), complex)
        for start, end in itertools.pairwise(trie.level_borders.tolist()):
            level = slice(offsets[start], offsets[end])
            candidates = scores[starts[level]] + piece_scores[level]
            scores[start:end] = np.maximum.reduceat(
                candidates, offsets[start:end] - level.start
            )
        return scores

    def count_texts(self, texts: pa.Array) -> pa.Array:
        pretokens = pc.split_pattern(
            pc.if_else(pc.equal(texts, ""), None, texts.cast(pa.string())), " "
        )
        encoded = pretokens.flatten().dictionary_encode()
        distinct = pc.binary_join_element_wise(
            WORD_BOUNDARY_MARKER, encoded.dictionary, ""
        )
        terminal_scores = np.zeros(len(distinct), complex)
        for chunk in split_by_size(distinct, TRIE_BYTES, len(distinct)):
            trie = Trie.of(distinct[chunk])
            terminal_scores[chunk] = self.forward_scores(trie)[trie.terminals]

        text_indices = pretokens.value_parent_indices().to_numpy()
        scores = terminal_scores[encoded.indices.to_numpy()]
        n_pretokens, n_tokens, log_prob = (
            np.bincount(text_indices, weights, len(texts))
            for weights in (None, -scores.imag, scores.real)
        )
        totals = [n_pretokens, n_tokens.astype(np.int64), log_prob.astype(np.float64)]
        return pa.StructArray.from_arrays(
            totals, ["n_pretokens", "n_tokens", "log_probability"]
        )

    def _pieces_in(
        self, trie: Trie
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, for each piece length, the matching pieces' end nodes, preceding nodes and scores.

        All nodes are walked toward the root in lockstep, each for as long as it matches the trie of reversed pieces.
        """
        ends = np.arange(1, len(trie.parents))
        starts = ends
        states = np.zeros(len(ends), np.int64)
        fallback = self._byte_score * np.digitize(
            trie.characters[1:], _UTF8_LENGTH_BOUNDARIES
        )
        while len(ends):
            transitions = pc.index_in(
                pa.array(states << _CHARACTER_BITS | trie.characters[starts]),
                self._steps,
            )
            states = transitions.fill_null(-1).to_numpy().astype(np.int64) + 1
            starts = trie.parents[starts]
            piece_scores = self._piece_scores[states]
            piece_scores = np.where(np.isnan(piece_scores), fallback, piece_scores)
            fallback = np.nan
            is_match = ~np.isnan(piece_scores)
            is_active = (states > 0) & (starts > 0)
            yield ends[is_match], starts[is_match], piece_scores[is_match]
            ends = ends[is_active]
            starts = starts[is_active]
            states = states[is_active]


def with_token_counts(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add a ``token_counts`` struct with the ``n_pretokens``, ``n_tokens`` and ``log_probability`` of each full text.

    All fields are 0 for a null or empty text. Rows are processed independently, with no shuffle.
    """
    result_schema = "n_pretokens long, n_tokens long, log_probability double"
    return docs.withColumn(
        "token_counts",
        map_texts(lambda: UnigramTokenCounter(vocabulary).count_texts, result_schema),
    )
