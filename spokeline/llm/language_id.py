"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into windows, which the network processes in parallel to produce per-byte language
probabilities. Document probabilities are the mean over all word bytes. Bytes not seen during training
contribute to no language, so text in an unseen script gets a low score.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from spokeline.files import Location
from spokeline.llm import gru
from spokeline.llm.blocks import (
    SPACE,
    enumerate_groups,
    to_flat_buffer,
    map_texts,
    find_runs,
)
from spokeline.llm.sampling import bounded_sample

UNDETERMINED = "und"
MIN_SCORE = 0.5

WINDOW_BYTES = 128
WINDOWS_PER_BATCH = 1000
EXCERPT_BYTES = 1024
# Minimum evidence (summed byte probabilities) a window needs to trigger a language switch.
SWITCH_BYTES = 32

_LETTER = r"\p{L}"
# Translation table that lowercases A-Z and maps non-letter ASCII, which is language-neutral, to spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else SPACE for code in range(256)
).lower()


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier. ``languages`` is in the network's label order; if it is empty, ``network`` is None."""

    languages: tuple[str, ...]
    network: gru.Network | None = None
    familiar_bytes: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_documents: int = 8000,
        units: int = 8,
        steps: int = 300,
    ) -> "LanguageIdentifier":
        """Train deterministically on rows with a non-null ``lang`` and a ``text`` containing a letter.

        Samples at most ``max_documents`` by a hash of ``doc_id``, stratified equally by language. Each document
        contributes ``EXCERPT_BYTES`` from an offset chosen by a hash of its text. The default ``units`` per
        direction and training ``steps`` suit a handful of languages; increase both for more.
        """
        docs = labelled_df.selectExpr(
            "doc_id", "string(lang) AS lang", "string(text) AS text"
        )
        start_sql = f"1 + pmod(xxhash64(text), greatest(octet_length(text) - {EXCERPT_BYTES}, 0) + 1)"
        excerpts = docs.filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER)
        ).selectExpr(
            "doc_id",
            "lang",
            f"substring(binary(text), int({start_sql}), {EXCERPT_BYTES}) AS excerpt",
        )
        sample = sorted(
            bounded_sample(excerpts, "doc_id", max_documents, "lang")
            .select("lang", "excerpt")
            .collect()
        )
        if not sample:
            return cls(())
        languages = tuple(sorted({row.lang for row in sample}))
        labels = np.array([languages.index(row.lang) for row in sample])
        normalized = [
            bytes(row.excerpt).translate(_NORMALIZATION_TABLE) for row in sample
        ]
        seen_bytes = np.isin(range(256), list(set(b"".join(normalized)) - {SPACE}))
        return cls(languages, gru.train(normalized, labels, units, steps), seen_bytes)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file for reuse on unlabelled corpora."""
        payload = {
            "languages": self.languages,
            "network": self.network,
            "familiar_bytes": self.familiar_bytes,
        }
        Location(spark, path).write_text(json.dumps(payload, default=np.ndarray.tolist))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageIdentifier":
        """Load a model written by :meth:`save`, restoring its weights exactly."""
        payload = json.loads(Location(spark, path).read_text())
        if payload["network"] is None:
            return cls(())
        network = gru.Network(
            *(np.array(weights, np.float32) for weights in payload["network"])
        )
        return cls(
            tuple(payload["languages"]), network, np.array(payload["familiar_bytes"])
        )

    def with_language(self, docs: DataFrame) -> DataFrame:
        """Add a ``language`` struct: the predicted ``lang``, its probability as ``score``, and its byte ``share``.

        ``share`` is the fraction of word bytes labelled with that language, and is low for multilingual documents.
        Null texts and texts without letters get ``und`` with zeros, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Each row is scored independently and without truncation.
        """
        return docs.withColumn("language", self._language())

    def with_language_spans(self, docs: DataFrame) -> DataFrame:
        """Add ``language_spans``: the ``lang``, ``start`` and ``end`` of each single-language span.

        Spans cover the whole text. Offsets are in code points, end-exclusive, and accurate to within one window.
        The array is empty if the text has no letter seen in training or the model has no languages.
        """
        spans = map_texts(
            lambda: self._spans, "array<struct<lang: string, start: long, end: long>>"
        )
        return docs.withColumn("language_spans", spans)

    def keep_identified(
        self, docs: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows whose predicted language scores at least ``min_score``, which must be positive.

        A model with no languages cannot score texts, so it only drops rows without a letter.
        """
        if self.network is None:
            return docs.filter(col("text").rlike(_LETTER))
        return docs.filter(self._language()["score"] >= min_score)

    def _language(self) -> Column:
        return map_texts(
            lambda: self._identify, "lang string, score double, share double"
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores, shares = np.zeros((2, len(texts)))
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
        )
        if self.network is not None and len(valid_idx):
            pooled = self._pooled(texts.take(valid_idx))
            labels = pooled[:, 0].argmax(axis=1)
            langs[valid_idx] = np.array(self.languages, object)[labels]
            scores[valid_idx], shares[valid_idx] = pooled[
                np.arange(len(valid_idx)), :, labels
            ].T.clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores, shares], ["lang", "score", "share"]
        )

    def _spans(self, texts: pa.Array) -> pa.Array:
        data, offsets = _normalize_texts(texts)
        selected_windows = [np.empty((3, 0), np.int64)]
        for text_idx, starts, sums in (
            self._windows(data, offsets) if self.network else ()
        ):
            evidence = sums[:, 0].max(axis=1)
            labels = sums[:, 0].argmax(axis=1)
            is_first = np.zeros(len(text_idx), bool)
            is_first[np.flatnonzero(evidence)[find_runs(text_idx[evidence > 0])[0]]] = (
                True
            )
            is_first &= ~np.isin(text_idx, selected_windows[-1][0])
            if (mask := is_first | (evidence >= SWITCH_BYTES)).any():
                selected_windows.append(np.stack([text_idx, starts, labels])[:, mask])
        text_idx, starts, labels = np.hstack(selected_windows)
        change_points = find_runs(text_idx * len(self.languages) + labels)[0]
        text_idx = text_idx[change_points]
        starts = starts[change_points]
        labels = labels[change_points]

        first_idx, counts = find_runs(text_idx)
        ends = np.roll(starts, -1)
        starts[first_idx], ends[first_idx + counts - 1] = (
            offsets[text_idx[first_idx]],
            offsets[text_idx[first_idx] + 1],
        )
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        starts, ends = char_offsets.searchsorted(
            [starts, ends]
        ) - char_offsets.searchsorted(offsets[text_idx])
        langs = pa.array(self.languages, pa.string()).take(labels)
        spans = pa.StructArray.from_arrays(
            [langs, starts, ends], ["lang", "start", "end"]
        )
        return pa.ListArray.from_arrays(
            text_idx.searchsorted(np.arange(len(texts) + 1)), spans
        )

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each language's mean probability and byte share per text. Every text must contain a letter."""
        data, offsets = _normalize_texts(texts)
        totals = np.zeros((len(texts), 2, len(self.languages)))
        for text_idx, _, sums in self._windows(data, offsets):
            np.add.at(totals, text_idx, sums)
        word_bytes = np.add.reduceat(
            data[: offsets[-1]] != SPACE, offsets[:-1], dtype=np.int32
        )
        return totals / word_bytes[:, None, None]

    def _windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield window batches: text indices, start offsets, and per-language probability sums and byte counts."""
        window_view = np.lib.stride_tricks.sliding_window_view(data, WINDOW_BYTES)
        all_text_idx, window_idx = enumerate_groups(
            -(-np.diff(offsets) // WINDOW_BYTES)
        )
        all_starts = offsets[all_text_idx] + window_idx * WINDOW_BYTES

        for i in range(0, len(all_text_idx), WINDOWS_PER_BATCH):
            text_idx, starts = (
                values[i : i + WINDOWS_PER_BATCH]
                for values in (all_text_idx, all_starts)
            )
            in_bounds = (
                np.arange(WINDOW_BYTES) < (offsets[text_idx + 1] - starts)[:, None]
            )
            windows = np.where(in_bounds, window_view[starts], SPACE)
            probabilities = self.network.probabilities(windows)
            is_seen = self.familiar_bytes.take(windows.T)[:, None]
            is_predicted = (
                probabilities == probabilities.max(axis=1, keepdims=True)
            ) & is_seen
            probabilities *= is_seen
            sums = (
                probabilities.sum(axis=0).T,
                is_predicted.view(np.uint8).sum(axis=0, dtype=np.uint16).T,
            )
            yield text_idx, starts, np.stack(sums, axis=1, dtype=np.float64)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized byte buffer, padded by one window, and the text offsets into it."""
    data, offsets = to_flat_buffer(texts)
    return (
        np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE) + bytes(WINDOW_BYTES),
            np.uint8,
        ),
        offsets,
    )
