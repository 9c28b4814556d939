"""Language-independent text features: character class, word, line and repetition statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeline.llm.blocks import Words, to_flat_buffer, hash_ranges, find_runs

BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "full_stop_share": b".",
    "clause_mark_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "top_line_share",
    "finished_line_share",
)
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 16


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text in a block. Ratios with a zero denominator are 0."""
    num_texts = len(texts)
    data, offsets = to_flat_buffer(
        pc.binary_join_element_wise(texts, *pa.array(["", "\n"], texts.type))
    )
    byte_counts = np.stack(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in zip(offsets, offsets[1:])
        ]
    )
    sizes = np.maximum(np.diff(offsets) - 1, 1)
    columns = [
        byte_counts[:, list(class_bytes)].sum(axis=1) / sizes
        for class_bytes in BYTE_CLASSES.values()
    ]

    words = Words.of(texts)
    word_counts = np.diff(words.borders)
    text_indices = np.repeat(np.arange(num_texts), word_counts)
    word_metrics = (
        words.lengths,
        words.lengths <= SHORT_WORD_BYTES,
        words.lengths >= LONG_WORD_BYTES,
    )
    columns += [
        word_counts,
        *(_mean_by_group(text_indices, values, num_texts) for values in word_metrics),
    ]
    columns += _repetition_ratios(text_indices, words.hashes, num_texts)
    text_indices, _, trigrams = words.ngrams(3)
    columns += _repetition_ratios(text_indices, trigrams, num_texts)

    line_ends = np.flatnonzero(data == ord("\n"))
    line_lengths = np.diff(line_ends, prepend=-1) - 1
    line_ends = line_ends[line_lengths > 0]
    line_lengths = line_lengths[line_lengths > 0]
    text_indices = np.searchsorted(offsets, line_ends, "right") - 1
    columns.append(
        word_counts / np.maximum(np.bincount(text_indices, minlength=num_texts), 1)
    )
    columns += _repetition_ratios(
        text_indices,
        hash_ranges(data, line_ends - line_lengths, line_lengths),
        num_texts,
    )
    columns.append(
        _mean_by_group(
            text_indices, np.isin(data[line_ends - 1], list(b'.!?"')), num_texts
        )
    )
    return np.column_stack(columns)


def _mean_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, num_groups) / np.maximum(
        np.bincount(group_ids, minlength=num_groups), 1
    )


def _repetition_ratios(
    text_indices: np.ndarray, hashes: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Return, per text, the fraction of items that duplicate an earlier item and that duplicate the most frequent one."""
    keys = np.sort(text_indices.view(np.uint64) << 48 | hashes >> 16)
    run_starts, lengths = find_runs(keys)
    dup_text_indices = (keys[run_starts[lengths > 1]] >> 48).view(np.int64)
    dup_counts = lengths[lengths > 1] - 1
    max_dup_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_dup_counts, dup_text_indices, dup_counts)
    item_counts = np.maximum(np.bincount(text_indices, minlength=num_texts), 1)
    return [
        np.bincount(dup_text_indices, dup_counts, num_texts) / item_counts,
        max_dup_counts / item_counts,
    ]
