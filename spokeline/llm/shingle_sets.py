"""Build each document's set of word shingles, sorted by ascending document frequency.

Frequencies are computed over the whole corpus in two shuffles of packed arrays. Each block of documents
pre-aggregates its shingles and sends one report per shingle, with its local document count, to the shard that owns
it, so frequent shingles do not skew the shards. Shards respond only for shingles shared by at least two documents;
the rest cannot match anything, so only their count is needed.

A shingle is identified by a 48-bit hash. A *report* packs that hash above a 16-bit tag: either the index of the only
document in the block that contains it, or a flag and a document count. Each response yields a *token*, which packs
the finely quantized log frequency above the hash so that tokens sort rarest first.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spokeline.llm.blocks import (
    Words,
    from_flat_buffer,
    split_into_blocks,
    sizes_to_offsets,
    enumerate_groups,
    to_flat_buffer,
    with_memory_release,
    find_runs,
    iter_and_release_memory,
)

TEXT_BYTES_PER_SHARD = 4 << 20

_HASH_BITS, _TAG_BITS = 48, 16
_TAG_MASK = (1 << _TAG_BITS) - 1
_MULTI_DOC_FLAG = 1 << (_TAG_BITS - 1)
_LEVELS_PER_DOUBLING = 512

# SQL expression that decodes a shingle's document frequency from the ``token`` column, accurate to within 0.2%.
TOKEN_FREQUENCY = f"pow(2, shiftright(token, {_HASH_BITS}) / {_LEVELS_PER_DOUBLING})"

# Each block also emits a metadata row (non-null ``roster``) that passes through both shuffles unchanged. It lists
# the block's documents and which of them contain the shingles that were reported with a count.
_MESSAGE_SCHEMA = "shard long, block long, entries binary, levels binary, roster binary"


def build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return the shingle set ``size``, ``shared`` tokens and ``prefix`` for each non-null ``doc_id`` and ``text``.

    ``shared`` holds the sorted tokens as packed 64-bit integers; in the global order they come after the shingles
    unique to the document. ``prefix`` is the prefix filter: any set that is ``threshold_pct`` percent similar must
    contain at least one of its tokens. Both are empty if the document has too many unique shingles to reach that
    similarity with any other.
    """
    text_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    num_shards = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_SHARD),
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    def emit_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[block]
            for batch in batches
            for block in split_into_blocks(batch["text"])
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            yield from _emit_block_shingles(block, block_id, shingle_words, num_shards)

    # Sort so that a retried task builds the same blocks regardless of its input order.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    reports = sorted_docs.mapInArrow(
        lambda batches: iter_and_release_memory(emit_reports(batches)), _MESSAGE_SCHEMA
    )
    responses = reports.groupBy("shard").applyInArrow(
        with_memory_release(_aggregate_shingle_frequencies), _MESSAGE_SCHEMA
    )
    return responses.groupBy("block").applyInArrow(
        with_memory_release(
            lambda messages: _assemble_sorted_sets(messages, threshold_pct)
        ),
        "doc_id long, size long, shared binary, prefix array<long>",
    )


def _build_messages(
    shard_ids: np.ndarray,
    block_ids: np.ndarray,
    entries: pa.Array,
    **optional: pa.Array,
) -> pa.RecordBatch:
    null_columns = dict.fromkeys(
        ("levels", "roster"), pa.nulls(len(entries), pa.binary())
    )
    return pa.record_batch(
        {"shard": shard_ids, "block": block_ids, "entries": entries}
        | null_columns
        | optional
    )


def _emit_block_shingles(
    block: pa.RecordBatch, block_id: int, shingle_words: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    doc_indices, _, hashes = Words.of(block["text"]).ngrams(shingle_words)
    entries = np.sort(hashes << _TAG_BITS | doc_indices.view(np.uint64))
    entries = entries[find_runs(entries)[0]]
    sizes = np.bincount((entries & _TAG_MASK).view(np.int64), minlength=len(block))

    run_starts, counts = find_runs(entries >> _TAG_BITS)
    is_multi_doc = counts > 1
    reports = entries[run_starts]
    reports[is_multi_doc] = (
        reports[is_multi_doc] >> _TAG_BITS << _TAG_BITS
        | _MULTI_DOC_FLAG
        | counts[is_multi_doc].view(np.uint64)
    )
    shard_ids = (reports >> _TAG_BITS).view(np.int64) // math.ceil(
        (1 << _HASH_BITS) / num_shards
    )
    starts, lengths = find_runs(shard_ids)
    yield _build_messages(
        shard_ids[starts],
        np.full(len(starts), block_id),
        from_flat_buffer(reports, sizes_to_offsets(lengths)),
    )

    multi_doc_entries = pa.array([entries[np.repeat(is_multi_doc, counts)].tobytes()])
    doc_metadata = pa.array([np.stack([block["doc_id"].to_numpy(), sizes]).tobytes()])
    yield _build_messages(
        np.array([-1 - block_id]),
        np.array([block_id]),
        multi_doc_entries,
        roster=doc_metadata,
    )


def _aggregate_shingle_frequencies(reports: pa.Table) -> pa.Table:
    if reports["roster"][0].is_valid:
        return reports
    entries, offsets = to_flat_buffer(reports["entries"], np.uint64)
    order = np.argsort(entries)
    sorted_entries = entries[order]
    run_starts, lengths = find_runs(sorted_entries >> _TAG_BITS)
    tags = (sorted_entries & _TAG_MASK).view(np.int64)
    frequencies = np.add.reduceat(
        np.where(tags < _MULTI_DOC_FLAG, 1, tags - _MULTI_DOC_FLAG), run_starts
    )
    levels = np.empty(len(entries), np.uint16)
    levels[order] = np.repeat(
        np.ceil(np.log2(frequencies) * _LEVELS_PER_DOUBLING).astype(np.uint16), lengths
    )

    shared_indices = np.flatnonzero(levels)
    offsets = np.searchsorted(shared_indices, offsets)
    responses = _build_messages(
        reports["shard"].to_numpy(),
        reports["block"].to_numpy(),
        from_flat_buffer(entries[shared_indices], offsets),
        levels=from_flat_buffer(levels[shared_indices], offsets),
    )
    return pa.table(responses.filter(np.diff(offsets) > 0))


def _assemble_sorted_sets(messages: pa.Table, threshold_pct: int) -> pa.Table:
    metadata = messages.filter(messages["roster"].is_valid())
    responses = messages.filter(messages["roster"].is_null())
    doc_ids, sizes = to_flat_buffer(metadata["roster"], np.int64)[0].reshape(2, -1)
    multi_doc_entries = to_flat_buffer(metadata["entries"], np.uint64)[0]
    entries = to_flat_buffer(responses["entries"], np.uint64)[0]
    levels = to_flat_buffer(responses["levels"], np.uint16)[0]

    is_multi_doc = entries & _MULTI_DOC_FLAG > 0
    multi_doc_levels = np.repeat(
        levels[is_multi_doc][np.argsort(entries[is_multi_doc])],
        find_runs(multi_doc_entries >> _TAG_BITS)[1],
    )
    entries = np.concatenate([entries[~is_multi_doc], multi_doc_entries])
    levels = np.concatenate([levels[~is_multi_doc], multi_doc_levels])
    doc_indices = entries.astype(np.uint16)
    tokens = levels.astype(np.int64) << _HASH_BITS | (entries >> _TAG_BITS).view(
        np.int64
    )

    shared_counts = np.bincount(doc_indices, minlength=len(sizes))
    prefix_sizes = np.maximum(
        shared_counts - (threshold_pct * sizes + 99) // 100 + 1, 0
    ) * (sizes > 0)
    has_prefix = prefix_sizes[doc_indices] > 0
    tokens = tokens[has_prefix][
        np.lexsort((tokens[has_prefix], doc_indices[has_prefix]))
    ]
    offsets = sizes_to_offsets(shared_counts * (prefix_sizes > 0))
    doc_indices, positions = enumerate_groups(prefix_sizes)
    prefixes = pa.ListArray.from_arrays(
        sizes_to_offsets(prefix_sizes), tokens[offsets[doc_indices] + positions]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "shared": from_flat_buffer(tokens, offsets),
            "prefix": prefixes,
        }
    )
