"""Pack documents into training sequences with best-fit decreasing (Ding et al., ICML 2024).

Only documents longer than one sequence are split. Pieces are hash-partitioned into shards of about
``PIECES_PER_SHARD``, so each shard has the corpus's length distribution, and shards are packed in parallel.
"""

import math
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, inline, monotonically_increasing_id

from spokeline.execution import materialize
from spokeline.llm.blocks import (
    BlockFunction,
    sizes_to_offsets,
    enumerate_groups,
    map_texts,
)
from spokeline.llm.joins import hash_bucket
from spokeline.llm.tokenizing import BlockTokenizer

SEQUENCE_TOKENS = 2048
PIECES_PER_SHARD = 50_000

_PIECE_SCHEMA = "piece: int, start: long, length: long, ids_crc32: long"
_PLACEMENT_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    Each text is tokenized and terminated with ``end_id``; null text is treated as empty. Oversized documents are
    split into full-length pieces, with the remainder in ``piece`` 0. A piece covers ``length`` token ids from
    ``start``, and ``ids_crc32`` is the checksum of their little-endian 32-bit encoding. It is placed at ``offset``
    in sequence ``sequence_id``, with no gaps between pieces. ``keep_ids`` adds the token ``ids`` column.

    Pieces of equal length are placed in ``doc_id`` order. All rows are packed, including duplicates and null ids.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def create_splitter() -> BlockFunction:
        tokenizer = BlockTokenizer(tokenizer_json.value)
        return lambda texts: _split_into_pieces(
            *tokenizer.encode(texts), capacity, end_id, keep_ids
        )

    token_cols = ["ids"] if keep_ids else []
    pieces_col = map_texts(
        create_splitter,
        f"array<struct<{_PIECE_SCHEMA}{', ids: array<int>' * keep_ids}>>",
    )
    pieces = docs.select("doc_id", pieces_col.alias("pieces")).select(
        "doc_id", inline("pieces")
    )
    pieces = materialize(pieces.withColumn("row", monotonically_increasing_id()))

    num_shards = max(math.ceil(pieces.count() / PIECES_PER_SHARD), 1)
    sharded = pieces.drop("ids").withColumn("owner", coalesce("doc_id", "row"))
    sharded = sharded.withColumn(
        "shard", hash_bucket(num_shards, "owner", "piece")
    ).drop("owner")
    packed_schema = sharded.selectExpr(
        "*", "0L AS sequence_id", "0L AS offset"
    ).schema.toNullable()
    packed = sharded.groupBy("shard").applyInArrow(
        lambda shard: _place(shard, capacity, num_shards), packed_schema
    )
    if keep_ids:
        packed = packed.join(pieces.select("row", "ids"), "row")
    return packed.select(*_PLACEMENT_COLUMNS, *token_cols)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group packed pieces by ``sequence_id`` into concatenated ``ids`` and ordered ``doc_ids`` and ``offsets``."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    columns = (
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr("sequence_id", *columns)
    )


class OpenBins:
    """Open bins indexed by free space, using a segment tree that stores the maximum free space in each subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(capacity + 1)]

    def add(self, number: int, free_space: int) -> None:
        self._with_room[free_space].append(number)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for a positive ``length`` and return its number and free space, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        number = self._with_room[free_space].pop()
        self._refresh(free_space)
        return number, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._with_room[free_space] else 0
        while node and self._most_room[node] != max_free:
            self._most_room[node] = max_free
            node, max_free = node // 2, max(max_free, self._most_room[node ^ 1])


def pack_best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length in order to the best-fit open bin, or a new bin, and return the (bin, offset) pairs."""
    bins = OpenBins(capacity)
    num_bins = 0
    placements = []
    for length in lengths:
        bin_number, free_space = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_number + 1)
        placements.append((bin_number, capacity - free_space))
        if free_space > length:
            bins.add(bin_number, free_space - length)
    return placements


def _place(shard: pa.Table, capacity: int, shards: int) -> pa.Table:
    shard = shard.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "piece", "row")),
        ]
    )
    bin_numbers, offsets = np.array(
        pack_best_fit(shard["length"].to_pylist(), capacity)
    ).T
    sequence_ids = bin_numbers * shards + shard["shard"].to_numpy()
    return shard.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )


def _split_into_pieces(
    ids: np.ndarray, doc_offsets: np.ndarray, capacity: int, end_id: int, keep_ids: bool
) -> pa.Array:
    ids = np.insert(ids, doc_offsets[1:], end_id).astype("<i4", copy=False)
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx, piece_idx = enumerate_groups(piece_counts)
    ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    lengths = np.minimum(ends, capacity)
    offsets = sizes_to_offsets(lengths)
    checksums = np.array(
        [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])],
        np.int64,
    )
    fields = {
        "piece": piece_idx.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids_crc32": checksums,
    }
    if keep_ids:
        fields["ids"] = pa.ListArray.from_arrays(offsets, ids)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(piece_counts),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )
