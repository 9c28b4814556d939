"""Vectorized text processing within a Spark task. A block is a size-bounded batch of complete texts."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import DataType

BLOCK_BYTES = 3 << 20
MAX_TEXTS_PER_BLOCK = (1 << 15) - 1

SPACE = ord(" ")
# Translation table that lowercases A-Z and maps ASCII whitespace to spaces.
WHITESPACE_TRANSLATION = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

BlockFunction = Callable[[pa.Array], pa.Array]


def release_memory() -> None:
    """Return unused memory to the OS. Spark keeps idle Python workers alive, and each would retain its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_and_release_memory(batches: Iterable) -> Iterator:
    """Yield a task's output batches, then release unused memory."""
    yield from batches
    release_memory()


def with_memory_release(
    group_function: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap an ``applyInArrow`` function so that it releases unused memory after each group."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = group_function(group)
        release_memory()
        return result

    return wrapper


def split_into_blocks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split ``texts`` into blocks using the default size limits."""
    return split_by_size(texts, BLOCK_BYTES, MAX_TEXTS_PER_BLOCK)


def split_by_size(texts: pa.Array, max_bytes: int, max_texts: int) -> Iterator[slice]:
    """Yield consecutive size-bounded slices of ``texts``. A text longer than ``max_bytes`` gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        stop_by_bytes = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = min(max(int(stop_by_bytes), start + 1), start + max_texts)
        yield slice(start, stop)
        start = stop


def map_texts(
    block_fn_factory: Callable[[], BlockFunction], result_type: DataType | str
) -> Column:
    """Apply an Arrow UDF to the ``text`` column, one block at a time.

    ``block_fn_factory`` creates the block function once per task. Null texts are passed as empty strings.
    """

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = None
        for texts in batches:
            block_fn = block_fn or block_fn_factory()
            for block in split_into_blocks(texts):
                # Copy the slice, because some Arrow functions misread string arrays with a non-zero buffer offset.
                yield block_fn(pa.concat_arrays([texts[block]]).fill_null(""))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return iter_and_release_memory(map_blocks(batches))

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into filters and process each text twice.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        col("text").cast("string")
    )


def to_flat_buffer(
    values: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as one flat array of ``dtype``, along with each value's offsets into it."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def from_flat_buffer(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and offsets. This is the inverse of :func:`to_flat_buffer`."""
    offsets_buffer = pa.array(
        np.asarray(offsets) * flat_values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(flat_values)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return group_indices, np.arange(len(group_indices)) - np.repeat(
        sizes_to_offsets(sizes)[:-1], sizes
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range of ``data``, reading the whole range in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = splitmix64_finalize(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )

    long_ranges = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_ranges] - 1) // 8
    range_ids, chunk_indices = enumerate_groups(extra_chunk_counts)
    range_ids = long_ranges[range_ids]
    offsets = 8 * (chunk_indices + 1)
    chunks = (
        uint64_view[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    chunks += offsets.astype(np.uint64) * _GOLDEN_RATIO
    hashes[long_ranges] += np.add.reduceat(
        splitmix64_finalize(chunks), sizes_to_offsets(extra_chunk_counts)[:-1]
    )
    return hashes + lengths.astype(np.uint64) * _GOLDEN_RATIO


@dataclass(frozen=True)
class Words:
    """A tokenized block: word hashes, word lengths in bytes, and each text's word offsets (``borders``)."""

    hashes: np.ndarray
    lengths: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
    ) -> "Words":
        """Tokenize ``texts`` by applying the ``translation`` table and splitting on spaces."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_offsets = to_flat_buffer(
            pc.binary_join_element_wise(texts, empty, space)
        )
        data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        word_boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
        starts = word_boundaries[0::2].copy()
        lengths = word_boundaries[1::2] - starts
        return cls(
            hash_ranges(data, starts, lengths),
            lengths,
            np.searchsorted(starts, text_offsets),
        )

    def of_text(self, text: int) -> np.ndarray:
        return self.hashes[self.borders[text] : self.borders[text + 1]]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, position and hash of each word n-gram.

        A text with at least one word but fewer than ``n`` produces a single n-gram.
        """
        word_counts = np.diff(self.borders)
        padded = np.insert(self.hashes, np.repeat(self.borders[1:], n - 1), 0)
        rolling_hashes = padded.copy()
        for shift in range(1, n):
            rolling_hashes *= _GOLDEN_RATIO
            rolling_hashes[:-shift] += padded[shift:]
        text_indices, positions = enumerate_groups(
            np.maximum(word_counts - n + 1, word_counts > 0)
        )
        return (
            text_indices,
            positions,
            splitmix64_finalize(
                rolling_hashes[
                    sizes_to_offsets(word_counts + n - 1)[text_indices] + positions
                ]
            ),
        )
