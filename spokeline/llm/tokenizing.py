"""Encode blocks of texts into token ids, with a cache so that each distinct word is tokenized only once."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from spokeline.llm.blocks import (
    SPACE,
    from_flat_buffer,
    sizes_to_offsets,
    to_flat_buffer,
)

# A task clears its word cache once it exceeds this size. Clearing costs time but does not affect the ids.
MAX_REMEMBERED_BYTES = 24 << 20
_WORD_BATCH_SIZE = 500

# First bytes of all UTF-8 whitespace: ASCII control characters, the space, and the multi-byte lead bytes.
_WHITESPACE_LEAD_BYTES = (*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3)


class BlockTokenizer:
    """Produces exactly the same ids as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    The byte-level pre-tokenizer always starts a new pre-token at the last whitespace before a visible character,
    so a text can be split there and its words encoded independently. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_word, self._token_bytes = _build_split_mask(
            self._tokenizer
        ), _token_bytes(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the offsets that delimit each text."""
        data, text_offsets = to_flat_buffer(texts)
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            from_flat_buffer(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        match_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        uncached = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        encoded = [
            self._encode_apart(uncached.slice(start, _WORD_BATCH_SIZE))
            for start in range(0, len(uncached), _WORD_BATCH_SIZE)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, uncached]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets in ``data``, including its end, where a pre-token is guaranteed to start."""
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_offsets = np.flatnonzero(
            (data[:-1] == SPACE) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_offsets] = self._starts_word[
            data[whitespace_offsets + 1]
        ]
        return is_boundary

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        """Return each word's ids. Words that cannot merge are encoded as one text, then split by token byte lengths."""
        data, offsets = to_flat_buffer(words)
        is_joined = np.append(
            self._cuts(data)[offsets[:-1]]
            & (np.diff(offsets) > 1)
            & (offsets[:-1] > 0),
            False,
        )
        texts = (
            from_flat_buffer(data, offsets[~is_joined]).view(pa.string()).to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        if not is_joined.any():
            return ids
        token_offsets = sizes_to_offsets(self._token_bytes[ids.values.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids.values
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _build_split_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return, for each byte value, whether a text can be split before a space or newline that precedes that byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    has_whitespace_tokens = any(
        token.lstrip or token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    )
    can_split = np.full(
        256,
        is_byte_level and not has_whitespace_tokens and tokenizer.normalizer is None,
    )
    can_split[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        ]
    ] = False
    return can_split
