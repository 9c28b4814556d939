import itertools
import math
import struct
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokeline.llm import blocks, packing, queries, tokenizing
from spokeline.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from spokeline.llm.tokenizing import BlockTokenizer
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    sample_rows,
)
from tests.support import data_dir, make_dataframe, values

TEXT_FRAGMENTS = [
    *" \n\t\r\x1f\x85\xa0 　aé漢1.<",
    " ",
    "\n",
    "'s",
    "word",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def both_tokenizers(request):
    reference_tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(request.param)
    )
    return reference_tokenizer, BlockTokenizer(reference_tokenizer.to_str())


def group_rows(
    rows: list[dict], group_key: str, sort_key: str
) -> dict[int, list[dict]]:
    sorted_rows = sorted(rows, key=lambda row: (row[group_key], row[sort_key]))
    return {
        value: list(group)
        for value, group in itertools.groupby(sorted_rows, lambda row: row[group_key])
    }


def assert_packed(
    pieces: list[dict],
    texts: dict[int, str | None],
    tokenizer: Tokenizer,
    capacity: int,
) -> None:
    pieces_by_doc = group_rows(pieces, "doc_id", "piece")
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, doc_pieces in pieces_by_doc.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        start = 0
        for piece_index, piece in enumerate(doc_pieces):
            expected_ids = ids[start : start + piece["length"]]
            assert (piece["piece"], piece["start"], piece.get("ids", expected_ids)) == (
                piece_index,
                start,
                expected_ids,
            )
            assert piece["ids_crc32"] == zlib.crc32(
                struct.pack(f"<{len(expected_ids)}I", *expected_ids)
            )
            assert piece["length"] == (
                capacity if piece_index else (len(ids) - 1) % capacity + 1
            )
            start += piece["length"]
        assert start == len(ids)
    for sequence in group_rows(pieces, "sequence_id", "offset").values():
        *offsets, total_length = itertools.accumulate(
            (piece["length"] for piece in sequence), initial=0
        )
        assert [
            piece["offset"] for piece in sequence
        ] == offsets and total_length <= capacity


@given(TEXTS)
def test_block_tokenizer_matches_reference_tokenizer(both_tokenizers, texts):
    reference_tokenizer, block_tokenizer = both_tokenizers
    ids, offsets = block_tokenizer.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_selects_fullest_bin_that_fits(case):
    capacity, lengths = case
    bin_loads = {}
    for length, (bin_id, offset) in zip(
        lengths, pack_best_fit(lengths, capacity), strict=True
    ):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        assert offset == bin_loads.get(bin_id, 0) == best_fit_load
        bin_loads[bin_id] = offset + length


def test_packs_and_assembles_edge_case_texts_across_shards(
    spark, monkeypatch, tokenizer_file, tokenizer
):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 500)
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 10)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * size for size in (62, 63, 64, 127, 128, 20, 20, 20)),
    ]
    packed_df = pack_documents(
        create_documents(spark, texts, ["piece", "row", "shard"]),
        tokenizer_file,
        capacity=64,
    )
    pieces = packed_df.toArrow().to_pylist()
    assert_packed(pieces, dict(enumerate(texts)), tokenizer, 64)
    sequences = group_rows(pieces, "sequence_id", "offset")
    expected = [
        (sequence_id, [token for piece in sequence for token in piece["ids"]])
        for sequence_id, sequence in sequences.items()
    ]
    assert values(assemble_sequences(packed_df), "sequence_id", "ids") == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer_file):
    packed_df = pack_documents(
        make_dataframe(spark, [(1, "a"), (1, "a"), (None, None)], DOCUMENT_SCHEMA),
        tokenizer_file,
    )
    assert values(packed_df, "doc_id", "length", "offset") == [
        (None, 1, 4),
        (1, 2, 0),
        (1, 2, 2),
    ]
    assert pack_documents(create_documents(spark, []), tokenizer_file).collect() == []


def test_query_packing_is_near_optimal(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 50_000)
    pieces = queries.packed_pieces(spark, data_dir("sf0.01")).toArrow().to_pylist()
    assert_packed(
        pieces,
        {row["doc_id"]: row["text"] for row in sample_rows("documents")},
        tokenizer,
        2048,
    )
    min_sequences = math.ceil(sum(piece["length"] for piece in pieces) / 2048)
    assert len({piece["sequence_id"] for piece in pieces}) <= 1.01 * min_sequences
