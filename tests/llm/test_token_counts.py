import math

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from spokeline.llm import blocks, queries, token_counts
from spokeline.llm.token_counts import (
    WORD_BOUNDARY_MARKER,
    Trie,
    UnigramTokenCounter,
    UnigramVocabulary,
    with_token_counts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents,
    sample_rows,
)
from tests.support import data_dir, values

PIECES = st.dictionaries(
    st.text("abé", min_size=1, max_size=4), st.integers(-6, -1).map(float), min_size=1
)


def viterbi(
    pretoken: str, vocabulary: UnigramVocabulary, max_piece_length: int = 16
) -> tuple[int, float]:
    best = [(0, 0.0)]
    for end in range(1, len(pretoken) + 1):
        candidates = []
        for start in range(max(end - max_piece_length, 0), end):
            piece, (count, score) = pretoken[start:end], best[start]
            if piece in vocabulary.pieces:
                candidates.append((count + 1, score + vocabulary.pieces[piece]))
            elif len(piece) == 1:
                candidates.append(
                    (
                        count + len(piece.encode()),
                        score + len(piece.encode()) * vocabulary.byte_score,
                    )
                )
        best.append(
            max(candidates, key=lambda candidate: (candidate[1], -candidate[0]))
        )
    return best[-1]


def expected_token_counts(
    text: str | None, vocabulary: UnigramVocabulary, max_piece_length: int = 16
) -> tuple:
    word_results = (
        [
            viterbi(WORD_BOUNDARY_MARKER + word, vocabulary, max_piece_length)
            for word in text.split(" ")
        ]
        if text
        else []
    )
    return (
        len(word_results),
        sum(count for count, _ in word_results),
        pytest.approx(math.fsum(score for _, score in word_results)),
    )


@given(
    PIECES,
    st.lists(st.text("abé\0🚲", min_size=1, max_size=12), min_size=1, max_size=8),
)
def test_trie_scores_match_per_word_viterbi(pieces, words):
    vocabulary = UnigramVocabulary(pieces, -9.0)
    trie = Trie.of(pa.array(words))
    scores = UnigramTokenCounter(vocabulary).forward_scores(trie)[trie.terminals]
    assert list(zip(-scores.imag, scores.real)) == [
        viterbi(word, vocabulary) for word in words
    ]
    assert len(trie.parents) == 1 + len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_handles_edge_case_and_duplicate_rows_across_multiple_tries(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "TRIE_BYTES", 20)
    vocabulary = UnigramVocabulary(
        {
            WORD_BOUNDARY_MARKER: -1.0,
            f"{WORD_BOUNDARY_MARKER}on": -2.0,
            "zz": -1.5,
            "e": -3.0,
        },
        -9.0,
    )
    docs = create_documents(spark, EDGE_CASE_TEXTS, ["token_counts"])
    actual = values(
        with_token_counts(docs.union(docs), vocabulary), "doc_id", "token_counts.*"
    )
    assert (
        actual[::2]
        == actual[1::2]
        == [
            (doc_id, *expected_token_counts(text, vocabulary, 3))
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ]
    )
    assert with_token_counts(create_documents(spark, []), vocabulary).collect() == []


def test_query_matches_reference_viterbi_and_approximates_sentencepiece(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 8000)
    model_file = queries.resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    rows = sample_rows("documents", "sf0.001")
    vocabulary = UnigramVocabulary.from_sentencepiece(model_file)
    rows_by_id = index_by_id(queries.unigram_token_counts(spark, data_dir("sf0.001")))
    for row in rows:
        assert tuple(rows_by_id[row["doc_id"]].values()) == (
            row["doc_id"],
            *expected_token_counts(row["text"], vocabulary),
        )
    sentencepiece_ids = sentencepiece.SentencePieceProcessor(
        model_file=model_file
    ).encode([row["text"] for row in rows])
    assert sum(row["n_tokens"] for row in rows_by_id.values()) == pytest.approx(
        sum(map(len, sentencepiece_ids)), rel=0.05
    )
