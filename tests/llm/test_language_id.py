import random
import zlib

import numpy as np
import pytest

from spokeline.llm import gru, queries
from spokeline.llm.language_id import WINDOW_BYTES, LanguageIdentifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents,
    random_words,
    sample_rows,
)
from tests.support import data_dir, make_dataframe, values

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"early": "abcdefgh", "greek": "αβγδεζηθ", "late": "stuvwxyz"}


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    return " ".join(random_words(random.Random(seed), num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(language, 1 + n, n), language)
        for n, language in enumerate([*ALPHABETS] * 10)
    ]
    return make_dataframe(
        spark,
        [*rows, (90, None, "none"), (91, "123", "digits"), (92, "abc", None), rows[5]],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled, steps=60)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.Network.random(3, 2, rng))
    )
    windows = rng.integers(4, size=(3, 6))
    labels = np.array([0, 1, 1])

    def loss(perturbed_network: gru.Network) -> float:
        return -np.log(
            perturbed_network.probabilities(windows)[:, labels, np.arange(3)]
        ).mean()

    for name, weights, gradient in zip(
        network._fields, network, network.gradients(windows, labels)
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: weights + sign * step})) for sign in (1, -1)
        )
        assert (gradient * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        ), name


def test_prediction_uses_entire_text(spark, identifier):
    texts = [
        generate_text("early", 3000) + " " + generate_text("late", 9000),
        generate_text("greek", 5),
        generate_text("early", 30).upper(),
    ]
    predictions = values(
        identifier.with_language(create_documents(spark, texts)), "doc_id", "language.*"
    )
    assert [row[1] for row in predictions] == ["late", "greek", "early"]
    assert predictions[0][2:] == pytest.approx((0.75, 0.75), abs=0.03)


def test_spans_split_at_language_boundaries_and_cover_each_text(spark, identifier):
    segments = [
        generate_text(language, 200) + " "
        for language in ("greek", "early", "late", "greek")
    ]
    texts = [
        "".join(segments),
        "1" * 300 + generate_text("late", 100) + " " * 200_000 + "abc",
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = index_by_id(
        identifier.with_language_spans(
            create_documents(spark, texts, ["language_spans", "start"])
        )
    )
    multilingual_spans, monolingual_spans, *edge_case_spans = spans_per_doc = [
        rows_by_id[doc_id]["language_spans"] for doc_id in range(len(texts))
    ]

    assert [span["lang"] for span in multilingual_spans] == [
        "greek",
        "early",
        "late",
        "greek",
    ]
    assert [span["end"] for span in multilingual_spans] == pytest.approx(
        np.cumsum([*map(len, segments)]), abs=WINDOW_BYTES
    )
    assert [span["lang"] for span in monolingual_spans] == ["late"]
    assert [bool(spans) for spans in edge_case_spans] == [
        any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]
    for text, spans in zip(texts, spans_per_doc):
        assert not spans or [0, *(span["end"] for span in spans)] == [
            *(span["start"] for span in spans),
            len(text),
        ]
    assert values(
        LanguageIdentifier(()).with_language_spans(create_documents(spark, ["abc"])),
        "language_spans",
    ) == [[]]


def test_save_and_load_preserves_predictions(spark, identifier, tmp_path):
    docs = create_documents(
        spark, [generate_text(language, 20) for language in ALPHABETS]
    )
    path = str(tmp_path / "model.json")
    for model in (identifier, LanguageIdentifier(())):
        model.save(spark, path)
        assert index_by_id(
            LanguageIdentifier.load(spark, path).with_language(docs)
        ) == index_by_id(model.with_language(docs))


def test_handles_edge_case_and_duplicate_texts(spark, identifier):
    docs = create_documents(spark, EDGE_CASE_TEXTS * 2, ["language", "lang"])
    predictions = [
        row[1:]
        for row in values(
            identifier.with_language(docs), "doc_id", "language.lang", "language.score"
        )
    ]
    for text, (language, score), duplicate_prediction in zip(
        EDGE_CASE_TEXTS, predictions, predictions[len(EDGE_CASE_TEXTS) :]
    ):
        assert (language, pytest.approx(score, abs=1e-5)) == duplicate_prediction
        assert (
            language in ALPHABETS and 0 <= score <= 1
            if any(map(str.isalpha, text or ""))
            else duplicate_prediction == ("und", 0)
        )
    assert identifier.with_language(create_documents(spark, [])).collect() == []


def test_filters_out_mixed_and_unidentified_languages(spark, identifier):
    mixed_text = " ".join(
        [
            generate_text("early", 200),
            generate_text("greek", 100),
            generate_text("late", 200),
        ]
    )
    identified_df = identifier.keep_identified(
        create_documents(
            spark,
            [generate_text("late", 20), mixed_text, None, "1 2 3", "слово за словом"],
        )
    )
    assert values(identified_df, "doc_id") == [0]


def test_training_is_independent_of_row_order(labelled, identifier):
    retrained = LanguageIdentifier.fit(labelled.repartition(5), steps=60)
    assert retrained.languages == tuple(ALPHABETS)
    assert all(map(np.array_equal, retrained.network, identifier.network))


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained = LanguageIdentifier.fit(make_dataframe(spark, [], LABELLED_SCHEMA))
    docs = create_documents(spark, ["abc", "123", None])
    assert values(untrained.with_language(docs), "language.lang") == ["und"] * 3
    assert values(untrained.keep_identified(docs), "doc_id") == [0]


def test_query_meets_accuracy_target_on_held_out_documents(spark):
    rows_by_id = index_by_id(queries.document_languages(spark, data_dir("sf0.01")))
    rows = sample_rows("documents")
    assert all(
        rows_by_id[row["doc_id"]]["held_out"]
        == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in rows
    )
    is_correct = [
        rows_by_id[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in rows
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    assert np.mean(is_correct) > 0.98
