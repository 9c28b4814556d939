import zlib

import numpy as np
import pyarrow as pa
import pytest

from spokeline.llm import queries
from spokeline.llm.additive_model import AdditiveModel
from spokeline.llm.quality import QualityClassifier
from spokeline.llm.text_statistics import FEATURES, compute_text_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents,
    sample_rows,
)
from tests.support import data_dir, make_dataframe, values

LABEL_SCHEMA = "doc_id long, quality int"


def test_computes_features_for_short_text():
    empty_features, features = compute_text_features(
        pa.array(["", "Go go GO.\n\nGo go GO.\n#1, sometimes"])
    )
    assert not empty_features.any()
    expected = {
        "upper_case_share": 6 / 34,
        "symbol_share": 1 / 34,
        "words": 8,
        "short_word_share": 7 / 8,
        "repeated_word_share": 4 / 8,
        "top_word_share": 3 / 8,
        "repeated_trigram_share": 1 / 6,
        "words_per_line": 8 / 3,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: features[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).random((6000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)
    main_effects_model, pairwise_model = (
        AdditiveModel.fit(features[:4000], labels[:4000], pairs=pairs)
        for pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])
        for model in (main_effects_model, pairwise_model)
    ]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95
    assert (1, 3) in pairwise_model.tables


def test_handles_edge_case_texts_and_labels(spark):
    docs = create_documents(
        spark, EDGE_CASE_TEXTS * 2, ["quality", "features", "quality_score"]
    )
    labels = make_dataframe(
        spark,
        [(0, 0), (1, 0), (3, 1), (3, 1), (4, 1), (4, 0), (5, None), (None, 1), (99, 1)],
        LABEL_SCHEMA,
    )
    classifier = QualityClassifier.fit(docs.union(docs), labels)
    scores = [
        score
        for _, score in values(classifier.with_quality(docs), "doc_id", "quality_score")
    ]
    assert classifier.model.intercept == pytest.approx(np.log(1.5 / 3.5))
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
        and scores[0] == scores[1] < scores[3]
    )
    assert all(0 < score < 1 for score in scores)
    assert {(name,) for name in FEATURES} < set(classifier.effects())


def test_save_and_load_preserves_scores_and_validates_feature_names(spark, tmp_path):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    path = tmp_path / "model.json"
    classifier = QualityClassifier(
        AdditiveModel.fit(
            compute_text_features(pa.array(texts)), np.arange(len(texts)) % 2
        )
    )
    classifier.save(spark, str(path))
    docs = create_documents(spark, texts)
    assert index_by_id(
        QualityClassifier.load(spark, str(path)).with_quality(docs)
    ) == index_by_id(classifier.with_quality(docs))

    incompatible_path = tmp_path / "other.json"
    incompatible_path.write_text(path.read_text().replace("digit_share", "vowel_share"))
    with pytest.raises(ValueError, match="other measures"):
        QualityClassifier.load(spark, str(incompatible_path))


def test_untrained_model_returns_neutral_scores(spark):
    classifier = QualityClassifier.fit(
        create_documents(spark, []), make_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert values(
        classifier.with_quality(create_documents(spark, ["a", None])), "quality_score"
    ) == [0.5, 0.5]
    assert classifier.with_quality(create_documents(spark, [])).collect() == []


def test_query_meets_per_class_recall_target_on_held_out_documents(spark):
    rows_by_id = index_by_id(queries.quality_scores(spark, data_dir("sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows_by_id.values())
    held_out = [
        row
        for row in sample_rows("labels", "sf0.1")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        is_correct = [
            rows_by_id[row["doc_id"]]["predicted"] == label
            for row in held_out
            if row["quality"] == label
        ]
        assert np.mean(is_correct) > 0.9
