import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from spokeline.llm.secret_scan import REDACTION_MARKER
from tests.llm.support import index_by_id, sample_rows
from tests.support import make_dataframe, values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, docs: list[dict]) -> str:
    colliding_columns = dict.fromkeys(
        ["language", "component_id", "score", "piece"], lit("clash")
    )
    make_dataframe(spark, docs, DOCUMENT_SCHEMA).withColumns(
        colliding_columns
    ).write.parquet(str(folder / "documents.parquet"))
    make_dataframe(
        spark, sample_rows("benchmark"), "item_id long, text string"
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.fixture
def stage_results(monkeypatch):
    results = []
    original_materialize = corpus_pipeline.materialize

    def materialize_and_record(df):
        results.append(original_materialize(df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    return results


def test_each_stage_filters_or_redacts_expected_documents(
    spark, tmp_path, stage_results
):
    rows = sample_rows("documents", "sf0.001")
    words = [
        word
        for row in rows
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]
    text_a, text_b, text_c = (" ".join(words[start:3000:7]) for start in range(3))
    injected_docs = {
        1000: text_a,
        1001: text_a.upper(),
        1002: text_a + " and then the end",
        1003: f"{text_b} {sample_rows('benchmark')[3]['text']}",
        # Fake credential, used only for this test.
        1004: f'{text_c} db_pwd = "k9#Qz!7rT2x"',
        1005: None,
        1006: "",
        1007: "12 34 !!",
        1008: " ".join(words[::-1]),
    }
    rows += [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()]
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))

    input_dtypes = spark.read.parquet(str(tmp_path / "documents.parquet")).dtypes
    assert [result.dtypes for result in stage_results[:-1]] == [input_dtypes] * 4
    docs_by_stage = [index_by_id(result) for result in stage_results[:-1]]
    assert [sorted(injected_docs.keys() & ids) for ids in docs_by_stage] == [
        [1000, 1001, 1002, 1003, 1004, 1008],
        [1000, 1003, 1004, 1008],
        [1000, 1004, 1008],
        [1000, 1004, 1008],
    ]
    assert (
        len(docs_by_stage[0]) >= 0.98 * len(rows) - 3
        and docs_by_stage[3][1000] == docs_by_stage[0][1000]
    )
    redacted = f'{text_c} db_pwd = "{REDACTION_MARKER}"'
    assert (docs_by_stage[3][1004]["text"], docs_by_stage[3][1004]["n_chars"]) == (
        redacted,
        len(redacted),
    )
    assert {
        row.doc_id for row in packed_df.select("doc_id").collect()
    } == docs_by_stage[3].keys()


@pytest.mark.parametrize(("ids", "packed"), [([], []), ([None, 1, 1], [1])])
def test_handles_empty_input_duplicates_and_null_ids(spark, tmp_path, ids, packed):
    folder = write_tables(
        spark, tmp_path, [{"doc_id": doc_id, "text": "some words"} for doc_id in ids]
    )
    assert values(corpus_pipeline.run(spark, folder), "doc_id") == packed
