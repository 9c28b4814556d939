import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeline.llm import decontamination, queries
from spokeline.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    drop_contaminated,
    find_benchmark_copies,
    smith_waterman,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    random_words,
    sample_rows,
)
from tests.support import data_dir, make_dataframe, values

ITEM_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def best_local_alignment_score(item: list, passage: list) -> int:
    table = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal = table[row, column] + (
            MATCH if item[row] == passage[column] else MISMATCH
        )
        table[row + 1, column + 1] = max(
            0, diagonal, table[row, column + 1] + GAP, table[row + 1, column] + GAP
        )
    return table.max()


@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_local_alignment_score(item, passage)
        == best_local_alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize(
    ("limit", "size"), [("JOINED_AT_ONCE", 3), ("PART_BYTES", 900)]
)
def test_detects_edited_copies_and_ignores_clean_texts(spark, monkeypatch, limit, size):
    monkeypatch.setattr(decontamination, limit, size)
    rng = random.Random(0)
    item, long_item, filler = (random_words(rng, size) for size in (40, 150, 300))
    passages = [
        item,
        [f"“{word.upper()}”," for word in item],
        ["other" if i % 5 == 4 else word for i, word in enumerate(item)],
        [*item[:10], "an", "aside", *item[10:25], *item[28:]],
        long_item[50:70],
        item[:6],
        rng.sample(item, len(item)),
    ]
    texts = [" ".join([*filler, *passage, *filler]) for passage in passages]
    items = [(7, " ".join(item))] * 2 + [
        (8, " ".join(long_item)),
        (9, None),
        (10, ""),
        (11, "x"),
        (12, "long text"),
    ]
    docs = create_documents(
        spark, [*texts, *EDGE_CASE_TEXTS], ["item_id", "matches", "score"]
    )
    matches_df = find_benchmark_copies(docs, make_dataframe(spark, items, ITEM_SCHEMA))
    assert values(
        matches_df, "doc_id", "item_id", "score", "first_word", "end_word"
    ) == [
        (0, 7, 80, 300, 340),
        (1, 7, 80, 300, 340),
        (2, 7, 57, 300, 339),
        (3, 7, 69, 300, 339),
        (4, 8, 40, 300, 320),
    ]


def test_detects_item_copied_by_most_documents(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_rarity", lambda docs, index: np.zeros(len(index.seeds))
    )
    item = " ".join(random_words(random.Random(1), 20))
    rows = [(1, item), (1, item), (None, item), (2, "clean"), (3, None)]
    clean_df = drop_contaminated(
        make_dataframe(spark, rows, DOCUMENT_SCHEMA),
        make_dataframe(spark, [(None, item)], ITEM_SCHEMA),
    )
    assert values(clean_df, *clean_df.columns) == [(2, "clean"), (3, None)]


@pytest.mark.parametrize("in_parts", [False, True])
def test_keeps_clean_rows_sharing_an_id_with_contaminated_rows(
    spark, monkeypatch, in_parts
):
    items = [" ".join(random_words(random.Random(seed), 20)) for seed in range(6)]
    monkeypatch.setattr(decontamination, "PART_BYTES", sum(map(len, items)) - in_parts)
    clean_rows = [(None, "clean"), (1, "clean"), (1, "clean"), (2, None)]
    rows = clean_rows + [(doc_id, item) for item in items for doc_id in (None, 1)]
    docs = make_dataframe(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS version"
    )
    clean_df = drop_contaminated(
        docs, make_dataframe(spark, list(enumerate(items)), ITEM_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == clean_rows
    assert (
        "Join" in clean_df._jdf.queryExecution().executedPlan().toString()
    ) == in_parts


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_benchmark_copies(
            create_documents(spark, ["a b c"]), make_dataframe(spark, [], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert (
        find_benchmark_copies(
            create_documents(spark, []),
            make_dataframe(spark, [(1, "a b c")], ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_query_reports_full_similarity_exactly_for_verbatim_copies(spark):
    def normalize_texts(rows: list[dict], key: str) -> dict[int, str]:
        return {
            row[key]: f" {' '.join(re.findall(r'[^\W_]+', row['text'].lower()))} "
            for row in rows
        }

    docs = normalize_texts(sample_rows("documents"), "doc_id")
    items = normalize_texts(sample_rows("benchmark"), "item_id")
    expected = sorted(
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    )
    matches_df = queries.benchmark_copies(spark, data_dir("sf0.01"))
    assert (
        expected
        and values(matches_df.filter("similarity = 1"), "doc_id", "item_id") == expected
    )
