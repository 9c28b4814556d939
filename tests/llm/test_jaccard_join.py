import itertools
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from spokeline.llm import blocks, jaccard_join, queries, sql
from spokeline.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    suffix_distance_bound,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    random_words,
    query_duckdb,
)
from tests.support import assert_same_rows, data_dir, make_dataframe, values

COLUMNS = "doc_id", "n_shingles", "component_id"


def shingle_set(text: str | None, n: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_pairs(
    shingle_sets: dict[int, frozenset], percent: int = 80
) -> list[tuple]:
    pairs = itertools.combinations(
        sorted(item for item in shingle_sets.items() if item[1]), 2
    )
    pair_counts = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in pairs
    )
    return [
        (a, b, overlap / (total - overlap))
        for a, b, overlap, total in pair_counts
        if 100 * overlap >= percent * (total - overlap)
    ]


def brute_force_components(
    texts: dict[int, str | None], n: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = {doc_id: shingle_set(text, n) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right, _ in brute_force_pairs(shingle_sets, percent):
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = random_words(
            rng, rng.randint(0, 2)
        )
    return words


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate chains of edited copies so that many pairs fall just above and below any similarity threshold."""
    rng = random.Random(seed)
    texts = [random_words(rng, size) for size in (30, 60, 120, 200)]
    for _ in range(160):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@given(
    st.sets(st.integers(0, 40)),
    st.sets(st.integers(0, 40)),
    st.integers(0, 30),
    st.integers(0, 4),
)
def test_suffix_filter_never_overestimates_distance(left, right, max_distance, depth):
    assert suffix_distance_bound(
        np.array(sorted(left)), np.array(sorted(right)), max_distance, depth
    ) <= len(left ^ right)


def test_suffix_filter_prunes_sets_of_equal_size():
    assert suffix_distance_bound(np.arange(20), np.arange(10, 30), 4, 2) > 4


def test_components_match_brute_force_across_blocks_and_slices(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(jaccard_join, "DOCUMENTS_PER_SLICE", 4)
    monkeypatch.setattr(jaccard_join, "CHEAP_PAIRS_PER_POSTING", 0)
    # A Jaccard similarity of 8/10 is exactly at the threshold; 7/9 is below it.
    at_threshold = [" ".join("abcdefghijklmn"[:size]) for size in (14, 12)]
    below_threshold = [" ".join("nmlkjihgfedcb"[:size]) for size in (13, 11)]
    texts = [
        *generate_near_duplicates(1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\twords",
        "É",
        "é",
        *at_threshold,
        *below_threshold,
    ]
    docs = create_documents(
        spark, texts, ["size", "token", "salt", "component_id"]
    ).repartition(3)
    assert values(JaccardJoin(docs).components(), *COLUMNS) == brute_force_components(
        dict(enumerate(texts))
    )


def test_pairs_and_membership_match_brute_force(spark):
    texts = generate_near_duplicates(2)
    shingle_sets = [shingle_set(text, 3) for text in texts]
    join = JaccardJoin(create_documents(spark, texts), shingle_words=3, percent=70)
    assert values(join.membership(), "doc_id", "representative") == list(
        enumerate(map(shingle_sets.index, shingle_sets))
    )
    expected = brute_force_pairs(
        {shingle_sets.index(shingles): shingles for shingles in shingle_sets}, 70
    )
    assert values(join.pairs(), "left_id", "right_id", "similarity") == expected


def test_verification_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    rng = random.Random(3)
    verified_pairs = []
    original_verify = JaccardJoin._verified
    base_words = random_words(rng, 150)

    def verify_spy(join, candidates):
        verified_pairs.extend(values(candidates, "low", "high"))
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    docs = create_documents(
        spark, [" ".join(apply_random_edits(rng, base_words, 1)) for _ in range(1500)]
    )
    assert values(JaccardJoin(docs).components(), "component_id") == [0] * 1500
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * 1500


def test_texts_sharing_only_a_long_passage_produce_no_postings(spark):
    rng = random.Random(4)
    passage = random_words(rng, 89)
    join = JaccardJoin(
        create_documents(
            spark, [" ".join(passage + random_words(rng, 15)) for _ in range(50)]
        )
    )
    assert join._postings().count() == 0


def test_deduplication_preserves_schema_and_keeps_one_row_per_component_with_null_or_duplicate_ids(
    spark,
):
    expected_rows = [
        (None, "only"),
        (1, "a b"),
        (2, "x"),
        (3, None),
        (4, None),
        (5, "c"),
        (5, "c d e f g h"),
    ]
    duplicate_rows = [(1, "a b"), (2, "A B"), (None, "a b"), (None, "only"), (6, "C")]
    docs = make_dataframe(
        spark, duplicate_rows + expected_rows, DOCUMENT_SCHEMA
    ).selectExpr("*", "7 AS component_id", "8 AS row", "9 AS rank")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id", "text") == expected_rows


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(create_documents(spark, [])).components().collect() == []


def test_query_matches_reference_sql(spark):
    expected = query_duckdb(sql.JACCARD_COMPONENTS, "documents", "sf0.01")
    assert_same_rows(queries.jaccard_components(spark, data_dir("sf0.01")), expected)
