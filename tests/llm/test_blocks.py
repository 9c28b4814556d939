import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokeline.llm import blocks, components, joins
from spokeline.llm.blocks import Words, split_into_blocks
from spokeline.llm.sampling import bounded_sample
from tests.support import make_dataframe, values

TEXTS = st.lists(st.text("aAbé\0 \n\t", max_size=60), min_size=1, max_size=6)


@given(TEXTS, st.integers(1, 5))
def test_ngram_hashes_match_iff_ngrams_match(texts, n):
    expected = []
    for text_index, text in enumerate(texts):
        words = re.findall(r"[^ \t-\r]+", text.replace("A", "a"))
        expected += [
            (text_index, start, tuple(words[start : start + n]))
            for start in range(max(len(words) - n + 1, bool(words)))
        ]
    text_indices, positions, hashes = Words.of(
        pa.array(["skipped", *texts])[1:]
    ).ngrams(n)
    assert list(zip(text_indices, positions)) == [ngram[:2] for ngram in expected]
    ngrams = [ngram[2] for ngram in expected]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_each_text_is_assigned_to_exactly_one_block(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10)
    texts = ["abcd", None, "efghij", "k" * 50, "l"]
    assert [texts[block] for block in split_into_blocks(pa.array(texts))] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = joins.salted_join(
        skewed_df,
        spark.range(6000).selectExpr("id AS key", "-id AS value"),
        "key",
        "id",
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task", "value = -key AS right")
        .groupBy("task", "right")
        .count()
    )
    assert set(values(partition_sizes, "right")) == {True}
    assert (
        sum(values(partition_sizes, "count")) == 6000
        and max(values(partition_sizes, "count")) < 2000
    )


def test_samples_are_bounded_stratified_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "if(id < 7, 'rare', if(id < 900, 'b', 'c')) AS kind"
    )
    sample = values(bounded_sample(df, "id", 90, "kind"), "kind", "id")
    assert [kind for kind, _ in sample] == ["b"] * 30 + ["c"] * 30 + ["rare"] * 7
    assert (
        values(bounded_sample(df.repartition(3), "id", 90, "kind"), "kind", "id")
        == sample
    )


@pytest.mark.parametrize("links_per_task", [components.LINKS_PER_TASK, 40])
def test_finds_connected_components_in_chain_and_star_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain_edges = [(i * 7 % 23, (i + 1) * 7 % 23) for i in range(22)]
    star_edges = [(150, leaf) for leaf in range(100, 200)]
    roots = components.find_connected_components(
        make_dataframe(
            spark,
            [*chain_edges, *star_edges, *star_edges[:5], (300, 300)],
            "a long, b long",
        )
    )
    assert values(roots, "node", "root") == [(n, 0) for n in range(1, 23)] + [
        (n, 100) for n in range(101, 200)
    ]
