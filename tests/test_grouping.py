import itertools
import random
import statistics

from spokeline.operators.deliveries import union_batches
from spokeline.operators.grouping import (
    exact_median,
    repeat_rows,
    log_bucket,
    with_text_rank,
    with_prefix_sums,
)
from tests.support import make_dataframe, values


def test_exact_median(spark):
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "far apart": [-1e300, 1e9],
        "hot value": [7.0] * 3000 + [1.0, 9.0],
        "one band": [1000 + rng.random() / 100 for _ in range(500)],
        "around zero": [rng.gauss(0, 1e-4) for _ in range(501)],
        **{
            f"size {size}": [float(rng.randint(-5, 5)) for _ in range(size)]
            for size in range(2, 30)
        },
    }
    df = make_dataframe(
        spark,
        [(key, value) for key, group in groups.items() for value in group],
        "key string, value double",
    )
    expected = sorted(
        (key, len(group), statistics.median(group)) for key, group in groups.items()
    )
    assert (
        values(exact_median(df, ["key"], "value"), "key", "size", "median") == expected
    )


def test_prefix_sums_across_multiple_bucket_levels(spark):
    rng = random.Random(2)
    sorted_values = sorted(rng.uniform(-100, 100) for _ in range(400))
    amounts = [rng.randint(-3, 9) for _ in sorted_values]
    rows = [(key, *pair) for key in "ab" for pair in zip(sorted_values, amounts)]
    bucketed_df = make_dataframe(
        spark, rows, "key string, value double, n long"
    ).withColumn("band", log_bucket("value"))
    bucketed_df = bucketed_df.selectExpr("*", "floor(value / 10) AS tens")
    result_df = with_prefix_sums(bucketed_df, ["key"], ["tens", "band", "value"], "n")
    expected = [
        (key, *pair)
        for key in "ab"
        for pair in zip(sorted_values, itertools.accumulate(amounts, initial=0))
    ]
    assert values(result_df, "key", "value", "n_before") == expected


def test_text_rank_orders_by_code_point(spark):
    texts = [
        "",
        " a",
        "A",
        "a",
        "a ",
        "ab",
        "abc",
        "e\N{COMBINING ACUTE ACCENT}",
        "é",
        "\N{FULLWIDTH TILDE}",
        "🚲",
    ]
    ranked_df = with_text_rank(
        make_dataframe(spark, [(text,) for text in reversed(texts)], "text string"),
        [],
        "text",
        2,
    )
    assert values(ranked_df, "rank", "text") == list(enumerate(sorted(texts)))


def test_repeat_rows(spark):
    counts = [("a", 1), ("b", 10_000), ("c", 25_001)]
    repeated_df = repeat_rows(
        make_dataframe(spark, counts, "key string, copies long"), "copies"
    )
    assert values(repeated_df.groupBy("key").count(), "key", "count") == counts


def test_union_batches_aligns_by_name(spark):
    batches = [
        spark.sql("SELECT 1 AS a, 2 AS b"),
        spark.sql("SELECT 4 AS b, 3 AS a"),
        spark.sql("SELECT 5 AS a"),
    ]
    assert values(union_batches(batches), "a", "b") == [(1, 2), (3, 4), (5, None)]
