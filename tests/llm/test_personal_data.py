"""Tests for personal data (PII) detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from spokeline.llm import joins, personal_data, queries
from spokeline.llm.personal_data import find_personal_data, with_personal_data
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents,
    sample_rows,
)
from tests.support import make_dataframe, values


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 9 <= len(digits) <= 15),
}


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text)
    )
    valid_spans = (
        (kind, *match.span())
        for kind, match in matches
        if RULES[kind][1](match[0], re.sub(r"\D", "", match[0]))
    )
    return (
        sorted(valid_spans, key=lambda span: span[1])
        if re.search("[0-9@]", text)
        else []
    )


def test_seed_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"a.@-+ (_%)\né🚲",
        "x@y.z",
        "1.2.3.4",
        "256",
        "0",
        "007",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "1.1.1.1, " * 5000,
    ]
    texts += [row["text"] for row in sample_rows("documents")]
    create_documents(spark, texts, ["kind", "value", "found"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows_by_id = index_by_id(queries.personal_data_spans(spark, str(tmp_path)))
    assert len(rows_by_id) == len(texts)
    for doc_id, text in enumerate(texts):
        spans, row = reference_spans(text or ""), rows_by_id[doc_id]
        labels = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(labels).encode()).hexdigest()
        ), text
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert set(labels) <= set(row["spans"].split(","))
        assert row["spans"] == "" or re.search("[0-9@]", text)


@pytest.mark.parametrize(
    ("iterations", "broadcast_rows"), [(1, 0), (2, joins.BROADCAST_ROWS)]
)
def test_bootstrapping_iteratively_discovers_identifiers_and_patterns(
    spark, monkeypatch, iterations, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    plans = []
    original_materialize = personal_data.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().toString())
        return original_materialize(df)

    monkeypatch.setattr(personal_data, "materialize", materialize_spy)
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    texts = [f"Please call me: +44 20 7946 0{n:03}" for n in range(60)]
    texts += [f"🚲 call me {number}" for number in local_numbers]
    texts += [f"my pager {number}" for number in [*local_numbers, "PG-77123"]]
    # Low-precision pattern: "see the" also precedes seed matches, but far more often precedes ordinary words.
    texts += (
        [f"see the 10.0.0.{n}" for n in range(5)]
        + ["see the 20250101"]
        + ["see the sea"] * 40
    )
    docs = create_documents(spark, texts)
    spans = find_personal_data(docs.union(docs.limit(70)), iterations).collect()

    discovered_spans = [span for span in spans if not span.is_seed]
    assert sorted(span.value for span in discovered_spans) == sorted(
        local_numbers * 2 + ["PG-77123"] * (iterations - 1)
    )
    assert all(
        span.kind == "phone" and 0.6 <= span.confidence < 1 for span in discovered_spans
    )
    assert all(
        texts[span.doc_id][span.start : span.end] == span.value for span in spans
    )
    assert not re.search(
        "EvalPython|MapInArrow|InPandas|CartesianProduct|NestedLoop", "".join(plans)
    )


def test_handles_null_ids_and_empty_input(spark):
    assert values(
        find_personal_data(spark.sql("SELECT bigint(NULL) AS doc_id, 'a@b.c' AS text")),
        "doc_id",
    ) == [None]
    assert find_personal_data(create_documents(spark, [])).collect() == []


def test_attaches_spans_to_correct_rows_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a@b.c"),
        (None, "at 1.2.3.4"),
        (None, None),
        (1, "a@b.c"),
        (1, "a@b.c"),
        (1, "clean"),
        (2, ""),
    ]
    docs = make_dataframe(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS spans", "3 AS personal_data", "4 AS version"
    )
    scanned_df = with_personal_data(docs)
    assert scanned_df.columns == docs.columns
    expected_by_text = {"a@b.c": ["a@b.c"], "at 1.2.3.4": ["1.2.3.4"]}
    actual = map(
        tuple,
        scanned_df.select(
            "doc_id", "text", "personal_data.value", "key", "spans"
        ).collect(),
    )
    assert sorted(actual, key=str) == sorted(
        ((*row, expected_by_text.get(row[1], []), 1, 2) for row in rows), key=str
    )
