"""Detect personal data (PII) by bootstrapping from validated seeds, using only built-in Spark functions.

The seeds are email addresses, IP addresses, card numbers and international phone numbers. Their context words
yield lexical patterns, such as "call me" before a value. Patterns and values form a bipartite graph that is scored
iteratively, as in Snowball (Agichtein and Gravano, 2000): a pattern's confidence is the fraction of *all* its corpus
occurrences that are adjacent to a trusted value, and a value's confidence is the noisy-OR of its patterns.
High-confidence patterns thus discover identifiers that no validator accepts, which in turn yield more patterns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    expr,
    inline,
    lit,
    regexp_extract_all,
    split,
    struct,
    xxhash64,
)

from spokeline.execution import materialize
from spokeline.llm.joins import fits_broadcast, salted_join
from spokeline.operators.grouping import aggregate

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
SEED_KINDS = tuple(SEED_PATTERNS)

# Candidate identifiers: a token containing a digit or an at sign, plus any digit groups that follow it.
IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9@._%+/-])(?=\(?[A-Za-z._%+/-]*+[0-9@])"
    r"(?:\([0-9]++\) ?|[A-Za-z0-9@_%+]++|[./-](?=[A-Za-z0-9])|(?<=[0-9]) (?=[0-9]|\([0-9]++\)))++"
)

CONTEXT_CHARACTERS = 64
ITERATIONS = 3
MIN_CONFIDENCE = 0.6
MIN_SUPPORT = 3

_DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM_SQL = f"""aggregate(
    transform(
        regexp_extract_all(reverse({_DIGITS_SQL}), '[0-9]', 0),
        (digit, place) -> if(place % 2 = 0, int(digit), int(digit) * 2 - if(digit > '4', 9, 0))),
    0, (total, term) -> total + term)"""
_IS_VALID_SQL = f"""CASE kind
    WHEN 'email' THEN true
    WHEN 'ip' THEN forall(split(value, '[.]'), part -> double(part) <= 255)
    WHEN 'card' THEN length({_DIGITS_SQL}) BETWEEN 12 AND 19 AND {_LUHN_SUM_SQL} % 10 = 0
    WHEN 'phone' THEN length({_DIGITS_SQL}) BETWEEN 9 AND 15
    ELSE length(value) >= 6 AND (length({_DIGITS_SQL}) >= 4 OR contains(value, '@'))
END"""


def find_personal_data(
    docs: DataFrame,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return one row per span: ``doc_id``, ``kind``, ``start``, ``end``, ``value``, ``is_seed`` and ``confidence``.

    Offsets are 0-based, end-exclusive and in code points. Seeds are the leftmost non-overlapping matches of each
    kind that pass validation; they are always returned, and seeds of different kinds may overlap. A discovered span
    never overlaps a seed and takes the dominant kind of its best pattern. A pattern is accepted once it reaches
    ``min_confidence`` and has at least ``min_support`` distinct trusted values.

    Null and empty texts produce no spans, and spans from duplicate rows are deduplicated. Rows with a null or
    non-unique ``doc_id`` report their spans under that id and are distinguished by ``version``, a hash of the text.
    """
    texts = docs.selectExpr("doc_id", "string(text) AS text")
    mentions = materialize(_extract_mentions(texts))
    values = _bootstrap(
        _build_pattern_graph(mentions, texts, min_support),
        iterations,
        min_confidence,
        min_support,
    )
    spans = mentions.filter("is_seed").withColumn("confidence", lit(1.0))
    if values is not None:
        discovered = salted_join(
            mentions.filter("NOT is_seed").drop("kind"),
            values,
            "value",
            spread_by="doc_id",
        )
        spans = spans.unionByName(discovered)
    return spans.select(
        "doc_id", "version", "kind", "start", "end", "value", "is_seed", "confidence"
    )


def with_personal_data(docs: DataFrame, **options: float) -> DataFrame:
    """Add ``personal_data``: the spans :func:`find_personal_data` detects in each row's text, sorted by start.

    Null and empty texts get an empty array. Duplicate rows and null or non-unique ``doc_id`` values are supported.
    """
    spans_sql = "sort_array(collect_list(struct(start, `end`, kind, value, is_seed, confidence))) AS spans"
    doc_spans = aggregate(
        find_personal_data(docs, **options),
        [struct("doc_id", "version").alias("key")],
        spans_sql,
    )
    # The join key reuses the output column name to avoid collisions, and is precomputed so it needs no text shuffled.
    keyed = docs.withColumn(
        "personal_data", expr("struct(doc_id, xxhash64(string(text)) AS version)")
    )
    joined = keyed.join(doc_spans, keyed["personal_data"] == doc_spans["key"], "left")
    result = joined.withColumn("personal_data", coalesce(doc_spans["spans"], array()))
    return result.drop(doc_spans["key"], doc_spans["spans"])


def _extract_matches(kind: str, pattern: str) -> Column:
    matches = regexp_extract_all("text", lit(pattern), 0)
    return struct(
        lit(kind).alias("kind"),
        matches.alias("found"),
        split("text", pattern).alias("gaps"),
    )


def _words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '\\p{{L}}+', 0)"


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract seeds, and candidate identifiers that overlap no seed, with their offsets and context phrases.

    Splitting a text on a regex yields the gaps between matches, so offsets are cumulative gap and match lengths.
    """
    regex_by_kind = SEED_PATTERNS | {"identifier": IDENTIFIER_PATTERN}
    matches_by_kind = inline(
        array(
            *(
                _extract_matches(kind, pattern)
                for kind, pattern in regex_by_kind.items()
            )
        )
    )
    matches = (
        texts.filter("text RLIKE '[0-9@]'")
        .select("doc_id", xxhash64("text").alias("version"), matches_by_kind)
        .filter("cardinality(found) > 0")
        .withColumn("later_gaps", expr("slice(gaps, 2, cardinality(found))"))
        .selectExpr(
            "doc_id",
            "version",
            "kind",
            "posexplode(arrays_zip(found, gaps, later_gaps)) AS (place, match)",
        )
        .filter("match.found IS NOT NULL")
        .selectExpr(
            *("doc_id", "version", "kind", "place", "match.found AS value"),
            "length(match.gaps) + length(match.found) AS advance",
            f"reverse({_words(f'right(match.gaps, {CONTEXT_CHARACTERS})')}) AS before",
            f"{_words(f'left(match.later_gaps, {CONTEXT_CHARACTERS})')} AS after",
        )
    )
    doc_window = "PARTITION BY doc_id, version"
    spans = (
        aggregate(
            matches.repartition("doc_id", "version"),
            matches.columns,
            "count(*) AS copies",
        )
        .selectExpr(
            "*",
            f"sum(advance) OVER ({doc_window}, kind ORDER BY place) AS end",
            "kind != 'identifier' AS is_seed",
        )
        .filter(_IS_VALID_SQL)
        .withColumn("start", expr("end - length(value)"))
    )
    overlaps_seed_sql = f"""max(if(is_seed, `end`, NULL)) OVER ({doc_window} ORDER BY start) > start
        OR min(if(is_seed, start, NULL)) OVER ({doc_window} ORDER BY start DESC) < `end`"""
    contexts_sql = """array_compact(array(
        if(cardinality(before) > 0, ('before' AS side, xxhash64(before[0]) AS phrase), NULL),
        if(cardinality(before) > 1, ('before' AS side, xxhash64(before[1], before[0]) AS phrase), NULL),
        if(cardinality(after) > 1, ('after' AS side, xxhash64(after[0], after[1]) AS phrase), NULL)))"""
    return (
        spans.withColumn("touches_seed", expr(overlaps_seed_sql))
        .filter("is_seed OR touches_seed IS NOT TRUE")
        .withColumn("contexts", expr(contexts_sql))
        .select(
            "doc_id",
            "version",
            "kind",
            "start",
            "end",
            "value",
            "is_seed",
            "copies",
            "contexts",
        )
    )


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, min_support: int
) -> DataFrame:
    """Build ``pattern``-to-``value`` edges, weighted by the value's ``share`` of the pattern's occurrences.

    Patterns adjacent to fewer than ``min_support`` distinct values can never be accepted and are pruned.
    """
    contexts = mentions.selectExpr(
        "value", "copies", "if(is_seed, kind, NULL) AS seed_kind", "inline(contexts)"
    )
    pattern_col = expr("xxhash64(side, phrase) AS pattern")
    edges = aggregate(
        contexts,
        [pattern_col, "phrase", "value"],
        "sum(copies) AS n",
        "min(seed_kind) AS seed_kind",
    )
    support = aggregate(edges, ["pattern", "phrase"], "count(*) AS support")
    patterns = materialize(
        support.filter(f"support >= {min_support}").select("pattern", "phrase")
    )
    occurrences = patterns.join(
        _count_phrase_occurrences(texts, patterns.select("phrase")), "phrase"
    ).drop("phrase")
    weighted = salted_join(edges, occurrences, "pattern", spread_by="value")
    return materialize(
        weighted.selectExpr(
            "pattern", "value", "seed_kind", "n / (occurrences + 1) AS share"
        )
    )


def _count_phrase_occurrences(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count corpus-wide unigram and bigram occurrences, prefiltering to ``phrases`` if it can be broadcast."""
    words = texts.selectExpr(f"explode(array({_words('text')})) AS word")
    with_next = words.withColumn("next", expr("slice(word, 2, cardinality(word))"))
    bigrams = with_next.selectExpr("inline(arrays_zip(word, next))")
    ngrams = bigrams.selectExpr(
        "explode(array(xxhash64(word), nvl2(next, xxhash64(word, next), 0))) AS phrase"
    )
    if fits_broadcast(phrases):
        ngrams = ngrams.join(broadcast(phrases), "phrase", "left_semi")
    return aggregate(ngrams, ["phrase"], "count(*) AS occurrences")


def _bootstrap(
    edges: DataFrame, iterations: int, min_confidence: float, min_support: int
) -> DataFrame | None:
    """Return each discovered ``value`` with its ``kind`` and ``confidence``, or None if no pattern is accepted."""
    seeds = edges.filter("seed_kind IS NOT NULL").selectExpr(
        "pattern", "share", "seed_kind AS kind", "1D AS confidence"
    )
    candidates = edges.filter("seed_kind IS NULL")
    trusted, values = seeds, None
    for _ in range(iterations):
        by_kind = aggregate(
            trusted,
            ["pattern", "kind"],
            "sum(share * confidence) AS weight",
            "count(*) AS support",
        )
        agg_exprs = (
            "least(sum(weight), 0.99D) AS confidence",
            "max(struct(round(weight, 9), kind)).kind AS kind",
        )
        patterns = aggregate(
            by_kind, ["pattern"], *agg_exprs, "sum(support) AS support"
        )
        patterns = materialize(
            patterns.filter(
                f"round(confidence, 9) >= {min_confidence} AND support >= {min_support}"
            )
        )
        if patterns.isEmpty():
            break
        matched = salted_join(candidates, patterns, "pattern", spread_by="value")
        agg_exprs = (
            "1 - exp(sum(ln(1 - confidence))) AS confidence",
            "max(struct(confidence, kind)).kind AS kind",
        )
        values = materialize(aggregate(matched, ["value"], *agg_exprs))
        trusted = seeds.union(
            salted_join(candidates, values, "value", spread_by="pattern").select(
                seeds.columns
            )
        )
    return values
