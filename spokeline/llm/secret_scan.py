"""Detect credentials based on the variable names they are assigned to.

Each text is parsed into assignments. A name's sensitivity propagates back to the constants its value references, so in
``a = "..."; password = a`` the literal is scored as a password. Its score is that sensitivity multiplied by the likelihood
that the value is a credential. Matches of three plain regex patterns are always reported as well.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from spokeline.llm.assignments import ASSIGNMENT_HINT_PATTERN, Token, parse_assignments
from spokeline.llm.blocks import map_texts

# Each pattern's capture group matches the credential value.
PLAIN_PATTERNS = {
    "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
PLAIN_KINDS = tuple(PLAIN_PATTERNS)
MIN_LENGTH = 6
MIN_SCORE = 0.5
# A literal containing a longer word, such as a key body after its header, is not treated as a sentence.
MAX_WORD_LENGTH = 30
REDACTION_MARKER = "[REDACTED]"

# Maps a word in a name (or two adjacent words concatenated) to the confidence that the value is a credential.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        (
            "password",
            "passwd",
            "passphrase",
            "pwd",
            "secret",
            "credential",
            "credentials",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "apikey",
            "accesskey",
            "privatekey",
            "secretkey",
            "signingkey",
            "encryptionkey",
        ),
        1.0,
    ),
    **dict.fromkeys(("token", "bearer", "authorization"), 0.9),
    **dict.fromkeys(("auth", "pass", "dsn", "connectionstring"), 0.7),
    **dict.fromkeys(("key", "salt", "cookie", "session"), 0.55),
}
# Names ending in one of these words hold metadata about a credential, not the credential itself.
METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file format header id label length name path prompt size type uri url".split()
)

_PLACEHOLDER_VALUE = re.compile(
    r"(?i)<.*>|\[.*\]|(your|my|example|dummy)[_ -].*|change_?me|undefined|required|password|string"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_IDENTIFIER = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*[.!]?")
# Texts that do not match this pattern cannot produce a finding and are skipped.
_PREFILTER_PATTERN = ASSIGNMENT_HINT_PATTERN + "|AKIA|[0-9a-f]{24}"


class Finding(NamedTuple):
    """A detected secret as a half-open span of code points. The credential value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float = 1.0
    name: str | None = None


def with_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``secrets`` column with the findings in each row's full text, ordered by start and then by kind.

    The ``PLAIN_PATTERNS`` kinds come first (leftmost matches, non-overlapping within a kind), followed by ``literal``,
    whose ``name`` is the most sensitive name the value flows into. A literal covered by a pattern match is not
    reported twice. Null and empty texts have no findings, and rows are scanned independently.
    """
    field_types = (
        pa.string(),
        pa.int64(),
        pa.int64(),
        pa.int64(),
        pa.float64(),
        pa.string(),
    )
    findings_type = pa.list_(pa.struct(zip(Finding._fields, field_types)))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_secrets(text, min_score) if text else []
                for text in _prefilter_texts(texts)
            ],
            findings_type,
        )

    finding_ddl = "struct<kind: string, start: long, end: long, value_start: long, score: double, name: string>"
    return docs.withColumn("secrets", map_texts(lambda: scan, f"array<{finding_ddl}>"))


def redact_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each credential in ``text`` with ``REDACTION_MARKER``. Keeps all rows; null and clean texts are unchanged."""

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _redact_text(text, min_score)
                for text in _prefilter_texts(texts)
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", coalesce(map_texts(lambda: redact, "string"), "text")
    )


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the findings in a single text, ordered by start position."""
    findings, covered = [], bytearray(len(text))
    for kind, pattern in PLAIN_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[1]) >= MIN_LENGTH:
                findings.append(Finding(kind, *match.span(), match.start(1)))
                covered[match.start(1) : match.end()] = b"\1" * len(match[1])
    literals = (
        finding for finding in _score_literals(text) if finding.score >= min_score
    )
    findings += [
        finding for finding in literals if not all(covered[finding.start : finding.end])
    ]
    return sorted(findings, key=lambda finding: finding.start)


def score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(word, 0.0)
        for word in [*words, *map(str.__add__, words, words[1:])]
    )


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, None
    ).to_pylist()


def _score_literals(text: str) -> Iterator[Finding]:
    assignments = parse_assignments(text)
    targets = [
        (score_name_sensitivity(assignment.name), assignment.name)
        for assignment in assignments
    ]
    # Definitions precede their uses, so one reverse pass propagates sensitivity through chains of any length.
    for index, assignment in reversed(list(enumerate(assignments))):
        sensitivity, name = targets[index]
        for source in assignment.sources:
            targets[source] = max(targets[source], targets[index])
        for literal in assignment.literals if sensitivity else ():
            yield Finding(
                "literal",
                literal.start,
                literal.end,
                literal.start,
                sensitivity * _score_secret_likelihood(literal),
                name,
            )


def _score_secret_likelihood(literal: Token) -> float:
    """Score from 0 (placeholders, bare words, identifiers) to 1 (64+ bits of entropy). Sentences are down-weighted."""
    text = literal.text
    if (
        len(text) < MIN_LENGTH
        or _PLACEHOLDER_VALUE.fullmatch(text)
        or (literal.kind == "word" and _IDENTIFIER.fullmatch(text))
    ):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(text) / count) for count in Counter(text).values()
    )
    is_sentence = text.count(" ") > 1 and all(
        len(word) <= MAX_WORD_LENGTH for word in text.split()
    )
    return math.cbrt(min(entropy_bits / 64, 1.0)) * (0.4 if is_sentence else 1.0)


def _redact_text(text: str, min_score: float) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in find_secrets(text, min_score)
    ):
        if start >= cursor:
            parts += [text[cursor:start], REDACTION_MARKER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
