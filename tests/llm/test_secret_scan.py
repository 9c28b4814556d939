"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import random
import re

import pytest

from spokeline.llm import blocks, queries
from spokeline.llm.secret_scan import (
    REDACTION_MARKER,
    find_secrets,
    redact_secrets,
    with_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents,
    sample_rows,
)
from tests.support import values

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

KEY_LINES = (
    "-----BEGIN MADE UP KEY-----",
    "Zm9yVGVzdHNPbmx5Tm90QVJlYWxLZXlBdEFsbA+/Qz",
    "-----END MADE UP KEY-----",
)
KEY, ESCAPED_KEY, INDENTED_KEY = (
    line_break.join(KEY_LINES) for line_break in ("\n", "\\n", "\n    ")
)


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, (pattern, _, _) in RULES.items()
        for match in re.finditer(pattern, text)
    )
    valid_spans = (
        (kind, *match.span())
        for kind, match in matches
        if len(match[RULES[kind][1]]) >= RULES[kind][2]
    )
    return sorted(valid_spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ('db_pwd = "k9#Qz!7rT2"', [("k9#Qz!7rT2", "db_pwd")]),
        ("const signingKey: string = `k9#Qz!7rT2`;", [("k9#Qz!7rT2", "signingKey")]),
        (
            '{"user": "someone-else", "passphrase": "k9#Qz!7rT2"}',
            [("k9#Qz!7rT2", "passphrase")],
        ),
        ("env['ACCESS_KEY'] = 'k9#Qz!7rT2'", [("k9#Qz!7rT2", "ACCESS_KEY")]),
        (
            "export DB_PASS=k9Qz7rT2xw==\nexport HOST=db01.example.test",
            [("k9Qz7rT2xw==", "DB_PASS")],
        ),
        (
            "mail:\n  credentials: k9Qz7rT2\n  port: 25252525",
            [("k9Qz7rT2", "credentials")],
        ),
        ("<conf><password>k9#Qz!7rT2</password></conf>", [("k9#Qz!7rT2", "password")]),
        ("connect(host='db01.test', pwd='k9#Qz!7rT2')", [("k9#Qz!7rT2", "pwd")]),
        ('a := "k9#Qz!7rT2"\nb = a\npwd = b', [("k9#Qz!7rT2", "pwd")]),
        ('a = "k9#Qz!"; pwd = a +\n "7rT2&w"', [("k9#Qz!", "pwd"), ("7rT2&w", "pwd")]),
        ('A=k9Qz7rT2\nPWD="${A}"', [("k9Qz7rT2", "PWD")]),
        ('a = "first#Value1"\na = "k9#Qz!7rT2"\npwd = a', [("k9#Qz!7rT2", "pwd")]),
        (f"private_key = '''{KEY}'''\nhost = 'db01.test'", [(KEY, "private_key")]),
        (f'{{"private_key": "{ESCAPED_KEY}"}}', [(ESCAPED_KEY, "private_key")]),
        (
            f"tls:\n  private_key: |-\n    {INDENTED_KEY}\n  host: db01.test",
            [(INDENTED_KEY, "private_key")],
        ),
        ("settings = '''\npwd: k9Qz7rT2\n'''", [("k9Qz7rT2", "pwd")]),
        ("a = '''k9#Qz!7rT2'''; pwd = a", [("k9#Qz!7rT2", "pwd")]),
        ('#define WIFI_PASSWORD "k9#Qz!7rT2"', [("k9#Qz!7rT2", "WIFI_PASSWORD")]),
        (
            'a = "k9#Qz!7rT2"\nsource.setPassword(a);',
            [("k9#Qz!7rT2", "source.setPassword")],
        ),
        ("define('DB_PASSWORD', 'k9#Qz!7rT2');", [("k9#Qz!7rT2", "DB_PASSWORD")]),
        (
            'read.option("user", "someone-1").option("password", "k9#Qz!7rT2")',
            [("k9#Qz!7rT2", "password")],
        ),
        (
            'url = "postgres://app:k9Qz!7rT2@db01.test/main"',
            [("k9Qz!7rT2", "url password")],
        ),
        ("A=k9Qz7rT2\nURL=amqp://app:${A}@db01.test", [("k9Qz7rT2", "url password")]),
        ("see https://db01.test:8443/people/a@b.test", []),
        ('print("password", "k9#Qz!7rT2"); get_secret("k9#Qz!7rT2")', []),
        ("  pwd: |\n  host: db01-of-2.test", []),
        ("secret: >\n  Nobody knows it, and nobody will.", []),
        ('greeting = "k9#Qz!7rT2"', []),
        ('pwd == "k9#Qz!7rT2"', []),
        ('pwd_file = "/run/keys/db01"', []),
        ('pwd = read_v2("DB_PWD_01")', []),
        (
            'pwd = "<your password>"; pwd = "********"; pwd = "${FROM_VAULT_1}"; pwd = settings.value',
            [],
        ),
        ('bypass = "k9#Qz!7rT2"', []),
        ("The secret: nobody1 knows it.", []),
    ],
)
def test_detects_literals_that_flow_into_credential_names(source, expected):
    literals = [
        finding for finding in find_secrets(source) if finding.kind == "literal"
    ]
    assert [
        (source[finding.start : finding.end], finding.name) for finding in literals
    ] == expected


def test_propagates_constants_through_long_assignment_chain():
    source = (
        'v0 = "k9#Qz!7rT2"\n'
        + "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(5000))
        + "pwd = v5000"
    )
    assert [finding[:3] for finding in find_secrets(source)] == [("literal", 6, 16)]


@pytest.mark.parametrize(
    "opening", [" a: |\n", "a = '''", "x://y:", "setA(", "#define a "]
)
def test_scans_repeated_unterminated_constructs_in_linear_time(opening):
    assert find_secrets(opening * 30_000) == []


def test_rule_based_findings_match_reference_regexes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 8000)
    rng = random.Random(0)
    fragments = [
        *" =:\"'\n<>\\é🚲+",
        "Token",
        "API_KEY",
        "ſecret",
        "passwd",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "pwd",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(4000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "AKIA" + "A" * 16,
        "a=" * 20_000,
        *(row["text"] for row in sample_rows("documents")),
    ]
    create_documents(spark, texts, ["secrets", "found"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows_by_id = index_by_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans, row = reference_spans(text or ""), rows_by_id[doc_id]
        labels = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(labels).encode()).hexdigest()
        ), text
        assert [row[f"n_{kind}"] for kind in RULES] == [
            sum(span[0] == kind for span in spans) for kind in RULES
        ]
        assert [
            label
            for label in row["spans"].split(",")
            if label and "literal" not in label
        ] == labels


def test_redaction_replaces_only_credentials_and_keeps_every_row(spark):
    docs = create_documents(
        spark, [f'é token = "{"ab12" * 8}"; pwd = "k9#Qz!7rT2" end', *EDGE_CASE_TEXTS]
    )
    expected = list(
        enumerate(
            [
                f'é token = "{REDACTION_MARKER}"; pwd = "{REDACTION_MARKER}" end',
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    assert values(redact_secrets(docs.union(docs)), "doc_id", "text") == [
        row for row in expected for _ in range(2)
    ]
    assert find_secrets(expected[0][1]) == []
    assert with_secrets(create_documents(spark, [])).collect() == []
