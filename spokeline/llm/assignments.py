"""Parse source code and configuration assignments found anywhere in a text.

A single lexer handles the common syntaxes: ``name = value``, ``name: value``, ``name := value``,
``"name" => value``, ``name: type = value``, ``table["name"] = value``, ``<name>value</name>``, ``#define name value``,
``setName(value)``, ``put("name", value)`` and the password in ``scheme://user:value@host``. A value is a quoted string,
a triple-quoted or indented block, a bare word, a reference to an earlier constant, or a concatenation of these.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Prefilter: the first line of every assignment matches this pattern.
ASSIGNMENT_HINT_PATTERN = "[:=>(]|#define"

_TOKEN = re.compile(
    r"""
      <(?P<tag>[A-Za-z_][\w.-]*+)>(?P<element>[^<\n]++)</(?P=tag)>
    | (?<!\w)[bfru]?(?P<quote>["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | \#define[ \t]++(?P<macro>\w++)
    | \$\{?(?P<variable>\w++)\}?
    | (?P<comparison>[=!<>]=++|::|://)
    | (?P<assign>:=|=>|=|:)
    | (?P<word>[\w/@][\w./+@%!~^*-]*+(?:=++(?![^\s,;]))?)
    | (?P<plus>\+\s*+)
    | (?P<other>\\.|[^\s\]]|\n)
    """,
    re.VERBOSE,
)
_PLACEHOLDER = re.compile(r"\$\{?(\w+)\}?|\{\{? ?(\w+) ?\}?\}")
_TRIPLE_QUOTED = re.compile(r"""[ \t]*+[bfru]?("{3}|'{3})(?P<body>.*?)\1""", re.DOTALL)
_BLOCK_HEADER = re.compile(r" ++[|>][+-]?[ \r]*+\n(?P<indent> ++)")
_INDENTED = re.compile(r"( ++)(?P<body>[^\r\n]*+(?:\r?\n\1[^\r\n]*+)*+)")
_URL_PASSWORD = re.compile(r"://[^\s:/@\"']*+:([^\s/@\"']++)@")
_SETTER = re.compile(r"(?:^|\.)[Ss]et[A-Z_]\w*+$")
_PAIR_SETTER = re.compile(r"(?i)(?:^|\.)(?:set\w*+|put\w*+|define|config|option)$")
_OPERAND_KINDS = ("string", "word", "variable")


class Token(NamedTuple):
    kind: str
    text: str
    start: int

    @property
    def end(self) -> int:
        return self.start + len(self.text)


class Assignment(NamedTuple):
    """The target name, the literals in its value, and the indices of the earlier assignments it references."""

    name: str
    literals: list[Token]
    sources: list[int]


def parse_assignments(text: str) -> list[Assignment]:
    """Return all assignments in order. A name used in a value resolves to its most recent prior assignment."""
    assignments, index_by_name = [], {}
    for tokens in _tokenize_statements(text):
        for index in range(1, len(tokens) - 1):
            target = tokens[index - 1]
            if target.kind not in _OPERAND_KINDS or not _is_assignment_operator(
                tokens, index
            ):
                continue
            if index > 2 and _is_annotation_colon(tokens, index - 2):
                target = tokens[index - 3]
            assignment = Assignment(target.text, [], [])
            for operand in _iter_operands(tokens, index):
                if operand.kind == "string":
                    names = [
                        match[match.lastindex]
                        for match in _PLACEHOLDER.finditer(operand.text)
                    ]
                    is_literal = not _PLACEHOLDER.fullmatch(operand.text)
                else:
                    names, is_literal = [
                        operand.text
                    ], operand.kind == "word" and operand.text not in index_by_name
                assignment.sources.extend(
                    index_by_name[name] for name in names if name in index_by_name
                )
                assignment.literals.extend([operand] * is_literal)
            index_by_name[target.text] = len(assignments)
            assignments.append(assignment)
    return assignments


def _tokenize_statements(text: str) -> Iterator[list[Token]]:
    """Yield the tokens of each line that may contain an assignment. A trailing plus sign continues the line.

    A multiline block becomes one string token on its opening line, and is then rescanned for nested assignments.
    """
    pos = 0
    for hint in re.finditer(ASSIGNMENT_HINT_PATTERN, text):
        if hint.start() < pos:
            continue
        line_start = max(text.rfind("\n", pos, hint.start()) + 1, pos)
        tokens, pos = [], line_start
        while (match := _TOKEN.search(text, pos)) and match[0] != "\n":
            kind, pos = match.lastgroup, match.end()
            token = Token(kind, match[kind], match.start(kind))
            if kind == "element":
                tokens += [
                    Token("word", match["tag"], match.start("tag")),
                    Token("assign", ">", match.end("tag")),
                ]
                token = token._replace(kind="string")
            elif kind == "macro":
                tokens.append(token._replace(kind="word"))
                token = Token("assign", "", pos)
            elif kind == "assign" and (
                block := _match_multiline_string(text, line_start, pos)
            ):
                tokens.append(token)
                token = Token("string", block["body"], block.start("body"))
                line_end = text.find("\n", pos, block.end())
                pos = block.end() if line_end < 0 else line_end
            elif kind == "word" and not (tokens and tokens[-1].kind == "assign"):
                # Trailing equals signs count as Base64 padding only in a value.
                token = token._replace(text=token.text.rstrip("="))
                pos = token.end
            tokens.append(token)
        yield tokens
        for url in _URL_PASSWORD.finditer(text, line_start, pos):
            start = url.start(1)
            yield [
                Token("word", "url password", start),
                Token("assign", "", start),
                Token("string", url[1], start),
            ]


def _match_multiline_string(text: str, line_start: int, pos: int) -> re.Match | None:
    """Match a triple-quoted string at ``pos``, or a YAML block scalar indented deeper than its opening line."""
    header = _BLOCK_HEADER.match(text, pos)
    if header and not text.startswith(header["indent"], line_start):
        return _INDENTED.match(text, header.start("indent"))
    return _TRIPLE_QUOTED.match(text, pos)


def _is_assignment_operator(tokens: list[Token], index: int) -> bool:
    """Return whether the token at ``index`` separates a name from its value."""
    name, operator = tokens[index - 1 : index + 1]
    if (name.kind, operator.kind, operator.text) == ("word", "other", "("):
        return bool(_SETTER.search(name.text))
    if (name.kind, operator.kind, operator.text) == ("string", "other", ","):
        return (
            index > 2
            and tokens[index - 2].text == "("
            and bool(_PAIR_SETTER.search(tokens[index - 3].text))
        )
    return operator.kind == "assign" and not _is_annotation_colon(tokens, index)


def _is_annotation_colon(tokens: list[Token], index: int) -> bool:
    """Return whether the token at ``index`` is the colon in ``name: type = value``."""
    return [token.text for token in tokens[index : index + 3 : 2]] == [
        ":",
        "=",
    ] and tokens[index + 1].kind == "word"


def _iter_operands(tokens: list[Token], operator_index: int) -> Iterator[Token]:
    """Yield the operands of the value after ``operator_index``, stopping at function calls or prose after a colon."""
    for index in range(operator_index + 1, len(tokens), 2):
        token = tokens[index]
        next_token = (
            tokens[index + 1]
            if index + 1 < len(tokens)
            else Token("end", "", token.end)
        )
        is_prose = (
            tokens[operator_index].text == ":"
            and token.kind == next_token.kind == "word"
        )
        if (
            token.kind not in _OPERAND_KINDS
            or is_prose
            or (token.kind == "word" and next_token.text in ("(", "["))
        ):
            return
        yield token
        if next_token.kind != "plus":
            return
