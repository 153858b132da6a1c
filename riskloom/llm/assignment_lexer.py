"""A lexer that extracts assignments, each a name and its value's terms, from source code and configuration.

The lexer is tolerant, so it needs to know neither the language nor where in a text the code begins. It recognises

    a = "x"   a: str = 'x'   "a": "x"   a := b + "x"   conf["a"] => x   a = ("x" "y")   #define A "x"
    setA("x")   put("a", "x")   getenv("A", "x")   export A=x   ENV A x   --a=x   --a x   A: Bearer x
    <a>x</a>   key="a" value="x"   name: a, value: x   YAML blocks after `a: |`   scheme://user:x@host

It runs in linear time: each character is scanned a bounded number of times.
"""

from __future__ import annotations

import heapq
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_$][\w.$-]*+"
_QUOTE_LOOKAHEAD = r"""(?=[bfru@]{0,2}["'`])"""
_ASSIGNMENT_TARGET = re.compile(
    rf"""
      (?:\#define|(?<!\S)ENV)[ \t]++(?P<macro>{_NAME})[ \t]++(?![:=])
    | <(?P<element>{_NAME})>(?=[^<>\s]++</)
    | (?<![\w$-])(?:
          (?:set|put|get|add|define|config|option|env)\w*+\([ \t]*+["'](?P<argument>{_NAME})["'][ \t]*+,\s*+
        | (?:set|with)(?P<setter>[A-Z_]\w*+)\(\s*+
        | (?i:name|key)["']?[ \t]*+[:=][ \t]*+["']?(?P<entry>{_NAME})["']?[,\s]++["']?(?i:value)["']?[ \t]*+[:=][ \t]*+
        | (?<!\.)-{{0,2}}(?P<variable>{_NAME})["']?\]?[ \t]*+
          (?::[ \t]*+[A-Za-z&][\w\[\]]{{0,30}}+[ \t]++=|:=|=>|[:=])(?![=:]|//)
          (?:(?<==)\s++{_QUOTE_LOOKAHEAD}|[ \t]*+(?:(?:Bearer|Basic)[ \t]++)?)
        | (?<!\S)--(?P<option>{_NAME})[ \t]++(?!-)
    )
    """,
    re.VERBOSE,
)
# Target types that pass a value on without binding a name that later code could reference.
_RECEIVERS = ("argument", "setter", "option")

_TERM = re.compile(
    r"""
      [bfru@]{0,2}(?P<quote>"{3}|'{3}|`)(?P<long>(?s:.){0,8192}?)(?P=quote)
    | [bfru@]{0,2}"(?P<double>(?:[^"\\\n]|\\.)*+)"
    | [bfru@]{0,2}'(?P<single>(?:[^'\\\n]|\\.)*+)'
    | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;&<>()\[\]{}])++)(?P<call>[(\[])?
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"[ \t]*+(?:\+|\.\.|\|\|)\s*+")
_OPENING_BRACKET = re.compile(rf"\(\s*+{_QUOTE_LOOKAHEAD}")
_CONCAT_IN_BRACKETS = re.compile(rf"\s*+(?:\+\s*+|{_QUOTE_LOOKAHEAD})")
_CLOSING_BRACKET = re.compile(r"\s*+\)")
_YAML_BLOCK_HEADER = re.compile(r"[|>][-+]?[ \t]*+\r?\n")
_INDENTED_LINES = re.compile(r"( {1,64}+)\S.*+(?:\n\1.*+)*+")
_INDENT = re.compile(r" *+")
_LINE = re.compile(r"\S[^\r\n]*+")
_ENVIRONMENT_LINE = re.compile(r"[A-Z][A-Z0-9_]*+=[^\W_]++\r?$", re.MULTILINE)
_URL_PASSWORD = re.compile(r"""://[^\s"':/?#@]*+:([^\s"'/?#@]++)@""")
_WORD_CHARACTERS = string.ascii_letters + string.digits + "_"


class Term(NamedTuple):
    """The span of one part of a value, excluding quotes. It can be an unbound identifier only if `may_be_code`."""

    start: int
    end: int
    is_quoted: bool = True
    may_be_code: bool = False


class Assignment(NamedTuple):
    """A name and the terms concatenated to form its value. If `binds` is true, later terms can reference the name."""

    position: int
    name: str
    terms: list[Term]
    binds: bool


def iter_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order, including those inside strings. Function calls are not treated as terms."""
    url_assignments = (
        Assignment(url.start(), "password", [Term(*url.span(1))], False)
        for url in _URL_PASSWORD.finditer(text)
    )
    return heapq.merge(_iter_named_assignments(text), url_assignments)


def _iter_named_assignments(text: str) -> Iterator[Assignment]:
    position = 0
    while target := _ASSIGNMENT_TARGET.search(text, position):
        terms, position = _parse_value(
            text,
            target.end(),
            may_be_code=not _ENVIRONMENT_LINE.match(text, target.start()),
        )
        yield Assignment(
            target.start(),
            target[target.lastgroup],
            terms,
            target.lastgroup not in _RECEIVERS,
        )


def _parse_value(text: str, start: int, may_be_code: bool) -> tuple[list[Term], int]:
    """Parse the value at `start` and return its terms and the position at which to resume scanning."""
    if block := _match_yaml_block(text, start):
        return [
            Term(*line.span()) for line in _LINE.finditer(text, *block.span())
        ], start

    bracket = _OPENING_BRACKET.match(text, start)
    concat_pattern = _CONCAT_IN_BRACKETS if bracket else _CONCAT_OPERATOR
    matches, match = [], _TERM.match(text, bracket.end() if bracket else start)
    while match:
        matches.append(match)
        concat_match = concat_pattern.match(text, match.end())
        match = concat_match and _TERM.match(text, concat_match.end())
    if not matches:
        return [], start
    if bracket and not _CLOSING_BRACKET.match(text, matches[-1].end()):
        return [], _next_scan_position(matches[-1])
    terms = [
        Term(
            *match.span(match.lastgroup),
            is_quoted=not match["bare"],
            may_be_code=may_be_code and bool(match["bare"]),
        )
        for match in matches
        if not match["call"]
    ]
    return terms, _next_scan_position(matches[-1])


def _match_yaml_block(text: str, start: int) -> re.Match[str] | None:
    """Match the block scalar body after a `|` or `>` at `start`. It must be indented further than the header line."""
    header = _YAML_BLOCK_HEADER.match(text, start)
    if not header:
        return None
    header_indent, body_indent = (
        _INDENT.match(text, pos)[0]
        for pos in (text.rfind("\n", 0, start) + 1, header.end())
    )
    return (
        _INDENTED_LINES.match(text, header.end())
        if len(body_indent) > len(header_indent)
        else None
    )


def _next_scan_position(last_match: re.Match[str]) -> int:
    """Return where to resume scanning. Strings and call names are rescanned, as they may hold or start assignments."""
    if last_match["call"]:
        return last_match.start() + len(last_match["bare"].rstrip(_WORD_CHARACTERS))
    return last_match.end() if last_match["bare"] else last_match.start()
