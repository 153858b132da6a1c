"""Detection of hardcoded secrets: literals in code and configuration that flow into a name such as `db_password`.

Constants are propagated through copies, concatenation and interpolation, so a literal is scored against every name it
reaches. A placeholder such as `${a}`, or an uppercase name, may also be a forward reference to a later constant.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

from riskloom.llm.assignment_lexer import Term, iter_assignments

# Words in a name that mark its value as sensitive, each with a confidence score.
SENSITIVE_WORDS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "accesskey": 1.0,
    "privatekey": 1.0,
    "signingkey": 1.0,
    "encryptionkey": 1.0,
    "token": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "authorization": 0.9,
    "pwd": 0.8,
    "pass": 0.7,
    "auth": 0.7,
    "key": 0.55,
}

# Name suffixes that indicate metadata about a secret rather than the secret itself.
_METADATA_WORDS = frozenset(
    "count dir endpoint field file id label length name path size type url".split()
)
_PLACEHOLDER = re.compile(
    r"changeme|dummy|example|placeholder|redacted|your[_ -]|xxxx|^[<\[].*[>\]]$",
    re.IGNORECASE,
)

_INTERPOLATED = re.compile(r"\$?\{\{? ?([A-Za-z_][\w.]*+) ?\}\}?|\$([A-Za-z_]\w*+)")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_IDENTIFIER = re.compile(r"\$?[^\W\d]+(?:[.-][^\W\d]+)*+[.:!?]*+")

_MIN_SECRET_LENGTH = 6
# Total entropy at which a value is treated as fully random.
_RANDOM_ENTROPY_BITS = 64
# A prefix is enough to score a value's randomness; its spans are still reported in full.
_MAX_SCORED_CHARS = 512


class Literal(NamedTuple):
    """The span of a literal, excluding quotes, and a score for how likely it is to be part of a secret."""

    start: int
    end: int
    score: float


class _Constant(NamedTuple):
    """An evaluated value: its text, its own literal spans, its source constants and forward references (`awaits`)."""

    text: str
    spans: list[tuple[int, int]]
    sources: list[int]
    awaits: list[str]


def find_secret_literals(text: str, min_score: float) -> list[Literal]:
    """Return the literals that score at least `min_score` for the most sensitive name they reach."""
    constants: list[_Constant] = []
    scores: list[float] = []
    bindings: dict[str, int] = {}
    forward_refs: dict[str, float] = {}
    for assignment in iter_assignments(text):
        constant, name = _evaluate_terms(
            text, assignment.terms, bindings, constants
        ), assignment.name.lstrip("$")
        sensitivity = score_name_sensitivity(name)
        if assignment.binds:
            bindings[name] = len(constants)
            sensitivity = max(sensitivity, forward_refs.pop(name, 0.0))
        forward_refs |= {
            ref: max(sensitivity, forward_refs.get(ref, 0.0)) for ref in constant.awaits
        }
        constants.append(constant)
        scores.append(
            sensitivity and sensitivity * score_value_plausibility(constant.text)
        )

    # A constant depends only on earlier ones, so one backward pass propagates every score to its literals.
    for index in reversed(range(len(constants))):
        for source in constants[index].sources:
            scores[source] = max(scores[source], scores[index])
    scored = zip(constants, scores, strict=True)
    return [
        Literal(*span, score)
        for constant, score in scored
        if score >= min_score
        for span in constant.spans
    ]


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how strongly the words in a name, in any casing style, indicate a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_WORDS:
        return 0.0
    compounds = map(str.__add__, words, words[1:])
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in (*words, *compounds))


def score_value_plausibility(value: str) -> float:
    """Score from 0 to 1 how much a value resembles a real secret rather than a placeholder, number or sentence."""
    if (
        len(value) < _MIN_SECRET_LENGTH
        or len(set(value)) < 3
        or _PLACEHOLDER.search(value)
    ):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    is_sentence = value.count(" ") >= 2 and 10 * value.count(" ") >= len(value)
    return (0.4 if is_sentence else 1.0) * (
        0.5 + 0.5 * min(entropy_bits / _RANDOM_ENTROPY_BITS, 1.0)
    )


def _evaluate_terms(
    text: str, terms: list[Term], bindings: dict[str, int], constants: list[_Constant]
) -> _Constant:
    """Concatenate the terms, substituting referenced constants. Unbound names contribute no text."""
    fragments: list[str] = []
    value = _Constant("", [], [], [])

    def add_literal(start: int, end: int) -> None:
        if start < end:
            fragments.append(text[start:end])
            value.spans.append((start, end))

    def add_constant(name: str, allow_forward_ref: bool) -> None:
        if name in bindings:
            fragments.append(constants[bindings[name]].text)
            value.sources.append(bindings[name])
        elif allow_forward_ref:
            value.awaits.append(name)

    for start, end, is_quoted, may_be_code in terms:
        term_text = text[start:end]
        if (not is_quoted and term_text.lstrip("$") in bindings) or (
            may_be_code and _IDENTIFIER.fullmatch(term_text)
        ):
            add_constant(term_text.lstrip("$"), allow_forward_ref=term_text.isupper())
            continue
        for match in _INTERPOLATED.finditer(text, start, end):
            if match[1] or match[2] in bindings or match[0] == term_text:
                add_literal(start, match.start())
                add_constant(match[1] or match[2], allow_forward_ref=True)
                start = match.end()
        add_literal(start, end)
    return value._replace(text="".join(fragments)[:_MAX_SCORED_CHARS])
