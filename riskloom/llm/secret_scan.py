"""Detect and mask credentials in text using regex patterns and assignments to sensitive names."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from riskloom.llm.arrays import decode_texts
from riskloom.llm.assignments import SENSITIVE_WORDS, find_secret_literals

MIN_SCORE = 0.5
MASK = "[SECRET]"

# Regex patterns by secret kind. The `value` group captures the secret itself.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"(?P<value>AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"(?P<value>[0-9a-f]{24,})"),
}
LITERAL = "literal"
KINDS = (*SECRET_PATTERNS, LITERAL)

_MIN_VALUE_LENGTH = 6

_ANY_SENSITIVE_WORD = "|".join(map("(?-i:[^A-Za-z]*)".join, SENSITIVE_WORDS))
# Any text with a finding matches this pattern. Arrow can prefilter a whole batch much faster than Python.
_PREFILTER_PATTERN = (
    rf"""(?i:(?:{_ANY_SENSITIVE_WORD})(?:.*[:=>]|\S*[("']|\S*[,\s]+["']?value)|--\S*(?:{_ANY_SENSITIVE_WORD}))"""
    r"|#define|ENV[ \t]|://\S*@|AKIA|[0-9a-f]{24}"
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Finding(NamedTuple):
    """A matched span in code points, with `end` exclusive. The secret itself spans `value_start` to `end`."""

    kind: str
    start: int
    end: int
    value_start: int
    score: float


def scan_secrets(
    df: DataFrame, text_column: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a `secrets` column with each text's findings, sorted by start offset and then in `KINDS` order.

    Each pattern is applied independently and yields leftmost, non-overlapping matches with a score of 1. The `literal`
    kind adds literals that flow into a sensitive name and score at least `min_score`, unless a pattern covers them.

    Null or empty texts have no findings. Texts are scanned in full, in linear time. All rows are preserved, including
    duplicates, and no shuffle is needed. An existing `secrets` column is overwritten.
    """

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        findings: list[list[tuple]] = [[]] * len(texts)
        candidate_indices = np.flatnonzero(may_hold_secrets(texts))
        for index, text in zip(
            candidate_indices, decode_texts(texts.take(candidate_indices)), strict=True
        ):
            findings[index] = [
                tuple(finding) for finding in find_secrets(text, min_score)
            ]
        return pa.array(findings, _FINDINGS_TYPE)

    return df.withColumn("secrets", scan_batch(text_column))


def mask_secrets_column(
    text: Column, min_score: float = MIN_SCORE, mask: str = MASK
) -> Column:
    """Replace every secret that `scan_secrets` detects with `mask`. Key names and nulls are preserved."""

    @arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        is_candidate = may_hold_secrets(texts)
        masked_texts = [
            mask_secrets(value, min_score, mask)
            for value in decode_texts(texts.filter(is_candidate))
        ]
        return pc.replace_with_mask(
            texts, is_candidate, pa.array(masked_texts, texts.type)
        )

    return mask_batch(text)


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the findings for a single text. See `scan_secrets` for the matching rules."""
    findings = [
        Finding(kind, *match.span(), match.start("value"), 1.0)
        for kind, pattern in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= _MIN_VALUE_LENGTH
    ]
    covered = np.zeros(len(text), bool)
    for finding in findings:
        covered[finding.value_start : finding.end] = True
    for start, end, score in find_secret_literals(text, min_score):
        if not covered[start:end].all():
            covered[start:end] = True
            findings.append(Finding(LITERAL, start, end, start, score))
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def mask_secrets(text: str, min_score: float = MIN_SCORE, mask: str = MASK) -> str:
    """Mask the secrets in a single text. Overlapping secrets are replaced by one mask."""
    parts, position = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in find_secrets(text, min_score)
    ):
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def may_hold_secrets(texts: pa.Array) -> pa.Array:
    """Flag texts that may contain secrets. This fast prefilter allows false positives but no false negatives."""
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
