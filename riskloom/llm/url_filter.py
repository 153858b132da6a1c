"""Allow or block pages using glob rules on the URL host and path."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

from riskloom.llm.wildcards import WildcardAutomaton

ALLOW, BLOCK = "allow", "block"

# The automaton is sent to every executor and uses about 128 bytes per byte of rule text.
MAX_RULE_BYTES = 2**20

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`.

    Both are globs: `*` matches any text and `?` matches one character. Wildcards do not cross from host to path.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule's display name, such as `example.org/en/`."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?`, `#` or the end, with A-Z lowercased.

    Returns an empty string if the URL has no `://`.
    """
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to `?`, `#` or the end. Returns an empty string if the URL has no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    df: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    default: str = ALLOW,
    bare_host: bool = True,
) -> DataFrame:
    """Add columns for each URL's `host` and `path`, the matching `rule` and its `priority`, and the `verdict`.

    All rules are evaluated in a single pass over the URL, without a shuffle. Precedence is highest priority, then
    longest rule, then block over allow, then list order. If no rule matches, `rule` is null and the verdict is
    `default`. If `bare_host` is set, user info, the port and any trailing dot are stripped from the host.

    URLs that are null or have no `://` get an empty host and path. Long URLs are never truncated. All rows are
    preserved, including duplicates. Existing columns with the same names as the output columns are overwritten.
    """
    if sum(len(rule.name.encode()) for rule in rules) > MAX_RULE_BYTES:
        raise ValueError(
            f"the rules exceed {MAX_RULE_BYTES} bytes; join plain host lists as a table instead"
        )
    sorted_rules = sorted(
        rules, key=lambda rule: (-rule.priority, -len(rule.name), rule.verdict != BLOCK)
    )
    hosts = [rule.host.encode().lower().decode() for rule in sorted_rules]
    # Two patterns per rule: one for the host itself and one for its subdomains.
    patterns = [
        (prefix + host, rule.path + "*")
        for host, rule in zip(hosts, sorted_rules)
        for prefix in ("", "*.")
    ]
    outcomes = pa.array(
        [
            *((rule.name, rule.priority, rule.verdict) for rule in sorted_rules),
            (None, None, default),
        ],
        pa.struct(
            {"rule": pa.string(), "priority": pa.int32(), "verdict": pa.string()}
        ),
    )
    automaton = WildcardAutomaton(patterns)

    @arrow_udf("rule string, priority int, verdict string")
    def match_rules(host_bytes: pa.Array, path_bytes: pa.Array) -> pa.Array:
        pattern_indices = automaton.first_matches(
            list(zip(host_bytes.to_pylist(), path_bytes.to_pylist()))
        )
        return outcomes.take(
            np.where(pattern_indices < 0, len(outcomes) - 1, pattern_indices // 2)
        )

    host, path = url_host(col(url_column)), url_path(col(url_column))
    if bare_host:
        host = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    outcome = match_rules(host.cast("binary"), path.cast("binary"))
    return df.withColumns(
        {"host": host, "path": path}
        | {field.name: outcome[field.name] for field in outcomes.type}
    )
