"""Tests for the wildcard automaton against `fnmatch`, and for the URL rules that use it."""

from __future__ import annotations

from fnmatch import fnmatchcase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.jobs import url_verdicts
from riskloom.llm.jobs_sql import URL_VERDICTS
from riskloom.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from riskloom.llm.wildcards import WildcardAutomaton
from riskloom.operators.frames import create_small_dataframe
from tests.llm.corpus import write_data_dir, query_rows

GLOB = st.text("abé*?", max_size=6)
FIELD = st.text("abé😀", max_size=5)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(GLOB, GLOB), max_size=40),
    st.lists(st.tuples(FIELD, FIELD), max_size=20),
)
def test_automaton_matches_sequential_fnmatch(patterns, subjects):
    actual = WildcardAutomaton(patterns).first_matches(
        [[field.encode() for field in subject] for subject in subjects]
    )
    matches = [
        [all(map(fnmatchcase, subject, pattern)) for pattern in patterns]
        for subject in subjects
    ]
    assert actual.tolist() == [row.index(True) if any(row) else -1 for row in matches]


def test_supports_patterns_spanning_machine_words_and_escaped_wildcards():
    automaton = WildcardAutomaton([["ab" * 100 + "*z"], [r"a\*\?"]])
    subjects = [[b"ab" * 100 + b"yyz"], [b"ab" * 99 + b"z"], [b"a*?"], [b"abc"]]
    assert automaton.first_matches(subjects).tolist() == [0, -1, 1, -1]


def test_url_verdicts_match_reference_sql(spark, tmp_path):
    hosts = "example.org A.EXAMPLE.org badexample.org org x.org.net É.com example.org:80 casino.com my-bets.net a.xxx"
    paths = [
        "",
        "/",
        "/es/",
        "/ES/",
        "/en/12#x",
        "/en/2",
        "/de/a?b",
        "/fr/",
        "?/de/",
        "/x.com/de/",
        "/a/wp-login.php",
    ]
    urls = [f"https://{host}{path}" for host in hosts.split() for path in paths]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        "a://b.com/de/://c.org/",
        "http://a.com/de/\n" + "x" * 20_000,
    ]
    input_dir = write_data_dir(
        tmp_path,
        pages=create_small_dataframe(
            spark, enumerate(urls), "page_id bigint, url string"
        ),
    )
    actual = sorted(map(tuple, url_verdicts(spark, input_dir).collect()))
    assert actual == query_rows(input_dir, "pages", URL_VERDICTS)
    assert actual[15][1:5] == ("a.example.org", "/en/12", "example.org/en/1", BLOCK)


def test_rule_precedence_host_normalization_duplicates_and_column_collisions(spark):
    rules = [
        UrlRule(ALLOW, "a.net", "/x"),
        UrlRule(BLOCK, "A.net", "/?"),
        UrlRule(ALLOW, "net", "/ok", priority=1),
    ]
    urls = [
        "http://me:pw@a.net.:8080/x",
        "http://a.net/ok",
        "http://a.net/ok",
        "http://a.net@b.com/x",
        None,
    ]
    df = create_small_dataframe(
        spark,
        [(url, "old", "old") for url in urls],
        "url string, verdict string, HOST string",
    )
    verdicts_df = apply_url_rules(df, rules, default=BLOCK)
    assert sorted(verdicts_df.columns) == [
        "host",
        "path",
        "priority",
        "rule",
        "url",
        "verdict",
    ]
    assert verdicts_df.select("host", "rule", "verdict").collect() == [
        ("a.net", "A.net/?", BLOCK),
        ("a.net", "net/ok", ALLOW),
        ("a.net", "net/ok", ALLOW),
        ("b.com", None, BLOCK),
        ("", None, BLOCK),
    ]
    assert {row.verdict for row in apply_url_rules(df, []).collect()} == {ALLOW}
    assert apply_url_rules(df.limit(0), rules).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "net")
