"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from riskloom.llm.jobs import secret_report
from riskloom.llm.secret_scan import (
    LITERAL,
    find_secrets,
    mask_secrets,
    mask_secrets_column,
    may_hold_secrets,
    scan_secrets,
)
from tests.llm.corpus import write_data_dir, generate_text, make_texts_df

SECRET_VALUE = "q7!Zr#2mKx9"
WORD_TOKENS = "password PASSWD Secret to\u212aen token api_key APIKEY dbPass abc x1.Y/z AKIA ABCDEFGH2345 0123456789ab"
SYNTAX_TOKENS = [
    "set_",
    "put(",
    "ENV ",
    "name: ",
    "value: ",
    "--",
    "://",
    *"\"' =:\né😀+<>(),|@",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*WORD_TOKENS.split(), *SYNTAX_TOKENS, SECRET_VALUE]), max_size=25
).map("".join)


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_regex, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def find_literal_secrets(text: str) -> list[str]:
    return [
        text[finding.start : finding.end]
        for finding in find_secrets(text)
        if finding.kind == LITERAL
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(TEXT_STRATEGY)
def test_pattern_findings_match_reference_and_prefilter_has_no_false_negatives(text):
    findings = find_secrets(text)
    assert [
        finding[:3] for finding in findings if finding.kind != LITERAL
    ] == reference_spans(text)
    assert may_hold_secrets(pa.array([text]))[0].as_py() or not findings


@pytest.mark.parametrize(
    "line",
    [
        'db_password = "{}"',
        "clientSecret: str = '{}'",
        '{{"auth": "{}"}}',
        'conf["signing_key"] => `{}`',
        "export DB_PASS={}",
        '#define API_TOKEN "{}"',
        "<passphrase>{}</passphrase>",
        'connect(host="h", pwd="{}")',
        'dsn = "Server=h;Pwd={};"',
        "tool --db-pass={} run",
        'a = "{}"\nb = a\nc := b\ncredentials = c',
        'part = "{}"\npassphrase = f"{{part}}"',
        "PART={}\nDB_PASS=${{PART}}",
        'client.setPassword("{}")',
        'props.setProperty("db.pass", "{}")',
        "define('DB_PWD', '{}');",
        'value = os.getenv("DB_PWD", "{}")',
        'a = "{}"\nheaders.put("Authorization", a)',
        '<add key="DbPass" value="{}"/>',
        "- name: DB_PASS\n  value: {}",
        '{{"name":"DB_PASS","value":"{}"}}',
        "ENV DB_PASS {}",
        "tool --verbose --db-pass {} run",
        "Authorization: Bearer {}",
        'passphrase =\n    "{}"',
        "script: |\n  export DB_PASS={}\n  run",
        "pwd: ${{shared}}\nshared: ${{base}}\nbase: {}",
        'def login():\n    connect(pwd=MAGIC)\nMAGIC = "{}"',
    ],
)
def test_detects_literals_assigned_to_sensitive_names(line):
    assert find_literal_secrets(line.format(SECRET_VALUE)) == [SECRET_VALUE]
    assert may_hold_secrets(pa.array([line.format(SECRET_VALUE)]))[0].as_py()


def test_tracks_concatenation_and_reassignment():
    assert find_literal_secrets(
        'a = "q7!Z"\nb = "r#2"\nlabel = "harmless"\npwd = a + b + "mKx9"'
    ) == ["q7!Z", "r#2", "mKx9"]
    assert find_literal_secrets(f'a = "{SECRET_VALUE}"\na = read()\npwd = a') == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("url = postgres://admin:q7Zr2mKx9@db.example.org/x", ["q7Zr2mKx9"]),
        ('a = "q7Zr2mKx9"\nurl = f"redis://:{a}@cache"', ["q7Zr2mKx9"]),
        ('pwd = (\n    "q7!Z"\n    "r#2mKx9"\n)', ["q7!Z", "r#2mKx9"]),
        (
            "signing_key: |\r\n  MIIEvQIBADAN\r\n  hkiG9w0BAQEF\r\nother: 12345678",
            ["MIIEvQIBADAN", "hkiG9w0BAQEF"],
        ),
        ("HOST=db\nDB_PASS=plumhorsebattery\n", ["plumhorsebattery"]),
    ],
)
def test_detects_url_multiline_and_alphabetic_secrets(text, expected):
    assert (
        find_literal_secrets(text) == expected
        and may_hold_secrets(pa.array([text]))[0].as_py()
    )
    assert find_secrets(mask_secrets(text)) == []


@pytest.mark.parametrize(
    "text",
    [
        f'greeting = "{SECRET_VALUE}"',
        f'monkey = "{SECRET_VALUE}"',
        'password_file = "/etc/app/x1"',
        'pwd = os.environ["DB_PWD"]',
        'pwd = "<your password>"',
        "DB_PASS=$UNKNOWN",
        'The key: "patience is what it takes".',
        "The key: understanding.",
        generate_text(1, 500),
        'secret_fields = ("password1", "password2")',
        'select("password", "user_name_1")',
        "user.set_password(raw_password)",
        "https://example.org:8443/a@b and https://example.org:443?to=someone@example.org",
        "postgres://user:${DB_PASS}@db",
        "tool --password --verbose1",
        'credentials:\n  "user_name_1": 1',
        f'pwd = given\ngiven = "{SECRET_VALUE}"',
    ],
    ids=range(17),
)
def test_clean_text_is_not_flagged_or_masked(text):
    assert find_secrets(text) == [] and mask_secrets(text) == text


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        'a="',
        "pwd = pwd + pwd + 'x1'\n",
        "a" * 9,
        "a='''b",
        "token ",
        "a=`b` + ",
        "a=b(",
        "a:b",
    ]
    + [
        "set.",
        "setA(",
        'a=("b" ',
        "://a:",
        " a: |\n",
        "--a ",
        "name=",
        "a=\n",
        "A=B",
        "a=${b}\n",
    ],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start = time.process_time()
    find_secrets(unit * 30_000 + "(")
    assert time.process_time() - start < 20


def test_secret_report_uses_code_point_offsets(spark, tmp_path):
    hex_key = "0123456789abcdef" * 2
    texts = [
        None,
        "",
        f'😀 token = "{hex_key}" AKIA{"X" * 16}',
        generate_text(1, 100_000) + f" {hex_key}",
        f"pwd={SECRET_VALUE}",
    ]
    actual = sorted(
        secret_report(
            spark, write_data_dir(tmp_path, documents=make_texts_df(spark, texts))
        ).collect()
    )
    base_spans = [
        ",".join(":".join(map(str, span)) for span in reference_spans(text or ""))
        for text in texts
    ]
    assert base_spans[2] == "assign:2:43,hex:11:43,access:45:65"
    assert [row.base_sha256 for row in actual] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans
    ]
    assert [row[1:4] for row in actual] == [
        (0, 0, 0),
        (0, 0, 0),
        (1, 1, 1),
        (0, 0, 1),
        (0, 0, 0),
    ]
    assert [row.spans for row in actual] == [*base_spans[:4], "literal:4:15"]


def test_mask_and_scan_handle_duplicates_column_collision_and_empty_input(spark):
    text = f'é token = "{"ab12" * 8}" and pwd={SECRET_VALUE} end'
    df = make_texts_df(spark, [None, "", text, text]).withColumn("secrets", lit(0))
    masked = [row[0] for row in df.select(mask_secrets_column(col("text"))).collect()]
    assert masked == [None, "", *['é token = "[SECRET]" and pwd=[SECRET] end'] * 2]
    assert find_secrets(masked[2]) == []
    assert [len(row.secrets) for row in scan_secrets(df).collect()] == [0, 0, 3, 3]
    assert scan_secrets(df.limit(0)).collect() == []
