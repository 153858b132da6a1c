"""Tests for storage round trips and raw input line validation."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from riskloom.operators.frames import create_small_dataframe
from riskloom.plans.row_features import model_matrix_fill
from riskloom.schema import DELIVERED_LINE, ID, TABLES, to_ddl
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.lines import parse_lines
from riskloom.sources.steps import StepTable
from riskloom.storage import new_scratch_path, get_checkpoint_dir, materialize
from tests.awkward_tables import write_table

SCHEMA = {ID: "bigint", "amount": "double", "note": "string"}
TEXTS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
]
TEXTS += ["é\U0001f4f1", "x" * 50_000]
NUMBERS = [
    0.1 + 0.2,
    -0.0,
    1e-300,
    12345678.0,
    1.7976931348623157e308,
    None,
    1.0,
    2.0,
    3.0,
    4.0,
]
ROWS = [
    (2**40 + i, number, text)
    for i, (number, text) in enumerate(zip(NUMBERS, TEXTS, strict=True))
]


def test_csv_round_trip_preserves_values_except_empty_string_and_nan(spark, tmp_path):
    write_csv(
        create_small_dataframe(spark, [(1, float("nan"), ""), *ROWS], to_ddl(SCHEMA)),
        f"{tmp_path}/out",
    )
    assert sorted(
        read_csv(spark, f"{tmp_path}/out", SCHEMA, multiline=True).collect()
    ) == [(1, None, None), *ROWS]


def test_csv_header_ignores_case_but_enforces_column_order(spark, tmp_path):
    (tmp_path / "cased.csv").write_text("TransactionID,Amount,Note\n1,2.5,x\n")
    (tmp_path / "swapped.csv").write_text("amount,transactionid,note\n1,2,x\n")
    assert read_csv(spark, f"{tmp_path}/cased.csv", SCHEMA).collect() == [(1, 2.5, "x")]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, f"{tmp_path}/swapped.csv", SCHEMA).collect()


def test_parse_lines_assigns_validation_status(spark):
    nulls = [None] * len(SCHEMA)
    # The malformed lines are synthetic.
    expected = {
        '1,2.5,"a,""b""\\"': ("ok", 1, 2.5, 'a,"b"\\'),
        '"+7","1.25E2",""': ("ok", 7, 125.0, None),
        "9223372036854775807,, 1e999 ": ("ok", 2**63 - 1, None, " 1e999 "),
        '1,.5,"' + 'x,""' * 20_000 + '"': ("ok", 1, 0.5, 'x,"' * 20_000),
        **dict.fromkeys(
            ["", "1,2", "1,2,a,b", '1,"2,a', '1,2,"a"b'], ("bad_shape", *nulls)
        ),
        **dict.fromkeys(
            [",2,a", "id,amount,note", "9223372036854775808,2,a", "1.0,2,a"],
            ("bad_key", *nulls),
        ),
        **dict.fromkeys(
            ["1,inf,a", "1,NaN,a", "1,1e999,a", "1,2d,a", '1,"1,2",a'],
            ("bad_number", *nulls),
        ),
    }
    raw_lines = ["the header", *expected]
    df = create_small_dataframe(
        spark,
        [("f", line_no, None, line) for line_no, line in enumerate(raw_lines, 1)],
        to_ddl(DELIVERED_LINE),
    )
    assert parse_lines(df, SCHEMA).orderBy("line_no").select(
        "status", *SCHEMA
    ).collect() == list(expected.values())


def test_step_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = StepTable(spark, str(tmp_path))
    table.write("first", spark.range(2))
    table.write("first", spark.range(100))
    with pytest.raises(SparkRuntimeException):
        table.write(
            "second", spark.range(9).filter(assert_true(col("id") < 8).isNull())
        )
    assert table.steps() == ["first"]

    table.write("second", spark.range(3))
    assert (table.steps(), table.read().count(), table.latest().count()) == (
        ["first", "second"],
        5,
        3,
    )


def test_materialize_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        materialize(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir", get_checkpoint_dir(spark))
    )


def test_model_matrix_is_partitioned_by_split_and_requires_all_features(
    spark, awkward_dir, tmp_path
):
    model_matrix_fill(spark, awkward_dir, output_dir=str(tmp_path))
    feature_names = json.loads((tmp_path / "feature_names.json").read_text())
    assert (len(feature_names), feature_names[0], feature_names[-1]) == (
        400,
        "transactionamt",
        "id_32",
    )
    assert {path.name for path in (tmp_path / "matrix").glob("split=*")} == {
        "split=train",
        "split=test",
    }

    missing_column_dir = Path(tmp_path, "lacking")
    for name in ("train_transaction", "train_identity", "test_identity"):
        write_table(missing_column_dir, name, [])
    schema_without_v7 = {
        name: dtype
        for name, dtype in TABLES["test_transaction"].items()
        if name != "v7"
    }
    write_table(missing_column_dir, "test_transaction", [], schema_without_v7)
    with pytest.raises(ValueError, match="test lacks the columns v7"):
        model_matrix_fill(spark, str(missing_column_dir))
