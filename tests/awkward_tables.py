"""Small input tables that cover edge cases. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.schema import IDENTITY, PROCESSOR_COLUMNS, TABLES, TRANSACTION

DAY = 86400
FIRST_ID = 2**33

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

_EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    "nan",
    "a_b",
    "x,y",
    'say "hi"',
    "back\\slash",
    "é",
    "é",
    "～",
    "\U0001f4f1",
]
_FLAG_VALUES = ["T", "F", "T", "F", "t", "F ", "Found", "NotFound", "New", "Unknown"]
_TEXT_VALUES_BY_COLUMN = {
    "productcd": ["W", "W", "W", "C", "R", "H", "S", "w"],
    "card4": ["visa", "VISA", "mastercard", "american express", "discover"],
    "card6": ["debit", "credit", " credit"],
    "p_emaildomain": ["mail.test"] * 40
    + ["post.mail.test", "nodot", ".", "end.", "Others"],
    "m4": ["M0", "M1", "M12", "M2b", "M", " M1", "M99999999999", "M٣"],
    "id_23": ["TRANSPARENT", "IP_PROXY", "IP_PROXY:ANONYMOUS", "IP_PROXY:HIDDEN"],
    "id_30": ["Nimbus 10", "Orchid OS 12_4", "Tundra", " lead", "two  spaces"],
    "id_31": [
        "lumen 74.0 for droplet",
        "mobile heron 6.1b",
        "other",
        " 7",
        "  7",
        "a .b",
        "x for y for z",
        " for ",
    ],
    "id_33": [
        "800x600",
        "800x600x32",
        "1366x",
        "x5",
        "+1x-1",
        " 1x2 ",
        "2147483647x2147483648",
        "007x1.0",
        "8X6",
    ],
    "id_34": [
        "level:2",
        "level:-1",
        "level:+1",
        "a:3:b:4",
        "a:3:b",
        "level:",
        "a:1:99999999999",
    ],
    "devicetype": ["desktop", "mobile"],
    "deviceinfo": [
        "SM-Q1 Build/Q7",
        "LG-L7:Q6",
        "rv:11.0",
        "moto q",
        "/Q7",
        "a/b/c",
        "Slate/SM",
        "long, " * 600,
    ],
}
_EDGE_CASE_NUMERIC_STRINGS = ("inf", "1,250.0", "1e999", "1.25E2", "1d")
_NUMERIC_VALUES_BY_COLUMN = {
    "transactionamt": [
        None,
        0.0,
        -2.25,
        0.0005,
        12.95,
        12.95,
        107.95,
        0.1,
        0.1,
        31.937,
        12345678.5,
        2e7,
        2**-44,
    ],
    "card1": [None, 7, 7, 7, 7, 8, 9, 10, 11, 40000, -3, 12],
    "addr1": [None, 0.0, -0.0, 315.0, 315.0, 315.0, 12345678.0, 0.5],
    "isfraud": [None, 0, 0, 0, 0, 1],
}


def write_table(
    data_dir: Path,
    table_name: str,
    rows: Sequence[Mapping[str, Any]],
    schema: Mapping[str, str] | None = None,
) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    arrow_schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in (schema or TABLES[table_name]).items()
        }
    )
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema),
        data_dir / f"{table_name}.parquet",
    )


def csv_line(schema: Mapping[str, str], values: Mapping[str, Any]) -> str:
    def format_field(value: Any) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(format_field(values.get(name)) for name in schema)


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(5)
    ids = rng.sample(range(FIRST_ID, FIRST_ID + 5000), 420)
    train = [_transaction(rng, key, range(-2, 230)) for key in ids[:280]]
    test = [
        _transaction(rng, key, range(270, 400)) | {"d2": None} for key in ids[280:400]
    ]
    for row in train[:6]:
        row["transactiondt"] = None
    write_table(data_dir, "train_transaction", train)
    write_table(data_dir, "test_transaction", test)
    # Some identity records are orphans, and some reference a transaction in the other split.
    write_table(
        data_dir,
        "train_identity",
        [_make_record(rng, IDENTITY, key) for key in ids[100:290] + ids[400:405]],
    )
    write_table(
        data_dir,
        "test_identity",
        [_make_record(rng, IDENTITY, key) for key in ids[275:350] + ids[405:410]],
    )
    write_table(
        data_dir,
        "sample_submission",
        [{"transactionid": key, "isfraud": 0.5} for key in ids[281:401]],
    )
    write_table(data_dir, "prediction_rows", _make_predictions(rng, ids[281:401]))
    write_table(data_dir, "holdout_scores", _make_holdout_scores(rng, train))
    write_table(data_dir, "transaction_lines", _lines(rng, TRANSACTION))
    write_table(data_dir, "identity_lines", _lines(rng, IDENTITY))


def _make_record(
    rng: random.Random, schema: Mapping[str, str], key: int
) -> dict[str, Any]:
    row = {}
    for name, dtype in schema.items():
        if dtype == "string":
            row[name] = rng.choice(
                _TEXT_VALUES_BY_COLUMN.get(name, _FLAG_VALUES)
                if rng.random() < 0.75
                else _EDGE_CASE_STRINGS
            )
        else:
            row[name] = rng.choice(
                _NUMERIC_VALUES_BY_COLUMN.get(
                    name, [None, 0.0, 1.0, 1.0, -7.0, 0.1, float(rng.randrange(900))]
                )
            )
    return row | {"transactionid": key}


def _transaction(rng: random.Random, key: int, days: range) -> dict[str, Any]:
    row = _make_record(rng, TRANSACTION, key)
    day = rng.choice(days)
    row["transactiondt"] = day * DAY + rng.choice([0, 1, 3599, 3600, DAY - 1])
    row["d1"] = rng.choice([None, float(day), float(day), day + 30.0, 0.25])
    if rng.random() < 1 / 3:
        row |= {"card1": 7, "addr1": 315.0, "d1": float(day)}
    if row["card1"] == 12:
        row["transactionamt"] = rng.choice([None, 20000000.1])
    # Column edge cases: shared null pattern, duplicate, negated, constant, all-null, and a pair never both non-null.
    is_null = rng.random() < 0.4
    base_value = rng.random()
    row |= {
        name: None if is_null else base_value + rng.random() / 5
        for name in PROCESSOR_COLUMNS[1:12]
    }
    row |= {
        "v20": row["v19"],
        "v21": row["v19"] and -row["v19"],
        "v22": 0.1,
        "v23": None,
    }
    row |= {
        "v24": base_value if is_null else None,
        "v25": 1e9 + rng.random() if is_null else 0.7,
    }
    return row


def _make_predictions(rng: random.Random, ids: Sequence[int]) -> list[dict[str, Any]]:
    base_scores = {key: rng.random() for key in ids}
    file_names = [f"model{model_no}.9{model_no:02d}.csv" for model_no in range(13)]
    file_names += [
        "tie.9010.csv",
        "two.dots.95.csv",
        "_a b+c%2F=é.88.csv",
        "draft.csv",
        "shout.9.CSV",
    ]
    rows = []
    for index, name in enumerate(file_names):
        for key in (
            ids if index % 3 == 0 else [*ids[index:], FIRST_ID - 1, *[ids[-1]] * 30]
        ):
            score = base_scores.get(key, 0.5) + rng.gauss(0, 0.03 + index / 100)
            rows.append(
                {
                    "transactionid": key,
                    "isfraud": score if index else min(max(score, 0), 1),
                    "file_name": name,
                }
            )
    rows += [row | {"isfraud": None} for row in rows[200::97]] + rows[300::41]
    rows += [
        {"transactionid": key, "isfraud": 0.5, "file_name": "constant.5.csv"}
        for key in ids
    ]
    return [
        *rows,
        {"transactionid": FIRST_ID - 2, "isfraud": None, "file_name": "blank.6.csv"},
    ]


def _make_holdout_scores(
    rng: random.Random, train: Sequence[Mapping[str, Any]]
) -> list[dict[str, Any]]:
    rows = [
        {
            "transactionid": row["transactionid"],
            "score": round(rng.random() * 0.7 + 0.3 * (row["isfraud"] or 0), digits),
            "run_name": f"run{digits}",
        }
        for digits in (1, 2, 12)
        for row in train[digits:]
    ]
    duplicate_key_rows = [
        row | {"score": rng.choice([None, 0.0, 0.25])} for row in rows[::17]
    ]
    return [
        *rows,
        *duplicate_key_rows,
        *rows[::34],
        {"transactionid": FIRST_ID - 1, "score": 0.5, "run_name": "run1"},
    ]


def _lines(rng: random.Random, schema: Mapping[str, str]) -> list[dict[str, Any]]:
    header = ",".join(schema)
    numeric_col = list(schema)[3]
    rows = []
    for file_no in range(5):
        raw_lines = [header if file_no % 2 else header.replace("transactionid", "id")]
        for _ in range(40 if file_no else 0):
            record = _make_record(
                rng,
                schema,
                FIRST_ID + (0 if rng.random() < 1 / 3 else rng.randrange(40)),
            )
            record["transactiondt"] = rng.choice(
                [None, *[hours * 3600 for hours in range(243 * 24, 252 * 24, 12)]]
            )
            valid = csv_line(schema, record)
            malformed = [
                "",
                header,
                valid + ",",
                valid.partition(",")[2],
                valid + '"',
                "#" + valid,
                "9" * 20 + valid,
            ]
            numeric_edge_cases = [
                csv_line(schema, record | {numeric_col: text})
                for text in _EDGE_CASE_NUMERIC_STRINGS
            ]
            raw_lines.append(
                valid
                if rng.random() < 0.75
                else rng.choice(malformed + numeric_edge_cases)
            )
        for line_no, text in enumerate(raw_lines, start=1):
            received_at = datetime(2018, 8, 1) + timedelta(
                hours=12 * rng.randrange(18), seconds=rng.choice([0, 0, 1])
            )
            rows.append(
                {
                    "file_name": f"file{file_no}.csv",
                    "line_no": line_no,
                    "received_at": received_at,
                    "raw_line": text,
                }
            )
    without_last_header = [
        row for row in rows if (row["file_name"], row["line_no"]) != ("file4.csv", 1)
    ]
    return without_last_header + without_last_header[::9]
