"""Input table schemas: column names, order and data types."""

from __future__ import annotations

from collections.abc import Mapping

ID = "transactionid"
LABEL = "isfraud"
SECONDS = "transactiondt"
AMOUNT = "transactionamt"

SPLIT = "split"
TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

# Spark DataFrames have no row index, so every transaction is identified by this composite key.
ROW_KEY = (SPLIT, ID)

COUNT_COLUMNS = [f"c{number}" for number in range(1, 15)]
DELTA_COLUMNS = [f"d{number}" for number in range(1, 16)]
MATCH_COLUMNS = [f"m{number}" for number in range(1, 10)]
PROCESSOR_COLUMNS = [f"v{number}" for number in range(1, 340)]


def identity_columns(*numbers: int) -> list[str]:
    """Return the identity column names for the given numbers."""
    return [f"id_{number:02d}" for number in numbers]


TRANSACTION = {
    ID: "bigint",
    LABEL: "bigint",
    SECONDS: "bigint",
    AMOUNT: "double",
    "productcd": "string",
    "card1": "bigint",
    "card2": "double",
    "card3": "double",
    "card4": "string",
    "card5": "double",
    "card6": "string",
    "addr1": "double",
    "addr2": "double",
    "dist1": "double",
    "dist2": "double",
    "p_emaildomain": "string",
    "r_emaildomain": "string",
    **dict.fromkeys(COUNT_COLUMNS + DELTA_COLUMNS, "double"),
    **dict.fromkeys(MATCH_COLUMNS, "string"),
    **dict.fromkeys(PROCESSOR_COLUMNS, "double"),
}

_IDENTITY_TEXT_COLUMNS = identity_columns(
    12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38
)

IDENTITY = {
    ID: "bigint",
    **{
        name: "string" if name in _IDENTITY_TEXT_COLUMNS else "double"
        for name in identity_columns(*range(1, 39))
    },
    "devicetype": "string",
    "deviceinfo": "string",
}

MERGED = TRANSACTION | IDENTITY
TEXT_COLUMNS = [name for name, dtype in MERGED.items() if dtype == "string"]

DELIVERED_LINE = {
    "file_name": "string",
    "line_no": "bigint",
    "received_at": "timestamp_ntz",
    "raw_line": "string",
}
SUBMISSION = {ID: "bigint", LABEL: "double"}

TABLES = {
    "train_transaction": TRANSACTION,
    "test_transaction": {
        name: dtype for name, dtype in TRANSACTION.items() if name != LABEL
    },
    "train_identity": IDENTITY,
    "test_identity": IDENTITY,
    "sample_submission": SUBMISSION,
    "prediction_rows": SUBMISSION | {"file_name": "string"},
    "holdout_scores": {ID: "bigint", "score": "double", "run_name": "string"},
    "transaction_lines": DELIVERED_LINE,
    "identity_lines": DELIVERED_LINE,
}

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
NUMERIC_TYPES = (*INTEGER_TYPES, "float", "double")


def numeric_columns(schema: Mapping[str, str], *excluded: str) -> list[str]:
    """Return the numeric column names in schema order, omitting those in `excluded`."""
    return [
        name
        for name, dtype in schema.items()
        if dtype in NUMERIC_TYPES and name not in excluded
    ]


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())
