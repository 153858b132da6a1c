"""DuckDB SQL fragments shared by the reference queries of several job modules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from riskloom.schema import TABLES


def format_each(template: str, items: Iterable[object], separator: str = ", ") -> str:
    """Format `template` with each item and join the results. Tuples are unpacked as positional arguments."""
    return separator.join(
        template.format(*(item if isinstance(item, tuple) else (item,)))
        for item in items
    )


def _union_splits(select: str) -> str:
    return "(" + format_each(select, ["train", "test"], " UNION ALL BY NAME ") + ")"


TRANSACTIONS = _union_splits("SELECT '{0}' AS split, * FROM {0}_transaction")

MERGED = _union_splits(
    """SELECT '{0}' AS split, t.*, i.* EXCLUDE (transactionid), i.transactionid IS NOT NULL AS had_id
    FROM {0}_transaction t LEFT JOIN {0}_identity i ON t.transactionid = i.transactionid"""
)

EVENT_TIME = "(TIMESTAMP '2017-11-30' + to_seconds(transactiondt))"
MONTH = f"((year({EVENT_TIME}) - 2017) * 12 + month({EVENT_TIME}))::INT"
HOUR = "((floor(transactiondt / 3600) % 24 + 24) % 24)::INT"
WEEKDAY = "(((floor(transactiondt / 86400) - 1) % 7 + 7) % 7)::INT"

AMOUNT_FRACTION = "(transactionamt - floor(transactionamt))"
LOG_AMOUNT = "CASE WHEN transactionamt > 0 THEN ln(transactionamt) END"
DECIMAL_PLACES = """CASE WHEN transactionamt IS NOT NULL THEN greatest(1,
    length(regexp_extract(transactionamt::VARCHAR, '[.]([0-9]+)', 1))
    - coalesce(try_cast(split_part(transactionamt::VARCHAR, 'e', 2) AS INT), 0))::INT END"""

OPEN_DAY = "(floor(transactiondt / 86400) - coalesce(d1, -1))"
CLIENT_KEY = f"card1, addr1, {OPEN_DAY}"
CLIENT_UID = format_each(
    "coalesce(regexp_replace(({} + 0)::VARCHAR, '[.]0$', ''), 'nan')",
    ["card1", "addr1", OPEN_DAY],
    " || '_' || ",
)

# A threshold is below an amount if and only if its sorted position precedes the amount's first occurrence.
AMOUNT_RANK = (
    "CASE WHEN transactionamt IS NULL THEN 0 ELSE "
    + format_each(
        "({} * count(*) OVER (PARTITION BY split) // 8"
        " < rank() OVER (PARTITION BY split ORDER BY transactionamt) - 1)::INT",
        range(1, 8),
        " + ",
    )
    + " END"
)

# Templates for `format_each`.
FREQUENCY = "CASE WHEN {0} IS NOT NULL THEN count(*) OVER (PARTITION BY {0}) END"
TARGET_MEAN = "CASE WHEN {0} IS NOT NULL THEN avg(isfraud) OVER (PARTITION BY {0}) END"
FIRST_SEEN = "min((split = 'test')::HUGEINT * 18446744073709551616 + transactionid) OVER (PARTITION BY {0})"


def with_label_codes(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that label-encodes each column as `COLUMN_code`, in order of first appearance."""
    columns = list(columns)
    first_seen = format_each(
        "CASE WHEN {0} IS NOT NULL THEN " + FIRST_SEEN + " END AS {0}_first", columns
    )
    codes = format_each(
        "CASE WHEN {0} IS NOT NULL THEN dense_rank() OVER (ORDER BY {0}_first) - 1 END AS {0}_code",
        columns,
    )
    return f"(SELECT *, {codes} FROM (SELECT *, {first_seen} FROM {table}))"


def validated_lines(table: str, schema: Mapping[str, str]) -> str:
    """Build a subquery that deduplicates a feed's data lines and adds a validation `status` and a `fields` list."""
    field_pattern = '(?:"(?:[^"]|"")*"|[^,"]*)'
    is_integer = "(regexp_full_match({0}, '[-+]?[0-9]+') AND try_cast({0} AS BIGINT) IS NOT NULL)"
    is_decimal = (
        "(regexp_full_match({0}, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?')"
        " AND coalesce(isfinite(try_cast({0} AS DOUBLE)), false))"
    )
    bad_number_checks = [
        "len(list_filter("
        f"list_select(fields, {[pos for pos, field_type in enumerate(schema.values(), 1) if field_type == dtype]}),"
        f" lambda f: f <> '' AND NOT {predicate.format('f')})) > 0"
        for dtype, predicate in (("bigint", is_integer), ("double", is_decimal))
    ]
    return f"""(
    SELECT *, CASE
        WHEN NOT regexp_full_match(raw_line, '{field_pattern}(?:,{field_pattern})*') OR len(fields) <> {len(schema)} THEN 'bad_shape'
        WHEN NOT {is_integer.format("fields[1]")} THEN 'bad_key'
        WHEN {" OR ".join(bad_number_checks)} THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM (
        SELECT *, list_transform(regexp_extract_all(raw_line || ',', '({field_pattern}),', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
        FROM (SELECT DISTINCT * FROM {table} WHERE line_no > 1)))"""


def parsed_lines(table: str, schema: Mapping[str, str]) -> str:
    """Build a subquery that parses a feed's deduplicated data lines into typed columns with a validation `status`."""
    typed_columns = format_each(
        "CASE WHEN status = 'ok' THEN try_cast(nullif(fields[{0}], '') AS {2}) END AS {1}",
        [(pos, name, dtype) for pos, (name, dtype) in enumerate(schema.items(), 1)],
    )
    return f"(SELECT file_name, line_no, received_at, status, {typed_columns} FROM {validated_lines(table, schema)})"


def unpivot_table(table: str, schema: Mapping[str, str], *id_columns: str) -> str:
    """Unpivot to one row per cell, including nulls: `column_name`, `data_type`, `number_value` and `text_value`."""
    numbers = ", ".join(
        "NULL" if dtype == "string" else name for name, dtype in schema.items()
    )
    texts = ", ".join(
        name if dtype == "string" else "NULL" for name, dtype in schema.items()
    )
    return f"""(SELECT {format_each("{}, ", id_columns, "")}unnest({list(schema)}) AS column_name,
        unnest({list(schema.values())}) AS data_type, unnest([{numbers}]::DOUBLE[]) AS number_value,
        unnest([{texts}]::VARCHAR[]) AS text_value FROM {table})"""


def unpivot_tables(*tables: str) -> str:
    """Union the `unpivot_table` results of several input tables, tagging each row with its `table_name`."""
    selects = [
        f"SELECT '{name}' AS table_name, * FROM {unpivot_table(name, TABLES[name])}"
        for name in tables
    ]
    return f"({' UNION ALL '.join(selects)})"
