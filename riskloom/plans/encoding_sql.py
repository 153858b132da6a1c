"""DuckDB reference queries for the exact (non-approximate) jobs in `encoding`."""

from riskloom.features.recipes import COLUMN_PAIRS
from riskloom.plans.common_sql import (
    CLIENT_KEY,
    FIRST_SEEN,
    TARGET_MEAN,
    FREQUENCY,
    MERGED,
    MONTH,
    TRANSACTIONS,
    format_each,
    with_label_codes,
)
from riskloom.schema import TEXT_COLUMNS

LABEL_CODES = f"SELECT split, transactionid, {format_each('{0}_code AS {0}', TEXT_COLUMNS)} FROM {with_label_codes(MERGED, TEXT_COLUMNS)}"

CARD_KEY_CODES = f"""
    SELECT split, transactionid,
        dense_rank() OVER (ORDER BY pair_seen) - 1 AS card1_addr1,
        dense_rank() OVER (ORDER BY triple_seen) - 1 AS card1_addr1_p_emaildomain,
        dense_rank() OVER (ORDER BY client_seen) - 1 AS client_code
    FROM (
        SELECT split, transactionid, {FIRST_SEEN.format("card1, addr1")} AS pair_seen,
            {FIRST_SEEN.format("card1, addr1, p_emaildomain")} AS triple_seen,
            {FIRST_SEEN.format(CLIENT_KEY)} AS client_seen
        FROM {TRANSACTIONS})"""

_FREQUENCY_EXPRS = format_each(
    f"{FREQUENCY} AS {{0}}_count, {FREQUENCY} / count(*) OVER () AS {{0}}_share,"
    " nullif(count({0}) FILTER (split = 'train') OVER (PARTITION BY {0}), 0) AS {0}_train_count",
    ["card1", "card2", "card3", "addr1", "p_emaildomain", "id_31", "deviceinfo"],
)
VALUE_FREQUENCIES = f"SELECT split, transactionid, {_FREQUENCY_EXPRS} FROM {MERGED}"

_LUMPED_EXPRS = format_each(
    f"CASE WHEN {FREQUENCY} < 200 THEN 'Others' ELSE {{0}} END AS {{0}}",
    ["p_emaildomain", "r_emaildomain", "id_30", "id_31", "id_33", "deviceinfo"],
)
LUMPED_VALUES = f"SELECT split, transactionid, {_LUMPED_EXPRS} FROM {MERGED}"

_TARGET_MEAN_EXPRS = format_each(
    TARGET_MEAN + " AS {0}_target",
    ["productcd", "card1", "addr1", "p_emaildomain", "deviceinfo"],
)
TARGET_MEANS = f"SELECT split, transactionid, {_TARGET_MEAN_EXPRS} FROM {MERGED}"

PAIR_FREQUENCIES = f"""
    SELECT split, transactionid, {format_each("count(*) OVER (PARTITION BY {0}, {1}) AS {0}__{1}_count", COLUMN_PAIRS)}
    FROM {MERGED}"""

PAIR_TARGET_MEANS = f"""
    SELECT split, transactionid, {format_each("avg(isfraud) OVER (PARTITION BY {0}, {1}) AS {0}__{1}_target", COLUMN_PAIRS)}
    FROM {MERGED}"""

_OTHER_MONTHS_WINDOW = f"ORDER BY split, {MONTH} RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP"
OUT_OF_MONTH_TARGET_MEANS = f"""
    SELECT split, transactionid,
        CASE WHEN card1 IS NOT NULL THEN avg(isfraud) OVER (PARTITION BY card1 {_OTHER_MONTHS_WINDOW}) END AS card1_target,
        CASE WHEN p_emaildomain IS NOT NULL THEN avg(isfraud) OVER (PARTITION BY p_emaildomain {_OTHER_MONTHS_WINDOW}) END
            AS p_emaildomain_target,
        avg(isfraud) OVER (PARTITION BY {CLIENT_KEY} {_OTHER_MONTHS_WINDOW}) AS client_target
    FROM {TRANSACTIONS}"""

_SAVED_ENCODER_COLUMNS = ["card1", "p_emaildomain", "id_31", "deviceinfo"]
_TRAIN_ENCODER_JOIN = """
    LEFT JOIN (
        SELECT {0}, row_number() OVER (ORDER BY min(transactionid)) - 1 AS {0}_code, count(*) AS {0}_count,
            avg(isfraud) AS {0}_target
        FROM merged WHERE split = 'train' AND {0} IS NOT NULL GROUP BY {0}) USING ({0})"""
TEST_ENCODED_BY_TRAIN = f"""
    WITH merged AS (SELECT split, transactionid, isfraud, {", ".join(_SAVED_ENCODER_COLUMNS)} FROM {MERGED})
    SELECT transactionid, {format_each("{0}_code, {0}_count, {0}_target", _SAVED_ENCODER_COLUMNS)}
    FROM merged {format_each(_TRAIN_ENCODER_JOIN, _SAVED_ENCODER_COLUMNS, "")}
    WHERE split = 'test'"""
