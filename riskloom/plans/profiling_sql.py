"""DuckDB reference queries for the exact (non-approximate) jobs in `profiling`."""

from riskloom import schema
from riskloom.plans.common_sql import MERGED, unpivot_table, format_each

MERGED_CELLS = f"(SELECT * FROM {unpivot_table(MERGED, schema.MERGED, 'split')} WHERE split = 'train' OR column_name <> 'isfraud')"
_PROCESSOR_CELLS = unpivot_table(
    "train_transaction",
    dict.fromkeys(schema.PROCESSOR_COLUMNS, "double"),
    "transactionid",
)

COLUMN_PROFILE = f"""
    SELECT split, column_name, data_type, count(*) AS n_rows,
        count(number_value) + count(text_value) AS n_filled, n_rows - n_filled AS n_null,
        count(DISTINCT number_value) + count(DISTINCT text_value) AS n_distinct, n_filled / n_rows AS filled_ratio
    FROM {MERGED_CELLS} GROUP BY split, column_name, data_type"""

TOP_VALUES = f"""
    SELECT split, column_name,
        row_number() OVER (
            PARTITION BY split, column_name ORDER BY count(*) DESC, number_value, text_value)::INT AS place,
        number_value, text_value, count(*) AS n_rows
    FROM {MERGED_CELLS}
    WHERE column_name <> 'transactionid' AND (number_value IS NOT NULL OR text_value IS NOT NULL)
    GROUP BY split, column_name, number_value, text_value
    QUALIFY place <= 5"""

NON_NULL_RATIOS = format_each(
    """SELECT '{0}' AS condition_name, count(*) AS total, count(d9) AS cnt_d9, count(d9) / nullif(count(*), 0) AS ratio
    FROM train_transaction WHERE {1}""",
    [
        ("all", "true"),
        ("label_1", "isfraud = 1"),
        ("label_0", "isfraud = 0"),
        ("product_w", "productcd = 'W'"),
        ("with_d8", "d8 IS NOT NULL"),
        ("large", "transactionamt >= 500"),
        ("before_start", "transactiondt < 0"),
    ],
    " UNION ALL ",
)

AMOUNT_COUNTS = """
    SELECT transactionamt, count(*) AS n_rows
    FROM train_transaction WHERE transactionamt IS NOT NULL GROUP BY transactionamt"""

COLUMN_MOMENTS = f"""
    SELECT column_name, count(x) AS n_filled, min(x) AS min_number, max(x) AS max_number, avg(x) AS mean,
        var_samp(x) AS variance,
        CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
        CASE WHEN min(x) < max(x) THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS kurtosis
    FROM (
        SELECT column_name, number_value AS x, number_value - avg(number_value) OVER (PARTITION BY column_name) AS d
        FROM {unpivot_table("train_transaction", schema.TRANSACTION)}
        WHERE data_type <> 'string' AND column_name <> 'transactionid')
    GROUP BY column_name"""

VALUE_OVERLAP = f"""
    SELECT column_name,
        count(*) FILTER (in_train > 0 AND in_test = 0) AS n_train_only,
        count(*) FILTER (in_train = 0 AND in_test > 0) AS n_test_only,
        count(*) FILTER (in_train > 0 AND in_test > 0) AS n_shared,
        coalesce(sum(in_test) FILTER (in_train = 0), 0)::BIGINT AS n_unseen_rows,
        n_unseen_rows / nullif(sum(in_test), 0) AS unseen_ratio
    FROM (
        SELECT column_name,
            count(coalesce(text_value, number_value::VARCHAR)) FILTER (split = 'train') AS in_train,
            count(coalesce(text_value, number_value::VARCHAR)) FILTER (split = 'test') AS in_test
        FROM {MERGED_CELLS}
        WHERE data_type = 'string' OR column_name IN ('card1', 'card2', 'card3', 'card5', 'addr1', 'addr2')
        GROUP BY column_name, number_value, text_value)
    GROUP BY column_name"""

NULL_BLOCKS = f"""
    SELECT column_name, n_null,
        'v' || min(column_name[2:]::INT) OVER (PARTITION BY null_rows) AS block_leader,
        count(*) OVER (PARTITION BY null_rows)::INT AS block_size
    FROM (
        SELECT column_name, count(*) - count(number_value) AS n_null,
            list(transactionid ORDER BY transactionid) FILTER (number_value IS NULL) AS null_rows
        FROM {_PROCESSOR_CELLS} GROUP BY column_name)"""
