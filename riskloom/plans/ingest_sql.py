"""DuckDB reference queries for the jobs in `ingest`."""

from riskloom import schema
from riskloom.plans.common_sql import (
    MERGED,
    unpivot_tables,
    validated_lines,
    format_each,
    parsed_lines,
)

PARSED_TRANSACTION_LINES = (
    f"SELECT * FROM {parsed_lines('transaction_lines', schema.TRANSACTION)}"
)
PARSED_IDENTITY_LINES = (
    f"SELECT * FROM {parsed_lines('identity_lines', schema.IDENTITY)}"
)

DELIVERY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, file_name, header_ok, n_rows, count(status) AS n_lines,
        {format_each("count(*) FILTER (status = '{0}') AS n_{0}", ["ok", "bad_shape", "bad_key", "bad_number"])},
        count(*) FILTER (status = 'ok' AND arrival > 1) AS n_seen_before
    FROM (
        SELECT file_name, count(*) AS n_rows, bool_or(line_no = 1 AND raw_line = '{",".join(feed_schema)}') AS header_ok
        FROM {feed}_lines GROUP BY file_name)
    LEFT JOIN (
        SELECT file_name, status, row_number() OVER (
            PARTITION BY status, try_cast(fields[1] AS BIGINT) ORDER BY received_at, file_name, line_no) AS arrival
        FROM {validated_lines(f"{feed}_lines", feed_schema)}) USING (file_name)
    GROUP BY file_name, header_ok, n_rows"""
    for feed, feed_schema in (
        ("transaction", schema.TRANSACTION),
        ("identity", schema.IDENTITY),
    )
)

KEY_INTEGRITY = format_each(
    """
    SELECT '{0}' AS table_name,
        (SELECT count(*) FROM {0}) AS n_rows,
        (SELECT count(*) FROM (SELECT DISTINCT {1} FROM {0})) AS n_keys,
        (SELECT count(*) FROM (SELECT 1 FROM {0} GROUP BY {1} HAVING count(*) > 1)) AS n_repeated_keys,
        (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM {0}) GROUP BY {1} HAVING count(*) > 1))
            AS n_conflicting_keys,
        (SELECT count(*) FROM (SELECT transactionid FROM {0} EXCEPT SELECT transactionid FROM {2})) AS n_orphan_ids,
        (SELECT count(*) FROM (SELECT transactionid FROM {2} EXCEPT SELECT transactionid FROM {0})) AS n_uncovered_ids
    """,
    [
        ("train_identity", "transactionid", "train_transaction"),
        ("test_identity", "transactionid", "test_transaction"),
        ("sample_submission", "transactionid", "test_transaction"),
        ("prediction_rows", "transactionid, file_name", "test_transaction"),
        ("holdout_scores", "transactionid, run_name", "train_transaction"),
    ],
    " UNION ALL ",
)

_RAW_TABLES = (
    "train_transaction",
    "test_transaction",
    "train_identity",
    "test_identity",
)

DOWNCAST_REPORT = f"""
    SELECT table_name, column_name, data_type AS old_type,
        CASE WHEN data_type = 'double' THEN 'float'
             WHEN coalesce(bool_and(number_value BETWEEN -128 AND 127), true) THEN 'tinyint'
             WHEN bool_and(number_value BETWEEN -32768 AND 32767) THEN 'smallint'
             WHEN bool_and(number_value BETWEEN -2147483648 AND 2147483647) THEN 'int'
             ELSE 'bigint' END AS new_type,
        min(number_value) AS min_number, max(number_value) AS max_number,
        count(*) FILTER (loss > 0) AS n_changed, coalesce(max(loss), 0) AS max_error
    FROM (
        SELECT *, CASE WHEN data_type = 'double' THEN abs(number_value - number_value::FLOAT::DOUBLE) END AS loss
        FROM {unpivot_tables(*_RAW_TABLES)} WHERE data_type <> 'string' AND column_name <> 'transactionid')
    GROUP BY table_name, column_name, data_type"""

MERGED_DOWNCAST = f"""
    SELECT * REPLACE (
        CASE WHEN split = 'train' THEN isfraud ELSE 0 END AS isfraud,
        {format_each("{0}::FLOAT AS {0}", [name for name, dtype in schema.MERGED.items() if dtype == "double"])})
    FROM {MERGED}"""

TEXT_CATEGORIES = f"""
    SELECT *, row_number() OVER (same_column ORDER BY text_value) - 1 AS code,
        CASE WHEN count(*) OVER same_column <= 128 THEN 'tinyint'
             WHEN count(*) OVER same_column <= 32768 THEN 'smallint'
             WHEN count(*) OVER same_column <= 2147483648 THEN 'int'
             ELSE 'bigint' END AS code_type
    FROM (
        SELECT table_name, column_name, text_value, count(*) AS n_rows
        FROM {unpivot_tables(*_RAW_TABLES)} WHERE text_value IS NOT NULL GROUP BY ALL)
    WINDOW same_column AS (PARTITION BY table_name, column_name)"""
