"""DuckDB SQL batch equivalents of the final results of the `streams` jobs."""

from riskloom.plans.common_sql import (
    EVENT_TIME,
    HOUR,
    TRANSACTIONS,
    format_each,
    parsed_lines,
)
from riskloom.schema import IDENTITY, TRANSACTION

_VALID_TRANSACTIONS = f"(SELECT * FROM {parsed_lines('transaction_lines', TRANSACTION)} WHERE status = 'ok')"
_VALID_IDENTITIES = (
    f"(SELECT * FROM {parsed_lines('identity_lines', IDENTITY)} WHERE status = 'ok')"
)

LINES_WITH_IDENTITY = f"""
    SELECT t.file_name, t.line_no, t.transactionid, t.transactionamt, i.line_no IS NOT NULL AS had_id,
        i.id_31, i.devicetype, i.deviceinfo, date_sub('second', t.received_at, i.received_at) AS delay_seconds
    FROM {_VALID_TRANSACTIONS} t
    LEFT JOIN {_VALID_IDENTITIES} i ON t.transactionid = i.transactionid
        AND i.received_at BETWEEN t.received_at - INTERVAL 24 HOURS AND t.received_at + INTERVAL 24 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY t.file_name, t.line_no ORDER BY i.received_at, i.file_name, i.line_no) = 1"""

DAILY_COMPLETENESS = f"""
    SELECT payment_date, count(*) FILTER (late) AS n_late, count(*) FILTER (NOT late) AS total,
        count(d9) FILTER (NOT late) AS cnt_d9, cnt_d9 / nullif(total, 0) AS ratio
    FROM (
        SELECT {EVENT_TIME}::DATE AS payment_date, received_at > {EVENT_TIME} + INTERVAL 24 HOURS AS late, d9
        FROM {_VALID_TRANSACTIONS} WHERE transactiondt IS NOT NULL)
    GROUP BY payment_date"""

VALUE_COUNTS = format_each(
    f"""SELECT '{{0}}' AS column_name, {{0}}::VARCHAR AS text_value, count(*) AS n_rows,
        count(*) FILTER (split = 'test') AS n_streamed, count(*) / (SELECT count(*) FROM {TRANSACTIONS}) AS share
    FROM {TRANSACTIONS} WHERE {{0}} IS NOT NULL GROUP BY {{0}}""",
    ["productcd", "card1", "card4", "card6", "p_emaildomain", "r_emaildomain"],
    " UNION ALL ",
)

TEST_FEATURES_FROM_TRAIN = f"""
    SELECT transactionid, {HOUR} AS transactiondt_hour, productcd_target, p_emaildomain_code, card1_count,
        card1_amount_mean, card1_addr1_count
    FROM test_transaction t
    LEFT JOIN (SELECT productcd, avg(isfraud) AS productcd_target FROM train_transaction GROUP BY ALL) USING (productcd)
    LEFT JOIN (
        SELECT p_emaildomain, row_number() OVER (ORDER BY min(transactionid)) - 1 AS p_emaildomain_code
        FROM train_transaction WHERE p_emaildomain IS NOT NULL GROUP BY p_emaildomain) USING (p_emaildomain)
    LEFT JOIN (
        SELECT card1, count(*) AS card1_count, avg(transactionamt) AS card1_amount_mean
        FROM train_transaction GROUP BY ALL) USING (card1)
    LEFT JOIN (SELECT card1 AS card, addr1 AS region, count(*) AS card1_addr1_count FROM train_transaction GROUP BY ALL)
        ON t.card1 IS NOT DISTINCT FROM card AND t.addr1 IS NOT DISTINCT FROM region"""
