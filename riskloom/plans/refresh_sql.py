"""DuckDB reference queries that compute the final state of the `refresh` jobs in a single batch."""

from riskloom.plans.common_sql import CLIENT_UID, MERGED, MONTH, TRANSACTIONS

EXTENDED_DICTIONARY = f"""
    WITH seen AS (
        UNPIVOT (
            SELECT transactionid, CASE WHEN split = 'test' THEN {MONTH} END AS added_in,
                p_emaildomain, r_emaildomain, id_30, id_31, id_33, deviceinfo
            FROM {MERGED})
        ON p_emaildomain, r_emaildomain, id_30, id_31, id_33, deviceinfo INTO NAME column_name VALUE text_value),
    first_seen AS (
        SELECT * FROM seen
        QUALIFY row_number() OVER (
            PARTITION BY column_name, text_value ORDER BY added_in NULLS FIRST, transactionid) = 1)
    SELECT column_name, text_value,
        row_number() OVER (PARTITION BY column_name ORDER BY added_in NULLS FIRST, transactionid) - 1 AS code, added_in
    FROM first_seen"""

CLIENT_TOTALS = f"""
    SELECT {CLIENT_UID} AS uid, count(*) AS n_rows, avg(transactionamt) AS amount_mean,
        stddev_samp(transactionamt) AS amount_std, count(DISTINCT p_emaildomain) AS n_domains
    FROM {TRANSACTIONS} GROUP BY uid"""
