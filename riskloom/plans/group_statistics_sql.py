"""DuckDB reference queries for the jobs in `group_statistics`."""

from riskloom.plans.common_sql import (
    AMOUNT_RANK,
    CLIENT_KEY,
    CLIENT_UID,
    AMOUNT_FRACTION,
    MERGED,
    MONTH,
    OPEN_DAY,
    TRANSACTIONS,
    format_each,
)

CLIENT_IDS = f"""
    SELECT split, transactionid, {OPEN_DAY} AS open_day, {CLIENT_UID} AS uid,
        count(*) OVER (PARTITION BY {CLIENT_UID}) AS uid_fe, coalesce(abs(d1 - d15) > 3, false)::TINYINT AS outsider15
    FROM {TRANSACTIONS}"""

# Tuples of (output column, aggregate function, value column, group key columns).
CARD_STATISTICS = [
    (
        f"{value_column}_{key.replace(', ', '_')}_{statistic}",
        aggregate,
        value_column,
        key,
    )
    for statistic, aggregate in (("mean", "avg"), ("std", "stddev_samp"))
    for key in ("card1", "card1, addr1", "card1, addr1, p_emaildomain")
    for value_column in ("transactionamt", "d9", "d11")
]
_CARD_KEY_AGGREGATE = "CASE WHEN '{3}' <> 'card1' OR card1 IS NOT NULL THEN {1}({2}) OVER (PARTITION BY {3}) END AS {0}"
CARD_KEY_MOMENTS = f"SELECT split, transactionid, {format_each(_CARD_KEY_AGGREGATE, CARD_STATISTICS)} FROM {TRANSACTIONS}"

_CLIENT_MOMENT_INPUTS = ["transactionamt", "d4", "d9", "d10", "d15"]
CLIENT_MOMENT_COLUMNS = ", ".join(
    [
        "count(*) OVER client AS uid_fe",
        format_each(
            "avg(coalesce({0}, -1)) OVER client AS {0}_uid_mean",
            _CLIENT_MOMENT_INPUTS + [f"c{n}" for n in range(1, 15) if n != 3],
        ),
        format_each(
            "coalesce(stddev_samp(coalesce({0}, -1)) OVER client, -1) AS {0}_uid_std",
            [*_CLIENT_MOMENT_INPUTS, "c14"],
        ),
    ]
)
CLIENT_MOMENTS = f"""
    SELECT split, transactionid, {CLIENT_MOMENT_COLUMNS} FROM {TRANSACTIONS} WINDOW client AS (PARTITION BY {CLIENT_KEY})"""

CLIENT_DISTINCT_COLUMNS = format_each(
    "count(DISTINCT {0}) OVER client AS uid_{0}_ct",
    [
        "p_emaildomain",
        "dist1",
        "dt_m",
        "id_02",
        "cents",
        "c13",
        "v314",
        "v127",
        "v136",
        "v309",
        "v307",
        "v320",
    ],
)
CLIENT_DISTINCT_COUNTS = f"""
    SELECT split, transactionid, {CLIENT_DISTINCT_COLUMNS}
    FROM (SELECT *, {MONTH} AS dt_m, {AMOUNT_FRACTION}::FLOAT AS cents FROM {MERGED})
    WINDOW client AS (PARTITION BY {CLIENT_KEY})"""

STANDARDIZED_AMOUNTS = f"""
    SELECT split, transactionid, CASE
        WHEN card1 IS NULL OR count(transactionamt) OVER card < 2 THEN NULL
        WHEN stddev_samp(transactionamt) OVER card < 0.001 THEN 0
        ELSE (transactionamt - avg(transactionamt) OVER card) / stddev_samp(transactionamt) OVER card END AS amount_z
    FROM {TRANSACTIONS} WINDOW card AS (PARTITION BY card1)"""

FREQUENCIES_WITHIN_CARD = f"""
    SELECT split, transactionid, product_count, product_count / card_rows AS product_share,
        rank_count, rank_count / card_rows AS rank_share
    FROM (
        SELECT split, transactionid, count(*) OVER (PARTITION BY card1) AS card_rows,
            CASE WHEN card1 IS NOT NULL AND productcd IS NOT NULL THEN count(*) OVER (PARTITION BY card1, productcd) END
                AS product_count,
            CASE WHEN card1 IS NOT NULL THEN count(*) OVER (PARTITION BY card1, bucket) END AS rank_count
        FROM (SELECT *, {AMOUNT_RANK} AS bucket FROM {TRANSACTIONS}))"""
