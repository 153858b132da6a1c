"""DuckDB reference queries for the `custom` jobs."""

from riskloom.plans.common_sql import FREQUENCY, TRANSACTIONS

DESCRIPTOR_FEATURES = f"""
    WITH cut AS (
        SELECT *, string_split(p_emaildomain, '.')[1] AS mail_name,
            CASE WHEN contains(p_emaildomain, '.') THEN substr(p_emaildomain, instr(p_emaildomain, '.') + 1) END
                AS mail_zone
        FROM {TRANSACTIONS}),
    counted AS (
        SELECT *, count(*) OVER (PARTITION BY card1, mail_zone) AS zone_count, {FREQUENCY.format("card1")} AS card_rows
        FROM cut)
    SELECT split, transactionid, mail_name, mail_zone, floor(abs(transactionamt))::BIGINT AS amount_whole,
        coalesce(counted.dist1, -1) AS dist1, counted.dist1 IS NOT NULL AS has_dist, zone_count,
        CASE WHEN productcd IS NOT NULL THEN avg(zone_count) OVER (PARTITION BY productcd) END AS mean_count,
        card_rows AS card1,
        CASE WHEN card_rows IS NOT NULL THEN max(abs(transactionamt)) OVER (PARTITION BY card_rows) END AS max_amount
    FROM counted"""

_SMOOTHED_MEAN = """(coalesce(sum(isfraud) OVER (PARTITION BY {0}), 0) + 20 * avg(isfraud) OVER ())
    / (count(isfraud) OVER (PARTITION BY {0}) + 20)"""
SMOOTHED_TARGET_MEANS = f"""
    SELECT split, transactionid,
        CASE WHEN card1 IS NOT NULL THEN {_SMOOTHED_MEAN.format("card1")} END AS card1_rate,
        CASE WHEN p_emaildomain IS NOT NULL THEN {_SMOOTHED_MEAN.format("p_emaildomain")} END AS p_emaildomain_rate,
        {_SMOOTHED_MEAN.format("card1, addr1")} AS card1_addr1_rate
    FROM {TRANSACTIONS}"""

CARD_MEDIANS = f"""
    SELECT split, transactionid, amount_median,
        median(abs(transactionamt - amount_median)) OVER (PARTITION BY card1) AS amount_mad
    FROM (
        SELECT *, CASE WHEN card1 IS NOT NULL THEN median(transactionamt) OVER (PARTITION BY card1) END AS amount_median
        FROM {TRANSACTIONS})"""
