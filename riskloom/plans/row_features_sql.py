"""DuckDB reference queries for the jobs in `row_features`."""

from riskloom import schema
from riskloom.plans.common_sql import (
    AMOUNT_RANK,
    EVENT_TIME,
    AMOUNT_FRACTION,
    HOUR,
    LOG_AMOUNT,
    MERGED,
    MONTH,
    DECIMAL_PLACES,
    TRANSACTIONS,
    WEEKDAY,
    format_each,
)

AMOUNT_FEATURES = f"""
    SELECT split, transactionid, {LOG_AMOUNT} AS transactionamt_log, {AMOUNT_FRACTION}::FLOAT AS cents,
        trunc({AMOUNT_FRACTION} * 1000)::INT AS transactionamt_decimal, {DECIMAL_PLACES} AS transactionamt_precision
    FROM {TRANSACTIONS}"""

TIME_FEATURES = f"""
    SELECT split, transactionid, {EVENT_TIME} AS event_time, epoch({EVENT_TIME})::BIGINT AS unix_ts,
        floor(transactiondt / 86400)::BIGINT AS day_no, {HOUR} AS transactiondt_hour,
        {WEEKDAY} AS transactiondt_day_week, {MONTH} AS dt_m
    FROM {TRANSACTIONS}"""

PARSED_IDENTITY_TEXT = f"""
    SELECT split, transactionid, had_id, device[1] AS device_head, device[2] AS device_version,
        os[1] AS os_id_30, os[2] AS version_id_30,
        coalesce(nullif(regexp_extract(browser[1], '(?s)^(.+?) ([0-9.]+)', 1), ''), browser[1]) AS browser_type,
        nullif(regexp_extract(browser[1], '(?s)^(.+?) ([0-9.]+)', 2), '') AS browser_ver, browser[2] AS browser_for,
        CASE WHEN regexp_full_match(screen[1], '[0-9]+') THEN try_cast(screen[1] AS INT) END AS screen_width,
        CASE WHEN regexp_full_match(screen[2], '[0-9]+') THEN try_cast(screen[2] AS INT) END AS screen_height
    FROM (
        SELECT *, string_split(replace(deviceinfo, ':', '/'), '/') AS device, string_split(id_30, ' ') AS os,
            string_split(id_31, ' for ') AS browser, string_split(id_33, 'x') AS screen
        FROM {MERGED})"""

DEVICE_FAMILIES = f"""
    SELECT split, transactionid, family,
        CASE WHEN count(family) OVER (PARTITION BY split, family) BETWEEN 1 AND 199 THEN 'Others' ELSE family END
            AS device_name
    FROM (
        SELECT split, transactionid, CASE
            WHEN regexp_matches(device_head, 'SM|SAMSUNG|GT-') THEN 'Samsung'
            WHEN regexp_matches(device_head, 'Moto|moto') THEN 'Motorola'
            WHEN contains(device_head, 'LG-') THEN 'LG'
            WHEN regexp_matches(device_head, 'HUAWEI|ALE-|-L') THEN 'Huawei'
            WHEN regexp_matches(device_head, 'Blade|BLADE') THEN 'ZTE'
            WHEN contains(device_head, 'Linux') THEN 'Linux'
            WHEN contains(device_head, 'XT') THEN 'Sony'
            WHEN contains(device_head, 'HTC') THEN 'HTC'
            WHEN contains(device_head, 'ASUS') THEN 'Asus'
            ELSE device_head END AS family
        FROM ({PARSED_IDENTITY_TEXT}))"""

FIXED_CODE_EXPRS = {
    "productcd": "list_position(['R', 'C', 'H', 'W'], productcd) - 1",
    "card4": "list_position(['discover', 'american express', 'mastercard', 'visa'], card4) - 1",
    "card6": "list_position(['debit', 'credit'], card6) - 1",
    **{name: f"list_position(['F', 'T'], {name}) - 1" for name in schema.MATCH_COLUMNS},
    "m4": "try_cast(regexp_extract(m4, '^M([0-9]+)', 1) AS INT)",
    "id_12": "list_position(['NotFound', 'Found'], id_12) - 1",
    "id_15": "list_position(['Unknown', 'Found', 'New'], id_15) - 1",
    "id_16": "list_position(['NotFound', 'Found'], id_16) - 1",
    "id_23": "list_position(['IP_PROXY:HIDDEN', 'IP_PROXY:ANONYMOUS', 'IP_PROXY', 'TRANSPARENT'], id_23)",
    "id_27": "list_position(['NotFound', 'Found'], id_27) - 1",
    "id_28": "list_position(['Found', 'New'], id_28)",
    "id_29": "list_position(['NotFound', 'Found'], id_29) - 1",
    "id_34": "try_cast(regexp_extract_all(id_34, ':([-+]?[0-9]+)', 1)[-1] AS INT)",
    **{
        name: f"list_position(['F', 'T'], {name}) - 1"
        for name in ("id_35", "id_36", "id_37", "id_38")
    },
    "devicetype": "list_position(['mobile', 'desktop'], devicetype) - 1",
}

FIXED_CODES = f"SELECT split, transactionid, {format_each('{1} AS {0}', FIXED_CODE_EXPRS.items())} FROM {MERGED}"

AMOUNT_BUCKETS = f"""
    SELECT split, transactionid, transactionamt, {AMOUNT_RANK} AS transactionamt_rank FROM {TRANSACTIONS}"""

_NUMERIC_COLUMNS = schema.numeric_columns(
    schema.MERGED, "transactionid", "isfraud", "transactiondt"
)
SHIFTED_COLUMNS = format_each(
    "coalesce({0} - min({0}) OVER (), -1) AS {0}",
    [name for name in _NUMERIC_COLUMNS if name != "transactionamt"],
)

SHIFTED_MEASUREMENTS = f"SELECT split, transactionid, {SHIFTED_COLUMNS} FROM {MERGED}"

FILLED_MATRIX = f"""
    SELECT split, transactionid, CASE WHEN split = 'train' THEN isfraud ELSE 0 END AS label,
        list_transform(numbers, lambda x: coalesce(x, -999)) AS features,
        (len(numbers) - list_count(numbers))::INT AS n_missing
    FROM (SELECT *, [{", ".join(_NUMERIC_COLUMNS)}]::DOUBLE[] AS numbers FROM {MERGED})"""
