"""DuckDB reference queries for the four feature tables."""

from riskloom.features.recipes import REPRESENTATIVE_PROCESSOR_COLUMNS
from riskloom.plans.common_sql import (
    AMOUNT_RANK,
    CLIENT_KEY,
    AMOUNT_FRACTION,
    TARGET_MEAN,
    FREQUENCY,
    HOUR,
    LOG_AMOUNT,
    MERGED,
    MONTH,
    DECIMAL_PLACES,
    WEEKDAY,
    format_each,
    with_label_codes,
)
from riskloom.plans.encoding_sql import PAIR_FREQUENCIES
from riskloom.plans.group_statistics_sql import (
    CARD_KEY_MOMENTS,
    CARD_STATISTICS,
    CLIENT_DISTINCT_COLUMNS,
    CLIENT_MOMENT_COLUMNS,
)
from riskloom.plans.row_features_sql import (
    FIXED_CODE_EXPRS,
    DEVICE_FAMILIES,
    PARSED_IDENTITY_TEXT,
    SHIFTED_COLUMNS,
)
from riskloom.schema import MATCH_COLUMNS, numeric_columns
from riskloom.schema import MERGED as MERGED_LAYOUT

_KEY_AND_LABEL = (
    "split, transactionid, CASE WHEN split = 'train' THEN isfraud ELSE 0 END AS isfraud"
)
_MEASUREMENTS = numeric_columns(
    MERGED_LAYOUT, "transactionid", "isfraud", "transactiondt", "transactionamt"
)
_EMAIL_COLUMNS = ["p_emaildomain", "r_emaildomain"]
_AS_CODE = "{0}_code AS {0}"
_AS_FREQUENCY = FREQUENCY + " AS {0}"


def _fixed_codes(columns: list[str]) -> str:
    return ", ".join(f"{FIXED_CODE_EXPRS[name]} AS {name}" for name in columns)


_PARSED_IDENTITY_COLUMNS = [
    "device_name",
    "device_version",
    "os_id_30",
    "version_id_30",
    "browser_type",
    "browser_ver",
    "browser_for",
]
_WITH_PARSED_IDENTITY = f"""(
    SELECT * FROM {MERGED}
    JOIN ({PARSED_IDENTITY_TEXT}) USING (split, transactionid, had_id)
    JOIN ({DEVICE_FAMILIES}) USING (split, transactionid)
    JOIN ({PAIR_FREQUENCIES}) USING (split, transactionid))"""
DEVICE_AND_PAIR_FEATURES = f"""
    SELECT {_KEY_AND_LABEL}, {LOG_AMOUNT} AS transactionamt_log, {AMOUNT_RANK} AS transactionamt_rank,
        {DECIMAL_PLACES} AS transactionamt_precision, {HOUR} AS transactiondt_hour,
        {WEEKDAY} AS transactiondt_day_week, {_fixed_codes(list(FIXED_CODE_EXPRS))},
        {", ".join(name for name in _MEASUREMENTS if name != "d9")}, d9 IS NOT NULL AS d9,
        COLUMNS('__.*_count'), {format_each(_AS_CODE, _EMAIL_COLUMNS + _PARSED_IDENTITY_COLUMNS)}, screen_width, screen_height
    FROM {with_label_codes(_WITH_PARSED_IDENTITY, _EMAIL_COLUMNS + _PARSED_IDENTITY_COLUMNS)}"""

FREQUENCY_AND_TARGET_FEATURES = f"""
    SELECT {_KEY_AND_LABEL}, {LOG_AMOUNT} AS transactionamt_log,
        trunc({AMOUNT_FRACTION} * 1000)::INT AS transactionamt_decimal,
        {HOUR} AS transactiondt_hour, {WEEKDAY} AS transactiondt_day_week,
        {TARGET_MEAN.format("productcd")} AS productcd,
        {_fixed_codes([name for name in FIXED_CODE_EXPRS if name not in ("productcd", "card4", "card6")])},
        {", ".join(_MEASUREMENTS)}, {format_each(_AS_CODE, _EMAIL_COLUMNS)},
        {format_each(_AS_FREQUENCY, ["card4", "card6", "id_30", "id_31", "id_33", "deviceinfo"])}
    FROM {with_label_codes(MERGED, _EMAIL_COLUMNS)}"""

_STABLE_COLUMNS = f"""transactionamt, card5, dist1, dist2, c1, c2, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14,
    d1, d2, d3, d4, d5, d10, d11, d15, {", ".join(REPRESENTATIVE_PROCESSOR_COLUMNS)},
    id_01, id_02, id_03, id_04, id_05, id_06, id_09, id_10, id_11, id_13, id_17, id_18, id_19, id_20"""
_MATCH_FEATURES = [name for name in MATCH_COLUMNS if name != "m5"]
_FLAG_COLUMNS = [
    "card6",
    "id_12",
    "id_15",
    "id_16",
    "id_28",
    "id_29",
    "id_35",
    "id_36",
    "id_37",
    "id_38",
    "devicetype",
]

CARD_GROUP_FEATURES = f"""
    SELECT {_KEY_AND_LABEL}, {_STABLE_COLUMNS}, {AMOUNT_FRACTION}::FLOAT AS cents, {_fixed_codes(_MATCH_FEATURES + _FLAG_COLUMNS)},
        {format_each(_AS_CODE, ["productcd", "p_emaildomain"])},
        {format_each(_AS_FREQUENCY, ["card1", "card2", "card3", "addr1", "id_31", "deviceinfo"])},
        count(*) OVER (PARTITION BY card1, addr1) AS card1_addr1_cnt,
        count(*) OVER (PARTITION BY card1, addr1, p_emaildomain) AS card1_addr1_p_emaildomain_cnt,
        COLUMNS('_mean$'),
        {format_each("coalesce({0}, 0) AS {0}", [name for name, *_ in CARD_STATISTICS if name.endswith("_std")])}
    FROM {with_label_codes(MERGED, ["productcd", "p_emaildomain"])} JOIN ({CARD_KEY_MOMENTS}) USING (split, transactionid)"""

_COMPOSITE_KEYS = ["card1_addr1", "card1_addr1_p_emaildomain"]
_LABEL_ENCODED_COLUMNS = [
    "productcd",
    *_EMAIL_COLUMNS,
    *_MATCH_FEATURES,
    *_FLAG_COLUMNS,
    "id_31",
    "deviceinfo",
    *_COMPOSITE_KEYS,
]
_SHIFTED = f"""(
    SELECT *, {MONTH} AS dt_m, {AMOUNT_FRACTION}::FLOAT AS cents, struct_pack(card1, addr1) AS card1_addr1,
        struct_pack(card1, addr1, p_emaildomain) AS card1_addr1_p_emaildomain
    FROM (SELECT * REPLACE ({SHIFTED_COLUMNS}) FROM {MERGED}))"""
CLIENT_GROUP_FEATURES = f"""
    SELECT {_KEY_AND_LABEL}, {_STABLE_COLUMNS}, dt_m, cents, card1, card2, card3, addr1, addr2, {format_each(_AS_CODE, _LABEL_ENCODED_COLUMNS)},
        {format_each(FREQUENCY + " AS {0}_fe", ["card1", "card2", "card3", "addr1", "p_emaildomain", *_COMPOSITE_KEYS])},
        {format_each("{1}(coalesce({2}, -1)) OVER (PARTITION BY {3}) AS {0}", CARD_STATISTICS)},
        {CLIENT_MOMENT_COLUMNS}, {format_each("avg(coalesce({0}_code, -1)) OVER client AS {0}_uid_mean", MATCH_COLUMNS)},
        {CLIENT_DISTINCT_COLUMNS}, (abs(d1 - d15) > 3)::TINYINT AS outsider15
    FROM {with_label_codes(_SHIFTED, [*_LABEL_ENCODED_COLUMNS, "m5"])}
    WINDOW client AS (PARTITION BY {CLIENT_KEY})"""
