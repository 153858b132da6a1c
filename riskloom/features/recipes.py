"""The four standard feature tables. Each recipe turns the merged transactions of both splits into model input."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from riskloom.features.descriptors import Encoder, Feature, each, group_features
from riskloom.features.encoders import (
    EqualCountBucket,
    Frequency,
    GroupStat,
    LabelCode,
    LumpRare,
    TargetMean,
)
from riskloom.features.fitting import build_features
from riskloom.functions import amounts, clock, devices
from riskloom.functions.keys import CLIENT_SOURCE_COLUMNS, client_key, combine
from riskloom.functions.missing import (
    far_apart,
    fill_nulls,
    is_filled,
    label_or_placeholder,
)
from riskloom.functions.text import captured, mapped
from riskloom.operators.numeric import shift_min_to_zero
from riskloom.schema import (
    AMOUNT,
    COUNT_COLUMNS,
    DELTA_COLUMNS,
    ID,
    LABEL,
    MATCH_COLUMNS,
    PROCESSOR_COLUMNS,
    SECONDS,
    SPLIT,
    identity_columns,
    numeric_columns,
)

# Fixed encodings for the flag and categorical columns. Models depend on them, so they must not change.
_TRUE_FALSE = mapped({"T": 1, "F": 0})
_FOUND = mapped({"Found": 1, "NotFound": 0})
FIXED_CODES = {
    "productcd": mapped({"W": 3, "H": 2, "C": 1, "R": 0}),
    "card4": mapped({"visa": 3, "mastercard": 2, "american express": 1, "discover": 0}),
    "card6": mapped({"credit": 1, "debit": 0}),
    **dict.fromkeys(MATCH_COLUMNS, _TRUE_FALSE),
    "m4": captured(r"M([0-9]+)", "int"),
    "id_12": _FOUND,
    "id_15": mapped({"New": 2, "Found": 1, "Unknown": 0}),
    "id_16": _FOUND,
    "id_23": mapped(
        {"TRANSPARENT": 4, "IP_PROXY": 3, "IP_PROXY:ANONYMOUS": 2, "IP_PROXY:HIDDEN": 1}
    ),
    "id_27": _FOUND,
    "id_28": mapped({"New": 2, "Found": 1}),
    "id_29": _FOUND,
    "id_34": captured(r"(?s).*:([-+]?[0-9]+)", "int"),
    **dict.fromkeys(identity_columns(35, 36, 37, 38), _TRUE_FALSE),
    "devicetype": mapped({"desktop": 1, "mobile": 0}),
}

# Column pairs used for interaction features; each pair is more informative than either column alone.
COLUMN_PAIRS = (
    ("id_02", "id_20"),
    ("id_02", "d8"),
    ("card5", "p_emaildomain"),
    ("card2", "id_20"),
    ("card2", "dist1"),
    ("card1", "card5"),
    ("addr1", "card1"),
    ("p_emaildomain", "c2"),
    ("deviceinfo", "p_emaildomain"),
    ("d11", "deviceinfo"),
)

# The 120 processor columns selected to represent groups of correlated columns.
REPRESENTATIVE_PROCESSOR_COLUMNS = """
    v1 v3 v4 v6 v8 v11 v13 v14 v17 v20 v23 v26 v27 v30 v36 v37 v40 v41 v44 v47 v48 v54 v56 v59 v62 v65 v67 v68 v70
    v76 v78 v80 v82 v86 v88 v89 v91 v107 v108 v111 v115 v117 v120 v121 v123 v124 v127 v129 v130 v136 v138 v139 v142
    v147 v156 v160 v162 v165 v166 v169 v171 v173 v175 v176 v178 v180 v182 v185 v187 v188 v198 v203 v205 v207 v209
    v210 v215 v218 v220 v221 v223 v224 v226 v228 v229 v234 v235 v238 v240 v250 v252 v253 v257 v258 v260 v261 v264
    v266 v267 v271 v274 v277 v281 v283 v284 v285 v286 v289 v291 v294 v296 v297 v301 v303 v305 v307 v309 v310 v314
    v320
""".split()

# Increasingly specific keys, from a card range towards a single cardholder, and the columns aggregated by them.
COMBINED_CARD_KEYS = {
    "card1_addr1": ("card1", "addr1"),
    "card1_addr1_p_emaildomain": ("card1", "addr1", "p_emaildomain"),
}
CARD_KEYS = ("card1", *COMBINED_CARD_KEYS)
CARD_TARGETS = (AMOUNT, "d9", "d11")

# Columns used by the two group recipes, excluding those that are mostly null or drift over time.
_STABLE_COUNTS = [name for name in COUNT_COLUMNS if name != "c3"]
_STABLE_DELTAS = ["d1", "d2", "d3", "d4", "d5", "d10", "d11", "d15"]
_STABLE_MATCH_FLAGS = [name for name in MATCH_COLUMNS if name != "m5"]
_STABLE_RATINGS = identity_columns(1, 2, 3, 4, 5, 6, 9, 10, 11)
_STABLE_IDENTITY_FLAGS = [
    *identity_columns(12, 15, 16, 28, 29, 35, 36, 37, 38),
    "devicetype",
]
_STABLE_IDENTITY_CODES = identity_columns(13, 17, 18, 19, 20)

# Columns aggregated per client.
CLIENT_MEAN_COLUMNS = (AMOUNT, "d4", "d9", "d10", "d15", *_STABLE_COUNTS)
CLIENT_STDDEV_COLUMNS = (AMOUNT, "d4", "d9", "d10", "d15", "c14")
CLIENT_DISTINCT_COLUMNS = (
    "p_emaildomain dist1 dt_m id_02 cents c13 v314 v127 v136 v309 v307 v320".split()
)

# Sentinel for null in the client recipe, where numeric columns are shifted to start at 0.
CLIENT_FILL_VALUE = -1

MONTH = "dt_m"

_LABEL = Feature((SPLIT, LABEL), label_or_placeholder, LABEL)
CLIENT = Feature(CLIENT_SOURCE_COLUMNS, client_key, "uid", flag="back")


def fixed_code_features(
    columns: Iterable[str], categorical: bool = False
) -> list[Feature]:
    """Return features that replace each string column with its fixed encoding."""
    return [
        Feature(name, FIXED_CODES[name], categorical=categorical) for name in columns
    ]


def pair_features(encoder: Encoder, suffix: str) -> list[Feature]:
    """Return features that apply the encoder to the composite key of each column pair."""
    return [
        Feature(pair, [combine, encoder], f"{'__'.join(pair)}_{suffix}")
        for pair in COLUMN_PAIRS
    ]


def combined_card_keys() -> list[Feature]:
    """Return features that make the composite card keys available to later descriptors."""
    return [
        Feature(columns, combine, name, flag="back")
        for name, columns in COMBINED_CARD_KEYS.items()
    ]


def client_moment_features(
    mean_columns: Sequence[str] = CLIENT_MEAN_COLUMNS,
) -> list[Feature]:
    """Return count, mean and stddev features per client `uid`, filling nulls before and after aggregation."""
    return [
        Feature("uid", Frequency(), "uid_fe"),
        *group_features(
            mean_columns, ["uid"], {"mean": GroupStat("mean", CLIENT_FILL_VALUE)}
        ),
        *group_features(
            CLIENT_STDDEV_COLUMNS,
            ["uid"],
            {
                "std": [
                    GroupStat("std", CLIENT_FILL_VALUE),
                    fill_nulls(CLIENT_FILL_VALUE),
                ]
            },
        ),
    ]


def client_distinct_count_features() -> list[Feature]:
    """Return distinct-count features per client `uid`. A real cardholder has few distinct values."""
    return group_features(
        CLIENT_DISTINCT_COLUMNS,
        ["uid"],
        {"ct": GroupStat("nunique")},
        "{key}_{target}_{statistic}",
    )


def _base_features() -> list[Feature]:
    """Return the passthrough and fixed-encoding features shared by the two full-width recipes."""
    flag_columns = [
        *MATCH_COLUMNS,
        *identity_columns(12, 15, 16, 23, 27, 28, 29, 35, 36, 37, 38),
        "devicetype",
    ]
    return [
        Feature(
            ["card1", "card2", "card3", "card5", "addr1", "addr2"], categorical=True
        ),
        Feature(["dist1", "dist2", *COUNT_COLUMNS, *DELTA_COLUMNS, *PROCESSOR_COLUMNS]),
        Feature(identity_columns(*range(1, 12), 14)),
        Feature(
            identity_columns(13, 17, 18, 19, 20, 21, 22, 24, 25, 26, 32),
            categorical=True,
        ),
        *fixed_code_features(flag_columns, categorical=True),
        *fixed_code_features(["id_34"]),
    ]


def device_pairs(merged_df: DataFrame) -> DataFrame:
    """Build features from all columns, plus parsed device fields and column-pair frequencies."""
    os_columns = ("os_id_30", "version_id_30")
    browser_columns = ("browser_type", "browser_ver", "browser_for")
    encoded_columns = [
        "p_emaildomain",
        "r_emaildomain",
        "device_name",
        "device_version",
        *os_columns,
        *browser_columns,
    ]
    features = [
        _LABEL,
        Feature(AMOUNT, amounts.log_amount, "transactionamt_log"),
        Feature((AMOUNT, SPLIT), EqualCountBucket(), "transactionamt_rank"),
        Feature(AMOUNT, amounts.printed_precision, "transactionamt_precision"),
        Feature(SECONDS, clock.hour_of_day, "transactiondt_hour", categorical=True),
        Feature(SECONDS, clock.day_of_week, "transactiondt_day_week", categorical=True),
        *fixed_code_features(["productcd", "card4", "card6"], categorical=True),
        Feature("d9", is_filled, flag="back"),
        *_base_features(),
        *pair_features(Frequency(), "count"),
        Feature(
            "deviceinfo",
            devices.device_parts,
            ("device_head", "device_version"),
            flag="back",
        ),
        Feature(
            "deviceinfo",
            [devices.device_maker, LumpRare(scope="split")],
            "device_name",
            flag="back",
        ),
        Feature("id_30", devices.system_parts, os_columns, flag="back"),
        Feature("id_31", devices.browser_parts, browser_columns, flag="back"),
        *each(encoded_columns, LabelCode(), categorical=True),
        Feature("id_33", devices.screen_size, ("screen_width", "screen_height")),
    ]
    return build_features(merged_df, features)


def freq_target(merged_df: DataFrame) -> DataFrame:
    """Build features from all columns, target-encoding the product and frequency-encoding free text."""
    features = [
        _LABEL,
        Feature(AMOUNT, amounts.log_amount, "transactionamt_log"),
        Feature(AMOUNT, amounts.thousandths, "transactionamt_decimal"),
        Feature(SECONDS, clock.hour_of_day, "transactiondt_hour"),
        Feature(SECONDS, clock.day_of_week, "transactiondt_day_week"),
        Feature("productcd", TargetMean()),
        *_base_features(),
        *each(["p_emaildomain", "r_emaildomain"], LabelCode(), categorical=True),
        *each(["card4", "card6", "id_30", "id_31", "deviceinfo"], Frequency()),
        Feature("id_33", Frequency(), categorical=True),
    ]
    return build_features(merged_df, features)


def card_groups(merged_df: DataFrame) -> DataFrame:
    """Build features from the stable columns, plus count, mean and stddev aggregates for the three card keys."""
    features = [
        _LABEL,
        Feature(AMOUNT),
        Feature(AMOUNT, amounts.cents, "cents"),
        *each(["productcd", "p_emaildomain"], LabelCode(), categorical=True),
        *each(["card1", "card2", "card3", "addr1", "id_31"], Frequency()),
        Feature("deviceinfo", Frequency(), categorical=True),
        Feature(["card5", "dist1", "dist2", *_STABLE_COUNTS, *_STABLE_DELTAS]),
        Feature([*REPRESENTATIVE_PROCESSOR_COLUMNS, *_STABLE_RATINGS]),
        Feature(_STABLE_IDENTITY_CODES, categorical=True),
        *fixed_code_features(
            ["card6", *_STABLE_MATCH_FLAGS, *_STABLE_IDENTITY_FLAGS], categorical=True
        ),
        *combined_card_keys(),
        *each(COMBINED_CARD_KEYS, Frequency(), "{}_cnt"),
        *group_features(
            CARD_TARGETS,
            CARD_KEYS,
            {"mean": GroupStat("mean"), "std": [GroupStat("std"), fill_nulls(0)]},
        ),
    ]
    return build_features(merged_df, features)


def shifted(merged_df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Shift numeric features other than amount and time to a minimum of 0, so that -1 can represent null."""
    columns = numeric_columns(dict(merged_df.dtypes), ID, LABEL, SECONDS, AMOUNT)
    selected_columns = set(columns if subset is None else subset)
    return shift_min_to_zero(
        merged_df,
        [name for name in columns if name in selected_columns],
        CLIENT_FILL_VALUE,
    )


def client_groups(merged_df: DataFrame) -> DataFrame:
    """Build features from the stable columns shifted to start at 0, plus aggregates per card key and inferred client.

    The client key itself is not a feature: most test clients are unseen, so a model must learn client behaviour rather
    than identity. `dt_m` is returned for the month folds and is not a feature either.
    """
    card_statistics = {
        name: GroupStat(name, CLIENT_FILL_VALUE) for name in ("mean", "std")
    }
    features = [
        _LABEL,
        Feature(AMOUNT),
        Feature(SECONDS, clock.month_index, MONTH, flag="both"),
        Feature(AMOUNT, amounts.cents, "cents", flag="both"),
        Feature(
            ["card1", "card2", "card3", "card5", "addr1", "addr2", "dist1", "dist2"]
        ),
        Feature([*_STABLE_COUNTS, *_STABLE_DELTAS, *REPRESENTATIVE_PROCESSOR_COLUMNS]),
        Feature([*_STABLE_RATINGS, *_STABLE_IDENTITY_CODES]),
        *each(
            ["productcd", "card6", "p_emaildomain", "r_emaildomain"],
            LabelCode(),
            categorical=True,
        ),
        *each(
            [*_STABLE_IDENTITY_FLAGS, "id_31", "deviceinfo"],
            LabelCode(),
            categorical=True,
        ),
        *each(_STABLE_MATCH_FLAGS, LabelCode(), flag="both"),
        Feature("m5", LabelCode(), flag="back"),
        *combined_card_keys(),
        *each(COMBINED_CARD_KEYS, LabelCode()),
        *each(
            [*CARD_KEYS, "card2", "card3", "addr1", "p_emaildomain"],
            Frequency(),
            "{}_fe",
        ),
        *group_features(CARD_TARGETS, CARD_KEYS, card_statistics),
        CLIENT,
        *client_moment_features([*CLIENT_MEAN_COLUMNS, *MATCH_COLUMNS]),
        *client_distinct_count_features(),
        Feature(("d1", "d15"), far_apart, "outsider15"),
    ]
    return build_features(
        shifted(merged_df, {name for feature in features for name in feature.sources}),
        features,
    )
