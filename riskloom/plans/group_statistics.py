"""Group aggregate features by card or client, computed across both splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import (
    EqualCountBucket,
    Feature,
    Frequency,
    GroupStat,
    Standardize,
    build_features,
    group_features,
    recipes,
)
from riskloom.functions.amounts import cents
from riskloom.functions.clock import month_index
from riskloom.functions.keys import CLIENT_SOURCE_COLUMNS, client_uid, opening_day
from riskloom.functions.missing import far_apart
from riskloom.schema import AMOUNT, MERGED, SECONDS, SPLIT
from riskloom.sources.tables import read_merged, read_transactions
from riskloom.storage import materialize


def client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a client ID for each transaction from its card, region and account opening day."""
    features = [
        Feature((SECONDS, "d1"), opening_day, "open_day"),
        Feature(CLIENT_SOURCE_COLUMNS, client_uid, "uid"),
        recipes.CLIENT,
        Feature("uid", Frequency(), "uid_fe"),
        Feature(("d1", "d15"), far_apart, "outsider15"),
    ]
    return build_features(
        read_transactions(spark, data_dir, *CLIENT_SOURCE_COLUMNS, "d15"), features
    )


def card_key_stats(
    spark: SparkSession,
    data_dir: str,
    value_columns: Sequence[str] = recipes.CARD_TARGETS,
    group_keys: Sequence[str] = recipes.CARD_KEYS,
    statistics: Sequence[str] = ("mean", "std"),
) -> DataFrame:
    """Compute each statistic for each value column and group key. A key is a column or a composite card key."""
    features = [
        *recipes.combined_card_keys(),
        *group_features(
            value_columns, group_keys, {name: GroupStat(name) for name in statistics}
        ),
    ]
    df = read_transactions(
        spark, data_dir, *value_columns, *group_keys, "card1", "addr1", "p_emaildomain"
    )
    return build_features(df, features)


def client_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's row count, means and standard deviations for each transaction. Null inputs and results become -1."""
    df = read_transactions(
        spark, data_dir, *CLIENT_SOURCE_COLUMNS, *recipes.CLIENT_MEAN_COLUMNS
    )
    return build_features(df, [recipes.CLIENT, *recipes.client_moment_features()])


def client_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's exact distinct counts of twelve columns for each transaction."""
    features = [
        recipes.CLIENT,
        Feature(SECONDS, month_index, recipes.MONTH, flag="back"),
        Feature(AMOUNT, cents, "cents", flag="back"),
        *recipes.client_distinct_count_features(),
    ]
    raw_columns = [name for name in recipes.CLIENT_DISTINCT_COLUMNS if name in MERGED]
    # The input is scanned several times. Materialize it so the identity join runs only once.
    return build_features(
        materialize(
            read_merged(spark, data_dir, *CLIENT_SOURCE_COLUMNS, AMOUNT, *raw_columns)
        ),
        features,
    )


def group_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each amount within its card group."""
    features = [Feature((AMOUNT, "card1"), Standardize(), "amount_z")]
    return build_features(read_transactions(spark, data_dir, AMOUNT, "card1"), features)


def group_self_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and relative frequency of each transaction's product and amount bucket within its card group."""
    features = [Feature((AMOUNT, SPLIT), EqualCountBucket(), "bucket", flag="back")]
    for prefix, column in (("product", "productcd"), ("rank", "bucket")):
        features.append(Feature((column, "card1"), Frequency(), f"{prefix}_count"))
        features.append(
            Feature((column, "card1"), Frequency(normalize=True), f"{prefix}_share")
        )
    return build_features(
        read_transactions(spark, data_dir, AMOUNT, "productcd", "card1"), features
    )
