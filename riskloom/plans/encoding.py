"""Categorical encoding jobs: label, frequency and target encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import (
    Feature,
    FittedFeatures,
    Frequency,
    LabelCode,
    LumpRare,
    OutOfFoldTargetMean,
    TargetMean,
    build_features,
    each,
    fit_features,
    recipes,
)
from riskloom.functions.clock import month_index
from riskloom.functions.keys import CLIENT_SOURCE_COLUMNS, client_key
from riskloom.operators.sketches import with_estimated_counts
from riskloom.schema import ID, LABEL, ROW_KEY, SECONDS, TEST, TEXT_COLUMNS, TRAIN
from riskloom.sources.tables import read_merged, read_merged_split, read_transactions
from riskloom.storage import checkpoint, new_scratch_path, materialize

FREQUENCY_COLUMNS = (
    "card1",
    "card2",
    "card3",
    "addr1",
    "p_emaildomain",
    "id_31",
    "deviceinfo",
)
LONG_TAIL_COLUMNS = (
    "p_emaildomain",
    "r_emaildomain",
    "id_30",
    "id_31",
    "id_33",
    "deviceinfo",
)
TARGET_ENCODED_COLUMNS = ("productcd", "card1", "addr1", "p_emaildomain", "deviceinfo")
SAVED_ENCODER_COLUMNS = ("card1", "p_emaildomain", "id_31", "deviceinfo")

_PAIR_COLUMNS = sorted({name for pair in recipes.COLUMN_PAIRS for name in pair})


def label_encode(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = tuple(TEXT_COLUMNS)
) -> DataFrame:
    """Label-encode string columns with dense codes in order of first appearance, shared across both splits."""
    # Fit and transform each read the input. Materialize it so that the identity join runs only once.
    return build_features(
        materialize(read_merged(spark, data_dir, *columns)), each(columns, LabelCode())
    )


def card_key_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the composite card keys and the client key, whose cardinality is close to the row count."""
    features = [
        *recipes.combined_card_keys(),
        *each(recipes.COMBINED_CARD_KEYS, LabelCode()),
        Feature(CLIENT_SOURCE_COLUMNS, [client_key, LabelCode()], "client_code"),
    ]
    return build_features(
        read_transactions(spark, data_dir, *CLIENT_SOURCE_COLUMNS, "p_emaildomain"),
        features,
    )


def frequency_encode(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = FREQUENCY_COLUMNS
) -> DataFrame:
    """Frequency-encode card, address, email and device columns as count, relative frequency and train-only count."""
    encoders = {
        "count": Frequency(),
        "share": Frequency(normalize=True),
        "train_count": Frequency(scope="train"),
    }
    features = [
        Feature(name, encoder, f"{name}_{suffix}")
        for name in columns
        for suffix, encoder in encoders.items()
    ]
    return build_features(read_merged(spark, data_dir, *columns), features)


def rare_value_lump(
    spark: SparkSession, data_dir: str, min_rows: int = 200
) -> DataFrame:
    """Replace rare categories in the long-tailed string columns with 'Others', consistently across both splits."""
    return build_features(
        read_merged(spark, data_dir, *LONG_TAIL_COLUMNS),
        each(LONG_TAIL_COLUMNS, LumpRare(min_rows)),
    )


def target_mean_encode(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = TARGET_ENCODED_COLUMNS
) -> DataFrame:
    """Target-encode categorical columns in both splits using means fitted on train."""
    return build_features(
        read_merged(spark, data_dir, LABEL, *columns),
        each(columns, TargetMean(), "{}_target"),
    )


def pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode ten column pairs by counting the transactions with each combination of values."""
    return build_features(
        read_merged(spark, data_dir, *_PAIR_COLUMNS),
        recipes.pair_features(Frequency(), "count"),
    )


def approx_pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upper bounds on the ten pair counts with a fixed-size count-min sketch, avoiding a shuffle per pair."""
    pairs = {f"{'__'.join(pair)}_count": pair for pair in recipes.COLUMN_PAIRS}
    return with_estimated_counts(
        read_merged(spark, data_dir, *_PAIR_COLUMNS), pairs
    ).select(*ROW_KEY, *pairs)


def pair_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode ten column pairs using means fitted on train."""
    df = read_merged(spark, data_dir, LABEL, *_PAIR_COLUMNS)
    # Fit and transform each read the input. Checkpoint it so that the identity join runs only once.
    # Reading it back from Parquet would give each task several times as many rows, with all their pairs in memory.
    return build_features(
        checkpoint(df), recipes.pair_features(TargetMean(), "target"), is_stored=True
    )


def out_of_month_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode card, email domain and client out of fold, excluding labels from each train row's own month."""
    keys = ("card1", "p_emaildomain", "client")
    features = [
        Feature(SECONDS, month_index, "month", flag="back"),
        Feature(CLIENT_SOURCE_COLUMNS, client_key, "client", flag="back"),
        *[
            Feature((key, "month"), OutOfFoldTargetMean(), f"{key}_target")
            for key in keys
        ],
    ]
    return build_features(
        read_transactions(
            spark, data_dir, LABEL, *CLIENT_SOURCE_COLUMNS, "p_emaildomain"
        ),
        features,
    )


def saved_encoders_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit label, frequency and target encoders on train, save them, then reload them to transform test."""
    encoders = {"code": LabelCode(), "count": Frequency(), "target": TargetMean()}
    features = [
        Feature(name, encoder, f"{name}_{suffix}")
        for name in SAVED_ENCODER_COLUMNS
        for suffix, encoder in encoders.items()
    ]
    path = f"{output_dir or new_scratch_path(spark, 'encoders')}/encoders"
    fit_features(
        read_merged_split(spark, data_dir, TRAIN, LABEL, *SAVED_ENCODER_COLUMNS),
        features,
    ).save(spark, path)

    test_df = read_merged_split(spark, data_dir, TEST, *SAVED_ENCODER_COLUMNS)
    return FittedFeatures.load(spark, path, features).transform(test_df, row_key=[ID])
