"""Row-level features derived from a single transaction and, in some cases, a few table-level statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features import (
    EqualCountBucket,
    Feature,
    LumpRare,
    build_features,
    recipes,
)
from riskloom.functions import amounts, clock, devices
from riskloom.functions.missing import label_or_placeholder
from riskloom.operators.frames import union_splits
from riskloom.operators.numeric import null_count, to_double_array
from riskloom.schema import (
    AMOUNT,
    ID,
    LABEL,
    MERGED,
    ROW_KEY,
    SECONDS,
    SPLIT,
    SPLITS,
    numeric_columns,
)
from riskloom.sources.tables import (
    read_merged,
    read_transactions,
    table_path,
    with_identity,
)
from riskloom.storage import new_scratch_path, materialize, write_json


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logarithm, fractional part, thousandths and number of decimal places of each amount."""
    features = [
        Feature(AMOUNT, amounts.log_amount, "transactionamt_log"),
        Feature(AMOUNT, amounts.cents, "cents"),
        Feature(AMOUNT, amounts.thousandths, "transactionamt_decimal"),
        Feature(AMOUNT, amounts.printed_precision, "transactionamt_precision"),
    ]
    return build_features(read_transactions(spark, data_dir, AMOUNT), features)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the timestamp, day, hour, weekday and month of each transaction."""
    features = [
        Feature(SECONDS, clock.event_time, "event_time"),
        Feature(SECONDS, clock.unix_seconds, "unix_ts"),
        Feature(SECONDS, clock.day_number, "day_no"),
        Feature(SECONDS, clock.hour_of_day, "transactiondt_hour"),
        Feature(SECONDS, clock.day_of_week, "transactiondt_day_week"),
        Feature(SECONDS, clock.month_index, recipes.MONTH),
    ]
    return build_features(read_transactions(spark, data_dir, SECONDS), features)


def identity_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction's device, operating system, browser and screen strings into separate columns."""
    features = [
        Feature("had_id"),
        Feature("deviceinfo", devices.device_parts, ("device_head", "device_version")),
        Feature("id_30", devices.system_parts, ("os_id_30", "version_id_30")),
        Feature(
            "id_31",
            devices.browser_parts,
            ("browser_type", "browser_ver", "browser_for"),
        ),
        Feature("id_33", devices.screen_size, ("screen_width", "screen_height")),
    ]
    return build_features(
        read_merged(spark, data_dir, "deviceinfo", "id_30", "id_31", "id_33"), features
    )


def device_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each transaction's device manufacturer, plus a variant that groups each split's rare values as "Others"."""
    features = [
        Feature("deviceinfo", devices.device_maker, "family", flag="both"),
        Feature("family", LumpRare(scope="split"), "device_name"),
    ]
    return build_features(read_merged(spark, data_dir, "deviceinfo"), features)


def map_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the flag and categorical columns using fixed numeric mappings."""
    return build_features(
        read_merged(spark, data_dir, *recipes.FIXED_CODES),
        recipes.fixed_code_features(recipes.FIXED_CODES),
    )


def amount_rank_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each amount to one of eight quantile buckets within its split, using exact thresholds."""
    features = [
        Feature(AMOUNT),
        Feature((AMOUNT, SPLIT), EqualCountBucket(), "transactionamt_rank"),
    ]
    return build_features(read_transactions(spark, data_dir, AMOUNT), features)


def shift_min_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift merged numeric features (except amount and time) to a minimum of 0 across both splits and fill nulls with -1."""
    columns = numeric_columns(MERGED, ID, LABEL, SECONDS, AMOUNT)
    return recipes.shifted(read_merged(spark, data_dir, *columns).drop("had_id"))


def model_matrix_fill(
    spark: SparkSession,
    data_dir: str,
    fill_value: float = -999,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one numeric feature array per transaction, partitioned by split, and save the feature names as JSON.

    Columns are selected by their types in the Parquet schema. Raises an error if a train column is missing from test.
    """

    def read_numeric_columns(table: str) -> DataFrame:
        train_df, test_df = (
            spark.read.parquet(table_path(data_dir, f"{split}_{table}"))
            for split in SPLITS
        )
        dtypes = dict(train_df.dtypes)
        return union_splits(
            train_df.drop(*dtypes.keys() - numeric_columns(dtypes, SECONDS)), test_df
        )

    output_dir = output_dir or new_scratch_path(spark, "matrix")
    merged_df = with_identity(
        read_numeric_columns("transaction"), read_numeric_columns("identity")
    )
    feature_names = numeric_columns(dict(merged_df.dtypes), ID, LABEL)
    matrix_df = merged_df.select(
        *ROW_KEY,
        label_or_placeholder(col(SPLIT), col(LABEL)).alias("label"),
        to_double_array(feature_names, fill_value).alias("features"),
        null_count(feature_names).alias("n_missing"),
    )
    materialized_df = materialize(matrix_df, f"{output_dir}/matrix", [SPLIT])
    write_json(spark, f"{output_dir}/feature_names.json", feature_names)
    return materialized_df
