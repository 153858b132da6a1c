"""Example jobs that show how to write custom operators using only the public API."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, split, struct, when, zeroifnull

from riskloom.features import (
    Encoder,
    Feature,
    Frequency,
    GroupStat,
    GroupSummary,
    build_features,
    each,
)
from riskloom.features.encoders import train_label_sql
from riskloom.functions.keys import combine
from riskloom.functions.missing import fill_nulls, is_filled
from riskloom.operators.groups import GroupStatistics
from riskloom.operators.lookup import left_join_null_safe
from riskloom.operators.order_statistics import median
from riskloom.schema import AMOUNT, LABEL
from riskloom.sources.tables import read_transactions
from riskloom.storage import checkpoint


def _split_domain(text: Column) -> tuple[Column, Column]:
    parts = split(text, r"\.", 2)
    return get(parts, 0), get(parts, 1)


EXAMPLE_DESCRIPTORS = (
    Feature("p_emaildomain", _split_domain, ("mail_name", "mail_zone"), flag="both"),
    Feature(AMOUNT, F.abs, flag="back"),
    Feature(AMOUNT, floor, "amount_whole", cast="bigint"),
    Feature("dist1", fill_nulls(-1)),
    Feature("dist1", is_filled, "has_dist"),
    Feature(("card1", "mail_zone"), [combine, Frequency()], "zone_count", flag="both"),
    Feature(("zone_count", "productcd"), GroupStat("mean"), "mean_count"),
    Feature("card1", Frequency(), flag="both"),
    Feature((AMOUNT, "card1"), GroupStat(F.max), "max_amount"),
)


@dataclass(frozen=True)
class SmoothedTargetMean(Encoder):
    """Target mean encoder fitted on train and smoothed toward the global mean with a weight of `prior_rows` rows."""

    prior_rows: float = 20

    def also_reads(self) -> Sequence[str]:
        return [LABEL]

    def encode(self, groups: GroupStatistics, value: str) -> Column:
        n_positive = zeroifnull(groups.aggregate([value], f"sum({train_label_sql()})"))
        n_labelled = zeroifnull(
            groups.aggregate([value], f"count({train_label_sql()})")
        )
        global_mean = groups.aggregate([], f"avg({train_label_sql()})")
        return when(
            col(value).isNotNull(),
            (n_positive + self.prior_rows * global_mean)
            / (n_labelled + self.prior_rows),
        )


def _median_and_mad(counts: DataFrame) -> DataFrame:
    """Compute the median and the median absolute deviation (MAD) per key."""
    counts = checkpoint(counts)
    with_median_df = left_join_null_safe(
        counts, median(counts).withColumnRenamed("result", "median"), "key", ["value"]
    )
    deviations_df = with_median_df.groupBy(
        struct("key", "median").alias("key"),
        F.abs(col("value") - col("median")).alias("value"),
    ).agg(F.sum("n_rows").alias("n_rows"))
    return median(deviations_df).select("key.*", col("result").alias("spread"))


MEDIAN_AND_MAD = GroupSummary(_median_and_mad, ("median", "spread"))


def descriptor_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[Feature] = EXAMPLE_DESCRIPTORS,
) -> DataFrame:
    """Apply feature descriptors to both splits. The defaults demonstrate chaining, multiple outputs and write-back."""
    return build_features(read_transactions(spark, data_dir), features)


def custom_fitted_encoder(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Encode card, email domain and the card-region pair with `encoder`, by default a smoothed target mean."""
    encoder = encoder or SmoothedTargetMean()
    features = [
        *each(["card1", "p_emaildomain"], encoder, "{}_rate"),
        Feature(("card1", "addr1"), [combine, encoder], "card1_addr1_rate"),
    ]
    df = read_transactions(
        spark, data_dir, "card1", "addr1", "p_emaildomain", *encoder.also_reads()
    )
    return build_features(df, features)


def custom_group_aggregate(
    spark: SparkSession,
    data_dir: str,
    aggregate: str | Encoder = MEDIAN_AND_MAD,
    output_columns: str | Sequence[str] = ("amount_median", "amount_mad"),
) -> DataFrame:
    """Return a per-card amount aggregate for each transaction, by default the median and median absolute deviation.

    `aggregate` is either the name of a `GroupStat` or a custom encoder.
    """
    features = [
        Feature(
            (AMOUNT, "card1"),
            GroupStat(aggregate) if isinstance(aggregate, str) else aggregate,
            output_columns,
        )
    ]
    return build_features(read_transactions(spark, data_dir, AMOUNT, "card1"), features)
