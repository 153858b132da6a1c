"""Streaming jobs that process all available data in the stored tables and then stop.

Tables are streamed in place. Rerun a job with the same `output_dir` to process newly added files incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.features import (
    Feature,
    FittedFeatures,
    Frequency,
    GroupStat,
    LabelCode,
    TargetMean,
    fit_features,
)
from riskloom.functions.clock import hour_of_day
from riskloom.functions.keys import combine
from riskloom.models.cross_validation import cross_validate
from riskloom.models.ensemble import FoldModels
from riskloom.models.inputs import ModelInput
from riskloom.plans.feature_sets import FILL_MARKER
from riskloom.plans.training import SHUFFLED_FILLED, Settings, shuffled_fold_assign
from riskloom.schema import (
    AMOUNT,
    ID,
    LABEL,
    SECONDS,
    SPLIT,
    TRAIN,
    TRANSACTION,
    numeric_columns,
)
from riskloom.sources.tables import read_table
from riskloom.storage import new_scratch_path
from riskloom.streaming.counts import RunningCounts
from riskloom.streaming.feeds import MAX_BATCH_BYTES, run_available_now, stream_table
from riskloom.streaming.identity_merge import IdentityMerge
from riskloom.streaming.monitoring import DailyCompletenessMonitor
from riskloom.streaming.serving import StreamEncoder, StreamScorer

COUNTED_COLUMNS = (
    "productcd",
    "card1",
    "card4",
    "card6",
    "p_emaildomain",
    "r_emaildomain",
)

STREAM_FEATURES = (
    Feature(SECONDS, hour_of_day, "transactiondt_hour"),
    Feature("productcd", TargetMean(), "productcd_target"),
    Feature("p_emaildomain", LabelCode(), "p_emaildomain_code"),
    Feature("card1", Frequency(), "card1_count"),
    Feature((AMOUNT, "card1"), GroupStat("mean"), "card1_amount_mean"),
    Feature(("card1", "addr1"), [combine, Frequency()], "card1_addr1_count"),
)


def stream_identity_merge(
    spark: SparkSession,
    data_dir: str,
    batch_bytes: int = MAX_BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream both raw feeds and left join each transaction line to its earliest identity line within 24 hours."""
    job_dir = output_dir or new_scratch_path(spark, "stream")
    merge = IdentityMerge(spark, job_dir)
    feeds = ("transaction_lines", "identity_lines")
    run_available_now(
        merge.writer(
            *(
                stream_table(spark, data_dir, name, batch_bytes=batch_bytes)
                for name in feeds
            )
        )
    )
    merge.flush()
    return merge.merged()


def stream_daily_nonnull(
    spark: SparkSession,
    data_dir: str,
    column: str = "d9",
    output_dir: str | None = None,
) -> DataFrame:
    """For each payment date, count lines over 24 hours late and compute the non-null rate of `column` in the rest."""
    monitor = DailyCompletenessMonitor(
        spark, output_dir or new_scratch_path(spark, "stream"), column
    )
    run_available_now(
        monitor.writer(stream_table(spark, data_dir, "transaction_lines"))
    )
    return monitor.days()


def stream_value_counts(
    spark: SparkSession,
    data_dir: str,
    transactions: DataFrame | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Initialize value counts for `COUNTED_COLUMNS` from train and update them by streaming test or `transactions`."""
    job_dir = output_dir or new_scratch_path(spark, "stream")
    counts = RunningCounts(spark, job_dir, COUNTED_COLUMNS)
    counts.start_from(
        read_table(spark, data_dir, "train_transaction", *COUNTED_COLUMNS)
    )
    if transactions is None:
        transactions = stream_table(
            spark,
            data_dir,
            "test_transaction",
            *COUNTED_COLUMNS,
            batch_bytes=batch_bytes,
        )
    run_available_now(counts.writer(transactions))
    return counts.counts()


def stream_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save encoders and card statistics on the train split, then apply them to the test stream."""
    job_dir = output_dir or new_scratch_path(spark, "stream")
    input_cols = {name for feature in STREAM_FEATURES for name in feature.sources}
    if not FittedFeatures.is_saved(spark, f"{job_dir}/encoders"):
        train_df = read_table(
            spark, data_dir, "train_transaction", LABEL, *input_cols
        ).withColumn(SPLIT, lit(TRAIN))
        fit_features(train_df, STREAM_FEATURES).save(spark, f"{job_dir}/encoders")

    encoder = StreamEncoder(
        spark,
        job_dir,
        FittedFeatures.load(spark, f"{job_dir}/encoders", STREAM_FEATURES),
    )
    run_available_now(
        encoder.writer(stream_table(spark, data_dir, "test_transaction", *input_cols))
    )
    return encoder.features()


def stream_score(
    spark: SparkSession,
    data_dir: str,
    max_trees: int | None = None,
    settings: Settings | None = None,
    n_folds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save fold models on the raw numeric columns, then load them to score streamed transaction lines."""
    job_dir = output_dir or new_scratch_path(spark, "stream")
    if not FoldModels.is_saved(spark, f"{job_dir}/models"):
        inputs = ModelInput(
            numeric_columns(TRANSACTION, ID, LABEL, SECONDS), FILL_MARKER
        )
        run = SHUFFLED_FILLED.adjusted(spark, max_trees, settings, n_folds)
        folds = shuffled_fold_assign(spark, data_dir, run.n_folds)
        cv_result = cross_validate(
            read_table(spark, data_dir, "train_transaction"),
            folds,
            inputs,
            run.boosting,
        )
        cv_result.models.save(spark, f"{job_dir}/models")

    scorer = StreamScorer(spark, job_dir, FoldModels.load(spark, f"{job_dir}/models"))
    run_available_now(scorer.writer(stream_table(spark, data_dir, "transaction_lines")))
    return scorer.scores()
