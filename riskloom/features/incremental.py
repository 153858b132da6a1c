"""Persisted encoders that are updated incrementally, without rescanning earlier transactions.

Both updates are idempotent: re-running an applied step is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from riskloom.functions.keys import CLIENT_SOURCE_COLUMNS, client_uid
from riskloom.operators.running import with_row_number
from riskloom.schema import AMOUNT, ID
from riskloom.sources.steps import MergeableTable, StepTable

CLIENT_STATS_SOURCE_COLUMNS = (*CLIENT_SOURCE_COLUMNS, AMOUNT, "p_emaildomain")

_DICTIONARY_KEY = ["column_name", "text_value"]
_DICTIONARY_SCHEMA = "column_name string, text_value string, code bigint, added_in int"


def get_first_seen_ids(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns and return the `first_id` per `group_by` key, `column_name` and non-null `text_value`."""
    unpivoted_df = df.unpivot([ID, *group_by], list(columns), *_DICTIONARY_KEY).dropna(
        subset=_DICTIONARY_KEY
    )
    return unpivoted_df.groupBy(*group_by, *_DICTIONARY_KEY).agg(
        F.min(ID).alias("first_id")
    )


def extend_dictionary(
    dictionary: StepTable, step: str, values_df: DataFrame, added_in: int | None = None
) -> None:
    """Assign the next available codes to new values from `get_first_seen_ids`, ordered by `first_id`.

    Each step appends only its new entries, so codes already used by a model are never rewritten.
    """
    completed_steps = dictionary.steps()
    if step in completed_steps:
        return
    if completed_steps:
        existing_df = dictionary.read(schema=_DICTIONARY_SCHEMA)
        # Small enough to broadcast: one row per string column.
        offsets_df = broadcast(
            existing_df.groupBy("column_name").agg(count("*").alias("taken"))
        )
        values_df = values_df.join(existing_df, _DICTIONARY_KEY, "left_anti").join(
            offsets_df, "column_name", "left"
        )
    else:
        values_df = values_df.withColumn("taken", lit(0))
    ranked_df = with_row_number(values_df, ["column_name"], ["first_id"], "place")
    code = zeroifnull("taken") + col("place")
    dictionary.write(
        step,
        ranked_df.select(
            *_DICTIONARY_KEY,
            code.alias("code"),
            lit(added_in).cast("int").alias("added_in"),
        ),
    )


def get_client_state_table(
    table: StepTable, compaction_interval: int
) -> MergeableTable:
    """Return the client state table: one row of moments per client (null `domain`), plus one per email domain used.

    Storing domains as rows keeps the distinct count exact at any cardinality.
    """
    return MergeableTable(table, _merge_moments, compaction_interval)


def merge_client_stats(
    state: MergeableTable, step: str, transactions: DataFrame
) -> None:
    """Merge new transactions into the client statistics. Only the affected clients are shuffled and written.

    `n` counts the non-null amounts, and `squares` is their sum of squared deviations from `mean`. Constant amounts are
    detected by comparing min and max, so their standard deviation stays exactly 0.
    """
    uid = client_uid(*map(col, CLIENT_SOURCE_COLUMNS)).alias("uid")
    stack_expr = expr(
        f"stack(2, true, {AMOUNT}, NULL, false, NULL, p_emaildomain) AS (is_payment, amount, domain)"
    )
    stacked_df = transactions.select(uid, AMOUNT, "p_emaildomain").select(
        "uid", stack_expr
    )
    moments_sql = """struct(
        count(amount) AS n,
        if(min(amount) < max(amount), avg(amount), min(amount)) AS mean,
        if(min(amount) < max(amount), var_pop(amount) * count(amount), 0) AS squares)"""
    grouped = stacked_df.filter("is_payment OR domain IS NOT NULL").groupBy(
        "uid", "domain"
    )
    state.add(
        step,
        grouped.agg(
            count_if("is_payment").alias("n_rows"), expr(moments_sql).alias("amounts")
        ),
    )


def read_client_stats(state: MergeableTable) -> DataFrame:
    """Return each client's transaction count, amount mean and standard deviation, and distinct email domain count."""
    return (
        _merge_moments(state.pieces())
        .groupBy("uid")
        .agg(
            F.max("n_rows").alias("n_rows"),
            F.max("amounts.mean").alias("amount_mean"),
            F.max(
                expr("if(amounts.n > 1, sqrt(amounts.squares / (amounts.n - 1)), NULL)")
            ).alias("amount_std"),
            count("domain").alias("n_domains"),
        )
    )


def _merge_moments(pieces: DataFrame) -> DataFrame:
    """Merge the few partial aggregates per client and domain into one row, following Chan, Golub and LeVeque (1979)."""

    def merge_pair(acc: Column, partial: Column) -> Column:
        delta = partial["mean"] - acc["mean"]
        weight = try_divide(partial["n"], acc["n"] + partial["n"])
        return struct(
            (acc["n"] + partial["n"]).alias("n"),
            coalesce(acc["mean"] + delta * weight, acc["mean"], partial["mean"]).alias(
                "mean"
            ),
            (
                acc["squares"]
                + partial["squares"]
                + zeroifnull(delta * delta * acc["n"] * weight)
            ).alias("squares"),
        )

    moments = aggregate(
        collect_list("amounts"),
        expr("struct(0L n, double(NULL) mean, 0D squares)"),
        merge_pair,
    )
    return pieces.groupBy("uid", "domain").agg(
        F.sum("n_rows").alias("n_rows"), moments.alias("amounts")
    )
