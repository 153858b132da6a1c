"""Read and write CSV files with a header row. Empty fields are null, and embedded quotes are escaped by doubling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.schema import ID, LABEL, to_ddl, quoted

DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, path: str, schema: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema, converting NaN to null. Fail on a header mismatch or malformed record.

    `multiline` allows line breaks in quoted fields, but prevents Spark from splitting a file across tasks.
    """
    reader = spark.read.options(
        **DIALECT, mode="FAILFAST", enforceSchema=False, multiLine=multiline
    )
    return reader.csv(path, to_ddl(schema)).selectExpr(
        *[
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype == "double"
                else quoted(name)
            )
            for name, dtype in schema.items()
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory with one CSV file per partition."""
    df.write.options(**DIALECT, emptyValue="").csv(path)


def write_submission(scores: DataFrame, path: str, score_col: str = "score") -> None:
    """Write one probability per transaction with the header `transactionid,isfraud`."""
    write_csv(scores.select(ID, col(score_col).alias(LABEL)), path)
