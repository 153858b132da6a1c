"""Validate, parse and deduplicate raw CSV lines, and audit their source files.

A line's `status` is the first of these that applies:

bad_shape   the line is not a well-formed CSV record with the schema's number of fields
bad_key     the first field (the ID) is not a 64-bit integer
bad_number  another numeric field is neither empty nor a finite number of its declared type
ok
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from riskloom.operators.frames import union_all
from riskloom.schema import ID, quoted
from riskloom.storage import checkpoint

LINE_KEY = ("file_name", "line_no")
ARRIVAL_ORDER = ("received_at", *LINE_KEY)
STATUSES = ("ok", "bad_shape", "bad_key", "bad_number")

# All quantifiers are possessive, so a line of any length is validated in one pass without backtracking.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_INTEGER = r"[-+]?+[0-9]++"
_DECIMAL = r"[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+"
_FIELD_OF_TYPE = {
    "string": _FIELD,
    "bigint": f'(?:{_INTEGER}|"(?:{_INTEGER})?+")?+',
    "double": f'(?:{_DECIMAL}|"(?:{_DECIMAL})?+")?+',
}
# Overflow is only possible if a line has at least 19 consecutive digits or an exponent of at least 3 digits.
_MAY_OVERFLOW = r"[0-9]{19}|[eE]\+?[0-9]{3}"


def with_status(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Drop header lines and add a validation `status` column. Supports batch and streaming DataFrames."""
    return lines.where("line_no > 1").withColumn("status", _status(schema))


def parse_lines(
    lines: DataFrame,
    schema: Mapping[str, str],
    columns: Sequence[str] | None = None,
    keep_broken: bool = False,
) -> DataFrame:
    """Parse non-header lines into a `status` and typed columns, which are null unless the status is 'ok'.

    If `keep_broken` is set, invalid lines retain their `raw_line`.
    """
    is_valid = col("status") == "ok"
    tokenized_df = with_status(lines, schema).withColumns(
        {
            "_fields": when(is_valid, _fields()),
            "raw_line": when(~is_valid, col("raw_line")),
        }
    )
    return _cast_fields(
        tokenized_df if keep_broken else tokenized_df.drop("raw_line"), schema, columns
    )


def parse_valid_lines(
    lines: DataFrame, schema: Mapping[str, str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse lines with status 'ok' into typed columns and drop the rest."""
    n_fields = max(map(list(schema).index, columns or schema)) + 1
    valid_df = with_status(lines, schema).where("status = 'ok'")
    return _cast_fields(
        valid_df.withColumn("_fields", _fields(n_fields)).drop("status", "raw_line"),
        schema,
        columns,
    )


def deduplicate_lines(
    lines: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Remove duplicate lines caused by restarted transfers.

    Streaming deduplication keeps every line's key in state. Set `watermark_delay` (e.g. '7 days') to evict older keys,
    provided the feed guarantees that no line lags further than that behind the latest `received_at`.
    """
    if not lines.isStreaming:
        return lines.distinct()

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(~batch.select(list(LINE_KEY)).to_pandas().duplicated())
            )

    # Streaming queries do not deduplicate before the shuffle, so a heavily duplicated line would overload one task.
    lines = lines.mapInArrow(deduplicate_batches, lines.schema)
    if watermark_delay is None:
        return lines.dropDuplicates(list(LINE_KEY))
    df = lines.withColumn("_arrival", col("received_at").cast("timestamp"))
    return (
        df.withWatermark("_arrival", watermark_delay)
        .dropDuplicatesWithinWatermark(list(LINE_KEY))
        .drop("_arrival")
    )


def audit_files(feeds: Mapping[str, tuple[DataFrame, Mapping[str, str]]]) -> DataFrame:
    """Report header validity, line counts by status, and duplicate ID counts for each feed and file.

    `feeds` maps each feed name to its lines and schema. Validation runs map-side, so only the results are shuffled.
    """
    status_df = union_all(
        lines.select(
            lit(feed).alias("feed"),
            *ARRIVAL_ORDER,
            _key().alias(ID),
            when(col("line_no") > 1, _status(schema)).alias("status"),
            ((col("line_no") == 1) & (col("raw_line") == ",".join(schema))).alias(
                "is_fitting_header"
            ),
        )
        for feed, (lines, schema) in feeds.items()
    )
    status_df = checkpoint(
        status_df.groupBy(*status_df.columns).agg(count("*").alias("copies"))
    )

    # Every valid line except the earliest for each ID counts as a duplicate.
    first_arrivals = (
        status_df.where("status = 'ok'")
        .groupBy("feed", ID)
        .agg(
            F.min(struct(*ARRIVAL_ORDER))["file_name"].alias("file_name"),
            lit(True).alias("is_first"),
        )
    )
    return (
        union_all([status_df, first_arrivals])
        .groupBy("feed", "file_name")
        .agg(
            bool_or("is_fitting_header").alias("header_ok"),
            F.sum("copies").alias("n_rows"),
            count("status").alias("n_lines"),
            *[
                count_if(col("status") == status).alias(f"n_{status}")
                for status in STATUSES
            ],
            (count_if(col("status") == "ok") - count("is_first")).alias(
                "n_seen_before"
            ),
        )
    )


def _status(schema: Mapping[str, str]) -> Column:
    line = col("raw_line")
    dtypes = list(schema.values())
    values_regex = "".join(
        f"(?:,{_FIELD_OF_TYPE[dtype]}){{{len(list(run))}}}+"
        for dtype, run in groupby(dtypes[1:])
    )
    has_valid_types = line.rlike(rf"\A{_FIELD_OF_TYPE['bigint']}{values_regex}\z")
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{len(dtypes) - 1}}}+\z")
    has_overflow = line.rlike(_MAY_OVERFLOW) & _has_overflow(dtypes)
    return (
        when(has_valid_types & _key().isNotNull() & ~has_overflow, "ok")
        .when(~is_well_formed, "bad_shape")
        .when(_key().isNull(), "bad_key")
        .otherwise("bad_number")
    )


def _key() -> Column:
    return regexp_extract("raw_line", rf'\A("?)({_INTEGER})\1(?:,|\z)', 2).try_cast(
        "bigint"
    )


def _has_overflow(dtypes: Sequence[str]) -> Column:
    def is_out_of_range(field: Column, dtype: Column) -> Column:
        bigint_overflow = (
            (dtype == "bigint") & (field != "") & field.try_cast("bigint").isNull()
        )
        return bigint_overflow | (
            (dtype == "double") & (F.abs(field.try_cast("double")) == float("inf"))
        )

    overflow_flags = zip_with(
        _fields(), split(lit(",".join(dtypes)), ","), is_out_of_range
    )
    return coalesce(array_contains(overflow_flags, True), lit(False))


def _fields(n_fields: int | None = None) -> Column:
    """Split a well-formed line into unquoted fields. Fields after the first `n_fields` may be left unsplit."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    line = col("raw_line")
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    split_fields = split(line, ",", -1 if n_fields is None else n_fields + 1)
    return when(line.contains('"'), transform(regex_fields, unquote)).otherwise(
        split_fields
    )


def _cast_fields(
    lines: DataFrame, schema: Mapping[str, str], columns: Sequence[str] | None
) -> DataFrame:
    """Replace the `_fields` array with one typed column per selected field."""
    cast_exprs = [
        f"cast(nullif(_fields[{index}], '') AS {dtype}) AS {quoted(name)}"
        for index, (name, dtype) in enumerate(schema.items())
        if columns is None or name in columns
    ]
    return lines.selectExpr("* EXCEPT (_fields)", *cast_exprs)
