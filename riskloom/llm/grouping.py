"""Join and ranking utilities for heavily skewed keys."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from riskloom.operators.running import with_row_number
from riskloom.session import rows_per_task, num_shuffle_partitions
from riskloom.storage import checkpoint_with_count, checkpoint_with_metrics

SEED = 42

# Keys with fewer rows than this are not worth salting.
_MIN_ROWS_PER_SALT = 64


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count_column: str,
    total_rows: int,
    salt_by: str,
) -> DataFrame:
    """Inner-join a lookup table with one row per key, salting each hot key across as many tasks as it needs.

    The lookup's `count_column` holds how many of the `total_rows` have each key. A key is hot if it exceeds a quarter
    of a task's rows. Only the list of hot keys is broadcast, and it has fewer than four entries per task.
    """
    rows_per_salt = _rows_per_salt(rows, total_rows)
    n_salts = greatest(ceil(col(count_column) / rows_per_salt), lit(1))
    hot_keys = lookup.filter(col(count_column) > rows_per_salt).select(
        key, n_salts.alias("_salts")
    )
    salt = pmod(xxhash64(salt_by), coalesce("_salts", lit(1)))
    salted = rows.join(broadcast(hot_keys), key, "left").withColumn("_salt", salt)
    replicated = lookup.withColumn("_salt", _explode_salts(n_salts))
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt", "_salts")


def deduplicate_by_id(
    rows: DataFrame, id_column: str, *order_by: Column | str
) -> DataFrame:
    """Keep the first row for each id according to `order_by`. Rows with a null id are dropped."""
    row_number = F.row_number().over(Window.partitionBy(id_column).orderBy(*order_by))
    tmp = f"_place_{uuid.uuid4().hex}"
    return (
        rows.filter(col(id_column).isNotNull())
        .withColumn(tmp, row_number)
        .filter(col(tmp) == 1)
        .drop(tmp)
    )


def add_unique_row_ids(rows: DataFrame, id_column: str) -> tuple[DataFrame, int]:
    """Add a unique id to each row and return the rows and their count. Checkpointing keeps ids stable on retries."""
    return checkpoint_with_count(
        rows.withColumn(id_column, monotonically_increasing_id())
    )


def seeded_sample(
    rows: DataFrame, size: int, n_rows: int, seed: int = SEED
) -> DataFrame:
    """Sample up to `size` distinct rows by hash from about `n_rows`. Pre-filtering keeps the shuffle small."""
    uniform = pmod(xxhash64(lit(seed), *rows.columns), lit(2**53)) / 2**53
    return (
        rows.filter(uniform * n_rows < 2 * size + 100)
        .distinct()
        .orderBy(uniform)
        .limit(size)
    )


def seeded_sort_key(identity: Sequence[Column | str], seed: int = SEED) -> Column:
    """Return the pseudorandom sort key used by `SeededOrder`."""
    return xxhash64(lit(seed), *identity)


class SeededOrder:
    """Pseudorandom ordering of the rows in each group, determined only by the seed and the `identity` columns.

    No task processes an entire hot group. Its sort key range is split into one bucket per task needed, and a row's
    rank is its position in its bucket plus the row count of the preceding buckets. A group can be hot by row count or
    by `bulk`, the column holding each row's size. The `by` columns must not be null; a struct with null fields is fine.

    Rows with the same identity share a sort key and are ranked consecutively in arbitrary order. If there are too many
    for one task, all rows get unique ids and are ranked in sorted ranges instead, which costs an extra shuffle.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        identity: Sequence[str],
        seed: int = SEED,
        bulk: str | None = None,
    ) -> None:
        self._by = list(by)
        self._identity = list(identity)
        self._slot_bits = (4 * num_shuffle_partitions(rows.sparkSession)).bit_length()
        keyed = rows.withColumn("_draw", seeded_sort_key(identity, seed))
        self._rows = keyed.withColumn(
            "_slot",
            shiftright("_draw", 64 - self._slot_bits) + 2 ** (self._slot_bits - 1),
        )
        slots = self._rows.groupBy(*by, "_slot")
        slots = slots.agg(
            count("*").alias("n_rows"), F.sum(bulk or lit(1)).alias("bulk")
        )
        self._slots, metrics = checkpoint_with_metrics(
            slots,
            n_rows="sum(n_rows)",
            mean_bulk="sum(bulk) / sum(n_rows)",
            fullest="coalesce(max(n_rows), 0)",
        )
        self._share = _rows_per_salt(rows, metrics["n_rows"] or 0)
        self._mean_bulk = metrics["mean_bulk"] or 1
        self._has_hot_draw = metrics["fullest"] > max(
            2 * self._share, rows_per_task(rows.sparkSession)
        )

    def sizes(self) -> DataFrame:
        """Return the row count of each group as `n_rows`."""
        return self._slots.groupBy(*self._by).agg(F.sum("n_rows").alias("n_rows"))

    def ranked(self, per_group: DataFrame | None = None) -> DataFrame:
        """Add a consecutive, zero-based `rank` within each group, and join `per_group` (one row per group) if given."""
        hot_keys = broadcast(self._hot_starts())
        salted_key = [*self._by, "_salt"]
        n_salts = coalesce(array_size("_starts"), lit(1))

        def salt_and_join(rows: DataFrame, salt: Column) -> DataFrame:
            rows = rows.join(hot_keys, self._by, "left").withColumn("_salt", salt)
            rows = rows.withColumn("_before", zeroifnull(get("_starts", "_salt"))).drop(
                "_starts", "_slot"
            )
            if per_group is None:
                return rows
            replicated = per_group.join(hot_keys, self._by, "left").withColumn(
                "_salt", _explode_salts(n_salts)
            )
            return rows.join(replicated.drop("_starts").hint("merge"), salted_key)

        order_by = ["_draw", *self._identity]
        if self._has_hot_draw:
            rows = salt_and_join(
                add_unique_row_ids(self._rows, "_serial")[0],
                pmod(F.hash("_serial"), n_salts),
            )
            ranked = with_row_number(rows, self._by, [*order_by, "_serial"], "rank")
        else:
            row_num = F.row_number().over(
                Window.partitionBy(*salted_key).orderBy(*order_by)
            )
            ranked = salt_and_join(self._rows, self._salt(n_salts)).withColumn(
                "rank", col("_before") + row_num - 1
            )
        return ranked.drop("_draw", "_salt", "_before", "_serial")

    def _salt(self, n_salts: Column) -> Column:
        return shiftright(col("_slot") * n_salts, self._slot_bits).cast("int")

    def _hot_starts(self) -> DataFrame:
        """Return the starting rank of each salt bucket per hot group. In total, fewer than 16 values per task."""
        load = greatest(F.sum("n_rows"), F.sum("bulk") / self._mean_bulk)
        hot_keys = (
            self._slots.groupBy(*self._by)
            .agg(ceil(load / self._share).alias("salts"))
            .filter("salts > 1")
        )
        buckets = self._slots.join(broadcast(hot_keys), self._by).withColumn(
            "salt", self._salt(col("salts"))
        )
        buckets = buckets.groupBy(*self._by, "salts", "salt").agg(
            F.sum("n_rows").alias("n_rows")
        )
        groups = (
            buckets.groupBy(*self._by, "salts")
            .agg(collect_list(array("salt", "n_rows")))
            .toArrow()
        )
        offsets = []
        for n_salts, salt_counts in zip(
            groups["salts"].to_pylist(), groups.columns[-1].to_pylist(), strict=True
        ):
            sizes = dict(salt_counts)
            offsets.append(
                list(
                    accumulate(
                        (sizes.get(salt, 0) for salt in range(n_salts - 1)), initial=0
                    )
                )
            )
        table = groups.select(self._by).append_column(
            "_starts", pa.array(offsets, pa.list_(pa.int64()))
        )
        return self._rows.sparkSession.createDataFrame(table)


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0), n_salts - 1))


def _rows_per_salt(rows: DataFrame, total_rows: int) -> float:
    return max(
        total_rows / (4 * num_shuffle_partitions(rows.sparkSession)), _MIN_ROWS_PER_SALT
    )
