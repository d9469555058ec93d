"""Ranking and other relational helpers that are robust to data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from citelake.functions.identifiers import pack_ids, unpack_ids
from citelake.scratch import StagedTable, stage

SortOrder = Sequence[Column | str]

_MAX_RANK = 2**31 - 1
_MAX_BROADCAST_ROWS = 1_000_000
_KEYS_PER_WORD = 4


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return rows.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def stage_ids(ids: DataFrame, purpose: str) -> DataFrame:
    """Stage a narrow DataFrame and, if it is small enough, add a broadcast hint so that joins avoid a shuffle."""
    table = StagedTable(ids, purpose, rows=count("*"))
    staged = table.read(ids.sparkSession)
    return broadcast(staged) if table.totals["rows"] <= _MAX_BROADCAST_ROWS else staged


def with_known_id(rows: DataFrame, known: DataFrame, name: str) -> DataFrame:
    """Semi-join ``rows`` to ``known``, without shuffling them if few ids are unknown. They are read twice, so materialise them first."""
    return each_with_known_id([rows], known, name)[0]


def each_with_known_id(
    tables: Sequence[DataFrame], known: DataFrame, name: str
) -> list[DataFrame]:
    """Apply :func:`with_known_id` to several tables, finding all their unknown ids in a single scan of ``known``."""
    all_ids = union_all(rows.select(name) for rows in tables)
    referenced_ids, known_ids = (
        pack_ids(side.select(name), name).distinct() for side in (all_ids, known)
    )
    unknown_ids = stage_ids(
        unpack_ids(referenced_ids.join(known_ids, name, "left_anti"), name),
        "unknown-ids",
    )
    return [
        filter_not_null(rows, name).join(unknown_ids, name, "left_anti")
        for rows in tables
    ]


class BloomKeyFilter:
    """A Bloom filter over a column of about ``size`` keys, used to drop most non-matching rows before a shuffle.

    The filter's size is capped. Its false positive rate is under 1% for up to four million keys and rises beyond that.
    """

    def __init__(self, keys: DataFrame, size: int):
        self._word = pmod(
            "_hash", lit(min(size // _KEYS_PER_WORD + 1, _MAX_BROADCAST_ROWS))
        )
        self._bits = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))"
                for offset in range(40, 64, 6)
            )
        )
        hashes = keys.select(xxhash64(keys[0]).alias("_hash"))
        words = hashes.groupBy(self._word.alias("_word")).agg(
            bit_or(self._bits).alias("_bits")
        )
        self._words = broadcast(stage(words, "key-filter"))

    def mark(self, rows: DataFrame, key: Column | str, flag_column: str) -> DataFrame:
        """Add a ``flag_column`` that is true for every row whose key is in the filter, and for a few false positives."""
        probed = rows.withColumn("_hash", xxhash64(key)).join(
            self._words, self._word == col("_word"), "left"
        )
        might_contain = col("_bits").bitwiseAND(self._bits).eqNullSafe(self._bits)
        return probed.select(*rows.columns, might_contain.alias(flag_column))

    def thin(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Keep every row whose key is in the filter, plus a few false positives."""
        return (
            self.mark(rows, key, "_may_match").filter("_may_match").drop("_may_match")
        )


def sum_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown copies a projected expression into every filter pushed past it. Wrapping the
    expression in a generator prevents Catalyst from pushing those filters down.
    """
    return rows.withColumn(name, explode(array(value)))


def top_k(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits only its local top ``k``."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    own_limit: Column | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``, without shuffling a whole group to one task.

    ``own_limit`` optionally sets a lower limit per group. Up to ``windowGroupLimitThreshold``, Spark limits each
    group before the shuffle. Only groups with a higher limit are salted, limited per salt, and then ranked again.
    """
    limit = lit(k) if own_limit is None else when(own_limit > k, k).otherwise(own_limit)

    def rank_and_limit(
        candidates: DataFrame, max_rank: int, *partition_keys: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_keys).orderBy(*order))
        return candidates.withColumn("rank", rank).filter(
            (col("rank") <= max_rank) & (col("rank") <= limit)
        )

    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k <= threshold:
        return rank_and_limit(rows, k, *keys)
    high_limit_rows = rows.filter(limit > threshold).withColumn("_group", struct(*keys))
    group_sizes = stage(
        high_limit_rows.groupBy("_group").agg(count("*").alias("_size")), "group-sizes"
    )
    # With this many salt buckets, neither phase sends a task more than about sqrt(size * limit) rows of a group.
    salt = pmod(xxhash64(*rows.columns), ceil(sqrt(col("_size") / limit)))
    top_per_salt = rank_and_limit(
        high_limit_rows.join(group_sizes, "_group"), _MAX_RANK, *keys, salt
    ).select(*rows.columns)
    return union_all(
        [
            rank_and_limit(rows.filter(limit <= threshold), threshold, *keys),
            rank_and_limit(top_per_salt, _MAX_RANK, *keys),
        ]
    )


def with_rank(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add each row's 1-based ``rank`` in its group and the ``group_size``, without shuffling a whole group to one task.

    The rows are range-partitioned and sorted. A row's rank is its position within its partition plus the group's row
    count in earlier partitions. ``order`` must leave no ties. ``rows`` is read twice, so materialise it first.
    """
    position_columns = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_rows = stage(
        rows.orderBy(*keys, *order).withColumns(position_columns), "sorted"
    ).withColumn("_group", struct(*keys))
    partition_stats = sorted_rows.groupBy("_group", "_range").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    group_window = Window.partitionBy("_group")
    offset = F.sum("_rows").over(group_window.orderBy("_range")) - col("_last")
    offsets = partition_stats.select(
        "_group",
        "_range",
        offset.alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    with_offsets = sorted_rows.join(stage(offsets, "ranges"), ["_group", "_range"])
    return with_offsets.select(
        *rows.columns, (col("_place") + col("_shift")).alias("rank"), "group_size"
    )


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group by ``order``. Each task shuffles at most one row per group."""
    return top_k_per_group(rows, keys, order, 1).drop("rank")


def with_group_size(
    target: DataFrame, rows: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Join the per-key count of ``rows`` onto ``target``; a window would shuffle each whole group to one task."""
    return target.join(rows.groupBy(*keys).agg(count("*").alias(name)), list(keys))
