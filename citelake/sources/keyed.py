"""Parquet tables that are partitioned and sorted by key hash for efficient key lookups.

Rows are sorted by their key's hash slot, with one partition folder per slot range. A lookup prunes the
folders that have no requested slot, and Parquet page statistics skip most other rows in the remaining ones.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, inline, when

from citelake import files
from citelake.functions.slots import (
    IS_SAMPLE_COL,
    POSITION_COL,
    NUM_SLOTS,
    collect_distinct_slots,
    hash_slot,
    slots_per_folder,
)
from citelake.operators.relational import union_all
from citelake.session import with_settings

_FOLDER_PREFIX = "slots="
_ROWS_PER_PAGE = 2000
_MEMBER_DICTIONARY_BYTES = 16 << 20
_SMALLEST_SKIP_BYTES = 32 << 10
_RANGES_PER_SCAN = 64
_MAX_RANGES = 256 * _RANGES_PER_SCAN


def placed(rows: DataFrame, key: Column, folders: int) -> DataFrame:
    """Repartition by output folder, so that writing, or joining on ``POSITION_COL`` and the key, needs no shuffle."""
    partition_id = (hash_slot(key) / slots_per_folder(folders)).cast("int")
    return rows.withColumn(POSITION_COL, partition_id).repartitionById(
        folders, POSITION_COL
    )


def write(
    rows: DataFrame,
    path: str,
    key: Column,
    folders: int,
    explode_column: str | None = None,
) -> None:
    """Write the rows into the given number of folders. A folder with a skewed key is written by several tasks.

    Rows that have ``POSITION_COL`` keep their partitioning. For such rows, ``explode_column`` may name an array of
    structs to explode after sorting; this also requires ``IS_SAMPLE_COL``.
    """
    range_width = slots_per_folder(folders)
    range_start = col("_slot") - col("_slot") % range_width
    with_slots = rows.withColumn("_slot", hash_slot(key)).withColumn(
        "slots", concat_ws("-", range_start, range_start + range_width - 1)
    )
    partitioned = (
        with_slots.drop(POSITION_COL)
        if POSITION_COL in rows.columns
        else with_slots.hint("rebalance", "slots")
    )
    if explode_column is None:
        writer = partitioned.sortWithinPartitions("slots", "_slot").write
    else:
        sorted_rows = partitioned.sortWithinPartitions(
            when(col(IS_SAMPLE_COL), -1).otherwise(col("_slot"))
        )
        exploded = sorted_rows.select("*", inline(explode_column)).drop(
            explode_column, IS_SAMPLE_COL
        )
        # Each task writes one folder, but with a single writer Spark would still sort the exploded rows by folder.
        exploded = with_settings(
            exploded, {"spark.sql.maxConcurrentOutputFileWriters": "2"}
        )
        writer = exploded.write.option(
            "parquet.dictionary.page.size", _MEMBER_DICTIONARY_BYTES
        )
    writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
        path, partitionBy="slots", compression="zstd"
    )


def read(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def look_up(paths: Sequence[str], schema: str, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows that match ``keys``. There is no limit on the number of keys."""
    spark = keys.sparkSession
    slots = collect_distinct_slots(keys)
    folders = [
        (
            files.join(path, name),
            *map(int, name.removeprefix(_FOLDER_PREFIX).split("-")),
        )
        for path in paths
        for name in files.list_names(spark, path)
        if name.startswith(_FOLDER_PREFIX)
    ]

    def contains_requested_slot(first: int, last: int) -> bool:
        return np.searchsorted(slots, first) < np.searchsorted(
            slots, last, side="right"
        )

    slot_ranges = _coalesce_slot_ranges(
        slots, sum(files.size(spark, path) for path in paths)
    )
    scans = []
    for start in range(0, len(slot_ranges), _RANGES_PER_SCAN):
        scan_ranges = slot_ranges[start : start + _RANGES_PER_SCAN]
        low, high = scan_ranges[0][0], scan_ranges[-1][1]
        if scan_paths := [
            path
            for path, first, last in folders
            if contains_requested_slot(max(first, low), min(last, high))
        ]:
            predicate = " OR ".join(
                f"_slot >= {first} AND _slot <= {last}" for first, last in scan_ranges
            )
            scans.append(
                read(spark, scan_paths, f"{schema}, _slot int")
                .filter(predicate)
                .drop("_slot")
            )
    return union_all(scans) if scans else read(spark, [], schema)


def _coalesce_slot_ranges(slots: np.ndarray, table_bytes: int) -> list[tuple[int, int]]:
    """Merge slots into ranges, splitting at the widest gaps where skipping the gap saves enough I/O."""
    gaps = np.diff(slots)
    widest_gap_indices = np.argsort(-gaps)[: _MAX_RANGES - 1]
    split_indices = np.sort(
        widest_gap_indices[
            gaps[widest_gap_indices] / NUM_SLOTS * table_bytes >= _SMALLEST_SKIP_BYTES
        ]
    )
    return [
        (int(group[0]), int(group[-1]))
        for group in np.split(slots, split_indices + 1)
        if len(group)
    ]
