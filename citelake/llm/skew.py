"""Salted joins for skewed data, where a single join key may cover much of the corpus.

Adaptive query execution splits skewed partitions by compressed size. Duplicates compress so well that they
can stay below that threshold and still dominate a stage, so hot keys are detected by row count instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)

from citelake import scratch

SALT_COL = "_salt"

_MIN_SHARE_ROWS = 1000


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    count_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add the join key ``SALT_COL`` to both sides, limiting each salted key to about one task's share of ``df``.

    Rows with a hot key are salted by a hash of all their columns, and the matching ``lookup_df`` rows are
    replicated for each salt value. ``df`` should be materialized, because its keys are scanned before the join.
    If ``lookup_df`` has one row per key and already holds that key's row count, pass the column as ``count_col``.
    """
    keys = list(keys)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_task = max(_MIN_SHARE_ROWS, math.ceil(df.count() / n_partitions))
    # Wrap the keys in a struct so that null keys are counted and salted like any other.
    key = struct(*keys)
    counts_df = (
        lookup_df.select(key, count_col) if count_col else df.groupBy(key).count()
    ).toDF("_key", "_rows")
    salt_counts_df = counts_df.select(
        "_key", ceil(col("_rows") / rows_per_task).cast("int").alias("_parts")
    )
    # Safe to broadcast: fewer than ``n_partitions`` keys can exceed ``rows_per_task``, regardless of corpus size.
    hot_keys_df = broadcast(
        scratch.stage(salt_counts_df.filter("_parts > 1"), "hot-keys")
    )
    n_salts = coalesce("_parts", lit(1))
    row_salt = pmod(F.hash(*df.columns), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return tuple(
        side.withColumn("_key", key)
        .join(hot_keys_df, "_key", "left")
        .select(*side.columns, salt.alias(SALT_COL))
        for side, salt in ((df, row_salt), (lookup_df, all_salts))
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a materialized ``df`` with ``lookup_df``, handling skew with :func:`salt_hot_keys`."""
    df, lookup_df = salt_hot_keys(df, lookup_df, [key])
    return df.join(lookup_df, [key, SALT_COL], how).drop(SALT_COL)
