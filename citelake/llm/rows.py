"""DataFrame and column helpers for reading, deduplicating and tokenizing documents."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
)

from citelake.functions.numbers import total
from citelake.sources.tables import find_table, repartition_small_scan

# ASCII whitespace, for use inside a regex character class. Every other character is part of a word.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

_GROUPS_PER_TASK = 8


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, repartitioning small scans to use all cores."""
    path = find_table(spark, data_dir, name)
    if path is None:
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    return repartition_small_scan(spark.read.parquet(path), path)


def deduplicate_by_key(df: DataFrame, key: str, *columns: Column | str) -> DataFrame:
    """Select the integer ``key`` and ``columns``, keeping exactly one row per non-null key.

    Among duplicates, the greatest row is kept, comparing the columns in order. The check for whether
    any duplicates exist shuffles only the keys.
    """
    df = df.filter(col(key).isNotNull()).select(
        col(key).cast("long").alias(key), *columns
    )
    df = df.withColumns(
        {name: col(name).cast("string") for name, dtype in df.dtypes if dtype == "void"}
    )
    if df.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1").isEmpty():
        return df
    return (
        df.groupBy(key)
        .agg(F.max(struct(*df.columns[1:])).alias("_row"))
        .select(key, "_row.*")
    )


def growing(build_side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side of a join with texts, when that side grows with the corpus.

    It is never broadcast, so the plan is the same at every scale, and the texts don't need to be sorted.
    """
    return build_side.hint("shuffle_hash")


def repartition_and_group(df: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by a key with ``n_groups`` fixed-size groups, scaling the partition count to bound task size."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(min(n_groups, shuffle_partitions), math.ceil(n_groups / _GROUPS_PER_TASK)),
        key,
    ).groupBy(key)


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def words(column: Column | str = "text") -> Column:
    return regexp_extract_all(text_or_empty(column), lit(WORD_PATTERN), 0)


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, plus one terminator byte per text."""
    return docs.agg(total(octet_length(text_or_empty()) + 1)).first()[0]
