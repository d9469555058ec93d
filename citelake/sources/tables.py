"""Read and write Parquet tables, each stored under a root folder as ``<name>`` or ``<name>.parquet``."""

import math
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from pyspark.sql.types import StructType

from citelake import files
from citelake.schemas import PUBLISHED_TABLES, SOURCES, TABLES
from citelake.session import CODEGEN_CACHE_SETTINGS, run_in_parallel, clone_session

_PARTITION_COLUMN = {"works": "year"}
_SMALL_SPLIT_BYTES = 32 << 20
_MIN_MEAN_ROWS_PER_FILE = 1000
_MIN_FILES_PER_CORE = 3
# Estimated cost of opening a file, expressed in on-disk bytes of rows that are expensive to process.
_OPEN_COST_BYTES = 64 << 10

# Staging subfolder for the tables of an in-progress swap. Renaming it commits the swap.
_SWAP_FOLDER = "swap-in-progress"
_SUPERSEDED_PREFIX = "superseded-"


def find_table(spark: SparkSession, root: str, name: str) -> str | None:
    """Return the table's path, or None if it doesn't exist under ``root``."""
    for folder in (files.join(root, _SWAP_FOLDER, "old"), root):
        for path in (files.join(folder, name), files.join(folder, f"{name}.parquet")):
            if files.exists(spark, path):
                return path
    return None


def read_table(
    spark: SparkSession, root: str, name: str, schema_ddl: str | None = None
) -> DataFrame:
    """Read a table with its declared schema and column order, or only the columns in ``schema_ddl``."""
    path = find_table(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no table {name} in {root}")
    schema = StructType.fromDDL(schema_ddl or TABLES[name])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_optional_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table is missing."""
    return (
        read_table(spark, root, name)
        if find_table(spark, root, name)
        else spark.read.schema(TABLES[name]).parquet()
    )


def read_balanced(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table into evenly sized partitions for expensive per-row work, such as parsing or tokenising text.

    A partitioned table has a few large files and many tiny ones. By default Spark gives each task a similar number of
    files, so the largest end up in the same task. Lowering the file open cost balances tasks by bytes and avoids this skew.
    """
    df = read_table(spark, root, name)
    if len({path.rpartition("/")[0] for path in df.inputFiles()}) > 1:
        tuned_session = clone_session(
            spark,
            {
                **CODEGEN_CACHE_SETTINGS,
                "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
            },
        )
        df = read_table(tuned_session, root, name)
    return repartition_small_scan(df, find_table(spark, root, name))


def repartition_small_scan(df: DataFrame, path: str) -> DataFrame:
    """Repartition a scan of a few small files across all cores. Skip the shuffle if it already uses them all."""
    spark = df.sparkSession
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        files.size(spark, path) <= num_cores * _SMALL_SPLIT_BYTES
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores, df.columns[0])
    return df


def rebalance_for_write(
    rows: DataFrame,
    partition_column: str,
    small_input_threshold: int = 0,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Rebalance rows before a partitioned write if it would otherwise produce small files.

    Rebalancing coalesces a rare partition value into one file and splits a skewed one across many tasks.
    Inputs with fewer rows than ``small_input_threshold`` are always rebalanced. If the output file and
    row counts are already known, pass them as ``sizes`` to skip the counting job.
    """
    return _rebalance_and_count(rows, partition_column, small_input_threshold, sizes)[0]


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read each provider's bulk dump of raw records from the table ``raw_<source>``."""
    return {source: read_table(spark, root, f"raw_{source}") for source in SOURCES}


def load_tables(spark: SparkSession, *roots: str) -> dict[str, DataFrame]:
    """Register every published table found under ``roots`` as a temp view; missing tables are skipped."""
    tables = {}
    for name in PUBLISHED_TABLES:
        if root := next(
            (root for root in roots if find_table(spark, root, name)), None
        ):
            tables[name] = read_table(spark, root, name)
            tables[name].createOrReplaceTempView(name)
    return tables


def write_table(rows: DataFrame, root: str, name: str) -> int:
    """Overwrite a table as Snappy Parquet and return its row count."""
    return write_tables(rows.sparkSession, {name: rows}, root)[name]


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> dict[str, int]:
    """Overwrite several tables in parallel and return their row counts."""
    if files.exists(spark, files.join(root, _SWAP_FOLDER)):
        _rollback_swap(spark, root)
        _finalize_swap(spark, root)
    write_jobs = (
        partial(_write, rows, files.join(root, name), name)
        for name, rows in tables.items()
    )
    return dict(zip(tables, run_in_parallel(spark, *write_jobs)))


def swap_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str
) -> dict[str, int]:
    """Atomically replace tables and return their row counts. The new data may be derived from the tables it replaces.

    If the swap is interrupted, readers still see the previous tables. After it commits, the previous
    tables remain in a ``superseded-<id>`` folder until removed manually.
    """
    backup_dir = files.join(root, _SWAP_FOLDER, "old")
    staging_dir = files.join(root, _SWAP_FOLDER, f"new-{uuid.uuid4().hex[:12]}")
    row_counts = write_tables(spark, tables, staging_dir)
    _rollback_swap(spark, root)
    files.make_folder(spark, backup_dir)
    for name in tables:
        if current_path := find_table(spark, root, name):
            files.rename(
                spark,
                current_path,
                files.join(backup_dir, current_path.rpartition("/")[2]),
            )
        files.rename(spark, files.join(staging_dir, name), files.join(root, name))
    _finalize_swap(spark, root)
    return row_counts


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """List the folders left by previous swaps, which can be deleted once no reader uses them."""
    return [
        files.join(root, name)
        for name in files.list_names(spark, root)
        if name.startswith(_SUPERSEDED_PREFIX)
    ]


def _rollback_swap(spark: SparkSession, root: str) -> None:
    """Restore the tables that an interrupted swap had already moved to the backup folder."""
    for entry in files.list_names(spark, files.join(root, _SWAP_FOLDER, "old")):
        if files.exists(
            spark, replacement_path := files.join(root, entry.removesuffix(".parquet"))
        ):
            files.rename(
                spark,
                replacement_path,
                files.join(root, _SWAP_FOLDER, f"abandoned-{uuid.uuid4().hex[:12]}"),
            )
        files.rename(
            spark, files.join(root, _SWAP_FOLDER, "old", entry), files.join(root, entry)
        )


def _finalize_swap(spark: SparkSession, root: str) -> None:
    files.rename(
        spark,
        files.join(root, _SWAP_FOLDER),
        files.join(root, f"{_SUPERSEDED_PREFIX}{uuid.uuid4().hex[:12]}"),
    )


def _rebalance_and_count(
    rows: DataFrame,
    partition_column: str,
    small_input_threshold: int = 0,
    sizes: tuple[int, int] | None = None,
) -> tuple[DataFrame, int]:
    rows_per_file = (
        rows.select(partition_column)
        .groupBy(spark_partition_id(), partition_column)
        .count()
    )
    file_count, row_count = (
        sizes or rows_per_file.agg(count("*"), F.sum("count")).first()
    )
    skip_rebalance = row_count and row_count >= max(
        small_input_threshold, file_count * _MIN_MEAN_ROWS_PER_FILE
    )
    return (
        rows if skip_rebalance else rows.hint("rebalance", partition_column)
    ), row_count or 0


def _write(rows: DataFrame, path: str, name: str) -> int:
    rows = rows.select(*StructType.fromDDL(TABLES[name]).names)
    partition_column = _PARTITION_COLUMN.get(name)
    options = {"partitionOverwriteMode": "static"}
    if partition_column:
        rows, row_count = _rebalance_and_count(rows, partition_column)
        # Row groups are not splittable, so a large partition stored in one file would be read by a single task.
        min_files = (
            _MIN_FILES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        )
        options["maxRecordsPerFile"] = max(
            _MIN_MEAN_ROWS_PER_FILE, math.ceil(row_count / min_files)
        )
    observation = Observation()
    observed_df = rows.observe(observation, count("*").alias("rows"))
    writer = observed_df.write.options(**options)
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_column, compression="snappy"
    )
    return observation.get["rows"]
