"""Helpers for building small test tables and comparing results regardless of row order."""

import math
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citelake.schemas import TABLES


class QueryResults(AbstractContextManager):
    """Prefetches query results for the tests. Queries run concurrently because each uses at most about one core."""

    def __init__(self, spark: SparkSession, folder: str, queries: Iterable[Callable]):
        self._spark, self._folder = spark, folder
        self._pool = ThreadPoolExecutor(6)
        self._futures = {
            query: self._pool.submit(self._run, query) for query in queries
        }

    def rows(self, query: Callable) -> list[dict]:
        future = self._futures[query]
        return self._run(query) if future.cancel() else future.result()

    def _run(self, query: Callable) -> list[dict]:
        result_df = query(self._spark, self._folder)
        rows = as_dicts(result_df)
        plan = executed_plan(result_df)
        assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan), plan
        return rows

    def __exit__(self, *exc_info) -> None:
        self._pool.shutdown(cancel_futures=True)


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size in bytes of the shuffle files that an action leaves on disk in a local session."""
    local_dirs = [
        Path(name)
        for name in spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    ]

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts every row read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a table name or a DDL string, and omitted columns are null."""
    struct = StructType.fromDDL(TABLES.get(schema, schema))
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def write_rows(folder: Path, name: str, rows: Iterable[dict | tuple]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(StructType.fromDDL(TABLES[name]), rows),
        folder / f"{name}.parquet",
    )


def read_rows(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def as_tuples(result: DataFrame | list[dict], *columns: str) -> list[tuple]:
    if isinstance(result, DataFrame):
        return as_tuples(as_dicts(result.select(*columns or "*")))
    return sorted(
        (tuple(row[name] for name in columns or row) for row in result), key=repr
    )


def as_mapping(result: DataFrame | list[dict], key: str, value: str) -> dict:
    pairs = as_tuples(result, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def run_sql(sql: str, folder: str | Path) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to about nine digits."""
    actual = as_dicts(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    assert not {name for row in row_dicts for name in row} - set(schema.names)
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def _non_float_sort_key(value) -> str:
    if isinstance(value, dict):
        return repr(
            [(name, _non_float_sort_key(item)) for name, item in sorted(value.items())]
        )
    if isinstance(value, list):
        return repr([_non_float_sort_key(item) for item in value])
    return "" if isinstance(value, float) else repr(value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, dict) and isinstance(wanted, dict):
        return found.keys() == wanted.keys() and all(
            _is_close(found[name], wanted[name]) for name in found
        )
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=2e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
