"""Shared input and setup helpers for queries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citelake import scratch
from citelake.config import Config, Folders
from citelake.operators.graph import CitationGraph
from citelake.operators.indexing import SearchIndex, build_search_documents
from citelake.plans.analytics import run_graph_stage
from citelake.session import run_in_parallel
from citelake.sources.index_store import IndexStore
from citelake.sources.tables import read_table, write_tables

_CORPUS_TABLES = ("works", "authors", "work_authors", "citations", "work_references")


def make_scratch_config(spark: SparkSession, **input_folders: str) -> Config:
    """Create a default config that uses the given input folders and a new scratch folder for all other stages."""
    return Config(Folders.under(scratch.new_folder(spark, "job"), **input_folders))


def publish_scratch_copy(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str] = _CORPUS_TABLES,
    with_metrics: bool = False,
) -> Config:
    """Publish the given tables, and optionally their graph metrics, to a scratch folder and return its config."""
    config = make_scratch_config(spark)
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    tasks = [partial(write_tables, spark, tables, config.folders.processed)]
    if with_metrics:
        tasks.append(
            partial(
                run_graph_stage,
                tables["works"],
                tables["citations"],
                config.folders.analytics,
            )
        )
    run_in_parallel(spark, *tasks)
    return config


def publish_scratch_metrics(spark: SparkSession, data_dir: str) -> Config:
    """Publish graph metrics to a scratch folder and return a config that reads the input tables in place."""
    config = make_scratch_config(spark, processed=data_dir)
    run_graph_stage(
        read_works(spark, data_dir),
        read_table(spark, data_dir, "citations"),
        config.folders.analytics,
    )
    return config


def open_index(spark: SparkSession, config: Config) -> SearchIndex:
    """Open the stored search index.

    The indexing job writes no index when no work has a title, in which case an empty one is created first.
    """
    store = IndexStore(spark, config.index_folder)
    if not store.exists():
        store.replace(
            build_search_documents(read_works(spark, config.folders.processed)),
            config.index.stemmed,
        )
    return store.open()


def read_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "works")


def read_graph(spark: SparkSession, data_dir: str) -> CitationGraph:
    return CitationGraph(
        read_works(spark, data_dir), read_table(spark, data_dir, "citations")
    )
