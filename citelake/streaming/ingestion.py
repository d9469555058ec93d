"""Streaming ingestion of provider pages into the raw zone, and harvest progress metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from citelake.operators.relational import union_all
from citelake.plans.ingestion import ingest_pages
from citelake.schemas import SOURCES
from citelake.session import clone_session
from citelake.sources.commits import CommitLog
from citelake.sources.pages import parse_pages
from citelake.streaming.landing import read_landing, start

_PROGRESS_SCHEMA = "source string, day date, pages bigint, errors bigint, records bigint, last_batch_id string"


def start_ingestion(
    spark: SparkSession,
    landing: str,
    raw_folder: str,
    checkpoint: str,
    sources: Sequence[str] = SOURCES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that ingests the ``harvest_pages`` files not yet processed under this checkpoint."""

    def ingest_batch(pages: DataFrame) -> None:
        ingest_pages(pages, raw_folder, sources).raise_for_failures()

    return start(
        read_landing(spark, landing, "harvest_pages"),
        ingest_batch,
        checkpoint,
        interval,
    )


def daily_progress(pages: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Compute page, error and record counts and the last non-empty batch id, per source and fetch date."""
    parsed_pages = union_all(
        parse_pages(pages, source, ids_only=True).drop("records") for source in sources
    )
    non_empty_page = when(
        col("record_count") > 0, struct("fetched_at", "page_id", "batch_id")
    )
    return parsed_pages.groupBy("source", col("ingest_date").alias("day")).agg(
        count("*").alias("pages"),
        count("error").alias("errors"),
        F.sum("record_count").alias("records"),
        F.max(non_empty_page)["batch_id"].alias("last_batch_id"),
    )


def start_progress(
    spark: SparkSession,
    landing: str,
    folder: str,
    checkpoint: str,
    sources: Sequence[str] = SOURCES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains :func:`daily_progress` in ``folder``.

    There is no watermark, because late pages must always be counted. State grows by only one row per
    source and day, and pages are partially aggregated before the shuffle, so two state store partitions are enough.
    """
    commit_log = CommitLog(spark, folder)

    def write_batch(progress: DataFrame) -> None:
        with commit_log.commit(is_base=True) as commit:
            commit.write("progress", progress)

    pages = read_landing(
        clone_session(spark, {"spark.sql.shuffle.partitions": "2"}),
        landing,
        "harvest_pages",
    )
    return start(
        daily_progress(pages, sources),
        write_batch,
        checkpoint,
        interval,
        output_mode="complete",
    )


def read_progress(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = CommitLog(spark, folder).snapshot()
    return (
        snapshot.rows("progress", _PROGRESS_SCHEMA).drop("_commit")
        if snapshot
        else spark.createDataFrame([], _PROGRESS_SCHEMA)
    )
