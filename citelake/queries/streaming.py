"""Backfill stored tables through the streaming jobs, which stop and resume from a checkpoint between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, when

from citelake import scratch
from citelake.operators import indexing
from citelake.queries.common import read_works
from citelake.queries.ingestion import group_raw_zone_by_batch
from citelake.schemas import SOURCES
from citelake.sources.index_store import IndexStore
from citelake.sources.tables import read_balanced, read_table
from citelake.streaming.activity import read_activity, start_activity
from citelake.streaming.curation import read_current_works, start_dedup
from citelake.streaming.ingestion import read_progress, start_ingestion, start_progress
from citelake.streaming.landing import backfill
from citelake.streaming.search import start_index_updates


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the harvested pages as a stream and summarize each batch in the resulting raw zone."""
    landing, raw_zone, checkpoint = _create_stream_folders(spark)
    pages = {"harvest_pages": read_balanced(spark, data_dir, "harvest_pages")}
    backfill(
        spark,
        pages,
        landing,
        lambda: start_ingestion(spark, landing, raw_zone, checkpoint),
    )
    batches = group_raw_zone_by_batch(spark, raw_zone).agg(
        F.max("_page_id").alias("page_id"), count("*").alias("records")
    )
    return batches.withColumn("ingest_date", to_date("ingest_date"))


def stream_ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the harvested pages and return daily harvest progress and errors per source."""
    landing, output_folder, checkpoint = _create_stream_folders(spark)
    pages = {"harvest_pages": read_balanced(spark, data_dir, "harvest_pages")}
    backfill(
        spark,
        pages,
        landing,
        lambda: start_progress(spark, landing, output_folder, checkpoint),
    )
    return read_progress(spark, output_folder)


def stream_dedup_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally deduplicate the streamed raw records and return the current works."""
    landing, output_folder, checkpoint = _create_stream_folders(spark)
    raw_tables = {
        f"raw_{source}": read_table(spark, data_dir, f"raw_{source}")
        for source in SOURCES
    }
    backfill(
        spark,
        raw_tables,
        landing,
        lambda: start_dedup(spark, landing, output_folder, checkpoint),
    )
    return read_current_works(spark, output_folder).select(
        "work_id", "source_id", "source", "title", "doi", "ingested_at"
    )


def stream_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the works, stream all updates into the index, and return each document with its change type."""
    landing, index_folder, checkpoint = _create_stream_folders(spark)
    store = IndexStore(spark, index_folder)
    store.replace(
        indexing.build_search_documents(read_works(spark, data_dir)), stemmed=False
    )
    updates = {"work_updates": read_table(spark, data_dir, "work_updates")}
    backfill(
        spark,
        updates,
        landing,
        lambda: start_index_updates(spark, landing, index_folder, checkpoint),
    )

    previously_indexed = indexing.filter_titled_works(
        read_works(spark, data_dir)
    ).select("work_id", lit(True).alias("was_indexed"))
    state = (
        when(col("update_id").isNull(), "unchanged")
        .when(col("was_indexed"), "replaced")
        .otherwise("added")
    )
    documents = store.open().documents.join(previously_indexed, "work_id", "left")
    return documents.select(
        "work_id",
        state.alias("state"),
        "update_id",
        "title",
        "abstract",
        "year",
        "primary_field",
    )


def stream_field_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed updates per field and day using a watermark, including late-arriving updates."""
    landing, output_folder, checkpoint = _create_stream_folders(spark)
    updates = {"work_updates": read_table(spark, data_dir, "work_updates")}
    backfill(
        spark,
        updates,
        landing,
        lambda: start_activity(spark, landing, output_folder, checkpoint),
    )
    return read_activity(spark, output_folder)


def _create_stream_folders(spark: SparkSession) -> tuple[str, ...]:
    return tuple(
        scratch.new_folder(spark, purpose)
        for purpose in ("landing", "output", "progress")
    )
