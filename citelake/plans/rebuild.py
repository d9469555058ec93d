"""Full rebuild: run ingestion, curation, analytics and indexing to turn provider pages into a verified search index."""

import dataclasses
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from citelake import files, scratch
from citelake.config import Config
from citelake.functions.numbers import percent
from citelake.operators.indexing import build_search_documents
from citelake.plans.analytics import run_analytics
from citelake.plans.curation import run_curation
from citelake.plans.ingestion import run_ingestion
from citelake.plans.search import run_indexing
from citelake.sources.index_store import IndexStore
from citelake.sources.tables import read_table

log = logging.getLogger(__name__)

_REBUILDS_FOLDER = "rebuilds"


@dataclass(frozen=True)
class RebuildReport:
    raw_folder: str
    tables: dict[str, int]
    topic_labels: list[str]
    years: DataFrame


def run_rebuild(spark: SparkSession, config: Config) -> RebuildReport:
    """Rebuild everything from the harvested pages, stopping at the first stage that fails.

    Pages are always written to the configured raw zone. If it already contains data, they are also
    written to a new zone in a subfolder, which is then used for curation. This isolates the rebuild
    from earlier batches and ingestion state without losing previously harvested data.
    """
    zones = [config.folders.raw]
    if files.list_names(spark, config.folders.raw):
        zones.append(
            files.join(config.folders.raw, _REBUILDS_FOLDER, uuid.uuid4().hex[:12])
        )
    with scratch.scope(spark):
        run_ingestion(spark, config, also_into=zones[1:]).raise_for_failures()
    config = dataclasses.replace(
        config, folders=dataclasses.replace(config.folders, raw=zones[-1])
    )
    row_counts = run_curation(spark, config).tables | run_analytics(spark, config)
    if run_indexing(spark, config):
        documents = IndexStore(spark, config.index_folder).open().documents
    else:
        documents = build_search_documents(
            read_table(spark, config.folders.processed, "works")
        )
    labels = []
    if "topics" in row_counts:
        labels = [
            row.label
            for row in read_table(spark, config.folders.analytics, "topics")
            .sort("topic_id")
            .collect()
        ]
    log.info(
        "rebuilt from %s; topics: %s", config.folders.raw, ", ".join(labels) or "none"
    )
    return RebuildReport(
        config.folders.raw, row_counts, labels, compute_year_distribution(documents)
    )


def list_rebuild_zones(spark: SparkSession, config: Config) -> list[str]:
    """List the additional raw zones created by rebuilds. Their batches also exist in the configured zone."""
    folder = files.join(config.folders.raw, _REBUILDS_FOLDER)
    return [files.join(folder, name) for name in files.list_names(spark, folder)]


def compute_year_distribution(documents: DataFrame) -> DataFrame:
    """Aggregate indexed documents, citations and PageRank by year to help detect a skewed harvest."""
    yearly_totals = documents.groupBy("year").agg(
        count("*").alias("documents"),
        F.sum("citation_count").alias("citations"),
        F.sum("pagerank").alias("total_pagerank"),
    )
    share = percent(col("documents"), F.sum("documents").over(Window.partitionBy()))
    return yearly_totals.select(
        "year", "documents", share.alias("percentage"), "citations", "total_pagerank"
    )
