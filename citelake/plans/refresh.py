"""Incremental refresh: apply a new harvest to a published, indexed corpus."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citelake import scratch
from citelake.config import Config
from citelake.plans.analytics import refresh_topics, run_graph_and_aggregates
from citelake.plans.curation import MergeReport, run_merge
from citelake.plans.search import run_index_refresh
from citelake.session import run_in_parallel


@dataclass(frozen=True)
class RefreshReport:
    """The merge report, row counts per rewritten analytics table, and the index's document count."""

    merge: MergeReport
    analytics: dict[str, int]
    documents: int | None


def run_refresh(
    spark: SparkSession,
    config: Config,
    harvest: Mapping[str, DataFrame],
    harvest_name: str | None = None,
) -> RefreshReport:
    """Merge each provider's raw records, then refresh the metrics, aggregates, topic tables and index.

    Stops at the first failure; rerunning completes the refresh. Topics are assigned by the saved model,
    if one exists, and no model is trained.
    """
    merge_report = run_merge(spark, config, harvest, harvest_name)
    with scratch.scope(spark):
        graph_row_counts, topic_row_counts = run_in_parallel(
            spark,
            lambda: run_graph_and_aggregates(spark, config),
            lambda: refresh_topics(spark, config, merge_report.outcomes),
        )
    document_count = run_index_refresh(spark, config) if config.index.enabled else None
    return RefreshReport(
        merge_report, graph_row_counts | topic_row_counts, document_count
    )
