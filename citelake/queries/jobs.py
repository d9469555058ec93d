"""Jobs that span multiple pipeline stages."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, struct

from citelake import scratch
from citelake.config import GraphSettings, IndexSettings
from citelake.functions.arrays import array_or_empty
from citelake.operators import curation, features, rankings
from citelake.operators.graph import CitationGraph
from citelake.plans import analytics
from citelake.plans.rebuild import run_rebuild
from citelake.plans.refresh import run_refresh
from citelake.plans.search import run_indexing
from citelake.queries.common import (
    open_index,
    publish_scratch_copy,
    make_scratch_config,
)
from citelake.sources.tables import read_raw_tables, read_balanced, read_table


def harvest_top_papers(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Rank a harvest's top papers by PageRank directly from its raw records, without publishing any tables."""
    deduped_works = curation.dedup_works(
        curation.normalize_records(read_raw_tables(spark, data_dir))
    )
    works = scratch.stage(
        deduped_works.select(
            "work_id", "source_id", "title", "year", "referenced_works"
        ),
        "works",
    )
    metrics = CitationGraph(works, curation.resolve_citations(works)).influence()
    return rankings.top_papers(works, metrics, limit=limit).select(
        "work_id", "rank", "source_id", "title", "year", "pagerank", "citation_count"
    )


def run_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analytics job and return each work's metrics and topic from the output tables."""
    config = make_scratch_config(spark, processed=data_dir)
    analytics.run_analytics(spark, config)
    metrics, work_topics, topics = (
        read_table(spark, config.folders.analytics, name)
        for name in ("metrics", "work_topics", "topics")
    )
    return metrics.join(work_topics.join(topics, "topic_id"), "work_id", "left").select(
        "work_id",
        "pagerank",
        "citation_count",
        "community_id",
        "topic_id",
        "topic_score",
        "label",
    )


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, curation, analytics and indexing on the harvested pages, and verify the index by year."""
    return run_rebuild(spark, make_scratch_config(spark, harvest=data_dir)).years


def refresh_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and index the corpus, refresh it from the raw tables, and return a summary of each indexed document."""
    config = publish_scratch_copy(spark, data_dir, with_metrics=True)
    metrics_snapshot = scratch.stage(
        read_table(spark, config.folders.analytics, "metrics"), "previous-metrics"
    )
    run_indexing(spark, config)

    merge_outcomes = run_refresh(
        spark, config, read_raw_tables(spark, data_dir)
    ).merge.outcomes
    index = open_index(spark, config)
    term_counts = index.postings.groupBy("work_id").agg(
        F.sum("term_freq").alias("term_count")
    )
    previous_metrics = metrics_snapshot.select(
        "work_id", struct("pagerank", "citation_count").alias("before")
    )
    documents = index.documents.join(merge_outcomes, "work_id").join(
        term_counts, "work_id", "left"
    )
    return documents.join(previous_metrics, "work_id", "left").select(
        "work_id",
        "change",
        "title",
        "year",
        "pagerank",
        "citation_count",
        "community_id",
        size(array_or_empty("authors")).alias("author_count"),
        coalesce("term_count", lit(0)).alias("term_count"),
        col("before.pagerank").alias("previous_pagerank"),
        col("before.citation_count").alias("previous_citation_count"),
    )


def refresh_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the works and their topics, refresh them from the raw tables, and return per-document topic metrics."""
    overrides = {
        "graph": GraphSettings(enabled=False),
        "index": IndexSettings(enabled=False),
    }
    config = dataclasses.replace(
        publish_scratch_copy(spark, data_dir, ("works",)), **overrides
    )
    folder = config.folders.analytics
    analytics.run_topic_stage(read_balanced(spark, data_dir, "works"), folder)
    previous_topics = read_table(spark, folder, "work_topics").select(
        "work_id", col("topic_id").alias("previous_topic_id")
    )
    previous_topics = scratch.stage(previous_topics, "previous-topics")

    merge_outcomes = run_refresh(
        spark, config, read_raw_tables(spark, data_dir)
    ).merge.outcomes
    documents = features.tokenize_abstracts(
        read_table(spark, config.folders.processed, "works")
    )
    vectors = features.compute_tfidf_vectors(
        documents, read_table(spark, analytics.get_model_folder(folder), "vocabulary")
    )
    return (
        read_table(spark, folder, "work_topics")
        .join(merge_outcomes, "work_id")
        .join(vectors.select("work_id", "known_tokens"), "work_id")
        .join(previous_topics, "work_id", "left")
        .join(
            read_table(spark, folder, "topics").withColumnRenamed(
                "paper_count", "topic_size"
            ),
            "topic_id",
        )
        .join(
            read_table(spark, folder, "topic_trends").drop("label"),
            ["year", "topic_id"],
            "left",
        )
        .select(
            "work_id",
            "change",
            "year",
            "known_tokens",
            "previous_topic_id",
            "topic_id",
            "topic_score",
            "label",
            "topic_size",
            "total_papers",
            "paper_count",
            "topic_share",
        )
    )
