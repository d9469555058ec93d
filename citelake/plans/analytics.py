"""Analytics job: compute topics, influence metrics, trends and dashboard aggregates from the curated tables.

Each stage overwrites its tables in a single folder and returns the row count of each table written.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from citelake import files, scratch
from citelake.config import (
    Config,
    GraphSettings,
    RankingSettings,
    TopicSettings,
    TrendSettings,
)
from citelake.operators import phrases, rankings, statistics, trends
from citelake.operators.features import tokenize_abstracts, filter_long_abstracts
from citelake.operators.forecasting import forecast_citations
from citelake.operators.graph import CitationGraph
from citelake.operators.indexing import get_latest_updates
from citelake.operators.topics import TopicModel, fit_topics, topic_catalog
from citelake.session import run_in_parallel
from citelake.sources.tables import read_balanced, read_table, swap_tables, write_tables

log = logging.getLogger(__name__)


def run_analytics(spark: SparkSession, config: Config) -> dict[str, int]:
    """Run the enabled stages in two parallel branches: trends depend on topics, and rankings on the graph."""
    processed_folder = config.folders.processed
    folder = config.folders.analytics

    def run_topics_and_trends() -> dict[str, int]:
        if not config.topics.enabled:
            return {}
        row_counts = run_topic_stage(
            read_balanced(spark, processed_folder, "works"), folder, config.topics
        )
        return row_counts | (
            run_trend_stage(spark, folder, config.trends)
            if config.trends.enabled
            else {}
        )

    with scratch.scope(spark):
        topic_row_counts, graph_row_counts = run_in_parallel(
            spark,
            run_topics_and_trends,
            lambda: run_graph_and_aggregates(spark, config),
        )
    return topic_row_counts | graph_row_counts


def run_graph_and_aggregates(spark: SparkSession, config: Config) -> dict[str, int]:
    """Run the stages that don't depend on topics."""
    processed_folder = config.folders.processed
    folder = config.folders.analytics
    row_counts, metrics = {}, None
    if config.graph.enabled:
        works, citations = (
            read_table(spark, processed_folder, name) for name in ("works", "citations")
        )
        row_counts = run_graph_stage(works, citations, folder, config.graph)
        metrics = read_table(spark, folder, "metrics")
    return row_counts | run_aggregate_stage(
        spark, processed_folder, metrics, folder, config.rankings
    )


def get_model_folder(folder: str) -> str:
    """Return the path of the saved topic model within the analytics folder."""
    return files.join(folder, "topic_model")


def run_topic_stage(
    works: DataFrame, folder: str, settings: TopicSettings = TopicSettings()
) -> dict[str, int]:
    """Fit and save a topic model, and use it to write ``topics`` and ``work_topics``."""
    spark = works.sparkSession
    fit_result = fit_topics(works, settings)
    row_counts, topics, _ = run_in_parallel(
        spark,
        lambda: write_tables(spark, {"work_topics": fit_result.work_topics}, folder),
        lambda: scratch.stage(fit_result.model.topics(settings.filler_words), "topics"),
        lambda: fit_result.model.save(get_model_folder(folder)),
    )
    work_topics = read_table(spark, folder, "work_topics")
    if settings.phrase_labels:
        top_phrases = phrases.extract_topic_phrases(
            works, work_topics, limit=1, filler_words=settings.filler_words
        )
        topics = phrases.with_phrase_labels(topics, top_phrases)
    return (
        write_tables(spark, {"topics": topic_catalog(topics, work_topics)}, folder)
        | row_counts
    )


def refresh_topics(
    spark: SparkSession, config: Config, outcomes: DataFrame
) -> dict[str, int]:
    """Incrementally update assignments, paper counts and trends from a merge's ``outcomes``, if a saved model exists.

    Unchanged works retain their topic. Only the remaining documents are tokenised and assigned a topic
    by the model, which is not retrained. The tables are swapped atomically.
    """
    folder = config.folders.analytics
    if not TopicModel.is_saved(spark, get_model_folder(folder)):
        return {}
    works = read_table(spark, config.folders.processed, "works").select(
        "work_id", "year", "abstract"
    )
    documents = scratch.stage(
        filter_long_abstracts(works).drop("abstract"), "documents"
    )
    unchanged_docs = documents.join(
        outcomes.filter(col("change") == "kept"), "work_id", "left_semi"
    )
    retained_assignments = (
        read_table(spark, folder, "work_topics")
        .drop("year")
        .join(unchanged_docs, "work_id")
    )
    unassigned_docs = scratch.stage(
        documents.join(retained_assignments, "work_id", "left_anti"), "pending"
    )
    model = TopicModel.load(spark, get_model_folder(folder))
    new_assignments = model.assign(
        tokenize_abstracts(works.join(unassigned_docs, "work_id", "left_semi"))
    )

    work_topics = scratch.stage(
        retained_assignments.union(
            new_assignments.select(*retained_assignments.columns)
        ),
        "work-topics",
    )
    topics = read_table(spark, folder, "topics")
    tables = {"topics": topic_catalog(topics, work_topics), "work_topics": work_topics}
    if config.trends.enabled:
        tables |= _build_trend_tables(topics, work_topics, config.trends)
    return swap_tables(spark, tables, folder)


def run_model_update(
    updates: DataFrame, folder: str, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Incrementally train the saved model on each updated work's latest version and refresh the terms in ``topics``.

    Topic IDs and labels are preserved, so assignments and trends remain valid. Returns the topics with their
    drift and a suggested label based on the updated model. The model stores the highest processed ``update_id``
    as a high-water mark and skips updates at or below it, so reruns are idempotent.
    """
    spark = updates.sparkSession

    def update_model() -> DataFrame:
        previous_model = TopicModel.load(spark, get_model_folder(folder))
        stored_topics = read_table(spark, folder, "topics")
        high_water_mark = previous_model.last_update_id
        new_updates = (
            updates
            if high_water_mark is None
            else updates.filter(col("update_id") > high_water_mark)
        )
        last_update_id = new_updates.agg(
            coalesce(F.max("update_id"), lit(high_water_mark))
        ).first()[0]
        documents = tokenize_abstracts(
            get_latest_updates(new_updates).select("work_id", "abstract")
        )
        model = replace(
            previous_model.updated(documents, settings.update_decay),
            last_update_id=last_update_id,
        )
        model_topics = model.topics(settings.filler_words).withColumnRenamed(
            "label", "suggested_label"
        )
        updated_topics = scratch.stage(
            stored_topics.select("topic_id", "label", "paper_count").join(
                model_topics, "topic_id"
            ),
            "topics",
        )
        model.save(get_model_folder(folder))
        swap_tables(spark, {"topics": updated_topics}, folder)
        new_document_count = lit(model.documents - previous_model.documents).cast(
            "bigint"
        )
        return updated_topics.join(model.drift(previous_model), "topic_id").withColumn(
            "new_documents", new_document_count
        )

    return scratch.stage_result(spark, "topics", update_model)


def assign_topics_to_updates(updates: DataFrame, folder: str) -> DataFrame:
    """Assign topics to the latest version of each updated work using the saved model, without retraining it."""
    model = TopicModel.load(updates.sparkSession, get_model_folder(folder))
    documents = tokenize_abstracts(
        get_latest_updates(updates).select("work_id", "update_id", "year", "abstract")
    )
    assignments = model.assign(documents)
    return assignments.select(
        "work_id",
        "update_id",
        "year",
        "known_tokens",
        "topic_id",
        "topic_score",
        "mixture",
    )


def run_graph_stage(
    works: DataFrame,
    citations: DataFrame,
    folder: str,
    settings: GraphSettings = GraphSettings(),
) -> dict[str, int]:
    """Write ``metrics`` with each work's PageRank, community and citation count."""
    graph = CitationGraph(works, citations)
    metrics = graph.metrics(settings)
    log.info(
        "the citation graph has %d vertices and %d edges",
        graph.vertex_count,
        graph.edge_count,
    )
    return write_tables(works.sparkSession, {"metrics": metrics}, folder)


def run_trend_stage(
    spark: SparkSession, folder: str, settings: TrendSettings = TrendSettings()
) -> dict[str, int]:
    """Write ``topic_trends`` and ``emerging_topics`` from the topic tables in the folder."""
    topic_tables = (
        read_table(spark, folder, name) for name in ("topics", "work_topics")
    )
    return write_tables(spark, _build_trend_tables(*topic_tables, settings), folder)


def run_forecast(
    spark: SparkSession, config: Config, year: int
) -> dict[str, float | None]:
    """Write ``citation_forecasts`` for a year, and return the error metrics if the corpus already covers it."""
    works, citations = (
        read_table(spark, config.folders.processed, name)
        for name in ("works", "citations")
    )
    with scratch.scope(spark):
        forecast = forecast_citations(works, citations, year)
        write_tables(
            spark, {"citation_forecasts": forecast.rows}, config.folders.analytics
        )
        errors = forecast.errors()
    log.info(
        "mean squared log errors of the citation estimates for %d: %s", year, errors
    )
    return errors


def run_aggregate_stage(
    spark: SparkSession,
    processed_folder: str,
    metrics: DataFrame | None,
    folder: str,
    settings: RankingSettings = RankingSettings(),
) -> dict[str, int]:
    """Write the dashboard aggregate tables. Rankings are skipped if ``metrics`` is None."""
    works = read_table(spark, processed_folder, "works")
    tables = {
        "yearly_stats": statistics.yearly_stats(works),
        "field_stats": statistics.compute_field_year_stats(works),
        "overall_stats": statistics.overall_stats(works, metrics),
    }
    if metrics is not None:
        authors, work_authors = (
            read_table(spark, processed_folder, name)
            for name in ("authors", "work_authors")
        )
        tables["top_papers"] = rankings.top_papers(
            works, metrics, limit=settings.top_papers, titled_only=False
        )
        tables["top_authors"] = rankings.top_authors(
            authors, work_authors, metrics, limit=settings.top_authors
        )
    return write_tables(spark, tables, folder)


def _build_trend_tables(
    topics: DataFrame, work_topics: DataFrame, settings: TrendSettings
) -> dict[str, DataFrame]:
    labels = topics.select(col("topic_id").alias("topic"), "label")
    series = scratch.checkpoint(
        trends.topic_trends(trends.with_learned_topic(work_topics)).join(
            labels, "topic"
        )
    )
    emerging = trends.emerging_topics(
        series, "label", settings, limit=labels.count(), rounded=False
    )
    return {
        "topic_trends": series.withColumnRenamed("topic", "topic_id"),
        "emerging_topics": emerging.withColumnRenamed("topic", "topic_id"),
    }
