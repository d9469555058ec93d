"""Trend queries that use the provider-assigned primary field as the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citelake.functions.dates import within_years
from citelake.operators import bursts, trends
from citelake.queries.common import read_works
from citelake.sources.tables import read_table


def topic_trends(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
) -> DataFrame:
    """Return each topic's paper count and share per year. Topic and year filters don't affect the shares."""
    shares = trends.topic_trends(_assigned(spark, data_dir)).filter(
        within_years(col("year"), year_from, year_to)
    )
    return shares if topic is None else shares.filter(col("topic") == topic)


def topic_trends_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's paper count and share per calendar quarter."""
    return trends.compute_calendar_trends(_assigned(spark, data_dir), "quarter")


def topic_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's paper count and share per calendar month."""
    return trends.compute_calendar_trends(_assigned(spark, data_dir), "month")


def topic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth of each topic's yearly share relative to a moving-average baseline."""
    return trends.compute_topic_growth(topic_trends(spark, data_dir)).select(
        "topic",
        "year",
        "paper_count",
        "topic_share",
        "baseline_count",
        "baseline_share",
        "growth_rate",
    )


def emerging_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics whose share grew fastest in the latest year, excluding generic topic names."""
    return trends.emerging_topics(topic_trends(spark, data_dir)).select(
        "topic", "rank", "year", "paper_count", "topic_share", "growth_rate", "fallback"
    )


def topic_bursts(
    spark: SparkSession,
    data_dir: str,
    scale: float = 2.0,
    transition_penalty: float = 1.0,
) -> DataFrame:
    """Detect bursts: year ranges in which a topic's share of papers was well above its baseline."""
    return bursts.detect_topic_bursts(
        _load_topic_counts(spark, data_dir), scale, transition_penalty
    )


def explain_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each topic as growing, stable or declining."""
    return trends.classify_trends(_load_topic_counts(spark, data_dir))


def leading_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly time series of the top topics by mean share and by total paper count."""
    return trends.filter_top_topics(topic_trends(spark, data_dir))


def topic_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's yearly paper counts in descending year order."""
    return trends.build_topic_year_histogram(_load_topic_counts(spark, data_dir))


def topic_year_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense topic-by-year matrix for a heat map."""
    return trends.build_topic_year_matrix(_load_topic_counts(spark, data_dir))


def topic_authors(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return each topic's top authors by paper count."""
    work_authors, authors = (
        read_table(spark, data_dir, name) for name in ("work_authors", "authors")
    )
    return trends.rank_topic_authors(
        _assigned(spark, data_dir), work_authors, authors, limit
    )


def _assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.with_primary_field_as_topic(read_works(spark, data_dir))


def _load_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.count_works_by_topic(_assigned(spark, data_dir))
