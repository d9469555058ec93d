"""Corpus size, distribution and completeness statistics."""

from pyspark.sql import DataFrame, SparkSession

from citelake.operators import quality, statistics
from citelake.operators.trends import with_primary_field_as_topic
from citelake.queries.common import read_works
from citelake.sources.tables import read_table


def corpus_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's summary metrics, using primary fields as topics."""
    work_authors, citations = (
        read_table(spark, data_dir, name) for name in ("work_authors", "citations")
    )
    return statistics.build_corpus_overview(
        with_primary_field_as_topic(read_works(spark, data_dir)),
        work_authors,
        citations,
    )


def approx_yearly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for the corpus overview, per year and overall."""
    work_authors, citations = (
        read_table(spark, data_dir, name) for name in ("work_authors", "citations")
    )
    return statistics.approx_yearly_overview(
        read_works(spark, data_dir), work_authors, citations
    )


def yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers and distinct primary fields per publication year."""
    return statistics.yearly_stats(read_works(spark, data_dir))


def field_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per primary field and year."""
    return statistics.compute_field_year_stats(read_works(spark, data_dir))


def top_fields(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top primary fields by paper count."""
    return statistics.top_fields(read_works(spark, data_dir), limit)


def field_share(spark: SparkSession, data_dir: str, slices: int = 7) -> DataFrame:
    """Compute each top field's share of papers, grouping the remaining fields as "Other"."""
    return statistics.compute_field_share(read_works(spark, data_dir), slices)


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's paper count and share of the corpus."""
    return statistics.compute_source_share(read_works(spark, data_dir))


def year_source_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per year, pivoted to one column per source."""
    return statistics.build_year_source_matrix(read_works(spark, data_dir))


def corpus_balance(
    spark: SparkSession, data_dir: str, watch_year: int = 2025
) -> DataFrame:
    """Report whether the corpus is balanced across years and sources."""
    return quality.compute_corpus_balance(
        read_works(spark, data_dir), watch_year, recent_from=watch_year - 1
    )


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value percentages for abstract, year, DOI and source."""
    return quality.compute_missing_rates(read_works(spark, data_dir))
