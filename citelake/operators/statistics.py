"""Summary statistics on the size and composition of the corpus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from citelake.functions.numbers import percent, total
from citelake.operators.relational import top_k, union_all, filter_not_null
from citelake.schemas import SOURCES


def build_corpus_overview(
    works_with_topic: DataFrame, work_authors: DataFrame, citations: DataFrame
) -> DataFrame:
    """Return a single row of exact corpus totals. The works must have a ``topic`` column."""
    group_counts = works_with_topic.groupBy("year", "source", "topic").count()
    work_stats = group_counts.agg(
        total("count").alias("total_works"),
        count_distinct("year").alias("years_covered"),
        count_distinct("source").alias("sources"),
        count_distinct("topic").alias("topics"),
    )
    return work_stats.select(
        "total_works",
        work_authors.agg(count_distinct("author_id")).scalar().alias("total_authors"),
        citations.agg(count("*")).scalar().alias("total_citations"),
        "years_covered",
        "sources",
        "topics",
    )


def overall_stats(works: DataFrame, metrics: DataFrame | None) -> DataFrame:
    """Count works, years, sources and resolved citations in one row. Citations are null if ``metrics`` is None."""
    group_counts = works.groupBy("year", "source").count()
    totals = group_counts.agg(
        total("count").alias("total_works"),
        count_distinct("year").alias("years_covered"),
        count_distinct("source").alias("sources"),
    )
    if metrics is None:
        return totals.withColumn("total_citations", lit(None).cast("bigint"))
    return totals.withColumn(
        "total_citations", metrics.agg(total("citation_count")).scalar()
    )


def yearly_stats(works: DataFrame) -> DataFrame:
    """Count works and distinct primary fields per year."""
    return (
        compute_field_year_stats(filter_not_null(works, "year"))
        .groupBy("year")
        .agg(
            F.sum("paper_count").alias("paper_count"),
            count("primary_field").alias("field_count"),
        )
    )


def compute_field_year_stats(works: DataFrame) -> DataFrame:
    """Count works per primary field and year, keeping nulls as a separate group."""
    return works.groupBy("primary_field", "year").agg(count("*").alias("paper_count"))


def top_fields(works: DataFrame, limit: int = 20) -> DataFrame:
    counts = (
        filter_not_null(works, "primary_field")
        .groupBy(col("primary_field").alias("field"))
        .count()
    )
    ranked = top_k(counts, [desc("count"), "field"], limit)
    return ranked.select("field", "rank", col("count").alias("paper_count"))


def compute_field_share(works: DataFrame, slices: int = 7) -> DataFrame:
    """Return the share of works in each of the top ``slices`` fields, grouping any remaining fields as "Other"."""
    total_with_field = works.agg(count("primary_field")).scalar()
    is_other = col("rank") > slices
    top_fields_total = F.sum(when(~is_other, col("paper_count")).otherwise(0)).over(
        Window.partitionBy()
    )
    shares = (
        top_fields(works, slices + 1)
        .withColumn("total", total_with_field)
        .select(
            "rank",
            when(is_other, "Other").otherwise(col("field")).alias("field"),
            when(is_other, col("total") - top_fields_total)
            .otherwise(col("paper_count"))
            .alias("paper_count"),
            "total",
        )
    )
    return shares.withColumn(
        "percentage", percent(col("paper_count"), col("total"))
    ).drop("total")


def compute_source_share(works: DataFrame) -> DataFrame:
    """Return the count and percentage of works per source, ranked by descending count.

    The unpartitioned windows are safe because they run over only one row per source.
    """
    counts = works.groupBy("source").agg(count("*").alias("paper_count"))
    return counts.select(
        "source",
        row_number().over(Window.orderBy(desc("paper_count"), "source")).alias("rank"),
        "paper_count",
        percent(
            col("paper_count"), F.sum("paper_count").over(Window.partitionBy())
        ).alias("percentage"),
    )


def build_year_source_matrix(
    works: DataFrame, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Count works per year, pivoted to one column per source."""
    source_counts = (
        count_if(col("source") == source).alias(source) for source in sources
    )
    return filter_not_null(works, "year").groupBy("year").agg(*source_counts)


def approx_yearly_overview(
    works: DataFrame,
    work_authors: DataFrame,
    citations: DataFrame,
    log2_registers: int = 14,
) -> DataFrame:
    """Return exact work counts and approximate distinct authors, venues and citing works, per year and overall.

    HyperLogLog sketches avoid shuffling the distinct values; the error is under 1% at the default size.
    Each table is sketched once by year, and the ``all`` row is the union of those sketches.
    """
    work_years = works.select("work_id", "year")

    def build_sketch(column: str, name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, log2_registers).alias(name)

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name, True)).alias(name)

    citations_with_year = citations.join(
        work_years.withColumnRenamed("work_id", "cited_work_id"), "cited_work_id"
    )
    sketches = union_all(
        [
            works.groupBy("year").agg(
                count("*").alias("paper_count"), build_sketch("venue_id", "venues")
            ),
            work_authors.join(work_years, "work_id")
            .groupBy("year")
            .agg(build_sketch("author_id", "authors")),
            citations_with_year.groupBy("year").agg(
                build_sketch("citing_work_id", "citing_works")
            ),
            works.sparkSession.range(1).select(col("id").alias("paper_count")),
        ]
    )
    periods = sketches.withColumn(
        "period", explode(array(col("year").cast("string"), lit("all")))
    )
    return (
        periods.filter(col("period").isNotNull())
        .groupBy("period")
        .agg(
            F.sum("paper_count").alias("paper_count"),
            *map(estimate_distinct, ("authors", "venues", "citing_works")),
        )
    )


def approx_influence_quantiles(
    metrics: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate PageRank and citation quantiles over cited works, with relative rank error at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    metric_names = ("pagerank", "citation_count")
    summary = metrics.filter(col("citation_count") > 0).agg(
        count("*").alias("cited_works"),
        *(
            percentile_approx(col(name).cast("double"), fractions, accuracy).alias(name)
            for name in metric_names
        ),
    )
    quantiles = summary.unpivot(
        "cited_works", list(metric_names), "metric", "values"
    ).select("metric", "cited_works", posexplode("values").alias("place", "value"))
    return quantiles.select(
        "metric",
        lit(list(percentiles))[col("place")].alias("percent"),
        "cited_works",
        "value",
    )
