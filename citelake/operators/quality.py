"""Data quality checks for the ingested records and the corpus built from them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    struct,
    substring,
)

from citelake.functions.identifiers import is_null_or_empty, null_if_empty
from citelake.functions.numbers import percent, safe_ratio, total
from citelake.operators.curation import dedup_works
from citelake.operators.relational import union_all
from citelake.schemas import ID_COLUMN

# Maximum acceptable rate for each quality metric.
QUALITY_THRESHOLDS = {
    "missing_abstract": 0.2,
    "missing_doi": 0.3,
    "missing_authors": 0.05,
    "duplicate": 0.1,
}


def aggregate_with_total(per_source: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by ``source`` and add a grand total row with the source ``total``, in a single pass."""
    exploded = per_source.withColumn("source", explode(array("source", lit("total"))))
    return exploded.groupBy("source").agg(
        *(value.alias(name) for name, value in aggregates.items())
    )


def ingest_summary(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise the ingested records per source and in total. A record without an id counts as an error."""

    def summarize(source: str, records: DataFrame) -> DataFrame:
        reference_count = (
            array_size("referenced_works")
            if "referenced_works" in records.columns
            else lit(0)
        )
        record_id = null_if_empty(col(ID_COLUMN[source]))
        return records.agg(
            lit(source).alias("source"),
            count("*").alias("records"),
            count_if(record_id.isNull()).alias("errors"),
            count_distinct(record_id).alias("distinct_ids"),
            count_distinct(substring("_ingested_at", 1, 10), "_batch_id").alias(
                "batches"
            ),
            total(reference_count).alias("reference_count"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )

    counts = {
        name: total(name)
        for name in ("records", "errors", "distinct_ids", "batches", "reference_count")
    }
    summaries = union_all(summarize(source, records) for source, records in raw.items())
    return aggregate_with_total(
        summaries, **counts, last_ingested_at=F.max("last_ingested_at")
    )


def build_quality_report(
    records: DataFrame, thresholds: Mapping[str, float] = QUALITY_THRESHOLDS
) -> DataFrame:
    """Check the missing-value rates of the deduplicated works and the duplicate rate of the records."""
    missing_flags = {
        "missing_abstract": is_null_or_empty("abstract"),
        "missing_doi": is_null_or_empty("doi"),
        "missing_authors": coalesce(array_size("authors"), lit(0)) == 0,
    }
    # Compute the flags before deduplicating so that the text columns aren't shuffled.
    counts = dedup_works(records.withColumns(missing_flags)).agg(
        count("*").alias("works"),
        *(count_if(name).alias(name) for name in missing_flags),
    )
    metrics = {name: (col(name), col("works")) for name in missing_flags}
    metrics["duplicate"] = (col("records") - col("works"), col("records"))
    checks = (
        struct(
            lit(name).alias("metric"),
            affected_count.alias("affected"),
            total_count.alias("total"),
            safe_ratio(affected_count, total_count).alias("rate"),
            lit(float(thresholds[name])).alias("threshold"),
        )
        for name, (affected_count, total_count) in metrics.items()
    )
    report = counts.withColumn("records", records.agg(count("*")).scalar()).select(
        inline(array(*checks))
    )
    return report.withColumn("passed", col("rate") <= col("threshold"))


def compute_missing_rates(works: DataFrame) -> DataFrame:
    """Compute the percentage of works missing each of abstract, year, DOI and source."""
    missing_flags = {
        "abstract": is_null_or_empty("abstract"),
        "year": col("year").isNull(),
        "doi": is_null_or_empty("doi"),
        "source": is_null_or_empty("source"),
    }
    rates = (
        percent(count_if(is_missing), count("*"), 1).alias(f"missing_{name}")
        for name, is_missing in missing_flags.items()
    )
    return works.agg(count("*").alias("total_works"), *rates)


def compute_corpus_balance(
    works: DataFrame,
    check_year: int = 2025,
    max_percent: float = 25,
    recent_from: int = 2024,
    num_years: int = 20,
) -> DataFrame:
    """Compute the distribution of works over the latest years and by source, and check ``check_year`` for skew.

    Ingesting newest-first tends to over-represent the current year, which distorts every trend.
    """
    # Every section derives from one row per year and source, so the corpus is scanned only once.
    year_source_counts = works.groupBy("year", "source").count()
    facets = year_source_counts.selectExpr(
        "stack(2, 'year', year, string(year), 'source', 0, source) AS (section, year, item)",
        "count",
    )
    section_window = Window.partitionBy("section")
    counts = (
        facets.filter(col("year").isNotNull())
        .fillna({"item": "unknown"})
        .groupBy("section", "year", "item")
        .agg(F.sum("count").alias("paper_count"))
        .withColumn(
            "is_listed",
            dense_rank().over(section_window.orderBy(desc("year"))) <= num_years,
        )
    )
    distribution = counts.filter("is_listed").withColumn(
        "percentage",
        percent(col("paper_count"), F.sum("paper_count").over(section_window), 1),
    )
    is_year = col("section") == "year"
    recent = counts.filter(is_year & (col("year") >= recent_from)).withColumn(
        "section", lit("recent")
    )
    diagnosis = distribution.filter(is_year & (col("year") == check_year)).agg(
        lit("diagnosis").alias("section"),
        lit(str(check_year)).alias("item"),
        total("paper_count").alias("paper_count"),
        total("percentage").alias("percentage"),
        (total("percentage") <= max_percent).alias("is_balanced"),
    )
    return union_all([distribution, recent, diagnosis]).select(
        "section", "item", "paper_count", "percentage", "is_balanced"
    )
