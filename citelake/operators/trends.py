"""Topic trend analysis.

The operators take works with a ``topic`` column, which may hold a learned topic ID or any subject,
such as the provider's primary field. After the first aggregation they process one row per topic
and period, regardless of corpus size. Operators that read these rows more than once checkpoint
them first, so the corpus is scanned only once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    lead,
    lit,
    lower,
    map_from_entries,
    month,
    quarter,
    reverse,
    row_number,
    struct,
    substring_index,
    try_element_at,
    when,
    year,
)

from citelake.config import TrendSettings
from citelake.functions.arrays import collect_sorted
from citelake.functions.numbers import percent
from citelake.operators.relational import (
    top_k,
    top_k_per_group,
    union_all,
    filter_not_null,
)
from citelake.scratch import checkpoint

# Round shares and growth rates to this many decimals so floating-point error doesn't break ties.
_DECIMALS = 9

# A topic is stable while its count changes by no more than this percentage.
_STABLE_THRESHOLD_PERCENT = 10

_FALLBACK_TOPIC_COUNT = 10


def with_primary_field_as_topic(works: DataFrame) -> DataFrame:
    """Add a ``topic`` column containing each work's primary field."""
    return works.withColumn("topic", col("primary_field"))


def with_learned_topic(work_topics: DataFrame) -> DataFrame:
    """Rename ``topic_id`` to ``topic`` in the topic assignments."""
    return work_topics.withColumnRenamed("topic_id", "topic")


def count_works_by_topic(
    assignments: DataFrame, period_cols: Sequence[str] = ("year",)
) -> DataFrame:
    """Count works per period and topic, excluding rows where either is null."""
    return (
        filter_not_null(assignments, *period_cols, "topic")
        .groupBy(*period_cols, "topic")
        .agg(count("*").alias("paper_count"))
    )


def topic_trends(
    assignments: DataFrame, period_cols: Sequence[str] = ("year",)
) -> DataFrame:
    """Compute each topic's count per period and its share of that period's works with a topic."""
    counts = count_works_by_topic(assignments, period_cols)
    totals = counts.groupBy(*period_cols).agg(
        F.sum("paper_count").alias("total_papers")
    )
    return counts.join(totals, list(period_cols)).withColumn(
        "topic_share", col("paper_count") / col("total_papers")
    )


def compute_calendar_trends(assignments: DataFrame, granularity: str) -> DataFrame:
    """Compute :func:`topic_trends` by ``quarter`` or ``month`` of the publication date."""
    extractors = {"quarter": quarter, "month": month}
    if granularity not in extractors:
        raise ValueError(
            f"granularity must be 'quarter' or 'month', not {granularity!r}"
        )
    with_period = assignments.withColumns(
        {"year": year("pub_date"), granularity: extractors[granularity]("pub_date")}
    )
    return topic_trends(with_period, ("year", granularity))


def compute_topic_growth(
    trends: DataFrame, settings: TrendSettings = TrendSettings(), rounded: bool = True
) -> DataFrame:
    """Compute the growth of each yearly share relative to its mean over the topic's preceding years with works.

    Years with too few current or baseline papers are excluded because their growth rate is mostly noise.
    """
    baseline_window = (
        Window.partitionBy("topic")
        .orderBy("year")
        .rowsBetween(-settings.baseline_periods, -1)
    )
    baselines = {
        "baseline_count": avg("paper_count").over(baseline_window),
        "baseline_share": avg("topic_share").over(baseline_window),
    }
    growth_rate = col("topic_share") / col("baseline_share") - 1
    return (
        trends.withColumns(baselines)
        .filter(col("baseline_count") >= settings.min_baseline_papers)
        .filter(col("paper_count") >= settings.min_current_papers)
        .withColumn(
            "growth_rate", F.round(growth_rate, _DECIMALS) if rounded else growth_rate
        )
    )


def emerging_topics(
    trends: DataFrame,
    label_col: str = "topic",
    settings: TrendSettings = TrendSettings(),
    limit: int = 10,
    rounded: bool = True,
) -> DataFrame:
    """Return the topics whose share grew by more than the threshold in the latest year, ranked by growth rate.

    If none qualify, return up to ten topics with positive growth, flagged as ``fallback``. Topics
    whose label in ``label_col`` starts with a generic word are always excluded.
    """
    trends = checkpoint(trends)
    first_word = lower(substring_index(label_col, " ", 1))
    candidates = (
        compute_topic_growth(trends, settings, rounded)
        .filter(col("year") == trends.agg(F.max("year")).scalar())
        .filter(col("growth_rate") > min(0, settings.emerging_threshold))
        .filter(~first_word.isin(*settings.generic_labels))
    )
    is_emerging = col("growth_rate") > settings.emerging_threshold
    return (
        top_k(candidates, [desc("growth_rate"), "topic"], limit)
        .withColumn("fallback", ~bool_or(is_emerging).over(Window.partitionBy()))
        .filter(
            is_emerging | (col("fallback") & (col("rank") <= _FALLBACK_TOPIC_COUNT))
        )
    )


def classify_trends(counts: DataFrame) -> DataFrame:
    """Classify each topic as growing, stable or declining based on its last two yearly counts."""
    recency_window = Window.partitionBy("topic").orderBy(desc("year"))
    latest = counts.select(
        "topic",
        "year",
        "paper_count",
        lead("year").over(recency_window).alias("previous_year"),
        lead("paper_count").over(recency_window).alias("previous_count"),
        row_number().over(recency_window).alias("age"),
    ).filter(col("age") == 1)
    previous_count = coalesce("previous_count", "paper_count")
    delta = col("paper_count") - previous_count
    direction = (
        when(100 * delta > _STABLE_THRESHOLD_PERCENT * previous_count, "growing")
        .when(100 * delta > -_STABLE_THRESHOLD_PERCENT * previous_count, "stable")
        .otherwise("declining")
    )
    return latest.drop("age").withColumns(
        {"growth_percent": percent(delta, previous_count, 1), "direction": direction}
    )


def filter_top_topics(
    trends: DataFrame, top_by_share: int = 5, top_by_papers: int = 8
) -> DataFrame:
    """Return the full time series of the top topics by mean share and by total paper count."""
    trends = checkpoint(trends)
    scores = trends.groupBy("topic").agg(
        F.round(avg("topic_share"), _DECIMALS).alias("avg_share"),
        F.sum("paper_count").cast("double").alias("total_papers"),
    )

    def rank_topics(criterion: str, k: int) -> DataFrame:
        scored = scores.select(
            lit(criterion).alias("criterion"), "topic", col(criterion).alias("score")
        )
        return top_k(scored, [desc("score"), "topic"], k)

    top_topics = union_all(
        [
            rank_topics("avg_share", top_by_share),
            rank_topics("total_papers", top_by_papers),
        ]
    )
    return trends.join(top_topics, "topic").select(
        "criterion", "topic", "year", "rank", "score", "paper_count", "topic_share"
    )


def build_topic_year_histogram(counts: DataFrame) -> DataFrame:
    """Return one row per topic with arrays of its years and counts, in descending year order."""
    series = counts.groupBy("topic").agg(
        reverse(collect_sorted("year", "paper_count")).alias("series"),
        F.sum("paper_count").alias("total_papers"),
    )
    return series.select(
        "topic",
        col("series.year").alias("years"),
        col("series.paper_count").alias("paper_counts"),
        "total_papers",
    )


def build_topic_year_matrix(counts: DataFrame) -> DataFrame:
    """Build a dense heat map of every topic by every year with works, normalised by the maximum count."""
    counts = checkpoint(counts)
    counts_by_year = map_from_entries(collect_list(struct("year", "paper_count")))
    topic_rows = counts.groupBy("topic").agg(counts_by_year.alias("by_year"))
    extent = counts.agg(
        struct(
            collect_set("year").alias("years"), F.max("paper_count").alias("fullest")
        )
    ).scalar()
    cells = topic_rows.withColumn("extent", extent).withColumn(
        "year", explode("extent.years")
    )
    paper_count = coalesce(try_element_at("by_year", "year"), lit(0))
    return cells.select(
        "topic",
        "year",
        paper_count.alias("paper_count"),
        (paper_count / col("extent.fullest")).alias("intensity"),
    )


def rank_topic_authors(
    assignments: DataFrame, work_authors: DataFrame, authors: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each topic's top authors, ranked by their number of ``work_authors`` rows."""
    counts = (
        work_authors.join(
            filter_not_null(assignments, "topic").select("work_id", "topic"), "work_id"
        )
        .groupBy("topic", "author_id")
        .agg(count("*").alias("paper_count"))
        .join(authors.select("author_id", "name"), "author_id")
    )
    ranked = top_k_per_group(
        counts, ["topic"], [desc("paper_count"), "author_id"], limit
    )
    return ranked.select("topic", "author_id", "rank", "name", "paper_count")
