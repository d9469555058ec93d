"""Detect periods of elevated topic activity with a two-state burst model (Kleinberg, 2002).

Growth rates only compare a year with the previous one or two, so they mistake noise for trends. In this model a
topic is either at its baseline share of all papers or at a multiple of it, and entering a burst incurs a
transition cost. The Viterbi algorithm finds the minimum-cost state sequence for the whole series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    lit,
    log,
    log1p,
    map_from_entries,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from citelake.functions.arrays import collect_sorted, let, map_runs
from citelake.operators.relational import with_column_computed_once
from citelake.scratch import checkpoint


def detect_topic_bursts(
    counts_df: DataFrame, scale: float = 2.0, reluctance: float = 1.0
) -> DataFrame:
    """Return one row per burst, with its year range and paper count.

    The input comes from :func:`~citelake.operators.trends.count_works_by_topic`. During a burst, the odds that a
    paper has the topic are ``scale`` times the baseline. The cost of entering a burst is ``reluctance`` (Kleinberg's
    gamma) times the log of the number of years with papers. ``strength`` is the log-likelihood gain over the
    baseline, and ``is_ongoing`` is true if the burst extends to the latest year.
    """
    if scale <= 1 or reluctance < 0:
        raise ValueError("scale must be above 1, and reluctance at least 0")
    counts_df = checkpoint(counts_df)
    yearly_totals_df = counts_df.groupBy("year").agg(
        F.sum("paper_count").alias("total")
    )
    corpus_df = yearly_totals_df.agg(
        struct(
            collect_sorted("year", "total").alias("years"),
            F.sum("total").alias("papers"),
        )
    )
    counts_by_year = map_from_entries(collect_list(struct("year", "paper_count")))
    topics_df = counts_df.groupBy("topic").agg(
        counts_by_year.alias("by_year"), F.sum("paper_count").alias("papers")
    )
    baseline_share = col("papers") / col("corpus.papers")

    def with_papers_and_gain(period: Column) -> Column:
        paper_count = zeroifnull(try_element_at("by_year", period["year"]))
        gain = paper_count * log1p(lit(scale - 1)) - period["total"] * log1p(
            (scale - 1) * baseline_share
        )
        return period.withField("papers", paper_count).withField("gain", gain)

    def slice_burst(start: Column, length: Column) -> Column:
        return when(col("states")[start], F.slice("series", start + 1, length))

    def sum_over_burst(field: str) -> Column:
        return aggregate(f"burst.{field}", lit(0.0), lambda acc, x: acc + x)

    topics_df = topics_df.withColumn("corpus", corpus_df.scalar())
    transition_cost = reluctance * log(size("series"))
    series_df = with_column_computed_once(
        topics_df, "series", transform("corpus.years", with_papers_and_gain)
    )
    decoded_df = with_column_computed_once(
        series_df, "states", viterbi_states(col("series.gain"), transition_cost)
    )
    bursts_df = decoded_df.withColumn(
        "burst", explode(array_compact(map_runs(col("states"), slice_burst)))
    )
    return bursts_df.select(
        "topic",
        array_min("burst.year").alias("first_year"),
        array_max("burst.year").alias("last_year"),
        sum_over_burst("papers").cast("bigint").alias("paper_count"),
        (baseline_share * sum_over_burst("total")).alias("expected_count"),
        sum_over_burst("gain").alias("strength"),
        (array_max("burst.year") == array_max("series.year")).alias("is_ongoing"),
    )


def viterbi_states(gains: Column, transition_cost: Column) -> Column:
    """Return the boolean state sequence that maximises in-burst ``gains`` minus ``transition_cost`` per burst.

    Ties favour the baseline (False) state.
    """

    def make_path(score: Column, states: Column) -> Column:
        return struct(score.alias("worth"), states.alias("flags"))

    def extend_paths(paths: Column, gain: Column) -> Column:
        baseline_path, burst_path = paths[0], paths[1]
        best_to_baseline = when(
            burst_path["worth"] > baseline_path["worth"], burst_path
        ).otherwise(baseline_path)
        new_burst_path = make_path(
            baseline_path["worth"] - transition_cost, baseline_path["flags"]
        )
        best_to_burst = when(
            burst_path["worth"] > new_burst_path["worth"], burst_path
        ).otherwise(new_burst_path)
        return array(
            make_path(
                best_to_baseline["worth"],
                array_append(best_to_baseline["flags"], False),
            ),
            make_path(
                best_to_burst["worth"] + gain,
                array_append(best_to_burst["flags"], True),
            ),
        )

    empty_states = array().cast("array<boolean>")
    final_paths = aggregate(
        gains,
        array(
            make_path(lit(0.0), empty_states),
            make_path(lit(float("-inf")), empty_states),
        ),
        extend_paths,
    )
    return let(
        final_paths,
        lambda paths: when(paths[1]["worth"] > paths[0]["worth"], paths[1]).otherwise(
            paths[0]
        )["flags"],
    )
