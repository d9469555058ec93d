"""Bigram keyphrase extraction, which describes topics better than single terms do.

A bigram is a phrase if its words are adjacent more often than their frequencies predict, and it is
topical if it is more frequent in a topic than elsewhere (Tomokiyo and Hurst, 2003). Both are measured
by the log-likelihood ratio (Dunning, 1993), which, unlike mutual information, doesn't favour rare bigrams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log,
    signum,
    substring_index,
    when,
)

from citelake.functions.numbers import round_score, total
from citelake.functions.text import capitalise_first, is_stop_word, word_pairs
from citelake.functions.wordlists import GENERIC_TERMS
from citelake.operators.relational import top_k_per_group, filter_not_null
from citelake.scratch import StagedTable, stage

# Critical value at p = 0.001 under the null hypothesis that the two words are independent.
MIN_LOG_LIKELIHOOD_RATIO = 10.83

_BIGRAM_COLUMNS = ["first", "second"]


def extract_topic_phrases(
    works: DataFrame,
    work_topics: DataFrame,
    limit: int = 10,
    min_occurrences: int = 3,
    min_ratio: float = MIN_LOG_LIKELIHOOD_RATIO,
    filler_words: Sequence[str] = GENERIC_TERMS,
) -> DataFrame:
    """Return each topic's top phrases from its works' abstracts, ranked by ``topicality``.

    A phrase needs at least ``min_occurrences`` in the corpus and a ``cohesion`` of at least ``min_ratio``. It
    never spans punctuation or a stop word, and can't consist only of filler words.
    """
    abstracts = works.select("work_id", "abstract").join(
        filter_not_null(work_topics, "topic_id"), "work_id"
    )
    bigrams = abstracts.select(
        "topic_id", explode(word_pairs("abstract")).alias("phrase")
    )
    bigrams = bigrams.groupBy("topic_id", "phrase").agg(
        F.count("*").alias("topic_occurrences")
    )
    word_columns = {
        name: substring_index("phrase", " ", index)
        for name, index in zip(_BIGRAM_COLUMNS, (1, -1))
    }
    candidates = bigrams.withColumns(word_columns).filter(
        ~is_stop_word("first") & ~is_stop_word("second")
    )
    table = StagedTable(candidates, "word-pairs", pairs=total("topic_occurrences"))
    counts = table.read(works.sparkSession)
    total_bigrams = lit(table.totals["pairs"])

    def sum_occurrences(name: str, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("topic_occurrences").alias(name))

    frequent = sum_occurrences("occurrences", *_BIGRAM_COLUMNS).filter(
        col("occurrences") >= min_occurrences
    )
    phrases = (
        frequent.filter(
            ~(col("first").isin(*filler_words) & col("second").isin(*filler_words))
        )
        .join(sum_occurrences("as_first", "first"), "first")
        .join(sum_occurrences("as_second", "second"), "second")
        .withColumn(
            "cohesion",
            signed_log_likelihood_ratio(
                col("occurrences"), col("as_first"), col("as_second"), total_bigrams
            ),
        )
        .filter(col("cohesion") >= min_ratio)
    )
    topicality = signed_log_likelihood_ratio(
        col("topic_occurrences"), col("occurrences"), col("topic_pairs"), total_bigrams
    )
    phrase_counts = counts.join(stage(phrases, "phrases"), _BIGRAM_COLUMNS).join(
        sum_occurrences("topic_pairs", "topic_id"), "topic_id"
    )
    topical = phrase_counts.withColumn("topicality", topicality).filter(
        round_score("topicality") > 0
    )
    ranked = top_k_per_group(
        topical, ["topic_id"], [round_score("topicality").desc(), "phrase"], limit
    )
    return ranked.select(
        "topic_id",
        "rank",
        "phrase",
        "topic_occurrences",
        "occurrences",
        "cohesion",
        "topicality",
    )


def with_phrase_labels(topics: DataFrame, phrases: DataFrame) -> DataFrame:
    """Label each topic with its top-ranked phrase, falling back to its existing label."""
    top_phrases = phrases.filter("rank = 1").select("topic_id", "phrase")
    labelled = topics.join(top_phrases, "topic_id", "left").withColumn(
        "label", coalesce(capitalise_first("phrase"), "label")
    )
    return labelled.select(*topics.columns)


def signed_log_likelihood_ratio(
    n_ab: Column, n_a: Column, n_b: Column, n_total: Column
) -> Column:
    """Compute the log-likelihood ratio of events A and B against independence; negative if they co-occur less than expected."""
    n_ab, n_a, n_b, n_total = (
        count.cast("double") for count in (n_ab, n_a, n_b, n_total)
    )
    cells = (
        (n_ab, n_a, n_b),
        (n_a - n_ab, n_a, n_total - n_b),
        (n_b - n_ab, n_total - n_a, n_b),
        (n_total - n_a - n_b + n_ab, n_total - n_a, n_total - n_b),
    )
    terms = (
        when(
            observed > 0, observed * log(observed * n_total / (row_sum * col_sum))
        ).otherwise(0)
        for observed, row_sum, col_sum in cells
    )
    return 2 * signum(n_ab * n_total - n_a * n_b) * sum(terms)
