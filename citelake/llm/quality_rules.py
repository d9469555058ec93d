"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

The method is Learn then Test (Angelopoulos et al., 2021). Candidate cutoffs form a grid from strict to
lenient that is fixed before any label is seen, so all labelled documents serve as a holdout. In every
stratum, each candidate gets an exact binomial test of the null hypothesis that it rejects too many good
documents. Candidates are nested, so fixed-sequence testing from the most lenient needs no multiple-testing
correction; a Bonferroni correction is applied across strata. Any certified candidate may then be chosen.
Everything here runs in Spark SQL.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    ceil,
    col,
    concat_ws,
    count_if,
    exp,
    factorial,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from citelake import scratch
from citelake.functions.arrays import let
from citelake.functions.numbers import safe_ratio, total
from citelake.llm.rows import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    deduplicate_by_key,
    text_or_empty,
    words,
)
from citelake.operators.relational import first_per_group, with_column_computed_once

# Baseline cutoff per signal, above which a text is usually suspect. Each candidate scales them all by its leniency.
DEFAULT_CUTOFFS = {
    "symbols_per_word": 0.1,
    "duplicate_line_share": 0.3,
    "repeated_word_share": 0.4,
    "capital_share": 0.2,
    "non_letter_share": 0.25,
    "mean_word_length": 10.0,
}


@dataclass(frozen=True)
class RiskPolicy:
    """Bounds every stratum's false rejection rate by ``max_false_rejection``, with probability ``confidence``.

    The bound applies to documents that pass the base rules. Strata with fewer than ``min_stratum_labels``
    good labelled documents, and documents with a null stratum, are pooled and share a single guarantee.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_stratum_labels: int = 150
    usual_cutoffs: Mapping[str, float] = field(default_factory=DEFAULT_CUTOFFS.copy)
    leniencies: tuple[float, ...] = tuple(2 ** (step / 8) for step in range(-8, 25))

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )

    def severity(self) -> Column:
        """Return the minimum leniency at which a document passes every cutoff."""
        return array_max(
            array(
                *(col(name) / baseline for name, baseline in self.usual_cutoffs.items())
            )
        )


def judge(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    policy: RiskPolicy | None = None,
) -> DataFrame:
    """Return the output of :func:`compute_signals` with ``leniency``, ``broken_rules`` and the ``kept`` flag.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels are ignored, and a
    document with conflicting labels counts as good. A null or empty text has no words and fails the base
    rules. A value equal to its cutoff passes. If there are too few labels to certify any cutoff,
    ``leniency`` is null and only the base rules apply. ``pooled`` marks small strata, for which the
    guarantee holds only in aggregate. Rows are deduplicated by id, rows with a null id are dropped, and
    other columns are ignored.
    """
    policy = policy or RiskPolicy()
    signals_df = scratch.stage(compute_signals(docs, stratum), "quality-signals")
    return apply_cutoffs(signals_df, calibrate(signals_df, labels, policy), policy)


def compute_signals(
    docs: DataFrame,
    stratum: str = "lang",
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute counts and ratios over each full text, and set ``base_failed`` if it is too short or repetitive."""
    docs = deduplicate_by_key(
        docs,
        "doc_id",
        text_or_empty().alias("text"),
        col(stratum).cast("string").alias("stratum"),
    )
    tokenized = with_column_computed_once(docs, "words", words()).withColumns(
        {
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
            # Strip whitespace, combining marks, and lowercase and caseless letters.
            "marks": regexp_replace(
                "text", rf"[\p{{Ll}}{WHITESPACE_CHARS}\p{{Lo}}\p{{Lm}}\p{{M}}]+", ""
            ),
        }
    )
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("marks", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("marks", lit(r"\p{L}")),
        "n_non_letters": regexp_count("marks", lit(r"\P{L}")),
    }
    counts_df = tokenized.select(
        "doc_id",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
        "stratum",
    )
    n_words = col("n_words")
    word_chars = col("word_chars")
    n_repeat_words = col("n_repeat_words")
    return counts_df.withColumns(
        {
            "base_failed": (n_words < min_words)
            | (100 * n_repeat_words > max_repeat_percent * n_words),
            "symbols_per_word": safe_ratio(col("n_symbols"), n_words),
            "duplicate_line_share": safe_ratio(col("n_dup_lines"), col("n_lines")),
            "repeated_word_share": safe_ratio(n_repeat_words, n_words),
            "capital_share": safe_ratio(col("n_capitals"), word_chars),
            "non_letter_share": safe_ratio(col("n_non_letters"), word_chars),
            "mean_word_length": safe_ratio(word_chars, n_words),
        }
    )


def calibrate(
    signals_df: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Select each stratum's certified ``leniency`` with the fewest holdout errors, along with its test statistics.

    The pooled group has a null ``stratum``. Ties go to the candidate closest to the baseline cutoffs.
    """
    error_counts = scratch.StagedTable(
        _count_errors_by_leniency(signals_df, labels, policy),
        "holdout",
        strata=count_if(col("leniency") == policy.leniencies[0]),
    )
    alpha_per_stratum = (1 - policy.confidence) / max(1, error_counts.totals["strata"])
    p_value = binomial_lower_tail(
        col("good_rejected"), col("good"), policy.max_false_rejection
    )
    candidates = error_counts.read(signals_df.sparkSession).withColumn(
        "p_value", p_value
    )
    is_certified = col("p_value") <= alpha_per_stratum
    order = [
        is_certified.desc(),
        col("good_rejected") + col("bad_kept"),
        F.abs(log("leniency")),
        "leniency",
    ]
    selected = first_per_group(candidates, ["stratum"], order)
    return scratch.stage(
        selected.withColumn("leniency", when(is_certified, col("leniency"))), "cutoffs"
    )


def apply_cutoffs(
    signals_df: DataFrame, cutoffs: DataFrame, policy: RiskPolicy
) -> DataFrame:
    """Evaluate document signals against calibrated cutoffs, which may come from another corpus."""
    pooled_leniency = (
        cutoffs.filter(col("stratum").isNull()).agg(F.max("leniency")).scalar()
    )
    stratum_cutoffs = cutoffs.select("stratum", struct("leniency").alias("own"))
    leniency = when(col("own").isNull(), pooled_leniency).otherwise(col("own.leniency"))
    violations = [
        when(col(name) / baseline > col("leniency"), name)
        for name, baseline in policy.usual_cutoffs.items()
    ]
    return (
        signals_df.join(stratum_cutoffs, "stratum", "left")
        .select(
            *signals_df.columns,
            leniency.alias("leniency"),
            col("own").isNull().alias("pooled"),
        )
        .withColumn("broken_rules", array_compact(array(*violations)))
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
    )


def binomial_lower_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Return ``P[Binomial(trials, rate) <= successes]``, or 1 at or above the mean, where no test rejects.

    Terms are summed in descending order, stopping once the remainder is below double precision.
    """
    log_largest_term = (
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(trials - successes)
        + successes * math.log(rate)
        + (trials - successes) * math.log1p(-rate)
    )

    def add_term(acc: Column, count: Column) -> Column:
        next_term = acc["term"] * count * (1 - rate) / ((trials - count + 1) * rate)
        return struct(next_term.alias("term"), (acc["sum"] + acc["term"]).alias("sum"))

    counts = sequence(
        successes, greatest(successes - ceil(12 * sqrt(successes)), lit(0)), lit(-1)
    )
    initial = struct(exp(log_largest_term).alias("term"), lit(0.0).alias("sum"))
    return when(
        successes < trials * rate, aggregate(counts, initial, add_term)["sum"]
    ).otherwise(1.0)


def _count_errors_by_leniency(
    signals_df: DataFrame, labels: DataFrame, policy: RiskPolicy
) -> DataFrame:
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("quality") > 0).alias("is_good"))
        .dropna()
    )
    labelled = signals_df.filter(~col("base_failed")).join(doc_labels, "doc_id")
    leniency_grid = array(
        *(lit(float(leniency)) for leniency in sorted(set(policy.leniencies)))
    )
    n_failed_levels = let(
        policy.severity(),
        lambda severity: size(F.filter(leniency_grid, lambda level: severity > level)),
    )
    histogram = labelled.groupBy(
        "stratum", "is_good", n_failed_levels.alias("failed_rungs")
    ).count()

    def doc_count_if(condition: Column) -> Column:
        return when(condition, col("count"))

    is_good = col("is_good")
    is_rejected = col("rung") < col("failed_rungs")
    has_enough_labels = (
        F.sum(doc_count_if(is_good)).over(Window.partitionBy("stratum"))
        >= policy.min_stratum_labels
    )
    return (
        histogram.withColumn("stratum", when(has_enough_labels, col("stratum")))
        .select("*", posexplode(leniency_grid).alias("rung", "leniency"))
        .groupBy("stratum", "leniency")
        .agg(
            total(doc_count_if(is_good)).alias("good"),
            total(doc_count_if(is_good & is_rejected)).alias("good_rejected"),
            total(doc_count_if(~is_good & ~is_rejected)).alias("bad_kept"),
        )
    )


def _count_repeated_words(tokens: Column, ngram_size: int = 3) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        text = concat_ws(" ", *(tokens[start + offset] for offset in range(ngram_size)))
        return struct(text.alias("text"), start.alias("start"))

    def find_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: ngram["text"].isin(
                *(get(sorted_ngrams, i + d)["text"] for d in (-1, 1))
            ),
        )

    duplicates = let(
        sort_array(transform(sequence(lit(0), size(tokens) - ngram_size), build_ngram)),
        find_duplicates,
    )
    covered_positions = flatten(
        transform(
            duplicates,
            lambda ngram: sequence(ngram["start"], ngram["start"] + ngram_size - 1),
        )
    )
    return when(
        size(tokens) > ngram_size, size(array_distinct(covered_positions))
    ).otherwise(0)


def _log_factorial(count: Column) -> Column:
    """Compute ``log(count!)``: exactly up to 20, then with Stirling's series, accurate to twelve decimals."""
    n = count.cast("double")
    series = (
        n * log(n)
        - n
        + log(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return when(count <= 20, log(factorial(count.cast("int")))).otherwise(series)
