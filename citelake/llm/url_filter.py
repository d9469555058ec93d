"""URL filtering: apply curated rules first, then gradient-boosted trees on lexical features for all other URLs."""

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    coalesce,
    count,
    count_if,
    create_map,
    explode,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from citelake import scratch
from citelake.functions.numbers import safe_ratio, total
from citelake.llm.rows import deduplicate_by_key, text_or_empty, words
from citelake.operators.relational import union_all, with_column_computed_once

# Suffix kinds to compute statistics for, each mapped to its source column and extraction regex.
SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?:^|\.)([^.]*)$"),
    "domain": ("host", r"(?:^|\.)([^.]*\.[^.]*)$"),
    "extension": ("path", r"\.([^./]*)$"),
}
# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_PRIOR_WEIGHT = 20
# Training URLs use out-of-fold block rates, with folds assigned by host, to prevent target leakage.
_NUM_FOLDS = 4
# Matches HTML tags, comments, entities and boilerplate elements.
_MARKUP_PATTERN = r"(?is)<(head|script|style|nav|footer)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier and the suffix statistics it was trained on. If ``trees`` is None, the score is constant."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        crawl_df: DataFrame,
        max_labelled: int = 200_000,
        trees: int = 20,
        max_depth: int = 4,
        learning_rate: float = 0.3,
        seed: int = 0,
    ) -> "UrlModel":
        """Train on rows of ``url`` and boolean ``blocked``, using suffix frequencies from ``crawl_df``.

        Statistics are computed over all rows; the trees are fitted on at most ``max_labelled`` URLs, sampled
        by hash. Null labels are ignored, and a URL with conflicting labels counts as blocked. If there is only
        one class, the model predicts it for every URL; if there are no labels, every URL is allowed.
        """
        spark = labelled_df.sparkSession
        label = F.max(F.col("blocked").cast("double")).alias("label")
        deduped_df = (
            labelled_df.groupBy(text_or_empty("url").alias("url")).agg(label).dropna()
        )
        folds_df = with_host_and_path(deduped_df).withColumn(
            "fold", pmod(xxhash64("host"), lit(_NUM_FOLDS)).cast("int")
        )
        staged = scratch.StagedTable(folds_df, "labelled-urls", rate=avg("label"))
        examples_df = staged.read(spark)
        block_rate = staged.totals["rate"] or 0.0
        suffix_stats_df = scratch.stage(
            _compute_suffix_statistics(
                with_host_and_path(crawl_df.select("url")), examples_df, block_rate
            ),
            "suffixes",
        )
        if block_rate in (0, 1):
            return cls(None, suffix_stats_df, block_rate)
        sample_df = examples_df.orderBy(xxhash64(lit(seed), "url"), "url").limit(
            max_labelled
        )
        train_df = (
            _with_features(sample_df, suffix_stats_df, block_rate, F.col("fold"))
            .repartition(1)
            .sortWithinPartitions("url")
        )
        classifier = GBTClassifier(
            maxIter=trees, maxDepth=max_depth, stepSize=learning_rate, seed=seed
        )
        return cls(
            classifier.fit(
                scratch.stage(train_df.select("features", "label"), "url-features")
            ),
            suffix_stats_df,
            block_rate,
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances by name. A single dominant feature suggests flawed labels."""
        names = [
            *lexical_features(),
            *(
                f"{kind}_{stat}"
                for kind in SUFFIX_PATTERNS
                for stat in ("urls", "block_rate")
            ),
        ]
        return (
            dict(zip(names, self.trees.featureImportances.toArray().tolist()))
            if self.trees
            else {}
        )

    def evaluate(
        self, holdout_df: DataFrame, threshold: float = 0.5
    ) -> dict[str, float | None]:
        """Return blocking ``precision`` and ``recall`` on rows of ``url`` and ``blocked``, or None where undefined."""
        is_flagged = F.col("block_score") > threshold
        true_positives = count_if(is_flagged & F.col("blocked"))
        denominators = {
            "precision": count_if(is_flagged),
            "recall": count_if("blocked"),
        }
        scored_df = self.score(
            with_host_and_path(
                holdout_df.select("url", "blocked").dropna(subset="blocked")
            )
        )
        return (
            scored_df.agg(
                *(
                    try_divide(true_positives, denom).alias(name)
                    for name, denom in denominators.items()
                )
            )
            .first()
            .asDict()
        )

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add a ``block_score`` between 0 and 1. The input needs the columns from :func:`with_host_and_path`."""
        if self.trees is None:
            return urls_df.withColumn("block_score", lit(self.block_rate))
        scored_df = self.trees.transform(
            _with_features(urls_df, self.suffixes, self.block_rate, lit(_NUM_FOLDS))
        )
        return scored_df.select(
            *urls_df.columns,
            vector_to_array(F.col("probability"))[1].alias("block_score"),
        )


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return each page's ``host``, ``path``, matched ``rule``, ``verdict`` (allow or block) and ``block_score``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    takes precedence, with ties broken by the longer host and then in favour of blocking. If no rule matches,
    a score above the threshold blocks the URL. A null URL, or one without ``://``, has an empty host and path
    and falls back to the model. URLs are never truncated. Rows are deduplicated by id, rows with a null id
    are dropped, and other columns are ignored.
    """
    urls_df = scratch.stage(
        with_host_and_path(deduplicate_by_key(pages_df, "page_id", "url")), "urls"
    )
    joined_df = model.score(urls_df).join(
        _match_rules(urls_df, rules_df), "page_id", "left"
    )
    verdict = coalesce(
        "verdict", when(F.col("block_score") > threshold, "block").otherwise("allow")
    )
    return joined_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score"
    )


def derive_labels_from_content(
    pages_df: DataFrame,
    min_words: int = 50,
    max_symbols_per_word: float = 0.1,
    min_distinct_ratio: float = 0.2,
) -> DataFrame:
    """Label each ``url`` as ``blocked`` if the visible text of its ``html`` is too short, symbol-heavy or repetitive.

    Use these weak labels when no labelled URLs exist, so the model learns which URLs aren't worth fetching.
    A page with null ``html`` gets a null label.
    """
    text_df = pages_df.select(
        "url",
        regexp_replace(F.col("html").cast("string"), _MARKUP_PATTERN, " ").alias(
            "shown"
        ),
    )
    text_df = with_column_computed_once(
        with_column_computed_once(text_df, "text", F.col("shown")), "words", words()
    )
    n_words, n_symbols = size("words"), regexp_count("text", lit("[#*$%|]"))
    # Vocabulary grows sublinearly with text length, so cap the word count at 1,000 to avoid penalising long pages.
    is_repetitive = size(array_distinct("words")) < min_distinct_ratio * least(
        n_words, lit(1000)
    )
    is_low_quality = (
        (n_words < min_words)
        | (n_symbols > max_symbols_per_word * n_words)
        | is_repetitive
    )
    return text_df.select(
        "url", when(F.col("text").isNotNull(), is_low_quality).alias("blocked")
    )


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Pairs such as ``("block", "example.com/en/")`` as a table of ``verdict`` and ``rule``."""
    schema = pa.schema({"verdict": pa.string(), "rule": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def with_host_and_path(urls_df: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` columns. A null ``url`` becomes an empty string."""
    url = text_or_empty("url")
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return urls_df.withColumns(
        {
            "url": url,
            "host": translate(host, ascii_uppercase, ascii_lowercase),
            "path": path,
        }
    )


def lexical_features() -> dict[str, Column]:
    """Return the lexical URL features that the model uses alongside the suffix statistics."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "digit_ratio": safe_ratio(count_matches(url, "[0-9]"), length(url)),
        "host_digit_ratio": safe_ratio(count_matches(host, "[0-9]"), length(host)),
        "host_hyphens": count_matches(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "parameters_with_values": count_matches(query, "=[^&]+"),
        "escapes": count_matches(url, "%"),
    }


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy, in bits."""
    distinct_chars = array_remove(array_distinct(split(text, "")), "")
    probabilities = transform(
        distinct_chars, lambda char: 1 - length(replace(text, char)) / length(text)
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


def _extract_suffix(kind: str) -> Column:
    return regexp_extract(*SUFFIX_PATTERNS[kind], 1)


def _compute_suffix_statistics(
    crawl_df: DataFrame, examples_df: DataFrame, block_rate: float
) -> DataFrame:
    """Compute the URL count and smoothed block ``rates`` (out-of-fold, then overall) per ``kind`` and ``suffix``."""

    def out_of_fold_rate(fold: int) -> Column:
        label = when(F.col("fold") != fold, F.col("label"))
        return (total(label) + _PRIOR_WEIGHT * block_rate) / (
            count(label) + _PRIOR_WEIGHT
        )

    suffixes = explode(
        create_map(
            *(
                col
                for kind in SUFFIX_PATTERNS
                for col in (lit(kind), _extract_suffix(kind))
            )
        )
    )
    occurrences_df = union_all([crawl_df, examples_df]).select(
        suffixes.alias("kind", "suffix"), "label", "fold"
    )
    return occurrences_df.groupBy("kind", "suffix").agg(
        greatest(count_if(isnull("label")), count("label")).alias("urls"),
        array(*map(out_of_fold_rate, range(_NUM_FOLDS + 1))).alias("rates"),
    )


def _with_features(
    urls_df: DataFrame, suffix_stats_df: DataFrame, block_rate: float, fold: Column
) -> DataFrame:
    joined_df, features = urls_df, list(lexical_features().values())
    for kind in SUFFIX_PATTERNS:
        lookup_df = (
            suffix_stats_df.filter(F.col("kind") == kind)
            .drop("kind")
            .toDF(kind, f"{kind}_urls", f"{kind}_rates")
        )
        joined_df = joined_df.withColumn(kind, _extract_suffix(kind)).join(
            lookup_df, kind, "left"
        )
        features += [
            coalesce(f"{kind}_urls", lit(0)),
            coalesce(get(f"{kind}_rates", fold), lit(block_rate)),
        ]
    vector = array_to_vector(array(*(feature.cast("double") for feature in features)))
    return joined_df.select(*urls_df.columns, vector.alias("features"))


def _match_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Find each page's best rule with an equi-join on host suffixes, generated only up to the maximum rule depth."""
    host = translate(substring_index("rule", "/", 1), ascii_uppercase, ascii_lowercase)
    rule_columns = {
        "rule_host": host,
        "rule_path": regexp_extract("rule", "(?s)/.*", 0),
    }
    valid_rules_df = (
        rules_df.select("verdict", "rule").dropna().withColumns(rule_columns)
    )
    staged = scratch.StagedTable(
        valid_rules_df, "url-rules", depth=F.max(size(split("rule_host", r"\.")))
    )
    depths = range(1, (staged.totals["depth"] or 1) + 1)
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -depth) for depth in depths))
    )
    host_matches_df = urls_df.withColumn("rule_host", explode(suffixes)).join(
        staged.read(urls_df.sparkSession), "rule_host"
    )
    best_rule = F.max(
        struct(length("rule"), length("rule_host"), "verdict", "rule")
    ).alias("best")
    matches_df = host_matches_df.filter(startswith("path", "rule_path"))
    return (
        matches_df.groupBy("page_id")
        .agg(best_rule)
        .select("page_id", "best.verdict", "best.rule")
    )
