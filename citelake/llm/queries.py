"""Queries that run each operator with its production settings on the full tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    substring_index,
)

from citelake import scratch
from citelake.llm import (
    hamming_search,
    language_model,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    url_filter,
    warc,
)
from citelake.llm.jaccard_join import JaccardJoin
from citelake.llm.rows import read_input, words
from citelake.llm.whitening import Whitening, quantize_embeddings
from citelake.sources.tables import find_table

# Curated allow/block rules. Each matches a host (including its subdomains) and a path prefix.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good, by co-training on labelled and unlabelled documents."""
    return quality_classifier.classify(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs certified for its language."""
    results = quality_rules.judge(
        read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "stratum",
        "pooled",
        "leniency",
        "broken_rules"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return language_model.backoff_scores(read_input(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.pack_documents(read_input(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def hamming_neighbors(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbors of every ``query_step``-th embedding by Hamming distance on sign bits."""
    embeddings = read_input(spark, data_dir, "embeddings")
    codes = embeddings.select(
        "vec_id", hamming_search.binary_quantize("embedding").alias("code")
    )
    queries = codes.filter(col("vec_id") % query_step == 0).toDF("query_id", "code")
    return hamming_search.find_nearest_codes(codes, queries, k)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate cluster."""
    clusters = simhash.near_duplicates(read_input(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[tuple[str, str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to boosted trees on its URL.

    The model trains on the ``url_labels`` table if it exists, otherwise on labels derived from page content.
    """
    pages = read_input(spark, data_dir, "pages")
    labels_path = find_table(spark, data_dir, "url_labels")
    labels = (
        read_input(spark, data_dir, "url_labels")
        if labels_path
        else url_filter.derive_labels_from_content(pages)
    )
    return url_filter.classify_urls(
        pages,
        url_filter.build_rule_table(spark, rules),
        url_filter.UrlModel.train(labels, pages),
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix with near-uniform source weights and at most four epochs per source."""
    return mixing.mix_sources(read_input(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back."""
    archive_dir = scratch.new_folder(spark, "warc")
    warc.write_archives(read_input(spark, data_dir, "pages"), archive_dir)
    pages = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    return pages.withColumn(
        "payload_digest", substring_index("payload_digest", ":", -1)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return word counts and a digest of the remaining text."""
    deduplicated = substring_dedup.remove_duplicate_spans(
        read_input(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(concat_ws(" ", words()), 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking texts with three-word shingle Jaccard similarity >= 0.9."""
    return JaccardJoin(
        read_input(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).components()


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4
) -> DataFrame:
    """Return each valid embedding's whitened coordinates on the leading components, with fit statistics."""
    points = quantize_embeddings(read_input(spark, data_dir, "embeddings"))
    model = Whitening.fit(points, components)
    whitened = model.transform(points).withColumn("deviation", model.deviation())
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )
