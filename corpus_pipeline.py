"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables.
All but the last return exactly the columns of ``documents``. Stages drop rows without an id and deduplicate
by id. Null text is treated as empty, other nulls pass through, text is never truncated, ties are broken
by the smaller id, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from citelake import scratch
from citelake.llm import mixing, packing, quality_rules, simhash, substring_dedup
from citelake.llm.rows import growing, deduplicate_by_key, read_input
from citelake.session import build_session

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Upsampling would undo the deduplication, so sources are balanced by downsampling the large ones, and only
# enough to reach the entropy target. Sources that are already roughly balanced are kept in full.
MIX_TARGETS = mixing.MixTargets(entropy=0.95, max_epochs=1.0, budget=None)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds certified for their language."""
    docs = deduplicate_by_key(docs, *COLUMNS)
    return _filter_by_doc_ids(
        docs,
        quality_rules.judge(docs, read_input(spark, sf_dir, "labels")).filter("kept"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    docs = deduplicate_by_key(docs, *COLUMNS)
    return _filter_by_doc_ids(
        docs,
        simhash.near_duplicates(docs, shingle_words=4, max_distance=4).filter(
            "doc_id = component_id"
        ),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document. Drop documents whose words are all removed."""
    docs = deduplicate_by_key(docs, *COLUMNS)
    deduplicated = substring_dedup.remove_duplicate_spans(
        docs, keep=("lang", "source", "n_chars")
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return (
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by temperature sampling across sources."""
    docs = deduplicate_by_key(docs, *COLUMNS)
    return _filter_by_doc_ids(docs, mixing.mix_sources(docs, MIX_TARGETS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents, assign each chunk a position in a 2,048-token sequence and add its checksum."""
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("temperature_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each stage reads the Parquet output of the previous one.

    Intermediate tables are deleted once consumed, so at most two copies of the corpus are stored at a time.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_input(spark, sf_dir, "documents")
        *upstream_stages, (name, stage) = stages
        return scratch.stage_result(
            spark, name, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    with scratch.releasing_shuffles(spark):
        return run_stages(STAGES)


def _filter_by_doc_ids(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    return docs.join(growing(selected_docs.select("doc_id")), "doc_id", "left_semi")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with the tables documents and labels")
    parser.add_argument("output", help="new Parquet folder for the padded sequences")
    options = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("corpus pipeline"), options.data_dir)
    ).write.parquet(options.output)
