"""Extract TF-IDF features from abstracts for topic modeling."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    inline,
    length,
    log,
    sort_array,
    struct,
)

from citelake.config import TopicSettings
from citelake.functions.arrays import let, map_runs
from citelake.functions.text import tokenize_for_topics
from citelake.operators.relational import top_k
from citelake.scratch import StagedTable

# Abstracts up to this length are mostly placeholders, with too little text to infer a topic.
MAX_IGNORED_ABSTRACT_LENGTH = 100


def filter_long_abstracts(works: DataFrame) -> DataFrame:
    """Keep works whose abstract is long enough for topic modeling."""
    return works.filter(length("abstract") > MAX_IGNORED_ABSTRACT_LENGTH)


def tokenize_abstracts(works: DataFrame) -> DataFrame:
    """Keep works with a long enough abstract and replace it with its ``tokens``, in text order."""
    return (
        filter_long_abstracts(works)
        .withColumn("tokens", tokenize_for_topics("abstract"))
        .drop("abstract")
    )


def term_counts(documents: DataFrame) -> DataFrame:
    """Return the ``term_count`` per document and term, computed within each row to avoid a shuffle."""

    def count_terms(sorted_tokens: Column) -> Column:
        return map_runs(
            sorted_tokens,
            lambda start, size: struct(
                sorted_tokens[start].alias("term"), size.alias("term_count")
            ),
        )

    return documents.select("work_id", inline(let(sort_array("tokens"), count_terms)))


def build_vocabulary(
    documents: DataFrame, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Return the most frequent terms within the document frequency bounds, with their smoothed ``idf``.

    Ties are broken by term, so ``term_index`` is deterministic for a given corpus.
    """
    # Add an empty-string sentinel to each document; its document frequency gives the document count.
    stack_expr = "stack(2, tokens, 0, array_append(array_distinct(tokens), ''), 1) AS (terms, once)"
    frequencies = (
        documents.selectExpr(stack_expr)
        .select(explode("terms").alias("term"), "once")
        .groupBy("term")
        .agg(
            F.sum("once").alias("doc_freq"), F.sum(1 - col("once")).alias("occurrences")
        )
        .filter(col("doc_freq") >= settings.min_doc_freq)
    )
    staged = StagedTable(frequencies, "frequencies", documents=F.max("doc_freq"))
    num_docs = staged.totals["documents"] or 1
    eligible_terms = staged.read(documents.sparkSession).filter(
        (col("term") != "") & (col("doc_freq") / num_docs <= settings.max_doc_share)
    )
    return top_k(
        eligible_terms, [desc("occurrences"), "term"], settings.vocabulary_size
    ).select(
        "term",
        (col("rank") - 1).alias("term_index"),
        "doc_freq",
        "occurrences",
        log((num_docs + 1) / (col("doc_freq") + 1)).alias("idf"),
    )


def compute_tfidf_weights(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute the TF-IDF weight (``term_count * idf``) of each vocabulary term in each document.

    The vocabulary size is bounded, so it is broadcast to avoid shuffling the documents.
    """
    matched = term_counts(documents).join(
        broadcast(vocabulary.select("term", "idf")), "term"
    )
    return matched.select(
        "work_id",
        "term",
        "term_count",
        (col("term_count") * col("idf")).alias("weight"),
    )


def compute_tfidf_vectors(
    documents: DataFrame, vocabulary: DataFrame, precise: bool = False
) -> DataFrame:
    """Compute a sparse TF-IDF vector per document, replacing ``tokens`` with ``term_indexes`` and ``weights``.

    ``known_tokens`` counts in-vocabulary tokens; topic assignments are unreliable when it is low.
    Tokens are looked up in a UDF because grouping :func:`compute_tfidf_weights` would shuffle the corpus.
    Weights are single precision by default, or double precision if ``precise`` is set.
    """
    sql_type, dtype = ("double", np.float64) if precise else ("float", np.float32)
    vocab = (
        vocabulary.select("term_index", "term", "idf").toArrow().sort_by("term_index")
    )
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(
        (vocab["term"].combine_chunks(), vocab["idf"].to_numpy())
    )

    @arrow_udf(f"known_tokens int, term_indexes array<int>, weights array<{sql_type}>")
    def vectorize(tokens: pa.Array) -> pa.Array:
        vocab_terms, idf = broadcast_vocab.value
        term_indexes = pc.index_in(tokens.flatten(), vocab_terms)
        row_indexes = (
            pc.list_parent_indices(tokens).filter(term_indexes.is_valid()).to_numpy()
        )
        flat_indexes, counts = np.unique(
            row_indexes * len(idf) + term_indexes.drop_null().to_numpy(),
            return_counts=True,
        )
        coo_rows, coo_cols = np.divmod(flat_indexes, len(idf))
        offsets = np.searchsorted(coo_rows, np.arange(len(tokens) + 1))
        fields = {
            "known_tokens": np.bincount(row_indexes, minlength=len(tokens)).astype(
                np.int32
            ),
            "term_indexes": pa.ListArray.from_arrays(
                offsets, coo_cols.astype(np.int32)
            ),
            "weights": pa.ListArray.from_arrays(
                offsets, (counts * idf[coo_cols]).astype(dtype)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return (
        documents.withColumn("vector", vectorize("tokens"))
        .select("*", "vector.*")
        .drop("tokens", "vector")
    )
