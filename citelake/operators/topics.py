"""Topic modelling of abstracts with latent Dirichlet allocation (LDA), and summaries of the resulting topics."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    count,
    crc32,
    desc,
    explode,
    expr,
    getbit,
    isnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from citelake.config import TopicSettings
from citelake.functions.arrays import collect_sorted, head, array_or_empty
from citelake.functions.text import capitalise_first
from citelake.functions.wordlists import GENERIC_TERMS
from citelake.operators import lda, trends
from citelake.operators.features import (
    build_vocabulary,
    compute_tfidf_vectors,
    tokenize_abstracts,
)
from citelake.operators.relational import top_k_per_group, with_group_size, with_rank
from citelake.scratch import StagedTable, stage
from citelake.session import task_count
from citelake.sources.tables import find_table, read_table, swap_tables

log = logging.getLogger(__name__)

TERMS_PER_TOPIC = 15
PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

_MIN_TOKENS_PER_TASK = 100_000
_MAX_TOKENS_PER_TASK = 20_000_000


@dataclass(frozen=True)
class TopicModel:
    """An LDA model: a ``vocabulary`` with document frequencies and a term-topic ``weights`` matrix.

    The size of both is bounded by the settings, regardless of corpus size. ``documents`` is the number
    of training documents seen, including incremental updates up to ``last_update_id``.
    """

    vocabulary: DataFrame
    weights: np.ndarray
    documents: int
    tolerance: float = lda.MIXTURE_TOLERANCE
    last_update_id: int | None = None

    @property
    def probabilities(self) -> np.ndarray:
        return lda.normalize_weights(self.weights)

    def assign(self, documents: DataFrame) -> DataFrame:
        """Return each tokenised document's topic ``mixture``, dominant topic and ``known_tokens`` count."""
        return self.assign_vectors(compute_tfidf_vectors(documents, self.vocabulary))

    def assign_vectors(self, vectors: DataFrame) -> DataFrame:
        mixtures = lda.with_topic_mixtures(vectors, self.probabilities, self.tolerance)
        return with_dominant_topic(mixtures).drop("term_indexes", "weights")

    def topics(self, filler_words: Sequence[str] = GENERIC_TERMS) -> DataFrame:
        """Return one row per topic with its top-weighted ``terms``, their ``weights`` and a readable ``label``."""
        topic_df = self._topic_rows(self.probabilities)
        term_weights = topic_df.select(
            "topic_id", posexplode("weights").alias("term_index", "weight")
        )
        top_terms = (
            top_k_per_group(
                term_weights,
                ["topic_id"],
                [desc("weight"), "term_index"],
                TERMS_PER_TOPIC,
            )
            .join(self.vocabulary, "term_index")
            .groupBy("topic_id")
            .agg(collect_sorted("rank", "term", "weight").alias("heaviest"))
        )
        array_columns = {
            "terms": array_or_empty("heaviest.term"),
            "weights": array_or_empty("heaviest.weight"),
        }
        return label_topics(
            topic_df.join(top_terms, "topic_id", "left").withColumns(array_columns),
            filler_words,
        )

    def updated(
        self, documents: DataFrame, decay: float = 0.7, batch_size: int = 1_000_000
    ) -> "TopicModel":
        """Return a model incrementally trained on new tokenised documents, without rereading earlier ones.

        Each document is assigned to exactly one batch, and each batch is one call to
        :func:`~citelake.operators.lda.update_topic_weights`. Topic ids and the vocabulary are unchanged.
        """
        if not 0.5 < decay <= 1:
            raise ValueError("decay must be above 0.5 and at most 1")
        spark = documents.sparkSession
        weights = self.weights
        docs_seen = self.documents
        nonempty_vectors = compute_tfidf_vectors(documents, self.vocabulary).filter(
            "known_tokens > 0"
        )
        staged = StagedTable(nonempty_vectors, "vectors", documents=count("*"))
        batch_key = pmod(
            crc32("work_id"),
            lit(max(1, math.ceil(staged.totals["documents"] / batch_size))),
        )
        batched = staged.read(spark).withColumn("batch", batch_key)
        vectors = stage(
            batched.hint("rebalance", "batch").sortWithinPartitions("batch"), "batches"
        )
        for batch_id, num_docs, num_tokens in sorted(
            vectors.groupBy("batch").agg(count("*"), F.sum("known_tokens")).collect()
        ):
            docs_seen += num_docs
            num_tasks = task_count(
                spark, num_tokens, _MIN_TOKENS_PER_TASK, _MAX_TOKENS_PER_TASK
            )
            batch_df = vectors.filter(F.col("batch") == batch_id)
            weights = lda.update_topic_weights(
                weights,
                batch_df,
                num_tasks,
                num_docs / docs_seen,
                decay,
                self.tolerance,
            )
        return replace(self, weights=weights, documents=docs_seen)

    def drift(self, baseline: "TopicModel") -> DataFrame:
        """Return each topic's Hellinger distance (0 to 1) from its baseline version, and the nearest baseline topic."""
        overlaps = np.sqrt(self.probabilities).T @ np.sqrt(baseline.probabilities)
        distances = np.linalg.norm(
            np.sqrt(self.probabilities) - np.sqrt(baseline.probabilities), axis=0
        ) / math.sqrt(2)
        rows = pa.table(
            {
                "topic_id": range(len(distances)),
                "drift": distances,
                "nearest_topic_id": overlaps.argmax(1),
            }
        )
        return self.vocabulary.sparkSession.createDataFrame(
            rows, "topic_id int, drift double, nearest_topic_id int"
        )

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables, atomically replacing any previously saved model."""
        metadata = {
            "tolerance": lit(float(self.tolerance)),
            "documents": lit(self.documents).cast("bigint"),
            "last_update_id": lit(self.last_update_id).cast("bigint"),
        }
        tables = {
            "vocabulary": self.vocabulary,
            "topic_weights": self._topic_rows(self.weights).withColumns(metadata),
        }
        swap_tables(self.vocabulary.sparkSession, tables, path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return find_table(spark, path, "topic_weights") is not None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        rows = read_table(spark, path, "topic_weights").toArrow().sort_by("topic_id")
        metadata = {
            name: rows[name][0].as_py()
            for name in ("tolerance", "documents", "last_update_id")
        }
        return cls(
            read_table(spark, path, "vocabulary"),
            np.column_stack(rows["weights"].to_numpy()),
            **metadata,
        )

    def _topic_rows(self, weights: np.ndarray) -> DataFrame:
        rows = pa.table(
            {"topic_id": range(weights.shape[1]), "weights": list(weights.T)}
        )
        return self.vocabulary.sparkSession.createDataFrame(
            rows, "topic_id int, weights array<double>"
        )


@dataclass(frozen=True)
class TopicFit:
    """A fitted model, its tokenised training ``documents`` and their topic assignments (``work_topics``)."""

    model: TopicModel
    documents: DataFrame
    work_topics: DataFrame


def cap_topic_count(num_docs: int, requested_topics: int) -> int:
    """Return the requested topic count, capped if there would be fewer than ten documents per topic."""
    return (
        requested_topics
        if num_docs >= 10 * requested_topics
        else min(requested_topics, max(5, num_docs // 20))
    )


def fit_topics(works: DataFrame, settings: TopicSettings = TopicSettings()) -> TopicFit:
    """Fit an LDA model on the TF-IDF vectors of all abstracts."""
    spark = works.sparkSession
    tokenized = tokenize_abstracts(works.select("work_id", "year", "abstract"))
    corpus = StagedTable(
        tokenized, "documents", documents=count("*"), tokens=F.sum(size("tokens"))
    )
    documents = corpus.read(spark)
    num_docs = corpus.totals["documents"]
    num_topics = cap_topic_count(num_docs, settings.num_topics)
    if num_topics != settings.num_topics:
        log.warning(
            "only %d documents: learning %d topics instead of %d",
            num_docs,
            num_topics,
            settings.num_topics,
        )

    staged_vocabulary = StagedTable(
        build_vocabulary(documents, settings), "vocabulary", terms=count("*")
    )
    vocabulary = staged_vocabulary.read(spark)
    num_terms = staged_vocabulary.totals["terms"]
    vectors = stage(compute_tfidf_vectors(documents, vocabulary), "vectors")
    if num_terms:
        num_tasks = task_count(
            spark, corpus.totals["tokens"], _MIN_TOKENS_PER_TASK, _MAX_TOKENS_PER_TASK
        )
        weights = lda.fit_weights(
            vectors,
            num_tasks,
            num_terms,
            num_topics,
            settings.iterations,
            settings.seed,
            settings.mixture_tolerance,
        )
    else:
        log.warning(
            "no term is common enough for the vocabulary: no topics are learned"
        )
        weights = np.zeros((0, num_topics))
    model = TopicModel(vocabulary, weights, num_docs, settings.mixture_tolerance)
    return TopicFit(model, documents, model.assign_vectors(vectors))


def with_dominant_topic(mixtures: DataFrame) -> DataFrame:
    """Add the most probable ``topic_id`` of each ``mixture`` and its ``topic_score``. Ties go to the lowest id."""
    score = array_max("mixture")
    topic_id = (array_position("mixture", score) - 1).cast("int")
    return mixtures.withColumns({"topic_id": topic_id, "topic_score": score})


def label_topics(
    topics: DataFrame, filler_words: Sequence[str] = GENERIC_TERMS
) -> DataFrame:
    """Label each topic with its top-weighted term, skipping filler words and very short terms where possible."""
    keywords = F.filter(
        "terms", lambda term: (length(term) > 3) & ~term.isin(*filler_words)
    )
    label = capitalise_first(head("top_terms"))
    return (
        topics.withColumn(
            "top_terms",
            when(size(keywords) > 0, keywords).otherwise(F.slice("terms", 1, 3)),
        )
        .withColumn("label", coalesce(label, lit("Unknown Topic")))
        .select("topic_id", "label", "terms", "weights", "top_terms")
    )


def topic_catalog(topics: DataFrame, work_topics: DataFrame) -> DataFrame:
    """Return the topics with the number of works assigned to each, or 0 if there are none."""
    counts = work_topics.groupBy("topic_id").agg(count("*").alias("paper_count"))
    return (
        topics.drop("paper_count")
        .join(counts, "topic_id", "left")
        .fillna({"paper_count": 0})
    )


def topic_papers(
    works: DataFrame, work_topics: DataFrame, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of works per topic, ranked by descending ``topic_score``."""
    scores = work_topics.select("work_id", "topic_id", "topic_score")
    ranked = top_k_per_group(
        scores, ["topic_id"], [desc("topic_score"), "work_id"], page * page_size
    )
    page_df = with_group_size(
        ranked.filter(F.col("rank") > (page - 1) * page_size),
        scores,
        ["topic_id"],
        "paper_count",
    )
    return works.join(stage(page_df, "page"), "work_id").select(
        "work_id",
        "topic_id",
        "rank",
        "topic_score",
        "paper_count",
        "title",
        "year",
        "primary_field",
    )


def topic_pages(
    topics: DataFrame, work_topics: DataFrame, works: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per request with the topic's ``label``, its ``total`` work count and a page of ``papers``.

    ``status`` is ``invalid`` for an out-of-range page or page size, ``not_found`` for an unknown topic, and
    ``ok`` otherwise. Each requested topic is ranked once, across multiple tasks, and pages are selected by
    joining on rank, so the last page of the largest topic costs no more than the first.
    """
    is_valid = (F.col("page") >= 1) & F.col("page_size").between(1, MAX_PAGE_SIZE)
    status = (
        when(~is_valid, "invalid").when(isnull("topic"), "not_found").otherwise("ok")
    )
    queries = requests.select("request_id", "topic_id", "page", "page_size").fillna(
        {"page": 1, "page_size": PAGE_SIZE}
    )
    topic_labels = topics.select("topic_id", struct("label").alias("topic"))
    queries = queries.join(topic_labels, "topic_id", "left").withColumn(
        "status", status
    )
    is_ok = F.col("status") == "ok"
    last_rank = F.col("page").cast("bigint") * F.col("page_size")
    ranks = explode(sequence(last_rank - F.col("page_size") + 1, last_rank)).alias(
        "rank"
    )
    page_ranks = stage(
        queries.filter(is_ok).select("request_id", "topic_id", ranks), "places"
    )

    assignments = work_topics.select("work_id", "topic_id", "topic_score").join(
        page_ranks, "topic_id", "left_semi"
    )
    topic_works = stage(assignments.join(works, "work_id", "left_semi"), "members")
    ranked = with_rank(topic_works, ["topic_id"], [desc("topic_score"), "work_id"])
    page_works = works.join(
        stage(ranked.join(page_ranks, ["topic_id", "rank"]), "listed"), "work_id"
    )
    papers = collect_sorted(
        "rank", "work_id", "title", "year", "primary_field", "topic_score"
    ).alias("papers")
    outputs = {
        "label": F.col("topic.label"),
        "total": zeroifnull("count"),
        "papers": array_or_empty("papers"),
    }
    return (
        queries.join(topic_works.groupBy("topic_id").count(), "topic_id", "left")
        .join(page_works.groupBy("request_id").agg(papers), "request_id", "left")
        .select(
            "request_id",
            "topic_id",
            "status",
            *(when(is_ok, col).alias(name) for name, col in outputs.items()),
        )
    )


def build_topic_details(
    topics: DataFrame,
    work_topics: DataFrame,
    works: DataFrame,
    work_authors: DataFrame,
    authors: DataFrame,
    papers: int = 20,
    max_authors: int = 10,
) -> DataFrame:
    """Build one row per topic for its detail page: terms, top papers, top authors, yearly counts and trend."""
    assignments = trends.with_learned_topic(work_topics)
    counts = trends.count_works_by_topic(assignments)
    top_papers = topic_papers(works, work_topics, page_size=papers).groupBy("topic_id")
    top_authors = trends.rank_topic_authors(
        assignments, work_authors, authors, max_authors
    ).groupBy("topic")
    sections = (
        top_papers.agg(
            collect_sorted("rank", "work_id", "title", "year", "primary_field").alias(
                "papers"
            )
        ),
        top_authors.agg(
            collect_sorted("rank", "author_id", "name", "paper_count").alias(
                "top_authors"
            )
        ),
        trends.build_topic_year_histogram(counts).drop("total_papers"),
        trends.classify_trends(counts).select("topic", "growth_percent", "direction"),
    )
    details = topic_catalog(topics, work_topics).select(
        "topic_id", "label", "top_terms", "paper_count"
    )
    for section in sections:
        details = details.join(
            section.withColumnRenamed("topic", "topic_id"), "topic_id", "left"
        )
    array_columns = {
        name: array_or_empty(name)
        for name in ("papers", "top_authors", "years", "paper_counts")
    }
    return details.withColumns(array_columns).fillna(
        {"growth_percent": 0.0, "direction": "stable"}
    )


def compute_topic_coherence(topics: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute each topic's coherence from term co-occurrence, averaged over pairs of its top terms.

    ``npmi`` is normalised pointwise mutual information, from -1 (never co-occur) through 0 (independent)
    to 1 (always co-occur). ``umass`` is the log fraction of documents containing the higher-weighted term
    that also contain the lower-weighted one (Mimno et al., 2011). Higher is better for both.

    Each document is reduced to one bitmask per topic and identical masks are aggregated, so pair
    counts come from a table whose size is bounded regardless of corpus size.
    """
    term_ranks = topics.select(
        "topic_id",
        posexplode(F.slice("terms", 1, TERMS_PER_TOPIC)).alias("place", "term"),
    )
    mask_counts = (
        documents.select("work_id", explode("tokens").alias("term"))
        .join(broadcast(term_ranks), "term")
        .groupBy("topic_id", "work_id")
        .agg(expr("bit_or(shiftleft(1, place))").alias("mask"))
        .groupBy("topic_id", "mask")
        .count()
    )

    def count_documents_with(*bit_columns: str) -> Column:
        return F.sum(
            math.prod(
                (getbit("mask", column) for column in bit_columns), start=F.col("count")
            )
        )

    pair_counts = (
        mask_counts.join(
            broadcast(topics.select("topic_id", size("terms").alias("size"))),
            "topic_id",
        )
        .withColumn(
            "lighter",
            explode(sequence(lit(0), least("size", lit(TERMS_PER_TOPIC)) - 1)),
        )
        .filter(F.col("lighter") > 0)
        .withColumn("heavier", explode(sequence(lit(0), F.col("lighter") - 1)))
        .groupBy("topic_id", "heavier", "lighter")
        .agg(
            count_documents_with("heavier").alias("with_heavier"),
            count_documents_with("lighter").alias("with_lighter"),
            count_documents_with("heavier", "lighter").alias("with_both"),
        )
        .withColumn("documents", documents.agg(count("*").cast("double")).scalar())
    )
    joint_count = F.col("with_both")
    num_docs = F.col("documents")
    npmi = F.log(
        joint_count / F.col("with_heavier") * num_docs / F.col("with_lighter")
    ) / -F.log(joint_count / num_docs)
    scores = pair_counts.groupBy("topic_id").agg(
        avg(
            when(joint_count == 0, -1.0)
            .when(joint_count == num_docs, 1.0)
            .otherwise(npmi)
        ).alias("npmi"),
        avg(F.log(try_divide(joint_count + 1, "with_heavier"))).alias("umass"),
    )
    return topics.select(
        "topic_id", "label", array_or_empty("terms").alias("terms")
    ).join(scores, "topic_id", "left")
