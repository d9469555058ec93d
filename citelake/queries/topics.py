"""Topic modeling queries over paper abstracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from citelake import files, scratch
from citelake.operators import features, phrases, topics
from citelake.plans import analytics
from citelake.plans.answers import PublishedCorpus
from citelake.queries.common import read_works, make_scratch_config
from citelake.sources.tables import read_balanced, read_table


def tokenize_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokenized abstracts used by the topic model."""
    return _load_tokenized_abstracts(spark, data_dir).select(
        "work_id", "year", "tokens", size("tokens").alias("token_count")
    )


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the topic model's vocabulary."""
    return features.build_vocabulary(_load_tokenized_abstracts(spark, data_dir)).drop(
        "idf"
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topic model's input: TF-IDF weights for each abstract's vocabulary terms."""
    documents = _load_tokenized_abstracts(spark, data_dir)
    return features.compute_tfidf_weights(
        documents, features.build_vocabulary(documents)
    )


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics job's topic stage and return the topic assignments it writes for each work."""
    return read_table(spark, _run_topic_stage(spark, data_dir), "work_topics")


def topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned topics with their weighted terms, label and paper count."""
    analytics_dir = _run_topic_stage(spark, data_dir)
    return topics.topic_catalog(
        read_table(spark, analytics_dir, "topics"),
        read_table(spark, analytics_dir, "work_topics"),
    )


def topic_papers(
    spark: SparkSession, data_dir: str, page: int = 1, page_size: int = 20
) -> DataFrame:
    """Return one page of the highest-scoring papers for each learned topic."""
    work_topics = topic_model(spark, data_dir)
    return topics.topic_papers(
        read_works(spark, data_dir), work_topics, page, page_size
    )


def topic_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored topic tables, then query them for one page of papers per topic request."""
    folders = make_scratch_config(spark, processed=data_dir).folders
    for name in ("topics", "work_topics"):
        read_table(spark, data_dir, f"stored_{name}").write.parquet(
            files.join(folders.analytics, name)
        )
    return PublishedCorpus(spark, folders).topic_pages(
        read_table(spark, data_dir, "topic_requests")
    )


def topic_phrases(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most informative bigrams for each learned topic."""
    return phrases.extract_topic_phrases(
        read_balanced(spark, data_dir, "works"), topic_model(spark, data_dir), limit
    )


def topic_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learned topic's top papers, top authors, yearly paper counts and trend direction."""
    analytics_dir = _run_topic_stage(spark, data_dir)
    topic_tables = (
        read_table(spark, analytics_dir, name) for name in ("topics", "work_topics")
    )
    corpus_tables = (
        read_table(spark, data_dir, name)
        for name in ("works", "work_authors", "authors")
    )
    return topics.build_topic_details(*topic_tables, *corpus_tables)


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each learned topic's coherence, for comparing models and choosing the number of topics."""
    fit_result = topics.fit_topics(read_balanced(spark, data_dir, "works"))
    return topics.compute_topic_coherence(
        scratch.stage(fit_result.model.topics(), "topics"), fit_result.documents
    )


def assign_new_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics to new and updated papers using the saved model, without refitting it."""
    return analytics.assign_topics_to_updates(
        read_table(spark, data_dir, "work_updates"), _run_topic_stage(spark, data_dir)
    )


def update_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally train the saved model on new and updated papers, and return each topic with its drift."""
    return analytics.run_model_update(
        read_table(spark, data_dir, "work_updates"), _run_topic_stage(spark, data_dir)
    )


def learned_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learned topic's yearly paper count and share, as written by the trend stage."""
    return read_table(spark, _run_trend_stage(spark, data_dir), "topic_trends")


def learned_emerging_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned topics whose share grew fastest in the latest year, as written by the trend stage."""
    return read_table(spark, _run_trend_stage(spark, data_dir), "emerging_topics")


def _load_tokenized_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tokenize_abstracts(read_balanced(spark, data_dir, "works"))


def _run_topic_stage(spark: SparkSession, data_dir: str) -> str:
    analytics_dir = scratch.new_folder(spark, "analytics")
    analytics.run_topic_stage(read_balanced(spark, data_dir, "works"), analytics_dir)
    return analytics_dir


def _run_trend_stage(spark: SparkSession, data_dir: str) -> str:
    analytics_dir = _run_topic_stage(spark, data_dir)
    analytics.run_trend_stage(spark, analytics_dir)
    return analytics_dir
