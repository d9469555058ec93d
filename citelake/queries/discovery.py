"""Paper recommendation, similarity and citation forecasting queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from citelake.plans.analytics import run_forecast
from citelake.plans.answers import PublishedCorpus
from citelake.queries.common import make_scratch_config
from citelake.sources.tables import read_table


def recommend_papers(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Recommend papers for each graph request using personalized PageRank seeded with its work and target."""
    seed_work_id = explode(array("work_id", "target_id")).alias("work_id")
    reading_histories = read_table(spark, data_dir, "graph_requests").select(
        "request_id", seed_work_id
    )
    return _open_corpus(spark, data_dir).recommend(reading_histories, limit)


def similar_papers(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Rank papers by abstract similarity to each graph request's work, regardless of citation links."""
    return _open_corpus(spark, data_dir).similar(
        read_table(spark, data_dir, "graph_requests"), limit
    )


def forecast_citations(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return forecast and actual citation counts in ``year`` for earlier papers, forecasting from prior years only."""
    config = make_scratch_config(spark, processed=data_dir)
    run_forecast(spark, config, year)
    return read_table(spark, config.folders.analytics, "citation_forecasts")


def _open_corpus(spark: SparkSession, data_dir: str) -> PublishedCorpus:
    return PublishedCorpus(
        spark, make_scratch_config(spark, processed=data_dir).folders
    )
