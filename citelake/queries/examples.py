"""Example queries parameterized for the sample corpus, which has synthetic fields, subjects and hosts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citelake.queries import ingestion, rankings

_DATE_RANGE = {"date_from": date(2018, 1, 1), "date_to": date(2024, 12, 31)}
STUDY_CRITERIA = {
    "arxiv": {"subjects": ("qa.AX", "qa.BX", "qa.CX"), **_DATE_RANGE},
    "pubmed": {"phrases": ("tifern plahid", "duflot drocleam", "nelisk ceclot")},
    "openalex": {
        "subjects": ("C9000000000", "C9000000100"),
        "has_doi": True,
        "cited_over": 5,
        **_DATE_RANGE,
    },
}
HOSTS = {"arxiv": "arxiv.example", "pubmed": "pubmed.example", "doi": "doi.example"}


def example_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sample corpus's raw records that match the example study criteria."""
    return ingestion.select_corpus(spark, data_dir, STUDY_CRITERIA)


def example_top_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most influential papers in the sample corpus's largest field from 2018 to 2024."""
    return rankings.top_papers(
        spark, data_dir, field="Tifern plahid", year_from=2018, year_to=2024
    )


def example_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the work for each graph request, building URLs from the sample corpus's hosts."""
    return rankings.lookup_works(spark, data_dir, HOSTS)
