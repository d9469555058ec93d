"""Paper and author ranking queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from citelake import scratch
from citelake.operators import curation, people, rankings, statistics
from citelake.operators.graph import CitationGraph
from citelake.operators.rankings import LinkHosts
from citelake.operators.relational import union_all
from citelake.plans.analytics import run_aggregate_stage
from citelake.plans.answers import PublishedCorpus
from citelake.queries.common import (
    publish_scratch_copy,
    read_graph,
    read_works,
    publish_scratch_metrics,
)
from citelake.queries.graph import citation_counts
from citelake.session import run_in_parallel
from citelake.sources.tables import read_raw_tables, read_table


def top_papers(
    spark: SparkSession,
    data_dir: str,
    field: str | None = None,
    year_from: int | None = None,
    year_to: int | None = None,
    limit: int = 50,
    sort_by: str = "pagerank",
) -> DataFrame:
    """Return the top papers by ``pagerank`` or ``citations``, optionally filtered by field and year range."""
    works = read_works(spark, data_dir)
    metrics = _compute_influence(spark, data_dir)
    return rankings.top_papers(
        works, metrics, sort_by, limit, year_from, year_to, field
    ).select(
        "work_id",
        "rank",
        "title",
        "year",
        "primary_field",
        "abstract",
        "source",
        "doi",
        "pagerank",
        "citation_count",
    )


def ranking_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tables and metrics once, then use them to rank papers for each search request's field and year range."""
    corpus = PublishedCorpus(
        spark,
        publish_scratch_copy(
            spark, data_dir, ("works", "citations"), with_metrics=True
        ).folders,
    )
    return corpus.rank_papers(read_table(spark, data_dir, "search_requests"))


def top_cited_papers(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the most cited papers in the corpus."""
    ranked = rankings.top_papers(
        read_works(spark, data_dir),
        citation_counts(spark, data_dir),
        "citations",
        limit,
    )
    return ranked.select(
        "work_id",
        "rank",
        "title",
        "year",
        "primary_field",
        "source",
        "doi",
        "citation_count",
    )


def top_authors(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Return the union of two author rankings: by total PageRank and by total citations of their papers."""
    authors, work_authors = (
        read_table(spark, data_dir, name) for name in ("authors", "work_authors")
    )
    metrics = _compute_influence(spark, data_dir)
    return union_all(
        rankings.top_authors(authors, work_authors, metrics, sort_by, limit).select(
            lit(sort_by).alias("sort_by"), "*"
        )
        for sort_by in ("pagerank", "citations")
    )


def top_people(spark: SparkSession, data_dir: str, limit: int = 500) -> DataFrame:
    """Disambiguate a harvest's authors by ORCID and affiliation, then rank by total PageRank and by total citations."""
    works_with_credits = people.build_works_with_credits(
        read_raw_tables(spark, data_dir)
    )
    works = scratch.stage(
        works_with_credits.select(
            "work_id", "source_id", "referenced_works", "credits"
        ),
        "works",
    )
    authorships = people.explode_credits(works)
    resolved_people, metrics = run_in_parallel(
        spark,
        lambda: people.resolve_people(authorships),
        lambda: CitationGraph(works, curation.resolve_citations(works)).influence(),
    )
    return people.rank_top_people(authorships, resolved_people, metrics, limit)


def influence_comparison(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Compare PageRank with citation count for the top cited papers by PageRank."""
    return rankings.influence_comparison(
        read_works(spark, data_dir), _compute_influence(spark, data_dir), limit
    ).select(
        "work_id",
        "rank",
        "title",
        "year",
        "primary_field",
        "pagerank",
        "citation_count",
        "avg_pagerank",
        "avg_citations",
        "total_papers",
    )


def rank_citation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between PageRank and citation count."""
    return rankings.rank_citation_correlation(_compute_influence(spark, data_dir))


def hidden_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers with high PageRank but few citations."""
    return rankings.hidden_gems(
        read_works(spark, data_dir), _compute_influence(spark, data_dir)
    ).select(
        "work_id",
        "rank",
        "title",
        "year",
        "primary_field",
        "pagerank",
        "citation_count",
        "median_pagerank",
        "median_citations",
    )


def seed_papers(
    spark: SparkSession, data_dir: str, size: int = 20, min_citations: int = 10
) -> DataFrame:
    """Return well-cited papers with high PageRank to use as seed nodes for graph exploration."""
    seeds = rankings.seed_papers(
        read_works(spark, data_dir),
        _compute_influence(spark, data_dir),
        size,
        min_citations,
    )
    return seeds.select(
        "work_id", "rank", "title", "year", "pagerank", "citation_count"
    )


def lookup_works(
    spark: SparkSession, data_dir: str, hosts: Mapping[str, str] | None = None
) -> DataFrame:
    """Look up the paper for each graph request, with its metrics, landing page URL and PDF URL."""
    requests = read_table(spark, data_dir, "graph_requests")
    link_hosts = LinkHosts(**hosts or {})
    return rankings.lookup_works(
        read_works(spark, data_dir),
        _compute_influence(spark, data_dir),
        requests,
        link_hosts,
    ).select(
        "request_id",
        "work_id",
        "title",
        "year",
        "primary_field",
        "doi",
        "pagerank",
        "citation_count",
        "landing_url",
        "pdf_url",
    )


def impact_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paper an influence tier and a citation tier."""
    return rankings.impact_tiers(_compute_influence(spark, data_dir))


def citation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of citation counts across the corpus."""
    return rankings.citation_histogram(citation_counts(spark, data_dir))


def cited_papers_by_source(
    spark: SparkSession, data_dir: str, per_source: int = 50
) -> DataFrame:
    """Return the top cited papers by PageRank for each source."""
    ranked = rankings.cited_papers_by_source(
        read_works(spark, data_dir), _compute_influence(spark, data_dir), per_source
    )
    return ranked.select(
        "work_id", "source", "rank", "title", "year", "pagerank", "citation_count"
    )


def approx_influence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians and upper quantiles of PageRank and citation count over all cited papers."""
    return statistics.approx_influence_quantiles(_compute_influence(spark, data_dir))


def publish_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's ranking and statistics tables, and return the ``top_papers`` table."""
    folder = publish_scratch_metrics(spark, data_dir).folders.analytics
    run_aggregate_stage(spark, data_dir, read_table(spark, folder, "metrics"), folder)
    return read_table(spark, folder, "top_papers")


def _compute_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_graph(spark, data_dir).influence()
