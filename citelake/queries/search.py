"""Queries that build, update and search the full-text index."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citelake.config import Config
from citelake.operators import indexing, matching, search
from citelake.plans import search as jobs
from citelake.queries.common import (
    open_index,
    read_graph,
    read_works,
    make_scratch_config,
    publish_scratch_metrics,
)
from citelake.scratch import stage
from citelake.session import run_in_parallel
from citelake.sources.index_store import IndexStore
from citelake.sources.tables import read_balanced, read_table


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one search document per titled work, with its metrics and author names."""
    author_names = indexing.collect_author_names(
        read_table(spark, data_dir, "work_authors"),
        read_table(spark, data_dir, "authors"),
    )
    return indexing.build_search_documents(
        read_works(spark, data_dir), read_graph(spark, data_dir).metrics(), author_names
    )


def search_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unstemmed positional index required for phrase and prefix matching."""
    return indexing.build_postings(_read_titled_works(spark, data_dir), stemmed=False)


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indexing job and return the term dictionary of the written index."""
    return open_index(spark, _build_index(spark, data_dir)).dictionary()


def upsert_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the work updates into a stored unstemmed index and return the updated term dictionary."""
    config = make_scratch_config(spark)
    store = IndexStore(spark, config.index_folder)
    store.replace(
        indexing.build_search_documents(read_works(spark, data_dir)), stemmed=False
    )
    jobs.run_upsert(spark, config, read_table(spark, data_dir, "work_updates"))
    return store.open().dictionary()


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for each search request, ranked by BM25 with field boosts."""
    return search.get_top_hits(_score_requests(spark, data_dir))


def search_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ranked search with stemming, so query terms also match their inflected forms."""
    return search.get_top_hits(_score_requests(spark, data_dir, stemmed=True))


def search_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ranked search with fuzzy matching to tolerate typos."""
    return search.get_top_hits(_score_requests(spark, data_dir, fuzzy=True))


def search_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of results for each search request, applying its filters and sort order."""
    requests = _read_search_requests(spark, data_dir)
    hits, metrics = run_in_parallel(
        spark,
        lambda: _score_requests(spark, data_dir, fuzzy=True),
        lambda: read_graph(spark, data_dir).influence(),
    )
    works = read_works(spark, data_dir)
    filtered_hits = search.filter_hits(
        hits, indexing.build_search_documents(works, metrics), requests
    )
    page = search.paginate_hits(filtered_hits, requests, search.build_sort_order())
    work_authors = read_table(spark, data_dir, "work_authors").join(
        page, "work_id", "left_semi"
    )
    author_names = indexing.collect_author_names(
        work_authors,
        read_table(spark, data_dir, "authors"),
        first=search.AUTHORS_PER_HIT,
    )
    documents = indexing.build_search_documents(
        works.join(page, "work_id", "left_semi"), author_names
    )
    return search.enrich_hits(page, documents).select(
        "request_id",
        "work_id",
        "rank",
        "score",
        "total",
        "title",
        "year",
        "source",
        "primary_field",
        "pagerank",
        "citation_count",
        "authors",
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute facet counts by year, source and field for each search request."""
    hits = _score_requests(spark, data_dir, fuzzy=True)
    return search.compute_facet_counts(
        search.filter_hits(
            hits, read_works(spark, data_dir), _read_search_requests(spark, data_dir)
        )
    )


def search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, then query it to return one full response per search request."""
    return jobs.run_search_requests(
        spark, _build_index(spark, data_dir), _read_search_requests(spark, data_dir)
    )


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, then return each search request's page of hits with text fields, authors and metrics."""
    return jobs.list_hits(
        spark, _build_index(spark, data_dir), _read_search_requests(spark, data_dir)
    )


def suggest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return title autocomplete suggestions for each search request's partial query."""
    return matching.suggest_without_index(
        indexing.filter_titled_works(read_works(spark, data_dir)),
        _read_search_requests(spark, data_dir),
    )


def substring_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search request's page of works that contain its query as a substring. Requires no index."""
    requests = _read_search_requests(spark, data_dir)

    def find_paginated_hits() -> DataFrame:
        hits = matching.find_substring_hits(
            read_balanced(spark, data_dir, "works"), requests
        )
        return search.paginate_hits(hits, requests, ["work_id"])

    page, metrics = run_in_parallel(
        spark, find_paginated_hits, lambda: read_graph(spark, data_dir).influence()
    )
    titles = read_works(spark, data_dir).select("work_id", "title")
    return (
        page.join(titles, "work_id")
        .join(metrics.join(page, "work_id", "left_semi"), "work_id")
        .select(
            "request_id",
            "work_id",
            "rank",
            "total",
            "score",
            "title",
            "year",
            "source",
            "pagerank",
            "citation_count",
        )
    )


def _read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def _read_titled_works(spark: SparkSession, data_dir: str) -> DataFrame:
    return indexing.filter_titled_works(read_balanced(spark, data_dir, "works"))


def _score_requests(
    spark: SparkSession, data_dir: str, stemmed: bool = False, fuzzy: bool = False
) -> DataFrame:
    titled_works = _read_titled_works(spark, data_dir)
    stage_query_terms = partial(
        stage,
        search.analyze_query_terms(_read_search_requests(spark, data_dir), stemmed),
        "typed",
    )
    if fuzzy:
        index, query_terms = run_in_parallel(
            spark,
            lambda: indexing.build_transient_index(titled_works, stemmed),
            stage_query_terms,
        )
    else:
        query_terms = stage_query_terms()
        index = indexing.build_partial_index(
            titled_works, stemmed, query_terms.withColumnRenamed("query_term", "term")
        )
    return search.score_terms(index, query_terms, fuzzy)


def _build_index(spark: SparkSession, data_dir: str) -> Config:
    config = publish_scratch_metrics(spark, data_dir)
    jobs.run_indexing(spark, config)
    open_index(spark, config)
    return config
