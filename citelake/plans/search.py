"""Search jobs: build, update and query the search index."""

import logging

from pyspark.sql import DataFrame, SparkSession

from citelake import scratch
from citelake.config import Config
from citelake.operators import indexing, matching, search
from citelake.operators.indexing import SearchIndex
from citelake.sources.index_store import IndexStore
from citelake.sources.tables import find_table, read_balanced, read_table

log = logging.getLogger(__name__)


def run_indexing(spark: SparkSession, config: Config) -> int:
    """Rebuild the index from all titled works and return the number of documents stored.

    Documents are enriched with author names, and with metrics if the analytics job has written any.
    Nothing is written if there are no titled works, so an empty input can't overwrite a valid index.
    """
    works, enrichments, expected_count = _read_published_works(spark, config)
    if not expected_count:
        log.warning(
            "no titled works in %s: the index is left as it is",
            config.folders.processed,
        )
        return 0
    store = IndexStore(spark, config.index_folder)
    titled_works = indexing.filter_titled_works(
        read_balanced(spark, config.folders.processed, "works")
    )
    documents = indexing.build_search_documents(
        *(store.placed(df, expected_count) for df in (works, *enrichments))
    )
    store.replace(documents, config.index.stemmed, expected_count, titled_works)
    return _check_document_count(store, expected_count)


def run_index_refresh(spark: SparkSession, config: Config) -> int:
    """Synchronise the index with the published tables, analysing only the texts that changed.

    Returns the number of documents stored. Falls back to a full build if the index is missing or its
    stemming setting differs from the config.
    """
    store = IndexStore(spark, config.index_folder)
    if not store.exists() or store.open().stemmed != config.index.stemmed:
        return run_indexing(spark, config)
    works, enrichments, expected_count = _read_published_works(spark, config)
    log.info(
        "%d texts were new, changed or gone",
        store.synchronize(works, expected_count, enrichments),
    )
    return _check_document_count(store, expected_count)


def run_upsert(spark: SparkSession, config: Config, updates: DataFrame) -> int:
    """Upsert new versions of works into the existing index and return the resulting document count."""
    store = IndexStore(spark, config.index_folder)
    changed_count = store.upsert(updates)
    stored_count = store.open().documents.count()
    log.info(
        "%d documents changed; the index now holds %d", changed_count, stored_count
    )
    return stored_count


def run_search_requests(
    spark: SparkSession, config: Config, requests: DataFrame
) -> DataFrame:
    """Return one response per request, with fuzzy matching, filters, sorting, pagination and facets.

    Falls back to substring matching without facets if no index exists.
    """
    store = IndexStore(spark, config.index_folder)

    def build_result() -> DataFrame:
        if store.exists():
            return search.responses(
                requests,
                _get_filtered_hits(store.open(), requests),
                search.build_sort_order(),
            )
        log.warning(
            "no index in %s: falling back to substring search", config.index_folder
        )
        hits = matching.find_substring_hits(
            read_balanced(spark, config.folders.processed, "works"), requests
        )
        return search.responses(requests, hits, ["work_id"], with_facets=False)

    return scratch.stage_result(spark, "responses", build_result)


def list_hits(spark: SparkSession, config: Config, requests: DataFrame) -> DataFrame:
    """Return one row per hit on each request's page, with all display fields, reading only the index."""
    index = IndexStore(spark, config.index_folder).open()

    def build_result() -> DataFrame:
        page = search.paginate_hits(
            _get_filtered_hits(index, requests), requests, search.build_sort_order()
        )
        return search.enrich_hits(page, index.look_up("documents", page))

    return scratch.stage_result(spark, "hits", build_result)


def autocomplete_requests(
    spark: SparkSession, config: Config, requests: DataFrame
) -> DataFrame:
    """Suggest titles from the stored index that complete each request's partial query."""
    index = IndexStore(spark, config.index_folder).open()
    return scratch.stage_result(
        spark, "suggestions", lambda: matching.suggest_titles(index, requests)
    )


def _get_filtered_hits(index: SearchIndex, requests: DataFrame) -> DataFrame:
    hits = scratch.stage(search.score_hits(index, requests, fuzzy=True), "scores")
    return search.filter_hits(hits, index.look_up("documents", hits), requests)


def _read_published_works(
    spark: SparkSession, config: Config
) -> tuple[DataFrame, list[DataFrame], int]:
    """Return the works, the DataFrames that enrich their search documents, and the expected document count."""
    folders = config.folders
    works, work_authors, authors = (
        read_table(spark, folders.processed, name)
        for name in ("works", "work_authors", "authors")
    )
    enrichments = [indexing.collect_author_names(work_authors, authors)]
    if config.graph.enabled and find_table(spark, folders.analytics, "metrics"):
        enrichments.append(read_table(spark, folders.analytics, "metrics"))
    return works, enrichments, indexing.filter_titled_works(works).count()


def _check_document_count(store: IndexStore, expected_count: int) -> int:
    stored_count = store.open().documents.count()
    log.log(
        logging.INFO if stored_count == expected_count else logging.WARNING,
        "indexed %d of %d titled works",
        stored_count,
        expected_count,
    )
    return stored_count
