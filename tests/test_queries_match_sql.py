"""Check queries that can be expressed in SQL against their reference SQL run in DuckDB."""

import pytest

from citelake.queries import (
    curation,
    curation_sql,
    discovery,
    discovery_sql,
    examples,
    graph,
    graph_sql,
    ingestion,
    ingestion_sql,
    jobs,
    rankings,
    rankings_sql,
    search,
    search_sql,
    statistics,
    statistics_sql,
    streaming,
    streaming_sql,
    topics,
    topics_sql,
    trends,
    trends_sql,
)
from tests.support import QueryResults, assert_same_rows, run_sql

SQL_BY_QUERY = {
    jobs.refresh_corpus: search_sql.REFRESHED_DOCUMENTS,
    ingestion.reconstruct_abstracts: ingestion_sql.RECONSTRUCT_ABSTRACTS,
    examples.example_study: ingestion_sql.SELECT_CORPUS,
    ingestion.write_raw_zone: ingestion_sql.RAW_ZONE_BATCHES,
    ingestion.raw_zone_stats: ingestion_sql.RAW_ZONE_STATS,
    ingestion.ingest_summary: ingestion_sql.INGEST_SUMMARY,
    curation.curate_corpus: curation_sql.CURATED_WORKS,
    curation.normalize_records: curation_sql.NORMALIZED_RECORDS,
    curation.dedup_works: curation_sql.DUPLICATE_GROUPS,
    curation.duplicate_members: curation_sql.DUPLICATE_MEMBERS,
    curation.build_authors: curation_sql.AUTHORS,
    curation.build_work_authors: curation_sql.WORK_AUTHORS,
    curation.build_venues: curation_sql.VENUES,
    curation.resolve_citations: curation_sql.RESOLVED_CITATIONS,
    curation.merge_harvest: curation_sql.MERGED_WORKS,
    curation.quality_report: curation_sql.QUALITY_REPORT,
    curation.publish_and_load_tables: curation_sql.LOADED_TABLES,
    streaming.stream_dedup_works: curation_sql.SURVIVING_RECORDS,
    graph.citation_graph: graph_sql.DATED_EDGES,
    graph.citation_counts: graph_sql.CITATION_COUNTS,
    graph.citation_pagerank: graph_sql.PAGERANK,
    graph.citation_communities: graph_sql.COMMUNITIES,
    graph.graph_metrics: graph_sql.GRAPH_METRICS,
    graph.citation_neighborhood: graph_sql.NEIGHBORHOOD_WORKS,
    graph.neighborhood_edges: graph_sql.NEIGHBORHOOD_EDGES,
    graph.community_subgraph: graph_sql.COMMUNITY_SUBGRAPHS,
    graph.community_stats: graph_sql.COMMUNITY_STATS,
    graph.graph_stats: graph_sql.GRAPH_STATS,
    examples.example_top_papers: rankings_sql.TOP_PAPERS,
    rankings.top_cited_papers: rankings_sql.TOP_CITED_PAPERS,
    rankings.top_authors: rankings_sql.TOP_AUTHORS,
    rankings.influence_comparison: rankings_sql.INFLUENCE_COMPARISON,
    rankings.rank_citation_correlation: rankings_sql.RANK_CITATION_CORRELATION,
    rankings.hidden_gems: rankings_sql.HIDDEN_GEMS,
    rankings.seed_papers: rankings_sql.SEED_PAPERS,
    examples.example_lookups: rankings_sql.LINKED_WORKS,
    rankings.impact_tiers: rankings_sql.IMPACT_TIERS,
    rankings.citation_histogram: rankings_sql.CITATION_HISTOGRAM,
    rankings.cited_papers_by_source: rankings_sql.CITED_PAPERS_BY_SOURCE,
    rankings.publish_aggregates: rankings_sql.PUBLISHED_TOP_PAPERS,
    jobs.harvest_top_papers: rankings_sql.HARVEST_TOP_PAPERS,
    topics.tokenize_abstracts: topics_sql.TOKENS,
    topics.build_vocabulary: topics_sql.VOCABULARY,
    topics.tfidf_weights: topics_sql.TFIDF_WEIGHTS,
    trends.topic_trends: trends_sql.TOPIC_TRENDS,
    trends.topic_trends_quarterly: trends_sql.QUARTERLY_TRENDS,
    trends.topic_trends_monthly: trends_sql.MONTHLY_TRENDS,
    trends.topic_growth: trends_sql.TOPIC_GROWTH,
    trends.emerging_topics: trends_sql.EMERGING_TOPICS,
    trends.explain_trend: trends_sql.TREND_DIRECTIONS,
    trends.leading_topics: trends_sql.LEADING_TOPICS,
    trends.topic_year_histogram: trends_sql.TOPIC_YEAR_HISTOGRAM,
    trends.topic_year_matrix: trends_sql.TOPIC_YEAR_MATRIX,
    trends.topic_authors: trends_sql.TOPIC_AUTHORS,
    statistics.corpus_overview: statistics_sql.CORPUS_OVERVIEW,
    statistics.yearly_stats: statistics_sql.YEARLY_STATS,
    statistics.field_year_stats: statistics_sql.FIELD_YEAR_STATS,
    statistics.top_fields: statistics_sql.TOP_FIELDS,
    statistics.field_share: statistics_sql.FIELD_SHARE,
    statistics.source_share: statistics_sql.SOURCE_SHARE,
    statistics.year_source_matrix: statistics_sql.YEAR_SOURCE_MATRIX,
    statistics.corpus_balance: statistics_sql.CORPUS_BALANCE,
    statistics.missing_rates: statistics_sql.MISSING_RATES,
    search.search_documents: search_sql.SEARCH_DOCUMENTS,
    search.search_postings: search_sql.POSTINGS,
    search.upsert_search_index: search_sql.UPDATED_DICTIONARY,
    search.search_ranked: search_sql.RANKED_HITS,
    search.search_fuzzy: search_sql.FUZZY_HITS,
    search.search_works: search_sql.RESULT_PAGES,
    search.search_facets: search_sql.FACETS,
    search.suggest_titles: search_sql.TITLE_SUGGESTIONS,
    search.substring_search: search_sql.SUBSTRING_HITS,
    streaming.stream_index_updates: search_sql.UPDATED_DOCUMENTS,
    curation.merge_harvest_links: curation_sql.MERGED_LINKS,
    rankings.ranking_responses: rankings_sql.REQUESTED_RANKINGS,
    graph.graph_responses: graph_sql.GRAPH_VIEWS,
    curation.link_works_without_doi: curation_sql.LINKED_WORKS,
    curation.linked_citations: curation_sql.LINKED_CITATIONS,
    discovery.similar_papers: discovery_sql.SIMILAR_PAPERS,
    topics.topic_responses: topics_sql.TOPIC_PAGES,
    streaming.stream_field_activity: streaming_sql.FIELD_ACTIVITY,
}


@pytest.fixture(scope="module")
def results(request, spark, corpus):
    selected = (
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )
    with QueryResults(spark, corpus, dict.fromkeys(selected)) as query_results:
        yield query_results


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, corpus, results):
    expected = run_sql(SQL_BY_QUERY[query], corpus)
    assert_same_rows(results.rows(query), expected)
