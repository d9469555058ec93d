"""Explicit table schemas. Readers never use schema inference, which would require an extra scan of the files."""

SOURCES = ("arxiv", "pubmed", "openalex")

ID_COLUMN = {"arxiv": "arxiv_id", "pubmed": "pmid", "openalex": "openalex_id"}

_AUTHORS_TYPE = "array<struct<name: string, affiliation: string>>"
_INGESTION_METADATA = "_ingested_at string, _source string, _batch_id string"

RAW_SCHEMAS = {
    "arxiv": f"""
        arxiv_id string, title string, abstract string, authors {_AUTHORS_TYPE}, categories array<string>,
        primary_category string, published string, updated string, doi string, journal_ref string,
        comment string, {_INGESTION_METADATA}""",
    "pubmed": f"""
        pmid string, title string, abstract string, authors {_AUTHORS_TYPE}, journal string, pub_date string,
        mesh_terms array<struct<term: string, ui: string, major_topic: boolean>>,
        keywords array<string>, doi string, pmc_id string, {_INGESTION_METADATA}""",
    "openalex": f"""
        openalex_id string, doi string, title string, publication_year int, publication_date string,
        type string, cited_by_count int,
        authors array<struct<
            openalex_id: string, name: string, orcid: string, position: string, affiliations: array<string>>>,
        concepts array<struct<id: string, name: string, level: int, score: float>>,
        venue struct<id: string, name: string, type: string, issn: string>,
        referenced_works array<string>, related_works array<string>, abstract string, is_oa boolean,
        oa_status string, oa_url string, {_INGESTION_METADATA}""",
}

# Source page and entry position of a raw record. Records ingested by other tools lack these columns.
PROVENANCE = {"_page_id": "bigint", "_entry_no": "int"}

_WORKS = """
    work_id string, source_id string, source string, title string, abstract string, fields array<string>,
    primary_field string, pub_date date, year int, doi string, venue_id string, venue_name string"""

INPUT_TABLES = {
    "harvest_pages": "page_id bigint, source string, batch_id string, fetched_at timestamp, body string",
    "raw_lines": "file_path string, line_no int, line string",
    **{f"raw_{source}": schema for source, schema in RAW_SCHEMAS.items()},
    "work_updates": f"update_id bigint, sent_at timestamp, {_WORKS}",
    "search_requests": """
        request_id bigint, q string, year_from int, year_to int, source string, field string,
        sort_by string, page int, page_size int""",
    "graph_requests": """
        request_id bigint, work_id string, hops int, max_nodes int, direction string, year_from int,
        year_to int, target_id string, max_depth int""",
    "topic_requests": "request_id bigint, topic_id bigint, page int, page_size int",
    "reading_histories": "request_id bigint, work_id string",
    # Topic tables published by an external tool.
    "stored_topics": "topic_id bigint, top_terms array<struct<term: string, weight: double>>, label string",
    "stored_work_topics": "work_id string, year int, topic_id bigint, topic_score double",
}

PUBLISHED_TABLES = {
    "works": _WORKS,
    "authors": "author_id string, name string, affiliation string",
    "work_authors": "work_id string, author_id string, position int",
    "venues": "name string, venue_id string",
    "citations": "citing_work_id string, cited_work_id string",
    "topics": """
        topic_id int, label string, terms array<string>, weights array<double>, top_terms array<string>,
        paper_count bigint""",
    "work_topics": "work_id string, year int, topic_id int, topic_score double, mixture array<double>",
    "metrics": "work_id string, pagerank double, community_id string, citation_count bigint",
    "top_papers": """
        work_id string, rank int, title string, year int, primary_field string, pagerank double,
        citation_count bigint, community_id string""",
    "top_authors": """
        author_id string, rank int, name string, affiliation string, total_pagerank double,
        total_citations bigint, paper_count bigint""",
    "topic_trends": """
        year int, topic_id int, label string, paper_count bigint, total_papers bigint, topic_share double""",
    "emerging_topics": """
        topic_id int, rank int, label string, year int, paper_count bigint, total_papers bigint,
        topic_share double, baseline_count double, baseline_share double, growth_rate double,
        fallback boolean""",
    "yearly_stats": "year int, paper_count bigint, field_count bigint",
    "field_stats": "primary_field string, year int, paper_count bigint",
    "overall_stats": "total_works bigint, years_covered bigint, sources bigint, total_citations bigint",
}

TABLES = {
    **INPUT_TABLES,
    **PUBLISHED_TABLES,
    "work_references": "work_id string, referenced_works array<string>",
    "work_links": "work_id string, source_id string, kept_work_id string, group_size bigint, doi_count bigint",
    "work_versions": f"""
        work_id string, kept_work_id string, source_id string, source string, title string, abstract string,
        authors {_AUTHORS_TYPE}, fields array<string>, primary_field string, pub_date date, year int, doi string,
        venue_name string, referenced_works array<string>, ingested_at string""",
    "citation_forecasts": """
        work_id string, year int, past_citations bigint, last_year_citations bigint, actual_citations bigint,
        forecast double""",
    "vocabulary": "term string, term_index int, doc_freq bigint, occurrences bigint, idf double",
    "topic_weights": "topic_id int, weights array<double>, tolerance double, documents bigint, last_update_id bigint",
    "quarantine": "source string, file_path string, reason string, line string",
}
