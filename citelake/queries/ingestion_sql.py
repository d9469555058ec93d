"""DuckDB reference SQL for the ingestion queries."""


def leading_date(column: str) -> str:
    return rf"try_cast(regexp_extract({column}, '^\d{{4}}-\d{{2}}-\d{{2}}') AS DATE)"


_RAW_RECORDS_CTE = """
raw AS (
    SELECT 'arxiv' AS source, arxiv_id AS id, len(authors) AS author_slots, abstract, 0 AS listed,
           _ingested_at, _batch_id FROM raw_arxiv
    UNION ALL SELECT 'pubmed', pmid, len(authors), abstract, 0, _ingested_at, _batch_id FROM raw_pubmed
    UNION ALL SELECT 'openalex', openalex_id, len(authors), abstract, len(referenced_works),
           _ingested_at, _batch_id FROM raw_openalex
)"""

RECONSTRUCT_ABSTRACTS = """
WITH pages AS (
    SELECT page_id, json_extract(CASE WHEN json_valid(body) THEN body END, '$.results[*]') AS results
    FROM harvest_pages WHERE source = 'openalex'
), entries AS (
    SELECT page_id, generate_subscripts(results, 1) - 1 AS entry_no, unnest(results) AS result FROM pages
), words AS (
    SELECT page_id, entry_no,
           unnest(map_entries(CAST(result -> '$.abstract_inverted_index' AS MAP(VARCHAR, INT[])))) AS word
    FROM entries
), places AS (
    SELECT page_id, entry_no, word.key AS word, unnest(word.value) AS place FROM words
)
SELECT page_id, entry_no::INT AS entry_no, string_agg(word, ' ' ORDER BY place, word) AS abstract,
       count(word)::INT AS word_count
FROM entries LEFT JOIN places USING (page_id, entry_no)
GROUP BY page_id, entry_no
"""

SELECT_CORPUS = f"""
SELECT 'arxiv' AS source, arxiv_id AS record_id, title, _ingested_at AS ingested_at
FROM raw_arxiv
WHERE list_has_any(categories, ['qa.AX', 'qa.BX', 'qa.CX'])
  AND {leading_date("published")} BETWEEN '2018-01-01' AND '2024-12-31'
UNION ALL
SELECT 'pubmed', pmid, title, _ingested_at
FROM raw_pubmed
WHERE regexp_matches(lower(title), 'tifern plahid|duflot drocleam|nelisk ceclot')
   OR regexp_matches(lower(abstract), 'tifern plahid|duflot drocleam|nelisk ceclot')
UNION ALL
SELECT 'openalex', openalex_id, title, _ingested_at
FROM raw_openalex
WHERE list_has_any([concept.id FOR concept IN concepts], ['C9000000000', 'C9000000100'])
  AND {leading_date("publication_date")} BETWEEN '2018-01-01' AND '2024-12-31'
  AND trim(doi, ' ') <> '' AND cited_by_count > 5
"""

RAW_ZONE_BATCHES = f"""
WITH {_RAW_RECORDS_CTE}
SELECT source, _ingested_at[:10] AS ingest_date, _batch_id AS batch_id, count(*) AS records,
       coalesce(sum(author_slots), 0)::BIGINT AS author_slots,
       coalesce(sum(length(abstract)), 0)::BIGINT AS abstract_chars,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM raw GROUP BY ALL
"""

RAW_ZONE_STATS = """
SELECT split_part(file_path, '/', 1) AS source, count(DISTINCT file_path) AS file_count,
       count(DISTINCT regexp_replace(file_path, '/?[^/]*$', '')) AS partitions, count(*) AS line_count,
       sum(strlen(line) + 1)::BIGINT AS total_bytes,
       (200 * total_bytes + 1048576) // (2 * 1048576) / 100 AS total_mib
FROM raw_lines WHERE contains(file_path, '.ndjson') GROUP BY 1
"""

INGEST_SUMMARY = f"""
WITH {_RAW_RECORDS_CTE}, per_source AS (
    SELECT source, count(_batch_id) AS records, count(_batch_id) - count(nullif(id, '')) AS errors,
           count(DISTINCT nullif(id, '')) AS distinct_ids,
           count(DISTINCT _ingested_at[:10] || '/' || _batch_id) AS batches,
           coalesce(sum(listed), 0) AS reference_count, max(_ingested_at) AS last_ingested_at
    FROM (VALUES ('arxiv'), ('pubmed'), ('openalex')) AS sources(source) LEFT JOIN raw USING (source)
    GROUP BY source
)
SELECT coalesce(source, 'total') AS source, sum(records)::BIGINT AS records, sum(errors)::BIGINT AS errors,
       sum(distinct_ids)::BIGINT AS distinct_ids, sum(batches)::BIGINT AS batches,
       sum(reference_count)::BIGINT AS reference_count, max(last_ingested_at) AS last_ingested_at
FROM per_source GROUP BY ROLLUP (per_source.source)
"""
