"""DuckDB reference SQL for the curation queries."""

from citelake.queries.ingestion_sql import leading_date

NORMALIZED_DOI = (
    "nullif(regexp_replace(lower(trim(doi, ' ')), '^https?://[^/]+/', ''), '')"
)

_SURVIVOR_ORDER = "source <> 'openalex', ingested_at DESC, source_id"


def _name_id(column: str) -> str:
    return f"sha256(lower(trim({column}, ' ')))[:16]"


_RECORDS_CTES = f"""
provided AS (
    SELECT 'arxiv:' || arxiv_id AS source_id, 'arxiv' AS source, title, abstract, authors,
           categories AS fields, primary_category AS primary_field, {leading_date("published")} AS pub_date,
           year({leading_date("published")})::INT AS year, doi, journal_ref AS venue_name,
           NULL::VARCHAR[] AS referenced_works, _ingested_at AS ingested_at
    FROM raw_arxiv WHERE arxiv_id <> ''
    UNION ALL
    SELECT 'pmid:' || pmid, 'pubmed', title, abstract, authors, [mesh.term FOR mesh IN mesh_terms],
           mesh_terms[1].term, {leading_date("pub_date")}, year({leading_date("pub_date")})::INT, doi, journal,
           NULL, _ingested_at
    FROM raw_pubmed WHERE pmid <> ''
    UNION ALL
    SELECT 'openalex:' || openalex_id, 'openalex', title, abstract,
           [CASE WHEN a IS NOT NULL THEN {{'name': a.name, 'affiliation': a.affiliations[1]}} END FOR a IN authors],
           [concept.name FOR concept IN concepts], concepts[1].name, {leading_date("publication_date")},
           publication_year, doi, venue.name, referenced_works, _ingested_at
    FROM raw_openalex WHERE openalex_id <> ''
), records AS (
    SELECT sha256(source_id)[:16] AS work_id, * FROM provided
), keyed AS (
    SELECT *, coalesce({NORMALIZED_DOI}, source_id) AS dedup_key FROM records
), winners AS (
    SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY dedup_key ORDER BY {_SURVIVOR_ORDER}) = 1
), survivors AS (
    SELECT * FROM winners QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY {_SURVIVOR_ORDER}) = 1
), slots AS (
    SELECT work_id, (generate_subscripts(authors, 1) - 1)::INT AS position, unnest(authors) AS author
    FROM survivors
)"""

NORMALIZED_RECORDS = f"WITH {_RECORDS_CTES} SELECT * FROM records"

DUPLICATE_GROUPS = f"""
WITH {_RECORDS_CTES}, sizes AS (
    SELECT dedup_key, count(*) AS copies, list_sort(list(DISTINCT source_id)) AS members FROM keyed GROUP BY 1
)
SELECT dedup_key, work_id, source_id, title, doi, ingested_at, copies, members
FROM winners JOIN sizes USING (dedup_key)
"""

DUPLICATE_MEMBERS = f"WITH {_RECORDS_CTES} SELECT dedup_key, source_id, count(*) AS copies FROM keyed GROUP BY ALL"

SURVIVING_RECORDS = f"WITH {_RECORDS_CTES} SELECT work_id, source_id, source, title, doi, ingested_at FROM survivors"

CURATED_WORKS = f"""
WITH {_RECORDS_CTES}
SELECT work_id, source_id, source, title, abstract, fields, primary_field, pub_date, year, doi,
       {_name_id("venue_name")} AS venue_id, venue_name
FROM survivors
"""

LINKED_WORKS = f"""
WITH RECURSIVE {_RECORDS_CTES}, described AS MATERIALIZED (
    SELECT work_id, source_id, source, ingested_at, year, {NORMALIZED_DOI} AS bare_doi,
           list_distinct([lower(word) FOR word IN regexp_extract_all(title, '[\\pL\\p{{Nd}}]+')]) AS words,
           [lower(trim(slot.name, ' ')) FOR slot IN authors IF trim(slot.name, ' ') <> ''] AS names
    FROM survivors
), links AS MATERIALIZED (
    SELECT a.work_id AS member, b.work_id AS neighbour FROM described AS a, described AS b
    WHERE (a.bare_doi IS NULL OR b.bare_doi IS NULL) AND abs(a.year - b.year) <= 1 AND list_has_any(a.names, b.names)
      AND len(a.words) >= 4 AND len(b.words) >= 4
      AND 5 * len(list_intersect(a.words, b.words)) >= 4 * len(list_distinct(a.words || b.words))
), reached(work_id, member) AS (
    SELECT work_id, work_id FROM described UNION SELECT work_id, neighbour FROM reached JOIN links USING (member)
), papers AS (
    SELECT reached.work_id, first(member ORDER BY {_SURVIVOR_ORDER}) AS kept_work_id, count(*) AS group_size,
           count(DISTINCT bare_doi) AS doi_count
    FROM reached JOIN described ON described.work_id = member GROUP BY reached.work_id
)
SELECT work_id, source_id, kept_work_id, group_size, doi_count FROM described JOIN papers USING (work_id)
"""

AUTHORS = f"""
WITH {_RECORDS_CTES}
SELECT {_name_id("author.name")} AS author_id, author.name AS name, author.affiliation AS affiliation
FROM slots WHERE author.name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY work_id, position) = 1
"""

WORK_AUTHORS = f"WITH {_RECORDS_CTES} SELECT work_id, position, {_name_id('author.name')} AS author_id FROM slots"

VENUES = f"""
WITH {_RECORDS_CTES}
SELECT DISTINCT venue_name AS name, {_name_id("venue_name")} AS venue_id FROM survivors WHERE venue_name IS NOT NULL
"""

RESOLVED_CITATIONS = f"""
WITH {_RECORDS_CTES}, aliases AS (
    SELECT source_id AS listed, work_id FROM survivors
    UNION ALL SELECT source_id[10:], work_id FROM survivors WHERE source = 'openalex'
), lists AS (
    SELECT work_id AS citing_work_id, unnest(referenced_works) AS listed FROM survivors
)
SELECT DISTINCT citing_work_id, work_id AS cited_work_id FROM lists JOIN aliases USING (listed)
"""

LINKED_CITATIONS = f"""
WITH papers AS MATERIALIZED ({LINKED_WORKS}), edges AS ({RESOLVED_CITATIONS})
SELECT DISTINCT citing.kept_work_id AS citing_work_id, cited.kept_work_id AS cited_work_id
FROM edges JOIN papers AS citing ON citing.work_id = edges.citing_work_id
JOIN papers AS cited ON cited.work_id = edges.cited_work_id
WHERE citing.kept_work_id <> cited.kept_work_id OR citing.work_id = cited.work_id
"""

_MERGE_CTES = f"""
{_RECORDS_CTES}, combined AS (
    SELECT work_id, source_id, source, title, abstract, primary_field, year, doi, venue_name, 'kept' AS change
    FROM works WHERE work_id NOT IN (SELECT work_id FROM survivors)
    UNION ALL
    SELECT work_id, source_id, source, title, abstract, primary_field, year, doi, venue_name,
           CASE WHEN work_id IN (SELECT work_id FROM works) THEN 'updated' ELSE 'inserted' END
    FROM survivors
), merged AS MATERIALIZED (
    SELECT * FROM combined
    QUALIFY row_number() OVER (
        PARTITION BY coalesce({NORMALIZED_DOI}, source_id)
        ORDER BY source <> 'openalex', change = 'kept', source_id, work_id) = 1
)"""

MERGED_WORKS = f"WITH {_MERGE_CTES} SELECT work_id, source_id, source, title, doi, change FROM merged"

MERGED_CORPUS_CTES = f"""
{_MERGE_CTES}, entering_slots AS (
    SELECT work_id, position, {_name_id("author.name")} AS author_id, author
    FROM slots JOIN merged USING (work_id) WHERE change <> 'kept'
), merged_slots AS (
    SELECT work_id, position, author_id FROM work_authors JOIN merged USING (work_id) WHERE change = 'kept'
    UNION ALL SELECT work_id, position, author_id FROM entering_slots
), merged_authors AS (
    SELECT * FROM authors WHERE author_id IN (SELECT author_id FROM merged_slots)
    UNION ALL
    SELECT author_id, author.name, author.affiliation FROM entering_slots ANTI JOIN authors USING (author_id)
    WHERE author_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY work_id, position) = 1
), listed(work_id, reference) AS (
    SELECT work_id, unnest(referenced_works) FROM work_references JOIN merged USING (work_id) WHERE change = 'kept'
    UNION ALL
    SELECT work_id, unnest(referenced_works) FROM survivors JOIN merged USING (work_id) WHERE change <> 'kept'
), merged_citations AS (
    SELECT citing_work_id, cited_work_id FROM citations
    WHERE citing_work_id IN (SELECT work_id FROM merged WHERE change = 'kept')
      AND cited_work_id IN (SELECT work_id FROM merged)
    UNION SELECT listed.work_id, merged.work_id FROM listed JOIN merged ON source_id = reference
    UNION SELECT listed.work_id, merged.work_id FROM listed JOIN merged ON source_id = 'openalex:' || reference
)"""

MERGED_LINKS = f"""
WITH {MERGED_CORPUS_CTES}
SELECT 'work_authors' AS table_name, * FROM merged_slots
UNION ALL BY NAME SELECT 'authors' AS table_name, * FROM merged_authors
UNION ALL BY NAME SELECT DISTINCT 'venues' AS table_name, venue_name, {_name_id("venue_name")} AS venue_id
                  FROM merged WHERE venue_name IS NOT NULL
UNION ALL BY NAME SELECT 'citations' AS table_name, citing_work_id AS work_id, cited_work_id FROM merged_citations
"""

QUALITY_REPORT = f"""
WITH {_RECORDS_CTES}, checks(metric, affected, total, threshold) AS (
    SELECT 'missing_abstract', count(*) - count(nullif(abstract, '')), count(*), 0.2 FROM survivors
    UNION ALL SELECT 'missing_doi', count(*) - count(nullif(doi, '')), count(*), 0.3 FROM survivors
    UNION ALL SELECT 'missing_authors', count(*) - count(nullif(len(authors), 0)), count(*), 0.05 FROM survivors
    UNION ALL SELECT 'duplicate', count(*) - (SELECT count(*) FROM survivors), count(*), 0.1 FROM records
)
SELECT metric, affected, total, coalesce(affected / nullif(total, 0), 0) AS rate,
       threshold::DOUBLE AS threshold, rate <= threshold::DOUBLE AS passed
FROM checks
"""

LOADED_TABLES = """
SELECT table_name, row_count IS NOT NULL AS loaded, row_count, column_count, year_partitions
FROM unnest([
    'works', 'authors', 'work_authors', 'citations', 'venues', 'topics', 'work_topics', 'metrics', 'top_papers',
    'top_authors', 'topic_trends', 'emerging_topics', 'yearly_stats', 'field_stats', 'overall_stats'
]) AS names(table_name)
LEFT JOIN (
    SELECT 'works', count(*), 12, count(DISTINCT coalesce(year::VARCHAR, 'none'))::INT FROM works
    UNION ALL SELECT 'authors', count(*), 3, NULL FROM authors
    UNION ALL SELECT 'work_authors', count(*), 3, NULL FROM work_authors
    UNION ALL SELECT 'citations', count(*), 2, NULL FROM citations
) AS written(table_name, row_count, column_count, year_partitions) USING (table_name)
"""
