"""DuckDB SQL equivalents of the ranking queries."""

from citelake.queries.curation_sql import (
    NORMALIZED_DOI,
    CURATED_WORKS,
    RESOLVED_CITATIONS,
)
from citelake.queries.graph_sql import (
    INFLUENCE_ORDER,
    COUNTS_CTES,
    INFLUENCE_CTES,
    METRICS_CTES,
)

_RANK_EXPR = f"(row_number() OVER (ORDER BY {INFLUENCE_ORDER}))::INT AS rank"

TOP_PAPERS = f"""
WITH RECURSIVE {INFLUENCE_CTES}
SELECT work_id, {_RANK_EXPR}, title, year, primary_field, abstract, source, doi, pagerank, citation_count
FROM works JOIN influence USING (work_id)
WHERE title IS NOT NULL AND year BETWEEN 2018 AND 2024 AND primary_field = 'Tifern plahid'
QUALIFY rank <= 50
"""

REQUESTED_RANKINGS = f"""
WITH RECURSIVE {METRICS_CTES}
SELECT request_id, work_id,
       (row_number() OVER (
           PARTITION BY request_id
           ORDER BY CASE sort_by WHEN 'citations' THEN citation_count ELSE round(pagerank, 6) END DESC, work_id
       ))::INT AS rank,
       title, year, primary_field, abstract, works.source, doi, pagerank, citation_count, community_id
FROM works JOIN metrics USING (work_id), search_requests
WHERE title IS NOT NULL AND (year_from IS NULL OR year >= year_from) AND (year_to IS NULL OR year <= year_to)
  AND (coalesce(field, '') = '' OR primary_field = field)
QUALIFY rank <= 50
"""

PUBLISHED_TOP_PAPERS = f"""
WITH RECURSIVE {METRICS_CTES}
SELECT work_id, {_RANK_EXPR}, title, year, primary_field, pagerank, citation_count, community_id
FROM works JOIN metrics USING (work_id) QUALIFY rank <= 1000
"""

HARVEST_TOP_PAPERS = f"""
WITH RECURSIVE works AS MATERIALIZED ({CURATED_WORKS}), citations AS ({RESOLVED_CITATIONS}), {INFLUENCE_CTES}
SELECT work_id, {_RANK_EXPR}, source_id, title, year, pagerank, citation_count
FROM works JOIN influence USING (work_id) WHERE title IS NOT NULL QUALIFY rank <= 50
"""

TOP_CITED_PAPERS = f"""
WITH {COUNTS_CTES}
SELECT work_id, (row_number() OVER (ORDER BY citation_count DESC, work_id))::INT AS rank, title, year,
       primary_field, source, doi, citation_count
FROM works JOIN counts USING (work_id) WHERE title IS NOT NULL QUALIFY rank <= 50
"""

TOP_AUTHORS = f"""
WITH RECURSIVE {INFLUENCE_CTES}, totals AS (
    SELECT author_id, name, affiliation, sum(pagerank) AS total_pagerank,
           sum(citation_count)::BIGINT AS total_citations, count(*) AS paper_count
    FROM work_authors JOIN influence USING (work_id) JOIN authors USING (author_id) GROUP BY ALL
), measured AS (
    SELECT 'pagerank' AS sort_by, round(total_pagerank, 6) AS measure, * FROM totals
    UNION ALL SELECT 'citations', total_citations, * FROM totals
)
SELECT sort_by, author_id, (row_number() OVER (PARTITION BY sort_by ORDER BY measure DESC, author_id))::INT AS rank,
       name, affiliation, total_pagerank, total_citations, paper_count
FROM measured QUALIFY rank <= 500
"""

INFLUENCE_COMPARISON = f"""
WITH RECURSIVE {INFLUENCE_CTES}, chosen AS (
    SELECT work_id, {_RANK_EXPR}, title, year, primary_field, pagerank, citation_count
    FROM works JOIN influence USING (work_id) WHERE citation_count > 0 QUALIFY rank <= 100
)
SELECT *, avg(pagerank) OVER () AS avg_pagerank, avg(citation_count) OVER () AS avg_citations,
       (count(*) OVER ())::INT AS total_papers
FROM chosen
"""

RANK_CITATION_CORRELATION = f"""
WITH RECURSIVE {INFLUENCE_CTES}
SELECT count(*) AS total_works, coalesce(nullif(corr(pagerank, citation_count), 'NaN'), 0) AS correlation
FROM influence
"""

HIDDEN_GEMS = f"""
WITH RECURSIVE {INFLUENCE_CTES}, pool AS (
    SELECT * FROM influence WHERE citation_count > 0 ORDER BY {INFLUENCE_ORDER} LIMIT 500
), compared AS (
    SELECT *, (SELECT list(pagerank ORDER BY pagerank)[count(*) // 2 + 1] FROM pool) AS median_pagerank,
           (SELECT list(citation_count ORDER BY citation_count)[count(*) // 2 + 1] FROM pool) AS median_citations
    FROM pool
)
SELECT work_id, {_RANK_EXPR}, title, year, primary_field, pagerank, citation_count, median_pagerank, median_citations
FROM compared JOIN works USING (work_id)
WHERE round(pagerank, 6) > round(median_pagerank, 6) AND citation_count < median_citations
QUALIFY rank <= 20
"""

SEED_PAPERS = f"""
WITH RECURSIVE {INFLUENCE_CTES}, shortlist AS (
    SELECT * FROM works JOIN influence USING (work_id) WHERE title IS NOT NULL ORDER BY {INFLUENCE_ORDER} LIMIT 40
)
SELECT work_id, {_RANK_EXPR}, title, year, pagerank, citation_count
FROM shortlist WHERE citation_count >= 10 QUALIFY rank <= 20
"""

LINKED_WORKS = f"""
WITH RECURSIVE {INFLUENCE_CTES}, papers AS (
    SELECT *, source_id[strpos(source_id, ':') + 1:] AS id FROM works JOIN influence USING (work_id)
)
SELECT request_id, work_id, title, year, primary_field, doi, pagerank, citation_count,
       CASE source WHEN 'arxiv' THEN 'https://arxiv.example/abs/' || id
                   WHEN 'pubmed' THEN 'https://pubmed.example/' || id || '/'
                   ELSE 'https://doi.example/' || {NORMALIZED_DOI} END AS landing_url,
       CASE source WHEN 'arxiv' THEN 'https://arxiv.example/pdf/' || id || '.pdf' END AS pdf_url
FROM graph_requests JOIN papers USING (work_id)
"""

IMPACT_TIERS = f"""
WITH RECURSIVE {INFLUENCE_CTES}
SELECT work_id, pagerank, citation_count,
       CASE WHEN p > 10 THEN 'Exceptional' WHEN p > 5 THEN 'High' WHEN p > 1 THEN 'Above Average'
            ELSE 'Average' END AS influence_tier,
       CASE WHEN citation_count > 100 THEN 'Highly Cited' WHEN citation_count > 50 THEN 'Well Cited'
            WHEN citation_count > 10 THEN 'Cited' ELSE 'Recent' END AS citation_tier,
       least(round(10 * p), 100)::INT AS influence_score, least((citation_count + 1) // 2, 100)::INT AS citation_score
FROM (SELECT *, pagerank::DECIMAL(24, 6) AS p FROM influence)
"""

CITATION_HISTOGRAM = f"""
WITH {COUNTS_CTES}
SELECT bucket, bucket_no, count(work_id) AS paper_count
FROM (VALUES ('0', 1, 0, 0), ('1-5', 2, 1, 5), ('6-10', 3, 6, 10), ('11-25', 4, 11, 25), ('26-50', 5, 26, 50),
             ('51-100', 6, 51, 100), ('100+', 7, 101, 1e18)) AS buckets(bucket, bucket_no, fewest, most)
LEFT JOIN counts ON citation_count BETWEEN fewest AND most
GROUP BY ALL
"""

CITED_PAPERS_BY_SOURCE = f"""
WITH RECURSIVE {INFLUENCE_CTES}
SELECT work_id, source, (row_number() OVER (PARTITION BY source ORDER BY {INFLUENCE_ORDER}))::INT AS rank,
       title, year, pagerank, citation_count
FROM works JOIN influence USING (work_id) WHERE title IS NOT NULL AND citation_count > 0 QUALIFY rank <= 50
"""
