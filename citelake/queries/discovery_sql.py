"""DuckDB reference SQL for the discovery query results that can be computed exactly."""

from citelake.queries.topics_sql import TFIDF_WEIGHTS

SIMILAR_PAPERS = f"""
WITH weights AS MATERIALIZED ({TFIDF_WEIGHTS}), units AS MATERIALIZED (
    SELECT work_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY work_id)) AS unit FROM weights
), cosines AS (
    SELECT request_id, other.work_id, sum(own.unit * other.unit) AS similarity, count(*)::INT AS shared_terms
    FROM graph_requests JOIN units AS own USING (work_id) JOIN units AS other USING (term)
    WHERE other.work_id <> own.work_id GROUP BY ALL
)
SELECT request_id, work_id, similarity, shared_terms, title, year,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(similarity, 9) DESC, work_id))::INT AS rank
FROM cosines JOIN works USING (work_id) QUALIFY rank <= 20
"""

CITATIONS_AROUND_2025 = """
SELECT cited.work_id, cited.year, count(*) FILTER (citing.year < 2025) AS past_citations,
       count(*) FILTER (citing.year = 2024) AS last_year_citations,
       count(*) FILTER (citing.year = 2025) AS actual_citations
FROM works AS cited
LEFT JOIN citations ON cited_work_id = cited.work_id
LEFT JOIN works AS citing ON citing.work_id = citing_work_id
WHERE cited.year < 2025 GROUP BY ALL
"""
