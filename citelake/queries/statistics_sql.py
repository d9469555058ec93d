"""DuckDB SQL equivalents of the corpus statistics queries."""


def _percent_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to one decimal place using integer arithmetic."""
    return f"coalesce((2000 * ({numerator}) + {denominator}) // nullif(2 * {denominator}, 0) / 10, 0)"


CORPUS_OVERVIEW = """
SELECT count(*) AS total_works, (SELECT count(DISTINCT author_id) FROM work_authors) AS total_authors,
       (SELECT count(*) FROM citations) AS total_citations, count(DISTINCT year) AS years_covered,
       count(DISTINCT source) AS sources, count(DISTINCT primary_field) AS topics
FROM works
"""

YEARLY_STATS = """
SELECT year, count(*) AS paper_count, count(DISTINCT primary_field) AS field_count
FROM works WHERE year IS NOT NULL GROUP BY year
"""

FIELD_YEAR_STATS = (
    "SELECT primary_field, year, count(*) AS paper_count FROM works GROUP BY ALL"
)

_FIELDS = """
ranked AS (
    SELECT primary_field AS field, (row_number() OVER (ORDER BY count(*) DESC, primary_field))::INT AS rank,
           count(*) AS paper_count
    FROM works WHERE primary_field IS NOT NULL GROUP BY primary_field
)"""

TOP_FIELDS = f"WITH {_FIELDS} SELECT * FROM ranked WHERE rank <= 20"

FIELD_SHARE = f"""
WITH {_FIELDS}, slices AS (
    SELECT least(rank, 8) AS rank, CASE WHEN ranked.rank < 8 THEN field ELSE 'Other' END AS field,
           sum(paper_count)::BIGINT AS paper_count
    FROM ranked GROUP BY 1, 2
)
SELECT *, 100 * paper_count / sum(paper_count) OVER () AS percentage FROM slices
"""

SOURCE_SHARE = """
SELECT source, (row_number() OVER (ORDER BY count(*) DESC, source))::INT AS rank, count(*) AS paper_count,
       100 * count(*) / sum(count(*)) OVER () AS percentage
FROM works GROUP BY source
"""

YEAR_SOURCE_MATRIX = """
SELECT year, count(*) FILTER (source = 'arxiv') AS arxiv, count(*) FILTER (source = 'pubmed') AS pubmed,
       count(*) FILTER (source = 'openalex') AS openalex
FROM works WHERE year IS NOT NULL GROUP BY year
"""

CORPUS_BALANCE = f"""
WITH years AS (
    SELECT year, count(*) AS papers FROM works WHERE year IS NOT NULL GROUP BY year
), latest AS (
    SELECT *, {_percent_sql("papers", "sum(papers) OVER ()")} AS share FROM (FROM years ORDER BY year DESC LIMIT 20)
)
SELECT 'year' AS section, year::VARCHAR AS item, papers AS paper_count, share AS percentage,
       NULL::BOOLEAN AS is_balanced
FROM latest
UNION ALL
SELECT 'source', source, count(*), {_percent_sql("count(*)", "sum(count(*)) OVER ()")}, NULL FROM works GROUP BY source
UNION ALL
SELECT 'recent', year::VARCHAR, papers, NULL, NULL FROM years WHERE year >= 2024
UNION ALL
SELECT 'diagnosis', '2025', coalesce(max(papers), 0), coalesce(max(share), 0), coalesce(max(share), 0) <= 25
FROM latest WHERE year = 2025
"""

MISSING_RATES = f"""
SELECT count(*) AS total_works,
       {_percent_sql("count(*) - count(nullif(abstract, ''))", "count(*)")} AS missing_abstract,
       {_percent_sql("count(*) - count(year)", "count(*)")} AS missing_year,
       {_percent_sql("count(*) - count(nullif(doi, ''))", "count(*)")} AS missing_doi,
       {_percent_sql("count(*) - count(nullif(source, ''))", "count(*)")} AS missing_source
FROM works
"""
