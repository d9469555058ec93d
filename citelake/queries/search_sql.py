"""DuckDB SQL equivalents of the unstemmed search queries."""

from citelake.functions.wordlists import SEARCH_STOP_WORDS
from citelake.queries.curation_sql import MERGED_CORPUS_CTES
from citelake.queries.graph_sql import GRAPH_METRICS, INFLUENCE_CTES, METRICS_CTES


def _term_positions_sql(
    key: str, from_clause: str, title: str, abstract: str, primary_field: str
) -> str:
    return rf"""
    SELECT {key}, field, lower(word) AS term, (place - 1)::INT AS place
    FROM (
        SELECT {key}, field, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (
            SELECT {key}, unnest(['title', 'abstract', 'primary_field']) AS field,
                   regexp_extract_all(unnest([{title}, {abstract}, {primary_field}]), '[\p{{L}}\p{{Nd}}]+') AS words
            FROM {from_clause}
        )
    )
    WHERE field = 'primary_field' OR lower(word) NOT IN {SEARCH_STOP_WORDS}"""


def _index_ctes(documents_table: str) -> str:
    return f"""
occurring AS MATERIALIZED (
    {_term_positions_sql("work_id", f"{documents_table} WHERE title IS NOT NULL", "title", "abstract", "primary_field")}
), postings AS MATERIALIZED (
    SELECT field, term, work_id, count(*)::INT AS term_freq, list(place ORDER BY place) AS positions,
           (sum(count(*)) OVER (PARTITION BY field, work_id))::INT AS field_length
    FROM occurring GROUP BY field, term, work_id
), dictionary AS MATERIALIZED (
    SELECT field, term, count(*) AS doc_freq, sum(term_freq)::BIGINT AS occurrences, field_docs, mean_length
    FROM postings JOIN (
        SELECT field, count(DISTINCT work_id) AS field_docs, count(*) / field_docs AS mean_length
        FROM occurring GROUP BY field
    ) USING (field)
    GROUP BY ALL
)"""


_QUERY_TERMS = f"typed AS MATERIALIZED ({_term_positions_sql('request_id', 'search_requests', 'q', 'q', 'q')})"

_EXACT_TERMS = "meant AS (SELECT DISTINCT field, term AS typed_term, term, 1 AS closeness FROM typed)"

# Compute edit distance by recursively aligning both terms left to right, up to the maximum number of edits.
# DuckDB's built-in distance is byte-based and more permissive, so it is only used as a lower bound to prune candidates.
_FUZZY_TERMS = """
alignments(field, typed_term, term, a, b, edits) AS (
    SELECT t.field, t.term, d.term, t.term, d.term, 0
    FROM (SELECT DISTINCT field, term, regexp_replace(term, '[^ -~]', '?', 'g') AS bytes FROM typed) t
    JOIN (SELECT field, term, regexp_replace(term, '[^ -~]', '?', 'g') AS bytes FROM dictionary) d USING (field)
    WHERE CASE WHEN abs(length(t.bytes) - length(d.bytes)) > 2 THEN false
               WHEN levenshtein(t.bytes, d.bytes) <= 4 THEN damerau_levenshtein(t.bytes, d.bytes) <= 2 END
    UNION
    SELECT field, typed_term, term, a[from_a + 1:], b[from_b + 1:], edits + cost
    FROM alignments
    JOIN (VALUES (1, 1, 0), (1, 1, 1), (1, 0, 1), (0, 1, 1), (2, 2, 1)) AS moves(from_a, from_b, cost)
      ON length(a) >= from_a AND length(b) >= from_b AND (cost = 1 OR a[1] = b[1])
     AND (from_a < 2 OR (a[1] = b[2] AND a[2] = b[1]))
    WHERE edits + cost <= CASE WHEN length(typed_term) <= 2 THEN 0 WHEN length(typed_term) <= 5 THEN 1 ELSE 2 END
), meant AS (
    SELECT field, typed_term, term, 1 - min(edits) / greatest(length(typed_term), length(term)) AS closeness
    FROM alignments WHERE a = '' AND b = '' GROUP BY field, typed_term, term
    QUALIFY row_number() OVER (PARTITION BY field, typed_term ORDER BY min(edits), term) <= 50
)"""

_HITS = """
term_scores AS (
    SELECT request_id, work_id, m.field, t.place,
           max(closeness * ln(1 + (field_docs - doc_freq + 0.5) / (doc_freq + 0.5))
               * 2.2 * term_freq / (term_freq + 1.2 * (0.25 + 0.75 * field_length / mean_length))) AS score
    FROM typed t
    JOIN meant m ON m.field = t.field AND m.typed_term = t.term
    JOIN dictionary d ON d.field = m.field AND d.term = m.term
    JOIN postings p ON p.field = m.field AND p.term = m.term
    GROUP BY ALL
), hits AS MATERIALIZED (
    SELECT request_id, work_id, max(score) AS score
    FROM (
        SELECT request_id, work_id,
               sum(score) * CASE field WHEN 'title' THEN 3 WHEN 'primary_field' THEN 2 ELSE 1 END AS score
        FROM term_scores GROUP BY request_id, work_id, field
    ) GROUP BY ALL
), passing AS (
    SELECT request_id, work_id, score, title, year, w.source, primary_field, sort_by, page, page_size
    FROM hits JOIN works w USING (work_id) JOIN search_requests r USING (request_id)
    WHERE (year_from IS NULL OR year >= year_from) AND (year_to IS NULL OR year <= year_to)
      AND (coalesce(r.source, '') = '' OR w.source = lower(r.source))
      AND (coalesce(r.field, '') = '' OR primary_field = r.field)
)"""

_TOP_HITS = """
SELECT request_id, work_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, work_id))::INT AS rank,
       score, count(*) OVER (PARTITION BY request_id) AS total
FROM hits QUALIFY rank <= 20
"""

_PAGE_FILTER = (
    "rank > (page - 1)::BIGINT * page_size AND rank <= page::BIGINT * page_size"
)

_AUTHOR_NAMES = """
bylines AS (
    SELECT work_id, list(name ORDER BY position) AS names FROM work_authors JOIN authors USING (author_id) GROUP BY 1
)"""

_UPDATED_DOCUMENTS = """
newest AS (
    SELECT * FROM work_updates WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY work_id ORDER BY sent_at DESC, update_id DESC) = 1
), updated AS (
    SELECT work_id,
           CASE WHEN work_id IN (SELECT work_id FROM works WHERE title IS NOT NULL) THEN 'replaced'
                ELSE 'added' END AS state,
           update_id, title, abstract, year, primary_field
    FROM newest
    UNION ALL
    SELECT work_id, 'unchanged', NULL, title, abstract, year, primary_field
    FROM works WHERE title IS NOT NULL AND work_id NOT IN (SELECT work_id FROM newest)
)"""

SEARCH_DOCUMENTS = f"""
WITH RECURSIVE {METRICS_CTES}, {_AUTHOR_NAMES}
SELECT work_id, source_id, source, title, abstract, fields, primary_field, pub_date, year, doi, venue_name,
       pagerank, citation_count, community_id, names AS authors
FROM works JOIN metrics USING (work_id) LEFT JOIN bylines USING (work_id) WHERE title IS NOT NULL
"""

POSTINGS = f"WITH {_index_ctes('works')} SELECT * FROM postings"

UPDATED_DOCUMENTS = f"WITH {_UPDATED_DOCUMENTS} SELECT * FROM updated"

UPDATED_DICTIONARY = (
    f"WITH {_UPDATED_DOCUMENTS}, {_index_ctes('updated')} SELECT * FROM dictionary"
)

RANKED_HITS = (
    f"WITH {_index_ctes('works')}, {_QUERY_TERMS}, {_EXACT_TERMS}, {_HITS} {_TOP_HITS}"
)

FUZZY_HITS = f"WITH RECURSIVE {_index_ctes('works')}, {_QUERY_TERMS}, {_FUZZY_TERMS}, {_HITS} {_TOP_HITS}"

RESULT_PAGES = f"""
WITH RECURSIVE {INFLUENCE_CTES}, {_AUTHOR_NAMES}, {_index_ctes("works")}, {_QUERY_TERMS}, {_FUZZY_TERMS}, {_HITS}
SELECT request_id, work_id,
       (row_number() OVER (
           PARTITION BY request_id
           ORDER BY CASE sort_by WHEN 'year' THEN year WHEN 'citations' THEN citation_count
                                 WHEN 'pagerank' THEN round(pagerank, 6) END DESC NULLS LAST,
                    round(score, 6) DESC, work_id))::INT AS rank,
       score, count(*) OVER (PARTITION BY request_id) AS total, title, year, source, primary_field, pagerank,
       citation_count, names[:5] AS authors
FROM passing JOIN influence USING (work_id) LEFT JOIN bylines USING (work_id)
QUALIFY {_PAGE_FILTER}
"""

FACETS = f"""
WITH RECURSIVE {_index_ctes("works")}, {_QUERY_TERMS}, {_FUZZY_TERMS}, {_HITS}, labelled AS (
    SELECT request_id, unnest(['years', 'sources', 'fields']) AS facet,
           unnest([year::VARCHAR, source, primary_field]) AS value
    FROM passing
)
SELECT request_id, facet, value,
       (row_number() OVER (PARTITION BY request_id, facet ORDER BY count(*) DESC, value))::INT AS rank,
       count(*) AS hit_count
FROM labelled WHERE value IS NOT NULL GROUP BY request_id, facet, value
QUALIFY rank <= CASE facet WHEN 'sources' THEN 10 ELSE 20 END
"""

TITLE_SUGGESTIONS = f"""
WITH {_index_ctes("works")}, {_QUERY_TERMS}, phrases AS (
    SELECT request_id, typed.field, term, place, count(*) OVER phrase AS size, max(place) OVER phrase AS last
    FROM typed JOIN search_requests USING (request_id) WHERE length(q) >= 2 AND typed.field <> 'abstract'
    WINDOW phrase AS (PARTITION BY request_id, typed.field)
), matches AS (
    SELECT request_id, work_id, p.field
    FROM phrases p JOIN occurring o ON o.field = p.field AND o.term[1] = p.term[1]
    WHERE CASE WHEN p.place = last THEN starts_with(o.term, p.term) ELSE o.term = p.term END
    GROUP BY request_id, work_id, p.field, size, o.place - p.place HAVING count(*) = size
), first_hits AS (
    SELECT request_id, work_id,
           row_number() OVER (PARTITION BY request_id ORDER BY bool_or(field = 'title') DESC, work_id) AS place
    FROM matches GROUP BY request_id, work_id QUALIFY place <= 10
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY min(place)))::INT AS rank,
       arg_min(work_id, place) AS work_id, substr(title, 1, 100) AS suggestion
FROM first_hits JOIN works USING (work_id) WHERE title <> '' GROUP BY request_id, title QUALIFY rank <= 5
"""

SUBSTRING_HITS = f"""
WITH RECURSIVE {INFLUENCE_CTES}, texts AS MATERIALIZED (
    SELECT *, lower(title) AS lower_title, lower(abstract) AS lower_abstract FROM works
)
SELECT request_id, work_id, (row_number() OVER (PARTITION BY request_id ORDER BY work_id))::INT AS rank,
       count(*) OVER (PARTITION BY request_id) AS total, 1::DOUBLE AS score, title, year, w.source, pagerank,
       citation_count
FROM texts w JOIN influence USING (work_id)
JOIN search_requests r ON contains(lower_title, lower(q)) OR contains(lower_abstract, lower(q))
WHERE (year_from IS NULL OR year >= year_from) AND (year_to IS NULL OR year <= year_to)
  AND (coalesce(r.source, '') = '' OR w.source = r.source)
QUALIFY {_PAGE_FILTER}
"""

REFRESHED_DOCUMENTS = f"""
WITH {MERGED_CORPUS_CTES}, previous AS ({GRAPH_METRICS}), renewed AS (
    WITH works AS (SELECT * FROM merged), citations AS (SELECT * FROM merged_citations)
    SELECT * FROM ({GRAPH_METRICS})
), occurring AS ({_term_positions_sql("work_id", "merged", "title", "abstract", "primary_field")})
SELECT work_id, change, title, year, renewed.pagerank, renewed.citation_count, renewed.community_id,
       (SELECT count(*) FROM merged_slots s JOIN merged_authors USING (author_id)
        WHERE s.work_id = merged.work_id)::INT AS author_count,
       (SELECT count(*) FROM occurring WHERE occurring.work_id = merged.work_id) AS term_count,
       previous.pagerank AS previous_pagerank, previous.citation_count AS previous_citation_count
FROM merged JOIN renewed USING (work_id) LEFT JOIN previous USING (work_id)
WHERE title IS NOT NULL
"""
