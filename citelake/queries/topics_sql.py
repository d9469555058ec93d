"""DuckDB reference SQL for topic model inputs and topic pages. The fitted model has no SQL equivalent."""

# Common English stop words, limited to those the tokenizer can produce.
_STOP_WORDS = """
    about above after again against all and any are because been before being below between both but can
    cannot could did does doing don down during each few for from further had has have having her here hers
    herself him himself his how into its itself just more most myself nor not now off once only other ought
    our ours ourselves out over own same she should some such than that the their theirs them themselves then
    there these they this those through too under until very was were what when where which while who whom
    why will with would you your yours yourself yourselves
""".split()

_VOCABULARY = f"""
abstracts AS MATERIALIZED (
    SELECT work_id, year,
           [word FOR word IN regexp_extract_all(lower(abstract), '[a-z0-9_]+')
            IF length(word) >= 3 AND NOT list_contains({_STOP_WORDS}, word)] AS tokens
    FROM works WHERE length(abstract) > 100
), counts AS MATERIALIZED (
    SELECT work_id, term, count(*) AS term_count
    FROM (SELECT work_id, unnest(tokens) AS term FROM abstracts) GROUP BY ALL
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY sum(term_count) DESC, term) - 1)::INT AS term_index,
           count(*) AS doc_freq, sum(term_count)::BIGINT AS occurrences
    FROM counts GROUP BY term
    HAVING count(*) >= 10 AND 10 * count(*) <= 6 * (SELECT count(*) FROM abstracts)
    QUALIFY term_index < 10000
)"""

TOKENS = f"WITH {_VOCABULARY} SELECT *, len(tokens)::INT AS token_count FROM abstracts"

VOCABULARY = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

TFIDF_WEIGHTS = f"""
WITH {_VOCABULARY}
SELECT work_id, term, term_count::INT AS term_count,
       term_count * ln(((SELECT count(*) FROM abstracts) + 1) / (doc_freq + 1)) AS weight
FROM counts JOIN vocabulary USING (term)
"""

TOPIC_PAGES = """
WITH members AS MATERIALIZED (
    SELECT topic_id, work_id, title, works.year, primary_field, topic_score,
           row_number() OVER (PARTITION BY topic_id ORDER BY topic_score DESC NULLS LAST, work_id) AS rank
    FROM stored_work_topics JOIN works USING (work_id)
), asked AS (
    SELECT request_id, topic_id, coalesce(page, 1)::BIGINT AS number, coalesce(page_size, 20) AS size,
           CASE WHEN number < 1 OR size NOT BETWEEN 1 AND 100 THEN 'invalid'
                WHEN topic_id NOT IN (SELECT topic_id FROM stored_topics) THEN 'not_found' ELSE 'ok' END AS status
    FROM topic_requests
), answers AS (
    SELECT request_id, label, count(work_id) AS total,
           coalesce(list(struct_pack(rank, work_id, title, year, primary_field, topic_score) ORDER BY rank)
                    FILTER (rank > (number - 1) * size AND rank <= number * size), []) AS papers
    FROM asked JOIN stored_topics USING (topic_id) LEFT JOIN members USING (topic_id)
    WHERE status = 'ok' GROUP BY request_id, label
)
SELECT request_id, topic_id, status, label, total, papers FROM asked LEFT JOIN answers USING (request_id)
"""
