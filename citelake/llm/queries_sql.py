"""DuckDB reference SQL that defines the expected results of some of the queries."""

from citelake.llm.queries import URL_RULES

_WORDS_CTE = r"""
split AS (SELECT doc_id, coalesce(text, '') AS text,
                 regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
          FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
          FROM split)
"""


def _ngram_windows_cte(size: int) -> str:
    return f"""
windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING) AS run
    FROM words QUALIFY place + {size - 1} <= n_words)
"""


# The columns of quality_verdicts that don't depend on labels.
QUALITY_SIGNALS = rf"""
WITH {_WORDS_CTE}, {_ngram_windows_cte(3)},
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT word) AS n
            FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY doc_id),
lined AS (SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
          FROM split)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       len(words) < 50 OR 100 * coalesce(n, 0) > 50 * len(words) AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

BACKOFF_SCORES = f"""
WITH {_WORDS_CTE},
lowered AS (SELECT doc_id, place, n_words,
                   translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS w
            FROM words),
trigrams AS (SELECT *, lag(w) OVER text AS v, lag(w, 2) OVER text AS u
             FROM lowered WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
counted AS (
    SELECT doc_id, place, greatest(count(*) OVER () - n_words, 1) AS c0,
           count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY w, doc_id) AS c1,
           count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS c2,
           count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, doc_id) AS c3
    FROM trigrams),
scored AS (
    SELECT doc_id, c1 = 0 AS unseen, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS backoffs,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text
                WHEN c2 > 0 THEN c2 / lag(c1) OVER text
                ELSE greatest(c1, 1) / c0 END AS frequency
    FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(frequency) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       count(*) FILTER (unseen) AS n_unseen,
       coalesce(sum(ln(frequency) + backoffs * ln(0.4)), 0) AS log_score,
       exp(-avg(ln(frequency) + backoffs * ln(0.4))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

WORDS_LEFT_BY_SUBSTRING_DEDUP = f"""
WITH {_WORDS_CTE}, {_ngram_windows_cte(50)},
repeated AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated),
kept AS (SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
         FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

RULED_URLS = f"""
WITH rules(verdict, rule) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, regexp_extract(rule, '/.*'))
GROUP BY page_id, host, path
"""
