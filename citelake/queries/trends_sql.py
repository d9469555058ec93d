"""DuckDB reference SQL for the trend queries."""

from citelake.functions.wordlists import GENERIC_TERMS

_TRENDS = """
trends AS (
    SELECT year, primary_field AS topic, count(*) AS paper_count,
           (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS total_papers, paper_count / total_papers AS topic_share
    FROM works WHERE year IS NOT NULL AND primary_field IS NOT NULL GROUP BY year, primary_field
), growth AS (
    SELECT topic, year, paper_count, topic_share, avg(paper_count) OVER earlier AS baseline_count,
           avg(topic_share) OVER earlier AS baseline_share, round(topic_share / baseline_share - 1, 9) AS growth_rate
    FROM trends
    WINDOW earlier AS (PARTITION BY topic ORDER BY year ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
    QUALIFY baseline_count >= 5 AND paper_count >= 3
)"""

TOPIC_TRENDS = f"WITH {_TRENDS} SELECT * FROM trends"

_CALENDAR_TRENDS = """
SELECT year(pub_date)::INT AS year, {part}(pub_date)::INT AS {part}, primary_field AS topic, count(*) AS paper_count,
       (sum(count(*)) OVER (PARTITION BY year(pub_date), {part}(pub_date)))::BIGINT AS total_papers,
       paper_count / total_papers AS topic_share
FROM works WHERE pub_date IS NOT NULL AND primary_field IS NOT NULL
GROUP BY year(pub_date), {part}(pub_date), primary_field
"""

QUARTERLY_TRENDS = _CALENDAR_TRENDS.format(part="quarter")

MONTHLY_TRENDS = _CALENDAR_TRENDS.format(part="month")

TOPIC_GROWTH = f"WITH {_TRENDS} SELECT * FROM growth"

EMERGING_TOPICS = f"""
WITH {_TRENDS}, candidates AS (
    SELECT *, max(growth_rate) OVER () <= 0.3 AS fallback FROM growth
    WHERE year = (SELECT max(year) FROM trends) AND lower(split_part(topic, ' ', 1)) NOT IN {GENERIC_TERMS}
)
SELECT topic, (row_number() OVER (ORDER BY growth_rate DESC, topic))::INT AS rank, year, paper_count, topic_share,
       growth_rate, fallback
FROM candidates WHERE growth_rate > CASE WHEN fallback THEN 0 ELSE 0.3 END QUALIFY rank <= 10
"""

TREND_DIRECTIONS = f"""
WITH {_TRENDS}, latest AS (
    SELECT topic, year, paper_count, lag(year) OVER series AS previous_year,
           lag(paper_count) OVER series AS previous_count
    FROM trends WINDOW series AS (PARTITION BY topic ORDER BY year) QUALIFY lead(year) OVER series IS NULL
)
SELECT *,
       coalesce(sign(paper_count - previous_count)
                * ((2000 * abs(paper_count - previous_count) + previous_count) // (2 * previous_count)) / 10,
                0) AS growth_percent,
       CASE WHEN 10 * paper_count > 11 * previous_count THEN 'growing'
            WHEN 10 * paper_count <= 9 * previous_count THEN 'declining' ELSE 'stable' END AS direction
FROM latest
"""

LEADING_TOPICS = f"""
WITH {_TRENDS}, scores AS (
    SELECT 'avg_share' AS criterion, 5 AS places, topic, round(avg(topic_share), 9) AS score FROM trends GROUP BY topic
    UNION ALL SELECT 'total_papers', 8, topic, sum(paper_count) FROM trends GROUP BY topic
), leaders AS (
    SELECT *, (row_number() OVER (PARTITION BY criterion ORDER BY score DESC, topic))::INT AS rank
    FROM scores QUALIFY rank <= places
)
SELECT criterion, topic, year, rank, score, paper_count, topic_share FROM leaders JOIN trends USING (topic)
"""

TOPIC_YEAR_HISTOGRAM = f"""
WITH {_TRENDS}
SELECT topic, list(year ORDER BY year DESC) AS years, list(paper_count ORDER BY year DESC) AS paper_counts,
       sum(paper_count)::BIGINT AS total_papers
FROM trends GROUP BY topic
"""

TOPIC_YEAR_MATRIX = f"""
WITH {_TRENDS}, cells AS (
    SELECT topic, unnest((SELECT list(DISTINCT year) FROM trends)) AS year FROM (SELECT DISTINCT topic FROM trends)
)
SELECT topic, year, coalesce(trends.paper_count, 0) AS paper_count,
       coalesce(trends.paper_count, 0) / max(trends.paper_count) OVER () AS intensity
FROM cells LEFT JOIN trends USING (topic, year)
"""

TOPIC_AUTHORS = """
SELECT primary_field AS topic, author_id,
       (row_number() OVER (PARTITION BY primary_field ORDER BY count(*) DESC, author_id))::INT AS rank,
       name, count(*) AS paper_count
FROM work_authors JOIN works USING (work_id) JOIN authors USING (author_id)
WHERE primary_field IS NOT NULL GROUP BY primary_field, author_id, name QUALIFY rank <= 20
"""
