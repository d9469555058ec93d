"""DuckDB reference SQL for the graph queries."""

COUNTS_CTES = """
edges AS MATERIALIZED (
    SELECT citing_work_id, cited_work_id FROM citations
    WHERE citing_work_id IN (SELECT work_id FROM works) AND cited_work_id IN (SELECT work_id FROM works)
), counts AS MATERIALIZED (
    SELECT work_id, count(cited_work_id) AS citation_count
    FROM works LEFT JOIN edges ON cited_work_id = work_id GROUP BY work_id
)"""

INFLUENCE_CTES = f"""
{COUNTS_CTES}, links AS MATERIALIZED (
    SELECT citing_work_id, cited_work_id, 1 / count(*) OVER (PARTITION BY citing_work_id) AS share FROM edges
    UNION ALL SELECT work_id, work_id, 0 FROM works
), ranks(iteration, work_id, value) AS (
    SELECT 0, work_id, 1::DOUBLE FROM works
    UNION ALL
    SELECT iteration + 1, cited_work_id, 0.15 + 0.85 * sum(value * share)
    FROM ranks JOIN links ON citing_work_id = work_id WHERE iteration < 20 GROUP BY ALL
), influence AS MATERIALIZED (
    SELECT work_id, value / avg(value) OVER () AS pagerank, citation_count
    FROM ranks JOIN counts USING (work_id) WHERE iteration = 20
)"""

METRICS_CTES = f"""
{INFLUENCE_CTES}, neighbours(voter, receiver) AS MATERIALIZED (
    SELECT citing_work_id, cited_work_id FROM edges UNION ALL SELECT cited_work_id, citing_work_id FROM edges
), labelled(iteration, work_id, label) AS (
    SELECT 0, work_id, work_id FROM works
    UNION ALL
    SELECT iteration + 1, receiver, first(label ORDER BY votes DESC, label)
    FROM (
        SELECT iteration, receiver, label, count(*) AS votes
        FROM labelled JOIN neighbours ON voter = work_id WHERE iteration < 10 GROUP BY ALL
    ) GROUP BY ALL
), communities AS MATERIALIZED (
    SELECT work_id, coalesce(label, work_id) AS community_id
    FROM works LEFT JOIN (SELECT * FROM labelled WHERE iteration = 10) USING (work_id)
), metrics AS (
    SELECT * FROM influence JOIN communities USING (work_id)
)"""

INFLUENCE_ORDER = "round(pagerank, 6) DESC, work_id"

_NEIGHBORHOODS_CTES = f"""
{INFLUENCE_CTES}, steps(here, there, towards) AS MATERIALIZED (
    SELECT cited_work_id, citing_work_id, 'citing' FROM edges
    UNION ALL SELECT citing_work_id, cited_work_id, 'cited' FROM edges
), walk(request_id, work_id, hop) AS (
    SELECT request_id, work_id, 0 FROM graph_requests JOIN works USING (work_id)
    UNION
    SELECT r.request_id, there, hop + 1
    FROM walk JOIN graph_requests r USING (request_id) JOIN steps ON here = walk.work_id
    JOIN works w ON w.work_id = there
    WHERE hop < hops AND direction IN ('both', towards)
      AND (year_from IS NULL OR w.year >= year_from) AND (year_to IS NULL OR w.year <= year_to)
), nodes AS MATERIALIZED (
    SELECT request_id, work_id, hop, pagerank, citation_count, hops, direction,
           (row_number() OVER (PARTITION BY request_id ORDER BY hop, {INFLUENCE_ORDER}))::INT AS rank,
           count(*) OVER (PARTITION BY request_id) AS reached, reached > max_nodes AS truncated
    FROM (SELECT request_id, work_id, min(hop) AS hop FROM walk GROUP BY ALL)
    JOIN influence USING (work_id) JOIN (SELECT * EXCLUDE (work_id) FROM graph_requests) USING (request_id)
    QUALIFY rank <= max_nodes
)"""

DATED_EDGES = """
SELECT citing_work_id, cited_work_id, citing.year AS citing_year, cited.year AS cited_year
FROM citations JOIN works citing ON citing.work_id = citing_work_id JOIN works cited ON cited.work_id = cited_work_id
"""

CITATION_COUNTS = f"WITH {COUNTS_CTES} SELECT * FROM counts"

PAGERANK = f"WITH RECURSIVE {INFLUENCE_CTES} SELECT work_id, pagerank FROM influence"

COMMUNITIES = f"""
WITH RECURSIVE {METRICS_CTES}
SELECT work_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size FROM communities
"""

GRAPH_METRICS = f"WITH RECURSIVE {METRICS_CTES} SELECT work_id, pagerank, community_id, citation_count FROM metrics"

NEIGHBORHOOD_WORKS = f"""
WITH RECURSIVE {_NEIGHBORHOODS_CTES}
SELECT request_id, work_id, rank, hop, title, year, pagerank, citation_count, reached, truncated
FROM nodes JOIN works USING (work_id)
"""

NEIGHBORHOOD_EDGES = f"""
WITH RECURSIVE {_NEIGHBORHOODS_CTES}
SELECT citing.request_id, citing_work_id, cited_work_id,
       (SELECT count(*) FROM nodes WHERE nodes.request_id = citing.request_id)::INT AS total_nodes,
       (count(*) OVER (PARTITION BY citing.request_id))::INT AS total_edges
FROM edges
JOIN nodes citing ON citing.work_id = citing_work_id
JOIN nodes cited ON cited.work_id = cited_work_id AND cited.request_id = citing.request_id
WHERE (citing.direction IN ('citing', 'both') AND cited.hop < cited.hops)
   OR (citing.direction IN ('cited', 'both') AND citing.hop < citing.hops)
"""

COMMUNITY_SUBGRAPHS = f"""
WITH RECURSIVE {METRICS_CTES}, kept AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY community_id ORDER BY {INFLUENCE_ORDER}))::INT AS rank
    FROM metrics QUALIFY rank <= 100
), inside AS (
    SELECT citing_work_id AS work_id, list(cited_work_id ORDER BY cited_work_id) AS cited
    FROM edges JOIN kept a ON a.work_id = citing_work_id JOIN kept b ON b.work_id = cited_work_id
    WHERE a.community_id = b.community_id GROUP BY 1
)
SELECT work_id, community_id, rank, title, year, pagerank, citation_count, coalesce(cited, []) AS cites,
       (count(*) OVER community)::INT AS total_nodes, (sum(len(cites)) OVER community)::INT AS total_edges
FROM kept JOIN works USING (work_id) LEFT JOIN inside USING (work_id)
WINDOW community AS (PARTITION BY community_id)
"""

GRAPH_VIEWS = f"""
WITH published AS MATERIALIZED ({GRAPH_METRICS}), around AS ({NEIGHBORHOOD_WORKS}), followed AS ({NEIGHBORHOOD_EDGES}),
fellows AS MATERIALIZED (
    SELECT request_id, work_id, (row_number() OVER (PARTITION BY request_id ORDER BY {INFLUENCE_ORDER}))::INT AS rank,
           work_id = center_id AS is_center, count(*) OVER (PARTITION BY request_id) > max_nodes AS truncated
    FROM published JOIN (
        SELECT request_id, work_id AS center_id, max_nodes, community_id
        FROM graph_requests JOIN published USING (work_id)
    ) USING (community_id)
    QUALIFY rank <= max_nodes
), shown AS (
    SELECT 'community' AS view, * FROM fellows
    UNION ALL SELECT 'neighborhood', request_id, work_id, rank, hop = 0, truncated FROM around
), drawn(view, request_id, work_id, cited_work_id) AS (
    SELECT 'neighborhood', request_id, citing_work_id, cited_work_id FROM followed
    UNION ALL
    SELECT 'community', a.request_id, citing_work_id, cited_work_id
    FROM citations JOIN fellows a ON a.work_id = citing_work_id
    JOIN fellows b ON b.work_id = cited_work_id AND b.request_id = a.request_id
)
SELECT request_id, view, work_id, rank, is_center, title, year, primary_field, doi, pagerank, citation_count,
       community_id, coalesce(cited, []) AS cites, (count(*) OVER own)::INT AS total_nodes,
       (sum(len(cites)) OVER own)::INT AS total_edges, truncated
FROM shown JOIN works USING (work_id) JOIN published USING (work_id)
LEFT JOIN (SELECT view, request_id, work_id, list_sort(list(cited_work_id)) AS cited FROM drawn GROUP BY ALL)
  USING (view, request_id, work_id)
WINDOW own AS (PARTITION BY request_id, view)
"""

COMMUNITY_STATS = f"""
WITH RECURSIVE {METRICS_CTES}
SELECT community_id, (row_number() OVER (ORDER BY count(*) DESC, community_id))::INT AS rank,
       count(*) AS paper_count, avg(pagerank) AS avg_pagerank
FROM metrics GROUP BY community_id QUALIFY rank <= 20
"""

GRAPH_STATS = f"""
WITH RECURSIVE {METRICS_CTES}, sizes AS (
    SELECT count(*) AS nodes, (SELECT count(*) FROM edges) AS edges, count(DISTINCT community_id) AS communities
    FROM communities
)
SELECT *, coalesce((400 * edges + nodes) // nullif(2 * nodes, 0) / 100, 0) AS avg_degree,
       coalesce(edges / nullif(nodes * (nodes - 1), 0), 0) AS density
FROM sizes
"""
