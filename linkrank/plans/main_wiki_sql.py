"""Reference SQL (DuckDB dialect) for the main-wiki jobs.

Each constant states in plain SQL what one job of :mod:`linkrank.plans.main_wiki`
returns, over views named like the input tables.  Tests run them with DuckDB
and compare.  The path queries enumerate candidates level by level instead
of pruning, so they check the distributed search by a different route.
"""

# Articles, clean edges, vertices, weighted links of the main wiki.
GRAPH_CTES = """
articles AS (
  SELECT DISTINCT page_id, page_title AS title FROM wiki_page
  WHERE page_namespace = 0 AND page_title IS NOT NULL),
ns0_links AS (
  SELECT pl_from AS from_id, pl_title AS to_title FROM wiki_pagelinks
  WHERE pl_namespace = 0 AND pl_from_namespace = 0),
resolved AS (
  SELECT l.from_id AS src, a.page_id AS dst
  FROM ns0_links l JOIN articles a ON a.title = l.to_title),
edges AS (
  SELECT src, dst FROM resolved WHERE src IN (SELECT page_id FROM articles)),
vertices AS (SELECT src AS page_id FROM edges UNION SELECT dst FROM edges),
links AS (
  SELECT src, dst, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY src) AS weight FROM edges)
"""

# 30 rounds of unnormalized PageRank starting from 0.15.
RANK_CTES = GRAPH_CTES + """,
pr(i, page_id, rank) AS (
  SELECT 0, page_id, CAST(0.15 AS DOUBLE) FROM vertices
  UNION ALL
  SELECT pr.i + 1, m.dst, 0.15 + 0.85 * sum(pr.rank * m.weight)
  FROM pr JOIN (SELECT src, dst, weight FROM links
                UNION ALL SELECT page_id, page_id, 0 FROM vertices) m ON m.src = pr.page_id
  WHERE pr.i < 30
  GROUP BY pr.i, m.dst),
ranks AS (SELECT page_id, rank FROM pr WHERE i = 30),
nodes AS (SELECT page_id, title, rank FROM articles JOIN ranks USING (page_id))
"""

ARTICLE_PAGES_SQL = """
SELECT page_id, page_title FROM wiki_page WHERE page_namespace = 0
"""

ARTICLE_LINKS_SQL = """
SELECT pl_from AS from_id, pl_title AS to_title FROM wiki_pagelinks
WHERE pl_namespace = 0 AND pl_from_namespace = 0
"""

RESOLVE_TARGETS_SQL = "WITH " + GRAPH_CTES + "SELECT src, dst FROM resolved"
KNOWN_SOURCES_SQL = "WITH " + GRAPH_CTES + "SELECT src, dst FROM edges"
GRAPH_VERTICES_SQL = "WITH " + GRAPH_CTES + "SELECT page_id FROM vertices"
LINK_WEIGHTS_SQL = "WITH " + GRAPH_CTES + "SELECT src, dst, weight FROM links"
PAGERANK_SQL = "WITH RECURSIVE " + RANK_CTES + "SELECT page_id, rank FROM ranks"
RANKED_PAGES_SQL = "WITH RECURSIVE " + RANK_CTES + "SELECT page_id, title, rank FROM nodes"

LINK_ROW_AUDIT_SQL = "WITH " + GRAPH_CTES + """
SELECT 'input' AS stage, count(*) AS link_count FROM wiki_pagelinks
UNION ALL SELECT 'namespace_0', count(*) FROM ns0_links
UNION ALL SELECT 'target_resolved', count(*) FROM resolved
UNION ALL SELECT 'source_known', count(*) FROM edges
"""

# Requests, endpoint pairs and a level-by-level distance table (1 to 4 hops).
PATH_CTES = GRAPH_CTES + """,
nodes AS (SELECT page_id, title FROM articles WHERE page_id IN (SELECT page_id FROM vertices)),
requests AS (SELECT DISTINCT request_id, from_title, to_title FROM path_requests),
pairs AS (
  SELECT request_id, s.page_id AS from_id, d.page_id AS to_id
  FROM requests JOIN nodes s ON s.title = from_title JOIN nodes d ON d.title = to_title
  WHERE from_title <> '' AND to_title <> ''),
sources AS (SELECT DISTINCT from_id FROM pairs WHERE from_id <> to_id),
step AS (SELECT DISTINCT src, dst FROM edges),
d1 AS (SELECT DISTINCT s.from_id, e.dst AS node FROM sources s JOIN step e ON e.src = s.from_id
       WHERE e.dst <> s.from_id),
d2 AS (SELECT DISTINCT p.from_id, e.dst AS node FROM d1 p JOIN step e ON e.src = p.node
       WHERE e.dst <> p.from_id
         AND NOT EXISTS (SELECT 1 FROM d1 q WHERE q.from_id = p.from_id AND q.node = e.dst)),
d3 AS (SELECT DISTINCT p.from_id, e.dst AS node FROM d2 p JOIN step e ON e.src = p.node
       WHERE e.dst <> p.from_id
         AND NOT EXISTS (SELECT 1 FROM d1 q WHERE q.from_id = p.from_id AND q.node = e.dst)
         AND NOT EXISTS (SELECT 1 FROM d2 q WHERE q.from_id = p.from_id AND q.node = e.dst)),
d4 AS (SELECT DISTINCT p.from_id, e.dst AS node FROM d3 p JOIN step e ON e.src = p.node
       WHERE e.dst <> p.from_id
         AND NOT EXISTS (SELECT 1 FROM d1 q WHERE q.from_id = p.from_id AND q.node = e.dst)
         AND NOT EXISTS (SELECT 1 FROM d2 q WHERE q.from_id = p.from_id AND q.node = e.dst)
         AND NOT EXISTS (SELECT 1 FROM d3 q WHERE q.from_id = p.from_id AND q.node = e.dst)),
dist AS (
  SELECT from_id, from_id AS node, 0 AS hops FROM sources
  UNION ALL SELECT from_id, node, 1 FROM d1 UNION ALL SELECT from_id, node, 2 FROM d2
  UNION ALL SELECT from_id, node, 3 FROM d3 UNION ALL SELECT from_id, node, 4 FROM d4),
targets AS (
  SELECT DISTINCT p.from_id, p.to_id, d.hops FROM pairs p
  JOIN dist d ON d.from_id = p.from_id AND d.node = p.to_id
  WHERE p.from_id <> p.to_id),
walk(from_id, to_id, hops, lvl, cur, path, weights) AS (
  SELECT from_id, to_id, hops, hops, to_id, [to_id], CAST([] AS DOUBLE[]) FROM targets
  UNION ALL
  SELECT w.from_id, w.to_id, w.hops, w.lvl - 1, l.src, list_prepend(l.src, w.path),
         list_prepend(l.weight, w.weights)
  FROM walk w JOIN links l ON l.dst = w.cur
  JOIN dist d ON d.from_id = w.from_id AND d.node = l.src AND d.hops = w.lvl - 1
  WHERE w.lvl > 0),
candidates AS (
  SELECT p.request_id, w.from_id, w.to_id, w.hops, w.path, w.weights,
         list_reduce(list_prepend(CAST(0 AS DOUBLE), w.weights), lambda a, x: a + x) AS total_weight,
         list_sum(list_transform(w.weights,
                  lambda x: CAST(floor(x * 1e12 + 0.5) AS BIGINT))) AS cost
  FROM walk w JOIN pairs p ON p.from_id = w.from_id AND p.to_id = w.to_id
  WHERE w.lvl = 0),
best AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY cost, path) = 1)
"""

RESOLVE_ENDPOINTS_SQL = "WITH " + PATH_CTES + "SELECT request_id, from_id, to_id FROM pairs"

ALL_SHORTEST_PATHS_SQL = "WITH RECURSIVE " + PATH_CTES + """
SELECT request_id, from_id, to_id, hops, path FROM candidates"""

PATH_WEIGHTS_SQL = "WITH RECURSIVE " + PATH_CTES + """
SELECT request_id, from_id, to_id, hops, path, total_weight, cost FROM candidates"""

LIGHTEST_PATH_SQL = "WITH RECURSIVE " + PATH_CTES + """
SELECT request_id, hops, path, total_weight, cost FROM best"""

PATH_STATUS_SQL = "WITH RECURSIVE " + PATH_CTES + """
SELECT r.request_id,
       CASE WHEN r.from_title IS NULL OR r.from_title = '' OR r.to_title IS NULL
                 OR r.to_title = '' THEN 'invalid_input'
            WHEN b.request_id IS NOT NULL THEN 'ok' ELSE 'no_path' END AS status
FROM (SELECT DISTINCT request_id, from_title, to_title FROM path_requests) r
LEFT JOIN best b USING (request_id)"""

STREAMING_PATH_ANSWERS_STATUS_SQL = PATH_STATUS_SQL

PATH_HOP_HISTOGRAM_SQL = "WITH RECURSIVE " + PATH_CTES + """,
status AS (
  SELECT r.request_id,
         CASE WHEN r.from_title IS NULL OR r.from_title = '' OR r.to_title IS NULL
                   OR r.to_title = '' THEN 'invalid_input'
              WHEN b.request_id IS NOT NULL THEN 'ok' ELSE 'no_path' END AS status,
         CASE WHEN r.from_title IS NULL OR r.from_title = '' OR r.to_title IS NULL
                   OR r.to_title = '' THEN NULL ELSE b.hops END AS hops
  FROM (SELECT DISTINCT request_id, from_title, to_title FROM path_requests) r
  LEFT JOIN best b USING (request_id))
SELECT status, hops, count(*) AS request_count FROM status GROUP BY status, hops"""

# Hop rows of the chosen path, with the smallest title and rank of each id.
HOPS_CTES = """,
ranked AS (
  SELECT page_id, min(title) AS title, min(rank) AS rank
  FROM (SELECT page_id, title, rank FROM articles JOIN ranks USING (page_id))
  GROUP BY page_id),
stops AS (
  SELECT b.request_id, s.i - 1 AS step, b.path[s.i] AS page_id
  FROM best b, LATERAL (SELECT unnest(range(1, len(b.path) + 1)) AS i) s),
hops AS (
  SELECT c.request_id, c.step, p.title AS source, n.title AS target, 1 AS value,
         p.rank AS rank1, n.rank AS rank2
  FROM stops c JOIN stops pc ON pc.request_id = c.request_id AND pc.step = c.step - 1
  JOIN ranked n ON n.page_id = c.page_id JOIN ranked p ON p.page_id = pc.page_id)
"""

_RANKED_PATH_CTES = PATH_CTES + """,
pr(i, page_id, rank) AS (
  SELECT 0, page_id, CAST(0.15 AS DOUBLE) FROM vertices
  UNION ALL
  SELECT pr.i + 1, m.dst, 0.15 + 0.85 * sum(pr.rank * m.weight)
  FROM pr JOIN (SELECT src, dst, weight FROM links
                UNION ALL SELECT page_id, page_id, 0 FROM vertices) m ON m.src = pr.page_id
  WHERE pr.i < 30
  GROUP BY pr.i, m.dst),
ranks AS (SELECT page_id, rank FROM pr WHERE i = 30)
""" + HOPS_CTES

WEIGHTED_PATH_SQL = "WITH RECURSIVE " + _RANKED_PATH_CTES + """
SELECT request_id, step, source, target, value, rank1, rank2 FROM hops"""

PATH_HOPS_SQL = WEIGHTED_PATH_SQL

PATH_NODES_SQL = "WITH RECURSIVE " + _RANKED_PATH_CTES + """
SELECT request_id, name, arg_min(rank, step * 2 + pos) AS rank FROM (
  SELECT request_id, step, 0 AS pos, source AS name, rank1 AS rank FROM hops
  UNION ALL SELECT request_id, step, 1, target, rank2 FROM hops)
GROUP BY request_id, name"""

NODE_LABELS_SQL = "WITH RECURSIVE " + _RANKED_PATH_CTES + """
SELECT request_id, name, CAST(floor(arg_min(rank, step * 2 + pos) + 0.5) AS BIGINT) AS rank_label,
       'http://wikipedia.org/wiki/' || name AS url FROM (
  SELECT request_id, step, 0 AS pos, source AS name, rank1 AS rank FROM hops
  UNION ALL SELECT request_id, step, 1, target, rank2 FROM hops)
GROUP BY request_id, name"""

# Breadth-first distances without a hop limit; the smallest path per level.
SHORTEST_PATH_SQL = "WITH RECURSIVE " + GRAPH_CTES + """,
nodes AS (SELECT page_id, title FROM articles WHERE page_id IN (SELECT page_id FROM vertices)),
requests AS (SELECT DISTINCT request_id, from_title, to_title FROM path_requests),
pairs AS (
  SELECT request_id, s.page_id AS from_id, d.page_id AS to_id
  FROM requests JOIN nodes s ON s.title = from_title JOIN nodes d ON d.title = to_title
  WHERE from_title <> '' AND to_title <> ''),
reach(from_id, node, hops, path) AS (
  SELECT DISTINCT from_id, from_id, 0, [from_id] FROM pairs
  UNION ALL
  SELECT r.from_id, e.dst, r.hops + 1, min(list_append(r.path, e.dst))
  FROM reach r JOIN edges e ON e.src = r.node
  WHERE r.hops < 60
  GROUP BY r.from_id, e.dst, r.hops)
SELECT p.request_id, r.hops, r.path
FROM pairs p JOIN reach r ON r.from_id = p.from_id AND r.node = p.to_id
WHERE p.from_id <> p.to_id
QUALIFY row_number() OVER (PARTITION BY p.request_id ORDER BY r.hops, r.path) = 1"""

REACHABLE_WITHIN_4_SQL = "WITH " + GRAPH_CTES + """,
nodes AS (SELECT page_id, title FROM articles WHERE page_id IN (SELECT page_id FROM vertices)),
sources AS (SELECT DISTINCT page_id AS from_id FROM nodes
            WHERE title IN (SELECT from_title FROM path_requests)),
step AS (SELECT DISTINCT src, dst FROM edges),
d1 AS (SELECT DISTINCT s.from_id, e.dst AS node FROM sources s JOIN step e ON e.src = s.from_id
       WHERE e.dst <> s.from_id),
d2 AS (SELECT DISTINCT p.from_id, e.dst AS node FROM d1 p JOIN step e ON e.src = p.node
       WHERE e.dst <> p.from_id
         AND NOT EXISTS (SELECT 1 FROM d1 q WHERE q.from_id = p.from_id AND q.node = e.dst)),
d3 AS (SELECT DISTINCT p.from_id, e.dst AS node FROM d2 p JOIN step e ON e.src = p.node
       WHERE e.dst <> p.from_id
         AND NOT EXISTS (SELECT 1 FROM d1 q WHERE q.from_id = p.from_id AND q.node = e.dst)
         AND NOT EXISTS (SELECT 1 FROM d2 q WHERE q.from_id = p.from_id AND q.node = e.dst)),
d4 AS (SELECT DISTINCT p.from_id, e.dst AS node FROM d3 p JOIN step e ON e.src = p.node
       WHERE e.dst <> p.from_id
         AND NOT EXISTS (SELECT 1 FROM d1 q WHERE q.from_id = p.from_id AND q.node = e.dst)
         AND NOT EXISTS (SELECT 1 FROM d2 q WHERE q.from_id = p.from_id AND q.node = e.dst)
         AND NOT EXISTS (SELECT 1 FROM d3 q WHERE q.from_id = p.from_id AND q.node = e.dst)),
counts AS (
  SELECT from_id, 1 AS hops, count(*) AS n FROM d1 GROUP BY ALL
  UNION ALL SELECT from_id, 2, count(*) FROM d2 GROUP BY ALL
  UNION ALL SELECT from_id, 3, count(*) FROM d3 GROUP BY ALL
  UNION ALL SELECT from_id, 4, count(*) FROM d4 GROUP BY ALL)
SELECT s.from_id AS page_id, h.hops, coalesce(c.n, 0) AS reached
FROM sources s CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS hops) h
LEFT JOIN counts c ON c.from_id = s.from_id AND c.hops = h.hops"""

SEARCH_TITLES_SQL = "WITH RECURSIVE " + GRAPH_CTES + """,
nodes AS (SELECT page_id, title FROM articles WHERE page_id IN (SELECT page_id FROM vertices))
SELECT t.search_id, n.page_id, n.title FROM title_prefixes t JOIN nodes n
  ON starts_with(n.title, t.prefix)
WHERE t.prefix IS NOT NULL AND length(t.prefix) >= 4"""

SEARCH_INSIDE_TITLES_SQL = "WITH RECURSIVE " + GRAPH_CTES + """,
nodes AS (SELECT page_id, title FROM articles WHERE page_id IN (SELECT page_id FROM vertices))
SELECT t.search_id, n.page_id, n.title FROM title_prefixes t JOIN nodes n
  ON contains(lower(replace(n.title, ' ', '_')), lower(replace(t.prefix, ' ', '_')))
WHERE length(t.prefix) >= 4"""

RANKED_AUTOCOMPLETE_SQL = "WITH RECURSIVE " + RANK_CTES + """
SELECT search_id, position, page_id, title, rank FROM (
  SELECT t.search_id, n.page_id, n.title, n.rank,
         row_number() OVER (PARTITION BY t.search_id
                            ORDER BY round(ln(n.rank), 9) DESC, n.title, n.page_id) AS position
  FROM title_prefixes t JOIN nodes n ON starts_with(n.title, t.prefix)
  WHERE t.prefix IS NOT NULL AND length(t.prefix) >= 4)
WHERE position <= 10"""

TOP_RANKED_ARTICLES_SQL = "WITH RECURSIVE " + RANK_CTES + """
SELECT CAST(row_number() OVER (ORDER BY round(ln(rank), 9) DESC, title, page_id) AS INTEGER)
       AS position, page_id, title, rank
FROM nodes ORDER BY round(ln(rank), 9) DESC, title, page_id LIMIT 100"""

TOP_LINKED_ARTICLES_SQL = "WITH " + GRAPH_CTES + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dst) AS INTEGER) AS position,
       dst AS page_id, count(*) AS in_edges
FROM edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 100"""

WANTED_PAGES_SQL = "WITH " + GRAPH_CTES + """
SELECT to_title AS title, count(*) AS link_rows, count(DISTINCT from_id) AS linking_pages
FROM ns0_links WHERE to_title NOT IN (SELECT title FROM articles) GROUP BY to_title"""

ORPHAN_ARTICLES_SQL = "WITH " + GRAPH_CTES + """
SELECT DISTINCT page_id FROM articles
WHERE page_id NOT IN (SELECT dst FROM edges WHERE src <> dst)"""

DEAD_END_ARTICLES_SQL = "WITH " + GRAPH_CTES + """
SELECT DISTINCT page_id FROM articles WHERE page_id NOT IN (SELECT src FROM edges)"""

DEGREE_HISTOGRAM_SQL = "WITH " + GRAPH_CTES + """,
deg AS (
  SELECT v.page_id,
         (SELECT count(*) FROM edges e WHERE e.dst = v.page_id) AS din,
         (SELECT count(*) FROM edges e WHERE e.src = v.page_id) AS dout
  FROM vertices v)
SELECT 'in' AS direction, din AS degree, count(*) AS vertex_count FROM deg GROUP BY din
UNION ALL
SELECT 'out', dout, count(*) FROM deg GROUP BY dout"""

NAMESPACE_SUMMARY_SQL = """
WITH ns AS (
  SELECT page_namespace AS ns FROM wiki_page UNION SELECT pl_namespace FROM wiki_pagelinks
  UNION SELECT pl_from_namespace FROM wiki_pagelinks)
SELECT ns.ns,
  (SELECT count(*) FROM wiki_page WHERE page_namespace = ns.ns) AS page_rows,
  (SELECT count(DISTINCT page_id) FROM wiki_page WHERE page_namespace = ns.ns) AS distinct_pages,
  (SELECT count(*) FROM wiki_pagelinks WHERE pl_from_namespace = ns.ns) AS links_from,
  (SELECT count(*) FROM wiki_pagelinks WHERE pl_namespace = ns.ns) AS links_to
FROM ns WHERE ns.ns IS NOT NULL"""

TITLE_COLLISIONS_SQL = "WITH " + GRAPH_CTES + """
SELECT title, list_sort(list(DISTINCT page_id)) AS page_ids FROM articles
GROUP BY title HAVING count(DISTINCT page_id) >= 2"""

PAGE_ROW_CONFLICTS_SQL = """
SELECT page_id, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM wiki_page w2 WHERE w2.page_id = w.page_id))
         AS distinct_rows,
       list_sort(list(DISTINCT page_title) FILTER (WHERE page_title IS NOT NULL)) AS titles
FROM wiki_page w GROUP BY page_id HAVING count(*) >= 2"""

_REDIRECTS = """,
redirects AS (SELECT DISTINCT page_id FROM wiki_page
              WHERE page_namespace = 0 AND page_is_redirect = 1)
"""

REDIRECT_TARGETS_SQL = "WITH " + GRAPH_CTES + _REDIRECTS + """
SELECT DISTINCT src AS redirect_id, dst AS target_id FROM edges
WHERE src IN (SELECT page_id FROM redirects)"""

DOUBLE_REDIRECTS_SQL = "WITH " + GRAPH_CTES + _REDIRECTS + """
SELECT DISTINCT src AS redirect_id, dst AS via_id FROM edges
WHERE src <> dst AND src IN (SELECT page_id FROM redirects)
  AND dst IN (SELECT page_id FROM redirects)"""

MERGED_REDIRECT_LINKS_SQL = "WITH RECURSIVE " + GRAPH_CTES + _REDIRECTS + """,
reached(redirect_id, goal) AS (
  SELECT src, dst FROM edges WHERE src IN (SELECT page_id FROM redirects)
  UNION
  SELECT r.redirect_id, e.dst FROM reached r JOIN edges e ON e.src = r.goal
  WHERE r.goal IN (SELECT page_id FROM redirects)),
final AS (
  SELECT redirect_id AS page_id, goal FROM reached WHERE goal NOT IN (SELECT page_id FROM redirects)
  UNION ALL
  SELECT page_id, page_id FROM vertices WHERE page_id NOT IN (SELECT page_id FROM redirects))
SELECT e.src, f.goal AS dst, count(*) AS links FROM edges e JOIN final f ON f.page_id = e.dst
WHERE e.src NOT IN (SELECT page_id FROM redirects) GROUP BY e.src, f.goal"""

SEARCH_DIRECTORY_SQL = "WITH RECURSIVE " + RANK_CTES + _REDIRECTS + """,
reached(redirect_id, goal) AS (
  SELECT src, dst FROM edges WHERE src IN (SELECT page_id FROM redirects)
  UNION
  SELECT r.redirect_id, e.dst FROM reached r JOIN edges e ON e.src = r.goal
  WHERE r.goal IN (SELECT page_id FROM redirects)),
own AS (
  SELECT page_id, min(title) AS title, max(rank) AS rank FROM nodes
  WHERE page_id NOT IN (SELECT page_id FROM redirects) GROUP BY page_id),
names AS (
  SELECT page_id, title AS name FROM nodes
  UNION SELECT r.goal, a.title FROM reached r JOIN articles a ON a.page_id = r.redirect_id)
SELECT o.page_id, o.title, o.rank,
       coalesce(list(n.name ORDER BY n.name) FILTER (n.name <> o.title AND n.name <> ''), []) AS aliases
FROM own o JOIN names n ON n.page_id = o.page_id GROUP BY o.page_id, o.title, o.rank"""

RECIPROCAL_LINKS_SQL = "WITH " + GRAPH_CTES + """
SELECT DISTINCT a.src AS page_a, a.dst AS page_b FROM edges a JOIN edges b
  ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""

WEAKLY_CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + GRAPH_CTES + """,
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
walk(page_id, reached) AS (
  SELECT page_id, page_id FROM vertices
  UNION
  SELECT w.page_id, u.b FROM walk w JOIN und u ON u.a = w.reached)
SELECT page_id, min(reached) AS component_id FROM walk GROUP BY page_id"""

LINK_GRAPH_CORE_SQL = "WITH RECURSIVE " + GRAPH_CTES + """,
steps AS (SELECT DISTINCT src, dst FROM edges),
reach(page_id, reached) AS (
  SELECT page_id, page_id FROM vertices
  UNION
  SELECT r.page_id, s.dst FROM reach r JOIN steps s ON s.src = r.reached),
parts AS (
  SELECT a.page_id, min(a.reached) AS component_id FROM reach a JOIN reach b
    ON b.page_id = a.reached AND b.reached = a.page_id GROUP BY a.page_id),
core AS (SELECT component_id FROM parts GROUP BY component_id ORDER BY count(*) DESC, component_id LIMIT 1)
SELECT page_id, component_id,
       CASE WHEN component_id IN (FROM core) THEN 'core'
            WHEN page_id IN (SELECT page_id FROM reach WHERE reached IN (FROM core)) THEN 'in'
            WHEN page_id IN (SELECT reached FROM reach WHERE page_id IN (FROM core)) THEN 'out'
            ELSE 'other' END AS region
FROM parts"""

PAGERANK_TO_TOLERANCE_SQL = "WITH RECURSIVE " + GRAPH_CTES + """,
pr(i, page_id, rank) AS (
  SELECT 0, page_id, CAST(0.15 AS DOUBLE) FROM vertices
  UNION ALL
  SELECT pr.i + 1, m.dst, 0.15 + 0.85 * sum(pr.rank * m.weight)
  FROM pr JOIN (SELECT src, dst, weight FROM links
                UNION ALL SELECT page_id, page_id, 0 FROM vertices) m ON m.src = pr.page_id
  WHERE pr.i < 200
  GROUP BY pr.i, m.dst),
moves AS (
  SELECT a.i, max(abs(a.rank - b.rank)) AS moved FROM pr a JOIN pr b
    ON a.page_id = b.page_id AND b.i = a.i - 1 GROUP BY a.i),
stop AS (SELECT min(i) AS k FROM moves WHERE moved < 1e-6)
SELECT page_id, rank, CAST(k AS INTEGER) AS rounds FROM pr, stop WHERE pr.i = stop.k"""

WRITE_WEIGHTS_SQL = "WITH " + GRAPH_CTES + """
SELECT CAST(src AS VARCHAR) || chr(9) || CAST(dst AS VARCHAR) || chr(9) ||
       CASE WHEN weight = 1 THEN '1.0' ELSE CAST(weight AS VARCHAR) END AS line FROM links"""

PUBLISH_GRAPH_SQL = "WITH " + GRAPH_CTES + "SELECT src, dst, weight FROM links"

WEIGHTED_PATH_CSV_SQL = "WITH RECURSIVE " + PATH_CTES + """
SELECT r.request_id,
       CASE WHEN r.from_title IS NULL OR r.from_title = '' OR r.to_title IS NULL
                 OR r.to_title = '' THEN 'invalid_input'
            WHEN b.request_id IS NOT NULL THEN 'ok' ELSE 'no_path' END AS status,
       CASE WHEN r.from_title IS NULL OR r.from_title = '' OR r.to_title IS NULL
                 OR r.to_title = '' THEN NULL ELSE b.hops END AS hops
FROM (SELECT DISTINCT request_id, from_title, to_title FROM path_requests) r
LEFT JOIN best b USING (request_id)"""


STREAMING_PATH_ANSWERS_SQL = WEIGHTED_PATH_SQL

RELATED_ARTICLES_SQL = "WITH " + GRAPH_CTES + """,
linked AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
sizes AS (SELECT dst, count(*) AS n FROM linked GROUP BY dst),
pairs AS (
  SELECT a.dst AS page_id, b.dst AS related_id, count(*) AS shared
  FROM linked a JOIN linked b ON a.src = b.src AND a.dst <> b.dst GROUP BY a.dst, b.dst),
scored AS (
  SELECT page_id, related_id, shared, CAST(shared AS DOUBLE) / (x.n + y.n - shared) AS score
  FROM pairs JOIN sizes x ON x.dst = page_id JOIN sizes y ON y.dst = related_id)
SELECT page_id, CAST(row_number() OVER best AS INTEGER) AS position, related_id, shared, score
FROM scored
WINDOW best AS (PARTITION BY page_id ORDER BY score DESC, shared DESC, related_id)
QUALIFY position <= 10"""


LINK_TRIANGLES_SQL = "WITH " + GRAPH_CTES + """,
near AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
degrees AS (SELECT a, count(*) AS n FROM near GROUP BY a),
closed AS (
  SELECT x.a, count(*) AS n FROM near x JOIN near y ON x.a = y.a AND x.b < y.b
  WHERE (x.b, y.b) IN (SELECT (a, b) FROM near) GROUP BY x.a)
SELECT page_id, coalesce(d.n, 0) AS neighbours, coalesce(c.n, 0) AS triangles,
       CASE WHEN d.n > 1 THEN coalesce(c.n, 0) / (d.n * (d.n - 1) / 2) END AS clustering
FROM vertices LEFT JOIN degrees d ON d.a = page_id LEFT JOIN closed c ON c.a = page_id"""
