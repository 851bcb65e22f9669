"""Reference SQL (DuckDB dialect) for the staged-text jobs."""

# Field checks of every staged line.
STAGED_CTES = """
lines AS (
  SELECT line_id, file_name, value, string_split(rtrim(value, ' '), ' ') AS f
  FROM staged_lines),
checked AS (
  SELECT *, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) <> -1
         THEN TRY_CAST(f[1] AS BIGINT) END AS id1,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) <> -1
         THEN TRY_CAST(f[2] AS INTEGER) END AS ns2,
    CASE WHEN len(f) >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+')
              AND TRY_CAST(f[4] AS INTEGER) <> -1
         THEN TRY_CAST(f[4] AS INTEGER) END AS ns4
  FROM lines),
pages AS (
  SELECT line_id, id1 AS page_id, ns2 AS ns, f[3] AS title FROM checked
  WHERE starts_with(file_name, 'pages.txt') AND n = 3 AND id1 IS NOT NULL AND ns2 IS NOT NULL),
plinks AS (
  SELECT line_id, id1 AS from_id, ns2 AS to_ns, f[3] AS to_title, ns4 AS from_ns FROM checked
  WHERE starts_with(file_name, 'pagelinks.txt') AND n = 4 AND id1 IS NOT NULL
    AND ns2 IS NOT NULL AND ns4 IS NOT NULL),
articles AS (SELECT page_id, title FROM pages WHERE ns = 0),
edges AS (
  SELECT l.from_id AS src, a.page_id AS dst
  FROM plinks l JOIN (SELECT DISTINCT page_id, title FROM articles) a ON a.title = l.to_title
  WHERE l.to_ns = 0 AND l.from_ns = 0 AND l.from_id IN (SELECT page_id FROM articles))
"""

VALID_PAGES_SQL = "WITH " + STAGED_CTES + "SELECT line_id, page_id, ns, title FROM pages"

VALID_LINKS_SQL = ("WITH " + STAGED_CTES
                   + "SELECT line_id, from_id, to_ns, to_title, from_ns FROM plinks")

REJECTED_STAGED_LINES_SQL = "WITH " + STAGED_CTES + """
SELECT line_id, file_name, value FROM staged_lines
WHERE line_id NOT IN (SELECT line_id FROM pages UNION ALL SELECT line_id FROM plinks)"""

CLEAN_GRAPH_SQL = "WITH " + STAGED_CTES + "SELECT src, dst FROM edges"

WRITE_ARTICLES_SQL = ("WITH " + STAGED_CTES
                      + "SELECT CAST(page_id AS VARCHAR) || ' ' || title AS line FROM articles")

RANK_GRAPH_SQL = "WITH RECURSIVE " + STAGED_CTES + """,
vertices AS (SELECT src AS page_id FROM edges UNION SELECT dst FROM edges),
links AS (
  SELECT src, dst, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY src) AS weight FROM edges),
pr(i, page_id, rank) AS (
  SELECT 0, page_id, CAST(0.15 AS DOUBLE) FROM vertices
  UNION ALL
  SELECT pr.i + 1, m.dst, 0.15 + 0.85 * sum(pr.rank * m.weight)
  FROM pr JOIN (SELECT src, dst, weight FROM links
                UNION ALL SELECT page_id, page_id, 0 FROM vertices) m ON m.src = pr.page_id
  WHERE pr.i < 30
  GROUP BY pr.i, m.dst)
SELECT DISTINCT a.page_id, a.title, pr.rank FROM articles a JOIN pr USING (page_id) WHERE pr.i = 30"""
