"""Reference SQL (DuckDB dialect) for the dump jobs.

DuckDB's regular expressions have no possessive quantifiers, so the tuple
and field patterns here are the plain (backtracking-free for valid dumps)
forms of the ones the Spark jobs use.
"""

DUMP_CTES = r"""
stmts AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN starts_with(value, 'INSERT INTO `page` VALUES ') THEN 'page'
              ELSE 'pagelinks' END AS table_name,
         regexp_replace(
           CASE WHEN starts_with(value, 'INSERT INTO `page` VALUES ') THEN value[27:]
                ELSE value[32:] END, ';$', '') AS payload
  FROM dump_lines
  WHERE starts_with(value, 'INSERT INTO `page` VALUES ')
     OR starts_with(value, 'INSERT INTO `pagelinks` VALUES ')),
tuples AS (
  SELECT table_name,
         unnest(regexp_extract_all(payload, '\(((?:[^''()]|''(?:[^''\\]|\\.)*'')*)\)', 1)) AS t
  FROM stmts),
fielded AS (
  SELECT table_name, regexp_extract_all(t, '(''(?:[^''\\]|\\.)*''|[^,'']+)', 1) AS f FROM tuples),
pages AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS page_id, TRY_CAST(f[2] AS INTEGER) AS ns,
         regexp_extract(f[3], '^''(.*)''$', 1) AS title
  FROM fielded WHERE table_name = 'page' AND len(f) = 13),
plinks AS (
  SELECT TRY_CAST(f[1] AS BIGINT) AS from_id, TRY_CAST(f[2] AS INTEGER) AS to_ns,
         regexp_extract(f[3], '^''(.*)''$', 1) AS to_title, TRY_CAST(f[4] AS INTEGER) AS from_ns
  FROM fielded WHERE table_name = 'pagelinks' AND len(f) = 4)
"""

DUMP_STATEMENTS_SQL = ("WITH " + DUMP_CTES
                       + "SELECT line_id, file_name, line_no, table_name, payload FROM stmts")
DUMP_PAGES_SQL = "WITH " + DUMP_CTES + "SELECT page_id, ns, title FROM pages"
DUMP_LINKS_SQL = "WITH " + DUMP_CTES + "SELECT from_id, to_ns, to_title, from_ns FROM plinks"
DUMP_TO_STAGED_SQL = "WITH " + DUMP_CTES + """
SELECT 'page' AS kind, CAST(page_id AS VARCHAR) || ' ' || CAST(ns AS VARCHAR) || ' ' || title AS line
FROM pages
UNION ALL
SELECT 'link', CAST(from_id AS VARCHAR) || ' ' || CAST(to_ns AS VARCHAR) || ' ' || to_title || ' '
       || CAST(from_ns AS VARCHAR) FROM plinks"""

DUMP_TO_RANKED_GRAPH_SQL = "WITH RECURSIVE " + DUMP_CTES + """,
articles AS (SELECT DISTINCT page_id, title FROM pages WHERE ns = 0),
edges AS (
  SELECT l.from_id AS src, a.page_id AS dst FROM plinks l JOIN articles a ON a.title = l.to_title
  WHERE l.to_ns = 0 AND l.from_ns = 0 AND l.from_id IN (SELECT page_id FROM articles)),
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
SELECT a.page_id, a.title, pr.rank FROM articles a JOIN pr USING (page_id) WHERE pr.i = 30"""
