"""Reference SQL (DuckDB dialect) for the page-view jobs.

DuckDB's ``url_decode`` stands in for the percent decoding; on titles with
well-formed escapes the two agree.
"""

VIEWS_CTES = """
articles AS (
  SELECT DISTINCT page_id, page_title AS title FROM wiki_page
  WHERE page_namespace = 0 AND page_title IS NOT NULL),
rows_ AS (SELECT DISTINCT * FROM page_views WHERE project IN ('en', 'en.m')),
norm AS (
  SELECT *, replace(trim(CASE WHEN contains(page_title, '%') THEN url_decode(page_title)
                              ELSE page_title END, ' '), ' ', '_') AS t0 FROM rows_),
normed AS (SELECT *, upper(left(t0, 1)) || substr(t0, 2) AS title FROM norm),
matched AS (SELECT a.page_id, n.* EXCLUDE (title), n.title FROM normed n JOIN articles a USING (title)),
daily AS (SELECT page_id, CAST(view_hour AS DATE) AS day, sum(views) AS views
          FROM matched GROUP BY ALL)
"""

PAGEVIEW_INGEST_SQL = "WITH " + VIEWS_CTES + """
SELECT page_id, view_hour, sum(views) AS views FROM matched GROUP BY ALL"""

DAILY_ARTICLE_VIEWS_SQL = "WITH " + VIEWS_CTES + "SELECT page_id, day, views FROM daily"

TOP_VIEWED_DAILY_SQL = "WITH " + VIEWS_CTES + """
SELECT day, position, page_id, views FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, page_id) AS INTEGER)
         AS position, page_id, views FROM daily)
WHERE position <= 10"""

TRENDING_ARTICLES_SQL = "WITH " + VIEWS_CTES + """,
last AS (SELECT max(day) AS d FROM daily),
scored AS (
  SELECT page_id,
         sum(views) FILTER (WHERE day = (SELECT d FROM last)) AS last_day,
         coalesce(sum(views) FILTER (WHERE day < (SELECT d FROM last)
                                     AND day >= (SELECT d FROM last) - 6), 0) / 6.0 AS prior_mean
  FROM daily GROUP BY page_id)
SELECT CAST(row_number() OVER (ORDER BY last_day / (1 + prior_mean) DESC, page_id) AS INTEGER)
       AS position, page_id, last_day, prior_mean, last_day / (1 + prior_mean) AS score
FROM scored WHERE last_day >= 100
ORDER BY score DESC, page_id LIMIT 20"""

PROJECT_HOURLY_TOTALS_SQL = """
SELECT project, view_hour, count(*) AS rows, sum(views) AS views, sum(bytes_sent) AS bytes_sent
FROM (SELECT DISTINCT * FROM page_views) GROUP BY ALL"""

TITLE_VARIANTS_SQL = "WITH " + VIEWS_CTES + """
SELECT page_id, page_title AS variant, count(*) AS rows, sum(views) AS views
FROM matched WHERE page_title <> title GROUP BY ALL"""

APPROX_TOP_VIEWED_SQL = """
SELECT page_title, sum(views) AS views_estimate FROM page_views GROUP BY page_title
HAVING sum(views) >= 0.01 * (SELECT sum(views) FROM page_views)"""

VIEWS_VS_RANK_SQL = "WITH RECURSIVE " + VIEWS_CTES + """,
ns0_links AS (
  SELECT pl_from AS from_id, pl_title AS to_title FROM wiki_pagelinks
  WHERE pl_namespace = 0 AND pl_from_namespace = 0),
edges AS (
  SELECT l.from_id AS src, a.page_id AS dst FROM ns0_links l JOIN articles a ON a.title = l.to_title
  WHERE l.from_id IN (SELECT page_id FROM articles)),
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
  GROUP BY pr.i, m.dst),
totals AS (SELECT page_id, sum(views) AS v FROM matched GROUP BY page_id)
SELECT a.page_id, a.title, pr.rank, coalesce(t.v, 0) AS total_views
FROM articles a JOIN pr ON pr.page_id = a.page_id AND pr.i = 30
LEFT JOIN totals t ON t.page_id = a.page_id"""
