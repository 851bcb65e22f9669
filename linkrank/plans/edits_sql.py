"""Reference SQL (DuckDB dialect) for the edit-feed jobs."""

EVENTS_CTE = """
events AS (SELECT DISTINCT ON (rc_id) * FROM edit_feed ORDER BY rc_id, received_at)
"""

EDIT_FEED_DEDUP_SQL = "WITH " + EVENTS_CTE + "SELECT * FROM events"

EDITS_PER_PAGE_HOURLY_SQL = "WITH " + EVENTS_CTE + """
SELECT page_namespace, page_title, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       count(*) AS edits, count(DISTINCT user_name) AS editors
FROM events WHERE change_type IN ('edit', 'new') GROUP BY ALL"""

RECENTLY_EDITED_PAGES_SQL = "WITH " + EVENTS_CTE + """
SELECT page_id, max(event_time) AS last_edit, count(*) AS edits, count(DISTINCT user_name) AS editors
FROM events WHERE change_type IN ('edit', 'new') AND page_id IS NOT NULL GROUP BY page_id"""

LATE_EVENTS_SQL = "WITH " + EVENTS_CTE + """
SELECT rc_id, event_time, epoch_us(received_at - event_time) / 1e6 AS delay_seconds FROM events
WHERE epoch_us(received_at - event_time) > 60000000"""

PAGE_SNAPSHOT_UPSERT_SQL = "WITH " + EVENTS_CTE + """,
base AS (SELECT DISTINCT ON (page_id) page_id, page_namespace, page_title, page_latest, page_len,
                page_touched FROM wiki_page
         ORDER BY page_id, page_touched DESC, page_latest DESC, page_len DESC,
                  page_namespace DESC, page_title DESC),
latest AS (
  SELECT DISTINCT ON (page_id) page_id, event_time, rev_id, new_len, page_namespace AS ev_ns,
         page_title AS ev_title
  FROM events WHERE change_type IN ('edit', 'new') AND page_id IS NOT NULL AND rev_id IS NOT NULL
  ORDER BY page_id, event_time DESC, rc_id DESC)
SELECT coalesce(b.page_id, l.page_id) AS page_id, CASE WHEN b.page_id IS NULL THEN l.ev_ns ELSE b.page_namespace END AS page_namespace,
       CASE WHEN b.page_id IS NOT NULL THEN b.page_title ELSE replace(CASE WHEN l.ev_ns <> 0 AND contains(l.ev_title, ':')
                 THEN substr(l.ev_title, instr(l.ev_title, ':') + 1) ELSE l.ev_title END, ' ', '_') END
         AS page_title,
       CASE WHEN l.page_id IS NOT NULL THEN l.rev_id ELSE b.page_latest END AS page_latest,
       CASE WHEN l.page_id IS NOT NULL THEN l.new_len ELSE b.page_len END AS page_len,
       CASE WHEN l.page_id IS NOT NULL THEN l.event_time ELSE b.page_touched END AS page_touched
FROM base b FULL JOIN latest l ON b.page_id = l.page_id"""

EDIT_ACTIVITY_BY_USER_KIND_SQL = "WITH " + EVENTS_CTE + """
SELECT CAST(event_time AS DATE) AS day,
       CASE WHEN is_bot THEN 'bot' WHEN user_name IS NULL THEN 'unknown'
            WHEN regexp_full_match(user_name, '((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\\.){3}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])')
              OR (contains(user_name, ':') AND regexp_full_match(user_name, '[0-9A-Fa-f:.]+'))
              THEN 'anonymous'
            ELSE 'registered' END AS user_kind,
       count(*) AS events,
       coalesce(sum(CASE WHEN new_len IS NOT NULL AND old_len IS NOT NULL
                         THEN new_len - old_len ELSE 0 END), 0) AS net_bytes
FROM events GROUP BY ALL"""
