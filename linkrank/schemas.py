"""Explicit schemas of the input tables and of the graph datasets.

Jobs never infer schemas: every read names its columns and types, so a
changed file fails loudly instead of silently changing a plan.
"""

from pyspark.sql import types as T

WIKI_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("page_namespace", T.IntegerType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_restrictions", T.StringType()),
    T.StructField("page_counter", T.LongType()),
    T.StructField("page_is_redirect", T.IntegerType()),
    T.StructField("page_is_new", T.IntegerType()),
    T.StructField("page_random", T.DoubleType()),
    T.StructField("page_touched", T.TimestampType()),
    T.StructField("page_links_updated", T.TimestampType()),
    T.StructField("page_latest", T.LongType()),
    T.StructField("page_len", T.IntegerType()),
    T.StructField("page_content_model", T.StringType()),
])

WIKI_PAGELINKS = T.StructType([
    T.StructField("pl_from", T.LongType()),
    T.StructField("pl_namespace", T.IntegerType()),
    T.StructField("pl_title", T.StringType()),
    T.StructField("pl_from_namespace", T.IntegerType()),
])

DUMP_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

STAGED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

PAGE_VIEWS = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("bytes_sent", T.LongType()),
    T.StructField("view_hour", T.TimestampType()),
])

PAGE_VIEW_DAYS = T.StructType([
    T.StructField("project", T.StringType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("view_day", T.DateType()),
    T.StructField("views", T.LongType()),
])

EDIT_FEED = T.StructType([
    T.StructField("rc_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("page_namespace", T.IntegerType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("rev_id", T.LongType()),
    T.StructField("old_rev_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("is_minor", T.BooleanType()),
    T.StructField("old_len", T.IntegerType()),
    T.StructField("new_len", T.IntegerType()),
    T.StructField("comment", T.StringType()),
])

PATH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("from_title", T.StringType()),
    T.StructField("to_title", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

TITLE_PREFIXES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("typed_at", T.TimestampType()),
])

TABLES = {
    "wiki_page": WIKI_PAGE,
    "wiki_pagelinks": WIKI_PAGELINKS,
    "dump_lines": DUMP_LINES,
    "staged_lines": STAGED_LINES,
    "page_views": PAGE_VIEWS,
    "page_view_days": PAGE_VIEW_DAYS,
    "edit_feed": EDIT_FEED,
    "path_requests": PATH_REQUESTS,
    "title_prefixes": TITLE_PREFIXES,
}

# Graph datasets passed between operators.
RAW_PAGES = "page_id bigint, ns int, title string"
RAW_LINKS = "from_id bigint, to_ns int, to_title string, from_ns int"
ARTICLES = "page_id bigint, title string"
EDGES = "src bigint, dst bigint"
RANKS = "page_id bigint, rank double"
NODES = "page_id bigint, title string, rank double"
LINKS = "src bigint, dst bigint, weight double"
HOPS = ("request_id bigint, step int, source string, target string, value int, "
        "rank1 double, rank2 double")
