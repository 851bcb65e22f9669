"""MediaWiki SQL dumps: ``INSERT INTO `page` VALUES (...),(...);`` text.

A statement line is selected by its ``INSERT`` prefix (headers, DDL and
footers of any length are skipped), then parsed with two quote-aware
regular expressions: one pulls out the top-level tuples, one splits a tuple
into fields.  Quoted fields may hold ``),(``, commas, brackets and backslash
escapes.  Both patterns use possessive quantifiers, so a 1 MB statement
parses in linear time with no backtracking.

A whole dump is parsed once, into a table of tuples (``store_tuples``), from
which pages, links and reports are then read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The statement prefixes of the two dump tables.
PAGE_PREFIX = "INSERT INTO `page` VALUES "
LINK_PREFIX = "INSERT INTO `pagelinks` VALUES "

# A top-level parenthesized tuple; quoted strings may contain anything.
TUPLE_PATTERN = r"(?s)\(((?:[^'()]++|'(?:[^'\\]++|\\.)*+')*+)\)"
# One field of a tuple: a quoted string or an unquoted run (number, NULL).
FIELD_PATTERN = r"(?s)('(?:[^'\\]++|\\.)*+'|[^,']++)"
# Body of a quoted field.
QUOTED_PATTERN = r"(?s)^'(.*)'$"
# Escape sequences and plain runs of a quoted body.
ESCAPE_TOKENS = r"(?s)\\.|\\$|[^\\]+"

PAGE_FIELDS = 13
LINK_FIELDS = 4


def dump_statements(lines: DataFrame, also: Column | None = None) -> DataFrame:
    """``INSERT`` lines of either table: ``table_name`` and ``payload`` (the
    tuple list after the prefix, without the final ``;``).  Other columns of
    ``lines`` are kept; the ``value`` column is dropped.  Lines for which
    ``also`` holds are kept with null in both columns."""
    value = F.col("value")
    is_page = value.startswith(PAGE_PREFIX)
    is_link = value.startswith(LINK_PREFIX)
    rest = (F.when(is_page, F.expr(f"substring(value, {len(PAGE_PREFIX) + 1})"))
            .when(is_link, F.expr(f"substring(value, {len(LINK_PREFIX) + 1})")))
    keep = [c for c in lines.columns if c != "value"]
    wanted = is_page | is_link if also is None else is_page | is_link | also
    return (lines.where(wanted)
            .select(*keep, F.when(is_page, F.lit("page")).when(is_link, F.lit("pagelinks"))
                    .alias("table_name"), rest.alias("_rest"))
            .select(*keep, "table_name",
                    F.when(F.col("_rest").endswith(";"),
                           F.expr("substring(_rest, 1, length(_rest) - 1)"))
                    .otherwise(F.col("_rest")).alias("payload")))


def dump_tuples(statements: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per tuple: the columns ``keep`` of its statement, ``table_name``
    and ``fields`` (raw text).  A statement without tuples has one row with
    null ``fields``."""
    tuples = F.regexp_extract_all(F.col("payload"), F.lit(TUPLE_PATTERN), F.lit(1))
    return (statements.select(*keep, "table_name", F.explode_outer(tuples).alias("_tuple"))
            .select(*keep, "table_name",
                    F.regexp_extract_all(F.col("_tuple"), F.lit(FIELD_PATTERN), F.lit(1)).alias("fields")))


def store_tuples(lines: DataFrame, path: str, keep: Sequence[str] = (),
                 also: Column | None = None) -> DataFrame:
    """The :func:`dump_tuples` of ``lines``, parsed once and written to ``path``,
    a folder that must not exist yet.  ``also`` is that of :func:`dump_statements`."""
    dump_tuples(dump_statements(lines, also), keep).write.partitionBy("table_name").parquet(path)
    return lines.sparkSession.read.schema(
        dump_tuples(dump_statements(lines), keep).schema).parquet(path)


def quoted_body(field: Column) -> Column:
    """Text between the quotes of a quoted field, escapes as written."""
    return F.when(field.rlike(QUOTED_PATTERN), F.regexp_extract(field, QUOTED_PATTERN, 1))


def sql_unescape(text: Column) -> Column:
    """Replace SQL backslash escapes with the characters they stand for:
    ``\\n``, ``\\r``, ``\\t`` and ``\\0`` are newline, return, tab and NUL;
    any other ``\\x`` is ``x``."""
    tokens = F.regexp_extract_all(text, F.lit(ESCAPE_TOKENS), F.lit(0))

    def decode(token: Column) -> Column:
        return (F.when(token == "\\n", F.lit("\n"))
                .when(token == "\\r", F.lit("\r"))
                .when(token == "\\t", F.lit("\t"))
                .when(token == "\\0", F.lit("\u0000"))
                .when(token.startswith("\\") & (F.length(token) == 2), F.substring(token, 2, 1))
                .otherwise(token))

    return F.when(text.isNotNull(), F.array_join(F.transform(tokens, decode), ""))


def sql_escape(text: Column) -> Column:
    """Inverse of :func:`sql_unescape` for the characters a dump escapes."""
    out = F.regexp_replace(text, r"\\", r"\\\\")
    for char, code in (("'", "'"), ('"', '"'), ("\n", "n"), ("\r", "r"), ("\t", "t"),
                       ("\u0000", "0")):
        out = F.replace(out, F.lit(char), F.lit("\\" + code))
    return out


def _title(unescape: bool) -> Column:
    title = quoted_body(F.get("fields", F.lit(2)))
    return sql_unescape(title) if unescape else title


def page_rows(tuples: DataFrame, unescape: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """``raw_pages`` (page_id, ns, title) from 13-field page tuples, after the
    columns ``keep``."""
    f = F.col("fields")
    return (tuples.where((F.col("table_name") == "page") & (F.size(f) == PAGE_FIELDS))
            .select(*keep, F.get(f, 0).try_cast("bigint").alias("page_id"),
                    F.get(f, 1).try_cast("int").alias("ns"),
                    _title(unescape).alias("title")))


def link_rows(tuples: DataFrame, unescape: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """``raw_links`` (from_id, to_ns, to_title, from_ns) from 4-field link
    tuples, after the columns ``keep``."""
    f = F.col("fields")
    return (tuples.where((F.col("table_name") == "pagelinks") & (F.size(f) == LINK_FIELDS))
            .select(*keep, F.get(f, 0).try_cast("bigint").alias("from_id"),
                    F.get(f, 1).try_cast("int").alias("to_ns"),
                    _title(unescape).alias("to_title"),
                    F.get(f, 3).try_cast("int").alias("from_ns")))


def dump_pages(statements: DataFrame, unescape: bool = False) -> DataFrame:
    """The :func:`page_rows` of dump statements."""
    return page_rows(dump_tuples(statements.where(F.col("table_name") == "page")), unescape)


def dump_links(statements: DataFrame, unescape: bool = False) -> DataFrame:
    """The :func:`link_rows` of dump statements."""
    return link_rows(dump_tuples(statements.where(F.col("table_name") == "pagelinks")), unescape)
