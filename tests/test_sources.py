"""Dump parsing, staged-line validation and strict readers on small texts.

All rows are invented for the tests; some are deliberately malformed.
"""

import gzip
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from linkrank.sources import dumps

DUMP = r"""-- header of any length
CREATE TABLE `page` (`page_id` int(8) NOT NULL);
INSERT INTO `page` VALUES (1,0,'A_(b)','',0,0,0,0.5,'20160101000000',NULL,10,20,'wikitext'),(2,0,'O\'Neil','',0,1,0,0.25,'20160101000000','20160102000000',11,21,'wikitext');
INSERT INTO `page` VALUES (3,1,'x),(y','',0,0,0,0.1,'20160101000000',NULL,12,22,NULL),(4,0,'Zürich,_CH','',0,0,1,0.9,'20160101000000',NULL,13,23,'wikitext');
INSERT INTO `pagelinks` VALUES (1,0,'O\'Neil',0),(2,0,'Zürich,_CH',0),(4,1,'x),(y',0),(4,0,'back\\',0),(99,0,'A_(b)',0);
-- footer of any length
"""


def test_unescape_round_trip(spark):
    raw = ["O\\'Neil", "back\\\\", "say \\\"hi\\\"", "tab\\there", "plain"]
    df = spark.createDataFrame([(t,) for t in raw], "t string")
    out = df.select("t", dumps.sql_unescape(F.col("t")).alias("u"))
    got = {r.t: r.u for r in out.collect()}
    assert got["O\\'Neil"] == "O'Neil" and got["back\\\\"] == "back\\" and got["tab\\there"] == "tab\there"
    again = out.select("t", dumps.sql_escape(F.col("u")).alias("e")).collect()
    assert all(r.t == r.e for r in again)


PAGE_LINES = [("1 0 Alpha", True), ("2 0 Beta  ", True), ("+3 00 Gamma", True),
              ("-2 0 Negative", True), ("4 1 Talk", True), ("-1 0 Sentinel", False),
              (" 5 0 Lead", False), ("6 0 Two words", False), ("7 0 ", False),
              ("\t8 0 Tab", False), ("1.0 0 Float", False), ("9223372036854775808 0 Big", False)]
LINK_LINES = [("1 0 Beta 0", True), ("1 0  0", True), ("1 14 Beta 0", True), ("1 0 Beta 2", True),
              ("1 0 Beta", False), ("1 x Beta 0", False)]


def sql_quote(text):
    """Escape a title the way a MySQL dump writes it."""
    out = text.replace("\\", "\\\\").replace("'", "\\'").replace('"', '\\"')
    return out.replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t").replace("\0", "\\0")


TRICKY = st.text(st.sampled_from(list("ab_(),'\"\\ \n\t;Zé")), min_size=1, max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TRICKY, min_size=1, max_size=8))
def test_dump_title_round_trip(spark, titles):
    tuples = ",".join(
        f"({i},{i % 3},'{sql_quote(t)}','',0,0,0,0.5,'20160101000000',"
        f"{'NULL' if i % 2 else chr(39) + '20160102000000' + chr(39)},1,2,"
        f"{'NULL' if i % 3 else chr(39) + 'wikitext' + chr(39)})"
        for i, t in enumerate(titles))
    lines = spark.createDataFrame([("INSERT INTO `page` VALUES " + tuples + ";",)], "value string")
    statements = dumps.dump_statements(lines)
    raw = {r.page_id: r.title for r in dumps.dump_pages(statements).collect()}
    plain = {r.page_id: r.title for r in dumps.dump_pages(statements, unescape=True).collect()}
    assert plain == dict(enumerate(titles))
    assert raw == {i: sql_quote(t) for i, t in enumerate(titles)}
    again = spark.createDataFrame(list(plain.items()), "page_id bigint, title string").select(
        "page_id", dumps.sql_escape(F.col("title")).alias("t"))
    assert {r.page_id: r.t for r in again.collect()} == raw
