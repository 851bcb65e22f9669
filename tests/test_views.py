"""Page-view jobs keep hours apart, count UTC days and decode only where needed.

All rows are invented for the tests.
"""

import datetime as dt

from linkrank import schemas
from linkrank.operators import views
from linkrank.operators.components import connected_components
from linkrank.plans.views import pageview_ingest_job, read_hours


def hour(spark, number, count):
    at = dt.datetime(2016, 2, 1, number)
    return spark.createDataFrame([("en", "Page%20one", count, 1, at), ("en", "Nowhere", 1, 1, at)],
                                 schemas.TABLES["page_views"])


def articles(spark):
    return spark.createDataFrame([(1, "Page_one")], "page_id long, title string")


def test_an_hour_replaces_only_itself(spark, out_dir):
    for number, count in ((1, 5), (2, 7), (1, 6)):
        result = pageview_ingest_job(hour(spark, number, count), articles(spark), out_dir)
    assert sorted((r.view_hour.hour, r.views) for r in result.collect()) == [(1, 6), (2, 7)]
    assert read_hours(spark, out_dir + "/unmatched").count() == 2


def test_a_corrected_hour_leaves_nothing_behind(spark, out_dir):
    wrong = hour(spark, 1, 5)
    pageview_ingest_job(wrong.union(hour(spark, 2, 7)), articles(spark), out_dir)
    result = pageview_ingest_job(wrong.where("page_title = 'Page%20one'"), articles(spark), out_dir)
    assert sorted((r.view_hour.hour, r.views) for r in result.collect()) == [(1, 5), (2, 7)]
    assert [r.view_hour.hour for r in read_hours(spark, out_dir + "/unmatched").collect()] == [2]
    result = pageview_ingest_job(wrong.where("page_title = 'Nowhere'"), articles(spark), out_dir)
    assert [(r.view_hour.hour, r.views) for r in result.collect()] == [(2, 7)]


def test_days_are_utc_in_any_session(spark):
    matched = views.matched_views(hour(spark, 1, 5), articles(spark)).cache()
    matched.count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [str(r.day) for r in views.daily_article_views(matched).collect()] == ["2016-02-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_encoded_titles_reach_python(spark):
    plan = views.matched_views(hour(spark, 1, 5), articles(spark))._jdf.queryExecution().optimizedPlan().toString()
    below_python = plan[plan.rindex("ArrowEvalPython"):]
    assert "Contains(" in below_python.split("LogicalRDD")[0]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1400)]
    edges = spark.createDataFrame(chain[::-1] + star + [(5, 5), (None, 6)], "a long, b long")
    found = {r.vertex: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {**{i: 100 for i in range(100, 401)}, **{i: 1000 for i in range(1000, 1400)}}
