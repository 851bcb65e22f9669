"""Approximate answers stay within their stated bounds of the exact ones."""

import math

import pytest

import oracle
from linkrank.plans import views


@pytest.fixture(scope="module")
def con(small_tables):
    return oracle.duck(small_tables)


def test_heavy_titles_cover_threshold(spark, small_tables, con):
    got = {r.page_title: r.views_estimate for r in views.approx_top_viewed(spark, small_tables).collect()}
    total = con.execute("SELECT sum(views) FROM page_views").fetchall()[0][0]
    true = dict(con.execute("SELECT page_title, sum(views) FROM page_views GROUP BY 1").fetchall())
    assert {t for t, v in true.items() if v >= 0.01 * total} <= set(got)
    assert all(true[t] <= v <= true[t] + 0.001 * total for t, v in got.items())
