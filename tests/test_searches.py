"""Hot nodes, cost limits, redirect chains, long prefixes and the forecast."""

from pyspark.sql import functions as F

from linkrank.operators import forecast, paths, picking, rank, redirects, search
from linkrank.operators import views as view_ops
from linkrank.plans import main_wiki
from linkrank.sources import tables

PAIRS = "request_id bigint, from_id bigint, to_id bigint"


def star_links(spark, rays=200):
    """Sources 1000 and 1001 reach 1..rays through hub 0; ray 7 leads to 2000."""
    edges = [(1000, 0), (1001, 0), (7, 2000)] + [(0, ray) for ray in range(1, rays + 1)]
    return rank.link_weights(spark.createDataFrame(edges, "src bigint, dst bigint"))


def test_links_of_a_hub_are_spread(spark):
    links = star_links(spark)
    hot = rank.hot_sources(links, 4, min_degree=20).collect()
    assert [(r.src, r.fan) for r in hot] == [(0, 4)]
    spread = rank.spread_links(links, spark.createDataFrame(hot), 4)
    sizes = spread.where("src = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1 and sum(r["count"] for r in sizes) == 200


def test_paths_through_a_hub_do_not_depend_on_spreading(spark):
    links = star_links(spark)
    pairs = spark.createDataFrame([(1, 1000, 2000), (2, 1001, 5), (3, 1001, 1000)], PAIRS)
    spread = paths.lightest_path(links, pairs, min_hot_degree=20).collect()
    assert sorted(spread) == sorted(paths.lightest_path(links, pairs).collect())
    assert {r.request_id: r.path for r in spread} == {1: [1000, 0, 7, 2000], 2: [1001, 0, 5]}


def test_search_picks_rows_before_shuffling(spark, monkeypatch):
    """Ends that are done stay out of later levels, and answers don't depend on how rows are picked."""
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7), *((10, n) for n in range(11, 60)), (11, 99)]
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    pairs = spark.createDataFrame([(1, 1, 7), (2, 10, 99), (3, 7, 1)], PAIRS)
    pick, picked = paths.rows_among, []

    def watched(rows, wanted, count, keys):
        found = pick(rows, wanted, count, keys)
        if keys == ["from_id"]:
            picked.append({row.from_id for row in found.select("from_id").collect()})
        return found

    monkeypatch.setattr(paths, "rows_among", watched)
    answers = [paths.shortest_path(edges, pairs).collect()]
    assert len(picked) > 2 and picked[-1] == {1}
    monkeypatch.setattr(picking, "FEW_ROWS", 0)
    answers.append(paths.shortest_path(edges, pairs).collect())
    for found in answers:
        assert {row.request_id: row.path for row in found} == {1: [1, 2, 3, 4, 5, 6, 7], 2: [10, 11, 99]}


def test_nodes_dearer_than_every_target_are_left_out(spark):
    wanted = spark.createDataFrame([(1, 2), (1, 3), (5, 2), (5, 9)], "from_id bigint, to_id bigint")
    best = spark.createDataFrame([(1, 2, 0.5), (1, 3, 2.0), (1, 4, 7.0), (5, 2, 1.0)],
                                 "from_id bigint, node bigint, cost double")
    assert [tuple(r) for r in paths._cost_limits(best, wanted).collect()] == [(1, 2.0)]


def test_least_weight_path_may_have_more_hops(spark):
    costs = spark.createDataFrame([(1, 2, 9.0), (1, 3, 1.0), (3, 4, 1.0), (4, 2, 1.0), (2, 5, 0.1), (5, 6, 0.1)],
                                  "src bigint, dst bigint, weight double")
    found = paths.least_weight_path(costs, spark.createDataFrame([(1, 1, 2)], PAIRS)).collect()
    assert [(r.hops, r.path, r.total_cost) for r in found] == [(3, [1, 3, 4, 2], 3.0)]


def test_redirects_are_followed_to_their_ends(spark):
    # 10 -> 11 -> {1, 2}; 12 and 13 only lead to each other; 14 leads nowhere.
    edges = spark.createDataFrame([(10, 11), (11, 1), (11, 2), (12, 13), (13, 12), (1, 10), (1, 10), (1, 2),
                                   (2, 12), (2, 14), (2, 2)], "src bigint, dst bigint")
    ids = spark.createDataFrame([(n,) for n in (10, 11, 12, 13, 14)], "page_id bigint")
    merged = redirects.merged_redirect_links(edges, ids)
    assert sorted(map(tuple, merged.collect())) == [(1, 1, 2), (1, 2, 3), (2, 2, 1)]


def test_links_to_a_hub_are_merged_by_many_tasks(spark):
    # 200 pages link to hub 0, and each second one also to redirect 1000, which leads there.
    rows = [(n, 0) for n in range(1, 201)] + [(n, 1000) for n in range(2, 201, 2)] + [(1000, 0), (5, 1001)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint")
    ids = spark.createDataFrame([(1000,), (1001,), (1000,)], "page_id bigint")
    expected = [(n, 0, 1 + (n % 2 == 0)) for n in range(1, 201)]
    for min_hot_degree in (20, None):
        merged = redirects.merged_redirect_links(edges, ids, min_hot_degree)
        assert sorted(map(tuple, merged.collect())) == expected
    hot = rank.hot_sources(edges.select(F.col("dst").alias("src")), 4, min_degree=20)
    ends = spark.createDataFrame([(1000, 0)], "redirect bigint, final_id bigint")
    followed = redirects._followed(edges.withColumn("links", F.lit(1)), ends, hot).where("dst = 0")
    assert followed.select(F.spark_partition_id()).distinct().count() > 1


def test_prefixes_meet_only_titles_they_start(spark):
    titles = ["List_of_rivers", "List_of_roads", "List_of_" + "x" * 300, "Listing"]
    nodes = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(titles)],
                                  "page_id bigint, title string, rank double")
    asked = ["List_of_ri", "List_of_ri", "List", "List_of_" + "x" * 290, "List_of_" + "x" * 290 + "y", None, ""]
    found = search.search_titles(nodes, spark.createDataFrame(list(enumerate(asked)),
                                                              "search_id bigint, prefix string"))
    assert sorted((r.search_id, r.page_id) for r in found.collect()) == [
        (0, 0), (1, 0), (2, 0), (2, 1), (2, 2), (2, 3), (3, 2)]


def test_forecast_is_good_and_blind_to_the_last_day(spark, small_tables):
    articles, edges = main_wiki.main_graph(spark, small_tables)
    daily = view_ops.matched_view_days(tables.page_view_days(spark, small_tables), articles).checkpoint()
    predictions, quality = forecast.forecast_last_day(daily, edges)
    assert quality["spearman"] >= 0.6 and quality["log_error"] < quality["week_ago_log_error"]
    last_day = daily.agg(F.max("day")).first()[0]
    changed = daily.withColumn("views", F.when(F.col("day") == F.lit(last_day), F.col("page_id") % 100)
                               .otherwise(F.col("views")))
    again, _ = forecast.forecast_last_day(changed, edges)

    def rounded(rows):
        return {r.page_id: round(r.predicted_views, 6) for r in rows.collect()}

    assert rounded(again) == rounded(predictions)
