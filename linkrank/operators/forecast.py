"""Predicting an article's page views on the last day.

Features come only from days before the predicted day and from the link
graph: views the day before and a week before, means over the last days, over
the same weekdays and over four weeks, the days with views, and the in-degree.
A linear model on log-scaled values is fitted to predict the day before the
last one and the last one's weekday a week earlier, then applied to the last
day, whose views enter neither the features nor the fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir

FEATURES = ["last", "week_ago", "three_days", "week", "weekdays", "month", "active_days", "in_edges"]


def _features(daily: DataFrame, in_degree: DataFrame, target_day: dt.date) -> DataFrame:
    """Log-scaled features and ``actual`` views of each article seen before
    ``target_day``."""
    age = F.datediff(F.lit(target_day), F.col("day"))

    def mean(days: Column, count: int) -> Column:
        return F.log1p(F.sum(F.when(days, F.col("views")).otherwise(0)) / F.lit(float(count)))

    per_page = daily.where(age > 0).groupBy("page_id").agg(
        mean(age == 1, 1).alias("last"), mean(age == 7, 1).alias("week_ago"),
        mean(age <= 3, 3).alias("three_days"), mean(age <= 7, 7).alias("week"),
        mean((age <= 28) & (age % 7 == 0), 4).alias("weekdays"), mean(age <= 28, 28).alias("month"),
        F.log1p(F.count(F.lit(1))).alias("active_days"))
    actual = (daily.where(F.col("day") == F.lit(target_day))
              .select("page_id", F.col("views").alias("actual")))
    return (per_page.join(in_degree, "page_id", "left").join(actual, "page_id", "left")
            .withColumn("in_edges", F.log1p(F.coalesce("in_edges", F.lit(0))))
            .withColumn("actual", F.coalesce("actual", F.lit(0)).cast("double")))


def forecast_last_day(daily: DataFrame, edges: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """``(page_id, predicted_views)`` for every article with views before the
    last day, and how good the predictions are.

    The quality figures are the Spearman correlation with that day's views and
    the mean difference of logarithms, ``log_error``, beside the one that the
    views of a week before would have, ``week_ago_log_error``.
    """
    checkpoint_dir(daily.sparkSession)
    daily = daily.checkpoint()
    last_day = daily.agg(F.max("day").alias("d")).first()["d"]
    if last_day is None:
        return daily.select("page_id", F.col("views").cast("double").alias("predicted_views")), {}
    in_degree = edges.groupBy(F.col("dst").alias("page_id")).agg(F.count(F.lit(1)).alias("in_edges")).checkpoint()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    earlier = [_features(daily, in_degree, last_day - dt.timedelta(days=n)) for n in (1, 7)]
    known = earlier[0].unionByName(earlier[1]).withColumn("label", F.log1p("actual"))
    model = LinearRegression(regParam=0.001).fit(assembler.transform(known))
    scored = model.transform(assembler.transform(_features(daily, in_degree, last_day)))
    scored = scored.select("page_id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_views"),
                           "actual", "week_ago").checkpoint()
    errors = scored.agg(F.avg(F.abs(F.log1p("predicted_views") - F.log1p("actual"))).alias("log_error"),
                        F.avg(F.abs(F.col("week_ago") - F.log1p("actual"))).alias("week_ago_log_error")).first()
    pairs = VectorAssembler(inputCols=["predicted_views", "actual"], outputCol="pair").transform(scored)
    spearman = float(Correlation.corr(pairs, "pair", "spearman").first()[0][0, 1])
    return scored.select("page_id", "predicted_views"), {"spearman": spearman, **errors.asDict()}
