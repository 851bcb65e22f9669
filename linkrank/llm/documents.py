"""One row for each document, for operators that tell documents apart by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id``, the one with the longest text.

    Among equally long texts the first in order counts, then the other columns.
    Rows without id all stay.  Texts are only moved if some id occurs twice.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    if known.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty():
        return docs
    others = [name for name, kind in docs.dtypes if "map<" not in kind and name not in ("doc_id", "text")]
    order = Window.partitionBy("doc_id").orderBy(F.desc(F.octet_length("text")), "text", *others)
    first = known.withColumn("__row", F.row_number().over(order)).where(F.col("__row") == 1).drop("__row")
    return first.union(docs.where(F.col("doc_id").isNull()))
