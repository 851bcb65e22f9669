"""Running totals over a global order, without one task that sees all rows.

Rows are range-partitioned by the wanted order and written once, so that the
partition a row is in stays fixed.  Each partition then sums its own rows; the
totals of earlier partitions, one row per partition, are added on top.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir

_SLICE, _BEFORE = "__slice", "__before"


def running_total(rows: DataFrame, order: Sequence[str], value: Column, name: str,
                  within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with column ``name``: the sum of ``value`` up to and including
    the row, in the order of ``order`` and separately for each ``within``.

    Rows that tie in every column of ``order`` are taken in any order.  A key
    of ``within`` with any share of the rows spreads over many partitions.
    """
    checkpoint_dir(rows.sparkSession)
    sliced = (rows.withColumn(name, value).repartitionByRange(*within, *order)
              .withColumn(_SLICE, F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy(*within).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.groupBy(*within, _SLICE).agg(F.sum(name).alias(_BEFORE))
              .withColumn(_BEFORE, F.coalesce(F.sum(_BEFORE).over(earlier), F.lit(0))))
    matches = [sliced[key].eqNullSafe(before[key]) for key in (*within, _SLICE)]
    inside = (Window.partitionBy(*within, _SLICE).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = sliced.withColumn(name, F.sum(name).over(inside))
    condition = F.lit(True)
    for match in matches:
        condition = condition & match
    return (summed.join(before, condition)
            .select(*[summed[c] for c in rows.columns if c != name],
                    (F.col(name) + F.col(_BEFORE)).alias(name)))
