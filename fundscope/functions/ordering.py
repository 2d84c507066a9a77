"""Running totals over a whole table that no single task has to hold."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscope.session import materialize


def sum_before(df: DataFrame, order: list[str], value: Column | str, into: str) -> DataFrame:
    """Add ``into``, the sum of ``value`` over all rows that come earlier in ``order``.

    Rows are range-partitioned by ``order``, written once, and summed up within each part.
    Only one total per part passes through the driver. ``order`` should tell all rows apart.
    """
    parts = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ordered-parts")
    totals = parts.groupBy("_part").agg(F.sum(value).alias("total")).orderBy("_part").collect()
    starts = accumulate((r["total"] for r in totals), initial=0)
    offsets = df.sparkSession.createDataFrame([(r["_part"], s) for r, s in zip(totals, starts)], "_part int, _start bigint")
    earlier = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(value).over(earlier), F.lit(0))
    return parts.join(F.broadcast(offsets), "_part").withColumn(into, F.col("_start") + within).drop("_part", "_start")
