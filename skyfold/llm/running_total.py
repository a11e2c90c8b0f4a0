"""Running totals over a table in a global order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.tables import stored


def running_total(df: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all rows before each row in ``order``.

    ``order`` must tell all rows apart.  The rows are dealt out by ranges of the order, summed
    within each range, and shifted by the totals of the ranges before it: one row per range.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    ranges = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_shift"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(value).over(within), F.lit(0)) + F.col("_shift")
    return ranged.join(F.broadcast(shifts), "_range").withColumn(name, total).drop("_range", "_shift")
