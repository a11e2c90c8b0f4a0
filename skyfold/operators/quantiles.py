"""Exact per-key medians that stay balanced when one key holds a large share of the rows.

The built-in ``median`` keeps every value of a group in one aggregation buffer, so a key
holding a third of all rows would be finished by one task.  Keys flagged as *hot* by the
caller (for instance the keys ``split_hot_keys`` cut into segments) take a distributed
route instead:

1. a mergeable quantile sketch per hot key yields ``buckets - 1`` approximate value bounds
   (partial aggregation, so the sketch is built in parallel);
2. each value falls into the bucket between two bounds (a binary search over the bounds),
   buckets are counted, and a running sum over each key's buckets finds the bucket or two
   holding the middle rank(s);
3. only the rows of those buckets are grouped by value, so equal values collapse into one
   row with a count, and ranked, which pins down the exact middle value(s).

A bucket holds about ``n / buckets`` rows plus the sketch's rank error, so the last step
sorts a small slice of the key.  Other keys use the built-in ``median``; their groups are
bounded by the threshold that decides which keys are hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators.segments import MAX_BROADCAST_HOT_KEYS, bucket_index
from skyfold.session import checkpoint_root

# Most buckets per key, and the rows a bucket should hold: a key gets
# ``ceil(rows / MEDIAN_SLICE_ROWS)`` buckets, at least 2 and at most ``MAX_BUCKETS``.
MAX_BUCKETS = 1024
MEDIAN_SLICE_ROWS = 1_000_000
DEFAULT_ACCURACY = 10_000


def _bounded_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_HOT_KEYS else df


def hot_key_median(rows: DataFrame, keys: Sequence[str], value: str, buckets: int | None = None,
                   accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``(keys, median)`` of ``value`` for every key of ``rows``, computed without holding a key in one task.

    Nulls are ignored; a key whose values are all null is absent.  The median of an even
    count is the mean of the two middle values.  ``buckets`` defaults to one per
    ``MEDIAN_SLICE_ROWS`` rows of the largest key, between 2 and ``MAX_BUCKETS``.
    """
    keys = list(keys)
    checkpoint_root(rows.sparkSession)
    vals = rows.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if buckets is None:
        largest = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
        buckets = int(min(MAX_BUCKETS, max(2, -(-largest // MEDIAN_SLICE_ROWS))))
    fractions = [i / buckets for i in range(1, buckets)]
    sketch = (vals.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", fractions, accuracy).alias("_bounds"))
              .checkpoint(eager=True))
    n_keys = sketch.count()
    if n_keys == 0:
        return rows.sparkSession.createDataFrame([], vals.select(*keys, F.col("_v").alias("median")).schema)
    bucketed = bucket_index(vals.join(_bounded_broadcast(sketch.select(*keys, "_bounds"), n_keys), keys),
                            F.col("_v"), "_bounds", buckets - 1, "_b").drop("_bounds")

    k1 = F.floor((F.col("_n") - 1) / 2)
    k2 = F.floor(F.col("_n") / 2)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = bucketed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    located = (counts.join(_bounded_broadcast(sketch.select(*keys, "_n"), n_keys), keys)
               .select(*keys, "_b", "_c", "_n", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"))
               .where((F.col("_before") <= k2) & (F.col("_before") + F.col("_c") > k1))
               .select(*keys, "_b", "_before", "_n")
               .checkpoint(eager=True))
    n_targets = located.count()

    per_value = (bucketed.join(_bounded_broadcast(located, n_targets), [*keys, "_b"])
                 .groupBy(*keys, "_b", "_before", "_n", "_v").agg(F.count(F.lit(1)).alias("_vc")))
    upto = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_value.withColumn("_lo", F.col("_before") + F.sum("_vc").over(upto) - F.col("_vc"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_lo") <= rank) & (rank < F.col("_lo") + F.col("_vc")), F.col("_v")))

    return (ranked.groupBy(*keys).agg(at(k1).alias("_m1"), at(k2).alias("_m2"))
            .select(*keys, ((F.col("_m1") + F.col("_m2")) / 2).alias("median")))


def per_key_medians(rows: DataFrame, keys: Sequence[str], columns: dict[str, str], hot: str,
                    buckets: int | None = None, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact medians per key: ``columns`` maps an output name to the column whose median it holds.

    Rows whose boolean column ``hot`` is true belong to keys with too many rows for one
    aggregation buffer and go through ``hot_key_median``; the rest use ``median``.  A hot
    flag must be the same on every row of a key.  Every key of ``rows`` appears once.
    """
    keys = list(keys)
    small = (rows.where(~F.col(hot)).groupBy(*keys)
             .agg(*[F.median(c).cast("double").alias(name) for name, c in columns.items()]))
    big_rows = rows.where(F.col(hot))
    big = big_rows.select(*keys).distinct()
    for name, c in columns.items():
        big = big.join(hot_key_median(big_rows, keys, c, buckets, accuracy).withColumnRenamed("median", name),
                       keys, "left")
    return small.unionByName(big)
