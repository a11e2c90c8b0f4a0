"""Ordered per-key scans (lags and running aggregates) that stay balanced under skew.

A window partitioned by key alone sends every row of a key to one task, and one aircraft,
stock or word may hold a large share of all rows.  These helpers split each hot key into
consecutive *segments* of its order, so that a window runs per ``(key, segment)`` and the
work of a hot key spreads over many tasks:

1. ``split_hot_keys`` counts rows per key (a partial aggregation, cheap under skew), and
   for keys with more than ``segment_rows`` rows cuts the numeric leading order column at
   approximate quantiles into ranges holding about ``segment_rows`` rows each.  Other
   keys form one segment.  Where no key is hot, rows get no segment columns at all and the
   windows below run per key.
2. ``lag_columns`` computes lags inside each segment; the first rows of a segment take
   their predecessors from the last rows of the earlier segments, which form a tiny table.
3. ``running_aggregates`` computes running count, sum, min and max inside each segment and
   adds the totals of all earlier segments of the key, again from a tiny table.

The big rows are shuffled once, on ``(key, seg)`` or on the key alone; every later step
reuses that partitioning, and only per-segment summaries (a few rows per segment) move again.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.session import checkpoint_root

# Rows per segment of a hot key.  A segment is sorted in one task, so this bounds the
# memory a single task needs for a window.
DEFAULT_SEGMENT_ROWS = 2_000_000
# Rows that one task sorts, over all its keys and segments; the partition count follows from it.
DEFAULT_TASK_ROWS = 2_000_000
# At most this many hot keys are broadcast as a plain key list; beyond it the list is
# shuffle-joined (adaptive execution then splits the skewed side).
MAX_BROADCAST_HOT_KEYS = 500_000
# Segment bounds of all hot keys are broadcast up to this estimated size, else shuffle-joined.
MAX_BROADCAST_BOUNDS_BYTES = 256 * 1024 * 1024
# Upper limit of segments per hot key, and the least accuracy of the quantile sketch that
# places the segment bounds.
MAX_SEGMENTS_PER_KEY = 16_384
SEGMENT_SKETCH_ACCURACY = 10_000

SEG = "seg"
SPLIT = "split"


# The setting below belongs to the whole session, so one thread at a time may change it.
_PLANNING = threading.Lock()


@contextmanager
def _static_plan(spark) -> Iterator[None]:
    """Plan without adaptive execution, so a checkpoint records its hash partitioning.

    An adaptive plan hides its final partitioning, and the checkpointed rows would then be
    shuffled again by every window that reads them.  The segment split already balances
    the partitions, so adaptive re-planning has nothing to add to this one shuffle.
    """
    key = "spark.sql.adaptive.enabled"
    with _PLANNING:
        before = spark.conf.get(key)
        spark.conf.set(key, "false")
        try:
            yield
        finally:
            spark.conf.set(key, before)


def split_hot_keys(df: DataFrame, keys: Sequence[str], order_col: str, order_cols: Sequence[str],
                   segment_rows: int = DEFAULT_SEGMENT_ROWS, task_rows: int = DEFAULT_TASK_ROWS) -> DataFrame:
    """``split_hot_keys_counted`` without the number of hot keys."""
    return split_hot_keys_counted(df, keys, order_col, order_cols, segment_rows, task_rows)[0]


def bucket_index(df: DataFrame, value: Column, bounds: str, n_bounds: int, out: str) -> DataFrame:
    """Add ``out``: how many of the ascending ``bounds`` (an array column) are below ``value``.

    A binary search unrolled into ``log2(n_bounds)`` steps of built-in expressions, so it
    stays in generated code; null when ``bounds`` is null.
    """
    staged = df.withColumn(out, F.lit(0))
    step = 1
    while step * 2 <= n_bounds:
        step *= 2
    while step >= 1:
        probe = F.col(out) + F.lit(step)
        below = (probe <= F.size(bounds)) & (F.element_at(bounds, probe.cast("int")) < value)
        staged = staged.withColumn(out, F.when(below, probe).otherwise(F.col(out)))
        step //= 2
    return staged.withColumn(out, F.when(F.col(bounds).isNotNull(), F.col(out)))


def split_hot_keys_counted(df: DataFrame, keys: Sequence[str], order_col: str, order_cols: Sequence[str],
                           segment_rows: int = DEFAULT_SEGMENT_ROWS,
                           task_rows: int = DEFAULT_TASK_ROWS) -> tuple[DataFrame, int]:
    """Add ``seg`` (bigint, non-decreasing along ``order_col`` within a key) and ``split``
    where a key needs splitting; also return the number of keys that were split.

    ``order_col`` must be numeric and non-decreasing along ``order_cols``, the key's total
    order.  Keys with more than ``segment_rows`` rows are *hot*: a quantile sketch of their
    ``order_col`` gives segment bounds, so segments hold about ``segment_rows`` rows each
    however the rows are spread in time (a burst is cut like a steady stream).  ``split``
    is true for hot keys.  Rows are read once to count them and once to sort them, so ``df``
    should be a stored table rather than one that is parsed or joined each time.  The result is
    hash-partitioned on ``(keys, seg)``, sorted by ``(keys, seg, order_cols)`` within
    partitions and checkpointed: every later window and join over it reuses this one
    shuffle, and the lineage is cut, so a lost executor re-reads the checkpoint instead of
    re-running the scan.  Without hot keys both columns are left out and the rows are
    partitioned and sorted by the keys alone.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    row = counts.agg(F.sum("_n").alias("rows"), F.count_if(F.col("_n") > segment_rows).alias("k"), F.max("_n").alias("m")).first()
    n_hot, max_n = int(row["k"]), int(row["m"] or 0)
    # A task sorts about ``task_rows`` rows, however large the table is.
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(row["rows"] or 0) // task_rows))
    group = keys
    staged = df
    if n_hot:
        group = [*keys, SEG]
        pieces = int(min(MAX_SEGMENTS_PER_KEY, max(2, -(-max_n // segment_rows))))
        fractions = [i / pieces for i in range(1, pieces)]
        hot_keys = counts.where(F.col("_n") > segment_rows).select(*keys).checkpoint(eager=True)
        hot_side = F.broadcast(hot_keys) if n_hot <= MAX_BROADCAST_HOT_KEYS else hot_keys
        bounds = (df.join(hot_side, keys, "left_semi").groupBy(*keys)
                  .agg(F.percentile_approx(order_col, fractions, max(SEGMENT_SKETCH_ACCURACY, 4 * pieces))
                       .alias("_bounds"))
                  .checkpoint(eager=True))
        side = F.broadcast(bounds) if n_hot * pieces * 8 <= MAX_BROADCAST_BOUNDS_BYTES else bounds
        placed = bucket_index(df.join(side, keys, "left"), F.col(order_col), "_bounds", pieces - 1, "_b")
        staged = (placed.withColumn(SEG, F.coalesce(F.col("_b"), F.lit(0)).cast("bigint"))
                  .withColumn(SPLIT, F.col("_bounds").isNotNull())
                  .drop("_bounds", "_b"))
    staged = staged.repartition(partitions, *group).sortWithinPartitions(*group, *order_cols)
    with _static_plan(spark):
        return staged.checkpoint(eager=True), n_hot


def _numbered(df: DataFrame, group: Sequence[str], order_cols: Sequence[str | Column], *columns: Column) -> DataFrame:
    """Add each row's number in its segment, the segment's size and the given window columns."""
    return df.select("*", F.row_number().over(Window.partitionBy(*group).orderBy(*order_cols)).alias("_rn"),
                     F.count(F.lit(1)).over(Window.partitionBy(*group)).alias("_cnt"), *columns)


def lag_columns(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                columns: Sequence[str], depth: int = 1, prefix: str = "prev", ahead: bool = False) -> DataFrame:
    """Add ``{prefix}{j}_{c}``: column ``c`` of the row ``j`` places earlier in the key's order.

    ``df`` must come from ``split_hot_keys``; ``order_cols`` must be a total order within a
    key.  Null where the key has fewer than ``j`` earlier rows.  With ``ahead`` the values
    come from the rows ``j`` places later instead.
    """
    keys, order_cols, columns = list(keys), list(order_cols), list(columns)
    steps = range(1, depth + 1)
    if SPLIT not in df.columns:
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        shift = F.lead if ahead else F.lag
        return df.select("*", *[shift(c, j).over(w).alias(f"{prefix}{j}_{c}") for j in steps for c in columns])
    group = [*keys, SEG]
    seg_order = F.col(SEG)
    if ahead:  # later rows are the earlier ones of the reversed order
        seg_order, order_cols = seg_order.desc(), [F.col(c).desc() for c in order_cols]
    w = Window.partitionBy(*group).orderBy(*order_cols)
    base = _numbered(df, group, order_cols, *[F.lag(c, j).over(w).alias(f"_w{j}_{c}") for j in steps for c in columns])
    # The last `depth` rows of each segment of a split key; at most depth rows per segment.
    tails = _numbered(df.where(SPLIT), group, order_cols).where(F.col("_rn") > F.col("_cnt") - depth)
    wt = Window.partitionBy(*keys).orderBy(seg_order, *order_cols)
    ctx = (tails.select(*group, "_rn", "_cnt",
                        F.collect_list(F.struct(*columns)).over(wt.rowsBetween(-(depth - 1), 0)).alias("_ctx"))
           .where(F.col("_rn") == F.col("_cnt"))
           .select(*keys, F.lead(SEG).over(Window.partitionBy(*keys).orderBy(seg_order)).alias(SEG), "_ctx")
           .where(F.col(SEG).isNotNull()))
    joined = base.join(ctx, group, "left")
    out = []
    for j in steps:
        idx = F.size("_ctx") - F.lit(j) + F.col("_rn")
        for c in columns:
            from_ctx = F.when(F.col("_ctx").isNotNull() & (idx >= 1), F.element_at("_ctx", idx)[c])
            out.append(F.when(F.col("_rn") > j, F.col(f"_w{j}_{c}")).otherwise(from_ctx).alias(f"{prefix}{j}_{c}"))
    return joined.select(*df.columns, *out)


def _last(c: Column | str) -> Column:
    return F.last(c, ignorenulls=True)


_WITHIN = {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max, "last": _last}
_ACROSS = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max, "last": _last}


def _combine(kind: str, within: Column, before: Column) -> Column:
    if kind in ("count", "sum"):
        return within + F.coalesce(before, F.lit(0))
    if kind == "last":
        return F.coalesce(within, before)
    return F.least(within, before) if kind == "min" else F.greatest(within, before)


def running_aggregates(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                       aggs: dict[str, tuple[str, Column | str]]) -> DataFrame:
    """Add running aggregates over each key's rows up to and including the current one.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``count``, ``sum``, ``min``,
    ``max`` or ``last`` (the latest value that is not null).  ``df`` must come from
    ``split_hot_keys``.
    """
    keys, order_cols = list(keys), list(order_cols)
    group = [*keys, SEG] if SPLIT in df.columns else keys
    w = Window.partitionBy(*group).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if SPLIT not in df.columns:
        return df.select("*", *[_WITHIN[kind](c).over(w).alias(name) for name, (kind, c) in aggs.items()])
    base = df.select("*", *[_WITHIN[kind](c).over(w).alias(f"_in_{name}") for name, (kind, c) in aggs.items()])
    # Totals of each segment of a split key, added up over its earlier segments.
    before = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.where(SPLIT).groupBy(*group)
              .agg(*[(F.max_by(c, F.when(_value(c).isNotNull(), F.struct(*order_cols))) if kind == "last"
                      else _WITHIN[kind](c)).alias(f"_all_{name}") for name, (kind, c) in aggs.items()]))
    prefix = totals.select(*group, *[_ACROSS[kind](f"_all_{name}").over(before).alias(f"_pre_{name}")
                                     for name, (kind, _) in aggs.items()])
    return base.join(prefix, group, "left").select(
        *df.columns, *[_combine(kind, F.col(f"_in_{name}"), F.col(f"_pre_{name}")).alias(name)
                       for name, (kind, _) in aggs.items()])


def _value(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
