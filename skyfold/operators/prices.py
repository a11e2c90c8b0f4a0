"""Stock price change detection over tick feeds.

Ticks have no timestamp; ``seq`` (feed order) is their only order.  A stock may hold a
large share of the ticks, so the per-stock lag runs through the segmented scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.operators.segments import DEFAULT_SEGMENT_ROWS, lag_columns, split_hot_keys

DEFAULT_THRESHOLD = 2.0


def previous_price(ticks: DataFrame, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Valid ticks with ``last_price``: the stock's preceding price, or its own for a first tick.

    Stocks compare as exact strings; rejected lines are ignored, so they neither report nor
    reset the previous price.
    """
    valid = ticks.where(F.col("error").isNull()).select("seq", "stock", "price")
    seg = split_hot_keys(valid, ["stock"], "seq", ["seq"], segment_rows)
    lagged = lag_columns(seg, ["stock"], ["seq"], ["price"], 1, "_p")
    return lagged.select("seq", "stock", "price", F.coalesce("_p1_price", "price").alias("last_price"))


def price_changes(previous: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Ticks that moved by strictly more than ``threshold`` from the stock's previous tick."""
    return previous.where(F.abs(F.col("price") - F.col("last_price")) > F.lit(float(threshold)))


def stock_price_summary(previous: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per stock: tick count, first and last price in feed order, price range, and jumps.

    ``n_jumps`` counts ticks that moved by strictly more than ``threshold`` from the
    previous tick and ``max_move`` is the largest absolute move (0 for a single tick).
    """
    move = F.abs(F.col("price") - F.col("last_price"))
    return previous.groupBy("stock").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.min_by("price", "seq").alias("first_price"),
        F.max_by("price", "seq").alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(F.when(move > F.lit(float(threshold)), 1).otherwise(0)).cast("bigint").alias("n_jumps"),
        F.max(move).alias("max_move"),
    )
