"""Feed-level operators: merging receivers and previewing results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union of feeds by column name, keeping every row including duplicates (batch or stream)."""
    return reduce(DataFrame.unionByName, feeds)


def preview(df: DataFrame, n: int = 100, order: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` rows in a stated order (a distributed top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n) if order else df.limit(n)
