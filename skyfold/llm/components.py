"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.tables import stored


def _to_lowest(pairs: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the lowest node it can see (``pairs``: u, v)."""
    both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("low"))
    return (both.join(lowest, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())


def _lower_to_lowest(pairs: DataFrame) -> DataFrame:
    """Attach a node and its lower neighbours to the lowest of them (``pairs`` have u > v)."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    moved = pairs.join(lowest, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest.select("u", F.col("low").alias("v"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with a link.

    ``links`` has two columns of one comparable type.  Links to itself, repeated links and
    links with a null end are ignored.  The two steps alternate until every component is a
    star around its smallest node; their number grows with the logarithm of the largest
    component.  Minima are combined before the shuffle, so a node with very many neighbours
    does not gather in one task.
    """
    a, b = links.columns
    pairs = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).isNotNull().alias("ok"),
                                F.col(b).isNotNull().alias("fine"))
                   .where("ok and fine and u != v").select("u", "v").distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        pairs = stored(_lower_to_lowest(_to_lowest(pairs)), "components")
