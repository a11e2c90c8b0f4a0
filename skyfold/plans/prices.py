"""Jobs over the stock tick feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import ingest
from skyfold.operators import prices as px
from skyfold.plans.trajectory import STATUS_OK
from skyfold.session import run_dir
from skyfold.sources.tables import read_table


def write_tick_table(lines: DataFrame, out: str) -> DataFrame:
    """Write every tick line once, typed, partitioned by ``status``, and read the table back.

    ``ok`` rows are valid ticks; the other partition is the quarantine, holding the rejected lines."""
    parsed = ingest.ingest_ticks(lines, keep=("value",))
    staged = (parsed.withColumn("value", F.when(F.col("error").isNotNull(), F.col("value")))
              .withColumn("status", F.coalesce(F.col("error"), F.lit(STATUS_OK))))
    staged.write.mode("errorifexists").partitionBy("status").parquet(out)
    return lines.sparkSession.read.schema(staged.schema).parquet(out)


def ingest_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks of all lines, read back from the table that keeps them with their quarantine."""
    table = write_tick_table(read_table(spark, tables_dir, "price_ticks"), os.path.join(run_dir(spark, "ticks"), "rows"))
    return table.select("seq", "stock", "price", "error")


def previous_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return px.previous_price(ingest_ticks(spark, tables_dir))


def price_changes(spark: SparkSession, tables_dir: str, threshold: float = px.DEFAULT_THRESHOLD) -> DataFrame:
    return px.price_changes(previous_price(spark, tables_dir), threshold)


def stock_price_summary(spark: SparkSession, tables_dir: str,
                        threshold: float = px.DEFAULT_THRESHOLD) -> DataFrame:
    """Tick count, first and last price, range and jumps of every stock."""
    return px.stock_price_summary(previous_price(spark, tables_dir), threshold)


def run_price_changes(spark: SparkSession, ticks_path: str, output_dir: str,
                      threshold: float = px.DEFAULT_THRESHOLD) -> dict[str, str]:
    """Batch job: raw tick lines in; typed ticks with their rejects, and price jumps above ``threshold`` out.

    The lines are parsed once into ``ticks/``, partitioned by ``status``: ``ok`` rows are
    valid ticks, the other partition the rejected lines with their reason.
    """
    table = os.path.join(output_dir, "ticks")
    valid = write_tick_table(spark.read.parquet(ticks_path), table).where(F.col("status") == STATUS_OK)
    out = os.path.join(output_dir, "changes")
    px.price_changes(px.previous_price(valid.drop("status", "value")), threshold) \
        .write.mode("errorifexists").parquet(out)
    return {"ticks": table, "changes": out}


def price_change_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price jumps strictly above 2.0 over the valid ticks in feed order."""
    out = run_price_changes(spark, f"{tables_dir}/price_ticks.parquet", run_dir(spark, "price-changes"))
    return spark.read.parquet(out["changes"])
