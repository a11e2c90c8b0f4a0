"""Jobs measuring feed latency and throughput from the consumer's delivery log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators import metrics as mt
from skyfold.plans.trajectory import decode_envelopes, positions
from skyfold.session import run_dir
from skyfold.sources.tables import read_table


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_log")


def record_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.record_latency(deliveries(spark, tables_dir), decode_envelopes(spark, tables_dir))


def _position_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.position_latency(deliveries(spark, tables_dir), positions(spark, tables_dir))


def trajectory_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.trajectory_latency(_position_latency(spark, tables_dir))


def batch_throughput(spark: SparkSession, tables_dir: str, interval_ms: float = mt.DEFAULT_INTERVAL_MS) -> DataFrame:
    return mt.batch_throughput(deliveries(spark, tables_dir), positions(spark, tables_dir), interval_ms)


def feed_latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.feed_latency_summary(_position_latency(spark, tables_dir))



def run_delivery_audit(spark: SparkSession, feed: DataFrame, log: DataFrame, output_dir: str) -> dict[str, str]:
    """Batch job: the audit per hour and partition, and the lost records ready to be published again."""
    paths = {"audit": os.path.join(output_dir, "audit"), "lost": os.path.join(output_dir, "lost")}
    counted = mt.delivered_batches(feed.select("record_id", "feed_partition", "received_ts"), log)
    mt.delivery_audit(counted).write.mode("errorifexists").parquet(paths["audit"])
    lost = feed.select("record_id", "value").join(log.select("record_id"), "record_id", "left_anti")
    lost.write.mode("errorifexists").parquet(paths["lost"])
    return paths


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that the consumer processed every feed record exactly once."""
    out = run_delivery_audit(spark, read_table(spark, tables_dir, "adsb_feed"), deliveries(spark, tables_dir),
                             run_dir(spark, "delivery-audit"))
    return spark.read.parquet(out["audit"])
