"""Feed latency and throughput: per record, per aircraft and batch, and per run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_INTERVAL_MS = 250


def record_latency(deliveries: DataFrame, decoded: DataFrame) -> DataFrame:
    """Finish time minus publish time for every delivery of a record with a valid envelope.

    Retries and repeated delivery rows each give a row; latency can be negative when the
    consumer's clock is behind the producer's.
    """
    valid = decoded.where(F.col("error").isNull()).select("record_id", "streamed_ms")
    return deliveries.join(valid, "record_id", "inner").select(
        "record_id", "batch_ms", "streamed_ms", "finished_ms",
        (F.col("finished_ms") - F.col("streamed_ms")).alias("latency_ms"))


def position_latency(deliveries: DataFrame, positions: DataFrame) -> DataFrame:
    """Delivery latency rows of position records, with the aircraft id."""
    pos = positions.select("record_id", "aircraft_id", "streamed_ms")
    return deliveries.join(pos, "record_id", "inner").select(
        "record_id", "aircraft_id", "batch_ms", "streamed_ms", "finished_ms",
        (F.col("finished_ms") - F.col("streamed_ms")).alias("latency_ms"))


def trajectory_latency(latencies: DataFrame) -> DataFrame:
    """Mean latency of each aircraft's delivery rows per micro-batch, truncated toward zero, kept if above 0."""
    mean = F.expr("sum(latency_ms) div count(1)")
    return (latencies.groupBy("batch_ms", "aircraft_id").agg(mean.alias("latency_ms"))
            .where(F.col("latency_ms") > 0))


def batch_throughput(deliveries: DataFrame, positions: DataFrame, interval_ms: float = DEFAULT_INTERVAL_MS) -> DataFrame:
    """Deliveries of position records per micro-batch and per second of batch interval."""
    rows = deliveries.join(positions.select("record_id"), "record_id", "left_semi")
    return (rows.groupBy("batch_ms").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("per_second", F.col("n") * F.lit(1000.0) / F.lit(float(interval_ms))))


def feed_latency_summary(latencies: DataFrame, interval_ms: float = DEFAULT_INTERVAL_MS) -> DataFrame:
    """One row: number of deliveries, mean and maximum latency, first and last batch, records per second."""
    out = latencies.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        F.min("batch_ms").alias("first_batch_ms"),
        F.max("batch_ms").alias("last_batch_ms"),
    )
    span = F.col("last_batch_ms") - F.col("first_batch_ms") + F.lit(float(interval_ms))
    return out.withColumn("per_second", F.col("n_records") * F.lit(1000.0) / span)


def delivered_batches(feed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Feed records with the first and last batch that processed them; null for lost records.

    Two equal batches mean a single one, however often its delivery row is repeated, so
    deliveries shrink to one row per record before the join.
    """
    batches = deliveries.groupBy("record_id").agg(F.min("batch_ms").alias("first_batch"),
                                                  F.max("batch_ms").alias("last_batch"))
    return feed.join(batches, "record_id", "left")


def delivery_audit(delivered: DataFrame) -> DataFrame:
    """Records lost, processed once and processed repeatedly per UTC hour and feed partition."""
    first, last = F.col("first_batch"), F.col("last_batch")
    return (delivered.groupBy(F.date_trunc("hour", "received_ts").alias("hour"), "feed_partition")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_if(first.isNull()).alias("n_lost"),
                 F.count_if(first == last).alias("n_once"), F.count_if(first < last).alias("n_repeated")))
