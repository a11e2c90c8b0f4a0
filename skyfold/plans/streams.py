"""Streaming jobs run over the project tables read as streams.

Each function subscribes to a table as a file stream, runs the job until the available
input is consumed (``availableNow``), and returns the job's output table.  Checkpoints
and outputs live in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import ingest, words
from skyfold.session import run_dir
from skyfold.sources.sinks import read_written, write_results
from skyfold.sources.tables import read_table, table_path
from skyfold.streaming import jobs
from skyfold.streaming.tracks import CHANGES


def _source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return jobs.stream_lines(spark, table_path(tables_dir, name), name)


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_dir(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def stream_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stream-lines")
    jobs.await_all(write_results(_source(spark, tables_dir, "adsb_feed"), "parquet", "append", ckpt, path=out))
    return spark.read.parquet(out)


def write_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded feed records sent through the generic result sink to Parquet files."""
    out, ckpt = _dirs(spark, "results")
    decoded = ingest.decode_envelopes(_source(spark, tables_dir, "adsb_feed"))
    jobs.await_all(write_results(decoded, "parquet", "append", ckpt, path=out))
    return spark.read.parquet(out)


def trajectory_statistics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "trajectory-stream")
    jobs.await_all(*jobs.trajectory_statistics_stream(_source(spark, tables_dir, "adsb_feed"), out, ckpt))
    return spark.read.parquet(os.path.join(out, "statistics")).drop("batch_id")


def sector_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "sector-stream")
    catalogue = read_table(spark, tables_dir, "sector_catalogue")
    jobs.await_all(*jobs.sector_change_stream(_source(spark, tables_dir, "adsb_feed"), catalogue, out, ckpt))
    return read_written(spark, os.path.join(out, "changes"), CHANGES)


def stream_sector_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector changes computed with a catalogue re-read whenever it changes during the run."""
    out, ckpt = _dirs(spark, "sector-refresh")
    jobs.await_all(*jobs.sector_refresh_stream(spark, _source(spark, tables_dir, "adsb_feed"),
                                               table_path(tables_dir, "sector_catalogue"), out, ckpt))
    return read_written(spark, os.path.join(out, "changes"), CHANGES)


def price_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "price-stream")
    jobs.await_all(*jobs.price_change_stream(_source(spark, tables_dir, "price_ticks"), out, ckpt))
    return read_written(spark, os.path.join(out, "changes"), "seq bigint, stock string, price double, last_price double")


def latest_prices_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "latest-prices")
    jobs.await_all(jobs.latest_prices_upsert(_source(spark, tables_dir, "price_ticks"), out, ckpt))
    return jobs.latest_prices(out).read(spark)


def current_positions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "current-positions")
    jobs.await_all(jobs.current_positions_upsert(_source(spark, tables_dir, "adsb_feed"), out, ckpt))
    return jobs.current_positions(out).read(spark).select("aircraft_id", "latest.record_id", "latest.created_ts", "latest.lat", "latest.lon",
                                                          "latest.altitude", "latest.updated_batch_ms")


def feed_throughput_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "feed-windows")
    jobs.await_all(jobs.feed_throughput_windows(_source(spark, tables_dir, "adsb_feed"), out, ckpt))
    jobs.publish_open_windows(spark, out, ckpt)
    return jobs.window_counts(out).read(spark)


def token_throughput_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "token-windows")
    jobs.await_all(jobs.token_throughput_windows(_source(spark, tables_dir, "text_lines"), out, ckpt))
    return jobs.window_counts(out).read(spark)


def running_word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "running-words")
    jobs.await_all(jobs.running_word_count_stream(_source(spark, tables_dir, "text_lines"), out, ckpt))
    return read_written(spark, os.path.join(out, "counts"), jobs.RUNNING_OUTPUT)


def stateful_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "stateful-words")
    jobs.await_all(jobs.stateful_word_count(_source(spark, tables_dir, "text_lines"), out, ckpt))
    return jobs.cumulative_counts(out).read(spark)


def _batch_counts(spark: SparkSession, out: str) -> DataFrame:
    counts = read_written(spark, out, "batch_ts timestamp, word string, count bigint")
    return (counts.groupBy("batch_ts", "word")
            .agg(F.sum("count").cast("bigint").alias("count")))


def network_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "network-words")
    jobs.await_all(jobs.network_word_count(_source(spark, tables_dir, "text_lines"), out, ckpt))
    return _batch_counts(spark, out)


def merged_receivers_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "merged-words")
    a = _source(spark, tables_dir, "text_lines").where(F.col("channel") == "a")
    b = _source(spark, tables_dir, "text_lines").where(F.col("channel") == "b")
    jobs.await_all(jobs.merged_receivers_word_count(a, b, out, ckpt))
    return _batch_counts(spark, out)


def archived_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _dirs(spark, "archived-words")
    jobs.await_all(jobs.archived_word_count(_source(spark, tables_dir, "text_lines"), out, ckpt))
    return words.archive_totals(jobs.read_count_archive(spark, out))
