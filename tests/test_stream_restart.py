"""Streaming jobs stopped halfway and restarted from their checkpoint equal their SQL statement.

The table is cut into files by key range; the first half of the files is consumed one file
per micro-batch, the query stops, the rest of the files arrive, and a new query on the same
checkpoint finishes the input.  Nothing may be lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

import pytest
from pyspark.sql import functions as F

import support
from skyfold import schemas
from skyfold.operators import ingest, segments, words
from skyfold.plans import oracles
from skyfold.plans import sectors as sector_jobs
from skyfold.sources.sinks import write_results
from skyfold.sources.tables import read_table
from skyfold.streaming import jobs, tracks
from skyfold.streaming.live_catalogue import live_sector_changes

PARTS = 4


def _write_parts(spark, tables, name, order_col, folder, which):
    df = read_table(spark, tables, name)
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    width = (hi - lo) // PARTS + 1
    for i in which:
        part = df.where((F.col(order_col) >= lo + i * width) & (F.col(order_col) < lo + (i + 1) * width))
        part.coalesce(1).sortWithinPartitions(order_col).write.parquet(os.path.join(folder, f"part{i}"))


def _run_twice(spark, tables, name, order_col, scratch, start):
    src = os.path.join(scratch, "in")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    glob = os.path.join(src, "part*", "*.parquet")
    _write_parts(spark, tables, name, order_col, src, range(PARTS // 2))
    jobs.await_all(*start(jobs.stream_lines(spark, glob, name, max_per_trigger=1), out, ckpt))
    _write_parts(spark, tables, name, order_col, src, range(PARTS // 2, PARTS))
    jobs.await_all(*start(jobs.stream_lines(spark, glob, name, max_per_trigger=1), out, ckpt))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trajectory_statistics_restart(spark, scratch, scale):
    tables = support.data_dir(scale)
    out = _run_twice(spark, tables, "adsb_feed", "record_id", scratch,
                     lambda feed, o, c: jobs.trajectory_statistics_stream(feed, o, c))
    ok, msg = support.compare(spark.read.parquet(os.path.join(out, "statistics")).drop("batch_id"), support.duck(tables),
                              oracles.ORACLE_SQL["trajectory_statistics_stream"])
    assert ok, msg


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sector_change_restart(spark, scratch, scale):
    tables = support.data_dir(scale)
    catalogue = read_table(spark, tables, "sector_catalogue")
    out = _run_twice(spark, tables, "adsb_feed", "record_id", scratch,
                     lambda feed, o, c: jobs.sector_change_stream(feed, catalogue, o, c))
    ok, msg = support.compare(spark.read.parquet(os.path.join(out, "changes")).drop("batch_id"), support.duck(tables),
                              oracles.ORACLE_SQL["sector_change_stream"])
    assert ok, msg


def test_live_catalogue_restart_with_an_edition_added_between(spark, scratch):
    tables, editions = support.data_dir("sf0.001"), os.path.join(scratch, "editions")
    lines = read_table(spark, tables, "sector_catalogue")

    def publish(edition, valid_from):
        (lines.withColumn("edition", F.lit(edition)).withColumn("valid_from", F.to_timestamp(F.lit(valid_from)))
         .write.mode("append").parquet(editions))

    def start(feed, out, checkpoint):
        publish(*(2, "2026-03-05 00:00:00") if os.path.exists(editions) else (1, "2026-01-01 00:00:00"))
        return [live_sector_changes(spark, feed, editions, out, checkpoint)]

    changes = spark.read.parquet(_run_twice(spark, tables, "adsb_feed", "record_id", scratch, start))
    assert {r.edition for r in changes.select("edition").distinct().collect()} == {1, 2}
    # Both editions hold the same sectors, so taking up the second one changes no result.
    ok, msg = support.compare(changes.drop("batch_id", "edition"), support.duck(tables), oracles.ORACLE_SQL["sector_change_stream"])
    assert ok, msg


def test_price_change_restart(spark, scratch):
    tables = support.data_dir("odd")
    out = _run_twice(spark, tables, "price_ticks", "tick_id", scratch,
                     lambda ticks, o, c: jobs.price_change_stream(ticks, o, c))
    ok, msg = support.compare(spark.read.parquet(os.path.join(out, "changes")).drop("batch_id"), support.duck(tables),
                              oracles.ORACLE_SQL["price_change_stream"])
    assert ok, msg


def test_stateful_word_count_restart(spark, scratch):
    tables = support.data_dir("sf0.001")
    out = _run_twice(spark, tables, "text_lines", "line_id", scratch,
                     lambda lines, o, c: [jobs.stateful_word_count(lines, o, c)])
    ok, msg = support.compare(jobs.cumulative_counts(out).read(spark), support.duck(tables),
                              oracles.ORACLE_SQL["stateful_word_count"])
    assert ok, msg


def test_running_word_count_restart(spark, scratch):
    tables = support.data_dir("sf0.001")
    out = _run_twice(spark, tables, "text_lines", "line_id", scratch,
                     lambda lines, o, c: [jobs.running_word_count_stream(lines, o, c)])
    counts = spark.read.parquet(os.path.join(out, "counts"))
    assert counts.select("batch_id").distinct().count() == PARTS
    ok, msg = support.compare(counts.drop("batch_id"), support.duck(tables), oracles.ORACLE_SQL["running_word_count_stream"])
    assert ok, msg


COLLECTED = {
    "current_positions_upsert": ("adsb_feed", "record_id", jobs.current_positions_upsert,
                                 lambda spark, out: jobs.current_positions(out).read(spark).select("aircraft_id", "latest.*").select(
                                     "aircraft_id", "record_id", "created_ts", "lat", "lon", "altitude", "updated_batch_ms")),
    "latest_prices_upsert": ("price_ticks", "tick_id", jobs.latest_prices_upsert, lambda spark, out: jobs.latest_prices(out).read(spark)),
    "token_throughput_windows": ("text_lines", "line_id", jobs.token_throughput_windows, lambda spark, out: jobs.window_counts(out).read(spark)),
    "archived_word_count": ("text_lines", "line_id", jobs.archived_word_count,
                            lambda spark, out: words.archive_totals(jobs.read_count_archive(spark, out))),
    "network_word_count": ("text_lines", "line_id", jobs.network_word_count,
                           lambda spark, out: spark.read.parquet(out).groupBy("batch_ts", "word").agg(F.sum("count").alias("count"))),
}


@pytest.mark.parametrize("name", COLLECTED)
def test_collected_results_restart(spark, scratch, name):
    table, order, job, read = COLLECTED[name]
    tables = support.data_dir("sf0.001")
    out = _run_twice(spark, tables, table, order, scratch, lambda rows, o, c: [job(rows, o, c)])
    ok, msg = support.compare(read(spark, out), support.duck(tables), oracles.ORACLE_SQL[name])
    assert ok, msg


def test_feed_windows_restart(spark, scratch):
    """Windows published before the stop and after it add up to nearly all records; late ones may be dropped."""
    tables = support.data_dir("sf0.001")
    out = _run_twice(spark, tables, "adsb_feed", "record_id", scratch, lambda feed, o, c: [jobs.feed_throughput_windows(feed, o, c)])
    jobs.publish_open_windows(spark, out, os.path.join(scratch, "ckpt"))
    valid = ingest.decode_envelopes(read_table(spark, tables, "adsb_feed").select("record_id", "value")).where("error is null")
    every = {r.window_start: r.n for r in valid.groupBy(F.window(F.timestamp_millis("streamed_ms"), "60 seconds").start.alias("window_start"))
             .agg(F.count("*").alias("n")).collect()}
    got = {r.window_start: r.n for r in jobs.window_counts(out).read(spark).collect()}
    assert all(0 < n <= every[w] for w, n in got.items()) and sum(got.values()) > 0.9 * sum(every.values())


@pytest.mark.parametrize("job", ["trajectory_statistics_stream", "price_change_stream"])
def test_busy_keys_are_spread_over_segments(spark, scratch, monkeypatch, job):
    """With segments of 40 rows most aircraft and stocks are cut; results stay the same."""
    monkeypatch.setattr(tracks, "split_hot_keys", partial(segments.split_hot_keys, segment_rows=40))
    tables = support.data_dir("sf0.001")
    table, order, results = {"trajectory_statistics_stream": ("adsb_feed", "record_id", "statistics"),
                             "price_change_stream": ("price_ticks", "tick_id", "changes")}[job]
    out = _run_twice(spark, tables, table, order, scratch, lambda rows, o, c: getattr(jobs, job)(rows, o, c))
    ok, msg = support.compare(spark.read.parquet(os.path.join(out, results)).drop("batch_id"), support.duck(tables), oracles.ORACLE_SQL[job])
    assert ok, msg


def test_partitions_at_different_offsets_lose_no_change(spark, scratch):
    """A later batch may bring smaller record ids, from a partition with fewer records."""
    schema = "record_id bigint, aircraft_id string, created_ts timestamp, name string, airblock string, sector_key string"
    for batch, record_id in enumerate((1000, 500, 1500)):
        row = (record_id, "a", dt.datetime(2026, 3, 2, batch), f"s{batch}", "b", f"k{batch}")
        tracks.write_sector_changes(spark.createDataFrame([row], schema), batch, f"{scratch}/out", f"{scratch}/state")
    changes = spark.read.parquet(f"{scratch}/out").collect()
    assert {(r.record_id, r.from_name, r.to_name) for r in changes} == {(500, "s0", "s1"), (1500, "s1", "s2")}


def test_start_at_latest_delivers_only_later_files(spark, scratch):
    source, out, checkpoint = (os.path.join(scratch, name) for name in ("in put", "out", "ckpt"))

    def arrive(record_id):
        spark.createDataFrame([(record_id, 0, "x", None)], schemas.ADSB_FEED).coalesce(1).write.mode("append").parquet(source)

    def run():
        feed = jobs.stream_lines(spark, source, starting="latest", checkpoint_dir=checkpoint)
        write_results(feed, checkpoint=os.path.join(checkpoint, "out"), path=out).awaitTermination()
        return {r.record_id for r in spark.read.schema("record_id bigint").parquet(out).collect()}

    arrive(1)
    assert run() == set()
    arrive(2)
    assert run() == {2}
    arrive(3)
    assert run() == {2, 3}


def test_kafka_records_of_different_partitions_have_different_ids(spark):
    records = spark.createDataFrame([(5, p, bytearray(b"x"), None) for p in (0, 3)] + [(6, 0, None, None)],
                                    "offset bigint, partition int, value binary, timestamp timestamp")
    ids = [r.record_id for r in jobs.kafka_records(records).collect()]
    assert ids == sorted(set(ids))


def test_sector_refresh_picks_up_new_catalogue(spark, scratch):
    tables = support.data_dir("sf0.001")
    catalogue = read_table(spark, tables, "sector_catalogue")
    cat_dir = os.path.join(scratch, "catalogue")
    catalogue.limit(0).write.parquet(cat_dir)  # no sectors at first: every position is unknown
    src, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    glob = os.path.join(src, "part*", "*.parquet")

    def run():
        feed = jobs.stream_lines(spark, glob, "adsb_feed", max_per_trigger=1)
        jobs.await_all(*jobs.sector_refresh_stream(spark, feed, cat_dir, out, ckpt))

    _write_parts(spark, tables, "adsb_feed", "record_id", src, range(PARTS // 2))
    run()
    first = {r.record_id for r in spark.read.parquet(os.path.join(out, "assigned")).collect()}
    catalogue.write.mode("append").parquet(cat_dir)
    _write_parts(spark, tables, "adsb_feed", "record_id", src, range(PARTS // 2, PARTS))
    run()

    assigned = spark.read.parquet(os.path.join(out, "assigned")).toPandas().set_index("record_id")
    expected = sector_jobs.assign_sectors(spark, tables).toPandas().set_index("record_id")
    assert set(assigned.index) == set(expected.index)
    before = assigned.loc[sorted(first)]
    assert (before["name"] == "UNKNOWN_SECTOR").all()
    later = sorted(set(assigned.index) - first)
    assert later and (assigned.loc[later, "name"] == expected.loc[later, "name"]).all()
    assert (assigned.loc[later, "airblock"] == expected.loc[later, "airblock"]).all()
    changes = spark.read.parquet(os.path.join(out, "changes"))
    assert changes.count() > 0
