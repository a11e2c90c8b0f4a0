"""Inputs at the edges: very long polygons, trailing line breaks, other time zones, empty feeds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skyfold.operators import ingest, sectors
from skyfold.plans import prices as price_jobs
from skyfold.plans import sectors as sector_jobs
from skyfold.plans.trajectory import run_trajectory_statistics, write_message_table
from skyfold.sources import folders, sinks
from skyfold.sources.batches import SNAPSHOT_EVERY
from skyfold.sources.sinks import replace_partitions
from skyfold.streaming import jobs


def catalogue(spark, *boundaries):
    lines = [(i, f"name{i};region;1;type;block;0;100;{b}") for i, b in enumerate(boundaries)]
    return spark.createDataFrame(lines, "line_no bigint, line string")


def test_polygon_with_very_many_vertices(spark):
    ring = ", ".join(f"{i % 180} {i % 90}.5" for i in range(50_000))
    whole, cut = f"POLYGON (({ring}, 0 0.5))", f"POLYGON (({ring}, 0"
    rows = ingest.load_sectors(catalogue(spark, whole, cut)).orderBy("sector_ord").select(
        "error", F.size(F.get("rings", 0)).alias("n")).collect()
    assert (rows[0].error, rows[0].n) == (None, 50_001)
    assert rows[1].error == "bad_sector"


def test_malformed_points_are_rejected(spark):
    bad = ["POLYGON ((0 0, 1 x, 1 1, 0 0))", "POLYGON ((0 0, 1 0 5, 1 1, 0 0))", "POLYGON ((0 0,, 1 1, 0 1, 0 0))",
           "POLYGON ((0 0, (1 0), 1 1, 0 0))", "POLYGON EMPTY"]
    good = "polygon(( 0 0 ,1 0,\t1 1e0, 0 0 ) , (0 0, 1 0, 1 1, 0 0))"
    rows = ingest.load_sectors(catalogue(spark, good, *bad)).orderBy("sector_ord").collect()
    assert [r.error for r in rows] == [None] + ["bad_sector"] * len(bad)


def test_numbers_do_not_end_in_a_line_break(spark):
    ticks = spark.createDataFrame([(1, "A,5"), (2, "A,5\n")], "tick_id bigint, value string")
    assert [r.error is None for r in ingest.ingest_ticks(ticks).orderBy("seq").collect()] == [True, False]


def test_creation_time_is_utc_in_any_session(spark):
    line = "MSG,3,1,1,ABC,1,2026/03/02,12:00:00.000,2026/03/02,12:00:00.000,,1000,,,1.0,2.0,,,,,,0"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = ingest.with_adsb_fields(spark.createDataFrame([(line,)], "payload string")).select(
            F.unix_millis("_created_ts").alias("ms")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.ms == 1772452800000


def test_empty_feed_gives_empty_statistics(spark, scratch):
    feed = os.path.join(scratch, "feed")
    spark.createDataFrame([], "record_id bigint, feed_partition int, received_ts timestamp, value string").write.parquet(feed)
    out = run_trajectory_statistics(spark, feed, os.path.join(scratch, "out"))
    assert os.path.exists(out["statistics"])


def test_partitions_survive_in_a_session_with_static_overwrite(spark, scratch):
    path, before = os.path.join(scratch, "table"), spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    try:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        for batch in (0, 1, 1):
            replace_partitions(spark.range(3).withColumn("batch", F.lit(batch)), "batch", path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert spark.read.parquet(path).count() == 6


def test_latest_prices_after_a_new_checkpoint(spark, scratch):
    source, table = os.path.join(scratch, "ticks"), os.path.join(scratch, "table")
    schema = "tick_id bigint, received_ts timestamp, value string"

    def arrive(*rows):
        spark.createDataFrame([(i, None, v) for i, v in rows], schema).coalesce(1).write.mode("append").parquet(source)

    def run(checkpoint):
        ticks = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        jobs.latest_prices_upsert(ticks, table, os.path.join(scratch, checkpoint)).awaitTermination()

    arrive((1, "A,1"), (2, "B,5"))
    run("first")
    arrive((3, "A,2"))
    run("first")
    arrive((4, "A,3"))
    run("second")
    rows = {r.stock: (r.seq, r.price, r.n_ticks) for r in jobs.latest_prices(table).read(spark).collect()}
    assert rows == {"A": (4, 3.0, 3), "B": (2, 5.0, 1)}


def test_batches_add_up_whatever_is_repeated(spark, scratch):
    table = jobs.word_totals(os.path.join(scratch, "table"))
    one = lambda word, n=1: spark.createDataFrame([(word, n)], "word string, n bigint")
    for number in range(2 * SNAPSHOT_EVERY + 3):
        table.add(one("a", 100), number)  # a first attempt
        table.add(one("a").union(one(f"w{number}")), number)
        os.makedirs(os.path.join(table.path, "batches", str(number + 1)))  # the next one, cut short
    totals = {r.word: r.n for r in table.read(spark).collect()}
    assert totals == {"a": 2 * SNAPSHOT_EVERY + 3} | {f"w{i}": 1 for i in range(2 * SNAPSHOT_EVERY + 3)}
    assert {r.word: r.n for r in table.read(spark, before=20).collect()}["a"] == 20
    plan = table.read(spark).inputFiles()
    assert len({os.path.dirname(f) for f in plan}) == 4  # one snapshot and three batches


def test_a_visit_of_one_moment_counts(spark):
    visits = spark.sql("""select 'a' aircraft_id, 's' name, 'b' airblock, timestamp'2026-03-02 00:00:00' entered_ts,
                          cast(null as timestamp) left_ts, timestamp'2026-03-02 00:00:00' last_ts""")
    assert sectors.sector_occupancy_peaks(visits).first().peak_aircraft == 1


def test_one_archive_folder_per_batch(spark, scratch):
    source, archive = os.path.join(scratch, "lines"), os.path.join(scratch, "archive")
    schema = "line_id bigint, batch_ts timestamp, channel string, value string"
    for file in ("(1, timestamp'2026-03-02', 'a', 'x y'), (2, timestamp'2026-03-03', 'a', 'x')", "(3, timestamp'2026-03-03', 'a', 'x')"):
        spark.sql(f"select * from values {file} as t(line_id, batch_ts, channel, value)").select(
            F.col("line_id").cast("bigint"), "batch_ts", "channel", "value").coalesce(1).write.mode("append").parquet(source)
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    jobs.archived_word_count(lines, archive, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert len([d for d in os.listdir(archive) if d.startswith("batch=")]) == 2
    totals = jobs.read_count_archive(spark, archive).groupBy("word").agg(F.sum("count").alias("n")).collect()
    assert {r.word: r.n for r in totals} == {"x": 3, "y": 1}


def test_files_of_an_archive_follow_its_batches_once(spark, scratch):
    """Lines are kept by day: only the counts have a folder for each batch, with a single file."""
    source, archive = os.path.join(scratch, "lines"), os.path.join(scratch, "archive")
    lines = spark.range(300).selectExpr("id line_id", "timestamp_seconds(1772409600 + 600 * (id % 150)) batch_ts", "'a' channel", "'x y' value")
    lines.repartition(3).write.parquet(source)
    jobs.archived_word_count(spark.readStream.schema(lines.schema).parquet(source), archive, os.path.join(scratch, "checkpoint")).awaitTermination()
    assert len([d for d in os.listdir(f"{archive}/_lines") if "=" in d]) == 2
    batches = [d for d in os.listdir(archive) if d.startswith("batch=")]
    assert len(batches) == 150 and all(len(os.listdir(f"{archive}/{d}")) == 1 for d in batches)
    assert {(r.word, r["count"]) for r in jobs.read_count_archive(spark, archive).collect()} == {("x", 2), ("y", 2)}


@pytest.mark.parametrize("mounted", [True, False])
def test_folders_are_replaced_one_by_one(spark, scratch, monkeypatch, mounted):
    if not mounted:
        monkeypatch.setattr(folders, "mounted_path", lambda spark, path: None)
    path = os.path.join(scratch, "folders")
    assert folders.read_folders(spark, "k", path, "word string, n bigint").collect() == []
    many = spark.range(25_000).selectExpr("id % 2 k", "concat('w', id) word", "id n")  # a folder takes several Arrow batches
    folders.replace_folders(many, "k", path)
    folders.replace_folders(spark.sql("select * from values (1L, 'a', 5L), (-7L, null, 6L) as t(k, word, n)"), "k", path)
    os.makedirs(f"{path}/_k=3")
    with open(f"{path}/k=1/_unfinished", "w") as file:
        file.write("cut short")
    rows = folders.read_folders(spark, "k", path, "word string, n bigint")
    assert rows.where("k = 0").count() == 12_500
    assert {tuple(r) for r in rows.where("k != 0").collect()} == {(1, "a", 5), (-7, None, 6)}


def test_a_batch_sent_again_in_other_cuts_changes_no_total(spark, scratch):
    source, archive = os.path.join(scratch, "lines"), os.path.join(scratch, "archive")
    schema = "line_id bigint, batch_ts timestamp, channel string, value string"
    for row in ("1L, 'x y'", "2L, 'x'", "3L, 'z'"):
        spark.sql(f"select col1 line_id, timestamp'2026-03-02' batch_ts, 'a' channel, col2 value from values ({row})").coalesce(1).write.mode("append").parquet(source)
    for checkpoint, files in (("first", 3), ("second", 1), ("third", 2)):
        lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(source)
        jobs.archived_word_count(lines, archive, os.path.join(scratch, checkpoint)).awaitTermination()
        totals = jobs.read_count_archive(spark, archive).groupBy("word").agg(F.sum("count").alias("n")).collect()
        assert {r.word: r.n for r in totals} == {"x": 2, "y": 1, "z": 1}


def test_tables_keep_rejected_rows_with_their_text(spark, scratch):
    # All lines are made up.
    sector = "S;r;1;T;B;0;100;POLYGON((0 0,1 0,1 1,0 0))"
    lines = spark.createDataFrame([(0, "name;header"), (1, sector), (2, sector.replace("POLYGON", "MULTIPOLYGON"))], "line_no bigint, line string")
    sector_jobs.write_sector_table(lines, f"{scratch}/sectors")
    assert [(r.sector_ord, r.name) for r in spark.read.parquet(f"{scratch}/sectors/status=ok").collect()] == [(1, "S")]
    rejected = spark.read.parquet(f"{scratch}/sectors/status=bad_sector").orderBy("sector_ord").collect()
    assert [(r.sector_ord, r.line) for r in rejected] == [(0, "name;header"), (2, sector.replace("POLYGON", "MULTIPOLYGON"))]

    ticks = spark.createDataFrame([(1, None, "A,1"), (2, None, "A;1")], "tick_id bigint, received_ts timestamp, value string")
    price_jobs.write_tick_table(ticks, f"{scratch}/ticks")
    assert [(r.seq, r.value) for r in spark.read.parquet(f"{scratch}/ticks/status=bad_tick").collect()] == [(2, "A;1")]

    feed = spark.createDataFrame([(1, "MSG,3___5"), (2, "no envelope")], "record_id bigint, value string")
    write_message_table(feed, f"{scratch}/messages")
    quarantine = spark.read.parquet(f"{scratch}/messages").where("status != 'ok'").orderBy("record_id").collect()
    assert [(r.record_id, r.value, r.status) for r in quarantine] == [(1, "MSG,3___5", "bad_message"), (2, "no envelope", "bad_envelope")]
