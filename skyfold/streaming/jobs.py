"""Structured Streaming jobs with checkpointed state.

Every job takes a streaming DataFrame of raw rows (from ``stream_lines``), an output
folder and a checkpoint folder, starts its queries and returns them.  File sinks are
exactly-once through the checkpoint; ``foreachBatch`` sinks write to a place named by the
batch, so a replayed micro-batch replaces itself.  Restarting with the same checkpoint resumes
where the last committed batch ended.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfold.operators import ingest, sectors, words
from skyfold.operators.prices import DEFAULT_THRESHOLD
from skyfold.session import ship_package
from skyfold.sources.batches import BatchTable
from skyfold.sources.folders import read_folders, replace_folders
from skyfold.sources.sinks import read_written, replace_partitions, write_results
from skyfold.sources.tables import stream_table
from skyfold.streaming.tracks import latest_rows, write_price_changes, write_sector_changes, write_trajectory_statistics

DAY_MS = 86_400_000
FEED_COLUMNS = ["record_id", "feed_partition", "value", "received_ts"]


def stream_lines(spark: SparkSession, source: str, name: str = "adsb_feed", fmt: str = "parquet",
                 starting: str = "earliest", max_per_trigger: int | None = None,
                 options: dict[str, str] | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Subscribe to a feed: a Kafka topic (``fmt='kafka'``) or a folder of table files.

    Kafka records map to ``feed_partition = partition``, ``value`` as a string and
    ``received_ts = timestamp``.  Offsets repeat in every partition, so ``record_id`` is the
    offset followed by 16 bits for the partition.  ``starting`` is ``earliest`` or ``latest``.
    For files, ``latest`` delivers those that arrive after the first start: the list of files
    present then is saved in ``checkpoint_dir``, and found there after a restart.
    """
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**(options or {})).option("startingOffsets", starting)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return kafka_records(reader.load())
    feed = stream_table(spark, source, name, max_per_trigger, fmt)
    if starting == "earliest":
        return feed
    if starting != "latest" or not checkpoint_dir:
        raise ValueError("start from 'earliest', or from 'latest' with a checkpoint_dir")
    saved = os.path.join(checkpoint_dir, "files-before-start")
    before = read_written(spark, saved, "path string")
    if before.isEmpty():
        # The first row keeps the list from being empty where no file was there.
        present = ["", *(path for path, *_ in files_of(spark, source))]
        spark.createDataFrame([(path,) for path in present], "path string").coalesce(1).write.mode("overwrite").parquet(saved)
        before = read_written(spark, saved, "path string")
    arrived = F.url_decode(F.regexp_replace("_metadata.file_path", r"^file:/+", "/"))
    return feed.select("*", arrived.alias("path")).join(before, "path", "left_anti").drop("path")


def kafka_records(records: DataFrame) -> DataFrame:
    """Feed records from the columns of a Kafka source."""
    return records.select(F.shiftleft("offset", 16).bitwiseOR(F.col("partition").cast("bigint")).alias("record_id"),
                          F.col("partition").alias("feed_partition"), F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("received_ts"))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries started with an ``availableNow`` trigger and surface their errors."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def _quarantine(feed: DataFrame, out: str, ckpt: str, trigger: dict | None) -> StreamingQuery:
    rejects = ingest.classify_feed(feed.select("record_id", "received_ts", "value", F.col("value").alias("raw")))
    bad = rejects.where(F.col("error").isin(ingest.BAD_ENVELOPE, ingest.BAD_MESSAGE)).select(
        "record_id", "received_ts", F.col("raw").alias("value"), "error")
    return write_results(bad, "parquet", "append", ckpt, path=out, trigger=trigger)


def trajectory_statistics_stream(feed: DataFrame, output_dir: str, checkpoint_dir: str,
                                 trigger: dict | None = None) -> list[StreamingQuery]:
    """Per-position kinematics and running statistics, carried on from batch to batch.

    Writes ``statistics/`` (one row per position, late rows flagged with null statistics)
    and ``quarantine/`` (rejected records with their reason).
    """
    pos = ingest.feed_positions(feed).select("record_id", "aircraft_id", "msg_type", "created_ts", "lat", "lon", "altitude")

    def measure(batch: DataFrame, batch_id: int) -> None:
        write_trajectory_statistics(batch, batch_id, os.path.join(output_dir, "statistics"),
                                    os.path.join(checkpoint_dir, "latest-positions"))

    return [
        write_results(pos, checkpoint=os.path.join(checkpoint_dir, "statistics"), callback=measure, trigger=trigger),
        _quarantine(feed, os.path.join(output_dir, "quarantine"), os.path.join(checkpoint_dir, "quarantine"), trigger),
    ]


def sector_change_stream(feed: DataFrame, catalogue: DataFrame, output_dir: str, checkpoint_dir: str,
                         trigger: dict | None = None) -> list[StreamingQuery]:
    """Sector changes of every aircraft; the catalogue is a static cell index.

    Writes ``changes/`` (one alert row per change of non-late positions) and ``quarantine/``.
    """
    index = sectors.persisted_cell_index(ingest.load_sectors(catalogue))
    pos = ingest.feed_positions(feed).select("record_id", "aircraft_id", "created_ts", "lat", "lon")

    def change(batch: DataFrame, batch_id: int) -> None:
        write_sector_changes(sectors.assign_sectors(batch, index=index), batch_id, os.path.join(output_dir, "changes"),
                             os.path.join(checkpoint_dir, "latest-positions"))

    return [
        write_results(pos, checkpoint=os.path.join(checkpoint_dir, "changes"), callback=change, trigger=trigger),
        _quarantine(feed, os.path.join(output_dir, "quarantine"), os.path.join(checkpoint_dir, "quarantine"), trigger),
    ]


def files_of(spark: SparkSession, path: str) -> tuple:
    """Path, size and modification time of every file under ``path``, a file, folder or glob on any Hadoop file system."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(sc._jsc.hadoopConfiguration())
    seen = []
    for root in system.globStatus(target) or []:
        files = system.listFiles(root.getPath(), True)
        while files.hasNext():
            status = files.next()
            name = re.sub("^file:/+", "/", status.getPath().toString())
            seen.append((name, status.getLen(), status.getModificationTime()))
    return tuple(sorted(seen))


def sector_refresh_stream(spark: SparkSession, feed: DataFrame, catalogue_path: str, output_dir: str,
                          checkpoint_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Assign sectors with a catalogue that may change while the stream runs, then detect changes.

    Each micro-batch checks the catalogue's modification time and rebuilds the cell index
    when it changed; it writes its positions with their sectors to ``assigned/`` and the
    changes among them to ``changes/``.
    """
    cache: dict[str, object] = {}
    assigned_dir = os.path.join(output_dir, "assigned")

    def stamp() -> tuple:
        return files_of(spark, catalogue_path)

    def assign(batch: DataFrame, batch_id: int) -> None:
        mark = stamp()
        if cache.get("mark") != mark:
            cache["index"] = sectors.persisted_cell_index(ingest.load_sectors(spark.read.parquet(catalogue_path)))
            cache["mark"] = mark
        out = sectors.assign_sectors(batch, index=cache["index"]).withColumn("batch_id", F.lit(batch_id))
        replace_partitions(out, "batch_id", assigned_dir)
        written = spark.read.schema(out.schema).parquet(assigned_dir).where(F.col("batch_id") == batch_id)
        write_sector_changes(written, batch_id, os.path.join(output_dir, "changes"),
                             os.path.join(checkpoint_dir, "latest-positions"))

    pos = ingest.feed_positions(feed).select("record_id", "aircraft_id", "created_ts", "lat", "lon")
    first = write_results(pos, checkpoint=os.path.join(checkpoint_dir, "assign"), callback=assign, trigger=trigger)
    return [first]


def price_change_stream(ticks: DataFrame, output_dir: str, checkpoint_dir: str,
                        threshold: float = DEFAULT_THRESHOLD, trigger: dict | None = None) -> list[StreamingQuery]:
    """Price jumps in ``changes/``, with each stock's last price carried on; rejected lines in ``rejected/``."""
    parsed = ingest.ingest_ticks(ticks, keep=("value",))
    valid = parsed.where(F.col("error").isNull()).select("seq", "stock", "price")
    bad = parsed.where(F.col("error").isNotNull()).select("seq", "value", "error")

    def change(batch: DataFrame, batch_id: int) -> None:
        write_price_changes(batch, batch_id, os.path.join(output_dir, "changes"), os.path.join(checkpoint_dir, "latest-prices"), threshold)

    return [
        write_results(valid, checkpoint=os.path.join(checkpoint_dir, "changes"), callback=change, trigger=trigger),
        write_results(bad, "parquet", "append", os.path.join(checkpoint_dir, "rejected"),
                      path=os.path.join(output_dir, "rejected"), trigger=trigger),
    ]


RUNNING_OUTPUT = "line_id bigint, pos int, word string, count bigint"


def word_totals(path: str) -> BatchTable:
    """Occurrences of each word, added up over the batches."""
    return BatchTable(path, "word string, n bigint", lambda rows: rows.groupBy("word").agg(F.sum("n").alias("n")))


def running_word_count_stream(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """The running count of each normalised word at every occurrence.

    Each micro-batch is counted by the segmented scan, so a frequent word is spread over many
    tasks, and shifted by the totals of the batches before it.  ``counts/`` holds the
    occurrences by batch id, ``totals/`` what each batch adds to the words' totals.
    """
    spark = lines.sparkSession
    totals = word_totals(os.path.join(output_dir, "totals"))

    def count(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        before = totals.read(spark, before=batch_id).withColumnRenamed("n", "before")
        shifted = words.running_word_count(batch).join(before, "word", "left").select(
            "line_id", "pos", "word", (F.col("count") + F.coalesce("before", F.lit(0))).alias("count"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        replace_partitions(shifted, "batch_id", os.path.join(output_dir, "counts"))
        totals.add(batch.select("word", F.lit(1).cast("bigint").alias("n")), batch_id)
        batch.unpersist()

    tokens = words.normalize_words(lines, keep=("line_id",))
    return write_results(tokens, checkpoint=checkpoint_dir, callback=count, trigger=trigger)


def cumulative_counts(path: str) -> BatchTable:
    """The latest total of each word; totals only grow."""
    return BatchTable(path, "word string, count bigint", lambda rows: rows.groupBy("word").agg(F.max("count").alias("count")))


def _collect_batches(rows: DataFrame, table: BatchTable, checkpoint_dir: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    first = table.first_number(rows.sparkSession, checkpoint_dir)
    return write_results(rows, mode=mode, checkpoint=checkpoint_dir, trigger=trigger,
                         callback=lambda batch, batch_id: table.add(batch, first + batch_id))


def stateful_word_count(lines: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Cumulative raw-word counts in Spark's checkpointed aggregation state.

    Each micro-batch adds the words whose totals changed to the table of ``cumulative_counts``,
    which always gives every word's total.
    """
    totals = words.word_count(words.split_words(lines, keep=()))
    return _collect_batches(totals, cumulative_counts(table_dir), checkpoint_dir, trigger, "update")


def _per_batch_counts(tokens: DataFrame, out: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    def save(batch: DataFrame, batch_id: int) -> None:
        counts = words.batch_word_count(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        replace_partitions(counts, "batch_id", out)

    return write_results(tokens, checkpoint=checkpoint_dir, callback=save, trigger=trigger)


def network_word_count(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Raw-word counts of each micro-batch, restarting with every batch, saved per batch id."""
    return _per_batch_counts(words.split_words(lines), output_dir, checkpoint_dir, trigger)


def merged_receivers_word_count(receiver_a: DataFrame, receiver_b: DataFrame, output_dir: str,
                                checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-batch raw-word counts over two receivers merged without removing duplicates."""
    merged = receiver_a.unionByName(receiver_b)
    return _per_batch_counts(words.split_words(merged), output_dir, checkpoint_dir, trigger)


def archived_word_count(lines: DataFrame, archive_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Archive the raw-word counts of each non-empty batch in its own ``batch=<epoch ms>`` folder.

    A batch of lines owns its folder, whatever micro-batches bring it: its lines are kept once
    under ``_lines``, by day, which readers of the archive skip, and the folder is counted anew from
    all of them when more arrive.  Lines sent again, also through a new checkpoint, change no total.
    """
    spark, lines_dir = lines.sparkSession, os.path.join(archive_dir, "_lines")
    ship_package(spark)
    kept = lines.select("line_id", "batch_ts", "value", F.unix_millis("batch_ts").alias("batch"),
                        F.floor(F.unix_millis("batch_ts") / DAY_MS).alias("day"))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if not batch.isEmpty():
            batch.write.mode("append").partitionBy("day").parquet(lines_dir)
            touched = F.broadcast(batch.select("day", "batch").distinct())  # a row for each batch that arrived just now
            whole = spark.read.schema(batch.schema).parquet(lines_dir).join(touched, ["day", "batch"]).dropDuplicates(["batch", "line_id"])
            counts = words.batch_word_count(words.split_words(whole)).select(F.unix_millis("batch_ts").alias("batch"), "word", "count")
            replace_folders(counts, "batch", archive_dir)
        batch.unpersist()

    return write_results(kept, checkpoint=checkpoint_dir, callback=save, trigger=trigger)


def read_count_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every committed file of a count archive, without hidden and ``_`` paths."""
    ship_package(spark)
    return read_folders(spark, "batch", archive_dir, "word string, count bigint")


def window_counts(path: str) -> BatchTable:
    """Rows per window; a window that was published more than once has its greatest count."""
    return BatchTable(path, "window_start timestamp, n bigint", lambda rows: rows.groupBy("window_start").agg(F.max("n").alias("n")))


def _windowed_counts(counts: DataFrame, mode: str, table_dir: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    rows = counts.select(F.col("window.start").alias("window_start"), F.col("count").alias("n"))
    return _collect_batches(rows, window_counts(table_dir), checkpoint_dir, trigger, mode)


def feed_throughput_windows(feed: DataFrame, table_dir: str, checkpoint_dir: str, size: str = "60 seconds",
                            delay: str = "1 second", trigger: dict | None = None) -> StreamingQuery:
    """Valid records per tumbling window of publish time, with a watermark of ``delay``.

    A window is published once, when the watermark has passed it; its state is then released
    and rows that arrive later are dropped.  ``publish_open_windows`` adds the last windows
    when a feed has ended.
    """
    decoded = ingest.decode_envelopes(feed.select("record_id", "value")).where(F.col("error").isNull())
    counts = (decoded.select(F.timestamp_millis("streamed_ms").alias("streamed_ts"))
              .withWatermark("streamed_ts", delay).groupBy(F.window("streamed_ts", size)).count())
    return _windowed_counts(counts, "append", table_dir, checkpoint_dir, trigger)


def publish_open_windows(spark: SparkSession, table_dir: str, checkpoint_dir: str) -> None:
    """Publish the windows that a stopped ``feed_throughput_windows`` query still holds in its state.

    For a feed that has ended: no later row will move the watermark past them.  Should the feed go
    on after all, its next batch takes their place, and they are published again when complete.
    """
    state = spark.read.format("statestore").load(checkpoint_dir)
    table = window_counts(table_dir)
    last = table.last_batch(spark)
    table.add(state.select(F.col("key.window.start").alias("window_start"), F.col("value.count").alias("n")), 0 if last is None else last + 1)


def token_throughput_windows(lines: DataFrame, table_dir: str, checkpoint_dir: str, size: str = "60 seconds",
                             trigger: dict | None = None) -> StreamingQuery:
    """Normalised tokens per tumbling window of arrival time (``batch_ts``)."""
    tokens = words.normalize_words(lines, keep=("batch_ts",))
    return _windowed_counts(tokens.groupBy(F.window("batch_ts", size)).count(), "update", table_dir, checkpoint_dir, trigger)


POSITION = "created_ts:timestamp,record_id:bigint,lat:double,lon:double,altitude:double,updated_batch_ms:bigint"


def current_positions(path: str) -> BatchTable:
    """Each aircraft's newest position, in ``latest``."""
    return latest_rows(path, "aircraft_id", POSITION)


def current_positions_upsert(feed: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each aircraft's newest position in the table of ``current_positions``.

    A key is replaced only by a greater ``(created_ts, record_id)``, so late positions never
    overwrite newer ones; ``updated_batch_ms`` is the broker time of the winning record.
    """
    decoded = ingest.decode_envelopes(feed.select("record_id", "value", F.unix_millis("received_ts").alias("updated_batch_ms")))
    pos = ingest.filter_positions(ingest.ingest_messages(decoded, keep_cols=("streamed_ms", "updated_batch_ms")))
    latest = F.struct(*(f.split(":")[0] for f in POSITION.split(","))).alias("latest")
    return _collect_batches(pos.select("aircraft_id", latest), current_positions(table_dir), checkpoint_dir, trigger)


def latest_prices(path: str) -> BatchTable:
    """Each stock's last valid tick and its number of valid ticks."""
    def reduce(rows: DataFrame) -> DataFrame:
        last = rows.groupBy("stock").agg(F.max(F.struct("seq", "price")).alias("last"), F.sum("n_ticks").alias("n_ticks"))
        return last.select("stock", "last.seq", "last.price", "n_ticks")

    return BatchTable(path, "stock string, seq bigint, price double, n_ticks bigint", reduce)


def latest_prices_upsert(ticks: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each stock's last valid tick and its number of valid ticks in the table of ``latest_prices``.

    Ticks arrive in order of ``seq``, so those up to a stock's ``seq`` before the batch are counted
    already: a run from a new checkpoint counts none twice.
    """
    valid = ingest.ingest_ticks(ticks).where(F.col("error").isNull()).select("seq", "stock", "price")
    table = latest_prices(table_dir)
    first = table.first_number(ticks.sparkSession, checkpoint_dir)

    def add(batch: DataFrame, batch_id: int) -> None:
        before = table.read(batch.sparkSession, before=first + batch_id).select("stock", F.col("seq").alias("counted"))
        new = batch.join(before, "stock", "left").where(F.col("counted").isNull() | (F.col("seq") > F.col("counted")))
        table.add(new.withColumn("n_ticks", F.lit(1).cast("bigint")), first + batch_id)

    return write_results(valid, checkpoint=checkpoint_dir, callback=add, trigger=trigger)
