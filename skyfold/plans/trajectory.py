"""Jobs over the ADS-B feed and archive: ingestion, trajectories and their statistics.

Each function takes a session and the folder holding the project tables and returns a
DataFrame; ``run_*`` functions are the complete batch jobs with input and output
locations, quarantine tables included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import feeds, ingest, tracks, traffic
from skyfold.operators import trajectories as traj
from skyfold.sources import files
from skyfold.sources.tables import read_table
from skyfold.session import run_dir

STATISTICS_COLUMNS = ["record_id", "aircraft_id", "msg_type", "created_ts", "lat", "lon", "altitude",
                      *traj.KINEMATIC_COLUMNS, *traj.STATISTIC_COLUMNS]
# Outcome partition of the typed message table; rows other than 'ok' form the quarantine.
STATUS_OK = "ok"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "adsb_feed")


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.feed_positions(feed(spark, tables_dir))


def message_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed parsed once and stored: typed messages and, under other values of ``status``, the quarantine."""
    path = write_message_table(feed(spark, tables_dir), os.path.join(run_dir(spark, "messages"), "rows"))
    return spark.read.schema(MESSAGE_TABLE).parquet(path)


def table_positions(messages: DataFrame) -> DataFrame:
    """The positions among stored messages."""
    return messages.where((F.col("status") == STATUS_OK) & F.col("msg_type").isin(*ingest.POSITION_TYPES)).drop("status", "value")


def stored_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions for jobs that read them more than once."""
    return table_positions(message_table(spark, tables_dir))


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived log lines, one row per line with file name and line number."""
    return files.archive_lines(read_table(spark, tables_dir, "adsb_archive"))


def decode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.decode_envelopes(feed(spark, tables_dir).select("record_id", "value"))


def ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed messages of all records with a valid envelope, read back from the table that keeps them with their quarantine."""
    messages = message_table(spark, tables_dir).where(F.col("status") != ingest.BAD_ENVELOPE)
    return messages.select("record_id", *ingest.MESSAGE_COLUMNS, "streamed_ms",
                           F.when(F.col("status") != STATUS_OK, F.col("status")).alias("error"))


def filter_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return positions(spark, tables_dir)


def ingest_rejects_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_rejects_summary(feed(spark, tables_dir))


def kinematics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traj.kinematics(stored_positions(spark, tables_dir)).select(
        "record_id", "aircraft_id", "created_ts", "lat", "lon", *traj.KINEMATIC_COLUMNS)


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions, distinct aircraft and speeds per UTC hour of the feed."""
    return traj.hourly_activity(traj.kinematics(stored_positions(spark, tables_dir)))


def redelivered_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft whose positions repeat an earlier fix, with the number of copies."""
    return traj.redelivered_positions(positions(spark, tables_dir))


def aircraft_state_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position with the call sign, speed, track, climb rate and squawk last reported."""
    return traffic.aircraft_state_vectors(feed(spark, tables_dir))


def aircraft_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aircraft's flights: positions between silences of more than half an hour."""
    return traffic.aircraft_flights(stored_positions(spark, tables_dir))


def cleaned_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position, judged as kept, blank, delivered again or impossible, with the speeds of the kept ones."""
    return tracks.cleaned_trajectories(stored_positions(spark, tables_dir))


def resampled_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every aircraft was at each full minute of its flights."""
    return tracks.resampled_trajectories(stored_positions(spark, tables_dir))


def aircraft_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of aircraft that came closer to each other than the separation minima."""
    return traffic.aircraft_encounters(positions(spark, tables_dir))


def step_distance_3d(spark: SparkSession, tables_dir: str, altitude_unit: str = "ft") -> DataFrame:
    return traj.step_distance_3d(stored_positions(spark, tables_dir), altitude_unit).select(
        "record_id", "aircraft_id", "created_ts", "distance_3d_m")


def running_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traj.trajectory_statistics(stored_positions(spark, tables_dir)).select(
        "record_id", "aircraft_id", *traj.STATISTIC_COLUMNS)


def assemble_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traj.assemble_trajectories(positions(spark, tables_dir))


def sort_trajectories(spark: SparkSession, tables_dir: str, ascending: bool = True) -> DataFrame:
    return traj.sort_trajectories(assemble_trajectories(spark, tables_dir), ascending).select(
        "aircraft_id", "positions")


def latest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traj.latest_positions(positions(spark, tables_dir))


def trajectory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traj.trajectory_summary(traj.kinematics(stored_positions(spark, tables_dir)))


def trajectory_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traj.trajectory_profile(stored_positions(spark, tables_dir))


def trajectory_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traj.trajectory_profile(stored_positions(spark, tables_dir), approximate=True)


def preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` positions with their speeds, by aircraft and time.

    Only the tracks of the first aircraft that hold ``n`` positions are measured.
    """
    found = stored_positions(spark, tables_dir)
    sizes = found.groupBy("aircraft_id").count().orderBy("aircraft_id").limit(n).collect()  # each has a position at least
    enough = next((i for i in range(len(sizes)) if sum(r["count"] for r in sizes[:i + 1]) >= n), len(sizes) - 1)
    first = found.where(F.col("aircraft_id") <= sizes[enough]["aircraft_id"]) if sizes else found
    return feeds.preview(traj.trajectory_statistics(first).select("record_id", "aircraft_id", "created_ts", "speed_kmh", "avg_speed"),
                         n, ("aircraft_id", "created_ts", "record_id"))


# ---------------------------------------------------------------- complete batch jobs

MESSAGE_TABLE = ("record_id bigint, msg_type string, aircraft_id string, created_ts timestamp, altitude double, "
                 "lat double, lon double, streamed_ms bigint, value string, status string")


def write_message_table(raw_feed: DataFrame, out: str) -> str:
    """Write every feed record once, typed, partitioned by ``status``.

    ``status = 'ok'`` rows are parsed messages; the other partitions (``bad_envelope``,
    ``bad_message``) are the quarantine, holding the original value and the reason.
    One pass over the raw feed serves both.
    """
    decoded = ingest.decode_envelopes(raw_feed.select("record_id", "value", F.col("value").alias("raw")))
    parsed = ingest.with_adsb_fields(decoded)
    ok = F.col("error").isNull() & F.col("_created_ts").isNotNull()
    status = F.when(F.col("error").isNotNull(), F.col("error")).when(ok, F.lit(STATUS_OK)) \
        .otherwise(F.lit(ingest.BAD_MESSAGE))
    flagged = parsed.select("*", ok.alias("_ok"), status.alias("status"))
    typed = flagged.select(
        "record_id", *[F.when(F.col("_ok"), F.col("_" + c)).alias(c) for c in ingest.MESSAGE_COLUMNS],
        "streamed_ms", F.when(~F.col("_ok"), F.col("raw")).alias("value"), "status")
    typed.write.mode("errorifexists").partitionBy("status").parquet(out)
    return out


def run_trajectory_statistics(spark: SparkSession, feed_path: str, output_dir: str) -> dict[str, str]:
    """Batch job: raw feed in; typed messages, quarantine and position statistics out.

    Writes ``messages/`` (partitioned by status; non-'ok' partitions are the quarantine)
    and ``statistics/`` under ``output_dir`` and returns their paths.
    """
    messages = write_message_table(spark.read.parquet(feed_path), os.path.join(output_dir, "messages"))
    typed = spark.read.schema(MESSAGE_TABLE).parquet(messages)
    pos = table_positions(typed)
    stats_path = os.path.join(output_dir, "statistics")
    traj.trajectory_statistics(pos).select(*STATISTICS_COLUMNS).write.mode("errorifexists").parquet(stats_path)
    return {"messages": messages, "statistics": stats_path}


def trajectory_statistics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position of the feed with kinematics and running trajectory statistics."""
    out = run_trajectory_statistics(spark, f"{tables_dir}/adsb_feed.parquet", run_dir(spark, "trajectory-stats"))
    return spark.read.parquet(out["statistics"])


ARCHIVE_COLUMNS = ["line_id", "file_name", "aircraft_id", "msg_type", "created_ts", "lat", "lon", "altitude",
                   *traj.KINEMATIC_COLUMNS, *traj.STATISTIC_COLUMNS]


def run_archive_statistics(spark: SparkSession, archive: DataFrame, output_dir: str) -> dict[str, str]:
    """Batch job: archived log lines in; typed lines with their quarantine, and statistics out.

    The lines are parsed once into ``messages/``, partitioned by ``status``: ``ok`` rows
    are parsed messages, the other partitions the quarantine (file name, line number,
    line and reason).  ``statistics/`` holds the position statistics.
    """
    lines = files.archive_lines(archive) if "line" in archive.columns else archive
    msgs = ingest.ingest_messages(lines, key_cols=("line_id", "file_name", "line_no"), keep_cols=("value",),
                                  payload_col="value")
    # The original line is kept only where it could not be parsed.
    staged = (msgs.withColumn("value", F.when(F.col("error").isNotNull(), F.col("value")))
              .withColumn("status", F.coalesce(F.col("error"), F.lit(STATUS_OK))))
    table = os.path.join(output_dir, "messages")
    staged.write.mode("errorifexists").partitionBy("status").parquet(table)
    typed = spark.read.schema(staged.schema).parquet(table).where(F.col("status") == STATUS_OK).drop("status")
    pos = ingest.filter_positions(typed).drop("value", "line_no").withColumnRenamed("line_id", "record_id")
    stats = traj.trajectory_statistics(pos).withColumnRenamed("record_id", "line_id")
    stats_path = os.path.join(output_dir, "statistics")
    stats.select(*ARCHIVE_COLUMNS).write.mode("errorifexists").parquet(stats_path)
    return {"messages": table, "statistics": stats_path}


def archive_trajectory_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trajectory statistics over the archived log files, ordered by (created_ts, line_id)."""
    out = run_archive_statistics(spark, read_table(spark, tables_dir, "adsb_archive"),
                                 run_dir(spark, "archive-stats"))
    return spark.read.parquet(out["statistics"])


def run_publish_archive(spark: SparkSession, archive: DataFrame, out: str, fmt: str = "text",
                        topic: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Backfill archived lines into the feed, in file and line order, and return the stamped rows."""
    stamped = files.publish_lines(files.archive_lines(archive)).checkpoint(eager=True)
    files.write_published(stamped, out, fmt, topic, options)
    return stamped


def publish_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    stamped = run_publish_archive(spark, read_table(spark, tables_dir, "adsb_archive"),
                                  os.path.join(run_dir(spark, "published"), "lines"))
    return stamped.select("line_id", "payload", "streamed_ms", "value")
