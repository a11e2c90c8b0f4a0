"""Text log files and archives on a file system shared by the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of every text file: ``(file_name, line_no, value)``.

    Line terminators (``\\n``, ``\\r\\n`` or ``\\r``) are removed; text is otherwise kept
    byte for byte, empty lines included.  Files are read in parallel splits; line numbers
    are rebuilt from the order of rows inside each split plus the line counts of the
    file's earlier splits, so no file is ever read by a single task.
    """
    raw = (spark.read.text(paths)
           .select("value", F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_row")))
    split = Window.partitionBy("_path", "_block")
    local = raw.withColumn("_idx", F.col("_row") - F.min("_row").over(split))
    blocks = (local.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(
                  Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))))
    return (local.join(blocks.select("_path", "_block", "_before"), ["_path", "_block"])
            .select("file_name", (F.col("_before") + F.col("_idx") + 1).cast("int").alias("line_no"), "value"))


def archive_lines(archive: DataFrame, line_col: str = "line") -> DataFrame:
    """Archived log lines held as a table, with a trailing carriage return removed."""
    return archive.select("line_id", "file_name", "line_no",
                          F.regexp_replace(F.col(line_col), "\r$", "").alias("value"))


def publish_lines(lines: DataFrame, stamp_ms=None) -> DataFrame:
    """Stamp lines for the feed: ``value = payload || '___' || streamed_ms``.

    ``stamp_ms`` is the publisher's clock as a column (epoch milliseconds); by default the
    time of the run, which is the same for every line and so never decreases along the
    publishing order.
    """
    stamp = stamp_ms if stamp_ms is not None else F.unix_millis(F.current_timestamp())
    return lines.select("line_id", "file_name", "line_no", F.col("value").alias("payload"),
                        stamp.alias("streamed_ms")) \
        .withColumn("value", F.concat(F.col("payload"), F.lit("___"), F.col("streamed_ms").cast("string")))


def write_published(stamped: DataFrame, out: str, fmt: str = "text", topic: str | None = None,
                    options: dict[str, str] | None = None) -> None:
    """Write stamped values in file and line order, to text files or to a Kafka topic.

    Records of a topic are keyed by aircraft, so that each aircraft stays in order in one partition.
    """
    ordered = stamped.orderBy("file_name", "line_no")
    if fmt == "kafka":
        (ordered.select(F.get(F.split("payload", ","), F.lit(4)).alias("key"), "value").write.format("kafka")
         .options(**(options or {})).option("topic", topic).save())
    else:
        ordered.select("value").write.mode("errorifexists").text(out)
