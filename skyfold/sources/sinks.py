"""Result sinks for streams, and writing and reading their partitions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def write_results(df: DataFrame, fmt: str = "parquet", mode: str = "append", checkpoint: str | None = None,
                  path: str | None = None, table: str | None = None,
                  callback: Callable[[DataFrame, int], None] | None = None,
                  trigger: dict | None = None, options: dict[str, str] | None = None) -> StreamingQuery:
    """Start a streaming query that sends ``df`` to the console, files, a table or a callback.

    ``fmt`` is any streaming sink format (``console``, ``parquet``, ``json``, ``kafka``...);
    ``callback`` (``foreachBatch``) takes precedence, then ``table``, then ``path``.  The
    checkpoint makes the output exactly-once for file sinks and replay-safe for callbacks.
    """
    writer = df.writeStream.outputMode(mode).options(**(options or {}))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if callback is not None:
        return writer.foreachBatch(callback).start()
    writer = writer.format(fmt)
    if table is not None:
        return writer.toTable(table)
    return writer.start(path) if path else writer.start()


def replace_partitions(rows: DataFrame, columns: str | list[str], path: str) -> None:
    """Write ``rows`` partitioned by ``columns``, replacing only the partitions they fall into.

    The mode is set on the write itself, so other partitions stay whatever the session's setting.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(columns).parquet(path))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` written to ``path``; no rows where a job had nothing to write."""
    empty = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path).select(*empty.columns)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty
