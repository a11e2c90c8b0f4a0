"""Tables that a stream adds to batch by batch, and that are reduced when they are read.

Each micro-batch writes what it found to a folder of its own, so a batch repeated after a failure
replaces itself and changes nothing.  Reading reduces the rows of all batches, for example to one
sum per word or to the latest row per aircraft.  Every ``SNAPSHOT_EVERY`` batches, what the table
held before is written as a snapshot, so a reader needs one snapshot and a few batches however
long the stream has run.  Folders below the newest snapshot are not read again and may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_EVERY = 16


def _folder(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


@dataclass(frozen=True)
class BatchTable:
    """``reduce`` turns rows of several batches into the table's rows, and must give the same when
    it is applied to some of them first."""

    path: str
    schema: str
    reduce: Callable[[DataFrame], DataFrame]

    def last_batch(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The number of the newest complete batch, below ``before`` if given."""
        files, folder = _folder(spark, f"{self.path}/batches")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        for number in sorted((int(n) for n in names if n.isdigit()), reverse=True):
            if (before is None or number < before) and self._complete(spark, f"batches/{number}"):
                return number
        return None

    def _complete(self, spark: SparkSession, part: str) -> bool:
        files, marker = _folder(spark, f"{self.path}/{part}/_SUCCESS")
        return files.exists(marker)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table's rows after all batches, or only those below ``before``."""
        last = self.last_batch(spark, before)
        if last is None:
            return spark.createDataFrame([], self.schema)
        start = last - last % SNAPSHOT_EVERY
        parts = [f"snapshots/{start}"] * (start > 0) + [f"batches/{n}" for n in range(start, last + 1)]
        paths = [f"{self.path}/{part}" for part in parts if self._complete(spark, part)]
        return self.reduce(spark.read.schema(self.schema).parquet(*paths))

    def add(self, rows: DataFrame, number: int) -> None:
        """Write the rows of batch ``number``, in place of those that an earlier attempt wrote."""
        spark = rows.sparkSession
        if number and number % SNAPSHOT_EVERY == 0:
            self.read(spark, before=number).write.mode("overwrite").parquet(f"{self.path}/snapshots/{number}")
        columns = spark.createDataFrame([], self.schema).columns
        self.reduce(rows.select(*columns)).write.mode("overwrite").parquet(f"{self.path}/batches/{number}")

    def first_number(self, spark: SparkSession, checkpoint_dir: str) -> int:
        """The number of a stream's batch 0: a new checkpoint goes on after what the table holds."""
        saved = f"{checkpoint_dir}/table-start"
        files, marker = _folder(spark, f"{saved}/_SUCCESS")
        if not files.exists(marker):
            last = self.last_batch(spark)
            spark.range(1).selectExpr(f"{0 if last is None else last + 1} as number").write.mode("overwrite").parquet(saved)
        return int(spark.read.parquet(saved).first()["number"])
