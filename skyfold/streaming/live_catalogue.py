"""Sector changes over a running feed whose sector catalogue gets new editions.

The catalogue is a table of lines with the ``edition`` they belong to and ``valid_from``, the
time at which that edition takes over.  Editions are added while the stream runs and never
altered; a position gets its sector from the edition valid when its record arrived, so results
depend neither on when the stream notices an edition nor on how it is cut into micro-batches.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyfold.operators import ingest, sectors
from skyfold.sources.sinks import write_results
from skyfold.streaming.jobs import files_of
from skyfold.streaming.tracks import write_sector_changes

class Editions:
    """The editions of a catalogue folder, listed again whenever its files change."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.version: tuple | None = None
        self.starts: list[tuple[int, int]] = []
        self.indexes: dict[int, list] = {}

    def assign(self, positions: DataFrame, first: int, last: int) -> DataFrame:
        """``positions`` (with ``received_us``, from ``first`` to ``last``) with their ``edition`` and sector.

        Positions from before the first edition belong to it.  Only editions that the interval
        touches are indexed.
        """
        version = files_of(self.spark, self.path)
        if version != self.version:
            listed = self.spark.read.parquet(self.path).groupBy("edition").agg(F.min(F.unix_micros("valid_from")).alias("start"))
            self.starts = [(r["start"], r["edition"]) for r in listed.orderBy("start", "edition").collect()]
            self.version = version
        parts = []
        for n, (start, edition) in enumerate(self.starts):
            end = self.starts[n + 1][0] if n + 1 < len(self.starts) else None
            if (n and start > last) or (end is not None and end <= first):
                continue
            if edition not in self.indexes:
                lines = self.spark.read.parquet(self.path).where(F.col("edition") == edition)
                self.indexes[edition] = sectors.persisted_cell_index(ingest.load_sectors(lines))
            own = positions.where(F.col("received_us") >= start) if n else positions
            own = own if end is None else own.where(F.col("received_us") < end)
            parts.append(sectors.assign_sectors(own, index=self.indexes[edition]).withColumn("edition", F.lit(edition)))
        return reduce(DataFrame.union, parts)


def live_sector_changes(spark: SparkSession, feed: DataFrame, catalogue_path: str, output_dir: str,
                        checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Write a row to ``output_dir`` for each position in another sector than the aircraft's one before.

    ``feed`` streams raw records in order of ``record_id``; ``catalogue_path`` holds at least one
    edition from the start.  ``edition`` tells which one gave a position its sector.
    """
    editions, state_dir = Editions(spark, catalogue_path), os.path.join(checkpoint_dir, "latest-positions")

    def change(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.agg(F.min(F.unix_micros("received_ts")), F.max(F.unix_micros("received_ts"))).first()
        if arrived[0] is None:
            arrived = (0, 0)
        messages = ingest.ingest_messages(ingest.decode_envelopes(batch), keep_cols=("received_ts",))
        positions = ingest.filter_positions(messages).select(
            "record_id", "aircraft_id", "created_ts", "lat", "lon", F.unix_micros("received_ts").alias("received_us"))
        write_sector_changes(editions.assign(positions, *arrived), batch_id, output_dir, state_dir, keep=("edition",))

    return write_results(feed.select("record_id", "received_ts", "value"), callback=change, trigger=trigger,
                         checkpoint=os.path.join(checkpoint_dir, "progress"))
