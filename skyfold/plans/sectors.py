"""Jobs over the feed and the sector catalogue: matching, changes, alerts, visits and loads."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import ingest
from skyfold.operators import sectors as sec
from skyfold.plans.trajectory import MESSAGE_TABLE, STATUS_OK, positions, write_message_table
from skyfold.session import run_dir
from skyfold.sources.tables import read_table, stored

CHANGE_COLUMNS = ["record_id", "aircraft_id", "created_ts", "from_name", "from_airblock", "to_name", "to_airblock"]


def sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.load_sectors(read_table(spark, tables_dir, "sector_catalogue"))


def write_sector_table(lines: DataFrame, out: str) -> DataFrame:
    """Write every catalogue line once, parsed, partitioned by ``status``, and read the table back.

    ``ok`` holds the valid sectors, a lookup table for other jobs; the other partition has the
    rejected lines with their number and text.
    """
    staged = (ingest.load_sectors(lines).join(lines.select(F.col("line_no").cast("bigint").alias("sector_ord"), "line"), "sector_ord")
              .withColumn("line", F.when(F.col("error").isNotNull(), F.col("line")))
              .withColumn("status", F.coalesce(F.col("error"), F.lit(STATUS_OK))))
    staged.write.mode("errorifexists").partitionBy("status").parquet(out)
    return lines.sparkSession.read.schema(staged.schema).parquet(out)


def load_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All catalogue lines, parsed, read back from the table that keeps valid sectors and rejected lines apart."""
    table = write_sector_table(read_table(spark, tables_dir, "sector_catalogue"), os.path.join(run_dir(spark, "sectors"), "rows"))
    return table.select(*ingest.SECTOR_COLUMNS)


def points_in_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sec.points_in_polygons(positions(spark, tables_dir), sectors(spark, tables_dir))


def assigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    pos = positions(spark, tables_dir).select("record_id", "aircraft_id", "created_ts", "lat", "lon")
    return sec.assign_sectors(pos, sectors(spark, tables_dir))


def tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions with their sectors, stored for the ordered scans, which read them more than once."""
    return stored(assigned(spark, tables_dir), "assigned-sectors")


def assign_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assigned(spark, tables_dir).drop("sector_key")


def previous_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sec.previous_sector(tracked(spark, tables_dir)).select(
        "record_id", "aircraft_id", "created_ts", "sector_ord", "name", "airblock",
        "prev_sector_ord", "prev_name", "prev_airblock")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sec.sector_changes(sec.previous_sector(tracked(spark, tables_dir)))


def sector_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _changes(spark, tables_dir)


def transition_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sec.transition_alerts(_changes(spark, tables_dir)).select("record_id", "aircraft_id", "alert")


def sector_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sec.sector_paths(assigned(spark, tables_dir))


def sector_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sec.sector_transition_counts(_changes(spark, tables_dir))


def sector_entry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sec.sector_entry_counts(_changes(spark, tables_dir))


def sector_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sec.sector_hourly_load(assigned(spark, tables_dir))


def sector_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sec.sector_visits(tracked(spark, tables_dir))


def sector_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, closed visits and dwell-time totals per known sector block."""
    return sec.sector_dwell_times(sector_visits(spark, tables_dir))


def sector_occupancy_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits and the most aircraft present at once in each known sector block."""
    return sec.sector_occupancy_peaks(sector_visits(spark, tables_dir))


def sector_capacity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a sector block held more aircraft at once than its declared capacity."""
    return sec.sector_capacity_alerts(sector_visits(spark, tables_dir), read_table(spark, tables_dir, "sector_capacity"))


def run_sector_changes(spark: SparkSession, feed_path: str, catalogue_path: str, output_dir: str) -> dict[str, str]:
    """Batch job: raw feed and sector file in; quarantine, rejected catalogue lines and alerts out.

    The catalogue is parsed once into ``catalogue/``, partitioned by ``status``: ``ok``
    holds the valid sectors (the reusable lookup), the other partition the rejected lines
    with their reason.  The cell index built from the lookup is broadcast to every task.
    """
    catalogue_dir = os.path.join(output_dir, "catalogue")

    def prepare_catalogue() -> list[sec.Grid]:
        valid = write_sector_table(spark.read.parquet(catalogue_path), catalogue_dir).where(F.col("status") == STATUS_OK).drop("status", "line")
        return sec.persisted_cell_index(valid)

    # The feed and the catalogue are independent inputs: their jobs run side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        pending_index = pool.submit(prepare_catalogue)
        messages = write_message_table(spark.read.parquet(feed_path), os.path.join(output_dir, "messages"))
        index = pending_index.result()
    lookup = os.path.join(catalogue_dir, f"status={STATUS_OK}")
    rejected = os.path.join(catalogue_dir, f"status={ingest.BAD_SECTOR}")
    typed = spark.read.schema(MESSAGE_TABLE).parquet(messages)
    pos = (typed.where((F.col("status") == STATUS_OK) & F.col("msg_type").isin(*ingest.POSITION_TYPES))
           .select("record_id", "aircraft_id", "created_ts", "lat", "lon"))
    changes = sec.transition_alerts(sec.sector_changes(sec.previous_sector(stored(
        sec.assign_sectors(pos, index=index), "assigned-sectors"))))
    out = os.path.join(output_dir, "changes")
    changes.select(*CHANGE_COLUMNS, "alert").write.mode("errorifexists").parquet(out)
    return {"messages": messages, "rejected_sectors": rejected, "sectors": lookup, "changes": out}


def sector_change_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert row per sector change of every aircraft over the whole feed."""
    out = run_sector_changes(spark, f"{tables_dir}/adsb_feed.parquet", f"{tables_dir}/sector_catalogue.parquet",
                             run_dir(spark, "sector-changes"))
    return spark.read.parquet(out["changes"])
