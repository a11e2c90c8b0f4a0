"""Ordered scans over micro-batches, carried on from what each key had reached before.

A micro-batch is joined by one row per key: the last position, tick or sector that counted in the
batches before it.  The segmented scans of the batch jobs then run over both, so a busy aircraft
or stock is spread over many tasks.  The rows carried come first whatever their ids, since a topic
with several partitions does not number its records in order of arrival.

A position is *late*, and changes nothing, when its ``(created_ts, record_id)`` is below that of a
position that the aircraft sent earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.geo import great_circle_km
from skyfold.operators import sectors
from skyfold.operators.segments import lag_columns, running_aggregates, split_hot_keys
from skyfold.operators.trajectories import MS_PER_HOUR
from skyfold.session import checkpoint_root
from skyfold.sources.batches import BatchTable
from skyfold.sources.sinks import replace_partitions

AIRCRAFT = ["aircraft_id"]
ORDER = ["arrival"]
CARRIED = -(1 << 62)  # before every record id
CHANGES = ("record_id bigint, aircraft_id string, created_ts timestamp, from_name string, from_airblock string, "
           "to_name string, to_airblock string, alert string")
EXTREMES = {"lon": "lon", "lat": "lat", "altitude": "altitude", "speed": "speed_kmh", "accel": "accel_kmh2"}
STATISTICS = ["n_points", "speed_sum", *(f"{end}_{name}" for name in EXTREMES for end in ("min", "max"))]


def latest_rows(path: str, key: str, fields: str) -> BatchTable:
    """A table of the greatest ``latest`` of each key."""
    return BatchTable(path, f"{key} string, latest struct<{fields}>", lambda rows: rows.groupBy(key).agg(F.max("latest").alias("latest")))


def with_carried(new: DataFrame, carried: DataFrame, arrival: str) -> DataFrame:
    """The rows of a micro-batch and the carried ones before them; ``new`` tells them apart."""
    checkpoint_root(new.sparkSession)
    rows = new.withColumns({"arrival": F.col(arrival), "new": F.lit(True)}).checkpoint(eager=True)
    return rows.unionByName(carried.withColumns({"arrival": F.lit(CARRIED), "new": F.lit(False)}), allowMissingColumns=True)


def moment(position):
    return F.struct(position["created_ts"], position["record_id"])


SECTOR_STATE = "created_ts:timestamp,record_id:bigint,name:string,airblock:string,sector_key:string"


def write_sector_changes(assigned: DataFrame, batch_id: int, output_dir: str, state_dir: str, keep: tuple[str, ...] = ()) -> None:
    """Write the positions of a micro-batch that lie in another sector than the aircraft's one before.

    ``assigned`` holds positions with their sector, as ``assign_sectors`` gives them.  ``state_dir``
    belongs to the stream's checkpoint.  A batch replaces only its own results.
    """
    state = latest_rows(state_dir, "aircraft_id", SECTOR_STATE)
    fields = [f.split(":")[0] for f in SECTOR_STATE.split(",")]
    new = assigned.select(*AIRCRAFT, "record_id", F.struct(*fields).alias("latest"), *keep)
    tracks = split_hot_keys(with_carried(new, state.read(assigned.sparkSession, before=batch_id), "record_id"), AIRCRAFT, "arrival", ORDER)
    reached = running_aggregates(tracks, AIRCRAFT, ORDER, {"reached": ("max", "latest")})
    last, here = F.col("last1_reached"), F.col("latest")
    changed = lag_columns(reached, AIRCRAFT, ORDER, ["reached"], prefix="last").where(
        F.col("new") & last["record_id"].isNotNull() & (moment(here) > moment(last)) & ~here["sector_key"].eqNullSafe(last["sector_key"]))
    changes = sectors.transition_alerts(changed.select(
        "record_id", *AIRCRAFT, here["created_ts"].alias("created_ts"), last["name"].alias("from_name"),
        last["airblock"].alias("from_airblock"), here["name"].alias("to_name"), here["airblock"].alias("to_airblock"), *keep))
    replace_partitions(changes.withColumn("batch_id", F.lit(batch_id)), "batch_id", output_dir)
    state.add(tracks.where("new"), batch_id)


TRACK_STATE = ("created_ts:timestamp,record_id:bigint,lat:double,lon:double,speed_kmh:double,n_points:bigint,"
               + ",".join(f"{name}:double" for name in STATISTICS[1:]))


def write_trajectory_statistics(positions: DataFrame, batch_id: int, output_dir: str, state_dir: str) -> None:
    """Write the kinematics and running statistics of a micro-batch's positions; those of late ones are null.

    ``state_dir`` belongs to the stream's checkpoint and carries each aircraft's last position with
    its speed and statistics.
    """
    state = latest_rows(state_dir, "aircraft_id", TRACK_STATE)
    here = F.struct("created_ts", "record_id", "lat", "lon")
    carried = state.read(positions.sparkSession, before=batch_id).select(*AIRCRAFT, "latest.*")
    rows = with_carried(positions.select("record_id", *AIRCRAFT, "msg_type", "created_ts", "lat", "lon", "altitude"), carried, "record_id")
    tracks = split_hot_keys(rows.withColumn("here", here), AIRCRAFT, "arrival", ORDER)
    reached = lag_columns(running_aggregates(tracks, AIRCRAFT, ORDER, {"reached": ("max", "here")}), AIRCRAFT, ORDER, ["reached"], prefix="last")

    last, new = F.col("last1_reached"), F.col("new")
    late = new & last["record_id"].isNotNull() & (moment(F.col("here")) < moment(last))
    hours = (F.unix_millis("created_ts") - F.unix_millis(last["created_ts"])) / MS_PER_HOUR
    distance = great_circle_km(last["lat"], last["lon"], F.col("lat"), F.col("lon"))
    moved = reached.withColumn("is_late", F.coalesce(late, F.lit(False))).withColumns({
        "hours": F.when(hours > 0, hours),
        "distance_km": F.when(new & ~F.col("is_late"), F.when(last["record_id"].isNull(), 0.0).otherwise(distance))})
    speed = F.when(F.col("distance_km").isNotNull(), F.coalesce(F.col("distance_km") / F.col("hours"), F.lit(0.0)))
    fast = moved.withColumn("speed_kmh", F.when(new, speed).otherwise(F.col("speed_kmh")))
    before = lag_columns(running_aggregates(fast, AIRCRAFT, ORDER, {"speed_so_far": ("last", "speed_kmh")}), AIRCRAFT, ORDER, ["speed_so_far"], prefix="last")
    change = F.coalesce((F.col("speed_kmh") - F.coalesce("last1_speed_so_far", F.lit(0.0))) / F.col("hours"), F.lit(0.0))
    counted = before.withColumn("accel_kmh2", F.when(F.col("distance_km").isNotNull(), change))

    # A carried row brings its statistics, a new one its own values, and a late one nothing.
    own = lambda value, carried: F.when(~new, F.col(carried)).when(~F.col("is_late"), value)
    sums = {"n_points": ("sum", own(F.lit(1).cast("bigint"), "n_points")), "speed_sum": ("sum", own(F.col("speed_kmh"), "speed_sum"))}
    ends = {f"{end}_{name}": (end, own(F.col(column), f"{end}_{name}")) for name, column in EXTREMES.items() for end in ("min", "max")}
    inputs = {f"own_{name}": column for name, (_, column) in (sums | ends).items()}
    staged = counted.withColumns(inputs).drop(*STATISTICS)
    result = running_aggregates(staged, AIRCRAFT, ORDER, {name: (kind, f"own_{name}") for name, (kind, _) in (sums | ends).items()})
    known = lambda value: F.when(~F.col("is_late"), value)
    out = result.where("new").select(
        "record_id", *AIRCRAFT, "msg_type", "created_ts", "lat", "lon", "altitude", "is_late", "distance_km", "speed_kmh", "accel_kmh2",
        known(F.col("n_points")).alias("n_points"), known(F.col("speed_sum")).alias("speed_sum"),
        known(F.col("speed_sum") / F.col("n_points")).alias("avg_speed"), *(known(F.col(c)).alias(c) for c in STATISTICS[2:]),
        F.lit(batch_id).cast("bigint").alias("batch_id"))
    replace_partitions(out, "batch_id", output_dir)
    written = positions.sparkSession.read.schema(out.schema).parquet(output_dir).where((F.col("batch_id") == batch_id) & ~F.col("is_late"))
    state.add(written.select(*AIRCRAFT, F.struct(*(f.split(":")[0] for f in TRACK_STATE.split(","))).alias("latest")), batch_id)


def write_price_changes(ticks: DataFrame, batch_id: int, output_dir: str, state_dir: str, threshold: float) -> None:
    """Write the ticks of a micro-batch that moved by more than ``threshold`` from the stock's tick before."""
    state = latest_rows(state_dir, "stock", "batch:bigint,seq:bigint,price:double")
    carried = state.read(ticks.sparkSession, before=batch_id).select("stock", "latest.seq", "latest.price")
    rows = split_hot_keys(with_carried(ticks.select("seq", "stock", "price"), carried, "seq"), ["stock"], "arrival", ORDER)
    last = lag_columns(rows, ["stock"], ORDER, ["price"], prefix="last")
    changes = last.where(F.col("new") & (F.abs(F.col("price") - F.col("last1_price")) > F.lit(float(threshold)))).select(
        "seq", "stock", "price", F.col("last1_price").alias("last_price"), F.lit(batch_id).cast("bigint").alias("batch_id"))
    replace_partitions(changes, "batch_id", output_dir)
    latest = F.struct(F.lit(batch_id).cast("bigint").alias("batch"), "seq", "price").alias("latest")
    state.add(rows.where("new").select("stock", latest), batch_id)
