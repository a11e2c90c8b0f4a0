"""Trajectory operators: kinematics, running statistics, summaries and assembled tracks.

A trajectory is every position of one aircraft (exact ``aircraft_id`` string), never split
into flights, ordered by ``(created_ts, record_id)``.  Per-aircraft order-dependent work
runs through ``skyfold.operators.segments`` so that a hot aircraft is split into segments
instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.geo import FOOT_M, great_circle_km, ground_m
from skyfold.operators.segments import (
    DEFAULT_SEGMENT_ROWS,
    SEG,
    SPLIT,
    lag_columns,
    running_aggregates,
    split_hot_keys,
    split_hot_keys_counted,
)
from skyfold.operators.quantiles import per_key_medians

KEY = ["aircraft_id"]
ORDER = ["created_ts", "record_id"]
MS_PER_HOUR = 3_600_000.0

STATISTIC_COLUMNS = ["n_points", "speed_sum", "avg_speed", "min_lon", "max_lon", "min_lat", "max_lat",
                     "min_altitude", "max_altitude", "min_speed", "max_speed", "min_accel", "max_accel"]
KINEMATIC_COLUMNS = ["distance_km", "speed_kmh", "accel_kmh2"]


def _segmented(positions: DataFrame, segment_rows: int, order: list[str] | None = None) -> DataFrame:
    p = positions.withColumn("_t", F.unix_millis("created_ts"))
    return split_hot_keys(p, KEY, "_t", order or ORDER, segment_rows)


def _speed(d: Column, h: Column) -> Column:
    return F.when(h > 0, d / h)


def _add_kinematics(seg: DataFrame, order: list[str]) -> DataFrame:
    """Kinematics from the two preceding positions; keeps ``_t`` and ``_p1__t``."""
    p = lag_columns(seg, KEY, order, ["_t", "lat", "lon"], depth=2, prefix="_p")
    d1 = great_circle_km(F.col("_p1_lat"), F.col("_p1_lon"), F.col("lat"), F.col("lon"))
    h1 = (F.col("_t") - F.col("_p1__t")) / MS_PER_HOUR
    d2 = great_circle_km(F.col("_p2_lat"), F.col("_p2_lon"), F.col("_p1_lat"), F.col("_p1_lon"))
    h2 = (F.col("_p1__t") - F.col("_p2__t")) / MS_PER_HOUR
    v1 = _speed(d1, h1)
    prev_speed = F.coalesce(F.abs(_speed(d2, h2)), F.lit(0.0))
    out = p.select(
        "*",
        F.when(F.col("_p1__t").isNull(), F.lit(0.0)).otherwise(d1).alias("distance_km"),
        F.coalesce(F.abs(v1), F.lit(0.0)).alias("speed_kmh"),
        F.coalesce(F.when(h1 > 0, (v1 - prev_speed) / h1), F.lit(0.0)).alias("accel_kmh2"),
    )
    return out.drop("_p1_lat", "_p1_lon", "_p2_lat", "_p2_lon", "_p2__t")


def _add_statistics(kin: DataFrame, order: list[str]) -> DataFrame:
    aggs = {"n_points": ("count", F.lit(1)), "speed_sum": ("sum", "speed_kmh")}
    for c, name in (("lon", "lon"), ("lat", "lat"), ("altitude", "altitude"),
                    ("speed_kmh", "speed"), ("accel_kmh2", "accel")):
        aggs[f"min_{name}"] = ("min", c)
        aggs[f"max_{name}"] = ("max", c)
    out = running_aggregates(kin, KEY, order, aggs)
    return out.withColumn("avg_speed", F.col("speed_sum") / F.col("n_points"))


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop("_t", "_p1__t", SEG, SPLIT)


def kinematics(positions: DataFrame, segment_rows: int = DEFAULT_SEGMENT_ROWS,
               order: list[str] | None = None) -> DataFrame:
    """Add great-circle ``distance_km``, ``speed_kmh`` and ``accel_kmh2`` from the previous position.

    ``distance = 6372.795 * 2 * asin(sqrt(a))`` with the haversine term ``a`` capped at 1;
    ``v = distance / hours``, ``speed = |v|``, ``accel = (v - previous speed) / hours``.
    The first position has all three 0; equal timestamps keep the distance and give 0
    speed and acceleration.  Impossible speeds and duplicates are kept.
    """
    order = order or ORDER
    return _drop_helpers(_add_kinematics(_segmented(positions, segment_rows), order))


def trajectory_statistics(positions: DataFrame, segment_rows: int = DEFAULT_SEGMENT_ROWS,
                          order: list[str] | None = None) -> DataFrame:
    """Kinematics plus the running statistics of the trajectory as of every position.

    ``n_points``, ``speed_sum``, ``avg_speed = speed_sum / n_points`` (a mean over points)
    and running minima and maxima of lon, lat, altitude, speed and acceleration.  The first
    position's zero speed and acceleration count.
    """
    order = order or ORDER
    kin = _add_kinematics(_segmented(positions, segment_rows), order)
    return _drop_helpers(_add_statistics(kin, order))


def running_statistics(kinematic_rows: DataFrame, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Running statistics over rows that already carry kinematics and altitude."""
    seg = _segmented(kinematic_rows, segment_rows)
    return _drop_helpers(_add_statistics(seg, ORDER))


def step_distance_3d(positions: DataFrame, altitude_unit: str = "ft",
                     segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Add ``distance_3d_m``: ground distance from the previous position combined with the climb.

    ``ground_m = 6371000 * 2 * atan2(sqrt(a), sqrt(1 - a))``; the altitude change is
    converted from ``altitude_unit`` ('ft' or 'm') to metres.  The first position gets 0.
    """
    factor = {"ft": FOOT_M, "m": 1.0}[altitude_unit]
    p = lag_columns(_segmented(positions, segment_rows), KEY, ORDER, ["lat", "lon", "altitude"], 1, "_p")
    g = ground_m(F.col("_p1_lat"), F.col("_p1_lon"), F.col("lat"), F.col("lon"))
    h = (F.col("altitude") - F.col("_p1_altitude")) * F.lit(factor)
    dist = F.when(F.col("_p1_lat").isNull(), F.lit(0.0)).otherwise(F.sqrt(g * g + h * h))
    return _drop_helpers(p.withColumn("distance_3d_m", dist).drop("_p1_lat", "_p1_lon", "_p1_altitude"))


POSITION_STRUCT = ["created_ts", "record_id", "lat", "lon", "altitude"]


def assemble_trajectories(positions: DataFrame) -> DataFrame:
    """One row per aircraft with all its positions in ascending ``(created_ts, record_id)`` order.

    The whole trajectory becomes one array value, so this is for inspection and export of
    bounded tracks; the statistics jobs never assemble trajectories.
    """
    return (positions.groupBy(*KEY)
            .agg(F.array_sort(F.collect_list(F.struct(*POSITION_STRUCT))).alias("positions"))
            .select(*KEY, F.size("positions").cast("bigint").alias("n_positions"), "positions"))


def sort_trajectories(trajectories: DataFrame, ascending: bool = True, col: str = "positions") -> DataFrame:
    """Order each trajectory array by ``(created_ts, record_id)``; newest first when not ascending.

    The elements are structs whose first two fields are ``created_ts`` and ``record_id``,
    so the natural struct order is the trajectory order.
    """
    ordered = F.array_sort(col)
    return trajectories.withColumn(col, ordered if ascending else F.reverse(ordered))


def latest_positions(positions: DataFrame) -> DataFrame:
    """The position with the greatest ``(created_ts, record_id)`` of each aircraft."""
    last = F.max(F.struct(*POSITION_STRUCT)).alias("_last")
    return positions.groupBy(*KEY).agg(last).select(
        *KEY, *[F.col("_last")[c].alias(c) for c in ["record_id", "created_ts", "lat", "lon", "altitude"]])


def trajectory_summary(kinematic_rows: DataFrame) -> DataFrame:
    """Whole-trajectory minima and maxima per aircraft (true extrema, zeros of first rows count)."""
    aggs = [F.count(F.lit(1)).alias("n_points")]
    for c, name in (("lon", "lon"), ("lat", "lat"), ("altitude", "altitude"),
                    ("speed_kmh", "speed"), ("accel_kmh2", "accel")):
        aggs += [F.min(c).alias(f"min_{name}"), F.max(c).alias(f"max_{name}")]
    return kinematic_rows.groupBy(*KEY).agg(*aggs)


def trajectory_profile(positions: DataFrame, approximate: bool = False, accuracy: int = 10_000,
                       segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Per-aircraft profile: medians of speed and acceleration, time-gap statistics, extent.

    Gaps are creation-time differences in seconds between consecutive positions; the
    first position has none, so a single-position trajectory has null gap statistics.
    Exact medians come from the built-in ``median`` for aircraft up to ``segment_rows``
    positions and from ``quantiles.per_key_medians`` for longer ones, so no aircraft's
    values are held by one task.  ``approximate=True`` uses mergeable quantile sketches
    whose rank error is at most ``1 / accuracy`` of the group size.
    """
    p = positions.withColumn("_t", F.unix_millis("created_ts"))
    seg, n_hot = split_hot_keys_counted(p, KEY, "_t", ORDER, segment_rows)
    kin = _add_kinematics(seg, ORDER)
    gap = F.when(F.col("_p1__t").isNotNull(), (F.col("_t") - F.col("_p1__t")) / 1000.0).alias("gap_s")
    rows = kin.select(*KEY, *[SPLIT] * bool(n_hot), "created_ts", "lat", "lon", "speed_kmh", "accel_kmh2", gap)
    medians = {"median_speed": "speed_kmh", "median_accel": "accel_kmh2", "median_gap_s": "gap_s"}
    others = [
        F.count(F.lit(1)).alias("n_points"),
        F.avg("accel_kmh2").alias("mean_accel"),
        F.min("gap_s").alias("min_gap_s"),
        F.max("gap_s").alias("max_gap_s"),
        F.avg("gap_s").alias("mean_gap_s"),
        F.min("created_ts").alias("first_ts"),
        F.max("created_ts").alias("last_ts"),
        F.avg("lat").alias("mean_lat"),
        F.avg("lon").alias("mean_lon"),
    ]
    columns = ["n_points", "median_speed", "mean_accel", "median_accel", "min_gap_s", "max_gap_s", "mean_gap_s",
               "median_gap_s", "first_ts", "last_ts", "mean_lat", "mean_lon"]
    if approximate or n_hot == 0:
        def median(c: str) -> Column:
            return F.percentile_approx(c, 0.5, accuracy) if approximate else F.median(c)

        exact = [median(c).cast("double").alias(name) for name, c in medians.items()]
        return rows.groupBy(*KEY).agg(*others, *exact).select(*KEY, *columns)
    rows = rows.checkpoint(eager=True)
    summary = rows.groupBy(*KEY).agg(*others)
    return summary.join(per_key_medians(rows, KEY, medians, SPLIT), KEY).select(*KEY, *columns)


def hourly_activity(kinematic_rows: DataFrame) -> DataFrame:
    """Traffic per UTC hour of creation time: positions, distinct aircraft, mean and top speed.

    Aggregates merge map-side and the distinct count is planned as a two-step aggregation,
    so an hour holding most of the feed is still counted in parallel.
    """
    return (kinematic_rows.groupBy(F.date_trunc("hour", "created_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_positions"), F.countDistinct(*KEY).alias("n_aircraft"),
                 F.avg("speed_kmh").alias("mean_speed_kmh"), F.max("speed_kmh").alias("max_speed_kmh")))


FIX_COLUMNS = ["created_ts", "lat", "lon", "altitude"]


def redelivered_positions(positions: DataFrame) -> DataFrame:
    """Aircraft whose feed repeats a fix: the same creation time, coordinates and altitude.

    ``n_positions`` counts every delivery, ``n_fixes`` the distinct fixes and
    ``n_redelivered`` the copies beyond the first; only aircraft with copies are reported.
    Copies are first counted per fix, so a long trajectory is spread over its fixes.
    """
    per_fix = positions.groupBy(*KEY, *FIX_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_fix.groupBy(*KEY)
            .agg(F.sum("_copies").cast("bigint").alias("n_positions"), F.count(F.lit(1)).alias("n_fixes"))
            .withColumn("n_redelivered", F.col("n_positions") - F.col("n_fixes"))
            .where(F.col("n_redelivered") > 0))
