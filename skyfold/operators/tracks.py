"""Trajectories made fit for use: freed of wrong positions, and brought to even time steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.geo import great_circle_km
from skyfold.operators.segments import DEFAULT_SEGMENT_ROWS, lag_columns, split_hot_keys
from skyfold.operators.traffic import numbered_flights
from skyfold.operators.trajectories import KEY, MS_PER_HOUR, ORDER, kinematics
from skyfold.sources.tables import stored

FIX = [*KEY, "created_ts", "lat", "lon", "altitude"]
CLEANED_COLUMNS = ["record_id", *FIX, "verdict", "distance_km", "speed_kmh"]


def _jumps(positions: DataFrame, max_speed_kmh: float, slack_km: float, segment_rows: int) -> DataFrame:
    """Add ``verdict``: 'jump' for positions that an aircraft could not have flown to and from, else 'kept'."""
    seg = split_hot_keys(positions.withColumn("_t", F.unix_millis("created_ts")), KEY, "_t", ORDER, segment_rows)
    place = ["_t", "lat", "lon"]
    rows = lag_columns(lag_columns(seg, KEY, ORDER, place, 2, "_p"), KEY, ORDER, place, 2, "_n", ahead=True)

    def fits(a: str, b: str) -> Column:
        """Whether the way from one position to a later one can be flown; null where one is missing."""
        km = great_circle_km(F.col(f"{a}lat"), F.col(f"{a}lon"), F.col(f"{b}lat"), F.col(f"{b}lon"))
        return km <= slack_km + max_speed_kmh * (F.col(f"{b}_t") - F.col(f"{a}_t")) / MS_PER_HOUR

    before, after = fits("_p1_", ""), fits("", "_n1_")
    # At the ends of a track the only neighbour decides, provided that it fits its own other neighbour.
    jump = ~F.coalesce(before, ~fits("_n1_", "_n2_")) & ~F.coalesce(after, ~fits("_p2_", "_p1_"))
    return rows.select("record_id", *FIX, F.when(jump, "jump").otherwise("kept").alias("verdict"))


def cleaned_trajectories(positions: DataFrame, max_speed_kmh: float = 1500.0, slack_km: float = 1.0,
                         segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Every position with a ``verdict``, and distance and speed along those that are kept.

    * ``no_position``: coordinates missing, both 0, or out of range;
    * ``copy``: delivered before, with a smaller ``record_id`` and the same aircraft, time and place;
    * ``jump``: too far from the positions before and after for ``max_speed_kmh``, beyond a
      tolerance of ``slack_km``.  All jumps are judged on the same track, not one after the other;
    * ``kept``: the others.  Only they have ``distance_km`` and ``speed_kmh``.

    Copies are found by the smallest ``record_id`` of each fix, joined back on that id, so a fix
    delivered very often does not gather in one task.
    """
    lat, lon = F.col("lat"), F.col("lon")
    nowhere = F.coalesce(((lat == 0) & (lon == 0)) | (F.abs(lat) > 90) | (F.abs(lon) > 180), F.lit(True))
    firsts = positions.groupBy(*FIX).agg(F.min("record_id").alias("record_id")).select("record_id", F.lit(True).alias("_first"))
    screened = stored(positions.join(firsts, "record_id", "left").select(
        "record_id", *FIX, F.when(nowhere, "no_position").when(F.col("_first").isNull(), "copy").alias("verdict")), "screened-positions")
    judged = stored(_jumps(screened.where(F.col("verdict").isNull()), max_speed_kmh, slack_km, segment_rows), "judged-positions")
    kept = kinematics(judged.where(F.col("verdict") == "kept"), segment_rows)
    dropped = screened.where(F.col("verdict").isNotNull()).unionByName(judged.where(F.col("verdict") == "jump"))
    return kept.select(*CLEANED_COLUMNS).unionByName(dropped, allowMissingColumns=True)


def resampled_trajectories(positions: DataFrame, step_s: int = 60, max_gap_min: float = 30.0,
                           segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Where each aircraft was at every whole multiple of ``step_s`` during its flights.

    Values are interpolated linearly in time between the last position at or before the mark and
    the next one; a position exactly on the mark counts as it is.  Flights end at silences longer
    than ``max_gap_min``, so a position answers for a bounded number of marks and no mark falls
    into a silence.
    """
    step = F.lit(step_s * 1000).cast("bigint")
    values = ["lat", "lon", "altitude"]
    rows = lag_columns(numbered_flights(positions, max_gap_min, segment_rows), KEY, ORDER, ["_t", "_begins", *values], 1, "_n", ahead=True)
    t, following = F.col("_t"), F.col("_n1__t")
    first = t + F.pmod(-t, step)
    last = F.when(F.col("_n1__begins") == 0, following - 1).otherwise(t)
    marks = rows.withColumn("_mark", F.explode(F.when(first <= last, F.sequence(first, last, step))))
    share = (F.col("_mark") - t) / (following - t)
    return marks.select(*KEY, F.timestamp_millis("_mark").alias("mark_ts"), "flight_no",
                        *[F.when(F.col("_mark") == t, F.col(c)).otherwise(F.col(c) + (F.col(f"_n1_{c}") - F.col(c)) * share).alias(c)
                          for c in values])
