"""Air traffic built from positions: state vectors, flights and encounters between aircraft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.geo import KINEMATICS_RADIUS_KM, great_circle_km
from skyfold.functions.parsing import parse_decimal, split_keep
from skyfold.operators import ingest
from skyfold.operators.segments import DEFAULT_SEGMENT_ROWS, lag_columns, running_aggregates, split_hot_keys

KEY = ["aircraft_id"]
ORDER = ["created_ts", "record_id"]
# Fields of an ADS-B line that an aircraft reports now and then, by position in the line.
TEXT_FIELDS = {"callsign": 10, "squawk": 17}
NUMBER_FIELDS = {"ground_speed_kt": 12, "track_deg": 13, "vertical_rate_fpm": 16}
STATE_FIELDS = ["callsign", "ground_speed_kt", "track_deg", "vertical_rate_fpm", "squawk"]


def located(positions: DataFrame) -> DataFrame:
    """Positions with coordinates; blank ones are stored as latitude and longitude 0."""
    return positions.where((F.col("lat") != 0) | (F.col("lon") != 0))


def aircraft_state_vectors(feed: DataFrame, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Every position with the call sign, speed, track, climb rate and squawk last reported.

    An aircraft sends these in different messages.  Each column takes the latest value, by
    ``(created_ts, record_id)``, that the aircraft reported up to and including the
    position's own record; null if there was none.  Values never expire.
    """
    decoded = ingest.decode_envelopes(feed.select("record_id", "value")).withColumn("_line", F.col("payload"))
    messages = ingest.ingest_messages(decoded, keep_cols=("_line",)).where(F.col("error").isNull())
    fields = messages.withColumn("_fields", split_keep(F.col("_line"), ","))

    def reported(value: Column) -> Column:
        return F.when((F.get("_fields", 0) == "MSG") & (value != ""), value)

    texts = [reported(F.trim(F.get("_fields", i))).alias(f"_{c}") for c, i in TEXT_FIELDS.items()]
    numbers = [F.when(F.get("_fields", 0) == "MSG", parse_decimal(F.get("_fields", i))).alias(f"_{c}")
               for c, i in NUMBER_FIELDS.items()]
    rows = fields.select("record_id", *KEY, "created_ts", "lat", "lon", "altitude",
                         F.col("msg_type").isin(*ingest.POSITION_TYPES).alias("_is_position"),
                         F.unix_millis("created_ts").alias("_t"), *texts, *numbers)
    carried = running_aggregates(split_hot_keys(rows, KEY, "_t", ORDER, segment_rows), KEY, ORDER,
                                 {c: ("last", f"_{c}") for c in STATE_FIELDS})
    return carried.where("_is_position").select("record_id", *KEY, "created_ts", "lat", "lon", "altitude",
                                                *STATE_FIELDS)


def numbered_flights(positions: DataFrame, max_gap_min: float, segment_rows: int) -> DataFrame:
    """Positions with coordinates and the number of their flight, ``flight_no``, from 1 per aircraft.

    ``_begins`` is 1 at a flight's first position, ``_km`` the way from the position before in
    the same flight.  The rows can go through further ordered scans."""
    rows = located(positions).select("record_id", *KEY, "created_ts", "lat", "lon", "altitude",
                                     F.unix_millis("created_ts").alias("_t"))
    steps = lag_columns(split_hot_keys(rows, KEY, "_t", ORDER, segment_rows), KEY, ORDER, ["_t", "lat", "lon"], 1, "_p")
    begins = F.col("_p1__t").isNull() | (F.col("_t") - F.col("_p1__t") > F.lit(max_gap_min * 60_000.0))
    step = great_circle_km(F.col("_p1_lat"), F.col("_p1_lon"), F.col("lat"), F.col("lon"))
    marked = steps.withColumn("_begins", begins.cast("int")).withColumn("_km", F.when(begins, 0.0).otherwise(step))
    return running_aggregates(marked.drop("_p1__t", "_p1_lat", "_p1_lon"), KEY, ORDER, {"flight_no": ("sum", "_begins")})


def aircraft_flights(positions: DataFrame, max_gap_min: float = 30.0,
                     segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """One row per flight: an aircraft's positions between silences longer than ``max_gap_min``.

    ``distance_km`` adds up the steps inside the flight; the way between two flights belongs
    to neither.  Positions without coordinates are left out, re-delivered copies count.
    """
    numbered = numbered_flights(positions, max_gap_min, segment_rows)
    fix = F.struct(*ORDER, "lat", "lon")
    return (numbered.groupBy(*KEY, "flight_no")
            .agg(F.min(fix).alias("_first"), F.max(fix).alias("_last"), F.count(F.lit(1)).alias("n_positions"),
                 F.sum("_km").alias("distance_km"), F.max("altitude").alias("max_altitude"))
            .select(*KEY, "flight_no", F.col("_first.created_ts").alias("started_ts"),
                    F.col("_last.created_ts").alias("ended_ts"), "n_positions", "distance_km",
                    F.col("_first.lat").alias("start_lat"), F.col("_first.lon").alias("start_lon"),
                    F.col("_last.lat").alias("end_lat"), F.col("_last.lon").alias("end_lon"), "max_altitude"))


def aircraft_encounters(positions: DataFrame, max_gap_s: float = 10.0, min_distance_km: float = 9.26,
                        min_height_ft: float = 1000.0) -> DataFrame:
    """Pairs of airborne aircraft that came closer than the separation minima.

    A contact is a pair of positions of two aircraft at most ``max_gap_s`` apart in time,
    less than ``min_distance_km`` apart on the ground and less than ``min_height_ft`` in
    height.

    Positions meet in cells of time and space.  Space is the position's point on the globe in
    kilometres from its centre, so cells are equally wide everywhere, at the poles and the
    date line too.  Around each position lies a box as wide as the limits; two positions can
    only be in contact if their boxes overlap.  A position is copied to the cells that its box
    touches, cells being twice as wide as the boxes, and a pair is taken in the one cell that
    holds the lower corner of the overlap, so it is found exactly once.  In each direction that is
    the first cell of one of the two boxes, so copies need not carry their boxes along.  Copies of
    a position delivered again are counted before the join.
    """
    radius = KINEMATICS_RADIUS_KM
    lat, lon = F.radians("lat"), F.radians("lon")
    # Slightly wider than the limit, to be safe from rounding; the exact distance decides.
    reach = min_distance_km * 1.0001
    axes = {"t": (F.col("t").cast("double"), max_gap_s * 1000.0 + 1.0),
            "x": (radius * F.cos(lat) * F.cos(lon), reach),
            "y": (radius * F.cos(lat) * F.sin(lon), reach),
            "z": (radius * F.sin(lat), reach)}
    fixes = (located(positions.where(F.col("msg_type") == "MSG3"))
             .groupBy(*KEY, F.unix_millis("created_ts").alias("t"), "lat", "lon", "altitude")
             .agg(F.count(F.lit(1)).alias("n")))
    cells = fixes
    for a, (at, width) in axes.items():
        low = at - width / 2
        touched = F.sequence(F.floor(low / (2 * width)), F.floor((low + width) / (2 * width)))
        cells = cells.select("*", F.posexplode(touched).alias(f"place_{a}", f"cell_{a}"))
    one, two = cells.alias("a"), cells.alias("b")
    together = F.col("a.aircraft_id") < F.col("b.aircraft_id")
    for a in axes:
        together = (together & (F.col(f"a.cell_{a}") == F.col(f"b.cell_{a}"))
                    & ((F.col(f"a.place_{a}") == 0) | (F.col(f"b.place_{a}") == 0)))
    near = (together & (F.abs(F.col("a.t") - F.col("b.t")) <= max_gap_s * 1000.0)
            & (F.abs(F.col("a.altitude") - F.col("b.altitude")) < min_height_ft))
    km = great_circle_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    contacts = one.join(two, near).select(
        F.col("a.aircraft_id").alias("aircraft_a"), F.col("b.aircraft_id").alias("aircraft_b"),
        (F.col("a.n") * F.col("b.n")).alias("n"), F.least("a.t", "b.t").alias("first"),
        F.greatest("a.t", "b.t").alias("last"), km.alias("km")).where(F.col("km") < min_distance_km)
    return contacts.groupBy("aircraft_a", "aircraft_b").agg(
        F.sum("n").alias("n_contacts"), F.timestamp_millis(F.min("first")).alias("first_ts"),
        F.timestamp_millis(F.max("last")).alias("last_ts"), F.min("km").alias("closest_km"))
