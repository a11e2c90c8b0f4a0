"""Airspace sectors: spatial matching of positions, sector changes, alerts and visits.

Matching uses uniform grids over lon/lat, one for each magnitude of sector sizes.  The
catalogue is turned into a *cell index*: one row per grid cell holding the ordered list of
sectors whose bounding box meets the cell, each with only the polygon edges that can matter
for points in that cell (edges overlapping the cell's latitude band and reaching its left side).  Positions join the
index on their cell with a broadcast hash join, then test the few candidates exactly.
The index is built once from the catalogue and shared by all tasks; it never grows with
the number of positions.  Above ``MAX_INDEX_BYTES`` the join falls back to a shuffle
join on the cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.geo import covers
from skyfold.session import checkpoint_root
from skyfold.operators.segments import (
    DEFAULT_SEGMENT_ROWS,
    SEG,
    SPLIT,
    lag_columns,
    running_aggregates,
    split_hot_keys,
)

UNKNOWN_SECTOR = "UNKNOWN_SECTOR"
UNKNOWN_BLOCK = "UNKNOWN_BLOCK"
KEY = ["aircraft_id"]
ORDER = ["created_ts", "record_id"]
SECTOR_FIELDS = ["sector_ord", "name", "airblock", "sector_key"]
# Estimated size above which the cell index is not broadcast.
MAX_INDEX_BYTES = 512 * 1024 * 1024
# How much wider the cells of each grid are than those of the next finer one.
GRID_STEP = 8
# Band widening, as a fraction of the cell size, that absorbs rounding in floor(x / cell).
_BAND_SLACK = 1e-6


def sector_geometry(sectors: DataFrame) -> DataFrame:
    """Valid catalogue rows with the columns the spatial match needs."""
    return sectors.where(F.col("error").isNull()).select(
        "sector_ord", "name", "airblock", "sector_key", "min_x", "max_x", "min_y", "max_y", "edges")


def choose_cell_size(geometry: DataFrame) -> float:
    """Grid cell size in degrees: the median larger side of the sectors' bounding boxes.

    Typical sectors then meet one to four cells, and a cell holds a handful of candidates.
    """
    side = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    row = geometry.agg(F.percentile_approx(side, 0.5, 1000).alias("c")).first()
    size = row["c"] if row and row["c"] else 1.0
    return float(min(max(size, 1e-3), 10.0))


def _cell(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("bigint")


# One grid of the index: its cells with their candidate sectors, and its cell size.
Grid = tuple[DataFrame, float]


def build_cell_index(sectors: DataFrame, cell_size: float | None = None) -> list[Grid]:
    """The cell index: one or more grids of cells ``(cx, cy, candidates)``, each with its cell size.

    Cells of each grid are ``GRID_STEP`` times as wide as those of the one before.  A sector
    lies in the finest grid in which it is at most ``GRID_STEP`` cells wide, so it fills a
    bounded number of cells however large it is, and few candidates share a cell.  Only grids
    that hold sectors are built: a single one for a catalogue of similar sectors.

    ``candidates`` holds name, air block, key, bounding box and the edges relevant to the
    cell, in order of ``sector_ord`` (catalogue order is match priority).  The parsed
    catalogue and the index are each written once to the checkpoint folder, so the catalogue
    is parsed once however many times the index is probed.
    """
    checkpoint_root(sectors.sparkSession)
    geometry = sector_geometry(sectors).checkpoint(eager=True)
    finest = cell_size or choose_cell_size(geometry)
    width = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"), F.lit(finest))
    level = F.greatest(F.ceil(F.log(width / finest) / F.log(F.lit(float(GRID_STEP)))) - 1, F.lit(0)).cast("int")
    levelled = geometry.withColumn("level", level)
    levels = [r["level"] for r in levelled.select("level").distinct().collect()]  # grows with the log of the widest
    return [_grid(levelled.where(F.col("level") == n), finest * GRID_STEP ** n) for n in sorted(levels) or [0]]


def _grid(geometry: DataFrame, size: float) -> Grid:
    slack = size * _BAND_SLACK
    cells = (geometry
             .withColumn("cx", F.explode(F.sequence(_cell(F.col("min_x"), size), _cell(F.col("max_x"), size))))
             .withColumn("cy", F.explode(F.sequence(_cell(F.col("min_y"), size), _cell(F.col("max_y"), size)))))
    y_lo = F.col("cy") * F.lit(size) - F.lit(slack)
    y_hi = (F.col("cy") + 1) * F.lit(size) + F.lit(slack)
    x_lo = F.col("cx") * F.lit(size) - F.lit(slack)
    band = F.filter("edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= y_lo)
                    & (F.least(e["y1"], e["y2"]) <= y_hi) & (F.greatest(e["x1"], e["x2"]) >= x_lo))
    candidate = F.struct("sector_ord", "name", "airblock", "sector_key",
                         "min_x", "max_x", "min_y", "max_y", band.alias("edges"))
    return (cells.groupBy("cx", "cy").agg(F.array_sort(F.collect_list(candidate)).alias("candidates"))
            .checkpoint(eager=True)), size


def _index_sides(index: list[Grid]) -> list[Grid]:
    """The grids, marked for broadcast where all of them together stay below ``MAX_INDEX_BYTES``."""
    total = 0
    for cells, _ in index:
        each = F.aggregate("candidates", F.lit(0).cast("bigint"), lambda size, c: size + F.lit(120)
                           + F.length(c["name"]) + F.length(c["airblock"]) + F.length(c["sector_key"])
                           + F.size(c["edges"]) * F.lit(40))
        total += cells.agg(F.coalesce(F.sum(each + 48), F.lit(0))).first()[0]
    return [(F.broadcast(cells), size) for cells, size in index] if total <= MAX_INDEX_BYTES else index


def persisted_cell_index(sectors: DataFrame, cell_size: float | None = None) -> list[Grid]:
    """The cell index (already in the checkpoint folder), for reuse by every micro-batch."""
    return build_cell_index(sectors, cell_size)


def _with_covering(points: DataFrame, sectors: DataFrame | None, cell_size: float | None,
                   index: list[Grid] | None = None) -> DataFrame:
    """Add ``covering``: the sectors that cover each point, the first in catalogue order in front."""
    grids = _index_sides(index if index is not None else build_cell_index(sectors, cell_size))
    lon, lat, found = F.col("lon"), F.col("lat"), points
    for n, (cells, size) in enumerate(grids):
        found = (found.withColumn("cx", _cell(lon, size)).withColumn("cy", _cell(lat, size))
                 .join(cells.withColumnRenamed("candidates", f"_grid{n}"), ["cx", "cy"], "left").drop("cx", "cy"))
    covering = [_covering(f"_grid{n}", lon, lat) for n in range(len(grids))]
    merged = covering[0] if len(grids) == 1 else F.array_sort(F.flatten(F.array_compact(F.array(*covering))))
    return found.select(*points.columns, merged.alias("covering"))


def _covering(candidates: str, lon: Column, lat: Column) -> Column:
    return F.transform(
        F.filter(candidates, lambda c: (lon >= c["min_x"]) & (lon <= c["max_x"])
                 & (lat >= c["min_y"]) & (lat <= c["max_y"]) & covers(c["edges"], lon, lat)),
        lambda c: F.struct(*[c[f].alias(f) for f in SECTOR_FIELDS]))


def points_in_polygons(positions: DataFrame, sectors: DataFrame, cell_size: float | None = None) -> DataFrame:
    """Every ``(record_id, sector_ord)`` where a valid sector covers the position, boundary included.

    Planar geometry with x = lon and y = lat; edges and vertices count as inside, the inside
    of a hole does not.  Repeated catalogue lines give separate pairs.
    """
    pts = positions.select("record_id", "lon", "lat")
    matched = _with_covering(pts, sectors, cell_size)
    # Unlike explode, explode_outer lets no filter run the geometry test a second time.
    return (matched.select("record_id", F.explode_outer("covering.sector_ord").alias("sector_ord"))
            .where(F.col("sector_ord").isNotNull()))


def assign_sectors(positions: DataFrame, sectors: DataFrame | None = None, cell_size: float | None = None,
                   index: list[Grid] | None = None) -> DataFrame:
    """Give each position the first covering sector in catalogue order, or the unknown sector.

    Adds ``sector_ord`` (null when unknown), ``name``, ``airblock`` and ``sector_key``
    (null when unknown).  Row count is unchanged; flight levels and altitude never matter.
    Stateless and shuffle-free, so it works on streams as a stream-static join; pass a
    prebuilt ``index`` (from ``persisted_cell_index``) to avoid rebuilding it.
    """
    matched = _with_covering(positions, sectors, cell_size, index)
    first = F.get("covering", 0)
    return matched.select(
        *[c for c in positions.columns],
        first["sector_ord"].alias("sector_ord"),
        F.coalesce(first["name"], F.lit(UNKNOWN_SECTOR)).alias("name"),
        F.coalesce(first["airblock"], F.lit(UNKNOWN_BLOCK)).alias("airblock"),
        first["sector_key"].alias("sector_key"),
    )


def _segmented(assigned: DataFrame, segment_rows: int) -> DataFrame:
    p = assigned.withColumn("_t", F.unix_millis("created_ts"))
    return split_hot_keys(p, KEY, "_t", ORDER, segment_rows)


def _with_previous(seg: DataFrame) -> DataFrame:
    lagged = lag_columns(seg, KEY, ORDER, SECTOR_FIELDS, 1, "_p")
    return lagged.select(
        *[c for c in lagged.columns if not c.startswith("_p1_")],
        *[F.col(f"_p1_{c}").alias(f"prev_{c}") for c in SECTOR_FIELDS],
    )


def previous_sector(assigned: DataFrame, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Attach the sector of the aircraft's preceding position (``prev_sector_ord``, ``prev_name``,
    ``prev_airblock``, ``prev_sector_key``); all null for its first position."""
    out = _with_previous(_segmented(assigned, segment_rows))
    return out.drop("_t", SEG, SPLIT)


def _change_rows(prev: DataFrame) -> DataFrame:
    changed = F.col("prev_name").isNotNull() & ~F.col("sector_key").eqNullSafe(F.col("prev_sector_key"))
    return prev.where(changed).select(
        "record_id", "aircraft_id", "created_ts",
        F.col("prev_name").alias("from_name"), F.col("prev_airblock").alias("from_airblock"),
        F.col("name").alias("to_name"), F.col("airblock").alias("to_airblock"))


def sector_changes(previous: DataFrame) -> DataFrame:
    """Positions whose sector differs from the predecessor's.

    Sectors are equal when name, air block and polygon match (``sector_key``); unknown
    equals unknown.  An aircraft's first position never qualifies.
    """
    return _change_rows(previous)


def alert_text(aircraft_id: Column, from_name: Column, from_airblock: Column,
               to_name: Column, to_airblock: Column) -> Column:
    """``<id>: Sector-name:<from> block-name:<block> --> Sector-name:<to> block-name:<block>``."""
    return F.concat(aircraft_id, F.lit(": Sector-name:"), from_name, F.lit(" block-name:"), from_airblock,
                    F.lit(" --> Sector-name:"), to_name, F.lit(" block-name:"), to_airblock)


def transition_alerts(changes: DataFrame) -> DataFrame:
    """One text alert per sector change."""
    return changes.withColumn("alert", alert_text(F.col("aircraft_id"), F.col("from_name"), F.col("from_airblock"),
                                                  F.col("to_name"), F.col("to_airblock")))


PATH_STRUCT = ["created_ts", "record_id", "lat", "lon", "name", "airblock"]


def sector_paths(assigned: DataFrame) -> DataFrame:
    """Each aircraft's whole trajectory in time order with its sector on every position.

    Like ``assemble_trajectories`` this builds one array per aircraft, for bounded tracks.
    """
    return (assigned.groupBy(*KEY)
            .agg(F.array_sort(F.collect_list(F.struct(*PATH_STRUCT))).alias("path"))
            .select(*KEY, F.size("path").cast("bigint").alias("n_positions"), "path"))


def sector_transition_counts(changes: DataFrame) -> DataFrame:
    """Number of changes and distinct aircraft per (from, to) sector block pair."""
    return (changes.groupBy("from_name", "from_airblock", "to_name", "to_airblock")
            .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("aircraft_id").alias("n_aircraft")))


def sector_entry_counts(changes: DataFrame) -> DataFrame:
    """Entries into each known sector block per UTC hour of creation time."""
    return (changes.where(F.col("to_name") != F.lit(UNKNOWN_SECTOR))
            .groupBy(F.date_trunc("hour", "created_ts").alias("hour"),
                     F.col("to_name").alias("name"), F.col("to_airblock").alias("airblock"))
            .agg(F.count(F.lit(1)).alias("n_entries"), F.countDistinct("aircraft_id").alias("n_aircraft")))


def sector_hourly_load(assigned: DataFrame) -> DataFrame:
    """Positions and distinct aircraft per known sector block and UTC hour."""
    return (assigned.where(F.col("sector_ord").isNotNull())
            .groupBy(F.date_trunc("hour", "created_ts").alias("hour"), "name", "airblock")
            .agg(F.count(F.lit(1)).alias("n_positions"), F.countDistinct("aircraft_id").alias("n_aircraft")))


def sector_visits(assigned: DataFrame, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Maximal runs of consecutive positions of an aircraft in one sector (unknown included).

    A run starts at the first position and at every sector change; its number is the
    running count of starts.  ``left_ts`` is the entry time of the next run: each start also
    reports its time to the run before it, so one aggregation gives both ends of a run.
    """
    prev = _with_previous(_segmented(assigned, segment_rows))
    start = F.col("prev_name").isNull() | ~F.col("sector_key").eqNullSafe(F.col("prev_sector_key"))
    numbered = running_aggregates(prev.withColumn("_start", start.cast("int")), KEY, ORDER,
                                  {"visit_no": ("sum", "_start")})
    own = F.struct("visit_no", F.struct("created_ts", "record_id").alias("first"), F.col("created_ts").alias("last_ts"),
                   "name", "airblock", F.lit(None).cast("timestamp").alias("left_ts"))
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (
        ("first", "struct<created_ts:timestamp,record_id:bigint>"), ("last_ts", "timestamp"), ("name", "string"),
        ("airblock", "string"))]
    closing = F.struct((F.col("visit_no") - 1).alias("visit_no"), *nothing, F.col("created_ts").alias("left_ts"))
    ends = F.when((F.col("_start") == 1) & (F.col("visit_no") > 1), F.array(own, closing)).otherwise(F.array(own))
    return (numbered.select(*KEY, F.inline(ends))
            .groupBy(*KEY, "visit_no")
            .agg(F.min("first").alias("first"), F.max("last_ts").alias("last_ts"), F.max("left_ts").alias("left_ts"),
                 F.count("first").alias("n_positions"), F.min("name").alias("name"), F.min("airblock").alias("airblock"))
            .select(F.col("first.record_id").alias("entry_record_id"), *KEY, "name", "airblock",
                    F.col("first.created_ts").alias("entered_ts"), "last_ts", "left_ts", "n_positions"))


def sector_dwell_times(visits: DataFrame) -> DataFrame:
    """How long aircraft stay in each known sector block.

    A visit's dwell time is ``left_ts - entered_ts`` in seconds: from its entry to the
    entry of the aircraft's next visit.  An aircraft's last visit has no end and counts
    in ``n_visits`` only.  All aggregates are mergeable, so a busy sector is summed in
    parallel.
    """
    dwell = ((F.unix_millis("left_ts") - F.unix_millis("entered_ts")) / 1000.0).alias("_dwell")
    return (visits.where(F.col("name") != F.lit(UNKNOWN_SECTOR))
            .select("aircraft_id", "name", "airblock", "left_ts", dwell)
            .groupBy("name", "airblock")
            .agg(F.count(F.lit(1)).alias("n_visits"), F.countDistinct("aircraft_id").alias("n_aircraft"),
                 F.count("left_ts").alias("n_closed"), F.sum("_dwell").alias("total_dwell_s"),
                 F.avg("_dwell").alias("mean_dwell_s"), F.max("_dwell").alias("max_dwell_s")))


def sector_occupancy_peaks(visits: DataFrame, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """The greatest number of aircraft inside each known sector block at the same time.

    A visit occupies its sector from ``entered_ts`` up to, not including, ``left_ts``; an
    aircraft's last visit ends at its last position ``last_ts``.  Each visit becomes an
    entry (+1) and an exit (-1) event; a running sum over each sector's events in time
    order, exits before entries at equal times, is the occupancy, and its maximum the
    peak.  A visit of a single moment counts at that moment, so its exit comes last.  The
    running sum goes through the segmented scan, so a busy sector is split into time ranges
    rather than summed in one task.
    """
    known = visits.where(F.col("name") != F.lit(UNKNOWN_SECTOR))
    end = F.coalesce(F.col("left_ts"), F.col("last_ts"))
    events = (known.select("name", "airblock", "aircraft_id", F.col("entered_ts").alias("_ts"),
                           F.lit(1).alias("_delta"), F.lit(1).alias("_turn"))
              .unionByName(known.select("name", "airblock", "aircraft_id", end.alias("_ts"), F.lit(-1).alias("_delta"),
                                        F.when(end > F.col("entered_ts"), 0).otherwise(2).alias("_turn")))
              .withColumn("_t", F.unix_millis("_ts")))
    keys, order = ["name", "airblock"], ["_t", "_turn", "aircraft_id"]
    seg = split_hot_keys(events, keys, "_t", order, segment_rows)
    occupancy = running_aggregates(seg, keys, order, {"_occ": ("sum", "_delta")})
    return occupancy.groupBy(*keys).agg(
        F.sum(F.when(F.col("_delta") > 0, 1).otherwise(0)).cast("bigint").alias("n_visits"),
        F.max("_occ").cast("bigint").alias("peak_aircraft"))


HOUR_MS = 3_600_000


def sector_capacity_alerts(visits: DataFrame, capacities: DataFrame,
                           segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Hours in which more aircraft were in a sector block at once than its capacity allows.

    ``capacities`` holds ``(capacity_id, name, airblock, capacity)``; the entry with the
    greatest id holds, and a block without one, or with a null capacity, has no limit.  An
    aircraft is present from ``entered_ts`` until ``left_ts``, that moment excluded, through
    ``last_ts`` on its last visit, and always at ``entered_ts``.

    Times are whole milliseconds, so each stay is a range of them.  Ranges are cut at the
    hours, and a running sum of arrivals and departures, departures first, gives the peak of
    each hour; blocks without a limit are left out before that.
    """
    limits = (capacities.groupBy("name", "airblock").agg(F.max_by("capacity", "capacity_id").alias("capacity"))
              .where(F.col("capacity").isNotNull()))
    entered = F.unix_millis("entered_ts")
    until = F.when(F.col("left_ts").isNull(), F.unix_millis("last_ts") + 1).otherwise(
        F.greatest(F.unix_millis("left_ts"), entered + 1))
    # Of one aircraft's visits only those that begin in the same millisecond can overlap.
    stays = (visits.where(F.col("name") != F.lit(UNKNOWN_SECTOR))
             .select("name", "airblock", "aircraft_id", entered.alias("_from"), until.alias("_until"))
             .join(limits, ["name", "airblock"])
             .groupBy("name", "airblock", "capacity", "aircraft_id", "_from").agg(F.max("_until").alias("_until")))
    hours = F.sequence(F.floor(F.col("_from") / HOUR_MS), F.floor((F.col("_until") - 1) / HOUR_MS))
    hourly = stays.withColumn("_hour", F.explode(hours)).select(
        "_hour", "name", "airblock", "capacity", "aircraft_id",
        F.greatest("_from", F.col("_hour") * HOUR_MS).alias("_from"),
        F.least("_until", (F.col("_hour") + 1) * HOUR_MS).alias("_until"))
    events = hourly.select("_hour", "name", "airblock", "capacity", "aircraft_id", F.inline(F.array(
        F.struct(F.col("_from").alias("_t"), F.lit(1).alias("_delta")),
        F.struct(F.col("_until").alias("_t"), F.lit(-1).alias("_delta")))))
    keys, order = ["_hour", "name", "airblock"], ["_t", "_delta", "aircraft_id"]
    present = running_aggregates(split_hot_keys(events, keys, "_t", order, segment_rows), keys, order,
                                 {"_present": ("sum", "_delta")})
    return (present.groupBy(*keys, "capacity").agg(F.max("_present").cast("bigint").alias("peak"))
            .where(F.col("peak") > F.col("capacity"))
            .select(F.timestamp_millis(F.col("_hour") * HOUR_MS).alias("hour"), "name", "airblock", "peak", "capacity"))
