"""Ingestion: feed envelopes, ADS-B messages, positions, stock ticks and the sector catalogue.

Every parser keeps one output row per input row and marks bad input in an ``error``
column instead of raising, so a job can route rejected rows to a quarantine table and
carry on.  All parsing is built from Spark SQL expressions (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions import geo
from skyfold.functions.parsing import (
    ADSB_TIME_FORMAT,
    DECIMAL_PATTERN,
    fence,
    only_empty_after,
    parse_decimal,
    parse_decimal_or,
    parse_int64,
    split_keep,
)

# Separator between payload and publish time in a feed record.
ENVELOPE_SEPARATOR = "___"
# Message types that carry coordinates: airborne (MSG3) and surface (MSG2) positions.
POSITION_TYPES = ("MSG2", "MSG3")
# Error codes written to the ``error`` column.
BAD_ENVELOPE = "bad_envelope"
BAD_MESSAGE = "bad_message"
NOT_POSITION = "not_position"
BAD_TICK = "bad_tick"
BAD_SECTOR = "bad_sector"


def _true(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def decode_envelopes(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Split ``PAYLOAD___STREAMED_MS`` records into payload and publish time.

    The value is cut at every separator and trailing empty pieces are discarded; the
    envelope is valid when exactly two pieces remain and the second is a signed 64-bit
    decimal integer.  Invalid (or null) values get ``error = 'bad_envelope'`` and null
    payload and time.  All input columns except the value are kept.
    """
    keep = [c for c in feed.columns if c != value_col]
    # Each intermediate is its own column, so it is computed once per row and shared.
    pieces = feed.select(*keep, F.col(value_col).isNotNull().alias("_present"),
                         split_keep(F.col(value_col), ENVELOPE_SEPARATOR).alias("_parts"))
    timed = pieces.select(*keep, "_parts", "_present", parse_int64(F.get("_parts", 1)).alias("_ms"))
    valid = _true(F.col("_present") & (F.size("_parts") >= 2) & F.col("_ms").isNotNull()
                  & only_empty_after(F.col("_parts"), 2))
    flagged = timed.select(*keep, "_parts", "_ms", valid.alias("_ok"))
    return fence(flagged.select(
        *keep,
        F.when(F.col("_ok"), F.get("_parts", 0)).alias("payload"),
        F.when(F.col("_ok"), F.col("_ms")).alias("streamed_ms"),
        F.when(~F.col("_ok"), F.lit(BAD_ENVELOPE)).alias("error"),
    ), ["payload", "streamed_ms", "error"])


def with_adsb_fields(df: DataFrame, payload_col: str = "payload", fill: float = 0.0) -> DataFrame:
    """Add the parsed fields of a 22-field ADS-B line as ``_msg_type`` ... ``_lon`` columns.

    Fields are zero-based after splitting at every comma; missing trailing fields count
    as blank.  ``_created_ts`` is null when fields 6 and 7 do not form a real
    ``yyyy/MM/dd HH:mm:ss.SSS`` time (always in UTC); numbers
    default to ``fill``.
    """
    split = df.select("*", split_keep(F.col(payload_col), ",").alias("_f"))

    def field(i: int) -> Column:
        return F.coalesce(F.get("_f", i), F.lit(""))

    created = F.try_to_timestamp(F.concat(F.get("_f", 6), F.lit(" "), F.get("_f", 7), F.lit(" +00:00")),
                                 F.lit(f"{ADSB_TIME_FORMAT} xxx"))
    parsed = split.select(
        *df.columns,
        F.concat(field(0), field(1)).alias("_msg_type"),
        field(4).alias("_aircraft_id"),
        created.alias("_created_ts"),
        parse_decimal_or(F.get("_f", 11), fill).alias("_altitude"),
        parse_decimal_or(F.get("_f", 14), fill).alias("_lat"),
        parse_decimal_or(F.get("_f", 15), fill).alias("_lon"),
    )
    return parsed


MESSAGE_COLUMNS = ["msg_type", "aircraft_id", "created_ts", "altitude", "lat", "lon"]


def _typed(c: str) -> Column:
    return F.when(F.col("_created_ts").isNotNull(), F.col("_" + c)).alias(c)


def ingest_messages(decoded: DataFrame, fill: float = 0.0, key_cols: tuple[str, ...] = ("record_id",),
                    keep_cols: tuple[str, ...] = ("streamed_ms",), payload_col: str = "payload") -> DataFrame:
    """Typed ADS-B messages from decoded payloads (rows with a valid envelope only).

    A row whose creation time is missing or not a real date gets ``error =
    'bad_message'`` and nulls in the parsed columns; otherwise ``error`` is null.
    Re-delivered duplicates are kept as separate rows.
    """
    src = decoded.where(F.col("error").isNull()) if "error" in decoded.columns else decoded
    parsed = with_adsb_fields(src.select(*key_cols, *keep_cols, payload_col), payload_col, fill)
    return fence(parsed.select(
        *key_cols,
        *[_typed(c) for c in MESSAGE_COLUMNS],
        *keep_cols,
        F.when(F.col("_created_ts").isNull(), F.lit(BAD_MESSAGE)).alias("error"),
    ), [*MESSAGE_COLUMNS, "error"])


def filter_positions(messages: DataFrame) -> DataFrame:
    """Error-free messages of type MSG2 or MSG3 (exact, case-sensitive), without ``error``."""
    return (messages.where(F.col("error").isNull() & F.col("msg_type").isin(*POSITION_TYPES))
            .drop("error"))


def feed_positions(feed: DataFrame, fill: float = 0.0) -> DataFrame:
    """Raw feed records to positions: decode, parse and keep MSG2/MSG3 rows."""
    return filter_positions(ingest_messages(decode_envelopes(feed.select("record_id", "value")), fill))


def classify_feed(feed: DataFrame) -> DataFrame:
    """Every feed record with its ingestion outcome in ``error``.

    ``bad_envelope``, ``bad_message`` or ``not_position``; null for records that become
    positions.  Used for quarantine tables and the reject summary.
    """
    decoded = with_adsb_fields(decode_envelopes(feed))
    outcome = (F.when(F.col("error").isNotNull(), F.col("error"))
               .when(F.col("_created_ts").isNull(), F.lit(BAD_MESSAGE))
               .when(~F.col("_msg_type").isin(*POSITION_TYPES), F.lit(NOT_POSITION)))
    return fence(decoded.select(*[c for c in decoded.columns if not c.startswith("_") and c != "error"],
                                outcome.alias("error")), ["error"])


def ingest_rejects_summary(feed: DataFrame) -> DataFrame:
    """Records failing each ingestion check per UTC hour of broker time."""
    return (classify_feed(feed.select("record_id", "received_ts", "value"))
            .where(F.col("error").isNotNull())
            .groupBy(F.date_trunc("hour", "received_ts").alias("hour"), "error")
            .agg(F.count(F.lit(1)).alias("n")))


def ingest_ticks(ticks: DataFrame, value_col: str = "value", seq_col: str = "tick_id",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """``STOCK,PRICE`` lines to ticks ``(seq, stock, price, error)``.

    Split at every comma with trailing empty fields discarded; valid only when exactly two
    fields remain and the second (spaces trimmed) is a decimal number, exponent allowed.
    The stock is kept exactly as written.  Bad lines get ``error = 'bad_tick'``.
    """
    staged = ticks.select(F.col(seq_col).alias("seq"), *keep, split_keep(F.col(value_col), ",").alias("_parts"))
    priced = staged.select("*", parse_decimal(F.get("_parts", 1)).alias("_price"))
    valid = _true((F.size("_parts") >= 2) & F.col("_price").isNotNull() & only_empty_after(F.col("_parts"), 2))
    flagged = priced.select("*", valid.alias("_ok"))
    return fence(flagged.select(
        "seq", *keep,
        F.when(F.col("_ok"), F.get("_parts", 0)).alias("stock"),
        F.when(F.col("_ok"), F.col("_price")).alias("price"),
        F.when(~F.col("_ok"), F.lit(BAD_TICK)).alias("error"),
    ), ["stock", "price", "error"])


# WKT grammar accepted for sector boundaries: POLYGON with one or more rings of numeric
# "lon lat" pairs; keyword case-insensitive, whitespace free around the punctuation.  Rings and
# points are split first and each point is checked by itself: one pattern for a whole ring
# would need stack space for every vertex.
POLYGON_PATTERN = r"(?is)^\s*POLYGON\s*\(\s*\((.*)\)\s*\)\s*$"
_NUMBER = DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z").replace("(", "(?:")
POINT_PATTERN = rf"^\s*({_NUMBER})\s+({_NUMBER})\s*\z"


def _parse_rings(boundary: Column) -> Column:
    """Rings of points; the coordinates of a malformed point are null."""
    def coordinate(point: Column, i: int) -> Column:
        return F.regexp_extract(point, POINT_PATTERN, i).try_cast("double")

    rings = F.split(F.regexp_extract(boundary, POLYGON_PATTERN, 1), r"\)\s*,\s*\(", -1)
    return F.transform(rings, lambda r: F.transform(F.split(r, ",", -1), lambda p: F.struct(
        coordinate(p, 1).alias("x"), coordinate(p, 2).alias("y"))))


def load_sectors(catalogue: DataFrame, line_col: str = "line", ord_col: str = "line_no") -> DataFrame:
    """Sector catalogue lines to an ordered polygon table.

    A trailing carriage return is dropped, all double quotes removed, and the line split at
    ``;``: name = 0, air block = 4, flight levels = 5 and 6 (0.0 if not numbers), boundary
    WKT = 7.  A line is valid with at least 8 fields and a POLYGON whose rings are closed
    and have at least 4 points.  ``sector_ord`` (the line number) is the match priority.
    Invalid lines get ``error = 'bad_sector'`` and null parsed columns.  Valid rows also
    carry ``rings``, the polygon ``edges``, the bounding box and ``sector_key``, a hash of
    name, air block and parsed rings that identifies equal sectors.
    """
    if not catalogue.isStreaming:
        # A catalogue file is small and arrives as one split; spread its lines so the WKT
        # parsing runs on every core rather than in a single task.
        parallelism = catalogue.sparkSession.sparkContext.defaultParallelism
        catalogue = catalogue.repartition(min(max(parallelism, 1), 256), F.col(ord_col))
    clean = F.regexp_replace(F.regexp_replace(F.col(line_col), "\r$", ""), '"', "")
    f = split_keep(clean, ";")
    boundary = F.get(f, 7)
    wkt_ok = _true((F.size(f) >= 8) & boundary.rlike(POLYGON_PATTERN))
    rings = F.when(wkt_ok, _parse_rings(boundary))
    closed = F.forall(rings, lambda r: (F.size(r) >= 4)
                      & F.forall(r, lambda p: p["x"].isNotNull() & p["y"].isNotNull())
                      & (r.getItem(0)["x"] == F.element_at(r, -1)["x"])
                      & (r.getItem(0)["y"] == F.element_at(r, -1)["y"]))
    staged = catalogue.select(
        F.col(ord_col).cast("bigint").alias("sector_ord"),
        F.get(f, 0).alias("_name"), F.get(f, 4).alias("_airblock"),
        parse_decimal_or(F.get(f, 5), 0.0).alias("_lower_fl"),
        parse_decimal_or(F.get(f, 6), 0.0).alias("_upper_fl"),
        boundary.alias("_boundary"), rings.alias("_rings"),
        _true(wkt_ok & closed).alias("_ok"),
    )
    ok = F.col("_ok")
    out = staged.select(
        "sector_ord",
        *[F.when(ok, F.col("_" + c)).alias(c) for c in
          ("name", "airblock", "lower_fl", "upper_fl", "boundary", "rings")],
        F.when(ok, F.size("_rings")).alias("n_rings"),
        F.when(~ok, F.lit(BAD_SECTOR)).alias("error"),
    )
    pts = F.flatten("rings")
    full = out.select(
        "*",
        geo.ring_edges(F.col("rings")).alias("edges"),
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("min_x"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("max_x"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("min_y"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("max_y"),
        F.when(F.col("error").isNull(),
               F.sha2(F.to_json(F.struct("name", "airblock", "rings")), 256)).alias("sector_key"),
    )
    return fence(full, [c for c in full.columns if c != "sector_ord"])


SECTOR_COLUMNS = ["sector_ord", "name", "airblock", "lower_fl", "upper_fl", "boundary", "n_rings", "error"]
