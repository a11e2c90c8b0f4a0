"""Small inputs built by the tests.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyfold import schemas

POSITION_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("msg_type", T.StringType()),
    T.StructField("aircraft_id", T.StringType()), T.StructField("created_ts", T.TimestampType()),
    T.StructField("altitude", T.DoubleType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("streamed_ms", T.LongType()),
])

EPOCH = dt.datetime(2024, 1, 1)


def adsb_line(aircraft: str, when: dt.datetime, lat: float | str = "", lon: float | str = "",
              altitude: float | str = "", msg_type: str = "3") -> str:
    """A 22-field ADS-B line (invented values)."""
    f = [""] * 22
    f[0], f[1], f[4] = "MSG", msg_type, aircraft
    f[6], f[7] = when.strftime("%Y/%m/%d"), when.strftime("%H:%M:%S.") + f"{when.microsecond // 1000:03d}"
    f[8], f[9] = f[6], f[7]
    f[11], f[14], f[15] = str(altitude), str(lat), str(lon)
    return ",".join(f)


def positions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (record_id, aircraft_id, created_ts, lat, lon[, altitude])."""
    full = []
    for r in rows:
        rid, ac, ts, lat, lon = r[:5]
        alt = r[5] if len(r) > 5 else 0.0
        full.append((rid, "MSG3", ac, ts, float(alt), float(lat), float(lon), 0))
    return spark.createDataFrame(full, POSITION_SCHEMA)


def feed(spark: SparkSession, values: list[str], start_id: int = 1) -> DataFrame:
    rows = [(start_id + i, i % 4, v, EPOCH + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.ADSB_FEED)


def lines(spark: SparkSession, values: list[str], batch_of=lambda i: 0) -> DataFrame:
    rows = [(i + 1, EPOCH + dt.timedelta(seconds=5 * batch_of(i)), "a" if i % 2 == 0 else "b", v)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.TEXT_LINES)


def ticks(spark: SparkSession, values: list[str]) -> DataFrame:
    rows = [(i + 1, EPOCH + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.PRICE_TICKS)


def catalogue(spark: SparkSession, lines_: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(lines_)), schemas.SECTOR_CATALOGUE)
