"""Schemas of the raw inputs, used when a table is read as a stream."""

from pyspark.sql import types as T

ADSB_FEED = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
])

DELIVERY_LOG = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("batch_ms", T.LongType()),
    T.StructField("finished_ms", T.LongType()),
])

ADSB_ARCHIVE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SECTOR_CATALOGUE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PRICE_TICKS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("value", T.StringType()),
])

COUNT_ARCHIVE = T.StructType([
    T.StructField("batch_ms", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.IntegerType()),
])

BY_NAME = {
    "adsb_feed": ADSB_FEED,
    "delivery_log": DELIVERY_LOG,
    "adsb_archive": ADSB_ARCHIVE,
    "sector_catalogue": SECTOR_CATALOGUE,
    "price_ticks": PRICE_TICKS,
    "text_lines": TEXT_LINES,
    "count_archive": COUNT_ARCHIVE,
}
