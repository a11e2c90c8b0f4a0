"""Jobs over the text feed and the word-count archive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators import feeds
from skyfold.operators import words as wd
from skyfold.session import run_dir
from skyfold.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.split_words(lines(spark, tables_dir))


def normalize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.normalize_words(lines(spark, tables_dir))


def merge_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two receivers (channels 'a' and 'b') merged back into one feed."""
    text = lines(spark, tables_dir)
    return feeds.merge_feeds(text.where(F.col("channel") == "a"), text.where(F.col("channel") == "b"))


def distinct_word_rate(spark: SparkSession, tables_dir: str, interval_s: float = 5.0) -> DataFrame:
    return wd.distinct_word_rate(split_words(spark, tables_dir), interval_s)


def distinct_word_rate_approx(spark: SparkSession, tables_dir: str, interval_s: float = 5.0) -> DataFrame:
    return wd.distinct_word_rate(split_words(spark, tables_dir), interval_s, approximate=True)


def scan_count_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.committed_archive_rows(read_table(spark, tables_dir, "count_archive"))


def archive_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.archive_totals(scan_count_archive(spark, tables_dir))


def run_file_word_count(spark: SparkSession, input_path: str, output_dir: str, fmt: str = "parquet",
                        value_col: str = "value") -> str:
    """Batch job: count normalised words over a text input and write the totals.

    ``input_path`` is a Parquet table with a text column or, with ``fmt='text'``, plain
    text files; the totals go to ``output_dir`` as Parquet.
    """
    src = spark.read.text(input_path) if fmt == "text" else spark.read.parquet(input_path)
    tokens = wd.normalize_words(src.select(value_col), value_col, keep=())
    wd.word_count(tokens).write.mode("errorifexists").parquet(output_dir)
    return output_dir


def file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_file_word_count(spark, f"{tables_dir}/text_lines.parquet", os.path.join(run_dir(spark, "wc"), "counts"))
    return spark.read.parquet(out)
