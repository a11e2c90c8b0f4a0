"""Word counting over text lines: token tables, per-batch and cumulative counts, archives."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.text import has_raw_tokens, normalized_tokens, raw_tokens
from skyfold.operators.segments import DEFAULT_SEGMENT_ROWS, running_aggregates, split_hot_keys

# Path components starting with these characters are hidden or uncommitted output.
HIDDEN_PREFIXES = ("_", ".")


def split_words(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("line_id", "batch_ts")) -> DataFrame:
    """One row per raw token ``(..., pos, word)``: split at single spaces, case and punctuation kept."""
    return (lines.where(has_raw_tokens(F.col(value_col)))
            .select(*keep, F.posexplode(raw_tokens(F.col(value_col))).alias("pos", "word")))


def normalize_words(lines: DataFrame, value_col: str = "value",
                    keep: tuple[str, ...] = ("line_id", "batch_ts")) -> DataFrame:
    """One row per normalised token ``(..., pos, word)``; ``pos`` counts kept tokens only."""
    return lines.select(*keep, F.posexplode(normalized_tokens(F.col(value_col))).alias("pos", "word"))


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences of each distinct word (map-side partial counts, then one shuffle)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def batch_word_count(tokens: DataFrame, batch_col: str = "batch_ts") -> DataFrame:
    """Occurrences of each word within each batch; counts restart with every batch."""
    return tokens.groupBy(batch_col, "word").agg(F.count(F.lit(1)).alias("count"))


def distinct_word_rate(tokens: DataFrame, interval_s: float = 5.0, approximate: bool = False,
                       rsd: float = 0.01, batch_col: str = "batch_ts") -> DataFrame:
    """Distinct words per second of batch interval in each batch with tokens.

    ``approximate=True`` uses theta sketches, which merge before the shuffle and never hold a
    batch's vocabulary in one place: exact up to about ``1 / rsd ** 2`` distinct words, and
    with a relative standard deviation of at most ``rsd`` beyond.
    """
    if not approximate:
        distinct = F.countDistinct("word")
    else:
        word = F.concat(F.lit("="), "word")  # a sketch ignores empty strings, which are words here
        distinct = F.theta_sketch_estimate(F.theta_sketch_agg(word, min(26, max(4, ceil(2 * log2(1 / rsd))))))
    counts = tokens.groupBy(batch_col).agg(distinct.cast("bigint").alias("n_distinct"))
    return counts.withColumn("per_second", F.col("n_distinct") / F.lit(float(interval_s)))


def committed_archive_rows(archive: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Archive rows outside hidden or uncommitted paths (a component starting with '_' or '.')."""
    return (archive.where(~F.col(file_col).rlike(r"(^|/)[._]"))
            .withColumn("count", F.col("count").cast("bigint")))


def archive_totals(archive_rows: DataFrame) -> DataFrame:
    """Total count of each word over all archived batches (exact, case-sensitive words)."""
    return archive_rows.groupBy("word").agg(F.sum(F.col("count").cast("bigint")).alias("count"))


def running_word_count(tokens: DataFrame, segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """The running count of each word at every occurrence, in ``(line_id, pos)`` order.

    A frequent word is split into ``line_id`` ranges, so no single task counts all of its
    occurrences.
    """
    seg = split_hot_keys(tokens.select("line_id", "pos", "word"), ["word"], "line_id", ["line_id", "pos"],
                         segment_rows)
    out = running_aggregates(seg, ["word"], ["line_id", "pos"], {"count": ("count", F.lit(1))})
    return out.select("line_id", "pos", "word", F.col("count").cast("bigint").alias("count"))
