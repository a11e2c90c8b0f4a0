"""Quality rules: text statistics, and lines that too many documents of a host share.

Boilerplate (navigation, licence lines, cookie notices) repeats across the documents of a
host.  Every line is normalised and hashed, the distinct documents that hold it are counted
per host, and lines above the limit are removed everywhere but in the first document that
has them, one without id coming last.  A document that loses most of its characters this way carries little of its own
and is rejected, as are documents that fail the basic statistics.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.tables import read_table, set_aside, stored

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


@dataclass(frozen=True)
class LineLimits:
    """A line is boilerplate when more than ``min_documents`` distinct documents of its host
    hold it, however many documents the host has.  A document is rejected when less than
    ``min_left`` of the characters in its words are left."""

    min_documents: int = 20
    min_left: float = 0.3


def line_key(line: Column) -> Column:
    """Hash of a line without case and with runs of white space as one space."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"\s+", " ")))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Statistics of each row's whole text (null counts as empty), and its lines.

    * ``n_words``, ``word_chars``: words and the code points in them
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words inside three-word windows that occur at least twice
    * ``base_failed``: fewer than 50 words, or over half of them in repeated windows
    * ``lines``: ``line`` (hash) and ``chars``, the code points in words, of every line with a word

    ``text_key`` tells apart rows that share a ``doc_id``; ``host`` is the ``source``, a null
    one being a host of its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id", F.coalesce(F.col("source"), F.lit("")).alias("host"), F.xxhash64(text).alias("text_key"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        lines_with_words(text).alias("text_lines"))
    # A window is its hash, with the low bits giving way to its position: sorting plain numbers
    # then brings equal windows together, and the words themselves settle whether they are equal.
    bits = F.expr("cast(coalesce(ceil(log2(size(words) + 1)), 0) as int)")
    packed = split.withColumn("bits", bits).withColumn("windows", F.expr("""
        sort_array(transform(sequence(0, greatest(size(words) - 3, 0)), i ->
            shiftleft(shiftright(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), bits), bits) | i))
        """))
    equal_next = packed.withColumn("equal_next", F.expr("""
        filter(sequence(0, size(windows) - 1), i ->
            shiftrightunsigned(get(windows, i) ^ get(windows, i + 1), bits) = 0
            and forall(array(0, 1, 2), k -> get(words, cast(get(windows, i) & (shiftleft(1L, bits) - 1) as int) + k)
                                          = get(words, cast(get(windows, i + 1) & (shiftleft(1L, bits) - 1) as int) + k)))"""))
    positions = equal_next.withColumn("repeated", F.expr("""
        array_sort(array_distinct(flatten(transform(equal_next, i -> array(
            cast(get(windows, i) & (shiftleft(1L, bits) - 1) as int),
            cast(get(windows, i + 1) & (shiftleft(1L, bits) - 1) as int))))))"""))
    covered = F.expr("""
        aggregate(repeated, named_struct('upto', 0, 'total', 0L),
            (a, p) -> named_struct('upto', p + 3, 'total', a.total + p + 3 - greatest(p, a.upto)),
            a -> a.total)""")
    return positions.select(
        "doc_id", "host", "text_key",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("text_lines") - F.size(F.array_distinct("text_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.transform("text_lines", lambda x: F.struct(
            line_key(x).alias("line"), F.char_length(F.regexp_replace(x, SPACE, "")).alias("chars"))).alias("lines"),
    ).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def frequent_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    """The boilerplate lines of each host: ``host``, ``line``, ``n_documents`` and ``first``,
    the document that keeps the line.  Exact copies of a text count as one document."""
    return (lines.groupBy("host", "line", "text_key").agg(F.min("doc_id").alias("doc_id"))
            .groupBy("host", "line").agg(F.count("*").alias("n_documents"),
                F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("first"))
            .where(F.col("n_documents") > limits.min_documents))


def judge_documents(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (``doc_id``, ``text``, ``source``; others ignored).

    Adds to the statistics: ``removed_chars`` (characters of words in removed lines), ``removed_lines``
    (their hashes) and ``kept``.  Rows with equal ``doc_id`` and text get equal verdicts, each
    its own row.  An empty text fails the basic statistics; an empty table gives an empty result.
    """
    stats = stored(text_statistics(docs).withColumn("row", F.monotonically_increasing_id()), "text-statistics")
    lines = stats.select("row", "host", "doc_id", "text_key", F.inline("lines"))
    removed = (lines.join(frequent_lines(lines, limits), ["host", "line"])
               .where(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))))
               .groupBy("row").agg(F.sum("chars").alias("removed_chars"), F.collect_set("line").alias("removed_lines")))
    left = F.col("word_chars") - F.coalesce("removed_chars", F.lit(0))
    return stats.drop("lines").join(removed, "row", "left").select(
        "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce("removed_chars", F.lit(0)).alias("removed_chars"), "removed_lines",
        (~F.col("base_failed") & (left >= limits.min_left * F.col("word_chars"))).alias("kept"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge_documents(read_table(spark, tables_dir, "documents")).drop("text_key", "removed_lines")


def clean_documents(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_documents` keeps, with all their columns, without
    their removed lines.  ``n_chars``, where present, follows the shortened text."""
    own, restored = set_aside(docs, "doc_id", "text", "source", "n_chars")
    verdicts = judge_documents(docs, limits).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("removed_lines").alias("_removed")
    ).dropDuplicates(["_id", "_key"])
    left = F.array_join(F.filter(F.split("text", "\n", -1),
                                 lambda x: ~F.array_contains("_removed", line_key(x))), "\n")
    cleaned = {"text": F.when(F.size("_removed") > 0, left).otherwise(F.col("text"))}
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.xxhash64(F.coalesce("text", F.lit(""))))
    if "n_chars" in docs.columns:
        cleaned["n_chars"] = F.when(F.size("_removed") > 0, F.char_length(left).cast(docs.schema["n_chars"].dataType)
                                    ).otherwise(F.col("n_chars"))
    return own.join(verdicts, same).withColumns(cleaned).select(*restored)
