"""Exact duplicates: documents whose texts are the same but for white space.

Texts are grouped by a 128-bit hash, so that only hashes are shuffled.  Two different texts may
share a hash, by bad luck or by intent.  The smallest and the largest text of each group with
more than one row are therefore compared byte by byte; where they differ, the texts themselves
tell the rows of that hash apart.  Both are combined within each task first, so a group may hold any
share of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.tables import read_table, stored

WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def first_half(digest: Column) -> Column:
    """128 bits of a SHA-256 digest."""
    return F.substring(digest, 1, 16)


def hashed_texts(docs: DataFrame, content_hash: Callable[[Column], Column]) -> DataFrame:
    """``doc_id``, ``chars``, ``text`` without white space, its SHA-256 ``digest`` and ``hash`` of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = docs.select(F.col("doc_id"), F.char_length(text).alias("chars"), without_white_space(text).alias("text"))
    digests = bare.withColumn("digest", F.unhex(F.sha2("text", 256)))
    return digests.withColumn("hash", content_hash(F.col("digest")))


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = first_half) -> DataFrame:
    """Group and verdict of every row of ``docs`` (``doc_id``, ``text``; others ignored).

    Returns ``doc_id``, ``keep_id`` (the document that stays for this one), ``group_size``,
    ``kept`` and ``digest``, the SHA-256 of the text without white space.  Of equal texts the
    longest original stays, then the one with the smallest ``doc_id``; a row without ``doc_id``
    comes last.  Exactly one row of a group is kept, also where rows are repeated.  Null texts are
    empty, and all empty texts are equal.  An empty table gives an empty result.
    """
    hashes = hashed_texts(docs, content_hash)
    rows = stored(hashes.select("doc_id", "chars", "digest", "hash", F.lit("").alias("clash"),
                                F.monotonically_increasing_id().alias("row")), "text-hashes")
    shared = rows.groupBy("hash").count().where("count > 1").select("hash")
    clashes = stored(hashes.join(shared, "hash", "left_semi").groupBy("hash")
                     .agg(F.min("text").alias("low"), F.max("text").alias("high")).where("low != high").select("hash"), "hash-clashes")
    if not clashes.isEmpty():
        told_apart = hashes.join(clashes.withColumn("clashes", F.lit(True)), "hash", "left")
        rows = stored(told_apart.select("doc_id", "chars", "digest", "hash", F.when(F.col("clashes"), F.col("text")).otherwise("").alias("clash"),
                                        F.monotonically_increasing_id().alias("row")), "text-hashes")

    order = F.struct((-F.col("chars")).alias("chars"), F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    groups = (rows.groupBy("hash", "clash").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
              .where("group_size > 1"))
    return rows.join(groups, ["hash", "clash"], "left").select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("first").isNull() | (F.col("row") == F.col("first.row"))).alias("kept"), "digest")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
