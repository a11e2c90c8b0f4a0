"""SimHash near-duplicates, with pivot distance tables cutting the comparisons.

Each distinct fingerprint gets its Hamming distances to a set of reference fingerprints, the
pivots.  Two fingerprints within ``max_bits`` of each other differ by at most that much in
every one of these coordinates, so most pairs fall to a comparison of coordinates and only the
survivors are verified bit by bit.

Which pairs meet at all follows from the pigeonhole principle: of ``max_bits + 2`` blocks of
bits, a linked pair agrees in at least two.  Fingerprints are grouped by every two blocks; a
group emits links that join its members, never all of its pairs, and a large group is dealt
over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.components import component_roots
from skyfold.llm.tables import read_table, set_aside, stored
from skyfold.session import ship_package

HASH_SEED = 42
PIVOTS = 16
CELL_ROWS = 2048  # members of a group that one task compares with as many others
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text: bit by bit, the majority of its shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    total = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = hashes[start:start + SHINGLES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``print``, the fingerprint of ``text`` as a signed long, of every row, after the other columns."""
    names = [c for c in docs.columns if c != "text"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((text_fingerprint(t, shingle_words) for t in batch["text"].to_pylist()),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(prints.view(np.int64))], [*names, "print"])

    schema = ", ".join(f"{c} {t}" for c, t in docs.select(names).dtypes)
    return docs.mapInArrow(compute, f"{schema}, print long")


def pivot_distances(fingerprint: Column) -> list[Column]:
    """Distances to the pivots, eight to a long with a byte for each."""
    pivots = [xxhash.xxh64_intdigest(str(i)) - (1 << 63) for i in range(PIVOTS)]
    packed = []
    for start in range(0, PIVOTS, 8):
        column = F.lit(0).cast("long")
        for i, pivot in enumerate(pivots[start:start + 8]):
            column = column.bitwiseOR(F.shiftleft(F.bit_count(fingerprint.bitwiseXOR(F.lit(pivot))).cast("long"), 8 * i))
        packed.append(column.alias(f"pivots{start // 8}"))
    return packed


def block_masks(max_bits: int) -> list[int]:
    """For every two of ``max_bits + 2`` blocks, the mask of their bits as a signed long."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def joining_links(prints: np.ndarray, pivots: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect whatever is connected among ``prints``: at most one for each of them.

    Yields an index and the indices newly reached from it.
    """
    waiting = np.arange(len(prints))
    reached: list[int] = []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        i = reached.pop()
        survives = np.abs(pivots[waiting] - pivots[i]).max(axis=1, initial=0) <= max_bits
        survives[survives] = np.bitwise_count(prints[waiting[survives]] ^ prints[i]) <= max_bits
        if survives.any():
            found = waiting[survives]
            yield i, found
            reached += found.tolist()
            waiting = waiting[~survives]


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of another."""
    keys = F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in block_masks(max_bits)))
    grouped = distinct.select("print", *pivot_distances(F.col("print")), F.posexplode(keys).alias("blocks", "key"))
    sizes = grouped.groupBy("blocks", "key").agg(F.count("*").alias("members")).where("members > 1")
    # A group of more than CELL_ROWS is cut into parts, and every two parts meet in a cell.
    parts = F.ceil(F.col("members") / CELL_ROWS).cast("int")
    cells = (grouped.join(sizes, ["blocks", "key"])
             .withColumn("part", F.pmod(F.xxhash64("print"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("blocks", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "print", "pivots0", "pivots1"))
    cell = ["blocks", "key", "low", "high"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def of(rows: pa.Table) -> pa.RecordBatch:
            prints = rows["print"].to_numpy().view(np.uint64)
            pivots = np.stack([rows["pivots0"].to_numpy(), rows["pivots1"].to_numpy()], 1).view(np.int8).reshape(-1, PIVOTS)
            columns = [rows[c].to_numpy() for c in cell]
            new = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
            a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for start, end in zip([0, *new], [*new, len(prints)]):
                for i, found in joining_links(prints[start:end], pivots[start:end], max_bits):
                    a.append(np.repeat(prints[start + i], len(found)))
                    b.append(prints[start + found])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

        held: pa.Table | None = None
        for batch in batches:
            held = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
            last = [held[c][-1].as_py() for c in cell]
            same = np.logical_and.reduce([held[c].to_numpy() == v for c, v in zip(cell, last)])
            complete = int(np.argmax(same))  # the last cell may go on in the next batch
            if complete:
                yield of(held.slice(0, complete))
                held = held.slice(complete)
        if held is not None and len(held):
            yield of(held)

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(links, "a long, b long")


def grouped_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``print``, ``first_doc`` (its smallest ``doc_id``) and ``root``, which names its group, of all distinct fingerprints."""
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = component_roots(linked_fingerprints(distinct, max_bits))
    return (distinct.join(roots, distinct["print"] == roots["node"], "left")
            .select("print", "first_doc", F.coalesce("root", "print").alias("root")))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Rows are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, the row's own included.
    Letters A-Z count as lower case and words are separated by ASCII white space.  A text
    without words, null included, has fingerprint zero and is linked like any other; one with
    fewer words than a shingle is a single shingle.  Rows with a null ``doc_id`` are grouped
    but never name a group; a group of only such rows has a null ``component_id``.
    """
    ship_package(docs.sparkSession)
    prints = stored(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words), "fingerprints")
    grouped = grouped_fingerprints(prints, max_bits)
    # Most fingerprints stand alone, so only the linked ones need the minimum of their group.
    firsts = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return prints.join(grouped.join(firsts, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, by 3-word shingles and 3 bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest ``doc_id``.

    Where different texts share a ``doc_id``, each still stands for its own group.  Rows
    without ``doc_id`` all stay.
    """
    ship_package(docs.sparkSession)
    own, restored = set_aside(docs, "doc_id", "text")
    keyed = own.withColumn("_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    prints = stored(fingerprints(keyed.select("doc_id", "_key", "text"), shingle_words), "fingerprints")
    firsts = (prints.where("doc_id is not null").groupBy("print").agg(F.min(F.struct("doc_id", "_key")).alias("first"))
              .join(grouped_fingerprints(prints, max_bits), "print")
              .groupBy("root").agg(F.min("first").alias("first")).select("first.*"))
    return (keyed.join(firsts, ["doc_id", "_key"], "left_semi").dropDuplicates(["doc_id", "_key"])
            .select(*restored).union(docs.where("doc_id is null")))
