"""Packing documents into training sequences along a space-filling curve.

Each document's token counts are hashed into a vector and projected to a few dimensions; its
place on the Hilbert curve through that space orders the corpus, so documents that share
vocabulary end up in the same or neighbouring sequences.  Along the curve the documents form
one long stream that is cut every ``sequence_tokens`` ids: only the last sequence is short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.running_total import running_total
from skyfold.llm.tables import read_table, stored
from skyfold.llm.tokens import tokenizer_path, word_encoder
from skyfold.session import ship_package

BUCKETS = 1024  # of the hashed token counts
DIMENSIONS = 3
BITS = 16  # of the curve, per dimension


def projection() -> np.ndarray:
    """The fixed random directions that documents are projected to."""
    return np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)


def document_place(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Coordinates of a document, each an integer below ``2 ** BITS``."""
    hashed = (ids * np.uint32(2654435761)) >> np.uint32(32 - 10)
    vector = np.sqrt(np.bincount(hashed, minlength=BUCKETS))
    # Directions have unit variance, so coordinates of a unit vector mostly lie within 3 of zero.
    place = vector @ directions / max(np.linalg.norm(vector), 1e-9)
    return ((np.clip(place, -3, 3) + 3) / 6 * (2**BITS - 1)).astype(np.int64)


def hilbert_keys(places: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of integer coordinates below ``2 ** bits``.

    Neighbours on the curve are neighbours in space.  From the highest bit down, each level
    mirrors or swaps axes so that the curve enters a cell where it left the one before.
    """
    x = places.astype(np.int64).copy()
    axes = x.shape[1]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(axes):
            set_ = (x[:, axis] >> level & 1).astype(bool)
            x[set_, 0] ^= below
            swap = np.where(set_, 0, (x[:, 0] ^ x[:, axis]) & below)
            x[:, 0] ^= swap
            x[:, axis] ^= swap
    for axis in range(1, axes):
        x[:, axis] ^= x[:, axis - 1]
    flips = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[:, -1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = key << 1 | x[:, axis] >> level & 1
    return key


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int) -> DataFrame:
    """Pieces of every row of ``docs`` (``doc_id``, ``text``) and their place in sequences.

    Columns: ``doc_id``, ``start`` (ids of the row before the piece), ``length``, ``ids``
    (the piece, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (in the sequence, from 0 without gaps).  Every row ends with ``end_id``, so a
    null or empty text is one id.  Rows with equal places keep the order of ``doc_id``, nulls
    first; repeated rows are packed one by one; an empty table has no sequences.
    """
    directions = projection()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = [words.encode(t or "") + end for t in batch["text"].to_pylist()]
            places = np.array([document_place(np.frombuffer(x, "<u4"), directions) for x in ids]).reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(hilbert_keys(places)), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "place", "doc_tokens", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, before, n, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "before", "doc_tokens", "ids"))):
                at = 0
                while at < n:
                    sequence, offset = divmod(before + at, sequence_tokens)
                    length = min(sequence_tokens - offset, n - at)
                    rows.append((doc_id, at, length, ids[4 * at:4 * (at + length)], n, sequence, offset))
                    at += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    ship_package(docs.sparkSession)
    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, place long, doc_tokens long, ids binary")
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded-documents", "zstd")
    order = running_total(encoded.select("place", "doc_id", "row", "doc_tokens"), ["place", "doc_id", "row"],
                          "doc_tokens", "before")
    return encoded.select("row", "doc_id", "doc_tokens", "ids").join(order.select("row", "before"), "row").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32``, the unsigned CRC-32 of their ids, in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2,048 ids, each document ended by id 1."""
    return piece_checksums(pack_documents(read_table(spark, tables_dir, "documents"),
                                          tokenizer_path("byte_bpe_50k.json"), end_id=1, sequence_tokens=2048))
