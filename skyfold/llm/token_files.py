"""Token ids of a corpus in compact files.

A folder of token files holds

* ``frequencies``: one table of id frequencies, counted over the whole corpus, that all blocks share;
* ``blocks``: Parquet files whose rows are independent blocks of whole documents.  ``block``
  numbers them in ascending order of ``doc_id``; ``doc_ids`` and ``lengths`` list the
  documents, and ``ids`` holds their entropy-coded ids (see ``rans``), with checkpoints to
  start decoding from and checksums.

Blocks are written and read in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.rans import Coder, shared_frequencies
from skyfold.llm.running_total import running_total
from skyfold.llm.tables import read_table, stored
from skyfold.llm.tokens import load_tokenizer, tokenizer_path, word_encoder
from skyfold.session import run_dir, ship_package

BLOCK_IDS = 1 << 20  # a block is closed once it holds as many
BLOCK = "doc_ids array<long>, lengths array<long>, ids binary"


def raw_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of whole documents in order of ``doc_id``: ``block``, their number, ``doc_ids``,
    ``lengths`` and ``ids`` (little-endian unsigned 32-bit)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        number, doc_ids, held, size = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(x) // 4 for x in held]], pa.list_(pa.int64())), pa.array([b"".join(held)], pa.binary())],
                ["block", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                doc_ids.append(doc_id)
                held.append(words.encode(text or "") + end)
                size += len(held[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    number, doc_ids, held, size = number + 1, [], [], 0
        if held:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encode, f"block long, {BLOCK}")


def id_counts(blocks: DataFrame) -> DataFrame:
    """``id`` and ``n``, how often each id occurs in all blocks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in batch["ids"]:
                counts = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen])], ["id", "n"])

    return blocks.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every row of ``docs`` (``doc_id``, ``text``), add ``end_id`` to each and write the files.

    Null texts are empty.  Rows without ``doc_id`` come first; repeated rows are all written.
    ``path`` must not exist.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = stored(raw_blocks(docs.select(F.col("doc_id").cast("long"), "text"), tokenizer, end_id), "raw-blocks", "zstd")
    counts = np.zeros(max(load_tokenizer(tokenizer).get_vocab_size(), end_id + 1), np.int64)
    for row in id_counts(blocks).collect():  # at most one row for each id of the vocabulary
        counts[row["id"]] = row["n"]
    table = shared_frequencies(counts)
    spark.createDataFrame([(table.astype("<u4").tobytes(),)], "frequencies binary").write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(table)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            coded = [coder.encode(np.frombuffer(ids.as_buffer(), "<u4")) for ids in batch["ids"]]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(coded, pa.binary()))

    blocks.mapInArrow(code, blocks.schema).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of a folder of token files: ``doc_id``, ``n_tokens``, ``ids_crc32`` and,
    if asked for, ``ids`` (little-endian unsigned 32-bit)."""
    ship_package(spark)
    table = spark.read.schema("frequencies binary").parquet(f"{path}/frequencies").first()[0]
    shared = spark.sparkContext.broadcast(np.frombuffer(table, "<u4").astype(np.int64))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        for batch in batches:
            coder = coder or Coder(shared.value)
            for i in range(batch.num_rows):
                ids = coder.decode(batch["ids"][i].as_py()).astype("<u4").tobytes()
                lengths = batch["lengths"][i].as_py()
                ends = (4 * np.cumsum(lengths)).tolist()
                each = [ids[a:b] for a, b in zip([0, *ends], ends)]
                columns = {"doc_id": pa.array(batch["doc_ids"][i].as_py(), pa.int64()), "n_tokens": pa.array(lengths, pa.int64()),
                           "ids_crc32": pa.array(map(zlib.crc32, each), pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(each, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    return blocks.mapInArrow(decode, "doc_id long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents, each ended by id 2, and report what the files give back."""
    path = run_dir(spark, "token-files").rstrip("/") + "/files"
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    written = read_token_files(spark, path, with_ids=False)
    written = stored(written.withColumn("row", F.monotonically_increasing_id()), "read-back")
    return running_total(written, ["doc_id", "row"], "n_tokens", "start").select("doc_id", "start", "n_tokens", "ids_crc32")
