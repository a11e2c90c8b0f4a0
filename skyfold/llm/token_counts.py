"""Token counts of documents of any length.

A huge document is encoded in overlapping chunks.  Encoding splits a text into pieces from
left to right and looks back at nothing, so once two chunks start a piece at the same place,
they agree from there on.  A chunk is therefore cut at a piece start that the next chunk
shares, far enough from the chunk's end that the missing text cannot have moved it.  Where
the overlap holds no such place it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.tables import read_table
from skyfold.llm.tokens import load_tokenizer, tokenizer_path, word_encoder
from skyfold.session import ship_package

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256


def piece_starts(tokenizer, text: str, offset: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Where the pieces of ``text`` start, counted from ``offset``; the first token of each; the number of tokens."""
    encoded = tokenizer.encode(text, add_special_tokens=False)
    starts = np.array([a for a, _ in encoded.offsets], np.int64)
    ends = np.array([b for _, b in encoded.offsets], np.int64)
    words = np.array([-1 if w is None else w for w in encoded.word_ids], np.int64)
    first = np.ones(len(starts), bool)
    first[1:] = (words[1:] != words[:-1]) & (starts[1:] >= ends[:-1])
    tokens = np.flatnonzero(first)
    return starts[tokens] + offset, tokens, len(starts)


def count_tokens(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of ``text``, never encoding much more than ``chunk`` characters at once."""
    added = [len(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    margin = max(added, default=0) + 2  # a special string, or white space, cut at the end
    begin, size, wide = 0, chunk, overlap
    starts, tokens, n = piece_starts(tokenizer, text[:size], 0)
    total, skipped = 0, 0  # tokens of finished chunks; of this chunk, those before its cut
    while begin + size < len(text):
        end = begin + size
        again = max(begin, end - wide)
        next_starts, next_tokens, next_n = piece_starts(tokenizer, text[again:again + chunk + wide], again)
        sure = (starts <= end - margin) & (tokens >= skipped)
        common, here, there = np.intersect1d(starts[sure], next_starts, return_indices=True)
        if again == begin or not len(common):
            if again > begin:
                wide *= 2
            else:  # one piece as long as the chunk: take in more text after it
                size *= 2
                starts, tokens, n = piece_starts(tokenizer, text[begin:begin + size], begin)
            continue
        total += int(tokens[sure][here[-1]]) - skipped
        skipped = int(next_tokens[there[-1]])
        begin, size, starts, tokens, n = again, chunk + wide, next_starts, next_tokens, next_n
        wide = overlap
    return total + n - skipped


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file, readable on all nodes.  No
    special tokens are added; their strings inside a text count as the library counts them.
    A null text is empty and has no tokens; repeated rows are counted one by one.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, words = load_tokenizer(tokenizer), word_encoder(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            counts = [len(words.encode(t)) // 4 if len(t) <= CHUNK_CHARS else count_tokens(library, t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    ship_package(docs.sparkSession)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("long"), "text", n_bytes).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 1,024."""
    counts = token_counts(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
