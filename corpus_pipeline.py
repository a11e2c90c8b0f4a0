"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes the session, the documents its predecessor kept and the folder of tables.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.llm import hilbert_packing, line_crf, line_frequency, personal_data, simhash_pivots
from skyfold.llm.tables import read_table, stored
from skyfold.llm.tokens import tokenizer_path

MIN_QUALITY = 0.3


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the text rules, and boilerplate lines from the others."""
    return line_frequency.clean_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the line classifier, fitted to the labelled ones, scores as junk."""
    field = line_crf.fit_line_field(docs, read_table(spark, tables_dir, "labels"))
    return line_crf.drop_junk(docs, field, MIN_QUALITY)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_pivots.first_of_groups(docs, shingle_words=3, max_bits=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents, ordered by likeness, into sequences of 2,048 token ids."""
    return hilbert_packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1, sequence_tokens=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written and read again before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
