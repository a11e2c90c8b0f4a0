"""Document quality from a linear-chain conditional random field over lines.

Junk comes in runs of lines.  The field labels each line good or bad from its own features and
those of the lines next to it, and rewards neighbours with equal labels.  Forward-backward
gives each line's probability of being good; a document's quality is their mean, weighted by
line length and calibrated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from skyfold.llm.tables import read_table, set_aside
from skyfold.session import ship_package

SYMBOLS = "#*$%&<>=~^"
MAX_FIT_DOCUMENTS = 4000  # labelled documents that the model is fitted to
TEXTS_AT_ONCE = 500
N_FEATURES = 11


def line_features(line: str, repeated: bool) -> tuple[float, ...]:
    """Features of one line, mostly rates between 0 and 1; ``repeated``: it occurred before in the text."""
    words = line.split()
    n = len(words)
    if not n:
        return (0.0,) * (N_FEATURES - 1) + (1.0,)
    letters = sum(map(len, words))
    return (
        min(n, 64) / 64, letters / n / 16,
        sum(map(line.count, SYMBOLS)) / letters, line.count("|") / n, line.count("!") / n,
        sum(map(str.isupper, words)) / n, sum(map(str.isdigit, words)) / n,
        sum(map(eq, words, words[1:])) / n, 1 - (len(set(zip(words, words[1:]))) + 1) / n if n > 1 else 0.0,
        float(repeated), 0.0)


def text_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines with those of their neighbours, line lengths, and lines per text."""
    rows, lengths, counts = [], [], []
    for text in texts:
        seen: set[str] = set()
        lines = text.split("\n")
        for line in lines:
            rows.append(line_features(line, line in seen))
            seen.add(line)
        lengths += map(len, lines)
        counts.append(len(lines))
    own = np.array(rows, np.float64).reshape(-1, N_FEATURES)
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(int)
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = 0
    after[first + np.array(counts, int) - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))]), np.array(lengths, float), np.array(counts, int)


@dataclass
class LineField:
    """Weights of a line's features for the label good, log weights of label pairs, and the calibration."""

    weights: np.ndarray
    pairs: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good for each line, and each text's expected number of label pairs.

        All texts advance together, line by line, the longest first.
        """
        half = np.clip(features @ self.weights, -30, 30)[:, None] / 2
        emits, moves = np.exp(np.hstack([-half, half])), np.exp(self.pairs)
        first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(int)
        order = np.argsort(-counts, kind="stable")
        first, longest = first[order], int(counts.max(initial=0))
        active = np.searchsorted(-counts[order], -np.arange(longest + 1), side="left")
        forward, backward = np.empty_like(emits), np.ones_like(emits)
        for t in range(longest):
            at = first[:active[t]] + t
            reached = emits[at] if t == 0 else (forward[at - 1] @ moves) * emits[at]
            forward[at] = reached / reached.sum(1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            at = first[:active[t + 1]] + t
            reached = (emits[at + 1] * backward[at + 1]) @ moves.T
            backward[at] = reached / reached.sum(1, keepdims=True)
        good = forward * backward
        good = good[:, 1] / good.sum(1)
        text = np.repeat(np.arange(len(counts)), counts)
        left = np.flatnonzero(text[1:] == text[:-1])
        joint = forward[left, :, None] * moves * (emits[left + 1] * backward[left + 1])[:, None, :]
        joint /= joint.sum((1, 2), keepdims=True)
        expected = np.zeros((len(counts), 2, 2))
        np.add.at(expected, text[left], joint)
        return good, expected

    def quality(self, features: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log odds of the mean probability of good, weighted by line length (plus one for the line break)."""
        good, _ = self.marginals(features, counts)
        first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(int)
        mean = np.add.reduceat(good * (lengths + 1), first) / np.add.reduceat(lengths + 1, first)
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def score(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.quality(*text_features(texts)) + self.shift)))


def fit_field(features: np.ndarray, lengths: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 150) -> LineField:
    """Maximise the likelihood of every line having its document's label; each document counts once."""
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    target, share = np.repeat(labels, counts).astype(float), np.repeat(1 / counts, counts)
    pairs = np.zeros((len(counts), 2, 2))
    pairs[np.arange(len(counts)), labels, labels] = counts - 1
    momentum, scale = np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)
    for step in range(1, steps + 1):
        good, expected = field.marginals(features, counts)
        slope = np.concatenate([features.T @ ((target - good) * share) / len(counts) - 1e-4 * field.weights,
                                ((pairs - expected) / counts[:, None, None]).mean(0).ravel() - 1e-2 * field.pairs.ravel()])
        momentum, scale = 0.9 * momentum + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        change = 0.2 * momentum / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        field.weights, field.pairs = field.weights + change[:-4], field.pairs + change[-4:].reshape(2, 2)
    x = field.quality(features, lengths, counts)
    for _ in range(30):  # Newton's method for a logistic curve over one variable
        p = 1 / (1 + np.exp(-(field.slope * x + field.shift)))
        w = p * (1 - p) + 1e-6
        gradient = np.array([((labels - p) * x).sum() - 0.1 * field.slope, (labels - p).sum() - 0.1 * field.shift])
        curve = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        change = np.clip(np.linalg.solve(curve, gradient), -1, 1)
        field.slope, field.shift = field.slope + change[0], field.shift + change[1]
    return field


def fit_line_field(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_FIT_DOCUMENTS) -> LineField:
    """Fit to the texts of at most ``max_documents`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The rows are taken in the order of a hash of ``doc_id``; of repeated labels the lowest
    counts.  Without any labelled text every document scores one half.
    """
    sample = (labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["quality"].to_pylist()):
                features, lengths, _ = text_features([text or ""])
                yield pa.RecordBatch.from_pydict({
                    "features": pa.array([features.astype("<f4").tobytes()]), "lengths": pa.array([lengths.tobytes()]),
                    "quality": pa.array([label], pa.int32())})

    ship_package(docs.sparkSession)
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("text", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(featurise, "features binary, lengths binary, quality int").collect())
    if not rows:
        return LineField(np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)))
    lengths = [np.frombuffer(r["lengths"]) for r in rows]
    features = np.concatenate([np.frombuffer(r["features"], "<f4").reshape(len(n), -1) for r, n in zip(rows, lengths)])
    return fit_field(features.astype(float), np.concatenate(lengths), np.array([len(n) for n in lengths]),
                     np.array([r["quality"] for r in rows]))


def score_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """All columns of ``docs`` and ``quality_score`` (0 to 1; higher is better) from ``text``.

    Null texts are empty: one line without words.  Each row is scored by itself; a column that
    is named ``quality_score`` already is replaced.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            scores = [field.score(texts[i:i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.empty(0), *scores]))],
                                             [*batch.schema.names, "quality_score"])

    ship_package(docs.sparkSession)
    docs = docs.drop("quality_score")
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))


def drop_junk(docs: DataFrame, field: LineField, least: float) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with their own columns only."""
    own, restored = set_aside(docs, "text")
    return score_documents(own, field).where(F.col("quality_score") >= least).select(*restored)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    field = fit_line_field(docs, labels.where(~held_out))
    return score_documents(docs.select("doc_id", "text"), field).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
