"""Hard negatives for contrastive training, from an inverted multi-index.

Each half of the vectors has a codebook of its own, and every pair of codes forms a cell.  With the
radius around each code, the largest score that an anchor can reach in a cell is the sum of a
bound for each half.  A heap over the two sorted lists of half bounds gives an anchor its cells
from the largest bound down.  The first cells give a score that the wanted rows must reach; the
cells that follow are read until the bound falls below it.  What is found is therefore exact: the
codebooks, which are fitted to a bounded sample, only decide how many cells are read.

Equal vectors with equal labels are stored once, so large groups of copies cost no more than one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.tables import read_table, stored
from skyfold.session import ship_package

LOWEST, HIGHEST = -(1 << 62), 1 << 62
LARGEST = 1 << 20  # components from here on are no embedding's, and their products would not be exact
WINDOWS = "array<struct<key:long,least:long,most:long>>"


@dataclass(frozen=True)
class MiningRules:
    """For each of its ``positives`` nearest rows of the same label, an anchor gets the ``negatives``
    nearest rows of other labels that score from ``low`` to ``high`` percent of that positive."""

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


@dataclass(frozen=True)
class IndexSettings:
    """``first_rows`` is what an anchor reads before it has a bound; cells with more than
    ``part_rows`` rows or ``asking_rows`` anchors are dealt over several tasks."""

    sample_rows: int = 20_000
    codes: int = 16
    first_rows: int = 1024
    part_rows: int = 4096
    asking_rows: int = 1024


def fit_codes(vectors: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centroids of the vectors by k-means, ``codes`` at most."""
    centroids = np.unique(vectors, axis=0)
    centroids = centroids[np.linspace(0, len(centroids) - 1, min(codes, len(centroids))).astype(int)]
    for _ in range(rounds):
        nearest = nearest_codes(vectors, centroids)[0]
        for code in np.unique(nearest):
            centroids[code] = vectors[nearest == code].mean(0)
    return centroids


def nearest_codes(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, and its distance."""
    code = np.argmin((centroids ** 2).sum(1) - 2 * vectors @ centroids.T, axis=1)
    return code, np.linalg.norm(vectors - centroids[code], axis=1)


class MultiIndex:
    """Codebooks and radii of both halves, and the number of rows in each cell."""

    def __init__(self, codebooks: list[np.ndarray], radii: list[np.ndarray], sizes: np.ndarray):
        self.codebooks, self.radii, self.sizes = codebooks, radii, sizes

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, float, int]]:
        """All cells with rows from the largest bound down: the highest and the lowest score
        possible there, and the cell's number."""
        halves = np.split(anchor, [self.codebooks[0].shape[1]])
        middle = [book @ half for book, half in zip(self.codebooks, halves)]
        reach = [np.linalg.norm(half) * radius for half, radius in zip(halves, self.radii)]
        order = [np.argsort(-(m + r), kind="stable") for m, r in zip(middle, reach)]
        (high1, high2), (low1, low2) = ([x[o].tolist() for x, o in zip(bounds, order)] for bounds in (
            [m + r for m, r in zip(middle, reach)], [m - r for m, r in zip(middle, reach)]))
        heap = [(-high1[0] - high2[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(high2):
                heapq.heappush(heap, (-high1[i] - high2[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(high1):
                heapq.heappush(heap, (-high1[i + 1] - high2[0], i + 1, 0))
            cell = int(order[0][i]) * len(high2) + int(order[1][j])
            if self.sizes[cell]:
                yield 0.5 - bound, low1[i] + low2[j] - 0.5, cell  # scores are whole numbers, so a half covers rounding

    def first_cells(self, anchor: np.ndarray, windows: list[dict], rows: int) -> list[int]:
        """The first cells that may hold scores in one of the windows, until they have enough rows."""
        taken = []
        for high, low, cell in self.cells(anchor):
            if rows <= 0:
                break
            if any(high >= w["least"] and low <= w["most"] for w in windows):
                taken.append(cell)
                rows -= self.sizes[cell]
        return taken

    def other_cells(self, anchor: np.ndarray, windows: list[dict], read: list[int]) -> Iterator[int]:
        """All other cells that may hold scores in one of the windows."""
        least = min(w["least"] for w in windows)
        for high, low, cell in self.cells(anchor):
            if high < least:
                return
            if cell not in read and any(high >= w["least"] and low <= w["most"] for w in windows):
                yield cell


def as_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors packed as 32-bit integers, as rows of doubles, which hold their products exactly."""
    packed = vectors.to_pylist()
    return np.frombuffer(b"".join(packed), "<i4").reshape(len(packed), -1).astype(float)


def packed_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector``, whose components are ``floor(scale * x)``, of all rows that take part."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST))
    whole = (rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
             .where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable & (F.size("vector") > 0))
             .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("int"))))
    length = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch["vector"].flatten().to_numpy().astype("<i4").reshape(batch.num_rows, -1)
            yield batch.set_column(2, "vector", pa.array([v.tobytes() for v in numbers], pa.binary()))

    alike = whole.where(F.size("vector") == (length["n"] if length else 0))
    return stored(alike.mapInArrow(pack, "id long, label long, vector binary").distinct(), "packed-vectors")


def build_index(points: DataFrame, settings: IndexSettings) -> tuple[DataFrame, MultiIndex]:
    """``points`` with their ``cell``, and the index over them."""
    sample = as_matrix(pa.array([r[0] for r in points.orderBy(F.xxhash64("vector"), "label").limit(settings.sample_rows)
                                 .select("vector").collect()]))
    codebooks = [fit_codes(half, settings.codes) for half in np.split(sample, [sample.shape[1] // 2], axis=1)]
    shared = points.sparkSession.sparkContext.broadcast(codebooks)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = np.split(as_matrix(batch["vector"]), [shared.value[0].shape[1]], axis=1)
            (first, near1), (second, near2) = (nearest_codes(half, book) for half, book in zip(halves, shared.value))
            added = {"first": pa.array(first, pa.int32()), "second": pa.array(second, pa.int32()),
                     "cell": pa.array(first * len(shared.value[1]) + second, pa.int32()), "near1": pa.array(near1), "near2": pa.array(near2)}
            yield pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*batch.schema.names, *added])

    placed = stored(points.mapInArrow(place, "label long, vector binary, ids array<long>, first int, second int, cell int, "
                                             "near1 double, near2 double"), "cells")
    radii = [np.zeros(len(book)) for book in codebooks]
    sizes = np.zeros(len(radii[0]) * len(radii[1]), np.int64)
    for row in placed.groupBy("first", "second", "cell").agg(F.max("near1").alias("near1"), F.max("near2").alias("near2"),
                                                             F.count("*").alias("n")).collect():  # a row for each cell
        radii[0][row["first"]] = max(radii[0][row["first"]], row["near1"])
        radii[1][row["second"]] = max(radii[1][row["second"]], row["near2"])
        sizes[row["cell"]] = row["n"]
    return placed.select("cell", "label", "vector", "ids"), MultiIndex(codebooks, radii, sizes)


def scores_in_cells(points: DataFrame, asked: DataFrame, index, opening: bool, k: int, same_label: bool, settings: IndexSettings) -> DataFrame:
    """``asker``, ``key``, ``score`` and ``ids`` of the best ``k`` rows in each window and part of a cell.

    ``asked`` has ``asker``, ``label``, ``vector``, ``windows`` and ``read``, its first cells.  Only these
    are searched when ``opening``, and all others that may matter later.
    """
    parts = np.maximum(1, -(-index.value.sizes // settings.part_rows))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cells = [], []
            for i, (anchor, windows, read) in enumerate(zip(as_matrix(batch["vector"]), batch["windows"].to_pylist(), batch["read"].to_pylist())):
                wanted = read if opening else list(index.value.other_cells(anchor, windows, read))
                row += [i] * len(wanted)
                cells += wanted
            taken = batch.take(pa.array(row, pa.int32()))
            yield pa.RecordBatch.from_arrays([*taken.columns[:4], pa.array(cells, pa.int32())], [*taken.schema.names[:4], "cell"])

    visits = stored(asked.select("asker", "label", "vector", "windows", "read").mapInArrow(
        visit, f"asker long, label long, vector binary, windows {WINDOWS}, cell int"), "visits")
    # A row for each cell: how many tasks its rows and the anchors that read it are dealt over.
    shape = F.broadcast(visits.groupBy("cell").agg(F.ceil(F.count("*") / settings.asking_rows).cast("int").alias("asking_parts"))
                        .withColumn("parts", F.get(F.array(*map(F.lit, parts.tolist())), F.col("cell"))))
    deal = lambda column, into: F.pmod(F.xxhash64(column), F.col(into)).cast("int")
    each = lambda into: F.explode(F.sequence(F.lit(0), F.col(into).cast("int") - 1))
    held = points.join(shape, "cell").withColumn("part", deal("vector", "parts")).withColumn("asking", each("asking_parts"))
    asking = visits.join(shape, "cell").withColumn("asking", deal("asker", "asking_parts")).withColumn("part", each("parts"))

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {"asker": [], "key": [], "score": [], "ids": []}
        if rows.num_rows and anchors.num_rows:
            first = np.array([ids[0] for ids in rows["ids"].to_pylist()])
            rows = rows.take(pa.array(np.argsort(first, kind="stable")))
            matrix, labels, n = as_matrix(rows["vector"]), rows["label"].to_numpy(), rows.num_rows
            later = np.arange(n)
            picked = []
            for asker, label, anchor, windows in zip(*(anchors[c].to_pylist() for c in ("asker", "label")), as_matrix(anchors["vector"]),
                                                     anchors["windows"].to_pylist()):
                score = (matrix @ anchor).astype(np.int64)
                allowed = (labels == label) == same_label
                for w in windows:
                    fits = np.flatnonzero(allowed & (score >= w["least"]) & (score <= w["most"]))
                    if len(fits) > k:  # of equal scores, the row with the smallest id wins
                        fits = fits[np.argpartition(later[fits] - score[fits] * n, k - 1)[:k]]
                    picked += fits.tolist()
                    out["score"] += score[fits].tolist()
                    out["asker"] += [asker] * len(fits)
                    out["key"] += [w["key"]] * len(fits)
            out["ids"] = rows["ids"].take(pa.array(picked, pa.int64())).to_pylist()
        return pa.table({c: pa.array(v, pa.list_(pa.int64()) if c == "ids" else pa.int64()) for c, v in out.items()})

    cell = ["cell", "part", "asking"]
    return (held.select(*cell, "label", "vector", "ids").groupBy(*cell)
            .cogroup(asking.select(*cell, "asker", "label", "vector", "windows").groupBy(*cell))
            .applyInArrow(compare, "asker long, key long, score long, ids array<long>"))


def best_in_windows(points: DataFrame, asked: DataFrame, index, k: int, same_label: bool, settings: IndexSettings) -> DataFrame:
    """``asker``, ``key`` and ``best``: the ``k`` highest scores in each window, each with its ``id``.

    ``asked`` has ``asker``, ``label``, ``vector`` and ``windows``: ranges of scores named by ``key``.
    Rows have the anchor's label or, without ``same_label``, any other.
    """
    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("asker", "key").orderBy(F.desc("score"), "id")
        each = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
        return each.groupBy("asker", "key").agg(F.sort_array(F.collect_list(F.struct("place", "score", "id"))).alias("best"))

    def first_read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [index.value.first_cells(anchor, windows, settings.first_rows)
                    for anchor, windows in zip(as_matrix(batch["vector"]), batch["windows"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(read, pa.list_(pa.int32()))], [*batch.schema.names, "read"])

    asked = stored(asked.select("asker", "label", "vector", "windows").mapInArrow(
        first_read, f"asker long, label long, vector binary, windows {WINDOWS}, read array<int>"), "anchors")
    single = lambda found: found.select("asker", "key", "score", F.explode("ids").alias("id"))
    opened = stored(best(single(scores_in_cells(points, asked, index, True, k, same_label, settings))), "first-scores")
    reached = opened.where(F.size("best") == k).select("asker", "key", F.get("best", F.lit(k - 1))["score"].alias("reached"))
    raised = (asked.select("asker", F.inline("windows")).join(reached, ["asker", "key"], "left")
              .groupBy("asker").agg(F.collect_list(F.struct("key", F.greatest("least", F.coalesce("reached", "least")).alias("least"), "most")).alias("windows")))
    rest = scores_in_cells(points, asked.drop("windows").join(raised, "asker"), index, False, k, same_label, settings)
    return stored(best(single(rest).union(opened.select("asker", "key", F.explode("best").alias("b")).select("asker", "key", "b.score", "b.id"))), "best-scores")


def hard_negatives(rows: DataFrame, is_anchor: str, scale: int = 256, rules: MiningRules = MiningRules(),
                   settings: IndexSettings = IndexSettings()) -> DataFrame:
    """Hard negatives of every anchor and positive among ``rows`` (``id``, ``label``, ``vector``; others ignored).

    ``is_anchor`` is a condition on ``id``.  Scores are inner products of the components' whole
    numbers ``floor(scale * x)``; higher ones come first, and of equal ones the smaller id.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  A positive of negative score has no negatives.

    Rows without id or label take no part, nor do vectors that are null, empty, of another length
    than most, or that hold nulls, NaN, infinity or scaled components of a million and more.
    Repeated rows count once.  An anchor is never its own positive, also where its id is repeated.
    """
    spark = rows.sparkSession
    ship_package(spark)
    usable = packed_vectors(rows, scale)
    anchors = usable.where(is_anchor)
    if anchors.isEmpty():
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    copies = max(rules.positives + 1, rules.negatives)
    by_id = Window.partitionBy("label", "vector").orderBy("id")
    points = stored(usable.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= copies)
                    .groupBy("label", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "points")
    points, fitted = build_index(points, settings)
    index = spark.sparkContext.broadcast(fitted)

    # Anchors with equal vectors and labels ask once.
    asked = stored(anchors.groupBy("label", "vector").agg(F.min("id").alias("asker")), "asked")
    any_score = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(LOWEST).alias("least"), F.lit(HIGHEST).alias("most")))
    positives = best_in_windows(points, asked.withColumn("windows", any_score), index, rules.positives + 1, True, settings)
    each = positives.select("asker", F.explode("best").alias("b")).select("asker", F.col("b.score").alias("key"))
    share = lambda percent: F.col("key") * percent / F.lit(100).cast("decimal(3,0)")
    windows = (each.distinct().select("asker", "key", F.ceil(share(rules.low)).cast("long").alias("least"),
                                      F.floor(share(rules.high)).cast("long").alias("most"))
               .where("least <= most").groupBy("asker").agg(F.collect_list(F.struct("key", "least", "most")).alias("windows")))
    negatives = best_in_windows(points, asked.join(windows, "asker"), index, rules.negatives, False, settings)

    of_asker = (positives.select("asker", F.col("best").alias("positives"))
                .join(negatives.groupBy("asker").agg(F.map_from_entries(F.collect_list(F.struct("key", "best"))).alias("negatives")), "asker")
                .join(asked, "asker"))
    others = F.slice(F.filter("positives", lambda p: p["id"] != F.col("anchor_id")), 1, rules.positives)
    return (anchors.withColumnRenamed("id", "anchor_id").join(of_asker, ["label", "vector"])
            .select("anchor_id", "negatives", F.explode(others).alias("p"))
            .select("anchor_id", "p", F.explode(F.element_at("negatives", F.col("p.score"))).alias("n"))
            .select("anchor_id", F.col("p.id").alias("positive_id"), F.col("n.place").alias("rank"), F.col("n.id").alias("negative_id"),
                    F.col("p.score").alias("positive_score"), F.col("n.score").alias("negative_score")))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of the embeddings whose ``vec_id`` is divisible by 50.

    A seventh of the labels moves on by one first, so that every label has unlike members.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), moved.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(vectors, "id % 50 = 0")
