"""Nearest vectors by cosine, from balanced posting lists.

A bounded sample is split again and again at the median, which gives clusters of equal size.
Every vector joins the list of its nearest centroid and, near a boundary, those of the next
ones.  Centroids are few enough to search in memory, along a graph of their neighbours; a
query reads the nearest lists whose centroids are not much farther than the first.  How many
and how far is measured: for a few queries all vectors are compared, and the others read as
many lists as it takes to hold the wanted share of those true neighbours.

Equal vectors are stored once, so large groups of copies cost no more than one vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.tables import read_table, stored
from skyfold.session import ship_package

SAME_SCORE = 1e-12  # scores that differ by less are equal: rounding alone moves them so far


@dataclass(frozen=True)
class ListSettings:
    """``sample_rows`` and ``max_lists`` bound what is held in memory; a list longer than
    ``part_rows``, or with more queries, is dealt over several tasks."""

    sample_rows: int = 20_000
    list_rows: int = 256
    max_lists: int = 4096
    links: int = 16  # of each centroid in the graph
    copies: int = 4  # lists that a vector near boundaries joins at most
    copy_ratio: float = 1.1  # how much farther than the nearest their centroids may be
    recall: float = 0.95  # share of the true neighbours that the lists read must hold
    trials: int = 256  # queries that measure it
    part_rows: int = 8192


def split_evenly(vectors: np.ndarray, lists: int) -> np.ndarray:
    """Centroids, as unit vectors, of about ``lists`` clusters of nearly equal size."""
    rng, clusters = np.random.default_rng(5), [vectors]
    while len(clusters) < lists and len(clusters[0]) > 1:
        halves = []
        for cluster in clusters:
            if len(cluster) < 2:
                halves.append(cluster)
                continue
            ends = cluster[rng.choice(len(cluster), 2, replace=False)]
            for _ in range(6):
                near = cluster @ (ends[0] - ends[1]) > np.median(cluster @ (ends[0] - ends[1]))
                if near.all() or not near.any():
                    break
                ends = np.stack([cluster[near].mean(0), cluster[~near].mean(0)])
            order = np.argsort(cluster @ (ends[0] - ends[1]), kind="stable")
            halves += [cluster[order[:len(order) // 2]], cluster[order[len(order) // 2:]]]
        clusters = halves
    centroids = np.stack([c.mean(0) for c in clusters])
    return centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)


class CentroidGraph:
    """Centroids with links to their nearest ones, searched from a few fixed entries."""

    def __init__(self, centroids: np.ndarray, links: int):
        self.centroids = centroids.astype(np.float32)
        near = [np.argsort(-(self.centroids[i:i + 256] @ self.centroids.T), axis=1, kind="stable")[:, 1:links + 1]
                for i in range(0, len(centroids), 256)]
        self.links = np.concatenate(near)
        self.entries = np.linspace(0, len(centroids) - 1, min(len(centroids), 64)).astype(int)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """For each unit vector the nearest centroids found, at most ``width``, and their distances.

        Best-first search for all vectors at once: look at the neighbours of the few nearest
        centroids not looked at yet, until none is left among the ``width`` nearest.
        """
        width = min(width, len(self.centroids))
        step = max(4, width // 8)
        found = np.tile(self.entries, (len(vectors), 1))
        close = vectors @ self.centroids[self.entries].T
        done = np.zeros(found.shape, bool)
        rows = np.arange(len(vectors))[:, None]
        while True:
            order = np.argsort(-close, axis=1, kind="stable")[:, :width]
            found, close, done = found[rows, order], close[rows, order], done[rows, order]
            if self.links.shape[1] == 0 or (done | np.isneginf(close)).all():
                return found, np.sqrt(np.maximum(2 - 2 * close, 0))
            next_ = np.argsort(np.where(done, np.inf, -close), axis=1, kind="stable")[:, :step]
            done[rows, next_] = True
            new = self.links[found[rows, next_]].reshape(len(vectors), -1)
            found = np.hstack([found, new])
            close = np.hstack([close, np.einsum("bnd,bd->bn", self.centroids[new], vectors)])
            done = np.hstack([done, np.zeros(new.shape, bool)])
            # Of a centroid that was reached twice, the place that was looked at stays.
            order = np.argsort(2 * found + ~done, axis=1, kind="stable")
            found, close, done = found[rows, order], close[rows, order], done[rows, order]
            close[:, 1:][found[:, 1:] == found[:, :-1]] = -np.inf


    def lists_within(self, vectors: np.ndarray, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a unit vector's row and a centroid at most ``ratio`` times as far as the nearest, ``most`` for each."""
        lists, distances = self.search(vectors.astype(np.float32), max(16, most))
        lists, distances = lists[:, :most], distances[:, :most]
        row, place = np.nonzero((distances <= ratio * distances[:, :1] + 1e-6) & (distances < np.inf))
        return row, lists[row, place]


def assign_lists(vectors: DataFrame, graph, most: int, ratio: float) -> DataFrame:
    """``vectors`` with a row for each ``list`` whose centroid is at most ``ratio`` times as far as the nearest."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                units = np.array(part["vector"].to_pylist())
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                row, lists = graph.value.lists_within(units, most, ratio)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(lists, pa.int32())],
                                                 [*taken.schema.names, "list"])

    schema = ", ".join(f"{c} {t}" for c, t in vectors.dtypes)
    return vectors.mapInArrow(assign, f"{schema}, list int")


def true_neighbours(vectors: DataFrame, asked: np.ndarray, k: int) -> DataFrame:
    """``trial`` and ``vector``: the ``k`` nearest of all vectors for each of the few unit vectors ``asked``.

    Vectors all but equal to the one asked for are left out, since its own lists hold them.
    """
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, firsts = np.empty((0, len(asked)), np.float32), np.empty((0, len(asked)), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                units = part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)
                units = units / np.linalg.norm(units, axis=1, keepdims=True)
                new = units.astype(np.float32) @ asked.T
                scores = np.vstack([scores, np.where(new < 1 - 1e-5, new, -np.inf)])
                firsts = np.vstack([firsts, np.repeat(part["first"].to_numpy()[:, None], len(asked), axis=1)])
                best = np.argsort(-scores, axis=0, kind="stable")[:k]
                scores, firsts = np.take_along_axis(scores, best, 0), np.take_along_axis(firsts, best, 0)
        place, trial = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(trial, pa.int32()), pa.array(scores[place, trial]), pa.array(firsts[place, trial])],
                                         ["trial", "score", "first"])

    by_score = Window.partitionBy("trial").orderBy(F.desc("score"), "first")
    near = (vectors.select("first", "vector").mapInArrow(nearest, "trial int, score float, first long")
            .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k))
    return vectors.join(F.broadcast(near), "first").select("trial", "vector")  # k rows for each of the few asked


def lists_to_read(graph: CentroidGraph, asked: np.ndarray, near: list, settings: ListSettings) -> tuple[int, float]:
    """How many lists a query reads, and how many times as far as the nearest their centroids may be,
    so that the lists hold the wanted share of ``near``, the true neighbours of the unit vectors ``asked``."""
    if not near:
        return 1, 1.0
    held = np.array([r["vector"] for r in near])
    row, lists = graph.lists_within(held / np.linalg.norm(held, axis=1, keepdims=True), settings.copies, settings.copy_ratio)
    distances = np.sqrt(np.maximum(2 - 2 * asked @ graph.centroids.T, 1e-12))
    places = np.argsort(np.argsort(distances, axis=1, kind="stable"), axis=1, kind="stable")
    trial = np.array([r["trial"] for r in near])[row]
    place, ratio = np.full(len(near), np.inf), np.full(len(near), np.inf)
    np.minimum.at(place, row, places[trial, lists])
    np.minimum.at(ratio, row, distances[trial, lists] / distances[trial].min(1))
    # Half of the neighbours given up may lie too far, the other half beyond the number of lists.
    farthest = float(np.quantile(ratio, (1 + settings.recall) / 2, method="higher"))
    most = np.quantile(np.where(ratio <= farthest, place, len(graph.centroids) - 1), settings.recall, method="higher")
    return int(most) + 1, farthest


def distinct_vectors(vectors: DataFrame, name: str, copies: int) -> DataFrame:
    """``vector``, ``ids`` (its ``copies`` lowest) and ``first`` of every distinct usable vector."""
    by_id = Window.partitionBy("vector").orderBy("id")
    return stored(vectors.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= copies)
                  .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.min("id").alias("first")), name)


def nearest_vectors(candidates: DataFrame, queries: DataFrame, k: int, settings: ListSettings = ListSettings()) -> DataFrame:
    """The ``k`` nearest candidates found for every query, both given as ``id`` and ``vector``.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, the cosine in double precision;
    ties go to the smaller id.  A candidate with the query's own id is left out.  Vectors that
    are null, zero, or hold nulls, NaN or infinity take no part, nor do rows without id and
    vectors of another length than most candidates have.  Repeated ids are one candidate each
    time they come with another vector.
    """
    spark = candidates.sparkSession
    ship_package(spark)

    def usable(rows: DataFrame) -> DataFrame:
        numbers = rows.select(F.col("id").cast("long"), F.col("vector").cast("array<double>"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return numbers.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()

    base = distinct_vectors(usable(candidates), "distinct-vectors", k + 1)
    sizes = base.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    base = base.where(F.size("vector") == sizes["n"])
    asked = usable(queries).where(F.size("vector") == sizes["n"])
    sample = np.array([r[0] for r in base.orderBy(F.xxhash64("first"), "first").limit(settings.sample_rows).select("vector").collect()])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    lists = min(settings.max_lists, max(1, sizes["count"] // settings.list_rows))
    centroids = CentroidGraph(split_evenly(sample, lists), settings.links)
    graph = spark.sparkContext.broadcast(centroids)

    posted = stored(assign_lists(base, graph, settings.copies, settings.copy_ratio), "posting-lists")
    # Queries with equal vectors ask once, under the smallest id among them.
    askers = stored(asked.groupBy("vector").agg(F.min("id").alias("asker")), "askers")
    trials = askers.orderBy(F.xxhash64("asker"), "asker").limit(settings.trials).select("vector").collect()
    if not trials:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    trials = np.array([r["vector"] for r in trials])
    trials = (trials / np.linalg.norm(trials, axis=1, keepdims=True)).astype(np.float32)
    most, ratio = lists_to_read(centroids, trials, true_neighbours(base, trials, k).collect(), settings)
    probes = stored(assign_lists(askers, graph, most, ratio), "probes")
    in_parts = F.ceil(F.count("*") / settings.part_rows).cast("int")
    shape = F.broadcast(posted.groupBy("list").agg(in_parts.alias("parts")).join(  # a row for each list: at most max_lists
        probes.groupBy("list").agg(in_parts.alias("query_parts")), "list"))
    cell = ["list", "part", "query_part"]
    dealt = (posted.join(shape, "list").withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int"))
             .withColumn("query_part", F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1))))
    asking = (probes.join(shape, "list").withColumn("query_part", F.pmod(F.xxhash64("asker"), F.col("query_parts")).cast("int"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))

    def compare(theirs: pa.Table, ours: pa.Table) -> pa.Table:
        askers, rows, scores = [np.empty(0, int)], [np.empty(0, int)], [np.empty(0)]
        if theirs.num_rows and ours.num_rows:
            theirs = theirs.sort_by("first")
            held, wanted = (pc.list_flatten(t["vector"]).to_numpy().reshape(t.num_rows, -1) for t in (theirs, ours))
            held_norm, wanted_norm = np.linalg.norm(held, axis=1), np.linalg.norm(wanted, axis=1)
            n = min(k + 1, len(held))
            for asker, vector, norm in zip(ours["asker"].to_pylist(), wanted, wanted_norm):
                rough = held @ vector / (held_norm * norm)
                near = np.flatnonzero(rough >= np.partition(rough, len(rough) - n)[-n] - 2 * SAME_SCORE)
                # Summed pair by pair, a score does not depend on what else is in the list.
                score = (held[near] * vector).sum(1) / (held_norm[near] * norm)
                best = np.argsort(-np.round(score / SAME_SCORE), kind="stable")[:n]  # of equal scores the smaller ids
                askers.append(np.full(n, asker))
                rows.append(near[best])
                scores.append(score[best])
        picked = theirs.select(["ids", "first"]).take(pa.array(np.concatenate(rows)))
        return pa.table({"asker": pa.array(np.concatenate(askers), pa.int64()), "ids": picked["ids"], "first": picked["first"],
                         "score": pa.array(np.concatenate(scores))})

    near = (dealt.select(*cell, "vector", "ids", "first").groupBy(*cell)
            .cogroup(asking.select(*cell, "asker", "vector").groupBy(*cell))
            .applyInArrow(compare, "asker long, ids array<long>, first long, score double"))
    far = F.round(-F.col("score") / SAME_SCORE)
    best = Window.partitionBy("asker").orderBy("far", "first")
    near = (near.dropDuplicates(["asker", "first"]).withColumn("far", far).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
            .groupBy("asker").agg(F.collect_list(F.struct("far", "score", "ids")).alias("near")))
    each = F.flatten(F.transform("near", lambda v: F.transform(v["ids"], lambda i: F.struct(v["far"].alias("far"), i.alias("id"), v["score"].alias("score")))))
    others = F.slice(F.array_sort(F.filter(each, lambda c: c["id"] != F.col("query_id"))), 1, k)
    return (asked.withColumnRenamed("id", "query_id").join(askers.join(near, "asker"), "vector")
            .select("query_id", F.posexplode(others).alias("place", "one"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias("id"), F.col("one.score").alias("score")))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every row whose ``vec_id`` is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
