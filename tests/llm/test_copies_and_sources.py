"""Exact duplicates, source divergence and hard negatives against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfold.llm import exact_copies, hard_negatives

DOCS = "doc_id long, text string, lang string, source string"
WHITE_SPACE = re.compile("[\x20\x09-\x0d]")


def made_up_rows(n: int = 200) -> list[tuple]:
    draw = random.Random(2)
    words = ["Ab", "aB", "é", "É", "字", "x-y", "z9", " ", "\n", "\t", "\x1c", " ", "q", "r"]
    text = lambda: "".join(draw.choice(words) + draw.choice(" \n ") for _ in range(draw.choice([1, 2, 3, 30])))
    rows = [(i, text(), draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", None])) for i in range(n)]
    rows += [(n, None, "en", "a"), (n + 1, "", "fr", "x"), (n + 2, " \n", "fr", "y"), (n + 3, "word " * 20_000, "en", "b"), (None, "q", "en", "a")]
    return [*rows, rows[3], rows[3]]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns have names that the operators use themselves.
    extra = {c: F.lit("own") for c in ("hash", "row", "first", "term", "digest", "n")}
    return spark.createDataFrame(made_up_rows(), DOCS).withColumns(extra).cache()


@pytest.mark.parametrize("content_hash", [exact_copies.first_half, lambda digest: F.substring(digest, 1, 0)], ids=["128 bits", "all collide"])
def test_exact_duplicates(docs, content_hash):
    groups = defaultdict(list)
    for doc_id, text, *_ in made_up_rows():
        groups[WHITE_SPACE.sub("", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    expected = Counter((doc_id, min(rows)[2], len(rows), hashlib.sha256(bare.encode()).digest())
                       for bare, rows in groups.items() for *_, doc_id in rows)
    found = exact_copies.exact_duplicates(docs, content_hash).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, bytes(r.digest)) for r in found) == expected
    assert Counter(bytes(r.digest) for r in found if r.kept) == Counter(hashlib.sha256(bare.encode()).digest() for bare in groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert exact_copies.exact_duplicates(docs.limit(0)).count() == 0


def plain_divergence(rows: list[tuple], least: int, top: int) -> list[tuple]:
    uses, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    out = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        of = {s: shares(uses[lang, s]) for s in names}
        whole = shares(sum((uses[lang, s] for s in names), Counter()))
        apart = lambda p, q: (p - q) ** 2 // q
        for s in names:
            pairs = [(-sum(apart(of[s][t], of[o][t]) for t in kept), o.encode()) for o in names if o != s]
            terms = [(-apart(of[s][t], whole[t]), t.encode()) for t in kept if uses[lang, s][t] and of[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def plain_negatives(rows: list[tuple], step: int) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.floor(256 * np.array([r[2] for r in rows])).astype(int)
    out = []
    for a in np.flatnonzero(ids % step == 0):
        score = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            out += [tuple(map(int, (ids[a], ids[p], rank, ids[n], score[p], score[n]))) for rank, n in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("kind", ["clustered", "coarse"])
def test_hard_negatives(spark, kind):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(40, 6)).repeat(15, axis=0) + 0.1 * rng.normal(size=(600, 6))
    if kind == "coarse":  # many equal scores and equal vectors
        vectors = np.round(vectors[:, :3]) / 4
    vectors[200:260] = vectors[200]
    rows = [(i, int(i) % 3, v.tolist()) for i, v in enumerate(vectors)]
    size = vectors.shape[1]
    odd = [(1000, None, [1.0] * size), (None, 1, [1.0] * size), (1001, 1, None), (1002, 1, [float("inf")] * size), (1003, 1, [None] * size),
           (1004, 1, [1.0]), (1005, 1, []), (1006, 1, [1e30] * size), rows[0], rows[7]]
    table = spark.createDataFrame([*rows, *odd], "id long, label int, vector array<double>").withColumn("score", F.lit("own"))
    settings = hard_negatives.IndexSettings(codes=6, first_rows=40, part_rows=16, asking_rows=8)
    found = hard_negatives.hard_negatives(table, "id % 20 = 0", settings=settings).collect()
    assert sorted(map(tuple, found)) == plain_negatives(rows, 20)
    assert hard_negatives.hard_negatives(table.limit(0), "id % 20 = 0").count() == 0


def test_cells_come_by_falling_bounds_that_hold():
    rng = np.random.default_rng(9)
    vectors = rng.integers(-50, 50, (500, 8)).astype(float)
    halves = np.split(vectors, 2, axis=1)
    books = [hard_negatives.fit_codes(half, 5) for half in halves]
    codes, distances = zip(*(hard_negatives.nearest_codes(half, book) for half, book in zip(halves, books)))
    radii = [np.array([d[c == i].max(initial=0) for i in range(len(book))]) for c, d, book in zip(codes, distances, books)]
    cell = codes[0] * len(books[1]) + codes[1]
    index = hard_negatives.MultiIndex(books, radii, np.bincount(cell, minlength=25))
    visited = list(index.cells(vectors[3]))
    assert sorted(c for *_, c in visited) == sorted(set(cell.tolist()))
    assert [high for high, *_ in visited] == sorted((high for high, *_ in visited), reverse=True)
    for high, low, c in visited:
        scores = vectors[cell == c] @ vectors[3]
        assert low <= scores.min() and scores.max() <= high
