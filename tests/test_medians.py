"""Exact medians of hot keys against a brute-force median over made-up values."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

import builders
from skyfold.operators import quantiles, trajectories


def _values(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for key, n in (("hot", 501), ("even", 400), ("ties", 300), ("one", 1), ("two", 2)):
        for i in range(n):
            if key == "ties":
                v = rng.choice([0.0, 0.0, 0.0, 1.5, -2.0])
            else:
                v = rng.choice([rng.uniform(-50, 50), float(rng.randint(-3, 3))])
            rows.append((key, None if i % 17 == 5 else v))
    rows.append(("nulls", None))
    return rows


@pytest.mark.parametrize("buckets,accuracy", [(4, 10), (64, 1000), (1024, 10_000)])
def test_hot_key_median_is_exact(spark, buckets, accuracy):
    rows = _values(7)
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.median for r in quantiles.hot_key_median(df, ["k"], "v", buckets, accuracy).collect()}
    want = pd.DataFrame(rows, columns=["k", "v"]).dropna().groupby("k")["v"].median().to_dict()
    assert set(got) == set(want)
    for k, m in want.items():
        assert got[k] == pytest.approx(m, abs=1e-12), k


def test_per_key_medians_mixes_hot_and_small_keys(spark):
    rows = [(k, v, k in ("hot", "ties")) for k, v in _values(11)]
    df = spark.createDataFrame(rows, "k string, v double, h boolean")
    got = {r.k: r.m for r in quantiles.per_key_medians(df, ["k"], {"m": "v"}, "h", 8, 50).collect()}
    want = pd.DataFrame(rows, columns=["k", "v", "h"]).groupby("k")["v"].median().to_dict()
    assert set(got) == set(want)
    for k, m in want.items():
        if pd.isna(m):
            assert got[k] is None
        else:
            assert got[k] == pytest.approx(m, abs=1e-12), k


def test_profile_of_split_aircraft_equals_whole(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows, rid = [], 0
    for ac, n in (("A", 120), ("B", 37), ("C", 1)):
        t = base
        for _ in range(n):
            rid += 1
            t += dt.timedelta(seconds=rng.choice([0, 1, 5, 5, 30]))
            rows.append((rid, ac, t, rng.uniform(40, 50), rng.uniform(0, 10)))
    pos = builders.positions(spark, rows)
    whole = trajectories.trajectory_profile(pos).toPandas().set_index("aircraft_id").sort_index()
    split = trajectories.trajectory_profile(pos, segment_rows=10).toPandas().set_index("aircraft_id").sort_index()
    pd.testing.assert_frame_equal(whole, split[whole.columns], check_exact=False, rtol=1e-9)
