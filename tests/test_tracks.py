"""Cleaned and resampled trajectories on made-up tracks."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations
from math import asin, cos, radians, sin, sqrt

import builders
from pyspark.sql import functions as F
from skyfold.operators import tracks, traffic


def at(seconds: float) -> dt.datetime:
    return builders.EPOCH + dt.timedelta(seconds=seconds)


def test_verdicts(spark):
    rows = [
        (1, "A", at(0), 50.0, 10.0), (2, "A", at(60), 10.0, 10.0), (3, "A", at(120), 50.1, 10.0),  # 2 is far from both
        (4, "A", at(120), 50.1, 10.0), (5, "A", at(130), 0.0, 0.0), (6, "A", at(140), 95.0, 10.0),
        (7, "B", at(0), 10.0, 10.0), (8, "B", at(60), 50.0, 10.0), (9, "B", at(120), 50.1, 10.0),  # the first jumps
        (10, "C", at(0), 50.0, 10.0), (11, "C", at(60), 50.1, 10.0), (12, "C", at(120), 10.0, 10.0),  # the last jumps
        (13, "D", at(0), 50.0, 10.0), (14, "D", at(60), 10.0, 10.0),  # nothing tells which of two is wrong
        (15, "E", at(0), 50.0, 10.0),
    ]
    found = {r["record_id"]: r for r in tracks.cleaned_trajectories(builders.positions(spark, rows)).collect()}
    assert len(found) == len(rows)
    dropped = {i: r["verdict"] for i, r in found.items() if r["verdict"] != "kept"}
    assert dropped == {2: "jump", 4: "copy", 5: "no_position", 6: "no_position", 7: "jump", 12: "jump"}
    assert all((r["speed_kmh"] is None) == (i in dropped) for i, r in found.items())
    assert 11.0 < found[3]["distance_km"] < 11.2  # from position 1, past the jump


def test_marks_lie_inside_flights(spark):
    rows = [
        (1, "A", at(30), 10.0, 20.0, 100), (2, "A", at(90), 11.0, 22.0, 300), (3, "A", at(240), 12.0, 22.0, 300),
        (4, "A", at(7200), 13.0, 22.0, 0), (5, "B", at(61), 1.0, 1.0, 0),
    ]
    found = tracks.resampled_trajectories(builders.positions(spark, rows)).orderBy("mark_ts").collect()
    assert [(r["mark_ts"], r["flight_no"]) for r in found] == [(at(60), 1), (at(120), 1), (at(180), 1), (at(240), 1), (at(7200), 2)]
    assert (found[0]["lat"], found[0]["lon"], found[0]["altitude"]) == (10.5, 21.0, 200.0)
    assert found[3]["lat"] == 12.0 and {r["aircraft_id"] for r in found} == {"A"}


def test_empty_feed(spark):
    none = builders.positions(spark, [])
    assert tracks.cleaned_trajectories(none).count() == tracks.resampled_trajectories(none).count() == 0


def test_encounters_equal_a_comparison_of_all_pairs(spark):
    """Over land, at the date line and at a pole, with copies delivered again and missing values."""
    draw = random.Random(3)
    rows = []
    for lat, lon, lat_spread, lon_spread in ((50, 10, 0.4, 0.6), (0, 180, 0.4, 0.4), (89.9, 0, 0.09, 180)):
        rows += [(0, draw.choice("ABCDE"), at(draw.randrange(120)), lat + draw.uniform(-1, 1) * lat_spread,
                  (lon + draw.uniform(-1, 1) * lon_spread + 180) % 360 - 180, draw.randrange(0, 3000, 7)) for _ in range(150)]
    rows += rows[::10]
    expected = Counter()
    for (_, a, t, lat, lon, height), (_, b, u, lat2, lon2, height2) in combinations(rows, 2):
        h = sin(radians(lat2 - lat) / 2) ** 2 + cos(radians(lat)) * cos(radians(lat2)) * sin(radians(lon2 - lon) / 2) ** 2
        if a != b and abs((t - u).total_seconds()) <= 10 and abs(height - height2) < 1000 and 2 * 6372.795 * asin(sqrt(h)) < 9.26:
            expected[min(a, b), max(a, b)] += 1
    table = builders.positions(spark, rows)
    gaps = [table.limit(50).withColumn(c, F.lit(None).cast(table.schema[c].dataType)) for c in ("aircraft_id", "created_ts", "lat", "altitude")]
    for gap in gaps:
        table = table.unionByName(gap)
    found = {(r["aircraft_a"], r["aircraft_b"]): r["n_contacts"] for r in traffic.aircraft_encounters(table).collect()}
    assert len(expected) == 10 and found == expected
    assert traffic.aircraft_encounters(table.limit(0)).count() == 0
