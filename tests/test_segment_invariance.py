"""Ordered per-key jobs give the same rows whether or not hot keys are cut into segments.

The tables' keys are far below the default segment size, so each job is run once with the
default and once with tiny segments, which splits nearly every key, and the results are
compared row by row.
"""

from __future__ import annotations

import pandas as pd
import pytest

from skyfold.operators import prices, sectors, tracks, trajectories, words
from skyfold.plans import prices as price_jobs
from skyfold.plans import sectors as sector_jobs
from skyfold.plans import trajectory as trajectory_jobs
from skyfold.plans import words as word_jobs


def _same(a, b, key):
    left = a.toPandas().sort_values(key).reset_index(drop=True)
    right = b.toPandas()[list(left.columns)].sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(left, right, check_exact=False, rtol=1e-9, atol=1e-9)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    import support

    return support.data_dir(request.param)


def test_trajectory_statistics(spark, tables):
    pos = trajectory_jobs.positions(spark, tables)
    _same(trajectories.trajectory_statistics(pos), trajectories.trajectory_statistics(pos, segment_rows=3),
          ["record_id"])


def test_step_distance(spark, tables):
    pos = trajectory_jobs.positions(spark, tables)
    _same(trajectories.step_distance_3d(pos), trajectories.step_distance_3d(pos, segment_rows=2), ["record_id"])


def test_trajectory_profile(spark, tables):
    pos = trajectory_jobs.positions(spark, tables)
    _same(trajectories.trajectory_profile(pos), trajectories.trajectory_profile(pos, segment_rows=4),
          ["aircraft_id"])


def test_sector_visits(spark, tables):
    assigned = sector_jobs.assigned(spark, tables)
    _same(sectors.sector_visits(assigned), sectors.sector_visits(assigned, segment_rows=2),
          ["aircraft_id", "entered_ts", "entry_record_id"])


def test_previous_price(spark, tables):
    ticks = price_jobs.ingest_ticks(spark, tables)
    _same(prices.previous_price(ticks), prices.previous_price(ticks, segment_rows=2), ["seq"])


def test_running_word_count(spark, tables):
    tokens = word_jobs.normalize_words(spark, tables)
    _same(words.running_word_count(tokens), words.running_word_count(tokens, segment_rows=3), ["line_id", "pos"])


def test_sector_occupancy_peaks(spark, tables):
    visits = sector_jobs.sector_visits(spark, tables)
    _same(sectors.sector_occupancy_peaks(visits), sectors.sector_occupancy_peaks(visits, segment_rows=2),
          ["name", "airblock"])


def test_bursty_key_is_cut_evenly(spark):
    from pyspark.sql import functions as F

    from skyfold.operators.segments import SEG, SPLIT, split_hot_keys_counted

    # Made-up times: 1,900 rows within two seconds and 100 rows spread over a year.
    burst = [("A", i, 1_000_000 + i) for i in range(1900)]
    spread = [("A", 1900 + i, i * 315_360_000) for i in range(100)]
    quiet = [("B", i, i) for i in range(50)]
    df = spark.createDataFrame(burst + spread + quiet, "k string, id long, t long")
    seg, n_hot = split_hot_keys_counted(df, ["k"], "t", ["t", "id"], segment_rows=100)
    assert n_hot == 1
    sizes = seg.where(F.col("k") == "A").groupBy(SEG).count().collect()
    assert max(r["count"] for r in sizes) <= 300
    rows = seg.where(F.col("k") == "A").select("t", "id", SEG).toPandas().sort_values(["t", "id"])
    assert rows[SEG].is_monotonic_increasing
    assert not seg.where(F.col("k") == "B").where(F.col(SPLIT)).count()


def test_cleaned_trajectories(spark, tables):
    pos = trajectory_jobs.stored_positions(spark, tables)
    _same(tracks.cleaned_trajectories(pos), tracks.cleaned_trajectories(pos, segment_rows=20), ["record_id"])


def test_resampled_trajectories(spark, tables):
    pos = trajectory_jobs.stored_positions(spark, tables)
    _same(tracks.resampled_trajectories(pos), tracks.resampled_trajectories(pos, segment_rows=20), ["aircraft_id", "mark_ts"])
