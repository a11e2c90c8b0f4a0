"""Queries whose result is stated by bounds or round trips rather than one exact table."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

import support
from skyfold.operators import ingest, trajectories
from skyfold.plans import oracles, streams, trajectory, words


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return support.data_dir(request.param)


def test_distinct_word_rate_approx_within_five_percent(spark, tables):
    exact = {r.batch_ts: r.n_distinct for r in words.distinct_word_rate(spark, tables).collect()}
    approx = words.distinct_word_rate_approx(spark, tables).collect()
    assert {r.batch_ts for r in approx} == set(exact)
    for r in approx:
        assert abs(r.n_distinct - exact[r.batch_ts]) <= 0.05 * exact[r.batch_ts]
        assert r.per_second == pytest.approx(r.n_distinct / 5.0)


def _groups(spark, tables) -> dict[str, dict[str, list[float]]]:
    kin = trajectories.kinematics(trajectory.positions(spark, tables)).toPandas()
    kin = kin.sort_values(["aircraft_id", "created_ts", "record_id"])
    kin["gap_s"] = kin.groupby("aircraft_id")["created_ts"].diff().dt.total_seconds()
    return {ac: {"median_speed": g["speed_kmh"].tolist(), "median_accel": g["accel_kmh2"].tolist(),
                 "median_gap_s": g["gap_s"].dropna().tolist()} for ac, g in kin.groupby("aircraft_id")}


def test_trajectory_profile_approx_ranks(spark, tables):
    groups = _groups(spark, tables)
    exact = trajectory.trajectory_profile(spark, tables).toPandas().set_index("aircraft_id").sort_index()
    approx = trajectory.trajectory_profile_approx(spark, tables).toPandas().set_index("aircraft_id").sort_index()
    assert list(approx.index) == list(exact.index)
    same = ["n_points", "mean_accel", "min_gap_s", "max_gap_s", "mean_gap_s", "first_ts", "last_ts", "mean_lat",
            "mean_lon"]
    pd.testing.assert_frame_equal(approx[same], exact[same], check_exact=False, rtol=1e-9)
    for ac, row in approx.iterrows():
        for col, values in groups[ac].items():
            got = row[col]
            if not values:
                assert got is None or math.isnan(got)
                continue
            ordered = sorted(values)
            n = len(ordered)
            assert got in ordered, (ac, col)
            tolerance = max(1.0, 0.01 * n)
            middle = (n - 1) / 2
            ranks = [i for i, v in enumerate(ordered) if v == got]
            assert min(abs(i - middle) for i in ranks) <= tolerance, (ac, col)


def test_publish_archive_round_trip(spark, tables):
    published = trajectory.publish_archive(spark, tables)
    archive = spark.read.parquet(f"{tables}/adsb_archive.parquet")
    decoded = ingest.decode_envelopes(published.select("line_id", "value"))
    joined = (archive.join(published, "line_id", "full_outer").join(
        decoded.select("line_id", F.col("payload").alias("d_payload"), F.col("streamed_ms").alias("d_ms")),
        "line_id", "full_outer"))
    rows = joined.toPandas()
    assert len(rows) == archive.count() == published.count()
    expected = rows["line"].str.replace(r"\r$", "", regex=True)
    assert (rows["payload"] == expected).all()
    assert (rows["d_payload"] == rows["payload"]).all() and (rows["d_ms"] == rows["streamed_ms"]).all()
    ordered = rows.sort_values(["file_name", "line_no"])["streamed_ms"]
    assert ordered.is_monotonic_increasing


def test_feed_throughput_windows_bounds(spark, tables):
    got = {r.window_start: r.n for r in streams.feed_throughput_windows(spark, tables).collect()}
    feed = ingest.decode_envelopes(spark.read.parquet(f"{tables}/adsb_feed.parquet").select("record_id", "value"))
    d = feed.where(F.col("error").isNull()).select("record_id", "streamed_ms").toPandas().sort_values("record_id")
    d["window"] = (d["streamed_ms"] // 60_000) * 60_000
    earlier_max = d["streamed_ms"].cummax().shift(1)
    d["droppable"] = earlier_max > d["window"] + 60_000 + 1_000
    stats = d.groupby("window").agg(n_all=("record_id", "size"), dropped=("droppable", "sum"))
    starts = {pd.Timestamp(w, unit="ms").to_pydatetime(): (int(r.n_all), int(r.dropped))
              for w, r in stats.iterrows()}
    assert set(got) <= set(starts)
    for w, (n_all, dropped) in starts.items():
        n = got.get(w, 0)
        assert n_all - dropped <= n <= n_all, w


def test_write_results_equals_decoded_feed(spark, tables):
    ok, msg = support.compare(
        streams.write_results_job(spark, tables).select("record_id", "payload", "streamed_ms", "error"),
        support.duck(tables), f"SELECT record_id, payload, streamed_ms, error FROM ({oracles.ENVELOPES_SQL})")
    assert ok, msg
