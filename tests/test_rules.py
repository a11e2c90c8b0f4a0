"""Hand-computed cases for the formulas and the rules on bad input, ties and order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders
from skyfold.operators import ingest, metrics, prices, sectors, trajectories, words

DEG_KM = 111.22625530463203  # one degree of longitude on the equator with the kinematics radius


def hours(h: float) -> dt.datetime:
    return builders.EPOCH + dt.timedelta(hours=h)


EQUATOR_TRACK = [(1, "AC1", hours(0), 0.0, -10.0), (2, "AC1", hours(1), 0.0, -8.0), (3, "AC1", hours(2), 0.0, -7.0),
                 (4, "AC1", hours(3), 0.0, -4.0), (5, "AC1", hours(3), 0.0, -3.0)]


@pytest.mark.parametrize("segment_rows", [1_000_000, 1, 2])
def test_equator_track_statistics(spark, segment_rows):
    pos = builders.positions(spark, EQUATOR_TRACK)
    rows = {r.record_id: r for r in trajectories.trajectory_statistics(pos, segment_rows=segment_rows).collect()}
    d = DEG_KM
    expected = {  # record: distance, speed, accel, min_accel, avg_speed
        1: (0, 0, 0, 0, 0), 2: (2 * d, 2 * d, 2 * d, 0, d), 3: (d, d, -d, -d, d),
        4: (3 * d, 3 * d, 2 * d, -d, 1.5 * d), 5: (d, 0, 0, -d, 1.2 * d)}
    for rid, (dist, speed, accel, min_accel, avg) in expected.items():
        r = rows[rid]
        assert r.distance_km == pytest.approx(dist, rel=1e-9, abs=1e-9)
        assert r.speed_kmh == pytest.approx(speed, rel=1e-9, abs=1e-9)
        assert r.accel_kmh2 == pytest.approx(accel, rel=1e-9, abs=1e-9)
        assert r.min_accel == pytest.approx(min_accel, rel=1e-9, abs=1e-9)
        assert r.avg_speed == pytest.approx(avg, rel=1e-9, abs=1e-9)
        assert r.min_speed == 0.0
    assert rows[5].max_lon == -3.0 and rows[5].n_points == 5


def test_true_maximum_of_negative_values(spark):
    pos = builders.positions(spark, [(1, "N", hours(0), -5.0, -20.0), (2, "N", hours(1), -6.0, -21.0)])
    summary = trajectories.trajectory_summary(trajectories.kinematics(pos)).first()
    assert summary.max_lon == -20.0 and summary.max_lat == -5.0


def test_step_distance_with_climb(spark):
    pos = builders.positions(spark, [(1, "C", hours(0), 0.0, 0.0, 0.0), (2, "C", hours(1), 0.0, 1.0, 1000.0)])
    rows = {r.record_id: r.distance_3d_m for r in trajectories.step_distance_3d(pos, "m").collect()}
    assert rows[1] == 0.0
    assert rows[2] == pytest.approx(111199.423162, abs=1e-5)


def test_impossible_jump_is_kept(spark):
    t0 = dt.datetime(2015, 8, 13, 15, 41, 38, 681000)
    pos = builders.positions(spark, [
        (1, "406AE8", t0, 48.65979, 5.62290),
        (2, "406AE8", t0 + dt.timedelta(milliseconds=500), 49.42148, -1.42497),
        (3, "406AE8", t0 + dt.timedelta(milliseconds=2000), 48.65979, 5.62290)])
    rows = {r.record_id: r for r in trajectories.kinematics(pos).collect()}
    assert rows[2].distance_km == pytest.approx(520.606241, abs=1e-6)
    assert rows[2].speed_kmh == pytest.approx(3748364.9318, rel=1e-9)
    assert rows[2].accel_kmh2 == pytest.approx(2.69882275e10, rel=1e-8)
    assert rows[3].speed_kmh == pytest.approx(1249454.9773, rel=1e-9)
    assert rows[3].accel_kmh2 == pytest.approx(-5.99738389e9, rel=1e-8)


# Invented catalogue: a square with a hole, an overlapping rectangle and a concave block
# of the same sector name.
CATALOGUE = [
    '"X";"_";"1";"ES";"X1";"0";"999";"POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"',
    '"Y";"_";"2";"ES";"Y1";"0";"999";"POLYGON ((3 0, 8 0, 8 4, 3 4, 3 0))"',
    '"Y";"_";"2";"ES";"Y2";"0";"999";"POLYGON ((8 0, 12 0, 12 2, 10 2, 10 4, 8 4, 8 0))"',
]
VISIT = [((0.5, 0.5), "X1", False), ((0, 0), "X1", False), ((1, 1.5), "X1", False), ((1.5, 1.5), None, True),
         ((3.5, 2), "X1", True), ((6, 2), "Y1", True), ((8, 2), "Y1", False), ((9, 2), "Y2", True),
         ((11, 3), None, True), ((20, 20), None, False)]


@pytest.mark.parametrize("cell_size", [None, 0.5, 3.0, 25.0])
def test_sector_assignment_and_changes(spark, cell_size):
    sec = ingest.load_sectors(builders.catalogue(spark, CATALOGUE))
    pos = builders.positions(spark, [(i + 1, "S", hours(i), lat, lon) for i, ((lon, lat), _, _) in enumerate(VISIT)])
    assigned = sectors.assign_sectors(pos, sec, cell_size)
    got = {r.record_id: r.airblock for r in assigned.collect()}
    assert got == {i + 1: (block or sectors.UNKNOWN_BLOCK) for i, (_, block, _) in enumerate(VISIT)}
    changes = {r.record_id for r in sectors.sector_changes(sectors.previous_sector(assigned)).collect()}
    assert changes == {i + 1 for i, (_, _, changed) in enumerate(VISIT) if changed}
    pairs = {(r.record_id, r.sector_ord) for r in sectors.points_in_polygons(pos, sec, cell_size).collect()}
    assert (5, 0) in pairs and (5, 1) in pairs and (7, 1) in pairs and (7, 2) in pairs
    assert not any(rid == 4 for rid, _ in pairs)


def test_wide_sector_fills_few_cells(spark):
    small = [f'"S";"_";"1";"ES";"S{i}";"0";"999";"POLYGON (({i} 0, {i}.1 0, {i}.1 0.1, {i} 0.1, {i} 0))"' for i in range(9)]
    world = '"W";"_";"1";"ES";"W";"0";"999";"POLYGON ((-180 -90, 180 -90, 180 90, -180 90, -180 -90))"'
    sec = ingest.load_sectors(builders.catalogue(spark, [*small[:5], world, *small[5:]]))
    index = sectors.build_cell_index(sec)
    assert len(index) == 2 and index[1][0].count() < 2 * (sectors.GRID_STEP + 1) ** 2
    pos = builders.positions(spark, [(1, "A", hours(0), 0.05, 3.05), (2, "A", hours(1), 0.05, 7.05), (3, "A", hours(2), 50.0, 7.0)])
    assert {r.record_id: r.airblock for r in sectors.assign_sectors(pos, index=index).collect()} == {1: "S3", 2: "W", 3: "W"}


def test_sector_alert_format(spark):
    sec = ingest.load_sectors(builders.catalogue(spark, CATALOGUE))
    pos = builders.positions(spark, [(1, "AB12", hours(0), 2.0, 6.0), (2, "AB12", hours(1), 20.0, 20.0)])
    alerts = sectors.transition_alerts(sectors.sector_changes(sectors.previous_sector(
        sectors.assign_sectors(pos, sec)))).collect()
    assert [a.alert for a in alerts] == [
        "AB12: Sector-name:Y block-name:Y1 --> Sector-name:UNKNOWN_SECTOR block-name:UNKNOWN_BLOCK"]


def test_catalogue_rejects(spark):
    # Invented lines: header, empty line, multipolygon, empty polygon, unclosed ring, CR ending.
    lines = ['"NAME";"REGION";"COUNT";"TYPE";"BLOCK";"LOW";"HIGH";"WKT"', "",
             '"M";"_";"1";"ES";"M1";"0";"9";"MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))"',
             '"E";"_";"1";"ES";"E1";"0";"9";"POLYGON EMPTY"',
             '"U";"_";"1";"ES";"U1";"0";"9";"POLYGON ((0 0, 1 0, 1 1, 0 1))"',
             '"C";"_";"1";"ES";"C1 ";"";"x";"polygon ((0 0, 1 0, 1 1, 0 0))"\r']
    rows = ingest.load_sectors(builders.catalogue(spark, lines)).orderBy("sector_ord").collect()
    assert [r.error for r in rows] == ["bad_sector"] * 5 + [None]
    assert rows[5].airblock == "C1 " and rows[5].lower_fl == 0.0 and rows[5].upper_fl == 0.0 and rows[5].n_rings == 1


def test_price_changes_example(spark):
    t = ingest.ingest_ticks(builders.ticks(spark, ["A,10", "A,12", "A,14.5", "B,5", "A,11", "B,9", "B,11"]))
    got = sorted((r.stock, r.price, r.last_price) for r in prices.price_changes(prices.previous_price(t)).collect())
    assert got == [("A", 11.0, 14.5), ("A", 14.5, 12.0), ("B", 9.0, 5.0)]


@pytest.mark.parametrize("segment_rows", [1_000_000, 1])
def test_rejected_ticks_do_not_reset_the_price(spark, segment_rows):
    t = ingest.ingest_ticks(builders.ticks(spark, ["A,10", "A,x", "A,13", "A", "A,1,2", "A,", "A,1,"]))
    assert [r.error for r in t.orderBy("seq").collect()] == [None, "bad_tick", None, "bad_tick", "bad_tick",
                                                               "bad_tick", None]
    prev = {r.seq: r.last_price for r in prices.previous_price(t, segment_rows).collect()}
    assert prev == {1: 10.0, 3: 10.0, 7: 13.0}


def test_raw_tokens(spark):
    df = builders.lines(spark, [" a  B ", "", "  ", "x\ty"])
    got = {}
    for r in words.split_words(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    assert [w for _, w in sorted(got[1])] == ["", "a", "", "B"]
    assert got[2] == [(0, "")] and 3 not in got and got[4] == [(0, "x\ty")]


def test_normalized_tokens(spark):
    df = builders.lines(spark, ["Größe don't a_b 42", "   ", "ÉCOLE école"])
    got = {}
    for r in words.normalize_words(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    assert [w for _, w in sorted(got[1])] == ["gr", "e", "don", "t", "a_b", "42"]
    assert 2 not in got and [w for _, w in sorted(got[3])] == ["cole", "cole"]


def test_envelopes(spark):
    values = ["x", "x___y", "x___1___2", "x___", "x___12a", "___5", "p___5___", "p___+7", None, "",
              "p___99999999999999999999"]
    rows = {r.record_id: r for r in ingest.decode_envelopes(builders.feed(spark, values)).collect()}
    bad = [i + 1 for i, v in enumerate(values) if rows[i + 1].error == "bad_envelope"]
    assert bad == [1, 2, 3, 4, 5, 9, 10, 11]
    assert (rows[6].payload, rows[6].streamed_ms) == ("", 5)
    assert (rows[7].payload, rows[7].streamed_ms) == ("p", 5)
    assert rows[8].streamed_ms == 7


def test_messages(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, 11, 172000)
    good = builders.adsb_line("4000AB", t, 50.25, 6.5, 31000)
    values = [good + "___1", "MSG,3,,,4000AB,,2024/01/01___2",
              good.replace("2024/01/01", "2024/13/01") + "___3",
              builders.adsb_line("4000ab", t, "", "", " 3100 ", msg_type="2") + "___4",
              builders.adsb_line("200394", t, 1, 2, 3, msg_type="4") + "___5"]
    rows = {r.record_id: r for r in ingest.ingest_messages(ingest.decode_envelopes(builders.feed(spark, values))).collect()}
    assert rows[1].error is None and rows[1].msg_type == "MSG3" and rows[1].lat == 50.25 and rows[1].created_ts == t
    assert rows[2].error == "bad_message" and rows[2].aircraft_id is None
    assert rows[3].error == "bad_message"
    assert (rows[4].aircraft_id, rows[4].lat, rows[4].lon, rows[4].altitude) == ("4000ab", 0.0, 0.0, 3100.0)
    positions = {r.record_id for r in ingest.filter_positions(
        ingest.ingest_messages(ingest.decode_envelopes(builders.feed(spark, values)))).collect()}
    assert positions == {1, 4}


def test_trajectory_latency_truncates(spark):
    rows = [(1, "A", 100, 0, 1), (2, "A", 100, 0, 2), (3, "B", 100, 0, 0), (4, "B", 100, 0, 1),
            (5, "C", 100, 0, -3), (6, "C", 100, 0, 0)]
    df = spark.createDataFrame(rows, "record_id long, aircraft_id string, batch_ms long, streamed_ms long, "
                                     "latency_ms long")
    got = {(r.aircraft_id, r.latency_ms) for r in metrics.trajectory_latency(df).collect()}
    assert got == {("A", 1)}


def test_committed_archive_rows(spark):
    df = spark.createDataFrame([(1, "part-00000", "a", 2), (1, "_temporary/0/part-00000", "a", 5),
                                (1, ".hidden", "a", 7), (2, "part-00001", "", 3)],
                               "batch_ms long, file_name string, word string, count int")
    totals = {r.word: r["count"] for r in words.archive_totals(words.committed_archive_rows(df)).collect()}
    assert totals == {"a": 2, "": 3}
