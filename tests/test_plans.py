"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from skyfold.operators import trajectories
from skyfold.operators import words as wd
from skyfold.operators.segments import split_hot_keys
from skyfold.plans import prices, sectors, trajectory, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_scan_reads_only_the_needed_columns(spark, small_tables):
    plan = _plan(trajectory.filter_positions(spark, small_tables))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1
    assert "ReadSchema: struct<record_id:bigint,value:string>" in scans[0]


def test_positions_are_parsed_in_one_stage_without_shuffle(spark, small_tables):
    plan = _plan(trajectory.filter_positions(spark, small_tables))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_sector_index_is_broadcast(spark, small_tables):
    plan = _plan(sectors.assign_sectors(spark, small_tables))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_word_count_combines_before_the_shuffle(spark, small_tables):
    plan = _plan(wd.word_count(words.normalize_words(spark, small_tables)))
    assert "partial_count" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_ordered_scans_parse_the_feed_once(spark, small_tables):
    """They read stored positions: no text is split again for each pass."""
    plan = _plan(trajectory.stored_positions(spark, small_tables))
    assert "split(" not in plan and "PartitionFilters: [isnotnull(status" in plan


def test_partitions_of_ordered_scans_grow_with_the_rows(spark):
    rows = spark.range(5000).selectExpr("id % 500 as key", "id as seq")
    partitions = lambda df: split_hot_keys(df, ["key"], "seq", ["seq"], task_rows=100).rdd.getNumPartitions()
    assert partitions(rows) == 50 and partitions(rows.limit(100)) == 8


def test_ordered_scans_shuffle_their_rows_once(spark, small_tables):
    """The stored rows keep their partitioning, so no window shuffles or sorts them again."""
    positions = trajectory.positions(spark, small_tables)
    for ordered in (trajectories.trajectory_statistics(positions),
                    prices.previous_price(spark, small_tables),
                    sectors.sector_visits(spark, small_tables)):
        assert "Exchange" not in _plan(ordered)


def test_copies_of_positions_carry_only_what_encounters_need(spark, small_tables):
    """Each position goes to several cells, so every further column would be shuffled several times."""
    node = trajectory.aircraft_encounters(spark, small_tables)._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    columns = node.children().apply(0).output()
    types = [columns.apply(i).dataType().typeName() for i in range(columns.size())]
    assert types.count("double") == 3  # latitude, longitude and altitude
