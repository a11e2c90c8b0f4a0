"""Every job against the SQL statement of its result, on the small and the odd tables."""

from __future__ import annotations

import pytest

import support
from skyfold.plans import metrics, oracles, prices, sectors, streams, trajectory, words

JOBS = {
    "sector_capacity_alerts": sectors.sector_capacity_alerts,
    "aircraft_state_vectors": trajectory.aircraft_state_vectors,
    "aircraft_flights": trajectory.aircraft_flights,
    "cleaned_trajectories": trajectory.cleaned_trajectories,
    "resampled_trajectories": trajectory.resampled_trajectories,
    "aircraft_encounters": trajectory.aircraft_encounters,
    "delivery_audit": metrics.delivery_audit,
    "scan_lines": trajectory.scan_lines,
    "stream_lines": streams.stream_lines,
    "decode_envelopes": trajectory.decode_envelopes,
    "ingest_messages": trajectory.ingest_messages,
    "filter_positions": trajectory.filter_positions,
    "load_sectors": sectors.load_sectors,
    "ingest_ticks": prices.ingest_ticks,
    "scan_count_archive": words.scan_count_archive,
    "ingest_rejects_summary": trajectory.ingest_rejects_summary,
    "merge_feeds": words.merge_feeds,
    "trajectory_statistics_batch": trajectory.trajectory_statistics_batch,
    "trajectory_statistics_stream": streams.trajectory_statistics_stream,
    "archive_trajectory_statistics": trajectory.archive_trajectory_statistics,
    "record_latency": metrics.record_latency,
    "trajectory_latency": metrics.trajectory_latency,
    "batch_throughput": metrics.batch_throughput,
    "feed_latency_summary": metrics.feed_latency_summary,
    "previous_price": prices.previous_price,
    "price_changes": prices.price_changes,
    "price_change_batch": prices.price_change_batch,
    "price_change_stream": streams.price_change_stream,
    "latest_prices_upsert": streams.latest_prices_upsert,
    "stock_price_summary": prices.stock_price_summary,
    "sector_hourly_load": sectors.sector_hourly_load,
    "sector_visits": sectors.sector_visits,
    "sector_dwell_times": sectors.sector_dwell_times,
    "sector_occupancy_peaks": sectors.sector_occupancy_peaks,
    "points_in_polygons": sectors.points_in_polygons,
    "assign_sectors": sectors.assign_sectors,
    "previous_sector": sectors.previous_sector,
    "sector_changes": sectors.sector_changes,
    "transition_alerts": sectors.transition_alerts,
    "sector_paths": sectors.sector_paths,
    "sector_transition_counts": sectors.sector_transition_counts,
    "sector_entry_counts": sectors.sector_entry_counts,
    "sector_change_batch": sectors.sector_change_batch,
    "sector_change_stream": streams.sector_change_stream,
    "kinematics": trajectory.kinematics,
    "step_distance_3d": trajectory.step_distance_3d,
    "hourly_activity": trajectory.hourly_activity,
    "redelivered_positions": trajectory.redelivered_positions,
    "running_statistics": trajectory.running_statistics,
    "assemble_trajectories": trajectory.assemble_trajectories,
    "sort_trajectories": trajectory.sort_trajectories,
    "latest_positions": trajectory.latest_positions,
    "trajectory_summary": trajectory.trajectory_summary,
    "trajectory_profile": trajectory.trajectory_profile,
    "current_positions_upsert": streams.current_positions_upsert,
    "preview": trajectory.preview,
    "split_words": words.split_words,
    "normalize_words": words.normalize_words,
    "file_word_count": words.file_word_count,
    "network_word_count": streams.network_word_count,
    "distinct_word_rate": words.distinct_word_rate,
    "stateful_word_count": streams.stateful_word_count,
    "archived_word_count": streams.archived_word_count,
    "archive_totals": words.archive_totals,
    "running_word_count_stream": streams.running_word_count_stream,
    "merged_receivers_word_count": streams.merged_receivers_word_count,
    "token_throughput_windows": streams.token_throughput_windows,
}


def test_every_statement_has_a_job():
    assert set(oracles.ORACLE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_tables(spark, small_tables, name):
    ok, msg = support.compare(JOBS[name](spark, small_tables), support.duck(small_tables), oracles.ORACLE_SQL[name])
    assert ok, msg


@pytest.mark.parametrize("name", sorted(JOBS))
def test_odd_tables(spark, odd_tables, name):
    ok, msg = support.compare(JOBS[name](spark, odd_tables), support.duck(odd_tables), oracles.ORACLE_SQL[name])
    assert ok, msg
