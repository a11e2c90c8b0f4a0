"""SQL statements of query results, for checking the Spark jobs with an independent engine.

Each statement is DuckDB SQL over the project tables registered as views under their
names (with the session time zone set to UTC).  They restate what a job returns from the
definitions of the results, with plain window functions and joins; they are meant for
small tables, not for the scale the Spark jobs are built for.
"""

from __future__ import annotations

# A decimal number: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent.
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PT = rf"{NUMBER}\s+{NUMBER}"
_RING = rf"\(\s*{_PT}(\s*,\s*{_PT})*\s*\)"
POLYGON = rf"(?i)\s*POLYGON\s*\(\s*{_RING}(\s*,\s*{_RING})*\s*\)\s*"


def _num(x: str, default: str = "0.0") -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '{NUMBER}') THEN CAST(trim({x}) AS DOUBLE) ELSE {default} END"


ENVELOPES_SQL = """
SELECT record_id, received_ts,
       CASE WHEN ok THEN parts[1] END AS payload,
       CASE WHEN ok THEN CAST(parts[2] AS BIGINT) END AS streamed_ms,
       CASE WHEN ok THEN NULL ELSE 'bad_envelope' END AS error
FROM (SELECT record_id, received_ts, parts,
             coalesce(len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
                      AND try_cast(parts[2] AS BIGINT) IS NOT NULL
                      AND array_to_string(parts[3:], '') = '', false) AS ok
      FROM (SELECT record_id, received_ts, string_split(value, '___') AS parts FROM adsb_feed))
"""


def _messages(source: str, key: str) -> str:
    return f"""
SELECT {key},
       CASE WHEN ts IS NOT NULL THEN coalesce(f[1], '') || coalesce(f[2], '') END AS msg_type,
       CASE WHEN ts IS NOT NULL THEN coalesce(f[5], '') END AS aircraft_id,
       ts AS created_ts,
       CASE WHEN ts IS NOT NULL THEN {_num('f[12]')} END AS altitude,
       CASE WHEN ts IS NOT NULL THEN {_num('f[15]')} END AS lat,
       CASE WHEN ts IS NOT NULL THEN {_num('f[16]')} END AS lon,
       streamed_ms,
       CASE WHEN ts IS NULL THEN 'bad_message' END AS error
FROM (SELECT *, try_strptime(f[7] || ' ' || f[8], '%Y/%m/%d %H:%M:%S.%g') AS ts
      FROM (SELECT *, string_split(payload, ',') AS f FROM ({source})))
"""


MESSAGES_SQL = _messages(f"SELECT record_id, payload, streamed_ms FROM ({ENVELOPES_SQL}) WHERE error IS NULL",
                         "record_id")

POSITIONS_SQL = f"""
SELECT record_id, msg_type, aircraft_id, created_ts, altitude, lat, lon, streamed_ms
FROM ({MESSAGES_SQL}) WHERE error IS NULL AND msg_type IN ('MSG2', 'MSG3')
"""


def _kinematics(source: str, key: str = "record_id") -> str:
    """Kinematics over positions ordered per aircraft by (created_ts, key)."""
    w = f"PARTITION BY aircraft_id ORDER BY created_ts, {key}"
    return f"""
SELECT *,
       CASE WHEN h > 0 THEN (v - coalesce(lag(speed_kmh) OVER ({w}), 0.0)) / h ELSE 0.0 END AS accel_kmh2
FROM (SELECT *, coalesce(d, 0.0) AS distance_km, CASE WHEN h > 0 THEN abs(v) ELSE 0.0 END AS speed_kmh
      FROM (SELECT *, CASE WHEN h > 0 THEN d / h END AS v
            FROM (SELECT *, CASE WHEN p_ts IS NOT NULL THEN 6372.795 * 2 * asin(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END))
                         END AS d,
                         (epoch_ms(created_ts) - epoch_ms(p_ts)) / 3600000.0 AS h
                  FROM (SELECT *, pow(sin((radians(lat) - radians(p_lat)) / 2), 2)
                                  + cos(radians(p_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(p_lon)) / 2), 2) AS a
                        FROM (SELECT *, lag(lat) OVER ({w}) AS p_lat, lag(lon) OVER ({w}) AS p_lon,
                                     lag(created_ts) OVER ({w}) AS p_ts
                              FROM ({source}))))))
"""


KINEMATICS_SQL = _kinematics(POSITIONS_SQL)


def _statistics(source: str, key: str = "record_id") -> str:
    w = f"PARTITION BY aircraft_id ORDER BY created_ts, {key} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    ext = ", ".join(f"min({c}) OVER ({w}) AS min_{n}, max({c}) OVER ({w}) AS max_{n}" for c, n in (
        ("lon", "lon"), ("lat", "lat"), ("altitude", "altitude"), ("speed_kmh", "speed"), ("accel_kmh2", "accel")))
    return f"""
SELECT *, speed_sum / n_points AS avg_speed
FROM (SELECT *, count(*) OVER ({w}) AS n_points, sum(speed_kmh) OVER ({w}) AS speed_sum, {ext}
      FROM ({_kinematics(source, key)}))
"""


STATISTICS_COLUMNS = ("aircraft_id, msg_type, created_ts, lat, lon, altitude, distance_km, speed_kmh, accel_kmh2, "
                      "n_points, speed_sum, avg_speed, min_lon, max_lon, min_lat, max_lat, min_altitude, "
                      "max_altitude, min_speed, max_speed, min_accel, max_accel")
STATISTIC_NAMES = ("n_points, speed_sum, avg_speed, min_lon, max_lon, min_lat, max_lat, min_altitude, max_altitude, "
                   "min_speed, max_speed, min_accel, max_accel")

TRAJECTORY_STATISTICS_SQL = f"SELECT record_id, {STATISTICS_COLUMNS} FROM ({_statistics(POSITIONS_SQL)})"

RUNNING_STATISTICS_SQL = f"SELECT record_id, aircraft_id, {STATISTIC_NAMES} FROM ({_statistics(POSITIONS_SQL)})"

KINEMATICS_RESULT_SQL = f"""
SELECT record_id, aircraft_id, created_ts, lat, lon, distance_km, speed_kmh, accel_kmh2 FROM ({KINEMATICS_SQL})
"""

HOURLY_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', created_ts) AS hour, count(*) AS n_positions, count(DISTINCT aircraft_id) AS n_aircraft,
       avg(speed_kmh) AS mean_speed_kmh, max(speed_kmh) AS max_speed_kmh
FROM ({KINEMATICS_SQL}) GROUP BY 1
"""

REDELIVERED_POSITIONS_SQL = f"""
SELECT aircraft_id, sum(copies)::BIGINT AS n_positions, count(*) AS n_fixes, sum(copies)::BIGINT - count(*) AS n_redelivered
FROM (SELECT aircraft_id, created_ts, lat, lon, altitude, count(*) AS copies FROM ({POSITIONS_SQL}) GROUP BY ALL)
GROUP BY aircraft_id HAVING sum(copies) > count(*)
"""

STEP_DISTANCE_SQL = f"""
SELECT record_id, aircraft_id, created_ts,
       CASE WHEN p_lat IS NULL THEN 0.0
            ELSE sqrt(pow(6371000.0 * 2 * atan2(sqrt(a), sqrt(1 - a)), 2) + pow((altitude - p_alt) * 0.3048, 2)) END
       AS distance_3d_m
FROM (SELECT *, CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END AS a
      FROM (SELECT *, pow(sin((radians(lat) - radians(p_lat)) / 2), 2)
                 + cos(radians(p_lat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(p_lon)) / 2), 2) AS a0
      FROM (SELECT *, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon, lag(altitude) OVER w AS p_alt
            FROM ({POSITIONS_SQL}) WINDOW w AS (PARTITION BY aircraft_id ORDER BY created_ts, record_id))))
"""

LATEST_POSITIONS_SQL = f"""
SELECT aircraft_id, record_id, created_ts, lat, lon, altitude
FROM (SELECT *, row_number() OVER (PARTITION BY aircraft_id ORDER BY created_ts DESC, record_id DESC) AS rn
      FROM ({POSITIONS_SQL})) WHERE rn = 1
"""

TRAJECTORY_SUMMARY_SQL = f"""
SELECT aircraft_id, count(*) AS n_points, min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat,
       max(lat) AS max_lat, min(altitude) AS min_altitude, max(altitude) AS max_altitude,
       min(speed_kmh) AS min_speed, max(speed_kmh) AS max_speed, min(accel_kmh2) AS min_accel,
       max(accel_kmh2) AS max_accel
FROM ({KINEMATICS_SQL}) GROUP BY aircraft_id
"""

TRAJECTORY_PROFILE_SQL = f"""
SELECT aircraft_id, count(*) AS n_points, median(speed_kmh) AS median_speed, avg(accel_kmh2) AS mean_accel,
       median(accel_kmh2) AS median_accel, min(gap_s) AS min_gap_s, max(gap_s) AS max_gap_s,
       avg(gap_s) AS mean_gap_s, median(gap_s) AS median_gap_s, min(created_ts) AS first_ts,
       max(created_ts) AS last_ts, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM (SELECT *, (epoch_ms(created_ts) - epoch_ms(p_ts)) / 1000.0 AS gap_s FROM ({KINEMATICS_SQL}))
GROUP BY aircraft_id
"""

ASSEMBLED_SQL = f"""
SELECT aircraft_id, count(*) AS n_positions,
       list({{'created_ts': created_ts, 'record_id': record_id, 'lat': lat, 'lon': lon, 'altitude': altitude}}
            ORDER BY created_ts, record_id) AS positions
FROM ({POSITIONS_SQL}) GROUP BY aircraft_id
"""

SORTED_TRAJECTORIES_SQL = f"SELECT aircraft_id, positions FROM ({ASSEMBLED_SQL})"

PREVIEW_SQL = f"""
SELECT record_id, aircraft_id, created_ts, speed_kmh, avg_speed FROM ({_statistics(POSITIONS_SQL)})
ORDER BY aircraft_id, created_ts, record_id LIMIT 100
"""

REJECTS_SUMMARY_SQL = f"""
SELECT date_trunc('hour', e.received_ts) AS hour,
       CASE WHEN e.error IS NOT NULL THEN e.error WHEN m.error IS NOT NULL THEN m.error ELSE 'not_position' END AS error,
       count(*) AS n
FROM ({ENVELOPES_SQL}) e LEFT JOIN ({MESSAGES_SQL}) m USING (record_id)
WHERE e.error IS NOT NULL OR m.error IS NOT NULL OR m.msg_type NOT IN ('MSG2', 'MSG3')
GROUP BY ALL
"""

ARCHIVE_LINES_SQL = """
SELECT line_id, file_name, line_no, regexp_replace(line, '\\r$', '') AS value FROM adsb_archive
"""

ARCHIVE_POSITIONS_SQL = f"""
SELECT line_id, file_name, msg_type, aircraft_id, created_ts, altitude, lat, lon
FROM ({_messages(f"SELECT line_id, file_name, value AS payload, NULL AS streamed_ms FROM ({ARCHIVE_LINES_SQL})",
                 "line_id, file_name")})
WHERE error IS NULL AND msg_type IN ('MSG2', 'MSG3')
"""

ARCHIVE_STATISTICS_SQL = f"""
SELECT line_id, file_name, {STATISTICS_COLUMNS} FROM ({_statistics(ARCHIVE_POSITIONS_SQL, 'line_id')})
"""

# ----------------------------------------------------------------------- sectors

SECTORS_SQL = f"""
SELECT line_no AS sector_ord,
       CASE WHEN valid THEN f[1] END AS name, CASE WHEN valid THEN f[5] END AS airblock,
       CASE WHEN valid THEN {_num('f[6]')} END AS lower_fl, CASE WHEN valid THEN {_num('f[7]')} END AS upper_fl,
       CASE WHEN valid THEN f[8] END AS boundary, CASE WHEN valid THEN CAST(len(rings) AS INTEGER) END AS n_rings,
       CASE WHEN valid THEN NULL ELSE 'bad_sector' END AS error,
       CASE WHEN valid THEN rings END AS rings
FROM (SELECT *, coalesce(wkt_ok AND list_aggregate(list_transform(rings,
                  lambda r: len(r) >= 4 AND r[1].x = r[-1].x AND r[1].y = r[-1].y), 'bool_and'), false) AS valid
      FROM (SELECT *, CASE WHEN wkt_ok THEN list_transform(
                          string_split_regex(regexp_extract(f[8], '(?is)^\\s*POLYGON\\s*\\(\\s*\\((.*)\\)\\s*\\)\\s*$', 1),
                                             '\\)\\s*,\\s*\\('),
                          lambda r: list_transform(string_split_regex(trim(r), '\\s*,\\s*'),
                            lambda p: {{'x': CAST(string_split_regex(trim(p), '\\s+')[1] AS DOUBLE),
                                        'y': CAST(string_split_regex(trim(p), '\\s+')[2] AS DOUBLE)}})) END AS rings
            FROM (SELECT line_no, f, coalesce(len(f) >= 8 AND regexp_full_match(f[8], '{POLYGON}'), false) AS wkt_ok
                  FROM (SELECT line_no, string_split(replace(regexp_replace(line, '\\r$', ''), '"', ''), ';') AS f
                        FROM sector_catalogue))))
"""

LOAD_SECTORS_SQL = f"""
SELECT sector_ord, name, airblock, lower_fl, upper_fl, boundary, n_rings, error FROM ({SECTORS_SQL})
"""

SECTOR_SHAPES_SQL = f"""
SELECT sector_ord, name, airblock, rings,
       list_min(list_transform(flatten(rings), lambda p: p.x)) AS min_x,
       list_max(list_transform(flatten(rings), lambda p: p.x)) AS max_x,
       list_min(list_transform(flatten(rings), lambda p: p.y)) AS min_y,
       list_max(list_transform(flatten(rings), lambda p: p.y)) AS max_y,
       flatten(list_transform(rings, lambda r: list_transform(range(1, len(r)),
               lambda i: {{'x1': r[i].x, 'y1': r[i].y, 'x2': r[i + 1].x, 'y2': r[i + 1].y}}))) AS edges
FROM ({SECTORS_SQL}) WHERE error IS NULL
"""


def _pairs(points: str) -> str:
    """(record_id, sector_ord) where the sector covers the point: on an edge, or an odd number of crossings."""
    return f"""
SELECT record_id, sector_ord
FROM (SELECT record_id, sector_ord, lon, lat, unnest(edges) AS e
      FROM ({points}) p JOIN ({SECTOR_SHAPES_SQL}) s
        ON p.lon BETWEEN s.min_x AND s.max_x AND p.lat BETWEEN s.min_y AND s.max_y)
GROUP BY record_id, sector_ord
HAVING bool_or((e.x2 - e.x1) * (lat - e.y1) - (e.y2 - e.y1) * (lon - e.x1) = 0
               AND lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
               AND lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))
    OR sum(CASE WHEN ((e.y1 > lat) <> (e.y2 > lat))
                     AND (((e.x2 - e.x1) * (lat - e.y1) - (e.y2 - e.y1) * (lon - e.x1) > 0) = (e.y2 > e.y1))
                THEN 1 ELSE 0 END) % 2 = 1
"""


POINTS_IN_POLYGONS_SQL = _pairs(POSITIONS_SQL)


def _assigned(points: str) -> str:
    return f"""
SELECT p.record_id, p.aircraft_id, p.created_ts, p.lat, p.lon, m.sector_ord,
       coalesce(s.name, 'UNKNOWN_SECTOR') AS name, coalesce(s.airblock, 'UNKNOWN_BLOCK') AS airblock, s.rings
FROM ({points}) p
LEFT JOIN (SELECT record_id, min(sector_ord) AS sector_ord FROM ({_pairs(points)}) GROUP BY record_id) m USING (record_id)
LEFT JOIN ({SECTORS_SQL}) s ON s.sector_ord = m.sector_ord
"""


ASSIGNED_SQL = _assigned(POSITIONS_SQL)

ASSIGN_SECTORS_SQL = f"SELECT record_id, aircraft_id, created_ts, lat, lon, sector_ord, name, airblock FROM ({ASSIGNED_SQL})"


def _previous(assigned: str) -> str:
    w = "PARTITION BY aircraft_id ORDER BY created_ts, record_id"
    return f"""
SELECT *, lag(sector_ord) OVER ({w}) AS prev_sector_ord, lag(name) OVER ({w}) AS prev_name,
       lag(airblock) OVER ({w}) AS prev_airblock, lag(rings) OVER ({w}) AS prev_rings,
       row_number() OVER ({w}) AS rn
FROM ({assigned})
"""


PREVIOUS_SECTOR_SQL = f"""
SELECT record_id, aircraft_id, created_ts, sector_ord, name, airblock, prev_sector_ord, prev_name, prev_airblock
FROM ({_previous(ASSIGNED_SQL)})
"""

_SAME = ("((sector_ord IS NULL AND prev_sector_ord IS NULL) OR (sector_ord IS NOT NULL AND prev_sector_ord IS NOT NULL "
         "AND name = prev_name AND airblock = prev_airblock AND rings = prev_rings))")


def _changes(assigned: str) -> str:
    return f"""
SELECT record_id, aircraft_id, created_ts, prev_name AS from_name, prev_airblock AS from_airblock,
       name AS to_name, airblock AS to_airblock
FROM ({_previous(assigned)}) WHERE rn > 1 AND NOT {_SAME}
"""


SECTOR_CHANGES_SQL = _changes(ASSIGNED_SQL)

_ALERT = ("aircraft_id || ': Sector-name:' || from_name || ' block-name:' || from_airblock || "
          "' --> Sector-name:' || to_name || ' block-name:' || to_airblock")

TRANSITION_ALERTS_SQL = f"SELECT record_id, aircraft_id, {_ALERT} AS alert FROM ({SECTOR_CHANGES_SQL})"

SECTOR_CHANGE_BATCH_SQL = f"SELECT *, {_ALERT} AS alert FROM ({SECTOR_CHANGES_SQL})"

SECTOR_PATHS_SQL = f"""
SELECT aircraft_id, count(*) AS n_positions,
       list({{'created_ts': created_ts, 'record_id': record_id, 'lat': lat, 'lon': lon, 'name': name,
              'airblock': airblock}} ORDER BY created_ts, record_id) AS path
FROM ({ASSIGNED_SQL}) GROUP BY aircraft_id
"""

SECTOR_TRANSITION_COUNTS_SQL = f"""
SELECT from_name, from_airblock, to_name, to_airblock, count(*) AS n, count(DISTINCT aircraft_id) AS n_aircraft
FROM ({SECTOR_CHANGES_SQL}) GROUP BY ALL
"""

SECTOR_ENTRY_COUNTS_SQL = f"""
SELECT date_trunc('hour', created_ts) AS hour, to_name AS name, to_airblock AS airblock, count(*) AS n_entries,
       count(DISTINCT aircraft_id) AS n_aircraft
FROM ({SECTOR_CHANGES_SQL}) WHERE to_name <> 'UNKNOWN_SECTOR' GROUP BY ALL
"""

SECTOR_HOURLY_LOAD_SQL = f"""
SELECT date_trunc('hour', created_ts) AS hour, name, airblock, count(*) AS n_positions,
       count(DISTINCT aircraft_id) AS n_aircraft
FROM ({ASSIGNED_SQL}) WHERE sector_ord IS NOT NULL GROUP BY ALL
"""

SECTOR_VISITS_SQL = f"""
SELECT entry_record_id, aircraft_id, name, airblock, entered_ts, last_ts,
       lead(entered_ts) OVER (PARTITION BY aircraft_id ORDER BY visit_no) AS left_ts, n_positions
FROM (SELECT aircraft_id, visit_no, arg_min(record_id, rn) AS entry_record_id, min(created_ts) AS entered_ts,
             max(created_ts) AS last_ts, count(*) AS n_positions, min(name) AS name, min(airblock) AS airblock
      FROM (SELECT *, sum(CASE WHEN rn = 1 OR NOT {_SAME} THEN 1 ELSE 0 END)
                      OVER (PARTITION BY aircraft_id ORDER BY created_ts, record_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
            FROM ({_previous(ASSIGNED_SQL)}))
      GROUP BY aircraft_id, visit_no)
"""

SECTOR_DWELL_TIMES_SQL = f"""
SELECT name, airblock, count(*) AS n_visits, count(DISTINCT aircraft_id) AS n_aircraft, count(left_ts) AS n_closed,
       sum(dwell) AS total_dwell_s, avg(dwell) AS mean_dwell_s, max(dwell) AS max_dwell_s
FROM (SELECT *, (epoch_ms(left_ts) - epoch_ms(entered_ts)) / 1000.0 AS dwell FROM ({SECTOR_VISITS_SQL}))
WHERE name <> 'UNKNOWN_SECTOR' GROUP BY name, airblock
"""

SECTOR_OCCUPANCY_PEAKS_SQL = f"""
SELECT name, airblock, count(*) FILTER (WHERE delta > 0) AS n_visits, max(occ)::BIGINT AS peak_aircraft
FROM (SELECT *, sum(delta) OVER (PARTITION BY name, airblock ORDER BY ts, turn, aircraft_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS occ
      FROM (SELECT name, airblock, aircraft_id, entered_ts AS ts, 1 AS delta, 1 AS turn FROM ({SECTOR_VISITS_SQL})
            UNION ALL
            SELECT name, airblock, aircraft_id, coalesce(left_ts, last_ts) AS ts, -1 AS delta,
                   CASE WHEN coalesce(left_ts, last_ts) > entered_ts THEN 0 ELSE 2 END AS turn
            FROM ({SECTOR_VISITS_SQL}))
      WHERE name <> 'UNKNOWN_SECTOR')
GROUP BY name, airblock
"""

# ----------------------------------------------------------------------- streams over positions

# A position is not late when no earlier record (in arrival order) of its aircraft was
# created after it.
NON_LATE_POSITIONS_SQL = f"""
SELECT * EXCLUDE (prior_max) FROM (
  SELECT *, max(created_ts) OVER (PARTITION BY aircraft_id ORDER BY record_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM ({POSITIONS_SQL}))
WHERE prior_max IS NULL OR created_ts >= prior_max
"""

_LATE_NULLS = ", ".join(["NULL::DOUBLE"] * 3 + ["NULL::BIGINT"] + ["NULL::DOUBLE"] * 12)

TRAJECTORY_STATISTICS_STREAM_SQL = f"""
SELECT record_id, aircraft_id, msg_type, created_ts, lat, lon, altitude, false AS is_late, distance_km, speed_kmh,
       accel_kmh2, {STATISTIC_NAMES}
FROM ({_statistics(NON_LATE_POSITIONS_SQL)})
UNION ALL
SELECT record_id, aircraft_id, msg_type, created_ts, lat, lon, altitude, true AS is_late,
       {_LATE_NULLS}
FROM ({POSITIONS_SQL}) WHERE record_id NOT IN (SELECT record_id FROM ({NON_LATE_POSITIONS_SQL}))
"""

SECTOR_CHANGE_STREAM_SQL = f"SELECT *, {_ALERT} AS alert FROM ({_changes(_assigned(NON_LATE_POSITIONS_SQL))})"

CURRENT_POSITIONS_SQL = f"""
SELECT l.*, epoch_ms(f.received_ts) AS updated_batch_ms
FROM ({LATEST_POSITIONS_SQL}) l JOIN adsb_feed f USING (record_id)
"""

# ----------------------------------------------------------------------- metrics

RECORD_LATENCY_SQL = f"""
SELECT d.record_id, d.batch_ms, e.streamed_ms, d.finished_ms, d.finished_ms - e.streamed_ms AS latency_ms
FROM delivery_log d JOIN ({ENVELOPES_SQL}) e USING (record_id) WHERE e.error IS NULL
"""

POSITION_LATENCY_SQL = f"""
SELECT d.record_id, p.aircraft_id, d.batch_ms, d.finished_ms - p.streamed_ms AS latency_ms
FROM delivery_log d JOIN ({POSITIONS_SQL}) p USING (record_id)
"""

TRAJECTORY_LATENCY_SQL = f"""
SELECT batch_ms, aircraft_id, latency_ms FROM (
  SELECT batch_ms, aircraft_id,
         CAST(CASE WHEN sum(latency_ms) >= 0 THEN sum(latency_ms) // count(*)
                   ELSE -((-sum(latency_ms)) // count(*)) END AS BIGINT) AS latency_ms
  FROM ({POSITION_LATENCY_SQL}) GROUP BY batch_ms, aircraft_id)
WHERE latency_ms > 0
"""

BATCH_THROUGHPUT_SQL = f"""
SELECT batch_ms, count(*) AS n, count(*) * 1000.0 / 250 AS per_second
FROM delivery_log WHERE record_id IN (SELECT record_id FROM ({POSITIONS_SQL})) GROUP BY batch_ms
"""

FEED_LATENCY_SUMMARY_SQL = f"""
SELECT count(*) AS n_records, avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms,
       min(batch_ms) AS first_batch_ms, max(batch_ms) AS last_batch_ms,
       count(*) * 1000.0 / (max(batch_ms) - min(batch_ms) + 250) AS per_second
FROM ({POSITION_LATENCY_SQL})
"""

# ----------------------------------------------------------------------- prices

TICKS_SQL = f"""
SELECT tick_id AS seq, CASE WHEN ok THEN parts[1] END AS stock,
       CASE WHEN ok THEN CAST(trim(parts[2]) AS DOUBLE) END AS price,
       CASE WHEN ok THEN NULL ELSE 'bad_tick' END AS error
FROM (SELECT tick_id, parts,
             coalesce(len(parts) >= 2 AND regexp_full_match(trim(parts[2]), '{NUMBER}')
                      AND array_to_string(parts[3:], '') = '', false) AS ok
      FROM (SELECT tick_id, string_split(value, ',') AS parts FROM price_ticks))
"""

PREVIOUS_PRICE_SQL = f"""
SELECT seq, stock, price, coalesce(lag(price) OVER (PARTITION BY stock ORDER BY seq), price) AS last_price
FROM ({TICKS_SQL}) WHERE error IS NULL
"""

PRICE_CHANGES_SQL = f"SELECT * FROM ({PREVIOUS_PRICE_SQL}) WHERE abs(price - last_price) > 2.0"

STOCK_PRICE_SUMMARY_SQL = f"""
SELECT stock, count(*) AS n_ticks, arg_min(price, seq) AS first_price, arg_max(price, seq) AS last_price,
       min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (WHERE abs(price - last_price) > 2.0) AS n_jumps, max(abs(price - last_price)) AS max_move
FROM ({PREVIOUS_PRICE_SQL}) GROUP BY stock
"""

LATEST_PRICES_SQL = f"""
SELECT stock, max(seq) AS seq, arg_max(price, seq) AS price, count(*) AS n_ticks
FROM ({TICKS_SQL}) WHERE error IS NULL GROUP BY stock
"""

# ----------------------------------------------------------------------- words

SPLIT_WORDS_SQL = """
SELECT line_id, batch_ts, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT line_id, batch_ts, string_split(rtrim(value), ' ') AS t FROM text_lines
      WHERE value = '' OR rtrim(value) <> '')
"""

NORMALIZE_WORDS_SQL = """
SELECT line_id, batch_ts, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT line_id, batch_ts,
             list_filter(regexp_split_to_array(lower(value), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS t
      FROM text_lines)
"""

RAW_WORD_TOTALS_SQL = f"SELECT word, count(*) AS count FROM ({SPLIT_WORDS_SQL}) GROUP BY word"

NORMALIZED_WORD_TOTALS_SQL = f"SELECT word, count(*) AS count FROM ({NORMALIZE_WORDS_SQL}) GROUP BY word"

BATCH_WORD_COUNTS_SQL = f"SELECT batch_ts, word, count(*) AS count FROM ({SPLIT_WORDS_SQL}) GROUP BY batch_ts, word"

DISTINCT_WORD_RATE_SQL = f"""
SELECT batch_ts, count(DISTINCT word) AS n_distinct, count(DISTINCT word) / 5.0 AS per_second
FROM ({SPLIT_WORDS_SQL}) GROUP BY batch_ts
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS count
FROM ({NORMALIZE_WORDS_SQL})
"""

TOKEN_WINDOWS_SQL = f"""
SELECT to_timestamp(floor(epoch(batch_ts) / 60) * 60) AS window_start, count(*) AS n
FROM ({NORMALIZE_WORDS_SQL}) GROUP BY ALL
"""

COMMITTED_ARCHIVE_SQL = """
SELECT batch_ms, file_name, word, CAST(count AS BIGINT) AS count FROM count_archive
WHERE NOT regexp_matches(file_name, '(^|/)[._]')
"""

ARCHIVE_TOTALS_SQL = f"SELECT word, sum(count) AS count FROM ({COMMITTED_ARCHIVE_SQL}) GROUP BY word"

SECTOR_CAPACITY_ALERTS_SQL = f"""
WITH stays AS (
    SELECT name, airblock, aircraft_id, epoch_ms(entered_ts) AS s,
           CASE WHEN left_ts IS NULL THEN epoch_ms(last_ts) + 1
                ELSE greatest(epoch_ms(left_ts), epoch_ms(entered_ts) + 1) END AS e
    FROM ({SECTOR_VISITS_SQL}) WHERE name <> 'UNKNOWN_SECTOR'),
moments AS (
    SELECT DISTINCT name, airblock, s AS ms FROM stays
    UNION SELECT name, airblock, unnest(range((s // 3600000 + 1) * 3600000, e, 3600000)) FROM stays),
peaks AS (
    SELECT ms // 3600000 AS h, name, airblock, max(n) AS peak
    FROM (SELECT m.ms, m.name, m.airblock, count(DISTINCT v.aircraft_id) AS n
          FROM moments m JOIN stays v ON v.name = m.name AND v.airblock = m.airblock AND v.s <= m.ms AND m.ms < v.e
          GROUP BY ALL)
    GROUP BY ALL),
limits AS (
    SELECT name, airblock, capacity
    FROM sector_capacity QUALIFY row_number() OVER (PARTITION BY name, airblock ORDER BY capacity_id DESC) = 1)
SELECT make_timestamp(h * 3600000000) AS hour, name, airblock, peak, capacity
FROM peaks JOIN limits USING (name, airblock) WHERE peak > capacity
"""

REPORTS = {"callsign": "nullif(trim(f[11]), '')", "ground_speed_kt": _num("f[13]", "NULL"),
           "track_deg": _num("f[14]", "NULL"), "vertical_rate_fpm": _num("f[17]", "NULL"),
           "squawk": "nullif(trim(f[18]), '')"}
AIRCRAFT_STATE_VECTORS_SQL = f"""
SELECT record_id, aircraft_id, created_ts, lat, lon, altitude, {', '.join(REPORTS)}
FROM (SELECT m.*, {', '.join(
    f"last_value(CASE WHEN f[1] = 'MSG' THEN {x} END IGNORE NULLS) OVER w AS {c}" for c, x in REPORTS.items())}
      FROM ({MESSAGES_SQL}) m
      JOIN (SELECT record_id, string_split(payload, ',') AS f FROM ({ENVELOPES_SQL})) USING (record_id)
      WHERE error IS NULL WINDOW w AS (PARTITION BY aircraft_id ORDER BY created_ts, record_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE msg_type IN ('MSG2', 'MSG3')
"""

_LOCATED_SQL = f"SELECT * FROM ({POSITIONS_SQL}) WHERE lat <> 0 OR lon <> 0"
AIRCRAFT_FLIGHTS_SQL = f"""
SELECT aircraft_id, flight_no, min(created_ts) AS started_ts, max(created_ts) AS ended_ts, count(*) AS n_positions,
       sum(CASE WHEN begins THEN 0.0 ELSE distance_km END) AS distance_km,
       arg_min(lat, rn) AS start_lat, arg_min(lon, rn) AS start_lon, arg_max(lat, rn) AS end_lat,
       arg_max(lon, rn) AS end_lon, max(altitude) AS max_altitude
FROM (SELECT *, sum(begins::INT) OVER w AS flight_no, row_number() OVER w AS rn
      FROM (SELECT *, coalesce(epoch_ms(created_ts) - epoch_ms(p_ts) > 1800000, true) AS begins
            FROM ({_kinematics(_LOCATED_SQL)}))
      WINDOW w AS (PARTITION BY aircraft_id ORDER BY created_ts, record_id))
GROUP BY aircraft_id, flight_no
"""

_JUDGED_SQL = f"""
WITH screened AS (
  SELECT *, CASE WHEN (lat = 0 AND lon = 0) OR abs(lat) > 90 OR abs(lon) > 180 THEN 'no_position'
                 WHEN row_number() OVER (PARTITION BY aircraft_id, created_ts, lat, lon, altitude ORDER BY record_id) > 1
                 THEN 'copy' END AS reason
  FROM ({POSITIONS_SQL})),
steps AS (
  SELECT record_id, aircraft_id, created_ts,
         distance_km <= 1 + 1500 * (epoch_ms(created_ts) - epoch_ms(p_ts)) / 3600000.0 AS fits
  FROM ({_kinematics("SELECT * FROM screened WHERE reason IS NULL")})),
neighbours AS (
  SELECT record_id, fits AS before, lead(fits) OVER w AS after, lag(fits) OVER w AS one_before,
         lead(fits, 2) OVER w AS one_after
  FROM steps WINDOW w AS (PARTITION BY aircraft_id ORDER BY created_ts, record_id))
SELECT s.*, coalesce(reason, CASE
         WHEN before IS NOT NULL AND after IS NOT NULL THEN CASE WHEN before OR after THEN 'kept' ELSE 'jump' END
         WHEN NOT after AND one_after OR NOT before AND one_before THEN 'jump' ELSE 'kept' END) AS verdict
FROM screened s LEFT JOIN neighbours USING (record_id)
"""

CLEANED_TRAJECTORIES_SQL = f"""
WITH judged AS ({_JUDGED_SQL})
SELECT j.record_id, j.aircraft_id, j.created_ts, j.lat, j.lon, j.altitude, j.verdict, k.distance_km, k.speed_kmh
FROM judged j LEFT JOIN ({_kinematics("SELECT * FROM judged WHERE verdict = 'kept'")}) k USING (record_id)
"""

RESAMPLED_TRAJECTORIES_SQL = f"""
WITH flights AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY aircraft_id ORDER BY created_ts, record_id) AS flight_no
  FROM (SELECT *, epoch_ms(created_ts) AS t, coalesce(epoch_ms(created_ts) - epoch_ms(p_ts) > 1800000, true) AS begins
        FROM ({_kinematics(_LOCATED_SQL)}))),
marks AS (
  SELECT aircraft_id, flight_no, unnest(generate_series(CAST(ceil(min(t) / 60000.0) AS BIGINT), max(t) // 60000)) * 60000 AS mark
  FROM flights GROUP BY aircraft_id, flight_no),
ends AS (
  SELECT m.aircraft_id, m.flight_no, mark,
         max(struct_pack(t := t, id := record_id, lat := lat, lon := lon, alt := altitude)) FILTER (t <= mark) AS a,
         min(struct_pack(t := t, id := record_id, lat := lat, lon := lon, alt := altitude)) FILTER (t > mark) AS b
  FROM marks m JOIN flights f ON m.aircraft_id = f.aircraft_id AND m.flight_no = f.flight_no
  GROUP BY m.aircraft_id, m.flight_no, mark)
SELECT aircraft_id, make_timestamp(mark * 1000) AS mark_ts, flight_no,
       CASE WHEN a.t = mark THEN a.lat ELSE a.lat + (b.lat - a.lat) * (mark - a.t) / (b.t - a.t) END AS lat,
       CASE WHEN a.t = mark THEN a.lon ELSE a.lon + (b.lon - a.lon) * (mark - a.t) / (b.t - a.t) END AS lon,
       CASE WHEN a.t = mark THEN a.alt ELSE a.alt + (b.alt - a.alt) * (mark - a.t) / (b.t - a.t) END AS altitude
FROM ends
"""

AIRCRAFT_ENCOUNTERS_SQL = f"""
WITH airborne AS (SELECT *, epoch_ms(created_ts) AS t FROM ({_LOCATED_SQL}) WHERE msg_type = 'MSG3')
SELECT aircraft_a, aircraft_b, count(*) AS n_contacts, min(least(ts_a, ts_b)) AS first_ts,
       max(greatest(ts_a, ts_b)) AS last_ts, min(km) AS closest_km
FROM (SELECT a.aircraft_id AS aircraft_a, b.aircraft_id AS aircraft_b, a.created_ts AS ts_a, b.created_ts AS ts_b,
             6372.795 * 2 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
      FROM airborne a JOIN airborne b ON b.t BETWEEN a.t - 10000 AND a.t + 10000
      WHERE a.aircraft_id < b.aircraft_id AND abs(a.altitude - b.altitude) < 1000)
WHERE km < 9.26 GROUP BY aircraft_a, aircraft_b
"""

DELIVERY_AUDIT_SQL = """
SELECT date_trunc('hour', received_ts) AS hour, feed_partition, count(*) AS n_records,
       count(*) FILTER (n IS NULL) AS n_lost, count(*) FILTER (n = 1) AS n_once, count(*) FILTER (n > 1) AS n_repeated
FROM adsb_feed LEFT JOIN (SELECT record_id, count(DISTINCT batch_ms) AS n FROM delivery_log GROUP BY record_id)
     USING (record_id)
GROUP BY ALL
"""

ORACLE_SQL: dict[str, str] = {
    "sector_capacity_alerts": SECTOR_CAPACITY_ALERTS_SQL,
    "aircraft_state_vectors": AIRCRAFT_STATE_VECTORS_SQL,
    "aircraft_flights": AIRCRAFT_FLIGHTS_SQL,
    "cleaned_trajectories": CLEANED_TRAJECTORIES_SQL,
    "resampled_trajectories": RESAMPLED_TRAJECTORIES_SQL,
    "aircraft_encounters": AIRCRAFT_ENCOUNTERS_SQL,
    "delivery_audit": DELIVERY_AUDIT_SQL,
    "scan_lines": ARCHIVE_LINES_SQL,
    "stream_lines": "SELECT record_id, feed_partition, value, received_ts FROM adsb_feed",
    "decode_envelopes": f"SELECT record_id, payload, streamed_ms, error FROM ({ENVELOPES_SQL})",
    "ingest_messages": MESSAGES_SQL,
    "filter_positions": POSITIONS_SQL,
    "load_sectors": LOAD_SECTORS_SQL,
    "ingest_ticks": TICKS_SQL,
    "scan_count_archive": COMMITTED_ARCHIVE_SQL,
    "ingest_rejects_summary": REJECTS_SUMMARY_SQL,
    "merge_feeds": "SELECT line_id, batch_ts, channel, value FROM text_lines",
    "trajectory_statistics_batch": TRAJECTORY_STATISTICS_SQL,
    "trajectory_statistics_stream": TRAJECTORY_STATISTICS_STREAM_SQL,
    "archive_trajectory_statistics": ARCHIVE_STATISTICS_SQL,
    "record_latency": RECORD_LATENCY_SQL,
    "trajectory_latency": TRAJECTORY_LATENCY_SQL,
    "batch_throughput": BATCH_THROUGHPUT_SQL,
    "feed_latency_summary": FEED_LATENCY_SUMMARY_SQL,
    "previous_price": PREVIOUS_PRICE_SQL,
    "price_changes": PRICE_CHANGES_SQL,
    "price_change_batch": PRICE_CHANGES_SQL,
    "price_change_stream": PRICE_CHANGES_SQL,
    "latest_prices_upsert": LATEST_PRICES_SQL,
    "stock_price_summary": STOCK_PRICE_SUMMARY_SQL,
    "sector_hourly_load": SECTOR_HOURLY_LOAD_SQL,
    "sector_visits": SECTOR_VISITS_SQL,
    "sector_dwell_times": SECTOR_DWELL_TIMES_SQL,
    "sector_occupancy_peaks": SECTOR_OCCUPANCY_PEAKS_SQL,
    "points_in_polygons": POINTS_IN_POLYGONS_SQL,
    "assign_sectors": ASSIGN_SECTORS_SQL,
    "previous_sector": PREVIOUS_SECTOR_SQL,
    "sector_changes": SECTOR_CHANGES_SQL,
    "transition_alerts": TRANSITION_ALERTS_SQL,
    "sector_paths": SECTOR_PATHS_SQL,
    "sector_transition_counts": SECTOR_TRANSITION_COUNTS_SQL,
    "sector_entry_counts": SECTOR_ENTRY_COUNTS_SQL,
    "sector_change_batch": SECTOR_CHANGE_BATCH_SQL,
    "sector_change_stream": SECTOR_CHANGE_STREAM_SQL,
    "kinematics": KINEMATICS_RESULT_SQL,
    "step_distance_3d": STEP_DISTANCE_SQL,
    "hourly_activity": HOURLY_ACTIVITY_SQL,
    "redelivered_positions": REDELIVERED_POSITIONS_SQL,
    "running_statistics": RUNNING_STATISTICS_SQL,
    "assemble_trajectories": ASSEMBLED_SQL,
    "sort_trajectories": SORTED_TRAJECTORIES_SQL,
    "latest_positions": LATEST_POSITIONS_SQL,
    "trajectory_summary": TRAJECTORY_SUMMARY_SQL,
    "trajectory_profile": TRAJECTORY_PROFILE_SQL,
    "current_positions_upsert": CURRENT_POSITIONS_SQL,
    "preview": PREVIEW_SQL,
    "split_words": SPLIT_WORDS_SQL,
    "normalize_words": NORMALIZE_WORDS_SQL,
    "file_word_count": NORMALIZED_WORD_TOTALS_SQL,
    "network_word_count": BATCH_WORD_COUNTS_SQL,
    "distinct_word_rate": DISTINCT_WORD_RATE_SQL,
    "stateful_word_count": RAW_WORD_TOTALS_SQL,
    "archived_word_count": RAW_WORD_TOTALS_SQL,
    "archive_totals": ARCHIVE_TOTALS_SQL,
    "running_word_count_stream": RUNNING_WORD_COUNT_SQL,
    "merged_receivers_word_count": BATCH_WORD_COUNTS_SQL,
    "token_throughput_windows": TOKEN_WINDOWS_SQL,
}
