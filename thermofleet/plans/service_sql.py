"""DuckDB reference SQL for the queries in `service`."""

from thermofleet.plans import moments
from thermofleet.plans.calibration_sql import (
    KNOWN_READINGS,
    LATEST_OBSERVATIONS,
    calibrated_cte,
)
from thermofleet.plans.model_sql import FORECAST, sensor_fits_cte
from thermofleet.plans.shared_sql import (
    FEEDS_END,
    HISTORY_END,
    bias,
    finite_or_null,
    round_to_hundredths,
    nearest_reading,
    build_query,
)

_BIASES = "biases AS (SELECT device_id AS fit, bias FROM calibrated)"

_FROM_HISTORY = (
    sensor_fits_cte("clean", HISTORY_END),
    calibrated_cte(LATEST_OBSERVATIONS, KNOWN_READINGS),
    _BIASES,
    FORECAST,
)

_FROM_FEEDS = (
    sensor_fits_cte("merged", FEEDS_END),
    calibrated_cte("last_reports", "known"),
    _BIASES,
    FORECAST,
)

_CYCLE_OBSERVATIONS = """(
    FROM (SELECT fit, obs_ts, ref_temp
          FROM cycles JOIN sites USING (device_id) JOIN reports USING (station_id)
          WHERE fetched_at <= landed
          QUALIFY payload_id = max(payload_id) OVER (PARTITION BY fit))
    WHERE obs_ts IS NOT NULL)"""

_SEQUENTIAL_LOG_CTES = f"""
offers AS MATERIALIZED (
    SELECT device_id, fit, turn, date_trunc('minute', obs_ts) AS obs_minute,
           {round_to_hundredths("temp - ref_temp")} AS error
    FROM cycles LEFT JOIN ({nearest_reading(_CYCLE_OBSERVATIONS, "known", key="fit")}) USING (fit)),
states AS (
    SELECT device_id, nullif(fit, fit) AS fit, turn, coalesce(held, []) AS held, errors,
           false AS appended
    FROM cycles LEFT JOIN logs USING (device_id) WHERE turn = 1
    UNION ALL
    SELECT device_id, offers.fit, turn + 1,
           if(error IS NULL OR obs_minute IN held, held, list_append(held, obs_minute)[-15:]),
           if(error IS NULL OR obs_minute IN held, errors, list_append(errors, error)[-15:]),
           NOT (error IS NULL OR obs_minute IN held)
    FROM states JOIN offers USING (device_id, turn)),
biases AS (SELECT fit, {bias("errors")} AS bias FROM states)"""

_REPLAY_CTES = f"""
cycles AS (
    SELECT payload_id AS fit, device_id, fetched_at AS as_of, fetched_at AS landed,
           row_number() OVER (PARTITION BY device_id ORDER BY payload_id) AS turn
    FROM sensor_payloads SEMI JOIN added_in_turn USING (payload_id)),
known AS (
    SELECT fit, device_id, as_of, ts, temp FROM cycles JOIN clean USING (device_id)
    WHERE ts <= as_of
    UNION ALL
    SELECT fit, device_id, as_of, ts, temp FROM cycles JOIN added_in_turn USING (device_id)
    WHERE ts <= as_of AND payload_id <= fit),
{_SEQUENTIAL_LOG_CTES}"""

CALIBRATED_FORECAST = build_query(
    "SELECT device_id, target_ts, lead_hours, knn_temp, bias, corrected_temp FROM forecast",
    *_FROM_HISTORY,
)

FORECAST_FROM_FILES = build_query(
    "SELECT device_id, target_ts, hour, doy, knn_temp, corrected_temp FROM forecast",
    """
file_logs AS (
    SELECT device_id, list(error ORDER BY pos)[-15:] AS errors,
           list(obs_minute ORDER BY pos)[-15:] AS held
    FROM file_entries WHERE error IS NOT NULL GROUP BY ALL)""",
    sensor_fits_cte("csv_stores", FEEDS_END),
    calibrated_cte("last_reports", "known", "file_logs"),
    _BIASES,
    FORECAST,
)

REFRESH_CYCLE = build_query(
    """
SELECT device_id, target_ts, as_of AS issued_at, lead_hours, knn_temp, bias, corrected_temp
FROM forecast SEMI JOIN added USING (device_id)""",
    *_FROM_FEEDS,
)

FORCE_REFRESH = build_query(
    """
SELECT device_id, (SELECT count(*) FROM added WHERE added.device_id = s.device_id) AS rows_added,
       latest_ts AS sensor_ts, latest_temp AS sensor_temp, ref_temp AS official_temp, latest_error,
       bias, next_hour_temp, next_hour_temp IS NOT NULL AS ready
FROM sites s LEFT JOIN last_reports USING (station_id) LEFT JOIN fits USING (device_id)
LEFT JOIN calibrated USING (device_id)
LEFT JOIN (SELECT device_id, corrected_temp AS next_hour_temp FROM forecast WHERE lead_hours = 1)
    USING (device_id)""",
    *_FROM_FEEDS,
)

SERVICE_REPLAY = build_query(
    """
SELECT fit AS payload_id, lead_hours, device_id, as_of AS issued_at, target_ts, knn_temp, bias,
       corrected_temp
FROM forecast""",
    _REPLAY_CTES,
    FORECAST,
)

STREAM_FORECAST = build_query(
    """
SELECT device_id, target_ts, as_of AS issued_at,
       count(DISTINCT fit) OVER (PARTITION BY device_id) AS n_snapshots, lead_hours, knn_temp, bias,
       corrected_temp
FROM forecast QUALIFY fit = max(fit) OVER (PARTITION BY device_id)""",
    _REPLAY_CTES,
    FORECAST,
)

STREAM_CYCLE_JOURNAL = build_query(
    """
SELECT payload_id, p.device_id, fetched_at,
       CASE WHEN n_archived > 0 THEN 'published'
            WHEN n_added > 0 THEN 'short_history'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'fetch_failed'
            WHEN entries IS NULL AND json_type(document, '$.items') != 'NULL' THEN 'fetch_failed'
            ELSE 'nothing_new' END AS outcome,
       coalesce(n_added, 0) AS rows_added, coalesce(appended, false) AS appended, bias,
       coalesce(n_archived, 0) AS rows_archived
FROM (SELECT *, payload_id AS fit FROM sensor_lists) p
LEFT JOIN (SELECT payload_id, count(*) AS n_added FROM added_in_turn GROUP BY ALL)
    USING (payload_id)
LEFT JOIN (SELECT fit, count(*) AS n_archived FROM forecast GROUP BY ALL) USING (fit)
LEFT JOIN states USING (fit) LEFT JOIN biases USING (fit)""",
    _REPLAY_CTES,
    FORECAST,
)

STREAM_LIVE_TABLES_FORECAST = build_query(
    """
SELECT device_id, target_ts, lead_hours, knn_temp, coalesce(len(errors), 0)::INT AS n_entries, bias,
       corrected_temp
FROM forecast LEFT JOIN matched_logs USING (device_id)""",
    f"""
site_minutes AS (
    SELECT device_id, obs_ts, ref_temp FROM sites JOIN observations USING (station_id)
    WHERE obs_ts <= {HISTORY_END} AND isfinite(ref_temp)
    QUALIFY obs_id = min(obs_id) OVER (PARTITION BY device_id, date_trunc('minute', obs_ts))),
first_known AS (FROM first_sent WHERE ts <= {HISTORY_END}),
matched_logs AS (
    SELECT device_id, list({round_to_hundredths("temp - ref_temp")} ORDER BY obs_ts)[-15:] AS errors
    FROM ({nearest_reading("site_minutes", "first_known")})
    WHERE temp IS NOT NULL AND abs(epoch_us(reading_ts) - epoch_us(obs_ts)) <= 300e6 GROUP BY ALL),
biases AS (SELECT device_id AS fit, {bias("errors")} AS bias FROM matched_logs)""",
    sensor_fits_cte("clean", HISTORY_END),
    FORECAST,
)

SERVICE_ACCURACY_REVIEW = build_query(
    """
SELECT device_id, strftime(ts, '%Y-%m') AS month, count(*) AS n_pairs,
       count(DISTINCT (issued_at, fit)) AS n_snapshots, avg(abs(corrected_temp - temp)) AS mae,
       mae < 1.5 AS passed, count(fit) AS n_new_pairs,
       avg(abs(corrected_temp - temp)) FILTER (fit IS NOT NULL) AS mae_new
FROM (SELECT device_id, issued_at, target_ts AS ts, corrected_temp, NULL AS fit FROM archive
      UNION ALL SELECT device_id, as_of, target_ts, corrected_temp, fit FROM forecast)
JOIN (FROM clean UNION ALL BY NAME FROM added_in_turn) USING (device_id, ts)
WHERE corrected_temp - temp IS NOT NULL GROUP BY 1, 2""",
    _REPLAY_CTES,
    FORECAST,
)

CURRENT_FILES_REFRESH = build_query(
    """
SELECT device_id, file_kind,
       (row_number() OVER (PARTITION BY device_id, file_kind ORDER BY turn, record_ts) - 1)::INT
           AS pos,
       record_ts, raw_temp, value
FROM file_records
WHERE file_kind = 'forecast' OR age <= 15""",
    *_FROM_FEEDS,
    """
renewed AS (FROM forecast SEMI JOIN added USING (device_id)),
file_records AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, file_kind ORDER BY turn DESC) AS age
    FROM (SELECT device_id, 'forecast' AS file_kind, 0::HUGEINT AS turn, target_ts AS record_ts,
                 knn_temp AS raw_temp, corrected_temp AS value
          FROM newest_snapshots ANTI JOIN renewed USING (device_id)
          UNION ALL SELECT device_id, 'forecast', 0, target_ts, knn_temp, corrected_temp
          FROM renewed
          UNION ALL SELECT device_id, 'log', entry_id, obs_minute, local_temp, error FROM logged
          UNION ALL SELECT device_id, 'log', 1::HUGEINT << 64, obs_minute, temp, error
          FROM offers JOIN calibrated USING (device_id) SEMI JOIN added USING (device_id)
          WHERE appended))""",
)

# Each of the three jobs is fitted separately on the readings and reports available to it.
_THREE_JOBS = f"""
jobs (turn, as_of, landed) AS (
    VALUES (1, TIMESTAMP '{moments.FEEDS_MIDWAY}', TIMESTAMP '{moments.FEEDS_MIDWAY}'),
           (2, {FEEDS_END}, TIMESTAMP 'infinity'),
           (3, TIMESTAMP '{moments.RECALIBRATED_AT}', TIMESTAMP 'infinity')),
first_load AS (
    SELECT device_id, ts, temp, 1 AS load FROM items LEFT JOIN marks USING (device_id)
    WHERE days_back BETWEEN 0 AND if(mark IS NULL, 15, 1) AND (mark IS NULL OR ts > mark)
      AND fetched_at <= '{moments.FEEDS_MIDWAY}'
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY payload_id DESC, pos DESC) = 1),
first_store AS (SELECT device_id, ts, temp, 0 AS load FROM clean UNION ALL FROM first_load),
store AS (
    FROM first_store
    UNION ALL
    SELECT device_id, ts, temp, 2
    FROM items LEFT JOIN (SELECT device_id, max(ts) AS mark FROM first_store GROUP BY ALL)
        USING (device_id)
    WHERE days_back BETWEEN 0 AND if(mark IS NULL, 15, 1) AND (mark IS NULL OR ts > mark)
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY payload_id DESC, pos DESC) = 1),
cycles AS (
    SELECT turn || device_id AS fit, device_id, as_of, landed, turn AS job,
           row_number() OVER (PARTITION BY device_id ORDER BY turn) AS turn
    FROM (SELECT device_id, load AS turn FROM store UNION SELECT device_id, 3 FROM sites)
    JOIN jobs USING (turn)),
known AS (
    SELECT fit, device_id, as_of, ts, temp FROM cycles JOIN store USING (device_id)
    WHERE ts <= as_of AND load <= job),
{_SEQUENTIAL_LOG_CTES}"""

DEPLOYMENT_SESSION = build_query(
    """
SELECT device_id, coalesce(n_added, 0) AS rows_added, sensor_ts, sensor_temp,
       held[-1] AS last_minute, coalesce(errors[-1], 0) AS latest_error, bias, issued_at,
       next_hour_temp, coalesce(n_issues, 0) AS n_snapshots,
       sensor_ts IS NOT NULL AND issued_at IS NOT NULL AS ready
FROM (FROM states WHERE fit = 3 || device_id) JOIN biases USING (fit)
LEFT JOIN (SELECT device_id, count(*) FILTER (load > 0) AS n_added, max(ts) AS sensor_ts,
                  last(temp ORDER BY ts) AS sensor_temp
           FROM store GROUP BY ALL) USING (device_id)
LEFT JOIN (SELECT device_id, count(DISTINCT issued_at) AS n_issues,
                  last(issued_at ORDER BY job, issued_at) AS issued_at,
                  last(corrected_temp ORDER BY job, issued_at, target_ts DESC) AS next_hour_temp
           FROM (SELECT device_id, issued_at, target_ts, corrected_temp, 0 AS job FROM archive
                 UNION ALL
                 SELECT device_id, as_of, target_ts, corrected_temp, job
                 FROM forecast JOIN cycles USING (fit, device_id, as_of) WHERE job < 3)
           GROUP BY device_id) USING (device_id)""",
    _THREE_JOBS,
    FORECAST,
)

HEALTH_CHECKS = build_query(
    """
SELECT device_id, coalesce(n_readings, 0) AS n_readings, fit IS NOT NULL AS has_readings, latest_ts,
       latest_temp, bias, appended AS bias_updated, coalesce(n_hours, 0) AS training_hours,
       coalesce(len(temps), 0)::INT AS forecast_rows, temps IS NOT NULL AS has_forecast,
       temps[1] AS temp_1h, temps[2] AS temp_2h, temps[3] AS temp_3h
FROM sites LEFT JOIN fits USING (device_id) LEFT JOIN stats USING (fit)
LEFT JOIN calibrated USING (device_id)
LEFT JOIN (SELECT device_id, list(corrected_temp ORDER BY lead_hours) AS temps
           FROM forecast GROUP BY ALL) USING (device_id)""",
    *_FROM_HISTORY,
)

STATUS_BOARD = build_query(
    f"""
SELECT device_id, ts AS sensor_ts, temp AS sensor_temp, obs_ts AS official_ts,
       ref_temp AS official_temp, coalesce(errors[-1], 0) AS latest_error, {bias("errors")} AS bias,
       corrected_temp AS next_hour_temp, strftime(ts, '%H:%M, %d %b (IST)') AS sensor_label,
       coalesce(strftime(obs_ts, '%Y-%m-%d %H:%M:%S (IST)'), 'Offline') AS official_label,
       coalesce(printf('%.1f°C', ref_temp), 'N/A') AS official_text,
       ts IS NOT NULL AND step IS NOT NULL AS ready
FROM sites LEFT JOIN live USING (device_id) LEFT JOIN official USING (station_id)
LEFT JOIN logs USING (device_id)
LEFT JOIN (FROM current_forecast WHERE step = 1) USING (device_id)""",
    f"""
official AS (
    SELECT station_id, obs_ts, {finite_or_null("ref_temp")} AS ref_temp
    FROM observations WHERE obs_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY obs_ts DESC, obs_id) = 1)""",
)

FORECAST_CURVE = build_query(
    """
SELECT device_id, 'KNN Forecast' AS series, target_ts AS ts, corrected_temp AS temp
FROM current_forecast SEMI JOIN live USING (device_id)
UNION ALL
SELECT device_id, 'Live Sensor', ts, temp FROM live SEMI JOIN current_forecast USING (device_id)"""
)
