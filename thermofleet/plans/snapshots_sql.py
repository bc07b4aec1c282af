"""DuckDB reference SQL for the queries in `snapshots` that can be checked exactly."""

from thermofleet.plans.moments import ARCHIVE_LOOKUP_AT, LAST_PUBLISHED_AT
from thermofleet.plans.shared_sql import (
    HISTORY_END,
    bias,
    round_to_hundredths,
    build_query,
)

FORECAST_PUBLISH = build_query(f"""
SELECT device_id, target_ts, issued_at, lead_hours, knn_temp, corrected_temp,
       issued_at >= TIMESTAMP '{LAST_PUBLISHED_AT}' AS refreshed
FROM current_forecast""")

ARCHIVE_SNAPSHOT = build_query(f"""
SELECT device_id, issued_at, strftime(issued_at, '%Y-%m-%d_%H-%M-%S') AS label,
       issued_at = {HISTORY_END} AS is_new, count(*) AS n_rows, count(corrected_temp) AS n_values,
       min(target_ts) AS first_target, max(target_ts) AS last_target,
       max(corrected_temp) AS max_temp
FROM (FROM archive
      UNION ALL
      SELECT * REPLACE ({HISTORY_END} AS issued_at) FROM newest_snapshots
      WHERE device_id NOT IN (SELECT device_id FROM archive WHERE issued_at = {HISTORY_END}))
GROUP BY ALL""")

FORECAST_JSON_EXPORT = build_query("""
SELECT device_id, step - 1 AS pos, 'success' AS status,
       count(*) OVER (PARTITION BY device_id) AS record_count,
       strftime(target_ts, '%Y-%m-%d %H:%M:%S') AS date_time, hour(target_ts)::INT AS hour,
       dayofyear(target_ts)::INT AS doy, knn_temp, corrected_temp
FROM current_forecast""")

ARCHIVE_CSV_EXPORT = build_query("FROM archive")

FORECAST_HEAD = build_query(f"""
SELECT device_id, step, issued_at, target_ts, corrected_temp, target_ts <= {HISTORY_END} AS expired
FROM current_forecast WHERE step <= 3""")

GAP_DECAY_BLEND = build_query(
    f"""
SELECT device_id, target_ts, step, knn_temp, bias,
       coalesce(temp - first(knn_temp - bias) OVER (PARTITION BY device_id ORDER BY step), 0)
           AS gap,
       {round_to_hundredths("knn_temp - bias + gap * (greatest(0, 4 - step) / 4)")} AS corrected_temp
FROM (SELECT *, {bias("errors")} AS bias FROM current_forecast LEFT JOIN logs USING (device_id))
LEFT JOIN anchors USING (device_id)""",
    f"""
anchors AS (
    SELECT device_id, last(temp ORDER BY ts) AS temp
    FROM clean WHERE ts <= {HISTORY_END} GROUP BY ALL)""",
)

ARCHIVE_AUDIT = build_query(
    """
SELECT *, n_targets = 48 AND n_missing = 0 AND n_blank = 0 AS complete,
       lag(issued_at) OVER (PARTITION BY device_id ORDER BY issued_at) AS previous_issued_at
FROM counts""",
    """
counts AS (
    SELECT device_id, issued_at, count(DISTINCT target_ts) AS n_targets,
           count(*) - n_targets AS n_repeats,
           48 - count(DISTINCT target_ts) FILTER (
               epoch(target_ts - date_trunc('hour', issued_at)) / 3600 IN range(1, 49)
           ) AS n_missing,
           count(DISTINCT target_ts) FILTER (isfinite(corrected_temp) IS NOT TRUE) AS n_blank
    FROM forecast_archive GROUP BY device_id, issued_at)""",
)

SNAPSHOT_LOOKUP = build_query(f"""
SELECT device_id, target_ts, issued_at, lead_hours, knn_temp, corrected_temp,
       count(*) OVER (PARTITION BY device_id, target_ts) AS n_snapshots
FROM archive WHERE issued_at <= TIMESTAMP '{ARCHIVE_LOOKUP_AT}'
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY device_id, target_ts)""")

FORECAST_REVISIONS = build_query(
    """
SELECT device_id, target_ts, len(temps) AS n_snapshots, first_issued_at, last_issued_at,
       temps[1] AS first_temp, temps[-1] AS last_temp, list_max(temps) - list_min(temps) AS spread,
       list_max(list_transform(temps[2:], lambda t, i: abs(t - temps[i]))) AS largest_jump
FROM (SELECT device_id, target_ts, list(corrected_temp ORDER BY issued_at) AS temps,
             min(issued_at) AS first_issued_at, max(issued_at) AS last_issued_at
      FROM archive WHERE corrected_temp IS NOT NULL GROUP BY ALL HAVING count(*) > 1)"""
)
