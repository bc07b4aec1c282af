"""DuckDB SQL equivalents of the exact (non-approximate) queries in `history`."""

from thermofleet.plans.shared_sql import finite_or_null, build_query

READINGS_WRITE = build_query("""
SELECT device_id, ts, row_number() OVER (PARTITION BY device_id ORDER BY ts) - 1 AS row_no, seq,
       temp, humidity, pressure
FROM clean""")

READINGS_CSV_EXPORT = build_query("""
SELECT device_id, count(*) AS n_rows, count(*) AS n_times, min(ts) AS first_ts, max(ts) AS last_ts,
       count(temp) AS n_temp, count(humidity) AS n_humidity, count(pressure) AS n_pressure,
       avg(temp) AS mean_temp
FROM clean GROUP BY ALL""")

STORE_SUMMARY = build_query("""
SELECT device_id, device_id IN (SELECT device_id FROM sites) AS has_site, count(ts) AS n_readings,
       count(temp) AS n_temps, min(ts) AS first_ts, max(ts) AS latest_ts,
       last(temp ORDER BY ts) AS latest_temp
FROM (SELECT device_id FROM sites UNION SELECT device_id FROM readings)
LEFT JOIN clean USING (device_id) GROUP BY device_id""")

LATEST_READING = build_query(
    "SELECT device_id, seq, ts, temp, humidity, pressure FROM live"
)

STREAM_LATEST_READING = LATEST_READING

HOURLY_MEAN = build_query("""
SELECT device_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings, avg(temp) AS temp,
       avg(humidity) AS humidity, avg(pressure) AS pressure
FROM clean GROUP BY ALL HAVING count(temp) > 0""")

STREAM_HOURLY_MEAN = build_query("FROM hourly")

READING_GAPS = build_query("""
SELECT *, date_diff('hour', gap_start, gap_end) AS n_hours,
       (SELECT count(*) FROM clean
        WHERE clean.device_id = g.device_id AND ts >= gap_start AND ts < gap_end) AS n_blank
FROM (SELECT device_id, hour_start + INTERVAL 1 HOUR AS gap_start,
             lead(hour_start) OVER (PARTITION BY device_id ORDER BY hour_start) AS gap_end
      FROM hourly QUALIFY gap_start < gap_end) g""")

LATE_READINGS = build_query(
    """
SELECT device_id, count(*) FILTER (class = 'undated') AS n_undated,
       count(*) FILTER (class = 'accepted') AS n_accepted,
       count(*) FILTER (class = 'late') AS n_late, count(*) FILTER (class = 'resent') AS n_resent,
       count(*) FILTER (class = 'corrected') AS n_corrected,
       max(epoch_us(mark) - epoch_us(ts)) FILTER (class = 'late') / 1e6 AS max_lateness_seconds
FROM classed GROUP BY ALL""",
    f"""
classed AS (
    SELECT *, max(ts) OVER earlier AS mark,
           CASE WHEN ts IS NULL THEN 'undated'
                WHEN mark IS NULL OR ts > mark THEN 'accepted'
                WHEN row_number() OVER same_time = 1 THEN 'late'
                WHEN temp IS NOT DISTINCT FROM first_value(temp) OVER same_time THEN 'resent'
                ELSE 'corrected' END AS class
    FROM (SELECT DISTINCT seq, device_id, ts, {finite_or_null("temp")} AS temp FROM readings)
    WINDOW same_time AS (PARTITION BY device_id, ts ORDER BY seq),
           earlier AS (PARTITION BY device_id ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))""",
)
