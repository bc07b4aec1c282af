"""DuckDB SQL equivalents of the queries in `feeds`."""

from thermofleet.plans.shared_sql import (
    JSON_BODY,
    HISTORY_END,
    number,
    json_array_objects,
    build_query,
)

SENSOR_FEED_SCAN = build_query("""
SELECT payload_id, pos, device_id, raw_time, ts, ts IS NULL AS rejected, temp, humidity, pressure
FROM items""")

SENSOR_PAYLOAD_AUDIT = build_query(
    r"""
SELECT payload_id, device_id,
       CASE WHEN NOT regexp_matches(coalesce(body, ''), '\S') THEN 'failed'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN entries IS NULL AND json_type(document, '$.items') != 'NULL' THEN 'malformed'
            WHEN n_items = 0 THEN 'empty'
            WHEN n_bad_time > 0 THEN 'bad_time'
            ELSE 'ok' END AS status,
       n_items, n_bad_time, n_missing_temp, n_repeats, newest_ts
FROM sensor_lists JOIN counts USING (payload_id)""",
    """
counts AS (
    SELECT payload_id, count(pos) AS n_items, count(pos) - count(ts) AS n_bad_time,
           count(pos) - count(temp) AS n_missing_temp, count(ts) - count(DISTINCT ts) AS n_repeats,
           max(ts) AS newest_ts
    FROM sensor_payloads LEFT JOIN items USING (payload_id) GROUP BY ALL)""",
)

INGEST_RANGE = build_query(f"""
SELECT device_id, mark, mark IS NULL AS bootstrap, strftime(first_day, '%d-%m-%Y') AS start_date,
       strftime({HISTORY_END}, '%d-%m-%Y') AS end_date,
       coalesce(mark < first_day, false) AS leaves_hole
FROM (SELECT *, {HISTORY_END}::DATE - if(mark IS NULL, 15, 1) AS first_day
      FROM sites LEFT JOIN marks USING (device_id))""")

NEW_ROWS = build_query(
    "SELECT device_id, ts, payload_id, temp, humidity, pressure FROM added"
)

INGEST_BATCH = build_query("""
SELECT device_id, (SELECT count(*) FROM added WHERE added.device_id = p.device_id) AS rows_added,
       device_id IN (SELECT device_id FROM added) AS new_data, count(ts) AS rows_stored,
       max(ts) AS latest_ts, last(temp ORDER BY ts) AS latest_temp
FROM (SELECT DISTINCT device_id FROM sensor_payloads) p LEFT JOIN merged USING (device_id)
GROUP BY device_id""")

INGEST_BOOTSTRAP = build_query(
    """
SELECT device_id, ts, temp, humidity, pressure FROM items WHERE days_back BETWEEN 0 AND 15
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY payload_id DESC, pos DESC) = 1"""
)

STREAM_INGEST = build_query("FROM added_in_turn")

STATION_FEED_SCAN = build_query("SELECT * EXCLUDE (fetched_at) FROM records")

STATION_FEED_AUDIT = build_query(rf"""
SELECT payload_id,
       CASE WHEN NOT regexp_matches(coalesce(body, ''), '\S') THEN 'failed'
            WHEN entries IS NULL THEN 'malformed'
            WHEN len(entries) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       coalesce(len(entries), 0) AS n_records, count(station_id) AS n_stations,
       count(obs_ts) FILTER (ref_temp IS NOT NULL) AS n_usable,
       max(obs_ts) FILTER (ref_temp IS NOT NULL) AS newest_ts
FROM (SELECT *, {json_array_objects(JSON_BODY)} AS entries FROM station_payloads)
LEFT JOIN reports USING (payload_id) GROUP BY ALL""")

STATION_LOOKUP = build_query("""
SELECT device_id, station_id, payload_id, obs_ts, ref_temp, humidity,
       obs_ts IS NOT NULL AND ref_temp IS NOT NULL AS usable
FROM sites LEFT JOIN last_reports USING (station_id)""")

_FIRST_REPORTS = """
first_reports AS (
    SELECT station_id, obs_ts, ref_temp, humidity, payload_id
    FROM reports WHERE obs_ts IS NOT NULL AND ref_temp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_ts ORDER BY payload_id) = 1)"""

OBSERVATIONS_MERGE = build_query(
    """
FROM first_reports
ANTI JOIN (FROM observations WHERE isfinite(ref_temp)) USING (station_id, obs_ts)""",
    _FIRST_REPORTS,
)

STREAM_STATION_FEED = build_query(
    """
SELECT *, count(*) OVER (PARTITION BY station_id) AS n_observations FROM first_reports
QUALIFY obs_ts = max(obs_ts) OVER (PARTITION BY station_id)""",
    _FIRST_REPORTS,
)

STATION_DIRECTORY_UPSERT = build_query(
    """
SELECT station_id, if(n.pos IS NULL, o.name, n.name) AS name,
       if(n.pos IS NULL, o.latitude, n.latitude) AS latitude,
       if(n.pos IS NULL, o.longitude, n.longitude) AS longitude,
       CASE WHEN o.pos IS NULL THEN 'inserted'
            WHEN n.pos IS NULL THEN 'unlisted'
            WHEN n.name IS DISTINCT FROM o.name OR n.latitude IS DISTINCT FROM o.latitude
                 OR n.longitude IS DISTINCT FROM o.longitude THEN 'updated'
            ELSE 'unchanged' END AS action
FROM known o FULL JOIN last_reports n USING (station_id)""",
    """
known AS (
    FROM stations WHERE station_id IS NOT NULL
    QUALIFY pos = min(pos) OVER (PARTITION BY station_id))""",
)

READINGS_CSV_SCAN = build_query(
    "SELECT device_id, ts, temp, humidity, pressure FROM csv_lines"
)

CSV_STORE_APPEND = build_query(
    f"""
SELECT DISTINCT device_id, ts, column_name, {number("(item ->> column_name)")} AS value
FROM (SELECT device_id, ts, item, unnest(coalesce(header, fields)) AS column_name
      FROM last_sent JOIN offered USING (device_id) LEFT JOIN frozen USING (device_id)
      WHERE mark IS NULL OR ts > mark)
WHERE column_name != 'TimeStamp'""",
    """
frozen AS (SELECT device_id, header, max(ts) AS mark FROM csv_lines GROUP BY ALL),
dated AS (FROM items SEMI JOIN reading_files USING (device_id) WHERE ts IS NOT NULL),
offered AS (
    SELECT device_id, list_distinct(flatten(list(json_keys(item)))) AS fields
    FROM dated GROUP BY ALL),
last_sent AS (
    FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY device_id, ts ORDER BY payload_id DESC, pos DESC) = 1)""",
)

CSV_STORE_MERGE = build_query("""
SELECT device_id, ts, temp, humidity, pressure
FROM csv_stores ANTI JOIN readings USING (device_id, ts)""")

BIAS_LOG_SCAN = build_query("FROM file_entries")
