"""Shared expressions and CTEs for the DuckDB reference queries used in tests.

The queries favour clarity over performance: they compare all pairs and use recursive CTEs
where the Spark operators prune and slice. They expect a view for each input table.
"""

from thermofleet.plans import moments

HISTORY_END = f"TIMESTAMP '{moments.HISTORY_END}'"
FEEDS_END = f"TIMESTAMP '{moments.FEEDS_END}'"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with NULL."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or NULL if invalid."""
    numeric_text = (
        rf"regexp_extract({text}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)"
    )
    return finite_or_null(f"TRY_CAST({numeric_text} AS DOUBLE)")


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a string as a second-precision timestamp, or NULL if invalid."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS TIMESTAMP) END"


def round_to_hundredths(value: str) -> str:
    """Return SQL that rounds a value to two decimal places, half to even."""
    return f"round_even(({value}) * 100, 0) / 100"


def bias(errors: str) -> str:
    """Return SQL for the bias: the rounded exponential moving average of `errors`, 0 if empty."""
    ema = f"list_reduce({errors}, lambda level, e: 0.2 * e + 0.8 * level)"
    return f"CASE WHEN len({errors}) > 0 THEN {round_to_hundredths(ema)} ELSE 0 END"


def json_array_objects(document: str) -> str:
    """Return SQL that extracts the elements of a JSON array of objects, or NULL for other JSON."""
    elements = f"json_extract({document}, '$[*]')"
    invalid = (
        f"list_filter({elements}, lambda e: coalesce(json_type(e), 'NULL') != 'OBJECT')"
    )
    return f"CASE WHEN json_type({document}) = 'ARRAY' AND len({invalid}) = 0 THEN {elements} END"


JSON_BODY = "CASE WHEN json_valid(body) THEN body::JSON END"

_COMMON_CTES = rf"""
clean AS (
    SELECT device_id, ts, seq, {finite_or_null("temp")} AS temp, {finite_or_null("humidity")} AS humidity,
           {finite_or_null("pressure")} AS pressure
    FROM readings WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq DESC) = 1),
first_sent AS (
    SELECT device_id, ts, {finite_or_null("temp")} AS temp FROM readings WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY seq) = 1),
live AS (FROM clean QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC) = 1),
marks AS (SELECT device_id, max(ts) AS mark FROM readings GROUP BY ALL),
hourly AS (
    SELECT device_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_temps, avg(temp) AS temp
    FROM clean WHERE temp IS NOT NULL GROUP BY ALL),
minutes AS (
    SELECT station_id, obs_ts, date_trunc('minute', obs_ts) AS obs_minute, ref_temp
    FROM observations WHERE obs_ts IS NOT NULL AND isfinite(ref_temp)
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_minute ORDER BY obs_id) = 1),
logged AS (
    SELECT * REPLACE ({finite_or_null("local_temp")} AS local_temp, {finite_or_null("ref_temp")} AS ref_temp)
    FROM bias_log WHERE isfinite(error)),
logs AS (
    SELECT device_id, list(error ORDER BY entry_id)[-15:] AS errors,
           list(obs_minute ORDER BY entry_id)[-15:] AS held
    FROM logged GROUP BY ALL),
archive AS (
    SELECT DISTINCT * REPLACE ({finite_or_null("knn_temp")} AS knn_temp,
                               {finite_or_null("corrected_temp")} AS corrected_temp)
    FROM forecast_archive),
newest_snapshots AS (FROM archive QUALIFY issued_at = max(issued_at) OVER (PARTITION BY device_id)),
current_forecast AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY target_ts)::INT AS step
    FROM newest_snapshots),
sensor_documents AS (SELECT *, {JSON_BODY} AS document FROM sensor_payloads),
sensor_lists AS (SELECT *, {json_array_objects("(document -> 'items')")} AS entries FROM sensor_documents),
items AS (
    SELECT *, item ->> 'TimeStamp' AS raw_time, {parse_timestamp("raw_time")} AS ts,
           {number("(item ->> 'CurrentTemperature')")} AS temp,
           {number("(item ->> 'Humidity')")} AS humidity,
           {number("(item ->> 'Pressure')")} AS pressure,
           fetched_at::DATE - ts::DATE AS days_back
    FROM (SELECT payload_id, device_id, fetched_at, unnest(entries) AS item,
                 (generate_subscripts(entries, 1) - 1)::INT AS pos
          FROM sensor_lists)),
added AS (
    FROM items LEFT JOIN marks USING (device_id)
    WHERE days_back BETWEEN 0 AND if(mark IS NULL, 15, 1) AND (mark IS NULL OR ts > mark)
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY payload_id DESC, pos DESC) = 1),
merged AS (SELECT device_id, ts, temp FROM clean UNION ALL SELECT device_id, ts, temp FROM added),
turns AS (
    SELECT device_id, payload_id, fetched_at,
           row_number() OVER (PARTITION BY device_id ORDER BY payload_id) AS turn
    FROM sensor_payloads),
mark_before AS (
    SELECT device_id, turn, mark FROM turns LEFT JOIN marks USING (device_id) WHERE turn = 1
    UNION ALL
    SELECT device_id, turn + 1, greatest(mark, (
        SELECT max(ts) FROM items
        WHERE items.payload_id = turns.payload_id
          AND days_back BETWEEN 0 AND if(mark IS NULL, 15, 1)))
    FROM mark_before JOIN turns USING (device_id, turn)),
added_in_turn AS (
    SELECT device_id, ts, payload_id, temp, humidity, pressure
    FROM items JOIN turns USING (device_id, payload_id) JOIN mark_before USING (device_id, turn)
    WHERE days_back BETWEEN 0 AND if(mark IS NULL, 15, 1) AND (mark IS NULL OR ts > mark)
    QUALIFY row_number() OVER (PARTITION BY payload_id, ts ORDER BY pos DESC) = 1),
records AS (
    SELECT payload_id, fetched_at, pos, record ->> 'ID' AS station_id,
           record ->> 'STATION' AS name, record ->> 'Latitude' AS latitude,
           record ->> 'Longitude' AS longitude, record ->> 'DATE' AS date_text,
           record ->> 'TIME' AS time_text, record ->> 'CURR_TEMP' AS curr_temp,
           record ->> 'RH' AS rh
    FROM (SELECT payload_id, fetched_at, unnest(entries) AS record,
                 (generate_subscripts(entries, 1) - 1)::INT AS pos
          FROM (SELECT *, {json_array_objects(JSON_BODY)} AS entries FROM station_payloads))),
reports AS (
    SELECT *, if(trim(time_text) != '', time_text, '00:00:00') AS clock,
           {parse_timestamp("date_text || ' ' || clock")} + INTERVAL 330 MINUTE AS obs_ts,
           {number("curr_temp")} AS ref_temp, {number("rh")} AS humidity
    FROM records WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_id, station_id ORDER BY pos) = 1),
last_reports AS (
    FROM reports QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY payload_id DESC) = 1),
csv_rows AS (
    SELECT device_id, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: trim(cell, '"')) AS cells
    FROM (SELECT device_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM reading_files))),
csv_lines AS (
    SELECT device_id, line_no, header,
           {parse_timestamp("cells[list_position(header, 'TimeStamp')]")} AS ts,
           {number("cells[list_position(header, 'CurrentTemperature')]")} AS temp,
           {number("cells[list_position(header, 'Humidity')]")} AS humidity,
           {number("cells[list_position(header, 'Pressure')]")} AS pressure
    FROM csv_rows
    JOIN (SELECT device_id, cells AS header FROM csv_rows WHERE line_no = 1) USING (device_id)
    WHERE line_no > 1 AND ts IS NOT NULL),
csv_stores AS (
    FROM csv_lines
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY line_no DESC) = 1),
file_entries AS (
    SELECT device_id, pos, {parse_timestamp("(entry ->> 'date') || ':00'")} AS obs_minute,
           {number("(entry -> 'error')::VARCHAR")} AS error,
           {number("(entry -> 'local_temp')::VARCHAR")} AS local_temp,
           {number("(entry -> 'imd_temp')::VARCHAR")} AS ref_temp
    FROM (SELECT device_id, unnest(entries) AS entry,
                 (generate_subscripts(entries, 1) - 1)::INT AS pos
          FROM (SELECT *, {json_array_objects(JSON_BODY)} AS entries FROM bias_files))
    WHERE obs_minute IS NOT NULL)"""


def build_query(select: str, *extra_ctes: str) -> str:
    """Build a query by prepending the common CTEs and any `extra_ctes` to `select`."""
    return f"WITH RECURSIVE {','.join([_COMMON_CTES, *extra_ctes])}\n{select}"


def nearest_reading(observations: str, readings: str, key: str = "device_id") -> str:
    """Return SQL that joins each observation to the `reading_ts` and `temp` nearest `obs_ts`."""
    take_earlier = "late.ts IS NULL OR m.obs_ts - early.ts <= late.ts - m.obs_ts"
    return f"""
    SELECT m.*, if({take_earlier}, early.ts, late.ts) AS reading_ts,
           if({take_earlier}, early.temp, late.temp) AS temp
    FROM {observations} m
    ASOF LEFT JOIN {readings} early ON m.{key} = early.{key} AND m.obs_ts >= early.ts
    ASOF LEFT JOIN {readings} late ON m.{key} = late.{key} AND m.obs_ts < late.ts"""
