"""DuckDB SQL equivalents of the queries in `calibration`."""

from thermofleet.plans.moments import BIAS_EXPLAINED_AT
from thermofleet.plans.shared_sql import (
    HISTORY_END,
    bias,
    finite_or_null,
    round_to_hundredths,
    nearest_reading,
    build_query,
)

SITE_MINUTES = "(FROM sites JOIN minutes USING (station_id))"
KNOWN_READINGS = f"(FROM clean WHERE ts <= {HISTORY_END})"
LATEST_OBSERVATIONS = f"""(
    SELECT station_id, obs_ts, {finite_or_null("ref_temp")} AS ref_temp
    FROM observations WHERE obs_ts <= {HISTORY_END}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY obs_ts DESC, obs_id) = 1)"""


def calibrated_cte(observations: str, readings: str, logs: str = "logs") -> str:
    """Build the `calibrated` CTE, which applies one calibration cycle to `logs`.

    `observations` must have at most one row per station.
    """
    site_observations = f"""(SELECT device_id, obs_ts, ref_temp FROM sites JOIN {observations} USING (station_id)
                   WHERE obs_ts IS NOT NULL)"""
    return f"""
offers AS (
    SELECT device_id, date_trunc('minute', obs_ts) AS obs_minute, temp,
           {round_to_hundredths("temp - ref_temp")} AS error
    FROM ({nearest_reading(site_observations, readings)})),
extended AS (
    SELECT device_id,
           error IS NOT NULL AND NOT list_contains(coalesce(held, []), obs_minute) AS appended,
           if(appended, list_append(errors, error), coalesce(errors, []))[-15:] AS kept
    FROM (SELECT device_id FROM sites UNION SELECT device_id FROM bias_log
          UNION SELECT device_id FROM {logs})
    LEFT JOIN {logs} USING (device_id) LEFT JOIN offers USING (device_id)),
calibrated AS (
    SELECT device_id, appended, len(kept)::INT AS n_entries, coalesce(kept[-1], 0) AS latest_error,
           {bias("kept")} AS bias
    FROM extended)"""


CALIBRATE = build_query(
    "FROM calibrated", calibrated_cte(LATEST_OBSERVATIONS, KNOWN_READINGS)
)

EWMA_BIAS = build_query(f"""
SELECT device_id, coalesce(len(errors), 0)::INT AS n_entries, held[-1] AS last_minute,
       coalesce(errors[-1], 0) AS latest_error, {bias("errors")} AS bias
FROM (SELECT device_id FROM sites UNION SELECT device_id FROM bias_log)
LEFT JOIN logs USING (device_id)""")

STREAM_BIAS = build_query(
    f"""
SELECT device_id, n_accepted, len(errors)::INT AS n_entries, held[-1] AS last_minute,
       errors[-1] AS latest_error, {bias("errors")} AS bias
FROM states QUALIFY turn = max(turn) OVER (PARTITION BY device_id)""",
    """
queued AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY entry_id) AS turn FROM logged),
states AS (
    SELECT device_id, turn, 0::BIGINT AS n_accepted, []::TIMESTAMP[] AS held,
           []::DOUBLE[] AS errors
    FROM queued WHERE turn = 1
    UNION ALL
    SELECT device_id, turn + 1, n_accepted + if(obs_minute IN held, 0, 1),
           if(obs_minute IN held, held, list_append(held, obs_minute)[-15:]),
           if(obs_minute IN held, errors, list_append(errors, error)[-15:])
    FROM states JOIN queued USING (device_id, turn))""",
)

BIAS_LOG_WRITE = build_query(
    """
SELECT device_id, (row_number() OVER (PARTITION BY device_id ORDER BY entry_id) - 1)::INT AS pos,
       strftime(obs_minute, '%Y-%m-%d %H:%M') AS date_text, error, local_temp, ref_temp
FROM (FROM logged
      QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY entry_id DESC) <= 15)"""
)

ROLLING_BIAS = build_query(f"""
SELECT entry_id, device_id, obs_minute, error, len(frame)::INT AS n_entries, {bias("frame")} AS bias
FROM (SELECT *, list(error) OVER (PARTITION BY device_id ORDER BY entry_id
                                  ROWS 14 PRECEDING) AS frame
      FROM logged)""")

BIAS_CONTRIBUTIONS = build_query(
    f"""
SELECT *, if(age = max(age) OVER (PARTITION BY device_id), 1, 0.2) * pow(0.8, age) AS weight,
       weight * error AS contribution
FROM (SELECT *, (row_number() OVER (PARTITION BY device_id ORDER BY entry_id DESC) - 1)::INT AS age
      FROM logged WHERE obs_minute <= TIMESTAMP '{BIAS_EXPLAINED_AT}' QUALIFY age < 15)"""
)

BIAS_ALPHA_TUNING = build_query(
    """
SELECT * EXCLUDE (lowest), alpha_percent = min(alpha_percent) FILTER (mae <= lowest + 1e-9)
                                           OVER (PARTITION BY device_id) AS is_best
FROM scores""",
    """
frames AS (
    SELECT *, list(error) OVER (PARTITION BY device_id ORDER BY entry_id
                                ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS frame
    FROM logged QUALIFY len(frame) > 0),
predictions AS (
    SELECT *,
           list_reduce(frame, lambda level, e: level + (e - level) * alpha_percent / 100) AS guess
    FROM (SELECT *, unnest([5, 10, 20, 30, 50, 80]) AS alpha_percent FROM frames)),
scores AS (
    SELECT device_id, alpha_percent, count(*) AS n_predictions, avg(abs(guess - error)) AS mae,
           min(mae) OVER (PARTITION BY device_id) AS lowest
    FROM predictions GROUP BY device_id, alpha_percent)""",
)

_SITE_OBSERVATIONS = f"""(
    SELECT device_id, obs_id, obs_ts, {finite_or_null("ref_temp")} AS ref_temp
    FROM sites JOIN observations USING (station_id) WHERE obs_ts IS NOT NULL)"""

NEAREST_TIME_JOIN = build_query(f"""
SELECT * RENAME (temp AS local_temp), {round_to_hundredths("temp - ref_temp")} AS error
FROM ({nearest_reading(_SITE_OBSERVATIONS, "clean")}) WHERE reading_ts IS NOT NULL""")

_WITHIN_TOLERANCE = (
    "temp IS NOT NULL AND abs(epoch_us(reading_ts) - epoch_us(obs_ts)) <= 300000000"
)

STREAM_ERROR_MATCHING = build_query(f"""
SELECT device_id, obs_minute, reading_ts, temp AS local_temp, ref_temp,
       {round_to_hundredths("temp - ref_temp")} AS error
FROM ({nearest_reading(SITE_MINUTES, "first_sent")}) WHERE {_WITHIN_TOLERANCE}""")

SAME_MINUTE_ERRORS = build_query("""
SELECT device_id, count(obs_ts) AS n_observations, count(temp) AS n_matched,
       avg(temp - ref_temp) AS mean_error, avg(abs(temp - ref_temp)) AS mean_abs_error
FROM sites LEFT JOIN minutes USING (station_id)
LEFT JOIN (SELECT device_id, date_trunc('minute', ts) AS obs_minute, first(temp ORDER BY ts) AS temp
           FROM clean WHERE temp IS NOT NULL GROUP BY ALL) USING (device_id, obs_minute)
GROUP BY ALL""")

BIAS_BACKFILL = build_query(f"""
SELECT device_id, obs_minute, {round_to_hundredths("temp - ref_temp")} AS error, temp AS local_temp, ref_temp
FROM ({nearest_reading(SITE_MINUTES, "clean")}) ANTI JOIN logged USING (device_id, obs_minute)
WHERE temp IS NOT NULL""")

BIAS_FIFTEEN_DAYS = build_query(
    """
SELECT device_id, unnest(times) AS obs_ts, unnest(errors) AS error,
       unnest(list_reduce(list_transform(errors, lambda e: [e]),
                          lambda so_far, e: list_append(so_far, 0.2 * e[1] + 0.8 * so_far[-1])))
           AS bias
FROM series""",
    f"""
series AS (
    SELECT device_id, list(obs_ts ORDER BY obs_ts) AS times,
           list(temp - ref_temp ORDER BY obs_ts) AS errors
    FROM ({nearest_reading(SITE_MINUTES, KNOWN_READINGS)})
    WHERE temp IS NOT NULL AND obs_ts > {HISTORY_END} - INTERVAL 15 DAY AND obs_ts <= {HISTORY_END}
    GROUP BY ALL)""",
)

BIAS_DRIFT_DAILY = build_query(
    """
SELECT d.*, d.mean_error - eve.mean_error AS drift
FROM daily d
LEFT JOIN daily eve ON eve.device_id = d.device_id AND eve.obs_date = d.obs_date - 1""",
    f"""
daily AS (
    SELECT device_id, obs_ts::DATE AS obs_date, count(*) AS n_errors,
           avg(temp - ref_temp) AS mean_error, min(temp - ref_temp) AS min_error,
           max(temp - ref_temp) AS max_error
    FROM ({nearest_reading(SITE_MINUTES, "clean")}) WHERE temp IS NOT NULL GROUP BY ALL)""",
)

LINEAR_CALIBRATION = build_query(f"""
SELECT device_id, count(*) AS n_pairs, slope, intercept,
       sqrt(avg(pow(ref_temp - slope * temp - intercept, 2))) AS rmse_linear,
       avg(temp - ref_temp) AS mean_error, stddev_pop(temp - ref_temp) AS rmse_constant
FROM (SELECT *, regr_slope(ref_temp, temp) OVER (PARTITION BY device_id) AS slope,
             regr_intercept(ref_temp, temp) OVER (PARTITION BY device_id) AS intercept
      FROM ({nearest_reading(SITE_MINUTES, "clean")}) WHERE {_WITHIN_TOLERANCE})
GROUP BY device_id, slope, intercept HAVING count(DISTINCT temp) > 1""")
