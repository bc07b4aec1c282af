"""DuckDB SQL reference implementations of the exact (non-approximate) queries in `accuracy`."""

from thermofleet.plans.shared_sql import nearest_reading, build_query


def _pairs_cte(readings_table: str = "clean") -> str:
    return f"""
pairs AS (
    SELECT a.* EXCLUDE (knn_temp), temp AS actual_temp, corrected_temp - temp AS error
    FROM archive a JOIN {readings_table} r ON r.device_id = a.device_id AND ts = target_ts
    WHERE error IS NOT NULL)"""


FORECAST_VS_ACTUAL = build_query("FROM pairs", _pairs_cte())

_NEAREST_ACTUALS = nearest_reading(
    "(SELECT *, target_ts AS obs_ts FROM archive)",
    "(FROM clean WHERE temp IS NOT NULL)",
)

FORECAST_VS_NEAREST_ACTUAL = build_query(f"""
SELECT device_id, issued_at, target_ts, lead_hours, corrected_temp,
       if(is_close, reading_ts, NULL) AS actual_ts, if(is_close, temp, NULL) AS actual_temp,
       corrected_temp - actual_temp AS error
FROM (SELECT *, abs(epoch_us(reading_ts) - epoch_us(target_ts)) <= 300000000 AS is_close
      FROM ({_NEAREST_ACTUALS}))""")

MONTHLY_ACCURACY = build_query(
    """
SELECT device_id, strftime(target_ts, '%Y-%m') AS month, count(*) AS n_pairs,
       avg(abs(error)) AS mae, mae < 1.5 AS passed,
       avg(abs(error)) FILTER (lead_hours = 48) AS mae_lead_48
FROM pairs GROUP BY device_id, month""",
    _pairs_cte(),
)

ACCURACY_BY_LEAD = build_query(
    """
SELECT lead_hours, count(*) AS n_pairs, count(DISTINCT device_id) AS n_devices,
       avg(error) AS mean_error, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       mae < 1.5 AS passed
FROM pairs GROUP BY lead_hours""",
    _pairs_cte(),
)

SKILL_VS_PERSISTENCE = build_query(
    """
SELECT lead_hours, count(*) AS n_pairs, avg(abs(error)) AS mae_forecast,
       avg(abs(b.temp - actual_temp)) AS mae_persistence,
       1 - mae_forecast / nullif(mae_persistence, 0) AS skill
FROM pairs p ASOF JOIN (FROM clean WHERE temp IS NOT NULL) b
    ON b.device_id = p.device_id AND b.ts <= p.issued_at
GROUP BY lead_hours""",
    _pairs_cte(),
)

CORRECTION_GAIN = build_query(
    """
SELECT device_id, station_id, count(*) AS n_pairs, avg(abs(knn_temp - ref_temp)) AS mae_knn,
       avg(abs(corrected_temp - ref_temp)) AS mae_corrected,
       mae_knn - mae_corrected > 1e-9 AS improved
FROM archive JOIN sites USING (device_id)
JOIN (SELECT station_id, obs_ts AS target_ts, first(ref_temp ORDER BY obs_id) AS ref_temp
      FROM observations WHERE isfinite(ref_temp) GROUP BY ALL) USING (station_id, target_ts)
WHERE knn_temp IS NOT NULL AND corrected_temp IS NOT NULL GROUP BY device_id, station_id"""
)

STREAM_FORECAST_SCORING = build_query(
    """
SELECT device_id, target_ts::DATE AS target_date, count(*) AS n_pairs, avg(abs(error)) AS mae,
       max(abs(error)) AS worst_error
FROM pairs GROUP BY ALL""",
    _pairs_cte("first_sent"),
)
