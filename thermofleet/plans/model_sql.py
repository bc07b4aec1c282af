"""DuckDB SQL equivalents of the queries in `model`, using brute-force neighbour search."""

from thermofleet.functions.features import FEATURES
from thermofleet.plans.moments import BACKTEST_ORIGINS, HOLD_OUT_START
from thermofleet.plans.shared_sql import (
    HISTORY_END,
    bias,
    round_to_hundredths,
    nearest_reading,
    build_query,
)


def features(time: str) -> str:
    """Build the SELECT list of time features for the timestamp expression `time`."""
    return f"""hour({time})::INT AS hour, dayofyear({time})::INT AS doy,
        sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
        sin(2 * pi() * doy / 365) AS doy_sin, cos(2 * pi() * doy / 365) AS doy_cos"""


def sensor_fits_cte(readings: str, as_of: str) -> str:
    """Build the `known` CTE, which defines one fit per sensor on its readings up to `as_of`."""
    return f"""
known AS (
    SELECT device_id AS fit, device_id, {as_of} AS as_of, ts, temp
    FROM {readings} WHERE ts <= {as_of})"""


def _format_per_feature(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in FEATURES)


# Derive each fit's training hours and forecast horizon targets from its readings in `known`.
_HORIZON = f"""
train AS (
    SELECT *, {features("hour_start")}
    FROM (SELECT fit, date_trunc('hour', ts) AS hour_start, avg(temp) AS temp
          FROM known WHERE temp IS NOT NULL GROUP BY ALL)),
fits AS (
    SELECT fit, device_id, as_of, count(*) AS n_readings, max(ts) AS latest_ts,
           last(temp ORDER BY ts) AS latest_temp
    FROM known GROUP BY ALL),
targets AS (
    SELECT fit, lead_hours, date_trunc('hour', as_of) + to_hours(lead_hours) AS target_ts,
           {features("target_ts")}
    FROM (SELECT *, unnest(range(1, 49))::INT AS lead_hours FROM fits))"""

# Rank the hours in `train` by distance to each row of `targets` within the same fit.
_SEARCH = f"""
stats AS (
    SELECT fit, count(*) AS n_hours, {_format_per_feature("avg({0}) AS mean_{0}")},
           {_format_per_feature("stddev_pop({0}) < 1e-12 AS flat_{0}")},
           {_format_per_feature("if(stddev_pop({0}) < 1e-12, 1, stddev_pop({0})) AS scale_{0}")}
    FROM train GROUP BY fit),
squares AS (
    SELECT fit, n_hours, target_ts, hour_start, x.temp,
           {_format_per_feature("pow((t.{0} - x.{0}) / scale_{0}, 2)", " + ")} AS square,
           square - lag(square) OVER (PARTITION BY fit, target_ts ORDER BY square) > 1e-9 AS apart
    FROM targets t JOIN train x USING (fit) JOIN stats USING (fit)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fit, target_ts ORDER BY tie, hour_start DESC) AS place
    FROM (SELECT *,
                 count(*) FILTER (apart) OVER (PARTITION BY fit, target_ts ORDER BY square) AS tie
          FROM squares QUALIFY tie < 10))"""

_PREDICTION = """coalesce(avg(temp) FILTER (square <= 1e-9),
                          sum(temp / sqrt(square)) / sum(1 / sqrt(square)))"""

_PREDICTED = f"""
predicted AS (
    SELECT fit, target_ts, {_PREDICTION} AS knn_temp,
           (count(*) FILTER (square <= 1e-9))::INT AS n_exact, min(temp) AS low_temp,
           max(temp) AS high_temp
    FROM ranked WHERE place <= 5 AND n_hours >= 5 GROUP BY ALL)"""

_BLENDED = """knn_temp - bias + greatest(0, 4 - lead_hours) / 4 * coalesce(
    latest_temp - first(knn_temp - bias) OVER (PARTITION BY fit ORDER BY lead_hours), 0)"""

# Build the `forecast` CTE from `known` and the per-fit `biases`.
FORECAST = f"""{_HORIZON}, {_SEARCH}, {_PREDICTED},
forecast AS (
    SELECT *, {round_to_hundredths(_BLENDED)} AS corrected_temp
    FROM (SELECT * REPLACE (coalesce(bias, 0) AS bias)
          FROM predicted JOIN targets USING (fit, target_ts) JOIN fits USING (fit)
          LEFT JOIN biases USING (fit)))"""

_MODEL_CTES = (sensor_fits_cte("clean", HISTORY_END), _HORIZON, _SEARCH, _PREDICTED)
_STANDARDISED = _format_per_feature("({0} - mean_{0}) / scale_{0} AS z_{0}")

TRAINING_FEATURES = build_query(
    f"SELECT train.* RENAME (fit AS device_id), {_STANDARDISED} FROM train JOIN stats USING (fit)",
    *_MODEL_CTES,
)

FEATURE_STATS = build_query(
    _format_per_feature(
        """SELECT fit AS device_id, '{0}' AS feature, n_hours, mean_{0} AS mean, scale_{0} AS scale,
                  flat_{0} AS is_constant FROM stats""",
        " UNION ALL ",
    ),
    *_MODEL_CTES,
)

FUTURE_TIMELINE = build_query(
    f"SELECT t.* RENAME (fit AS device_id), {_STANDARDISED} FROM targets t JOIN stats USING (fit)",
    *_MODEL_CTES,
)

KNN_JOIN = build_query(
    """
SELECT fit AS device_id, target_ts, place::INT AS neighbour_rank, hour_start AS neighbour_hour,
       temp AS neighbour_temp, sqrt(square) AS distance
FROM ranked WHERE place <= 5 AND n_hours >= 5""",
    *_MODEL_CTES,
)

# The long-history search does less work but returns the same neighbours.
KNN_JOIN_APPROX = KNN_JOIN

KNN_REGRESS = build_query(
    """
SELECT fit AS device_id, target_ts, lead_hours, knn_temp, n_exact, low_temp, high_temp
FROM predicted JOIN targets USING (fit, target_ts)""",
    *_MODEL_CTES,
)

KNN_K_TUNING = build_query(
    """
SELECT * EXCLUDE (lowest),
       k = min(k) FILTER (mae <= lowest + 1e-9) OVER (PARTITION BY device_id) AS is_best
FROM scores""",
    sensor_fits_cte("clean", f"TIMESTAMP '{HOLD_OUT_START}'"),
    _HORIZON,
    _SEARCH,
    f"""
guesses AS (
    SELECT fit AS device_id, target_ts AS hour_start, k, {_PREDICTION} AS guess
    FROM (SELECT *, unnest([1, 3, 5, 7, 10]) AS k FROM ranked)
    WHERE place <= k AND n_hours >= 10 GROUP BY ALL),
scores AS (
    SELECT device_id, k, count(*) AS n_hours, avg(abs(guess - temp)) AS mae,
           min(mae) OVER (PARTITION BY device_id) AS lowest
    FROM guesses JOIN hourly USING (device_id, hour_start) GROUP BY device_id, k)""",
)

KNN_CROSS_VALIDATION = build_query(
    """
SELECT device_id, held_out_date, count(*) AS n_hours, avg(abs(knn_temp - actual)) AS mae,
       avg(knn_temp - actual) AS mean_error
FROM predicted JOIN targets USING (fit, target_ts) JOIN folds USING (fit) GROUP BY ALL""",
    f"""
folds AS (
    SELECT *, row_number() OVER (ORDER BY device_id, held_out_date) AS fit
    FROM (SELECT DISTINCT device_id, hour_start::DATE AS held_out_date FROM hourly)),
train AS (
    SELECT fit, hour_start, temp, {features("hour_start")}
    FROM folds JOIN hourly USING (device_id) WHERE hour_start::DATE != held_out_date),
targets AS (
    SELECT fit, hour_start AS target_ts, temp AS actual, {features("hour_start")}
    FROM folds JOIN hourly USING (device_id) WHERE hour_start::DATE = held_out_date)""",
    _SEARCH,
    _PREDICTED,
)

_ORIGINS = ", ".join(f"TIMESTAMP '{origin}'" for origin in BACKTEST_ORIGINS)
_PAST_OBSERVATIONS = """(
    SELECT fit, obs_ts, ref_temp
    FROM fits JOIN sites USING (device_id) JOIN minutes USING (station_id) WHERE obs_ts <= as_of)"""

FORECAST_BACKTEST = build_query(
    """
SELECT f.device_id, as_of AS origin, bias, count(*) AS n_pairs,
       avg(abs(knn_temp - temp)) AS mae_knn, avg(abs(corrected_temp - temp)) AS mae_corrected
FROM forecast f JOIN clean ON clean.device_id = f.device_id AND ts = target_ts
WHERE temp IS NOT NULL GROUP BY ALL""",
    f"""
known AS (
    SELECT as_of || device_id AS fit, *
    FROM (SELECT device_id, unnest([{_ORIGINS}]) AS as_of, ts, temp FROM clean) WHERE ts <= as_of),
biases AS (
    WITH fits AS (SELECT DISTINCT fit, device_id, as_of FROM known)
    SELECT fit, {bias("errors")} AS bias
    FROM (SELECT fit, list({round_to_hundredths("temp - ref_temp")} ORDER BY obs_ts)[-15:] AS errors
          FROM ({nearest_reading(_PAST_OBSERVATIONS, "known", key="fit")})
          WHERE temp IS NOT NULL GROUP BY fit))""",
    FORECAST,
)
