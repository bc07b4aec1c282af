"""DuckDB reference SQL for the queries in `stations`, using a brute-force distance search."""

from thermofleet.plans.shared_sql import HISTORY_END, number, build_query

_DISTANCES = rf"""
checked AS (
    SELECT *, {number("latitude")} AS lat, {number("longitude")} AS lon,
           CASE WHEN (regexp_matches(latitude, '\S') AND regexp_matches(longitude, '\S'))
                    IS NOT TRUE THEN 'missing'
                WHEN lat IS NULL OR lon IS NULL THEN 'not_numeric'
                WHEN lat = 0 OR lon = 0 THEN 'zero'
                ELSE 'valid' END AS status
    FROM stations),
distances AS (
    SELECT device_id, s.station_id AS configured, c.*,
           2 * 6371 * asin(sqrt(greatest(0, least(1,
               pow(sin((radians(c.lat) - radians(s.lat)) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(c.lat))
                 * pow(sin((radians(c.lon) - radians(s.lon)) / 2), 2))))) AS distance_km
    FROM (FROM sites WHERE isfinite(lat) AND isfinite(lon)) s JOIN checked c ON status = 'valid'),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY distance_km, pos)::INT
              AS station_rank
    FROM distances QUALIFY station_rank <= 5)"""

VALID_STATIONS = build_query(
    "SELECT pos, station_id, lat, lon, status FROM checked", _DISTANCES
)

NEAREST_STATIONS = build_query(
    """
SELECT device_id, station_rank, pos, station_id, name, distance_km, curr_temp, lat, lon
FROM nearest""",
    _DISTANCES,
)

STATION_DISTANCES = build_query(
    """
SELECT device_id, pos, station_id, distance_km, (station_id = configured) IS TRUE AS is_paired
FROM distances WHERE distance_km <= 25""",
    _DISTANCES,
)

STATION_PAIRING = build_query(
    """
SELECT device_id, sites.station_id AS old_station_id, old_distance_km,
       coalesce(closest, sites.station_id) AS station_id, distance_km,
       coalesce(closest, sites.station_id) IS DISTINCT FROM sites.station_id AS changed
FROM sites
LEFT JOIN (SELECT device_id, min(distance_km) FILTER (station_id = configured) AS old_distance_km,
                  first(station_id ORDER BY distance_km, pos) AS closest,
                  min(distance_km) AS distance_km
           FROM distances WHERE station_id IS NOT NULL GROUP BY device_id) USING (device_id)""",
    _DISTANCES,
)

NEAREST_REPORTING_STATION = build_query(
    f"""
SELECT device_id, station_id, distance_km, obs_ts, ref_temp,
       station_id IS DISTINCT FROM configured AS is_fallback
FROM distances JOIN observations USING (station_id)
WHERE isfinite(ref_temp) AND obs_ts BETWEEN {HISTORY_END} - INTERVAL 1 HOUR AND {HISTORY_END}
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY distance_km, pos, obs_ts DESC, obs_id) = 1""",
    _DISTANCES,
)

STATION_AGREEMENT = build_query(
    """
SELECT device_id, station_rank, station_id, count(temp - ref_temp) AS n_hours,
       avg(temp - ref_temp) AS mean_difference, stddev_pop(temp - ref_temp) AS sd_difference
FROM nearest LEFT JOIN hourly USING (device_id)
LEFT JOIN (SELECT station_id, date_trunc('hour', obs_ts) AS hour_start, avg(ref_temp) AS ref_temp
           FROM minutes GROUP BY ALL) USING (station_id, hour_start)
GROUP BY ALL""",
    _DISTANCES,
)
