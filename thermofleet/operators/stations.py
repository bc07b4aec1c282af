"""Validate and update the official station directory, and match sites to stations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.numbers import finite_or_null, is_blank, parse_number
from thermofleet.functions.times import moment
from thermofleet.operators import observations as official
from thermofleet.operators import spatial
from thermofleet.operators.ordering import top_n_per_key

ENTRY_FIELDS = ("name", "latitude", "longitude")
_GLOBAL_SCOPE = "any"


def validate(directory: DataFrame) -> DataFrame:
    """Add numeric `lat` and `lon`, and a `status` that is "valid" or the reason for rejection.

    The directory uses zero for an unknown coordinate.
    """
    status = (
        F.when(is_blank("latitude") | is_blank("longitude"), "missing")
        .when(F.expr("lat IS NULL OR lon IS NULL"), "not_numeric")
        .when(F.expr("lat = 0 OR lon = 0"), "zero")
        .otherwise("valid")
    )
    coordinates = {"lat": parse_number("latitude"), "lon": parse_number("longitude")}
    return directory.withColumns(coordinates).withColumn("status", status)


def nearest(sites: DataFrame, directory: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` nearest valid stations for each site with coordinates, at any distance."""
    return spatial.nearest(
        _sites_with_coordinates(sites), _valid_stations(directory), count
    ).select(
        "device_id",
        "station_rank",
        "pos",
        "station_id",
        "name",
        "distance_km",
        "curr_temp",
        "lat",
        "lon",
    )


def find_within_radius(
    sites: DataFrame, directory: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Return all valid stations within `radius_km` of each site, flagging its paired station."""
    configured_stations = sites.selectExpr("device_id", "station_id AS configured")
    return (
        spatial.within(
            _sites_with_coordinates(sites), _valid_stations(directory), radius_km
        )
        .join(configured_stations, "device_id", "left")
        .selectExpr(
            "device_id",
            "pos",
            "station_id",
            "distance_km",
            "coalesce(station_id = configured, FALSE) AS is_paired",
        )
    )


def pair_with_nearest(sites: DataFrame, directory: DataFrame) -> DataFrame:
    """Replace each site's configured station with the nearest valid station that has an id.

    An id may be listed at several locations, so the distance to the configured station also uses
    a nearest-neighbour search, scoped to that id. Sites without coordinates keep their station.
    """
    scopes = F.expr(
        f"explode(array_compact(array('{_GLOBAL_SCOPE}', '=' || station_id)))"
    )
    stations_with_id = _valid_stations(directory).where("station_id IS NOT NULL")
    matches = spatial.nearest(
        _sites_with_coordinates(sites).withColumn("scope", scopes),
        stations_with_id.withColumn("scope", scopes),
        1,
    )
    distances = matches.groupBy("device_id").agg(
        F.expr(
            f"min(distance_km) FILTER (WHERE scope != '{_GLOBAL_SCOPE}') AS old_distance_km"
        ),
        F.expr(
            f"min(distance_km) FILTER (WHERE scope = '{_GLOBAL_SCOPE}') AS distance_km"
        ),
        F.expr(f"min(station_id) FILTER (WHERE scope = '{_GLOBAL_SCOPE}') AS closest"),
    )
    return (
        sites.withColumnRenamed("station_id", "old_station_id")
        .join(distances, "device_id", "left")
        .withColumn("station_id", F.coalesce("closest", "old_station_id"))
        .withColumn("changed", F.expr("station_id IS DISTINCT FROM old_station_id"))
        .drop("closest")
    )


def find_nearest_reporting(
    sites: DataFrame,
    directory: DataFrame,
    observations: DataFrame,
    as_of: datetime,
    max_age: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return each site's nearest station with a recent temperature, for use as a fallback."""
    recent_observations = official.usable(observations).where(
        F.col("obs_ts") >= moment(as_of - max_age)
    )
    reporting_stations = _valid_stations(directory).join(
        official.latest(recent_observations, as_of), "station_id"
    )
    return (
        spatial.nearest(_sites_with_coordinates(sites), reporting_stations, 1)
        .join(
            sites.selectExpr("device_id", "station_id AS configured"),
            "device_id",
            "left",
        )
        .selectExpr(
            "device_id",
            "station_id",
            "distance_km",
            "obs_ts",
            "ref_temp",
            "station_id IS DISTINCT FROM configured AS is_fallback",
        )
    )


def entries(directory: DataFrame) -> DataFrame:
    """Deduplicate the directory, keeping the first row by `pos` for each non-null station id."""
    stations_with_id = directory.where("station_id IS NOT NULL")
    return top_n_per_key(stations_with_id, ["station_id"], ["pos"]).select(
        "station_id", *ENTRY_FIELDS
    )


def reconcile_directory(existing: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert each station's latest feed listing into the existing entries, recording the `action`."""
    entry = F.struct(*ENTRY_FIELDS)
    updates = official.get_latest_reports(listings).select(
        "station_id", entry.alias("new")
    )
    return (
        existing.select("station_id", entry.alias("old"))
        .join(updates, "station_id", "full")
        .withColumn("entry", F.coalesce("new", "old"))
        .selectExpr(
            "station_id",
            "entry.*",
            """CASE WHEN old IS NULL THEN 'inserted'
                    WHEN new IS NULL THEN 'unlisted'
                    WHEN new <=> old THEN 'unchanged'
                    ELSE 'updated' END AS action""",
        )
    )


def _valid_stations(directory: DataFrame) -> DataFrame:
    valid_stations = (
        validate(directory)
        .where("status = 'valid'")
        .drop("status", "latitude", "longitude")
    )
    return valid_stations.withColumn("scope", F.lit(_GLOBAL_SCOPE))


def _sites_with_coordinates(sites: DataFrame) -> DataFrame:
    valid_sites = sites.where(
        finite_or_null("lat").isNotNull() & finite_or_null("lon").isNotNull()
    )
    return valid_sites.withColumn("scope", F.lit(_GLOBAL_SCOPE))
