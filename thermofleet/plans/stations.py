"""Queries that validate official station locations and match stations to sites."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from thermofleet.jobs.stations import pair_sites
from thermofleet.operators import comparison, observations, readings, stations
from thermofleet.plans.moments import HISTORY_END
from thermofleet.plans.opening import create_deployment, open_inputs
from thermofleet.session import materialize


def valid_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station directory row with its parsed coordinates and validation status."""
    validated = stations.validate(open_inputs(spark, data_dir)["stations"])
    return validated.select("pos", "station_id", "lat", "lon", "status")


def nearest_stations(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the `count` official stations nearest to each site."""
    inputs = open_inputs(spark, data_dir)
    return stations.nearest(inputs["sites"], inputs["stations"], count)


def station_distances(
    spark: SparkSession, data_dir: str, radius_km: float = 25.0
) -> DataFrame:
    """Return all stations within the calibration radius of each site, with their distances."""
    inputs = open_inputs(spark, data_dir)
    return stations.find_within_radius(inputs["sites"], inputs["stations"], radius_km)


def station_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each site with its nearest station, flagging changes from the configured station."""
    return pair_sites(create_deployment(spark, data_dir))


def nearest_reporting_station(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return each site's nearest station that reported in the hour up to `as_of`."""
    inputs = open_inputs(spark, data_dir)
    return stations.find_nearest_reporting(
        inputs["sites"], inputs["stations"], inputs["observations"], as_of
    )


def station_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's hourly temperatures with those of its five nearest stations."""
    inputs = open_inputs(spark, data_dir)
    return comparison.hourly_agreement(
        materialize(nearest_stations(spark, data_dir)),
        observations.first_per_minute(inputs["observations"]),
        readings.keep_last(inputs["readings"]),
    )
