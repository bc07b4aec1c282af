"""Queries that read raw feeds and installation files and load them into the stores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from thermofleet.jobs import installations
from thermofleet.jobs import readings as reading_jobs
from thermofleet.jobs import stations as station_jobs
from thermofleet.operators import ingest, observations, readings
from thermofleet.plans.moments import HISTORY_END
from thermofleet.plans.opening import create_deployment, open_inputs
from thermofleet.session import materialize_lookup
from thermofleet.sources import bias_files, csv_stores, sensor_feed, station_feed
from thermofleet.streaming.service import follow_payloads
from thermofleet.streaming.stations import follow_station_feed


def sensor_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sensor payload item into a typed row, flagging unparseable timestamps."""
    return sensor_feed.scan(open_inputs(spark, data_dir)["sensor_payloads"])


def sensor_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each payload for missing or invalid data to expose silent feed failures."""
    return sensor_feed.audit_payloads(open_inputs(spark, data_dir)["sensor_payloads"])


def ingest_range(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return each site's next fetch range, flagging outages the default range would not cover."""
    inputs = open_inputs(spark, data_dir)
    return ingest.fetch_plan(inputs["sites"], readings.marks(inputs["readings"]), as_of)


def new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next load and return the readings it would insert, in the store's schema."""
    inputs = open_inputs(spark, data_dir)
    high_water_marks = materialize_lookup(readings.marks(inputs["readings"]))
    return ingest.accept_together(
        ingest.screen(inputs["sensor_payloads"], high_water_marks)
    )


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed payloads into the store, and report per sensor what was added."""
    return reading_jobs.ingest_payloads(create_deployment(spark, data_dir))


def ingest_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load from the payloads alone and return the resulting store."""
    deployment = create_deployment(spark, data_dir, without=["readings"])
    return reading_jobs.load_payloads(deployment).drop("seq", "payload_id")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payloads into the store in order and return the inserted readings."""
    store = follow_payloads(create_deployment(spark, data_dir))
    return store.where("payload_id IS NOT NULL").drop("seq")


def station_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station feed record as raw, uncleaned strings."""
    parsed = station_feed.parse(open_inputs(spark, data_dir)["station_payloads"])
    return station_feed.records(parsed).drop("fetched_at")


def station_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and latest timestamp of each payload's records usable for calibration."""
    return station_feed.audit(open_inputs(spark, data_dir)["station_payloads"])


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest reference temperature and humidity from the feed, in local time."""
    inputs = open_inputs(spark, data_dir)
    listings = station_feed.listings(station_feed.parse(inputs["station_payloads"]))
    latest_reports = observations.get_latest_reports(
        station_feed.parse_reports(listings)
    )
    return observations.current_per_site(inputs["sites"], latest_reports)


def observations_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's observations into the history and return the inserted rows."""
    return station_jobs.merge_observations(create_deployment(spark, data_dir))


def stream_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the station feed into a table of each station's latest usable observation."""
    return follow_station_feed(create_deployment(spark, data_dir))


def station_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the station directory and return the action taken for each station."""
    return station_jobs.update_directory(create_deployment(spark, data_dir))


def readings_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the installations' CSV stores, whose headers may differ, into one typed table."""
    return csv_stores.scan(open_inputs(spark, data_dir)["reading_files"]).drop("seq")


def csv_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new payload readings to each installation's CSV store and return the added values."""
    return installations.extend_csv_stores(create_deployment(spark, data_dir))


def csv_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the central history from the CSV stores and return the inserted readings."""
    inserted = reading_jobs.merge_csv_stores(create_deployment(spark, data_dir))
    return inserted.drop("seq", "payload_id")


def bias_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of the installations' JSON error logs, treating corrupt files as empty."""
    return bias_files.scan(open_inputs(spark, data_dir)["bias_files"])
