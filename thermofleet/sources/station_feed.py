"""Parse raw payloads from the official station feed: JSON arrays with one record per station."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.expressions import evaluate_once
from thermofleet.functions.numbers import is_blank, parse_number
from thermofleet.functions.times import combine_date_time, utc_to_local
from thermofleet.session import spread
from thermofleet.settings import DEFAULTS, Settings
from thermofleet.sources.json_text import parse_records, quote_numbers

# Maps internal column names to the feed's field names.
FIELDS = {
    "station_id": "ID",
    "name": "STATION",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "date_text": "DATE",
    "time_text": "TIME",
    "curr_temp": "CURR_TEMP",
    "rh": "RH",
}


def parse(payloads: DataFrame) -> DataFrame:
    """Parse each payload's `body` into `records`, recording any error in `fault`."""
    schema = ", ".join(f"`{field}` string" for field in FIELDS.values())
    fault = F.when(is_blank("body"), "failed").when(F.isnull("records"), "malformed")
    return (
        spread(payloads, "payload_id")
        .withColumn(
            "records", evaluate_once(parse_records(quote_numbers("body"), schema))
        )
        .withColumn("fault", fault)
        .drop("body")
    )


def records(parsed: DataFrame) -> DataFrame:
    """Explode valid payloads to one row per record, keeping field values as raw strings."""
    fields = (f"record.`{field}` AS {name}" for name, field in FIELDS.items())
    exploded = parsed.select("*", F.posexplode("records").alias("pos", "record"))
    return exploded.selectExpr("payload_id", "fetched_at", "pos", *fields)


def listings(parsed: DataFrame) -> DataFrame:
    """Deduplicate each payload's records, keeping the first for each non-null station id."""
    window = Window.partitionBy("payload_id", "station_id").orderBy("pos")
    return (
        records(parsed)
        .where("station_id IS NOT NULL")
        .withColumn("turn", F.row_number().over(window))
        .where("turn = 1")
        .drop("turn", "pos")
    )


def parse_reports(
    station_records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the measurements per payload and station, converting UTC timestamps to local time.

    An unparseable value becomes null without affecting the other fields.
    """
    measured_at = combine_date_time("date_text", "time_text")
    return station_records.select(
        "station_id",
        "payload_id",
        "fetched_at",
        utc_to_local(measured_at, settings.time_zone).alias("obs_ts"),
        parse_number("curr_temp").alias("ref_temp"),
        parse_number("rh").alias("humidity"),
    )


def audit(payloads: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each payload's status and its counts of records, stations and usable observations."""
    parsed = parse(payloads)
    usable_ts = F.expr("IF(ref_temp IS NULL, NULL, obs_ts)")
    counts = (
        parse_reports(listings(parsed), settings)
        .groupBy("payload_id")
        .agg(
            F.count("*").alias("n_stations"),
            F.count(usable_ts).alias("n_usable"),
            F.max(usable_ts).alias("newest_ts"),
        )
    )
    statuses = parsed.selectExpr(
        "payload_id",
        "coalesce(fault, IF(size(records) = 0, 'empty', 'ok')) AS status",
        "coalesce(array_size(records), 0L) AS n_records",
    )
    return statuses.join(counts, "payload_id", "left").fillna(
        0, ["n_stations", "n_usable"]
    )
