"""Sensor calibration: maintain a bounded error log per sensor and estimate its bias.

A log is one row per sensor whose `entries` array holds its latest errors, oldest first. An error is
the sensor temperature minus the station temperature, so a positive bias means the sensor reads high.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.expressions import last_items
from thermofleet.functions.numbers import finite_or_null, round_to_hundredths
from thermofleet.functions.smoothing import compute_bias
from thermofleet.functions.times import floor_minute
from thermofleet.operators import readings
from thermofleet.operators.ordering import top_n_per_key
from thermofleet.settings import DEFAULTS, Settings

ENTRY_FIELDS = ("obs_minute", "error", "local_temp", "ref_temp")
ENTRY_SCHEMA = (
    "obs_minute timestamp_ntz, error double, local_temp double, ref_temp double"
)


def sensor_error() -> Column:
    """Return the error to log: `local_temp` minus `ref_temp`, rounded to two decimals."""
    return round_to_hundredths(F.col("local_temp") - F.col("ref_temp"))


def clean_entries(entries: DataFrame) -> DataFrame:
    """Replace non-finite values in log entries with null."""
    return entries.withColumns(
        {name: finite_or_null(name) for name in ENTRY_FIELDS[1:]}
    )


def build_logs_by_arrival(
    entries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collect each sensor's latest entries into a log, which is empty if all errors are missing."""
    newest_first = [F.isnull("error"), F.desc("entry_id")]
    entry = F.struct("entry_id", F.struct(*ENTRY_FIELDS).alias("entry"))
    valid_entries = F.collect_list(F.when(F.col("error").isNotNull(), entry))
    return (
        top_n_per_key(
            clean_entries(entries), ["device_id"], newest_first, settings.log_length
        )
        .groupBy("device_id")
        .agg(F.sort_array(valid_entries)["entry"].alias("entries"))
    )


def build_logs_by_event_time(
    entries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build logs like `build_logs_by_arrival`, but order entries by observation minute."""
    order_cols = ["obs_minute", *({"entry_id"} & set(entries.columns))]
    return build_logs_by_arrival(
        entries.withColumn("entry_id", F.struct(*order_cols)), settings
    )


def add_missing_logs(logs: DataFrame, sites: DataFrame) -> DataFrame:
    """Add an empty log for each site that has none."""
    return logs.join(sites, "device_id", "full").selectExpr(
        "device_id", "coalesce(entries, array()) AS entries"
    )


def with_bias(logs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each log's `n_entries`, `last_minute`, `latest_error` and `bias`."""
    last_entry = F.try_element_at("entries", F.lit(-1))
    return logs.withColumns(
        {
            "n_entries": F.array_size("entries"),
            "last_minute": last_entry.obs_minute,
            "latest_error": F.coalesce(last_entry.error, F.lit(0.0)),
            "bias": compute_bias("entries.error", settings.alpha),
        }
    )


def measure_errors(
    observations: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each site's error from its observation and the nearest reading up to `as_of`.

    Each sensor has one usable observation, so the match is a simple min aggregation and `history`
    may be raw or cleaned. If the nearest reading has no temperature, no entry is produced; there is
    no fallback to another reading.
    """
    match_order = "abs(ts - obs_ts), ts, ~seq"
    return (
        readings.until(history, as_of)
        .join(observations.select("device_id", "obs_ts", "ref_temp"), "device_id")
        .groupBy("device_id")
        .agg(F.expr(f"min(struct({match_order}, temp, obs_ts, ref_temp)) AS match"))
        .select(
            "device_id",
            floor_minute("match.obs_ts").alias("obs_minute"),
            finite_or_null("match.temp").alias("local_temp"),
            "match.ref_temp",
        )
        .withColumn("error", sensor_error())
        .where("error IS NOT NULL")
    )


def append_if_absent(
    logs: DataFrame, candidates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append each log's single candidate unless its minute is already logged, and set `appended`."""
    candidate_entries = candidates.select(
        "device_id", F.struct(*ENTRY_FIELDS).alias("entry")
    )
    is_new = (
        "entry IS NOT NULL AND NOT array_contains(entries.obs_minute, entry.obs_minute)"
    )
    updated_entries = F.expr("IF(appended, array_append(entries, entry), entries)")
    return (
        logs.join(candidate_entries, "device_id", "left")
        .withColumn("appended", F.expr(is_new))
        .select(
            "device_id",
            "appended",
            last_items(updated_entries, settings.log_length).alias("entries"),
        )
    )
