"""Parse and serialize a standalone installation's error log: a JSON array, oldest entry first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.numbers import parse_number
from thermofleet.functions.times import MINUTE_FORMAT, format_time, parse_minute
from thermofleet.sources.json_text import parse_records

# JSON field names in the log. Numeric fields are keyed by DataFrame column name.
TIME_FIELD = "date"
NUMBER_FIELDS = {"error": "error", "local_temp": "local_temp", "ref_temp": "imd_temp"}


def scan(files: DataFrame) -> DataFrame:
    """Return all log entries with a valid timestamp. Missing or corrupt files yield no rows."""
    # VARIANT preserves each value's JSON type, so quoted numbers are not parsed as numeric.
    numeric_schema = ", ".join(f"{field} variant" for field in NUMBER_FIELDS.values())
    entries = parse_records(
        "body", f"`{TIME_FIELD}` string, {numeric_schema}", allow_nan=True
    )
    entry = F.col("entry")
    return (
        files.select("device_id", F.posexplode(entries).alias("pos", "entry"))
        .select(
            "device_id",
            "pos",
            parse_minute(entry[TIME_FIELD]).alias("obs_minute"),
            *(
                parse_number(F.to_json(entry[field])).alias(name)
                for name, field in NUMBER_FIELDS.items()
            ),
        )
        .where("obs_minute IS NOT NULL")
    )


def render(logs: DataFrame) -> DataFrame:
    """Serialize each non-empty log's `entries` to a JSON `body`, preserving null fields."""

    def to_struct(entry: Column) -> Column:
        return F.struct(
            format_time(entry.obs_minute, MINUTE_FORMAT).alias(TIME_FIELD),
            *(entry[name].alias(field) for name, field in NUMBER_FIELDS.items()),
        )

    options = {"ignoreNullFields": "false", "pretty": "true"}
    body = F.to_json(F.transform("entries", to_struct), options)
    return logs.where("size(entries) > 0").select("device_id", body.alias("body"))
