"""Parse raw sensor service responses: JSON objects with an `items` array of readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.expressions import evaluate_once
from thermofleet.functions.numbers import is_blank, parse_number
from thermofleet.functions.times import parse_time
from thermofleet.session import spread
from thermofleet.sources.json_text import has_null, parse_document

# Field names of the sensor service, also used as headers in the CSV stores.
TIME_FIELD = "TimeStamp"
MEASURE_FIELDS = {
    "temp": "CurrentTemperature",
    "humidity": "Humidity",
    "pressure": "Pressure",
}

KNOWN_FIELDS = "struct<{}>".format(
    ", ".join(f"{name} string" for name in (TIME_FIELD, *MEASURE_FIELDS.values()))
)
ALL_FIELDS = "map<string, string>"


def parse(payloads: DataFrame, item_schema: str = KNOWN_FIELDS) -> DataFrame:
    """Parse each payload's `body` into `items`, recording any error in `fault`.

    `fault` is `failed` for a blank response and `malformed` for invalid JSON or a schema mismatch.
    """
    document = parse_document("body", f"struct<items array<{item_schema}>>")
    is_malformed = F.col("document").isNull() | has_null(F.col("document.items"))
    return (
        spread(payloads, "payload_id")
        .withColumn("failed", is_blank("body"))
        .withColumn("document", evaluate_once(document))
        .withColumn(
            "fault", F.when(F.col("failed"), "failed").when(is_malformed, "malformed")
        )
        .withColumn("items", F.expr("IF(fault IS NULL, document.items, NULL)"))
        .drop("body", "failed", "document")
    )


def explode_items(parsed: DataFrame) -> DataFrame:
    """Explode to one row per item, with `pos`, the raw `item`, `raw_time`, `ts` and the measures.

    A payload without items keeps one row with a null `pos` to preserve its `fault`.
    """
    item = F.col("item")
    return (
        parsed.select("*", F.posexplode_outer("items").alias("pos", "item"))
        .drop("items")
        .withColumn("raw_time", item[TIME_FIELD])
        .withColumn("ts", evaluate_once(parse_time("raw_time")))
        .withColumns(
            {name: parse_number(item[field]) for name, field in MEASURE_FIELDS.items()}
        )
    )


def scan(payloads: DataFrame) -> DataFrame:
    """Return the typed items of all valid payloads, flagging invalid timestamps as `rejected`."""
    return (
        explode_items(parse(payloads))
        .where("pos IS NOT NULL")
        .withColumn("rejected", F.isnull("ts"))
        .select(
            "payload_id",
            "pos",
            "device_id",
            "raw_time",
            "ts",
            "rejected",
            *MEASURE_FIELDS,
        )
    )


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Return each payload's status and item counts, aggregated within the row to avoid a shuffle."""
    items = F.coalesce("items", F.array())
    timestamps = F.transform(items, lambda item: parse_time(item[TIME_FIELD]))
    temps = F.transform(items, lambda item: parse_number(item[MEASURE_FIELDS["temp"]]))
    item_stats = F.struct(
        F.array_size(items).cast("bigint").alias("n_items"),
        F.array_compact(timestamps).alias("times"),
        F.array_size(F.array_compact(temps)).alias("n_temps"),
    )
    return (
        parse(payloads)
        .select("payload_id", "device_id", "fault", F.inline(F.array(item_stats)))
        .selectExpr(
            "payload_id",
            "device_id",
            """CASE WHEN fault IS NOT NULL THEN fault
                    WHEN n_items = 0 THEN 'empty'
                    WHEN size(times) < n_items THEN 'bad_time'
                    ELSE 'ok' END AS status""",
            "n_items",
            "n_items - size(times) AS n_bad_time",
            "n_items - n_temps AS n_missing_temp",
            "CAST(size(times) - size(array_distinct(times)) AS bigint) AS n_repeats",
            "array_max(times) AS newest_ts",
        )
    )
