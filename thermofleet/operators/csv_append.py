"""Append fetched items to each installation's CSV store, preserving its existing columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.numbers import parse_number
from thermofleet.operators.ordering import top_n_per_key
from thermofleet.sources import csv_stores, sensor_feed
from thermofleet.sources.sensor_feed import TIME_FIELD


def filter_items_after_watermark(files: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return items newer than their installation's latest stored timestamp, with all fields.

    `header` is the store's existing header, or null if the store has no rows yet.
    """
    watermarks = (
        csv_stores.parse_lines(files)
        .groupBy("device_id")
        .agg(F.max("ts").alias("mark"), F.first("header").alias("header"))
    )
    installations = files.select("device_id").join(watermarks, "device_id", "left")
    parsed = sensor_feed.parse(
        payloads.join(files, "device_id", "left_semi"), sensor_feed.ALL_FIELDS
    )
    return (
        sensor_feed.explode_items(parsed.join(installations, "device_id", "left"))
        .where("ts IS NOT NULL AND (mark IS NULL OR ts > mark)")
        .select("device_id", "header", "payload_id", "pos", "ts", "item")
    )


def align_to_header(items: DataFrame) -> DataFrame:
    """Keep the last item sent per device and timestamp, and build its `cells` in header order.

    On a store's initial load, the header is inferred from all fields in order of first appearance.
    """
    inferred_headers = (
        items.where("header IS NULL")
        .selectExpr(
            "device_id",
            "payload_id",
            "pos",
            "posexplode(map_keys(item)) AS (place, name)",
        )
        .groupBy("device_id", "name")
        .agg(F.expr("min(struct(payload_id, pos, place)) AS seen"))
        .groupBy("device_id")
        .agg(
            F.expr("sort_array(collect_list(struct(seen, name))).name AS first_header")
        )
    )
    cell_expr = f"IF(name = '{TIME_FIELD}', CAST(ts AS string), item[name])"
    return (
        top_n_per_key(items, ["device_id", "ts"], [F.desc("payload_id"), F.desc("pos")])
        .join(inferred_headers, "device_id", "left")
        .withColumn("header", F.coalesce("header", "first_header"))
        .selectExpr(
            "device_id",
            "header",
            "ts",
            f"transform(header, name -> {cell_expr}) AS cells",
        )
    )


def render_updated_stores(files: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Render the CSV `body` of each updated store: the header, then rows deduplicated by `ts`."""
    updated_stores = new_rows.select("device_id", "header").distinct()
    existing_rows = csv_stores.parse_lines(files).join(
        updated_stores, "device_id", "left_semi"
    )
    deduplicated_rows = top_n_per_key(
        existing_rows, ["device_id", "ts"], [F.desc("seq")]
    ).withColumn(
        "cells", F.expr("transform(header, (name, place) -> get(cells, place))")
    )
    return (
        updated_stores.withColumn("cells", F.col("header"))
        .unionByName(deduplicated_rows, allowMissingColumns=True)
        .unionByName(new_rows, allowMissingColumns=True)
        .select("device_id", "ts", csv_stores.format_line("cells").alias("line"))
        .groupBy("device_id")
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(ts, line))).line, '\n') AS body"
            )
        )
    )


def values(new_rows: DataFrame) -> DataFrame:
    """Unpivot appended rows to long format, with a numeric `value` per non-timestamp column."""
    return (
        new_rows.selectExpr(
            "*", f"explode(array_except(header, array('{TIME_FIELD}'))) AS column_name"
        )
        .withColumn(
            "cell",
            F.expr("element_at(cells, int(array_position(header, column_name)))"),
        )
        .select("device_id", "ts", "column_name", parse_number("cell").alias("value"))
    )
