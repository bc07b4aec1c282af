"""Parse the CSV stores of standalone installations, and export the central store as CSV.

Headers vary by installation, but Spark's CSV reader applies one schema to all files. Each file
is therefore read whole, as a row of `device_id` and `body`, and parsed with column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.expressions import ColumnOrName, evaluate_once
from thermofleet.functions.numbers import parse_number
from thermofleet.functions.times import parse_time
from thermofleet.operators import shards
from thermofleet.session import spread
from thermofleet.sources.device_files import export_csv
from thermofleet.sources.sensor_feed import MEASURE_FIELDS, TIME_FIELD

# A quoted field may contain commas and doubled quotes. It may also span lines if it is properly
# closed before any line with a timestamp. Otherwise it counts as truncated and ends at the newline.
_QUOTED_CONTENT = r'[^"\r\n]++|""'
_UNDATED_LINE = r'[\r\n](?![^"\r\n]*?\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d)'
_CLOSED_QUOTED_FIELD = rf'"(?:{_QUOTED_CONTENT}|{_UNDATED_LINE})*+"(?![^,\r\n])'
_FIELD_PATTERN = rf'(?:{_CLOSED_QUOTED_FIELD}|"(?:{_QUOTED_CONTENT})*+"?)?+[^,\r\n]*+'
_CSV_LINE_PATTERN = rf"(?=[^\r\n\uFEFF]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse lines with a valid timestamp into `seq` (file order), `ts`, `cells` and `header`."""
    return (
        spread(files, "device_id")
        .select(
            "device_id",
            "body",
            evaluate_once(
                _split_cells(F.regexp_extract("body", _CSV_LINE_PATTERN, 0))
            ).alias("header"),
        )
        .select(
            "device_id",
            "header",
            F.posexplode(
                F.regexp_extract_all("body", F.lit(_CSV_LINE_PATTERN), 0)
            ).alias("seq", "line"),
        )
        .where("seq > 0")
        .select(
            "device_id",
            "header",
            "seq",
            evaluate_once(_split_cells("line")).alias("cells"),
        )
        .withColumn("ts", evaluate_once(parse_time(_get_cell(TIME_FIELD))))
        .where("ts IS NOT NULL")
    )


def scan(files: DataFrame) -> DataFrame:
    """Parse all CSV stores into typed readings, with `seq` increasing in each file's line order."""
    measures = [
        parse_number(_get_cell(field)).alias(name)
        for name, field in MEASURE_FIELDS.items()
    ]
    return parse_lines(files).select("device_id", "seq", "ts", *measures)


def format_line(cells: ColumnOrName) -> Column:
    """Format `cells` as a CSV line, quoting where needed and writing nulls as empty cells."""

    def quote(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(r'[",\r\n]'), quoted).otherwise(cell)

    return F.array_join(F.transform(cells, quote), ",", "")


def export_readings(
    readings: DataFrame, path: str, sensors: DataFrame | None = None
) -> DataFrame:
    """Write each sensor's clean readings as time-ordered CSV with a header, and read them back."""
    numeric_schema = ", ".join(f"{field} double" for field in MEASURE_FIELDS.values())
    export_df = readings.selectExpr(
        "device_id",
        f"ts AS {TIME_FIELD}",
        *(f"{name} AS {field}" for name, field in MEASURE_FIELDS.items()),
    )
    # Timestamps cast to string include fractional seconds only if nonzero, and still sort by time.
    schema = f"{TIME_FIELD} string, {numeric_schema}"
    tasks = shards.get_shard_count(readings)
    written_df = export_csv(
        export_df, path, schema, TIME_FIELD, sensors=sensors, tasks=tasks
    )
    written_df = written_df.toDF("device_id", "ts", *MEASURE_FIELDS)
    return written_df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def _split_cells(line: ColumnOrName) -> Column:
    def unquote(cell: Column) -> Column:
        unquoted = F.regexp_replace(F.substr(cell, F.lit(2)), '"("?)', "$1")
        return F.when(cell.startswith('"'), unquoted).otherwise(cell)

    cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.transform(cells, unquote)


def _get_cell(name: str) -> Column:
    return F.get("cells", F.array_position("header", name).cast("int") - 1)
