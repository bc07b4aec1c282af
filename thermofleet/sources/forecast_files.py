"""Read and write the published forecast formats: one CSV file or JSON document per sensor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet.functions.features import time_features
from thermofleet.functions.times import SECOND_FORMAT, clock_hours_between, format_time
from thermofleet.sources.device_files import (
    CSV_OPTIONS,
    DeviceFileStore,
    export_csv,
    get_parent_folder,
)

# Forecast record fields in output order: (internal column name, published name, data type).
RECORD_FIELDS = (
    ("target_ts", "DateTime", "timestamp_ntz"),
    ("hour", "hour", "int"),
    ("doy", "doy", "int"),
    ("hour_sin", "hour_sin", "double"),
    ("hour_cos", "hour_cos", "double"),
    ("doy_sin", "doy_sin", "double"),
    ("doy_cos", "doy_cos", "double"),
    ("knn_temp", "Temp_KNN", "double"),
    ("corrected_temp", "Corrected_Temp", "double"),
)
# Archived records also include the snapshot timestamp.
SNAPSHOT_FIELD = "Snapshot_Taken_At"

_SCHEMA = ", ".join(f"{field} {data_type}" for _, field, data_type in RECORD_FIELDS)
_SNAPSHOT_SCHEMA = f"{_SCHEMA}, {SNAPSHOT_FIELD} string"


def serialize_csv(forecasts: DataFrame) -> DataFrame:
    """Build each sensor's CSV `body`. Expects one forecast per sensor, with no NaN values."""
    fields = [field for _, field, _ in RECORD_FIELDS]
    line = F.to_csv(F.struct(*fields), CSV_OPTIONS).alias("line")
    lines = F.sort_array(F.collect_list(F.struct("DateTime", line))).line
    body = F.concat_ws("\n", F.lit(",".join(fields)), lines)
    return _to_file_records(forecasts).groupBy("device_id").agg(body.alias("body"))


def parse_csv(file_store: DeviceFileStore) -> DataFrame:
    """Parse each sensor's CSV file into one row per forecast record."""
    return file_store.read_csv(_SCHEMA).toDF(
        "device_id", *(name for name, _, _ in RECORD_FIELDS)
    )


def write_snapshots(archive: DataFrame, path: str) -> DataFrame:
    """Write each sensor's snapshots as CSV, oldest first, and read them back as archive rows."""
    records = _to_file_records(
        archive, f"CAST(issued_at AS string) AS {SNAPSHOT_FIELD}"
    )
    return _to_archive_rows(
        export_csv(records, path, _SNAPSHOT_SCHEMA, SNAPSHOT_FIELD, "DateTime")
    )


def gather_snapshots(spark: SparkSession, pattern: str) -> DataFrame:
    """Read snapshots copied from installations as archive rows. Folder names are device ids."""
    records = spark.read.csv(pattern, _SNAPSHOT_SCHEMA, header=True)
    return _to_archive_rows(records.withColumn("device_id", get_parent_folder()))


def serialize_json(forecasts: DataFrame) -> DataFrame:
    """Build each sensor's JSON `body`. Expects one forecast per sensor, with no NaN values."""
    record = F.struct(*(field for _, field, _ in RECORD_FIELDS))
    document = F.struct(
        F.lit("success").alias("status"),
        F.count("*").alias("count"),
        F.sort_array(F.collect_list(record)).alias("forecast"),
    )
    return (
        _to_file_records(forecasts)
        .withColumn("DateTime", format_time("DateTime", SECOND_FORMAT))
        .groupBy("device_id")
        .agg(F.to_json(document, {"ignoreNullFields": "false"}).alias("body"))
    )


def parse_json(documents: DataFrame) -> DataFrame:
    """Parse documents into one row per record. Anything but strictly valid JSON fails the job."""
    record_schema = _SCHEMA.replace("timestamp_ntz", "string")
    document = F.from_json(
        "body",
        f"status string, count bigint, forecast array<struct<{record_schema}>>",
        {"mode": "FAILFAST", "allowNonNumericNumbers": "false"},
    )
    return (
        documents.select("device_id", F.inline(F.array(document)))
        .selectExpr(
            "device_id", "status", "count AS record_count", "posexplode(forecast)"
        )
        .selectExpr(
            "device_id",
            "pos",
            "status",
            "record_count",
            "col.DateTime AS date_time",
            *(f"col.{field} AS {name}" for name, field, _ in RECORD_FIELDS[1:]),
        )
    )


def _to_file_records(forecasts: DataFrame, *extra_exprs: str) -> DataFrame:
    return forecasts.withColumns(time_features("target_ts")).selectExpr(
        "device_id",
        *(f"{name} AS {field}" for name, field, _ in RECORD_FIELDS),
        *extra_exprs,
    )


def _to_archive_rows(records: DataFrame) -> DataFrame:
    return (
        records.withColumnsRenamed({field: name for name, field, _ in RECORD_FIELDS})
        .withColumn("issued_at", F.col(SNAPSHOT_FIELD).try_cast("timestamp_ntz"))
        .withColumn("lead_hours", clock_hours_between("issued_at", "target_ts"))
        .where("lead_hours IS NOT NULL")
        .select(
            "device_id",
            "issued_at",
            "target_ts",
            "lead_hours",
            "knn_temp",
            "corrected_temp",
        )
    )
