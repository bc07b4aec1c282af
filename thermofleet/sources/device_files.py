"""Per-sensor text file output.

Device ids can have any length and contain any characters, so a sensor's *file name* is the
lower-case hex SHA-256 of its UTF-8 id. A Parquet `index` table next to the files maps names to ids.
"""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermofleet.functions.times import SECOND_FORMAT
from thermofleet.session import materialize_lookup, task_count
from thermofleet.sources import storage
from thermofleet.sources.storage import Table

# CSV with a header row; nulls are written as empty fields.
CSV_OPTIONS = {"header": "true", "timestampNTZFormat": SECOND_FORMAT}


class DeviceFileStore:
    """One current file per sensor, always at `<path>/<first digit of name>/<name>.<extension>`."""

    def __init__(self, spark: SparkSession, path: str, extension: str) -> None:
        self.spark = spark
        self.path = path
        self.extension = extension
        schema = "device_id string, name string, digest string"
        self.index = Table(
            spark, f"{path}/index", schema, key=["device_id"], max_changes=12
        )

    def write(self, files: DataFrame) -> None:
        """Write each sensor's `body` to its file, skipping files whose content is unchanged.

        Executors replace each file atomically, so readers see either the old or the new version.
        """
        files = files.select(
            "device_id",
            "body",
            file_name().alias("name"),
            F.sha2("body", 256).alias("digest"),
        )
        join_keys = ["device_id", "digest"]
        existing = self.index.read().selectExpr(*join_keys, "TRUE AS known")
        # Avoid an anti-join: Spark would push it below this repartition and shuffle bodies twice.
        repartitioned = files.repartition(task_count(self.spark), *join_keys)
        changed = repartitioned.join(existing, join_keys, "left").where("known IS NULL")
        writer = _make_file_writer(
            storage.get_qualified_uri(self.spark, self.path), self.extension
        )
        self.index.add_if_any(changed.mapInArrow(writer, self.index.schema))

    def read(self) -> DataFrame:
        """Read each sensor's file into a `body` column."""
        return self._read(
            self.spark.read.format("text").option("wholetext", True), "body string"
        )

    def read_csv(self, schema: str) -> DataFrame:
        """Read each sensor's file as CSV records."""
        return self._read(self.spark.read.format("csv").options(**CSV_OPTIONS), schema)

    def _read(self, reader: DataFrameReader, schema: str) -> DataFrame:
        if not self.index.writes():
            return storage.create_empty_df(self.spark, f"device_id string, {schema}")
        df = reader.schema(schema).load(f"{self.path}/[0-9a-f]")
        named_df = df.withColumn(
            "name", F.substring_index("_metadata.file_name", ".", 1)
        )
        return named_df.join(self.index.read(), "name").select("device_id", *df.columns)


def file_name() -> Column:
    """Return the sensor's file name, the SHA-256 hash of `device_id`."""
    return F.sha2("device_id", 256)


def export_csv(
    df: DataFrame,
    path: str,
    schema: str,
    *sort_cols: str,
    sensors: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Write full histories as a new versioned export sorted by `sort_cols`, and read it back.

    Each sensor has a `name=<file name>` partition; a large one is split into consecutive files.
    Columns are cast to `schema` after the shuffle. Pass the `sensors` present in `df` to avoid
    recomputing `df` to build the index.
    """
    spark = df.sparkSession
    layout = {"format": "csv", "options": CSV_OPTIONS, "partition_by": ["name"]}
    export_table = Table(spark, path, f"{schema}, name string", **layout)
    sensors = (df if sensors is None else sensors).select("device_id").distinct()
    index = Table(spark, f"{path}/index", "device_id string, name string")
    index = index.replace(sensors.withColumn("name", file_name()))
    partitioned_df = df.repartitionByRange(
        tasks or task_count(spark), "device_id", *sort_cols
    )
    cast_cols = (
        F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)
    )
    named_df = partitioned_df.select(*cast_cols, file_name().alias("name"))
    written_df = export_table.replace(named_df.sortWithinPartitions("name", *sort_cols))
    return materialize_lookup(index).join(written_df, "name").drop("name")


def gather(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files copied from installations as `device_id` (the parent folder name) and `body`."""
    files = spark.read.text(pattern, wholetext=True)
    return files.select(
        get_parent_folder().alias("device_id"), F.col("value").alias("body")
    )


def get_parent_folder() -> Column:
    """Return the parent folder name of the row's source file."""
    name = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _make_file_writer(uri: str, extension: str) -> Callable:
    """Build a `mapInArrow` file writer, since Spark's built-in writers cannot set file names."""

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                folder = f"{root}/{name[0]}"
                tmp_path = f"{folder}/.{uuid.uuid4().hex}"
                file_system.create_dir(folder)
                with file_system.open_output_stream(tmp_path) as stream:
                    stream.write(body.as_buffer())
                    stream.write(b"\n")
                file_system.move(tmp_path, f"{folder}/{name}.{extension}")
            yield batch.select(["device_id", "name", "digest"])

    return write_files
