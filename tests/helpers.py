"""Helpers for building small test tables and comparing results against reference SQL."""

import hashlib
import itertools
import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from thermofleet import Deployment, Inputs
from thermofleet.deployment import FILE_FORMATS
from thermofleet.sources.inputs import SCHEMAS
from thermofleet.sources.storage import Table

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2025-03-04 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2025-03-04 {text}")


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table for an input table name or flat DDL schema, null-padding short rows."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def append_inputs(input_dir: Path, **tables: list[tuple]) -> str:
    """Append rows to each named input table as a new Parquet part file."""
    for name, rows in tables.items():
        table_dir = input_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_index = len(list(table_dir.iterdir()))
        pq.write_table(
            arrow_table(name, rows), table_dir / f"part-{part_index}.parquet"
        )
    return str(input_dir)


def make_deployment(spark, base_dir: Path, **tables: list[tuple]) -> Deployment:
    """Create a deployment with the given rows in `<base_dir>/inputs` and state in `<base_dir>/state`."""
    inputs = Inputs.in_folder(spark, append_inputs(base_dir / "inputs", **tables))
    return Deployment(inputs, str(base_dir / "state"))


class Stopped(Exception):
    """Raised to simulate an application crash."""


def fail_before_write(table_name: str, max_failures: float = math.inf):
    """Return a context manager that fails the first `max_failures` writes to a table before they start."""
    original_write = Table._write
    attempts = itertools.count()

    def write_or_fail(table: Table, *args):
        if table.path.endswith(f"/{table_name}") and next(attempts) < max_failures:
            raise Stopped(table_name)
        return original_write(table, *args)

    return patch.object(Table, "_write", write_or_fail)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_sensor_payload(
    sequence_number: int, device_id: str, fetched_at: str, temps: dict[str, float]
) -> tuple:
    """Build a sensor payload row from a mapping of timestamps to temperatures."""
    items = [
        {"TimeStamp": str(at(ts)), "CurrentTemperature": temp}
        for ts, temp in temps.items()
    ]
    return sequence_number, device_id, at(fetched_at), json.dumps({"items": items})


def make_station_payload(
    sequence_number: int, station_id: str, observed_at: str, temp: float
) -> tuple:
    """Build a station payload row with one observation, using its local time as the fetch time."""
    date, time = str(at(observed_at) - timedelta(hours=5, minutes=30)).split()
    record = {"ID": station_id, "DATE": date, "TIME": time, "CURR_TEMP": temp}
    return sequence_number, at(observed_at), json.dumps([record])


def sensor_file_path(base_dir: Path, kind: str, device_id: str) -> Path:
    """Derive a sensor's file path as a consumer would, using only the documented naming rule."""
    digest = hashlib.sha256(device_id.encode()).hexdigest()
    return base_dir / "state" / kind / digest[0] / f"{digest}.{FILE_FORMATS[kind]}"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the tables in a directory, treating missing input tables as empty."""
    with duckdb.connect() as connection:
        for name in {
            *SCHEMAS,
            *(path.stem for path in Path(input_dir).glob("*.parquet")),
        }:
            if (path := Path(input_dir) / f"{name}.parquet").exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
            else:
                connection.register(name, arrow_table(name, []))
        return pa.table(connection.sql(sql))


def assert_tables_equal(
    actual_df: DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=0, atol=tolerance, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair for pair in pairs if pair[0][field.name] != pair[1][field.name]
            )
            raise AssertionError(
                f"{field.name} differs: {mismatch[0]} instead of {mismatch[1]}"
            )
