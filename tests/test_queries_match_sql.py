"""Compare each deterministic query with its brute-force SQL on sample and edge-case data."""

import importlib

import pytest

from tests.helpers import assert_tables_equal, append_inputs, run_sql
from thermofleet.plans import catalogue
from thermofleet.sources.inputs import SCHEMAS

QUERIES = catalogue()
STATEMENTS = {
    name: getattr(
        importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
    )
    for name, query in QUERIES.items()
}
# The residual is the square root of a difference of variances, which halves its significant digits.
TOLERANCES = {"linear_calibration": 1e-6}


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name, sql in STATEMENTS.items() if sql])
def test_query_matches_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_sql(STATEMENTS[name], input_dir)
    assert expected.num_rows > 0
    assert_tables_equal(
        QUERIES[name](spark, input_dir), expected, TOLERANCES.get(name, 1e-9)
    )


@pytest.mark.parametrize(
    "name",
    [
        "bias_log_write",
        "forecast_json_export",
        "forecast_from_files",
        "csv_store_append",
    ],
)
def test_per_sensor_files_support_arbitrary_device_ids(
    spark, tmp_path, awkward_tables, name
):
    first_id, *other_ids = (site[0] for site in awkward_tables["sites"])
    id_map = {first_id: ""} | {
        device_id: f"{device_id}/तापमान".ljust(1000, "é") for device_id in other_ids
    }
    tables = dict(awkward_tables)
    for table in (table for table in tables if "device_id" in SCHEMAS[table]):
        id_index = SCHEMAS[table].split(", ").index("device_id string")
        tables[table] = [
            (*r[:id_index], id_map.get(r[id_index], r[id_index]), *r[id_index + 1 :])
            for r in tables[table]
        ]
    input_dir = append_inputs(tmp_path, **tables)
    assert_tables_equal(
        QUERIES[name](spark, input_dir), run_sql(STATEMENTS[name], input_dir)
    )


def test_only_approximate_and_sampled_queries_lack_reference_sql():
    assert {name for name, sql in STATEMENTS.items() if not sql} == {
        "active_sensors_approx",
        "daily_temp_quantiles_approx",
        "error_quantiles_approx",
        "sampled_accuracy",
        "snapshot_sample",
    }
