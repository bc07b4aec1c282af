"""Tests that streams match the batch result after incremental input and a mid-batch failure."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    assert_tables_equal,
    make_deployment,
    append_inputs,
    run_sql,
    fail_before_write,
)
from thermofleet.jobs.maintenance import compact_tables
from thermofleet.plans import accuracy_sql, calibration_sql, feeds_sql, history_sql
from thermofleet.streaming import calibration, readings, stations

# Cumulative fraction of a table's rows available after each input batch.
STEADY = (0.4, 0.8, 1.0)
LATE = (0.1, 0.95, 1.0)


def run_incremental_stream(
    spark, base_dir, tables, run_stream, arrival_fractions, failing_table
):
    """Run a stream after each input batch, injecting a write failure and retrying on the second."""
    static_tables = {
        name: rows for name, rows in tables.items() if name not in arrival_fractions
    }
    deployment = make_deployment(spark, base_dir, **static_tables)
    for batch in range(3):
        for name, fractions in arrival_fractions.items():
            offsets = [
                int(fraction * len(tables[name])) for fraction in (0, *fractions)
            ]
            append_inputs(
                base_dir / "inputs",
                **{name: tables[name][offsets[batch] : offsets[batch + 1]]}
            )
        if batch == 1:
            with fail_before_write(failing_table):
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    run_stream(deployment)
        result = run_stream(deployment)
    return deployment, result


@pytest.mark.parametrize(
    ("follow", "streamed", "table", "sql"),
    [
        (
            readings.follow_latest_readings,
            {"readings": STEADY},
            "live_readings",
            history_sql.STREAM_LATEST_READING,
        ),
        (
            readings.follow_hourly_means,
            {"readings": STEADY},
            "live_hours",
            history_sql.STREAM_HOURLY_MEAN,
        ),
        (
            readings.follow_scores,
            {"readings": (0.7, 0.85, 1.0)},
            "live_scores",
            accuracy_sql.STREAM_FORECAST_SCORING,
        ),
        (
            stations.follow_station_feed,
            {"station_payloads": STEADY},
            "live_observations",
            feeds_sql.STREAM_STATION_FEED,
        ),
        (
            calibration.follow_bias,
            {"bias_log": STEADY},
            "live_bias",
            calibration_sql.STREAM_BIAS,
        ),
        (
            calibration.follow_errors,
            {"readings": (0.6, 0.7, 1.0), "observations": LATE},
            "live_errors",
            calibration_sql.STREAM_ERROR_MATCHING,
        ),
    ],
    ids=["latest", "hourly", "scores", "stations", "bias", "errors"],
)
def test_live_table_matches_batch_result(
    spark, tmp_path, awkward_tables, awkward, follow, streamed, table, sql
):
    _, result = run_incremental_stream(
        spark, tmp_path, awkward_tables, follow, streamed, table
    )
    assert_tables_equal(result, run_sql(sql, awkward))
