"""Test that approximate and sampled results stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted, run_sql
from thermofleet import Inputs
from thermofleet.operators import accuracy, archive, quality
from thermofleet.plans import accuracy as accuracy_plans
from thermofleet.plans import history, snapshots
from thermofleet.plans.accuracy_sql import FORECAST_VS_ACTUAL
from thermofleet.plans.shared_sql import build_query


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(row, sorted_values, quantiles):
    """Assert that each approximate quantile has a rank error of at most 1%."""
    count = len(sorted_values)
    for column, quantile in quantiles.items():
        min_rank = max(1, math.floor((quantile - 0.01) * count))
        max_rank = min(count, math.ceil((quantile + 0.01) * count) + 1)
        assert sorted_values[min_rank - 1] <= row[column] <= sorted_values[max_rank - 1]


def test_daily_quantiles(spark, folder):
    sql = """SELECT device_id, ts::DATE AS day, list(temp ORDER BY temp) AS temps
             FROM clean WHERE temp IS NOT NULL GROUP BY ALL"""
    days = run_sql(build_query(sql), folder).to_pylist()
    exact = {(day["device_id"], day["day"]): day["temps"] for day in days}
    for row in history.daily_temp_quantiles_approx(spark, folder).collect():
        temps = exact.pop((row.device_id, row.reading_date))
        assert (row.n_temps, row.min_temp, row.max_temp) == (
            len(temps),
            temps[0],
            temps[-1],
        )
        assert_quantiles(row, temps, {"p05": 0.05, "p50": 0.5, "p95": 0.95})
    assert not exact


def test_error_quantiles(spark, folder):
    sql = f"SELECT lead_hours, list(abs(error)) AS errors FROM ({FORECAST_VS_ACTUAL}) GROUP BY ALL"
    exact = dict(zip(*run_sql(sql, folder).to_pydict().values()))
    for row in accuracy_plans.error_quantiles_approx(spark, folder).collect():
        errors = sorted(exact.pop(row.lead_hours))
        assert (row.n_pairs, row.max_error) == (len(errors), errors[-1])
        assert_quantiles(row, errors, {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    assert not exact


def test_active_sensors(spark, folder):
    sql = """WITH active AS (SELECT DISTINCT device_id, ts::DATE AS day FROM readings
                             WHERE isfinite(temp))
             SELECT a.day, count(DISTINCT a.device_id) AS today,
                    count(DISTINCT b.device_id) AS lately
             FROM active a JOIN active b ON a.day - b.day BETWEEN 0 AND 14 GROUP BY 1 ORDER BY 1"""
    days, daily_counts, rolling_counts = run_sql(sql, folder).to_pydict().values()
    actual = list(zip(*collect_sorted(history.active_sensors_approx(spark, folder))))
    assert list(actual[0]) == days
    assert actual[1] == pytest.approx(daily_counts, rel=0.05, abs=1)
    assert actual[2] == pytest.approx(rolling_counts, rel=0.05, abs=1)


def test_active_sensors_in_large_fleet(spark):
    readings_df = spark.range(300_000).selectExpr(
        "string(id) AS device_id",
        "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(int(id % 3)) AS ts",
        "20D AS temp",
    )
    _, daily_counts, rolling_counts = zip(
        *collect_sorted(quality.estimate_active_sensors(readings_df))
    )
    assert daily_counts == pytest.approx([100_000] * 3, rel=0.05)
    assert rolling_counts == pytest.approx([100_000, 200_000, 300_000], rel=0.05)


def test_sampling_selects_whole_snapshots_independently_of_other_rows(spark, folder):
    archive_df = Inputs.in_folder(spark, folder)["forecast_archive"]
    all_rows = collect_sorted(archive.deduplicate_snapshots(archive_df))
    sampled_rows = collect_sorted(snapshots.snapshot_sample(spark, folder))
    sampled_keys = {row[:2] for row in sampled_rows}
    num_snapshots = len({row[:2] for row in all_rows})
    assert (
        abs(len(sampled_keys) - 0.2 * num_snapshots) <= 2 * math.sqrt(num_snapshots) + 1
    )
    assert sampled_rows == [row for row in all_rows if row[:2] in sampled_keys]
    sensor = sampled_rows[0][0]
    sensor_sample_df = archive.sample(
        archive_df.where(F.col("device_id") == sensor).repartition(3)
    )
    assert collect_sorted(sensor_sample_df) == [
        row for row in sampled_rows if row[0] == sensor
    ]


def test_small_archive_is_scored_without_sampling(spark, folder):
    sql = f"""SELECT strftime(target_ts, '%Y-%m'), count(*), avg(abs(error))
              FROM ({FORECAST_VS_ACTUAL}) GROUP BY 1 ORDER BY 1"""
    exact = zip(*run_sql(sql, folder).to_pydict().values())
    actual = collect_sorted(
        accuracy_plans.sampled_accuracy(spark, folder), "month", "n_pairs", "mae"
    )
    assert actual == [pytest.approx(month) for month in exact]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_sampled_mae_is_within_ten_percent_of_exact(spark, sample_root, scale):
    folder = str(sample_root / scale)
    sql = f"""SELECT strftime(target_ts, '%Y-%m'), avg(abs(error))
              FROM ({FORECAST_VS_ACTUAL}) GROUP BY 1 ORDER BY 1"""
    exact = zip(*run_sql(sql, folder).to_pydict().values())
    actual = collect_sorted(
        accuracy_plans.sampled_accuracy(spark, folder), "month", "mae"
    )
    assert dict(actual) == pytest.approx(dict(exact), rel=0.1)


def test_large_archive_is_sampled_unless_estimate_is_unreliable(spark):
    # January has low variance, February has rare outliers, and March has readings for one sensor.
    snapshots_df = spark.range(18_000).selectExpr(
        "string(id div 3) AS device_id",
        "make_timestamp_ntz(2025, int(id % 3) + 1, 10, 0, 0, 0) AS issued_at",
        "issued_at + INTERVAL 1 HOUR AS target_ts",
        "1 AS lead_hours",
        "0D AS knn_temp",
        "IF(id % 300 = 1, 150D, 1 + id % 7 / 10) AS corrected_temp",
    )
    readings_df = snapshots_df.where(
        "month(target_ts) < 3 OR device_id = '5'"
    ).selectExpr("device_id", "target_ts AS ts", "0D AS temp")
    exact = (
        accuracy.estimate_monthly_error(snapshots_df, readings_df, chance=1)
        .orderBy("month")
        .collect()
    )
    estimate_df = accuracy.estimate_monthly_error(snapshots_df, readings_df)
    estimate_with_duplicates_df = accuracy.estimate_monthly_error(
        snapshots_df.union(snapshots_df), readings_df
    )
    assert collect_sorted(estimate_with_duplicates_df) == [
        pytest.approx(month) for month in collect_sorted(estimate_df)
    ]
    january, february, march = estimate_df.orderBy("month").collect()
    assert january.n_snapshots < exact[0].n_snapshots / 4
    assert january.mae == pytest.approx(exact[0].mae, rel=0.05)
    assert (february.n_snapshots, february.mae) == pytest.approx((6000, exact[1].mae))
    assert march == exact[2]
