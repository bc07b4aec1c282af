"""Test that full-history queries stay within a budget of shuffle bytes per reading."""

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from tests.helpers import at, make_station_payload, append_inputs, make_sensor_payload
from thermofleet.plans import catalogue

SENSORS = "abcd"
N_READINGS = 50_000

BYTES_PER_READING = {
    "knn_cross_validation": 12,
    "forecast_backtest": 20,
    "readings_csv_export": 45,
    "service_accuracy_review": 20,
    "stream_live_tables_forecast": 20,
    "stream_forecast": 20,
    "bias_backfill": 20,
    "stream_cycle_journal": 20,
    "service_replay": 20,
    "refresh_cycle": 20,
    "deployment_session": 20,
    "current_files_refresh": 20,
    "late_readings": 30,
    "force_refresh": 20,
    "nearest_time_join": 20,
    "readings_write": 45,
    "bias_drift_daily": 20,
    "stream_error_matching": 20,
    "bias_fifteen_days": 20,
    "daily_temp_quantiles_approx": 15,
}


@pytest.fixture(scope="module")
def fast_fleet(tmp_path_factory) -> str:
    """Generate three days of synthetic sensor readings at 20-second intervals."""
    rng, start = Random(0), at("2025-03-01 11:00")
    readings = [
        (
            n,
            SENSORS[n % 4],
            start + timedelta(seconds=n // 4 * 20),
            round(rng.gauss(25, 3), 2),
            float(rng.randrange(30, 90)),
            round(rng.gauss(1000, 3), 1),
        )
        for n in range(N_READINGS)
    ]
    return append_inputs(
        tmp_path_factory.mktemp("fast"),
        readings=readings,
        sites=[(sensor, 30.0, 76.0, "s") for sensor in SENSORS],
        observations=[(n, "s", start + timedelta(hours=n), 24.0) for n in range(70)],
        sensor_payloads=[make_sensor_payload(1, "a", "10:05", {"10:00": 26.0})],
        station_payloads=[make_station_payload(1, "s", "10:00", 25.0)],
        forecast_archive=[("a", at("06:22"), at("07:00"), 1, 25.0, 25.0)],
    )


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_block_manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            # Spark may delete the shuffle files of a completed stage at any time.
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


@pytest.mark.parametrize("name", BYTES_PER_READING)
def test_shuffle_bytes_per_reading_stay_within_budget(spark, fast_fleet, name):
    baseline_sizes, observed_sizes = get_shuffle_file_sizes(spark), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: catalogue()[name](spark, fast_fleet).toArrow())
        while wait([future], timeout=0.2).not_done:
            observed_sizes |= get_shuffle_file_sizes(spark)
    observed_sizes |= get_shuffle_file_sizes(spark)
    assert future.result().num_rows > 0
    shuffle_bytes = sum(
        size for file, size in observed_sizes.items() if file not in baseline_sizes
    )
    assert 1 < shuffle_bytes / N_READINGS < BYTES_PER_READING[name]
