"""Small query tests checked against hand-computed values or a reference model instead of SQL."""

import math
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest

from tests.helpers import (
    at,
    make_station_payload,
    frame,
    append_inputs,
    make_sensor_payload,
    collect_sorted,
)
from thermofleet.operators import forecast, hours
from thermofleet.plans import accuracy, calibration, history, model, service

HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def approx(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


@pytest.fixture
def scored(tmp_path) -> str:
    """Inputs with forecast errors of 1, 2 and 3 in March and exactly 1.5 mid-hour in February."""
    issued_at = at("08:30")
    return append_inputs(
        tmp_path,
        readings=[
            (1, "a", at("08:00"), 10.0),
            (2, "a", at("09:00"), 99.0),
            (3, "a", at("09:00"), 14.0),
            (4, "a", at("10:00"), 11.0),
            (5, "a", at("11:00"), math.nan),
            (6, "a", at("2025-03-06 08:00"), 16.0),
            (7, "a", at("2025-02-28 23:30"), 0.0),
        ],
        forecast_archive=[
            *[("a", issued_at, at("09:00"), 1, 0.0, 15.0)] * 2,
            ("a", issued_at, at("10:00"), 2, 0.0, 9.0),
            ("a", issued_at, at("11:00"), 3, 0.0, 50.0),
            ("a", issued_at, at("2025-03-06 08:00"), 48, 0.0, 19.0),
            ("a", at("2025-02-28 18:00"), at("2025-02-28 23:30"), 5, 0.0, -1.5),
        ],
    )


def test_monthly_accuracy(spark, scored):
    assert collect_sorted(accuracy.monthly_accuracy(spark, scored)) == [
        ("a", "2025-02", 1, 1.5, False, None),
        ("a", "2025-03", 3, 2.0, False, 3.0),
    ]


def test_skill_vs_persistence_uses_last_reading_at_issue_time(spark, scored):
    assert collect_sorted(accuracy.skill_vs_persistence(spark, scored)) == [
        (1, 1, 1.0, 4.0, 0.75),
        (2, 1, 2.0, 1.0, -1.0),
        (48, 1, 3.0, 6.0, 0.5),
    ]


def test_late_readings(spark, tmp_path):
    arrivals = [
        (1, "a", at("09:00"), 1.0),
        *[(2, "a", at("09:10"), None)] * 2,
        (3, "a", at("09:04:59.5"), 3.0),  # late
        (4, "a", at("09:00"), 4.0),  # corrected
        (5, "a", at("09:00"), 4.0),  # corrected, as it still differs from the first
        (6, "a", at("09:10"), math.nan),  # resent
        (7, "a", None, 7.0),
    ]
    result = history.late_readings(spark, append_inputs(tmp_path, readings=arrivals))
    assert collect_sorted(result) == [("a", 1, 2, 1, 1, 2, 300.5)]


def test_linear_calibration(spark, tmp_path):
    # The fit to (0, 1), (1, 4) and (2, 5) is 2x + 4/3; the last reading is outside the match window.
    sensor_temps = {"07:00": 0.0, "08:05": 1.0, "09:00": 2.0, "10:06": 50.0}
    ref_temps = {"07:00": 1.0, "08:00": 4.0, "09:00": 5.0, "10:00": 6.0}
    input_dir = append_inputs(
        tmp_path,
        sites=[("a", None, None, "s")],
        readings=[
            (n, "a", at(time), sensor_temps[time])
            for n, time in enumerate(sensor_temps)
        ],
        observations=[
            (n, "s", at(time), ref_temps[time]) for n, time in enumerate(ref_temps)
        ],
    )
    expected = ("a", 3, 2, 4 / 3, math.sqrt(2) / 3, -7 / 3, math.sqrt(8) / 3)
    assert collect_sorted(calibration.linear_calibration(spark, input_dir)) == approx(
        expected
    )


def test_cross_validation_predicts_held_out_day_from_other_day(spark, tmp_path):
    daily_temps = {at("2025-03-01 00:00"): 10.0, at("2025-03-02 00:00"): 13.0}
    rows = [
        (day.day * 24 + n, "a", day + n * HOUR, daily_temps[day])
        for day in daily_temps
        for n in range(6)
    ]
    result = model.knn_cross_validation(spark, append_inputs(tmp_path, readings=rows))
    assert collect_sorted(result, "mean_error", "mae", "n_hours") == approx(
        (-3, 3, 6), (3, 3, 6)
    )


def test_backtest_does_not_leak_data_after_origin(spark, tmp_path):
    # Training on 20 degrees with a bias of 2 gives forecasts of 19.5 and 19; the actuals are 25.
    rows = [
        (n, "a", at("00:00") + n * HOUR, 20.0 if n < 10 else 25.0) for n in range(12)
    ]
    observations = [(1, "s", at("09:00"), 18.0), (2, "s", at("10:00"), 0.0)]
    input_dir = append_inputs(
        tmp_path,
        sites=[("a", None, None, "s")],
        readings=rows,
        observations=observations,
    )
    result = model.forecast_backtest(spark, input_dir, [at("09:22")])
    assert collect_sorted(
        result, "bias", "n_pairs", "mae_knn", "mae_corrected"
    ) == approx((2, 2, 5, 5.75))


def plain_forecast(
    readings: dict[datetime, float], errors: list[float], as_of: datetime
) -> list:
    """Compute the corrected 48-hour forecast from hourly readings using brute-force k-NN."""

    def encode_times(times: list[datetime]) -> np.ndarray:
        angles = (
            2
            * np.pi
            * np.array([(t.hour / 24, t.timetuple().tm_yday / 365) for t in times])
        )
        return np.hstack([np.sin(angles), np.cos(angles)])

    times = sorted(readings, reverse=True)
    train_features = encode_times(times)
    temps = np.array([readings[time] for time in times])
    predicted = []
    for target in encode_times(
        [as_of.replace(minute=0) + lead * HOUR for lead in range(1, 49)]
    ):
        sq_distances = np.square(
            (train_features - target) / train_features.std(axis=0)
        ).sum(axis=1)
        nearest = np.argsort(sq_distances.round(9), kind="stable")[:5]
        predicted.append(
            np.average(temps[nearest], weights=sq_distances[nearest] ** -0.5)
        )
    bias = errors[-15:][0]
    for error in errors[-15:][1:]:
        bias = 0.2 * error + 0.8 * bias
    debiased = np.array(predicted) - np.round(bias, 2)
    blend_weights = np.maximum(0, 4 - np.arange(1, 49)) / 4
    return list(debiased + (temps[0] - debiased[0]) * blend_weights)


def test_replay_matches_sequential_reference_model(spark, tmp_path):
    # The day-of-year sine peaks around 1 April, so its scale changes quickly.
    rng, start = Random(1), at("2025-03-20 00:00")
    readings = {start + n * HOUR: rng.randint(0, 30) * 1.0 for n in range(240) if n % 7}
    tables = {
        "readings": [(n, "a", *reading) for n, reading in enumerate(readings.items())]
    }
    sensor_payloads = []
    station_payloads = []
    errors = []
    expected = []
    for cycle in range(40):
        now = start + (240 + 5 * cycle) * HOUR
        temp = rng.randint(0, 30) * 1.0
        readings[now] = temp
        errors.append(rng.randint(-300, 300) / 100)
        sensor_payloads.append(
            make_sensor_payload(cycle, "a", str(now), {str(now): temp})
        )
        station_payloads.append(
            make_station_payload(cycle, "s", str(now), temp - errors[-1])
        )
        expected += plain_forecast(readings, errors, now)
    tables |= {"sensor_payloads": sensor_payloads, "station_payloads": station_payloads}
    result = service.service_replay(
        spark, append_inputs(tmp_path, sites=[("a", None, None, "s")], **tables)
    )
    temps = [
        row[-1]
        for row in collect_sorted(result, "payload_id", "lead_hours", "corrected_temp")
    ]
    assert temps == pytest.approx(expected, abs=0.0051)


def test_replay_candidate_count_scales_linearly_with_days(spark):
    def count_candidates(days: int) -> int:
        times = [at("2025-01-10 00:00") + n * HOUR for n in range(24 * days)]
        readings_df = frame(
            spark, "readings", [(n, "a", ts, 1.0) for n, ts in enumerate(times)]
        )
        fits_df = readings_df.selectExpr(
            "device_id", "seq AS fit", "ts AS cutoff", "ts AS issued_at"
        )
        return forecast.find_candidate_days(
            fits_df, ["fit"], hours.summarise(readings_df), readings_df
        ).count()

    assert count_candidates(80) < 2.2 * count_candidates(40) < 2.2 * 40 * 24 * 3 * 8
