"""Test the forecast on a worked example, and the pruned k-NN search against brute force."""

from datetime import timedelta
from functools import cmp_to_key
from random import Random

import numpy as np
import pytest

from tests.helpers import at, make_deployment, frame, collect_sorted
from thermofleet import Settings
from thermofleet.jobs import forecasting
from thermofleet.operators import forecast, hours, neighbours, training

HOUR = timedelta(hours=1)


def test_worked_example(spark, tmp_path):
    start = at("2026-02-15 00:00")
    timestamps = [start + step * timedelta(minutes=5) for step in range(4433)]
    history = [
        (
            seq,
            "a",
            ts,
            30 - abs(ts.hour - 14) + 0.25 * (ts - start).days + ts.minute / 100,
        )
        for seq, ts in enumerate(timestamps)
    ]
    history += [(-1 - step, "too new", start + step * HOUR, 20.0) for step in range(4)]
    bias_log = [
        (n, "a", start + n * HOUR, error) for n, error in enumerate([-1.3, -1.0, -0.5])
    ]
    deployment = make_deployment(spark, tmp_path, readings=history, bias_log=bias_log)

    published_df = forecasting.forecast(deployment, at("2026-03-02 09:22"))

    assert collect_sorted(published_df.select("device_id", "bias").distinct()) == [
        ("a", -1.09)
    ]
    rows = collect_sorted(published_df, "target_ts", "knn_temp", "corrected_temp")
    targets, predicted, corrected = zip(*rows)
    assert (targets[0], targets[-1]) == (at("2026-03-02 10:00"), at("2026-03-04 09:00"))
    assert predicted[:3] == pytest.approx([29.527240, 30.836272, 31.836217], abs=1e-6)
    assert corrected[:5] == (29.37, 31.09, 32.51, 33.66, 34.26)
    assert sum(corrected) == pytest.approx(1365.34)


def test_live_reading_correction_decays_over_four_steps(spark):
    schema = "device_id string, target_ts timestamp_ntz, knn_temp double"
    rows = [
        (sensor, at("10:00") + n * HOUR, 20.0 + n) for sensor in "ab" for n in range(5)
    ]
    corrected_df = forecast.reapply_correction(
        frame(spark, schema, rows),
        frame(spark, "device_id string, bias double", [("b", 1.0)]),
        frame(spark, "device_id string, temp double", [("a", 24.0), ("b", None)]),
    )
    temps = [
        row[-1]
        for row in collect_sorted(corrected_df, "device_id", "step", "corrected_temp")
    ]
    assert temps == [23, 23, 23, 23, 24, 19, 20, 21, 22, 23]


def brute_force_knn(training_hours, target, k):
    """Return the k training hours nearest to the target, breaking ties by most recent."""
    timestamps = [*training_hours, target]
    angles = (
        2
        * np.pi
        * np.array([[ts.hour / 24, ts.timetuple().tm_yday / 365] for ts in timestamps])
    )
    features = np.hstack([np.sin(angles), np.cos(angles)])
    stddevs = features[:-1].std(axis=0)
    scaled_diffs = (features[:-1] - features[-1]) / np.where(
        stddevs < 1e-12, 1, stddevs
    )
    squared_distances = dict(zip(training_hours, (scaled_diffs**2).sum(axis=1)))

    def compare(a, b):
        difference = squared_distances[a] - squared_distances[b]
        return (b - a).total_seconds() if abs(difference) <= 1e-9 else difference

    return sorted(training_hours, key=cmp_to_key(compare))[:k]


@pytest.mark.parametrize(
    ("k", "horizon", "as_of"),
    [
        (1, 3, "2024-04-01 23:00"),
        (5, 48, "2024-12-30 23:59:59"),
        (26, 30, "2025-07-02 00:00"),
    ],
)
def test_pruned_search_matches_brute_force(spark, k, horizon, as_of):
    rng, as_of = Random(k), at(as_of)
    current_hour = as_of.replace(minute=0, second=0)
    ages = {
        "dense": range(400),
        "sparse": rng.sample(range(9000), 120),
        "mornings": [
            age for age in range(1500) if 6 <= (current_hour - age * HOUR).hour < 9
        ],
        "same days for ten years": [
            8760 * year + age for year in range(10) for age in range(72)
        ],
        "half a year ago": range(4300, 4500),
    }
    training_hours = {
        sensor: [current_hour - age * HOUR for age in ages[sensor]] for sensor in ages
    }
    rows = [
        (sensor, ts, 20.0) for sensor in training_hours for ts in training_hours[sensor]
    ]
    readings_df = frame(spark, "device_id string, ts timestamp_ntz, temp double", rows)

    training_df = training.build_training_days(hours.summarise(readings_df))
    neighbours_df = forecast.find_horizon_neighbours(
        training_df, as_of, Settings(neighbours=k, horizon_hours=horizon)
    )

    columns = ("device_id", "target_ts", "neighbour_rank", "neighbour_hour")
    assert collect_sorted(neighbours.list_neighbours(neighbours_df), *columns) == [
        (sensor, target, rank, hour)
        for sensor in sorted(training_hours)
        for target in (current_hour + lead * HOUR for lead in range(1, horizon + 1))
        for rank, hour in enumerate(
            brute_force_knn(training_hours[sensor], target, k), 1
        )
    ]


@pytest.mark.parametrize(
    ("evidence", "expected"),
    [([(1, 10), (2, 20), (4, 40)], 120 / 7), ([(0, 10), (0, 20), (1, 99)], 15.0)],
)
def test_prediction_uses_inverse_distance_weighting(spark, evidence, expected):
    structs = ", ".join(
        f"struct({d * d}D AS square, {temp}D AS temp)" for d, temp in evidence
    )
    prediction = (
        spark.range(1).select(neighbours.predict(f"array({structs})")).first()[0]
    )
    assert prediction == pytest.approx(expected)
