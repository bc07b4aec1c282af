"""Unit tests for column expressions, using hand-calculated expected values."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, frame
from thermofleet import Settings
from thermofleet.functions import times
from thermofleet.functions.features import FEATURES, time_features
from thermofleet.functions.geo import haversine_km
from thermofleet.functions.numbers import (
    finite_or_null,
    round_to_hundredths,
    parse_number,
)
from thermofleet.functions.smoothing import compute_bias


def evaluate(spark, expression, data_type, values):
    df = frame(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid = {
        " 12.5 ": 12.5,
        "0": 0.0,
        "-.5": -0.5,
        "+3.": 3.0,
        "1E2": 100.0,
        "\t7\n": 7.0,
    }
    invalid = [
        None,
        "",
        "None",
        "NA",
        "nan",
        "inf",
        "1d",
        "0x1p3",
        "1e999",
        "1,5",
        "1 2",
        "--",
    ]
    parsed = evaluate(spark, parse_number("value"), "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_non_finite_values_become_null(spark):
    values = [1.5, 0.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite_or_null("value"), "double", values) == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_round_to_hundredths_rounds_half_to_even(spark):
    values = evaluate(
        spark,
        round_to_hundredths(F.col("value")),
        "double",
        [0.125, 2.665, 2.675, -0.001],
    )
    assert list(map(str, values)) == ["0.12", "2.66", "2.68", "0.0"]


def test_parse_time_rejects_incomplete_or_invalid_timestamps(spark):
    valid = ["2025-03-04 09:25:00", "2025-03-04T09:25:00"]
    invalid = [
        "2025-02-30 09:25:00",
        "2025-03-04 24:00:00",
        "2025-03-04 09:25",
        "2025-3-4 09:25:00",
    ]
    invalid += [
        "2025-03-04 09:25:00Z",
        "2025-03-04 09:25:00\n",
        " 2025-03-04 09:25:00",
        None,
    ]
    parsed = evaluate(spark, times.parse_time("value"), "string", valid + invalid)
    assert parsed == [at("09:25")] * len(valid) + [None] * len(invalid)


def test_feed_timestamps_convert_from_utc_to_local(spark):
    cases = {
        ("2026-03-02", "03:45:00"): at("2026-03-02 09:15"),
        ("2026-03-02", "20:00:00"): at("2026-03-03 01:30"),
        ("2026-03-02", " "): at("2026-03-02 05:30"),
        ("2026-03-02", None): at("2026-03-02 05:30"),
        ("2026-03-02", "--"): None,
        (None, "03:45:00"): None,
    }
    local_ts = times.utc_to_local(times.combine_date_time("day", "clock"), "+05:30")
    actual = (
        frame(spark, "day string, clock string", list(cases)).select(local_ts).collect()
    )
    assert [row[0] for row in actual] == list(cases.values())


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    time_fields = F.struct(
        times.floor_hour("value").alias("hour"),
        times.tumbling_hour("value").alias("tumbling"),
        times.floor_minute("value").alias("minute"),
        times.format_time("value", times.DISPLAY_TIME_FORMAT).alias("label"),
    )
    in_dst_gap, before_epoch = evaluate(
        spark,
        time_fields,
        "timestamp_ntz",
        [at("2025-03-09 02:30:59.9"), at("1969-12-31 23:59:59.5")],
    )
    assert in_dst_gap == (
        *[at("2025-03-09 02:00")] * 2,
        at("2025-03-09 02:30"),
        "02:30, 09 Mar",
    )
    assert before_epoch == (
        *[at("1969-12-31 23:00")] * 2,
        at("1969-12-31 23:59"),
        "23:59, 31 Dec",
    )


def test_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.moment(datetime(2025, 3, 4, tzinfo=timezone.utc))


def test_day_366_has_same_features_as_day_1(spark):
    features = F.array(*(time_features("value")[name] for name in FEATURES))
    days = [at("2024-12-31 06:00"), at("2025-01-01 06:00")]
    last_day, first_day = evaluate(spark, features, "timestamp_ntz", days)
    assert last_day == pytest.approx(first_day, abs=1e-12)
    assert first_day[:2] == pytest.approx([1, 0], abs=1e-12)


def test_great_circle_distances(spark):
    cases = {
        (30.0, 76.0, 30.0, 76.1): 9.6298,
        (30.0, 76.0, 32.0, 78.0): 292.8935,
        (30.0, 76.0, -30.0, -104.0): 20015.0868,
        (10.0, 179.9, 10.0, -179.9): 21.9011,
        (10.0, None, 10.0, 20.0): None,
    }
    points_df = frame(spark, "a double, b double, c double, d double", list(cases))
    actual = [
        row[0] for row in points_df.select(haversine_km("a", "b", "c", "d")).collect()
    ]
    assert actual == pytest.approx(list(cases.values()), abs=1e-4)


def test_bias_is_initialized_from_oldest_error(spark):
    logs = [[], [1, 2, 3], [-1.3, -1.0, -0.5], [100] + [0] * 14]
    biases = [compute_bias(F.lit(errors).cast("array<double>"), 0.2) for errors in logs]
    assert spark.range(1).select(F.array(*biases)).first()[0] == [0.0, 1.56, -1.09, 4.4]


@pytest.mark.parametrize(
    "wrong", [{"alpha": 0}, {"neighbours": 0}, {"lookback_days": 16}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
