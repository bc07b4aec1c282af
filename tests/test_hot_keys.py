"""Test that skew-handling operators split hot keys across tasks without changing the results."""

from bisect import bisect
from collections import deque
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import (
    assert_tables_equal,
    at,
    frame,
    append_inputs,
    collect_sorted,
    run_sql,
)
from thermofleet import Settings
from thermofleet.operators import (
    calibration,
    comparison,
    fan_out,
    log_queue,
    nearest_time,
    ordering,
    spatial,
)
from thermofleet.plans import stations, stations_sql

MINUTE = timedelta(minutes=1)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable partition coalescing and auto-broadcast so small tables behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def series(spark):
    rng = Random(0)
    keys = rng.choices(["hot", "warm", "cold"], [90, 9, 1], k=600)
    rows = [(key, i**5, rng.random() + i / 100) for i, key in enumerate(keys)]
    return frame(spark, "key string, turn bigint, value double", rows)


def test_quantile_slices_are_balanced_for_skewed_values(series):
    sizes_df = ordering.slice_by_quantile(series, "turn").groupBy("slice").count()
    assert sizes_df.agg(F.max("count")).first()[0] < 600 / 5


def test_sliced_operators_match_window_functions(series):
    sliced_df = ordering.slice_by_quantile(series, "turn")
    key_window = Window.partitionBy("key").orderBy("turn")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    for actual_df, expected_col in [
        (
            ordering.with_preceding_max(sliced_df, "key", ["turn"], "value", "result"),
            F.max("value").over(preceding_window),
        ),
        (
            ordering.with_previous_values(
                sliced_df, "key", "turn", "value", 15, "result"
            ),
            F.collect_list("value").over(key_window.rowsBetween(-15, -1)),
        ),
        (
            ordering.with_position(sliced_df, "key", "turn", "result"),
            F.count("*").over(preceding_window),
        ),
    ]:
        assert collect_sorted(actual_df) == collect_sorted(
            series.withColumn("result", expected_col)
        )


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, monkeypatch):
    monkeypatch.setattr(fan_out, "MEMBERS_PER_SALT", 4)
    members = [("city", n) for n in range(100)] + [("farm", 100), (None, 101)]
    members = frame(spark, "key string, member int", members)
    df = frame(
        spark, "key string, row int", [("city", 1), ("city", 2), ("farm", 3), (None, 4)]
    )
    joined_df = fan_out.fan_out(df, members, "key", "member")
    assert collect_sorted(joined_df) == collect_sorted(df.join(members, "key"))
    assert (
        joined_df.where("key = 'city'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 4
    )


def test_nearest_reading_when_one_hour_exceeds_window_buffer(spark):
    rng = Random(4)
    second = timedelta(seconds=1)
    reading_times = sorted(
        {at("09:00") + rng.uniform(0, 3600) * second for _ in range(5000)}
    )
    lookup_times = sorted(
        at("08:50") + rng.uniform(0, 4800) * second for _ in range(5000)
    )
    actual_df = nearest_time.with_nearest_reading(
        frame(
            spark,
            "device_id string, asked timestamp_ntz",
            [("hot", ts) for ts in lookup_times],
        ),
        frame(spark, "readings", [(1, "hot", ts) for ts in reading_times]),
        "asked",
    )

    def find_nearest(ts):
        index = bisect(reading_times, ts)
        return min(
            reading_times[max(0, index - 1) : index + 1],
            key=lambda reading_ts: abs(reading_ts - ts),
        )

    assert collect_sorted(actual_df, "asked", "reading_ts") == [
        (ts, find_nearest(ts)) for ts in lookup_times
    ]


@pytest.mark.parametrize(
    "minutes",
    [
        pytest.param(Random(1).choices(range(20), k=400), id="random repeats"),
        pytest.param([0, 1, 2] * 130, id="the first slice decides for all others"),
        pytest.param(
            [n // 40 * (n % 2) for n in range(800)], id="one minute keeps coming back"
        ),
    ],
)
def test_log_update_across_slices_matches_sequential_result(spark, minutes):
    actual_df, expected = update_log_with_minutes(spark, minutes)
    assert actual_df.select(F.spark_partition_id()).distinct().count() > 4
    assert collect_sorted(actual_df, "entry_id", "appended", "errors") == expected


@pytest.mark.parametrize(
    "minutes",
    [
        pytest.param([*range(20), *[20] * 1260], id="stale station"),
        pytest.param([*range(20), *[None] * 1260], id="offline station"),
        pytest.param([n // 30 for n in range(1280)], id="slow station"),
    ],
)
def test_log_update_across_many_slices_converges_in_two_passes(
    spark, monkeypatch, request, minutes
):
    passes = []
    original_one_pass = log_queue._one_pass
    monkeypatch.setattr(
        log_queue,
        "_one_pass",
        lambda *args: passes.append(1) or original_one_pass(*args),
    )
    request.addfinalizer(lambda: spark.conf.set("spark.sql.shuffle.partitions", "8"))
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    actual_df, expected = update_log_with_minutes(spark, minutes)
    assert len(passes) == 2
    assert collect_sorted(actual_df, "entry_id", "appended", "errors") == expected


def update_log_with_minutes(spark, minutes: list[int | None]):
    """Update one sensor's log while another stays idle; return actual and expected results."""
    candidates = [
        (
            (n, "hot")
            if offset is None
            else (n, "hot", at("09:00") + offset * MINUTE, float(n))
        )
        for n, offset in enumerate(minutes)
    ]
    log, expected = deque(maxlen=15), []
    for entry_id, minute in enumerate(minutes):
        appended = minute is not None and minute not in (
            logged_minute for logged_minute, _ in log
        )
        log.extend([(minute, float(entry_id))] * appended)
        expected.append((entry_id, appended, [error for _, error in log]))
    logs_df = calibration.build_logs_by_arrival(
        frame(spark, "bias_log", [(1, "idle", at("09:00"), 1.0)])
    )
    return (
        log_queue.append_sequentially(logs_df, frame(spark, "bias_log", candidates)),
        expected,
    )


@pytest.mark.parametrize("alpha", [0.01, 0.2, 0.999, 1.0])
def test_bias_over_long_series_matches_ewma_recurrence(spark, alpha):
    rng, start = Random(2), at("2025-03-01 00:00")
    errors = [rng.gauss(0, 30) for _ in range(3000)]
    timestamps = [start + n * MINUTE for n in range(len(errors))]
    minutes_schema = "station_id string, obs_ts timestamp_ntz, ref_temp double"
    actual_df = comparison.bias_over_days(
        frame(spark, "sites", [("a", None, None, "s")]),
        frame(
            spark,
            minutes_schema,
            [("s", ts, -error) for ts, error in zip(timestamps, errors)],
        ),
        frame(spark, "readings", [(1, "a", start, 0.0)]),
        timestamps[-1],
        settings=Settings(alpha=alpha),
    )
    expected = errors[:1]
    for error in errors[1:]:
        expected.append(alpha * error + (1 - alpha) * expected[-1])
    biases = [bias for _, bias in collect_sorted(actual_df, "obs_ts", "bias")]
    assert biases == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (stations.nearest_stations, stations_sql.NEAREST_STATIONS),
        (stations.station_distances, stations_sql.STATION_DISTANCES),
        (stations.station_pairing, stations_sql.STATION_PAIRING),
    ],
    ids=["nearest", "within", "pairing"],
)
def test_station_search_matches_sql_in_dense_and_sparse_regions(
    spark, tmp_path, monkeypatch, query, sql
):
    # Lower the threshold so that some tree levels are broadcast and the rest are salted.
    monkeypatch.setattr(spatial, "BROADCAST_NODES", 100)
    rng = Random(3)

    def generate_coordinates(count):
        clustered = [(rng.gauss(30, 1e-4), rng.gauss(76, 1e-4)) for _ in range(count)]
        scattered = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]
        return [*clustered, *scattered, *[(30.0, 76.0)] * count]

    sites = [
        (str(n), lat, lon, f"s{n % 4}")
        for n, (lat, lon) in enumerate(generate_coordinates(25))
    ]
    station_rows = [
        (n, f"s{n % 3}", None, str(lat), str(abs(lon)))
        for n, (lat, lon) in enumerate(generate_coordinates(400))
    ]
    input_dir = append_inputs(tmp_path, sites=sites, stations=station_rows)
    assert_tables_equal(query(spark, input_dir), run_sql(sql, input_dir))


def test_boundary_readings_far_from_lookup_times_are_pruned_to_interval_endpoints(
    spark,
):
    boundary_rows = [
        (n, "a", at(f"2025-03-{n:02d} 12:00"), float(n)) for n in range(1, 31)
    ]
    lookup_times_df = frame(
        spark,
        "at timestamp_ntz",
        [(at("2025-03-10 09:00"),), (at("2025-03-20 23:00"),)],
    )
    pruned_df = nearest_time.prune_boundary_readings(
        frame(spark, "readings", boundary_rows), lookup_times_df
    )
    assert collect_sorted(pruned_df) == [
        boundary_rows[day - 1][1:] for day in (1, 9, 10, 11, 19, 20, 21, 30)
    ]
