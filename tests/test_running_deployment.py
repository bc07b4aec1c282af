"""Test that successive jobs share consistent deployment state and refreshes are incremental."""

import csv
import json
from collections import Counter

import pytest

from tests.helpers import (
    at,
    make_deployment,
    make_station_payload,
    sensor_file_path,
    append_inputs,
    make_sensor_payload,
    collect_sorted,
)
from thermofleet.jobs import (
    calibration,
    display,
    forecasting,
    installations,
    review,
    service,
    stations,
)
from thermofleet.operators import hours
from thermofleet.sources import sensor_feed, station_feed, storage

# BUSY receives a new reading. QUIET receives none, and its ID is not a valid file name.
BUSY, QUIET = "busy", "तापमान " * 150


@pytest.fixture
def deployment(spark, tmp_path):
    """Set up two sensors that read 20 degrees overnight; their station last logged 18 at 08:00."""
    history = [(n, [BUSY, QUIET][n % 2], at(f"0{n // 2}:00"), 20.0) for n in range(20)]
    return make_deployment(
        spark,
        tmp_path,
        sites=[(BUSY, None, None, "s"), (QUIET, None, None, "s")],
        readings=history,
        observations=[(1, "s", at("07:00"), 15.0), (2, "s", at("08:00"), 18.0)],
        forecast_archive=[
            (device_id, at("09:22"), at("10:00"), 1, 7.0, 8.0)
            for device_id in (BUSY, QUIET)
        ],
        sensor_payloads=[make_sensor_payload(10, BUSY, "10:01", {"10:00": 20.0})],
        station_payloads=[make_station_payload(10, "s", "10:00", 19.0)],
    )


def spy(monkeypatch, module, name: str, capture) -> list:
    """Patch a function and return a list that records `capture(*args)` for each call."""
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(capture(*args)) or original(*args)
    )
    return calls


def test_jobs_after_refresh_skip_stale_observations_and_preserve_forecasts(deployment):
    service.refresh(deployment, at("10:02"))
    status_rows = collect_sorted(
        display.status_board(deployment), "official_temp", "next_hour_temp", "ready"
    )
    assert status_rows == [(19.0, 8.0, True), (19.0, 19.75, True)]
    snapshots_df = forecasting.take_snapshot(deployment, at("10:03")).where("is_new")
    assert collect_sorted(snapshots_df, "device_id", "n_rows") == [
        (BUSY, 48),
        (QUIET, 1),
    ]
    documents_df = forecasting.export_forecasts(deployment).where("pos = 0")
    assert collect_sorted(documents_df, "device_id", "record_count") == [
        (BUSY, 48),
        (QUIET, 1),
    ]

    forecasting.forecast(deployment, at("10:07"))
    states_df = display.site_states(deployment)
    assert collect_sorted(states_df, "last_minute", "bias") == [(at("10:00"), 1.0)] * 2
    bias_breakdown_df = review.explain_bias(deployment, at("10:07"))
    assert (
        collect_sorted(bias_breakdown_df, "obs_minute", "error", "weight")
        == [(at("10:00"), 1.0, 1.0)] * 2
    )
    past_predictions_df = review.past_predictions(deployment, at("10:02")).where(
        "lead_hours = 1"
    )
    assert collect_sorted(past_predictions_df, "corrected_temp") == [
        (8.0,),
        (8.0,),
        (19.75,),
    ]


def test_subsequent_refreshes_parse_and_aggregate_only_new_data(
    deployment, tmp_path, monkeypatch
):
    service.refresh(deployment, at("10:02"))
    sensor_parse_calls, station_parse_calls = (
        spy(monkeypatch, feed, "parse", lambda df: collect_sorted(df, "payload_id"))
        for feed in (sensor_feed, station_feed)
    )
    assert service.refresh(deployment, at("10:07")).isEmpty()
    assert sensor_parse_calls == station_parse_calls == []

    # Both payloads arrive late, with lower IDs than those already processed.
    append_inputs(
        tmp_path / "inputs",
        sensor_payloads=[make_sensor_payload(3, BUSY, "10:11", {"10:10": 20.0})],
        station_payloads=[make_station_payload(3, "other", "10:10", 5.0)],
    )
    listed_paths = spy(monkeypatch, storage, "_finished_writes", lambda _, path: path)
    merged_device_ids = spy(
        monkeypatch, hours, "merge", lambda df: set(collect_sorted(df, "device_id"))
    )
    assert service.refresh(deployment, at("10:12")).count() == 48
    assert sensor_parse_calls == station_parse_calls == [[(3,)]]
    assert set().union(*merged_device_ids) == {(BUSY,)}
    assert set(Counter(listed_paths).values()) == {1}
    assert collect_sorted(stations.ingest_reports(deployment), "station_id") == [
        ("other",),
        ("s",),
    ]


def test_export_writes_current_files_to_stable_paths(deployment, tmp_path):
    def read_forecast_temps(device_id: str) -> list[str]:
        with sensor_file_path(tmp_path, "forecast_files", device_id).open() as csv_file:
            return [record["Corrected_Temp"] for record in csv.DictReader(csv_file)]

    installations.export_current_files(deployment)
    original_mtime = (
        sensor_file_path(tmp_path, "forecast_files", QUIET).stat().st_mtime_ns
    )
    assert read_forecast_temps(BUSY) == ["8.0"]
    service.refresh(deployment, at("10:02"))
    installations.export_current_files(deployment)

    assert read_forecast_temps(BUSY) == ["19.75", "19.5", "19.25", *["19.0"] * 45]
    assert (
        sensor_file_path(tmp_path, "forecast_files", QUIET).stat().st_mtime_ns
        == original_mtime
    )
    assert json.loads(sensor_file_path(tmp_path, "bias_files", BUSY).read_text()) == [
        {"date": "2025-03-04 10:00", "error": 1.0, "local_temp": 20.0, "imd_temp": 19.0}
    ]
    assert not sensor_file_path(tmp_path, "bias_files", QUIET).exists()


def test_bias_includes_backfilled_errors(deployment):
    calibration.backfill_errors(deployment)
    # The errors are 5 and then 2.
    assert (
        collect_sorted(display.status_board(deployment), "latest_error", "bias")
        == [(2.0, 4.4)] * 2
    )
