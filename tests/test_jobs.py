"""Tests for job idempotency, recovery from failures between writes, and job chaining."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    Stopped,
    assert_tables_equal,
    at,
    make_deployment,
    frame,
    append_inputs,
    collect_sorted,
    run_sql,
    fail_before_write,
)
from thermofleet import Settings
from thermofleet.jobs import (
    calibration,
    display,
    forecasting,
    health,
    installations,
    service,
    stations,
)
from thermofleet.jobs.history import History
from thermofleet.operators.readings import until
from thermofleet.plans import service_sql
from thermofleet.plans.moments import FEEDS_END, HISTORY_END


@pytest.fixture
def deployment(spark, tmp_path, awkward_tables):
    return make_deployment(spark, tmp_path, **awkward_tables)


def written_files(tmp_path):
    return set(tmp_path.glob("state/**/part-*"))


@pytest.mark.parametrize(
    "job",
    [
        stations.merge_observations,
        calibration.backfill_errors,
        service.replay_payloads,
    ],
)
def test_job_is_idempotent(deployment, tmp_path, job):
    assert not job(deployment).isEmpty()
    files_after_first_run = written_files(tmp_path)
    assert job(deployment).isEmpty()
    assert written_files(tmp_path) == files_after_first_run


@pytest.mark.parametrize(
    ("job", "source", "table", "number"),
    [
        (stations.merge_observations, "observations", "observation_store", "obs_id"),
        (calibration.backfill_errors, "bias_log", "error_history", "entry_id"),
    ],
)
def test_appended_rows_get_unique_ids_above_existing_ids(
    deployment, job, source, table, number
):
    existing_ids = collect_sorted(deployment.inputs[source], number)
    appended_count = job(deployment).count()
    all_ids = collect_sorted(deployment.table(table).read(), number)
    assert all_ids[: len(existing_ids)] == existing_ids
    assert len(set(all_ids)) == len(existing_ids) + appended_count


def test_calibration_deduplicates_by_minute_and_respects_log_length(deployment):
    deployment = replace(deployment, settings=Settings(alpha=1.0, log_length=3))
    first_run_df = calibration.calibrate(deployment, HISTORY_END)
    second_run_df = calibration.calibrate(deployment, HISTORY_END)
    assert not first_run_df.where("appended").isEmpty()
    assert second_run_df.where(
        "appended OR n_entries > 3 OR bias != latest_error"
    ).isEmpty()
    assert collect_sorted(first_run_df.drop("appended")) == collect_sorted(
        second_run_df.drop("appended")
    )


def test_refresh_recovers_from_failure_before_each_write_and_archives_once(
    deployment, tmp_path, awkward
):
    deployment = replace(
        deployment, inputs=deployment.inputs.without("forecast_archive")
    )
    for table in ("reading_hours", "error_logs", "published", "archive"):
        with fail_before_write(table), pytest.raises(Stopped):
            service.refresh(deployment, FEEDS_END)
    service.refresh(deployment, FEEDS_END)

    files_after_recovery = written_files(tmp_path)
    assert service.refresh(deployment, FEEDS_END).isEmpty()
    assert written_files(tmp_path) == files_after_recovery
    expected = run_sql(service_sql.REFRESH_CYCLE, awkward)
    for table in ("published", "archive"):
        assert_tables_equal(
            deployment.table(table).read().select(expected.column_names), expected
        )


def test_refresh_replaces_forecasts_only_for_changed_sensors(deployment, tmp_path):
    service.force_refresh(deployment, FEEDS_END)
    assert not deployment.table("archive").writes()
    other_forecasts = collect_sorted(
        deployment.table("published").read().where("device_id != 'A'")
    )

    sensor_body = (
        '{"items": [{"TimeStamp": "2025-03-04 14:00:00", "CurrentTemperature": 33}]}'
    )
    station_body = '[{"ID": "mute", "DATE": "2025-03-04", "TIME": "08:30:00", "CURR_TEMP": "31.5"}]'
    append_inputs(
        tmp_path / "inputs",
        sensor_payloads=[(10**15, "A", at("14:01"), sensor_body)],
        station_payloads=[(10**15, at("14:01"), station_body)],
    )
    service.refresh(deployment, at("14:01"))

    published_df = deployment.table("published").read()
    assert collect_sorted(published_df.where("device_id != 'A'")) == other_forecasts
    assert (
        collect_sorted(published_df.where("device_id = 'A'"), "issued_at")
        == [(at("14:01"),)] * 48
    )
    status = display.status_board(deployment).where("device_id = 'A'").first()
    next_hour = published_df.where("device_id = 'A' AND lead_hours = 1").first()
    assert (status.sensor_temp, status.next_hour_temp) == (
        33.0,
        next_hour.corrected_temp,
    )
    assert (status.official_ts, status.official_temp, status.latest_error) == (
        at("14:00"),
        31.5,
        1.5,
    )


def test_rollup_compacts_partial_aggregates_across_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("thermofleet.jobs.history.MAX_PIECES", 2)
    deployment = make_deployment(spark, tmp_path, sites=[("a",)])
    for i, temp in enumerate([10.0, None, 40.0]):
        reading_df = frame(spark, "readings", [(i, "a", at(f"09:0{i}"), temp)])
        deployment.table("reading_store").add(reading_df)
        History(deployment).roll_up()
    rollup_df = deployment.table("reading_hours").read()
    assert collect_sorted(
        rollup_df, "n_readings", "temp", "first_temp", "latest_temp"
    ) == [(3, 25, 10, 40)]


def test_publish_snapshot_and_directory_update_are_idempotent(deployment, tmp_path):
    def run_all():
        forecasting.publish_if_newer(deployment, deployment.inputs["forecast_archive"])
        forecasting.take_snapshot(deployment, HISTORY_END)
        stations.update_directory(deployment)
        return written_files(tmp_path)

    assert run_all() == run_all()


def test_nothing_is_archived_without_a_forecast(spark, tmp_path):
    deployment = make_deployment(spark, tmp_path, sites=[("a",)])
    assert forecasting.take_snapshot(deployment, HISTORY_END).isEmpty()
    assert not written_files(tmp_path)


def test_site_pairing_is_persisted_for_downstream_jobs(deployment):
    pairs_df = stations.pair_sites(deployment)
    assert not pairs_df.where("changed").isEmpty()
    columns = ("device_id", "station_id")
    assert collect_sorted(deployment.sites(), *columns) == collect_sorted(
        pairs_df, *columns
    )
    assert stations.pair_sites(deployment).where("changed").isEmpty()


def test_new_nearby_station_is_paired_after_directory_update(spark, tmp_path):
    station_body = '[{"ID": "near", "Latitude": 30.1, "Longitude": 76}]'
    deployment = make_deployment(
        spark,
        tmp_path,
        sites=[("a", 30.0, 76.0, "far")],
        stations=[(1, "far", None, "31", "76")],
        station_payloads=[(1, at("10:00"), station_body)],
    )
    stations.update_directory(deployment)
    assert collect_sorted(stations.pair_sites(deployment), "station_id", "changed") == [
        ("near", True)
    ]


def test_installation_forecast_rerun_reuses_existing_bias_logs(deployment, tmp_path):
    first_result = installations.forecast_installations(deployment, FEEDS_END).toArrow()
    log_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("state/bias_files/?/*")
    }
    assert log_mtimes
    assert_tables_equal(
        installations.forecast_installations(deployment, FEEDS_END), first_result
    )
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("state/bias_files/?/*")
    } == log_mtimes


def test_health_check_reports_missing_readings_and_still_computes_bias(deployment):
    deployment = replace(deployment, inputs=deployment.inputs.without("readings"))
    report_df = health.check_health(deployment, HISTORY_END)
    assert report_df.where("has_readings OR has_forecast OR bias IS NULL").isEmpty()
    assert not report_df.where("bias != 0").isEmpty()


def test_health_checks_continue_after_one_fails(deployment, tmp_path, caplog):
    # Deliberately not a Parquet file.
    (tmp_path / "inputs" / "bias_log.parquet" / "part-9.parquet").write_text("damaged")
    report_df = health.check_health(deployment, HISTORY_END)
    assert "The bias check could not run" in caplog.text
    assert report_df.where("bias IS NOT NULL").isEmpty()
    assert not report_df.where("has_forecast").isEmpty()
