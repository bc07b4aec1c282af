"""Test that the CLI runs jobs, streams and queries with the given options."""

import pytest

from tests.helpers import at, append_inputs, collect_sorted
from thermofleet.cli import main


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        main([*map(str, args), "--output", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


def test_job_accepts_as_of_time_settings_and_path_overrides(run, tmp_path):
    history = [(hour, "a", at(f"0{hour}:00"), 20.0) for hour in range(3)]
    override_dir = append_inputs(tmp_path / "elsewhere", readings=history)
    published_df = run(
        *("forecast", "--data", tmp_path, "--state", tmp_path / "state"),
        *("--input", "readings", f"{override_dir}/readings.parquet"),
        *("--table", "published", tmp_path / "public"),
        *("--as-of", "2025-03-04 09:22", "--neighbours", 3, "--horizon-hours", 2),
    )
    assert collect_sorted(published_df, "target_ts", "corrected_temp") == [
        (at("10:00"), 20.0),
        (at("11:00"), 20.0),
    ]
    assert list((tmp_path / "public").glob("write=*/_SUCCESS"))


def test_job_as_of_defaults_to_now(run, tmp_path):
    data_dir = append_inputs(
        tmp_path, sites=[("a",)], readings=[(1, "a", at("09:00"), 20.0)]
    )
    assert (
        run("health", "--data", data_dir, "--state", tmp_path / "state")
        .first()
        .has_readings
    )


def test_until_done_stops_stream_after_available_input(run, tmp_path):
    data_dir = append_inputs(
        tmp_path, readings=[(1, "a", at("09:00"), 20.0), (2, "a", at("08:00"), 19.0)]
    )
    latest_df = run(
        "follow-latest-readings",
        "--data",
        data_dir,
        "--state",
        tmp_path / "s",
        "--until-done",
    )
    assert collect_sorted(latest_df, "temp") == [(20.0,)]


def test_query_accepts_keyword_arguments(run, sample):
    nearest_df = run("query", "nearest_stations", "--data", sample, "--count", 2)
    assert collect_sorted(nearest_df.select("station_rank").distinct()) == [(1,), (2,)]


def test_invalid_option_exits_with_clear_error(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run(
            "calibrate", "--data", tmp_path, "--state", tmp_path / "state", "--alpha", 2
        )
    assert "alpha must lie in" in capsys.readouterr().err


def test_gather_ingests_installation_files_into_input_table(run, tmp_path):
    (tmp_path / "roof").mkdir()
    (tmp_path / "roof" / "log.json").write_text("[]")
    assert collect_sorted(run("gather", "bias_files", tmp_path / "*" / "log.json")) == [
        ("roof", "[]")
    ]
