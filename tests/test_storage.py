"""Tests for managed tables, input tables and the shared checkpoint directory."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest

from tests.helpers import at, frame, get_physical_plan, collect_sorted
from thermofleet import Inputs, session
from thermofleet.functions.times import single_date_range, in_date_ranges
from thermofleet.operators import pruning
from thermofleet.sources.storage import Table

KEY_VALUE_SCHEMA = "id string, value int"


def test_upsert_replaces_all_rows_for_key(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["id"])
    assert table.read().isEmpty()
    table.add(frame(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 3)]))
    table.add(frame(spark, KEY_VALUE_SCHEMA, [("a", 4)]), "second")
    assert collect_sorted(table.read()) == [("a", 4), ("b", 3)]
    assert collect_sorted(table.read(before="second")) == [("a", 1), ("a", 2), ("b", 3)]


def test_labelled_write_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.add(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "load")
    assert collect_sorted(
        table.add(frame(spark, KEY_VALUE_SCHEMA, [("b", 2)]), "load")
    ) == [("a", 1)]
    assert collect_sorted(
        table.add_if_any(frame(spark, KEY_VALUE_SCHEMA, []), "load")
    ) == [("a", 1)]
    table.add_if_any(frame(spark, KEY_VALUE_SCHEMA, []))
    assert len(table.writes()) == 1


def test_uncommitted_write_is_ignored_and_not_deleted(spark, tmp_path):
    partial_file = tmp_path / "write=000000001_change_load" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_text("cut off")
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.add(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "load")
    assert collect_sorted(table.read()) == [("a", 1)]
    table.add(frame(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]
    assert partial_file.exists()


def test_rows_are_aligned_to_the_schema(spark, tmp_path):
    df = frame(spark, "extra int, id string", [(9, "a")])
    assert collect_sorted(Table(spark, str(tmp_path), KEY_VALUE_SCHEMA).add(df)) == [
        ("a", None)
    ]


def test_table_is_compacted_when_max_changes_is_exceeded(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA, key=["id"], max_changes=2)
    for row in [("a", 1), ("b", 2), ("a", 3)]:
        table.add(frame(spark, KEY_VALUE_SCHEMA, [row]))
    assert [commit.kind for commit in table.live_writes()] == ["full"]
    assert collect_sorted(table.read()) == [("a", 3), ("b", 2)]
    assert len(table.compact()) == 3


def test_compaction_never_expires_job_completion_commits(spark, tmp_path):
    table = Table(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for label in ("cycle-1", "replay-1", "cycle-2"):
        table.add(frame(spark, KEY_VALUE_SCHEMA, [("a", 1)]), label)
    assert table.compact() == [f"{tmp_path}/write=000000001_change_cycle-1"]


def test_partitioned_table_prunes_by_month_and_never_rewrites_old_data(spark, tmp_path):
    schema = "ts timestamp_ntz"
    table = Table(spark, str(tmp_path), schema, dated_by="ts", max_changes=1)
    table.replace(frame(spark, schema, [(at("2024-12-31 23:59"),), (None,)]))
    for day in range(1, 5):
        table.add(frame(spark, schema, [(at(f"2025-03-0{day} 12:00"),)]))
    live_commits = table.live_writes()
    assert [
        (commit.kind, table.read_writes([commit]).count()) for commit in live_commits
    ] == [
        ("full", 2),
        ("merged", 2),
        ("merged", 2),
    ]
    recent_df = table.read(dates=single_date_range(at("2025-03-03 00:00")))
    assert collect_sorted(recent_df) == [(at("2025-03-03 12:00"),)]
    assert re.search(
        r"PartitionFilters: \[[^\]]*month#\d+ >= 2025-03-01",
        get_physical_plan(recent_df),
    )


def test_missing_table_is_empty_but_missing_directory_raises(spark, tmp_path):
    assert Inputs.in_folder(spark, str(tmp_path))["readings"].isEmpty()
    with pytest.raises(FileNotFoundError):
        Inputs.in_folder(spark, str(tmp_path / "typo"))
    with pytest.raises(ValueError, match="reading"):
        Inputs.in_folder(spark, str(tmp_path), reading="elsewhere")


def test_only_tune_modifies_session_config(spark, tmp_path):
    new_session = spark.newSession()
    config_key = "spark.sql.files.openCostInBytes"
    Inputs.in_folder(new_session, str(tmp_path))
    assert new_session.conf.get(config_key, None) is None
    session.tune(new_session)
    assert new_session.conf.get(config_key, None) is not None


def test_new_run_dir_is_under_checkpoint_dir(spark):
    assert session.new_run_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(session, "BROADCAST_ROWS", 10)
    for row_count, expect_broadcast in ((10, True), (11, False)):
        session.materialize_lookup(spark.range(row_count)).explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_broadcast


def test_date_ranges_cover_all_requested_dates(spark, monkeypatch):
    monkeypatch.setattr(pruning, "MAX_RANGES", 2)
    days_df = frame(
        spark,
        "ts timestamp_ntz",
        [(at(f"2025-03-{n:02d} 23:59"),) for n in range(1, 31)],
    )
    requested = [
        (at("2025-03-02 12:00"),),
        (at("2025-03-04 12:00"),),
        (at("2025-03-20 00:01"),),
        (),
    ]
    times_df = frame(spark, "at timestamp_ntz", requested)
    pruned_df = days_df.where(
        in_date_ranges(
            "ts", pruning.covering_date_ranges(times_df, margin=timedelta(minutes=5))
        )
    )
    assert [ts.day for (ts,) in collect_sorted(pruned_df)] == [2, 3, 4, 19, 20]


def test_tuned_session_limits_split_size_for_in_memory_sort(spark):
    assert (
        0
        < int(spark.conf.get("spark.sql.files.maxPartitionBytes", "0"))
        <= 16 * 1024 * 1024
    )
