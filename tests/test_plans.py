"""Check physical plans for scaling problems that small data hides, and queries on empty input."""

import re

import pytest

from tests.helpers import get_physical_plan
from thermofleet.plans import accuracy, catalogue, history, model, snapshots

QUERIES = catalogue()
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame checkpointed or written during a test."""
    captured_plans = []
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def with_plan_capture(method):
        return lambda df: captured_plans.append(get_physical_plan(df)) or method(df)

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(checkpoint))
    monkeypatch.setattr(df_class, "write", property(with_plan_capture(write)))
    return captured_plans


@pytest.mark.parametrize(
    "name",
    [
        "calibrated_forecast",
        "service_replay",
        "forecast_backtest",
        "knn_cross_validation",
        "nearest_time_join",
        "nearest_stations",
        "station_distances",
        "skill_vs_persistence",
    ],
)
def test_searches_use_equi_joins_and_no_row_wise_python_udfs(
    spark, sample_root, plans, name
):
    plans.append(get_physical_plan(QUERIES[name](spark, str(sample_root / "sf0.001"))))
    assert not UNSCALABLE_OPERATORS.findall("\n".join(plans))
    assert (
        not spark.sparkContext._jsc.getPersistentRDDs()
    ), "a result lives only on executors"


def test_model_scan_uses_column_pruning_and_predicate_pushdown(spark, sample):
    plan = get_physical_plan(model.knn_regress(spark, sample))
    assert plan.count("FileScan") == 1
    assert "humidity" not in plan and "pressure" not in plan
    assert "LessThanOrEqual(ts," in plan
    assert "SinglePartition" not in plan


def test_partial_deduplication_runs_before_first_shuffle(spark, sample):
    pre_shuffle_plan = get_physical_plan(history.hourly_mean(spark, sample)).rsplit(
        "Exchange", 1
    )[1]
    assert "HashAggregate" in pre_shuffle_plan and "partial_max_by" in pre_shuffle_plan


def test_scoring_drops_off_hour_readings_before_any_shuffle(spark, sample):
    plan = get_physical_plan(accuracy.forecast_vs_actual(spark, sample))
    assert re.search(r"partial_max_by.*\n.*Filter.*ts#\d+ = .*\n.*FileScan", plan)


def test_snapshot_lookup_pushes_down_timestamp_filter(spark, sample):
    assert "LessThanOrEqual(issued_at," in get_physical_plan(
        snapshots.snapshot_lookup(spark, sample)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, str(tmp_path)).collect() == []
