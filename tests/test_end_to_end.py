"""End-to-end pipeline tests covering stage failures, run logs and restarts."""

from __future__ import annotations

import pytest

from skyledger.plans.end_to_end import read_run_logs, run_end_to_end, run_outcomes
from skyledger.reports.runs import failed_runs, recent_runs
from skyledger.reports.warehouse_health import reconcile_loads
from skyledger.sources.versioned import read_published
from tests.support import (
    NOON,
    Crash,
    failing_writes,
    reading,
    make_responses_df,
    tuples,
    values,
)

RUNS = {
    "a": [reading(), 404],
    "b": [429],
    "c": [reading(main=None)],
    "d": [reading(id=None)],
    "e": [reading(main={"temp": 300, "humidity": 50})],
    "f": [reading(id=2, name="Birch", main={"temp": 30, "humidity": 50})],
}
EXPECTED_OUTCOMES = [
    ("a", "success", None, 1, 1, 1, 1, 1, 20.0),
    ("b", "failed", "extraction", None, None, None, None, None, None),
    ("c", "failed", "transformation", 1, None, None, None, None, None),
    ("d", "failed", "loading", 1, 1, 1, None, None, None),
    ("e", "success", None, 1, 1, 0, 0, 1, 20.0),
    ("f", "success", None, 1, 1, 1, 1, 2, 25.0),
]


def test_restart_after_crash_is_idempotent(spark, warehouse, tmp_path):
    responses = make_responses_df(spark, **RUNS)
    work_dir = f"{tmp_path}/work"
    with failing_writes("run_logs", Crash()), pytest.raises(Crash):
        run_end_to_end(responses, warehouse, work_dir, NOON)
    for _ in range(2):
        logs = run_end_to_end(responses, warehouse, work_dir, NOON)
        assert tuples(run_outcomes(logs)) == EXPECTED_OUTCOMES

    assert tuples(warehouse.facts().select("id", "source_file")) == [(1, "a"), (2, "f")]
    assert values(
        read_published(spark, f"{work_dir}/reports/kpis"), "hottest_city"
    ) == ["Birch"]
    assert values(recent_runs(logs), "stage_ratio") == [
        "4/4",
        "4/4",
        "2/3",
        "1/2",
        "0/1",
        "4/4",
    ]
    assert values(reconcile_loads(logs, warehouse.loads()), "verdict") == ["ok"] * 3


def test_stage_exception_is_logged_for_runs_that_reached_the_stage(
    spark, warehouse, tmp_path
):
    responses = make_responses_df(spark, a=RUNS["a"], b=RUNS["b"])
    work_dir = f"{tmp_path}/work"
    with failing_writes("parquet", OSError("disk full")), pytest.raises(OSError):
        run_end_to_end(responses, warehouse, work_dir, NOON)
    assert tuples(
        failed_runs(read_run_logs(spark, work_dir)).select(
            "run_id", "failed_stage", "error"
        )
    ) == [
        ("a", "transformation", "disk full"),
        ("b", "extraction", "No data extracted"),
    ]
