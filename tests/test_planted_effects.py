"""Test that models recover effects injected into synthetic runs and tolerate malformed rows."""

import random

import numpy as np
import pytest

from runclock import Inputs
from runclock.plans import models
from tests.compare import as_dict
from tests.logs import end, make_log_rows, stage_event, start, task, write_tables

RUNS, TASKS = 16, 10
SLOW_HOST, SLOWDOWN = "host-0", 3
# Phase -> (call site, run time in ms per MB read, shuffle write time in ns).
PHASES = {
    "Read": ("load at Job.scala", 10, None),
    "Solve": ("reduce at Job.scala", 200, 10**7),
}
RENAMED_RUN = "run-3"
RENAMED_SITE = "reduce at Renamed.scala"


def _generate_run_events(rng: random.Random, run_index: int) -> list[dict]:
    now_ms = run_index * 10**6
    events = [start(now_ms)]
    for stage_id, (phase, (call_site, ms_per_mb, write_ns)) in enumerate(
        PHASES.items()
    ):
        input_mb, max_run_ms = rng.uniform(5, 50), 0
        for task_index in range(TASKS):
            host = f"host-{task_index % 5}"
            run_ms = round(
                input_mb * ms_per_mb * (SLOWDOWN if host == SLOW_HOST else 1)
            )
            max_run_ms = max(max_run_ms, run_ms)
            metrics = {
                "run": run_ms,
                "input_bytes": int(input_mb * 1e6),
                "write_ns": write_ns,
            }
            task_id = stage_id * TASKS + task_index
            events.append(
                task(task_id, stage_id, now_ms, now_ms + run_ms, host=host, **metrics)
            )
        is_renamed = (f"run-{run_index}", phase) == (RENAMED_RUN, "Solve")
        events.append(
            stage_event(
                stage_id,
                now_ms,
                now_ms + max_run_ms,
                f"{RENAMED_SITE if is_renamed else call_site}:1",
            )
        )
        now_ms += max_run_ms
    return [*events, end(now_ms)]


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory) -> Inputs:
    rng = random.Random(3)
    rows = [
        row
        for i in range(RUNS)
        for row in make_log_rows(f"run-{i}", _generate_run_events(rng, i))
    ]
    # The latest run is unregistered and unfinished, and has no host, input size or stage name.
    start_ms = RUNS * 10**6
    incomplete_run = [
        start(start_ms),
        task(0, 0, start_ms + 900, start_ms + 901),
        stage_event(0, start_ms, start_ms + 1000, None),
    ]
    rows += make_log_rows("odd", [*incomplete_run, None, "{"]) + rows[::7]
    folder = write_tables(
        tmp_path_factory.mktemp("fleet"),
        log_lines=rows,
        runs=[(f"run-{i}", "solver", 4, "") for i in range(RUNS)],
        phase_rules=[
            ("solver", call_site, None, phase)
            for phase, (call_site, *_) in PHASES.items()
        ],
    )
    return Inputs(spark, folder).decoded()


def test_host_effects_recover_injected_slowdown(spark, fleet):
    slowdowns = as_dict(models.host_effects(spark, fleet), "host", "slowdown")
    slow_host_factor = slowdowns.pop(SLOW_HOST)
    assert [
        slow_host_factor / factor for factor in slowdowns.values()
    ] == pytest.approx([SLOWDOWN] * 4, rel=0.03)


def test_task_time_model_captures_input_size_stage_and_host_effects(spark, fleet):
    result = models.task_time_model(spark, fleet).toPandas()
    assert set(result["run_id"]) == {"run-13", "run-14", "run-15", "odd"}
    assert np.isfinite(result["predicted_ms"]).all()
    well_formed = result[result["run_id"] != "odd"]
    assert list(well_formed["predicted_ms"]) == pytest.approx(
        list(well_formed["run_ms"]), rel=0.15
    )


def test_straggler_risk_ranks_all_stragglers_above_other_tasks(spark, fleet):
    result = models.straggler_risk(spark, fleet).toPandas()
    assert result["straggler"].sum() == 3 * len(PHASES) * TASKS // 5
    assert (
        result["risk"][result["straggler"]].min()
        > result["risk"][~result["straggler"]].max()
    )


def test_suggests_original_phase_for_renamed_call_site(spark, fleet, tmp_path):
    result = models.suggest_phases(spark, fleet, str(tmp_path / "rules"))
    assert result.where("known_phase != suggested_phase").isEmpty()
    rules = spark.read.parquet(str(tmp_path / "rules")).collect()
    assert [tuple(row) for row in rules] == [("solver", RENAMED_SITE, None, "Solve")]


def test_stage_dominated_by_start_delay_forms_separate_cluster(spark, fleet):
    result = models.stage_profile_clusters(spark, fleet, clusters=2).collect()
    assert len(result) == RUNS * len(PHASES) + 1
    assert [row.run_id for row in result if row.cluster_id == 1] == ["odd"]
