"""Test reports on small synthetic event logs against manually calculated expected rows."""

from dataclasses import dataclass
from datetime import date

import pytest

from runclock.functions.buckets import (
    DESERIALIZE,
    DRIVER,
    END_WAIT,
    OVERHEAD,
    SCHEDULER_DELAY,
    START_DELAY,
)
from runclock.plans.catalog import REPORTS
from tests import golden
from tests.compare import as_dict, assert_same_rows, submit_selected_jobs
from tests.logs import (
    end,
    executor_event,
    job_end,
    job_start,
    make_log_rows,
    stage_event,
    start,
    task,
    write_tables,
)

MAP = "map at Job.scala"
SUM = "sum at Job.scala"
FETCH = "Fetch Wait Time"
NS_PER_MS = 1_000_000

# Edge cases: tasks 0 and 1 have equal durations, and task 2 takes exactly 1.5 times as long.
# Stage 0 is retried as soon as it fails, and executor 2 is removed exactly when the retry ends.
# Stage 1 overlaps the retry. Task 4 has no host, executor 3 has no timestamp, and job 1 has no end
# event. Task 7 is a straggler whose extra time is split equally between fetch wait and compute.
_DUPLICATE_TASK_FIELDS = {"host": "a", "run": 80, "input_bytes": 100}
_KILLED_TASK_FIELDS = {
    "killed": True,
    "speculative": True,
    "spilled_bytes": 64,
    "result_bytes": 7,
}
_EVENTS = [
    *(
        start(0),
        executor_event("1", 0),
        executor_event("2", 100, cores=1),
        executor_event("3", None),
    ),
    *(job_start(0, 50, [0]), job_end(0, 650), job_start(1, 450, [0, 1])),
    task(
        0,
        0,
        100,
        200,
        deserialize=20,
        gc=8,
        cpu_ns=40 * NS_PER_MS,
        **_DUPLICATE_TASK_FIELDS,
    ),
    task(1, 0, 100, 200, deserialize=10, **_DUPLICATE_TASK_FIELDS),
    task(
        2, 0, 150, 300, executor="2", host="b", deserialize=10, run=140, input_bytes=400
    ),
    stage_event(0, 100, 400, failure="lost"),
    task(3, 0, 400, 450, attempt=1, host="a", failed=True, reason="Error"),
    task(4, 0, 450, 600, attempt=1, deserialize=5, run=145),
    stage_event(0, 400, 600, attempt=1),
    executor_event("2", 600, kind="ExecutorRemoved"),
    task(5, 1, 500, 600, host="a", run=100),
    task(6, 1, 600, 700, host="a", run=100),
    task(
        7,
        1,
        500,
        900,
        executor="2",
        host="b",
        run=400,
        fetch=150,
        **_KILLED_TASK_FIELDS,
    ),
    stage_event(1, 500, 900, f"{SUM}:2"),
    end(1000),
]
SINGLE_RUN_TABLES = {
    "log_lines": make_log_rows("r", _EVENTS),
    "runs": [("r", "x", 2, "")],
    "task_selections": [
        (1, "r", 0, "1", None),
        (2, "r", None, None, FETCH),
        (3, "r", 9, "1", MAP),
    ],
    "baseline": [
        *[
            ("mpi", "x", 2, MAP, 0.2),
            ("mpi", "x", 2, "Extra", 0.3),
            ("mpi", "x", 2, SUM, None),
        ],
        ("free", "x", 2, MAP, 0.0),
    ],
}


def _simple_run(
    run_id: str, start_ms: int, work_s: int, driver_s: int, call_site: str = MAP
) -> list[tuple]:
    stage_end_ms = start_ms + work_s * 1000
    events = [
        task(0, 0, start_ms, stage_end_ms, run=stage_end_ms - start_ms),
        stage_event(0, start_ms, stage_end_ms, call_site),
    ]
    return make_log_rows(
        run_id, [start(start_ms), *events, end(stage_end_ms + driver_s * 1000)]
    )


# Run a starts in the last millisecond of a week; all others start in the first millisecond of the
# next. The mean runtime on n nodes is 2 + 8/n + n seconds. Run e has a null node count.
_MONDAY_MS = 4 * 86_400_000
MULTI_RUN_TABLES = {
    "log_lines": [
        *_simple_run("a", _MONDAY_MS - 1, 8, 3),
        *_simple_run("b", _MONDAY_MS, 4, 4),
        *_simple_run("c", _MONDAY_MS, 1, 6),
        *_simple_run("d", _MONDAY_MS, 4, 5),
        *_simple_run("e", _MONDAY_MS, 2, 1, SUM),
    ],
    "runs": [
        (run_id, "x", nodes, "")
        for run_id, nodes in zip("abcde", [1, 2, 4, 4, None], strict=True)
    ],
    "bucket_layouts": [("x", None, None, None, [MAP, DRIVER])],
}


def _make_input_tables(**events_by_run: list[dict]) -> dict:
    log_rows = [
        row
        for run_id, events in events_by_run.items()
        for row in make_log_rows(run_id, events)
    ]
    return {
        "log_lines": log_rows,
        "runs": [(run_id, run_id, 1, "") for run_id in events_by_run],
    }


def _make_locality_events(num_local: int, num_remote: int) -> list[dict]:
    task_specs = (
        [("NODE_LOCAL", 10)] * num_local
        + [("ANY", 40)] * num_remote
        + [(None, 99), ("ANY", 0)]
    )
    tasks = [
        task(task_id, 0, 0, 99, locality=locality, run=run_ms)
        for task_id, (locality, run_ms) in enumerate(task_specs)
    ]
    return [*tasks, stage_event(0, 0, 99)]


@dataclass(frozen=True)
class Example:
    tables: dict
    rows: list[tuple]
    shown: str = "true"


EXAMPLES = {
    "straggler_tasks": Example(
        SINGLE_RUN_TABLES, [("r", 7, 1, 0, "2", 400, 100, FETCH, 150 * NS_PER_MS)]
    ),
    "worst_tail_stages": Example(
        SINGLE_RUN_TABLES,
        [
            ("x", 1, "r", 1, 0, SUM, 3, 400, 200, 7, "2"),
            ("x", 2, "r", 0, 0, MAP, 3, 300, 100, 2, "2"),
            ("x", 3, "r", 0, 1, MAP, 1, 200, 0, 4, "1"),
        ],
    ),
    "host_scorecard": Example(
        SINGLE_RUN_TABLES,
        [("a", 1, 5, 1, 4, 0, 0, 4 / 3), ("b", 1, 2, 0, 2, 1, 2, 2 / 3)],
    ),
    "executor_utilization": Example(
        SINGLE_RUN_TABLES,
        [
            ("r", "1", 2, 1000, 6, 600, 400, 0.3),
            ("r", "2", 1, 500, 2, 550, 550, 1.1),
            ("r", "3", 2, None, 0, 0, 0, None),
        ],
    ),
    "executor_warmup": Example(
        SINGLE_RUN_TABLES,
        [
            ("r", "first_in_run", 2, 30, 15.0, 20),
            ("r", "first_in_stage", 3, 5, 5 / 3, 5),
            ("r", "warm", 2, 10, 5.0, 10),
        ],
    ),
    "task_concurrency": Example(
        SINGLE_RUN_TABLES,
        [
            ("r", 0, 100, 300),
            ("r", 1, 400, 200),
            ("r", 2, 150, 100),
            ("r", 3, 150, 150),
        ],
    ),
    "stage_overlap": Example(
        _make_input_tables(
            r=_EVENTS,
            open=[
                start(0),
                stage_event(0, 5, 9),
                stage_event(1, 5, 9),
                stage_event(2, 7, 7),
            ],
        ),
        [("r", 3, 900, 800, 2, 2, 200), ("open", 2, 8, 4, 2, 2, None)],
    ),
    "failed_task_waste": Example(
        _make_input_tables(
            r=_EVENTS, brief=[task(0, 0, 5, 4, failed=True, killed=True)]
        ),
        [
            ("r", "failed", "Error", 1, 0, 1, 50, 50 / 1150),
            ("r", "killed", "unknown", 1, 1, 1, 400, 400 / 1150),
            ("brief", "failed", "unknown", 1, 0, 1, 0, None),
        ],
    ),
    "stage_retry_cost": Example(SINGLE_RUN_TABLES, [("r", 0, 2, 1, 200, 2, 500, 1)]),
    "task_launch_rate": Example(
        SINGLE_RUN_TABLES,
        [
            ("r", 0, 0, 3, 3, 50, 40.0, 50 / 3, None),
            ("r", 0, 1, 1, 1, 0, None, 50.0, None),
            ("r", 1, 0, 3, 2, 0, None, 0.0, 100.0),
        ],
    ),
    "stage_skew_causes": Example(
        SINGLE_RUN_TABLES,
        [
            ("r", 0, 0, 3, 600, 2.0, 1.4, 1.0, 8 / 300),
            ("r", 0, 1, 1, 0, None, 1.0, None, 0.0),
            ("r", 1, 0, 3, 0, None, 2.0, None, 0.0),
        ],
    ),
    "driver_timeline": Example(
        SINGLE_RUN_TABLES,
        [
            ("r", 0, "driver", None, None, DRIVER, 0, 100),
            ("r", 1, "stage", 0, 0, f"{MAP}:1", 100, 400),
            ("r", 2, "driver", None, None, DRIVER, 400, 400),
            ("r", 3, "stage", 0, 1, f"{MAP}:1", 400, 600),
            ("r", 4, "driver", None, None, DRIVER, 600, 500),
            ("r", 5, "stage", 1, 0, f"{SUM}:2", 500, 900),
            ("r", 6, "driver", None, None, DRIVER, 900, 1000),
        ],
    ),
    "run_bottlenecks": Example(
        _make_input_tables(r=_EVENTS, brief=[task(0, 0, 5, 5), stage_event(0, 5, 5)]),
        [
            ("r", 0.1, 1.3 / 3, 0.215 / 3, 0.395, 1.0, 0.395, END_WAIT, 1 / 3),
            ("brief", 0.0, 0.0, 0.0, 0.0, 0.0, None, DRIVER, 0.0),
        ],
    ),
    "phase_overheads": Example(
        SINGLE_RUN_TABLES,
        [
            ("x", MAP, 2, 0.5, 0.245, 0.2 / 3, 0.065 / 3, 0.5 / 3, 0.49),
            ("x", SUM, 1, 0.4, 0.15, 0.1 / 3, 0.05, 0.5 / 3, 0.375),
        ],
    ),
    "phase_resources": Example(
        SINGLE_RUN_TABLES,
        [
            ("x", MAP, 4, 0.445, 0.5, 8 / 445, 0, 0, 0),
            ("x", SUM, 3, 0.6, None, 0.0, 1, 64, 7),
        ],
    ),
    "job_breakdown": Example(
        SINGLE_RUN_TABLES,
        [
            *[
                ("r", 0, DRIVER, 0.1),
                ("r", 0, START_DELAY, 0.2 / 3),
                ("r", 0, MAP, 0.245),
            ],
            *[("r", 0, DESERIALIZE, 0.055 / 3), ("r", 0, SCHEDULER_DELAY, 0.01 / 3)],
            *[("r", 0, OVERHEAD, 0.0), ("r", 0, END_WAIT, 0.5 / 3)],
            *[
                ("r", 1, DRIVER, 0.0),
                ("r", 1, START_DELAY, 0.1 / 3),
                ("r", 1, SUM, 0.15),
            ],
            *[("r", 1, DESERIALIZE, 0.0), ("r", 1, SCHEDULER_DELAY, 0.0)],
            *[("r", 1, OVERHEAD, 0.05), ("r", 1, END_WAIT, 0.5 / 3)],
        ],
    ),
    "select_tasks": Example(
        SINGLE_RUN_TABLES,
        [
            (1, 0, "r", 0, 0, "1", 1, 0, 100, None),
            (1, 1, "r", 0, 0, "1", 2, 0, 100, None),
            (1, 4, "r", 0, 1, "1", 3, 50, 200, None),
            (2, 7, "r", 1, 0, "2", 1, 0, 400, 150 * NS_PER_MS),
        ],
    ),
    "ranked_task_by_bucket": Example(
        SINGLE_RUN_TABLES,
        [
            ("r", 1, 0, START_DELAY, 5, 0, 7, 0, 6, 100 * NS_PER_MS, "1"),
            ("r", 1, 0, DESERIALIZE, 5, 0, 6, 0, 7, 0, "2"),
            ("r", 1, 0, SCHEDULER_DELAY, 5, 0, 6, 0, 7, 0, "2"),
            ("r", 1, 0, "Result Serialization Time", 5, 0, 6, 0, 7, 0, "2"),
            ("r", 1, 0, FETCH, 5, 0, 6, 0, 7, 150 * NS_PER_MS, "2"),
            (
                "r",
                1,
                0,
                SUM,
                5,
                100 * NS_PER_MS,
                6,
                100 * NS_PER_MS,
                7,
                250 * NS_PER_MS,
                "2",
            ),
            ("r", 1, 0, END_WAIT, 7, 0, 6, 200 * NS_PER_MS, 5, 300 * NS_PER_MS, "1"),
        ],
        shown="stage_id = 1",
    ),
    "baseline_gap_attribution": Example(
        SINGLE_RUN_TABLES,
        [
            ("r", "mpi", 1.0, 0.5, 0.045, 0.755, 0.3, 2.0),
            ("r", "free", 1.0, 0.0, 0.245, 0.755, 0.0, None),
        ],
    ),
    "what_if_runtime": Example(
        SINGLE_RUN_TABLES,
        [
            ("r", "as_run", 3, 700, 0, 1.0),
            ("r", "half_cores", 2, 800, -100, 1.1),
            ("r", "double_cores", 6, 700, 0, 1.0),
            ("r", "no_stragglers", 3, 400, 300, 0.7),
            ("r", "no_overhead", 3, 685, 15, 0.985),
        ],
    ),
    "scaling_breakdown": Example(
        MULTI_RUN_TABLES,
        [
            *[
                ("a", MAP, "x", 1, 1, 1, 8.0, 0.0, 8.0),
                ("a", DRIVER, "x", 1, 1, 2, 3.0, 8.0, 11.0),
            ],
            *[
                ("b", MAP, "x", 2, 2, 1, 4.0, 0.0, 4.0),
                ("b", DRIVER, "x", 2, 2, 2, 4.0, 4.0, 8.0),
            ],
            *[
                ("c", MAP, "x", 4, 3, 1, 1.0, 0.0, 1.0),
                ("c", DRIVER, "x", 4, 3, 2, 6.0, 1.0, 7.0),
            ],
            *[
                ("d", MAP, "x", 4, 4, 1, 4.0, 0.0, 4.0),
                ("d", DRIVER, "x", 4, 4, 2, 5.0, 4.0, 9.0),
            ],
            ("e", DRIVER, "x", None, 5, 2, 1.0, 0.0, 1.0),
        ],
    ),
    "scaling_efficiency": Example(
        MULTI_RUN_TABLES,
        [
            ("x", 1, 1, 11.0, 1, 1.0, 1.0, 11.0),
            ("x", 2, 1, 8.0, 1, 11 / 8, 11 / 16, 16.0),
            ("x", 4, 2, 8.0, 1, 11 / 8, 11 / 32, 32.0),
        ],
    ),
    "scaling_model": Example(
        MULTI_RUN_TABLES, [("x", 4, 2.0, 8.0, 1.0, 1 - 2 / 8.75, 8, 11.0)]
    ),
    "bucket_scaling_exponents": Example(
        MULTI_RUN_TABLES, [("x", MAP, 4, 3, -1.0, 8.0)], shown=f"bucket != '{DRIVER}'"
    ),
    "run_regressions": Example(
        MULTI_RUN_TABLES,
        [
            *[("c", MAP, 1.0, 0, None, None), ("c", END_WAIT, 0.0, 0, None, None)],
            *[("d", MAP, 4.0, 1, 1.0, 4.0), ("d", END_WAIT, 0.0, 1, 0.0, None)],
        ],
        shown=f"run_id >= 'c' AND bucket IN ('{MAP}', '{END_WAIT}')",
    ),
    "run_stage_diff": Example(
        MULTI_RUN_TABLES,
        [
            ("b", MAP, 1, "a", 4000, 8000, -4000),
            ("c", MAP, 1, "b", 1000, 4000, -3000),
            ("d", MAP, 1, "c", 4000, 1000, 3000),
            ("e", MAP, 1, "d", None, 4000, -4000),
            ("e", SUM, 1, "d", 2000, None, 2000),
        ],
    ),
    "fleet_time_rollup": Example(
        MULTI_RUN_TABLES,
        [
            ("algo", date(1969, 12, 29), "x", None, 1, 11 / 3600),
            ("week", date(1969, 12, 29), None, None, 1, 11 / 3600),
            ("algo", date(1970, 1, 5), "x", None, 3, 80 / 3600),
            ("week", date(1970, 1, 5), None, None, 3, 80 / 3600),
            ("all", None, None, None, 4, 91 / 3600),
        ],
        shown="level != 'bucket'",
    ),
    "iteration_drift": Example(
        _make_input_tables(
            r=[
                stage_event(0, 0, 10),
                stage_event(2, 0, 30),
                stage_event(5, 0, 30),
                stage_event(5, 0, 99, attempt=1),
            ],
            short=[
                stage_event(0, 0, 10),
                stage_event(1, 0, 20),
                stage_event(2, 0, 30, failure="lost"),
            ],
        ),
        [("r", f"{MAP}:1", 3, 10, 30, 70 / 3, 10.0, 2)],
    ),
    "locality_penalty": Example(
        _make_input_tables(
            far=_make_locality_events(1, 9),
            near=_make_locality_events(9, 1),
            alike=_make_locality_events(0, 3),
        ),
        [
            *[("far", "NODE_LOCAL", 1, 1, 1.0), ("far", "ANY", 1, 9, 4.0)],
            *[("near", "NODE_LOCAL", 1, 9, 1.0), ("near", "ANY", 1, 1, 4.0)],
        ],
    ),
    "speculation_payoff": Example(
        _make_input_tables(
            won=[
                task(0, 0, 0, 50, index=0),
                task(1, 0, 30, 40, index=0, speculative=True),
            ],
            tie=[
                task(0, 0, 0, 50, index=0),
                task(1, 0, 30, 50, index=0, speculative=True),
            ],
            bare=[
                task(1, 0, 0, 7, speculative=True),
                task(2, 0, 0, 5, **_KILLED_TASK_FIELDS),
            ],
            plain=[task(0, 0, 0, 50, index=0)],
        ),
        [("won", 1, 1, 0, 10, 50), ("tie", 1, 0, 0, 20, 20), ("bare", 0, 0, 2, 12, 5)],
    ),
    "log_completeness": Example(
        _make_input_tables(
            bare=[
                *(task(task_id, 0, 0, 1) for task_id in range(10)),
                stage_event(0, 0, 1, planned=10),
            ],
            lossy=[
                *(task(task_id, 0, 0, 1, index=0) for task_id in range(2)),
                stage_event(0, 0, 1, planned=4),
            ],
        ),
        [("bare", 1, 0, 10, 0, 1.0), ("lossy", 1, 1, 4, 3, 0.25)],
    ),
    "host_contention": Example(
        _make_input_tables(
            r=_EVENTS,
            p=[task(0, 0, 300, 500, host="b"), task(1, 0, 150, 250)],
            q=[task(0, 0, 800, 950, host="b"), task(1, 0, 850, 860, host="b")],
        ),
        [
            ("r", "a", 5, 450, 0, 0, 0, 0, 0),
            ("r", "b", 2, 550, 1, 100, 1, 1, 1),
            ("p", "b", 1, 200, 0, 0, 0, 0, 0),
            ("q", "b", 2, 160, 2, 110, 1, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, pool, spark, tmp_path_factory):
    input_dirs = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}

    def run_report(name: str) -> list:
        input_dir = write_tables(input_dirs[name], **EXAMPLES[name].tables)
        return REPORTS[name](spark, input_dir).filter(EXAMPLES[name].shown).collect()

    return submit_selected_jobs(request, pool, run_report)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].rows)


def test_scaling_reports_respect_mode_and_fold_options(spark, golden_tables):
    expected = golden.get_expected_breakdown("max") | {OVERHEAD: 3.0, FETCH: 0.9}
    expected |= {"Shuffle Write Time": 0.5, "Result Serialization Time": 0.1}
    for report_df in (
        REPORTS["scaling_breakdown"](spark, golden_tables, mode="max", fold=False),
        REPORTS["scaling_study"](
            spark, golden_tables, modes=["max"], fold=False, algos="solver"
        ),
    ):
        assert as_dict(report_df, "bucket", "seconds") == pytest.approx(expected)
    random_mode_df = REPORTS["scaling_study"](
        spark, golden_tables, modes=["random"], seed=3
    )
    totals = (
        random_mode_df.filter("bucket != 'QR'")
        .groupBy("folded")
        .sum("seconds")
        .collect()
    )
    assert dict(totals) == pytest.approx({True: 30, False: 30})
    with pytest.raises(ValueError, match="unknown"):
        REPORTS["scaling_study"](spark, golden_tables, modes=["fastest"])
