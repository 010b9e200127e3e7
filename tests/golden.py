"""Golden dataset: a synthetic run of three stages and seven tasks that can be checked by hand."""

from pathlib import Path

from tests.logs import (
    end,
    executor_event,
    make_log_rows,
    stage_event,
    start,
    task,
    write_tables,
)

RUN_ID = "app-1"

# id, stage, executor, launch, finish, deserialize, run, serialize, fetch, write (ns), timer, failed
_TASKS = [
    (0, 0, "1", 2100, 5100, 200, 2600, 50, None, 300_000_000, None, False),
    (1, 0, "2", 2300, 7900, 400, 5000, 50, None, 500_000_000, None, False),
    (2, 1, "1", 9100, 13100, 100, 3700, 20, 300, None, 600, False),
    (3, 1, "2", 9200, 18700, 100, 9100, 40, 900, None, "1200", False),
    (4, 1, "1", 13200, 16450, 100, 3000, 30, 600, None, None, False),
    (5, 1, "2", 9050, 9150, 10, 80, 0, None, None, None, True),
    (6, 2, "1", 22500, 25750, 150, 3000, 10, None, None, None, False),
]


def _make_task_event(task_id, stage_id, executor_id, launch, finish, *rest) -> dict:
    *durations, timer, failed = rest
    metric_names = ("deserialize", "run", "serialize", "fetch", "write_ns")
    metrics = dict(zip(metric_names, durations, strict=True))
    metrics["timers"] = timer and [("qr ms", timer)]
    return task(
        task_id,
        stage_id,
        launch,
        finish,
        executor=executor_id,
        failed=failed,
        **metrics,
    )


EVENTS = [
    start(0),
    executor_event("1"),
    executor_event("2"),
    *(_make_task_event(*row) for row in _TASKS),
    stage_event(0, 2000, 8000, "load at Job.scala:10"),
    stage_event(1, 9000, 19000, "reduce at Job.scala:20"),
    stage_event(2, 22000, 26000, "load at Job.scala:31"),
    end(30000),
]
LINES = make_log_rows(RUN_ID, EVENTS)

CONFIG = {
    "runs": {RUN_ID: {"algo": "solver", "nodes": 2}},
    "algorithms": {
        "solver": {
            "phases": {
                "load at Job.scala": {"0": "Read", "the_rest": "Task Overhead Time"},
                "reduce at Job.scala": "Multiply",
            },
            "accumulable": {"name": "qr ms", "bucket": "QR"},
            "driver_labels": {"Multiply": -2, "Finalize": -1},
        }
    },
}

# Seconds per bucket after merging buckets, for the mean, min, median and max task.
_EXPECTED_BREAKDOWNS = {
    "Driver Compute Time": (3.0, 3.0, 3.0, 3.0),
    "Task Start Delay": (2.2, 0.7, 5.0, 1.0),
    "Executor Deserialize Time": (0.55, 0.45, 0.65, 0.65),
    "Scheduler Delay": (1.28 / 3, 0.42, 0.36, 0.5),
    "Finalize": (4.0, 4.0, 4.0, 4.0),
    "Multiply": (23 / 3, 6.4, 5.4, 11.2),
    "QR": (0.6, 0.6, 0.0, 1.2),
    "Read": (3.4, 2.3, 4.5, 4.5),
    "Task Overhead Time": (4.09, 3.68, 4.19, 4.5),
    "Time Waiting Until Stage End": (14 / 3, 9.05, 2.9, 0.65),
}


def get_expected_breakdown(mode: str = "mean") -> dict[str, float]:
    mode_index = ("mean", "min", "median", "max").index(mode)
    return {
        bucket: seconds[mode_index] for bucket, seconds in _EXPECTED_BREAKDOWNS.items()
    }


def write(output_dir: Path) -> str:
    """Write the run as input tables, with the same settings as ``CONFIG``."""
    return write_tables(
        output_dir,
        log_lines=LINES,
        runs=[(RUN_ID, "solver", 2, "logs/app-1")],
        phase_rules=[
            ("solver", "load at Job.scala", 0, "Read"),
            ("solver", "load at Job.scala", None, "Task Overhead Time"),
            ("solver", "reduce at Job.scala", None, "Multiply"),
        ],
        accumulables=[("solver", "qr ms", "QR")],
        driver_labels=[("solver", "Multiply", -2), ("solver", "Finalize", -1)],
    )
