"""Executor usage metrics: utilization, activity sessions and warm-up cost."""

from pyspark.sql import DataFrame

from runclock.functions.event_kinds import EXECUTOR_ADDED, EXECUTOR_REMOVED
from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import (
    EXECUTOR_KEY,
    RUN_KEY,
    STAGE_ATTEMPT_KEY,
    STAGE_EXECUTOR_KEY,
    TASK_KEY,
)
from runclock.operators.skew import (
    join_skewed_groups,
    preceding_max,
    with_window_columns,
    running_sum,
)
from runclock.profile import EventLog, Profile
from runclock.sources.scratch import materialize

SESSION_GAP_MS = 1_000

_LAUNCH_ORDER = ["launch_ms", "task_id"]


def _with_max_prior_finish(tasks: DataFrame) -> DataFrame:
    """Add ``reach_ms``: the latest finish time of the tasks launched earlier on the same executor."""
    intervals = tasks.select(*EXECUTOR_KEY, "task_id", "launch_ms", "finish_ms")
    return with_window_columns(
        intervals, EXECUTOR_KEY, _LAUNCH_ORDER, reach_ms=preceding_max("finish_ms")
    )


def compute_utilization(log: EventLog) -> DataFrame:
    """Compute each executor's lifetime, task time and core utilization.

    ``task_ms`` is the sum of task durations; ``busy_ms`` is the time with at least one task running.
    """
    added = (
        log[EXECUTOR_ADDED]
        .filter("executor_id IS NOT NULL")
        .groupBy(*EXECUTOR_KEY)
        .agg(
            *named(cores="min_by(cores, line_no)", added_ms="min_by(time_ms, line_no)")
        )
    )
    removed = (
        log[EXECUTOR_REMOVED]
        .groupBy(*EXECUTOR_KEY)
        .agg(*named(removals="count(*)", removed_ms="min_by(time_ms, line_no)"))
    )
    # A task with a negative duration finishes before any later launch, so it cannot affect busy_ms.
    agg_exprs = {
        "tasks": "count(*)",
        "task_ms": "sum(greatest(finish_ms - launch_ms, 0))",
        "busy_ms": "sum(greatest(finish_ms - greatest(launch_ms, reach_ms), 0))",
    }
    executors = (
        added.join(
            _with_max_prior_finish(log.tasks)
            .groupBy(*EXECUTOR_KEY)
            .agg(*named(**agg_exprs)),
            EXECUTOR_KEY,
            "full",
        )
        .join(removed, EXECUTOR_KEY, "left")
        .join(log.bounds, RUN_KEY, "left")
        .fillna(0, list(agg_exprs))
    )
    return with_sql_columns(
        executors, alive_ms="IF(removals > 0, removed_ms, end_ms) - added_ms"
    ).select(
        *EXECUTOR_KEY,
        "cores",
        "alive_ms",
        *agg_exprs,
        *named(
            utilization="IF(cores > 0 AND alive_ms > 0, task_ms / (cores * alive_ms), NULL)"
        ),
    )


def sessionize_tasks(tasks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Group each executor's tasks into sessions separated by idle gaps longer than ``gap_ms``."""
    flagged = with_sql_columns(
        _with_max_prior_finish(tasks.filter("finish_ms >= launch_ms")),
        opens=f"int(coalesce(launch_ms - reach_ms > {int(gap_ms)}, true))",
    )
    with_session_ids = with_window_columns(
        materialize(flagged.drop("reach_ms"), "spells"),
        EXECUTOR_KEY,
        _LAUNCH_ORDER,
        session=running_sum("opens"),
    )
    sessions = with_session_ids.groupBy(*EXECUTOR_KEY, "session").agg(
        *named(
            from_ms="min(launch_ms)",
            to_ms="max(finish_ms)",
            tasks="count(*)",
            task_ms="sum(finish_ms - launch_ms)",
        )
    )
    return sessions.drop("session")


def with_warmup_state(tasks: DataFrame) -> DataFrame:
    """Add ``warmth``: whether a task is its executor's first in the run, first in a stage, or neither."""
    first_in_stage = materialize(
        tasks.groupBy(*STAGE_EXECUTOR_KEY)
        .agg(
            *named(
                task_id="min_by(task_id, struct(launch_ms, task_id))",
                at_ms="min(launch_ms)",
            )
        )
        .drop("stage_id", "attempt"),
        "firsts",
    )
    first_in_run = first_in_stage.groupBy(*EXECUTOR_KEY).agg(
        *named(first_id="min_by(task_id, struct(at_ms, task_id))")
    )
    cold_start_tasks = join_skewed_groups(
        first_in_stage, first_in_run, EXECUTOR_KEY
    ).select(
        *TASK_KEY,
        *named(warmth="IF(task_id = first_id, 'first_in_run', 'first_in_stage')"),
    )
    return tasks.join(cold_start_tasks, TASK_KEY, "left").fillna("warm", ["warmth"])


def compute_warmup_cost(profile: Profile) -> DataFrame:
    """Aggregate the deserialization time of counted tasks by run and warm-up state."""
    counted_tasks = join_skewed_groups(
        profile.measured_tasks,
        profile.included_stages.select(*STAGE_ATTEMPT_KEY),
        STAGE_ATTEMPT_KEY,
        "left_semi",
    )
    return (
        with_warmup_state(counted_tasks)
        .groupBy("run_id", "warmth")
        .agg(
            *named(
                tasks="count(*)",
                total_ms="sum(deserialize_ms)",
                mean_ms="avg(deserialize_ms)",
                max_ms="max(deserialize_ms)",
            )
        )
    )
