"""Tuning metrics for an algorithm's phases: overhead, resource usage and data locality."""

from pyspark.sql import DataFrame

from runclock.functions.buckets import sql_in_list
from runclock.functions.expressions import (
    NS_PER_MS,
    with_sql_columns,
    named,
    safe_divide,
)
from runclock.keys import STAGE_ATTEMPT_KEY
from runclock.profile import Profile

# Spark's locality levels, from most to least local. Unrecognized levels sort last.
LOCALITY_LEVELS = ("PROCESS_LOCAL", "NODE_LOCAL", "NO_PREF", "RACK_LOCAL", "ANY")

_PHASE_KEY = ["algo", "phase"]


def _get_registered_stages(profile: Profile) -> DataFrame:
    return profile.included_stages.filter("algo IS NOT NULL").select(
        *STAGE_ATTEMPT_KEY, *_PHASE_KEY
    )


def phase_overheads(profile: Profile) -> DataFrame:
    """Break down each phase's stage time across all runs, using per-stage task averages.

    Unlike the run breakdown, which aggregates waits and overheads over a whole run, this attributes
    them to the phase that incurred them. The four components sum to ``stage_s``.
    """
    compute_ms_sql = f"compute_ns / {NS_PER_MS}"
    time_exprs = {
        "stage_s": "stage_ms",
        "compute_s": compute_ms_sql,
        "start_delay_s": "start_delay_ms",
        "overhead_s": f"duration_ms - {compute_ms_sql}",
        "end_wait_s": "end_wait_ms",
    }
    phase_totals = (
        profile.counted_tasks.filter("algo IS NOT NULL")
        .groupBy(*STAGE_ATTEMPT_KEY, *_PHASE_KEY)
        .agg(*named(**{name: f"avg({expr})" for name, expr in time_exprs.items()}))
        .groupBy(*_PHASE_KEY)
        .agg(
            *named(
                stages="count(*)", **{name: f"sum({name}) / 1e3" for name in time_exprs}
            )
        )
    )
    return with_sql_columns(
        phase_totals, compute_share=safe_divide("compute_s", "stage_s")
    )


def phase_resources(profile: Profile) -> DataFrame:
    """Aggregate CPU, garbage collection, spill and result size metrics for each phase.

    ``cpu_share`` covers only tasks that log CPU time, which older Spark versions do not report.
    """
    agg_exprs = {
        "tasks": "count(*)",
        "run_ms": "sum(run_ms)",
        "cpu_ms": "sum(cpu_ns / 1e6)",
        "run_ms_with_cpu": "sum(IF(cpu_ns IS NULL, 0, run_ms))",
        "gc_ms": "sum(coalesce(gc_ms, 0))",
        "spilling_tasks": "count_if(spilled_bytes > 0)",
        "spilled_bytes": "sum(coalesce(spilled_bytes, 0))",
        "result_bytes": "sum(coalesce(result_bytes, 0))",
    }
    phase_totals = (
        profile.measured_tasks.groupBy(*STAGE_ATTEMPT_KEY)
        .agg(*named(**agg_exprs))
        .join(_get_registered_stages(profile), STAGE_ATTEMPT_KEY)
        .groupBy(*_PHASE_KEY)
        .agg(*named(**{name: f"sum({name})" for name in agg_exprs}))
    )
    derived_columns = named(
        run_s="run_ms / 1e3",
        cpu_share=safe_divide("cpu_ms", "run_ms_with_cpu"),
        gc_share=safe_divide("gc_ms", "run_ms"),
    )
    volume_columns = ["spilling_tasks", "spilled_bytes", "result_bytes"]
    return phase_totals.select(*_PHASE_KEY, "tasks", *derived_columns, *volume_columns)


def locality_penalty(profile: Profile) -> DataFrame:
    """Compute the task slowdown for each algorithm and locality level.

    Only stages with tasks at two or more levels are compared. ``slowdown`` is the geometric mean of
    each task's run time relative to the tasks at its stage's most local level.
    """
    stage_window = f"OVER (PARTITION BY {', '.join(STAGE_ATTEMPT_KEY)})"
    locality_stats = (
        profile.measured_tasks.filter("locality IS NOT NULL AND run_ms > 0")
        .groupBy(*STAGE_ATTEMPT_KEY, "locality")
        .agg(*named(tasks="count(*)", log_ms="sum(ln(run_ms))"))
    )
    rank_sql = f"array_position(array{sql_in_list(LOCALITY_LEVELS)}, locality)"
    baseline_sql = f"min_by(log_ms / tasks, struct({rank_sql} = 0, {rank_sql}, locality)) {stage_window}"
    mixed_locality_stats = with_sql_columns(
        locality_stats, levels=f"count(*) {stage_window}", usual=baseline_sql
    ).filter("levels > 1")
    return (
        mixed_locality_stats.join(_get_registered_stages(profile), STAGE_ATTEMPT_KEY)
        .groupBy("algo", "locality")
        .agg(
            *named(
                stages="count(*)",
                tasks="sum(tasks)",
                slowdown="exp(sum(log_ms - tasks * usual) / sum(tasks))",
            )
        )
    )
