"""Per-stage diagnostics for task launch delay and skew."""

from pyspark.sql import DataFrame

from runclock.functions.expressions import with_sql_columns, named, safe_divide
from runclock.keys import STAGE_ATTEMPT_KEY
from runclock.operators.skew import join_skewed_groups
from runclock.profile import Profile


def compute_launch_rate(profile: Profile) -> DataFrame:
    """Split each stage's start delay into launch ramp-up and time queued for a free core.

    The first wave consists of the tasks launched before any task finished. Its ramp-up shows how
    fast the driver schedules tasks; later tasks were queued.
    """
    first_finishes = profile.measured_tasks.groupBy(*STAGE_ATTEMPT_KEY).agg(
        *named(freed_ms="min(finish_ms)")
    )
    stages = profile.included_stages.select(*STAGE_ATTEMPT_KEY, "submit_ms").join(
        first_finishes, STAGE_ATTEMPT_KEY
    )
    tasks = with_sql_columns(
        join_skewed_groups(profile.measured_tasks, stages, STAGE_ATTEMPT_KEY),
        wave_ms="IF(launch_ms < freed_ms, launch_ms - submit_ms, NULL)",
        queued_ms="IF(launch_ms < freed_ms, NULL, launch_ms - submit_ms)",
    )
    ramp_up_sql = "max(wave_ms) - min(wave_ms)"
    return tasks.groupBy(*STAGE_ATTEMPT_KEY).agg(
        *named(
            tasks="count(*)",
            wave_tasks="count(wave_ms)",
            ramp_ms=ramp_up_sql,
            tasks_per_s=safe_divide("(count(wave_ms) - 1) * 1e3", ramp_up_sql),
            wave_delay_ms="avg(wave_ms)",
            queued_delay_ms="avg(queued_ms)",
        )
    )


def diagnose_skew(profile: Profile) -> DataFrame:
    """Compute each stage's skew in bytes read and run time, their correlation, and GC share."""
    has_variance_sql = "min(bytes_read) < max(bytes_read) AND min(run_ms) < max(run_ms)"
    pearson_sql = safe_divide(
        "covar_pop(bytes_read, run_ms)", "stddev_pop(bytes_read) * stddev_pop(run_ms)"
    )
    stage_stats = profile.measured_tasks.groupBy(*STAGE_ATTEMPT_KEY).agg(
        *named(
            tasks="count(*)",
            total_bytes="sum(bytes_read)",
            byte_skew=safe_divide("max(bytes_read)", "avg(bytes_read)"),
            time_skew=safe_divide("max(run_ms)", "avg(run_ms)"),
            correlation=f"IF({has_variance_sql}, greatest(-1, least(1, {pearson_sql})), NULL)",
            gc_share=safe_divide("sum(coalesce(gc_ms, 0))", "sum(run_ms)"),
        )
    )
    return stage_stats.join(profile.included_stages, STAGE_ATTEMPT_KEY, "left_semi")
