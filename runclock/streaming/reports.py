"""Live report definitions. Each uses the same operator as its batch counterpart."""

from pyspark.sql import DataFrame

from runclock.functions.event_kinds import (
    APPLICATION_KINDS,
    APPLICATION_END,
    EXECUTOR_KINDS,
    LAST_EVENT,
    STAGE_COMPLETED,
    STAGE_SUBMITTED,
    TASK_END,
    TIMER_FIELDS,
    TASK_AND_STAGE_KINDS,
)
from runclock.keys import STAGE_BUCKET_KEY
from runclock.operators import concurrency, executors, runs, stragglers
from runclock.operators.breakdown import runtime_breakdown
from runclock.operators.representatives import MEAN, get_representative_buckets
from runclock.profile import Profile
from runclock.streaming.incremental import LiveReport

_STAGE_SCOPE = {"stage_id": "stage_id", "attempt": "attempt"}


def _compute_mean_task_buckets(profile: Profile) -> DataFrame:
    return get_representative_buckets(profile, [MEAN]).select(
        *STAGE_BUCKET_KEY, "tasks", "seconds"
    )


# Status of each run: whether it has finished, completed and open stages, and active executors.
RUN_STATUS = LiveReport(
    lambda profile: runs.run_status(profile.log),
    kinds=(
        *APPLICATION_KINDS,
        *EXECUTOR_KINDS,
        STAGE_SUBMITTED,
        STAGE_COMPLETED,
        LAST_EVENT,
    ),
)

# Mean task profile per stage, emitted on stage completion and updated by late-arriving lines.
STAGE_PROFILES = LiveReport(
    _compute_mean_task_buckets,
    kinds=TASK_AND_STAGE_KINDS,
    details=TIMER_FIELDS,
    scope=_STAGE_SCOPE,
    awaits=STAGE_COMPLETED,
)

# Runtime breakdown per run, emitted on application end and updated by late-arriving lines.
RUNTIME_BREAKDOWN = LiveReport(
    runtime_breakdown,
    kinds=(*TASK_AND_STAGE_KINDS, *APPLICATION_KINDS),
    details=TIMER_FIELDS,
    awaits=APPLICATION_END,
)

# Counts of finished, failed and late-arriving tasks per run and one-minute event-time window.
TASK_THROUGHPUT = LiveReport(
    lambda profile: concurrency.compute_throughput(profile.log.tasks),
    kinds=(TASK_END,),
    keep=("collected_at",),
    scope={"window_ms": concurrency.finish_window_sql()},
)

# Activity sessions per executor. A late task can merge two sessions into one that replaces both.
EXECUTOR_SESSIONS = LiveReport(
    lambda profile: executors.sessionize_tasks(profile.log.tasks),
    kinds=(TASK_END,),
    scope={"executor_id": "executor_id"},
)

# One alert per completed stage with stragglers, retracted if late-arriving lines invalidate it.
STRAGGLER_ALERTS = LiveReport(
    stragglers.straggler_alerts,
    kinds=TASK_AND_STAGE_KINDS,
    scope=_STAGE_SCOPE,
    awaits=STAGE_COMPLETED,
)

LIVE_REPORTS = {
    "run_status": RUN_STATUS,
    "stage_profiles": STAGE_PROFILES,
    "runtime_breakdown": RUNTIME_BREAKDOWN,
    "task_throughput": TASK_THROUGHPUT,
    "executor_sessions": EXECUTOR_SESSIONS,
    "straggler_alerts": STRAGGLER_ALERTS,
}
