"""Data quality checks for event logs, settings audits and breakdown reconciliation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from runclock.functions.buckets import with_bucket_slots
from runclock.functions.expressions import (
    NS_PER_MS,
    with_sql_columns,
    named,
    safe_divide,
)
from runclock.keys import RUN_KEY, STAGE_ATTEMPT_KEY
from runclock.operators.breakdown import aggregate_breakdown
from runclock.operators.representatives import (
    MEAN,
    RANKED_MODES,
    get_representative_tasks,
)
from runclock.operators.tasks import HAS_METRICS, TIMING_INVARIANTS_HOLD, join_stages
from runclock.profile import EventLog, Profile
from runclock.sources.scratch import materialize

# Rules that exclude a task from the profile. Only the first matching rule is reported.
EXCLUSION_RULES = {
    "failed": "failed",
    "no_metrics": f"NOT {HAS_METRICS}",
    "no_stage": "submit_ms IS NULL",
    "excluded": "excluded",
}
# Rules that flag anomalies in counted tasks. Every matching rule is reported.
ANOMALY_RULES = {
    "negative": "smallest_ns < 0",
    "timer_over": f"timer_ns > run_ms * {NS_PER_MS}",
    "unmapped": "NOT mapped",
    "broken": f"NOT {TIMING_INVARIANTS_HOLD}",
}
SERIOUS_FINDINGS = ("unmapped_call_site", "label_clash", "label_out_of_range")
RESIDUAL_TOLERANCE_MS = 100


class ValidationError(ValueError):
    """Raised when logs or settings fail a strict validation check."""


def raise_on_violations(
    violations: DataFrame, message: str, max_examples: int = 5
) -> None:
    """Raise ``ValidationError`` with sample rows if ``violations`` is not empty."""
    if sample_rows := violations.take(max_examples):
        raise ValidationError(
            f"{message}, for example: {[row.asDict() for row in sample_rows]}"
        )


def find_task_violations(profile: Profile) -> DataFrame:
    """Return one row per task and exclusion or anomaly ``reason``."""
    tasks, slots = with_bucket_slots(
        join_stages(profile.log.tasks, profile.stages, "left")
    )
    durations_sql = ", ".join(
        f"IF({slot.name} IS NULL, NULL, {slot.ns})" for slot in slots
    )
    exclusion_cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in EXCLUSION_RULES.items()
    )
    reasons = ["_left_out"] + [
        f"IF(_left_out IS NULL AND ({condition}), '{name}', NULL)"
        for name, condition in ANOMALY_RULES.items()
    ]
    flagged = with_sql_columns(
        tasks,
        _left_out=f"CASE {exclusion_cases} END",
        smallest_ns=f"least({durations_sql})",
    )
    unpivoted = flagged.selectExpr(
        *STAGE_ATTEMPT_KEY,
        "task_id",
        "executor_id",
        f"stack({len(reasons)}, {', '.join(reasons)}) AS reason",
    )
    return unpivoted.filter("reason IS NOT NULL")


def summarize_task_validation(profile: Profile, violations: DataFrame) -> DataFrame:
    """Return each run's task count, violation counts by reason and ``ok`` status."""
    reasons = [*EXCLUSION_RULES, *ANOMALY_RULES]
    task_counts = profile.log.tasks.groupBy("run_id").agg(*named(tasks="count(*)"))
    violation_counts = violations.groupBy("run_id").agg(
        *named(**{reason: f"count_if(reason = '{reason}')" for reason in reasons})
    )
    runs = (
        profile.log.run_ids.join(task_counts, RUN_KEY, "left")
        .join(violation_counts, RUN_KEY, "left")
        .join(profile.log.bounds, RUN_KEY, "left")
        .fillna(0, ["tasks", *reasons])
    )
    runs = with_sql_columns(
        runs,
        counted=f"tasks - ({' + '.join(EXCLUSION_RULES)})",
        has_bounds="start_ms IS NOT NULL AND end_ms IS NOT NULL",
    )
    status_cols = named(
        ok="has_bounds AND no_metrics + no_stage + unmapped + broken = 0"
    )
    return runs.select(
        "run_id",
        "tasks",
        *EXCLUSION_RULES,
        "counted",
        *ANOMALY_RULES,
        "has_bounds",
        *status_cols,
    )


def log_completeness(log: EventLog) -> DataFrame:
    """Count the task-end events missing from each log, which would bias stage profiles.

    A successful stage reports how many partitions it computed. Partitions without a non-failed
    task are counted in ``missing_tasks``. A task with no partition index counts as a distinct
    partition. Stages that report no task count are skipped.
    """
    logged_counts = (
        log.tasks.filter("NOT failed")
        .groupBy(*STAGE_ATTEMPT_KEY)
        .agg(
            *named(
                logged="count(DISTINCT partition_index) + count_if(partition_index IS NULL)"
            )
        )
    )
    stages = log.stages.filter("NOT failed AND planned_tasks >= 0").join(
        logged_counts, STAGE_ATTEMPT_KEY, "left"
    )
    with_missing = with_sql_columns(
        stages, missing="greatest(planned_tasks - coalesce(logged, 0), 0)"
    )
    return with_missing.groupBy("run_id").agg(
        *named(
            stages="count(*)",
            incomplete_stages="count_if(missing > 0)",
            planned_tasks="sum(planned_tasks)",
            missing_tasks="sum(missing)",
            logged_share=safe_divide(
                "sum(planned_tasks - missing)", "sum(planned_tasks)"
            ),
        )
    )


def reconcile_wall_time(
    profile: Profile, modes: Sequence[str] = (MEAN, *RANKED_MODES)
) -> DataFrame:
    """Reconcile each breakdown's total with the run's wall time.

    A breakdown double-counts the tracked accumulable and omits stages without counted tasks.
    ``residual_ms`` is the difference after adjusting for both, and should be 0.
    """
    group_cols = ["run_id", "mode"]
    representatives = materialize(
        get_representative_tasks(profile, modes), "representatives"
    )
    gaps = materialize(
        profile.gaps.select("run_id", "bucket", "gap_ms", "closing"), "gaps"
    )
    breakdowns = aggregate_breakdown(representatives, gaps, modes, fold=True)
    totals = breakdowns.groupBy(*group_cols).agg(*named(total_s="sum(seconds)"))
    profiled_totals = (
        representatives.join(
            profile.stages.select(*STAGE_ATTEMPT_KEY, "duration_ms"), STAGE_ATTEMPT_KEY
        )
        .groupBy(*group_cols)
        .agg(
            *named(
                timer_s="sum(timer_ns / divisor) / 1e9", profiled_ms="sum(duration_ms)"
            )
        )
    )
    stage_totals = profile.stages.groupBy("run_id").agg(
        *named(stage_ms="sum(duration_ms)")
    )
    overlap_counts = gaps.groupBy("run_id").agg(
        *named(negative_gaps="count_if(gap_ms < 0)")
    )
    runs = stage_totals.join(overlap_counts, RUN_KEY).join(
        profile.log.bounds, RUN_KEY, "left"
    )
    reconciliation = with_sql_columns(
        totals.join(profiled_totals, group_cols, "left").join(runs, RUN_KEY),
        wall_ms="end_ms - start_ms",
        accumulable_s="coalesce(timer_s, 0)",
        unprofiled_ms="stage_ms - coalesce(profiled_ms, 0)",
    )
    residual_sql = (
        "bigint(round(wall_ms - unprofiled_ms - (total_s - accumulable_s) * 1e3))"
    )
    return with_sql_columns(reconciliation, residual_ms=residual_sql).select(
        *group_cols,
        "wall_ms",
        "total_s",
        "accumulable_s",
        "unprofiled_ms",
        "residual_ms",
        "negative_gaps",
        *named(ok=f"coalesce(abs(residual_ms) < {RESIDUAL_TOLERANCE_MS}, false)"),
    )


def audit_settings(profile: Profile) -> DataFrame:
    """Find missing rules, unused settings and invalid driver labels for each algorithm.

    ``runs`` is the number of affected runs, or 0 for an unused setting.
    """
    stages = profile.stages.filter("algo IS NOT NULL")
    unmapped = (
        stages.filter("NOT mapped AND NOT excluded")
        .groupBy("algo", "call_site")
        .agg(*named(runs="count(DISTINCT run_id)"))
        .selectExpr(
            "algo", "'unmapped_call_site' AS finding", "call_site AS subject", "runs"
        )
    )
    invalid_labels = _find_invalid_labels(stages, profile.settings.driver_labels)
    return unmapped.unionByName(invalid_labels).unionByName(
        _find_unused_settings(profile)
    )


def _find_invalid_labels(stages: DataFrame, labels: DataFrame) -> DataFrame:
    """Find driver labels that are out of range or target the same gap.

    Validity depends only on a run's gap count, so runs are grouped by that count first.
    """
    runs_by_gap_count = (
        stages.groupBy("algo", "run_id")
        .agg(*named(gaps="count(*) + 1"))
        .groupBy("algo", "gaps")
        .agg(*named(runs="count(*)"))
    )
    resolved_labels = with_sql_columns(
        runs_by_gap_count.join(labels, "algo"),
        target="IF(gap_index < 0, gaps + gap_index, gap_index)",
    )
    flagged = with_sql_columns(
        resolved_labels,
        subject="bucket",
        finding="""CASE WHEN target < 0 OR target >= gaps THEN 'label_out_of_range'
                        WHEN count(*) OVER (PARTITION BY algo, gaps, target) > 1 THEN 'label_clash'
                   END""",
    )
    return (
        flagged.filter("finding IS NOT NULL")
        .groupBy("algo", "finding", "subject")
        .agg(*named(runs="sum(runs)"))
    )


def _find_unused_settings(profile: Profile) -> DataFrame:
    def find_unused(
        finding: str, subject_sql: str, configured: DataFrame, used: DataFrame
    ) -> DataFrame:
        return configured.subtract(used.distinct()).selectExpr(
            "algo", f"'{finding}' AS finding", f"{subject_sql} AS subject", "0L AS runs"
        )

    settings = profile.settings
    findings = [
        find_unused(
            "unused_rule",
            "concat_ws(':', call_site, string(stage_id))",
            settings.phase_rules.select("algo", "call_site", "stage_id"),
            profile.stages.filter("mapped").select(
                "algo", "call_site", "rule_stage_id"
            ),
        ),
        find_unused(
            "unused_exclusion",
            "string(stage_id)",
            settings.excluded_stages.select("algo", "stage_id"),
            profile.stages.filter("excluded").select("algo", "stage_id"),
        ),
        find_unused(
            "unseen_accumulable",
            "accum_name",
            settings.accumulables.select("algo", "accum_name"),
            profile.counted_tasks.filter("timer_matches > 0").select(
                "algo", "timer_name"
            ),
        ),
    ]
    return reduce(DataFrame.union, findings).distinct()
