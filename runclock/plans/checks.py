"""Reports that validate logs, settings and breakdowns, and catalog logged task metrics."""

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.event_kinds import TIMER_FIELDS, TASK_AND_STAGE_KINDS
from runclock.operators import catalogs, validation
from runclock.plans import jobs
from runclock.plans.inputs import (
    Source,
    open_lines,
    open_log,
    open_logs,
    open_runs,
    open_settings,
    report,
)
from runclock.profile import Profile
from runclock.sources.scratch import new_scratch_path


@report
def check_tasks(
    spark: SparkSession, source: Source, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Count the tasks excluded from each run's profile by reason, and validate timing invariants.

    One row per run with at least one event. Failed and excluded tasks are expected; missing bounds,
    metrics, stages or rules set ``ok`` to false, which raises an error if ``strict`` is set. Task
    violations are written to ``output``/tasks.
    """
    logs = open_logs(spark, source)
    settings = open_settings(spark, source)
    return jobs.check_logs(
        logs, settings, output or new_scratch_path(spark, "checks"), strict=strict
    )


@report
def log_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Detect missing task events by comparing logged tasks with each stage's reported task count.

    One row per run. A busy driver silently drops events, and the remaining tasks may not be
    representative, so the profile of a run with a low ``logged_share`` may be unreliable.
    """
    log = open_log(
        spark, source, TASK_AND_STAGE_KINDS, ["planned_tasks", "partition_index"]
    )
    return validation.log_completeness(log)


@report
def reconcile_run(spark: SparkSession, source: Source) -> DataFrame:
    """Verify that each breakdown sums to its run's wall time.

    One row per run and mode. Totals are adjusted for the tracked timer and for stages without
    counted tasks, so a non-zero ``residual_ms`` indicates an error.
    """
    return validation.reconcile_wall_time(open_runs(spark, source))


@report
def rule_audit(spark: SparkSession, source: Source, strict: bool = False) -> DataFrame:
    """Find missing phase rules, unused settings and invalid driver labels.

    One row per algorithm, finding and subject. Settings silently go stale as applications change.
    With ``strict``, findings that distort breakdowns raise an error; unused settings never do.
    """
    logs = open_logs(spark, source)
    settings = open_settings(spark, source)
    return jobs.audit_settings(logs, settings, strict=strict)


@report
def accumulable_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List the accumulables that each algorithm's tasks report.

    One row per algorithm and name. A good timer to track is reported by many tasks, is always
    numeric, and is in milliseconds.
    """
    profile = Profile(
        open_log(spark, source, TASK_AND_STAGE_KINDS, TIMER_FIELDS),
        open_settings(spark, source),
    )
    return catalogs.build_accumulable_catalog(profile)


@report
def time_metric_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List the time metrics logged by each Spark version, to detect schema drift.

    One row per version and metric. ``coverage`` is the share of that version's successful tasks
    that report the metric; a drop after an upgrade means a bucket's source metric is missing.
    """
    return catalogs.build_time_metric_catalog(open_lines(spark, source))
