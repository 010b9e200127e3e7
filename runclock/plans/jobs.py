"""End-to-end batch jobs that read logs and settings and publish tables.

``logs`` is either raw lines (from a table or ``read_log_files``) or a decoded ``EventLog``. Every
``output`` must be a new path. Each job returns its main result, read back from its output.
"""

from pyspark.sql import DataFrame

from runclock.functions.event_kinds import (
    APPLICATION_KINDS,
    LAST_EVENT,
    TIMER_FIELDS,
    TASK_AND_STAGE_KINDS,
)
from runclock.operators import charts, comparison, validation
from runclock.operators.breakdown import runtime_breakdown
from runclock.operators.representatives import MEAN, TIME_TO_FINISH, validate_modes
from runclock.operators.stages import with_registry
from runclock.operators.tasks import TIMING_INVARIANTS_HOLD
from runclock.profile import Logs, Profile
from runclock.sources.run_choice import RunChoice
from runclock.sources.scratch import materialize
from runclock.sources.settings import Settings
from runclock.sources.tables import publish


def _compute_validated_breakdown(
    logs: Logs, settings: Settings, mode: str, **options
) -> DataFrame:
    validate_modes([mode])
    profile = Profile.for_report(
        logs, settings, (*TASK_AND_STAGE_KINDS, *APPLICATION_KINDS), TIMER_FIELDS
    )
    if mode != MEAN:
        # Mean mode validates every task inline. Other modes use only a few tasks, so check all here.
        invalid_tasks = profile.counted_tasks.filter(
            f"NOT {TIMING_INVARIANTS_HOLD}"
        ).select("run_id", "task_id")
        validation.raise_on_violations(invalid_tasks, "tasks break a timing identity")
    return runtime_breakdown(profile, mode, **options)


def publish_breakdown(
    logs: Logs,
    settings: Settings,
    output: str,
    *,
    mode: str = MEAN,
    key: str = TIME_TO_FINISH,
    fold: bool = True,
    subtract_accumulable: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Validate every counted task's timings and write the runtime breakdown, sorted by run.

    See ``breakdown_by_mode`` for the options.
    """
    options = {
        "key": key,
        "fold": fold,
        "subtract_accumulable": subtract_accumulable,
        "seed": seed,
    }
    breakdown = _compute_validated_breakdown(logs, settings, mode, **options)
    return publish(breakdown, output, ["run_id", "bucket"])


def publish_scaling_chart(
    logs: Logs, settings: Settings, output: str, *, mode: str = MEAN, fold: bool = True
) -> DataFrame:
    """Write stacked bar chart data for all registered runs, sorted by algorithm and cluster size."""
    breakdown = _compute_validated_breakdown(logs, settings, mode, fold=fold)
    chart = charts.build_scaling_chart(
        breakdown, settings.runs, settings.bucket_layouts
    )
    return publish(chart, output, ["algo", "bar", "position"])


def publish_comparison(
    logs: Logs,
    settings: Settings,
    baseline: DataFrame,
    output: str,
    *,
    keep_baseline_only: bool = False,
) -> DataFrame:
    """Write a per-bucket comparison of every run with the ``baseline``, sorted by run."""
    if isinstance(logs, DataFrame):
        logs = RunChoice.at_least(
            comparison.get_comparable_runs(settings.runs, baseline)
        )(logs)
    breakdown = with_registry(
        _compute_validated_breakdown(logs, settings, MEAN), settings.runs
    )
    if keep_baseline_only:
        breakdown = materialize(breakdown, "breakdown")
    comparison_df = comparison.compare_to_baseline(
        breakdown, baseline, keep_baseline_only
    )
    return publish(comparison_df, output, ["run_id", "platform", "position"])


def check_logs(
    logs: Logs, settings: Settings, output: str, *, strict: bool = False
) -> DataFrame:
    """Write task violations to ``output/tasks`` and a per-run validation summary to ``output/runs``.

    With ``strict``, raise ``ValidationError`` after writing both if any run fails validation.
    """
    kinds = (*TASK_AND_STAGE_KINDS, *APPLICATION_KINDS, LAST_EVENT)
    profile = Profile.for_report(logs, settings, kinds, TIMER_FIELDS)
    violations = validation.find_task_violations(profile)
    violations = publish(violations, f"{output}/tasks", ["run_id", "task_id"])
    summary = publish(
        validation.summarize_task_validation(profile, violations),
        f"{output}/runs",
        ["run_id"],
    )
    if strict:
        validation.raise_on_violations(
            summary.filter("NOT ok"), "runs failed their checks"
        )
    return summary


def audit_settings(
    logs: Logs, settings: Settings, *, strict: bool = False
) -> DataFrame:
    """Validate the settings against all logs and return the findings without publishing them.

    With ``strict``, raise ``ValidationError`` on an unmapped call site or a conflicting or
    out-of-range label.
    """
    profile = Profile.for_report(logs, settings, TASK_AND_STAGE_KINDS, TIMER_FIELDS)
    findings = validation.audit_settings(profile)
    if strict:
        findings = materialize(findings, "findings")
        serious_findings = findings.filter(
            findings["finding"].isin(*validation.SERIOUS_FINDINGS)
        )
        validation.raise_on_violations(
            serious_findings, "the settings do not fit the logs"
        )
    return findings
