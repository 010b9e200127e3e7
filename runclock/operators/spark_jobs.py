"""Summaries and time breakdowns of a profiled run's Spark jobs, one per action."""

from pyspark.sql import DataFrame

from runclock.functions.buckets import DRIVER
from runclock.functions.event_kinds import JOB_END, JOB_START
from runclock.functions.expressions import named
from runclock.keys import JOB_KEY, STAGE_ID_KEY
from runclock.operators.breakdown import (
    ms_to_decimal_ns,
    compute_task_contributions,
    sum_as_seconds,
)
from runclock.operators.representatives import MEAN, get_representative_tasks
from runclock.profile import EventLog, Profile


def _map_stages_to_jobs(log: EventLog) -> DataFrame:
    """Map each stage to the first ``job_id`` that lists it, since later jobs reuse its output."""
    job_stages = log[JOB_START].selectExpr(*JOB_KEY, "explode(stage_ids) AS stage_id")
    return job_stages.groupBy(*STAGE_ID_KEY).agg(*named(job_id="min(job_id)"))


def build_job_table(log: EventLog) -> DataFrame:
    """Return one row per started job; its end time and ``result`` are null until it finishes.

    ``run_stages`` counts the ``listed_stages`` that the job itself ran; the others were skipped or
    never completed. ``stage_ms`` is the total duration of all attempts of the stages it ran.
    """
    agg_exprs = {"run_stages": "count(*)", "stage_ms": "sum(duration_ms)"}
    job_totals = (
        log.stages.groupBy(*STAGE_ID_KEY)
        .agg(*named(duration_ms="sum(duration_ms)"))
        .join(_map_stages_to_jobs(log), STAGE_ID_KEY)
        .groupBy(*JOB_KEY)
        .agg(*named(**agg_exprs))
    )
    jobs = (
        log[JOB_START]
        .join(log[JOB_END].drop("line_no"), JOB_KEY, "left")
        .join(job_totals, JOB_KEY, "left")
    )
    stage_count_sql = (
        "bigint(coalesce(array_size(array_distinct(array_compact(stage_ids))), 0))"
    )
    return jobs.fillna(0, list(agg_exprs)).select(
        *JOB_KEY,
        "submit_ms",
        "complete_ms",
        *named(duration_ms="complete_ms - submit_ms"),
        "result",
        *named(listed_stages=stage_count_sql),
        *agg_exprs,
    )


def job_breakdown(profile: Profile, mode: str = MEAN, fold: bool = True) -> DataFrame:
    """Compute ``seconds`` per job and bucket from the representative task of each stage it ran.

    Driver time is the job's duration minus its stage time, or 0 if the job has not finished.
    """
    representatives = get_representative_tasks(profile, [mode]).join(
        _map_stages_to_jobs(profile.log), STAGE_ID_KEY
    )
    driver_time = build_job_table(profile.log).select(
        *JOB_KEY,
        *named(
            bucket=f"'{DRIVER}'",
            ns=ms_to_decimal_ns("coalesce(duration_ms - stage_ms, 0)"),
        ),
    )
    contributions = (
        compute_task_contributions(representatives, JOB_KEY, fold)
        .drop("divisor")
        .unionByName(driver_time)
    )
    return contributions.groupBy(*JOB_KEY, "bucket").agg(
        *named(seconds=sum_as_seconds())
    )
