"""Reports on the event logs: lines, runs, jobs, stages and driver gaps."""

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.event_kinds import (
    APPLICATION_KINDS,
    EXECUTOR_ADDED,
    JOB_KINDS,
    LAST_EVENT,
    PROFILED_KINDS,
    STAGE_COMPLETED,
    TASK_AND_STAGE_KINDS,
)
from runclock.functions.expressions import named
from runclock.keys import RUN_KEY, STAGE_ATTEMPT_KEY
from runclock.operators import runs, spark_jobs, stages
from runclock.operators.decode import classify_lines
from runclock.plans.inputs import (
    Source,
    open_kind,
    open_lines,
    open_log,
    open_profile,
    open_settings,
    open_stages,
    report,
)


def _load_stages_with_settings(spark: SparkSession, source: Source) -> DataFrame:
    log = open_kind(spark, source, STAGE_COMPLETED)
    return stages.apply_settings(log.stages, open_settings(spark, source))


@report
def scan_event_log(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each distinct log line as an event, blank or malformed.

    One row per deduplicated line. Use it to check how much of the input cannot be parsed before
    relying on downstream reports. A truncated line is malformed even if its prefix is valid.
    """
    lines = classify_lines(open_lines(spark, source))
    return lines.select("run_id", "line_no", "status", "event").distinct()


@report
def scan_runs(spark: SparkSession, source: Source) -> DataFrame:
    """List every input log with its algorithm, cluster size and distinct line count.

    One row per log. No JSON is parsed, so this is a cheap way to see which logs have arrived and
    which are missing from the run registry.
    """
    line_counts = (
        open_lines(spark, source)
        .groupBy("run_id")
        .agg(*named(lines="count(DISTINCT line_no)"))
    )
    enriched = stages.with_registry(
        line_counts, open_settings(spark, source).runs, "left"
    )
    return enriched.select("run_id", "algo", "nodes", "lines")


@report
def filter_event_type(
    spark: SparkSession, source: Source, kind: str = EXECUTOR_ADDED.name
) -> DataFrame:
    """Return the events of one kind with their typed fields; defaults to executor-added events.

    One row per deduplicated event. ``kind`` is the event name without its prefix, such as
    'TaskEnd'.
    """
    kinds_by_name = {
        event_kind.name: event_kind
        for event_kind in PROFILED_KINDS
        if event_kind.fields
    }
    if kind not in kinds_by_name:
        raise ValueError(
            f"unknown kind of event {kind!r}; choose from {list(kinds_by_name)}"
        )
    return open_kind(
        spark, source, kinds_by_name[kind], details=kinds_by_name[kind].fields
    )[kinds_by_name[kind]]


@report
def app_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first start and first end timestamp logged by each application.

    One row per run that logged either, in epoch milliseconds. A missing end means that the run is
    still in progress or that its log was truncated.
    """
    return open_log(spark, source, APPLICATION_KINDS).bounds


@report
def executor_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the executor-added events of each run.

    One row per run with at least one event. Replacement executors are included, so a count above
    the cluster size suggests lost executors.
    """
    log = open_log(spark, source, [EXECUTOR_ADDED, LAST_EVENT])
    return log.run_ids.join(log.executor_counts, RUN_KEY, "left").fillna(
        0, ["executors"]
    )


@report
def run_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each run's start and end, executors, stages, tasks, driver time and run time.

    One row per run with at least one event; a good starting point for analysis. ``net_s`` omits
    excluded stages, and ``padded_s`` counts startup and shutdown a second time. Times are null
    until both the start and end of the run are known.
    """
    kinds = (*TASK_AND_STAGE_KINDS, *APPLICATION_KINDS, EXECUTOR_ADDED, LAST_EVENT)
    return runs.run_summary(open_profile(spark, source, kinds))


@report
def run_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return the wall-clock, net and padded time of every run that started and ended.

    One row per run. ``net_s`` omits excluded stages and is the metric to use when comparing runs;
    ``padded_s`` adds the first and last driver gaps to it.
    """
    times = runs.run_times(open_stages(spark, source))
    return times.filter("wall_s IS NOT NULL").select(
        "run_id", "wall_s", "net_s", "padded_s"
    )


@report
def job_table(spark: SparkSession, source: Source) -> DataFrame:
    """List each run's jobs with their duration, result and executed stages.

    One row per started job, which is one action of the profiled program. A stage listed by several
    jobs is attributed to the first, since later jobs only reuse its output.
    """
    return spark_jobs.build_job_table(
        open_log(spark, source, (*JOB_KINDS, STAGE_COMPLETED))
    )


@report
def stage_names(spark: SparkSession, source: Source) -> DataFrame:
    """List each run's distinct stage names and call sites, for use in writing phase rules.

    One row per run and stage name, with the number of completions under that name. A phase rule
    matches ``call_site`` exactly.
    """
    return stages.extract_stage_names(open_lines(spark, source))


@report
def stage_table(spark: SparkSession, source: Source) -> DataFrame:
    """List the completed stage attempts with their timestamps, phase and exclusion flag.

    One row per attempt, including failed attempts. Duplicate completion events resolve to the later
    line. If no rule matches, ``mapped`` is false and the phase defaults to the call site.
    """
    return _load_stages_with_settings(spark, source).select(
        *STAGE_ATTEMPT_KEY,
        *("stage_name", "call_site", "submit_ms", "complete_ms", "duration_ms"),
        *("failed", "phase", "mapped", "excluded"),
    )


@report
def stage_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stage's duration from submission to completion.

    One row per completed attempt. Settings do not affect the result.
    """
    return open_kind(spark, source, STAGE_COMPLETED).stages.select(
        *STAGE_ATTEMPT_KEY, "duration_ms"
    )


@report
def stage_call_site(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stage's call site: its name without the line number.

    One row per completed attempt. Rules match on call site, so they remain valid when code only
    moves within a file.
    """
    return open_kind(spark, source, STAGE_COMPLETED).stages.select(
        *STAGE_ATTEMPT_KEY, "call_site"
    )


@report
def assign_phase(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stage's phase and the rule, if any, that assigned it.

    One row per completed attempt. ``rule_stage_id`` is set when a stage-specific rule overrode the
    general rule for the call site.
    """
    return _load_stages_with_settings(spark, source).select(
        *STAGE_ATTEMPT_KEY, "algo", "call_site", "phase", "mapped", "rule_stage_id"
    )


@report
def driver_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the driver gaps before, between and after stages, each with its bucket.

    A run with n stages has n + 1 rows; driver labels reference ``gap_index``. Overlapping stages
    produce negative gaps, which are kept so that gaps and stages still sum to the run time.
    """
    gaps = open_stages(spark, source).gaps
    return gaps.select("run_id", "gap_index", "after_stage_id", "gap_ms", "bucket")


@report
def label_driver_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each run's driver gaps by bucket, grouping labelled gaps under their label.

    One row per run and bucket. Labels attribute serial steps, such as a local solve between two
    stages, to the algorithm rather than the framework.
    """
    gaps = driver_gaps(spark, source)
    return gaps.groupBy("run_id", "bucket").agg(
        *named(gaps="count(*)", gap_ms="sum(gap_ms)")
    )


@report
def driver_time(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each run's known driver gaps, even if the run has no start or end event yet.

    One row per run with at least one stage. Adding executors cannot reduce this time.
    """
    gaps = driver_gaps(spark, source)
    return gaps.groupBy("run_id").agg(
        *named(known_gaps="count(gap_ms)", gap_ms="sum(gap_ms)")
    )
