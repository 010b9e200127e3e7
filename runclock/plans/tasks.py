"""Task-level reports, with one or more rows per task."""

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.buckets import bucket_rows
from runclock.functions.event_kinds import TASK_END
from runclock.functions.expressions import named
from runclock.keys import TASK_KEY
from runclock.operators import catalogs, selections, timelines
from runclock.operators.tasks import join_stages
from runclock.plans.inputs import (
    Source,
    restrict_inputs_to_runs,
    open_buckets,
    open_kind,
    open_lines,
    open_profile,
    open_settings,
    open_table,
    report,
)

_PLACEMENT_COLUMNS = ["stage_id", "attempt", "executor_id"]


@report
def task_table(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten task-end events into one typed row per task, including failed tasks.

    Duplicate task-end events resolve to the earlier line. Metrics keep their logged units, as
    indicated by the column names, and are null when missing from the event.
    """
    columns = [
        *("host", "locality", "reason", "failed", "killed", "speculative"),
        *(
            "launch_ms",
            "finish_ms",
            "deserialize_ms",
            "run_ms",
            "serialize_ms",
            "gc_ms",
        ),
        *("fetch_wait_ms", "shuffle_write_ns", "getting_result_ms", "bytes_read"),
    ]
    return open_kind(spark, source, TASK_END, columns).tasks.select(
        *TASK_KEY, *_PLACEMENT_COLUMNS, *columns
    )


@report
def drop_failed_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Filter out failed tasks, keeping killed and speculative tasks with their flags.

    One row per task. A failed attempt does not reflect how long the work takes, so all profiles
    exclude it.
    """
    flag_columns = ["killed", "speculative"]
    tasks = open_kind(spark, source, TASK_END, flag_columns).tasks
    return tasks.filter("NOT failed").select(
        *TASK_KEY, *_PLACEMENT_COLUMNS, *flag_columns
    )


@report
def normalize_units(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each task's logged durations to seconds.

    One row per task. Shuffle write time is logged in nanoseconds and the rest in milliseconds.
    """
    return open_kind(spark, source, TASK_END).tasks.select(
        *TASK_KEY,
        *named(
            deserialize_s="deserialize_ms / 1e3",
            run_s="run_ms / 1e3",
            serialize_s="serialize_ms / 1e3",
            fetch_wait_s="fetch_wait_ms / 1e3",
            shuffle_write_s="shuffle_write_ns / 1e9",
            getting_result_s="getting_result_ms / 1e3",
        ),
    )


@report
def join_task_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Join each task of a completed stage to that stage's name and timestamps.

    One row per task. The join key includes the stage attempt, so tasks of a retried stage get the
    correct submission and completion times.
    """
    profile = open_profile(spark, source)
    tasks = join_stages(profile.log.tasks, profile.stages)
    return tasks.select(
        *TASK_KEY, *_PLACEMENT_COLUMNS, "stage_name", "submit_ms", "complete_ms"
    )


@report
def exclude_stages(spark: SparkSession, source: Source) -> DataFrame:
    """List the tasks of completed stages that are not excluded.

    One row per task, including failed tasks. Exclusions keep steps such as a warm-up count out of
    the profile.
    """
    profile = open_profile(spark, source)
    return join_stages(profile.log.tasks, profile.included_stages).select(
        *TASK_KEY, *_PLACEMENT_COLUMNS, "failed"
    )


@report
def task_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each counted task's start delay, scheduler delay, time to finish and end wait.

    One row per task that did not fail, has metrics, and belongs to a completed stage that is not
    excluded. These delays cover the time that Spark's own task metrics do not account for.
    """
    return open_profile(spark, source).counted_tasks.select(
        *TASK_KEY,
        *_PLACEMENT_COLUMNS,
        *("duration_ms", "start_delay_ms", "scheduler_delay_ms"),
        *("time_to_finish_ms", "end_wait_ms"),
    )


@report
def task_compute_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each counted task's run time minus its shuffle waits, with its stage's phase.

    One row per task. This is the time spent in application code.
    """
    return open_profile(spark, source).counted_tasks.select(
        *TASK_KEY, "phase", "compute_ns"
    )


@report
def task_accumulable(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the tracked timer from the accumulables of each counted task.

    One row per task of an algorithm that tracks a timer. The last entry with the timer's name is
    used, and a non-numeric value becomes 0. ``matches`` distinguishes a true 0 from a missing entry.
    """
    settings = open_settings(spark, source)
    tracked_inputs = restrict_inputs_to_runs(
        spark, source, settings.runs.join(settings.accumulables, "algo", "left_semi")
    )
    tasks = open_buckets(spark, tracked_inputs).counted_tasks.filter(
        "timer_name IS NOT NULL"
    )
    timer_columns = named(bucket="timer_bucket", matches="timer_matches", ns="timer_ns")
    return tasks.select(*TASK_KEY, *timer_columns)


@report
def task_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Split each counted task into buckets that sum to its stage's duration.

    One row per task and bucket, in nanoseconds: the finest grain of the time model. A tracked timer
    is reported in addition to that sum, since its time is already included in the phase.
    """
    rows = bucket_rows(
        open_buckets(spark, source).counted_tasks, [*TASK_KEY, *_PLACEMENT_COLUMNS]
    )
    return rows.select(*TASK_KEY, "bucket", *_PLACEMENT_COLUMNS, "ns")


@report
def unpivot_buckets(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each counted task's buckets for charting, in seconds and with overheads merged.

    One row per task and bucket.
    """
    rows = bucket_rows(open_buckets(spark, source).counted_tasks, TASK_KEY, fold=True)
    return rows.select(*TASK_KEY, "bucket", *named(seconds="ns / 1e9"))


@report
def task_time_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Extract every time metric logged by tasks, at any nesting depth.

    One row per non-failed task and numeric field whose key contains 'Time', in its logged unit. It
    shows what newer Spark versions and plugins measure beyond the fixed buckets.
    """
    return catalogs.extract_task_time_metrics(open_lines(spark, source))


@report
def tasks_by_start_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Number the counted tasks of each stage and executor by ascending start delay.

    One row per task. The position at which the delay jumps shows how many tasks the executor could
    run concurrently.
    """
    profile = open_profile(spark, source)
    tasks = profile.counted(timelines.assign_lanes(profile.measured_tasks))
    return tasks.select(
        *TASK_KEY, *_PLACEMENT_COLUMNS, *named(position="lane"), "start_delay_ms"
    )


@report
def select_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate all saved drill-downs by stage, executor or bucket in one batch.

    One row per selection and matching task, numbered by start delay. A null filter matches
    everything, and a selection with no matches produces no rows.
    """
    requests = open_table(spark, source, "task_selections")
    return selections.select_tasks(
        open_buckets(spark, restrict_inputs_to_runs(spark, source, requests)), requests
    )
