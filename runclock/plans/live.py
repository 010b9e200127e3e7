"""Streaming backfills that replay stored log lines into a live table and return the result.

``output`` is the table location (default: a scratch path). ``batches`` is the number of
micro-batches, which bounds the amount of data per batch. Rerunning a backfill with the same
``output`` resumes it and ingests any lines added since.
"""

from pyspark.sql import DataFrame, SparkSession

from runclock.plans.inputs import Source, open_lines, open_settings, report
from runclock.sources.scratch import new_scratch_path
from runclock.streaming import reports
from runclock.streaming.event_table import EventTable
from runclock.streaming.incremental import LiveReport, LiveTable
from runclock.streaming.open_tasks import OpenTasks
from runclock.streaming.queries import replay_lines

DEFAULT_NUM_BATCHES = 3


def _replay_into_table(
    table: LiveTable | EventTable | OpenTasks, source: Source, batches: int
) -> None:
    lines = open_lines(table.spark, source)
    table.start(replay_lines(lines, batches, table.path)).awaitTermination()


def _run_live_report(
    content: LiveReport,
    spark: SparkSession,
    source: Source,
    output: str | None,
    batches: int,
) -> DataFrame:
    path = output or new_scratch_path(spark, "live")
    table = LiveTable(spark, path, content, open_settings(spark, source))
    _replay_into_table(table, source, batches)
    return table.read()


@report
def stream_ingest_events(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest every line exactly once into an event table or a quarantine, and return line counts.

    One row per run, status and event name, computed from the stored data. Downstream jobs can read
    the typed events without handling duplicates or malformed lines.
    """
    table = EventTable(spark, output or new_scratch_path(spark, "events"))
    _replay_into_table(table, source, batches)
    return table.line_counts()


@report
def stream_open_tasks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Match task start and end events as they arrive, to detect hung tasks and missing log lines.

    One row per unmatched task: 'open' has no end event and 'no_start' has no start event. The row
    is removed as soon as the matching event arrives.
    """
    table = OpenTasks(spark, output or new_scratch_path(spark, "open"))
    _replay_into_table(table, source, batches)
    return table.read()


@report
def stream_run_status(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Track each run's status, completed and open stages, and active executors.

    One row per run with at least one event. A run stays 'open' until its end event is logged; there
    is no inactivity timeout.
    """
    return _run_live_report(reports.RUN_STATUS, spark, source, output, batches)


@report
def stream_stage_profiles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Publish each stage's mean task timings on completion, and update them when late data arrives.

    The final result matches ``mean_task_per_stage``, but stages appear while the run is in progress.
    """
    return _run_live_report(reports.STAGE_PROFILES, spark, source, output, batches)


@report
def stream_runtime_breakdown(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Publish each run's breakdown when the run ends, and recompute it when late data arrives.

    The final result matches ``runtime_breakdown`` for runs with an end event. Recomputing replaces
    all of a run's rows, so no stale buckets remain.
    """
    return _run_live_report(reports.RUNTIME_BREAKDOWN, spark, source, output, batches)


@report
def stream_task_throughput(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Track finished tasks, failures and late arrivals per run and minute of event time.

    One row per run and minute in which a task finished. ``late_tasks`` counts tasks collected more
    than ten minutes after finishing, which distinguishes collector lag from a stalled run.
    """
    return _run_live_report(reports.TASK_THROUGHPUT, spark, source, output, batches)


@report
def stream_executor_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Sessionize each executor's tasks as they arrive.

    One row per session; an inactivity gap of more than one second ends a session. Between sessions,
    the executor was allocated but idle.
    """
    return _run_live_report(reports.EXECUTOR_SESSIONS, spark, source, output, batches)


@report
def stream_straggler_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Emit one alert per completed stage with stragglers, and retract alerts that no longer apply.

    One row per stage, identifying its longest task. Late data can change a stage's median, so the
    stage is re-evaluated whenever late lines arrive.
    """
    return _run_live_report(reports.STRAGGLER_ALERTS, spark, source, output, batches)
