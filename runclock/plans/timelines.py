"""Reports that provide the data for timeline charts."""

from pyspark.sql import DataFrame, SparkSession

from runclock.operators import timelines
from runclock.operators.representatives import MAX, MIN
from runclock.plans.inputs import Source, open_buckets, open_runs, open_stages, report


@report
def task_timeline(
    spark: SparkSession,
    source: Source,
    stage_ids: list[int] | None = None,
    executor_ids: list[str] | None = None,
) -> DataFrame:
    """Build a task timeline for each stage and executor, as lanes of consecutive segments.

    One row per task and segment, in nanoseconds since stage submission, suitable for a Gantt chart.
    Lanes are in launch order. ``stage_ids`` and ``executor_ids`` filter the output.
    """
    return timelines.task_timeline(open_buckets(spark, source), stage_ids, executor_ids)


@report
def executor_timeline(
    spark: SparkSession,
    source: Source,
    modes: tuple[str, ...] = (MIN, MAX),
    executor_ids: list[str] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build each executor's timeline from its fastest and slowest task in each stage.

    One row per executor, mode, stage and segment, in nanoseconds since the run started. Gaps
    between segments are executor wait time. Add 'random' to ``modes`` for a third lane.
    """
    return timelines.executor_timeline(
        open_runs(spark, source), modes, executor_ids, seed
    )


@report
def driver_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Build a timeline of driver activity and stage start and end times.

    One row per step, alternating between gaps and stages, in milliseconds since the run started.
    Plot this lane above the executor lanes.
    """
    return timelines.driver_timeline(open_stages(spark, source).gaps)
