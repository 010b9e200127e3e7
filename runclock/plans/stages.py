"""Reports that summarize each stage by representative tasks or bucket distributions."""

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.buckets import bucket_rows
from runclock.keys import STAGE_ATTEMPT_KEY, STAGE_BUCKET_KEY, STAGE_EXECUTOR_KEY
from runclock.operators import distributions, representatives, runs
from runclock.operators.representatives import (
    MAX,
    MEAN,
    MEDIAN,
    MIN,
    RANDOM,
    RANKED_MODES,
)
from runclock.plans.inputs import Source, open_buckets, open_profile, report

_PICKED_TASK_COLUMNS = [
    "tasks",
    "task_id",
    "executor_id",
    "start_delay_ms",
    "time_to_finish_ms",
]


def _pick_task_per_stage(
    spark: SparkSession, source: Source, mode: str, seed: int = 0
) -> DataFrame:
    selected_tasks = representatives.pick_profile_tasks(
        open_profile(spark, source), [mode], seed=seed
    )
    return selected_tasks.select(*STAGE_ATTEMPT_KEY, *_PICKED_TASK_COLUMNS)


@report
def task_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of counted tasks in each stage that has any.

    One row per stage. This count is the denominator of the stage's means.
    """
    return runs.task_counts(open_profile(spark, source)).select(
        *STAGE_ATTEMPT_KEY, "tasks"
    )


@report
def mean_task_per_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each stage's mean task time per bucket.

    One row per stage and unfolded bucket; a task without the bucket contributes 0. A run's
    breakdown sums these rows, so they show which stages account for a large bucket.
    """
    means = representatives.get_representative_buckets(
        open_buckets(spark, source), [MEAN]
    )
    return means.select(*STAGE_BUCKET_KEY, "tasks", "seconds")


@report
def min_task_per_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Find the first task to finish in each stage.

    One row per stage, with ties broken by the lowest task id. It indicates how short the stage
    could have been.
    """
    return _pick_task_per_stage(spark, source, MIN)


@report
def median_task_per_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Find the task with the exact upper median time to finish in each stage.

    One row per stage. The result is an actual task, never an average of two, so its times add up.
    """
    return _pick_task_per_stage(spark, source, MEDIAN)


@report
def max_task_per_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Find the last task to finish in each stage.

    One row per stage, with ties broken by the highest task id. This task determines when the stage
    completes.
    """
    return _pick_task_per_stage(spark, source, MAX)


@report
def random_task_per_stage(
    spark: SparkSession, source: Source, seed: int = 0
) -> DataFrame:
    """Sample one task from each stage, uniformly and deterministically.

    One row per stage. The sample depends only on ``seed`` and the task ids, not on line order or
    cluster size.
    """
    return _pick_task_per_stage(spark, source, RANDOM, seed)


@report
def approx_median_task(spark: SparkSession, source: Source) -> DataFrame:
    """Find an approximate median task in each stage without sorting.

    One row per stage. The result is an actual task whose rank by time to finish is within about
    0.1% of the median rank.
    """
    median_tasks = representatives.find_approx_median_tasks(open_profile(spark, source))
    return median_tasks.select(*STAGE_ATTEMPT_KEY, *_PICKED_TASK_COLUMNS, "end_wait_ms")


@report
def ranked_task_per_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fastest, median and slowest task of each stage, with their buckets.

    One row per stage, mode and unfolded bucket. Comparing the three shows which bucket accounts for
    the slowest task's extra time.
    """
    selected_tasks = representatives.pick_profile_tasks(
        open_buckets(spark, source), RANKED_MODES
    )
    task_columns = ["task_id", "executor_id", "time_to_finish_ms"]
    return bucket_rows(
        selected_tasks, [*STAGE_ATTEMPT_KEY, "mode", *task_columns]
    ).select(*STAGE_ATTEMPT_KEY, "mode", "bucket", *task_columns, "ns")


@report
def ranked_task_by_bucket(spark: SparkSession, source: Source) -> DataFrame:
    """Find the fastest, median and slowest task for each stage and bucket.

    One row per stage and unfolded bucket. Tasks without the bucket are ranked with a value of 0,
    and task ids break ties. It identifies the task and executor to inspect for an unusual bucket.
    """
    return representatives.rank_tasks_per_bucket(open_buckets(spark, source))


@report
def task_per_executor(
    spark: SparkSession,
    source: Source,
    modes: tuple[str, ...] = (MEAN, *RANKED_MODES),
    key: str = representatives.TIME_TO_FINISH,
    fold: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Return the mean, fastest, median and slowest task for each stage and executor.

    One row per stage, executor, mode and bucket. If even the fastest task is slow, suspect the
    executor; a single slow task suggests a data issue. ``modes`` may include 'random'.
    """
    return representatives.get_representative_buckets(
        open_buckets(spark, source),
        modes,
        STAGE_EXECUTOR_KEY,
        key=key,
        fold=fold,
        seed=seed,
    )


@report
def bucket_stats_per_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, median, mean and maximum of each bucket in each stage.

    One row per stage and unfolded bucket. Buckets are aggregated independently, so a stage's
    statistics come from different tasks. The mean covers all tasks; the other statistics cover only
    tasks that have the bucket.
    """
    return distributions.compute_bucket_statistics(open_buckets(spark, source))


@report
def bucket_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the dispersion of each bucket across a stage's tasks, for error bars.

    One row per stage and unfolded bucket, with the population standard deviation and the standard
    error of the mean over the tasks that have the bucket.
    """
    return distributions.compute_bucket_dispersion(
        open_buckets(spark, source).counted_tasks
    )


@report
def bucket_box_stats(
    spark: SparkSession,
    source: Source,
    stage_ids: list[int] | None = None,
    buckets: list[str] | None = None,
) -> DataFrame:
    """Compute exact box plot statistics for the waits, delays and compute time in each stage.

    One row per stage and bucket, with interpolated quartiles, whiskers and all outliers.
    ``stage_ids`` and ``buckets`` filter the output.
    """
    return distributions.box_statistics(open_buckets(spark, source), stage_ids, buckets)


@report
def approx_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the quartiles of each bucket in each stage using sketches instead of sorting.

    One row per stage and unfolded bucket. Each quartile is an observed value with a rank error of
    at most about 0.1%; counts, minimums and maximums are exact.
    """
    return distributions.approximate_quartiles(open_buckets(spark, source))
