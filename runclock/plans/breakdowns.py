"""Reports that break down each run's wall-clock time."""

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.event_kinds import (
    EXECUTOR_ADDED,
    JOB_KINDS,
    TIMER_FIELDS,
    TASK_AND_STAGE_KINDS,
)
from runclock.operators import breakdown, distributions, phases, runs, spark_jobs
from runclock.operators.representatives import (
    MEAN,
    RANKED_MODES,
    TIME_TO_FINISH,
    validate_modes,
)
from runclock.plans import jobs
from runclock.plans.inputs import (
    Source,
    open_buckets,
    open_logs,
    open_profile,
    open_runs,
    open_settings,
    report,
)
from runclock.sources.scratch import new_scratch_path


@report
def runtime_breakdown(
    spark: SparkSession,
    source: Source,
    mode: str = MEAN,
    key: str = TIME_TO_FINISH,
    fold: bool = True,
    output: str | None = None,
) -> DataFrame:
    """Split each run's time into named buckets, using each stage's mean task and driver time.

    This is the main report, with one row per run and bucket. The buckets sum to the wall time,
    minus stages without counted tasks, plus any tracked timer. Every task's timing is validated,
    and the result is written to ``output``, which defaults to a scratch path.
    """
    logs = open_logs(spark, source)
    settings = open_settings(spark, source)
    output = output or new_scratch_path(spark, "breakdown")
    return jobs.publish_breakdown(logs, settings, output, mode=mode, key=key, fold=fold)


@report
def ranked_breakdown(
    spark: SparkSession, source: Source, modes: tuple[str, ...] = RANKED_MODES
) -> DataFrame:
    """Break down runs using the fastest, median and slowest task of each stage.

    One row per run, mode and bucket. All modes split the same total, so the shift between compute
    and wait time across modes shows the cost of task skew.
    """
    validate_modes(modes)
    return breakdown.breakdown_by_mode(open_runs(spark, source), modes)


@report
def detailed_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Break down runs with separate overhead buckets, without double-counting the tracked timer.

    One row per run and bucket. Use it when Task Overhead Time is large, to see whether fetch wait,
    shuffle write or serialization is the cause.
    """
    profile = open_runs(spark, source)
    return breakdown.runtime_breakdown(profile, fold=False, subtract_accumulable=True)


@report
def sampled_breakdown(
    spark: SparkSession, source: Source, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Estimate each run's breakdown from a random sample of tasks per stage.

    The rows and totals (excluding the tracked timer) match the exact breakdown; only the split
    between buckets is estimated. Sampling is deterministic for a given ``seed``.
    """
    return breakdown.compute_sampled_breakdown(
        open_runs(spark, source), sample_size, seed
    )


@report
def job_breakdown(
    spark: SparkSession, source: Source, mode: str = MEAN, fold: bool = True
) -> DataFrame:
    """Split the duration of each Spark job, and therefore each action, into buckets.

    One row per job and bucket. Job time outside its stages is attributed to the driver. Use it to
    trace a bottleneck in a run's breakdown to a specific step of the application.
    """
    validate_modes([mode])
    profile = open_profile(
        spark, source, (*TASK_AND_STAGE_KINDS, *JOB_KINDS), TIMER_FIELDS
    )
    return spark_jobs.job_breakdown(profile, mode, fold)


@report
def phase_overheads(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute wait time and overhead to each phase, across all runs of an algorithm.

    One row per algorithm and phase. A long phase with a low ``compute_share`` benefits more from
    tuning task sizes than from optimizing code.
    """
    return phases.phase_overheads(open_profile(spark, source))


@report
def sum_buckets(spark: SparkSession, source: Source, mode: str = MEAN) -> DataFrame:
    """Sum representative tasks' unfolded buckets over each run's stages, excluding driver time.

    One row per run and bucket, covering the executor portion of the breakdown.
    """
    return breakdown.compute_task_time_breakdown(
        open_buckets(spark, source), mode, fold=False
    )


@report
def fold_overheads(spark: SparkSession, source: Source, mode: str = MEAN) -> DataFrame:
    """Sum stage buckets, merging shuffle and serialization time into one overhead bucket.

    One row per run and bucket, excluding driver time. The three merged buckets are usually too
    small to see individually in a chart.
    """
    return breakdown.compute_task_time_breakdown(
        open_buckets(spark, source), mode, fold=True
    )


@report
def run_bottlenecks(spark: SparkSession, source: Source) -> DataFrame:
    """Report each run's share of useful work and its largest bucket.

    One row per run. Wait time is start delay plus end-of-stage wait; overhead is scheduling,
    serialization and shuffle. Sort by ``useful_share`` to find the best candidates for tuning.
    """
    return breakdown.find_bottlenecks(
        breakdown.runtime_breakdown(open_runs(spark, source))
    )


@report
def bucket_stats_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each run's best-case, typical and worst-case time per bucket.

    One row per run and unfolded bucket. The per-stage minimum, median, mean and maximum are each
    summed, and driver gaps are added to all four. Only the means sum to the run's duration.
    """
    profile = open_runs(spark, source)
    statistics = distributions.compute_bucket_statistics(profile)
    return distributions.aggregate_run_statistics(statistics, profile.gaps)


@report
def worst_case_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Report the maximum task start delay for each stage of a run.

    One row per run, with the delays in stage order and the executor count. Plotting delay against
    executor count shows when the driver can no longer launch tasks fast enough.
    """
    return runs.worst_case_delay(
        open_profile(spark, source, (*TASK_AND_STAGE_KINDS, EXECUTOR_ADDED))
    )
