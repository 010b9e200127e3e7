"""Reports that diagnose slow runs: stragglers, idle executors, failures and skewed stages."""

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.event_kinds import (
    APPLICATION_KINDS,
    EXECUTOR_REMOVED,
    EXECUTOR_KINDS,
    STAGE_COMPLETED,
    TASK_END,
    TASK_AND_STAGE_KINDS,
)
from runclock.operators import (
    concurrency,
    contention,
    executors,
    failures,
    phases,
    sketches,
    stage_diagnostics,
    stragglers,
    trends,
    what_if,
)
from runclock.operators.critical_path import compute_critical_paths
from runclock.plans.inputs import (
    Source,
    open_buckets,
    open_kind,
    open_log,
    open_profile,
    report,
)
from runclock.sources.scratch import new_scratch_path
from runclock.sources.tables import publish


@report
def straggler_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """List straggler tasks and the main cause of each slowdown.

    One row per task that took more than 1.5 times its stage's median duration. ``cause`` is the
    bucket with the largest excess over the median task.
    """
    return stragglers.straggler_tasks(open_buckets(spark, source))


@report
def worst_tail_stages(spark: SparkSession, source: Source, top: int = 10) -> DataFrame:
    """Rank each algorithm's stages by tail latency.

    Returns the ``top`` stages per algorithm, each with the task and executor that delayed it. Tail
    latency is the time from the median task finish to the last task finish.
    """
    return stragglers.rank_stages_by_tail_latency(open_profile(spark, source), top)


@report
def host_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Find hosts with a disproportionate share of failed, straggler or last-finishing tasks.

    One row per host, across all runs. Compare ``last_finishes`` with ``expected_last``, the count
    expected by chance.
    """
    return stragglers.host_scorecard(open_profile(spark, source, details=["host"]))


@report
def host_contention(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs that may have been slowed by contention with other runs on the same hosts.

    One row per run and host. A task counts as crowded if it overlaps another run's task on its host.
    A higher straggler rate among those tasks suggests that contention affected the run's timings.
    """
    return contention.host_contention(open_profile(spark, source, details=["host"]))


@report
def what_if_runtime(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each run's duration with half or twice the cores, no stragglers, or no task overhead.

    One row per run and scenario. Each stage's tasks are simulated in launch order, based on the
    run's peak slot count. The scenario with the largest ``saved_ms`` is the change to try first.
    """
    return what_if.what_if_runtime(
        open_profile(spark, source, (*TASK_AND_STAGE_KINDS, *APPLICATION_KINDS))
    )


@report
def executor_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Measure each executor's busy time and core utilization over its lifetime.

    One row per run and executor. ``busy_ms`` is the time with any task running, and ``utilization``
    is the fraction of core time used by tasks. Low values indicate an overprovisioned cluster.
    """
    return executors.compute_utilization(
        open_log(spark, source, (TASK_END, *EXECUTOR_KINDS, *APPLICATION_KINDS))
    )


@report
def executor_warmup(spark: SparkSession, source: Source) -> DataFrame:
    """Show how much deserialization time comes from an executor's first tasks.

    One row per run and ``warmth``. The first task of a run loads code and the first of a stage
    fetches broadcasts; if warm tasks are slow too, their closures are too large.
    """
    return executors.compute_warmup_cost(open_profile(spark, source))


@report
def task_concurrency(spark: SparkSession, source: Source) -> DataFrame:
    """Show how long each run spent at each level of parallelism.

    One row per run and concurrent task count, including 0. Long periods of low concurrency mean
    that the cluster was mostly idle.
    """
    return concurrency.task_concurrency(open_log(spark, source, [TASK_END]).tasks)


@report
def stage_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs with concurrent stages, and compute their actual driver-only time.

    One row per run. When stages overlap, the breakdown's driver time is too low or even negative;
    ``driver_only_ms`` is the actual time with no stage running.
    """
    log = open_log(spark, source, (STAGE_COMPLETED, *APPLICATION_KINDS))
    return concurrency.stage_overlap(log.stages, log.bounds)


@report
def stage_critical_path(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the critical path through the stage DAG and each stage's slack.

    One row per run and stage id, aggregated across attempts. Only speeding up a stage whose
    ``slack_ms`` is 0 can reduce the duration of its connected component.
    """
    return compute_critical_paths(
        open_kind(spark, source, STAGE_COMPLETED, ["parent_ids"]).stages
    )


@report
def iteration_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find iterative programs whose repeated stages get slower or faster during the run.

    One row per run and stage name that ran three times or more. A positive ``slope_ms`` often comes
    from a growing lineage or a cache that no longer fits in memory.
    """
    return trends.iteration_drift(open_log(spark, source, [STAGE_COMPLETED]).stages)


@report
def failed_task_waste(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the executor time wasted on failed and killed tasks.

    One row per run, outcome and reason, with its share of the run's task time. Breakdowns exclude
    failed tasks, so their cost is only reported here.
    """
    log = open_log(spark, source, [TASK_END], ["reason", "killed", "speculative"])
    return failures.compute_wasted_task_time(log.tasks)


@report
def speculation_payoff(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often speculative tasks finish first, and the cost of redundant attempts.

    One row per run that used speculative execution. A low ``won`` count with high wasted time
    indicates data skew, which a second attempt cannot fix. Speculative tasks with no logged
    partition are ``unmatched``; their time is still included.
    """
    log = open_log(
        spark, source, [TASK_END], ["partition_index", "killed", "speculative"]
    )
    return failures.speculation_payoff(log.tasks)


@report
def stage_retry_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the cost of stage retries and link them to executor losses.

    One row per run and stage id with multiple attempts. ``executors_lost`` counts the executors
    removed between the stage's first submission and its last completion.
    """
    return failures.compute_retry_cost(
        open_log(spark, source, (*TASK_AND_STAGE_KINDS, EXECUTOR_REMOVED))
    )


@report
def task_launch_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Split task start delay into driver ramp-up time and time waiting for a free core.

    One row per stage. The first wave consists of the tasks launched before any task finished. Its
    delay is attributed to the driver, and the delay of later tasks to a lack of cores.
    """
    return stage_diagnostics.compute_launch_rate(open_profile(spark, source))


@report
def stage_skew_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Diagnose whether task duration skew is associated with data skew or garbage collection.

    One row per stage. A high ``correlation`` between bytes read and run time suggests
    repartitioning, and a high ``gc_share`` suggests adding memory. Otherwise, check the hosts.
    """
    profile = open_profile(spark, source, details=["bytes_read", "gc_ms"])
    return stage_diagnostics.diagnose_skew(profile)


@report
def phase_resources(spark: SparkSession, source: Source) -> DataFrame:
    """Show whether each phase is bound by CPU, garbage collection, spills or large results.

    One row per algorithm and phase, across all runs. A low ``cpu_share`` means that tasks mostly
    wait for input.
    """
    details = ["cpu_ns", "gc_ms", "spilled_bytes", "result_bytes"]
    return phases.phase_resources(open_profile(spark, source, details=details))


@report
def locality_penalty(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the task slowdown from poor data locality.

    One row per algorithm and locality level. Tasks are compared with those at the best locality
    level in the same stage. If the levels barely differ, waiting for a local slot is not worthwhile.
    """
    return phases.locality_penalty(open_profile(spark, source, details=["locality"]))


@report
def weekly_delay_quantiles(
    spark: SparkSession, source: Source, summary_path: str | None = None
) -> DataFrame:
    """Write daily sketches of task delays, and merge them into weekly percentiles.

    One row per algorithm, week and delay type, for monitoring scheduler health over time. The
    sketches at ``summary_path`` are small, and can be retained after the logs are deleted.
    """
    daily_sketches = sketches.daily_delay_summaries(
        open_profile(spark, source).counted_tasks
    )
    stored_sketches = publish(
        daily_sketches,
        summary_path or new_scratch_path(spark, "delays"),
        ["day", "algo"],
    )
    return sketches.weekly_delay_quantiles(stored_sketches)


@report
def approx_fleet_activity(
    spark: SparkSession, source: Source, summary_path: str | None = None
) -> DataFrame:
    """Write daily sketches of active runs, executors and hosts, and estimate distinct counts.

    Two rows per active day: one for the day and one for its trailing seven-day window. Distinct
    counts are not additive, but the sketches at ``summary_path`` can be merged, with about 1% error.
    """
    daily_sketches = sketches.daily_activity_summaries(
        open_kind(spark, source, TASK_END, ["host"]).tasks
    )
    stored_sketches = publish(
        daily_sketches, summary_path or new_scratch_path(spark, "activity"), ["day"]
    )
    return sketches.fleet_activity(stored_sketches)
