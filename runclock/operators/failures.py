"""Cost metrics for failed tasks, speculative execution and stage retries."""

from pyspark.sql import DataFrame

from runclock.functions.event_kinds import EXECUTOR_REMOVED
from runclock.functions.expressions import with_sql_columns, named, safe_divide
from runclock.keys import RUN_KEY, STAGE_ATTEMPT_KEY, STAGE_ID_KEY
from runclock.operators.concurrency import range_join_points
from runclock.operators.skew import join_skewed_groups
from runclock.profile import EventLog
from runclock.sources.scratch import materialize


def compute_wasted_task_time(tasks: DataFrame) -> DataFrame:
    """Sum failed and killed task time by run and reason, with its share of total task time."""
    total_duration_sql = "sum(greatest(finish_ms - launch_ms, 0))"
    unsuccessful_tasks = with_sql_columns(
        tasks.filter("failed OR killed"),
        outcome="IF(failed, 'failed', 'killed')",
        reason="coalesce(reason, 'unknown')",
    )
    reason_totals = unsuccessful_tasks.groupBy("run_id", "outcome", "reason").agg(
        *named(
            tasks="count(*)",
            speculative_tasks="count_if(speculative)",
            executors="count(DISTINCT executor_id)",
            wasted_ms=total_duration_sql,
        )
    )
    run_totals = tasks.groupBy("run_id").agg(*named(all_ms=total_duration_sql))
    return with_sql_columns(
        reason_totals.join(run_totals, RUN_KEY),
        share=safe_divide("wasted_ms", "all_ms"),
    ).drop("all_ms")


def speculation_payoff(tasks: DataFrame) -> DataFrame:
    """Measure the effectiveness of speculative execution in each run that used it.

    ``races`` counts the stage partitions that had a speculative task. The winner of a race is the
    first task to finish without failing or being killed; ``won`` counts the speculative winners.
    ``speculative_ms`` sums the durations of speculative tasks, and ``lost_ms`` of losing tasks.

    A speculative task with no partition index counts as ``unmatched``: it belongs to no race, and
    adds to ``lost_ms`` only if it failed or was killed.
    """
    partition_key = [*STAGE_ATTEMPT_KEY, "partition_index"]
    speculative_tasks = tasks.filter("speculative")
    matched_tasks = join_skewed_groups(
        tasks,
        speculative_tasks.select(*partition_key).distinct(),
        partition_key,
        "left_semi",
    )
    task_attempts = with_sql_columns(
        matched_tasks.unionByName(speculative_tasks.filter("partition_index IS NULL")),
        spent_ms="greatest(finish_ms - launch_ms, 0)",
        unmatched_id="IF(partition_index IS NULL, task_id, NULL)",
    )
    attempt_struct = "struct(finish_ms, task_id, speculative, spent_ms)"
    races = task_attempts.groupBy(*partition_key, "unmatched_id").agg(
        *named(
            spent_ms="sum(spent_ms)",
            speculative_ms="sum(IF(speculative, spent_ms, 0))",
            winner=f"min(IF(failed OR killed, NULL, {attempt_struct}))",
        )
    )
    return races.groupBy("run_id").agg(
        *named(
            races="count(partition_index)",
            won="count_if(winner.speculative AND unmatched_id IS NULL)",
            unmatched="count(unmatched_id)",
            speculative_ms="sum(speculative_ms)",
            lost_ms="sum(spent_ms - coalesce(winner.spent_ms, 0))",
        )
    )


def compute_retry_cost(log: EventLog) -> DataFrame:
    """Compute retry time, retry task count and executors lost for each retried stage."""
    task_counts = log.tasks.groupBy(*STAGE_ATTEMPT_KEY).agg(*named(tasks="count(*)"))
    retried_stages = materialize(
        log.stages.join(task_counts, STAGE_ATTEMPT_KEY, "left")
        .fillna(0, ["tasks"])
        .groupBy(*STAGE_ID_KEY)
        .agg(
            *named(
                attempts="count(*)",
                failed_attempts="count_if(failed)",
                retry_ms="sum(duration_ms) - min_by(duration_ms, attempt)",
                retry_tasks="sum(tasks) - min_by(tasks, attempt)",
                from_ms="min(submit_ms)",
                span_ms="max(complete_ms) - min(submit_ms)",
            )
        )
        .filter("attempts > 1"),
        "retried",
    )
    stage_intervals = retried_stages.select(*STAGE_ID_KEY, "from_ms", "span_ms")
    executor_losses = (
        range_join_points(log[EXECUTOR_REMOVED], stage_intervals, RUN_KEY)
        .groupBy(*STAGE_ID_KEY)
        .agg(*named(executors_lost="count(DISTINCT executor_id)"))
    )
    return (
        retried_stages.join(executor_losses, STAGE_ID_KEY, "left")
        .fillna(0, ["executors_lost"])
        .drop("from_ms")
    )
