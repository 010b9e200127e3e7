"""Detect stragglers, tasks much slower than their stage's median, and measure their cost."""

from pyspark.sql import DataFrame

from runclock.functions.buckets import WAIT_BUCKETS, sql_in_list, with_bucket_slots
from runclock.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    named,
)
from runclock.keys import STAGE_ATTEMPT_KEY
from runclock.operators.representatives import MEDIAN, POSITIONS, pick_tasks
from runclock.operators.skew import (
    group_size,
    join_skewed_groups,
    row_number,
    with_window_columns,
    hint_shuffle_join,
)
from runclock.profile import Profile
from runclock.sources.scratch import materialize

DURATION_SQL = "finish_ms - launch_ms"

# A straggler takes strictly more than 1.5 times its stage's median task duration.
IS_STRAGGLER = f"2 * ({DURATION_SQL}) > 3 * typical_ms"


def get_median_duration_tasks(profile: Profile) -> DataFrame:
    """Return each stage's median-duration counted task, with its duration as ``typical_ms``."""
    median_tasks = pick_tasks(profile.measured_tasks, [MEDIAN], key=DURATION_SQL)
    return with_sql_columns(profile.counted(median_tasks), typical_ms="duration_ms")


def flag_stragglers(profile: Profile) -> DataFrame:
    """Return the raw columns of every counted task, plus ``typical_ms`` and a ``straggler`` flag."""
    median_durations = materialize(
        get_median_duration_tasks(profile).select(*STAGE_ATTEMPT_KEY, "typical_ms"),
        "typical",
    )
    tasks_with_median = join_skewed_groups(
        profile.measured_tasks, hint_shuffle_join(median_durations), STAGE_ATTEMPT_KEY
    )
    return with_sql_columns(tasks_with_median, straggler=IS_STRAGGLER)


def straggler_tasks(profile: Profile) -> DataFrame:
    """Return each straggler, with the bucket where it most exceeds the median task as ``cause``."""
    # Tasks in a stage share the same slot names, so they can be compared slot by slot within a row.
    median_tasks, slots = with_bucket_slots(get_median_duration_tasks(profile))
    baseline_columns = named(
        **{f"_usual{slot.ns}": f"coalesce({slot.ns}, 0)" for slot in slots}
    )
    median_tasks = materialize(
        median_tasks.select(*STAGE_ATTEMPT_KEY, "typical_ms", *baseline_columns),
        "typical",
    )
    stragglers = join_skewed_groups(
        profile.measured_tasks, median_tasks, STAGE_ATTEMPT_KEY
    ).filter(IS_STRAGGLER)
    stragglers_with_slots, slots = with_bucket_slots(profile.counted(stragglers))
    bucket_deltas = with_sql_columns_once(
        stragglers_with_slots,
        **{f"_gain{slot.ns}": f"_usual{slot.ns} - {slot.ns}" for slot in slots},
    )
    candidates_sql = ", ".join(
        f"IF({slot.name} NOT IN {sql_in_list(WAIT_BUCKETS)} AND _gain{slot.ns} IS NOT NULL,"
        f" named_struct('gain', _gain{slot.ns}, 'bucket', {slot.name}), NULL)"
        for slot in slots
    )
    stragglers_with_cause = with_sql_columns_once(
        bucket_deltas, _worst=f"array_min(array({candidates_sql}))"
    )
    return stragglers_with_cause.select(
        "run_id",
        "task_id",
        "stage_id",
        "attempt",
        "executor_id",
        "duration_ms",
        "typical_ms",
        *named(cause="_worst.bucket", excess_ns="-_worst.gain"),
    )


def straggler_alerts(profile: Profile) -> DataFrame:
    """Return one row per stage that has stragglers, with details of its slowest task."""
    stage_stats = (
        flag_stragglers(profile)
        .groupBy(*STAGE_ATTEMPT_KEY)
        .agg(
            *named(
                tasks="count(*)",
                stragglers="count_if(straggler)",
                typical_ms="max(typical_ms)",
                _worst=f"max(struct({DURATION_SQL} AS ms, task_id, executor_id))",
            )
        )
    )
    return with_sql_columns(
        stage_stats.filter("stragglers > 0"),
        worst_task_id="_worst.task_id",
        worst_executor_id="_worst.executor_id",
        worst_ms="_worst.ms",
    ).drop("_worst")


def rank_stages_by_tail_latency(profile: Profile, top_n: int = 10) -> DataFrame:
    """Return each algorithm's ``top_n`` stages by time from the median to the last task finish."""
    ranked_tasks = with_window_columns(
        profile.measured_tasks.select(
            *STAGE_ATTEMPT_KEY, "task_id", "executor_id", "finish_ms"
        ),
        STAGE_ATTEMPT_KEY,
        ["finish_ms", "task_id"],
        position=row_number(),
        tasks=group_size(),
    )
    tail_latencies = (
        ranked_tasks.filter(f"position IN ({POSITIONS[MEDIAN]}, tasks)")
        .groupBy(*STAGE_ATTEMPT_KEY, "tasks")
        .agg(
            *named(
                tail_ms="max(finish_ms) - min(finish_ms)",
                last_task_id="max_by(task_id, position)",
                last_executor_id="max_by(executor_id, position)",
            )
        )
    )
    # Spark also applies the top-k filter before the shuffle, so partitioning by algo is skew-safe.
    ranked_stages = with_sql_columns(
        profile.included_stages.filter("algo IS NOT NULL").join(
            tail_latencies, STAGE_ATTEMPT_KEY
        ),
        place=f"row_number() OVER (PARTITION BY algo ORDER BY tail_ms DESC, {', '.join(STAGE_ATTEMPT_KEY)})",
    )
    detail_columns = [
        "phase",
        "tasks",
        "duration_ms",
        "tail_ms",
        "last_task_id",
        "last_executor_id",
    ]
    return ranked_stages.filter(f"place <= {int(top_n)}").select(
        "algo", "place", *STAGE_ATTEMPT_KEY, *detail_columns
    )


def host_scorecard(profile: Profile) -> DataFrame:
    """Count each host's failed tasks, stragglers and stages it finished last, across all runs.

    ``expected_last`` is the expected ``last_finishes`` if every task were equally likely to be last.
    """
    host_totals = (
        profile.log.tasks.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            *named(
                runs="count(DISTINCT run_id)",
                tasks="count(*)",
                failed_tasks="count_if(failed)",
            )
        )
    )
    last_tasks = profile.measured_tasks.groupBy(*STAGE_ATTEMPT_KEY).agg(
        *named(last_task_id="max_by(task_id, struct(finish_ms, task_id))")
    )
    stage_stats = (
        get_median_duration_tasks(profile)
        .select(*STAGE_ATTEMPT_KEY, "typical_ms", "tasks")
        .join(last_tasks, STAGE_ATTEMPT_KEY)
    )
    agg_exprs = {
        "counted_tasks": "count(*)",
        "stragglers": f"count_if({IS_STRAGGLER})",
        "last_finishes": "count_if(task_id = last_task_id)",
        "expected_last": "sum(1d / tasks)",
    }
    straggler_stats = (
        join_skewed_groups(
            profile.measured_tasks,
            materialize(stage_stats, "typical"),
            STAGE_ATTEMPT_KEY,
        )
        .groupBy("host")
        .agg(*named(**agg_exprs))
    )
    return host_totals.join(straggler_stats, "host", "left").fillna(0, list(agg_exprs))
