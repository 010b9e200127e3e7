"""Task filtering and derived timing metrics for profiling."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from runclock.functions.expressions import (
    NS_PER_MS,
    decimal_string_or_null,
    with_sql_columns,
)
from runclock.keys import STAGE_ATTEMPT_KEY
from runclock.operators.skew import join_skewed_groups, hint_shuffle_join

HAS_METRICS = (
    "(deserialize_ms IS NOT NULL AND run_ms IS NOT NULL AND serialize_ms IS NOT NULL)"
)

# The three timing invariants that every counted task must satisfy.
TIMING_INVARIANTS_HOLD = """(
    start_delay_ms + duration_ms = time_to_finish_ms
    AND time_to_finish_ms + end_wait_ms = stage_ms
    AND start_delay_ms + deserialize_ms + scheduler_delay_ms + run_ms + serialize_ms
        + coalesce(getting_result_ms, 0) = time_to_finish_ms)"""

MAX_INLINE_TIMERS = 1_000


def drop_untracked_accumulables(events: DataFrame, timers: DataFrame) -> DataFrame:
    """Keep only the accumulables tracked by at least one algorithm.

    Each algorithm tracks one name. If there are too many names to inline in an expression,
    the filter is skipped, which is slower but gives the same results.
    """
    timer_names = [
        name for (name,) in timers.select("accum_name").take(MAX_INLINE_TIMERS + 1)
    ]
    if len(timer_names) > MAX_INLINE_TIMERS:
        return events
    tracked = F.filter("accumulables", lambda entry: entry["Name"].isin(timer_names))
    return events.withColumn("accumulables", tracked)


def filter_measured_tasks(tasks: DataFrame) -> DataFrame:
    """Return non-failed tasks that reported metrics, including killed and speculative tasks."""
    return tasks.filter(f"NOT failed AND {HAS_METRICS}")


def join_stages(tasks: DataFrame, stages: DataFrame, how: str = "inner") -> DataFrame:
    """Join tasks to their stage's time bounds and settings, and derive timing columns.

    ``stage_ms`` is the stage duration and ``duration_ms`` the task duration. Delays can be negative
    when clocks or metrics disagree; they are not clamped, so the timing invariants still hold.
    """
    stage_context = stages.drop("line_no", "failed").withColumnRenamed(
        "duration_ms", "stage_ms"
    )
    with_timings = with_sql_columns(
        join_skewed_groups(
            tasks, hint_shuffle_join(stage_context), STAGE_ATTEMPT_KEY, how
        ),
        duration_ms="finish_ms - launch_ms",
        start_delay_ms="launch_ms - submit_ms",
        scheduler_delay_ms="finish_ms - launch_ms - run_ms - deserialize_ms - serialize_ms"
        " - coalesce(getting_result_ms, 0)",
        time_to_finish_ms="finish_ms - submit_ms",
        end_wait_ms="complete_ms - finish_ms",
        compute_ns=f"(run_ms - coalesce(fetch_wait_ms, 0)) * {NS_PER_MS}"
        " - coalesce(shuffle_write_ns, 0)",
    )
    return (
        _with_timer(with_timings) if "accumulables" in tasks.columns else with_timings
    )


def _with_timer(tasks: DataFrame) -> DataFrame:
    """Add ``timer_matches`` and ``timer_ns``, both null if the algorithm tracks no timer.

    Uses the last accumulable with the tracked name. A missing or non-numeric value defaults to 0.
    """
    names_sql = "accumulables.Name"
    last_index_sql = (
        f"size({names_sql}) - int(array_position(reverse({names_sql}), timer_name))"
    )
    with_update = with_sql_columns(
        tasks, _update=f"get(accumulables, {last_index_sql}).Update"
    )
    timer_ms_sql = f"try_cast({decimal_string_or_null('_update')} AS DECIMAL(19, 6))"
    unmatched_count_sql = f"size(array_remove({names_sql}, timer_name))"
    return with_sql_columns(
        with_update,
        timer_matches=f"IF(timer_name IS NULL, NULL, coalesce(size({names_sql}) - {unmatched_count_sql}, 0))",
        timer_ns="IF(timer_name IS NULL, NULL,"
        f" coalesce(try_cast({timer_ms_sql} * {NS_PER_MS} AS BIGINT), 0))",
    ).drop("_update")


def validate_task_timings(counted_tasks: DataFrame) -> DataFrame:
    """Return counted tasks unchanged, failing the job if any violates a timing invariant."""
    message = "concat('timing identity broken by task ', task_id, ' of run ', run_id)"
    return counted_tasks.filter(
        f"assert_true({TIMING_INVARIANTS_HOLD}, {message}) IS NULL"
    )


def filter_tasks(
    tasks: DataFrame,
    stage_ids: Collection[int] | None = None,
    executor_ids: Collection[str] | None = None,
) -> DataFrame:
    """Filter tasks by stage and executor IDs; ``None`` disables the corresponding filter."""
    if stage_ids is not None:
        tasks = tasks.filter(col("stage_id").isin(list(stage_ids)))
    if executor_ids is not None:
        tasks = tasks.filter(
            col("executor_id").isin([str(executor_id) for executor_id in executor_ids])
        )
    return tasks
