"""Summarize a group of tasks, usually a stage, by its mean or by a single representative task."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from runclock.functions.buckets import (
    NAME_COLUMNS,
    TIME_COLUMNS,
    collect_bucket_values,
    bucket_rows,
    with_bucket_value,
)
from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import STAGE_ATTEMPT_KEY, STAGE_BUCKET_KEY, TASK_KEY
from runclock.operators.skew import (
    dispatch_by_group_size,
    limit_per_group,
    group_size,
    join_skewed_groups,
    row_number,
    with_window_columns,
)
from runclock.operators.tasks import validate_task_timings
from runclock.profile import Profile

MEAN, MIN, MEDIAN, MAX, RANDOM = MODES = ("mean", "min", "median", "max", "random")
RANKED_MODES = (MIN, MEDIAN, MAX)

# The default ranking key. Any bucket name can be used instead.
TIME_TO_FINISH = "Time To Finish From Stage Start"

# SQL for each mode's 1-based position among ``tasks`` sorted tasks. Uses the upper median.
POSITIONS = {MIN: "1", MEDIAN: "tasks div 2 + 1", MAX: "tasks"}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

_RANKED_FIELDS = [*product(RANKED_MODES, ("task_id", "ns")), (MAX, "executor_id")]


def validate_modes(modes: Sequence[str], allowed: Sequence[str] = MODES) -> None:
    """Raise ``ValueError`` if ``modes`` is empty, has duplicates or has a mode not in ``allowed``."""
    if not modes or len(set(modes)) < len(modes) or not set(modes) <= set(allowed):
        raise ValueError(
            f"unknown or repeated mode in {list(modes)}; choose from {list(allowed)}"
        )


def sampling_key_sql(seed: int) -> str:
    """Return SQL for a uniform sampling hash that depends only on the seed and the task key."""
    return f"xxhash64(bigint({int(seed)}), run_id, task_id)"


def aggregate_task_totals(
    counted: DataFrame, by: Sequence[str] = STAGE_ATTEMPT_KEY
) -> DataFrame:
    """Count the ``tasks`` in each group and sum every time column.

    The totals are doubles, which are exact for integers up to 2^53 and, unlike bigint nanoseconds,
    do not overflow on large stages. ``by`` must include the stage key.
    """
    sum_exprs = {column: f"sum(double({column}))" for column in TIME_COLUMNS}
    return counted.groupBy(*by, *NAME_COLUMNS).agg(
        *named(tasks="count(*)", **sum_exprs)
    )


def pick_tasks(
    tasks: DataFrame,
    modes: Sequence[str],
    by: Sequence[str] = STAGE_ATTEMPT_KEY,
    key: str = "finish_ms",
    seed: int = 0,
) -> DataFrame:
    """Select one task row per group and mode, adding ``mode`` and the group size as ``tasks``.

    Tasks are ordered by the SQL expression ``key``, then by task id. Only the median needs a
    sort; the other modes can be partially aggregated before the shuffle.
    """
    validate_modes(modes, (*RANKED_MODES, RANDOM))
    window_modes = (
        [mode for mode in modes if mode in POSITIONS] if MEDIAN in modes else []
    )
    agg_modes = [mode for mode in modes if mode not in window_modes]
    dfs = []
    if window_modes:
        dfs.append(_pick_by_position(tasks, window_modes, by, key))
    if agg_modes:
        dfs.append(_pick_by_aggregation(tasks, agg_modes, by, key, seed))
    return reduce(DataFrame.unionByName, dfs)


def _pick_by_position(
    tasks: DataFrame, modes: Sequence[str], by: Sequence[str], key: str
) -> DataFrame:
    ranked_tasks = with_window_columns(
        tasks, by, [key, "task_id"], position=row_number(), tasks=group_size()
    )
    stack_args = ", ".join(
        f"IF(position = {POSITIONS[mode]}, '{mode}', NULL)" for mode in modes
    )
    unpivoted = ranked_tasks.selectExpr(
        "*", f"stack({len(modes)}, {stack_args}) AS mode"
    )
    return unpivoted.filter("mode IS NOT NULL").drop("position")


def _pick_by_aggregation(
    tasks: DataFrame, modes: Sequence[str], by: Sequence[str], key: str, seed: int
) -> DataFrame:
    row_struct = (
        f"struct({', '.join(column for column in tasks.columns if column not in by)})"
    )
    agg_exprs = {
        MIN: f"min_by({row_struct}, struct({key}, task_id))",
        MAX: f"max_by({row_struct}, struct({key}, task_id))",
        RANDOM: f"min_by({row_struct}, struct({sampling_key_sql(seed)}, task_id))",
    }
    aggregated = tasks.groupBy(*by).agg(
        *named(tasks="count(*)", **{f"_{mode}": agg_exprs[mode] for mode in modes})
    )
    stack_args = ", ".join(f"'{mode}', _{mode}" for mode in modes)
    unpivoted = aggregated.selectExpr(
        *by, "tasks", f"stack({len(modes)}, {stack_args}) AS (mode, _task)"
    )
    return unpivoted.select(*by, "_task.*", "tasks", "mode")


def pick_profile_tasks(
    profile: Profile,
    modes: Sequence[str],
    by: Sequence[str] = STAGE_ATTEMPT_KEY,
    key: str = TIME_TO_FINISH,
    seed: int = 0,
) -> DataFrame:
    """Select one counted task per group and mode, ranking by time to finish or by a bucket.

    A task with no value for the ranking bucket is ranked with a value of 0.
    """
    if key == TIME_TO_FINISH:
        return profile.counted(
            pick_tasks(profile.measured_tasks, modes, by, "finish_ms", seed)
        )
    tasks_with_value = with_bucket_value(
        profile.counted_tasks.drop("accumulables"), lit(key), "_value"
    )
    return pick_tasks(tasks_with_value, modes, by, "coalesce(_value, 0)", seed).drop(
        "_value"
    )


def get_representative_tasks(
    profile: Profile,
    modes: Sequence[str],
    by: Sequence[str] = STAGE_ATTEMPT_KEY,
    key: str = TIME_TO_FINISH,
    seed: int = 0,
) -> DataFrame:
    """Return one row of time columns per group and mode, to be divided by its ``divisor``.

    Mean rows hold the group's totals and a null ``task_id``. Division is deferred until after the
    split into buckets to keep intermediate values exact. The mean already reads every time column
    of every task, so it also validates the timing invariants.
    """
    validate_modes(modes)
    dfs = []
    if MEAN in modes:
        totals = aggregate_task_totals(validate_task_timings(profile.counted_tasks), by)
        dfs.append(
            with_sql_columns(
                totals, mode=f"'{MEAN}'", task_id="bigint(NULL)", divisor="tasks"
            )
        )
    if single_task_modes := [mode for mode in modes if mode != MEAN]:
        dfs.append(
            with_sql_columns(
                pick_profile_tasks(profile, single_task_modes, by, key, seed),
                divisor="1L",
            )
        )
    columns = [*by, "mode", "tasks", "task_id", "divisor", *NAME_COLUMNS, *TIME_COLUMNS]
    return reduce(DataFrame.union, [df.selectExpr(*columns) for df in dfs])


def get_representative_buckets(
    profile: Profile,
    modes: Sequence[str],
    by: Sequence[str] = STAGE_ATTEMPT_KEY,
    *,
    key: str = TIME_TO_FINISH,
    fold: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Return the representative task's ``seconds`` per bucket for each group and mode."""
    representatives = get_representative_tasks(profile, modes, by, key, seed)
    bucket_times = bucket_rows(
        representatives, [*by, "mode", "tasks", "task_id", "divisor"], fold=fold
    )
    return bucket_times.selectExpr(
        *by, "mode", "bucket", "tasks", "task_id", "ns / divisor / 1e9 AS seconds"
    )


def dispatch_by_stage_size(
    profile: Profile,
    ordinary: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``ordinary`` to counted tasks of stages that fit in arrays, ``large`` to the rest."""
    return dispatch_by_group_size(
        profile.measured_tasks,
        STAGE_ATTEMPT_KEY,
        ordinary=lambda tasks: ordinary(profile.counted(tasks)),
        large=lambda tasks: large(profile.counted(tasks)),
    )


def rank_tasks_per_bucket(profile: Profile) -> DataFrame:
    """Find the tasks with the minimum, median and maximum time for each stage and bucket."""
    return dispatch_by_stage_size(profile, _rank_in_arrays, _rank_in_blocks)


def _rank_in_arrays(counted: DataFrame) -> DataFrame:
    bucket_arrays = with_sql_columns(
        collect_bucket_values(counted, ["task_id", "executor_id"]),
        tasks="size(ns)",
        ns="transform(ns, value -> coalesce(value, 0))",
    )
    sorted_arrays = with_sql_columns(
        bucket_arrays, ordered="sort_array(arrays_zip(ns, task_id, executor_id))"
    )
    metric_exprs = {
        f"{mode}_{column}": f"element_at(ordered, int({POSITIONS[mode]})).{column}"
        for mode, column in _RANKED_FIELDS
    }
    return sorted_arrays.select(*STAGE_BUCKET_KEY, *named(**metric_exprs))


def _rank_in_blocks(counted: DataFrame) -> DataFrame:
    bucket_times = bucket_rows(
        counted, [*STAGE_ATTEMPT_KEY, "task_id", "executor_id"], keep_absent=True
    )
    ranked_times = with_window_columns(
        with_sql_columns(bucket_times, present="ns IS NOT NULL", ns="coalesce(ns, 0)"),
        STAGE_BUCKET_KEY,
        ["ns", "task_id"],
        draw_by=TASK_KEY,
        position=row_number(),
        tasks=group_size(),
    )
    agg_exprs = {
        f"{mode}_{column}": f"max(IF(position = {POSITIONS[mode]}, {column}, NULL))"
        for mode, column in _RANKED_FIELDS
    }
    bucket_stats = ranked_times.groupBy(*STAGE_BUCKET_KEY).agg(
        *named(**agg_exprs, present="bool_or(present)")
    )
    return bucket_stats.filter("present").drop("present")


def find_approx_median_tasks(profile: Profile) -> DataFrame:
    """Find one counted task per stage at the approximate median time to finish."""
    tasks = profile.measured_tasks
    medians = tasks.groupBy(*STAGE_ATTEMPT_KEY).agg(
        *named(
            tasks="count(*)",
            finish_ms=f"percentile_approx(finish_ms, 0.5, {QUANTILE_ACCURACY})",
        )
    )
    median_tasks = join_skewed_groups(tasks, medians, [*STAGE_ATTEMPT_KEY, "finish_ms"])
    return profile.counted(
        limit_per_group(median_tasks, STAGE_ATTEMPT_KEY, ["task_id"], 1)
    )
