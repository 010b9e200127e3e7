"""Distribution statistics for each bucket across the tasks of a stage.

Unlike a representative task, these statistics treat each bucket independently, so only the means
sum to the stage's duration.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from runclock.functions import buckets
from runclock.functions.buckets import collect_bucket_values, bucket_rows, sql_in_list
from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import STAGE_ATTEMPT_KEY, STAGE_BUCKET_KEY, TASK_KEY
from runclock.operators.breakdown import compute_driver_contributions
from runclock.operators.representatives import QUANTILE_ACCURACY, dispatch_by_stage_size
from runclock.operators.skew import (
    group_size,
    join_skewed_groups,
    row_number,
    with_window_columns,
)
from runclock.operators.tasks import filter_tasks
from runclock.profile import Profile
from runclock.sources.scratch import materialize

# Buckets shown in a box plot by default, in addition to the stage's phase.
BOX_BUCKETS = (
    buckets.END_WAIT,
    buckets.SCHEDULER_DELAY,
    buckets.START_DELAY,
    buckets.DESERIALIZE,
)
WHISKER_IQR_MULTIPLIER = 1.5
STATISTICS = ("min_s", "median_s", "mean_s", "max_s")

_QUARTILES = {"q1": 1, "q2": 2, "q3": 3}


def rank_values(
    df: DataFrame, by: Sequence[str], value_col: str, source_key: list[str]
) -> DataFrame:
    """Add ``position`` by ascending value and the group's ``size``, as required by ``quartile_sql``.

    ``source_key`` identifies the task or run that a value belongs to and is used to break ties.
    """
    sort_cols = [value_col, *(column for column in source_key if column not in by)]
    return with_window_columns(
        df, by, sort_cols, source_key, position=row_number(), size=group_size()
    )


def quartile_sql(value_sql: str, quartile: int) -> str:
    """Return a SQL aggregate for the exact, interpolated quantile ``quartile``/4.

    Apply it to the output of ``rank_values``. The one or two rows nearest the quantile's position
    are weighted in multiples of 1/4, so a group of any size is aggregated without holding its
    values in memory.
    """
    weight_sql = f"(4 - abs(4 * (position - 1) - {quartile} * (size - 1)))"
    return f"sum(IF({weight_sql} > 0, {value_sql} * int({weight_sql}), NULL)) * 0.25"


def _cast_to_decimal(value_sql: str) -> str:
    """Return SQL that casts a bigint to decimal so it can be weighted without rounding or overflow."""
    return f"CAST({value_sql} AS DECIMAL(19))"


def _array_quartile_sql(array_col: str, quartile: int) -> str:
    """Return SQL for four times the exact quantile ``quartile``/4 of an ascending integer array."""
    position = f"({quartile} * (size({array_col}) - 1))"
    lower, upper = (
        _cast_to_decimal(f"{array_col}[int(({position} + {offset}) div 4)]")
        for offset in (0, 3)
    )
    return f"({lower} * (4 - {position} % 4) + {upper} * ({position} % 4))"


def _get_bucket_values(counted: DataFrame) -> DataFrame:
    return bucket_rows(counted, [*STAGE_ATTEMPT_KEY, "task_id"])


def _sort_bucket_arrays(bucket_arrays: DataFrame) -> DataFrame:
    return with_sql_columns(
        bucket_arrays, tasks="bigint(size(ns))", ns="sort_array(array_compact(ns))"
    )


def compute_bucket_statistics(profile: Profile) -> DataFrame:
    """Compute the exact minimum, median, mean and maximum per stage and bucket.

    The mean is over all the stage's tasks; the others are over the tasks that have the bucket.
    """
    return dispatch_by_stage_size(
        profile, _compute_statistics_in_arrays, _compute_statistics_in_blocks
    )


def _compute_statistics_in_arrays(counted: DataFrame) -> DataFrame:
    return _sort_bucket_arrays(collect_bucket_values(counted)).select(
        *STAGE_BUCKET_KEY,
        "tasks",
        *named(
            tasks_with_bucket="bigint(size(ns))",
            min_s="array_min(ns) / 1e9",
            median_s=f"{_array_quartile_sql('ns', 2)} / 4e9",
            mean_s="aggregate(ns, 0d, (total, value) -> total + value) / tasks / 1e9",
            max_s="array_max(ns) / 1e9",
        ),
    )


def _compute_statistics_in_blocks(counted: DataFrame) -> DataFrame:
    bucket_stats = (
        rank_values(_get_bucket_values(counted), STAGE_BUCKET_KEY, "ns", TASK_KEY)
        .groupBy(*STAGE_BUCKET_KEY)
        .agg(
            *named(
                tasks_with_bucket="count(*)",
                min_s="min(ns) / 1e9",
                median_s=f"{quartile_sql('double(ns)', 2)} / 1e9",
                total_ns="sum(double(ns))",
                max_s="max(ns) / 1e9",
            )
        )
    )
    # Every task has a start delay, so the largest per-bucket count is the stage's task count.
    with_task_counts = with_sql_columns(
        bucket_stats,
        tasks=f"max(tasks_with_bucket) OVER (PARTITION BY {', '.join(STAGE_ATTEMPT_KEY)})",
    )
    return with_sql_columns(with_task_counts, mean_s="total_ns / tasks / 1e9").select(
        *STAGE_BUCKET_KEY, "tasks", "tasks_with_bucket", *STATISTICS
    )


def aggregate_run_statistics(stage_stats: DataFrame, gaps: DataFrame) -> DataFrame:
    """Sum stage statistics and driver gaps into best-case, typical and worst-case seconds per bucket."""
    driver_stats = compute_driver_contributions(gaps, fold=False).select(
        "run_id", "bucket", *named(**dict.fromkeys(STATISTICS, "double(ns) / 1e9"))
    )
    return (
        stage_stats.select(*driver_stats.columns)
        .union(driver_stats)
        .groupBy("run_id", "bucket")
        .agg(*named(**{statistic: f"sum({statistic})" for statistic in STATISTICS}))
    )


def compute_bucket_dispersion(counted: DataFrame) -> DataFrame:
    """Compute the mean, population standard deviation and standard error over tasks with the bucket."""
    return (
        _get_bucket_values(counted)
        .groupBy(*STAGE_BUCKET_KEY)
        .agg(
            *named(
                tasks="count(*)",
                mean_s="avg(ns) / 1e9",
                stddev_s="stddev_pop(ns) / 1e9",
                stderr_s="stddev_pop(ns) / sqrt(count(*)) / 1e9",
                varies="min(ns) < max(ns)",
            )
        )
        .select(
            *STAGE_BUCKET_KEY,
            "tasks",
            "mean_s",
            *named(
                stddev_s="IF(varies, stddev_s, 0)", stderr_s="IF(varies, stderr_s, 0)"
            ),
        )
    )


def box_statistics(
    profile: Profile,
    stage_ids: Collection[int] | None = None,
    bucket_names: Collection[str] | None = None,
    list_outliers: bool = True,
) -> DataFrame:
    """Compute exact quartiles, whiskers and outliers per stage and bucket.

    Outliers lie more than 1.5 interquartile ranges outside the box and are listed in ``outliers_ns``.
    The whiskers extend to the most extreme non-outliers. If a stage has too many outliers for one
    row, set ``list_outliers=False`` to return only their count, as ``outliers``.
    """
    bucket_filter = (
        expr(f"bucket IN {sql_in_list(BOX_BUCKETS)} OR bucket = phase")
        if bucket_names is None
        else col("bucket").isin(list(bucket_names))
    )

    def compute_in_arrays(counted: DataFrame) -> DataFrame:
        bucket_arrays = collect_bucket_values(filter_tasks(counted, stage_ids))
        return _compute_box_plots_in_arrays(
            bucket_arrays.filter(bucket_filter), list_outliers
        )

    def compute_in_blocks(counted: DataFrame) -> DataFrame:
        values = bucket_rows(
            filter_tasks(counted, stage_ids), [*STAGE_ATTEMPT_KEY, "task_id", "phase"]
        )
        return _compute_box_plots_in_blocks(
            values.filter(bucket_filter).drop("phase"), list_outliers
        )

    return dispatch_by_stage_size(profile, compute_in_arrays, compute_in_blocks)


def _with_outlier_fences(quartiles: DataFrame) -> DataFrame:
    """Convert quartiles from quarter-nanoseconds to seconds and add the outlier fences.

    Values are integer nanoseconds, so rounding the fences inwards does not change which are outliers.
    """
    with_fences = with_sql_columns(
        quartiles,
        q1_s="double(q1) / 4e9",
        median_s="double(q2) / 4e9",
        q3_s="double(q3) / 4e9",
        low_fence=f"bigint(ceil((q1 - {WHISKER_IQR_MULTIPLIER} * (q3 - q1)) * 0.25))",
        high_fence=f"bigint(floor((q3 + {WHISKER_IQR_MULTIPLIER} * (q3 - q1)) * 0.25))",
    )
    return with_fences.drop(*_QUARTILES)


def _compute_box_plots_in_arrays(
    bucket_arrays: DataFrame, list_outliers: bool
) -> DataFrame:
    quartile_exprs = {
        name: _array_quartile_sql("ns", quartile)
        for name, quartile in _QUARTILES.items()
    }
    classified = with_sql_columns(
        _with_outlier_fences(
            with_sql_columns(_sort_bucket_arrays(bucket_arrays), **quartile_exprs)
        ),
        inside="filter(ns, value -> value >= low_fence AND value <= high_fence)",
        outside="filter(ns, value -> value < low_fence OR value > high_fence)",
    )
    outliers_sql = (
        "outside AS outliers_ns"
        if list_outliers
        else "bigint(size(outside)) AS outliers"
    )
    return classified.selectExpr(
        *STAGE_BUCKET_KEY,
        "bigint(size(ns)) AS tasks",
        "least(array_min(inside) / 1e9, q1_s) AS low_s",
        *("q1_s", "median_s", "q3_s"),
        "greatest(array_max(inside) / 1e9, q3_s) AS high_s",
        outliers_sql,
    )


def _compute_box_plots_in_blocks(values: DataFrame, list_outliers: bool) -> DataFrame:
    quartile_exprs = {
        name: f"CAST({quartile_sql(_cast_to_decimal('ns'), quartile)} * 4 AS DECIMAL(21))"
        for name, quartile in _QUARTILES.items()
    }
    quartiles = (
        rank_values(values, STAGE_BUCKET_KEY, "ns", TASK_KEY)
        .groupBy(*STAGE_BUCKET_KEY)
        .agg(*named(**quartile_exprs))
    )
    classified = with_sql_columns(
        join_skewed_groups(
            values,
            materialize(_with_outlier_fences(quartiles), "boxes"),
            STAGE_BUCKET_KEY,
        ),
        inside="ns BETWEEN low_fence AND high_fence",
    )
    outlier_exprs = (
        named(outliers_ns="sort_array(collect_list(IF(inside, NULL, ns)))")
        if list_outliers
        else named(outliers="count_if(NOT inside)")
    )
    return classified.groupBy(*STAGE_BUCKET_KEY).agg(
        *named(
            tasks="count(*)",
            low_s="least(min(IF(inside, ns, NULL)) / 1e9, min(q1_s))",
            q1_s="min(q1_s)",
            median_s="min(median_s)",
            q3_s="min(q3_s)",
            high_s="greatest(max(IF(inside, ns, NULL)) / 1e9, min(q3_s))",
        ),
        *outlier_exprs,
    )


def approximate_quartiles(profile: Profile) -> DataFrame:
    """Compute approximate quartiles and the exact minimum and maximum per stage and bucket.

    The quartiles come from mergeable sketches, so a stage's values are never sorted or collected.
    """
    agg_exprs = named(
        tasks="count(*)",
        min_ns="min(ns)",
        max_ns="max(ns)",
        found=f"percentile_approx(ns, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY})",
    )
    stats = (
        _get_bucket_values(profile.counted_tasks)
        .groupBy(*STAGE_BUCKET_KEY)
        .agg(*agg_exprs)
    )
    return with_sql_columns(
        stats, q1_ns="found[0]", median_ns="found[1]", q3_ns="found[2]"
    ).drop("found")
