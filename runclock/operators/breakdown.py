"""Break down each run's wall-clock time into buckets.

Every stage contributes the buckets of one representative task, which add up to the stage's
duration. The driver contributes the gaps around the stages. Together they cover the run.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from runclock.functions import buckets
from runclock.functions.buckets import bucket_rows, sql_in_list
from runclock.functions.expressions import (
    NS_PER_MS,
    with_sql_columns,
    named,
    safe_divide,
)
from runclock.keys import RUN_KEY, STAGE_ATTEMPT_KEY
from runclock.operators.representatives import (
    MEAN,
    TIME_TO_FINISH,
    sampling_key_sql,
    get_representative_tasks,
    aggregate_task_totals,
)
from runclock.operators.skew import limit_per_group
from runclock.profile import Profile
from runclock.sources.scratch import materialize

# Contributions are summed as decimals so that totals do not depend on summation order.
_INTEGER_NS_TYPE = "DECIMAL(26, 0)"
_FRACTIONAL_NS_TYPE = "DECIMAL(38, 12)"


def ms_to_decimal_ns(ms: str) -> str:
    """Return SQL that converts whole milliseconds to decimal nanoseconds."""
    return (
        f"CAST(CAST({ms} AS {_INTEGER_NS_TYPE}) * {NS_PER_MS} AS {_FRACTIONAL_NS_TYPE})"
    )


def compute_task_contributions(
    representatives: DataFrame, keep_cols: Sequence[str], fold: bool
) -> DataFrame:
    """Return each representative's contributions as ``keep_cols``, ``bucket``, decimal ``ns``."""
    rows = bucket_rows(representatives, [*keep_cols, "divisor"], fold=fold)
    return with_sql_columns(
        rows,
        ns=f"CAST(CAST(ns AS {_INTEGER_NS_TYPE}) / divisor AS {_FRACTIONAL_NS_TYPE})",
    )


def compute_driver_contributions(gaps: DataFrame, fold: bool) -> DataFrame:
    """Return each gap's contribution, emitting the driver bucket even if all gaps have labels."""
    rows = gaps.selectExpr(
        "run_id",
        f"{buckets.folded_name('bucket') if fold else 'bucket'} AS bucket",
        "coalesce(gap_ms, 0) AS gap_ms",
        f"IF(closing, '{buckets.DRIVER}', NULL) AS always",
    ).selectExpr("run_id", "stack(2, bucket, gap_ms, always, 0L) AS (bucket, ms)")
    return rows.filter("bucket IS NOT NULL").select(
        "run_id", "bucket", *named(ns=ms_to_decimal_ns("ms"))
    )


def sum_as_seconds(ns: str = "ns") -> str:
    """Return SQL that sums decimal nanoseconds as seconds. Values that cancel give exactly 0."""
    return f"double(round(sum({ns}), 6)) / 1e9"


def aggregate_breakdown(
    representatives: DataFrame, gaps: DataFrame, modes: Sequence[str], fold: bool
) -> DataFrame:
    """Aggregate representative tasks and driver gaps into ``seconds`` per run, mode and bucket."""
    driver_contributions = compute_driver_contributions(gaps, fold).selectExpr(
        "*", f"explode(array{sql_in_list(modes)}) AS mode"
    )
    contributions = (
        compute_task_contributions(representatives, ["run_id", "mode"], fold)
        .drop("divisor")
        .unionByName(driver_contributions)
    )
    return contributions.groupBy("run_id", "mode", "bucket").agg(
        *named(seconds=sum_as_seconds())
    )


def breakdown_by_mode(
    profile: Profile,
    modes: Sequence[str],
    *,
    key: str = TIME_TO_FINISH,
    fold: bool = True,
    subtract_accumulable: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Return ``seconds`` per run, mode and bucket, for every run that completed a stage.

    Args:
        modes: how a stage is represented: by its 'mean' task, or by the 'min', 'median', 'max'
            or a 'random' one.
        key: sort key for ranking tasks: time to finish, or the name of an unfolded bucket.
        fold: merge fetch wait, shuffle write and result serialization into one overhead bucket.
        subtract_accumulable: subtract the tracked timer from the stage's phase. By default it is
            reported in addition to the phase, and so is double-counted.
        seed: random seed for the 'random' mode.
    """
    representatives = get_representative_tasks(profile, modes, key=key, seed=seed)
    if subtract_accumulable:
        representatives = with_sql_columns(
            representatives, compute_ns="compute_ns - coalesce(timer_ns, 0)"
        )
    return aggregate_breakdown(representatives, profile.gaps, modes, fold)


def runtime_breakdown(profile: Profile, mode: str = MEAN, **options) -> DataFrame:
    """Return ``seconds`` per run and bucket for one mode; see ``breakdown_by_mode`` for options."""
    return breakdown_by_mode(profile, [mode], **options).drop("mode")


def compute_breakdown_variants(
    profile: Profile, modes: Sequence[str], fold_options: Sequence[bool], seed: int = 0
) -> DataFrame:
    """Compute ``breakdown_by_mode`` for each ``folded`` value, reusing the same representatives."""
    representatives = materialize(
        get_representative_tasks(profile, modes, seed=seed), "representatives"
    )
    variants = (
        aggregate_breakdown(representatives, profile.gaps, modes, fold).withColumn(
            "folded", lit(fold)
        )
        for fold in fold_options
    )
    return reduce(DataFrame.union, variants)


def compute_task_time_breakdown(
    profile: Profile, mode: str = MEAN, *, fold: bool = True
) -> DataFrame:
    """Return the breakdown of stage time only, excluding driver gaps."""
    contributions = compute_task_contributions(
        get_representative_tasks(profile, [mode]), RUN_KEY, fold
    )
    return contributions.groupBy("run_id", "bucket").agg(
        *named(seconds=sum_as_seconds())
    )


def compute_sampled_breakdown(
    profile: Profile, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Estimate the mean breakdown from up to ``sample_size`` random tasks per stage.

    The result has the same rows and total as the exact breakdown. ``sampled_tasks`` is the
    number of tasks sampled across the whole run.
    """
    if sample_size < 1:
        raise ValueError(f"sample_size must be at least 1, not {sample_size}")
    sampled_tasks = limit_per_group(
        profile.measured_tasks,
        STAGE_ATTEMPT_KEY,
        [sampling_key_sql(seed), "task_id"],
        sample_size,
    )
    means = with_sql_columns(
        aggregate_task_totals(profile.counted(sampled_tasks)), divisor="tasks"
    )
    # After folding, this is the only optional task bucket, so the only one a sample can miss.
    getting_result_rows = profile.counted_tasks.filter(
        "getting_result_ms IS NOT NULL"
    ).selectExpr(
        "run_id",
        f"'{buckets.GETTING_RESULT}' AS bucket",
        f"{ms_to_decimal_ns('0')} AS ns",
    )
    contributions = compute_task_contributions(means, RUN_KEY, fold=True).unionByName(
        compute_driver_contributions(profile.gaps, fold=True).union(
            getting_result_rows
        ),
        allowMissingColumns=True,
    )
    estimates = contributions.groupBy("run_id", "bucket").agg(
        *named(drawn="coalesce(sum(divisor), 0)", seconds=sum_as_seconds())
    )
    # Every stage has a start delay, so the largest count over a run's buckets covers all stages.
    return estimates.selectExpr(
        "run_id",
        "bucket",
        "max(drawn) OVER (PARTITION BY run_id) AS sampled_tasks",
        "seconds",
    )


def find_bottlenecks(breakdown: DataFrame) -> DataFrame:
    """Return each run's driver, waiting, overhead and useful seconds, and its largest bucket."""
    overhead_buckets = (
        buckets.DESERIALIZE,
        buckets.SCHEDULER_DELAY,
        buckets.GETTING_RESULT,
        buckets.OVERHEAD,
    )
    conditions = {
        "driver_s": f"bucket = '{buckets.DRIVER}'",
        "waiting_s": f"bucket IN {sql_in_list(buckets.WAIT_BUCKETS)}",
        "overhead_s": f"bucket IN {sql_in_list(overhead_buckets)}",
        "useful_s": f"bucket NOT IN {sql_in_list((buckets.DRIVER, *buckets.WAIT_BUCKETS, *overhead_buckets))}",
    }
    category_totals = breakdown.groupBy("run_id").agg(
        *named(
            **{
                name: f"sum(IF({condition}, seconds, 0))"
                for name, condition in conditions.items()
            }
        ),
        *named(
            top_bucket="min_by(bucket, struct(0 - seconds, bucket))",
            top_s="max(seconds)",
        ),
    )
    total_sql = f"round({' + '.join(conditions)}, 12)"
    return with_sql_columns(category_totals, total_s=total_sql).select(
        "run_id",
        *conditions,
        "total_s",
        *named(useful_share=safe_divide("useful_s", "total_s")),
        "top_bucket",
        "top_s",
    )
