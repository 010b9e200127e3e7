"""Reports that compare runs: across cluster sizes, over time, and with other systems."""

import logging

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.expressions import is_finite, named
from runclock.keys import CLUSTER_SIZE_KEY, RUN_KEY
from runclock.operators import charts, comparison, scaling, trends
from runclock.operators.breakdown import compute_breakdown_variants, runtime_breakdown
from runclock.operators.representatives import MEAN, RANKED_MODES, validate_modes
from runclock.operators.runs import latest_run_per_size, sized_runs, timed_runs
from runclock.operators.stages import with_registry
from runclock.plans import jobs
from runclock.plans.inputs import (
    Source,
    restrict_inputs_to_runs,
    open_logs,
    open_runs,
    open_settings,
    open_stages,
    open_table,
    report,
)
from runclock.profile import Profile
from runclock.sources.baseline import filter_invalid_timings
from runclock.sources.scratch import materialize, new_scratch_path
from runclock.sources.tables import publish

logger = logging.getLogger(__name__)


def _compute_registered_breakdown(profile: Profile) -> DataFrame:
    return with_registry(runtime_breakdown(profile), profile.settings.runs)


def _compute_breakdown_with_cluster_size(profile: Profile) -> DataFrame:
    return runtime_breakdown(profile).join(sized_runs(profile), RUN_KEY)


@report
def bucket_universe(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct bucket names across all runs of each algorithm.

    One row per algorithm and bucket, with the number of runs that have it. Useful as a chart legend.
    """
    return charts.count_runs_per_bucket(
        _compute_registered_breakdown(open_runs(spark, source))
    )


@report
def bucket_order(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a chart position to each algorithm's buckets.

    One row per algorithm and bucket. By default, driver time and launch delays come first and the
    wait for stage completion comes last; ``bucket_layouts`` reorders or filters the buckets.
    """
    profile = open_runs(spark, source)
    bucket_counts = charts.count_runs_per_bucket(_compute_registered_breakdown(profile))
    ordered = charts.order_buckets(bucket_counts, profile.settings.bucket_layouts)
    return ordered.select("algo", "bucket", "position", "runs")


@report
def stack_offsets(spark: SparkSession, source: Source) -> DataFrame:
    """Compute stacked bar offsets for each run's breakdown.

    One row per run and bucket, with the bottom and top of its segment. Unregistered runs use the
    default bucket order.
    """
    profile = open_runs(spark, source)
    breakdown = with_registry(runtime_breakdown(profile), profile.settings.runs, "left")
    bars = charts.stack_segments(
        charts.order_buckets(breakdown, profile.settings.bucket_layouts, RUN_KEY),
        RUN_KEY,
    )
    return bars.select("run_id", "bucket", "position", "seconds", "bottom_s", "top_s")


@report
def scaling_breakdown(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    mode: str = MEAN,
    fold: bool = True,
) -> DataFrame:
    """Build a stacked bar chart of each algorithm's runs, ordered by cluster size.

    One row per registered run and bucket. ``bar`` is the run's x-axis position, and ``bottom_s``
    and ``top_s`` are the segment's bounds. The table is written to ``output``.
    """
    logs = open_logs(spark, source)
    settings = open_settings(spark, source)
    output = output or new_scratch_path(spark, "chart")
    return jobs.publish_scaling_chart(logs, settings, output, mode=mode, fold=fold)


@report
def scaling_study(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    modes: tuple[str, ...] = (MEAN, *RANKED_MODES),
    fold: bool | None = None,
    seed: int = 0,
) -> DataFrame:
    """Chart each algorithm's latest run per cluster size, in each mode, folded and unfolded.

    One row per chart, run and bucket; only these runs' tasks are decoded. Set ``fold`` to keep only
    the folded or unfolded variant. ``modes`` may include 'random', which uses ``seed``. The table
    is written to ``output``.
    """
    validate_modes(modes)
    latest_runs = materialize(latest_run_per_size(open_stages(spark, source)), "bars")
    profile = open_runs(spark, restrict_inputs_to_runs(spark, source, latest_runs))
    variants = compute_breakdown_variants(
        profile, modes, (True, False) if fold is None else (fold,), seed
    )
    study = charts.build_study_charts(
        variants, latest_runs, profile.settings.bucket_layouts
    )
    sort_columns = ["algo", "mode", "folded", "bar", "position"]
    return publish(study, output or new_scratch_path(spark, "study"), sort_columns)


@report
def scaling_by_nodes(
    spark: SparkSession, source: Source, wide: bool = False
) -> DataFrame:
    """Aggregate bucket times across repeated runs, by algorithm and cluster size.

    One row per algorithm, node count and bucket, with the mean and range over finished runs. A
    bucket missing from a run counts as 0. With ``wide``, node counts are pivoted into columns.
    """
    grid = scaling.scaling_grid(
        _compute_breakdown_with_cluster_size(open_runs(spark, source))
    )
    return scaling.widen_grid(grid) if wide else grid


@report
def scaling_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each algorithm's speedup, parallel efficiency and cost at every cluster size.

    One row per algorithm and node count, based on median net time relative to the smallest cluster.
    Shows the size beyond which adding nodes is no longer cost-effective.
    """
    return scaling.scaling_efficiency(timed_runs(open_stages(spark, source)))


@report
def bucket_scaling_exponents(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how each bucket's time scales with cluster size, as a power-law exponent.

    One row per algorithm and bucket observed at two or more sizes. An exponent of -1 is perfect
    scaling; a bucket with a positive exponent will dominate on a large enough cluster.
    """
    return scaling.scaling_exponents(
        _compute_breakdown_with_cluster_size(open_runs(spark, source))
    )


@report
def scaling_model(spark: SparkSession, source: Source) -> DataFrame:
    """Fit serial, parallel and per-node time per algorithm, and predict runtime on a larger cluster.

    One row per algorithm that ran at three or more sizes. The prediction is for twice the largest
    size, and ``r_squared`` measures the goodness of fit.
    """
    return scaling.scaling_model(timed_runs(open_stages(spark, source)))


@report
def run_regressions(spark: SparkSession, source: Source, history: int = 5) -> DataFrame:
    """Compare every bucket of a run with recent runs of the same algorithm and cluster size.

    One row per finished run and bucket. ``usual_s`` is the median over the previous ``history``
    runs, so a ``ratio`` well above 1 indicates a performance regression in that bucket.
    """
    profile = open_runs(spark, source)
    return trends.detect_regressions(
        runtime_breakdown(profile), sized_runs(profile), history
    )


@report
def run_stage_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each run with its algorithm's previous run, stage by stage.

    One row per run, call site and occurrence. Stage ids shift when a program changes, so they are
    not part of the join key. A stage present in only one run has nulls for the other.
    """
    return trends.compare_stages_to_previous_run(open_stages(spark, source))


@report
def fleet_time_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the cluster's node-hours by week, algorithm and bucket.

    ``level`` marks the subtotals per algorithm and per week, and the grand total. Time is weighted
    by cluster size, which shows where tuning would free the most capacity.
    """
    profile = open_runs(spark, source)
    return trends.compute_fleet_rollup(
        runtime_breakdown(profile), sized_runs(profile, finished=False)
    )


@report
def load_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """List the baseline rows with a validity flag and the number of matching registered runs.

    One row per manually entered timing. Rows that are not ``usable`` or match no run are excluded
    from comparisons, and often indicate a data entry error.
    """
    run_counts = (
        open_settings(spark, source)
        .runs.groupBy(*CLUSTER_SIZE_KEY)
        .agg(*named(runs="count(*)"))
    )
    baseline = open_table(spark, source, "baseline").join(
        run_counts, CLUSTER_SIZE_KEY, "left"
    )
    return baseline.select(
        "platform",
        *CLUSTER_SIZE_KEY,
        "bucket",
        "seconds",
        *named(usable=is_finite("seconds"), runs="coalesce(runs, 0)"),
    )


@report
def baseline_breakdown(
    spark: SparkSession, source: Source, unusable_output: str | None = None
) -> DataFrame:
    """Build a stacked bar chart of non-Spark timings by cluster size, and report invalid rows.

    One row per platform, algorithm, node count and bucket, in the same bucket order as the Spark
    chart, so that the two can be shown together. No logs are read. Rows with invalid timings are
    written to ``unusable_output`` (default: a scratch path), and their count is logged as a warning.
    """
    baseline = open_table(spark, source, "baseline")
    path = unusable_output or new_scratch_path(spark, "unusable")
    if invalid_count := publish(
        filter_invalid_timings(baseline), path, ["platform", *CLUSTER_SIZE_KEY]
    ).count():
        logger.warning(
            "%d baseline rows have no usable seconds; they are in %s",
            invalid_count,
            path,
        )
    return charts.build_baseline_chart(
        baseline, open_settings(spark, source).bucket_layouts
    )


@report
def compare_to_baseline(
    spark: SparkSession,
    source: Source,
    keep_baseline_only: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Compare each run, bucket by bucket, with other systems at the same cluster size.

    One row per run, platform and bucket, with shared buckets first. Baseline-only buckets are
    excluded unless ``keep_baseline_only`` is set. The table is written to ``output``.
    """
    return jobs.publish_comparison(
        open_logs(spark, source),
        open_settings(spark, source),
        open_table(spark, source, "baseline"),
        output or new_scratch_path(spark, "comparison"),
        keep_baseline_only=keep_baseline_only,
    )


@report
def bucket_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Show which buckets Spark and another system share, and which are unique to either.

    One row per platform, algorithm and bucket name. Names must match exactly, so use this report to
    check that both sides name their phases consistently before interpreting a comparison.
    """
    breakdown = _compute_registered_breakdown(open_runs(spark, source))
    return comparison.compute_bucket_overlap(
        breakdown, open_table(spark, source, "baseline")
    )


@report
def baseline_gap_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the runtime gap between each run and the baseline system.

    One row per run and platform. The total gap is the difference in shared phases, plus the time in
    Spark-only buckets, minus the time in baseline-only buckets.
    """
    baseline = open_table(spark, source, "baseline")
    comparable_runs = comparison.get_comparable_runs(
        open_settings(spark, source).runs, baseline
    )
    breakdown = _compute_registered_breakdown(
        open_runs(spark, restrict_inputs_to_runs(spark, source, comparable_runs))
    )
    return comparison.attribute_baseline_gap(breakdown, baseline)
