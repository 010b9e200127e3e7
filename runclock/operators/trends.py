"""Performance trends across runs, iterations and weeks."""

from pyspark.sql import DataFrame

from runclock.functions.buckets import DRIVER
from runclock.functions.expressions import with_sql_columns, named, safe_divide, utc_day
from runclock.keys import CLUSTER_SIZE_KEY, RUN_KEY, STAGE_ATTEMPT_KEY
from runclock.operators.skew import (
    lead,
    join_skewed_groups,
    lag,
    row_number,
    with_window_columns,
)
from runclock.operators.stages import with_registry
from runclock.profile import Profile
from runclock.sources.scratch import materialize


def detect_regressions(
    breakdown: DataFrame, sized_runs: DataFrame, history: int = 5
) -> DataFrame:
    """Compare each run's buckets with their medians over the previous ``history`` comparable runs.

    Runs are comparable if they have the same algorithm and node count. They are numbered by start
    time, and each row is replicated to the next ``history`` run numbers, which bounds group size.
    """
    if history < 1:
        raise ValueError(f"history must be at least 1, not {history}")
    run_buckets = materialize(breakdown.join(sized_runs, RUN_KEY), "breakdown")
    numbered_runs = with_window_columns(
        run_buckets.filter(f"bucket = '{DRIVER}'"),
        by=CLUSTER_SIZE_KEY,
        order=["start_ms", "run_id"],
        number=row_number(),
    )
    exploded = run_buckets.join(
        numbered_runs.select("run_id", "number"), RUN_KEY
    ).selectExpr("*", f"explode(sequence(0, {int(history)})) AS age")
    with_history = (
        with_sql_columns(exploded, number="number + age")
        .groupBy(*CLUSTER_SIZE_KEY, "number", "bucket")
        .agg(
            *named(
                run_id="max(IF(age = 0, run_id, NULL))",
                seconds="max(IF(age = 0, seconds, NULL))",
                earlier="collect_list(IF(age > 0, seconds, NULL))",
            )
        )
        .filter("run_id IS NOT NULL")
    )
    with_run_count = with_sql_columns(
        with_history, earlier_runs=f"int(least(number - 1, {int(history)}))"
    )
    padded = with_sql_columns(
        with_run_count,
        earlier="sort_array(concat(earlier, array_repeat(0d, earlier_runs - size(earlier))))",
    )
    middle_sum_sql = "get(earlier, int((earlier_runs - 1) div 2)) + get(earlier, int(earlier_runs div 2))"
    return with_sql_columns(padded, usual_s=f"({middle_sum_sql}) / 2").select(
        "run_id",
        "bucket",
        "seconds",
        "earlier_runs",
        "usual_s",
        *named(ratio=safe_divide("seconds", "usual_s")),
    )


def compare_stages_to_previous_run(profile: Profile) -> DataFrame:
    """Compare each run's stage durations with those of the same algorithm's previous run.

    Stage IDs are not stable across runs, so stages are matched by call site and by their
    ``occurrence`` number within the run and call site.
    """
    stages = profile.log.stages.select(*STAGE_ATTEMPT_KEY, "call_site", "duration_ms")
    runs = with_registry(
        profile.log.bounds.filter("start_ms IS NOT NULL"), profile.settings.runs
    )
    adjacent_runs = with_window_columns(
        materialize(runs.join(stages.select("run_id").distinct(), RUN_KEY), "runs"),
        by=["algo"],
        order=["start_ms", "run_id"],
        earlier=lag("run_id"),
        later=lead("run_id"),
    )
    numbered = with_window_columns(
        stages, ["run_id", "call_site"], ["stage_id", "attempt"], nth=row_number()
    )
    # Emit each stage twice: once for its own run and once as the baseline for the next run.
    stacked = join_skewed_groups(
        numbered, adjacent_runs.select("run_id", "earlier", "later"), RUN_KEY
    ).selectExpr(
        "call_site",
        "int(nth) AS occurrence",
        """stack(2, run_id, earlier, duration_ms, NULL, later, run_id, NULL, duration_ms)
           AS (run_id, previous_run_id, duration_ms, previous_ms)""",
    )
    matched = (
        stacked.filter("run_id IS NOT NULL AND previous_run_id IS NOT NULL")
        .groupBy("run_id", "call_site", "occurrence", "previous_run_id")
        .agg(*named(duration_ms="max(duration_ms)", previous_ms="max(previous_ms)"))
    )
    return with_sql_columns(
        matched, change_ms="coalesce(duration_ms, 0) - coalesce(previous_ms, 0)"
    )


def iteration_drift(stages: DataFrame, min_iterations: int = 3) -> DataFrame:
    """Compute stage duration trends, treating same-named stages within a run as iterations."""
    group_cols = ["run_id", "stage_name"]
    first_attempts = stages.filter("attempt = 0 AND NOT failed")
    numbered = with_window_columns(
        first_attempts.select(*group_cols, "stage_id", "duration_ms"),
        group_cols,
        ["stage_id"],
        iteration=row_number(),
    )
    trends = numbered.groupBy(*group_cols).agg(
        *named(
            iterations="count(*)",
            first_ms="min_by(duration_ms, iteration)",
            last_ms="max_by(duration_ms, iteration)",
            mean_ms="avg(duration_ms)",
            slope_ms="regr_slope(duration_ms, iteration)",
            slowest_iteration="int(max_by(iteration, struct(duration_ms, -iteration)))",
        )
    )
    return trends.filter(f"iterations >= {int(min_iterations)}")


def compute_fleet_rollup(breakdown: DataFrame, sized_runs: DataFrame) -> DataFrame:
    """Roll up node-hours by week, algorithm and bucket, assigning each run to its start week."""
    run_buckets = with_sql_columns(
        breakdown.join(sized_runs.filter("nodes > 0"), RUN_KEY),
        week_start=f"trunc({utc_day('start_ms')}, 'week')",
        # Every run has exactly one driver row, so counting these avoids a distinct count of runs.
        stands_for_run=f"bucket = '{DRIVER}'",
    )
    rollup_cols = ["week_start", "algo", "bucket"]
    bucket_totals = run_buckets.groupBy(*rollup_cols).agg(
        *named(
            with_bucket="count(*)",
            whole_runs="count_if(stands_for_run)",
            node_seconds="sum(seconds * nodes)",
        )
    )
    totals = bucket_totals.rollup(*rollup_cols).agg(
        *named(
            level="""CASE grouping_id() WHEN 0 THEN 'bucket' WHEN 1 THEN 'algo'
                                        WHEN 3 THEN 'week' ELSE 'all' END""",
            runs="IF(grouping_id() = 0, sum(with_bucket), sum(whole_runs))",
            node_hours="sum(node_seconds) / 3600",
        )
    )
    return totals.select("level", *rollup_cols, "runs", "node_hours")
