"""Task and stage concurrency, computed with a sweep line over endpoints to avoid pairwise joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from runclock.functions.expressions import with_sql_columns, floor_to, named
from runclock.keys import RUN_KEY
from runclock.operators.skew import (
    lead,
    join_skewed_groups,
    with_window_columns,
    running_sum,
)

MINUTE_MS = 60_000


def sweep_intervals(
    intervals: DataFrame, start_col: str, end_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Return one row per start (``step`` 1) and end (-1) of each run's positive-length intervals.

    ``level`` counts the intervals open from ``at_ms`` until the next row's time, ``until_ms``. Ends
    sort before starts at the same timestamp, so adjacent intervals do not count as overlapping.
    """
    endpoints = intervals.filter(f"{end_col} > {start_col}").selectExpr(
        "run_id", *id_cols, f"stack(2, {start_col}, 1, {end_col}, -1) AS (at_ms, step)"
    )
    return with_window_columns(
        endpoints,
        RUN_KEY,
        ["at_ms", "step", *id_cols],
        level=running_sum("step"),
        until_ms=lead("at_ms"),
        next_step=lead("step"),
    )


def range_join_points(
    points: DataFrame, intervals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join ``points`` to the ``intervals`` in their group that contain them, using a binned range join.

    A point is at ``time_ms``; an interval runs from ``from_ms`` through ``from_ms + span_ms``. Each
    interval's bin width is the next power of two above its length, so it overlaps at most two bins
    and is compared only with nearby points rather than the whole group.
    """
    scaled = with_sql_columns(
        intervals.filter("span_ms >= 0"), scale="length(bin(span_ms))"
    )
    bins_sql = (
        "sequence(shiftright(from_ms, scale), shiftright(from_ms + span_ms, scale))"
    )
    interval_bins = scaled.selectExpr("*", f"explode({bins_sql}) AS bin")
    point_bins = with_sql_columns(
        join_skewed_groups(points, scaled.select(*by, "scale").distinct(), by),
        bin="shiftright(time_ms, scale)",
    )
    candidates = join_skewed_groups(
        point_bins, interval_bins, [*by, "scale", "bin"]
    ).drop("scale", "bin")
    return candidates.filter("time_ms BETWEEN from_ms AND from_ms + span_ms")


def task_concurrency(tasks: DataFrame) -> DataFrame:
    """Compute each run's total time at each task concurrency level, and when it first reached it."""
    intervals = sweep_intervals(tasks, "launch_ms", "finish_ms", ["task_id"]).filter(
        "until_ms > at_ms"
    )
    return (
        intervals.withColumnRenamed("level", "running_tasks")
        .groupBy("run_id", "running_tasks")
        .agg(*named(total_ms="sum(until_ms - at_ms)", first_ms="min(at_ms)"))
    )


def stage_overlap(stages: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute stage overlap metrics per run, including the time with no stage running."""
    endpoints = join_skewed_groups(
        sweep_intervals(stages, "submit_ms", "complete_ms", ["stage_id", "attempt"]),
        bounds,
        RUN_KEY,
        "left",
    )
    clipped_duration_sql = (
        "greatest(least(until_ms, end_ms) - greatest(at_ms, start_ms), 0)"
    )
    # A stage has no overlap if it is the only one open when it starts and the next endpoint is an end.
    no_overlap_sql = "level = 1 AND next_step = -1"
    run_metrics = endpoints.groupBy("run_id", "start_ms", "end_ms").agg(
        *named(
            stages="count_if(step = 1)",
            stage_ms="sum(level * (until_ms - at_ms))",
            covered_ms="sum(IF(level > 0, until_ms - at_ms, 0))",
            overlapping_stages=f"count_if(step = 1 AND NOT ({no_overlap_sql}))",
            peak_stages="max(level)",
            inside_ms=f"sum(IF(level > 0, {clipped_duration_sql}, 0))",
        )
    )
    idle_sql = "IF(end_ms < start_ms, 0, end_ms - start_ms - inside_ms)"
    return with_sql_columns(run_metrics, driver_only_ms=idle_sql).drop(
        "start_ms", "end_ms", "inside_ms"
    )


def finish_window_sql(window_ms: int = MINUTE_MS) -> str:
    """Return SQL for the start of the event-time window in which a task finished."""
    return floor_to("finish_ms", window_ms)


def compute_throughput(
    tasks: DataFrame, window_ms: int = MINUTE_MS, late_after_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Count finished, failed and late-arriving tasks per run and window. Requires ``collected_at``."""
    collected_ms_sql = (
        "CAST(collected_at - TIMESTAMP_NTZ'1970-01-01' AS DECIMAL(20, 6)) * 1000"
    )
    return (
        with_sql_columns(tasks, window_ms=finish_window_sql(window_ms))
        .groupBy("run_id", "window_ms")
        .agg(
            *named(
                tasks="count(*)",
                failed_tasks="count_if(failed)",
                late_tasks=f"count_if({collected_ms_sql} > finish_ms + {int(late_after_ms)})",
                task_ms="sum(finish_ms - launch_ms)",
                longest_ms="max(finish_ms - launch_ms)",
            )
        )
    )
