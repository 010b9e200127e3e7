"""Host contention between concurrent runs, and whether it coincides with more stragglers."""

from pyspark.sql import DataFrame

from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import TASK_KEY
from runclock.operators.skew import (
    lead,
    join_skewed_groups,
    preceding_max,
    with_window_columns,
    running_sum,
)
from runclock.operators.stragglers import flag_stragglers
from runclock.profile import Profile
from runclock.sources.scratch import materialize

# Page size for looking up a host's arrivals. Affects how work is partitioned, not the results.
ARRIVALS_PER_PAGE = 1_024

_RUN_HOST_KEY = ["run_id", "host"]


def host_contention(profile: Profile) -> DataFrame:
    """Compute contention per run and host. ``crowded_*`` columns measure overlap with other runs.

    To avoid a task self-join, each run's tasks are merged into busy intervals per host. These
    intervals alone determine when a host was shared and which runs overlapped on it.
    """
    tasks = _get_tasks_with_host(profile.log.tasks)
    stragglers = materialize(
        _get_tasks_with_host(flag_stragglers(profile).filter("straggler")), "stragglers"
    )
    transitions = materialize(
        _sweep_hosts(materialize(_get_host_transitions(tasks), "turns")), "swept"
    )
    totals = _aggregate_host_tasks(
        tasks, stragglers, transitions.filter("shared_ms > 0")
    )
    return totals.join(
        _count_overlapping_runs(transitions), _RUN_HOST_KEY, "left"
    ).select(
        *_RUN_HOST_KEY,
        *("tasks", "task_ms", "crowded_tasks", "crowded_ms"),
        *named(other_runs="coalesce(other_runs, 0)"),
        *("stragglers", "crowded_stragglers"),
    )


def _get_tasks_with_host(tasks: DataFrame) -> DataFrame:
    valid_tasks = tasks.filter("host IS NOT NULL AND finish_ms > launch_ms")
    return valid_tasks.selectExpr(
        *TASK_KEY, "host", "launch_ms", "finish_ms - launch_ms AS task_ms"
    )


def _get_host_transitions(tasks: DataFrame) -> DataFrame:
    """Return the times (``at_ms``) when a run becomes active (``step`` 1) or idle (-1) on a host."""
    ordered = with_window_columns(
        tasks,
        _RUN_HOST_KEY,
        ["launch_ms", "task_id"],
        busy_until=preceding_max("launch_ms + task_ms"),
        next_launch=lead("launch_ms"),
    )
    with_running_end = with_sql_columns(
        ordered, end_ms="greatest(busy_until, launch_ms + task_ms)"
    )
    start_sql = "IF(launch_ms <= busy_until, NULL, launch_ms)"
    end_sql = "IF(next_launch <= end_ms, NULL, end_ms)"
    return with_running_end.selectExpr(
        *_RUN_HOST_KEY, f"stack(2, {start_sql}, 1, {end_sql}, -1) AS (at_ms, step)"
    ).filter("at_ms IS NOT NULL")


def _sweep_hosts(transitions: DataFrame) -> DataFrame:
    """Add each host's cumulative ``arrivals``, and ``shared_ms``: contended time until the next transition.

    Ends sort before starts at the same timestamp, so adjacent intervals do not count as overlapping.
    """
    counts = with_window_columns(
        transitions,
        ["host"],
        ["at_ms", "step", "run_id"],
        runs=running_sum("step"),
        arrivals=running_sum("int(step = 1)"),
        until_ms=lead("at_ms"),
    )
    return with_sql_columns(counts, shared_ms="IF(runs > 1, until_ms - at_ms, 0)").drop(
        "runs", "until_ms"
    )


def _aggregate_host_tasks(
    tasks: DataFrame, stragglers: DataFrame, shared_intervals: DataFrame
) -> DataFrame:
    """Aggregate task metrics per run and host, given the disjoint intervals when hosts were shared.

    ``clock`` is a host's cumulative shared time, so a run's contended time is the sum of ``clock``
    at its task finishes minus the sum at its launches. A task saw contention if the last shared
    interval to start before its finish ended after its launch. A task's launch and finish rows
    therefore never need to be joined.
    """
    endpoints_sql = "stack(2, launch_ms, -1, 0L, launch_ms + task_ms, 1, task_ms) AS (at_ms, sign, task_ms)"
    # Emit an extra finish row with sign 0 for each straggler to avoid a join with the tasks.
    endpoints = (
        tasks.selectExpr(*TASK_KEY, "host", endpoints_sql)
        .union(
            stragglers.selectExpr(
                *TASK_KEY, "host", "launch_ms + task_ms", "0", "task_ms"
            )
        )
        .unionByName(
            shared_intervals.select("host", "at_ms", "shared_ms"),
            allowMissingColumns=True,
        )
        .fillna(0, ["shared_ms"])
    )
    running_totals = with_window_columns(
        endpoints,
        ["host"],
        ["at_ms", "shared_ms", *TASK_KEY, "sign"],
        begun_ms=running_sum("shared_ms"),
        shared_until=preceding_max("IF(shared_ms > 0, at_ms + shared_ms, NULL)"),
    )
    task_endpoints = with_sql_columns(
        running_totals.filter("shared_ms = 0"),
        clock="begun_ms - greatest(shared_until - at_ms, 0)",
        crowded="shared_until > at_ms - task_ms",
    )
    return task_endpoints.groupBy(*_RUN_HOST_KEY).agg(
        *named(
            tasks="count_if(sign = 1)",
            task_ms="sum(sign * task_ms)",
            crowded_tasks="count_if(sign = 1 AND crowded)",
            crowded_ms="sum(sign * clock)",
            stragglers="count_if(sign = 0)",
            crowded_stragglers="count_if(sign = 0 AND crowded)",
        )
    )


def _count_overlapping_runs(transitions: DataFrame) -> DataFrame:
    """Count the other runs that overlap each run on a host.

    Two runs overlap if one arrives during the other's busy interval. A host's arrivals are indexed
    from 0, so those within an interval form a contiguous slice of the arrival list.
    """
    page_size = ARRIVALS_PER_PAGE
    transitions = transitions.select(*_RUN_HOST_KEY, "step", "arrivals")
    pages = (
        with_sql_columns(
            transitions.filter("step = 1"), page=f"(arrivals - 1) div {page_size}"
        )
        .groupBy("host", "page")
        .agg(
            *named(
                newcomers="sort_array(collect_list(struct(arrivals, run_id))).run_id"
            )
        )
    )
    intervals = with_window_columns(
        transitions, _RUN_HOST_KEY, ["arrivals", "-step"], stop=lead("arrivals")
    )
    lookups = intervals.filter("step = 1 AND stop > arrivals").selectExpr(
        "*",
        f"explode(sequence(arrivals div {page_size}, (stop - 1) div {page_size})) AS page",
    )
    slices = with_sql_columns(
        join_skewed_groups(lookups, pages, ["host", "page"]),
        low=f"int(greatest(arrivals - page * {page_size}, 0))",
        high=f"int(least(stop - page * {page_size}, {page_size}))",
    )
    overlapping_runs_sql = "array_distinct(slice(newcomers, low + 1, high - low))"
    return (
        slices.selectExpr(
            *_RUN_HOST_KEY, f"explode({overlapping_runs_sql}) AS newcomer"
        )
        .selectExpr(
            "host", "stack(2, run_id, newcomer, newcomer, run_id) AS (run_id, other)"
        )
        .groupBy(*_RUN_HOST_KEY)
        .agg(*named(other_runs="count(DISTINCT other)"))
    )
