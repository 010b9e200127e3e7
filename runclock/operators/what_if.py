"""What-if runtime estimates that replay each run's tasks under different scenarios."""

import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import RUN_KEY, STAGE_ATTEMPT_KEY
from runclock.operators.concurrency import sweep_intervals
from runclock.operators.skew import join_skewed_groups
from runclock.operators.stragglers import DURATION_SQL, flag_stragglers
from runclock.profile import Profile
from runclock.sources.scratch import materialize

AS_RUN = "as_run"

# Scenario name -> (slot count SQL based on the run's actual slots, task duration column).
SCENARIOS = {
    AS_RUN: ("slots", "length_ms"),
    "half_cores": ("(slots + 1) div 2", "length_ms"),
    "double_cores": ("slots * 2", "length_ms"),
    "no_stragglers": ("slots", "tamed_ms"),
    "no_overhead": ("slots", "bare_ms"),
}
_TASK_DURATION_EXPRS = {
    "length_ms": DURATION_SQL,
    "tamed_ms": f"IF(straggler, typical_ms, {DURATION_SQL})",
    "bare_ms": f"least({DURATION_SQL}, run_ms)",
}


def what_if_runtime(profile: Profile) -> DataFrame:
    """Estimate total stage time and time saved relative to ``as_run``, per run and scenario.

    A run's slot count is its peak task concurrency. Each stage is replayed independently,
    assigning tasks in launch order to the earliest available slot.
    """
    duration_cols = named(
        **{name: f"greatest({sql}, 0)" for name, sql in _TASK_DURATION_EXPRS.items()}
    )
    tasks = flag_stragglers(profile).select(
        *STAGE_ATTEMPT_KEY, "task_id", "launch_ms", "finish_ms", *duration_cols
    )
    tasks = materialize(tasks, "tasks")
    peak_concurrency = (
        sweep_intervals(tasks, "launch_ms", "finish_ms", ["task_id"])
        .groupBy(*RUN_KEY)
        .max("level")
    )
    stages = (
        tasks.groupBy(*STAGE_ATTEMPT_KEY)
        .agg(
            *named(
                **{name: _duration_summary_sql(name) for name in _TASK_DURATION_EXPRS}
            )
        )
        .join(peak_concurrency.toDF(*RUN_KEY, "slots"), RUN_KEY, "left")
        .fillna(1, ["slots"])
    )
    makespan_cols = named(
        **{
            name: _closed_form_makespan_sql(*scenario)
            for name, scenario in SCENARIOS.items()
        }
    )
    stages = materialize(
        stages.select(*STAGE_ATTEMPT_KEY, "slots", *makespan_cols), "stages"
    )

    stage_scenarios = _explode_scenarios(
        with_sql_columns(stages, **dict.fromkeys(_TASK_DURATION_EXPRS, "NULL"))
    )
    closed_form = stage_scenarios.filter("settled_ms IS NOT NULL").select(
        *RUN_KEY, "scenario", "slots", "settled_ms"
    )
    task_scenarios = _explode_scenarios(
        join_skewed_groups(tasks, stages, STAGE_ATTEMPT_KEY), "launch_ms", "task_id"
    )
    replayed = _replay(task_scenarios.filter("settled_ms IS NULL"))
    totals = (
        replayed.union(closed_form).groupBy(*RUN_KEY, "scenario", "slots").sum("ms")
    )
    baseline_sql = (
        f"max(IF(scenario = '{AS_RUN}', replay_ms, NULL)) OVER (PARTITION BY run_id)"
    )
    with_savings = with_sql_columns(
        totals.withColumnRenamed("sum(ms)", "replay_ms"),
        saved_ms=f"{baseline_sql} - replay_ms",
    )
    return with_savings.join(profile.log.bounds, RUN_KEY, "left").select(
        *with_savings.columns,
        *named(predicted_s="(end_ms - start_ms - saved_ms) / 1e3"),
    )


def _duration_summary_sql(length: str) -> str:
    """Return SQL summarizing a stage's task durations, ignoring zeros as they occupy no slot."""
    nonzero_ms = f"nullif({length}, 0)"
    return (
        f"struct(count({nonzero_ms}) AS tasks, min({nonzero_ms}) AS shortest, max({length}) AS longest, "
        f"try_sum({length}) AS total)"
    )


def _closed_form_makespan_sql(slots: str, summary: str) -> str:
    """Return SQL for a stage's makespan, evaluating to null when no closed form applies.

    The ``_duration_summary_sql`` struct gives the exact makespan, regardless of task order, when
    every task has its own slot, there is a single slot, or all tasks have the same duration.
    """
    waves = f"({summary}.tasks + ({slots}) - 1) div ({slots})"
    return (
        f"CASE WHEN {summary}.tasks <= {slots} THEN {summary}.longest "
        f"WHEN {slots} = 1 THEN {summary}.total "
        f"WHEN {summary}.shortest = {summary}.longest THEN ({waves}) * {summary}.longest END"
    )


def _explode_scenarios(df: DataFrame, *keep: str) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {slots}, {ms}, {name}" for name, (slots, ms) in SCENARIOS.items()
    )
    stack_sql = (
        f"stack({len(SCENARIOS)}, {stack_args}) AS (scenario, slots, ms, settled_ms)"
    )
    return df.selectExpr(*STAGE_ATTEMPT_KEY, *keep, stack_sql)


def _replay(tasks: DataFrame) -> DataFrame:
    """Simulate task scheduling to compute the makespan, as ``ms``, per stage and scenario.

    Each start time depends on all earlier tasks, so a stage and scenario cannot be split across
    partitions. Tasks are streamed, and the only state held in memory is a heap of slot end times.
    """

    def compute_makespans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, slot_end_times = None, []
        for batch in batches:
            keys = zip(
                *(column.to_pylist() for column in batch.columns[:-1]), strict=True
            )
            rows = zip(keys, batch["ms"].to_pylist(), range(len(batch)), strict=True)
            last_row_indices, makespan_deltas = [], []
            for key, group in groupby(rows, itemgetter(0)):
                if key != current_key:
                    current_key, slot_end_times = key, [0] * key[-1]
                previous_makespan = max(slot_end_times)
                for _, duration_ms, row_index in group:
                    heapq.heapreplace(slot_end_times, slot_end_times[0] + duration_ms)
                # A stage that spans batches emits one delta per batch; these sum to its makespan.
                last_row_indices.append(row_index)
                makespan_deltas.append(max(slot_end_times) - previous_makespan)
            key_batch = batch.select(["run_id", "scenario", "slots"]).take(
                last_row_indices
            )
            yield key_batch.append_column("ms", pa.array(makespan_deltas, pa.int64()))

    partition_cols = [*STAGE_ATTEMPT_KEY, "scenario"]
    return (
        tasks.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "launch_ms", "task_id")
        .select(*partition_cols, "slots", "ms")
        .mapInArrow(
            compute_makespans, "run_id string, scenario string, slots bigint, ms bigint"
        )
    )
