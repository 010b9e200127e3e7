"""Split task time into named categories called buckets.

A task's buckets sum to the duration of its stage. Most have built-in names. Two have user-defined
names: compute time uses the stage's ``phase``, and a tracked accumulable uses ``timer_bucket``.
Buckets with the same name are summed.

Buckets are computed per row from ``TIME_COLUMNS`` and ``NAME_COLUMNS``. A row can represent one
task or the sum of many, so callers aggregate before splitting into buckets.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from runclock.functions.expressions import NS_PER_MS, with_sql_columns, named
from runclock.keys import STAGE_ATTEMPT_KEY

# Built-in bucket names, as they appear in results and user settings.
DRIVER = "Driver Compute Time"
START_DELAY = "Task Start Delay"
DESERIALIZE = "Executor Deserialize Time"
SCHEDULER_DELAY = "Scheduler Delay"
FETCH_WAIT = "Fetch Wait Time"
SHUFFLE_WRITE = "Shuffle Write Time"
SERIALIZE = "Result Serialization Time"
GETTING_RESULT = "Getting Result Time"
END_WAIT = "Time Waiting Until Stage End"
OVERHEAD = "Task Overhead Time"

WAIT_BUCKETS = (START_DELAY, END_WAIT)
OVERHEAD_BUCKETS = (FETCH_WAIT, SHUFFLE_WRITE, SERIALIZE)

_BUILT_IN_COLUMNS = {
    START_DELAY: "start_delay_ms",
    DESERIALIZE: "deserialize_ms",
    SCHEDULER_DELAY: "scheduler_delay_ms",
    FETCH_WAIT: "fetch_wait_ms",
    SHUFFLE_WRITE: "shuffle_write_ns",
    SERIALIZE: "serialize_ms",
    GETTING_RESULT: "getting_result_ms",
    END_WAIT: "end_wait_ms",
}
TIME_COLUMNS = [*_BUILT_IN_COLUMNS.values(), "compute_ns", "timer_ns"]
NAME_COLUMNS = ["phase", "timer_bucket"]


class BucketSlot(NamedTuple):
    """The pair of columns holding a bucket's name and its duration in nanoseconds.

    A slot with a null name is ignored: it is either unused or was merged into another slot.
    The duration is null if the row has no value for the bucket.
    """

    name: str
    ns: str


_PHASE_SLOT = BucketSlot("_phase", "_phase_ns")
_TIMER_SLOT = BucketSlot("_own_timer", "_timer_ns")


def sql_in_list(names: Collection[str]) -> str:
    """Format built-in bucket names as a SQL ``IN`` list."""
    return "(" + ", ".join(f"'{name}'" for name in names) + ")"


def folded_name(name: str) -> str:
    """Return SQL that maps shuffle and serialization overhead bucket names to ``OVERHEAD``."""
    return f"IF({name} IN {sql_in_list(OVERHEAD_BUCKETS)}, '{OVERHEAD}', {name})"


def _built_in_ns_exprs(fold: bool) -> dict[str, str]:
    """Map each built-in bucket name to a SQL expression for its duration in nanoseconds."""
    ns_exprs = {
        name: column if column.endswith("_ns") else f"{column} * {NS_PER_MS}"
        for name, column in _BUILT_IN_COLUMNS.items()
    }
    if fold:
        ns_exprs[OVERHEAD] = " + ".join(
            f"coalesce({ns_exprs.pop(name)}, 0)" for name in OVERHEAD_BUCKETS
        )
    return ns_exprs


def _with_slot_names(
    df: DataFrame, fold: bool
) -> tuple[DataFrame, dict[str, BucketSlot]]:
    """Add each slot's name column and return the DataFrame with the built-in bucket slots."""
    built_in_slots = {
        name: BucketSlot(f"_name_{i}", f"_ns_{i}")
        for i, name in enumerate(_built_in_ns_exprs(fold))
    }
    phase, timer = map(folded_name, NAME_COLUMNS) if fold else NAME_COLUMNS
    name_exprs = {
        slot.name: f"IF(_phase = '{name}' OR _timer = '{name}', NULL, '{name}')"
        for name, slot in built_in_slots.items()
    }
    name_exprs[_TIMER_SLOT.name] = "IF(_timer = _phase, NULL, _timer)"
    return (
        with_sql_columns(
            with_sql_columns(df, _phase=phase, _timer=timer), **name_exprs
        ),
        built_in_slots,
    )


def with_bucket_slots(
    df: DataFrame, fold: bool = False
) -> tuple[DataFrame, list[BucketSlot]]:
    """Add name and duration columns for each possible bucket, merging those with the same name."""
    df, built_in_slots = _with_slot_names(df, fold)

    def lookup_built_in_ns(name_column: str) -> str:
        cases = " ".join(
            f"WHEN '{name}' THEN {slot.ns}" for name, slot in built_in_slots.items()
        )
        return f"coalesce(CASE {name_column} {cases} END, 0)"

    merged_df = with_sql_columns(
        with_sql_columns(
            df,
            **{
                built_in_slots[name].ns: ns
                for name, ns in _built_in_ns_exprs(fold).items()
            },
        ),
        _phase_ns=f"compute_ns + {lookup_built_in_ns('_phase')} + IF(_timer = _phase, timer_ns, 0)",
        _timer_ns=f"timer_ns + {lookup_built_in_ns('_timer')}",
    )
    return merged_df, [_PHASE_SLOT, _TIMER_SLOT, *built_in_slots.values()]


def bucket_rows(
    df: DataFrame,
    id_columns: Sequence[str],
    *,
    fold: bool = False,
    keep_absent: bool = False,
) -> DataFrame:
    """Unpivot to one row per bucket, with ``id_columns``, ``bucket`` and ``ns``.

    If ``keep_absent`` is set, missing built-in buckets are included with a null ``ns``.
    """
    slots_df, slots = with_bucket_slots(df, fold)
    stack_args = ", ".join(f"{slot.name}, {slot.ns}" for slot in slots)
    long_df = slots_df.selectExpr(
        *id_columns, f"stack({len(slots)}, {stack_args}) AS (bucket, ns)"
    )
    long_df = long_df.filter("bucket IS NOT NULL")
    return long_df if keep_absent else long_df.filter("ns IS NOT NULL")


def collect_bucket_values(
    tasks_df: DataFrame, task_columns: Sequence[str] = ()
) -> DataFrame:
    """Collect task values into one row per stage and non-empty bucket. Stage size must be bounded.

    ``ns`` is an array of per-task durations, with nulls for tasks missing the bucket. Each of
    ``task_columns`` becomes an array in the same order. Unlike ``bucket_rows``, this shuffles
    one row per task.
    """
    slots_df, slots = with_bucket_slots(tasks_df.repartition(*STAGE_ATTEMPT_KEY))
    task_fields = ", ".join([*task_columns, *(slot.ns for slot in slots)])
    stages_df = slots_df.groupBy(*STAGE_ATTEMPT_KEY, *NAME_COLUMNS).agg(
        *named(_tasks=f"collect_list(struct({task_fields}))")
    )
    stack_args = ", ".join(f"{slot.name}, _tasks.{slot.ns}" for slot in slots)
    stages_df, _ = _with_slot_names(stages_df, fold=False)
    long_df = with_sql_columns(
        stages_df, **{column: f"_tasks.{column}" for column in task_columns}
    ).selectExpr(
        *STAGE_ATTEMPT_KEY,
        "phase",
        *task_columns,
        f"stack({len(slots)}, {stack_args}) AS (bucket, ns)",
    )
    return long_df.filter("bucket IS NOT NULL AND array_max(ns) IS NOT NULL")


def with_bucket_value(df: DataFrame, bucket: Column, name: str) -> DataFrame:
    """Add column ``name`` with an unfolded bucket's duration in nanoseconds, or null if missing."""
    slots_df, slots = with_bucket_slots(df.withColumn("_wanted", bucket))
    cases = " ".join(f"WHEN {slot.name} THEN {slot.ns}" for slot in slots)
    return slots_df.selectExpr(*df.columns, f"CASE _wanted {cases} END AS {name}")
