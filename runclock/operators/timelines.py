"""Task, executor and driver timelines, represented as lanes of consecutive segments."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from runclock.functions import buckets
from runclock.functions.buckets import sql_in_list, with_bucket_slots
from runclock.functions.expressions import NS_PER_MS, with_sql_columns, named
from runclock.keys import RUN_KEY, STAGE_EXECUTOR_KEY
from runclock.operators.representatives import MAX, MIN, pick_tasks
from runclock.operators.skew import join_skewed_groups, row_number, with_window_columns
from runclock.operators.tasks import filter_tasks
from runclock.profile import Profile

# These buckets come first in a task's timeline, in chronological order. The rest sort by name.
_LEADING_BUCKETS = (buckets.START_DELAY, buckets.DESERIALIZE, buckets.SCHEDULER_DELAY)


def _segment_sort_key_sql(bucket_sql: str) -> str:
    """Return SQL for a string sort key that orders a task's segments by bucket."""
    leading_cases = " ".join(
        f"WHEN '{bucket}' THEN '{rank}'" for rank, bucket in enumerate(_LEADING_BUCKETS)
    )
    return f"CASE {bucket_sql} {leading_cases} WHEN '{buckets.END_WAIT}' THEN '9' ELSE concat('5', {bucket_sql}) END"


def build_task_segments(
    tasks: DataFrame, keep_cols: Sequence[str], origin_ns: str, fold: bool
) -> DataFrame:
    """Unpivot each counted task's buckets into consecutive timeline segments.

    Returns ``keep_cols`` plus ``bucket``, ``start_ns`` and ``end_ns``. ``origin_ns`` is a SQL
    expression for the stage submission time. Start delay only offsets later segments, and
    end-of-stage wait is omitted. Each segment's offset is the sum of the preceding durations,
    computed within the task's row to avoid a shuffle.
    """
    with_slots, slots = with_bucket_slots(tasks, fold)
    sort_keys = {f"_place{slot.ns}": _segment_sort_key_sql(slot.name) for slot in slots}
    with_sort_keys = with_sql_columns(with_slots, _origin=origin_ns, **sort_keys)
    stack_args = ", ".join(f"{slot.name}, _place{slot.ns}, {slot.ns}" for slot in slots)
    unpivoted = with_sort_keys.selectExpr(
        "*", f"stack({len(slots)}, {stack_args}) AS (bucket, _place, ns)"
    )
    segments = unpivoted.filter(
        f"ns IS NOT NULL AND bucket NOT IN {sql_in_list(buckets.WAIT_BUCKETS)}"
    )
    offset_sql = " + ".join(
        f"IF(_place{slot.ns} < _place, coalesce({slot.ns}, 0), 0)" for slot in slots
    )
    return with_sql_columns(segments, start_ns=f"_origin + {offset_sql}").selectExpr(
        *keep_cols, "bucket", "start_ns", "start_ns + ns AS end_ns"
    )


def assign_lanes(tasks: DataFrame) -> DataFrame:
    """Add ``lane``, the task's row number by launch time within its stage and executor."""
    return with_window_columns(
        tasks, STAGE_EXECUTOR_KEY, ["launch_ms", "task_id"], lane=row_number()
    )


def task_timeline(
    profile: Profile,
    stage_ids: Collection[int] | None = None,
    executor_ids: Collection[str] | None = None,
) -> DataFrame:
    """Build a timeline with one lane per counted task, in nanoseconds since stage submission."""
    with_lanes = assign_lanes(
        filter_tasks(profile.measured_tasks, stage_ids, executor_ids)
    )
    lane_cols = ["stage_id", "attempt", "executor_id", "lane"]
    segments = build_task_segments(
        profile.counted(with_lanes), ["run_id", "task_id", *lane_cols], "0L", fold=False
    )
    return segments.select(
        "run_id", "task_id", "bucket", *lane_cols, "start_ns", "end_ns"
    )


def executor_timeline(
    profile: Profile,
    modes: Sequence[str] = (MIN, MAX),
    executor_ids: Collection[str] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build one lane per executor and mode across all stages, in nanoseconds since run start.

    Add 'random' to ``modes`` for a lane with one task sampled from each stage using ``seed``.
    """
    tasks = filter_tasks(profile.measured_tasks, executor_ids=executor_ids)
    representatives = profile.counted(
        pick_tasks(tasks, modes, STAGE_EXECUTOR_KEY, seed=seed)
    )
    with_bounds = join_skewed_groups(
        representatives, profile.log.bounds.filter("start_ms IS NOT NULL"), RUN_KEY
    )
    lane_cols = ["run_id", "executor_id", "mode", "stage_id", "attempt"]
    segments = build_task_segments(
        with_bounds,
        [*lane_cols, "task_id"],
        f"(submit_ms - start_ms) * {NS_PER_MS}",
        fold=True,
    )
    return segments.select(*lane_cols, "bucket", "task_id", "start_ns", "end_ns")


def driver_timeline(gaps: DataFrame) -> DataFrame:
    """Build a timeline of alternating labelled gaps and stages, in milliseconds since run start."""
    steps = gaps.filter("start_ms IS NOT NULL").selectExpr(
        "*", "explode(IF(closing, array(false), array(false, true))) AS is_stage"
    )
    return steps.select(
        "run_id",
        *named(
            step="2L * gap_index + int(is_stage)",
            kind="IF(is_stage, 'stage', 'driver')",
            stage_id="IF(is_stage, stage_id, NULL)",
            attempt="IF(is_stage, attempt, NULL)",
            label="IF(is_stage, stage_name, bucket)",
            from_ms="IF(is_stage, submit_ms, from_ms) - start_ms",
            to_ms="IF(is_stage, complete_ms, to_ms) - start_ms",
        ),
    )
