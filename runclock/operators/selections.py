"""Batched drill-down queries that filter tasks by stage, executor or bucket."""

from pyspark.sql import DataFrame

from runclock.functions.buckets import bucket_rows
from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import RUN_KEY, STAGE_EXECUTOR_KEY
from runclock.operators.skew import join_skewed_groups, row_number, with_window_columns
from runclock.profile import Profile
from runclock.sources.scratch import materialize

_TASK_COLUMNS = ["task_id", *STAGE_EXECUTOR_KEY, "start_delay_ms", "time_to_finish_ms"]


def select_tasks(profile: Profile, selections: DataFrame) -> DataFrame:
    """Return the counted tasks that match each selection's filters, ranked by start delay.

    A null filter matches any value. Comparing every task in a run with every selection for that run
    would be quadratic. Instead, each task gets a join key for each combination of filters used in
    its run, so an equi-join yields exactly the matches. Duplicate selections are evaluated once.
    """
    keyed_selections = with_sql_columns(
        selections, filters="struct(stage_id, executor_id, bucket)"
    )
    distinct_filters = keyed_selections.select("run_id", "filters").distinct()
    filter_combinations = selections.selectExpr(
        "run_id",
        "stage_id IS NOT NULL AS by_stage",
        "executor_id IS NOT NULL AS by_executor",
        "bucket IS NOT NULL AS by_bucket",
    ).distinct()

    tasks = profile.counted(
        join_skewed_groups(profile.measured_tasks, filter_combinations, RUN_KEY)
    )
    columns = [*_TASK_COLUMNS, "by_stage", "by_executor"]
    candidates = bucket_rows(tasks.filter("by_bucket"), columns).unionByName(
        tasks.filter("NOT by_bucket").select(*columns), allowMissingColumns=True
    )
    keyed_tasks = candidates.select(
        *_TASK_COLUMNS,
        *named(
            bucket_ns="ns",
            filters="""struct(IF(by_stage, stage_id, NULL) AS stage_id,
                              IF(by_executor, executor_id, NULL) AS executor_id,
                              bucket)""",
        ),
    )
    join_key = ["run_id", "filters"]
    matched_tasks = materialize(
        join_skewed_groups(keyed_tasks, distinct_filters, join_key, "left_semi"),
        "matches",
    )
    ranked_tasks = with_window_columns(
        matched_tasks, join_key, ["start_delay_ms", "task_id"], position=row_number()
    )
    return join_skewed_groups(
        ranked_tasks, keyed_selections.select("selection_id", *join_key), join_key
    ).select(
        "selection_id",
        "task_id",
        *STAGE_EXECUTOR_KEY,
        "position",
        "start_delay_ms",
        "time_to_finish_ms",
        "bucket_ns",
    )
