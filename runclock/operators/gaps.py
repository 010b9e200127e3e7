"""Driver gaps: the time before, between and after a run's stages."""

from pyspark.sql import DataFrame

from runclock.functions.buckets import DRIVER
from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import RUN_KEY, STAGE_ATTEMPT_KEY
from runclock.operators.skew import (
    group_size,
    join_skewed_groups,
    lag,
    row_number,
    with_window_columns,
)


def compute_driver_gaps(stages: DataFrame, run_bounds: DataFrame) -> DataFrame:
    """Compute the n + 1 gaps around each run's n stages, ordered by stage id and attempt.

    ``gap_ms`` is the time from ``from_ms`` to ``to_ms``. It is negative when stages overlap, so
    that stages and gaps still sum to the wall time, and null when the application's start or end
    is unknown. The stage columns describe the stage after the gap, except in the final gap
    (flagged ``closing``), where they describe the last stage.
    """
    ordered_stages = with_window_columns(
        stages.select(
            *STAGE_ATTEMPT_KEY, "algo", "stage_name", "submit_ms", "complete_ms"
        ),
        by=RUN_KEY,
        order=["stage_id", "attempt"],
        position=row_number(),
        stages=group_size(),
        previous_id=lag("stage_id"),
        previous_ms=lag("complete_ms"),
    )
    exploded_stages = join_skewed_groups(
        ordered_stages, run_bounds, RUN_KEY, "left"
    ).selectExpr(
        "*",
        "explode(IF(position = stages, array(false, true), array(false))) AS closing",
    )
    gaps = with_sql_columns(
        exploded_stages,
        gap_index="int(IF(closing, position, position - 1))",
        after_stage_id="IF(closing, stage_id, coalesce(previous_id, -1))",
        from_ms="IF(closing, complete_ms, coalesce(previous_ms, start_ms))",
        to_ms="IF(closing, end_ms, submit_ms)",
    )
    return with_sql_columns(gaps, gap_ms="to_ms - from_ms").drop(
        "position", "previous_id", "previous_ms"
    )


def label_gaps(gaps: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``bucket`` column with each gap's label, defaulting to the driver bucket.

    A label's ``gap_index`` counts from the start, or from the end if negative. If several labels
    match a gap, the first in code point order is used.
    """
    deduped_labels = labels.groupBy("algo", "gap_index").agg(
        *named(_label="min(bucket)")
    )
    labels_from_end = deduped_labels.selectExpr(
        "algo", "gap_index AS _from_end", "_label AS _end_label"
    )
    labelled_gaps = (
        with_sql_columns(gaps, _from_end="int(gap_index - stages - 1)")
        .join(deduped_labels, ["algo", "gap_index"], "left")
        .join(labels_from_end, ["algo", "_from_end"], "left")
    )
    return with_sql_columns(
        labelled_gaps, bucket=f"coalesce(least(_label, _end_label), '{DRIVER}')"
    ).drop("_from_end", "_label", "_end_label")
