"""Time-based train/test split, so models are always evaluated on runs after their training data."""

from pyspark.sql import DataFrame

from runclock.functions.expressions import with_sql_columns
from runclock.operators.skew import group_size, row_number, with_window_columns
from runclock.profile import EventLog


def split_runs(log: EventLog) -> DataFrame:
    """Return every run with a start time, flagging the latest 25% as ``held_out``."""
    ordered = with_window_columns(
        with_sql_columns(log.starts, fleet="start_ms IS NOT NULL"),
        by=["fleet"],
        order=["start_ms", "run_id"],
        position=row_number(),
        runs=group_size(),
    )
    return ordered.selectExpr("run_id", "position > runs - runs div 4 AS held_out")
