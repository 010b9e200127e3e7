"""Incremental refresh of the stored runtime breakdown, including unfinished runs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.expressions import named
from runclock.keys import RUN_KEY
from runclock.profile import Profile
from runclock.streaming.incremental import LiveTable, SettingsSource
from runclock.streaming.ledger import EventHistory
from runclock.streaming.reports import RUNTIME_BREAKDOWN

# SQL expression for the calendar month in which a line was collected, e.g. '2025-03'.
COLLECTION_MONTH = "date_format(date(collected_at), 'yyyy-MM')"


def split_into_monthly_loads(lines: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split log lines by collection month into ``(month, DataFrame)`` pairs, oldest first."""
    dates_df = lines.selectExpr("date(collected_at) AS collected_at").distinct()
    loads = []
    for (month,) in sorted(dates_df.selectExpr(COLLECTION_MONTH).distinct().collect()):
        start = f"TIMESTAMP_NTZ'{month}-01'"
        predicate = (
            f"collected_at >= {start} AND collected_at < {start} + INTERVAL 1 MONTH"
        )
        loads.append((month, lines.filter(predicate)))
    return loads


def _get_latest_collection_times(df: DataFrame) -> DataFrame:
    return df.groupBy("run_id").agg(*named(collected_at="max(collected_at)"))


class BreakdownStore(LiveTable):
    """A runtime breakdown table refreshed by periodic loads of log lines.

    After each ``apply``, ``read`` returns the breakdown over all lines loaded so far. Only runs
    present in a load are recomputed from their stored events, replacing all of their previous
    buckets. ``last_load`` is the month in which a run's latest line was collected.
    """

    def __init__(self, spark: SparkSession, path: str, settings: SettingsSource = None):
        super().__init__(spark, path, replace(RUNTIME_BREAKDOWN, awaits=None), settings)

    def apply(self, load_name: str, lines: DataFrame) -> None:
        """Apply a load, unless one with the same name and checksum has already been applied.

        A month can therefore be reloaded whenever it has new lines.
        """
        checksum_sql = (
            "sum(CAST(xxhash64(run_id, line_no, collected_at) AS DECIMAL(28)))"
        )
        super().apply(
            f"{load_name}@{lines.selectExpr(checksum_sql).first()[0] or 0}", lines
        )

    def _runs(self, lines: DataFrame) -> DataFrame:
        return _get_latest_collection_times(lines)

    def _touched(self, runs: DataFrame, changes: DataFrame) -> DataFrame:
        # A line can update its run's last_load even if it changes no event.
        return runs.select(*RUN_KEY)

    def _compute(self, profile: Profile, history: EventHistory) -> DataFrame:
        latest_df = _get_latest_collection_times(history.keys)
        last_load_df = latest_df.selectExpr(
            "run_id", f"{COLLECTION_MONTH} AS last_load"
        )
        return super()._compute(profile, history).join(last_load_df, RUN_KEY)
