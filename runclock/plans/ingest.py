"""Ingest a directory tree of event logs into typed tables, so reports need not reparse JSON."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runclock.functions.event_kinds import (
    APPLICATION_KINDS,
    EXECUTOR_ADDED,
    PROFILED_KINDS,
    STAGE_COMPLETED,
    TASK_END,
    EventKind,
)
from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import RUN_KEY
from runclock.operators.decode import (
    decode_lines,
    deduplicate_events,
    filter_valid_events,
)
from runclock.operators.stages import with_registry
from runclock.profile import EventLog
from runclock.session import use_small_splits
from runclock.sources.log_files import read_log_files
from runclock.sources.run_choice import RunChoice
from runclock.sources.versioned import MAX_VERSIONS, VersionedTable

# Maps each output table to its event kinds. All remaining events go to 'other'.
TABLES = {
    "application": APPLICATION_KINDS,
    "executor": (EXECUTOR_ADDED,),
    "stage": (STAGE_COMPLETED,),
    "task": (TASK_END,),
    "other": (),
    "malformed": (),
}


class IngestedLogs:
    """Typed event tables under one output directory, with one row per non-blank log line.

    Each load writes all tables in a single pass over the logs and commits them atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = VersionedTable(spark, str(path), RUN_KEY, partition_by=["table"])

    def load(self, lines: DataFrame, registry: DataFrame) -> None:
        """Upsert entire logs by run. Reloading a run replaces its existing rows in every table."""
        when_clauses = " ".join(
            f"WHEN kind = '{kind.name}' THEN '{name}'"
            for name in TABLES
            for kind in TABLES[name]
        )
        decoded_df = with_sql_columns(
            decode_lines(lines, PROFILED_KINDS).filter("status != 'blank'"),
            table=f"CASE WHEN event IS NULL THEN 'malformed' {when_clauses} ELSE 'other' END",
            line="IF(event IS NULL, line, NULL)",
        )
        enriched_df = with_registry(decoded_df.drop("status"), registry, "left")
        with use_small_splits(lines.sparkSession), self._store.loading() as version:
            sorted_df = enriched_df.hint("rebalance", *RUN_KEY).sortWithinPartitions(
                "table", *RUN_KEY, "line_no"
            )
            stored_df = self._store.write(version, "rows", sorted_df)
            self._store.write(version, "keys", stored_df.select(*RUN_KEY).distinct())
        self.compact(when_over=MAX_VERSIONS)

    def compact(self, when_over: int = 1) -> None:
        """Compact the tables into one version if readers must merge more than ``when_over``."""
        self._store.compact(when_over)

    def table(self, name: str) -> DataFrame:
        """Read one of ``TABLES``. Filtering on ``run_id`` skips the row groups of other runs."""
        if name not in TABLES:
            raise ValueError(f"unknown table {name!r}; choose from {list(TABLES)}")
        table_columns = (
            ["line"]
            if name == "malformed"
            else ["event", *_get_event_columns(TABLES[name])]
        )
        df = self._store.read().filter(f"table = '{name}'")
        return df.select("run_id", "algo", "nodes", "line_no", *table_columns)

    def line_counts(self) -> DataFrame:
        """Count the stored ``lines`` per run and table, with the table name in ``kind``."""
        df = self._store.read().selectExpr("run_id", "table AS kind", "algo", "nodes")
        return df.groupBy(*df.columns).agg(*named(lines="count(*)"))

    def event_log(
        self,
        kinds: Sequence[EventKind] = PROFILED_KINDS,
        choice: RunChoice = RunChoice(),
    ) -> EventLog:
        """Return the selected runs' valid, deduplicated events as an ``EventLog`` for analysis."""
        events = filter_valid_events(choice(self._store.read()), kinds)
        events = events.select("run_id", "line_no", "kind", *_get_event_columns(kinds))
        return EventLog.store(deduplicate_events(events, kinds), kinds)


def _get_event_columns(kinds: Sequence[EventKind]) -> list[str]:
    return list(dict.fromkeys(column for kind in kinds for column in kind.fields))


def ingest_event_logs(
    spark: SparkSession, log_folder: str, registry: DataFrame, output: str
) -> DataFrame:
    """Ingest the logs under ``log_folder`` into typed tables, quarantining malformed lines.

    Every row is enriched with its run's algorithm and node count from ``registry``. Returns the
    stored line counts per run and table.
    """
    tables = IngestedLogs(spark, output)
    tables.load(read_log_files(spark, log_folder), registry)
    return tables.line_counts()
