"""Base tables for all analyses: decoded logs, and logs joined with their settings.

JSON parsing is by far the largest cost, so it happens once. ``EventLog.from_lines`` makes a single
pass over the raw text and writes the typed events, a few percent of its size, to scratch space.
Any number of analyses can then share that log, for any number of runs.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from runclock.functions.event_kinds import (
    APPLICATION_END,
    APPLICATION_START,
    EXECUTOR_ADDED,
    LAST_EVENT,
    PROFILED_KINDS,
    STAGE_COMPLETED,
    TASK_END,
    EventKind,
)
from runclock.functions.expressions import named
from runclock.operators.decode import decode_events, deduplicate_events
from runclock.operators.gaps import compute_driver_gaps, label_gaps
from runclock.operators.stages import apply_settings, describe_stages
from runclock.operators.tasks import (
    drop_untracked_accumulables,
    join_stages,
    filter_measured_tasks,
)
from runclock.session import use_small_splits
from runclock.sources import filesystem
from runclock.sources.scratch import materialize, new_scratch_path
from runclock.sources.settings import Settings
from runclock.sources.tables import create_literal_table


def _get_kind_columns(kind: EventKind, events: DataFrame) -> list[str]:
    return [
        "run_id",
        "line_no",
        *(name for name in kind.fields if name in events.columns),
    ]


@dataclass(frozen=True)
class EventLog:
    """Deduplicated events from multiple runs, with one table per event kind."""

    tables: dict[EventKind, DataFrame]

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        kinds: Sequence[EventKind] = PROFILED_KINDS,
        details: Collection[str] | None = None,
    ) -> Self:
        """Eagerly decode and deduplicate ``(run_id, line_no, line)`` rows.

        Pass only the required ``kinds`` and optional columns (``details``) to avoid parsing and
        shuffling the rest.
        """
        return cls.store(
            deduplicate_events(decode_events(lines, kinds, details), kinds), kinds
        )

    @classmethod
    def store(
        cls,
        events: DataFrame,
        kinds: Sequence[EventKind],
        extra_columns: Sequence[str] = (),
    ) -> Self:
        """Write deduplicated events to scratch space in one pass, partitioned by kind.

        Each resulting table has the columns of its kind plus ``extra_columns``.
        """
        spark = events.sparkSession
        path = new_scratch_path(spark, "events")
        with use_small_splits(spark):
            events.write.partitionBy("kind").parquet(path)

        def read_partition(kind: EventKind) -> DataFrame:
            columns = [*_get_kind_columns(kind, events), *extra_columns]
            schema = StructType([events.schema[name] for name in columns])
            partition_path = f"{path}/kind={kind.name}"
            if filesystem.exists(spark, partition_path):
                return spark.read.schema(schema).parquet(partition_path)
            return create_literal_table(spark, [], schema)

        return cls({kind: read_partition(kind) for kind in kinds})

    @classmethod
    def view(cls, events: DataFrame, kinds: Sequence[EventKind]) -> Self:
        """Wrap deduplicated events that are already stored, without copying them."""
        return cls(
            {
                kind: events.filter(f"kind = '{kind.name}'").select(
                    *_get_kind_columns(kind, events)
                )
                for kind in kinds
            }
        )

    def __getitem__(self, kind: EventKind) -> DataFrame:
        if kind not in self.tables:
            raise KeyError(
                f"{kind.name} events were not decoded; add that kind to `kinds`"
            )
        return self.tables[kind]

    @cached_property
    def tasks(self) -> DataFrame:
        """One row per ended task with its raw metrics, including failed tasks."""
        return self[TASK_END].drop("line_no")

    @cached_property
    def stages(self) -> DataFrame:
        """One row per completed stage attempt, including failed attempts."""
        return describe_stages(self[STAGE_COMPLETED].drop("line_no"))

    @cached_property
    def starts(self) -> DataFrame:
        """``start_ms`` of each run that logged an application start."""
        return self[APPLICATION_START].selectExpr("run_id", "time_ms AS start_ms")

    @cached_property
    def bounds(self) -> DataFrame:
        """``start_ms`` and ``end_ms`` of each run that logged at least one of the two."""
        ends = self[APPLICATION_END].selectExpr("run_id", "time_ms AS end_ms")
        return (
            self.starts.unionByName(ends, allowMissingColumns=True)
            .groupBy("run_id")
            .agg(*named(start_ms="max(start_ms)", end_ms="max(end_ms)"))
        )

    @cached_property
    def executor_counts(self) -> DataFrame:
        """The number of executor-added events per run, as ``executors``; removals are ignored."""
        return self[EXECUTOR_ADDED].groupBy("run_id").agg(*named(executors="count(*)"))

    @cached_property
    def run_ids(self) -> DataFrame:
        """The ids of runs that logged at least one event."""
        return self[LAST_EVENT].select("run_id")


# Raw lines with ``run_id``, ``line_no`` and ``line``, or the events already decoded from them.
Logs = DataFrame | EventLog


@dataclass(frozen=True)
class Profile:
    """An event log paired with the settings that control time attribution."""

    log: EventLog
    settings: Settings

    @classmethod
    def from_lines(
        cls,
        lines: DataFrame,
        settings: Settings | None = None,
        kinds: Sequence[EventKind] = PROFILED_KINDS,
        details: Collection[str] | None = None,
        tracked_only: bool = False,
    ) -> Self:
        """Eagerly decode log lines, as ``EventLog.from_lines`` does.

        Accumulables make up most of a task event. With ``tracked_only``, those that no algorithm
        tracks are dropped before the events are shuffled and stored.
        """
        settings = settings or Settings.of(lines.sparkSession)
        events = decode_events(lines, kinds, details)
        if tracked_only and "accumulables" in events.columns:
            events = drop_untracked_accumulables(events, settings.accumulables)
        return cls(EventLog.store(deduplicate_events(events, kinds), kinds), settings)

    @classmethod
    def for_report(
        cls,
        logs: Logs,
        settings: Settings,
        kinds: Sequence[EventKind],
        details: Collection[str] = (),
    ) -> Self:
        """Reuse a decoded log, or decode only the given ``kinds`` and ``details`` from raw lines."""
        if isinstance(logs, EventLog):
            return cls(logs, settings)
        return cls.from_lines(logs, settings, kinds, details, tracked_only=True)

    @cached_property
    def stages(self) -> DataFrame:
        """All stages with their algorithm, phase, exclusion flag and tracked timer."""
        return materialize(apply_settings(self.log.stages, self.settings), "stages")

    @cached_property
    def measured_tasks(self) -> DataFrame:
        """Non-failed tasks with metrics, before filtering by stage.

        The stage filter keeps either all of a stage's tasks or none. An analysis that aggregates by
        stage can therefore start from these tasks and defer the stage join until after aggregation.
        """
        return filter_measured_tasks(self.log.tasks)

    @cached_property
    def included_stages(self) -> DataFrame:
        """The stages that are not excluded."""
        return self.stages.filter("NOT excluded")

    def counted(self, measured_tasks: DataFrame) -> DataFrame:
        """Filter ``measured_tasks`` to included stages, adding stage columns and derived times."""
        return join_stages(measured_tasks, self.included_stages)

    @cached_property
    def counted_tasks(self) -> DataFrame:
        """Every task that succeeded, has metrics and belongs to a completed, included stage."""
        return self.counted(self.measured_tasks)

    @cached_property
    def gaps(self) -> DataFrame:
        """The labelled driver gaps of every run with a stage, unaffected by stage exclusions."""
        return label_gaps(
            compute_driver_gaps(self.stages, self.log.bounds),
            self.settings.driver_labels,
        )
