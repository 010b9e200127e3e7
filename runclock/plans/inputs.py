"""Load inputs for the built-in reports from a directory of tables or an ``Inputs`` instance.

Each report decodes only the parts of the raw logs that it needs. To decode once for multiple
reports, pass them the same ``Inputs.decoded()`` result.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, wraps
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from runclock.functions.event_kinds import (
    APPLICATION_KINDS,
    STAGE_COMPLETED,
    TIMER_FIELDS,
    TASK_AND_STAGE_KINDS,
    EventKind,
)
from runclock.operators.decode import decode_events, deduplicate_events
from runclock.profile import EventLog, Logs, Profile
from runclock.sources.run_choice import Names, RunChoice, to_unique_list
from runclock.sources.settings import Settings
from runclock.sources.tables import read_table


class MissingInputError(LookupError):
    """Raised when a table required by a report was not provided."""


@dataclass(frozen=True)
class Inputs:
    """Input tables for reports. Any table not provided directly is read from ``folder``.

    Attributes:
        folder: directory containing ``NAME.parquet`` for each table.
        tables: ``log_lines``, ``baseline`` or ``task_selections`` as DataFrames.
        settings: the registry and settings; treated as empty if neither this nor ``folder`` is set.
        log: already decoded events, such as ingested ones, to use instead of the raw lines.
        filters: functions applied to each table when it is opened.
    """

    spark: SparkSession
    folder: str | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    settings: Settings | None = None
    log: EventLog | None = None
    filters: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> Self:
        """Create ``Inputs`` from a directory path, or return an existing instance unchanged."""
        return source if isinstance(source, cls) else cls(spark, str(source))

    def only(self, run_ids: Names = None, algos: Names = None) -> Self:
        """Filter the inputs to runs matching both ``run_ids`` and ``algos``, where specified."""
        if run_ids is None and algos is None:
            return self
        settings = open_settings(self.spark, self)
        run_filter = RunChoice.named(settings.runs, run_ids, algos)

        def filter_by_algo(df: DataFrame) -> DataFrame:
            should_filter = algos is not None and "algo" in df.columns
            return (
                df.filter(col("algo").isin(to_unique_list(algos)))
                if should_filter
                else df
            )

        filtered_settings = replace(
            settings, runs=filter_by_algo(RunChoice(run_ids)(settings.runs))
        )
        return replace(
            self, settings=filtered_settings, filters=(*self.filters, filter_by_algo)
        ).narrowed(run_filter)

    def narrowed(self, run_filter: RunChoice) -> Self:
        """Return a copy with ``run_filter`` applied to the log lines, events and task selections."""

        def filter_by_run(df: DataFrame) -> DataFrame:
            return run_filter(df) if "run_id" in df.columns else df

        log = self.log and EventLog(
            {kind: run_filter(df) for kind, df in self.log.tables.items()}
        )
        return replace(self, log=log, filters=(*self.filters, filter_by_run))

    def decoded(self) -> Self:
        """Return a copy with the logs eagerly decoded in full, for reuse across reports."""
        log = self.log or EventLog.from_lines(open_lines(self.spark, self))
        return replace(self, log=log, settings=open_settings(self.spark, self))

    @cached_property
    def profile(self) -> Profile:
        """The cached profile of the decoded log and settings. Reports also share its stage table."""
        decoded = self.decoded()
        return Profile(decoded.log, decoded.settings)


Source = str | Inputs


def report(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a report to accept ``run_ids`` and ``algos`` filters; see ``Inputs.only``."""

    @wraps(function)
    def wrapper(
        spark, source, *args, run_ids: Names = None, algos: Names = None, **kwargs
    ):
        return function(
            spark, Inputs.of(spark, source).only(run_ids, algos), *args, **kwargs
        )

    return wrapper


def restrict_inputs_to_runs(
    spark: SparkSession, source: Source, runs: DataFrame
) -> Inputs:
    """Prefilter the inputs of a report that depends only on ``runs``, unless already decoded."""
    inputs = Inputs.of(spark, source)
    return inputs if inputs.log else inputs.narrowed(RunChoice.at_least(runs))


def open_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Load the raw log lines, baseline or saved selections by name, applying the input filters."""
    inputs = Inputs.of(spark, source)
    if name not in inputs.tables and inputs.folder is None:
        raise MissingInputError(f"this needs the table {name}, which was not given")
    df = (
        inputs.tables[name]
        if name in inputs.tables
        else read_table(spark, inputs.folder, name)
    )
    for filter_fn in inputs.filters:
        df = filter_fn(df)
    return df


def open_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Load the raw log lines."""
    return open_table(spark, source, "log_lines")


def open_logs(spark: SparkSession, source: Source) -> Logs:
    """Return the decoded events if available, otherwise the raw log lines."""
    return Inputs.of(spark, source).log or open_lines(spark, source)


def open_settings(spark: SparkSession, source: Source) -> Settings:
    """Load the run registry and settings."""
    inputs = Inputs.of(spark, source)
    if inputs.settings:
        return inputs.settings
    return (
        Settings.from_folder(spark, inputs.folder)
        if inputs.folder
        else Settings.of(spark)
    )


def open_kind(
    spark: SparkSession, source: Source, kind: EventKind, details: Collection[str] = ()
) -> EventLog:
    """Lazily decode one event kind, for reports that scan it exactly once."""
    if log := Inputs.of(spark, source).log:
        return log
    events = decode_events(open_lines(spark, source), [kind], details)
    return EventLog.view(deduplicate_events(events, [kind]), [kind])


def open_log(
    spark: SparkSession,
    source: Source,
    kinds: Sequence[EventKind],
    details: Collection[str] = (),
) -> EventLog:
    """Load the given event kinds, without settings."""
    log = Inputs.of(spark, source).log
    return log or EventLog.from_lines(open_lines(spark, source), kinds, details)


def open_profile(
    spark: SparkSession,
    source: Source,
    kinds: Sequence[EventKind] = TASK_AND_STAGE_KINDS,
    details: Collection[str] = (),
) -> Profile:
    """Load a profile with the settings and the given event kinds (default: tasks and stages)."""
    inputs = Inputs.of(spark, source)
    if inputs.log:
        return inputs.profile
    lines = open_lines(spark, inputs)
    return Profile.for_report(lines, open_settings(spark, inputs), kinds, details)


def open_stages(spark: SparkSession, source: Source) -> Profile:
    """Load a profile with the events needed for each run's timeline of stages and driver gaps."""
    return open_profile(spark, source, (STAGE_COMPLETED, *APPLICATION_KINDS))


def open_buckets(spark: SparkSession, source: Source) -> Profile:
    """Load a profile with the events and timer fields needed to split task time into buckets."""
    return open_profile(spark, source, TASK_AND_STAGE_KINDS, TIMER_FIELDS)


def open_runs(spark: SparkSession, source: Source) -> Profile:
    """Load a profile with the events and timer fields needed to split each run's time into buckets."""
    return open_profile(
        spark, source, (*TASK_AND_STAGE_KINDS, *APPLICATION_KINDS), TIMER_FIELDS
    )
