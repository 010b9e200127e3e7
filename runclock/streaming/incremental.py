"""Tables kept in sync with a batch report by recomputing only the rows affected by new lines.

Each load (a micro-batch or a periodic batch) goes through two idempotent steps: its events are
recorded in the ledger, and the result rows of the affected scopes are replaced. To recover from a
failure at any point, retry the same load.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runclock.functions.event_kinds import EventKind
from runclock.functions.expressions import with_sql_columns
from runclock.keys import RUN_KEY
from runclock.operators.skew import join_skewed_groups
from runclock.profile import EventLog, Profile
from runclock.sources.scratch import scratch_scope
from runclock.sources.settings import Settings
from runclock.sources.versioned import MAX_VERSIONS, VersionedTable
from runclock.streaming.ledger import EventLedger, EventHistory
from runclock.streaming.queries import start_foreach_batch

logger = logging.getLogger(__name__)

SettingsSource = Settings | Callable[[], Settings] | None


@dataclass(frozen=True)
class LiveReport:
    """A batch report whose rows for one *scope* depend only on the events in that scope.

    Attributes:
        compute: builds the report; the result must include the scope columns.
        kinds, details, keep: decoding options, as in ``decode_events``.
        scope: the columns that define a scope within a run, as SQL expressions over an event.
        awaits: a scope is not computed until it has an event of this kind.
    """

    compute: Callable[[Profile], DataFrame]
    kinds: Sequence[EventKind]
    details: Collection[str] = ()
    keep: Sequence[str] = ()
    scope: dict[str, str] = field(default_factory=dict)
    awaits: EventKind | None = None


class LiveTable:
    """A ``LiveReport`` materialized under ``path``.

    ``settings`` may be a callable, invoked on every load, so that a long-running stream sees newly
    registered runs. Changing the settings does not recompute rows that are already stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        report: LiveReport,
        settings: SettingsSource = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.report = report
        self.settings = settings or Settings.of(spark)
        self.key = [*RUN_KEY, *report.scope]
        self.results = VersionedTable(spark, f"{path}/results", self.key)
        events_table = VersionedTable(spark, f"{path}/events", RUN_KEY)
        self.ledger = EventLedger(
            events_table, report.kinds, report.details, report.keep
        )

    def apply(self, load: str, lines: DataFrame) -> None:
        """Update the table with new lines, unless a load with this name is already committed."""
        if self.results.version_of(load):
            logger.info("skipping load %r, which %s already has", load, self.path)
            return
        runs, changes = self.ledger.record(load, lines, self._runs(lines))
        history = self.ledger.history(runs)
        stored_events = with_sql_columns(history.events, **self.report.scope)
        affected_scopes = self._touched(runs, changes)
        if self.report.awaits:
            required_events = stored_events.filter(
                f"kind = '{self.report.awaits.name}'"
            )
            affected_scopes = affected_scopes.join(
                required_events, self.key, "left_semi"
            )
        with scratch_scope(self.spark), self.results.loading(load) as version:
            scopes = self.results.write(version, "keys", affected_scopes)
            events = history.standing(
                join_skewed_groups(stored_events, scopes, self.key, "left_semi")
            )
            event_log = EventLog.store(events, self.report.kinds, self.report.keep)
            settings = self.settings() if callable(self.settings) else self.settings
            rows = self._compute(Profile(event_log, settings), history)
            self.results.write(version, "rows", rows.sortWithinPartitions(*self.key))
        self.results.compact(when_over=MAX_VERSIONS)

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        """Apply every micro-batch of a stream of lines; see ``start_foreach_batch``."""
        return start_foreach_batch(lines.writeStream, self.path, self.apply, **trigger)

    def read(self) -> DataFrame:
        """Return the report as of the last committed load."""
        return self.results.read()

    def _runs(self, lines: DataFrame) -> DataFrame | None:
        return None

    def _touched(self, runs: DataFrame, changes: DataFrame) -> DataFrame:
        return (
            with_sql_columns(changes, **self.report.scope).select(*self.key).distinct()
        )

    def _compute(self, profile: Profile, history: EventHistory) -> DataFrame:
        return self.report.compute(profile)
