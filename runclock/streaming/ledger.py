"""A ledger of decoded events from all loads that tracks which events have been superseded.

Lines can arrive out of order, duplicated and arbitrarily late, so a watermark could never evict
state. State is therefore kept in a table on shared storage rather than in executor memory.

A load's *rows* are its events. When a new event describes the same task, stage or boundary as an
active event, one of the two is *superseded*; a redelivered line is superseded immediately. The
*keys* hold one *tombstone* per superseded event, with the event in ``lapsed``, and one row per
*segment*: the version that holds a run's events from loads ``since`` through ``until``.

A load reads only the segments of its own runs. Compaction is tiered: once a run has enough segments
at one ``level``, their active events are merged into one segment at the next level. A run updated
by n loads therefore has about log n segments, each event is copied about log n times, and finished
runs are never read again.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from runclock.functions.event_kinds import EventKind
from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import RUN_KEY
from runclock.operators.decode import (
    DEDUP_KEY,
    decode_events,
    deduplicate_events,
    with_precedence,
)
from runclock.session import use_small_splits
from runclock.sources.versioned import VersionedTable

SEGMENTS_PER_MERGE = 4
MAX_KEY_VERSIONS = 8

_EVENT_KEY = ["run_id", "kind", "line_no", "recorded_in"]
_SEGMENT_COLUMNS = ["since", "until", "level"]
# Rows are sorted by this hash bucket, so filtering on it skips the Parquet pages of other runs.
_RUN_BUCKET = "int(pmod(xxhash64(run_id), 4096))"


def _get_superseded_events(keys: DataFrame) -> DataFrame:
    return keys.filter("lapsed IS NOT NULL").select("lapsed.*")


def _get_active_segments(keys: DataFrame) -> DataFrame:
    """Return the segments that have not been merged into a later one."""
    window_spec = "PARTITION BY run_id ORDER BY until DESC"
    merged_since = f"min(since) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    segments = with_sql_columns(
        keys.filter("lapsed IS NULL").drop("lapsed"), merged_since=merged_since
    )
    return segments.filter("merged_since IS NULL OR merged_since > until").drop(
        "merged_since"
    )


@dataclass(frozen=True)
class EventHistory:
    """The stored ``events`` and ``keys`` for a set of runs; may include superseded events."""

    events: DataFrame
    keys: DataFrame

    def standing(self, events: DataFrame) -> DataFrame:
        """Filter ``events`` to those that have not been superseded."""
        return events.join(
            _get_superseded_events(self.keys), _EVENT_KEY, "left_anti"
        ).select(*events.columns)


@dataclass(frozen=True)
class EventLedger:
    """A ledger of ``decode_events`` output for these options, stored in ``table`` keyed by run."""

    table: VersionedTable
    kinds: Sequence[EventKind]
    details: Collection[str] = ()
    keep: Sequence[str] = ()

    def record(
        self, load: str, lines: DataFrame, runs: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Record a load unless it is already committed.

        Returns the load's runs and the events that it made active or inactive. ``runs`` may supply
        one row per run in the load, with extra columns whose maximum values are kept in the keys.
        It defaults to the runs that have events.
        """
        if not (version := self.table.version_of(load)):
            with self.table.loading(load) as version:
                self._write(version, lines, runs)
        keys = self.table.scan("keys", [version])
        loaded_runs = keys.filter("lapsed IS NULL").select(*RUN_KEY)
        if version >= SEGMENTS_PER_MERGE:
            self._merge_segments(loaded_runs)
            self._compact_keys()
        new_events = self.table.scan("rows", [version]).drop("version")
        added_events = new_events.join(
            _get_superseded_events(keys), _EVENT_KEY, "left_anti"
        )
        return loaded_runs, added_events.unionByName(
            _get_superseded_events(keys).filter(f"recorded_in < {version}")
        )

    def history(self, runs: DataFrame) -> EventHistory:
        """Return the stored events and keys for the given runs."""
        versions = self.table.versions()
        keys = self._keys().join(runs, RUN_KEY, "left_semi")
        if versions[-1] >= SEGMENTS_PER_MERGE:
            return EventHistory(self._events_in(_get_active_segments(keys)), keys)
        # No merge can have happened yet, and a segment lookup would cost more than it saves.
        rows = self.table.scan("rows", versions).drop("version")
        return EventHistory(rows.join(runs, RUN_KEY, "left_semi"), keys)

    def _keys(self) -> DataFrame:
        return self.table.scan("keys", self.table.versions()).drop("version")

    def _events_in(self, segments: DataFrame) -> DataFrame:
        agg_exprs = named(
            versions="collect_set(until)", buckets=f"collect_set({_RUN_BUCKET})"
        )
        versions, buckets = segments.agg(*agg_exprs).first()
        rows = self.table.scan("rows", versions or self.table.versions()[-1:])
        pruned_rows = rows.filter(
            f"run_bucket IN ({', '.join(map(str, buckets or [-1]))})"
        )
        segment_keys = segments.selectExpr("run_id", "until AS version")
        return pruned_rows.join(segment_keys, [*RUN_KEY, "version"], "left_semi").drop(
            "version"
        )

    def _write(self, version: int, lines: DataFrame, runs: DataFrame | None) -> None:
        events = decode_events(lines, self.kinds, self.details, self.keep)
        new_events = with_sql_columns(
            deduplicate_events(events, self.kinds), recorded_in=f"{version}L"
        )
        with use_small_splits(lines.sparkSession):
            new_events = self._write_rows(
                version, with_sql_columns(new_events, run_bucket=_RUN_BUCKET)
            )
        runs = new_events.select(*RUN_KEY).distinct() if runs is None else runs
        existing_events = new_events.limit(0)
        if self.table.versions():
            history = self.history(runs)
            existing_events = history.standing(history.events)
        version_sql = f"{version}L"
        tombstones = with_sql_columns(
            self._lapses(existing_events, new_events), until=version_sql
        )
        self._write_keys(
            version,
            with_sql_columns(runs, since=version_sql, until=version_sql, level="0"),
            tombstones,
        )

    def _write_keys(
        self, version: int, segments: DataFrame, tombstones: DataFrame
    ) -> None:
        self.table.write(
            version, "keys", segments.unionByName(tombstones, allowMissingColumns=True)
        )

    def _write_rows(self, version: int, events: DataFrame) -> DataFrame:
        sorted_events = events.sortWithinPartitions(
            "run_bucket", *RUN_KEY, "kind", "line_no"
        )
        return self.table.write(version, "rows", sorted_events)

    def _lapses(self, existing_events: DataFrame, new_events: DataFrame) -> DataFrame:
        """Return the superseded event of each existing/new pair with the same deduplication key."""
        event_struct = f"struct({', '.join(new_events.columns)})"

        def prepare_join_side(events: DataFrame, side: str) -> DataFrame:
            return with_precedence(events, self.kinds).selectExpr(
                *DEDUP_KEY,
                f"precedence AS {side}_precedence",
                f"{event_struct} AS {side}",
            )

        # Spark auto-broadcasts a small load, which avoids shuffling a long history.
        pairs = prepare_join_side(existing_events, "old").join(
            prepare_join_side(new_events, "new"), DEDUP_KEY
        )
        return pairs.select(
            *RUN_KEY, *named(lapsed="IF(new_precedence < old_precedence, old, new)")
        )

    def _merge_segments(self, runs: DataFrame) -> None:
        """For each run with enough segments at one level, merge them and all later segments."""
        keys = self._keys().join(runs, RUN_KEY, "left_semi")
        segments = _get_active_segments(keys)
        segments_with_counts = with_sql_columns(
            segments, alike="count(*) OVER (PARTITION BY run_id, level)"
        )
        needs_merge = f"max(alike) OVER (PARTITION BY run_id ORDER BY until) >= {SEGMENTS_PER_MERGE}"
        segments_to_merge = (
            with_sql_columns(segments_with_counts, due=needs_merge)
            .filter("due")
            .select(*segments.columns)
        )
        if segments_to_merge.isEmpty():
            return
        events = self._events_in(segments_to_merge)
        max_exprs = {
            name: f"max({name})"
            for name in segments_to_merge.drop(*RUN_KEY, *_SEGMENT_COLUMNS).columns
        }
        with self.table.loading() as version:
            self._write_rows(version, EventHistory(events, keys).standing(events))
            agg_exprs = named(
                since="min(since)",
                until=f"{version}L",
                level="max(level) + 1",
                **max_exprs,
            )
            self._write_keys(
                version,
                segments_to_merge.groupBy(*RUN_KEY).agg(*agg_exprs),
                keys.limit(0),
            )

    def _compact_keys(self) -> None:
        """Compact the keys that are still needed into one version, without rewriting any rows."""
        versions = self.table.versions()
        if len(versions) <= MAX_KEY_VERSIONS:
            return
        segments = _get_active_segments(self._keys())
        merged_ranges = segments.selectExpr(
            "run_id AS merged_run", "since AS first", "until AS merge"
        )
        tombstones = self._keys().filter("lapsed IS NOT NULL")
        is_purged = expr(
            "run_id = merged_run AND first <= lapsed.recorded_in AND until < merge"
        )
        with self.table.loading(replaces_all=True) as version:
            empty_df = self.table.scan("rows", versions[-1:]).drop("version").limit(0)
            self.table.write(version, "rows", empty_df)
            retained_tombstones = tombstones.join(merged_ranges, is_purged, "left_anti")
            self._write_keys(version, segments, retained_tombstones)
