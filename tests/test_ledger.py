"""Check that incremental load cost does not grow with the number of earlier loads or other runs."""

from datetime import datetime
from pathlib import Path

import pytest

from runclock.functions.event_kinds import LAST_EVENT, TASK_END
from runclock.keys import RUN_KEY
from runclock.sources.tables import create_literal_table
from runclock.sources.versioned import VersionedTable
from runclock.streaming.ledger import MAX_KEY_VERSIONS, EventLedger
from tests.compare import get_physical_plan
from tests.logs import make_log_lines_df, make_log_rows, task

NUM_LOADS = 18


def _runs(spark, run_id: str):
    return create_literal_table(spark, [(run_id,)], "run_id string")


def _versions(df) -> set[str]:
    return {Path(path).parent.name for path in df.inputFiles() if "/rows/" in path}


@pytest.fixture(scope="module")
def recorded(spark, tmp_path_factory):
    """Build a ledger where one run gains a task per load and another appears only in the first."""
    table = VersionedTable(spark, str(tmp_path_factory.mktemp("ledger")), RUN_KEY)
    ledger = EventLedger(table, (TASK_END, LAST_EVENT))
    superseded_counts = []
    version_counts = []
    for load in range(NUM_LOADS):
        rows = make_log_rows("long", [task(load, 0, 0, 5)], first=load)
        rows += [] if load else make_log_rows("short", [task(0, 0, 0, 5)])
        run_timestamps = [(run_id, datetime(2025, 3, 28 - load)) for run_id, *_ in rows]
        runs = create_literal_table(
            spark, run_timestamps, "run_id string, seen timestamp_ntz"
        )
        ledger.record(f"load-{load}", make_log_lines_df(spark, rows), runs)
        keys = table.scan("keys", [table.version_of(f"load-{load}")])
        superseded_counts.append(keys.filter("lapsed IS NOT NULL").count())
        version_counts.append(
            len(_versions(ledger.history(_runs(spark, "long")).events))
        )
        assert len(table.versions()) <= MAX_KEY_VERSIONS
    return ledger, superseded_counts, version_counts


def test_each_load_supersedes_only_the_current_event(recorded):
    assert recorded[1] == [0] + [1] * (NUM_LOADS - 1)


def test_compaction_limits_versions_read_for_long_run(recorded):
    assert recorded[2] == [1, 2, 3, 1, 2, 3, 4, 2, 3, 4, 5, 3, 4, 5, 6, 4, 1, 2]


def test_compaction_does_not_drop_or_duplicate_events(spark, recorded):
    history = recorded[0].history(_runs(spark, "long"))
    current_rows = history.standing(history.events).select("kind", "line_no").collect()
    assert sorted(current_rows) == [
        ("LastEvent", NUM_LOADS - 1),
        *(("TaskEnd", n) for n in range(NUM_LOADS)),
    ]
    assert history.events.count() == len(current_rows) + 1
    assert history.keys.selectExpr("max(seen)").first()[0] == datetime(2025, 3, 28)


def test_finished_run_scan_is_pruned_to_its_version_and_bucket(spark, recorded):
    events = recorded[0].history(_runs(spark, "short")).events
    assert _versions(events) == {"version=1"}
    assert "EqualTo(run_bucket," in get_physical_plan(events)
    assert events.select("run_id").collect() == [("short",)] * 2
    assert recorded[0].history(_runs(spark, "unknown")).events.isEmpty()


def test_replaying_old_load_returns_original_changes(spark, recorded):
    _, changes = recorded[0].record("load-2", make_log_lines_df(spark, []))
    expected = [("LastEvent", 1), ("LastEvent", 2), ("TaskEnd", 2)]
    assert sorted(changes.select("kind", "line_no").collect()) == expected
