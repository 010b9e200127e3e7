"""Test that live tables match their batch definitions despite out-of-order data and restarts."""

from dataclasses import replace
from datetime import datetime

import pytest

from runclock import Inputs, Settings
from runclock.plans import sql
from runclock.plans.catalog import REPORTS
from runclock.sources.tables import read_table
from runclock.streaming import reports
from runclock.streaming.event_table import EventTable
from runclock.streaming.incremental import LiveTable
from runclock.streaming.open_tasks import OpenTasks
from runclock.streaming.queries import read_line_stream
from runclock.streaming.refresh import BreakdownStore, split_into_monthly_loads
from tests import golden, messy
from tests.compare import as_dict, assert_matches_sql, submit_selected_jobs
from tests.logs import make_log_lines_df, make_log_rows, stage_event, task, write_rows


def _live_table_factory(report):
    return lambda spark, path, settings: LiveTable(spark, path, report, settings)


# Table factories, keyed by the name of the SQL query that defines each table's final contents.
TABLES = {
    "ended_run_breakdown": _live_table_factory(reports.RUNTIME_BREAKDOWN),
    "stored_breakdown": BreakdownStore,
    "mean_task_per_stage": _live_table_factory(reports.STAGE_PROFILES),
    "straggler_alerts": _live_table_factory(reports.STRAGGLER_ALERTS),
    "run_status": _live_table_factory(reports.RUN_STATUS),
    "executor_sessions": _live_table_factory(reports.EXECUTOR_SESSIONS),
    "task_throughput": _live_table_factory(reports.TASK_THROUGHPUT),
    "stored_line_counts": lambda spark, path, _: EventTable(spark, path),
    "open_tasks": lambda spark, path, _: OpenTasks(spark, path),
}


@pytest.fixture(scope="module")
def replays(request, pool, spark, messy_tables, tmp_path_factory):
    """Stream out-of-order lines in three micro-batches, with a restart that replays the second."""
    rows = messy.log_lines(seed=1)
    root = tmp_path_factory.mktemp("streams")

    def replay(name: str) -> int:
        session = spark.newSession()
        input_dir = root / name / "inbox"
        table_path = root / name / "table"
        input_dir.mkdir(parents=True)

        def run_batches(*batch_ids: int):
            for batch_id in batch_ids:
                write_rows(
                    input_dir / f"{batch_id}.parquet", "log_lines", rows[batch_id::3]
                )
            table = TABLES[name](
                session, table_path, Settings.from_folder(session, messy_tables)
            )
            table.start(
                read_line_stream(session, input_dir, files_per_batch=1)
            ).awaitTermination()
            return table

        run_batches(0, 1)
        for commit_file in ("1", ".1.crc"):
            (table_path / "checkpoint" / "commits" / commit_file).unlink(
                missing_ok=True
            )
        table = run_batches(2)
        result = table.line_counts() if isinstance(table, EventTable) else table.read()
        return assert_matches_sql(result, messy_tables, sql.build_statement(name))

    return submit_selected_jobs(request, pool, replay)


@pytest.mark.parametrize("name", TABLES)
def test_final_stream_output_matches_reference_sql(replays, name):
    assert replays[name].result() > 0


@pytest.fixture(scope="module")
def backfills(request, pool, spark, tmp_path_factory):
    """Rerun each backfill as source files are added, using a DataFrame for the last two calls."""
    rows = messy.log_lines(seed=1)

    def run_incremental_backfill(name: str) -> int:
        session, root = spark.newSession(), roots[name]
        folder = messy.write(root, seed=1)
        output = str(root / "output")
        table_path = root / "log_lines.parquet"
        table_path.unlink()
        table_path.mkdir()
        for num_files in range(1, 7):
            write_rows(
                table_path / f"{num_files}.parquet",
                "log_lines",
                rows[num_files - 1 :: 6],
            )
            inputs = Inputs(
                session, folder, {"log_lines": read_table(session, folder, "log_lines")}
            )
            result = REPORTS[name](
                session, folder if num_files <= 4 else inputs, output, batches=1
            )
            row_count = assert_matches_sql(result, folder, sql.build_statement(name))
        return row_count

    roots = {name: tmp_path_factory.mktemp(name) for name in sql.STREAM_TO_BATCH_QUERY}
    return submit_selected_jobs(request, pool, run_incremental_backfill)


@pytest.mark.parametrize("name", sql.STREAM_TO_BATCH_QUERY)
def test_backfill_resumes_after_source_files_are_added(backfills, name):
    assert backfills[name].result() > 0


def test_second_refresh_in_same_month_ingests_new_lines(spark, tmp_path):
    store = BreakdownStore(spark, tmp_path, Settings.from_config(spark, golden.CONFIG))
    for snapshot in (golden.LINES[:11], golden.LINES, golden.LINES[::-1]):
        for month, lines in split_into_monthly_loads(
            make_log_lines_df(spark, snapshot)
        ):
            store.apply(month, lines)
    assert as_dict(store.read(), "bucket", "seconds") == pytest.approx(
        golden.get_expected_breakdown()
    )
    assert store.results.versions() == [1, 2]


def test_alerts_are_emitted_on_stage_completion_and_retracted_after_late_tasks(
    spark, tmp_path
):
    durations = [10, 10, 100, 90, 90]
    rows = make_log_rows(
        "r",
        [
            *(task(n, 0, 0, ms) for n, ms in enumerate(durations)),
            stage_event(0, 0, 200),
        ],
    )
    table = LiveTable(spark, tmp_path, reports.STRAGGLER_ALERTS)
    alerts = []
    for load_name, load_rows in [
        ("tasks", rows[:3]),
        ("stage", rows[5:]),
        ("late", rows[3:5]),
    ]:
        table.apply(load_name, make_log_lines_df(spark, load_rows))
        alerts.append(as_dict(table.read(), "stage_id", "worst_task_id"))
    assert alerts == [{}, {0: 2}, {}]


def test_late_line_rewrites_only_affected_windows(spark, tmp_path):
    rows = make_log_rows(
        "r", [task(1, 0, 0, 1_000), task(1, 0, 0, 61_000), task(2, 0, 0, 121_000)]
    )
    table = LiveTable(spark, tmp_path, reports.TASK_THROUGHPUT)
    table.apply("early", make_log_lines_df(spark, rows[1:]))
    table.apply("late, with copies", make_log_lines_df(spark, rows))
    assert as_dict(table.read(), "window_ms", "tasks") == {0: 1, 120_000: 1}
    assert set(as_dict(table.results.scan("keys", [2]), "window_ms", "run_id")) == {
        0,
        60_000,
    }


def test_deduplication_keeps_earliest_line_across_out_of_order_and_duplicate_loads(
    spark, tmp_path
):
    rows = make_log_rows("r", [task(1, 0, 0, minute * 60_000) for minute in range(3)])
    table = LiveTable(spark, tmp_path, reports.TASK_THROUGHPUT)
    for load_index, (row_index, minute) in enumerate(
        [(2, 2), (1, 1), (2, 1), (0, 0), (1, 0), (0, 0)]
    ):
        table.apply(f"load-{load_index}", make_log_lines_df(spark, [rows[row_index]]))
        assert as_dict(table.read(), "window_ms", "tasks") == {minute * 60_000: 1}


def test_failed_refresh_can_be_resumed_after_later_load(spark, tmp_path):
    def fail(_):
        raise RuntimeError("stopped")

    settings = Settings.from_config(spark, golden.CONFIG)
    store, failing_store = (BreakdownStore(spark, tmp_path, settings) for _ in range(2))
    failing_store.report = replace(failing_store.report, compute=fail)
    march_lines = make_log_lines_df(
        spark, golden.LINES[::2] + make_log_rows("other", [stage_event(0, 0, 5)])
    )
    april_null_line = (golden.RUN_ID, 99, datetime(2025, 4, 1), None)
    with pytest.raises(RuntimeError):
        failing_store.apply("2025-03", march_lines)
    store.apply(
        "2025-04", make_log_lines_df(spark, [*golden.LINES[1::2], april_null_line])
    )
    store.apply("2025-03", march_lines)
    stored = store.read()
    last_loads = stored.select("run_id", "last_load").distinct()
    assert as_dict(last_loads, "run_id", "last_load") == {
        golden.RUN_ID: "2025-04",
        "other": "2025-03",
    }
    seconds = as_dict(stored.filter("run_id != 'other'"), "bucket", "seconds")
    assert seconds == pytest.approx(golden.get_expected_breakdown())


def test_ingest_with_bounded_state_quarantines_raw_text_once(spark, tmp_path):
    rows = make_log_rows("r", [task(1, 0, 0, 5), "not JSON", ""])
    (tmp_path / "inbox").mkdir()
    for name in ("first", "again"):
        write_rows(tmp_path / "inbox" / f"{name}.parquet", "log_lines", rows)
    table = EventTable(spark, tmp_path / "table")
    lines = read_line_stream(spark, tmp_path / "inbox", files_per_batch=1)
    table.start(lines, redelivered_within="4 days").awaitTermination()
    assert as_dict(table.events(), "task_id", "finish_ms") == {1: 5}
    assert as_dict(table.quarantine(), "line_no", "line") == {2: "not JSON"}
