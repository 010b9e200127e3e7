"""Test reading event log files, including a real Spark log, and ingesting them into tables."""

import gzip
import subprocess
import sys
from pathlib import Path

import pytest

from runclock import Profile, Settings, read_log_files, runtime_breakdown
from runclock.operators import spark_jobs, validation
from runclock.operators.decode import classify_lines
from runclock.plans.ingest import IngestedLogs, ingest_event_logs
from runclock.sources.log_files import UnreadableLogError
from tests import golden
from tests.compare import as_dict

RAW_LINES = [row[3] for row in golden.LINES]

# An application that skips a stage, retries a task and fetches its results indirectly.
APPLICATION_SCRIPT = """
import sys
from pyspark import SparkConf, SparkContext, TaskContext

def flaky(number):
    if number == 0 and TaskContext.get().attemptNumber() == 0:
        raise ValueError("made up for the test")
    return number % 3, 1

conf = SparkConf().setAll([
    ("spark.eventLog.enabled", "true"), ("spark.eventLog.dir", sys.argv[1]),
    ("spark.ui.enabled", "false"), ("spark.task.maxDirectResultSize", "100")])
with SparkContext("local[2,2]", "profiled", conf=conf) as context:
    counts = context.parallelize(range(40), 2).map(flaky).reduceByKey(lambda a, b: a + b)
    counts.collect()
    counts.count()
"""


def _write(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    data = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)


def test_preserves_run_id_and_line_order_across_rolling_logs_and_splits(
    spark, tmp_path
):
    lines = [f"line {number}" for number in range(1200)]
    _write(tmp_path / "deep" / "er" / "a b+c%2F%C3%A9", lines)
    _write(tmp_path / "zipped.v2.gz", lines)
    _write(tmp_path / "live.inprogress", lines)
    for part in range(12):
        part_path = tmp_path / "eventlog_v2_app_7" / f"events_{part + 1}_app_7"
        _write(part_path, lines[100 * part : 100 * part + 100])
    _write(tmp_path / "eventlog_v2_app_7" / "appstatus_app_7", [])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    lines_pdf = read_log_files(session, tmp_path).toPandas().sort_values("line_no")
    assert not lines_pdf.duplicated(["run_id", "line_no"]).any()
    lines_by_run = lines_pdf.groupby("run_id")["line"].agg(list).to_dict()
    assert lines_by_run == dict.fromkeys(
        ["a b+c/é", "zipped.v2", "live", "app_7"], lines
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "app.lz4",
            "app.snappy",
            "app.lzf",
            "app.lz4.inprogress",
            "app.zstd.inprogress",
        ),
        *("app.gz.inprogress", "eventlog_v2_app/events_1_app.zstd.compact"),
    ],
)
def test_unreadable_compressed_log_raises_error_with_file_name(spark, tmp_path, name):
    _write(tmp_path / "sound", RAW_LINES)
    _write(tmp_path / name, RAW_LINES)
    with pytest.raises(UnreadableLogError, match=name):
        read_log_files(spark, tmp_path)


def test_large_compressed_log_is_parsed_in_parallel_preserving_line_order(
    spark, tmp_path
):
    _write(tmp_path / "large.gz", [f'{{"Event":"{number}"}}' for number in range(5000)])
    _write(tmp_path / "small.gz", RAW_LINES[:1])
    parsed = classify_lines(read_log_files(spark, tmp_path, spread_over_bytes=1000))
    rows = parsed.selectExpr(
        "run_id", "line_no", "event", "spark_partition_id() AS task"
    ).collect()
    *large_log_rows, small_log_row = sorted(rows)
    assert [row.event for row in large_log_rows] == list(map(str, range(5000)))
    assert len({row.task for row in large_log_rows}) > 4
    assert small_log_row.event == "SparkListenerApplicationStart"


def test_ingest_publishes_typed_tables_and_replaces_reloaded_runs(spark, tmp_path):
    settings = Settings.from_config(spark, golden.CONFIG)
    truncated_line = RAW_LINES[8][:40]
    _write(tmp_path / "first" / golden.RUN_ID, [*RAW_LINES[:8], "", truncated_line])
    _write(tmp_path / "first" / "stranger.gz", [RAW_LINES[0], '{"Event":"Custom"}'])
    _write(tmp_path / "second" / f"{golden.RUN_ID}.gz", RAW_LINES)
    output = str(tmp_path / "tables")
    tables = IngestedLogs(spark, output)

    ingest_event_logs(spark, tmp_path / "first", settings.runs, output)
    assert as_dict(tables.table("malformed"), "run_id", "line") == {
        golden.RUN_ID: truncated_line
    }

    counts = ingest_event_logs(spark, tmp_path / "second", settings.runs, output)
    assert sorted(tuple(row) for row in counts.collect()) == [
        (golden.RUN_ID, "application", "solver", 2, 2),
        (golden.RUN_ID, "executor", "solver", 2, 2),
        (golden.RUN_ID, "stage", "solver", 2, 3),
        (golden.RUN_ID, "task", "solver", 2, 7),
        ("stranger", "application", None, None, 1),
        ("stranger", "other", None, None, 1),
    ]
    tables.compact()
    assert sorted(tables.line_counts().collect()) == sorted(counts.collect())
    assert all("/version=3/" in path for path in tables.table("task").inputFiles())
    assert as_dict(tables.table("stage"), "stage_id", "submit_ms") == {
        0: 2000,
        1: 9000,
        2: 22000,
    }
    breakdown = runtime_breakdown(Profile(tables.event_log(), settings))
    assert as_dict(breakdown, "bucket", "seconds") == pytest.approx(
        golden.get_expected_breakdown()
    )


def test_real_spark_event_log_passes_validation(spark, tmp_path):
    command = [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)]
    subprocess.run(command, check=True, capture_output=True, timeout=300)
    profile = Profile.from_lines(read_log_files(spark, tmp_path))
    assert set(as_dict(profile.stages, "stage_id", "attempt")) == {0, 1, 3}
    assert profile.log.tasks.where("failed").count() == 1
    assert (
        profile.counted_tasks.where(
            "getting_result_ms BETWEEN 0 AND duration_ms"
        ).count()
        == 6
    )
    reconciliation_rows = validation.reconcile_wall_time(profile).collect()
    assert [(row.run_id[:6], row.residual_ms) for row in reconciliation_rows] == [
        ("local-", 0)
    ] * 4
    jobs = spark_jobs.build_job_table(profile.log).where(
        "result = 'JobSucceeded' AND listed_stages = 2"
    )
    assert as_dict(jobs, "job_id", "run_stages") == {0: 2, 1: 1}
    assert validation.log_completeness(profile.log).first()[1:] == (3, 0, 6, 0, 1.0)
