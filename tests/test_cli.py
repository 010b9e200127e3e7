"""End-to-end CLI tests covering arguments, output tables and exit codes."""

import json
from pathlib import Path

import pytest

from runclock.cli import main
from runclock.plans.catalog import REPORTS
from runclock.streaming.incremental import LiveTable
from runclock.streaming.refresh import BreakdownStore
from runclock.streaming.reports import RUN_STATUS
from tests import golden
from tests.compare import as_dict
from tests.logs import write_rows

EXAMPLE_SETTINGS_PATH = str(Path(__file__).parents[1] / "examples" / "settings.json")


@pytest.fixture
def log_file(tmp_path) -> str:
    (tmp_path / golden.RUN_ID).write_text("\n".join(row[3] for row in golden.LINES))
    return str(tmp_path / golden.RUN_ID)


def test_list_describes_every_report(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        REPORTS
    )


def test_list_describes_single_report_with_options(capsys):
    assert main(["list", "similar_runs"]) == 0
    stdout = capsys.readouterr().out
    assert "cosine" in stdout and "--set k=5" in stdout


def test_breakdown_reads_log_file_with_json_settings(spark, log_file, tmp_path):
    settings_path = tmp_path / "settings.json"
    output = str(tmp_path / "out")
    settings_path.write_text(json.dumps(golden.CONFIG))
    options = ["--settings", str(settings_path), "--mode", "min", "--output", output]
    assert main(["breakdown", "--logs", log_file, *options]) == 0
    seconds = as_dict(spark.read.parquet(output), "bucket", "seconds")
    assert seconds == pytest.approx(golden.get_expected_breakdown("min"))


def test_strict_check_fails_on_unmapped_stages(spark, log_file, capsys):
    assert main(["check", "--logs", log_file, "--strict"]) == 1
    assert "'unmapped': 6" in capsys.readouterr().err


def test_report_accepts_only_supported_options(spark, golden_tables, tmp_path, capsys):
    command = ["report", "task_timeline", "--tables", golden_tables]
    assert (
        main([*command, "--set", "stage_ids=[2]", "--output", str(tmp_path / "out")])
        == 0
    )
    assert {
        row.task_id for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {6}
    with pytest.raises(SystemExit):
        main([*command, "--set", "stage=2"])
    assert "stage_ids" in capsys.readouterr().err


def test_report_filters_runs_by_id_or_algorithm(spark, golden_tables, capsys):
    for filter_args, should_match in (
        (["--algo", "solver"], True),
        (["--run", "x", "--run", "y"], False),
    ):
        assert (
            main(["report", "app_bounds", "--tables", golden_tables, *filter_args]) == 0
        )
        assert (golden.RUN_ID in capsys.readouterr().out) == should_match


def test_compare_reads_baseline_from_example_settings(spark, log_file, tmp_path):
    output = str(tmp_path / "out")
    assert (
        main(
            [
                "compare",
                "--logs",
                log_file,
                "--settings",
                EXAMPLE_SETTINGS_PATH,
                "--output",
                output,
            ]
        )
        == 0
    )
    matched_df = spark.read.parquet(output).filter("baseline_s IS NOT NULL")
    expected = {"Read": 3.4 / 3.1, "Multiply": 23 / 3 / 5.2}
    assert as_dict(matched_df, "bucket", "ratio") == pytest.approx(expected)


def test_ingested_logs_support_reports_that_do_not_need_raw_lines(
    spark, log_file, tmp_path, capsys
):
    ingest_dir = str(tmp_path / "ingested")
    output = str(tmp_path / "out")
    assert (
        main(
            [
                "ingest",
                "--logs",
                log_file,
                "--settings",
                EXAMPLE_SETTINGS_PATH,
                "--output",
                ingest_dir,
            ]
        )
        == 0
    )
    input_args = ["--ingested", ingest_dir, "--settings", EXAMPLE_SETTINGS_PATH]
    report_names = ["runtime_breakdown", "run_time"]
    assert (
        main(
            [
                "publish",
                *report_names,
                *input_args,
                "--set",
                "mode=max",
                "--output",
                output,
            ]
        )
        == 0
    )
    seconds = as_dict(
        spark.read.parquet(f"{output}/runtime_breakdown"), "bucket", "seconds"
    )
    assert seconds == pytest.approx(golden.get_expected_breakdown("max"))
    assert spark.read.parquet(f"{output}/run_time").first().wall_s == 30

    assert main(["report", "scan_event_log", *input_args]) == 1
    assert "log_lines" in capsys.readouterr().err


def test_refresh_is_idempotent(spark, golden_tables, tmp_path):
    output = str(tmp_path / "store")
    command = [
        "refresh",
        "--tables",
        golden_tables,
        "--load",
        "march",
        "--output",
        output,
    ]
    for _ in range(2):
        assert main([*command, "--lines", f"{golden_tables}/log_lines.parquet"]) == 0
    store = BreakdownStore(spark, output)
    assert store.results.versions() == [1]
    assert as_dict(store.read(), "bucket", "seconds") == pytest.approx(
        golden.get_expected_breakdown()
    )


def test_backfill_accepts_log_files(spark, log_file, tmp_path):
    output = str(tmp_path / "out")
    assert (
        main(["report", "stream_open_tasks", "--logs", log_file, "--output", output])
        == 0
    )
    states = as_dict(spark.read.parquet(output), "task_id", "state")
    assert states == dict.fromkeys(range(7), "no_start")


def test_stream_processes_input_directory(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "board")
    input_dir.mkdir()
    write_rows(input_dir / "lines.parquet", "log_lines", golden.LINES)
    assert (
        main(["stream", "run_status", "--lines", str(input_dir), "--output", output])
        == 0
    )
    status_df = LiveTable(spark, output, RUN_STATUS).read()
    assert as_dict(status_df, "run_id", "status") == {golden.RUN_ID: "finished"}
