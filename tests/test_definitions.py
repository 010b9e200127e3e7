"""Check that exact reports match their reference SQL and that all reports handle empty input."""

from pathlib import Path

import pytest

from runclock import Inputs
from runclock.plans import sql
from runclock.plans.catalog import REPORTS
from tests import messy
from tests.compare import assert_matches_sql, submit_selected_jobs
from tests.logs import write_tables

EXACT_REPORTS = [name for name in REPORTS if name in sql.names()]
REPORTS_DOC_PATH = Path(__file__).parents[1] / "docs" / "reports.md"


@pytest.fixture(scope="module")
def comparisons(request, pool, splitting_spark, messy_tables):
    def compare(name: str) -> int:
        report = REPORTS[name](splitting_spark, messy_tables)
        return assert_matches_sql(report, messy_tables, sql.build_statement(name))

    return submit_selected_jobs(request, pool, compare)


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_report_matches_reference_sql_on_messy_logs_with_split_groups(
    comparisons, name
):
    assert comparisons[name].result() > 0


@pytest.fixture(scope="module")
def shared_comparisons(request, pool, spark, tmp_path_factory):
    tables_dir = messy.write(tmp_path_factory.mktemp("other"), seed=2)
    inputs = Inputs(spark, tables_dir).decoded()

    def compare(name: str) -> int:
        return assert_matches_sql(
            REPORTS[name](spark, inputs), tables_dir, sql.build_statement(name)
        )

    return submit_selected_jobs(request, pool, compare)


@pytest.mark.parametrize(
    "name", [name for name in EXACT_REPORTS if name not in sql.STREAM_TO_BATCH_QUERY]
)
def test_report_matches_reference_sql_with_shared_decoded_inputs(
    shared_comparisons, name
):
    assert shared_comparisons[name].result() > 0


@pytest.fixture(scope="module")
def empty_results(request, pool, spark, tmp_path_factory):
    tables_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_report(name: str) -> tuple[list, list[str]]:
        report = REPORTS[name](spark.newSession(), tables_dir)
        return report.collect(), report.columns

    return submit_selected_jobs(request, pool, run_report)


@pytest.mark.parametrize("name", REPORTS)
def test_report_on_empty_tables_is_empty_with_documented_columns(empty_results, name):
    rows, columns = empty_results[name].result()
    assert rows == []
    section = (
        REPORTS_DOC_PATH.read_text("utf-8").split(f"### {name}\n")[1].split("\n#")[0]
    )
    assert f"Columns: {', '.join(columns)}." in " ".join(section.split())
