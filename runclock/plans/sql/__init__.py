"""Reference DuckDB SQL that defines the expected result of each exact report.

Each ``NAME.sql`` is a single SELECT over the input tables and other files in this directory, which
it references as tables. The SQL is written for readability rather than scale: the tests compare
the Spark reports against it.
"""

import re
from functools import cache
from importlib.resources import files

# The batch query that each streaming table matches once all lines have arrived.
STREAM_TO_BATCH_QUERY = {
    "stream_ingest_events": "stored_line_counts",
    "stream_open_tasks": "open_tasks",
    "stream_run_status": "run_status",
    "stream_stage_profiles": "mean_task_per_stage",
    "stream_runtime_breakdown": "ended_run_breakdown",
    "stream_task_throughput": "task_throughput",
    "stream_executor_sessions": "executor_sessions",
    "stream_straggler_alerts": "straggler_alerts",
}


@cache
def _load_definitions() -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def names() -> list[str]:
    """Return the sorted names of all SQL definitions, including streaming aliases."""
    return sorted([*_load_definitions(), *STREAM_TO_BATCH_QUERY])


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, then ``name`` itself."""
    referenced_tables = re.findall(
        r"\b(?:FROM|JOIN)\s+(\w+)", _load_definitions()[name]
    )
    dependencies = [
        dep
        for table in referenced_tables
        if table in _load_definitions()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def build_statement(name: str) -> str:
    """Build one statement for ``name`` over the input tables, with its dependencies as CTEs."""
    name = STREAM_TO_BATCH_QUERY.get(name, name)
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_load_definitions()[dep]}\n)"
        for dep in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
