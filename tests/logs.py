"""Builders for synthetic Spark listener events and input tables used in tests."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from runclock.sources.tables import SCHEMAS, create_literal_table, resolve_table_path

COLLECTED_AT = datetime(2025, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def event(kind: str, fields: dict) -> dict:
    """Build a listener event, omitting None-valued fields from it and its nested dicts."""

    def drop_nulls(node: dict) -> dict:
        return {
            key: drop_nulls(value) if isinstance(value, dict) else value
            for key, value in node.items()
            if value is not None
        }

    return drop_nulls({"Event": f"SparkListener{kind}", **fields})


def start(time_ms) -> dict:
    return event("ApplicationStart", {"Timestamp": time_ms})


def end(time_ms) -> dict:
    return event("ApplicationEnd", {"Timestamp": time_ms})


def executor_event(executor_id, time_ms=0, cores=2, kind="ExecutorAdded") -> dict:
    info = {"Host": f"host-{executor_id}", "Total Cores": cores}
    return event(
        kind, {"Timestamp": time_ms, "Executor ID": executor_id, "Executor Info": info}
    )


def job_start(job_id, time_ms, stage_ids) -> dict:
    return event(
        "JobStart",
        {"Job ID": job_id, "Submission Time": time_ms, "Stage IDs": stage_ids},
    )


def job_end(job_id, time_ms, result="JobSucceeded") -> dict:
    job_result = {"Result": result}
    return event(
        "JobEnd",
        {"Job ID": job_id, "Completion Time": time_ms, "Job Result": job_result},
    )


def stage_event(
    stage_id,
    submit_ms,
    complete_ms,
    name="map at Job.scala:1",
    *,
    attempt=None,
    parents=None,
    planned=None,
    failure=None,
    kind="StageCompleted",
) -> dict:
    info = {
        "Stage ID": stage_id,
        "Stage Attempt ID": attempt,
        "Stage Name": name,
        "Parent IDs": parents,
        "Number of Tasks": planned,
        "Submission Time": submit_ms,
        "Completion Time": complete_ms,
        "Failure Reason": failure,
    }
    return event(kind, {"Stage Info": info})


def task(task_id, stage_id, launch_ms, finish_ms, *, kind="TaskEnd", **fields) -> dict:
    """Build a task event. ``timers`` takes (name, update) pairs; see below for the other options."""
    get_option = {
        "executor": "1",
        "deserialize": 0,
        "run": 0,
        "serialize": 0,
        **fields,
    }.get
    timers = get_option("timers")
    info = {
        "Task ID": task_id,
        "Index": get_option("index"),
        "Executor ID": get_option("executor"),
        "Host": get_option("host"),
        "Locality": get_option("locality"),
        "Launch Time": launch_ms,
        "Finish Time": finish_ms,
        "Getting Result Time": get_option("getting_result"),
        "Failed": get_option("failed"),
        "Killed": get_option("killed"),
        "Speculative": get_option("speculative"),
        "Accumulables": timers
        and [{"Name": name, "Update": update} for name, update in timers],
    }
    metrics = {
        "Executor Deserialize Time": get_option("deserialize"),
        "Executor Run Time": get_option("run"),
        "Result Serialization Time": get_option("serialize"),
        "JVM GC Time": get_option("gc"),
        "Executor CPU Time": get_option("cpu_ns"),
        "Disk Bytes Spilled": get_option("spilled_bytes"),
        "Result Size": get_option("result_bytes"),
        "Shuffle Read Metrics": {
            "Fetch Wait Time": get_option("fetch"),
            "Remote Bytes Read": get_option("remote_bytes"),
        },
        "Shuffle Write Metrics": {"Shuffle Write Time": get_option("write_ns")},
        "Input Metrics": {"Bytes Read": get_option("input_bytes")},
        "Plugin Metrics": get_option("plugin"),
    }
    return event(
        kind,
        {
            "Stage ID": stage_id,
            "Stage Attempt ID": get_option("attempt"),
            "Task End Reason": {"Reason": get_option("reason")},
            "Task Info": info,
            "Task Metrics": metrics,
        },
    )


def make_log_rows(
    run_id: str, lines: Iterable[dict | str | None], first: int = 1
) -> list[tuple]:
    """Build ``log_lines`` rows from event dicts or raw strings."""
    return [
        (
            run_id,
            line_no,
            COLLECTED_AT,
            json.dumps(line) if isinstance(line, dict) else line,
        )
        for line_no, line in enumerate(lines, first)
    ]


def make_log_lines_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_table(spark, rows, SCHEMAS["log_lines"])


def write_rows(path: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Write ``rows`` to a single Parquet file using the schema of the input table ``table``."""
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(resolve_table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)
