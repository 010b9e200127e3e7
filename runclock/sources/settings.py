"""The run registry and per-algorithm profiling settings."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, fields
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from runclock.sources import filesystem
from runclock.sources.tables import (
    SCHEMAS,
    create_literal_table,
    read_table,
    resolve_table_path,
)

# Fallback key in a call site's stage-id-to-phase mapping; applies to all unlisted stages.
OTHER_STAGES = "the_rest"

_OPTIONS = ("phases", "driver_labels", "accumulable", "excluded_stages", "bucket_order")
_SECTIONS = ("start", "middle", "end")


@dataclass(frozen=True)
class Settings:
    """The settings tables. A run's settings are looked up by its ``algo`` in ``runs``.

    Attributes:
        runs: the registry, with each run's algorithm and cluster size.
        phase_rules: the compute-time bucket for a call site, optionally for a specific stage id.
        driver_labels: labels for driver gaps, by index; negative indexes count from the end.
        accumulables: the single timer, in milliseconds, that an algorithm tracks as a bucket.
        excluded_stages: stage ids whose tasks are excluded from the profile.
        bucket_layouts: the order of buckets in charts.
    """

    runs: DataFrame
    phase_rules: DataFrame
    driver_labels: DataFrame
    accumulables: DataFrame
    excluded_stages: DataFrame
    bucket_layouts: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Self:
        """Build settings from the given tables; omitted tables default to empty."""
        missing = [field.name for field in fields(cls) if field.name not in tables]
        return cls(
            **tables,
            **{
                name: create_literal_table(spark, [], SCHEMAS[name]) for name in missing
            },
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Load settings from Parquet tables named after the attributes; missing ones are empty."""
        if not filesystem.exists(spark, str(folder)):
            raise FileNotFoundError(f"there is no folder {folder}")
        names = (field.name for field in fields(cls))
        present = [
            name
            for name in names
            if filesystem.exists(spark, resolve_table_path(folder, name))
        ]
        return cls.of(
            spark, **{name: read_table(spark, folder, name) for name in present}
        )

    @classmethod
    def from_config(cls, spark: SparkSession, config: Mapping[str, Any]) -> Self:
        """Build settings from a nested mapping, such as parsed JSON. Every section is optional::

            {"runs": {"app-1": {"algo": "solver", "nodes": 8}},
             "algorithms": {"solver": {
                 "phases": {"reduce at Job.scala": "Multiply",
                            "load at Job.scala": {0: "Read", "the_rest": "Reload"}},
                 "driver_labels": {"Finalize": -1},
                 "accumulable": {"name": "qr ms", "bucket": "QR"},
                 "excluded_stages": [3],
                 "bucket_order": {"middle": ["Read", "Multiply"]}}}}

        ``bucket_order`` has any of the sections ``start``, ``middle`` and ``end``, or is the exact
        list of buckets to show. A top-level ``baseline`` is handled by ``baseline_from_config``.
        """
        _reject_unknown_keys(config, ("runs", "algorithms", "baseline"))
        rows = {field.name: [] for field in fields(cls)}
        for run_id, run in config.get("runs", {}).items():
            rows["runs"].append(
                (run_id, run["algo"], run.get("nodes"), run.get("log_path"))
            )
        for algo, options in config.get("algorithms", {}).items():
            for table, *values in _iter_option_rows(options):
                rows[table].append((algo, *values))
        return cls(
            **{
                name: create_literal_table(spark, rows[name], SCHEMAS[name])
                for name in rows
            }
        )


def _reject_unknown_keys(
    mapping: Mapping[str, Any], allowed_keys: tuple[str, ...]
) -> None:
    if unknown_keys := sorted(set(mapping) - set(allowed_keys)):
        raise ValueError(
            f"unknown settings {unknown_keys}; expected any of {list(allowed_keys)}"
        )


def _iter_option_rows(options: Mapping[str, Any]) -> Iterator[tuple]:
    """Yield one algorithm's options as ``(table name, *columns after algo)`` tuples."""
    _reject_unknown_keys(options, _OPTIONS)
    for call_site, phase in options.get("phases", {}).items():
        bucket_by_stage = phase if isinstance(phase, Mapping) else {OTHER_STAGES: phase}
        for stage, bucket in bucket_by_stage.items():
            yield "phase_rules", call_site, (
                None if stage == OTHER_STAGES else int(stage)
            ), bucket
    for bucket, gap_index in options.get("driver_labels", {}).items():
        yield "driver_labels", bucket, gap_index
    if timer := options.get("accumulable"):
        yield "accumulables", timer["name"], timer["bucket"]
    for stage_id in options.get("excluded_stages", ()):
        yield "excluded_stages", stage_id
    order = options.get("bucket_order")
    if isinstance(order, Mapping):
        _reject_unknown_keys(order, _SECTIONS)
        yield "bucket_layouts", *(order.get(section) for section in _SECTIONS), None
    elif order is not None:
        yield "bucket_layouts", None, None, None, list(order)
