"""Exactly-once streaming ingestion of log lines into an event table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runclock.functions.event_kinds import (
    LOG_START,
    PROFILED_KINDS,
    STAGE_SUBMITTED,
    TASK_START,
)
from runclock.functions.expressions import with_sql_columns, named
from runclock.operators.decode import decode_lines
from runclock.sources.tables import SCHEMAS, create_literal_table
from runclock.streaming.queries import with_checkpoint, use_rocksdb_state_store

_KINDS = (*PROFILED_KINDS, LOG_START, STAGE_SUBMITTED, TASK_START)
_LINE_KEY = ["run_id", "line_no"]


def _to_storage_rows(lines: DataFrame) -> DataFrame:
    """Return events with their typed columns, and malformed lines with their raw text."""
    decoded_df = decode_lines(lines.select(*_LINE_KEY, "collected_at", "line"), _KINDS)
    return with_sql_columns(
        decoded_df.filter("status != 'blank'"), line="IF(event IS NULL, line, NULL)"
    )


class EventTable:
    """Events and quarantine at ``path``, as partitions of one file sink so they commit together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)

    def start(
        self, lines: DataFrame, redelivered_within: str | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume ingesting a stream of lines.

        By default, deduplication keeps every line's key in state indefinitely. If the collector
        guarantees a maximum delay after ``collected_at``, such as '4 days', pass it as
        ``redelivered_within``: a watermark then bounds the state, and later lines are dropped.
        """
        rows = _to_storage_rows(lines)
        if redelivered_within is None:
            deduplicated_df = rows.dropDuplicates(_LINE_KEY)
        else:
            timestamped_df = with_sql_columns(rows, _seen="timestamp(collected_at)")
            watermarked_df = timestamped_df.withWatermark("_seen", redelivered_within)
            deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(
                _LINE_KEY
            ).drop("_seen")
        writer = with_checkpoint(
            deduplicated_df.writeStream.partitionBy("status"), self.path, **trigger
        )
        with use_rocksdb_state_store(lines.sparkSession):
            return writer.start(f"{self.path}/lines", format="parquet")

    def events(self) -> DataFrame:
        """Return one row per event, with the typed columns for its kind."""
        return self._read().filter("status = 'event'").drop("status", "line")

    def quarantine(self) -> DataFrame:
        """Return one row per malformed line, with its raw text."""
        return (
            self._read()
            .filter("status = 'malformed'")
            .select(*_LINE_KEY, "collected_at", "line")
        )

    def line_counts(self) -> DataFrame:
        """Return line counts and ranges across both outputs, by run, status and event name."""
        return (
            with_sql_columns(self._read(), event="coalesce(event, '')")
            .groupBy("run_id", "status", "event")
            .agg(
                *named(
                    lines="count(*)",
                    first_line_no="min(line_no)",
                    last_line_no="max(line_no)",
                )
            )
        )

    def _read(self) -> DataFrame:
        schema = _to_storage_rows(
            create_literal_table(self.spark, [], SCHEMAS["log_lines"])
        ).schema
        return self.spark.read.schema(schema).parquet(f"{self.path}/lines")
