"""Helpers for reading log lines as a stream and starting checkpointed streaming queries."""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from runclock.session import use_small_splits, unless_set
from runclock.sources import filesystem
from runclock.sources.tables import SCHEMAS

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``log_lines`` Parquet files that a collector writes to ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS["log_lines"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(input_dir))


def replay_lines(lines: DataFrame, batches: int, path: str) -> DataFrame:
    """Replay stored ``log_lines`` rows as a stream of about ``batches`` micro-batches.

    The file source reads whole files and processes each only once, so the lines are copied to a
    staging directory under ``path`` in suitably sized files. Later calls append only lines that
    are not yet staged, matched on run ID and line number, even if the source table has grown or
    been rewritten.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    spark = lines.sparkSession
    staging_dir = f"{path}/inbox"
    reader = spark.read.schema(SCHEMAS["log_lines"])
    rows_per_file = (
        lines.count() // (batches * spark.sparkContext.defaultParallelism) + 1
    )
    if filesystem.exists(spark, staging_dir):
        lines = lines.join(
            reader.parquet(staging_dir), ["run_id", "line_no"], "left_anti"
        )
    with use_small_splits(spark):
        lines.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir, mode="append"
        )
    num_files = len(reader.parquet(staging_dir).inputFiles())
    return read_line_stream(spark, staging_dir, math.ceil(num_files / batches))


def with_checkpoint(writer: DataStreamWriter, path: str, **trigger) -> DataStreamWriter:
    """Configure the writer with a checkpoint location under ``path`` and a trigger.

    ``trigger`` is passed to ``DataStreamWriter.trigger``. By default the query processes all
    available data and stops; ``processingTime="1 minute"`` keeps it running.
    """
    checkpointed_writer = writer.option("checkpointLocation", f"{path}/checkpoint")
    return checkpointed_writer.trigger(**(trigger or {"availableNow": True}))


def start_foreach_batch(
    writer: DataStreamWriter,
    path: str,
    process_batch: Callable[[str, DataFrame], None],
    **trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's name and DataFrame.

    Batch names are stable across restarts.
    """
    sink = writer.foreachBatch(
        lambda df, batch_id: process_batch(f"batch-{batch_id}", df)
    )
    return with_checkpoint(sink, path, **trigger).start()


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the off-heap RocksDB state store for queries started in this context.

    Settings that the user has already configured take precedence.
    """
    return unless_set(spark, _ROCKSDB_STATE_CONF)
