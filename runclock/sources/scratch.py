"""Intermediate tables in the cluster's shared checkpoint folder.

Results reused by several steps are materialized there as Parquet. This truncates lineage, survives
executor loss, and gives downstream steps column pruning and accurate sizes for join planning.

Scratch tables go into a uniquely named folder created by this module. Only that folder is deleted
when its ``scratch_scope`` exits or the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from runclock.sources.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It may only be left unset in local mode, where it defaults to the system's temporary folder.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _create_folder(spark: SparkSession) -> str:
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/runclock-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path; ``prefix`` is only for readability."""
    return f"{_scope.get() or _create_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Long-running applications should wrap each unit of work in this. DataFrames built inside the
    block must not be used after it exits.
    """
    folder = _create_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Eagerly write ``df`` to scratch space and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
