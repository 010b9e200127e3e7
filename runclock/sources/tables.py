"""Input table schemas and helpers for reading and writing plain Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "log_lines": "run_id string, line_no bigint, collected_at timestamp_ntz, line string",
    "runs": "run_id string, algo string, nodes int, log_path string",
    "phase_rules": "algo string, call_site string, stage_id bigint, bucket string",
    "driver_labels": "algo string, bucket string, gap_index int",
    "accumulables": "algo string, accum_name string, bucket string",
    "excluded_stages": "algo string, stage_id bigint",
    "bucket_layouts": (
        "algo string, start_buckets array<string>, middle_buckets array<string>, "
        "end_buckets array<string>, only_buckets array<string>"
    ),
    "baseline": "platform string, algo string, nodes int, bucket string, seconds double",
    "task_selections": (
        "selection_id bigint, run_id string, stage_id bigint, executor_id string, bucket string"
    ),
}


def resolve_table_path(folder: str, name: str) -> str:
    """Return the path of input table ``name`` in ``folder``; it may be a file or a folder."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the input tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(resolve_table_path(folder, name))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from zero or more literal rows, with a size known to the planner."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def publish(df: DataFrame, path: str, sort_by: Sequence[str]) -> DataFrame:
    """Write a new Parquet table, clustered by the first ``sort_by`` column, and read it back.

    Filters on that column can then skip non-matching pages. Unlike partitioning by the column, this
    stays efficient with millions of small runs and splits a very large run across several files.
    Fails if a table already exists at ``path``.
    """
    clustered_df = df.hint("rebalance", sort_by[0]).sortWithinPartitions(*sort_by)
    clustered_df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
