"""DataFrame helpers shared by corpus operators. All use only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from runclock.sources.scratch import materialize

# Document keys are fixed-width, so this limit keeps the broadcast table under 100 MB.
MAX_BROADCAST_KEYS = 500_000


def document_key() -> Column:
    """Build a composite document key from ``doc_id`` and a hash of ``text``.

    Rows with the same id but different text get different keys, while duplicate rows share a key.
    The key is a struct, so joins on it match even when the id is null.
    """
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while name.lower() in existing_columns:
        name += "_"
    return name


def filter_by_document_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi-join (``how="semi"``) or anti-join (``"anti"``) ``docs`` against ``keys``.

    ``keys`` must have a ``document`` column and is counted eagerly. A small key set is broadcast
    to avoid shuffling the text; a large one uses a regular join.
    """
    key_col = unique_column_name(docs, "document")
    keys_df = keys.select(col("document").alias(key_col))
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        keys_df = broadcast(keys_df)
    return docs.join(keys_df, document_key() == col(key_col), how)


def with_prefix_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum per group for each of ``values`` (0 for the first row).

    Groups need not fit in a single task, and ``by`` may be empty. Rows are range-partitioned; each
    partition is summed independently and offset by the totals of the preceding partitions. The
    ``by`` columns must be non-null. ``df`` is eagerly scanned twice.
    """
    ranged_df = df.repartitionByRange(*by, *order).withColumn(
        "_lane", spark_partition_id()
    )
    partitioned_df = materialize(ranged_df.withColumns(values), "lanes")

    def prefix_sum(name: str, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(name).over(preceding_rows), lit(0))

    totals_df = partitioned_df.groupBy(*by, "_lane").agg(
        *(F.sum(c).alias(c) for c in values)
    )
    offset_window = Window.partitionBy(*by).orderBy("_lane")
    offsets_df = totals_df.select(
        *by,
        "_lane",
        *(prefix_sum(c, offset_window).alias(f"_inherited_{c}") for c in values),
    )
    local_window = Window.partitionBy(*by, "_lane").orderBy(*order)
    return partitioned_df.join(offsets_df, [*by, "_lane"]).select(
        *df.columns,
        *(
            (col(f"_inherited_{c}") + prefix_sum(c, local_window)).alias(c)
            for c in values
        ),
    )
