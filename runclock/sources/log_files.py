"""Reader for Spark event logs: plain files, compressed files and rolling log folders."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runclock.functions.expressions import with_sql_columns, named
from runclock.session import get_shuffle_partitions, unless_set
from runclock.sources import filesystem

# line_no packs three counters, most significant first: the file index within a rolling log, the
# split index within that file, and the row number within the task that read the split.
_FILE_BITS, _SPLIT_BITS, _ROW_BITS = 17, 18, 28

REPARTITION_THRESHOLD_BYTES = 8 << 20

_LINES_PER_CHUNK = 256
_IS_COMPRESSED = r"_metadata.file_name RLIKE r'\.(gz|zstd)$'"
# Spark's text reader would misread these files as plain text or as empty.
_UNSUPPORTED_COMPRESSION_PATTERN = re.compile(
    r"\.(lz4|lzf|snappy)(\.inprogress|\.compact)?$|\.(gz|zstd)\.(inprogress|compact)$"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class UnreadableLogError(ValueError):
    """Raised when a log uses an unsupported compression format."""


def _percent_decode_sql(expr: str) -> str:
    decoded = f"coalesce(try_url_decode(replace({expr}, '+', '%2B')), {expr})"
    return f"IF(contains({expr}, '%'), {decoded}, {expr})"


def _overflow_check_sql(counter: str, bits: int, description: str) -> str:
    return (
        f"IF({counter} < {1 << bits}, {counter}, raise_error('too many {description}'))"
    )


def read_log_files(
    spark: SparkSession,
    *paths: str,
    spread_over_bytes: int = REPARTITION_THRESHOLD_BYTES,
) -> DataFrame:
    """Read all logs at or below ``paths`` into a DataFrame with the ``log_lines`` schema.

    Task and stage events carry no application id, so ``run_id`` is derived from the file path:

    * ``eventlog_v2_RUN/events_N_*`` are the parts of one rolling log, ordered by ``N``;
    * any other file is a complete log named ``RUN``, ``RUN.gz`` or ``RUN.zstd``.

    ``RUN`` may percent-encode characters that file systems reserve. ``line_no`` increases in write
    order, with gaps, and is assigned without a shuffle, so a large plain log is read in parallel.
    It is only comparable within one call. ``collected_at`` is the file's modification time.

    Compressed files are not splittable, so those larger than ``spread_over_bytes`` are
    repartitioned after reading to parallelize parsing. Logs compressed with lz4, lzf or snappy, and
    compressed logs that are in progress or compacted, raise ``UnreadableLogError``.
    """
    # By default, Spark would launch one listing task per rolling log folder.
    with unless_set(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        raw_df = spark.read.option("recursiveFileLookup", "true").text(
            [str(path) for path in paths]
        )
    if unsupported := sorted(
        filter(
            _UNSUPPORTED_COMPRESSION_PATTERN.search, filesystem.list_input_files(raw_df)
        )
    ):
        raise UnreadableLogError(
            f"decompress these logs first: {', '.join(unsupported)}"
        )
    needs_repartition = (
        f"{_IS_COMPRESSED} AND _metadata.file_size > {int(spread_over_bytes)}"
    )
    repartitioned_df = _assign_line_numbers(
        raw_df.filter(needs_repartition)
    ).repartition(
        get_shuffle_partitions(spark),
        "run_id",
        F.expr(f"line_no div {_LINES_PER_CHUNK}"),
    )
    return _assign_line_numbers(raw_df.filter(f"NOT ({needs_repartition})")).union(
        repartitioned_df
    )


def _assign_line_numbers(raw_df: DataFrame) -> DataFrame:
    lines_with_metadata = raw_df.select(
        *named(
            line="value",
            name="_metadata.file_name",
            folder="substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)",
            part=r"try_cast(regexp_extract(_metadata.file_name, r'^events_(\d+)_') AS BIGINT)",
            offset="_metadata.file_block_start",
            length="_metadata.file_block_length",
            size="_metadata.file_size",
            modified="_metadata.file_modification_time",
            row=f"monotonically_increasing_id() & {(1 << 33) - 1}",
        )
    )
    # All splits of a file have the same length, except the last.
    split_index = (
        f"IF(offset + length < size, offset div length, {(1 << _SPLIT_BITS) - 1})"
    )
    numbered_lines = with_sql_columns(
        lines_with_metadata,
        run_id=r"""IF(part IS NULL, regexp_replace(name, r'(\.gz|\.zstd)?(\.inprogress)?$', ''),
                      regexp_replace(folder, '^eventlog_v2_', ''))""",
        line_no=f"""
            shiftleft({_overflow_check_sql("coalesce(part, 0)", _FILE_BITS, "files in one rolled log")},
                      {_SPLIT_BITS + _ROW_BITS})
            + shiftleft({_overflow_check_sql(split_index, _SPLIT_BITS, "splits in one log file")}, {_ROW_BITS})
            + {_overflow_check_sql("row", _ROW_BITS, "lines in one input partition")}""",
        collected_at="convert_timezone(current_timezone(), 'UTC', to_timestamp_ntz(modified))",
    )
    # Spark reports paths as URLs, so percent-encoded names end up double-encoded.
    for _ in range(2):
        numbered_lines = with_sql_columns(
            numbered_lines, run_id=_percent_decode_sql("run_id")
        )
    return numbered_lines.select("run_id", "line_no", "collected_at", "line")
