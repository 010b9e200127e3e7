"""Convert legacy ARC web archives to WARC and read WARC collections.

Conversion takes two passes. The first indexes every record so that Spark can find duplicate
payloads. In the second, each task streams whole ARC files into WARC files, using the index entries
for those files to deduplicate them. Payloads are never shuffled, and each task holds one record in
memory at a time.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, when

from runclock.llm import arc, warc
from runclock.llm.archive_files import read_file, write_file
from runclock.llm.batches import map_rows
from runclock.operators.skew import join_skewed_groups
from runclock.sources.filesystem import resolve_hadoop_path
from runclock.sources.scratch import materialize

MIN_REVISIT_BYTES = 100

# Column name to WARC header mapping, shared by the index and ``read_warc``.
_HEADER_COLUMNS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "truncated": "WARC-Truncated",
}
_RECORD_SCHEMA = (
    "archive string, ordinal bigint, "
    + "".join(f"{name} string, " for name in _HEADER_COLUMNS)
    + "http_head string, payload_bytes bigint"
)


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    min_revisit_bytes: int | None = MIN_REVISIT_BYTES,
    precedence: Column | str = "date",
    compression_level: int = 1,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` in ``source`` to a ``.warc.gz`` in a new directory.

    Returns one row per file with columns archive, converted (the output path), records and bytes.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one keeps
    its payload and the others become revisit records that refer to it. None disables deduplication.
    The retained record is the first when ordered by ``precedence`` (an expression over the columns
    of ``read_warc``, nulls last), then by file and position.

    Record ids derive from file and position, so they are deterministic and duplicate records get
    distinct ids. Empty payloads are kept, and corrupt records are kept and flagged (see
    ``arc.read_records``). A source with no archives produces an empty output directory.
    """
    archives_df = _list_archives(spark, source, "*.{arc,arc.gz}")
    output_dir = create_folder(spark, output)

    def index_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (archive,) in rows:
            for ordinal, record in enumerate(_read_arc_as_warc(archive)):
                yield _describe(archive, ordinal, record)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for archive, entries in groupby(rows, itemgetter(0)):
            records = (
                (record.as_revisit(**original) if original else record).serialise()
                for record, (_, original) in zip(
                    _read_arc_as_warc(archive), entries, strict=True
                )
            )
            output_path = f"{output_dir}/{_warc_file_name(archive)}"
            yield archive, output_path, *write_file(
                output_path, records, compression_level
            )

    index_df = materialize(
        map_rows(archives_df, index_partition, _RECORD_SCHEMA), "records"
    )
    precedence_col = col(precedence) if isinstance(precedence, str) else precedence
    plan_df = (
        _resolve_revisits(
            index_df.withColumn("precedence", precedence_col), min_revisit_bytes
        )
        .repartition(max(1, archives_df.count()), "archive")
        .sortWithinPartitions("archive", "ordinal")
        .select("archive", "original")
    )
    schema = "archive string, converted string, records bigint, bytes bigint"
    return materialize(map_rows(plan_df, write_partition, schema), "converted")


def read_warc(spark: SparkSession, source: str, *, payloads: bool = True) -> DataFrame:
    """Read every ``.warc`` and ``.warc.gz`` in ``source``, using one task per file.

    Returns one row per record with columns archive, ordinal, record_id, record_type, uri, date,
    payload_digest, refers_to, truncated, http_head, payload_bytes (the stored size, so 0 for a
    revisit) and, if ``payloads`` is true, payload.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (archive,) in rows:
            for ordinal, record in enumerate(read_file(archive, warc.read_records)):
                metadata = _describe(archive, ordinal, record)
                yield (
                    (*metadata, record.head_and_payload()[1]) if payloads else metadata
                )

    schema = f"{_RECORD_SCHEMA}, payload binary" if payloads else _RECORD_SCHEMA
    return map_rows(
        _list_archives(spark, source, "*.{warc,warc.gz}"), read_partition, schema
    )


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified URI. Raise if the path already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _list_archives(spark: SparkSession, source: str, pattern: str) -> DataFrame:
    """List the URIs of the files matching ``pattern``, one per partition."""
    df = spark.read.load(
        source, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    paths_df = df.select(col("_metadata.file_path").alias("archive"))
    return paths_df.repartitionByRange(max(1, paths_df.count()), "archive")


def _read_arc_as_warc(archive: str) -> Iterator[warc.WarcRecord]:
    for ordinal, record in enumerate(read_file(archive, arc.read_records)):
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{archive}#{ordinal}")
        yield warc.from_arc(record, f"<{record_id.urn}>")


def _warc_file_name(archive: str) -> str:
    """Build the output file name, with a path hash to avoid collisions across directories."""
    stem = re.sub(r"\.arc(\.gz)?\Z", "", archive.rpartition("/")[2])
    return f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, archive).hex[:12]}.warc.gz"


def _describe(archive: str, ordinal: int, record: warc.WarcRecord) -> tuple:
    http_head, payload = record.head_and_payload()
    headers = map(record.headers.get, _HEADER_COLUMNS.values())
    return archive, ordinal, *headers, http_head.decode("latin-1"), len(payload)


def _resolve_revisits(index_df: DataFrame, min_revisit_bytes: int | None) -> DataFrame:
    """Return each record's archive, ordinal and the ``original`` it duplicates (null if none)."""
    is_eligible = expr("record_type = 'response' AND truncated IS NULL") & (
        col("payload_bytes") >= lit(min_revisit_bytes)
    )
    keyed_df = index_df.withColumn(
        "content", when(is_eligible, col("payload_digest")).otherwise(col("record_id"))
    )
    sort_key = struct(
        isnull("precedence"),
        "precedence",
        "archive",
        "ordinal",
        struct("record_id", "uri", "date").alias("original"),
    )
    originals_df = (
        keyed_df.filter(is_eligible)
        .groupBy("content")
        .agg(F.min(sort_key)["original"].alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_skewed_groups(keyed_df, originals_df, ["content"], "left").selectExpr(
        "archive",
        "ordinal",
        "IF(original.record_id <> record_id, original, NULL) AS original",
    )
