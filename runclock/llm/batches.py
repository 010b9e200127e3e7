"""Working through Arrow batches inside tasks, a bounded piece at a time."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 16 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs whose ``sizes`` total at most ``limit``; a larger item is alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield slice(start, stop)
        start = stop


def join_sorted_keys(
    probes: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The positions ``(i, j)`` of all matches ``probes[i] == sorted_keys[j]``."""
    first = np.searchsorted(sorted_keys, probes, side="left")
    counts = np.searchsorted(sorted_keys, probes, side="right") - first
    probe = np.repeat(np.arange(len(probes)), counts)
    return probe, np.arange(len(probe)) + (first - np.cumsum(counts) + counts)[probe]


def iter_utf8(texts: pa.Array) -> Iterator[bytes]:
    """Every text as UTF-8; null is empty."""
    for text in texts.cast(pa.large_binary()):
        yield text.as_py() or b""


def decoded(text: bytes | None) -> str:
    """UTF-8 as a string; null is empty, and invalid bytes become replacement characters."""
    return (text or b"").decode(errors="replace")


def map_rows(
    frame: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows, as tuples, through ``function``, by way of Arrow batches."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _MAX_BATCH_ROWS):
                columns = batch.slice(start, _MAX_BATCH_ROWS).columns
                yield from zip(*(column.to_pylist() for column in columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _batch_rows(function(rows(batches))):
            yield pa.record_batch(list(zip(*results, strict=True)), schema=arrow_schema)

    return frame.mapInArrow(run, struct)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, str | bytes))
        if len(batch) == _MAX_BATCH_ROWS or size >= _MAX_BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
