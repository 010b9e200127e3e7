"""Streaming archive files in and out of tasks, on any store that Arrow can reach."""

import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

from pyarrow import fs

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def read_file[Record](
    uri: str, parse: Callable[[BinaryIO], Iterator[Record]]
) -> Iterator[Record]:
    """The records of a plain or gzipped file, one at a time. Errors name the file."""
    store, path = _resolve_filesystem(uri)
    try:
        with store.open_input_stream(path, compression=None) as start:
            compression = (
                "gzip" if start.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC else None
            )
        with store.open_input_stream(path, compression=compression) as stream:
            yield from parse(io.BufferedReader(stream, _BUFFER_BYTES))
    except (OSError, ValueError) as error:
        raise OSError(f"cannot read {uri}: {error}") from error


def write_file(uri: str, records: Iterable[bytes], level: int) -> tuple[int, int]:
    """Write each record as a gzip member of its own; returns the numbers of records and bytes.

    The file gets its name only when it is complete, so a failed or repeated task does no harm.
    """
    store, path = _resolve_filesystem(uri)
    unfinished = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.unfinished"
    count = size = 0
    with store.open_output_stream(unfinished, None, _BUFFER_BYTES) as stream:
        for record in records:
            size += stream.write(zlib.compress(record, level, _GZIP_WBITS))
            count += 1
    store.move(unfinished, path)
    return count, size
