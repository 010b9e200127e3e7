"""Exact token counts from a ``tokenizers`` or ``sentencepiece`` vocabulary.

An Arrow UDF encodes batches of roughly equal byte size and returns only the counts, so tokens are
never sent to the JVM. Texts are first split into chunks at *safe boundaries*, where whitespace
follows non-whitespace and no token can cross. This limits tokenizer memory on long texts, and
duplicate chunks within a batch are encoded only once.
"""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from runclock.llm.batches import slice_by_size, decoded

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BATCH_BYTES = 16 << 20
ENCODE_BYTES = 256 << 10

# Each encoding has a fixed memory overhead, regardless of text length.
_ENCODING_OVERHEAD_BYTES = 32
# Prepended to mid-text chunks, because some tokenizers mark the start of a text.
_DUMMY_PREFIX = "a"
_SEPARATOR_CHOICES = (b" \n", b" ")
_PROBE_TEXT = "It's 12 345,  or so.\n\n  A line;\r\nthen\ttabs \t and é 漢字   end. \n"


@dataclass(frozen=True)
class _Encoder:
    """Tokenizer adapter: ``lengths`` counts tokens per text; ``entries`` decodes the vocabulary."""

    lengths: Callable[[list[str]], list[int]]
    entries: Callable[[], list[str]]


def token_count(
    text: Column | str,
    vocabulary: str | Path,
    *,
    batch_bytes: int = BATCH_BYTES,
    encode_bytes: int = ENCODE_BYTES,
) -> Column:
    """Return the token count of each full text as a bigint, without adding special tokens.

    ``vocabulary`` is a ``.json`` or ``.model`` file on the submitting machine. Relative paths are
    resolved against ``TOKENIZER_DIR``, if set. Tasks process ``batch_bytes`` of text at a time and
    pass ``encode_bytes`` to the tokenizer per call.

    Null and empty texts have 0 tokens. Rows are counted independently, so duplicates and other
    columns do not affect the result. A segment with no safe boundary is encoded without splitting,
    as is every text if the vocabulary has tokens that span words.
    """
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / vocabulary
    loaders = {".json": _load_tokenizers, ".model": _load_sentencepiece}
    if path.suffix not in loaders:
        raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
    load_encoder = loaders[path.suffix]
    content = path.read_bytes()
    separators = _find_safe_separators(load_encoder(content))

    @arrow_udf("bigint")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = load_encoder(content)
        for batch in batches:
            texts = batch.cast(pa.large_binary()).fill_null(b"")
            for batch_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                yield pa.array(
                    _count_tokens(texts[batch_slice], encoder, separators, encode_bytes)
                )

    return count_tokens(text)


def _load_tokenizers(content: bytes) -> _Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def decode_vocabulary() -> list[str]:
        token_ids = [[token_id] for token_id in tokenizer.get_vocab().values()]
        return tokenizer.decode_batch(token_ids, skip_special_tokens=False)

    return _Encoder(get_token_counts, decode_vocabulary)


def _load_sentencepiece(content: bytes) -> _Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return _Encoder(
        lengths=lambda texts: [
            len(token_ids) for token_ids in model.encode(texts, num_threads=1)
        ],
        entries=lambda: [
            model.decode([token_id]) for token_id in range(model.vocab_size())
        ],
    )


def _find_safe_separators(encoder: _Encoder) -> bytes:
    """Find whitespace characters that text can be split before without changing its token count.

    Each candidate set is tested on a sample text and on every token that would span such a split.
    """
    probes = [_PROBE_TEXT, *filter(re.compile(r"\S\s").search, encoder.entries())]
    texts = pa.array(probes).cast(pa.large_binary())
    expected_counts = encoder.lengths(probes)
    for separators in _SEPARATOR_CHOICES:
        if (
            _count_tokens(texts, encoder, separators, ENCODE_BYTES).tolist()
            == expected_counts
        ):
            return separators
    return b""


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# The last UTF-8 byte of every whitespace character and of the SentencePiece space marker (U+2581).
_WHITESPACE_LAST_BYTE_MASK = _byte_mask(
    bytes(
        chr(code).encode()[-1]
        for code in range(0x3001)
        if chr(code).isspace() or code == 0x2581
    )
)


def _count_tokens(
    texts: pa.Array, encoder: _Encoder, separators: bytes, encode_bytes: int
) -> np.ndarray:
    """Count tokens in non-null ``large_binary`` texts, using zero-copy chunks of their buffer."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = (
        _byte_mask(separators)[data[1:]] & ~_WHITESPACE_LAST_BYTE_MASK[data[:-1]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    first_chunk_indices = np.searchsorted(boundaries, offsets)
    is_first_chunk = np.zeros(len(chunks), dtype=bool)
    is_first_chunk[first_chunk_indices[first_chunk_indices < len(chunks)]] = True

    counts = np.zeros(len(chunks) + 1, dtype=np.int64)
    for mask, prefix in ((is_first_chunk, ""), (~is_first_chunk, _DUMMY_PREFIX)):
        counts[1:][mask] = _count_chunk_tokens(
            chunks.filter(mask), encoder, prefix, encode_bytes
        )
    return np.diff(np.cumsum(counts, out=counts)[first_chunk_indices])


def _count_chunk_tokens(
    chunks: pa.Array, encoder: _Encoder, prefix: str, encode_bytes: int
) -> np.ndarray:
    """Count the tokens that each chunk adds when appended to ``prefix``."""
    dict_encoded = chunks.dictionary_encode()
    distinct_chunks = dict_encoded.dictionary
    counts = np.zeros(len(distinct_chunks), dtype=np.int32)
    sizes = pc.binary_length(distinct_chunks).to_numpy() + _ENCODING_OVERHEAD_BYTES
    for batch_slice in slice_by_size(sizes, encode_bytes):
        texts = [
            prefix + decoded(chunk)
            for chunk in distinct_chunks[batch_slice].to_pylist()
        ]
        counts[batch_slice] = encoder.lengths(texts)
    return (counts - encoder.lengths([prefix])[0])[dict_encoded.indices.to_numpy()]
