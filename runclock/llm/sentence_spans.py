"""Deduplicate passages across a corpus using a sliding window of sentences.

A span starts and ends at every sentence. Spans are hashed and matched across the whole corpus, and
the sentences in every occurrence after the first are removed. Matching shuffles only hashes and
positions, and never collects all occurrences of a frequent span. Each text is split only once;
removal uses the stored sentence lengths.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, isnotnull, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from runclock.functions.expressions import named
from runclock.llm.batches import slice_by_size, decoded, iter_utf8
from runclock.llm.frames import document_key
from runclock.sources.scratch import materialize

# A sentence ends at a newline, or at terminal punctuation plus any closing quotes or brackets.
# Trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(r"""[.!?…\n。！？](?:(?<=[\n。！？])|["'”’»)\]]*+\s)\s*""")
_WORD = re.compile(r"\S+")
_MAX_SENTENCE_WORDS = 50
_MAX_CLAUSE_WORDS = 10
# 96 bits make a collision unlikely even among 10^12 spans. Two integers keep the shuffle small.
_HASH_DTYPE = np.dtype(
    {"names": ["high", "low"], "formats": ["<i8", "<i4"], "itemsize": 16}
)
_MAX_BATCH_BYTES = 1 << 19
_SPAN_INDEX_SCHEMA = (
    "doc_id bigint, text_hash bigint, lengths array<int>, "
    "spans array<struct<high: bigint, low: int, start: int, stop: int, again: boolean>>"
)


@dataclass(frozen=True)
class SpanConfig:
    """Span size settings, measured forward from the first sentence or backward from the last.

    A span has ``sentences`` sentences by default. Short sentences repeat by chance, so the span is
    extended until it has ``min_words`` words. Long ones do not, so it ends early once it has
    ``ample_words`` words.
    """

    sentences: int = 3
    min_words: int = 20
    ample_words: int = 30

    def __post_init__(self) -> None:
        if min(self.sentences, self.ample_words) < 1:
            raise ValueError("sentences and ample_words must be positive")

    def spans(
        self, word_counts: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's start and exclusive stop index, given per-sentence ``word_counts``.

        Text i consists of the sentences from ``text_offsets[i]`` to ``text_offsets[i + 1]``. Its
        spans are the shortest ones that start or end at each sentence. Any sentence range long
        enough to be a span is therefore fully covered by spans contained in that range.
        """
        word_offsets = _offsets(word_counts)
        indices = np.arange(len(word_offsets))
        default_stops = np.maximum(
            indices + self.sentences,
            np.searchsorted(word_offsets, word_offsets + self.min_words),
        )
        min_stops = np.minimum(
            default_stops,
            np.searchsorted(word_offsets, word_offsets + self.ample_words),
        )
        max_counts = (
            np.repeat(text_offsets[1:], np.diff(text_offsets)) + 1 - min_stops[:-1]
        )
        span_counts = np.minimum(np.diff(min_stops).clip(min=1), max_counts.clip(min=0))
        starts = np.repeat(indices[:-1], span_counts)
        return (
            starts,
            np.arange(len(starts)) + (min_stops - _offsets(span_counts))[starts],
        )


def split_sentences(text: str) -> list[str]:
    """Split ``text`` into sentences that concatenate back to the exact input.

    Sentences longer than 50 words, as found in transcripts, are split further into clauses.
    """
    first_word_offset = len(text) - len(text.lstrip())
    ends = [match.end() for match in _SENTENCE_END.finditer(text, first_word_offset)]
    return [
        clause
        for sentence in _split_at(text, ends)
        for clause in _split_clauses(sentence)
    ]


def _split_clauses(sentence: str) -> list[str]:
    """Split a run-on sentence by winnowing (Schleimer, Wilkerson and Aiken, 2003).

    In each sliding window of ten words, the word with the minimum hash starts a clause. Boundaries
    are content-defined, so a passage is split the same way wherever it appears.
    """
    max_words = _MAX_SENTENCE_WORDS
    if (
        len(sentence) <= 2 * max_words
        or len(sentence.split(maxsplit=max_words)) <= max_words
    ):
        return [sentence]
    word_starts = np.array([word.start() for word in _WORD.finditer(sentence)])
    hashes = np.array(
        [xxhash.xxh32_intdigest(word.lower().encode()) for word in sentence.split()]
    )
    windows = np.lib.stride_tricks.sliding_window_view(hashes, _MAX_CLAUSE_WORDS)
    split_indices = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return _split_at(sentence, word_starts[split_indices[split_indices > 0]].tolist())


def _split_at(text: str, positions: list[int]) -> list[str]:
    return [
        text[start:end]
        for start, end in pairwise([0, *positions, len(text)])
        if start < end
    ]


def _offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove sentences in duplicate spans from ``docs`` (doc_id, text), keeping first occurrences.

    Returns one row per input row: doc_id, text (the remaining text, otherwise unchanged),
    n_sentences, removed_sentences and removed_chars. The first occurrence is the earliest one in
    the document with the smallest id, nulls last. Duplicates within a document are also removed.

    Null text stays null and, like empty text, has no sentences. Rows that share an id, such as
    duplicate rows, are not deduplicated against each other. Other columns are ignored, and empty
    input returns no rows.
    """
    texts = docs.select(document_key().alias("document"), "text")
    span_index = materialize(_build_span_index(texts, config), "outlines")
    document_col = struct("doc_id", "text_hash").alias("document")
    removal_ranges = _find_duplicate_spans(span_index).groupBy(document_col)
    removal_ranges = removal_ranges.agg(
        *named(cuts="flatten(collect_set(array(start, stop)))")
    )
    edits = (
        span_index.select(document_col, "lengths")
        .dropDuplicates(["document"])
        .join(removal_ranges.hint("merge"), "document", "left")
        .select(
            "document",
            "cuts",
            *named(
                n_sentences="bigint(size(lengths))",
                lengths="IF(cuts IS NULL, NULL, lengths)",
            ),
        )
    )
    texts_with_edits = texts.join(materialize(edits, "edits").hint("merge"), "document")
    return texts_with_edits.withColumn("remains", _remaining_text_column()).select(
        "document.doc_id",
        *named(text="coalesce(remains.text, text)"),
        "n_sentences",
        "remains.removed_sentences",
        "remains.removed_chars",
    )


def _build_span_index(texts: DataFrame, config: SpanConfig) -> DataFrame:
    """Compute each text's sentence ``lengths`` (in code points) and hashed ``spans``."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for batch_slice in slice_by_size(sizes, _MAX_BATCH_BYTES):
                sentences_by_text = [
                    split_sentences(decoded(t))
                    for t in iter_utf8(batch["text"][batch_slice])
                ]
                keys = {
                    name: batch[name][batch_slice] for name in ("doc_id", "text_hash")
                }
                lengths = pa.array(
                    [list(map(len, sentences)) for sentences in sentences_by_text],
                    pa.list_(pa.int32()),
                )
                yield pa.record_batch(
                    {
                        **keys,
                        "lengths": lengths,
                        "spans": _hash_spans(sentences_by_text, config),
                    }
                )

    return texts.select("document.*", "text").mapInArrow(
        index_batches, _SPAN_INDEX_SCHEMA
    )


def _hash_spans(sentences_by_text: list[list[str]], config: SpanConfig) -> pa.ListArray:
    """Hash each text's spans, setting ``again`` on those seen earlier in the same text.

    Case and whitespace are normalized before hashing.
    """
    normalized = [
        " ".join(sentence.lower().split()).encode()
        for sentence in chain.from_iterable(sentences_by_text)
    ]
    word_counts = np.array(
        [sentence.count(b" ") + bool(sentence) for sentence in normalized]
    )
    text_offsets = _offsets(list(map(len, sentences_by_text)))
    starts, stops = config.spans(word_counts, text_offsets)
    joined = b" ".join(normalized)
    byte_offsets = _offsets([len(sentence) + 1 for sentence in normalized])
    byte_ranges = zip(
        byte_offsets[starts].tolist(), (byte_offsets[stops] - 1).tolist(), strict=True
    )
    digests = [xxhash.xxh3_128_digest(joined[begin:end]) for begin, end in byte_ranges]
    hashes = np.frombuffer(b"".join(digests), _HASH_DTYPE)

    text_start = np.repeat(text_offsets[:-1], np.diff(text_offsets))[starts]
    order = np.lexsort([hashes[name] for name in _HASH_DTYPE.names])
    previous, current = order[:-1], order[1:]
    is_duplicate = np.zeros(len(starts), dtype=bool)
    is_duplicate[current] = (hashes[current] == hashes[previous]) & (
        text_start[current] == text_start[previous]
    )
    fields = {name: hashes[name] for name in _HASH_DTYPE.names} | {
        "start": (starts - text_start).astype(np.int32),
        "stop": (stops - text_start).astype(np.int32),
        "again": is_duplicate,
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, text_offsets).astype(np.int32), spans
    )


def _find_duplicate_spans(span_index: DataFrame) -> DataFrame:
    """Return the document key, start and stop of spans seen earlier in the same or another text."""
    spans = span_index.select("doc_id", "text_hash", inline("spans"))
    first_in_text = spans.where("NOT again").drop("again")
    duplicate_hashes = (
        first_in_text.groupBy(*_HASH_DTYPE.names)
        .agg(*named(first_doc="min(doc_id)", occurrences="count(*)"))
        .where("occurrences > 1")
        .drop("occurrences")
    )
    # Duplicate hashes grow with the corpus. A sort-merge join also lets Spark split skewed keys.
    cross_doc_duplicates = first_in_text.join(
        duplicate_hashes.hint("merge"), list(_HASH_DTYPE.names)
    ).where("NOT doc_id <=> first_doc")
    output_cols = ["doc_id", "text_hash", "start", "stop"]
    return cross_doc_duplicates.select(output_cols).union(
        spans.where("again").select(output_cols)
    )


def _remaining_text_column() -> Column:
    """Build a struct column with the ``text`` left after applying ``cuts``, plus removal counts.

    Texts with nothing to remove are not sent to the Python worker.
    """
    count_fields = dict.fromkeys(["removed_sentences", "removed_chars"], pa.int64())
    result_type = pa.struct({"text": pa.string(), **count_fields})

    @arrow_udf(from_arrow_type(result_type))
    def remove_ranges(
        texts: pa.Array, lengths: pa.Array, removal_ranges: pa.Array
    ) -> pa.Array:
        results = [
            (
                _remove_sentence_ranges(
                    decoded(text),
                    sentence_lengths.values.to_numpy(),
                    ranges.values.to_numpy().reshape(-1, 2),
                )
                if ranges.is_valid
                else (None, 0, 0)
            )
            for text, sentence_lengths, ranges in zip(
                iter_utf8(texts), lengths, removal_ranges, strict=True
            )
        ]
        return pa.array(results, result_type)

    return remove_ranges(when(isnotnull("cuts"), col("text")), "lengths", "cuts")


def _remove_sentence_ranges(
    text: str, lengths: np.ndarray, ranges: np.ndarray
) -> tuple[str, int, int]:
    """Remove each (start, stop) sentence range; return (text, removed_sentences, removed_chars)."""
    start_counts, stop_counts = (
        np.bincount(endpoints, minlength=len(lengths) + 1) for endpoints in ranges.T
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0
    boundaries = _offsets(lengths)[np.diff(is_removed, prepend=True, append=True)]
    remaining_text = "".join(
        text[start:end] for start, end in boundaries.reshape(-1, 2).tolist()
    )
    return remaining_text, int(is_removed.sum()), len(text) - len(remaining_text)
