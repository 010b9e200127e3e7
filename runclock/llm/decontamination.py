"""Detect exact and near-duplicate copies of benchmark items in training documents.

A document *leaks* an item if it contains a passage whose word-level edit distance (insertions,
deletions and substitutions) from the whole item is within a given fraction of the item's length.
Document windows are looked up in the ``cgk`` LSH index, and each candidate is verified by exact
edit distance, so there are no false positives.

The index is shipped to the executors, so documents are never shuffled. To bound its size, a large
benchmark is split into shards, each with its own index and its own scan of the corpus.
"""

import math
import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, length, lit, pmod, xxhash64

from runclock.functions.expressions import named
from runclock.llm.batches import slice_by_size, decoded, iter_utf8
from runclock.llm.cgk import HashTable, build_hash_tables
from runclock.llm.frames import document_key, filter_by_document_keys
from runclock.llm.words import WordHasher, character_classes, find_closest_passage
from runclock.sources.scratch import materialize

_MAX_BATCH_CHARS = 1 << 18
_MAX_BATCH_WORDS = 1 << 16
# Colliding windows may be misaligned by up to this many words.
_WINDOW_SLACK = 8
_LEAK_FIELDS = ("item_id", "edits", "start_word", "end_word")


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Match thresholds and LSH index settings for leak detection.

    Attributes:
        max_edit_share: maximum edits as a fraction of the item's word count, rounded down.
        min_words: minimum item length; shorter items match by chance and are never reported.
        target_recall: target recall for copies with the maximum number of edits. Recall is higher
            with fewer edits, and exact copies are always found.
        sampled_words: words per LSH key; more give fewer false candidates but need more walks.
        slice_characters: target number of benchmark characters per index shard.
    """

    max_edit_share: float = 0.2
    min_words: int = 5
    target_recall: float = 0.99
    sampled_words: int = 4
    slice_characters: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.max_edit_share < 1 or self.min_words < 1:
            raise ValueError(
                "max_edit_share must be from 0 to below 1, and min_words positive"
            )


@dataclass(frozen=True)
class ItemIndex:
    """LSH index of deduplicated benchmark texts, stored as word hashes with their item ids."""

    classes: np.ndarray
    ids: list[list[int | None]]
    words: np.ndarray
    bounds: np.ndarray
    max_edits: np.ndarray
    tables: list[HashTable]
    recall: float

    @classmethod
    def build(
        cls, items: Sequence[tuple[int | None, str]], config: LeakDetectionConfig
    ) -> "ItemIndex":
        classes = character_classes()
        hashes, bounds = WordHasher(classes)([text for _, text in items])
        ids_by_content = defaultdict(list)
        for (item_id, _), start, stop in zip(items, bounds, bounds[1:], strict=False):
            if stop - start >= config.min_words:
                ids_by_content[hashes[start:stop].tobytes()].append(item_id)
        content_keys = sorted(ids_by_content)
        words = np.frombuffer(b"".join(content_keys), dtype=np.uint64)
        bounds = np.cumsum([0, *map(len, content_keys)]) // words.itemsize
        max_edits = np.floor(np.diff(bounds) * config.max_edit_share + 1e-9).astype(int)
        tables, recall = build_hash_tables(
            words.astype(np.uint32),
            bounds,
            max_edits,
            config.target_recall,
            config.sampled_words,
            config.seed,
        )
        item_ids = [ids_by_content[key] for key in content_keys]
        return cls(classes, item_ids, words, bounds, max_edits, tables, recall)

    def search(self, words: np.ndarray, bounds: np.ndarray) -> list[list[tuple]]:
        """Return each text's best match per item as (item_id, edits, start_word, end_word)."""
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_idx, item, start, stop in self._candidates(
            words.astype(np.uint32), bounds
        ):
            pattern = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
            if match := find_closest_passage(
                pattern, words[start:stop].tolist(), self.max_edits[item]
            ):
                offset = start - int(bounds[text_idx])
                leak = (match[0], offset + match[1], offset + match[2])
                best_matches[text_idx, item] = min(
                    leak, best_matches.get((text_idx, item), leak)
                )
        leaks: list[list[tuple]] = [[] for _ in bounds[1:]]
        for (text_idx, item), leak in best_matches.items():
            leaks[text_idx] += [(item_id, *leak) for item_id in self.ids[item]]
        return leaks

    def _candidates(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[list[int]]:
        """Yield (text, item, start, stop) to verify, deduplicating hits with similar alignment."""
        # Window offsets are relative to the start of each text, so batching cannot affect results.
        offsets = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
        strides = {table.stride for table in self.tables}
        for start in range(0, len(words) if self.tables else 0, _MAX_BATCH_WORDS):
            batch = offsets[start : start + _MAX_BATCH_WORDS]
            windows = {
                stride: start + np.flatnonzero(batch % stride == 0)
                for stride in strides
            }
            hits = [
                table.collisions(words, windows[table.stride]) for table in self.tables
            ]
            text_pos, item_pos = np.concatenate(hits, axis=1)
            text_idx = np.searchsorted(bounds, text_pos, side="right") - 1
            item_idx = np.searchsorted(self.bounds, item_pos, side="right") - 1
            slack = self.max_edits[item_idx] + _WINDOW_SLACK
            starts = text_pos - (item_pos - self.bounds[item_idx])
            starts -= (starts - bounds[text_idx]) % slack
            ends = starts + np.diff(self.bounds)[item_idx] + 2 * slack
            ranges = np.clip(
                [starts - slack, ends], bounds[text_idx], bounds[text_idx + 1]
            )
            yield from set(
                zip(text_idx.tolist(), item_idx.tolist(), *ranges.tolist(), strict=True)
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return one row per matching document (doc_id, text) and benchmark item (item_id, text).

    Columns are doc_id, item_id, and the edits, start_word and end_word (exclusive) of the closest
    passage, with ties broken by earliest position. Case, punctuation and whitespace are ignored.

    Null and empty texts never match. Null ids are reported as null. Duplicate rows in either input
    count once, other columns are ignored, and an empty input produces no rows.
    """
    return (
        _find_leaks_by_document_key(docs, benchmark, config)
        .select("document.doc_id", *_LEAK_FIELDS)
        .distinct()
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Summarize leaks per row of ``docs``: doc_id, contaminated, n_items, item_ids, min_edits."""
    leaks_df = (
        _find_leaks_by_document_key(docs, benchmark, config)
        .groupBy("document")
        .agg(
            *named(item_ids="sort_array(collect_set(item_id))", min_edits="min(edits)")
        )
    )
    ids = "coalesce(item_ids, array())"
    return (
        docs.select(document_key().alias("document"))
        .join(leaks_df, "document", "left")
        .select(
            "document.doc_id",
            *named(
                contaminated="min_edits IS NOT NULL",
                n_items=f"size({ids})",
                item_ids=ids,
            ),
            "min_edits",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, keeping duplicates and all columns."""
    return filter_by_document_keys(
        docs, _find_leaks_by_document_key(docs, benchmark, config), "anti"
    )


def _find_leaks_by_document_key(
    docs: DataFrame, benchmark: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    items_df = benchmark.filter("text IS NOT NULL").select(
        col("item_id").cast("bigint"), "text"
    )
    items_df = materialize(items_df.distinct(), "items")
    total_chars = items_df.agg(F.sum(length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(total_chars / config.slice_characters)
    leak_dfs = []
    for shard in range(num_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        index = ItemIndex.build(shard_df.collect(), config)
        if index.recall < config.target_recall:
            warnings.warn(
                f"the index reaches a recall of only {index.recall:.3f}", stacklevel=3
            )
        leak_dfs.append(materialize(_scan_documents(docs, index), "leaks"))
    return reduce(DataFrame.union, leak_dfs)


def _scan_documents(docs: DataFrame, index: ItemIndex) -> DataFrame:
    result_type = pa.list_(pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64())))

    @arrow_udf(
        f"array<struct<{', '.join(f'{name}: bigint' for name in _LEAK_FIELDS)}>>"
    )
    def detect_leaks(texts: pa.Array) -> pa.Array:
        hasher, leaks = WordHasher(index.classes), []
        sizes = pc.binary_length(texts).fill_null(0).to_numpy()
        for chunk in slice_by_size(sizes, _MAX_BATCH_CHARS):
            leaks += index.search(
                *hasher([decoded(text) for text in iter_utf8(texts[chunk])])
            )
        return pa.array(leaks, result_type)

    return docs.select(document_key().alias("document"), inline(detect_leaks("text")))
