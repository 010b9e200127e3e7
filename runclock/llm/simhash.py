"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Two fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index
maps each (position, byte) to a posting list of fingerprints. Pairs that share at least 8 - d
posting lists become candidates, which are then verified by Hamming distance.

A single index would have only 2,048 posting lists, each growing with the corpus. It is therefore
*sharded* by the first few bytes that a pair must share: one half of the fingerprint contains at
least half of the matching bytes, so every near-duplicate pair shares a shard. For d = 3, a
fingerprint belongs to eight of 134 million shards. Each shard indexes the remaining positions, and
its match counts start at the number of bytes in the shard key. Large shards are split into tiles,
so the work per task does not depend on skew.
"""

from collections.abc import Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from runclock.functions.expressions import named
from runclock.llm.batches import slice_by_size, iter_utf8, join_sorted_keys
from runclock.llm.components import connected_components, reduce_to_star_edges
from runclock.llm.frames import (
    document_key,
    filter_by_document_keys,
    unique_column_name,
)
from runclock.operators.skew import join_skewed_groups
from runclock.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 384

_HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_MAX_BATCH_SHINGLES = 65_535
_MAX_BATCH_PAIRS = 200_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of each full text as a bigint.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    the XXH64 of more than half of the shingles, including duplicates. A text with too few words is
    a single shingle. Null text and text without words have fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text_bytes, shingle_words) for text_bytes in iter_utf8(texts)],
            pa.int64(),
        )

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each row of ``docs`` (doc_id, text).

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Null and empty texts share fingerprint 0, which is
    matched like any other. Rows with null ids are matched too; the component id is null only if
    every member's id is null. Duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    assignments = _assign_canonical_documents(
        docs, shingle_words, max_distance, tile_size
    )
    return assignments.selectExpr(
        "document.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, then row hash.
    """
    assignments = materialize(
        _assign_canonical_documents(docs, shingle_words, max_distance, tile_size),
        "groups",
    )
    tied_keys = (
        assignments.filter("document = keeper")
        .groupBy("document")
        .count()
        .filter("count > 1")
    )
    tied_keys = materialize(tied_keys.select("document"), "repeated")
    non_canonical_keys = assignments.filter("document <> keeper").select("document")
    unique_docs = filter_by_document_keys(
        docs, non_canonical_keys.union(tied_keys), "anti"
    )
    if tied_keys.isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "place")
    dedup_window = Window.partitionBy(document_key()).orderBy(
        xxhash64(to_json(struct("*")))
    )
    ranked_docs = filter_by_document_keys(docs, tied_keys, "semi").withColumn(
        rank_col, row_number().over(dedup_window)
    )
    return unique_docs.union(ranked_docs.filter(col(rank_col) == 1).drop(rank_col))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Build edges (a, b) between distinct ``fingerprint`` values.

    The edges give the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES - 1:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 2}")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            side_lengths = [
                tiles[side].value_lengths().to_numpy() for side in ("probes", "listed")
            ]
            for batch_slice in slice_by_size(
                np.prod(side_lengths, axis=0), _MAX_BATCH_PAIRS
            ):
                a, b = reduce_to_star_edges(
                    *_find_edges_in_tiles(tiles[batch_slice], max_distance)
                )
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return _build_tiles(fingerprints, max_distance, tile_size).mapInArrow(
        find_edges, "a bigint, b bigint"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, dtype=np.int64)
    for hash_batch in batched(hashes, _MAX_BATCH_SHINGLES):
        bits = np.unpackbits(np.array(hash_batch, dtype="<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    majority_bits = np.packbits(2 * bit_counts > len(words) - shingle_size + 1)
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def _assign_canonical_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and canonical key (``keeper``)."""
    fingerprints = docs.select(
        document_key().alias("document"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    edges = build_fingerprint_edges(
        fingerprints.select("fingerprint").distinct(), max_distance, tile_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    doc_components = join_skewed_groups(
        fingerprints, components, ["fingerprint"], "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    canonical_keys = doc_components.groupBy("root").agg(
        *named(keeper="min(struct(document.doc_id IS NULL, document)).document")
    )
    return join_skewed_groups(doc_components, canonical_keys, ["root"]).select(
        "document", "fingerprint", "keeper"
    )


def _shard_masks(max_distance: int) -> list[int]:
    """Return byte masks such that every near-duplicate pair is equal under at least one mask."""
    shard_key_bytes = (_FINGERPRINT_BYTES - max_distance + 1) // 2
    halves = (
        range(_FINGERPRINT_BYTES // 2),
        range(_FINGERPRINT_BYTES // 2, _FINGERPRINT_BYTES),
    )
    return [
        int.from_bytes(
            [255 * (i in positions) for i in range(_FINGERPRINT_BYTES)],
            "little",
            signed=True,
        )
        for half in halves
        for positions in combinations(half, shard_key_bytes)
    ]


def _build_tiles(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build one row per tile: shard ``mask``, ``probes`` and indexed fingerprints (``listed``)."""
    masks = array(*(lit(mask).cast("bigint") for mask in _shard_masks(max_distance)))
    shard_members = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).select("*", *named(shard="fingerprint & mask"))
    shard_cols = ["mask", "shard"]
    shard_sizes = shard_members.groupBy(*shard_cols).count().filter("count > 1")
    shard_sizes = shard_sizes.select(
        *shard_cols, *named(parts=f"ceil(count / {tile_size})")
    )
    buckets = (
        join_skewed_groups(shard_members, shard_sizes, shard_cols)
        .groupBy(
            *shard_cols, "parts", *named(part="pmod(xxhash64(fingerprint), parts)")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    return (
        buckets.select("*", *named(other="explode(sequence(0, parts - 1))"))
        .groupBy(
            *shard_cols, *named(low="least(part, other)", high="greatest(part, other)")
        )
        .agg(*named(probes="min_by(members, part)", listed="max_by(members, part)"))
        .select("mask", "probes", "listed")
    )


def _find_edges_in_tiles(
    tiles: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the fingerprint pairs within Hamming distance ``max_distance`` in each tile."""
    is_indexed = (
        tiles["mask"].to_numpy().view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0
    )
    probes, probe_ids, probe_terms = _build_postings(tiles["probes"], is_indexed)
    targets, target_ids, target_terms = _build_postings(tiles["listed"], is_indexed)
    order = np.argsort(target_terms)
    probe_matches, target_matches = join_sorted_keys(probe_terms, target_terms[order])
    pairs = probe_ids[probe_matches] * len(targets) + target_ids[order][target_matches]
    pairs, match_counts = np.unique(pairs, return_counts=True)
    shard_key_bytes = _FINGERPRINT_BYTES - is_indexed[0].sum()
    candidates = pairs[
        shard_key_bytes + match_counts >= _FINGERPRINT_BYTES - max_distance
    ]
    a = probes[candidates // len(targets)]
    b = targets[candidates % len(targets)]
    is_match = (a != b) & (np.bitwise_count(a ^ b) <= max_distance)
    return a[is_match], b[is_match]


def _build_postings(
    members: pa.ListArray, is_indexed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the tiles' flattened fingerprints, plus each posting's fingerprint index and term.

    A term packs the tile, byte position and byte value into one integer.
    """
    fingerprints = members.flatten().to_numpy().view(np.uint64)
    tile_ids = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy())
    fingerprint_ids, positions = np.nonzero(is_indexed[tile_ids])
    byte_values = fingerprints.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)[
        fingerprint_ids, positions
    ]
    return (
        fingerprints,
        fingerprint_ids,
        (tile_ids[fingerprint_ids] * _FINGERPRINT_BYTES + positions) * 256
        + byte_values,
    )
