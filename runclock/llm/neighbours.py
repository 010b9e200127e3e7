"""Nearest neighbour search by inner product, using a block matrix join over int8 codes.

Queries and candidates are hash-partitioned into blocks, and each pair of query and candidate
blocks is processed in one task. The product of their int8 codes estimates every score, and the
quantisation residuals bound the error. Only pairs that could be in a query's top k under those
bounds are rescored with the original vectors. A heap merge then combines the per-block results.

The bounds always hold, so the result matches a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from runclock.functions.expressions import is_finite
from runclock.llm.batches import map_rows

BLOCK_VALUES = 1 << 19

_PAIRS_PER_TILE = 1 << 20
_MAX_BATCH_VALUES = 1 << 20
_MAX_QUANTIZED_VALUE = 127
# Tolerance for floating-point rounding in the bounds, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantised:
    """Vectors quantised to int8 ``codes`` times ``scale``, with vector and residual norm bounds."""

    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    residual: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        scale = np.abs(vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        scaled = vectors / scale[:, None]
        codes = np.rint(scaled)
        norm = np.linalg.norm(scaled, axis=1) * scale
        residual = (
            np.linalg.norm(scaled - codes, axis=1) * scale + _ROUNDING_TOLERANCE * norm
        )
        return cls(codes.astype(np.int8), scale, norm + residual, residual)

    def score_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper Cauchy-Schwarz bounds on all pairwise inner products."""
        # Matrix multiplication is only fast for floats, which represent these integer sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        estimate = (
            self.codes.astype(dtype) @ other.codes.astype(dtype).T
        ) * other.scale
        estimate *= self.scale[:, None]
        error = np.c_[self.residual, self.length] @ np.array(
            [other.length, other.residual]
        )
        return estimate - error, np.add(estimate, error, out=error)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, excluding its own id.

    Both inputs have vec_id and embedding. Returns query_id, rank (1-based), vec_id, and a
    double-precision score. Ties go to the smaller id. A block holds about ``block_values`` vector
    components; larger blocks use more memory but shuffle less data.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by
    id, keeping the smallest vector in sort order. Other columns are ignored, and empty input
    returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    num_query_blocks, num_candidate_blocks = (
        _block_count(df, block_values) for df in (queries, candidates)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        return (
            _filter_valid_vectors(df)
            .withColumn("dimensions", size("vector"))
            .withColumn(block_col, pmod(xxhash64("id"), lit(num_blocks)).cast("int"))
            .withColumn(other_col, explode(sequence(lit(0), lit(num_other_blocks - 1))))
            .groupBy("dimensions", "query_block", "candidate_block")
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    def merge_top_k(rows: Iterator[tuple]) -> Iterator[tuple]:
        for query_id, query_rows in groupby(rows, itemgetter(0)):
            top_k: list[tuple[float, int]] = []
            for _, ids, scores in query_rows:
                block_top_k = zip((-score for score in scores), ids, strict=True)
                top_k = list(islice(heapq.merge(top_k, block_top_k), k))
            yield query_id, [
                (rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(top_k, 1)
            ]

    query_groups = group_by_block_pair(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    )
    candidate_groups = group_by_block_pair(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    )
    block_results = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id bigint, ids array<bigint>, scores array<double>"
    )
    merged = map_rows(
        block_results.repartition("query_id").sortWithinPartitions("query_id"),
        merge_top_k,
        "query_id bigint, found array<struct<rank: int, vec_id: bigint, score: double>>",
    )
    return merged.select("query_id", inline("found"))


def _block_count(vectors: DataFrame, block_values: int) -> int:
    total_values = vectors.agg(F.sum(array_size("embedding"))).first()[0] or 0
    return max(1, math.ceil(total_values / block_values))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.filter("vec_id IS NOT NULL")
        .filter(
            f"forall(embedding, x -> {is_finite('x')}) AND exists(embedding, x -> x <> 0)"
        )
        .groupBy(col("vec_id").cast("bigint").alias("id"))
        .agg(F.min("embedding").alias("vector"))
    )


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids in ascending order and their vectors as a float64 matrix."""
    sorted_block = block.select(["id", "vector"]).sort_by("id")
    values = sorted_block["vector"].combine_chunks().flatten().to_numpy()
    return sorted_block["id"].to_numpy(), values.astype(np.float64).reshape(
        len(block), -1
    )


def _limit_duplicates(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of the first ``max_copies`` occurrences of each vector.

    Later duplicates can be dropped because they always lose the tie-break.
    """
    row_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    is_excess = np.zeros(len(order), dtype=bool)
    is_excess[max_copies:] = (
        row_bytes[order[max_copies:]] == row_bytes[order[:-max_copies]]
    )
    return np.sort(order[~is_excess])


def _search_block(query_block: pa.Table, candidate_block: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates within one block, by descending score."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "ids": pa.list_(pa.int64()),
            "scores": pa.list_(pa.float64()),
        }
    )
    if not len(query_block) or not len(candidate_block):
        return schema.empty_table()
    query_ids, queries = _unpack_block(query_block)
    candidate_ids, candidates = _unpack_block(candidate_block)
    keep_indices = _limit_duplicates(candidates, k + 1)
    candidate_ids, candidates = candidate_ids[keep_indices], candidates[keep_indices]
    quantised = Quantised.of(candidates)

    batches = []
    tile_size = max(1, _PAIRS_PER_TILE // len(candidate_ids))
    for start in range(0, len(queries), tile_size):
        tile_ids = query_ids[start : start + tile_size]
        tile = queries[start : start + tile_size]
        rows, cols = _prune_candidates(
            *Quantised.of(tile).score_bounds(quantised), k + 1
        )
        not_self_match = tile_ids[rows] != candidate_ids[cols]
        rows, cols = rows[not_self_match], cols[not_self_match]
        scores = _inner_products(tile, rows, candidates, cols)
        order = np.lexsort((cols, -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        offsets = np.searchsorted(rows[top_k], np.arange(len(tile) + 1)).astype(
            np.int32
        )
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values[top_k])
            for values in (candidate_ids[cols], scores)
        )
        batches.append(pa.record_batch([tile_ids, *list_arrays], schema=schema))
    return pa.Table.from_batches(batches)


def _prune_candidates(
    lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices, in row-major order, of entries that could be in their row's top ``k``."""
    kth_index = max(0, lower.shape[1] - k)
    lower.partition(kth_index, axis=1)
    return np.nonzero(~(upper < lower[:, [kth_index]]))


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products with a fixed summation order, so equal vectors tie across tiles."""
    scores = np.empty(len(left_rows))
    batch_size = max(1, _MAX_BATCH_VALUES // left.shape[1])
    for start in range(0, len(scores), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(
            left[left_rows[batch]] * right[right_rows[batch]], axis=1
        )[:, -1]
    return scores
