"""Nearest-neighbor search over run breakdowns that avoids an all-pairs comparison.

1. Sample a bounded number of runs as pivots. Assign each run to the *cell* of its nearest pivot,
   and split large cells into *chunks* of bounded size.
2. Find each run's top matches within its own chunk. In dense regions these are already within
   the tolerance, and the run needs no further search.
3. For each remaining run, probe only the cells that, by the triangle inequality, could hold a match
   that is better by more than the tolerance. No candidate is pruned for any other reason.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from runclock.functions import vectors
from runclock.functions.expressions import with_sql_columns, named
from runclock.keys import RUN_KEY
from runclock.sources.scratch import materialize
from runclock.sources.tables import create_literal_table

MAX_PIVOTS = 2_048
CHUNK_RUNS = 2_048

_MATCH_SCHEMA = "run_id string, neighbor_run_id string, similarity double"
_VECTOR_COLUMNS = ["run_id", "keys", "weights"]
_NO_SIMILARITY_THRESHOLD = "-2d"


def similar_runs(
    breakdown: DataFrame,
    k: int = 5,
    tolerance: float = 1e-4,
    chunk_runs: int = CHUNK_RUNS,
) -> DataFrame:
    """Return each run's ``k`` nearest neighbors by cosine similarity of seconds per bucket.

    Similarities are exact, and none is more than ``tolerance`` below the run's true k-th best.
    """
    unit_vectors = materialize(_build_unit_vectors(breakdown), "vectors")
    num_runs = unit_vectors.count()
    if num_runs == 0:
        matches = create_literal_table(breakdown.sparkSession, [], _MATCH_SCHEMA)
    else:
        num_pivots = min(MAX_PIVOTS, 4 * num_runs // chunk_runs + 1)
        pivot_runs = unit_vectors.orderBy(xxhash64("run_id"), "run_id").limit(
            num_pivots
        )
        pivots = vectors.compute_sketches(pivot_runs.toArrow().to_pandas())
        members, cells = _assign_cells(unit_vectors, pivots, chunk_runs)
        local_matches = materialize(_search_own_chunk(members, k), "matches")
        probes = _build_probes(members, local_matches, cells, pivots, k, tolerance)
        matches = local_matches.union(
            _search_other_chunks(probes, members, cells, k, chunk_runs)
        )
    rank_sql = "row_number() OVER (PARTITION BY run_id ORDER BY similarity DESC, neighbor_run_id)"
    ranked = with_sql_columns(matches, place=rank_sql).where(f"place <= {int(k)}")
    return ranked.select("run_id", "place", "neighbor_run_id", "similarity")


def _build_unit_vectors(breakdown: DataFrame) -> DataFrame:
    sparse_vectors = (
        breakdown.where("seconds != 0")
        .groupBy("run_id")
        .agg(
            *named(
                parts="sort_array(collect_list(struct(xxhash64(bucket) AS key, seconds)))",
                length="sqrt(sum(seconds * seconds))",
            )
        )
    )
    return sparse_vectors.select(
        "run_id",
        *named(keys="parts.key", weights="transform(parts.seconds, s -> s / length)"),
    )


def _assign_cells(
    unit_vectors: DataFrame, pivots: np.ndarray, chunk_runs: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with ``cell`` and ``chunk``, and each cell's ``radius`` and ``chunks``."""

    def assign_nearest_pivot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cosines = vectors.compute_sketches(batch) @ pivots.T
            yield batch.assign(
                cell=cosines.argmax(axis=1),
                offset=vectors.cosine_to_euclidean(cosines.max(axis=1)),
            )

    assigned = materialize(
        unit_vectors.mapInPandas(
            assign_nearest_pivot,
            f"{unit_vectors.schema.toDDL()}, cell int, offset double",
        ),
        "located",
    )
    cells = assigned.groupBy("cell").agg(
        *named(radius="max(offset)", chunks=f"int(ceil(count(*) / {int(chunk_runs)}))")
    )
    cells = materialize(cells, "cells")
    members = with_sql_columns(
        assigned.join(broadcast(cells), "cell"), chunk="pmod(hash(run_id), chunks)"
    )
    return members.select(*_VECTOR_COLUMNS, "cell", "chunk"), cells


def _search_own_chunk(members: DataFrame, k: int) -> DataFrame:
    def search(chunk: pd.DataFrame) -> pd.DataFrame:
        return vectors.find_top_k_matches(chunk, chunk, k)

    chunks = with_sql_columns(members, floor=_NO_SIMILARITY_THRESHOLD).groupBy(
        "cell", "chunk"
    )
    return chunks.applyInPandas(search, _MATCH_SCHEMA)


def _build_probes(
    members: DataFrame,
    local_matches: DataFrame,
    cells: DataFrame,
    pivots: np.ndarray,
    k: int,
    tolerance: float,
) -> DataFrame:
    """Return one row per unresolved run and candidate ``cell`` to search."""
    radii = np.zeros(len(pivots))
    cell_stats = cells.toArrow()
    radii[cell_stats["cell"].to_numpy()] = cell_stats["radius"].to_numpy()

    def add_candidate_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            search_radii = vectors.cosine_to_euclidean(
                batch["floor"].to_numpy() + tolerance
            )
            yield batch.assign(
                visits=vectors.find_candidate_cells(
                    vectors.compute_sketches(batch), search_radii, pivots, radii
                )
            )

    kth_best_sql = f"IF(count(*) = {int(k)}, min(similarity), NULL)"
    thresholds = local_matches.groupBy("run_id").agg(*named(floor=kth_best_sql))
    unresolved = (
        with_sql_columns(
            members.join(thresholds, RUN_KEY, "left"),
            floor=f"coalesce(floor, {_NO_SIMILARITY_THRESHOLD})",
        )
        .where(f"floor + {float(tolerance)!r}d < 1 - 1e-12")
        .withColumnsRenamed({"cell": "home_cell", "chunk": "home_chunk"})
    )
    with_candidates = unresolved.mapInPandas(
        add_candidate_cells, f"{unresolved.schema.toDDL()}, visits array<int>"
    )
    return with_sql_columns(
        materialize(with_candidates, "probes"), cell="explode(visits)"
    ).drop("visits")


def _search_other_chunks(
    probes: DataFrame, members: DataFrame, cells: DataFrame, k: int, chunk_runs: int
) -> DataFrame:
    """Split each cell's probes into bounded batches (``lot``) and search its chunks with each."""
    batch_counts = probes.groupBy("cell").agg(
        *named(lots=f"int(ceil(count(*) / {int(chunk_runs)}))")
    )
    cell_layout = broadcast(batch_counts.join(cells, "cell"))
    queries = with_sql_columns(
        probes.join(cell_layout, "cell"),
        lot="pmod(hash(run_id), lots)",
        chunk="explode(sequence(0, chunks - 1))",
    ).where("cell != home_cell OR chunk != home_chunk")
    candidates = with_sql_columns(
        members.join(cell_layout, "cell"), lot="explode(sequence(0, lots - 1))"
    )

    def search(batch: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        return (
            pd.DataFrame()
            if batch.empty or chunk.empty
            else vectors.find_top_k_matches(batch, chunk, k)
        )

    cogroup_key = ["cell", "chunk", "lot"]
    return (
        queries.select(*cogroup_key, *_VECTOR_COLUMNS, "floor")
        .groupBy(*cogroup_key)
        .cogroup(
            candidates.select(*cogroup_key, *_VECTOR_COLUMNS).groupBy(*cogroup_key)
        )
        .applyInPandas(search, _MATCH_SCHEMA)
    )
