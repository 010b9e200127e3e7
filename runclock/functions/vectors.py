"""NumPy helpers for run similarity search. Each processes a bounded batch of unit vectors.

A batch is a pandas DataFrame whose ``keys`` and ``weights`` columns hold one sparse vector per row.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SKETCH_WIDTH = 64
_DENSE_COLUMNS = 1_024


def _to_coo_arrays(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(batch)), batch["keys"].map(len))
    return (
        rows,
        np.concatenate(list(batch["keys"])),
        np.concatenate(list(batch["weights"])),
    )


def compute_sketches(batch: pd.DataFrame) -> np.ndarray:
    """Compute fixed-width unit vectors whose pairwise distances lower-bound the original ones."""
    rows, keys, weights = _to_coo_arrays(batch)
    sum_squares = np.zeros((len(batch), SKETCH_WIDTH))
    np.add.at(sum_squares, (rows, keys % SKETCH_WIDTH), weights**2)
    return np.sqrt(sum_squares)


def cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def find_top_k_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return each query's top ``k`` matches with similarity above its ``floor``, excluding itself."""
    coo_arrays = [_to_coo_arrays(queries), _to_coo_arrays(candidates)]
    shared_keys = np.intersect1d(coo_arrays[0][1], coo_arrays[1][1])
    cosines = np.zeros((len(queries), len(candidates)))
    for start in range(0, len(shared_keys), _DENSE_COLUMNS):
        columns = shared_keys[start : start + _DENSE_COLUMNS]
        left, right = (np.zeros((size, len(columns))) for size in cosines.shape)
        for dense, (rows, keys, weights) in zip((left, right), coo_arrays, strict=True):
            mask = np.isin(keys, columns)
            dense[rows[mask], np.searchsorted(columns, keys[mask])] = weights[mask]
        cosines += left @ right.T
    self_indices = pd.Index(candidates["run_id"]).get_indexer(queries["run_id"])
    cosines[np.flatnonzero(self_indices >= 0), self_indices[self_indices >= 0]] = (
        -np.inf
    )
    k = min(k, len(candidates))
    top_k_indices = np.argpartition(cosines, -k, axis=1)[:, -k:]
    similarity = np.take_along_axis(cosines, top_k_indices, axis=1)
    row, column = np.nonzero(similarity > queries["floor"].to_numpy()[:, None])
    return pd.DataFrame(
        {
            "run_id": queries["run_id"].to_numpy()[row],
            "neighbor_run_id": candidates["run_id"].to_numpy()[
                top_k_indices[row, column]
            ],
            "similarity": np.clip(similarity[row, column], -1, 1),
        }
    )


def find_candidate_cells(
    sketches: np.ndarray,
    search_radii: np.ndarray,
    pivots: np.ndarray,
    cell_radii: np.ndarray,
) -> list[np.ndarray]:
    """Return the cells that may contain a point within each sketch's search radius.

    Cells are pruned using two lower bounds on distance: one from the cell's radius, and one from
    the hyperplane bisecting its pivot and the sketch's nearest pivot.
    """
    cosines = sketches @ pivots.T
    pivot_distances = cosine_to_euclidean(pivots[cosines.argmax(axis=1)] @ pivots.T)
    plane_distances = (cosines.max(axis=1, keepdims=True) - cosines) / np.maximum(
        pivot_distances, 1e-6
    )
    lower_bounds = np.maximum(
        plane_distances, cosine_to_euclidean(cosines) - cell_radii
    )
    return [
        np.flatnonzero(row).astype(np.int32)
        for row in lower_bounds <= search_radii[:, None] + 1e-6
    ]
