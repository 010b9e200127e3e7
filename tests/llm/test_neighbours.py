import math

import numpy as np
import pytest

from runclock.llm import queries
from runclock.llm.neighbours import Quantised, nearest_neighbours
from runclock.sources.tables import create_literal_table
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def _brute_force_knn(vectors: dict, query_ids, k: int) -> set[tuple]:
    def dot_product(left_id, right_id):
        return float(np.cumsum(np.multiply(vectors[left_id], vectors[right_id]))[-1])

    return {
        (query_id, rank, vec_id, -neg_score)
        for query_id in query_ids
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-dot_product(query_id, vec_id), vec_id)
                for vec_id in vectors
                if vec_id != query_id
            )[:k],
            1,
        )
    }


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_score_bounds_tightly_enclose_exact_dot_products(dimensions):
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 80, dimensions)) * 10.0 ** rng.integers(
        -30, 30, (2, 80, 1)
    )
    lower, upper = Quantised.of(a).score_bounds(Quantised.of(b))
    assert ((lower <= a @ b.T) & (a @ b.T <= upper)).all()
    norm_products = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
    assert ((upper - lower) / norm_products).max() < 0.05


@pytest.mark.parametrize("block_values", [300, 1 << 19])
def test_matches_brute_force_with_ties_for_any_block_size(spark, block_values):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(300, 8)) * rng.lognormal(size=(300, 1))
    matrix[::3] = matrix[0] * 5
    matrix[1:100:3] = matrix[0] + rng.normal(size=(33, 8)) * 1e-6
    vectors = dict(enumerate(matrix.tolist(), -10))
    df = create_literal_table(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = nearest_neighbours(
        df.filter("vec_id % 4 = 0"), df, 5, block_values=block_values
    )
    assert set(map(tuple, result_df.collect())) == _brute_force_knn(
        vectors, range(-8, 290, 4), 5
    )


def test_sample_neighbours_match_brute_force(spark, sample_tables):
    df = queries.read_corpus_table(spark, sample_tables, "embeddings")
    vectors = dict(df.select("vec_id", "embedding").collect())
    expected = _brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        set(map(tuple, queries.embedding_neighbours(spark, sample_tables).collect()))
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (2, [9.0, 9.0]),
        (3, [1.0]),
    ]
    rows += [(None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(create_literal_table(spark, rows, VECTORS_SCHEMA))
    actual = nearest_neighbours(df, df, 3).collect()
    assert sorted(actual) == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    assert nearest_neighbours(df, df.limit(0), 3).isEmpty()
    assert nearest_neighbours(df.limit(0), df, 3).isEmpty()
