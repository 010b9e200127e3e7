import random
from collections import Counter

import pytest
import xxhash

from runclock.llm import frames, queries
from runclock.llm.components import connected_components
from runclock.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from runclock.sources.tables import create_literal_table
from tests.compare import as_dict
from tests.llm.corpus import make_documents, prose, with_conflicting_columns


def _to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def _compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bits = [
        2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        for bit in range(64)
    ]
    return _to_signed_int64(sum(is_set << bit for bit, is_set in enumerate(bits)))


def _connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def _brute_force_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(3, 384), (3, 4), (1, 16), (6, 16)]
)
def test_indexed_search_matches_brute_force_components(spark, distance, tile_size):
    rng = random.Random(distance)

    def flip_random_bits(centre: int, bit_width: int) -> int:
        flipped = rng.sample(range(bit_width), rng.randint(0, distance + 2))
        return _to_signed_int64(centre ^ sum(1 << bit for bit in flipped))

    centres = [_to_signed_int64(rng.getrandbits(64)) for _ in range(300)]
    values = {*centres, *(flip_random_bits(centre, 64) for centre in centres)}
    values |= {flip_random_bits(centres[0], 40) for _ in range(300)}
    fingerprints_df = create_literal_table(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, tile_size).collect()
    assert _connected_components(values, edges) == _connected_components(
        values, _brute_force_pairs(values, distance)
    )


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, n) for n in range(500, 600)),
        (700, 700),
    ]
    roots = connected_components(
        create_literal_table(spark, edges, "a bigint, b bigint")
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [999, *range(501, 600)], 500
    )
    assert as_dict(roots, "node", "root") == expected


def test_sample_documents_match_reference(spark, sample_tables):
    rows = queries.near_duplicates(spark, sample_tables).collect()
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    assert {row.fingerprint for row in rows} == {
        f"{value:016x}" for value in fingerprints.values()
    }
    values = set(fingerprints.values())
    group_of = {
        v: group
        for group in _connected_components(values, _brute_force_pairs(values, 3))
        for v in group
    }
    min_doc_ids = {
        group_of[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    assert all(
        row.component_id == min_doc_ids[group_of[fingerprints[row.doc_id]]]
        for row in rows
    )
    assert len(min_doc_ids) < len(rows)


LONG_TEXT = prose(1, 7000)
EDGE_CASE_ROWS = [
    *[(9, None), (8, ""), (10, " \n")],
    *[(3, LONG_TEXT), (2, f"{LONG_TEXT} more"), (None, LONG_TEXT)],
    *[(4, "Two\x0bWORDS"), (4, "Two\x0bWORDS"), (5, "two words")],
    *[(6, "É x"), (6, "é x"), (None, prose(2)), (None, prose(2))],
]


def test_edge_case_rows(spark):
    groups = near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    )
    components = [8, 8, 8, 2, 2, 2, 4, 4, 4, 6, 6, None, None]
    expected = [
        (doc_id, _compute_reference_fingerprint(text), component)
        for (doc_id, text), component in zip(EDGE_CASE_ROWS, components, strict=True)
    ]
    assert Counter(map(tuple, groups.collect())) == Counter(expected)


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_keeps_one_row_per_duplicate_group(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", broadcast_keys)
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [8, 2, 4, 6, 6, None]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()
