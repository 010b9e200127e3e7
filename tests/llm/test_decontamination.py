import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from runclock.llm import queries
from runclock.llm.cgk import Walk
from runclock.llm.decontamination import (
    ItemIndex,
    LeakDetectionConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from runclock.llm.words import WordHasher, find_closest_passage
from runclock.sources.tables import create_literal_table
from tests.compare import as_dict
from tests.llm.corpus import make_documents, prose, with_conflicting_columns, words

ITEMS_SCHEMA = "item_id bigint, text string"


def _edit_distance(pattern, text, match_substring: bool) -> int:
    row = [0] * (len(text) + 1) if match_substring else list(range(len(text) + 1))
    for word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(prev_row[i] + (word != text_word), prev_row[i + 1] + 1, row[-1] + 1)
            )
    return min(row) if match_substring else row[-1]


@given(
    st.lists(st.integers(0, 3), min_size=1),
    st.lists(st.integers(0, 4)),
    st.integers(0, 5),
)
def test_closest_passage_matches_reference_edit_distance(pattern, text, max_edits):
    min_edits = _edit_distance(pattern, text, True)
    match = find_closest_passage(pattern, text, max_edits)
    assert (match is None) == (min_edits > max_edits)
    if match:
        edits, start, end = match
        assert edits == min_edits == _edit_distance(pattern, text[start:end], False)


def test_cgk_embedding_maps_shifts_to_small_hamming_distance():
    rng = np.random.default_rng(0)
    text = rng.integers(2**32, size=100, dtype=np.uint32)
    walk_keys = [Walk.draw(rng, 32, 1).keys(text, np.array([0, 1])) for _ in range(200)]
    assert np.mean([keys[:, 0] == keys[:, 1] for keys in walk_keys]) > 0.6


@pytest.mark.parametrize("slice_characters", [1_000_000, 5_000])
def test_fuzzy_matching_meets_target_recall_without_false_positives(
    spark, slice_characters
):
    rng = random.Random(3)
    items = [
        words(n, length) for n, length in enumerate([5, 8, 12, 20, 30, 45, 70, 150] * 5)
    ]
    texts, expected = [], {}
    for doc_id in range(600):
        item_id = doc_id % len(items)
        passage = list(items[item_id])
        max_edits = len(items[item_id]) // 5
        for _ in range(
            (0, max_edits, max_edits, max_edits, max_edits + 3)[
                doc_id // len(items) % 5
            ]
        ):
            pos = rng.randrange(len(passage))
            passage[pos : pos + 1] = rng.choice([[], ["new"], ["new", passage[pos]]])
        text = (
            words(1000 + doc_id, rng.randrange(40))
            + passage
            + words(5000 + doc_id, doc_id % 7)
        )
        texts.append(" ".join(text))
        if (edits := _edit_distance(items[item_id], text, True)) <= max_edits:
            expected[doc_id, item_id] = edits
    benchmark = create_literal_table(
        spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA
    )
    config = LeakDetectionConfig(slice_characters=slice_characters)
    leaks = find_leaks(
        make_documents(spark, enumerate(texts)), benchmark, config
    ).collect()
    actual = {(row.doc_id, row.item_id): row.edits for row in leaks}
    assert actual.items() <= expected.items()
    assert all(key in actual for key, edits in expected.items() if edits == 0)
    fuzzy_detected = [key in actual for key, edits in expected.items() if edits]
    assert len(fuzzy_detected) > 300 and np.mean(fuzzy_detected) >= config.target_recall


def test_search_results_are_independent_of_batching():
    items = [(n, " ".join(words(n, 40))) for n in range(60)]
    index = ItemIndex.build(
        items, LeakDetectionConfig(target_recall=0, sampled_words=7)
    )
    edited_texts = [re.sub(r"((?:\S+ ){4})\S+", r"\1new", text) for _, text in items]
    texts = [f"{text} {'end ' * (50 + n)}" for n, text in enumerate(edited_texts)]
    hasher = WordHasher(index.classes)
    batch_results = index.search(*hasher(texts))
    assert batch_results == [index.search(*hasher([text]))[0] for text in texts]
    assert any(batch_results) and not all(batch_results)


def test_sample_leaks_match_substring_search(spark, sample_tables):
    def read_normalized_texts(table_name: str, id_col: str) -> dict:
        texts = as_dict(
            queries.read_corpus_table(spark, sample_tables, table_name), id_col, "text"
        )
        return {
            key: re.sub(r"[\W_]+", " ", f" {text.casefold()} ")
            for key, text in texts.items()
        }

    items = sorted(read_normalized_texts("benchmark", "item_id").items())
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in read_normalized_texts("documents", "doc_id").items()
    }
    assert (
        as_dict(queries.benchmark_leaks(spark, sample_tables), "doc_id", "item_ids")
        == expected
    )
    assert any(expected.values())


def test_handles_edge_case_rows(spark):
    item = "Die Straße, so sagt man, ist nass."
    cjk_item = "今天天气很好我们去公园"
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, cjk_item),
        (3, None),
        (4, ""),
        (5, "so sagt"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, f"x {item.upper()} {item}"),
        (3, f"他说{cjk_item}。"),
    ]
    rows += [rows[-1], (4, f"{prose(1, 9000)} {item}")]
    rows += [(4, "Die Straße, so"), (5, "sagt man, ist nass")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    benchmark = with_conflicting_columns(
        create_literal_table(spark, items, ITEMS_SCHEMA)
    )
    assert Counter(map(tuple, find_leaks(docs, benchmark).collect())) == Counter(
        [(None, 1, 0, 1, 8), (None, 2, 0, 1, 8), (3, None, 0, 2, 13)]
        + [(4, 1, 0, 90_000, 90_007), (4, 2, 0, 90_000, 90_007)]
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [1, 2, 4, 5]


def test_handles_empty_tables(spark):
    benchmark = create_literal_table(spark, [(1, prose(1))], ITEMS_SCHEMA)
    assert find_leaks(make_documents(spark, []), benchmark).isEmpty()
    assert find_leaks(make_documents(spark, [(1, None)]), benchmark).isEmpty()
    report = contamination_report(
        make_documents(spark, [(1, prose(1))]), benchmark.limit(0)
    )
    assert report.collect() == [(1, False, 0, [], None)]
