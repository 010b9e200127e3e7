from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from runclock.llm import queries
from runclock.llm.sentence_spans import (
    SpanConfig,
    remove_repeated_spans,
    split_sentences,
)
from tests.compare import as_dict
from tests.llm.corpus import (
    make_documents,
    prose,
    make_sentence,
    with_conflicting_columns,
    words,
)

PASSAGE = prose(1, 4)


def _is_span(n_sentences, n_words):
    return n_words >= 30 or (n_words >= 20 and n_sentences >= 3)


def _find_minimal_spans(sentences):
    """Return the shortest qualifying spans that start or end at each sentence."""
    spans = set()
    for anchor in range(len(sentences)):
        for indices in (range(anchor, len(sentences)), range(anchor, -1, -1)):
            n_words = 0
            for index in indices:
                n_words += len(sentences[index].split())
                if _is_span(abs(index - anchor) + 1, n_words):
                    spans.add((min(anchor, index), max(anchor, index) + 1))
                    break
    return sorted(spans)


@given(st.text("a .!\n。”\t"))
def test_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == text


@given(st.lists(st.sampled_from(["a ", "B  ", "İ\t", "d\x1c", " e\xa0"]), min_size=51))
def test_unpunctuated_text_splits_losslessly_into_clauses(parts):
    clauses = split_sentences("".join(parts))
    assert "".join(clauses) == "".join(parts)
    assert all(1 <= len(clause.split()) <= 10 for clause in clauses)


@given(st.lists(st.integers(1, 35), max_size=12))
def test_every_qualifying_range_is_covered_by_contained_spans(lengths):
    spans = list(
        zip(*SpanConfig().spans(np.array(lengths), np.array([0, len(lengths)])))
    )
    for first, end in combinations(range(len(lengths) + 1), 2):
        contained = (
            range(start, stop)
            for start, stop in spans
            if first <= start and stop <= end
        )
        meets_threshold = _is_span(end - first, sum(lengths[first:end]))
        assert set().union(*contained) == set(
            range(first, end) if meets_threshold else ()
        )


@given(st.lists(st.lists(st.integers(1, 35), max_size=8), min_size=1, max_size=4))
def test_batched_spans_match_per_document_spans(lengths_per_doc):
    offsets = np.cumsum([0, *map(len, lengths_per_doc)])
    expected = [
        (offset + start, offset + stop)
        for offset, lengths in zip(offsets, lengths_per_doc)
        for start, stop in _find_minimal_spans(["word " * length for length in lengths])
    ]
    assert (
        list(zip(*SpanConfig().spans(np.array(sum(lengths_per_doc, [])), offsets)))
        == expected
    )


def test_splits_at_sentence_boundaries():
    expected = ["\n Pi is 3.14. ", "“Is it?” ", "Yes...  ", "a line\n\n", "好。", "end"]
    assert split_sentences("".join(expected)) == expected


def test_removes_only_later_occurrences_of_duplicate_passages(spark):
    a = make_sentence(1)
    b = make_sentence(2)
    c = make_sentence(3)
    long_sentence = make_sentence(4, 30)
    passage_prefix = "".join(split_sentences(PASSAGE)[:2])
    texts = {
        1: f"{a} {PASSAGE} Yes. No. Maybe. {long_sentence}",
        2: f"{b}\n{PASSAGE.upper().replace(' ', '  ')}\n{c}",
        3: f"{passage_prefix}{make_sentence(5)}",
        4: f"{make_sentence(6)} Yes. No. Maybe. {make_sentence(7)}",
        5: f"{c} {long_sentence} {a}",
        6: f"{prose(2, 3)} {b} {prose(2, 3)}",
    }
    cleaned = as_dict(
        remove_repeated_spans(make_documents(spark, texts.items())), "doc_id", "text"
    )
    assert cleaned == texts | {2: f"{b}\n{c}", 5: f"{c} {a}", 6: f"{prose(2, 3)} {b} "}


def test_removes_short_trailing_sentences_from_duplicate(spark):
    text = f"{make_sentence(1, 35)} {make_sentence(2, 3)} {make_sentence(3, 4)}"
    cleaned = remove_repeated_spans(make_documents(spark, [(1, text), (2, text)]))
    assert as_dict(cleaned, "doc_id", "text") == {1: text, 2: ""}


def test_deduplicates_unpunctuated_passage_at_any_offset(spark):
    passage = words(0, 51)
    unique_words = {n: [f"w{n}x{index}" for index in range(3 * n)] for n in range(20)}
    texts = {
        n: " ".join([*doc_words[:n], *passage, *doc_words[n:]])
        for n, doc_words in unique_words.items()
    }
    cleaned = as_dict(
        remove_repeated_spans(make_documents(spark, texts.items())), "doc_id", "text"
    )
    assert cleaned.pop(0) == texts[0]
    for n, text in cleaned.items():
        assert [word for word in text.split() if word not in passage] == unique_words[n]
        assert len(text.split()) - len(unique_words[n]) < 20


def test_sample_documents_match_sequential_reference(spark, sample_tables):
    texts = as_dict(
        queries.read_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        sentences, removed = split_sentences(text), set()
        for start, stop in _find_minimal_spans(sentences):
            span_key = tuple(" ".join(sentences[start:stop]).lower().split())
            removed.update(range(start, stop) if span_key in seen else ())
            seen.add(span_key)
        expected[doc_id] = "".join(
            sentence for n, sentence in enumerate(sentences) if n not in removed
        )
    cleaned = queries.deduplicated_passages(spark, sample_tables)
    assert as_dict(cleaned, "doc_id", "text") == expected != texts


def test_edge_case_rows(spark):
    line = f"{make_sentence(9, 30)}\n"
    other_text = prose(3, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (None, PASSAGE),
        (4, PASSAGE),
    ]
    docs = make_documents(spark, [*rows, (4, other_text), (5, line * 5000)])
    assert Counter(
        map(tuple, remove_repeated_spans(with_conflicting_columns(docs)).collect())
    ) == {
        (1, None, 0, 0, 0): 1,
        (2, "", 0, 0, 0): 1,
        (3, PASSAGE, 4, 0, 0): 2,
        (None, "", 4, 4, len(PASSAGE)): 1,
        (4, "", 4, 4, len(PASSAGE)): 1,
        (4, other_text, 2, 0, 0): 1,
        (5, line, 5000, 4999, 4999 * len(line)): 1,
    }


def test_table_without_spans_is_unchanged(spark):
    texts = {1: None, 2: "", 3: " \n", 4: "Too short."}
    cleaned = remove_repeated_spans(make_documents(spark, texts.items()))
    assert as_dict(cleaned, "doc_id", "text") == texts


def test_empty_table(spark):
    assert remove_repeated_spans(make_documents(spark, [])).isEmpty()
