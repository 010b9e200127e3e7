"""All addresses, numbers and medical details in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runclock.llm import queries
from runclock.llm.identifiers import find_identifiers, replace_spans
from runclock.llm.sanitisation import (
    SanitisationPolicy,
    compute_disclosure_scores,
    sanitise,
)
from tests.compare import as_dict
from tests.llm.corpus import make_documents, with_conflicting_columns

CARD_NUMBER = "4111 1111 1111 1111"
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- (é😀a0",
    "1.",
    "255.",
    "256",
    "1.2.3",
    "b.c",
    "x@y",
    CARD_NUMBER,
    "+1 555",
    "0100",
]


def _is_valid_match(kind: str, matched_text: str) -> bool:
    digits = [int(char) for char in matched_text[::-1] if char.isdigit()]
    luhn_sum = sum(
        int(c) for n, digit in enumerate(digits) for c in str(digit * (1 + n % 2))
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def _find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if _is_valid_match(kind, match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=14).map("".join))
def test_linear_search_matches_reference_patterns(text):
    assert [span[:3] for span in find_identifiers(text)] == _find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "masked"),
    [
        (f"192.0.2.7 {CARD_NUMBER}.", "[IP] [CARD]."),
        ("call +1.22.33.44-5678 now", "call [PHONE] now"),
        (
            "version 1.2.3.999 and 4111 1111 1111 1112",
            "version 1.2.3.999 and 4111 1111 1111 1112",
        ),
    ],
)
def test_masks_adjacent_and_overlapping_identifiers(text, masked):
    assert replace_spans(text, SanitisationPolicy().spans(text, ())) == masked


def _make_clinic_notes() -> list[str]:
    return [
        "Write to ann@example.org, the Oboist of 94107.",
        "The oboist ANN@example.org lives in 94107.",
        "The patient has measles and Koplik spots.",
        "Koplik spots in the mouth mean measles.",
        "Write to bob@example.org about the zither.",
        *(
            f"The musician of 941{n}0 lives to write in spots, a sign."
            for n in range(1, 10)
        ),
    ]


def test_disclosure_score_is_fraction_of_information_revealed(spark):
    scores_df = compute_disclosure_scores(
        make_documents(spark, enumerate(_make_clinic_notes()))
    )
    scores = as_dict(
        scores_df.filter("entity = 'ann@example.org'"), "term", "disclosure"
    )
    assert scores["oboist"] == scores["9410x"] == pytest.approx(1)
    assert scores["the"] == pytest.approx(0)
    assert scores["941xx"] == pytest.approx(
        math.log((2 / 11) / (2 / 14)) / math.log(14 / 2)
    )


def test_risky_terms_are_minimally_generalised_or_removed(spark):
    notes = _make_clinic_notes()
    policy = SanitisationPolicy(
        frozenset({"measles"}), {"oboist": "woodwind", "woodwind": "musician"}
    )
    cleaned = as_dict(
        sanitise(make_documents(spark, enumerate(notes)), policy), "doc_id", "text"
    )
    assert cleaned == dict(enumerate(notes)) | {
        0: "Write to [EMAIL], the musician of 941xx.",
        1: "The musician [EMAIL] lives in 941xx.",
        2: "The patient has [PROTECTED] and [REMOVED] spots.",
        3: "[REMOVED] spots in the mouth mean [PROTECTED].",
        4: "Write to [EMAIL] about the zither.",
    }


def test_risky_term_is_removed_only_from_documents_containing_its_entity(spark):
    distant_term_text = f"x@example.org {'filler ' * 30}oboist"
    texts = (
        ["oboist x@example.org"] * 20
        + [distant_term_text, "oboist y@example.org"]
        + ["filler"] * 200
    )
    cleaned = as_dict(
        sanitise(make_documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert (cleaned[20], cleaned[21]) == (
        f"[EMAIL] {'filler ' * 30}[REMOVED]",
        "oboist [EMAIL]",
    )


@pytest.mark.parametrize("near", [0, 3])
def test_disclosure_is_independent_of_term_distance(spark, near):
    gaps = [""] * near + ["filler " * (40 + 500 * n) for n in range(10 - near)]
    filler_texts = ["filler"] * 200
    docs = make_documents(
        spark, enumerate([f"Quillon {gap}x@example.org" for gap in gaps] + filler_texts)
    )
    scores = compute_disclosure_scores(docs).filter("term = 'quillon'").collect()
    assert scores == [("x@example.org", "quillon", 10, 1.0)]
    expected = [f"[REMOVED] {gap}[EMAIL]" for gap in gaps] + filler_texts
    assert as_dict(sanitise(docs), "doc_id", "text") == dict(enumerate(expected))


@pytest.mark.parametrize("max_disclosure", [0.45, 0.9])
def test_removed_terms_match_brute_force_reference(spark, max_disclosure):
    rng, rows = random.Random(1), []
    for _ in range(150):
        person_id = rng.randrange(25)
        row = [
            f"name{person_id}",
            *(f"word{int(rng.paretovariate(0.5))}" for _ in range(60)),
        ]
        row += [f"a{person_id}@example.org", f"b{person_id}@example.org"] * (
            rng.random() < 0.8
        )
        rows += [[*row, f"c{rng.randrange(60)}@example.org"]] * rng.choice([1, 1, 1, 3])
    terms = [set(re.findall(r"\w+", " ".join(row))) for row in rows]
    entities = [{word for word in row if "@" in word} for row in rows]
    doc_freq = Counter(token for doc_tokens in terms + entities for token in doc_tokens)
    support = Counter(
        pair
        for n, doc_terms in enumerate(terms)
        for pair in product(entities[n], doc_terms)
    )

    def mask_word(word: str, doc_entities: set[str]) -> str:
        scores = (
            1
            + math.log(
                support[entity, word] / doc_freq[word], len(rows) / doc_freq[entity]
            )
            for entity in doc_entities
            if support[entity, word] >= 2
        )
        is_risky = any(score > max_disclosure for score in scores)
        return "[EMAIL]" if word in doc_entities else "[REMOVED]" if is_risky else word

    expected = [
        " ".join(mask_word(word, entities[n]) for word in row)
        for n, row in enumerate(rows)
    ]
    docs = make_documents(spark, enumerate(map(" ".join, rows)))
    cleaned = sanitise(docs, SanitisationPolicy(max_disclosure=max_disclosure))
    assert as_dict(cleaned, "doc_id", "text") == dict(enumerate(expected))
    assert {text.startswith("[REMOVED]") for text in expected} == {True, False}


def test_sanitises_large_duplicated_address_list(spark):
    address_list = " ".join(f"name{n} box{n}@example.org" for n in range(5000))
    cleaned = sanitise(
        make_documents(spark, enumerate([address_list, address_list, "filler"]))
    )
    masked = " ".join(["[REMOVED] [EMAIL]"] * 5000)
    assert as_dict(cleaned, "doc_id", "text") == {0: masked, 1: masked, 2: "filler"}


def test_sample_documents_match_reference(spark, sample_tables):
    texts = as_dict(
        queries.read_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    rows = queries.personal_data(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = _find_reference_spans(texts[row.doc_id])
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(formatted_spans.encode()).hexdigest()
        assert row.spans.startswith(formatted_spans) and bool(row.spans) == bool(spans)
    assert any("term:" in row.spans for row in rows)


def test_edge_case_rows(spark):
    long_text = f"{'a' * 300_000} @ {'7' * 300_000}. +{'1 ' * 1000}x"
    rows = [
        (1, None),
        (2, ""),
        (None, "😀 rare x@example.org"),
        (3, f"{long_text} 192.0.2.1"),
    ]
    docs = with_conflicting_columns(make_documents(spark, [*rows, rows[2]]))
    assert sanitise(docs).dtypes == docs.dtypes
    cleaned = sanitise(docs, spans_column="spans").collect()
    assert Counter(
        (row.doc_id, row.text, len(row.spans), row.result) for row in cleaned
    ) == {
        (1, None, 0, "extra"): 1,
        (2, "", 0, "extra"): 1,
        (None, "😀 [REMOVED] [EMAIL]", 2, "extra"): 2,
        (3, f"{long_text} [IP]", 1, "extra"): 1,
    }


@pytest.mark.parametrize("copies", [0, 2])
def test_handles_empty_table_and_entity_in_every_document(spark, copies):
    cleaned = sanitise(make_documents(spark, [(1, "by x@example.org")] * copies))
    assert [row.text for row in cleaned.collect()] == ["by [EMAIL]"] * copies
