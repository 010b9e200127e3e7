import zlib

import pytest

from runclock.llm import queries
from runclock.llm.quality import fit_quality_model
from runclock.sources.tables import create_literal_table
from tests.llm.corpus import make_documents, prose, with_conflicting_columns, words

LABELS_SCHEMA = "doc_id bigint, quality int"


def _make_low_quality_text(seed: int, num_words: int = 100) -> str:
    return " ".join(f"{word.upper()}!! $$$" for word in words(seed, num_words))


def test_held_out_accuracy_and_calibration(spark, sample_tables):
    data_dir = sample_tables.replace("sf0.01", "sf0.1")
    scores = queries.quality_scores(spark, data_dir)
    rows = scores.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in rows.doc_id
    ]
    holdout = rows[rows.held_out]
    assert holdout[holdout.quality == 1].predicted.mean() > 0.99
    assert holdout[holdout.quality == 0].predicted.mean() < 0.1
    assert holdout.score.mean() == pytest.approx(holdout.quality.mean(), abs=0.02)


def test_handles_edge_case_rows_and_scores_full_text(spark):
    rows = [(n, prose(n) if n % 2 else _make_low_quality_text(n)) for n in range(80)]
    edge_case_rows = [(None, prose(99)), (80, None), (81, ""), rows[1]]
    label_rows = [(n, n % 2) for n in range(82)] + [
        (None, 1),
        (3, None),
        (0, 1),
        (1, 1),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows + edge_case_rows))
    labels = with_conflicting_columns(
        create_literal_table(spark, label_rows, LABELS_SCHEMA)
    )
    model = fit_quality_model(docs, labels)
    assert model == fit_quality_model(docs.repartition(4), labels)

    good_prefix_text = f"{prose(200)} {_make_low_quality_text(201, 100_000)}"
    holdout_rows = [
        (1, prose(202)),
        (1, prose(202)),
        (2, _make_low_quality_text(203)),
        (3, good_prefix_text),
    ]
    filtered_docs = model.keep_good(
        with_conflicting_columns(make_documents(spark, holdout_rows))
    )
    assert [(row.doc_id, row.score) for row in filtered_docs.collect()] == [
        (1, "extra")
    ] * 2
    null_row, empty_row = (
        make_documents(spark, [(1, None), (2, "")])
        .select(model.score("text"))
        .collect()
    )
    assert null_row == empty_row and 0 <= null_row[0] <= 1


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, marks, score):
    docs = make_documents(spark, [(doc_id, prose(doc_id)) for doc_id, _ in marks])
    model = fit_quality_model(docs, create_literal_table(spark, marks, LABELS_SCHEMA))
    scored_df = make_documents(spark, [(1, "anything")]).select(model.score("text"))
    assert scored_df.first()[0] == pytest.approx(score)
