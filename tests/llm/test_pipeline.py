from collections import Counter

import pytest

import corpus_pipeline
from runclock.llm.decontamination import find_leaks
from runclock.llm.identifiers import find_identifiers
from runclock.llm.queries import read_corpus_table
from runclock.sources.scratch import materialize
from tests.compare import as_dict
from tests.llm.corpus import make_documents, prose, with_conflicting_columns


def test_pipeline_applies_every_stage(spark, sample_tables):
    docs = input_docs = read_corpus_table(spark, sample_tables, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_tables), name)
        assert docs.dtypes == input_docs.dtypes
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.6 * counts[0]

    texts = as_dict(docs.filter("n_chars = length(text)"), "doc_id", "text")
    assert len(set(texts.values())) == counts[-1]
    assert not any(map(find_identifiers, texts.values()))
    assert find_leaks(
        docs, read_corpus_table(spark, sample_tables, "benchmark")
    ).isEmpty()

    pieces = corpus_pipeline.run(spark, sample_tables).collect()
    for piece in pieces:
        assert (
            piece.text.split()
            == texts[piece.doc_id].split()[piece.start :][: piece.words]
        )
    total_words = sum(len(text.split()) for text in texts.values())
    assert sum(piece.words for piece in pieces) == pytest.approx(total_words, abs=10)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_edge_case_rows_and_empty_tables(spark, sample_tables, name, stage):
    rows = [
        (None, None, None),
        (1, "", None),
        (2, prose(1)),
        (2, prose(1)),
        (3, prose(2, 5000)),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    result_df = stage(spark, docs, sample_tables)
    id_counts = Counter(row.doc_id for row in result_df.collect())
    if name == "mixing":
        assert set(id_counts) == {2, 3}
    else:
        assert result_df.dtypes == docs.dtypes
        assert id_counts <= Counter(doc_id for doc_id, *_ in rows)
    assert stage(spark, docs.limit(0), sample_tables).isEmpty()
