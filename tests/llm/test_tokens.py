import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers

from runclock.llm import queries
from runclock.llm.batches import slice_by_size
from runclock.llm.tokens import TOKENIZER_DIR_ENV_VAR, token_count
from tests.compare import as_dict
from tests.llm.corpus import make_documents, prose, with_conflicting_columns

pytestmark = pytest.mark.skipif(
    TOKENIZER_DIR_ENV_VAR not in os.environ, reason="needs vocabularies"
)

EDGE_CASE_FRAGMENTS = [
    *"    \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000▁'ab1.é漢😀\u0301",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def _whole_text_counter(vocabulary):
    path = str(Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / vocabulary)
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_and_batching_preserve_token_counts(spark, vocabulary):
    rng = random.Random(1)
    texts = [None, "", " ", prose(1, 3000), "x" * 20_000, "same", "same", None]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 30)))
        for _ in range(4000)
    ]
    count_col = token_count("text", vocabulary, batch_bytes=5000, encode_bytes=700)
    counts_df = with_conflicting_columns(
        make_documents(spark, enumerate(texts))
    ).withColumn("n", count_col)
    expected = map(_whole_text_counter(vocabulary), texts)
    assert as_dict(counts_df, "doc_id", "n") == dict(enumerate(expected))


def test_text_is_not_split_when_vocabulary_has_multiword_tokens(spark, tmp_path):
    vocab = {"x": 0, " ": 1, "y": 2, "x ": 3, "x y": 4}
    model = {"type": "BPE", "vocab": vocab, "merges": [["x", " "], ["x ", "y"]]}
    path = tmp_path / "phrases.json"
    path.write_text(json.dumps({"model": model}))
    assert (
        make_documents(spark, [(1, "x yx y")])
        .select(token_count("text", path))
        .first()[0]
        == 2
    )


def test_sample_documents_match_reference(spark, sample_tables):
    count_tokens = _whole_text_counter(queries.VOCABULARY_FILE)
    texts = as_dict(
        queries.read_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    sizes = [
        (doc_id, len(text.encode()), count_tokens(text))
        for doc_id, text in texts.items()
    ]
    expected = {(*row, row[2] > 512) for row in sizes}
    assert (
        set(map(tuple, queries.token_counts(spark, sample_tables).collect()))
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    counts_df = make_documents(spark, rows).select(
        token_count("text", queries.VOCABULARY_FILE)
    )
    assert counts_df.collect() == [(0,)] * len(rows)


def test_batches_are_balanced_by_size():
    slices = slice_by_size(np.array([3, 3, 4, 25, 0, 9, 2]), 10)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
