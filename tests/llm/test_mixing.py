import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from runclock.llm.mixing import cyclic_weights, mix_sources, permute
from runclock.sources.tables import create_literal_table
from tests.compare import as_dict, assert_same_rows, get_physical_plan
from tests.llm.corpus import make_documents, with_conflicting_columns

WEIGHTS_SCHEMA = "source string, weight double"
SOURCE_SIZES = {"a": 3000, "b": 50, "c": 450, None: 500}


def _make_indexed_word_documents():
    """Build ten-word documents in which each word has the form ``<doc_id>.<position>``."""
    sources = [
        source for source, size in SOURCE_SIZES.items() for _ in range(size // 10)
    ]
    return [
        (n, " ".join(f"{n}.{i}" for i in range(10)), src)
        for n, src in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents(spark, _make_indexed_word_documents())


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(
        docs, cyclic_weights(docs, (1, 2, 3)), block_words=7, shard_blocks=20
    )


def test_redistributes_excess_from_capped_sources_and_meets_targets(mix):
    # By weight, b and c would get 1143 and 1714 of the 4000 words, but are capped at 3x their size.
    totals = mix.usage().groupBy("source", "source_size", "target").agg(F.sum("taken"))
    assert_same_rows(
        totals.collect(),
        [
            ("a", 3000, 1250.0, 1250),
            ("b", 50, 150.0, 150),
            ("c", 450, 1350.0, 1350),
            (None, 500, 1250.0, 1250),
        ],
    )


def test_blocks_match_usage_and_repeat_words_only_across_epochs(mix, docs):
    blocks = mix.blocks(docs).collect()
    words_per_doc = Counter(
        word.split(".")[0] for block in blocks for word in block.text.split()
    )
    usage = as_dict(mix.usage().where("taken > 0"), "doc_id", "taken")
    assert {int(doc_id): count for doc_id, count in words_per_doc.items()} == usage
    for source, repeats in {"a": {1}, "b": {3}, "c": {3}, None: {2, 3}}.items():
        source_blocks = [block for block in blocks if block.source == source]
        assert (
            set(
                Counter(
                    word for block in source_blocks for word in block.text.split()
                ).values()
            )
            == repeats
        )
        assert sum(block.words != 7 for block in source_blocks) <= 3
    assert all(block.words == len(block.text.split()) for block in blocks)
    assert sorted((block.shard, block.slot) for block in blocks) == [
        divmod(i, 20) for i in range(len(blocks))
    ]


def test_shard_counts_have_multinomial_variance(mix):
    counts = mix.schedule.groupBy("shard").agg(count_if(col("origin.source") == "a"))
    share = 1250 / 4000
    variance = statistics.pvariance([count for _, count in counts.collect()])
    assert 0.4 < variance / (20 * share * (1 - share)) < 2


def test_mix_depends_on_seed_but_not_partitioning(mix, docs):
    def collect_pieces(seed):
        shuffled_docs = docs.repartition(5)
        weights = cyclic_weights(shuffled_docs, (1, 2, 3))
        new_mix = mix_sources(
            shuffled_docs, weights, block_words=7, shard_blocks=20, seed=seed
        )
        return set(new_mix.pieces(shuffled_docs).collect())

    assert collect_pieces(0) == set(mix.pieces(docs).collect()) != collect_pieces(1)


def test_plans_have_no_python_udfs_or_cartesian_products(mix, docs):
    plans = get_physical_plan(mix.usage()) + get_physical_plan(mix.blocks(docs))
    assert not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )


def test_text_is_shuffled_once(mix, docs):
    plan = get_physical_plan(mix.pieces(docs))
    post_join_plan = plan.partition("SortMergeJoin")[0]
    text_subplan = plan.rpartition("Sort [_hash")[2]
    assert "Exchange" not in post_join_plan
    assert "text#" in text_subplan and text_subplan.count("Exchange") == 1


def test_duplicate_rows_are_mixed_once_per_occurrence(spark):
    rows = [(None, "x y z", source) for source in "ab" for _ in range(500)] + [
        (1, "u v", "a")
    ]
    docs = make_documents(spark, rows)
    mix = mix_sources(docs, cyclic_weights(docs, (1,)), share=3.0, block_words=7)
    pieces = mix.pieces(docs).collect()
    word_counts = Counter(
        (piece.source, word) for piece in pieces for word in piece.text.split()
    )
    expected = {(source, word): 1500 for source in "ab" for word in "xyz"}
    assert word_counts == expected | {("a", "u"): 3, ("a", "v"): 3}
    assert len({(piece.shard, piece.slot, piece.position) for piece in pieces}) == len(
        pieces
    )


def test_permute_is_bijective_for_any_size(spark):
    indices = spark.range(1, 40).selectExpr(
        "id AS size", "explode(sequence(0, id - 1)) AS index"
    )
    permuted_df = indices.select(
        "size", "index", permute(col("index"), col("size"), lit(5))
    )
    rows = permuted_df.collect()
    assert sorted((size, target) for size, _, target in rows) == sorted(
        row[:2] for row in rows
    )
    assert sum(index == target for _, index, target in rows) < len(rows) / 10


def test_handles_edge_case_rows(spark):
    long_text = "w " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\x0b\n"),
        (None, "a\xa0b c"),
        (4, "x y"),
        (4, "x y"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (5, long_text), (6, "z", "unweighted")])
    )
    weights = create_literal_table(
        spark, [("web", 1.0), ("absent", 5.0), (None, None)], WEIGHTS_SCHEMA
    )
    mix = mix_sources(docs, weights, share=5.0)
    assert Counter(
        map(tuple, mix.usage().select("doc_id", "size", "taken").collect())
    ) == Counter(
        [(1, 0, 0), (2, 0, 0), (3, 0, 0), (None, 2, 6), (4, 2, 6), (4, 2, 6)]
        + [(5, 200_000, 600_000), (6, 1, 0)]
    )
    assert mix.pieces(docs).agg(F.sum("words")).first()[0] == 600_018


def test_handles_empty_table(spark):
    docs = make_documents(spark, [])
    mix = mix_sources(docs, cyclic_weights(docs, (1, 2)))
    assert mix.usage().isEmpty() and mix.blocks(docs).isEmpty()
