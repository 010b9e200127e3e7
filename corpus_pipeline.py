"""Five-stage pipeline that builds a mixed training corpus from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input columns. Every stage accepts an empty DataFrame
and either passes through or ignores extra columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from runclock.llm.decontamination import drop_contaminated
from runclock.llm.queries import (
    read_corpus_table,
    train_quality_model,
    build_standard_mix,
)
from runclock.llm.sanitisation import sanitise
from runclock.llm.simhash import drop_near_duplicates
from runclock.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labelled documents in ``sf_dir``.

    The model uses only the text, treating null as empty, so duplicate rows get the same result.
    """
    return train_quality_model(spark, sf_dir).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last).

    Exact duplicates share a group. All null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a benchmark item, regardless of id. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` if present. Preserves all rows and null texts."""
    masked_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mixed corpus: each document chunk's text, shard, slot and position.

    A null source is treated as a separate source. Duplicate rows are all included in the mix,
    and texts with no words produce no output.
    """
    return build_standard_mix(docs).pieces(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
