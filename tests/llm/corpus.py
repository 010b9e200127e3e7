"""Helpers for generating small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runclock.sources.tables import create_literal_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "document fingerprint size score place result risky text_hash spans cuts origin weight layout "
    "count id vector _hash _lane"
).split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiouü"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def make_sentence(seed: int, num_words: int = 10) -> str:
    return " ".join(words(seed, num_words)).capitalize() + "."


def prose(seed: int, num_sentences: int = 12) -> str:
    return " ".join(make_sentence(seed * 100_000 + i) for i in range(num_sentences))


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_literal_table(spark, full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
