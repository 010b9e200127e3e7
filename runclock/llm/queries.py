"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from runclock.functions.expressions import named
from runclock.llm.decontamination import contamination_report
from runclock.llm.identifiers import IDENTIFIER_KINDS
from runclock.llm.mixing import Mixture, cyclic_weights, mix_sources
from runclock.llm.neighbours import nearest_neighbours
from runclock.llm.quality import QUALITY_THRESHOLD, QualityModel, fit_quality_model
from runclock.llm.sanitisation import sanitise
from runclock.llm.sentence_spans import remove_repeated_spans
from runclock.llm.simhash import near_duplicate_groups
from runclock.llm.style_tree import extract_main_text
from runclock.llm.tokens import token_count
from runclock.sources.tables import resolve_table_path

SOURCE_WEIGHTS = (1, 2, 3)
HOLDOUT_PREDICATE = "crc32(cast(string(doc_id) AS binary)) % 5 = 0"
VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUERY_ID_MODULUS = 20
NUM_NEIGHBOURS = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(resolve_table_path(data_dir, table_name))


def build_standard_mix(docs: DataFrame) -> Mixture:
    """Plan a mix the same size as ``docs``, assigning ``SOURCE_WEIGHTS`` round-robin."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on labelled documents that do not match ``HOLDOUT_PREDICATE``."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return build_standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, probability of being good, and predicted label."""
    score = train_quality_model(spark, data_dir).score("text")
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", *named(held_out=HOLDOUT_PREDICATE), score.alias("score"))
        .withColumn("predicted", (col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any passages that occur earlier in the corpus."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of direct identifier spans, and all spans to sanitise, per document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
        for kind in IDENTIFIER_KINDS
    }
    identifier_spans_sql = format_spans_sql(
        f"filter(spans, s -> s.kind IN {IDENTIFIER_KINDS})"
    )
    return sanitise(docs, spans_column="spans").select(
        "doc_id",
        *named(
            **count_exprs,
            base_sha256=f"sha2({identifier_spans_sql}, 256)",
            spans=format_spans_sql("spans"),
        ),
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str = VOCABULARY_FILE
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select(
            "doc_id",
            *named(n_bytes="bigint(coalesce(octet_length(text), 0))"),
            token_count("text", vocabulary).alias("n_tokens"),
        )
        .withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of embeddings whose id is a multiple of ``QUERY_ID_MODULUS``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, verbatim or edited."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )
