"""Information-theoretic sanitisation of personal data, based on Sánchez and Batet (2016).

Masking an identifier is not enough if it can be inferred from context. Entity c has information
content IC(c) = -log p(c) bits, of which term t reveals PMI(c; t) = log p(c | t) / p(c). The ratio
PMI / IC is the term's *disclosure*: 1 if it only occurs with the entity, 0 if they are independent.
All probabilities are relative document frequencies over the whole corpus, so a term and an entity
co-occur whenever a document contains both, regardless of distance.

Every mention of a protected entity is masked. Each term that exceeds the disclosure threshold for
an entity in the same document is replaced by its most specific safe generalisation, or redacted
if there is none. Documents with no mentions are unchanged, and their text is never shuffled.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from runclock.functions.expressions import named
from runclock.llm.batches import decoded, iter_utf8, map_rows
from runclock.llm.frames import unique_column_name
from runclock.llm.identifiers import (
    Span,
    normalize_entity,
    find_adjacent_identifiers,
    find_identifiers,
    replace_spans,
)
from runclock.operators.skew import join_skewed_groups
from runclock.sources.scratch import materialize

REDACTION_PLACEHOLDER = "[REMOVED]"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"

_TERM = re.compile(r"\w+")
_MAX_GENERALISED_DIGITS = 10
_MAX_BUFFERED_TERMS = 400_000
# Relaxes the frequency bound so that rounding error cannot exclude a term exactly on it.
_ROUNDING_MARGIN = 1 + 1e-9


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected terms and disclosure thresholds. All terms are single lowercase words.

    Attributes:
        protected_terms: words to protect in addition to direct identifiers, such as diagnoses.
        broader: maps each term to its parent in the generalisation hierarchy. Numbers need no
            entry: trailing digits are masked one at a time, as in 94107, 9410x, 941xx.
        max_disclosure: maximum fraction of an entity's information content a term may reveal.
        min_support: minimum number of documents in which a term and an entity must co-occur for
            the pair to be scored.
    """

    protected_terms: frozenset[str] = frozenset()
    broader: Mapping[str, str] = field(default_factory=dict)
    max_disclosure: float = 0.9
    min_support: int = 2

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of protected entities in ``text``, with direct identifiers first."""
        spans = find_identifiers(text)
        spans += find_adjacent_identifiers(text, spans)
        if self.protected_terms:
            spans += [
                Span("protected", *word.span(), "[PROTECTED]")
                for word in _find_words_outside_spans(text, spans)
                if word[0].lower() in self.protected_terms
            ]
        return spans

    def generalisations(self, term: str) -> list[str]:
        """Return the generalisations of ``term``, from most to least specific."""
        if (
            term not in self.broader
            and term.isdigit()
            and len(term) <= _MAX_GENERALISED_DIGITS
        ):
            return [
                term[:-num_masked] + "x" * num_masked
                for num_masked in range(1, len(term))
            ]
        chain = [term]
        while (parent := self.broader.get(chain[-1])) and parent not in chain:
            chain.append(parent)
        return chain[1:]

    def terms(self, words: Iterable[str]) -> set[str]:
        """Return the distinct lowercased ``words`` and all their generalisations."""
        terms = set(map(str.lower, words))
        generalisable = [*filter(str.isdigit, terms), *(self.broader.keys() & terms)]
        return (
            terms.union(*map(self.generalisations, generalisable))
            if generalisable
            else terms
        )

    def entities(self, text: str) -> set[str]:
        """Return the distinct entities mentioned in ``text``."""
        return {normalize_entity(text, span) for span in self.mentions(text)}

    def spans(self, text: str, disclosing_terms: Collection[str]) -> list[Span]:
        """Return the spans to replace in ``text``: entity mentions, then ``disclosing_terms``."""
        spans = self.mentions(text)
        for word in _find_words_outside_spans(text, spans) if disclosing_terms else ():
            if (term := word[0].lower()) in disclosing_terms:
                safe_terms = (
                    ancestor
                    for ancestor in self.generalisations(term)
                    if ancestor not in disclosing_terms
                )
                spans.append(
                    Span("term", *word.span(), next(safe_terms, REDACTION_PLACEHOLDER))
                )
        return spans


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    spans_column: str | None = None,
) -> DataFrame:
    """Sanitise the ``text`` column of ``docs``, preserving all rows and other columns.

    ``spans_column`` adds or replaces a column listing each change: its kind, start and end (code
    point offsets into the original text), and replacement.

    Null and empty texts are unchanged and have no spans. No id column is required. Duplicate rows
    count as separate documents and get the same result. Empty input returns no rows.
    """
    hash_col, terms_col, result_col = (
        unique_column_name(docs, name) for name in ("text_hash", "risky", "result")
    )
    terms_by_text = materialize(_find_disclosing_terms(docs, policy), "risky").toDF(
        hash_col, terms_col
    )
    result_type = DataType.fromDDL(f"struct<text: string, spans: {SPANS_TYPE}>")
    arrow_type = to_arrow_type(result_type)

    @arrow_udf("boolean")
    def mentions_entity(texts: pa.Array) -> pa.Array:
        has_mentions = [
            bool(policy.mentions(decoded(text))) for text in iter_utf8(texts)
        ]
        return pa.array(has_mentions, pa.bool_())

    @arrow_udf(result_type)
    def sanitise_texts(texts: pa.Array, disclosing_terms: pa.Array) -> pa.Array:
        results = []
        for text, text_terms in zip(
            map(decoded, iter_utf8(texts)), disclosing_terms, strict=True
        ):
            spans = policy.spans(text, set(text_terms.as_py() or ()))
            results.append((replace_spans(text, spans), spans))
        return pa.array(results, arrow_type)

    # A broadcast join would put both UDFs in one stage, with two Python workers per task.
    sensitive_docs = (
        docs.where(mentions_entity("text"))
        .join(terms_by_text.hint("merge"), xxhash64("text") == col(hash_col), "left")
        .withColumn(result_col, sanitise_texts("text", terms_col))
        .drop(hash_col, terms_col)
    )
    unchanged_result = struct(col("text"), array().cast(SPANS_TYPE).alias("spans"))
    clean_docs = docs.where(~mentions_entity("text")).withColumn(
        result_col, unchanged_result
    )
    column_updates = {"text": col(result_col)["text"]}
    if spans_column:
        column_updates[spans_column] = col(result_col)["spans"]
    sanitised = clean_docs.union(sensitive_docs).withColumns(column_updates)
    return sanitised if spans_column == result_col else sanitised.drop(result_col)


def compute_disclosure_scores(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Score entity-term pairs, returning entity, term, support (document count) and disclosure.

    Includes every pair that meets ``min_support``, regardless of its score. The result contains
    unmasked entities and is as sensitive as the corpus itself.
    """
    texts = _find_texts_with_entities(docs, policy)
    mentions = join_skewed_groups(
        _explode_entities(texts), _find_frequent_entities(texts, policy), ["entity"]
    )
    text_terms = _explode_frequent_terms(
        texts.join(mentions, "text_hash", "semi"), docs, policy
    )
    return _score_entity_term_pairs(
        join_skewed_groups(text_terms, mentions, ["text_hash"]), docs.count(), policy
    )


def _find_words_outside_spans(text: str, spans: list[Span]) -> list[re.Match]:
    span_mask = bytearray(len(text))
    for span in spans:
        span_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        word for word in _TERM.finditer(text) if span_mask.find(1, *word.span()) < 0
    ]


def _find_texts_with_entities(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the entities, terms and row count of each distinct text that mentions an entity."""

    def extract_entities_and_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text_hash, encoded in rows:
            if entities := policy.entities(text := decoded(encoded)):
                yield text_hash, sorted(entities), sorted(
                    policy.terms(_TERM.findall(text))
                )

    texts = docs.select(xxhash64("text"), col("text").cast("binary"))
    extracted = map_rows(
        texts,
        extract_entities_and_terms,
        "text_hash bigint, entities array<string>, terms array<string>",
    )
    return materialize(
        extracted.groupBy(*extracted.columns).agg(*named(copies="count(*)")), "exposed"
    )


def _explode_entities(texts: DataFrame) -> DataFrame:
    return texts.select("text_hash", "copies", explode("entities").alias("entity"))


def _find_frequent_entities(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return entities that meet ``min_support``, with their document count and text set digest."""
    digest_sql = "struct(bit_xor(text_hash), sum(CAST(text_hash AS decimal(28))))"
    return (
        _explode_entities(texts)
        .groupBy("entity")
        .agg(*named(with_entity="sum(copies)", text_set=digest_sql))
        .where(col("with_entity") >= policy.min_support)
    )


def _compute_document_frequencies(
    docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Count the documents containing each term, aggregating map-side before the shuffle."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text for batch in batches for text in iter_utf8(batch[0]))
        while True:
            counts: Counter[str] = Counter()
            for text in texts:
                counts.update(policy.terms(_TERM.findall(decoded(text))))
                if len(counts) >= _MAX_BUFFERED_TERMS:
                    break
            if not counts:
                return
            yield pa.record_batch(
                {"term": list(counts), "documents": list(counts.values())}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_terms, "term string, documents bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))


def _explode_frequent_terms(
    texts: DataFrame, docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Explode ``texts`` to one row per term, keeping terms that meet ``min_support`` in ``docs``."""
    text_terms = texts.withColumn("term", explode("terms")).drop(
        "entities", "terms", "copies"
    )
    doc_frequencies = _compute_document_frequencies(docs, policy).where(
        col("with_term") >= policy.min_support
    )
    return join_skewed_groups(text_terms, doc_frequencies, ["term"])


def _find_disclosing_terms(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Find the terms in each text that disclose one of its entities.

    Two optimisations prune entity-term pairs without changing the result. First, entities that
    occur in exactly the same texts are disclosed by the same terms, so only one representative is
    scored. Second, if an entity occurs in e of n documents, a pair's support is at most e, so its
    disclosure can exceed d only if the term occurs in fewer than e^d * n^(1 - d) documents.
    """
    texts = _find_texts_with_entities(docs, policy)
    num_docs = docs.count()
    max_doc_frequency = num_docs * F.pow(
        col("with_entity") / num_docs, lit(policy.max_disclosure)
    )
    entities = (
        _find_frequent_entities(texts, policy)
        .groupBy("with_entity", "text_set")
        .agg(*named(entity="min(entity)"))
        .select(
            "entity",
            "with_entity",
            (max_doc_frequency * _ROUNDING_MARGIN).alias("ceiling"),
        )
    )
    mentions = materialize(
        join_skewed_groups(_explode_entities(texts), entities, ["entity"]), "mentions"
    )
    bounds_by_text = mentions.groupBy("text_hash").agg(*named(ceiling="max(ceiling)"))
    is_within_bound = col("with_term") <= col("ceiling")
    text_terms = _explode_frequent_terms(
        texts.join(bounds_by_text, "text_hash"), docs, policy
    )
    candidate_terms = materialize(
        text_terms.where(is_within_bound).drop("ceiling"), "suspects"
    )
    pairs = join_skewed_groups(candidate_terms, mentions, ["text_hash"]).where(
        is_within_bound
    )
    scored_pairs = _score_entity_term_pairs(pairs, num_docs, policy)
    disclosing_pairs = materialize(
        scored_pairs.where(col("disclosure") > policy.max_disclosure), "disclosing"
    )
    disclosing_terms = join_skewed_groups(
        pairs, disclosing_pairs, ["entity", "term"], "left_semi"
    )
    return disclosing_terms.groupBy("text_hash").agg(collect_set("term").alias("terms"))


def _score_entity_term_pairs(
    pairs: DataFrame, num_docs: int, policy: SanitisationPolicy
) -> DataFrame:
    """Compute support and disclosure per entity-term pair, given a row per text containing both."""
    information_content = log(num_docs / col("with_entity"))
    pmi = information_content + log(col("support") / col("with_term"))
    # An entity mentioned in every document has zero information content, so its disclosure is 0.
    disclosure = coalesce(try_divide(pmi, information_content), lit(0.0))
    return (
        pairs.groupBy("entity", "with_entity", "term", "with_term")
        .agg(*named(support="sum(copies)"))
        .where(col("support") >= policy.min_support)
        .select("entity", "term", "support", disclosure.alias("disclosure"))
    )
