"""Compression-based text quality scoring.

One zstandard dictionary is trained on good text and one on bad. Each text is compressed with both,
and the difference in compressed size per input byte indicates which class it resembles. Logistic
calibration converts that difference to a probability. It also accounts for text length and overall
compression ratio, since very short or very repetitive texts gain little from either dictionary.

Texts are compressed in small chunks. On a long input, the compressor would match against the text
itself and stop relying on the dictionary.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    count,
    count_if,
    lit,
    xxhash64,
)

from runclock.llm.batches import iter_utf8, map_rows
from runclock.sources.scratch import materialize

CHUNK_BYTES = 512
DICTIONARY_BYTES = 112_640
QUALITY_THRESHOLD = 0.3

_COMPRESSION_LEVEL = 3
_NUM_FEATURES = 3
# Added to the text length so that a few bytes of noise cannot dominate a very short text's score.
_SMOOTHING_BYTES = 256
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries for good and bad text; either may be empty."""

    good: bytes
    bad: bytes

    def features(self, texts: Iterable[bytes]) -> np.ndarray:
        """Compute each text's normalised size difference, compression ratio and log length."""
        compressors = [_build_compressor(self.good), _build_compressor(self.bad)]
        rows = []
        for text in texts:
            chunks = list(_split_into_chunks(text))
            good_size, bad_size = (
                sum(len(compressor.compress(chunk)) for chunk in chunks)
                for compressor in compressors
            )
            smoothed_length = len(text) + _SMOOTHING_BYTES
            ratio = (good_size + _SMOOTHING_BYTES / 2) / smoothed_length
            rows.append(
                ((bad_size - good_size) / smoothed_length, ratio, np.log1p(len(text)))
            )
        return np.array(rows).reshape(-1, _NUM_FEATURES)


@dataclass(frozen=True)
class QualityModel:
    """A pair of compression dictionaries and their logistic calibration parameters."""

    dictionaries: CompressionDictionaries
    intercept: float
    coefficients: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, without truncation. Null scores as empty."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            features = self.dictionaries.features(iter_utf8(texts))
            return pa.array(
                _sigmoid(self.intercept + (features * self.coefficients).sum(axis=1))
            )

        return quality_score(text)

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Keep rows whose ``text`` scores at least ``threshold``, preserving duplicates and columns."""
        return docs.filter(self.score("text") >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_chunks: int = 16_000,
) -> QualityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality: 1 is good, 0 bad).

    Up to ``max_examples`` labelled documents are sampled by hash. Half are used to train the
    dictionaries, each on at most ``max_chunks`` chunks, and the rest for calibration. Duplicate
    texts always fall in the same split.

    Rows with a null id or label are ignored, as are other columns. Rows are deduplicated, and
    conflicting labels resolve to the lowest. If the calibration split lacks either class, every
    text gets the same score: the smoothed fraction of good examples, or 0.5 for empty input.
    """
    examples = materialize(
        _sample_training_examples(docs, labels, max_examples), "examples"
    )
    dictionary_examples = examples.filter("builds")
    dictionaries = CompressionDictionaries(
        good=_train_dictionary(dictionary_examples.filter("good"), max_chunks),
        bad=_train_dictionary(dictionary_examples.filter("NOT good"), max_chunks),
    )

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(dictionaries.features(iter_utf8(texts))), pa.list_(pa.float64())
        )

    calibration_rows = sorted(
        examples.filter("NOT builds").select(extract_features("text"), "good").collect()
    )
    if len({label for _, label in calibration_rows}) < 2:
        good_count, total_count = examples.agg(count_if("good"), count("*")).first()
        odds = (good_count + 1) / (total_count - good_count + 1)
        return QualityModel(dictionaries, float(np.log(odds)), (0.0,) * _NUM_FEATURES)
    feature_matrix, targets = (
        np.array(column, dtype=float) for column in zip(*calibration_rows, strict=True)
    )
    return QualityModel(
        dictionaries, *_fit_logistic_regression(feature_matrix, targets)
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample labelled documents, broadcasting their ids first so only sampled text is shuffled."""
    sampled_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    text = coalesce(F.min("text"), lit("")).cast("binary")
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "good")
        .agg(text.alias("text"))
        .select("text", "good", (xxhash64("text") < 0).alias("builds"))
    )


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    )


def _train_dictionary(examples: DataFrame, max_chunks: int) -> bytes:
    def chunk_and_hash(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (zlib.crc32(chunk), chunk)
            for (text,) in rows
            for chunk in _split_into_chunks(text)
        )

    chunks = map_rows(
        examples.select("text"), chunk_and_hash, "draw bigint, piece binary"
    )
    # Materialize first: a direct collect would send the driver a full sample from every partition.
    sampled_chunks = materialize(
        chunks.distinct().orderBy("draw", "piece").limit(max_chunks), "pieces"
    )
    samples = [bytes(chunk) for _, chunk in sorted(sampled_chunks.collect())]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on, so use all of it as a raw-content dictionary.
        return b"".join(samples)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
        write_content_size=False,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit ridge logistic regression by Newton's method; return the intercept and coefficients."""
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-9
    design = np.column_stack([np.ones(len(labels)), (features - mean) / std])
    weights = np.zeros(design.shape[1])
    penalty = _RIDGE_PENALTY * np.eye(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(design @ weights)
        hessian = (design.T * predicted * (1 - predicted)) @ design + penalty
        weights += np.linalg.solve(
            hessian, design.T @ (labels - predicted) - _RIDGE_PENALTY * weights
        )
    coefficients = weights[1:] / std
    return float(weights[0] - coefficients @ mean), tuple(coefficients.tolist())
