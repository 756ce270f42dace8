"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams, of all
lengths up to a limit, that two texts share, normalised so that self-similarity is 1. A small set of
landmark texts approximates the training set (the Nystroem method), and a one-vs-rest regression is
fitted for each language.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.batches import (
    Batches,
    sum_over_partitions,
    split_text_batches,
    sanitize_text,
)
from scorebook.llm.hashing import GOLDEN_RATIO, all_characters, to_code_points
from scorebook.storage import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

SLOT_BITS = 18
TEXT_BATCH_SIZE = 64
BLOCK_COLUMNS = 2**14

# Regression targets are 0 and 1; this scale maps a margin of 1 to a softmax probability near 1.
SOFTMAX_SCALE = 10.0


class LanguageModel(NamedTuple):
    """Fitted regressions, with the landmark coefficients converted to per-n-gram weights."""

    languages: list[str]
    longest_ngram: int
    slots: np.ndarray
    weights: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    *,
    rows_per_language: int = 5000,
    landmarks: int = 256,
    longest_ngram: int = 4,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of about ``rows_per_language`` rows per language.

    Rows are sampled by a hash of the text and deduplicated. ``landmarks`` sampled texts, roughly
    balanced across languages, form the kernel basis; use a few dozen per language. Rows with no
    language or no letters are ignored. If no rows remain, the model has no languages.
    """

    def pack_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        featurizer = NgramFeaturizer(longest_ngram)
        for chunk in split_text_batches(batches, rows=TEXT_BATCH_SIZE):
            packed = np.packbits(featurizer.presence(chunk["text"]), axis=1)
            yield pa.record_batch({"bits": [row.tobytes() for row in packed]})

    with scratch_scope():
        sample = materialize(_sample_by_language(labelled, rows_per_language))
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                [], longest_ngram, np.empty(0, np.intp), np.empty((0, 0))
            )
        landmark_features = (
            sample.orderBy("turn", "text")
            .limit(landmarks)
            .mapInArrow(pack_features, "bits binary")
        )
        bits = np.array(
            [np.frombuffer(row.bits, np.uint8) for row in landmark_features.collect()]
        )
        broadcast_bits = labelled.sparkSession.sparkContext.broadcast(bits)
        shape = (len(bits), len(bits) + len(languages))

        def accumulate_normal_equations(batches: Batches) -> np.ndarray:
            featurizer = NgramFeaturizer(longest_ngram)
            basis = LandmarkMatrix(broadcast_bits.value)
            sums = np.zeros(shape)
            for chunk in split_text_batches(batches, rows=TEXT_BATCH_SIZE):
                kernel = basis.kernel(featurizer.presence(chunk["text"]))
                targets = np.equal.outer(chunk["lang"].to_pylist(), languages)
                sums += kernel.T @ np.hstack([kernel, targets])
            return sums

        gram, moments = np.hsplit(
            sum_over_partitions(sample, accumulate_normal_equations, shape), [len(bits)]
        )

    basis = LandmarkMatrix(bits)
    penalty = ridge * basis.kernel(np.unpackbits(bits, axis=1).view(bool))
    coefficients = np.linalg.lstsq(gram + penalty, moments, rcond=1e-12)[0]
    return LanguageModel(
        languages, longest_ngram, basis.slots, basis.fold(coefficients)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each full text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the language's softmax probability over the regression outputs, from 0 to 1. Null
    texts and texts without letters get ``und`` with score 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Rows are scored independently, so
    duplicates are preserved.
    """
    prediction = _build_prediction_column(documents.sparkSession, model).alias(
        "prediction"
    )
    return documents.select("doc_id", prediction).select("doc_id", "prediction.*")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop documents whose predicted language is ``und`` or scores below ``min_score``."""
    prediction = _build_prediction_column(documents.sparkSession, model)
    return documents.filter(
        (prediction["score"] > 0) & (prediction["score"] >= min_score)
    )


class NgramFeaturizer:
    """Hash character n-grams after lower-casing and collapsing runs of non-letters to a space."""

    def __init__(self, longest_ngram: int) -> None:
        self._longest = longest_ngram
        self._is_letter = np.strings.isalpha(all_characters())

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean n-gram presence vector per text, all false if it has no letters."""
        features = np.zeros((len(texts), 2**SLOT_BITS), dtype=bool)
        for row, text in zip(features, texts.to_pylist()):
            code_points, _ = to_code_points(["", text.lower()])
            is_letter = self._is_letter.take(code_points)
            if is_letter.any():
                keep_mask = is_letter | np.concatenate([[True], is_letter[:-1]])
                code_points = np.maximum(code_points * is_letter, ord(" "))[
                    keep_mask
                ].astype(np.uint64)
                hashes = np.zeros(len(code_points) + 1, dtype=np.uint64)
                for offset in range(self._longest):
                    hashes = (hashes[:-1] ^ code_points[offset:]) * np.uint64(
                        GOLDEN_RATIO
                    )
                    row[(hashes >> 64 - SLOT_BITS).view(np.int64)] = True
        return features


class LandmarkMatrix:
    """Presence matrix of the landmark texts, restricted to n-grams found in at least one."""

    def __init__(self, bits: np.ndarray) -> None:
        self.slots = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bits)))
        self._holds = np.array([np.unpackbits(row).take(self.slots) for row in bits])
        self._norms = _norms(self._holds)

    def kernel(self, features: np.ndarray) -> np.ndarray:
        """Compute the kernel between each text and each landmark."""
        overlap_counts = _blockwise_matmul(features, self.slots, self._holds.T)
        return overlap_counts / np.outer(_norms(features), self._norms)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark ``coefficients`` to per-n-gram weights that give the same scores."""
        scaled = (coefficients / self._norms[:, None]).astype(np.float32)
        split_indices = range(BLOCK_COLUMNS, len(self.slots), BLOCK_COLUMNS)
        return np.vstack(
            [block.T @ scaled for block in np.hsplit(self._holds, split_indices)]
        )


def _sample_by_language(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample distinct texts per language; ``turn`` is the approximate hash rank within it."""
    labelled = labelled.select(F.col("lang").cast("string"), sanitize_text()).dropna()
    text_counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    text_counts = materialize(text_counts)
    if text_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    approx_rank = (
        F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53 * F.col("texts")
    )
    ranked = labelled.join(F.broadcast(text_counts), "lang").select(
        "lang", "text", approx_rank.alias("turn")
    )
    is_sampled = (F.col("turn") < rows_per_language) & F.col("text").rlike(r"\p{L}")
    return ranked.filter(is_sampled).distinct()


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageModel(*broadcast_model.value)
        featurizer = NgramFeaturizer(model.longest_ngram)
        batches = (pa.record_batch({"text": texts}) for texts in columns)
        for chunk in split_text_batches(batches, rows=TEXT_BATCH_SIZE):
            predictions = _classify_languages(featurizer.presence(chunk["text"]), model)
            yield pa.StructArray.from_arrays(predictions, ["lang_pred", "score"])

    return predict_language(sanitize_text())


def _classify_languages(
    features: np.ndarray, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    if not model.languages:
        return np.full(len(features), UNDETERMINED), np.zeros(len(features))
    outputs = (
        _blockwise_matmul(features, model.slots, model.weights)
        / _norms(features)[:, None]
    )
    confidence = 1 / np.exp(
        SOFTMAX_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
    ).sum(axis=1)
    has_letter = features.any(axis=1)
    predicted_languages = np.take(model.languages, outputs.argmax(axis=1))
    return (
        np.where(has_letter, predicted_languages, UNDETERMINED),
        confidence * has_letter,
    )


def _blockwise_matmul(
    features: np.ndarray, slots: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Compute ``features[:, slots] @ matrix``, casting one block of columns to float at a time."""
    total = np.zeros((len(features), matrix.shape[1]))
    for start in range(0, len(slots), BLOCK_COLUMNS):
        block = slice(start, start + BLOCK_COLUMNS)
        block_features = features.take(slots[block], axis=1).astype(np.float32)
        total += block_features @ matrix[block].astype(np.float32, copy=False)
    return total


def _norms(features: np.ndarray) -> np.ndarray:
    return np.sqrt([max(np.count_nonzero(row), 1) for row in features])
