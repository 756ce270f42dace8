"""Latent semantic analysis of a corpus's passages using a distributed randomised SVD.

Each passage is a row of TF-IDF weights. Words are hashed to terms, each with its own document
frequency, and signed feature hashing maps the terms to a fixed number of columns. The model size
is therefore independent of the corpus, and each task returns only fixed-size partial sums.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorebook.llm.batches import (
    Batches,
    lengths_to_offsets,
    run_offsets,
    sum_over_partitions,
    split_text_batches,
    sanitize_text,
)
from scorebook.llm.hashing import WordHasher

PASSAGE_WORDS = 16
TERM_BITS = 20
COLUMNS = 2**12
OVERSAMPLING = 8
PROJECTION_BATCH_SIZE = 1024

# Zero-weight term used to pad the last passage of a text.
PADDING_TERM = 2**TERM_BITS


class LatentSpace(NamedTuple):
    """Each term's signed IDF, and the right singular vectors and values of the passage matrix."""

    weights: np.ndarray
    vectors: np.ndarray
    singular_values: np.ndarray


def fit_latent_space(
    documents: DataFrame,
    dimensions: int = 128,
    *,
    power_iterations: int = 0,
    seed: int = 0
) -> LatentSpace:
    """Fit on all passages of every ``text``, with one pass for the IDF and one for the sketch.

    The sketch is ``A.T @ A @ test_matrix``, where A holds the L2-normalised passages and the test
    matrix is random. The factors are computed from the sketch alone (Halko, Martinsson and Tropp,
    2011, section 5.4). Each power iteration improves accuracy at the cost of another pass. A
    low-rank corpus yields fewer dimensions, and an empty corpus yields none.
    """

    def count_document_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros(PADDING_TERM + 1)
        for terms in _iter_sorted_passages(batches):
            np.add.at(
                counts,
                terms[(_count_prior_occurrences(terms) == 0) & (terms != PADDING_TERM)],
                1.0,
            )
            counts[PADDING_TERM] += len(terms)
        return counts

    texts = documents.select(sanitize_text())
    counts = sum_over_partitions(texts, count_document_frequencies, (PADDING_TERM + 1,))
    rng = np.random.default_rng(seed)
    idf = np.log((counts[PADDING_TERM] + 2) / (counts + 1))
    weights = (idf * rng.choice([-1, 1], len(idf))).astype(np.float32)
    weights[PADDING_TERM] = 0

    sketch = rng.standard_normal((COLUMNS, dimensions + OVERSAMPLING))
    for _ in range(power_iterations + 1):
        test_matrix = np.linalg.qr(sketch).Q.astype(np.float32)
        sketch = _multiply_by_gram_matrix(texts, weights, test_matrix)
    core = test_matrix.T @ sketch
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    factor = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return LatentSpace(weights, vectors[:, :dimensions], singular_values[:dimensions])


def hash_words(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive word hashes and each text's offset into them."""
    return hasher([text.casefold() for text in texts.to_pylist()])


def split_into_passages(
    word_hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms in padded rows of ``PASSAGE_WORDS``, and each text's row offset."""
    lengths = np.diff(offsets)
    row_offsets = lengths_to_offsets(-(-lengths // PASSAGE_WORDS))
    terms = np.full(row_offsets[-1] * PASSAGE_WORDS, PADDING_TERM, dtype=np.int32)
    shifts = np.repeat((row_offsets * PASSAGE_WORDS - offsets)[:-1], lengths)
    terms[np.arange(len(word_hashes)) + shifts] = word_hashes >> 64 - TERM_BITS
    return terms.reshape(-1, PASSAGE_WORDS), row_offsets


def project(terms: np.ndarray, weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply sparse rows, given as their ``terms`` and those terms' ``weights``, by a matrix."""
    product = np.empty((len(terms), 1, matrix.shape[1]), dtype=np.float32)
    columns = terms & COLUMNS - 1
    rows_per_batch = PROJECTION_BATCH_SIZE // terms.shape[1]
    for start in range(0, len(terms), rows_per_batch):
        rows = slice(start, start + rows_per_batch)
        np.matmul(
            weights[rows, None], matrix.take(columns[rows], axis=0), out=product[rows]
        )
    return product[:, 0]


def _multiply_by_gram_matrix(
    texts: DataFrame, weights: np.ndarray, test_matrix: np.ndarray
) -> np.ndarray:
    broadcast_arrays = texts.sparkSession.sparkContext.broadcast(
        (weights, np.ascontiguousarray(test_matrix))
    )

    def multiply_partition(batches: Batches) -> np.ndarray:
        weights, test_matrix = broadcast_arrays.value
        total = np.zeros(test_matrix.shape)
        for terms in _iter_sorted_passages(batches):
            values = weights.take(terms)
            # The k-th repeat of a term adds 2k + 1 times its squared weight to the squared norm.
            values /= np.sqrt(
                (values**2 * (2 * _count_prior_occurrences(terms) + 1)).sum(
                    axis=1, keepdims=True
                )
            )
            total += _project_transpose(
                terms, values, project(terms, values, test_matrix)
            )
        return total

    return sum_over_partitions(texts, multiply_partition, test_matrix.shape)


def _project_transpose(
    terms: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the transpose of the sparse rows by a matrix."""
    columns = (terms & COLUMNS - 1).astype(np.uint16).ravel()
    order = np.argsort(columns, kind="stable")
    columns = columns[order]
    rows = order // terms.shape[1]
    weights = weights.ravel()[order]
    product = np.zeros((COLUMNS, matrix.shape[1]), dtype=np.float32)
    for start, end in pairwise(run_offsets(columns).tolist()):
        product[columns[start]] = weights[start:end].dot(
            matrix.take(rows[start:end], axis=0)
        )
    return product


def _iter_sorted_passages(batches: Batches) -> Iterator[np.ndarray]:
    hasher = WordHasher.alphanumeric()
    for chunk in split_text_batches(batches, 2**21):
        # Matrix products are faster on large chunks, but hash in smaller ones to limit memory use.
        hashed_chunks = (
            hash_words(subchunk["text"], hasher)
            for subchunk in split_text_batches([chunk], 2**17)
        )
        yield np.sort(
            np.vstack([split_into_passages(*hashed)[0] for hashed in hashed_chunks])
        )


def _count_prior_occurrences(terms: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each term in its row. Rows must be sorted."""
    counts = np.zeros(terms.shape, dtype=np.int8)
    for i in range(1, terms.shape[1]):
        counts[:, i] = (counts[:, i - 1] + 1) * (terms[:, i] == terms[:, i - 1])
    return counts
