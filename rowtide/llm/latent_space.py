"""Corpus-wide latent semantic analysis (LSA) using a distributed randomised SVD.

The matrix has a row per passage and a column per hashed term, with binary TF-IDF weights. It is
never materialised. Each task multiplies its rows by a thin random matrix and then by their
transpose. The singular vectors are computed from the fixed-size sum of these products (Halko,
Martinsson and Tropp, "Finding structure with randomness", 2011).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)
from rowtide.llm.tasks import Batches, Columns, map_batches, slice_batches
from rowtide.llm.words import tokenize_without_punctuation

#: Number of hash buckets for terms. Also used as the term id that pads short rows.
NUM_TERMS = 1 << 15
PASSAGE_WORDS = 64

_OVERSAMPLING = 8
_TOLERANCE = 1e-6
_SLICE_BYTES = 2 << 20
_ROWS_PER_STEP = 1024
_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class LatentSpace:
    """A truncated SVD and the ``term_vectors`` that are summed to embed a text."""

    singular_values: np.ndarray
    singular_vectors: np.ndarray
    term_vectors: np.ndarray


def fit_latent_space(
    texts: DataFrame, dimensions: int, power_iterations: int = 0
) -> LatentSpace:
    """Fit LSA on the passages of the ``text`` column in three passes, plus one per power iteration."""
    doc_freqs = _aggregate_passages(texts, _count_passages, (1, NUM_TERMS + 1))[0]
    idf = np.log1p(doc_freqs[NUM_TERMS] / np.maximum(doc_freqs, 1)) * (doc_freqs > 0)
    idf[NUM_TERMS] = 0

    product = np.random.default_rng(0).standard_normal(
        (NUM_TERMS + 1, dimensions + _OVERSAMPLING)
    )
    for iteration in range(power_iterations + 1):
        test_matrix = np.linalg.qr(product).Q if iteration else product
        product = idf[:, None] * _gram_product(texts, idf[:, None] * test_matrix)

    # Compute (Q' A)', where A is the TF-IDF matrix and Q an orthonormal basis of A @ test_matrix.
    eigenvalues, eigenvectors = _truncated_eigh(test_matrix.T @ product)
    projected = product @ (eigenvectors / np.sqrt(eigenvalues))
    eigenvalues, eigenvectors = _truncated_eigh(projected.T @ projected)
    singular_values = np.sqrt(eigenvalues[:dimensions])
    singular_vectors = projected @ eigenvectors[:, :dimensions] / singular_values

    # Truncation shrinks rare terms to near zero, although they are the most discriminative. Keep
    # only each term's direction, which is close to those of co-occurring terms, and scale by IDF.
    term_vectors = _whiten(texts, normalize_rows(singular_vectors) * idf[:, None])
    return LatentSpace(
        singular_values, singular_vectors, term_vectors.astype(np.float32)
    )


def extract_passages(texts: pa.Array) -> np.ndarray:
    """Return a row of term ids per passage, deduplicated so that repetition adds no weight."""
    words = tokenize_without_punctuation(texts)
    terms, _ = build_term_rows(words.hashes(), words.offsets, PASSAGE_WORDS)
    terms.sort(axis=1)
    np.putmask(terms[:, 1:], terms[:, 1:] == terms[:, :-1], NUM_TERMS)
    return terms


def build_term_rows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's term ids in padded rows of ``width``, and the row offset of each text."""
    lengths = np.diff(offsets)
    row_offsets = lengths_to_offsets(-(-lengths // width))
    terms = np.full(row_offsets[-1] * width, NUM_TERMS)
    terms[concat_ranges(row_offsets[:-1] * width, lengths)] = hashes & np.uint64(
        NUM_TERMS - 1
    )
    return terms.reshape(-1, width), row_offsets


def sum_term_vectors(term_vectors: np.ndarray, term_rows: np.ndarray) -> np.ndarray:
    """Look up and sum the ``term_vectors`` for each row of term ids."""
    sums = np.zeros((len(term_rows), term_vectors.shape[1]), term_vectors.dtype)
    for start in range(0, len(term_rows), _ROWS_PER_STEP):
        row_slice = slice(start, start + _ROWS_PER_STEP)
        for terms in term_rows[row_slice].T:
            sums[row_slice] += term_vectors.take(terms, axis=0)
    return sums


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def _count_passages(passages: np.ndarray, total: np.ndarray) -> None:
    """Add per-term passage counts to ``total``, using the padding slot for the overall count."""
    counts = np.bincount(passages.ravel(), minlength=NUM_TERMS + 1)
    counts[NUM_TERMS] = len(passages)
    total[0] += counts


def _gram_product(texts: DataFrame, matrix: np.ndarray) -> np.ndarray:
    """Compute ``C' C matrix``, where C is the binary passage-term matrix."""
    width = matrix.shape[1]
    padded = np.pad(matrix.astype(np.float32), [(0, 0), (0, width % 2)])
    matrix_bc = texts.sparkSession.sparkContext.broadcast(padded)

    def add_product(passages: np.ndarray, total: np.ndarray) -> None:
        # Scatter-add dominates the cost. A complex view processes two columns per pass.
        sums = (
            sum_term_vectors(matrix_bc.value, passages)
            .astype(np.float64)
            .view(np.complex128)
        )
        for column_pair, addends in zip(total.view(np.complex128), sums.T, strict=True):
            np.add.at(column_pair, passages.ravel(), np.repeat(addends, PASSAGE_WORDS))

    column_pairs = _aggregate_passages(
        texts, add_product, (padded.shape[1] // 2, 2 * (NUM_TERMS + 1))
    )
    matrix_bc.destroy()
    return np.hstack(column_pairs.reshape(-1, NUM_TERMS + 1, 2))[:, :width]


def _whiten(texts: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Whiten the embedding space so that passages in the same language do not all look similar."""
    if not vectors.size:
        return vectors
    vectors_bc = texts.sparkSession.sparkContext.broadcast(vectors.astype(np.float32))

    def add_moments(passages: np.ndarray, total: np.ndarray) -> None:
        embeddings = normalize_rows(sum_term_vectors(vectors_bc.value, passages))
        total += embeddings.T @ embeddings

    eigenvalues, eigenvectors = _truncated_eigh(
        _aggregate_passages(texts, add_moments, (vectors.shape[1],) * 2)
    )
    vectors_bc.destroy()
    return vectors @ (eigenvectors * np.sqrt(eigenvalues[0] / eigenvalues))


def _aggregate_passages(
    texts: DataFrame,
    update_fn: Callable[[np.ndarray, np.ndarray], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Aggregate passages into one matrix per partition with ``update_fn``, then sum them by row."""

    def aggregate_partition(batches: Batches) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            update_fn(extract_passages(batch["text"]), total)
        yield from _emit_nonzero_rows(total)

    def merge_partials(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            values = (
                to_byte_buffer(batch["values"])[0]
                .view(np.float32)
                .reshape(-1, shape[1])
            )
            for row, addend in zip(batch["row"].to_pylist(), values, strict=True):
                total[row] += addend
        return total

    schema = "row int, values binary"
    num_partitions = (
        _TASKS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
    )
    partials = map_batches(
        texts.select("text").coalesce(num_partitions), aggregate_partition, schema
    )
    reduced = map_batches(
        partials.repartitionById(min(shape[0], num_partitions), "row"),
        lambda batches: _emit_nonzero_rows(merge_partials(batches)),
        schema,
    )
    return merge_partials(reduced.toArrow().to_batches())


def _emit_nonzero_rows(matrix: np.ndarray) -> Iterator[Columns]:
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    yield {
        "row": nonzero_rows,
        "values": to_binary_array(matrix[nonzero_rows].astype(np.float32)),
    }


def _truncated_eigh(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above the rounding tolerance, descending, and their eigenvectors."""
    eigenvalues, eigenvectors = np.linalg.eigh((symmetric + symmetric.T) / 2)
    significant = np.flatnonzero(eigenvalues > _TOLERANCE * eigenvalues.max(initial=0))[
        ::-1
    ]
    return eigenvalues[significant], eigenvectors[:, significant]
