"""Word shingling, MinHash signatures, and clustering by exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    lengths_to_offsets,
    run_offsets,
    union_components,
)
from rowtide.llm.words import tokenize_on_whitespace

#: Number of 16-bit MinHash values in a signature.
SIGNATURE_SIZE = 128

_PERMUTATIONS = mix64(np.arange(SIGNATURE_SIZE), seed=5).astype(np.uint32) | np.uint32(
    1
)
_MATRIX_CELLS = 2 << 20
_STRIPE_ROWS = 512


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text shorter than ``width`` words forms a single shingle. A text with no words has none.
    """
    words = tokenize_on_whitespace(texts)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    # Zero-pad each text so that short texts still form a full-width shingle.
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
    starts = words.offsets[:-1] + np.arange(len(texts)) * (width - 1)
    shingles = np.zeros(max(0, len(padded) - width + 1), np.uint64)
    for offset in range(width):
        shingles *= GOLDEN_GAMMA
        shingles += padded[offset : offset + len(shingles)]
    shingles = mix64(shingles)
    return [
        distinct(shingles[start:end])
        for start, end in zip(starts, starts + shingle_counts)
    ]


def compute_minhash_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one signature per set. The share of matching columns estimates Jaccard similarity."""
    sizes = np.array(list(map(len, sets)))
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    values = np.concatenate(sets).astype(np.uint32)
    signatures = np.zeros((len(sets), SIGNATURE_SIZE), "<u2")
    min_hashes = [
        np.minimum.reduceat(values * factor, starts) for factor in _PERMUTATIONS
    ]
    signatures[sizes > 0] = np.stack(min_hashes, axis=1).astype("<u2")
    return signatures


def find_component_roots(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return the lowest set index in each set's connected component.

    Two sets share an edge if their Jaccard similarity is at least ``threshold``. Intersection sizes
    come from multiplying the incidence matrix of shared elements by its transpose. The matrix is
    built in column blocks, so memory is bounded by the square of the number of sets.
    """
    num_sets = len(sets)
    sizes = np.array(list(map(len, sets)))
    rows, columns = _build_inverted_index(sets, sizes)
    block_width = max(1, _MATRIX_CELLS // num_sets)
    stripes = [
        slice(first_row, first_row + _STRIPE_ROWS)
        for first_row in range(0, num_sets, _STRIPE_ROWS)
    ]
    intersections = [
        np.zeros((len(sizes[stripe]), num_sets - stripe.start), np.int32)
        for stripe in stripes
    ]
    for start, end in pairwise(run_offsets(columns // block_width)):
        incidence = np.zeros((num_sets, columns[end - 1] % block_width + 1), np.float32)
        incidence[rows[start:end], columns[start:end] % block_width] = 1
        for stripe, intersection in zip(stripes, intersections):
            intersection += (incidence[stripe] @ incidence[stripe.start :].T).astype(
                np.int32
            )

    roots = np.arange(num_sets)
    for stripe, intersection in zip(stripes, intersections):
        union = sizes[stripe, None] + sizes[stripe.start :] - intersection
        src, dst = np.nonzero(
            intersection * np.int64(threshold.denominator)
            >= union * threshold.numerator
        )
        roots = union_components(roots, src + stripe.start, dst + stripe.start)
    return roots


def _build_inverted_index(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return set indices and dense element ids for elements in multiple sets, sorted by element."""
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[
        np.argsort(elements)
    ]
    elements.sort()
    is_duplicate = np.append(False, elements[1:] == elements[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    return (
        set_indices[is_shared],
        np.cumsum(~is_duplicate[is_shared], dtype=np.int32) - 1,
    )
