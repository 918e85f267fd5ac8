"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The features are a text's words and their stems. The model is a noisy-OR: each feature contributes
non-negative evidence, and the score is ``1 - exp(-evidence)``. Each feature has a presence weight
and a density weight, so an unambiguous insult counts regardless of document length, while a word
that also appears in non-toxic texts counts only when it is frequent.

When abuse mostly targets one group, an unconstrained model learns that the group's name is toxic.
Training therefore also swaps identity terms in the labelled sentences and penalises any change in
evidence (Garg et al., "Counterfactual fairness in text classification through robustness", 2019).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.execution import cached, union_all
from rowtide.llm.arrays import (
    LOW_BYTE_MASKS,
    distinct,
    sliding_uint64,
    mix64,
    offsets_to_segment_ids,
)
from rowtide.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from rowtide.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    prepare_workers,
    slice_batches,
)
from rowtide.llm.words import Words, tokenize_without_punctuation

_STEM_BYTES = range(4, 9)
# A feature's density saturates at one occurrence per this many words.
_DENSE_WORDS = 50
# How fast the presence and density penalties decay as a feature's likelihood ratio increases.
_PENALTY_EXPONENTS = (5, 3)
_PREFILTER_SIZE = 1 << 20
_PAIRS_PER_BATCH = 1024
_MIN_WEIGHT = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted ``features`` hashes, two ``weights`` each, and a ``base`` intercept.

    Each row is scored independently on its full text, regardless of its other columns. Null and
    empty texts get only the ``base`` evidence. Empty input produces empty output.
    """

    features: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and toxicity ``score``, from 0 to 1."""
        return documents.select("doc_id", self._score_column(documents).alias("score"))

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns."""
        return documents.filter(self._score_column(documents) < threshold)

    def scores(self, texts: pa.Array) -> np.ndarray:
        evidence = [np.zeros(0)]
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            evidence.append(
                _build_design_matrix(batch["text"], self.features).times(
                    self.weights.ravel()
                )
            )
        return -np.expm1(-self.base - np.concatenate(evidence))

    def _score_column(self, documents: DataFrame) -> Column:
        prepare_workers(documents.sparkSession)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.scores(texts))

        return toxicity("text")


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains on up to ``max_examples`` documents per class, sampled by lowest id hash.

    Examples are reweighted to match the class distribution of all labelled documents, so sampling
    does not bias the scores.

    Executors count the features and select the ``max_features`` most predictive of toxicity. Only
    the encoded feature vectors are collected to the driver, never the text.
    ``counterfactual_weight`` scales the penalty on the difference in evidence between a sentence
    and its identity-swapped variants.

    With more toxic examples, more words look predictive by chance, so the required likelihood ratio
    grows from ``min_likelihood_ratio`` with the logarithm of the toxic example count.
    ``shrinkage`` sets the L2 penalties on the presence and density weights of a feature exactly at
    that threshold. Features with stronger support are penalised far less.
    """

    max_examples: int = 5000
    max_features: int = 4096
    min_likelihood_ratio: float = 5.0
    counterfactual_weight: float = 10.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    shrinkage: tuple[float, float] = (300.0, 10.0)
    steps: int = 200

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label.

        Null ids and labels other than 0 and 1 are ignored. Duplicate ids are deduplicated by taking
        the maximum label and the maximum text. Without toxic examples, every score is near 0. Other
        columns are ignored.
        """
        doc_labels = _get_document_labels(documents, labels)
        with cached(self._examples(documents, doc_labels)) as examples:
            class_counts = dict(examples.groupBy("toxic").count().collect())
            num_toxic = class_counts.get(1, 0)
            num_clean = class_counts.get(0, 0)
            min_ratio = max(self.min_likelihood_ratio, 2 * math.log(max(1, num_toxic)))
            features, ratios = self._select_features(
                examples, num_toxic, num_clean, min_ratio
            )
            schema = (
                "toxic int, weight double, places array<long>, values array<double>"
            )
            encode = partial(
                self._encode, features, _class_weights(doc_labels, class_counts)
            )
            encoded = map_batches(examples, encode, schema)
            table = (
                encoded.groupBy(*encoded.columns)
                .count()
                .withColumn("order", F.xxhash64("*"))
            )
            table = table.toArrow().sort_by("order")

        penalties = (min_ratio / ratios[:, None]) ** _PENALTY_EXPONENTS * self.shrinkage
        fitted = self._descend(
            table.drop_null(), table.filter(table["toxic"].is_null()), penalties
        )
        weights = fitted[:-1].reshape(-1, 2)
        is_used = (weights > _MIN_WEIGHT).any(axis=1)
        return ToxicityModel(features[is_used], weights[is_used], float(fitted[-1]))

    def _examples(self, documents: DataFrame, doc_labels: DataFrame) -> DataFrame:
        texts = documents.select("doc_id", "text")
        sample = union_all(
            doc_labels.filter(F.col("toxic") == label)
            .sort(F.xxhash64("doc_id"))
            .limit(self.max_examples)
            for label in (0, 1)
        )
        grouped = texts.join(F.broadcast(sample), "doc_id").groupBy("doc_id", "toxic")
        return grouped.agg(F.max("text").alias("text")).drop("doc_id")

    def _select_features(
        self, examples: DataFrame, num_toxic: int, num_clean: int, min_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top features over twice as common in toxic texts, with likelihood ratios."""
        batch_counts = map_batches(
            examples, _count_features, "feature long, toxic long, texts long"
        )
        counts = batch_counts.groupBy("feature").agg(
            F.sum("toxic").alias("hits"),
            F.sum(F.col("texts") - F.col("toxic")).alias("misses"),
        )
        toxic_freq = F.col("hits")
        clean_freq = F.col("misses")
        alt_log_likelihood = _log_likelihood(toxic_freq, num_toxic) + _log_likelihood(
            clean_freq, num_clean
        )
        ratio = 2 * (
            alt_log_likelihood
            - _log_likelihood(toxic_freq + clean_freq, num_toxic + num_clean)
        )
        candidates = counts.filter(
            toxic_freq * num_clean > 2 * clean_freq * num_toxic
        ).withColumn("ratio", ratio)
        selected = candidates.filter(F.col("ratio") >= min_ratio)
        selected = (
            selected.sort(F.desc("ratio"), "feature").limit(self.max_features).toArrow()
        )
        features = selected["feature"].to_numpy().view(np.uint64)
        return np.sort(features), selected["ratio"].to_numpy()[np.argsort(features)]

    def _encode(
        self, features: np.ndarray, class_weights: dict[int, float], batches: Batches
    ) -> Iterator[Columns]:
        """Yield a feature row per example and an unlabelled row of feature deltas per swap."""
        swapper = IdentitySwapper(self.identity_terms)
        for batch in slice_batches(batches):
            weights = [class_weights[label] for label in batch["toxic"].to_pylist()]
            design = _build_design_matrix(batch["text"], features)
            yield {"toxic": batch["toxic"], "weight": weights} | design.as_lists()
            identity_rows = batch.filter(
                pc.match_substring_regex(batch["text"], swapper.pattern)
            )
            for label, weight in class_weights.items():
                texts = identity_rows["text"].filter(
                    pc.equal(identity_rows["toxic"], label)
                )
                pairs = chain.from_iterable(map(swapper.pairs, texts.to_pylist()))
                for chunk in batched(pairs, _PAIRS_PER_BATCH):
                    original, swapped = (
                        _build_design_matrix(pa.array(side), features)
                        for side in zip(*chunk)
                    )
                    metadata = {
                        "toxic": [None] * len(chunk),
                        "weight": [weight] * len(chunk),
                    }
                    yield metadata | original.minus(swapped).as_lists()

    def _descend(
        self, examples: pa.Table, swaps: pa.Table, penalties: np.ndarray
    ) -> np.ndarray:
        """Minimise the penalised log loss with Rprop. The last weight is the intercept."""
        labels = examples["toxic"].to_numpy()
        counts = _weighted_counts(examples)
        design, deltas = (
            _SparseMatrix.from_lists(table, penalties.size)
            for table in (examples, swaps)
        )
        swap_penalties = 2 * self.counterfactual_weight * _weighted_counts(swaps)

        weights = np.full(penalties.size + 1, 0.01)
        step_sizes = np.full_like(weights, 0.1)
        prev_signs = np.zeros_like(weights)
        for _ in range(self.steps):
            evidence = design.times(weights[:-1]) + weights[-1]
            evidence_grad = counts * np.where(
                labels == 1, np.exp(-evidence) / np.expm1(-evidence), 1
            )
            gradient = penalties.ravel() * weights[:-1] + design.transposed_times(
                evidence_grad
            )
            gradient += deltas.transposed_times(
                swap_penalties * deltas.times(weights[:-1])
            )
            # A pseudocount of one non-toxic example keeps the intercept finite.
            signs = np.sign(np.append(gradient, evidence_grad.sum() + 1))
            step_sizes = np.clip(
                step_sizes * np.where(signs * prev_signs < 0, 0.5, 1.2), 1e-4, 0.2
            )
            weights = np.maximum(weights * np.exp(-step_sizes * signs), _MIN_WEIGHT)
            prev_signs = signs
        return weights


@dataclass(frozen=True)
class _SparseMatrix:
    """A sparse matrix in COO format, sorted by row. ``places`` holds the column indices."""

    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def from_lists(cls, table: pa.Table, width: int) -> _SparseMatrix:
        cols, values = (table[name].combine_chunks() for name in ("places", "values"))
        arrays = (cols.value_parent_indices(), cols.flatten(), values.flatten())
        return cls(*(array.to_numpy() for array in arrays), table.num_rows, width)

    def as_lists(self) -> dict[str, pa.Array]:
        offsets = np.searchsorted(self.rows, np.arange(self.height + 1))
        arrays = {"places": self.places, "values": self.values}
        return {
            name: pa.ListArray.from_arrays(offsets, array)
            for name, array in arrays.items()
        }

    def minus(self, other: _SparseMatrix) -> _SparseMatrix:
        flat_indices = [
            matrix.rows * self.width + matrix.places for matrix in (self, other)
        ]
        unique_indices, inverse = np.unique(
            np.concatenate(flat_indices), return_inverse=True
        )
        values = np.bincount(inverse, np.append(self.values, -other.values)).astype(
            float
        )
        rows, cols = np.divmod(unique_indices[values != 0], self.width)
        return _SparseMatrix(rows, cols, values[values != 0], self.height, self.width)

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.places], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.places, self.values * vector[self.rows], self.width)


def _get_document_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the maximum valid ``toxic`` label for each ``doc_id`` present in both inputs."""
    return (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )


def _class_weights(
    doc_labels: DataFrame, sample_counts: dict[int, int]
) -> dict[int, float]:
    """Return each class's inverse sampling rate, normalised so that the smallest weight is 1.

    The sample size is capped, so unnormalised weights would grow with the corpus and overwhelm the
    regularisation.
    """
    label_counts = dict(doc_labels.groupBy("toxic").count().collect())
    weights = {
        label: label_counts[label] / count for label, count in sample_counts.items()
    }
    return {label: weight / min(weights.values()) for label, weight in weights.items()}


def _weighted_counts(table: pa.Table) -> np.ndarray:
    return table["count"].to_numpy() * table["weight"].to_numpy()


def _word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem, including duplicates."""
    word_rows = offsets_to_segment_ids(words.offsets)
    prefixes = sliding_uint64(words.data)[words.starts]
    rows, hashes = [word_rows], [words.hashes()]
    for size in _STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths >= size)
        rows.append(word_rows[word_indices])
        hashes.append(mix64(prefixes[word_indices] & LOW_BYTE_MASKS[size], seed=-size))
    return np.concatenate(rows), np.concatenate(hashes)


def _build_design_matrix(texts: pa.Array, features: np.ndarray) -> _SparseMatrix:
    """Build one row per text, with presence and density columns for the sorted ``features``."""
    words = tokenize_without_punctuation(texts)
    rows, hashes = _word_features(words)
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    hash_mask = np.uint64(_PREFILTER_SIZE - 1)
    prefilter[features & hash_mask] = True
    candidates = np.flatnonzero(prefilter[(hashes & hash_mask).view(np.int64)])
    feature_ids = np.searchsorted(features[:-1], hashes[candidates])
    flat_indices = (rows[candidates] * len(features) + feature_ids)[
        features[feature_ids] == hashes[candidates]
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)

    rows, feature_ids = np.divmod(flat_indices, len(features))
    density = np.minimum(1, counts * _DENSE_WORDS / np.diff(words.offsets)[rows])
    cols = (2 * feature_ids[:, None] + np.arange(2)).ravel()
    values = np.column_stack([np.ones(len(rows)), density]).ravel()
    return _SparseMatrix(
        np.repeat(rows, 2), cols, values, len(texts), 2 * len(features)
    )


def _count_features(batches: Batches) -> Iterator[Columns]:
    """Yield each feature's per-batch document frequency in all ``texts`` and in ``toxic`` ones."""
    for batch in slice_batches(batches, size=2 << 20):
        rows, hashes = _word_features(tokenize_without_punctuation(batch["text"]))
        features, feature_ids = np.unique(hashes, return_inverse=True)
        feature_ids, rows = np.divmod(
            distinct(feature_ids * len(batch) + rows), len(batch)
        )
        is_toxic = batch["toxic"].to_numpy()[rows] == 1
        yield {
            "feature": features.view(np.int64),
            "toxic": np.bincount(feature_ids[is_toxic], minlength=len(features)),
            "texts": np.bincount(feature_ids),
        }


def _log_likelihood(count: Column, total: int) -> Column:
    """Return the log-likelihood of ``count`` successes in ``total`` trials at the observed rate."""
    terms = [F.when(n > 0, n * F.log(n / total)) for n in (count, total - count)]
    return F.zeroifnull(terms[0]) + F.zeroifnull(terms[1])
