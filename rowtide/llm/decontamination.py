"""Detect verbatim or paraphrased benchmark items in a training corpus.

Each document window is embedded in the corpus's latent space and compared with benchmark passages
by cosine similarity. Candidates are verified against the surrounding text, using the longest common
subsequence (LCS) with the item or one of its passages, and the presence of the item's answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.execution import union_all
from rowtide.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, concat_ranges
from rowtide.llm.documents import DOCUMENT_KEY, select_key_and_text, exclude_findings
from rowtide.llm.latent_space import (
    NUM_TERMS,
    fit_latent_space,
    sum_term_vectors,
    build_term_rows,
    normalize_rows,
)
from rowtide.llm.tasks import Batches, Columns, map_batches, slice_batches
from rowtide.llm.words import tokenize_without_punctuation
from rowtide.storage.scratch import stored

# Sizes are in words. A window spans two strides and an item passage spans three, so a passage
# contains a full window regardless of the item's offset in the document.
_STRIDE = 8
_WINDOW, _PROBE = 2 * _STRIDE, 3 * _STRIDE
_TILE_SIZE = 512
_EPSILON = 1e-6
_MATCH_COLUMNS = ("item_id", "cosine", "matched_words", "item_words", "has_answer")
_SCHEMA = (
    "doc_id long, version long, item_id long, cosine double, matched_words int, item_words int, "
    "has_answer boolean"
)


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


@dataclass(frozen=True)
class _Probes:
    """Item passage embeddings, scaled so that a dot product of at least 1 marks a candidate."""

    items: list[_BenchmarkItem]
    owners: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray


@dataclass(frozen=True)
class Decontaminator:
    """Detects and removes documents that leak benchmark items.

    A document leaks an item if it contains ``min_share`` of the item's words, in order, within a
    span of 1.5 times the item's length. If ``answer_column`` is set and the answer appears nearby,
    ``min_share_with_answer`` applies instead. At least ``min_matched_words`` must match, or every
    word of a shorter item. Case and punctuation are ignored. Regardless of item length, matching
    ``min_passage_words`` of any 24 consecutive item words, in order within a 36-word span, is also
    a leak. A window is a candidate if its cosine similarity reaches ``closeness`` times that of a
    worst-aligned verbatim copy, which gives a threshold of about 0.5.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one search pass per block.

    Null texts and texts without words never match. Items shorter than ``min_item_words`` are
    skipped because they would match by chance. Rows with the same id and text count once in either
    table, and null is treated as a regular id. If either table is empty, no leaks are reported.
    """

    answer_column: str | None = None
    min_share: float = 0.6
    min_share_with_answer: float = 0.4
    min_matched_words: int = 10
    min_item_words: int = 4
    closeness: float = 0.65
    dimensions: int = 64
    power_iterations: int = 0
    block_bytes: int = 8 << 20
    min_passage_words: int = 22

    def leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per document and leaked ``item_id``, with metrics for the best match.

        The metrics are ``cosine``, ``matched_words``, ``item_words`` and ``has_answer``. Extra
        columns in either input are ignored.
        """
        sc = documents.sparkSession.sparkContext
        latent_space = fit_latent_space(
            documents, self.dimensions, self.power_iterations
        )
        term_vectors = latent_space.term_vectors
        vectors_bc = sc.broadcast(term_vectors)
        texts = select_key_and_text(documents)
        block_matches = []
        for items in self._blocks(benchmark):
            probes_bc = sc.broadcast(self._probes(items, term_vectors))
            block_matches.append(
                map_batches(
                    texts, partial(self._search, vectors_bc, probes_bc), _SCHEMA
                )
            )
        best_match = F.max(
            F.struct("matched_words", "has_answer", "cosine", "item_words")
        ).alias("best")
        matches = (
            union_all(block_matches).groupBy(*DOCUMENT_KEY, "item_id").agg(best_match)
        )
        return stored(matches.select(*DOCUMENT_KEY, "item_id", "best.*"))

    def drop(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that leak a benchmark item, preserving all columns."""
        return exclude_findings(
            documents, self.leaks(documents, benchmark).select(*DOCUMENT_KEY)
        )

    def _blocks(self, benchmark: DataFrame) -> Iterator[list[_BenchmarkItem]]:
        answer = benchmark[self.answer_column] if self.answer_column else F.lit(None)
        items = benchmark.select(
            F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
        )
        total_bytes = items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", *items.columns)))
        ).first()[0]
        num_blocks = math.ceil((total_bytes or 1) / self.block_bytes)
        for block in range(num_blocks):
            table = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block
            ).toArrow()
            columns = (
                table["item_id"].to_pylist(),
                _hash_words(table["text"]),
                _hash_words(table["answer"]),
            )
            yield [
                item
                for item in map(_BenchmarkItem, *columns)
                if len(item.words) >= self.min_item_words
            ]

    def _probes(self, items: list[_BenchmarkItem], term_vectors: np.ndarray) -> _Probes:
        """Embed evenly spaced passages of each item, so that every window falls within a passage."""
        lengths = np.array([len(item.words) for item in items], np.int64)
        max_starts = np.maximum(lengths - _PROBE, 0)
        probe_counts = -(-max_starts // _STRIDE) + 1
        item_idx = offsets_to_segment_ids(lengths_to_offsets(probe_counts))
        starts = (
            concat_ranges(0, probe_counts)
            * max_starts[item_idx]
            // np.maximum(probe_counts[item_idx] - 1, 1)
        )
        sizes = np.minimum(lengths[item_idx], _PROBE)

        words = np.concatenate(
            [np.zeros(0, np.uint64), *(item.words for item in items)]
        )
        probe_words = words[
            concat_ranges(lengths_to_offsets(lengths)[item_idx] + starts, sizes)
        ]
        terms, _ = build_term_rows(probe_words, lengths_to_offsets(sizes), _PROBE)
        vectors = normalize_rows(sum_term_vectors(term_vectors, terms))
        thresholds = self.closeness * _verbatim_cosines(terms, vectors, term_vectors)
        return _Probes(items, item_idx, vectors / thresholds[:, None], thresholds)

    def _search(
        self, term_vectors: Broadcast, probes: Broadcast, batches: Batches
    ) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            if matches := list(
                self._leaks_in(batch["text"], term_vectors.value, probes.value)
            ):
                rows, *columns = map(list, zip(*matches, strict=True))
                key_columns = {name: batch[name].take(rows) for name in DOCUMENT_KEY}
                yield key_columns | dict(zip(_MATCH_COLUMNS, columns, strict=True))

    def _leaks_in(
        self, texts: pa.Array, term_vectors: np.ndarray, probes: _Probes
    ) -> Iterator[tuple]:
        words = tokenize_without_punctuation(texts)
        hashes = words.hashes()
        strides, stride_offsets = build_term_rows(hashes, words.offsets, _STRIDE)
        rows = offsets_to_segment_ids(stride_offsets)
        sums = sum_term_vectors(term_vectors, strides)
        windows = sums.copy()
        np.add(
            sums[:-1],
            sums[1:],
            out=windows[:-1],
            where=(rows[:-1] == rows[1:])[:, None],
        )

        fully_matched = set()
        for window, probe, cosine in _find_similar_pairs(
            normalize_rows(windows), probes
        ):
            row, item_idx = rows[window], probes.owners[probe]
            if (row, item_idx) in fully_matched:
                continue
            item = probes.items[item_idx]
            doc_words = hashes[words.offsets[row] : words.offsets[row + 1]]
            if result := self._confirm(
                item, doc_words, int(window - stride_offsets[row]) * _STRIDE
            ):
                num_matched, has_answer = result
                yield row, item.item_id, float(cosine), num_matched, len(
                    item.words
                ), has_answer
                if result == (len(item.words), len(item.answer) > 0):
                    fully_matched.add((row, item_idx))

    def _confirm(
        self, item: _BenchmarkItem, doc_words: np.ndarray, start: int
    ) -> tuple[int, bool] | None:
        """Return ``(num_matched, has_answer)`` if the item leaks near ``start``, otherwise None."""
        length = len(item.words)
        span = length + length // 2
        margin = span + len(item.answer)
        context = doc_words[max(0, start - margin) : start + _WINDOW + margin]
        has_answer = (
            bool(len(item.answer)) and item.answer.tobytes() in context.tobytes()
        )
        min_share = self.min_share_with_answer if has_answer else self.min_share
        min_matches = max(
            math.ceil(min_share * length), min(length, self.min_matched_words)
        )

        item_words, context = item.words.tolist(), context.tolist()
        overlap = sum(map(set(context).__contains__, item_words))
        if self.min_passage_words <= min(overlap, min_matches) and self._quotes(
            item_words, doc_words, start
        ):
            min_matches = self.min_passage_words
        if overlap < min_matches:
            return None
        step = max(1, length // 8)
        starts = range(0, max(1, len(context) - span + step), step)
        num_matched = max(
            lcs_lengths(item_words, [context[i : i + span] for i in starts])
        )
        return (num_matched, has_answer) if num_matched >= min_matches else None

    def _quotes(self, item_words: list[int], doc_words: np.ndarray, start: int) -> bool:
        """Return whether any passage of ``item_words`` appears almost verbatim near ``start``."""
        span = _PROBE + _PROBE // 2
        context = doc_words[max(0, start - span) : start + _WINDOW + span].tolist()
        cum_overlap = list(
            accumulate(map(set(context).__contains__, item_words), initial=0)
        )
        for offset, (start_count, end_count) in enumerate(
            zip(cum_overlap, cum_overlap[_PROBE:])
        ):
            if end_count - start_count < self.min_passage_words:
                continue
            passage = item_words[offset : offset + _PROBE]
            if max(lcs_lengths(passage, [context])) < self.min_passage_words:
                continue
            candidates = [
                context[i : i + span] for i in range(max(1, len(context) - span + 1))
            ]
            if any(
                n >= self.min_passage_words for n in lcs_lengths(passage, candidates)
            ):
                return True
        return False


def lcs_lengths(
    pattern: Sequence[int], texts: Sequence[Sequence[int]]
) -> Iterator[int]:
    """Yield the length of each text's longest common subsequence with ``pattern``.

    Each column of the dynamic programming table is packed into one integer, as in Hyyrö,
    "Bit-parallel LCS-length computation revisited", 2004.
    """
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    for text in texts:
        column = full_mask
        for mask in filter(None, map(position_masks.get, text)):
            matches = column & mask
            column = (column + matches | column - matches) & full_mask
        yield len(pattern) - column.bit_count()


def _verbatim_cosines(
    terms: np.ndarray, probe_vectors: np.ndarray, term_vectors: np.ndarray
) -> np.ndarray:
    """Estimate each probe's cosine similarity to the best window over a verbatim copy.

    Assumes worst-case alignment and that the copy is surrounded by unrelated rare words.
    """
    noise = np.einsum("ij,ij->i", term_vectors, term_vectors)
    cosines = []
    noise = noise.sum() / max(1, np.count_nonzero(noise))
    for start in range(-_STRIDE, _WINDOW):
        window_terms = terms[:, max(0, start) : start + _WINDOW]
        sums = sum_term_vectors(term_vectors, window_terms)
        num_unrelated = _WINDOW - (window_terms != NUM_TERMS).sum(axis=1)
        norms = np.sqrt((sums**2).sum(axis=1) + num_unrelated * noise)
        cosines.append((sums * probe_vectors).sum(axis=1) / np.maximum(norms, _EPSILON))
    by_offset = np.reshape(
        cosines, (len(cosines) // _STRIDE, _STRIDE, len(probe_vectors))
    ).max(axis=0)
    return np.maximum(by_offset.min(axis=0), _EPSILON).astype(np.float32)


def _find_similar_pairs(
    windows: np.ndarray, probes: _Probes
) -> Iterator[tuple[int, int, float]]:
    """Yield ``(window, probe, cosine)`` candidates by descending cosine, using a tiled matmul."""
    candidates = []
    for row_start in range(0, len(windows), _TILE_SIZE):
        for col_start in range(0, len(probes.vectors), _TILE_SIZE):
            scores = (
                windows[row_start : row_start + _TILE_SIZE]
                @ probes.vectors[col_start : col_start + _TILE_SIZE].T
            )
            row_idx, col_idx = np.divmod(np.flatnonzero(scores >= 1), scores.shape[1])
            cosines = scores[row_idx, col_idx] * probes.floors[col_start + col_idx]
            candidates.append((row_start + row_idx, col_start + col_idx, cosines))
    if candidates:
        columns = list(map(np.concatenate, zip(*candidates, strict=True)))
        order = np.argsort(-columns[-1])
        yield from zip(*(column[order] for column in columns), strict=True)


def _hash_words(texts: pa.ChunkedArray) -> list[np.ndarray]:
    words = tokenize_without_punctuation(texts.combine_chunks())
    return np.split(words.hashes(), words.offsets[1:])[:-1]
