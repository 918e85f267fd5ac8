"""Deduplicate chunks of lines, such as footers and licences, across a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.columns import all_of, chain_transforms
from rowtide.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    hash_spans,
)
from rowtide.llm.documents import DOCUMENT_KEY, select_key_and_text, join_findings
from rowtide.llm.tasks import Batches, Columns, map_batches, slice_batches
from rowtide.llm.words import tokenize_on_whitespace
from rowtide.operators.joins import lookup_join
from rowtide.storage.scratch import ScratchSpace, stored

# A span packs a chunk's first line into the high bits and its line count into this many low bits.
_LENGTH_BITS = 32
_CHUNK_KEY = (*DOCUMENT_KEY, "span")


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that splits after each line whose rolling hash is a local minimum.

    The hash covers the last ``window`` lines, so boundaries depend only on nearby lines and a
    passage is split the same way wherever it appears. Chunks have at least ``min_lines`` lines,
    unless the text is shorter, and about ``2 * min_lines - 1`` on average.

    Passages rarely align with chunk boundaries, so finer, overlapping chunks are also emitted:
    each line with more than ``line_words`` words, and each sliding window of ``min_lines`` lines
    (a *link*). Duplicate links count only if an overlapping run exceeds ``run_words`` words.

    Blank lines are ignored throughout. A chunk's span includes only its interior blank lines.
    """

    min_lines: int = 2
    window: int = 2
    run_words: float = 20
    line_words: float = 50

    def chunks(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each chunk's source ``row``, first ``line``, number of ``lines`` and ``hash``.

        ``word`` and ``end_word`` give its half-open word range in the text. ``is_link`` marks
        sliding windows, and ``is_telling`` marks chunks long enough to deduplicate.
        """
        split = pc.split_pattern(texts.fill_null(""), "\n")
        lines = split.flatten()
        line_counts = split.value_lengths().to_numpy()
        word_counts = np.diff(tokenize_on_whitespace(lines).offsets)
        nonblank = np.flatnonzero(word_counts)
        rows = offsets_to_segment_ids(lengths_to_offsets(line_counts))[nonblank]
        line_numbers = concat_ranges(0, line_counts)[nonblank]
        nonblank_counts = np.bincount(rows)
        positions = concat_ranges(0, nonblank_counts)
        word_offsets = lengths_to_offsets(word_counts[nonblank])
        data, offsets = to_byte_buffer(lines)
        hashes = hash_spans(data, offsets[nonblank], np.diff(offsets)[nonblank])

        follows_boundary = np.roll(
            self._is_cut(hashes, positions, nonblank_counts[rows]), 1
        )
        boundaries = np.append(
            np.flatnonzero(follows_boundary | (positions == 0)), len(nonblank)
        )
        window_starts = np.flatnonzero(
            positions + self.min_lines <= nonblank_counts[rows]
        )
        long_lines = np.flatnonzero(np.diff(word_offsets) > self.line_words)
        starts = np.concatenate([window_starts, boundaries[:-1], long_lines])
        ends = np.concatenate(
            [window_starts + self.min_lines, boundaries[1:], long_lines + 1]
        )

        sizes = ends - starts
        positional_hashes = mix64(
            hashes[concat_ranges(starts, sizes)] ^ mix64(concat_ranges(0, sizes))
        )
        has_min_lines = sizes >= self.min_lines
        doc_word_offsets = word_offsets[starts - positions[starts]]
        return {
            "row": rows[starts],
            "line": line_numbers[starts],
            "lines": line_numbers[ends - 1] - line_numbers[starts] + 1,
            "word": word_offsets[starts] - doc_word_offsets,
            "end_word": word_offsets[ends] - doc_word_offsets,
            "is_link": np.arange(len(starts)) < len(window_starts),
            "hash": np.add.reduceat(
                positional_hashes, lengths_to_offsets(sizes)[:-1]
            ).view(np.int64),
            "is_telling": has_min_lines
            | (word_offsets[ends] - word_offsets[starts] > self.line_words),
        }

    def describe(self, batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            chunks = self.chunks(batch["text"])
            yield chunks | {
                name: batch[name].take(chunks["row"]) for name in DOCUMENT_KEY
            }

    def _is_cut(
        self, hashes: np.ndarray, positions: np.ndarray, line_counts: np.ndarray
    ) -> np.ndarray:
        rolling = np.zeros_like(hashes)
        for lag in reversed(range(self.window)):
            rolling = rolling * GOLDEN_GAMMA + np.roll(hashes, lag) * (positions >= lag)
        rolling = mix64(rolling)
        is_boundary = (positions + 1 >= self.min_lines) & (
            line_counts - positions - 1 >= self.min_lines
        )
        for shift in range(1, self.min_lines):
            is_boundary &= (rolling < np.roll(rolling, shift)) & (
                rolling < np.roll(rolling, -shift)
            )
        return is_boundary


def find_repeated_chunks(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return the key and sorted ``repeats`` of each document that contains duplicate chunks.

    Each repeat is a run of overlapping chunks from ``line`` to ``last`` (zero-based, inclusive).
    Candidates are found by shuffling hashes only, then verified by grouping on their bytes, so a
    hash collision never causes a removal.
    """
    schema = (
        "doc_id long, version long, line long, lines int, word int, end_word int, hash long, "
        "is_link boolean, is_telling boolean"
    )
    span = (F.shiftleft("line", _LENGTH_BITS) + F.col("lines")).alias("span")
    with ScratchSpace(documents.sparkSession) as scratch:
        chunks = map_batches(
            select_key_and_text(documents), chunker.describe, schema
        ).filter("is_telling")
        chunks = scratch.save(
            chunks.select(*DOCUMENT_KEY, span, "word", "end_word", "is_link", "hash")
        )
        chunk_id = F.xxhash64(*_CHUNK_KEY)
        hash_stats = chunks.groupBy("hash").agg(
            (F.min(chunk_id) < F.max(chunk_id)).alias("is_shared")
        )
        candidates = scratch.save(
            lookup_join(chunks, hash_stats.filter("is_shared"), ["hash"], "left_semi")
            .groupBy(*DOCUMENT_KEY)
            .agg(
                F.collect_set(F.struct("span", "word", "end_word", "is_link")).alias(
                    "chunks"
                )
            )
            .withColumn("suspects", F.array_distinct("chunks.span"))
        )
        first_occurrences = _find_first_occurrences(
            documents, candidates.drop("chunks")
        )
        keys_match = all_of(
            F.col(key).eqNullSafe(F.col(f"first.{key}")) for key in _CHUNK_KEY
        )
        duplicates = candidates.select(*DOCUMENT_KEY, F.inline("chunks")).join(
            first_occurrences, keys_match, "left_anti"
        )
        runs = _runs(duplicates).filter(
            (F.col("words") > chunker.run_words) | ~F.col("only_links")
        )
        repeats = F.sort_array(F.collect_list(F.struct("line", "last")))
        return stored(runs.groupBy(*DOCUMENT_KEY).agg(repeats.alias("repeats")))


def remove_repeated_chunks(
    documents: DataFrame, chunker: Chunker = Chunker(), drop_emptied: bool = False
) -> DataFrame:
    """Remove duplicate chunks from each document's ``text``.

    Among identical chunks, the earliest one in the lowest ``doc_id`` is the original, so the first
    occurrence of every line is kept. A chunk with fewer than ``min_lines`` non-blank lines is
    removed only if it has more than ``line_words`` words. If ``drop_emptied`` is set, documents
    that lose all their text are dropped. Blank lines inside a chunk are ignored in comparisons and
    removed with it. A duplicate passage with at least ``min_lines`` lines and more than
    ``run_words`` words is removed in full.

    Null and empty texts are unchanged. Rows with the same id and text are treated as one document
    and get the same result. Texts that share an id are ordered by hash, and null ids sort first.
    Empty input produces empty output. All other columns are preserved.
    """
    joined = join_findings(documents, find_repeated_chunks(documents, chunker), "left")
    has_duplicates = F.col("repeats").isNotNull()
    deduplicated_text = chain_transforms(
        F.split("row.text", "\n"), lambda lines: _remove_chunks(lines, F.col("repeats"))
    )
    text = F.when(has_duplicates, deduplicated_text).otherwise(F.col("row.text"))
    rewritten = joined.withColumn("row", F.col("row").withField("text", text))
    if drop_emptied:
        rewritten = rewritten.filter(~has_duplicates | F.col("row.text").rlike(r"\S"))
    return rewritten.select("row.*")


def _find_first_occurrences(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group candidates by exact content and return each group's ``first`` document key and span."""

    def extract_chunks(lines: Column) -> Column:
        def read_span(span: Column) -> Column:
            line_numbers = _line_numbers(_decode_span(span))
            nonblank = F.filter(
                line_numbers, lambda number: F.get(lines, number).rlike(r"\S")
            )
            content = _join_lines(lines, nonblank)
            return F.struct(content.cast("binary").alias("content"), span.alias("span"))

        return F.transform("suspects", read_span)

    occurrences = join_findings(
        documents.select("doc_id", "text"), candidates, "inner"
    ).select(
        *DOCUMENT_KEY,
        F.inline(chain_transforms(F.split("row.text", "\n"), extract_chunks)),
    )
    first_occurrences = occurrences.groupBy("content").agg(
        F.min(F.struct(*_CHUNK_KEY)).alias("first")
    )
    return first_occurrences.select("first")


def _runs(chunks: DataFrame) -> DataFrame:
    """Merge overlapping chunks into runs with ``line``, ``last``, ``words`` and ``only_links``."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("span")
    prev_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.when(F.col("word") >= F.zeroifnull(prev_max_end), F.col("word"))
    chunk = _decode_span(F.col("span"))
    return (
        chunks.withColumn("opening", run_start)
        .withColumn("run", F.max("opening").over(window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            F.min(chunk["line"]).alias("line"),
            F.max(chunk["last"]).alias("last"),
            (F.max("end_word") - F.min("word")).alias("words"),
            F.bool_and("is_link").alias("only_links"),
        )
    )


def _remove_chunks(lines: Column, chunks: Column) -> Column:
    removed = F.flatten(F.transform(chunks, _line_numbers))
    return _join_lines(
        lines, F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    )


def _decode_span(span: Column) -> Column:
    start = F.shiftright(span, _LENGTH_BITS)
    length = span % (1 << _LENGTH_BITS)
    return F.struct(
        start.cast("int").alias("line"), (start + length - 1).cast("int").alias("last")
    )


def _line_numbers(chunk: Column) -> Column:
    return F.sequence(chunk["line"], chunk["last"])


def _join_lines(lines: Column, line_numbers: Column) -> Column:
    """Concatenate lines selected by index, since ``slice`` would copy all lines for every chunk."""
    return F.array_join(
        F.transform(line_numbers, lambda number: F.get(lines, number)), "\n"
    )
