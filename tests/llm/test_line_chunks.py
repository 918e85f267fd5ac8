import math
from dataclasses import dataclass
from itertools import accumulate, pairwise
from random import Random

import pyarrow as pa
import pytest

from rowtide.llm import jobs
from rowtide.llm.line_chunks import Chunker, remove_repeated_chunks
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read_stored_rows
from tests.support.results import to_multiset, collect_rows


def lines(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return [random_text(rng, 4) for _ in range(count)]


FOOTER = lines(-1, 30)
ROWS = [
    (key, "\n".join(lines(key, key % 7) + FOOTER + lines(key + 99, 3)))
    for key in range(2, 40)
]


def split_into_chunks(text: str, chunker: Chunker = Chunker()) -> list[tuple[str, ...]]:
    chunks = chunker.chunks(pa.array([text]))
    text_lines = text.split("\n")
    spans = zip(chunks["line"][~chunks["is_link"]], chunks["lines"][~chunks["is_link"]])
    return [tuple(text_lines[start : start + size]) for start, size in spans]


def brute_force_strip(rows) -> list[tuple[int, str]]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        text_lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(text_lines) if line.split()]
        nonblank_lines = [text_lines[i] for i in nonblank_indices]
        word_counts = [len(line.split()) for line in nonblank_lines]
        coarse_chunks = split_into_chunks(
            "\n".join(nonblank_lines), Chunker(line_words=math.inf)
        )
        spans = set(pairwise(accumulate(map(len, coarse_chunks), initial=0)))
        spans |= {(i, i + 1) for i, count in enumerate(word_counts) if count > 50}
        runs, duplicate_chunk_starts = [], set()
        for start, end in sorted(
            spans | {(i, i + 2) for i in range(len(nonblank_lines) - 1)}
        ):
            chunk = tuple(nonblank_lines[start:end])
            counts = word_counts[start:end]
            if chunk in seen and (sum(map(bool, counts)) >= 2 or sum(counts) > 50):
                if not runs or start not in runs[-1]:
                    runs.append(set())
                runs[-1].update(range(start, end))
                if (start, end) in spans:
                    duplicate_chunk_starts.add(start)
            seen.add(chunk)
        for run in runs:
            if run & duplicate_chunk_starts or sum(word_counts[i] for i in run) > 20:
                removed.update(
                    range(nonblank_indices[min(run)], nonblank_indices[max(run)] + 1)
                )
        retained_lines = (line for i, line in enumerate(text_lines) if i not in removed)
        result.append((doc_id, "\n".join(retained_lines)))
    return result


def test_chunks_cover_text_and_are_shift_resistant():
    for chunker in (Chunker(), Chunker(min_lines=4, window=3)):
        body = lines(1, 400)
        original = split_into_chunks("\n".join(body), chunker)
        assert (
            list(sum(original, ())) == body
            and min(map(len, original)) >= chunker.min_lines
        )
        for shift in range(1, 9):
            shifted = split_into_chunks("\n".join(lines(2, shift) + body), chunker)
            assert set(original[2:]) <= set(shifted)


def test_job_keeps_first_occurrence_of_duplicate_chunks(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    result = jobs.strip_repeated_lines(spark, small_dir)
    assert collect_rows(result.select("doc_id", "text")) == to_multiset(
        *brute_force_strip(rows)
    )
    assert result.filter("removed_chars > 0").count() > 20


def test_removes_shared_passage_at_any_offset_and_keeps_unique_lines(spark):
    result = dict(
        remove_repeated_chunks(documents(spark, ROWS))
        .select("doc_id", "text")
        .collect()
    )
    assert result == dict(brute_force_strip(ROWS)) and result[2] == ROWS[0][1]
    for doc_id, text in ROWS[1:]:
        removed = set(text.split("\n")) - set(result[doc_id].split("\n"))
        assert removed == set(FOOTER)


@pytest.mark.parametrize("sizes", [(51,), (3, 48), (20, 20, 20), (12, 11, 14, 10, 13)])
def test_removes_entire_passage_of_long_lines_regardless_of_chunk_boundaries(
    spark, sizes
):
    rng = Random(3)
    passage = [random_text(rng, size) for size in sizes]
    heading = random_text(rng, 50)
    prefixes = {key: [heading, *lines(key, 1 + key % 5)] for key in range(30)}
    suffixes = {key: lines(key + 99, key % 4) for key in prefixes}
    rows = [
        (key, "\n".join(prefixes[key] + passage + suffixes[key])) for key in prefixes
    ]
    stripped = [(key, "\n".join(prefixes[key] + suffixes[key])) for key in prefixes]
    result = remove_repeated_chunks(documents(spark, rows))
    assert collect_rows(result.select("doc_id", "text")) == to_multiset(
        rows[0], *stripped[1:]
    )


@pytest.mark.parametrize("gaps", [["\n\n"], ["\n\n", "\n \t\r\n\n", "\n"]])
def test_removes_duplicate_paragraphs_and_blank_lines_between_them(spark, gaps):
    rng = Random(4)
    passage = [random_text(rng, 40) for _ in range(3)]
    rows = []
    stripped = []
    for key in range(30):
        gap = gaps[key % len(gaps)]
        prefix = gap.join(lines(key + 50, key % 5))
        suffix = gap.join(lines(key + 99, key % 4))
        rows.append((key, f"{prefix}\n\n{gap.join(passage)}\n{suffix}"))
        stripped.append((key, f"{prefix}\n\n{suffix}"))
    result = remove_repeated_chunks(documents(spark, rows))
    assert collect_rows(result.select("doc_id", "text")) == to_multiset(
        rows[0], *stripped[1:]
    )


@pytest.mark.parametrize(("count", "words"), [(6, 9), (10, 10), (21, 1)])
def test_removes_entire_passage_of_short_lines(spark, count, words):
    rng = Random(5)
    passage = [random_text(rng, words) for _ in range(count)]
    contexts = [
        (lines(key + 50, key % 5), lines(key + 99, key % 4)) for key in range(30)
    ]
    rows = list(
        enumerate("\n".join(prefix + passage + suffix) for prefix, suffix in contexts)
    )
    stripped = list(
        enumerate("\n".join(prefix + suffix) for prefix, suffix in contexts)
    )
    result = remove_repeated_chunks(documents(spark, rows))
    assert collect_rows(result.select("doc_id", "text")) == to_multiset(
        rows[0], *stripped[1:]
    )


def test_removes_duplicate_run_within_chunk_only_above_twenty_words(spark):
    rng = Random(6)
    short, long = (
        f"{random_text(rng, 10)}\n{random_text(rng, size)}" for size in (10, 11)
    )
    unchanged = [(1, f"a\n{short}"), (2, f"b\n{short}"), (3, f"c\n{long}")]
    result = remove_repeated_chunks(documents(spark, [*unchanged, (4, f"d\n{long}")]))
    assert collect_rows(result.select("doc_id", "text")) == to_multiset(
        *unchanged, (4, "d")
    )


def test_hash_collisions_do_not_cause_false_positives(spark):
    @dataclass(frozen=True)
    class CollidingChunker(Chunker):
        def chunks(self, texts):
            columns = super().chunks(texts)
            return columns | {"hash": columns["hash"] % 2}

    result = remove_repeated_chunks(documents(spark, ROWS), CollidingChunker())
    assert collect_rows(result.select("doc_id", "text")) == to_multiset(
        *brute_force_strip(ROWS)
    )


def test_handles_edge_case_rows(spark):
    unchanged = [(key, text) for key, text in enumerate(EDGE_CASE_TEXTS, 10)] + [
        (20, "one"),
        (21, "\n\n"),
    ]
    unchanged += [
        (1, "é\nb"),
        (1, "é\nb"),
        (None, "c\nd"),
        (3, "other\ntext"),
        (None, None),
    ]
    df = documents(spark, [*unchanged, (2, "é\nb"), (2, "é\nb"), (3, "c\nd")])
    result = remove_repeated_chunks(df)
    assert result.columns == df.columns
    assert collect_rows(result.select("doc_id", "text")) == to_multiset(
        *unchanged, (2, ""), (2, ""), (3, "")
    )
    filtered_df = remove_repeated_chunks(df, drop_emptied=True)
    assert collect_rows(filtered_df) == collect_rows(documents(spark, unchanged))
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()


def test_long_repetitive_document_is_reduced_to_first_chunks(spark):
    rows = [(1, "a\nb\nc\nd\n" * 50_000)]
    (result,) = (
        remove_repeated_chunks(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert [tuple(result)] == brute_force_strip(rows) and len(result.text) < 40
