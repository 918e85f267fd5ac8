from collections import defaultdict
from functools import cache
from itertools import accumulate, chain
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import bin_completion, jobs
from rowtide.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    crc_of,
    documents,
    ids_of,
    random_text,
    read_stored_rows,
    tokenizer_path,
)
from tests.support.results import to_multiset, collect_rows


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: tuple[int, ...]) -> tuple[int, int]:
        """Return the minimum (bin count, last bin load) for these sizes, comparing count first."""
        candidates = []
        for i, size in enumerate(remaining):
            bins, load = solve(remaining[:i] + remaining[i + 1 :])
            candidates.append(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(sizes)))[0]


def split_into_pieces(
    text: str | None, capacity: int
) -> list[tuple[int, int, list[int]]]:
    ids = ids_of(text)
    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
    starts = [0, *ends[:-1]]
    return [
        (i, start, ids[start:end]) for i, (start, end) in enumerate(zip(starts, ends))
    ]


def validate_sequences(pieces: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
    return sequences


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 40), max_size=10)
    | st.lists(st.integers(7, 21), max_size=11)
)
def test_bin_completion_is_optimal_for_small_inputs(sizes):
    bins = bin_completion.pack(sizes, 40, max_steps=10**7)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(items) <= 40 for items in bins
    )
    assert (
        bin_completion.lower_bound(sizes, 40)
        <= len(bins)
        == optimal_bin_count(sizes, 40)
    )


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51, 27, 26, 23, 23] * 600
    assert len(bin_completion.pack(sizes, 100, max_steps=0)) == 1100
    assert len(bin_completion.pack(sizes, 100, max_steps=10**6)) == 900


def test_bin_completion_reaches_lower_bound_where_best_fit_does_not():
    rng = Random(1)
    sizes = [min(1024, 1 + int(rng.lognormvariate(5.6, 0.5))) for _ in range(7000)]
    lower_bound = bin_completion.lower_bound(sizes, 1024)
    assert len(bin_completion.best_fit_decreasing(sizes, 1024)) > lower_bound + 5
    assert len(bin_completion.pack(sizes, 1024, max_steps=500_000)) == lower_bound


def test_job_packs_all_tokens_with_sequence_count_near_lower_bound(spark, small_dir):
    expected = [
        (doc_id, piece_index, start, len(ids), crc_of(ids))
        for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
        for piece_index, start, ids in split_into_pieces(text, 1024)
    ]
    pieces = jobs.pack_sequences(spark, small_dir).collect()
    assert to_multiset(*(piece[:5] for piece in pieces)) == to_multiset(*expected)
    lower_bound = bin_completion.lower_bound([piece.length for piece in pieces], 1024)
    assert len(validate_sequences(pieces, 1024)) <= lower_bound + 2


def test_packing_edge_case_rows_is_order_independent(spark):
    rows = [(key, random_text(Random(key), key % 30)) for key in range(200)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 500),
        *[(7, "repeated row")] * 40,
        (None, "no id"),
    ]
    rows.append((600, " a" * 31))

    def pack_rows(rows, num_partitions):
        df = documents(spark, rows, num_partitions)
        return pack_documents(
            df, tokenizer_path(), jobs.END_ID, 32, pool_text_bytes=8000
        )

    result = pack_rows(rows, 1)
    pieces = result.collect()
    assert to_multiset(*pieces) == collect_rows(pack_rows(rows[::-1], 4))
    assert to_multiset(
        *((*piece[:3], *np.frombuffer(piece.ids, "<u4")) for piece in pieces)
    ) == to_multiset(
        *(
            (key, i, start, *ids)
            for key, text in rows
            for i, start, ids in split_into_pieces(text, 32)
        )
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(result).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in sequence)
        for sequence_id, sequence in validate_sequences(pieces, 32).items()
    }
    assert pack_rows([], 1).isEmpty()
