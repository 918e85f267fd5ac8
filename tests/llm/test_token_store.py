from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pytest

from rowtide.llm import jobs, perfect_hash
from rowtide.llm.token_store import TokenStore, write_token_store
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

TEXTS = {7 * key - 900: random_text(Random(key), key % 40) for key in range(300)}
TEXTS |= dict(
    zip([-(2**63), 2**63 - 1, *range(5000, 5006)], EDGE_CASE_TEXTS, strict=True)
)


def write(df, store_dir, end_id=jobs.END_ID):
    return write_token_store(df, str(store_dir), tokenizer_path(), end_id, 8000, 100)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.arange(size) * 1024 - 5
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, size)], size
    )
    assert sorted(slots.tolist()) == list(range(size))


def test_job_matches_reference_tokenizer_for_every_document(spark, small_dir):
    texts = dict(sorted(read_stored_rows(small_dir, "documents", "doc_id", "text")))
    ids = list(map(ids_of, texts.values()))
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(texts, offsets, map(len, ids), map(crc_of, ids), strict=False)
    assert collect_rows(
        jobs.store_token_ids(spark, small_dir).drop("shard")
    ) == to_multiset(*expected)


def test_edge_case_rows_round_trip_across_multiple_shards(spark, tmp_path):
    extra_rows = [(5002, "one")] * 50 + [
        (5002, "a lesser text"),
        (5002, None),
        (None, "no key"),
    ]
    store_dir = tmp_path / "a store"
    store = write(documents(spark, [*TEXTS.items(), *extra_rows]), store_dir)
    expected = {key: ids_of(text) for key, text in sorted(TEXTS.items())}

    shards = sorted(store_dir.glob("*.ids"))
    token_stream = np.frombuffer(
        b"".join(map(Path.read_bytes, shards)), store.id_type
    ).tolist()
    assert len(shards) > 3 and store.index_parts > 3
    assert token_stream == sum(expected.values(), [])

    reopened = TokenStore.open(str(store_dir))
    assert {key: reopened.get(key).tolist() for key in expected} == expected
    assert all(reopened.get(key) is None for key in range(6000, 6200))

    lookup_df = documents(spark, [(key, None) for key in [*expected, 5002, 6000, None]])
    fetched = store.fetch(lookup_df).collect()
    assert sorted(row.doc_id for row in fetched) == list(expected)
    for row in fetched:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (
            ids
            == expected[row.doc_id]
            == token_stream[row.start : row.start + row.n_tokens]
        )


def test_output_files_are_independent_of_row_order(spark, tmp_path):
    def write_and_read(name, rows, num_partitions):
        write(documents(spark, rows, num_partitions), tmp_path / name)
        return {
            path.name: path.read_bytes() for path in (tmp_path / name).glob("[si]*-*")
        }

    assert write_and_read("one", TEXTS.items(), 1) == write_and_read(
        "other", reversed(TEXTS.items()), 5
    )


def test_large_ids_are_stored_in_four_bytes(spark, out_dir):
    store = write(documents(spark, [(1, "")]), out_dir, end_id=70_000)
    assert (store.id_bytes, store.get(1).tolist()) == (4, [70_000])


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, out_dir):
    store = write(documents(spark, []), out_dir)
    assert store.get(1) is None and store.fetch(store.keys(spark)).isEmpty()
    with pytest.raises(FileExistsError):
        write(documents(spark, [(1, "text")]), out_dir)
