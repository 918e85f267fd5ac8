import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide.llm.arrays import union_components
from rowtide.llm.tasks import map_groups
from rowtide.llm.words import (
    Words,
    tokenize_without_punctuation,
    tokenize_on_whitespace,
)
from tests.llm.support import brute_force_components
from tests.support import results

TEXTS = st.lists(
    st.none() | st.text("abAÉé \t\n\x0b\x00.", max_size=40), min_size=1, max_size=6
)


def decode_words(words: Words) -> list[list[str]]:
    spans = zip(words.starts, words.starts + words.lengths, strict=True)
    tokens = [words.data[start:end].tobytes().decode() for start, end in spans]
    return [
        tokens[start:end]
        for start, end in zip(words.offsets, words.offsets[1:], strict=False)
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_whitespace_tokens_match_regex_and_hash_consistently(texts):
    words = tokenize_on_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))
        for text in texts
    ]
    assert decode_words(words) == expected
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_tokenizer_lowercases_and_strips_unicode_punctuation():
    texts = pa.array(["“ÉTÉ”—l’an 2, ¿Qué?", None, "你好。世界"])
    assert decode_words(tokenize_without_punctuation(texts)) == [
        ["été", "l", "an", "2", "qué"],
        [],
        ["你好", "世界"],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_components_maps_each_node_to_min_id_in_component(edges):
    roots = union_components(np.arange(20), *np.array(edges).T)
    assert dict(enumerate(roots.tolist())) == brute_force_components(range(20), edges)


def test_map_groups_does_not_split_groups_across_batches(spark):
    def count_by_key(batches):
        for batch in batches:
            keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
            yield {"key": keys, "size": counts}

    df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    with results.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = results.collect_rows(
            map_groups(df, "key", count_by_key, "key long, size long")
        )
    assert actual == results.to_multiset(*((key, 2 * key + 1) for key in range(20)))
