from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm.encoding import Encoder, vocabulary_path

FRAGMENTS = [
    *" \n\t\r\x0b\x00\x1c\x7f\x85\xa0 　.,!?'<|sé1²日🙂",
    *("  ", "\n\n", "the", "Word", "'ll", "...", "<|endoftext|>"),
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@cache
def encoder_and_library(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(vocabulary_path(name)).read_text("utf-8")
    return Encoder(tokenizer_json, max_remembered=50), Tokenizer.from_str(
        tokenizer_json
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=600, deadline=None, database=None)
@given(TEXTS)
def test_batch_encoding_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = encoder_and_library(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected
