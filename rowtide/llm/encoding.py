"""Encode batches of text to token ids with the ``tokenizers`` library.

Byte-level BPE never merges across pre-tokenizer boundaries, and words repeat throughout a corpus.
Texts are therefore split at guaranteed boundaries, and each distinct segment is encoded only once.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rowtide.llm.arrays import to_binary_array, to_byte_buffer, lengths_to_offsets
from rowtide.llm.lexicon import WordCache
from rowtide.llm.shards import open_file

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

#: Larger slices contain more repeated words, but need about 25 times their size in memory.
ENCODING_SLICE_BYTES = 1 << 20
#: Maximum segments cached per worker. Each takes about 50 bytes and stays in memory between jobs.
MAX_CACHE_ENTRIES = 400_000

_SEGMENTS_PER_CALL = 2048


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return f"{directory or os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"


def read_vocabulary(path: str) -> bytes:
    with open_file(path if ":" in path else os.path.abspath(path)) as file:
        return file.read()


def widened(ids: pa.Array, id_bytes: int) -> pa.Array:
    """Upcast packed token ids of any width to little-endian uint32, the output format."""
    data, offsets = to_byte_buffer(ids)
    return to_binary_array(
        data.view(f"<u{id_bytes}").astype("<u4"), offsets // id_bytes
    )


class BroadcastTokenizer:
    """A tokenizer whose definition is broadcast, so executors need no local copy of the file."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        definition = read_vocabulary(path).decode()
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.id_bytes = 2 if max_id < 1 << 16 else 4
        self._end_id = end_id
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending the EOS id to each text. Nulls count as empty."""
        ids, offsets = _get_cached_encoder(self._definition.value).encode(texts)
        ids_with_eos = np.insert(
            ids.astype(f"<u{self.id_bytes}"), offsets[1:], self._end_id
        )
        return ids_with_eos, offsets + np.arange(len(offsets))


class Encoder:
    """Caching encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(
        self, definition: str, max_remembered: int = MAX_CACHE_ENTRIES
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cutter = _SplitPointFinder.for_tokenizer(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._lexicon = WordCache(self._encode_segments, max_remembered)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._cutter is None:
            return self._encode_whole(texts)
        data, offsets = to_byte_buffer(texts)
        split_points = self._cutter.cuts(data, offsets)
        ids = self._lexicon.values_of(to_binary_array(data, split_points))
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        ids = [np.zeros(0, np.uint32)]
        for start in range(0, len(segments), _SEGMENTS_PER_CALL):
            batch = segments[start : start + _SEGMENTS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            (encoded,) = self._tokenizer.encode_batch_fast(
                [batch.tolist()], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(ids)
        # Each character of a token represents one byte, so token lengths give segment boundaries.
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), to_byte_buffer(segments)[1]
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            np.array(
                self._tokenizer.encode(text or "", add_special_tokens=False).ids,
                np.uint32,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(np.array(list(map(len, ids))))


class _SplitPointFinder:
    """Finds byte offsets where the byte-level pre-tokenizer regex is guaranteed to split."""

    _BLANK, _BREAK, _VISIBLE, _LETTER, _STOP = 1, 2, 4, 8, 16
    _STOPS = ".,;:!?"
    # Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
    _BLANK_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

    def __init__(self, special_tokens: list[str]) -> None:
        byte_flags = np.zeros(256, np.uint8)
        byte_flags[0x21:] = self._VISIBLE
        # Whitespace before a special token is trailing whitespace, not the prefix of a word.
        byte_flags[
            [*self._BLANK_LEADS, *(ord(token[0]) for token in special_tokens)]
        ] = 0
        byte_flags[list(b" \t\n")] |= self._BLANK
        byte_flags[list(b"\t\n")] |= self._BREAK
        byte_flags[list(string.ascii_letters.encode())] |= self._LETTER
        byte_flags[list(self._STOPS.encode())] |= self._STOP
        self._kinds = byte_flags.tobytes()

    @classmethod
    def for_tokenizer(cls, definition: dict) -> _SplitPointFinder | None:
        """Return a finder for this tokenizer, or None if pre-splitting could change its output."""
        pre_tokenizer = definition["pre_tokenizer"] or {}
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        non_delimiters = set(string.printable) - set(string.whitespace + cls._STOPS)
        is_supported = (
            definition["normalizer"] is None
            and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                map(model.get, ("continuing_subword_prefix", "end_of_word_suffix"))
            )
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and all(set(token["content"]) <= non_delimiters for token in added_tokens)
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
        )
        return (
            cls([token["content"] for token in added_tokens]) if is_supported else None
        )

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all segment boundaries, including text boundaries."""
        byte_flags = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)

        def match_byte_pairs(left_flag: int, right_flag: int) -> np.ndarray:
            return (byte_flags[:-1] & left_flag != 0) & (
                byte_flags[1:] & right_flag != 0
            )

        is_word_prefix = match_byte_pairs(self._BLANK, self._VISIBLE)
        is_word_prefix[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_word_prefix
        is_boundary[1:-1] |= match_byte_pairs(
            self._BREAK, self._VISIBLE
        ) | match_byte_pairs(self._LETTER, self._STOP)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return the Python worker's shared encoder, so its segment cache is reused across tasks."""
    return Encoder(definition)
