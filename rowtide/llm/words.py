"""Tokenize batches of text into words, stored as spans of a single byte array."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.arrays import to_byte_buffer, concat_ranges, hash_spans

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases ASCII letters and maps separators to spaces."""
    return bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )


_WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace.encode())
_PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch, where text ``i`` has the words at ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)


def tokenize_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace. Null texts have no words."""
    data, offsets = to_byte_buffer(texts)
    return _split_on_spaces(_translate_bytes(data, _WHITESPACE_TRANSLATION), offsets)


def tokenize_without_punctuation(texts: pa.Array) -> Words:
    """Split text in any script into lowercase words without punctuation. Nulls have no words."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    data = _translate_bytes(data, _PUNCTUATION_TRANSLATION)
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    prefixes = data[multibyte_starts].astype(np.int32) << 8 | data[multibyte_starts + 1]
    # Match the UTF-8 prefixes of Latin-1 symbols, general punctuation and CJK punctuation.
    punctuation_lengths = 2 * (prefixes >> 8 == 0xC2) + 3 * np.isin(
        prefixes, (0xE280, 0xE281, 0xE380)
    )
    data[concat_ranges(multibyte_starts, punctuation_lengths)] = _SPACE
    return _split_on_spaces(data, offsets)


def _translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def _split_on_spaces(data: np.ndarray, offsets: np.ndarray) -> Words:
    in_word = np.zeros(len(data) + 2, bool)
    np.not_equal(data, _SPACE, out=in_word[1:-1])
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    # Insert a word end and a word start where adjacent texts have no space between them.
    text_bounds = np.repeat(
        np.unique(offsets[in_word[offsets] & in_word[offsets + 1]]), 2
    )
    word_bounds = np.insert(
        word_bounds, np.searchsorted(word_bounds, text_bounds), text_bounds
    )
    starts = word_bounds[::2].copy()
    return Words(
        data, starts, word_bounds[1::2] - starts, np.searchsorted(starts, offsets)
    )
