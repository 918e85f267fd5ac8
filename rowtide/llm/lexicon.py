"""Cache per-word results so they are computed once per distinct word, not once per occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordCache:
    """Caches the result of ``compute`` per word. Eviction affects performance but not results."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_remembered: int
    ) -> None:
        self._compute = compute
        self._max_remembered = max_remembered
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)

    def values_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > self._max_remembered:
            # Frequent words tend to be cached first, so evict the newer entries.
            retained = slice(self._max_remembered // 2)
            self._words, self._values = self._words[retained], self._values[retained]

        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_string())
        # Probe with the cached words so that the hash table is built on the smaller side.
        positions = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[positions[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._values = pa.concat_arrays(
                [self._values, self._compute(distinct.take(misses))]
            )
            self._words = pa.concat_arrays([self._words, distinct.take(misses)])
        # Arrow's allocator would otherwise retain hash table memory across many calls.
        pa.default_memory_pool().release_unused()
        return self._values.take(cache_indices).take(encoded.indices)
