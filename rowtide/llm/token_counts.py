"""Count tokens under a unigram language model without segmenting every word from scratch.

The best segmentation of a prefix does not depend on what follows it. Pre-tokens are therefore
stored in a trie, where each node caches its prefix's Viterbi score for all words that share it.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rowtide.llm.arrays import lengths_to_offsets
from rowtide.llm.encoding import read_vocabulary
from rowtide.llm.lexicon import WordCache
from rowtide.llm.tasks import Batches, Columns, map_batches, slice_batches

#: The marker that SentencePiece vocabularies use for the space before a word.
WORD_START = "▁"
#: The trie is reset when it exceeds this node count, chosen to fit in the CPU cache.
MAX_NODES = 50_000
#: Maximum number of token counts cached per worker, at about 20 bytes each.
MAX_CACHE_ENTRIES = 1_500_000

_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model that maps each vocabulary piece to its log probability.

    An out-of-vocabulary character counts as one token, or one per UTF-8 byte with ``byte_fallback``.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the vocabulary of a SentencePiece model. Its normalisation rules are not applied.

        Unigram models store log probabilities. BPE models store ranks, which are converted to
        probabilities using Zipf's law. Token counts then come from a unigram model over the BPE
        vocabulary, so they only approximate the true BPE counts.
        """
        model = SentencePieceProcessor(model_proto=read_vocabulary(path))
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in regular_ids])
        if np.array_equal(scores, scores.round()):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        piece_scores = dict(
            zip(map(model.id_to_piece, regular_ids), scores.tolist(), strict=True)
        )
        return cls(piece_scores, byte_fallback=any(map(model.is_byte, ids)))


class ScoredTrie:
    """A trie of pre-tokens storing the score and token count of each prefix's best segmentation."""

    def __init__(self, model: UnigramModel, max_nodes: int = MAX_NODES) -> None:
        # Index every suffix of every piece so the backward search for longer pieces can stop early.
        suffixes = {
            piece[start:]: -math.inf
            for piece in model.scores
            for start in range(1, len(piece))
        }
        self._endings = suffixes | dict(model.scores)
        self._unknown_score = min(model.scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._byte_fallback = model.byte_fallback
        self._longest_piece = max(map(len, model.scores), default=1)
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._scores)

    def count(self, pre_token: str) -> int:
        """Return the number of tokens in the pre-token's most likely segmentation."""
        if len(pre_token) > self._max_nodes:
            return self._count_overlong(pre_token)
        if len(self._scores) > self._max_nodes:
            self._clear()
        return self._counts[self._insert(pre_token)]

    def count_words(self, words: pa.Array) -> pa.Array:
        """Count tokens per word, sorting first to reuse shared prefixes before the trie resets."""
        order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(order).to_numpy(zero_copy_only=False)
        counts = np.zeros(len(words), np.int32)
        counts[order] = [self.count(WORD_START + word) for word in sorted_words]
        return pa.array(counts)

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = [0.0], [0]

    def _insert(self, pre_token: str) -> int:
        node, path, children = 0, [0], self._children
        for code_point in map(ord, pre_token):
            edge = node << _CODE_POINT_BITS | code_point
            if (node := children.get(edge)) is None:
                node = children[edge] = self._score_next(pre_token, path)
            path.append(node)
        return node

    def _count_overlong(self, pre_token: str) -> int:
        """Count tokens in an oversized pre-token, using a sliding window of the max piece length."""
        self._clear()
        for end in range(1, len(pre_token) + 1):
            self._score_next(pre_token[end - len(self) : end], range(len(self)))
            del (
                self._scores[: -self._longest_piece],
                self._counts[: -self._longest_piece],
            )
        num_tokens = self._counts[-1]
        self._clear()
        return num_tokens

    def _score_next(self, pre_token: str, path: Sequence[int]) -> int:
        """Add and return the node after ``path``, maximising ancestor score plus piece score."""
        scores = self._scores
        get_piece_score = self._endings.get
        end = len(path)
        best_ancestor, num_tokens = path[-1], 1
        score = get_piece_score(pre_token[end - 1], -math.inf)
        if score == -math.inf:
            score = self._unknown_score
            num_tokens = len(pre_token[end - 1].encode()) if self._byte_fallback else 1
        best_score = scores[best_ancestor] + score
        for start in range(end - 2, -1, -1):
            if (score := get_piece_score(pre_token[start:end])) is None:
                break
            if (score := score + scores[path[start]]) >= best_score:
                best_score = score
                best_ancestor = path[start]
                num_tokens = 1
        scores.append(best_score)
        self._counts.append(self._counts[best_ancestor] + num_tokens)
        return len(scores) - 1


def count_tokens(
    documents: DataFrame, model: UnigramModel, max_nodes: int = MAX_NODES
) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens`` and ``n_tokens`` for each row, without a shuffle.

    Text is split on every space, and each part is prefixed with ``WORD_START`` to form a pre-token.
    Each worker caches token counts per pre-token and inserts only cache misses into its trie. The
    size limits on the cache and the trie do not affect the results.

    Null and empty texts have zero tokens. Every row is counted independently, including duplicates
    and rows with a null id. Empty input produces an empty result. Other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(pickle.dumps(model))

    def count_partition_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            words, offsets = _split(batch["text"])
            counts = (
                _get_token_count_cache(broadcast_model.value, max_nodes)
                .values_of(words)
                .to_numpy()
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_pre_tokens": np.diff(offsets),
                "n_tokens": np.diff(lengths_to_offsets(counts)[offsets]),
            }

    df = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        df, count_partition_tokens, "doc_id long, n_pre_tokens long, n_tokens long"
    )


@lru_cache(maxsize=1)
def _get_token_count_cache(pickled_model: bytes, max_nodes: int) -> WordCache:
    """Return this Python worker's cache, so that token counts are reused across tasks."""
    return WordCache(
        ScoredTrie(pickle.loads(pickled_model), max_nodes).count_words,
        MAX_CACHE_ENTRIES,
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalised = pc.replace_substring(
        pc.if_else(pc.equal(texts, ""), None, texts), WORD_START, " "
    )
    word_lists = pc.split_pattern(normalised, " ")
    return word_lists.flatten(), lengths_to_offsets(
        word_lists.value_lengths().fill_null(0).to_numpy()
    )
