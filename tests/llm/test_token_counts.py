import tracemalloc
from random import Random

import pytest
from tokenizers.models import Unigram

from rowtide.llm import jobs
from rowtide.llm.encoding import vocabulary_path
from rowtide.llm.token_counts import WORD_START, ScoredTrie, UnigramModel, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, read_stored_rows
from tests.support.results import to_multiset, collect_rows


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(vocabulary_path(jobs.PIECE_VOCABULARY))


def reference_token_counts(model: UnigramModel, rows) -> list[tuple]:
    """Count words and tokens per document, running the ``tokenizers`` Viterbi search per word."""
    min_score = min(model.scores.values())
    fallbacks = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
    ]
    tokenizer = Unigram(
        [*fallbacks, *model.scores.items()], unk_id=0, byte_fallback=True
    )
    doc_words = [(doc_id, text.split(" ") if text else []) for doc_id, text in rows]
    return [
        (
            doc_id,
            len(words),
            sum(len(tokenizer.tokenize(WORD_START + word)) for word in words),
        )
        for doc_id, words in doc_words
    ]


def test_job_matches_reference_viterbi_counts(spark, small_dir, model):
    expected = reference_token_counts(
        model, read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert collect_rows(jobs.count_unigram_tokens(spark, small_dir)) == to_multiset(
        *expected
    )


@pytest.mark.parametrize("max_nodes", [3, 100_000])
def test_handles_edge_case_rows_regardless_of_trie_size_limit(spark, model, max_nodes):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *[(9, "twice twice")] * 2]
    result = count_tokens(documents(spark, rows), model, max_nodes)
    assert collect_rows(result) == to_multiset(*reference_token_counts(model, rows))
    assert count_tokens(documents(spark, []), model).isEmpty()


def test_counts_long_text_without_spaces_exactly_with_low_peak_memory(model):
    text = random_text(Random(1), 15_000).replace(" ", "").replace("ab", "語")
    trie = ScoredTrie(model)
    tracemalloc.start()
    token_count = trie.count(WORD_START + text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [(0, 1, token_count)] == reference_token_counts(model, [(0, text)])
    assert peak_bytes < 4 * len(text)


def test_trie_caches_prefixes_and_prefers_most_likely_segmentation_over_shortest():
    scores = {"a": -1.0, "b": -1.0, "c": -1.0, "ab": -1.5, "abc": -9.0}
    trie = ScoredTrie(UnigramModel(scores, byte_fallback=False))
    assert [trie.count(word) for word in ("abc", "ab", "abé", "abc", "")] == [
        2,
        1,
        2,
        2,
        0,
    ]
    assert len(trie) == len({"", "a", "ab", "abc", "abé"})
