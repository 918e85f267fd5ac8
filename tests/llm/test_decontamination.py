from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.execution import create_small_dataframe
from rowtide.llm import jobs
from rowtide.llm.decontamination import Decontaminator, lcs_lengths
from rowtide.llm.latent_space import (
    PASSAGE_WORDS,
    NUM_TERMS,
    fit_latent_space,
    build_term_rows,
)
from rowtide.llm.words import tokenize_without_punctuation
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.results import to_multiset, collect_rows

WORD_IDS = st.lists(st.integers(0, 4), max_size=80)


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "item_id long, text string, solution string"
        )
    )


def find_leaked_pairs(decontaminator, documents_df, benchmark_df):
    return collect_rows(
        decontaminator.leaks(documents_df, benchmark_df).select("doc_id", "item_id")
    )


@settings(deadline=None, database=None)
@given(WORD_IDS, WORD_IDS)
def test_lcs_lengths_match_dynamic_programming_reference(query, text):
    row = [0] * (len(text) + 1)
    for word in query:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                prev_row[i] + 1 if word == text_word else max(prev_row[i + 1], row[i])
            )
    assert list(lcs_lengths(query, [text])) == [row[-1]]


def test_svd_matches_dense_decomposition(spark, tiny_dir):
    rows = read_stored_rows(tiny_dir, "documents", "doc_id", "text")[:40]
    space = fit_latent_space(documents(spark, rows), dimensions=16, power_iterations=3)

    words = tokenize_without_punctuation(pa.array([text for _, text in rows]))
    passages, _ = build_term_rows(words.hashes(), words.offsets, PASSAGE_WORDS)
    has_term = np.stack(
        [
            np.bincount(terms, minlength=NUM_TERMS + 1)[:NUM_TERMS] > 0
            for terms in passages
        ]
    )
    matrix = has_term * np.log1p(len(has_term) / np.maximum(has_term.sum(axis=0), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix @ matrix.T)
    assert np.allclose(
        space.singular_values[:3], np.sqrt(eigenvalues[::-1][:3]), rtol=0.03
    )
    top_singular_vector = eigenvectors[:, -1] @ matrix / np.sqrt(eigenvalues[-1])
    assert abs(top_singular_vector @ space.singular_vectors[:NUM_TERMS, 0]) > 0.98


def test_job_flags_documents_containing_benchmark_items(spark, small_dir):
    items = read_stored_rows(small_dir, "benchmark", "item_id", "text")
    expected = {
        doc_id: sorted(item_id for item_id, item in items if item in text)
        for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
    }
    result = jobs.flag_benchmark_leaks(spark, small_dir).collect()
    assert {row.doc_id: row.item_ids for row in result} == expected and any(
        expected.values()
    )
    assert all(row.contaminated == bool(row.item_ids) for row in result)


def test_detects_all_verbatim_and_most_reworded_items_at_any_offset(spark, small_dir):
    rng = Random(8)
    items = read_stored_rows(small_dir, "benchmark", "item_id", "text")
    texts = [text for (text,) in read_stored_rows(small_dir, "documents", "text")]
    clean_docs = [
        text.split(" ") for text in texts if not any(item in text for _, item in items)
    ]
    rows, verbatim, reworded = [], [], []
    for doc_id, words in enumerate(clean_docs):
        (item_id, item), is_verbatim = (
            items[doc_id % len(items)],
            doc_id < len(clean_docs) // 2,
        )
        injected_text = (
            item if is_verbatim else mutate_text(rng, item, len(item.split(" ")) // 5)
        )
        offset = rng.randint(0, len(words))
        rows.append(
            (doc_id, " ".join([*words[:offset], injected_text, *words[offset:]]))
        )
        (verbatim if is_verbatim else reworded).append((doc_id, item_id))

    benchmark_df = benchmark(spark, [(*item, None) for item in items])
    leaks = find_leaked_pairs(
        Decontaminator(block_bytes=5000), documents(spark, rows), benchmark_df
    )
    assert to_multiset(*verbatim) <= leaks <= to_multiset(*verbatim, *reworded)
    assert (leaks & to_multiset(*reworded)).total() >= 0.95 * len(reworded)


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    rng = Random(2)
    question = random_text(rng, 40).split(" ")
    filler = random_text(rng, 100)
    paraphrase = " ".join([*question[:20], random_text(rng, 20)])
    scattered = " ".join(f"{word} {random_text(rng, 6)}" for word in question)
    rows = [
        (1, f"{filler} {paraphrase} It is forty-two."),
        (2, f"{filler} {paraphrase}"),
        (3, scattered),
    ]
    rows += [(4, f"{filler} forty two"), (5, " ".join(reversed(question)))]
    rows += [(doc_id, random_text(rng, 300)) for doc_id in range(10, 40)]
    benchmark_df = benchmark(spark, [(7, " ".join(question), "Forty two")])
    decontaminator = Decontaminator(answer_column="solution")
    assert find_leaked_pairs(
        decontaminator, documents(spark, rows), benchmark_df
    ) == to_multiset((1, 7))


def test_detects_long_excerpt_from_any_position_in_item(spark):
    rng = Random(5)
    short_item, long_item = (random_text(rng, size).split(" ") for size in (59, 300))
    excerpts = [(1, " ".join(short_item[10:45])), (2, " ".join(long_item[60:239]))]
    excerpts += [(2, " ".join(long_item[start : start + 24])) for start in range(277)]
    excerpts.append((2, mutate_text(rng, " ".join(long_item[100:130]), 2)))
    negatives = [" ".join(long_item[50:71]), " ".join(reversed(long_item[50:100]))]
    negatives.append(
        " ".join(f"{word} {random_text(rng, 1)}" for word in long_item[50:100])
    )
    injected_texts = enumerate([*(excerpt for _, excerpt in excerpts), *negatives])
    rows = [
        (doc_id, f"{random_text(rng, doc_id % 37)} {text} {random_text(rng, 80)}")
        for doc_id, text in injected_texts
    ]
    benchmark_df = benchmark(
        spark, [(1, " ".join(short_item), None), (2, " ".join(long_item), None)]
    )
    leaks = find_leaked_pairs(Decontaminator(), documents(spark, rows), benchmark_df)
    assert leaks == to_multiset(*enumerate(item_id for item_id, _ in excerpts))


def test_handles_edge_case_rows(spark):
    item = random_text(Random(1), 30)
    short_item = "only five words stand here"
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (20, "shares its id"),
        (23, "one"),
    ]
    contaminated = [
        (20, item.upper()),
        (None, item),
        *[(21, f"{item}!")] * 2,
        (24, f"So, {short_item}."),
    ]
    contaminated.append((22, f"{random_text(Random(3), 100_000)} {item}"))
    items = [(1, item), (1, item), (None, short_item), (2, None), (3, ""), (4, "one")]
    benchmark_df = benchmark(spark, [(*row, None) for row in items])
    decontaminator = Decontaminator()

    documents_df = documents(spark, clean + contaminated)
    assert collect_rows(
        decontaminator.drop(documents_df, benchmark_df)
    ) == collect_rows(documents(spark, clean))
    assert decontaminator.leaks(documents_df, benchmark(spark, [])).isEmpty()
    assert decontaminator.drop(documents(spark, []), benchmark_df).isEmpty()
    assert decontaminator.drop(documents(spark, [(1, None)]), benchmark_df).count() == 1
