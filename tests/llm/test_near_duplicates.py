from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rowtide.llm import jobs
from rowtide.llm.arrays import mix64
from rowtide.llm.chosen_path import ChosenPaths
from rowtide.llm.near_duplicates import NearDuplicates
from rowtide.llm.shingles import compute_minhash_signatures
from rowtide.llm.sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    documents,
    mutate_text,
    random_words,
    brute_force_components,
    random_text,
)
from tests.support.results import to_multiset, collect_rows, run_sql

HIGH_RECALL_CONFIG = ChosenPaths(0.8, recall=0.99999)
SMALL_LEAF_CONFIG = replace(HIGH_RECALL_CONFIG, leaf_size=6, strides=2, task_size=20)


def all_pairs_components(texts: list[str]) -> list[tuple]:
    shingles = [
        set(zip(*(text.split()[i:] for i in range(5)), strict=False)) for text in texts
    ]
    edges = (
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    component_ids = brute_force_components(range(len(shingles)), edges)
    return [
        (key, len(shingles[key]), root, key == root)
        for key, root in component_ids.items()
    ]


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, NEAR_DUPLICATE_GROUPS).to_pylist()
    result = collect_rows(jobs.group_near_duplicates(spark, small_dir))
    assert result == to_multiset(*(row.values() for row in expected))


@pytest.mark.parametrize(
    "finder",
    [
        NearDuplicates(HIGH_RECALL_CONFIG),
        NearDuplicates(replace(HIGH_RECALL_CONFIG, leaf_size=6), block_documents=24),
        NearDuplicates(SMALL_LEAF_CONFIG, block_documents=24, max_outer_blocks=0),
    ],
    ids=[
        "whole groups",
        "deep subtrees and split groups",
        "crowded nodes and loose groups",
    ],
)
def test_clusters_and_chains_near_threshold_match_brute_force(spark, finder):
    rng = Random(3)
    base = random_text(rng, 150)
    chain = [random_text(rng, 150)]
    cluster = [
        mutate_text(rng, base, rng.choice([1, 1, 1, 2, 3, 4, 6])) for _ in range(90)
    ]
    for _ in range(30):
        chain.append(mutate_text(rng, chain[-1], rng.choice([2, 3, 4])))
    texts = [*cluster, *chain, *cluster[:9], *(random_text(rng, 50) for _ in range(50))]
    rng.shuffle(texts)
    result = finder.components(documents(spark, enumerate(texts)))
    assert collect_rows(result) == to_multiset(*all_pairs_components(texts))


def test_pairs_at_similarity_threshold_reach_target_recall():
    paths = ChosenPaths(0.85, recall=0.95)
    num_pairs = 2000
    elements = mix64(np.arange(num_pairs * 200)).reshape(num_pairs, 200)
    signatures = compute_minhash_signatures([*elements[:, :185], *elements[:, 15:]])
    rows = np.repeat(np.arange(2 * num_pairs), paths.trees)
    nodes = np.tile(mix64(np.arange(paths.trees)), 2 * num_pairs)
    for _ in range(paths.strides):
        nodes, rows = paths.branch(nodes, rows, signatures)
    matched_rows = rows[(rows < num_pairs) & np.isin(nodes, nodes[rows >= num_pairs])]
    assert len(set(matched_rows)) / num_pairs > 0.93
    assert (signatures[:num_pairs] == signatures[num_pairs:]).mean() == pytest.approx(
        0.85, abs=0.005
    )


def test_handles_edge_case_rows_and_exact_threshold(spark):
    words = random_words(Random(1), 14)
    long_text = random_text(Random(2), 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Few words"),
        (5, "few\n\nWORDS"),
        (6, "few"),
    ]
    rows += [
        (7, "É a"),
        (8, "é a"),
        (4, "Few words"),
        (None, "few"),
        (9, "few"),
        (9, None),
    ]
    rows += [
        (10, " ".join(words)),
        (11, " ".join(words[:12])),
        (12, " ".join(words[3:])),
    ]
    rows += [(13, long_text), (14, f"{long_text} and more")]
    df = documents(spark, rows)
    finder = NearDuplicates(HIGH_RECALL_CONFIG)

    shingle_counts = [0, 0, 0, 1, 1, 1, 1, 1, 1, 10, 8, 7, 29_996, 29_998]
    duplicate_of = {5: 4, 9: 6, 11: 10, 14: 13}
    assert collect_rows(finder.components(df)) == to_multiset(
        *(
            (key, n, duplicate_of.get(key, key), key not in duplicate_of)
            for key, n in enumerate(shingle_counts, 1)
        )
    )
    expected_df = documents(spark, [row for row in rows if row[0] not in duplicate_of])
    assert collect_rows(finder.drop(df)) == collect_rows(expected_df)
    assert finder.components(documents(spark, [])).isEmpty()
