import math

import numpy as np
import pytest

from rowtide.execution import create_small_dataframe
from rowtide.llm import jobs
from rowtide.llm.hnsw import Graph
from rowtide.llm.vector_duplicates import VectorDuplicates
from tests.llm.support import (
    brute_force_components,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support.results import to_multiset, collect_rows

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema)
    ).repartition(3)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_duplicates(rows) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    component_ids = brute_force_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), strict=True)
    return [
        (key, degree, component_ids[key], key == component_ids[key])
        for key, degree in degrees
    ]


def make_clustered_rows() -> list[tuple]:
    """Generate singletons, dense and sparse clusters, near-threshold pairs and exact duplicates."""
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((900, 32))
    cluster_ids = np.concatenate(
        [np.zeros(300, int), np.ones(150, int), np.arange(2, 252)]
    )
    noise_scale = np.repeat([0.05, 0.27, 0.38], [300, 150, 250])[:, None]
    perturbed = centres[cluster_ids] + noise_scale * rng.standard_normal((700, 32))
    vectors = rng.permutation(
        np.vstack([centres, perturbed, perturbed[::9], centres[[5] * 40]])
    )
    return [
        (3 * key, vector.tolist(), int(key % 8 == 0))
        for key, vector in enumerate(vectors)
    ]


def test_hnsw_finds_ten_nearest_neighbours_with_high_recall():
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((3200, 32))).astype(
        np.float32
    )
    graph = Graph.build(vectors[:3000], degree=16, beam=32)
    queries = vectors[3000:]
    nearest = np.argsort(-queries @ graph.vectors.T)[:, :10]

    def compute_recall(beam):
        return (
            (graph.search(queries, beam)[0][:, None] == nearest[..., None])
            .any(axis=2)
            .mean()
        )

    assert len(graph.layers) == 3
    assert compute_recall(10) < compute_recall(64) > 0.95


def test_job_matches_brute_force(spark, small_dir):
    rows = read_stored_rows(small_dir, "embeddings", "vec_id", "embedding", "label")
    result = jobs.group_similar_embeddings(spark, small_dir)
    assert collect_rows(result.select(*COLUMNS)) == to_multiset(
        *brute_force_duplicates(rows)
    )


@pytest.mark.parametrize("shard_size", [400, 16_384])
def test_finds_clusters_and_pairs_within_and_across_shards(spark, shard_size):
    rows = make_clustered_rows()
    result = VectorDuplicates(shard_size=shard_size).components(embeddings(spark, rows))
    actual = sorted(result.select(*COLUMNS).collect())
    expected = sorted(brute_force_duplicates(rows))
    assert all(
        approx[1] <= exact[1] for approx, exact in zip(actual, expected, strict=True)
    )
    assert (to_multiset(*actual) & to_multiset(*expected)).total() >= 0.995 * len(rows)


def test_beam_widens_to_reach_target_recall_on_low_quality_graph(spark):
    rows = make_clustered_rows()
    finder = VectorDuplicates(degree=3, build_beam=4, first_beam=1)
    result = finder.components(embeddings(spark, rows)).collect()
    assert all(row.beam > 1 and row.audited_recall >= finder.recall for row in result)
    expected_link_count = sum(row[1] for row in brute_force_duplicates(rows))
    assert sum(row.n_links for row in result) >= 0.98 * expected_link_count


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    singletons += [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1), ([5.0], 1)]
    singletons.append(([0.9299999, -math.sqrt(1 - 0.9299999**2)], 1))
    rows = [(key, *row) for key, row in enumerate(singletons, 10)]
    rows += [(1, [1.0, 0.0], 1)] * 2 + [
        (2, [1e200, 0.0], 1),
        (2, None, 1),
        (None, [1.0, 0.0], 1),
    ]
    rows.append((3, [0.9300001, math.sqrt(1 - 0.9300001**2)], 1))

    result = VectorDuplicates().components(embeddings(spark, rows)).select(*COLUMNS)
    unlinked = ((key, 0, key, True) for key in range(10, 10 + len(singletons)))
    assert collect_rows(result) == to_multiset(
        (1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *unlinked
    )
    assert VectorDuplicates().components(embeddings(spark, [])).isEmpty()
