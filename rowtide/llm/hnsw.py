"""Hierarchical navigable small-world (HNSW) index over one shard of unit vectors.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs", 2018. Inserts and searches are batched so that each step
is one vectorised operation. Input vectors must be in random order: each layer holds the first
``1 / degree`` of the layer below, which is then equivalent to assigning levels at random.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from rowtide.llm.arrays import (
    distinct,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)

#: Number of vectors inserted or searched per batch.
BATCH_SIZE = 512

_NO_NEIGHBOUR = -1


@dataclass(frozen=True)
class Graph:
    """HNSW graph. ``layers[0]`` holds the adjacency lists of all ``vectors``, padded with -1."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Graph:
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        layers = [
            np.full((size, degree), _NO_NEIGHBOUR, np.int32) for size in sizes[1:]
        ]
        graph = cls(
            vectors,
            [np.full((len(vectors), 2 * degree), _NO_NEIGHBOUR, np.int32), *layers],
        )

        inserted = 0
        for level in reversed(range(len(sizes))):
            while inserted < sizes[level]:
                end = min(
                    sizes[level], inserted + min(BATCH_SIZE, max(degree, inserted // 2))
                )
                graph._insert(np.arange(inserted, end), level, degree, beam)
                inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``beam`` approximate nearest neighbours per query, unsorted, with similarities."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for adjacency in self.layers[:0:-1]:
            entry_points, _ = self._search_layer(adjacency, queries, entry_points, 1)
        return self._search_layer(self.layers[0], queries, entry_points, beam)

    def within(
        self, queries: np.ndarray, beam: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a range search and return the indices of the matched queries and matching nodes.

        A match has a similarity of at least ``threshold``. Starting from the beam search results,
        edges are traversed in both directions while they lead to matches, so a cluster of any size
        is retrieved in full regardless of the beam width.
        """
        nearest, similarities = self.search(queries, beam)
        is_match = similarities >= threshold
        query_ids = np.flatnonzero(is_match.any(axis=1))
        frontier = distinct(nearest[is_match])
        neighbours, offsets = self._undirected
        is_visited = np.zeros(len(self.vectors), bool)
        matches = [frontier]
        is_visited[frontier] = True
        while len(frontier):
            counts = offsets[frontier + 1] - offsets[frontier]
            candidates = distinct(neighbours[concat_ranges(offsets[frontier], counts)])
            candidates = candidates[~is_visited[candidates]]
            is_visited[candidates] = True
            frontier = candidates[
                (self.vectors[candidates] @ queries[query_ids].T >= threshold).any(
                    axis=1
                )
            ]
            matches.append(frontier)
        return query_ids, np.concatenate(matches)

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        sources, slots = np.nonzero(self.layers[0] != _NO_NEIGHBOUR)
        targets = self.layers[0][sources, slots]
        sources, targets = np.append(sources, targets), np.append(targets, sources)
        counts = np.bincount(sources, minlength=len(self.vectors))
        return targets[np.argsort(sources)], lengths_to_offsets(counts)

    def _insert(
        self, nodes: np.ndarray, top_level: int, degree: int, beam: int
    ) -> None:
        queries = self.vectors[nodes]
        # Nodes in the same batch are not in the graph yet, so compare them by brute force.
        batch_scores = queries @ queries.T
        np.fill_diagonal(batch_scores, -np.inf)
        batch_neighbours = _top_k(
            np.broadcast_to(nodes, batch_scores.shape), batch_scores, beam
        )[0]

        nearest = np.full((len(nodes), 1), 0 if nodes[0] else _NO_NEIGHBOUR, np.int32)
        for level, adjacency in reversed(list(enumerate(self.layers))):
            nearest, _ = self._search_layer(
                adjacency, queries, nearest, beam if level <= top_level else 1
            )
            if level <= top_level:
                selected = self._diverse(
                    nodes, np.hstack([nearest, batch_neighbours]), degree, beam
                )
                adjacency[nodes, : selected.shape[1]] = selected
                self._link_back(adjacency, nodes, selected)

    def _search_layer(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search one layer, expanding each query's best unexpanded node until none remain."""
        nearest = np.full((len(queries), beam), _NO_NEIGHBOUR, np.int32)
        nearest[:, : entry_points.shape[1]] = entry_points
        scores = self._similarities(queries, nearest)
        is_open = nearest != _NO_NEIGHBOUR
        # The padding value -1 indexes the extra column, so it always counts as visited.
        is_visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        is_visited[:, _NO_NEIGHBOUR] = True
        np.put_along_axis(is_visited, nearest, True, axis=1)

        while len(rows := np.flatnonzero(is_open.any(axis=1))):
            best = np.where(is_open[rows], scores[rows], -np.inf).argmax(axis=1)
            is_open[rows, best] = False
            neighbours = adjacency[nearest[rows, best]]
            neighbours[is_visited[rows[:, None], neighbours]] = _NO_NEIGHBOUR
            is_visited[rows[:, None], neighbours] = True

            merged_scores = np.hstack(
                [scores[rows], self._similarities(queries[rows], neighbours)]
            )
            top_indices = np.argpartition(-merged_scores, beam - 1, axis=1)[:, :beam]
            top_indices += np.arange(len(rows))[:, None] * merged_scores.shape[1]
            scores[rows] = merged_scores.take(top_indices)
            nearest[rows] = np.hstack([nearest[rows], neighbours]).take(top_indices)
            is_open[rows] = np.hstack(
                [is_open[rows], neighbours != _NO_NEIGHBOUR]
            ).take(top_indices)
        return nearest, scores

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, k: int, beam: int
    ) -> np.ndarray:
        """Select up to ``k`` neighbours per node with the HNSW diversity heuristic.

        A candidate is pruned if it is closer to an already selected neighbour than to the node.
        This prevents all edges of a node in a dense cluster from pointing into that cluster.
        """
        candidates, scores = _top_k(
            candidates, self._similarities(self.vectors[nodes], candidates), beam
        )
        vectors = self.vectors[candidates]
        is_dominated = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_selected = candidates != _NO_NEIGHBOUR
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                is_dominated[:, rank, rank + 1 :] & is_selected[:, [rank]]
            )
        return _top_k(candidates, np.where(is_selected, scores, -np.inf), k)[0]

    def _link_back(
        self, adjacency: np.ndarray, nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add the reverse of each new edge and prune adjacency lists that exceed capacity."""
        rows, slots = np.nonzero(selected != _NO_NEIGHBOUR)
        sources = nodes[rows]
        targets = selected[rows, slots]
        new_edges = np.flatnonzero((adjacency[targets] != sources[:, None]).all(axis=1))
        if not len(new_edges):
            return
        new_edges = new_edges[np.lexsort((slots[new_edges], targets[new_edges]))]
        sources = sources[new_edges]
        targets = targets[new_edges]
        capacity = adjacency.shape[1]
        offsets = run_offsets(targets)
        unique_targets = targets[offsets[:-1]]
        segment_ids = offsets_to_segment_ids(offsets)
        ranks = concat_ranges(0, np.diff(offsets))
        incoming = np.full(
            (len(unique_targets), min(capacity, ranks.max() + 1)),
            _NO_NEIGHBOUR,
            np.int32,
        )
        within_capacity = ranks < capacity
        incoming[segment_ids[within_capacity], ranks[within_capacity]] = sources[
            within_capacity
        ]

        candidates = -np.sort(-np.hstack([adjacency[unique_targets], incoming]), axis=1)
        adjacency[unique_targets] = candidates[:, :capacity]
        overflow_rows = np.flatnonzero(candidates[:, capacity] != _NO_NEIGHBOUR)
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            batch = overflow_rows[start : start + BATCH_SIZE]
            adjacency[unique_targets[batch]] = self._diverse(
                unique_targets[batch], candidates[batch], capacity, 2 * capacity
            )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        scores[nodes == _NO_NEIGHBOUR] = -np.inf
        return scores


def _top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` nodes per row and their scores, in descending score order."""
    order = np.argsort(-scores, axis=1)[:, :k]
    scores = np.take_along_axis(scores, order, axis=1)
    return (
        np.where(
            scores > -np.inf, np.take_along_axis(nodes, order, axis=1), _NO_NEIGHBOUR
        ),
        scores,
    )
