"""Chosen Path trees for bucketing similar sets into small candidate groups.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join", 2018. Each node
samples ``1 / threshold`` signature columns on average and routes its members to child nodes by
their token in each sampled column. Two sets at the similarity threshold therefore share one child
on average at every depth, while dissimilar sets quickly diverge.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.execution import union_all
from rowtide.llm.arrays import to_byte_buffer, mix64, run_offsets, union_components
from rowtide.llm.shingles import SIGNATURE_SIZE
from rowtide.llm.tasks import Batches, Columns, map_batches, map_groups
from rowtide.operators.joins import lookup_join
from rowtide.storage.scratch import ScratchSpace

_FORK_SEED, _FIRST_SEED, _SECOND_SEED = 6, 7, 8
# Fraction of the false negative budget (1 - recall) allocated to the sketch filter.
_SKETCH_FALSE_NEGATIVE_RATE = 0.01


@dataclass(frozen=True)
class ChosenPaths:
    """A forest sized so that a pair at ``threshold`` shares a leaf with probability ``recall``.

    Node sizes are checked every ``stride`` levels, and nodes larger than ``leaf_size`` are split
    further, up to ``strides`` times. The recall guarantee holds at the maximum depth. Most pairs
    share a leaf after one stride or exceed the threshold, so their false negative rate is much
    lower. Nodes larger than ``task_size`` are split by Spark; the rest are expanded in one task.
    """

    threshold: float
    recall: float = 0.999
    leaf_size: int = 512
    stride: int = 4
    strides: int = 3
    task_size: int = 16_384

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must be from 0.5 to 1, and the recall between 0 and 1"
            )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch columns for two sets to be a candidate pair."""
        below_cutoff = (
            np.cumsum(self._agreement_odds)
            <= (1 - self.recall) * _SKETCH_FALSE_NEGATIVE_RATE
        )
        return int(below_cutoff.sum())

    @cached_property
    def trees(self) -> int:
        """Number of trees needed to reach the target recall.

        A pair's shared nodes form a branching process; its survival probability is computed exactly.
        """
        agreements = np.arange(SIGNATURE_SIZE + 1)
        survival_prob = (agreements >= self.min_agreement).astype(float)
        for _ in range(self.stride * self.strides):
            miss_prob = 1 - survival_prob * agreements / SIGNATURE_SIZE
            survival_prob = (
                1 - (1 - self._fork_odds) * miss_prob - self._fork_odds * miss_prob**2
            )
        pmf = self._agreement_odds
        return next(
            n for n in count(1) if pmf @ (1 - survival_prob) ** n <= 1 - self.recall
        )

    def subtrees(self, signatures: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return one row per ``member`` of each node that fits in a task or is at maximum depth.

        ``signatures`` must have ``member`` and ``signature`` columns. The result includes each
        ``node``'s ``size``, smallest member (``least``) and ``strides_left``. Only two integers per
        row are shuffled, after which singleton nodes (the majority) are pruned. Leaves with
        identical members are deduplicated.
        """
        roots = F.array(
            *map(F.lit, mix64(np.arange(self.trees)).view(np.int64).tolist())
        )
        frontier = signatures.select("member", "signature", roots.alias("nodes"))
        results = []
        fits_in_task = F.col("size") <= self.task_size
        for strides_left in reversed(range(self.strides)):
            children = scratch.save(
                map_batches(frontier, self._descend, "node long, member long")
            )
            assignments = scratch.save(
                lookup_join(children, self._shared_nodes(children), ["node"], "inner")
            )
            scratch.drop(children)
            assignments = assignments.withColumn("strides_left", F.lit(strides_left))
            results.append(
                assignments.filter(fits_in_task) if strides_left else assignments
            )
            if assignments.filter(~fits_in_task).isEmpty():
                break
            oversized_by_member = assignments.filter(~fits_in_task).groupBy("member")
            frontier = oversized_by_member.agg(F.collect_list("node").alias("nodes"))
            frontier = frontier.join(signatures.select("member", "signature"), "member")
        return union_all(results)

    def candidate_edges(self, subtrees: DataFrame, signatures: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) that connect all members of a leaf with matching sketches.

        Each subtree emits fewer edges than it has members. Members of a node that is still
        oversized at maximum depth already share so many tokens that they are all connected.
        """
        fits_in_task = F.col("size") <= self.task_size
        is_leaf = F.col("size") <= self.leaf_size
        planes = F.substring(
            "signature", 1, F.when(is_leaf, 1).otherwise(2) * SIGNATURE_SIZE
        )
        with_signatures = subtrees.filter(fits_in_task).join(
            signatures.select("member", "signature"), "member"
        )
        projected = with_signatures.select(
            "node", "member", "strides_left", planes.alias("signature")
        )
        subtree_edges = map_groups(projected, "node", self._compare, "a long, b long")
        oversized_edges = subtrees.filter(~fits_in_task).selectExpr(
            "member AS a", "least AS b"
        )
        return subtree_edges.unionByName(oversized_edges).distinct()

    def branch(
        self, nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route the given rows of ``tokens`` to descendant nodes ``stride`` levels down."""
        for _ in range(self.stride):
            is_fork = mix64(nodes, _FORK_SEED) < self._fork_odds * 2.0**64
            split_hashes = np.concatenate(
                [mix64(nodes, _FIRST_SEED), mix64(nodes[is_fork], _SECOND_SEED)]
            )
            rows = np.concatenate([rows, rows[is_fork]])
            nodes = mix64(
                split_hashes ^ tokens[rows, split_hashes % np.uint64(SIGNATURE_SIZE)]
            )
        return nodes, rows

    @property
    def _fork_odds(self) -> float:
        return 1 / self.threshold - 1

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """Binomial PMF of the number of matching signature columns for a pair at the threshold."""
        n, p = SIGNATURE_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _shared_nodes(self, assignments: DataFrame) -> DataFrame:
        node_stats = assignments.groupBy("node").agg(
            F.count("*").alias("size"),
            F.min("member").alias("least"),
            F.bit_xor("member").alias("content"),
        )
        dedup_key = F.when(F.col("size") <= self.leaf_size, F.col("content")).otherwise(
            F.col("node")
        )
        grouped = node_stats.filter("size > 1").groupBy(
            dedup_key.alias("content"), "size", "least"
        )
        return grouped.agg(F.min("node").alias("node")).drop("content")

    def _descend(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            nodes, rows = self.branch(
                batch["nodes"].flatten().to_numpy(),
                batch["nodes"].value_parent_indices().to_numpy(),
                from_byte_planes(to_byte_buffer(batch["signature"])[0]),
            )
            yield {"node": nodes.view(np.int64), "member": batch["member"].take(rows)}

    def _compare(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = to_byte_buffer(batch["signature"])
            planes = data.reshape(-1, SIGNATURE_SIZE)
            sketch_idx = offsets[:-1] // SIGNATURE_SIZE
            members, member_idx = np.unique(
                batch["member"].to_numpy(), return_inverse=True
            )
            roots = np.arange(len(members))
            strides_left = batch["strides_left"].to_numpy()
            nodes = batch["node"].to_numpy()
            rows = np.arange(len(batch))
            for depth in range(self.strides):
                node_offsets = run_offsets(nodes)
                is_leaf = np.repeat(
                    np.diff(node_offsets) <= self.leaf_size, np.diff(node_offsets)
                )
                leaf_rows = rows[is_leaf]
                roots = self._unite_alike(
                    roots,
                    nodes[is_leaf],
                    member_idx[leaf_rows],
                    planes[sketch_idx[leaf_rows]],
                )
                at_max_depth = ~is_leaf & (strides_left[rows] == depth)
                first_rows = np.repeat(rows[node_offsets[:-1]], np.diff(node_offsets))
                roots = union_components(
                    roots,
                    member_idx[rows[at_max_depth]],
                    member_idx[first_rows[at_max_depth]],
                )

                nodes = nodes[~is_leaf & ~at_max_depth]
                rows = rows[~is_leaf & ~at_max_depth]
                tokens = from_byte_planes(planes[sketch_idx[rows, None] + np.arange(2)])
                nodes, source_idx = self.branch(nodes, np.arange(len(rows)), tokens)
                nodes, rows = np.sort(nodes), rows[source_idx[np.argsort(nodes)]]
            non_roots = np.flatnonzero(roots != np.arange(len(members)))
            yield {"a": members[non_roots], "b": members[roots[non_roots]]}

    def _unite_alike(
        self,
        roots: np.ndarray,
        leaf_ids: np.ndarray,
        member_idx: np.ndarray,
        sketches: np.ndarray,
    ) -> np.ndarray:
        """Union pairs with matching sketches in each leaf, skipping already connected pairs."""
        rows = np.arange(len(leaf_ids))
        for offset in range(1, self.leaf_size):
            rows = rows[rows + offset < len(leaf_ids)]
            if not len(rows := rows[leaf_ids[rows] == leaf_ids[rows + offset]]):
                break
            unconnected = rows[
                roots[member_idx[rows]] != roots[member_idx[rows + offset]]
            ]
            match_bits = (sketches[unconnected] == sketches[unconnected + offset]).view(
                np.uint64
            )
            matched = unconnected[
                np.bitwise_count(match_bits).sum(axis=1) >= self.min_agreement
            ]
            roots = union_components(
                roots, member_idx[matched], member_idx[matched + offset]
            )
        return roots


def to_byte_planes(tokens: np.ndarray) -> np.ndarray:
    """Lay out each signature as all low bytes, then all high bytes. The low bytes are the sketch."""
    return np.hstack([tokens.astype(np.uint8), (tokens >> 8).astype(np.uint8)])


def from_byte_planes(data: np.ndarray) -> np.ndarray:
    planes = data.reshape(-1, 2, SIGNATURE_SIZE).astype(np.uint16)
    return planes[:, 0] | planes[:, 1] << 8
