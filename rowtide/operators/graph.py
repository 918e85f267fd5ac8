"""Transitive closures in a logarithmic number of iterations, each materialized to shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.joins import lookup_join
from rowtide.storage.scratch import ScratchSpace, stored

#: Number of edges a task processes in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edge list (``a``, ``b``), ignoring self-loops.

    The component ID is its minimum node. Each iteration contracts every node into the one with the
    lowest hash that it is known to reach, at worst a neighbour. Reseeding the hash per iteration
    shrinks any graph, even a chain of ascending IDs, by a constant factor (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). The last iteration runs once the
    remaining edges fit in one chunk.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.save(edges.select("a", "b").filter("a <> b"))
        labelings = []
        while edges.count() > EDGES_PER_CHUNK:
            labelings.append(
                scratch.save(_label_by_min_hash(edges, seed=len(labelings)))
            )
            contracted = scratch.save(_contract_edges(edges, labelings[-1]))
            scratch.drop(edges)
            edges = contracted

        labels = _label_chunks(edges.coalesce(1), rank=F.col)
        if labelings:
            # Later iterations have fewer nodes, so reverse order joins the small tables first.
            for earlier_labels in reversed(labelings):
                labels = _relabel(earlier_labels, labels)
            labels = scratch.save(labels)
            min_nodes = labels.groupBy("label").agg(F.min("node").alias("least"))
            labels = lookup_join(labels, min_nodes, ["label"]).select("node", "least")
        return stored(labels.toDF("node", "component"))


def group_by_shared_tokens(member_tokens: DataFrame) -> DataFrame:
    """Group members that share a token, directly or transitively.

    ``member_tokens`` has ``member`` and ``token`` columns; null tokens create no edges. Returns one
    row per ``member``, with the minimum member connected to it as its ``component``.

    Each token's members are linked to its minimum member rather than pairwise, so the edge count
    stays linear instead of quadratic, even when millions of members share a token.
    """
    with ScratchSpace(member_tokens.sparkSession) as scratch:
        member_tokens = scratch.save(member_tokens.select("member", "token").distinct())
        with_token = member_tokens.filter("token IS NOT NULL")
        hubs = with_token.groupBy("token").agg(
            F.min("member").alias("b"), F.count("*").alias("n")
        )
        star_edges = lookup_join(with_token, hubs.filter("n > 1"), ["token"], "inner")
        components = connected_components(star_edges.withColumnRenamed("member", "a"))
        labelled = lookup_join(
            member_tokens.select("member").distinct(), components, {"node": "member"}
        )
        return stored(
            labelled.selectExpr("member", "coalesce(component, member) AS component")
        )


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``origin`` to its final ``destination``, given at most one link per origin.

    Returns ``origin``, ``destination`` and ``hops``; the last two are null if the path enters a
    cycle. Each iteration doubles the hops covered (pointer jumping). The shortest unresolved acyclic
    path always resolves in the next iteration, so if none resolves, only cycles remain.
    """
    with ScratchSpace(links.sparkSession) as scratch:
        first_hops = links.selectExpr(
            "origin", "destination", "1L AS hops", "false AS ended"
        )
        paths = scratch.save(first_hops)
        unresolved_count, previous_count = paths.count(), None
        while unresolved_count not in (0, previous_count):
            extended = scratch.save(_double_paths(paths))
            scratch.drop(paths)
            paths = extended
            unresolved_count, previous_count = (
                paths.filter("NOT ended").count(),
                unresolved_count,
            )
        result_columns = [
            F.when(F.col("ended"), F.col(name)).alias(name)
            for name in ("destination", "hops")
        ]
        return stored(paths.select("origin", *result_columns))


def _label_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node reachable within any one chunk of edges."""
    rank = partial(F.xxhash64, F.lit(seed))
    labels = _label_chunks(edges, rank)
    return labels.groupBy("node").agg(F.min_by("label", rank("label")).alias("label"))


def _label_chunks(edges: DataFrame, rank: Callable[[str], Column]) -> DataFrame:
    """Within each chunk of edges, label each node with the lowest-ranked node connected to it."""
    chunk_size = EDGES_PER_CHUNK

    # Nested functions are serialized by value, so executors do not need this package installed.
    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield pa.concat_batches(buffer)

    def find_roots(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
        """Return the minimum index connected to each node, using union-find with path compression."""
        root = np.arange(node_count)
        while not np.array_equal(root[a], root[b]):
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while not np.array_equal(root, root[root]):
                root = root[root]
        return root

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            endpoints = pa.concat_arrays([chunk["a"], chunk["b"]])
            ranks = pa.concat_arrays([chunk["rank_a"], chunk["rank_b"]])
            # Index nodes in rank order.
            nodes = endpoints.take(pc.sort_indices(ranks)).unique()
            a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            labels = nodes.take(find_roots(a, b, len(nodes)))
            yield pa.record_batch({"node": nodes, "label": labels})

    ranked = edges.withColumns(
        {f"rank_{endpoint}": rank(endpoint) for endpoint in "ab"}
    )
    return ranked.mapInArrow(label_partition, edges.toDF("node", "label").schema)


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, labels.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    endpoints = ("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
    return edges.filter("new_a <> new_b").selectExpr(*endpoints).distinct()


def _relabel(nodes: DataFrame, later: DataFrame) -> DataFrame:
    joined = lookup_join(nodes, later.toDF("label", "later_label"), ["label"])
    return joined.select("node", F.coalesce("later_label", "label").alias("label"))


def _double_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.select(
        "origin", F.struct("destination", "hops", "ended").alias("onward")
    )
    extended = lookup_join(
        paths.filter("NOT ended"), next_paths, {"origin": "destination"}
    ).selectExpr(
        "origin",
        "coalesce(onward.destination, destination) AS destination",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(onward.ended, true) AS ended",
    )
    return paths.filter("ended").unionByName(extended)
