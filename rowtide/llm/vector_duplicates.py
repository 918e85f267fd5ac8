"""Cluster near-duplicate embeddings using one HNSW index per shard, with audited recall.

Identical vectors are deduplicated first. The remaining vectors of each label are hash-partitioned
into shards of bounded size, whose graphs are written to shared storage. Each shard is then queried
with its own vectors and those of every later shard, so each pair is considered once. Tasks return
link counts and spanning forests rather than all matching pairs.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.arrays import mix64, run_offsets, union_components
from rowtide.llm.hnsw import BATCH_SIZE, Graph
from rowtide.llm.shards import create_file, open_file
from rowtide.llm.tasks import Batches, Columns, map_batches, map_groups
from rowtide.operators.graph import connected_components
from rowtide.operators.joins import lookup_join
from rowtide.storage.scratch import ScratchSpace, stored

# Search slightly below the threshold: the search uses single precision, and traversing near misses
# can lead to more matches.
_SIMILARITY_MARGIN = 0.03
_FINDINGS_SCHEMA = "first long, root long, links long, beam int, audited_recall double"


@dataclass(frozen=True)
class _Shard:
    """A shard of distinct vectors, each with its minimum id and row count."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray]

    @cached_property
    def units(self) -> np.ndarray:
        return _l2_normalize(self.vectors)

    @cached_property
    def graph(self) -> Graph:
        return Graph(self.units.astype(np.float32), self.layers)

    def save(self, path: str) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, self.ids, self.copies, self.vectors, *self.layers)
        with create_file(path) as file:
            file.write(buffer.getbuffer())

    @classmethod
    def load(cls, path: str) -> _Shard:
        with open_file(path) as file:
            ids, copies, vectors, *layers = np.load(io.BytesIO(file.read())).values()
        return cls(ids, copies, vectors, layers)


@dataclass(frozen=True)
class VectorDuplicates:
    """Links vectors with the same ``label`` and float64 cosine similarity >= ``threshold``.

    The beam width starts at ``first_beam`` and doubles until two audits of ``audit_size`` queries
    reach the target ``recall``. The first uses synthetic queries at exactly the threshold
    similarity to a shard's vectors, so it is informative even when duplicates are rare. The second
    compares a sample of real queries against brute-force results. The search falls back to brute
    force when the beam width reaches the shard size.
    """

    threshold: float = 0.93
    recall: float = 0.995
    shard_size: int = 16_384
    degree: int = 16
    build_beam: int = 32
    first_beam: int = 16
    audit_size: int = 400

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return ``n_links``, ``component_id`` and a ``kept`` flag for each distinct ``vec_id``.

        The component id is the minimum id in the connected component, and that vector is kept.
        ``beam`` is the maximum beam width and ``audited_recall`` the minimum recall across the
        searches that reported the vector.

        A row has no links if its label is null or its ``embedding`` is null, empty, all zeros or
        contains a null or non-finite value. Vectors of different dimensions are never linked. Rows
        are deduplicated by id, keeping the valid one with the highest hash. Rows with a null id are
        dropped. Empty input produces empty output. Other columns are ignored.
        """
        fingerprinted = _add_fingerprints(embeddings)
        with ScratchSpace(embeddings.sparkSession) as scratch:
            members = scratch.save(
                fingerprinted.groupBy("vec_id").agg(F.max("print").alias("print"))
            )
            exact_groups = scratch.save(
                members.dropna()
                .groupBy("print")
                .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
            )
            folder = scratch.new_folder()
            shards = scratch.save(
                self._build_shards(fingerprinted, exact_groups, folder)
            )
            search_results = scratch.save(self._query_shards(shards, folder))

            totals = search_results.groupBy("first").agg(
                F.sum("links").alias("links"),
                F.max("beam").alias("beam"),
                F.min("audited_recall").alias("audited_recall"),
            )
            components = connected_components(
                search_results.selectExpr("first AS a", "root AS b")
            )
            exact_groups = lookup_join(
                exact_groups.join(totals, "first"), components, {"node": "first"}
            )
            component_id = F.coalesce("component", "first", "vec_id")
            return stored(
                lookup_join(members, exact_groups, ["print"]).select(
                    "vec_id",
                    F.zeroifnull(F.col("links") + F.col("copies") - 1).alias("n_links"),
                    component_id.alias("component_id"),
                    (component_id == F.col("vec_id")).alias("kept"),
                    "beam",
                    "audited_recall",
                )
            )

    def _build_shards(
        self, fingerprinted: DataFrame, exact_groups: DataFrame, folder: str
    ) -> DataFrame:
        shard_counts = exact_groups.groupBy("print.space").agg(
            F.ceil(F.count("*") / self.shard_size).alias("shards")
        )
        with_shard_counts = lookup_join(
            exact_groups, shard_counts, {"space": "print.space"}, "inner"
        )
        shard_id = F.xxhash64("print.space", F.pmod("print.low", "shards")).alias(
            "shard"
        )
        vectors = (
            fingerprinted.select("print", "embedding")
            .dropna()
            .dropDuplicates(["print"])
        )
        sharded = vectors.join(with_shard_counts, "print").select(
            "print.space", shard_id, "first", "copies", "embedding"
        )
        task = partial(self._build, folder)
        return map_groups(sharded, "shard", task, "space long, shard long, beam int")

    def _query_shards(self, shards: DataFrame, folder: str) -> DataFrame:
        query_shards = shards.selectExpr("space", "shard AS asker")
        shard_pairs = shards.join(query_shards, "space").filter("asker >= shard")
        # Shard pairs are tiny rows but expensive to process; AQE would coalesce them into few tasks.
        num_partitions = int(
            shards.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = shard_pairs.repartition(num_partitions, "shard", "asker")
        return map_batches(
            repartitioned, partial(self._query, folder), _FINDINGS_SCHEMA
        )

    def _build(self, folder: str, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start, end in pairwise(run_offsets(batch["shard"].to_numpy())):
                rows = batch.take(
                    start + np.argsort(mix64(batch["first"].to_numpy()[start:end]))
                )
                vectors = rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
                graph = Graph.build(
                    _l2_normalize(vectors).astype(np.float32),
                    self.degree,
                    self.build_beam,
                )
                ids = rows["first"].to_numpy()
                copies = rows["copies"].to_numpy()
                shard = _Shard(ids, copies, vectors, graph.layers)
                shard.save(f"{folder}/{rows['shard'][0]}.npz")
                beam = self._probed_beam(shard)
                yield {
                    "space": rows["space"][:1],
                    "shard": rows["shard"][:1],
                    "beam": [beam],
                }

    def _probed_beam(self, shard: _Shard) -> int:
        rng = np.random.default_rng(0)
        targets = rng.integers(len(shard.ids), size=self.audit_size)
        target_vectors = shard.graph.vectors[targets]
        orthogonal = rng.standard_normal(target_vectors.shape, np.float32)
        orthogonal -= target_vectors * (orthogonal * target_vectors).sum(
            axis=1, keepdims=True
        )
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6
        )
        probes = (
            self.threshold * target_vectors
            + (1 - self.threshold**2) ** 0.5 * orthogonal
        )

        beam = self.first_beam
        while beam < len(shard.ids):
            neighbors, scores = shard.graph.search(probes, beam)
            is_hit = (neighbors == targets[:, None]) | (
                scores >= self.threshold - _SIMILARITY_MARGIN
            )
            if is_hit.any(axis=1).mean() >= self.recall:
                break
            beam *= 2
        return beam

    def _audited_beam(
        self, shard: _Shard, query_shard: _Shard, beam: int
    ) -> tuple[int, float]:
        """Return a beam width that meets the recall target on sampled queries, and its recall."""
        sample = np.random.default_rng(1).permutation(len(query_shard.ids))[
            : self.audit_size
        ]
        is_link = query_shard.units[sample] @ shard.units.T >= self.threshold
        is_link &= query_shard.ids[sample, None] != shard.ids
        while is_link.any() and beam < len(shard.ids):
            rows, nodes = self._candidates(shard, query_shard.units[sample], beam)
            if (
                recall := is_link[np.ix_(rows, nodes)].sum() / is_link.sum()
            ) >= self.recall:
                return beam, recall
            beam *= 2
        return beam, 1.0

    def _candidates(
        self, shard: _Shard, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if beam >= len(shard.ids):
            return np.arange(len(queries)), np.arange(len(shard.ids))
        return shard.graph.within(
            queries.astype(np.float32), beam, self.threshold - _SIMILARITY_MARGIN
        )

    def _query(self, folder: str, batches: Batches) -> Iterator[Columns]:
        for pair in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = _Shard.load(f"{folder}/{pair['shard']}.npz")
            is_same_shard = pair["asker"] == pair["shard"]
            query_shard = (
                shard if is_same_shard else _Shard.load(f"{folder}/{pair['asker']}.npz")
            )
            yield self._visit(
                shard,
                query_shard,
                *self._audited_beam(shard, query_shard, pair["beam"]),
            )

    def _visit(
        self, shard: _Shard, query_shard: _Shard, beam: int, recall: float
    ) -> Columns:
        """Search one shard pair and return each vector's linked row count and component root."""
        shards = [shard] if query_shard is shard else [shard, query_shard]
        ids = np.concatenate([part.ids for part in shards])
        query_offset = len(ids) - len(query_shard.ids)
        link_counts = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for start in range(0, len(query_shard.ids), BATCH_SIZE):
            rows, nodes = self._candidates(
                shard, query_shard.units[start : start + BATCH_SIZE], beam
            )
            rows = start + rows
            for chunk in np.array_split(nodes, len(nodes) // (4 * BATCH_SIZE) + 1):
                src, dst = np.nonzero(
                    query_shard.units[rows] @ shard.units[chunk].T >= self.threshold
                )
                src, dst = rows[src], chunk[dst]
                src, dst = src[query_offset + src > dst], dst[query_offset + src > dst]
                np.add.at(link_counts, query_offset + src, shard.copies[dst])
                np.add.at(link_counts, dst, query_shard.copies[src])
                roots = union_components(roots, query_offset + src, dst)
        # A same-shard search reports every vector; a cross-shard search reports only linked ones.
        output_indices = np.flatnonzero((link_counts > 0) | (query_shard is shard))
        return {
            "first": ids[output_indices],
            "root": ids[roots[output_indices]],
            "links": link_counts[output_indices],
            "beam": np.full(len(output_indices), beam),
            "audited_recall": np.full(len(output_indices), recall),
        }


def _add_fingerprints(embeddings: DataFrame) -> DataFrame:
    """Fingerprint valid vectors as ``print``: a label/dimension hash and a 128-bit value hash."""
    df = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        & F.exists("embedding", lambda value: value != 0)
    )
    fingerprint = F.struct(
        F.xxhash64("label", F.size("embedding")).alias("space"),
        F.xxhash64(F.lit(0), "embedding").alias("low"),
        F.xxhash64(F.lit(1), "embedding").alias("high"),
    )
    return df.filter("vec_id IS NOT NULL").withColumn(
        "print", F.when(is_valid, fingerprint)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Return float64 unit vectors, rescaling first to avoid overflow when squaring."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
