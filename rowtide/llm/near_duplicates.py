"""Near-duplicate detection using a chosen-path similarity join, verified on full shingle sets.

1. Documents with identical shingle sets are linked to the first one, which represents them all.
2. Chosen-path trees connect sets with matching sketches into candidate groups.
3. Each group's texts are shuffled to one task, which links them by exact Jaccard similarity.
4. Groups too large for one task are partitioned into blocks. Members left outside the group's
   largest component are then compared blockwise with the rest of the group or, if there are too
   many of them, with the other members of their tree nodes.

No step materialises all pairs in a group: each returns a spanning forest of its matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.execution import union_all
from rowtide.llm.arrays import to_binary_array, run_offsets
from rowtide.llm.chosen_path import ChosenPaths, to_byte_planes
from rowtide.llm.documents import select_key_and_text, exclude_findings
from rowtide.llm.shingles import (
    find_component_roots,
    build_shingle_sets,
    compute_minhash_signatures,
)
from rowtide.llm.tasks import Batches, Columns, map_batches, map_groups, slice_batches
from rowtide.operators.graph import connected_components
from rowtide.operators.joins import broadcast_if_small, lookup_join
from rowtide.storage.scratch import ScratchSpace, stored

_SKETCH_SCHEMA = (
    "doc_id long, member long, n_shingles long, digest binary, signature binary"
)
# One in this many members is replicated to another block of its group to connect the blocks.
_LINK_MEMBERS_PER_BLOCK = 16


@dataclass(frozen=True)
class NearDuplicates:
    """Links documents whose ``width``-word shingle sets meet the Jaccard threshold of ``paths``.

    Text is split on ASCII whitespace and A to Z are lowercased. A task compares about
    ``block_documents`` documents or ``block_shingles`` shingles at a time. If the members outside a
    group's largest component fill more than ``max_outer_blocks`` half blocks, they are compared per
    tree node instead of across the whole group.

    A null text, or one without words, has an empty shingle set and matches nothing. Rows that
    share a ``doc_id`` are treated as one document with the matches of all its texts. Rows with a
    null id match nothing. Empty input produces empty output.
    """

    paths: ChosenPaths = ChosenPaths(threshold=0.8)
    width: int = 5
    block_documents: int = 4096
    block_shingles: int = 3_000_000
    max_outer_blocks: int = 24

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each distinct ``doc_id``.

        The component id is the lowest id in the connected component, and that document is kept. If
        an id has several texts, ``n_shingles`` is the size of the largest set. Rows with a null id
        are excluded, and other columns are ignored.
        """
        with ScratchSpace(documents.sparkSession) as scratch:
            sketches, components = self._run(documents, scratch)
            shingle_counts = sketches.groupBy("doc_id").agg(
                F.max("n_shingles").alias("n_shingles")
            )
            component = F.coalesce("component", "doc_id")
            return stored(
                lookup_join(shingle_counts, components, {"node": "doc_id"}).select(
                    "doc_id",
                    "n_shingles",
                    component.alias("component_id"),
                    (component == F.col("doc_id")).alias("kept"),
                )
            )

    def drop(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicate documents, preserving all columns and any rows with a null id."""
        with ScratchSpace(documents.sparkSession) as scratch:
            _, components = self._run(documents, scratch)
        return exclude_findings(
            documents, components.filter("node <> component").selectExpr("node doc_id")
        )

    def _run(
        self, documents: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        texts = (
            select_key_and_text(documents)
            .filter("doc_id IS NOT NULL")
            .toDF("doc_id", "member", "text")
        )
        sketches = scratch.save(map_batches(texts, self._sketch, _SKETCH_SCHEMA))

        nonempty = sketches.filter("n_shingles > 0")
        representative = F.min(
            F.struct("doc_id", "member", "n_shingles", "signature")
        ).alias("first")
        sets = nonempty.groupBy("digest").agg(
            representative, F.count("*").alias("rows")
        )
        sets = scratch.save(sets.select("digest", "rows", "first.*"))
        duplicate_sets = sets.filter("rows > 1").selectExpr("digest", "doc_id AS b")
        exact_edges = lookup_join(
            nonempty.selectExpr("digest", "doc_id AS a"),
            duplicate_sets,
            ["digest"],
            "inner",
        )

        subtrees = self.paths.subtrees(sets, scratch)
        groups = connected_components(self.paths.candidate_edges(subtrees, sets))
        members = scratch.save(self._weighed(groups, sets))
        candidate_ids = broadcast_if_small(members.select("member"))
        texts = texts.join(candidate_ids, "member", "left_semi").distinct()
        edges = self._confirmed(texts, _build_initial_cells(members))

        split_members = members.filter("blocks > 1")
        if not split_members.isEmpty():
            edges = scratch.save(edges)
            nodes = scratch.save(
                self._unsettled(subtrees, split_members, connected_components(edges))
            )
            edges = edges.unionByName(
                self._confirmed(texts, _build_unresolved_cells(nodes))
            )
        return sketches, connected_components(
            union_all([exact_edges.select("a", "b"), edges])
        )

    def _weighed(self, groups: DataFrame, sets: DataFrame) -> DataFrame:
        """Return each candidate with its weight (fraction of a block) and its group's block count."""
        weight = F.greatest(
            F.col("n_shingles") / self.block_shingles, F.lit(1 / self.block_documents)
        )
        # Decimal sums are order-independent, which keeps results deterministic across task retries.
        weights = sets.select(
            "member", "doc_id", weight.cast("decimal(18,9)").alias("weight")
        )
        members = groups.toDF("member", "group").join(weights, "member")
        block_counts = members.groupBy("group").agg(
            F.ceil(F.sum("weight")).cast("long").alias("blocks")
        )
        return lookup_join(members, block_counts, ["group"], "inner")

    def _unsettled(
        self, subtrees: DataFrame, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Label members of split groups with their component (``class``) and comparison ``node``.

        A member belongs to dozens of tree nodes, so when few members are outside the largest
        component it is cheaper to treat the whole group as one node.
        """
        labelled = lookup_join(members, components, {"node": "doc_id"}).selectExpr(
            "member", "group AS node", "weight", "coalesce(component, doc_id) AS class"
        )
        groups_within_limit = (
            _count_half_blocks(labelled)
            .filter(F.col("outer") <= self.max_outer_blocks)
            .select("node")
        )
        over_limit = lookup_join(
            labelled, groups_within_limit, ["node"], "left_anti"
        ).withColumnRenamed("node", "group")
        by_tree_node = subtrees.join(over_limit, "member").withColumn(
            "node", F.xxhash64("node", "group")
        )
        by_group = lookup_join(labelled, groups_within_limit, ["node"], "left_semi")
        return by_group.unionByName(by_tree_node.select(by_group.columns))

    def _confirmed(self, texts: DataFrame, cells: DataFrame) -> DataFrame:
        cell_texts = texts.join(cells, "member").select("cell", "doc_id", "text")
        return map_groups(cell_texts, "cell", self._link, "a long, b long")

    def _sketch(self, batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            sets = build_shingle_sets(batch["text"], self.width)
            yield {
                "doc_id": batch["doc_id"],
                "member": batch["member"],
                "n_shingles": list(map(len, sets)),
                "digest": list(map(xxhash.xxh3_128_digest, sets)),
                "signature": to_binary_array(
                    to_byte_planes(compute_minhash_signatures(sets))
                ),
            }

    def _link(self, batches: Batches) -> Iterator[Columns]:
        threshold = Fraction(self.paths.threshold).limit_denominator(1_000_000)
        for batch in batches:
            sets = [
                s
                for part in slice_batches([batch])
                for s in build_shingle_sets(part["text"], self.width)
            ]
            cell_ranges = pairwise(run_offsets(batch["cell"].to_numpy()))
            roots = [
                start + find_component_roots(sets[start:end], threshold)
                for start, end in cell_ranges
            ]
            yield {
                "a": batch["doc_id"],
                "b": batch["doc_id"].take(np.concatenate(roots)),
            }


def _build_initial_cells(members: DataFrame) -> DataFrame:
    """Assign one ``cell`` per block. Replicated members link a group's blocks in a binary tree."""
    block = F.pmod("member", "blocks")
    is_replicated = (block > 0) & (
        F.pmod(F.xxhash64("member"), F.lit(_LINK_MEMBERS_PER_BLOCK)) == 0
    )
    blocks = F.array_compact(
        F.array(block, F.when(is_replicated, F.shiftright(block, 1)))
    )
    assignments = members.select("member", "group", F.explode(blocks).alias("block"))
    return assignments.select("member", F.xxhash64("group", "block").alias("cell"))


def _build_unresolved_cells(members: DataFrame) -> DataFrame:
    """Build cells that pair members outside a node's largest component with the rest of the node.

    Members of the largest component are already connected and need no comparison with each other.
    """
    is_main = F.col("class") == F.col("main")
    inner = F.col("inner")
    outer = F.col("outer")
    block = F.when(is_main, outer + F.pmod("member", inner)).otherwise(
        F.pmod("member", outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_main, outer).otherwise(outer + inner) - 1
    )
    block_pairs = lookup_join(
        members, _count_half_blocks(members).filter("outer > 0"), ["node"], "inner"
    ).select(
        "node", "member", block.alias("own"), F.explode(other_blocks).alias("other")
    )
    cell = F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))
    return block_pairs.filter("own <> other").select("member", cell.alias("cell"))


def _count_half_blocks(members: DataFrame) -> DataFrame:
    """Find each node's largest component (``main``) and count half blocks inside and outside it."""
    component_weights = members.groupBy("node", "class").agg(
        F.sum("weight").alias("weight")
    )
    main_weight = F.max("weight")
    return component_weights.groupBy("node").agg(
        F.max(F.struct("weight", "class"))["class"].alias("main"),
        F.ceil(2 * main_weight).cast("long").alias("inner"),
        F.ceil(2 * (F.sum("weight") - main_weight)).cast("long").alias("outer"),
    )
