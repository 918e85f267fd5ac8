"""Pack documents into training sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import bin_completion
from rowtide.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from rowtide.llm.encoding import ENCODING_SLICE_BYTES, BroadcastTokenizer, widened
from rowtide.llm.shards import target_partition_bytes
from rowtide.llm.tasks import Batches, Columns, map_batches, slice_batches

#: A task packs and flushes its buffer of partial pieces when either limit is reached.
MAX_BUFFERED_PIECES = 1 << 17
MAX_BUFFERED_BYTES = 64 << 20

_SCHEMA = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"
_SEQUENCES_PER_POOL = 1 << 36


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    pool_text_bytes: int | None = None,
    search_steps: int = 500_000,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the ids into sequences of ``capacity``.

    A document longer than ``capacity`` is split into full-length pieces, with the remainder in the
    first piece. Each full-length piece becomes its own sequence. To pack the partial pieces,
    documents are hash-partitioned into pools of about ``pool_text_bytes`` (derived from the corpus
    size by default). Each pool therefore follows the corpus's length distribution, and is packed
    by bin completion with a budget of ``search_steps``. The result is independent of input order
    and partitioning.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, ``start`` within the
    document, ``length``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as
    little-endian unsigned 32-bit integers.

    Every row is treated as a document, including duplicates and rows with a null ``doc_id``. Null
    or empty text encodes to just ``end_id``. Empty input produces an empty result. Other columns
    are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    df = documents.select(F.col("doc_id").cast("long"), "text")
    text_bytes = df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0] or 1
    num_pools = math.ceil(
        text_bytes / (pool_text_bytes or target_partition_bytes(text_bytes))
    )
    pool_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_pools)).cast("int")
    partitioned_df = df.withColumn("pool", pool_id).repartitionById(num_pools, "pool")
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path, end_id)
    packer = _Packer(tokenizer, capacity, search_steps)
    return map_batches(
        partitioned_df.sortWithinPartitions("doc_id", "text"), packer.pack_pool, _SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group pieces by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


@dataclass(frozen=True)
class _Packer:
    tokenizer: BroadcastTokenizer
    capacity: int
    search_steps: int

    def pack_pool(self, batches: Batches) -> Iterator[Columns]:
        num_sequences = 0
        for pieces, sequence_ids, offsets in self._placed(batches):
            if pieces.num_rows:
                base_id = (
                    pieces["pool"][0].as_py() * _SEQUENCES_PER_POOL + num_sequences
                )
                num_sequences += int(sequence_ids.max()) + 1
                pieces = pieces.append_column(
                    "sequence_id", pa.array(base_id + sequence_ids)
                )
                for batch in slice_batches(
                    [pieces.append_column("offset", pa.array(offsets))], "ids"
                ):
                    columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                    yield columns | {
                        "ids": widened(batch["ids"], self.tokenizer.id_bytes)
                    }

    def _placed(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield ``(pieces, sequence_ids, offsets)``, with sequence ids restarting at 0 each time."""
        buffer: list[pa.RecordBatch] = []
        for batch in slice_batches(batches, size=ENCODING_SLICE_BYTES):
            pieces = self._cut(batch)
            is_full = pieces["length"].to_numpy() == self.capacity
            full_pieces = pieces.filter(is_full)
            yield full_pieces, np.arange(full_pieces.num_rows), np.zeros(
                full_pieces.num_rows, np.int64
            )
            buffer.append(pieces.filter(~is_full))
            num_pieces = sum(map(len, buffer))
            num_bytes = sum(chunk.nbytes for chunk in buffer)
            if num_pieces >= MAX_BUFFERED_PIECES or num_bytes >= MAX_BUFFERED_BYTES:
                yield self._complete_bins(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield self._complete_bins(pa.concat_batches(buffer))

    def _cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = self.tokenizer.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // self.capacity)
        doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
        piece_indices = concat_ranges(0, piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * self.capacity
        )
        starts = np.maximum(ends - self.capacity, 0)
        return pa.record_batch(
            {
                "pool": batch["pool"].take(doc_indices),
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": starts,
                "length": ends - starts,
                "ids": to_binary_array(ids, lengths_to_offsets(ends - starts)),
            }
        )

    def _complete_bins(
        self, pieces: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        lengths = pieces["length"].to_numpy()
        bins = bin_completion.pack(lengths.tolist(), self.capacity, self.search_steps)
        slot_sizes = np.fromiter(chain.from_iterable(bins), np.int64, len(lengths))
        bin_starts = lengths_to_offsets(
            np.fromiter(map(len, bins), np.int64, len(bins))
        )
        sequence_ids = offsets_to_segment_ids(bin_starts)
        global_offsets = lengths_to_offsets(slot_sizes)
        offsets = global_offsets[:-1] - global_offsets[bin_starts[sequence_ids]]
        # Bins contain only sizes, so assign the n-th piece of a size to the n-th slot of that size.
        slot_indices = np.empty(len(lengths), np.int64)
        slot_indices[np.argsort(lengths, kind="stable")] = np.argsort(
            slot_sizes, kind="stable"
        )
        return pieces, sequence_ids[slot_indices], offsets[slot_indices]
