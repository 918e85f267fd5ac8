"""Store token ids in raw binary shards, with a minimal perfect hash index for key lookups.

All numbers in a store's files are little-endian:

- ``shard-N.ids``: the concatenated token ids of a range of documents, in ascending key order.
- ``shard-N.docs``: the key and token count of each document in the shard.
- ``index-N.mph``: index partition N, containing the key count, the perfect hash pilots, and one
  slot per key. A slot holds the key's fingerprint and the shard, offset and length of its ids.
- ``layout.json``: the byte width of a token id and the number of index partitions.

Fetching a document takes four small reads, regardless of the size of the store.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm import perfect_hash
from rowtide.llm.arrays import mix64, lengths_to_offsets, run_offsets
from rowtide.llm.encoding import ENCODING_SLICE_BYTES, BroadcastTokenizer, widened
from rowtide.llm.shards import (
    Manifest,
    create_file,
    open_file,
    compute_range_bounds,
    range_partition_and_sort,
)
from rowtide.llm.tasks import Batches, Columns, map_batches, map_groups, slice_batches

_COUNT_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("key", "<i8"), ("n_tokens", "<u4")])
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_PART_SEED, _FINGERPRINT_SEED = 3, 4
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A lightweight handle to a committed store. Data loaders can use it without a SparkSession."""

    folder: str
    id_bytes: int
    index_parts: int

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        with (
            open_file(f"{folder}/MANIFEST"),
            open_file(f"{folder}/layout.json") as layout,
        ):
            return cls(folder, **json.loads(layout.read()))

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's ids, or None if not found. The false positive rate is 1 in 2**32."""
        key = np.array([doc_id], np.int64)
        with open_file(self._index_file(self._parts_of(key)[0])) as index:
            num_keys = int(_read(index, _COUNT_DTYPE, 0)[0])
            if not num_keys:
                return None
            pilots_offset, slots_offset = _index_layout(num_keys)
            bucket = perfect_hash.compute_buckets(key, num_keys)[0]
            pilot = _read(index, perfect_hash.PILOT_DTYPE, bucket, base=pilots_offset)
            (slot,) = _read(
                index,
                _SLOT_DTYPE,
                perfect_hash.compute_slots(key, pilot, num_keys)[0],
                base=slots_offset,
            )
        if slot["fingerprint"] != _fingerprints(key)[0]:
            return None
        with open_file(_shard_path(self.folder, slot["shard"], "ids")) as shard:
            return _read(shard, self.id_type, slot["offset"], slot["n_tokens"])

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return self._listed(Manifest(spark, self.folder).read()).select("doc_id")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` in the index and read its ids, skipping unknown keys.

        Returns ``doc_id``, ``shard``, ``offset`` within the shard, ``n_tokens``, ``start`` (the
        token offset within the whole store), and ``ids`` as little-endian unsigned 32-bit integers.
        Only keys and locations are shuffled.
        """

        def assign_index_parts(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                yield {"doc_id": doc_ids, "part": self._parts_of(doc_ids)}

        distinct_keys_df = keys.select(F.col("doc_id").cast("long")).dropna().distinct()
        with_part_df = map_batches(
            distinct_keys_df, assign_index_parts, "doc_id long, part int"
        )
        locations_df = map_batches(
            with_part_df.repartition("part").sortWithinPartitions("part"),
            self._locate,
            _LOCATION_SCHEMA,
        )
        # The manifest has only one row per shard, so this unpartitioned window is cheap.
        shards_df = Manifest(keys.sparkSession, self.folder).read()
        shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
        joined_df = locations_df.join(
            shards_df.select("shard", shard_start.alias("before")), "shard"
        )
        partitioned_df = joined_df.repartitionById(max(1, shards_df.count()), "shard")
        return map_batches(
            partitioned_df.sortWithinPartitions("shard", "offset"),
            self._read_ids,
            f"{_LOCATION_SCHEMA}, start long, ids binary",
        )

    def _listed(self, shards_df: DataFrame) -> DataFrame:
        """Return the location and index partition of each document in the given shards."""

        def list_documents(batches: Batches) -> Iterator[Columns]:
            for shard in chain.from_iterable(
                batch["shard"].to_pylist() for batch in batches
            ):
                with open_file(_shard_path(self.folder, shard, "docs")) as file:
                    documents = np.frombuffer(file.read(), _DOCUMENT_DTYPE)
                keys = documents["key"].copy()
                lengths = documents["n_tokens"].astype(np.int64)
                yield {
                    "doc_id": keys,
                    "shard": np.full(len(keys), shard),
                    "offset": lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "part": self._parts_of(keys),
                }

        partitioned_df = shards_df.select("shard").repartitionById(
            self.index_parts, "shard"
        )
        return map_batches(
            partitioned_df, list_documents, f"{_LOCATION_SCHEMA}, part int"
        )

    def _build_index(self, shards_df: DataFrame) -> None:
        def write_index_parts(batches: Batches) -> Iterator[Columns]:
            for part, rows in _runs(batches, "part"):
                rows = rows.drop_null()
                keys = rows["doc_id"].to_numpy()
                num_keys = rows.num_rows
                pilots = perfect_hash.find_pilots(keys)
                slot_indices = perfect_hash.compute_slots(
                    keys, pilots[perfect_hash.compute_buckets(keys, num_keys)], num_keys
                )
                slots = np.zeros(num_keys, _SLOT_DTYPE)
                slots["fingerprint"][slot_indices] = _fingerprints(keys)
                for field in _LOCATION_COLUMNS:
                    slots[field][slot_indices] = rows[field].to_numpy()
                with create_file(self._index_file(part)) as file:
                    for section in (np.array([num_keys], _COUNT_DTYPE), pilots, slots):
                        file.write(section.tobytes())
                yield {"part": [part]}

        # Add a placeholder row per index partition so that empty partitions still get a file.
        placeholders_df = shards_df.sparkSession.range(self.index_parts).selectExpr(
            "int(id) AS part"
        )
        entries_df = self._listed(shards_df).unionByName(
            placeholders_df, allowMissingColumns=True
        )
        map_groups(entries_df, "part", write_index_parts, "part int").count()

    def _locate(self, batches: Batches) -> Iterator[Columns]:
        loaded_part, content = None, b""
        for part, rows in _runs(batches, "part"):
            if part != loaded_part:
                with open_file(self._index_file(part)) as file:
                    loaded_part, content = part, file.read()
            if num_keys := int(np.frombuffer(content, _COUNT_DTYPE, 1)[0]):
                keys, (pilots_offset, slots_offset) = rows[
                    "doc_id"
                ].to_numpy(), _index_layout(num_keys)
                pilots = np.frombuffer(
                    memoryview(content)[pilots_offset:slots_offset],
                    perfect_hash.PILOT_DTYPE,
                )
                slot_indices = perfect_hash.compute_slots(
                    keys, pilots[perfect_hash.compute_buckets(keys, num_keys)], num_keys
                )
                slots = np.frombuffer(content, _SLOT_DTYPE, num_keys, slots_offset)[
                    slot_indices
                ]
                is_match = slots["fingerprint"] == _fingerprints(keys)
                yield {"doc_id": keys[is_match]} | {
                    field: slots[field][is_match] for field in _LOCATION_COLUMNS
                }

    def _read_ids(self, batches: Batches) -> Iterator[Columns]:
        for shard, rows in _runs(batches, "shard"):
            batch_offsets = run_offsets(
                np.cumsum(rows["n_tokens"].to_numpy()) // _IDS_PER_BATCH
            )
            with open_file(_shard_path(self.folder, shard, "ids")) as file:
                for start, end in pairwise(batch_offsets):
                    columns = {
                        name: rows[name].to_numpy()[start:end]
                        for name in rows.schema.names
                    }
                    byte_ranges = (
                        np.stack([columns["n_tokens"], columns["offset"]], axis=1)
                        * self.id_bytes
                    )
                    raw_ids = [
                        file.read_at(size, offset)
                        for size, offset in byte_ranges.tolist()
                    ]
                    ids = widened(pa.array(raw_ids), self.id_bytes)
                    yield columns | {
                        "start": columns["before"] + columns["offset"],
                        "ids": ids,
                    }

    def _parts_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys, _PART_SEED) % np.uint64(self.index_parts)).astype(np.int32)

    def _index_file(self, part: int) -> str:
        return f"{self.folder}/index-{part:06d}.mph"


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int | None = None,
    keys_per_index_part: int = 1 << 16,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and store the ids keyed by the integer ``doc_id``.

    Texts are shuffled once, into ranges of about ``shard_text_bytes`` (derived from the corpus size
    by default), and then streamed to the shards. The output files are independent of input order
    and partitioning.

    Null or empty text is stored as just ``end_id``, and long text is never truncated. Rows are
    deduplicated by key, keeping the lexicographically greatest text. Rows with a null key cannot
    be looked up and are dropped. Empty input produces an empty store. Other columns are ignored.
    Raises ``FileExistsError`` if the folder already contains a store.
    """
    spark = documents.sparkSession
    manifest = Manifest(spark, folder)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, end_id)
    df = documents.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)) + _DOCUMENT_DTYPE.itemsize
    bounds = compute_range_bounds(df, "doc_id", row_size, shard_text_bytes)
    staged_path = manifest.stage(
        map_batches(
            range_partition_and_sort(df, "doc_id", bounds, F.desc("text")),
            partial(_write_shard, manifest.folder, tokenizer),
            "shard int, documents long, tokens long",
        )
    )

    shards_df = spark.read.parquet(staged_path)
    num_documents = shards_df.agg(F.sum("documents")).first()[0] or 1
    num_parts = math.ceil(num_documents / keys_per_index_part)
    store = TokenStore(manifest.folder, tokenizer.id_bytes, num_parts)
    store._build_index(shards_df)
    with create_file(f"{store.folder}/layout.json") as file:
        file.write(
            json.dumps({"id_bytes": store.id_bytes, "index_parts": num_parts}).encode()
        )
    manifest.publish(staged_path)
    return store


def _write_shard(
    folder: str, tokenizer: BroadcastTokenizer, batches: Batches
) -> Iterator[Columns]:
    batches = slice_batches(_deduplicate_by_doc_id(batches), size=ENCODING_SLICE_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    shard = first_batch["range_no"][0].as_py()
    num_documents = 0
    num_tokens = 0
    with (
        create_file(_shard_path(folder, shard, "ids")) as ids_file,
        create_file(_shard_path(folder, shard, "docs")) as documents_file,
    ):
        for batch in chain([first_batch], batches):
            ids, offsets = tokenizer.encode(batch["text"])
            doc_records = np.rec.fromarrays(
                [batch["doc_id"].to_numpy(), np.diff(offsets)], _DOCUMENT_DTYPE
            )
            ids_file.write(ids.tobytes())
            documents_file.write(doc_records.tobytes())
            num_documents, num_tokens = num_documents + len(
                doc_records
            ), num_tokens + len(ids)
    yield {"shard": [shard], "documents": [num_documents], "tokens": [num_tokens]}


def _deduplicate_by_doc_id(batches: Batches) -> Batches:
    last_key = None
    for batch in batches:
        keys = batch["doc_id"].to_numpy()
        first_indices = run_offsets(keys)[int(keys[0] == last_key) : -1]
        last_key = keys[-1]
        yield batch if len(first_indices) == len(keys) else batch.take(first_indices)


def _runs(batches: Batches, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        values = batch[column].to_numpy()
        for start, end in pairwise(run_offsets(values)):
            yield int(values[start]), batch.slice(start, end - start)


def _read(
    file: pa.NativeFile,
    dtype: np.dtype,
    start_index: int,
    count: int = 1,
    base: int = 0,
) -> np.ndarray:
    content = file.read_at(
        int(count) * dtype.itemsize, base + int(start_index) * dtype.itemsize
    )
    return np.frombuffer(content, dtype)


def _index_layout(num_keys: int) -> tuple[int, int]:
    """Return the byte offsets of the pilots and slots in an index file with ``num_keys`` keys."""
    pilot_bytes = (
        perfect_hash.bucket_count(num_keys) * perfect_hash.PILOT_DTYPE.itemsize
    )
    return _COUNT_DTYPE.itemsize, _COUNT_DTYPE.itemsize + pilot_bytes


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return mix64(keys, _FINGERPRINT_SEED).astype(np.uint32)


def _shard_path(folder: str, shard: int, extension: str) -> str:
    return f"{folder}/shard-{shard:07d}.{extension}"
