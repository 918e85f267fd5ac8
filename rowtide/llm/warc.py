"""Write pages to byte-for-byte reproducible WARC archives and read them back."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import warc_records
from rowtide.llm.shards import (
    Manifest,
    create_file,
    open_file,
    compute_range_bounds,
    range_partition_and_sort,
)
from rowtide.llm.tasks import Batches, Columns, map_batches
from rowtide.operators.joins import lookup_join
from rowtide.storage.scratch import ScratchSpace

_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary, "
    "payload_bytes long, payload_digest string, file string"
)
_HEADER_BYTES = 512
_BYTES_PER_BATCH = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    max_file_bytes: int = 1 << 30,
    range_bytes: int | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write each page's ``html`` to WARC files in ``page_id`` order and return the manifest.

    Pages are range-partitioned into about ``range_bytes`` per partition, sized from the input by
    default. Each partition rolls over to a new file before the compressed size would exceed
    ``max_file_bytes``; an oversized record gets its own file. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response
    record and the rest as revisit records. ``date`` is the capture time of every record.

    Null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``urn:page:<id>``.
    Rows are deduplicated by id, keeping the lowest SHA-256 and then the lowest URL. Rows with a
    null id are dropped. Empty input produces an empty manifest. Other columns are ignored. The
    write fails if the folder already has a manifest.
    """
    manifest = Manifest(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.unhex(F.sha2(payload, 256)).alias("sha256"),
        "url",
        payload.alias("payload"),
    ).filter("page_id IS NOT NULL")

    with ScratchSpace(pages.sparkSession) as scratch:
        summary = F.min(F.struct("sha256", "url", F.length("payload").alias("size")))
        summaries = rows.groupBy("page_id").agg(summary.alias("page"))
        summaries = scratch.save(summaries.select("page_id", "page.*"))
        bounds = compute_range_bounds(
            summaries, "page_id", F.col("size") + _HEADER_BYTES, range_bytes
        )
        # Each revisit marker row sorts just before its page, so payloads are shuffled only once.
        with_markers = rows.unionByName(
            _find_revisits(summaries, min_revisit_bytes), allowMissingColumns=True
        )
        sorted_rows = range_partition_and_sort(
            with_markers, "page_id", bounds, F.col("sha256"), F.col("url")
        )
        writer = _RangeWriter(manifest.folder, date, max_file_bytes)
        manifest.commit(map_batches(sorted_rows, writer.write, _MANIFEST_SCHEMA))
    return manifest.read()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per page from the manifest's files, failing on a digest or count mismatch.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``,
    ``payload_bytes``, ``payload_digest`` and ``file``. A revisit record has a null payload, with
    the length and digest of the original page.
    """
    manifest = Manifest(spark, folder)
    files = manifest.read().select("file", "records")
    repartitioned = files.repartitionByRange(max(1, files.count()), "file")
    return map_batches(
        repartitioned, partial(_read_files, manifest.folder), _RECORD_SCHEMA
    )


def _find_revisits(summaries: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``page_id`` of each revisit, with the id and URL of its ``original``."""
    eligible = summaries.filter(F.col("size") >= min_bytes)
    original = F.min(F.struct("page_id", "url")).alias("original")
    duplicates = (
        eligible.groupBy("sha256")
        .agg(original, F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    matched = lookup_join(
        eligible.select("page_id", "sha256"), duplicates, ["sha256"], "inner"
    )
    return matched.filter("page_id <> original.page_id").select("page_id", "original")


@dataclass(frozen=True)
class _RangeWriter:
    folder: str
    date: str
    max_file_bytes: int

    def write(self, batches: Batches) -> Iterator[Columns]:
        for filename, members in groupby(
            self._rolled(batches), key=lambda member: member[0]
        ):
            checksum = hashlib.sha256()
            file_bytes = 0
            num_records = 0
            first_page_id = None
            last_page_id = None
            with create_file(f"{self.folder}/{filename}") as file:
                for _, last_page_id, member in members:
                    file.write(member)
                    checksum.update(member)
                    file_bytes += len(member)
                    num_records += last_page_id is not None
                    first_page_id = (
                        last_page_id if first_page_id is None else first_page_id
                    )
            yield {
                "file": [filename],
                "records": [num_records],
                "bytes": [file_bytes],
                "sha256": [checksum.hexdigest()],
                "first_page_id": [first_page_id],
                "last_page_id": [last_page_id],
            }

    def _rolled(self, batches: Batches) -> Iterator[tuple[str, int | None, bytes]]:
        """Yield (filename, page id, gzip member), starting each file with a warcinfo record."""
        filename, file_index, file_bytes = None, 0, 0
        for range_no, page_id, member in self._members(batches):
            if filename is None or file_bytes + len(member) > self.max_file_bytes:
                filename = f"pages-{range_no:06d}-{file_index:05d}.warc.gz"
                warcinfo = warc_records.build_warcinfo_record(
                    filename, self.date
                ).compressed()
                file_index = file_index + 1
                file_bytes = len(warcinfo)
                yield filename, None, warcinfo
            file_bytes += len(member)
            yield filename, page_id, member

    def _members(self, batches: Batches) -> Iterator[tuple[int, int, bytes]]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for page_id, page_rows in groupby(rows, key=lambda row: row["page_id"]):
            page = next(page_rows)
            if original := page["original"]:
                page = next(page_rows)
            url, payload = page["url"], page["payload"]
            record = warc_records.build_page_record(
                page_id, url, payload, self.date, original
            )
            yield page["range_no"], page_id, record.compressed()


def _read_files(folder: str, batches: Batches) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        for page in _read_pages(folder, entry["file"], entry["records"]):
            buffer.append(page)
            buffered_bytes += _HEADER_BYTES + page["payload_bytes"]
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield _rows_to_columns(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _rows_to_columns(buffer)


def _read_pages(folder: str, filename: str, expected_records: int) -> Iterator[dict]:
    with open_file(f"{folder}/{filename}") as file:
        for record in warc_records.read_records(
            io.BufferedReader(gzip.GzipFile(fileobj=file))
        ):
            fields = record.fields
            if fields["WARC-Type"] == "warcinfo":
                continue
            payload_bytes, payload = record.http_payload()
            original_id = fields.get(warc_records.ORIGINAL_PAGE_FIELD)
            expected_records -= 1
            yield {
                "page_id": int(fields[warc_records.PAGE_FIELD]),
                "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"],
                "refers_to": original_id and int(original_id),
                "payload": None if original_id else payload,
                "payload_bytes": payload_bytes,
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                "file": filename,
            }
    if expected_records:
        raise warc_records.DamagedArchiveError(
            f"{filename} differs from its manifest in its records"
        )


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
