import base64
import gzip
import hashlib
import re
from pathlib import Path
from random import Random

import pytest

from rowtide.execution import create_small_dataframe
from rowtide.llm import jobs
from rowtide.llm.shards import create_file
from rowtide.llm.warc import read_archives, write_archives
from tests.llm.support import random_text, read_stored_rows, with_conflicting_columns
from tests.support.results import to_multiset, collect_rows

# Synthetic pages. Two of them attempt to inject a WARC header or record into the archive.
PAGES = [
    (key, f"https://example.test/{key}", random_text(Random(key % 70), 60))
    for key in range(120)
]
PAGES += [
    (-1, None, None),
    (200, "", ""),
    (201, "https://example.test/é\r\nWARC-Type: fake", "<p>日本語</p>"),
    (202, "https://example.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (203, "https://example.test/long", random_text(Random(0), 5000)),
]


def pages(spark, rows, num_partitions=3):
    df = create_small_dataframe(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(df).repartition(num_partitions)


def expected_records(rows, min_bytes=0):
    first_ids = {}
    for page_id, _, html in sorted(rows, key=lambda row: row[0]):
        payload = (html or "").encode()
        first_id = (
            first_ids.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_ref


def summary(records_df):
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return collect_rows(records_df.select(*columns))


def test_job_returns_one_record_per_page(spark, small_dir):
    rows = read_stored_rows(small_dir, "pages", "page_id", "url", "html")
    assert summary(jobs.archive_pages(spark, small_dir)) == to_multiset(
        *expected_records(rows)
    )


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, out_dir, min_bytes):
    rows = [*PAGES, *PAGES[60:80], (None, "https://example.test/", "no id")]
    write_archives(
        pages(spark, rows), out_dir, range_bytes=30_000, min_revisit_bytes=min_bytes
    )
    records_df = read_archives(spark, out_dir)
    assert summary(records_df) == to_multiset(*expected_records(PAGES, min_bytes))
    records = {row.page_id: row for row in records_df.collect()}
    for page_id, _, html in PAGES:
        response_id = (
            page_id
            if records[page_id].refers_to is None
            else records[page_id].refers_to
        )
        assert records[response_id].payload.decode() == (html or "")


def test_files_are_sorted_rolled_over_listed_in_manifest_and_deterministic(
    spark, tmp_path
):
    def write_and_read(name, rows, num_partitions):
        archive_dir = tmp_path / name
        df = pages(spark, rows, num_partitions)
        manifest = write_archives(
            df, str(archive_dir), max_file_bytes=6000, range_bytes=30_000
        )
        files = {
            path.name: path.read_bytes() for path in sorted(archive_dir.glob("pages-*"))
        }
        return files, manifest.collect()

    files, manifest = write_and_read("one", PAGES, 1)
    assert files == write_and_read("other", PAGES[::-1], 5)[0]
    assert {entry.file: entry.sha256 for entry in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert all(entry.bytes <= 6000 or entry.records == 1 for entry in manifest)
    assert len(files) > len({name.split("-")[1] for name in files}) > 1

    text = gzip.decompress(b"".join(files.values())).decode()
    assert list(map(int, re.findall(r"\nPage-ID: (\S+)", text))) == sorted(
        row[0] for row in PAGES
    )
    record_ids = set(re.findall(r"WARC-Record-ID: (\S+)", text))
    assert len(record_ids) == len(PAGES) + len(files)
    assert set(re.findall(r"WARC-Refers-To: (\S+)", text)) < record_ids
    assert "\nWARC-Type: fake" not in text


def test_read_detects_corrupted_payload(spark, out_dir):
    write_archives(pages(spark, [(1, None, "intact")]), out_dir)
    (path,) = Path(out_dir).glob("*.warc.gz")
    # Deliberately corrupt the payload so it no longer matches the block digest.
    corrupted = gzip.decompress(path.read_bytes()).replace(b"intact", b"broken")
    path.write_bytes(gzip.compress(corrupted))
    with pytest.raises(Exception, match="wrong block digest"):
        read_archives(spark, out_dir).collect()


def test_output_is_not_readable_until_committed(spark, out_dir):
    with pytest.raises(OSError, match="lost"), create_file(
        f"{out_dir}/half.warc.gz"
    ) as file:
        file.write(b"half")
        raise OSError("lost")
    assert not list(Path(out_dir).iterdir())
    with pytest.raises(FileNotFoundError):
        read_archives(spark, out_dir)

    assert write_archives(pages(spark, []), out_dir).isEmpty()
    assert read_archives(spark, out_dir).isEmpty()
