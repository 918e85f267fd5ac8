"""Verify that each job with a SQL definition returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowtide.jobs import all_jobs
from rowtide.jobs.sql import get_job_queries
from tests.support.results import assert_matches_definition, to_multiset, collect_rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, awkward_dir):
    """Create inputs in which every table is empty except the table list and the catalog."""
    directory = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).iterdir():
        table = pq.read_table(path)
        is_metadata = path.stem in ("captured_tables", "source_columns")
        pq.write_table(
            table if is_metadata else table.slice(0, 0), directory / path.name
        )
    return str(directory)


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""
    tests = (test for test in request.session.items if test.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)

    @cache
    def submit_jobs(data_dir):
        return {
            job: pool.submit(all_jobs()[job], spark, data_dir) for job in selected_jobs
        }

    yield lambda job, data_dir: submit_jobs(data_dir)[job].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", get_job_queries())
def test_matches_sql_on_sample_tables(result_of, small_dir, job):
    assert_matches_definition(result_of(job, small_dir), job, small_dir)


@pytest.mark.parametrize("job", get_job_queries())
def test_matches_sql_on_edge_case_tables(result_of, awkward_dir, job):
    assert_matches_definition(result_of(job, awkward_dir), job, awkward_dir)


@pytest.mark.parametrize("job", all_jobs())
def test_handles_empty_tables(result_of, empty_dir, job):
    result = result_of(job, empty_dir)
    if job in get_job_queries():
        assert_matches_definition(result, job, empty_dir)
    elif job == "estimate_drift_by_sample":
        assert collect_rows(result) == to_multiset((0, 0, None, None))
    elif job == "job_lifecycle_status":
        assert set(collect_rows(result.select("landed_rows", "live_rows"))) == {(0, 0)}
    elif job == "snapshot_from_live_database":
        assert result.filter("skipped IS NULL").isEmpty()
    else:
        assert result.isEmpty()
