import re
from pathlib import Path

from rowtide.jobs import all_jobs
from tests.support.results import collect_rows

REPO_ROOT = Path(__file__).parents[1]


def test_every_job_is_documented():
    jobs_section = (
        (REPO_ROOT / "docs" / "jobs.md").read_text("utf-8").partition("## Capture")[2]
    )
    assert re.findall(r"^\| `(\w+)` \|", jobs_section, re.MULTILINE) == list(all_jobs())


def test_readme_example_runs(spark, tiny_dir, out_dir):
    readme = (REPO_ROOT / "README.md").read_text("utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    scope = {
        "spark": spark,
        "records_path": f"{tiny_dir}/topic_records.parquet",
        "folder": out_dir,
    }
    exec(example, scope)

    current_rows = collect_rows(
        scope["history"].filter("is_current").select("id", "name")
    )
    assert current_rows and collect_rows(scope["replica"]) == current_rows
