"""Reference DuckDB queries that compute each job's expected output from the input tables.

The queries favour clarity over speed and share no code with the jobs; the tests compare the two.
Each file in ``shared`` defines a CTE that the queries can reference.
"""

from __future__ import annotations

import re
from importlib.resources import files

# In dependency order: each CTE may reference earlier ones.
_SHARED_CTES = (
    "records",
    "envelopes",
    "keyed_records",
    "log_events",
    "customer_events",
    "order_events",
    "product_events",
    "parcel_events",
    "change_rows",
    "paired_changes",
    "listed_tables",
    "start_offsets",
    "schema_columns",
    "cast_export",
)


def get_job_queries() -> dict[str, str]:
    """Return a self-contained query for each job that has one, keyed by job name."""
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): prepend_shared_ctes(entry.read_text("utf-8"))
        for entry in sorted(sql_files, key=lambda entry: entry.name)
    }


def prepend_shared_ctes(query: str) -> str:
    """Return the query prefixed with the shared CTEs it depends on."""
    ctes = [f"job_result AS (\n{query})"]
    for name in reversed(_SHARED_CTES):
        if any(re.search(rf"(FROM|JOIN) {name}\b", cte) for cte in ctes):
            body = files(__name__).joinpath("shared", f"{name}.sql").read_text("utf-8")
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{body})")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM job_result"
