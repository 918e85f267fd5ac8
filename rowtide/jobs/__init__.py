"""Predefined jobs for the ``shop`` and ``depot`` databases on server ``hub1``.

Every public function in the ``JOB_MODULES`` modules is a job. It takes a SparkSession and
``data_dir``, the directory of input tables, and returns a DataFrame. Jobs that write output also
take ``out_dir``: pass the same directory to resume or rerun, or omit it to create a new one under
the cluster's shared directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "capture",
    "landing",
    "loads",
    "merges",
    "replication",
    "conforming",
    "inspection",
    "history",
    "views",
    "maintenance",
    "reconciliation",
    "audits",
    "lineage",
    "monitoring",
    "estimates",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions keyed by name, in module order."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = import_module(f"{__name__}.{module_name}")
        for name, member in vars(module).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module.__name__
            )
            if is_module_function and not name.startswith("_"):
                jobs[name] = member
    return jobs
