"""Helpers for joining per-document findings back to the full document rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import all_of
from rowtide.operators.joins import broadcast_if_small

#: Composite key that identifies a document even when ids are null or shared by different texts.
DOCUMENT_KEY = ("doc_id", "version")


def select_key_and_text(documents: DataFrame) -> DataFrame:
    """Return only the ``DOCUMENT_KEY`` columns and ``text``."""
    doc_id = F.col("doc_id").cast("long")
    return documents.select(doc_id, F.xxhash64(doc_id, "text").alias("version"), "text")


def join_findings(documents: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Null-safe join to materialized ``findings`` on whichever ``DOCUMENT_KEY`` columns it has.

    Each document is wrapped in a ``row`` struct to avoid column name collisions. The findings are
    broadcast if small enough, which avoids shuffling the document text.
    """
    doc_id = F.col("row.doc_id").cast("long")
    join_keys = {"doc_id": doc_id, "version": F.xxhash64(doc_id, "row.text")}
    condition = all_of(
        join_keys[key].eqNullSafe(F.col(key))
        for key in join_keys
        if key in findings.columns
    )
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(broadcast_if_small(findings), condition, how)


def exclude_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the documents with no match in ``findings``, preserving all columns."""
    return join_findings(documents, findings, "left_anti").select("row.*")
