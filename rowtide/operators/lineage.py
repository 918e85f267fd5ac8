"""Relate events by transaction, key change or shared unique value."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.columns import all_not_null, quoted
from rowtide.operators.graph import group_by_shared_tokens, resolve_link_chains
from rowtide.operators.joins import lookup_join
from rowtide.operators.latest import latest_per_key
from rowtide.operators.sliced_window import (
    SlicedWindow,
    running_sum,
    aggregate_over_key,
)
from rowtide.plans.tables import TableSpec
from rowtide.storage.scratch import ScratchSpace


def summarize_transactions(keyed_changes: DataFrame) -> DataFrame:
    """Return one row per source transaction, from changes decoded with ``TOTAL_ORDER``.

    ``has_hole`` is true if a change is missing before the last one seen. Distinct values are
    distributed across the cluster before being counted, so a bulk transaction does not cause skew.
    """
    change_id = F.struct("topic", "key_text", "op", "change_lsn", "event_serial_no")
    return (
        keyed_changes.filter("commit_lsn IS NOT NULL")
        .withColumn("change", change_id)
        .groupBy("commit_lsn")
        .agg(
            F.min("source_ts_ms").alias("commit_ts_ms"),
            F.expr("count(DISTINCT change) FILTER (WHERE op = 'c') AS creates"),
            F.expr("count(DISTINCT change) FILTER (WHERE op = 'u') AS updates"),
            F.expr("count(DISTINCT change) FILTER (WHERE op = 'd') AS deletes"),
            F.count_distinct("topic").cast("int").alias("tables_touched"),
            (F.max("total_order") > F.count_distinct("total_order")).alias("has_hole"),
        )
    )


def group_conflicting_transactions(keyed_changes: DataFrame) -> DataFrame:
    """Group transactions that modify the same row, and number them in commit order per group."""
    transaction_keys = keyed_changes.filter("commit_lsn IS NOT NULL").select(
        F.col("commit_lsn").alias("member"),
        F.concat_ws(" ", "topic", "key_text").alias("token"),
    )
    ranked = SlicedWindow(["component"], ["member"]).annotate(
        group_by_shared_tokens(transaction_keys),
        group_lsn=aggregate_over_key(F.min, "member"),
        group_size=aggregate_over_key(F.sum, F.lit(1)),
        replay_no=running_sum(F.lit(1)),
    )
    return ranked.selectExpr(
        "member AS commit_lsn", "group_lsn", "group_size", "replay_no"
    )


def group_keys_by_shared_value(
    events: DataFrame, spec: TableSpec, column: str
) -> DataFrame:
    """Group keys that ever had the same string in ``column``, in a before or after image.

    Matching ignores leading and trailing spaces and ASCII case, and empty strings never match. The
    group ID is the group's minimum key.
    """
    (key,) = spec.keys
    image_values = F.array(f"before.{quoted(column)}", f"after.{quoted(column)}")
    token = F.nullif(
        F.translate(F.trim("text"), ascii_uppercase, ascii_lowercase), F.lit("")
    )
    member_tokens = events.withColumn("text", F.explode(image_values)).select(
        F.col(f"key.{key.ref}").alias("member"), token.alias("token")
    )
    members = group_by_shared_tokens(member_tokens)
    groups = members.groupBy("component").agg(
        F.min("member").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        F.col("member").alias(key.name), "group_id", "group_size"
    )


def key_change_chains(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Resolve each old value of a single-column key to its final value.

    A key change is a delete and a create at the same log position. If a key has several changes,
    the latest is used, with ties broken by the highest new key.
    """
    with ScratchSpace(changes.sparkSession) as scratch:
        return resolve_link_chains(_find_key_changes(changes, spec, scratch)).toDF(
            "old_id", "final_id", "hops"
        )


def _find_key_changes(
    changes: DataFrame, spec: TableSpec, scratch: ScratchSpace
) -> DataFrame:
    (key,) = spec.keys_in("key")
    lsn_columns = ["commit_lsn", "change_lsn"]
    creates_and_deletes = scratch.save(
        changes.filter(F.col("op").isin("c", "d") & all_not_null(lsn_columns))
        .select(*lsn_columns, "op", F.col(key).alias("id"))
        .distinct()
    )
    deleted = creates_and_deletes.filter("op = 'd'").select(
        *lsn_columns, F.col("id").alias("origin")
    )
    # Only the highest created key is needed, or the second highest if it equals the deleted key.
    key_rank = F.row_number().over(
        Window.partitionBy(*lsn_columns).orderBy(F.desc("id"))
    )
    created = (
        creates_and_deletes.filter("op = 'c'")
        .select(*lsn_columns, F.col("id").alias("destination"), key_rank.alias("place"))
        .filter("place <= 2")
    )
    return latest_per_key(
        lookup_join(deleted, created, lsn_columns, "inner").filter(
            "origin <> destination"
        ),
        ["origin"],
        (*lsn_columns, "destination"),
        ["origin", "destination"],
    )
