"""Merge changes into a table as updates, inserts and deletes.

In this module, *changes* are flat rows with the table's columns and ``_op``, at most one per key,
as returned by ``last_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.ordering import LOG_ORDER
from rowtide.operators.decode import row_image_columns
from rowtide.operators.joins import lookup_join, salted_lookup_join
from rowtide.operators.latest import earliest_per_key, latest_per_key
from rowtide.operators.reconcile import compare_by_key
from rowtide.plans.tables import TableSpec


def with_cleared_flag(changes: DataFrame) -> DataFrame:
    """Add ``_cleared`` if missing. It marks changes that first delete all rows with their key."""
    if "_cleared" in changes.columns:
        return changes
    return changes.withColumn("_cleared", F.col("_op") == "d")


def apply_changes(target: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the result of merging ``changes`` into ``target``.

    A delete removes every row with its key. Any other change is an upsert: it overwrites every
    matching row, or inserts one if none match. With ``_cleared`` set, the key is deleted first.

    This uses a left join plus the inserts rather than a full outer join, which Spark can neither
    broadcast nor split on skew. For a small batch, only the target's matching keys are shuffled.
    The changes are read more than once, so they should be materialized or cached.
    """
    row = F.struct(*spec.refs)
    packed_changes = with_cleared_flag(changes).select(
        *spec.key_refs, row.alias("_new"), "_op", "_cleared"
    )
    retained_rows = (
        salted_lookup_join(target, packed_changes, spec.key_names)
        .filter("_cleared IS NOT TRUE")
        .select(F.coalesce("_new", row).alias("_new"))
    )
    target_keys = target.select(*spec.key_refs)
    changed_keys = changes.select(*spec.key_refs)
    matched_keys = lookup_join(
        target_keys, changed_keys, spec.key_names, "left_semi"
    ).distinct()
    matched_keys = matched_keys.withColumn("_present", F.lit(True))
    inserted_rows = (
        packed_changes.join(matched_keys, spec.key_names, "left")
        .filter("_op <> 'd' AND (_cleared OR _present IS NULL)")
        .select("_new")
    )
    return retained_rows.unionByName(inserted_rows).select("_new.*")


def collapse_batches(
    changes: DataFrame, spec: TableSpec, batch_column: str
) -> DataFrame:
    """Return one net change per key, equivalent to merging the batches in order.

    Values come from the key's last batch. An earlier delete is preserved in ``_cleared``: it removed
    all rows with the key, so a key duplicated in the target is reinserted only once.
    """
    return latest_per_key(
        with_cleared_flag(changes),
        spec.key_refs,
        (batch_column,),
        [*spec.refs, "_op", batch_column],
        _cleared=F.bool_or("_cleared"),
    )


def build_rollback_changes(events: DataFrame, spec: TableSpec) -> DataFrame:
    """Build changes that restore each key's state before its first event. Requires before images."""
    inverse_op = F.when(F.col("op") == "c", "d").otherwise("c")
    rollback_columns = [
        *row_image_columns(spec, "before"),
        inverse_op.alias("_op"),
        F.lit(True).alias("_cleared"),
    ]
    return earliest_per_key(events, spec.keys_in("key"), LOG_ORDER, rollback_columns)


def plan_merge(target: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Dry-run a merge, returning each change's action and the number of rows it would alter."""
    op = F.col("expected._op")
    is_matched = F.col("target_rows") > 0
    delete_action = F.when(is_matched, "delete").otherwise("ignore")
    action = (
        F.when(op == "d", delete_action).when(is_matched, "update").otherwise("insert")
    )
    rows_altered = F.when(op == "d", F.col("target_rows")).when(
        is_matched, F.col("differing_rows")
    )
    return (
        compare_by_key(changes, target, spec)
        .filter("expected IS NOT NULL")
        .select(
            "key.*",
            op.alias("op"),
            "target_rows",
            action.alias("action"),
            rows_altered.otherwise(1).alias("rows_altered"),
        )
    )
