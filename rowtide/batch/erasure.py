"""Erase rows deleted at the source from a landing table and its target."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.ordering import BROKER_POSITION
from rowtide.operators.joins import broadcast_if_small, lookup_join
from rowtide.operators.retention import find_deleted_keys, assign_record_keys
from rowtide.storage.incremental import IncrementalTable
from rowtide.storage.log import RecordLog
from rowtide.storage.scratch import ScratchSpace, stored
from rowtide.storage.table import ParquetTable
from rowtide.storage.targets import GuardedTarget, Target

log = logging.getLogger(__name__)


class Erasure(NamedTuple):
    """One row per erased key, and the folders from earlier runs that may still contain them."""

    erased: DataFrame
    folders_to_remove: list[str]


def erase_deleted(
    landing: RecordLog,
    target: Target | GuardedTarget,
    audit_table: ParquetTable,
    quarantine: IncrementalTable | None = None,
) -> Erasure:
    """Rewrite the tables without the keys whose latest event is a delete.

    The landing table is committed last, so a failed run can be retried from the same input.
    One row of totals, containing no key values, is appended to ``audit_table``.

    Superseded files written by this run are deleted immediately. The library never deletes other
    files, so the erasure is complete only once the returned folders have also been removed.
    """
    spec = target.spec
    position_columns = list(BROKER_POSITION)
    with ScratchSpace(landing.spark) as scratch:
        landing_keys = scratch.save(assign_record_keys(landing.read(), spec))
        target_counts = (
            target.read().groupBy(*spec.key_refs).agg(F.count("*").alias("rows_held"))
        )
        erased = stored(
            find_deleted_keys(landing_keys, spec)
            .join(target_counts, spec.key_names, "left")
            .select(
                *spec.key_refs,
                "deleted_at_ms",
                F.col("records_owned").alias("records_removed"),
                F.zeroifnull("rows_held").alias("target_rows_removed"),
            )
        )
        deleted_keys = erased.select(*spec.key_refs)
        join_keys = dict(zip(spec.key_names, spec.keys_in("key"), strict=True))

        def drop_erased_records(
            records: DataFrame, record_keys: DataFrame
        ) -> DataFrame:
            positions_to_erase = lookup_join(
                record_keys, deleted_keys, join_keys, "left_semi"
            ).select(position_columns)
            return lookup_join(
                records,
                broadcast_if_small(positions_to_erase),
                position_columns,
                "left_anti",
            )

        rewritten_tables = [*target.erase(deleted_keys), landing.table]
        if quarantine is not None:
            quarantined = quarantine.read()
            quarantine.replace(
                drop_erased_records(quarantined, assign_record_keys(quarantined, spec))
            )
            rewritten_tables.append(quarantine.table)
        landing.rewrite(drop_erased_records(landing.rows(), landing_keys))

    totals = (
        F.sum(name).alias(name) for name in ("records_removed", "target_rows_removed")
    )
    audit_table.append(
        erased.agg(F.now().alias("erased_at"), F.count("*").alias("keys"), *totals)
    )
    folders_to_remove = [
        folder for table in rewritten_tables for folder in table.purge()
    ]
    for folder in folders_to_remove:
        log.warning("%s is from an earlier run and may still hold erased rows", folder)
    return Erasure(erased, folders_to_remove)
