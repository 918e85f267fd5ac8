"""Materialized views over replicas, updated incrementally for the keys each batch affects."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.execution import cached, map_concurrently, run_concurrently, union_all
from rowtide.functions.columns import alias_columns, quoted
from rowtide.functions.ordering import LOG_ORDER
from rowtide.operators.decode import decode_tables, select_table_events, decode_events
from rowtide.operators.joins import lookup_join, filter_by_keys
from rowtide.plans.tables import TableSpec
from rowtide.storage.incremental import (
    IncrementalTable,
    UpsertTable,
    create_distinct_table,
)
from rowtide.storage.scratch import ScratchSpace
from rowtide.storage.table import Batch
from rowtide.storage.targets import GuardedTarget
from rowtide.streaming.job import BatchJob, with_cached_batch


class LiveTotals:
    """Maintains ``live_rows`` and the ``total`` of an integer column per group of non-deleted rows.

    Each batch retracts its keys' previous contributions and adds their new ones. Previous values
    come from a replica rather than from before images, since events can be lost.
    """

    def __init__(
        self,
        records: DataFrame,
        spec: TableSpec,
        group_col: str,
        measure_col: str,
        folder: str,
    ) -> None:
        spark = records.sparkSession
        spec = spec.only(group_col, measure_col)
        self._group = quoted(group_col)
        self._measure = quoted(measure_col)
        self._replica = GuardedTarget(spark, f"{folder}/replica", spec, LOG_ORDER)
        schema = (
            StructType([spec.schema[group_col]])
            .add("live_rows", "long")
            .add("total", "long")
        )
        self.totals = IncrementalTable(spark, f"{folder}/totals", schema, self._add_up)
        events = decode_events(records, spec).select("key", "after", "op", *LOG_ORDER)
        self.job = BatchJob(f"totals of {spec.id}", events, folder, self._apply)

    def _apply(self, events: DataFrame, batch: Batch) -> None:
        state = self._replica.deciding
        latest_events = self._replica.winners(events)
        keys = latest_events.select(*self._replica.spec.key_refs)
        with cached(latest_events), cached(state.read_matching(keys)) as before:
            after = state.combine(before.unionByName(latest_events))
            delta = self._contributions(after, 1).unionByName(
                self._contributions(before, -1)
            )
            # Write the totals first: a retry must still see the replica's pre-batch state.
            self.totals.add(self._add_up(delta), batch)
            state.add(latest_events, batch)

    def _contributions(self, df: DataFrame, sign: int) -> DataFrame:
        weight = F.lit(sign).cast("long")
        amounts = {"live_rows": weight, "total": weight * F.zeroifnull(self._measure)}
        return df.filter("_op <> 'd'").select(self._group, *alias_columns(amounts))

    def _add_up(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("live_rows", "total"))
        return df.groupBy(self._group).agg(*sums).filter("live_rows <> 0 OR total <> 0")


@dataclass(frozen=True)
class ForeignKeyLink:
    """A foreign key to a parent's single-column key, with the columns to select and their aliases."""

    foreign_key: str
    parent: TableSpec
    columns: Mapping[str, str]

    @property
    def parent_key(self) -> str:
        (name,) = self.parent.key_names
        return name


class _Parent:
    """A parent table's replica, and a reverse index of child rows that ever referenced each key."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: TableSpec, link: ForeignKeyLink
    ) -> None:
        self.link, self._child = link, spec
        self.replica = GuardedTarget(
            spark, folder, link.parent.only(*link.columns), LOG_ORDER
        )
        self._pointer = spec.only(link.foreign_key)
        self._referrers = create_distinct_table(
            spark, f"{folder}/referrers", self._pointer.schema, quoted(link.foreign_key)
        )

    def note_referrers(self, child_df: DataFrame, batch: Batch) -> None:
        self._referrers.add(child_df.select(*self._pointer.refs), batch)

    def changed_by(self, latest_events: DataFrame) -> DataFrame:
        """Return the keys whose projected columns these events change, aliased as the foreign key."""
        state = self.replica.deciding
        before = state.read_matching(latest_events.select(quoted(self.link.parent_key)))
        old = self._shown(before)
        new = self._shown(state.combine(before.unionByName(latest_events)))
        grouped = old.unionByName(new).groupBy(*map(quoted, old.columns))
        diff_df = grouped.agg(F.count("*").alias("_sides")).filter("_sides = 1")
        return (
            diff_df.select(quoted(self.link.parent_key))
            .distinct()
            .toDF(self.link.foreign_key)
        )

    def referrers_of(self, keys: DataFrame) -> DataFrame:
        return filter_by_keys(self._referrers.stored_around(keys), keys).select(
            *self._child.key_refs
        )

    def attach(
        self, df: DataFrame, latest_events: DataFrame, affected_df: DataFrame | None
    ) -> DataFrame:
        """Join the projected parent columns onto ``df``, with ``latest_events`` applied.

        If ``affected_df`` is given, only the parent rows it references are read.
        """
        state = self.replica.deciding
        foreign_key = quoted(self.link.foreign_key)
        if affected_df is None:
            before = state.table.read()
        else:
            keys = affected_df.select(foreign_key).toDF(self.link.parent_key).distinct()
            before = state.read_matching(keys)
        parent_df = self._shown(state.combine(before.unionByName(latest_events)))
        return lookup_join(df, parent_df, {self.link.parent_key: foreign_key})

    def _shown(self, df: DataFrame) -> DataFrame:
        columns = alias_columns(
            {alias: quoted(name) for name, alias in self.link.columns.items()}
        )
        return df.filter("_op <> 'd'").select(quoted(self.link.parent_key), *columns)


class DenormalizedView:
    """A table's non-deleted rows, enriched with columns from their non-deleted parent rows.

    Each batch rewrites the rows that have an event or whose parent changed in a projected column.
    All tables are sorted by their lookup key, so a batch reads little beyond the affected rows.
    """

    def __init__(
        self,
        records: DataFrame,
        spec: TableSpec,
        links: Sequence[ForeignKeyLink],
        folder: str,
    ) -> None:
        spark = records.sparkSession
        self._spec = spec
        self._main = GuardedTarget(spark, f"{folder}/replica", spec, LOG_ORDER)
        self._parents = [
            _Parent(spark, f"{folder}/parents/{link.foreign_key}", spec, link)
            for link in links
        ]
        schema = spec.schema
        for link in links:
            for name, alias in link.columns.items():
                schema.add(alias, link.parent.column(name).data_type)
        schema.add("_op", "string").add("_order", "long")
        self.rows = UpsertTable(spark, f"{folder}/view", schema, spec.key_names)

        decoded = decode_tables(records, _required_table_specs(spec, links))
        handler = with_cached_batch(self._apply)
        self.job = BatchJob(
            f"view of {spec.id}", decoded, folder, handler, replay_safe=True
        )

    def read(self) -> DataFrame:
        return self.rows.read().filter("_op <> 'd'").drop("_op", "_order")

    def _apply(self, decoded: DataFrame, batch: Batch) -> None:
        spark = decoded.sparkSession
        with ScratchSpace(spark) as scratch:
            child_events, *parent_events = map_concurrently(
                spark,
                [self._main, *(parent.replica for parent in self._parents)],
                lambda replica: scratch.save(
                    replica.winners(select_table_events(decoded, replica.spec))
                ),
            )
            events_by_parent = dict(zip(self._parents, parent_events, strict=True))
            index_updates = (
                partial(parent.note_referrers, child_events, batch)
                for parent in events_by_parent
            )
            run_concurrently(
                spark,
                partial(self._main.deciding.add, child_events, batch),
                *index_updates,
            )

            affected_df = (
                None
                if self.rows.is_empty()
                else self._touched(child_events, events_by_parent, scratch)
            )
            view_df = self._main.deciding.read() if affected_df is None else affected_df
            view_df = view_df.select(*self._spec.refs, "_op")
            for parent, events in events_by_parent.items():
                view_df = parent.attach(view_df, events, affected_df)
            self.rows.overwrite(view_df, batch)
            # Update the parent replicas last: a retry must still detect this batch's changes to them.
            map_concurrently(
                spark,
                events_by_parent,
                lambda p: p.replica.deciding.add(events_by_parent[p], batch),
            )

    def _touched(
        self,
        child_events: DataFrame,
        events_by_parent: Mapping[_Parent, DataFrame],
        scratch: ScratchSpace,
    ) -> DataFrame:
        referencing_keys = map_concurrently(
            child_events.sparkSession,
            events_by_parent,
            lambda parent: parent.referrers_of(
                scratch.save(parent.changed_by(events_by_parent[parent]))
            ),
        )
        keys = scratch.save(
            union_all(
                [child_events.select(*self._spec.key_refs), *referencing_keys]
            ).distinct()
        )
        return scratch.save(self._main.deciding.read_matching(keys))


def _required_table_specs(
    spec: TableSpec, links: Sequence[ForeignKeyLink]
) -> list[TableSpec]:
    """Return one column-pruned spec per table in a view, even if several links reference it."""
    columns_by_table: dict[TableSpec, list[str]] = defaultdict(list)
    columns_by_table[spec] += spec.names
    for link in links:
        columns_by_table[link.parent] += link.columns
    return [table.only(*names) for table, names in columns_by_table.items()]
