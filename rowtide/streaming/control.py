"""Control a replication from another process through small files in its folder.

Any process may add, remove, pause or resume tables. The process running the replication applies
that table list and is the only writer of the status.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import SparkSession

from rowtide.plans.tables import ColumnSpec, TableId, TableSpec
from rowtide.storage.files import FileSystem, Journal
from rowtide.streaming.job import State


class Listing(NamedTuple):
    spec: TableSpec | None
    is_paused: bool


class TableStatus(NamedTuple):
    """A table's state and progress in landing flushes. ``last_failure`` persists after recovery."""

    state: State = State.SUSPENDED
    landed_flush: int = 0
    merged_flush: int = 0
    last_failure: str | None = None


class Control:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        fs = FileSystem(spark)
        self._tables = Journal(fs, f"{folder}/control/tables")
        self._status = Journal(fs, f"{folder}/control/status")

    def add(self, *tables: TableSpec | TableId) -> None:
        """Register tables, with or without a spec. Existing entries keep their paused state."""

        def upsert_tables(entries: dict) -> dict:
            updated = dict(entries)
            for table in tables:
                entry = (
                    asdict(table)
                    if isinstance(table, TableSpec)
                    else {"id": asdict(table)}
                )
                updated[table.topic] = {**entries.get(table.topic, {}), **entry}
            return updated

        self._tables.update(upsert_tables)

    def remove(self, table: TableId) -> None:
        """Stop merging a table. Its target is kept and catches up if the table is added again."""
        self._tables.update(
            lambda entries: {k: v for k, v in entries.items() if k != table.topic}
        )

    def pause(self, table: TableId) -> None:
        """Pause a table's merge after the current batch. Its records continue to land."""
        self._set_paused(table, True)

    def resume(self, table: TableId) -> None:
        self._set_paused(table, False)

    def listed(self) -> dict[TableId, Listing]:
        listings = {}
        for entry in self._tables.last()[1].values():
            table = TableId(**entry["id"])
            spec = TableSpec(
                table, tuple(ColumnSpec(**col) for col in entry.get("columns", ()))
            )
            listings[table] = Listing(
                spec if spec.keys else None, entry.get("paused", False)
            )
        return listings

    def status(self) -> dict[TableId, TableStatus]:
        """Return the last reported status of each registered table."""
        stored = self._status.last()[1]
        statuses = {
            table: TableStatus(**stored.get(table.topic, {})) for table in self.listed()
        }
        return {
            table: status._replace(state=State(status.state))
            for table, status in statuses.items()
        }

    def report(self, statuses: Mapping[TableId, TableStatus]) -> None:
        def update_statuses(stored: dict) -> dict:
            updated = {
                table.topic: status._asdict() for table, status in statuses.items()
            }
            for topic, entry in updated.items():
                previous_failure = stored.get(topic, {}).get("last_failure")
                entry["last_failure"] = entry["last_failure"] or previous_failure
            return updated

        self._status.update(update_statuses)

    def _set_paused(self, table: TableId, paused: bool) -> None:
        def update_paused_flag(entries: dict) -> dict:
            if table.topic not in entries:
                raise LookupError(f"{table} is not replicated")
            return {**entries, table.topic: {**entries[table.topic], "paused": paused}}

        self._tables.update(update_paused_flag)
