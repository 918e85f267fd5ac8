"""Registers targets as permanent catalog views that can be queried with plain SQL."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from rowtide.plans.tables import TableId
from rowtide.storage.table import Segment
from rowtide.storage.targets import GuardedTarget

DEFAULT_TARGET_SCHEMA = "brz"


def find_invalid_view_names(tables: Iterable[TableId]) -> dict[TableId, str]:
    """Return the tables whose names cannot be used as view names, mapped to the reason."""
    tables, reasons = list(tables), {}
    name_counts = Counter(table.name.lower() for table in tables)
    for table in tables:
        if name_counts[table.name.lower()] > 1:
            reasons[table] = "another table has the same target name"
        elif not re.fullmatch(r"\w+", table.name, re.ASCII):
            reasons[table] = "the catalog does not allow its name"
    return reasons


class NamedTarget:
    """Keeps the view ``<schema>.<table>`` in sync with the segments of a target's latest commit.

    The view is plain SQL over Parquet folders, so no data is copied and readers do not need this
    library. It is altered atomically after each commit and never exposes a partial batch. It does
    not include a target's seed data, so use it only for targets that started empty.
    """

    def __init__(
        self, target: GuardedTarget, schema: str = DEFAULT_TARGET_SCHEMA
    ) -> None:
        self._target = target
        self._spark = target.deciding.table.spark
        self._view = (
            f"{_quote_identifier(schema)}.{_quote_identifier(target.spec.id.name)}"
        )
        self._selects: dict[Segment, str] = {}
        self._spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)}")
        self._spark.sql(f"CREATE VIEW IF NOT EXISTS {self._view} AS {self._query()}")
        self.refresh()
        target.on_commit = self.refresh

    def refresh(self) -> None:
        self._spark.sql(f"ALTER VIEW {self._view} AS {self._query()}")

    def _query(self) -> str:
        spec = self._target.spec
        segments = self._target.deciding.table.current().segments
        if not segments:
            return f"SELECT {self._columns(present=[])} WHERE false"
        self._selects = {
            seg: self._selects.get(seg) or self._select(seg) for seg in segments
        }
        subquery = " UNION ALL ".join(self._selects.values())
        columns, keys = (
            ", ".join(map(_quote_identifier, names))
            for names in (spec.names, spec.key_names)
        )
        if len(segments) > 1:
            latest_expr = f"max_by(struct({columns}, _op), _order) AS _newest"
            subquery = f"SELECT _newest.* FROM (SELECT {latest_expr} FROM ({subquery}) GROUP BY {keys})"
        return f"SELECT {columns} FROM ({subquery}) WHERE _op <> 'd'"

    def _select(self, segment: Segment) -> str:
        columns = self._columns(self._spark.read.parquet(segment.path).columns)
        return f"SELECT {columns}, _op, _order FROM parquet.{_quote_identifier(segment.path)}"

    def _columns(self, present: list[str]) -> str:
        """Build a select list with typed nulls for columns added after a segment was written."""
        return ", ".join(
            (
                ""
                if field.name in present
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS "
            )
            + _quote_identifier(field.name)
            for field in self._target.spec.schema
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
