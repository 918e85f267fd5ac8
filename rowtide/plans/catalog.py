"""Build table definitions from the list of captured tables and the source's column catalog."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rowtide.execution import collect_at_most
from rowtide.plans.source_types import source_type
from rowtide.plans.tables import ColumnSpec, TableId, TableSpec

MAX_TABLES = 10_000
MAX_CATALOG_COLUMNS = 1_000_000

#: Returns the scales that a table's records declare for each decimal column.
DeclaredScales = Callable[[TableId], Mapping[str, set[int]]]

_PRECISION_AND_SCALE = re.compile(r"\(\s*\d+\s*,\s*(\d+)\s*\)")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplicationPlan:
    """Captured tables, split by whether their schema was resolved, with a reason for each failure."""

    described: tuple[TableSpec, ...]
    undescribed: tuple[TableId, ...]
    reasons: Mapping[TableId, str]

    @property
    def keyed(self) -> list[TableSpec]:
        """The tables with a primary key, which is required to merge or rebuild them."""
        return [spec for spec in self.described if spec.keys]


def listed_tables(
    captured_tables: DataFrame, server: str, default_db: str
) -> list[TableId]:
    """Return the distinct tables in the ``table_ref`` column, normalized to fully qualified IDs."""
    rows = collect_at_most(
        captured_tables.select("table_ref").distinct(), MAX_TABLES, "captured tables"
    )
    return sorted({TableId.parse(row.table_ref, server, default_db) for row in rows})


def plan_replication(
    tables: Sequence[TableId],
    catalog: DataFrame,
    declared_scales: DeclaredScales | None = None,
) -> ReplicationPlan:
    """Resolve table schemas from a catalog with one row per source column. Names match exactly.

    Decimals are encoded as unscaled integers, so a wrong scale would shift values by a power of
    ten. If the catalog has no scale, the records must declare exactly one or the table is rejected.
    """
    is_captured = F.concat_ws(".", "db_name", "schema_name", "table_name").isin(
        *map(str, tables)
    )
    rows = collect_at_most(
        catalog.filter(is_captured), MAX_CATALOG_COLUMNS, "catalog columns"
    )
    columns_by_table = defaultdict(dict)
    for row in sorted(rows, key=lambda row: (row.ordinal_no, row.column_name)):
        columns_by_table[row.db_name, row.schema_name, row.table_name][
            row.column_name
        ] = row

    specs, reasons = [], {}
    for table in tables:
        columns = columns_by_table[table.db, table.schema, table.name]
        scales = {name: _resolve_scale(row) for name, row in columns.items()}
        if declared_scales and None in scales.values():
            for name, candidate_scales in declared_scales(table).items():
                if scales.get(name, 0) is None and len(candidate_scales) == 1:
                    (scales[name],) = candidate_scales
        if not columns:
            reasons[table] = "the catalog does not describe it"
        elif unresolved_columns := [
            name for name, scale in scales.items() if scale is None
        ]:
            reasons[table] = (
                f"no single scale is known for {', '.join(unresolved_columns)}"
            )
        else:
            specs.append(
                TableSpec(
                    table,
                    tuple(map(_build_column_spec, columns.values(), scales.values())),
                )
            )
    for table, reason in reasons.items():
        log.warning("%s is listed for capture, but %s", table, reason)
    return ReplicationPlan(tuple(specs), tuple(reasons), reasons)


def _build_column_spec(row: Row, scale: int) -> ColumnSpec:
    return ColumnSpec(
        row.column_name,
        row.type_name,
        row.column_size,
        scale,
        row.is_key,
        row.is_nullable,
    )


def _resolve_scale(row: Row) -> int | None:
    """Return the column's scale, or None for a decimal whose scale is not in the catalog."""
    if (scale := row.asDict().get("column_scale")) is not None:
        return scale
    if match := _PRECISION_AND_SCALE.search(row.type_name):
        return int(match[1])
    return None if source_type(row.type_name).data_type is None else 0
