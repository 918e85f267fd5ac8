"""Definitions of replicated tables. Operators take a spec instead of hardcoding a table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from rowtide.functions.columns import quoted
from rowtide.plans.source_types import Encoding, SourceType, source_type

DEFAULT_SCHEMA = "defaultSchema"
_MAX_PRECISION = 38


@dataclass(frozen=True, order=True)
class TableId:
    """A fully qualified source table name, used to derive its topic and landing table names."""

    server: str
    db: str
    schema: str
    name: str

    @classmethod
    def parse(cls, table_ref: str, server: str, default_db: str) -> TableId:
        """Parse a ``[[db.]schema.]table`` reference."""
        *qualifiers, name = table_ref.rsplit(".", 2)
        schema = qualifiers.pop() if qualifiers else DEFAULT_SCHEMA
        return cls(server, qualifiers.pop() if qualifiers else default_db, schema, name)

    def __str__(self) -> str:
        return f"{self.db}.{self.schema}.{self.name}"

    @property
    def topic(self) -> str:
        return f"{self.server}.{self}"

    @property
    def landing_table(self) -> str:
        return f"{self.schema.upper()}_{self.name}"


@dataclass(frozen=True)
class ColumnSpec:
    """A source column. ``size`` is the text length in code points or the decimal precision."""

    name: str
    type_name: str
    size: int | None = None
    scale: int = 0
    key: bool = False
    nullable: bool = True

    @property
    def ref(self) -> str:
        """The quoted column name, for use in ``select`` and ``col``."""
        return quoted(self.name)

    @property
    def source_type(self) -> SourceType:
        return source_type(self.type_name)

    @property
    def encoding(self) -> Encoding:
        return self.source_type.encoding

    @property
    def data_type(self) -> DataType:
        precision = (
            self.size if 0 < (self.size or 0) <= _MAX_PRECISION else _MAX_PRECISION
        )
        return self.source_type.data_type or DecimalType(precision, self.scale)

    @property
    def max_length(self) -> int | None:
        """The declared length of a text column; None if it is unlimited or not text."""
        has_max_length = self.encoding is Encoding.TEXT and (self.size or 0) > 0
        return self.size if has_max_length else None


@dataclass(frozen=True)
class TableSpec:
    """A table and its columns in catalog order."""

    id: TableId
    columns: tuple[ColumnSpec, ...]

    def __post_init__(self) -> None:
        if len({name.lower() for name in self.names}) < len(self.columns):
            raise ValueError(
                f"{self.id} has columns whose names differ at most in case"
            )

    @property
    def topic(self) -> str:
        return self.id.topic

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )

    @property
    def keys(self) -> list[ColumnSpec]:
        return [column for column in self.columns if column.key]

    @property
    def values(self) -> list[ColumnSpec]:
        return [column for column in self.columns if not column.key]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key_names(self) -> list[str]:
        return [column.name for column in self.keys]

    @property
    def value_names(self) -> list[str]:
        return [column.name for column in self.values]

    @property
    def refs(self) -> list[str]:
        return [column.ref for column in self.columns]

    @property
    def key_refs(self) -> list[str]:
        """The key columns to group by. Raises if there are none, as all rows would form one group."""
        if not self.keys:
            raise ValueError(f"{self.id} has no key")
        return [column.ref for column in self.keys]

    @property
    def value_refs(self) -> list[str]:
        return [column.ref for column in self.values]

    def keys_in(self, struct: str) -> list[str]:
        """Return the key columns as field paths within a struct column."""
        return [f"{struct}.{ref}" for ref in self.key_refs]

    def values_in(self, struct: str) -> list[str]:
        """Return the non-key columns as field paths within a struct column."""
        return [f"{struct}.{ref}" for ref in self.value_refs]

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.names.index(name)]

    def only(self, *value_names: str) -> TableSpec:
        """Project the spec to its keys and the named columns, so decoding skips other JSON fields."""
        if unknown := set(value_names) - set(self.names):
            raise ValueError(f"{self.id} has no columns {sorted(unknown)}")
        selected = (
            column
            for column in self.columns
            if column.key or column.name in value_names
        )
        return replace(self, columns=tuple(selected))

    def widened(self, new_columns: Iterable[ColumnSpec]) -> TableSpec:
        return replace(self, columns=(*self.columns, *new_columns))
