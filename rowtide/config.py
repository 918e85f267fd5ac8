"""A replication described in a TOML file. ``examples/replication.toml`` shows every setting."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from rowtide.functions.ordering import (
    CHANGES_FIRST,
    LOG_ORDER,
    MERGE_ORDER,
    POSITION_ORDER,
)
from rowtide.plans.catalog import plan_replication
from rowtide.plans.tables import ColumnSpec, TableId, TableSpec
from rowtide.sources.topics import KafkaTopics, RecordedTopics, TopicSource
from rowtide.streaming.landing import FlushLimits
from rowtide.streaming.replication import Replication

EVENT_ORDERINGS = {
    "processing_time": CHANGES_FIRST + MERGE_ORDER,
    "position": CHANGES_FIRST + POSITION_ORDER,
    "log": LOG_ORDER,
}


class ConfigError(ValueError):
    """Raised when the replication configuration is unreadable or invalid."""


@dataclass(frozen=True)
class ReplicationConfig:
    folder: str
    server: str
    default_db: str
    source: Mapping[str, Any]
    tables: Mapping[str, Mapping[str, Mapping[str, Any]]]
    catalog: str | None = None
    order: str = "processing_time"
    cut_text: bool = False
    target_schema: str | None = None
    flush: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.order not in EVENT_ORDERINGS:
            raise ConfigError(f"order must be one of {', '.join(EVENT_ORDERINGS)}")

    @classmethod
    def load(cls, path: Path) -> ReplicationConfig:
        try:
            settings = tomllib.loads(path.read_text("utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"cannot read {path}: {error}") from error
        return _build(cls, **settings)

    def replication(self, spark: SparkSession) -> Replication:
        return Replication(
            spark,
            self.topics(spark),
            self.specs(spark),
            self.folder,
            order=EVENT_ORDERINGS[self.order],
            cut_text=self.cut_text,
            limits=_build(FlushLimits, **self.flush),
            target_schema=self.target_schema,
        )

    def topics(self, spark: SparkSession) -> TopicSource:
        source_cls = RecordedTopics if "path" in self.source else KafkaTopics
        return _build(source_cls, spark=spark, **self.source)

    def specs(self, spark: SparkSession) -> list[TableSpec]:
        """Build each table's spec from its configured columns, falling back to the catalog."""
        specs, unresolved = [], []
        for qualified_name, columns in self.tables.items():
            table = TableId.parse(qualified_name, self.server, self.default_db)
            if columns:
                column_specs = (
                    _build(ColumnSpec, name=name, **options)
                    for name, options in columns.items()
                )
                specs.append(TableSpec(table, tuple(column_specs)))
            else:
                unresolved.append(table)
        if unresolved and self.catalog:
            plan = plan_replication(unresolved, spark.read.parquet(self.catalog))
            if plan.reasons:
                raise ConfigError(
                    "; ".join(
                        f"{key}: {reason}" for key, reason in plan.reasons.items()
                    )
                )
            specs, unresolved = [*specs, *plan.described], []
        if keyless_tables := [
            *unresolved,
            *(spec.id for spec in specs if not spec.keys),
        ]:
            raise ConfigError(
                f"no key columns are known for {', '.join(map(str, keyless_tables))}"
            )
        return specs


def _build(kind: type, /, **settings: Any) -> Any:
    try:
        return kind(**settings)
    except TypeError as error:
        raise ConfigError(f"missing or unknown setting: {error}") from error
