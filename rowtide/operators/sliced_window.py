"""Skew-resistant window functions that spread a hot key across multiple tasks.

``Window.partitionBy(key)`` sorts all rows of a key in one task, and a single source row can account
for a third of all changes. This module range-partitions rows by key and sort order into slices of
similar size, so a hot key spans many slices. Each function is evaluated within each slice, then
combined with a small table of partial aggregates for the keys that span multiple slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.functions.columns import ColumnOrName, alias_columns
from rowtide.storage.scratch import ScratchSpace

# A piece is the set of rows for one (key, slice) pair.
_PIECE, _IS_CUT = "_piece", "_is_cut"
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

ColumnFunction = Callable[[ColumnOrName], Column]


class SlicedFunction(Protocol):
    """A window function evaluated in three steps: partial aggregate, carry-over and result."""

    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a piece that the key's other pieces depend on."""

    def passed(self, partial_agg: Column, key_window: WindowSpec) -> Column:
        """Return the value carried into a piece from the key's partial aggregates."""

    def result(self, carry: Column, piece_window: WindowSpec) -> Column:
        """Return the final value for a row. ``carry`` is null if its key was not split."""


@dataclass(frozen=True)
class _OffsetFunction:
    function: ColumnFunction
    value: ColumnOrName
    edge: Callable[[ColumnOrName, Column], Column]

    def summary(self, sort_key: Column) -> Column:
        return self.edge(self.value, sort_key)

    def passed(self, partial_agg: Column, key_window: WindowSpec) -> Column:
        return self.function(partial_agg).over(key_window)

    def result(self, carry: Column, piece_window: WindowSpec) -> Column:
        is_boundary = self.function(F.lit(True)).over(piece_window).isNull()
        return F.when(is_boundary, carry).otherwise(
            self.function(self.value).over(piece_window)
        )


@dataclass(frozen=True)
class _AggregateFunction:
    function: ColumnFunction
    value: ColumnOrName
    combine: Callable[[Column, Column], Column]
    own_rows: tuple[int, int] = _RUNNING_FRAME
    other_pieces: tuple[int, int] = _PRECEDING_FRAME

    def summary(self, sort_key: Column) -> Column:
        return self.function(self.value)

    def passed(self, partial_agg: Column, key_window: WindowSpec) -> Column:
        return self.function(partial_agg).over(
            key_window.rowsBetween(*self.other_pieces)
        )

    def result(self, carry: Column, piece_window: WindowSpec) -> Column:
        local_agg = self.function(self.value).over(
            piece_window.rowsBetween(*self.own_rows)
        )
        return self.combine(carry, local_agg)


def previous(value: ColumnOrName) -> SlicedFunction:
    return _OffsetFunction(F.lag, value, F.max_by)


def following(value: ColumnOrName) -> SlicedFunction:
    return _OffsetFunction(F.lead, value, F.min_by)


def running_sum(value: ColumnOrName) -> SlicedFunction:
    """Return the cumulative sum through the current row. ``value`` must not be null."""
    return _AggregateFunction(
        F.sum, value, lambda carry, local_agg: F.zeroifnull(carry) + local_agg
    )


def running_max(value: ColumnOrName) -> SlicedFunction:
    """Return the cumulative maximum through the current row."""
    return _AggregateFunction(F.max, value, F.greatest)


def aggregate_over_key(function: ColumnFunction, value: ColumnOrName) -> SlicedFunction:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over all rows of the key."""
    return _AggregateFunction(
        function, value, F.coalesce, _UNBOUNDED_FRAME, _UNBOUNDED_FRAME
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, nulls first. Ties are not allowed.

    Slices are sampled range partitions unless ``slice_by`` provides the slice number, which must
    increase with the sort order and be shared by a bounded number of rows per key. Sampling is
    nondeterministic, so those slices are materialized immediately, to ``scratch`` if provided.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column | None = None
    scratch: ScratchSpace | None = None

    def annotate(self, rows: DataFrame, **functions: SlicedFunction) -> DataFrame:
        """Add the named columns. The result can be filtered and annotated without a new shuffle."""
        rows = self._sliced(rows)
        sort_key = F.struct(*self.order)
        carry_funcs = {f"_passed_{name}": func for name, func in functions.items()}
        key_window = Window.partitionBy(f"{_PIECE}.key").orderBy(f"{_PIECE}.slice")
        carry_df = (
            rows.filter(_IS_CUT)
            .groupBy(_PIECE)
            .agg(
                *alias_columns(
                    {name: func.summary(sort_key) for name, func in carry_funcs.items()}
                )
            )
            .withColumns(
                {
                    name: func.passed(F.col(name), key_window)
                    for name, func in carry_funcs.items()
                }
            )
        )
        # Partitioning by the flag lets Spark push a later filter on it down below the window.
        piece_window = Window.partitionBy(_PIECE, _IS_CUT).orderBy(*self.order)
        results = {
            name: func.result(F.col(carry_name), piece_window)
            for name, (carry_name, func) in zip(
                functions, carry_funcs.items(), strict=True
            )
        }
        return (
            rows.join(carry_df, _PIECE, "left").withColumns(results).drop(*carry_funcs)
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        if _PIECE in rows.columns:
            return rows

        def build_piece_id(slice_no: Column) -> Column:
            return F.struct(F.struct(*self.keys).alias("key"), slice_no.alias("slice"))

        if self.slice_by is not None:
            return rows.withColumns(
                {_PIECE: build_piece_id(self.slice_by), _IS_CUT: F.lit(True)}
            )
        partitioned_df = rows.repartitionByRange(*self.keys, *self.order)
        scratch = self.scratch or ScratchSpace(rows.sparkSession)
        sliced_df = scratch.save(
            partitioned_df.withColumn(_PIECE, build_piece_id(F.spark_partition_id()))
        )
        # Only a slice's first and last keys can span other slices, so flag at most two per slice.
        bounds = sliced_df.groupBy(f"{_PIECE}.slice").agg(
            F.array(F.min(_PIECE), F.max(_PIECE))
        )
        boundary_pieces = bounds.select(
            F.explode(F.array_distinct(bounds[1])), F.lit(True)
        ).toDF(_PIECE, _IS_CUT)
        return sliced_df.join(F.broadcast(boundary_pieces), _PIECE, "left")
