"""General helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a column name for ``select`` and ``col`` if needed, e.g. if it has a dot."""
    return name if name.isidentifier() else "`" + name.replace("`", "``") + "`"


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def alias_columns(cols_by_alias: Mapping[str, ColumnOrName]) -> list[Column]:
    """Build a select list with each column aliased to its mapping key."""
    return [as_column(col).alias(name) for name, col in cols_by_alias.items()]


def chain_transforms(col: Column, *transforms: Callable[[Column], Column]) -> Column:
    """Apply transforms to a column in sequence, evaluating each only once.

    Nesting the calls would inline a transform's whole input expression at every reference, and
    Spark's subexpression elimination does not cover copies inside conditional branches.
    """
    return F.get(reduce(F.transform, transforms, F.array(col)), 0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true for empty input."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced, shallow tree. Returns false for empty input."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def all_not_null(cols: Iterable[ColumnOrName]) -> Column:
    return all_of(F.isnotnull(col) for col in cols)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def differing_fields(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs (null-safe)."""
    return join_matching_names(
        {name: ~left[name].eqNullSafe(right[name]) for name in fields}
    )


def floor_to_multiple(col: ColumnOrName, step: int) -> Column:
    """Round an integer down to a multiple of ``step`` without floating-point arithmetic."""
    return F.try_subtract(col, F.pmod(col, F.lit(step)))


def floor_div(col: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity."""
    return F.call_function("div", floor_to_multiple(col, divisor), F.lit(divisor))


def bucket_index(col: Column, sorted_bounds: Sequence[int]) -> Column:
    """Count the ascending bounds that are less than or equal to ``col``, using binary search."""
    bounds = F.from_json(F.lit(json.dumps(list(sorted_bounds))), "array<bigint>")
    steps = [1 << bit for bit in reversed(range(len(sorted_bounds).bit_length() or 1))]

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= col, index + step).otherwise(
            index
        )

    return F.aggregate(F.lit(steps), F.lit(0), advance_index)
