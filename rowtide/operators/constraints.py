"""Validate constraints that are enforced in the source database but not in its replicas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import all_of, alias_columns, all_not_null, quoted
from rowtide.operators.joins import lookup_join
from rowtide.plans.tables import TableSpec


def find_constraint_violations(
    target: DataFrame, spec: TableSpec, unique: Sequence[str]
) -> DataFrame:
    """Return one row per distinct target row and violated not-null, unique or length constraint."""
    distinct_rows = target.groupBy(*spec.refs).agg(F.count("*").alias("copies"))
    bounded_columns = [column for column in spec.columns if column.max_length]
    violation_flags = {
        "not_null": ~all_not_null(
            column.ref for column in spec.columns if not column.nullable
        ),
        "max_length": ~all_of(
            F.length(column.ref) <= column.max_length for column in bounded_columns
        ),
    }
    for index, column in enumerate(map(spec.column, unique)):
        flag_name = f"_is_repeated{index}"
        duplicates = (
            target.groupBy(column.ref)
            .agg((F.count("*") > 1).alias(flag_name))
            .filter(flag_name)
        )
        distinct_rows = lookup_join(distinct_rows, duplicates, [column.name])
        violation_flags[f"unique_{column.name}"] = F.col(flag_name)
    violated_rules = F.array(
        *(F.when(condition, rule) for rule, condition in violation_flags.items())
    )
    return distinct_rows.select(
        *spec.refs, F.explode(violated_rules).alias("rule_name"), "copies"
    ).filter("rule_name IS NOT NULL")


def find_foreign_key_violations(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per foreign key reference whose parent row was deleted or never seen.

    ``parents`` maps each foreign key column to the parent table's latest events, given as the key
    column and ``_op``. The other columns of ``df`` are passed through.
    """
    passthrough_columns = [quoted(name) for name in df.columns if name not in parents]
    references = []
    for index, (foreign_key, parent) in enumerate(parents.items()):
        parent_op = f"_parent_op{index}"
        df = lookup_join(df, parent.toDF(foreign_key, parent_op), [foreign_key])
        cause = F.when(F.isnull(parent_op), "never_seen").when(
            F.col(parent_op) == "d", "deleted"
        )
        reference = {
            "column_name": F.lit(foreign_key),
            "referenced_id": quoted(foreign_key),
        }
        references.append(F.struct(*alias_columns(reference), cause.alias("cause")))
    return df.select(*passthrough_columns, F.inline(F.array(*references))).filter(
        "referenced_id IS NOT NULL AND cause IS NOT NULL"
    )
