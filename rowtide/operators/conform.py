"""Cast a table to its declared schema and track cast failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.casts import from_text, from_typed
from rowtide.functions.columns import alias_columns, join_matching_names
from rowtide.plans.tables import TableSpec


def conform_to_schema(
    df: DataFrame, spec: TableSpec, *, exported_text: bool = False, strict: bool = False
) -> DataFrame:
    """Cast every column to its declared type and size, in schema order, without a shuffle.

    Values that cannot be cast become null. ``bad_columns`` lists each row's failed columns,
    ``failed_casts`` counts them, and ``raw`` holds the original values of rows with failures. With
    ``strict``, the first cast failure fails the job instead. With ``exported_text``, all inputs are
    strings: they are trimmed, empty strings become null, and only the exact export formats parse.
    """
    inputs = {column.name: F.col(column.ref) for column in spec.columns}
    if exported_text:
        inputs = {
            name: F.nullif(F.trim(text), F.lit("")) for name, text in inputs.items()
        }
    cast = from_text if exported_text else from_typed
    typed = df.select(
        *(
            cast(inputs[column.name], column).alias(column.name)
            for column in spec.columns
        ),
        F.struct(*alias_columns(inputs)).alias("_given"),
        F.struct(*spec.refs).alias("_raw"),
    )

    failure_flags = {
        column.name: F.isnotnull(f"_given.{column.ref}") & F.isnull(column.ref)
        for column in spec.columns
    }
    with_counts = typed.withColumn(
        "failed_casts", sum(flag.cast("int") for flag in failure_flags.values())
    )
    has_failures = F.col("failed_casts") > 0
    conformed = with_counts.select(
        *spec.refs,
        F.when(has_failures, join_matching_names(failure_flags))
        .otherwise("")
        .alias("bad_columns"),
        "failed_casts",
        F.when(has_failures, F.col("_raw")).alias("raw"),
    )
    if not strict:
        return conformed
    message = F.concat(F.lit(f"cannot conform {spec.id}: "), "bad_columns")
    return conformed.filter(F.assert_true(~has_failures, message).isNull())


def count_failures_per_column(conformed: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``failures`` for each column with at least one cast failure."""
    return (
        conformed.select(F.explode(F.split("bad_columns", ",")).alias("column_name"))
        .filter("column_name <> ''")
        .groupBy("column_name")
        .agg(F.count("*").alias("failures"))
    )
