"""Jobs that cast tables to their target schemas and reject rows that fail to cast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.batch.conforming import ConformedTables
from rowtide.jobs.inputs import Inputs, output_folder
from rowtide.jobs.tables import define_table
from rowtide.operators.conform import conform_to_schema, count_failures_per_column
from rowtide.plans.tables import ColumnSpec
from rowtide.storage.table import ParquetTable

EXPORTED_PARCELS = define_table(
    "depot.ops.parcels",
    ColumnSpec("order_id", "bigint"),
    ColumnSpec("parcel_no", "smallint"),
    ColumnSpec("tracking_uid", "uniqueidentifier", 36),
    ColumnSpec("carrier", "nvarchar", 20),
    ColumnSpec("fragile", "bit"),
    ColumnSpec("priority", "tinyint"),
    ColumnSpec("weight_kg", "real"),
    ColumnSpec("fee", "money"),
    ColumnSpec("ship_date", "date"),
    ColumnSpec("packed_at", "datetime"),
    ColumnSpec("promised_at", "datetimeoffset"),
    ColumnSpec("seal", "varbinary"),
)
LINE_ITEMS = define_table(
    "dbo.lineitem",
    ColumnSpec("l_orderkey", "bigint"),
    ColumnSpec("l_partkey", "bigint"),
    ColumnSpec("l_suppkey", "bigint"),
    ColumnSpec("l_linenumber", "smallint"),
    ColumnSpec("l_quantity", "money"),
    ColumnSpec("l_extendedprice", "money"),
    ColumnSpec("l_discount", "smallmoney"),
    ColumnSpec("l_tax", "smallmoney"),
    ColumnSpec("l_returnflag", "char", 1),
    ColumnSpec("l_linestatus", "char", 1),
    ColumnSpec("l_shipdate", "date"),
)


def conform_parcels_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Cast the parcels text export to the target schema and route failed rows to a rejects table.

    Also writes failure counts per column. With ``strict``, any cast failure aborts the job before
    anything is committed. Returns all rows with the names of their failed columns.
    """
    export_df = Inputs(spark, data_dir).read("parcels_export")
    output_path = output_folder(spark, out_dir)
    tables = ConformedTables(spark, f"{output_path}/parcels", EXPORTED_PARCELS)
    tables.replace(
        conform_to_schema(
            export_df, EXPORTED_PARCELS, exported_text=True, strict=strict
        )
    )
    ParquetTable(spark, f"{output_path}/failures").replace(
        count_failures_per_column(tables.rejects())
    )
    return tables.read().drop("failed_casts")


def conform_failures_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures per column of the parcels export without writing any output."""
    export_df = Inputs(spark, data_dir).read("parcels_export")
    return count_failures_per_column(
        conform_to_schema(export_df, EXPORTED_PARCELS, exported_text=True)
    )


def conform_lineitem(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Cast line items to money, smallint, date and fixed-length char types, counting failures."""
    conformed_df = conform_to_schema(
        Inputs(spark, data_dir).read("lineitem"), LINE_ITEMS, strict=strict
    )
    tables = ConformedTables(spark, output_folder(spark, out_dir), LINE_ITEMS)
    return tables.replace(conformed_df).read().drop("bad_columns")
