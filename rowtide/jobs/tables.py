"""Schema definitions for the tables replicated from server ``hub1``."""

from __future__ import annotations

from rowtide.plans.tables import ColumnSpec, TableId, TableSpec

SERVER = "hub1"
DEFAULT_DB = "shop"


def define_table(qualified_name: str, *columns: ColumnSpec) -> TableSpec:
    return TableSpec(TableId.parse(qualified_name, SERVER, DEFAULT_DB), columns)


def _key(name: str, type_name: str = "bigint") -> ColumnSpec:
    return ColumnSpec(name, type_name, key=True, nullable=False)


CUSTOMERS = define_table(
    "dbo.customers",
    _key("id"),
    ColumnSpec("first_name", "varchar", 255, nullable=False),
    ColumnSpec("last_name", "varchar", 255, nullable=False),
    ColumnSpec("email", "varchar", 255, nullable=False),
)
CUSTOMERS_WITH_PHONE = CUSTOMERS.widened([ColumnSpec("phone", "varchar", 32)])
ORDERS = define_table(
    "dbo.orders",
    _key("id"),
    ColumnSpec("order_date", "date", nullable=False),
    ColumnSpec("purchaser", "bigint", nullable=False),
    ColumnSpec("quantity", "int", nullable=False),
    ColumnSpec("product_id", "bigint", nullable=False),
)
PRODUCTS = define_table(
    "dbo.products",
    _key("id"),
    ColumnSpec("name", "varchar", 255, nullable=False),
    ColumnSpec("description", "varchar", 512),
    ColumnSpec("weight", "float"),
)
STOCK = define_table(
    "dbo.products_on_hand",
    _key("product_id"),
    ColumnSpec("quantity", "int", nullable=False),
)
PARCELS = define_table(
    "depot.ops.parcels",
    _key("order_id"),
    _key("parcel_no", "smallint"),
    ColumnSpec("tracking_uid", "uniqueidentifier", nullable=False),
    ColumnSpec("carrier", "nvarchar", 20, nullable=False),
    ColumnSpec("fragile", "bit", nullable=False),
    ColumnSpec("priority", "tinyint"),
    ColumnSpec("weight_kg", "real"),
    ColumnSpec("fee", "money"),
    ColumnSpec("ship_date", "date"),
    ColumnSpec("packed_at", "datetime", nullable=False),
    ColumnSpec("scanned_at", "datetime2"),
    ColumnSpec("promised_at", "datetimeoffset"),
    ColumnSpec("pickup_time", "time"),
    ColumnSpec("seal", "varbinary"),
    ColumnSpec("manifest", "xml"),
)

SHOP_TABLES = (CUSTOMERS, ORDERS, PRODUCTS, STOCK)
REPLICATED_TABLES = (*SHOP_TABLES, PARCELS)
