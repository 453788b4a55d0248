"""The nine source tables of the sales warehouse and how they are read.

Each source is one Parquet table below a root folder (``<root>/<name>.parquet``).
Versioned tables hold an initial export (``folder_date`` null) and a change feed
of full after-images (``folder_date`` = the landing folder's date).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestar.functions import INITIAL_LOAD_DATE
from lakestar.session import apply_warehouse_conf, checkpoint_root

SOURCE_TABLES = (
    "sales_orders",
    "sales_order_lines",
    "customer_records",
    "supplier_records",
    "stock_items",
    "cities",
    "state_provinces",
    "countries",
    "lookup_codes",
)

# Tables that some reports and histories read besides.
FURTHER_TABLES = ("stock_item_changes", "people")

# Versioned tables and their natural key; (key, valid_from) identifies a row,
# and rows sharing it are exact copies.
VERSIONED_TABLES = {
    "customer_records": "customer_id",
    "supplier_records": "supplier_id",
    "cities": "city_id",
    "state_provinces": "state_province_id",
    "countries": "country_id",
}

# Columns that identify a row of each source; rows equal in them are copies.
ROW_IDENTITY = {
    "sales_orders": ["order_id"],
    "sales_order_lines": ["order_line_id"],
    "customer_records": ["customer_id", "valid_from"],
    "supplier_records": ["supplier_id", "valid_from"],
    "stock_items": ["stock_item_id"],
    "cities": ["city_id", "valid_from"],
    "state_provinces": ["state_province_id", "valid_from"],
    "countries": ["country_id", "valid_from"],
    "lookup_codes": ["lookup", "code_id"],
    "stock_item_changes": ["stock_item_id", "valid_from"],
    "people": ["person_id"],
}

_MONEY = "decimal(18,2)"
_TS = "timestamp_ntz"

# Declared schemas (column, type) in source order; streams and typed landings use
# them instead of inferring.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "sales_orders": [
        ("order_id", "bigint"), ("customer_id", "bigint"), ("salesperson_person_id", "bigint"),
        ("picked_by_person_id", "bigint"), ("contact_person_id", "bigint"),
        ("backorder_order_id", "bigint"), ("order_date", "date"),
        ("expected_delivery_date", _TS), ("customer_purchase_order_number", "string"),
        ("is_undersupply_backordered", "boolean"), ("comments", "string"),
        ("delivery_instructions", "string"), ("internal_comments", "string"),
        ("picking_completed_when", _TS), ("last_edited_by", "bigint"),
        ("last_edited_when", _TS), ("folder_date", "date"),
    ],
    "sales_order_lines": [
        ("order_line_id", "bigint"), ("order_id", "bigint"), ("stock_item_id", "bigint"),
        ("package_type_id", "bigint"), ("quantity", "int"), ("unit_price", _MONEY),
        ("tax_rate", _MONEY), ("picked_quantity", "int"), ("picking_completed_when", _TS),
        ("last_edited_by", "bigint"), ("last_edited_when", _TS), ("folder_date", "date"),
    ],
    "customer_records": [
        ("customer_id", "bigint"), ("customer_name", "string"), ("bill_to_customer_id", "bigint"),
        ("customer_category_id", "bigint"), ("buying_group_id", "string"),
        ("primary_contact_person_id", "bigint"), ("alternate_contact_person_id", "string"),
        ("delivery_method_id", "bigint"), ("delivery_city_id", "bigint"),
        ("postal_city_id", "bigint"), ("credit_limit", _MONEY), ("account_opened_date", _TS),
        ("standard_discount_percentage", _MONEY), ("is_statement_sent", "boolean"),
        ("is_on_credit_hold", "boolean"), ("payment_days", "int"), ("phone_number", "string"),
        ("fax_number", "string"), ("delivery_run", "string"), ("run_position", "string"),
        ("website_url", "string"), ("delivery_address_line1", "string"),
        ("delivery_address_line2", "string"), ("delivery_postal_code", "string"),
        ("delivery_location", "string"), ("postal_address_line1", "string"),
        ("postal_address_line2", "string"), ("postal_postal_code", "string"),
        ("last_edited_by", "bigint"), ("valid_from", _TS), ("valid_to", _TS),
        ("folder_date", "date"),
    ],
    "supplier_records": [
        ("supplier_id", "bigint"), ("supplier_name", "string"), ("supplier_category_id", "bigint"),
        ("primary_contact_person_id", "bigint"), ("alternate_contact_person_id", "bigint"),
        ("delivery_method_id", "string"), ("delivery_city_id", "bigint"),
        ("postal_city_id", "bigint"), ("supplier_reference", "string"),
        ("bank_account_name", "string"), ("bank_account_branch", "string"),
        ("bank_account_code", "string"), ("bank_account_number", "string"),
        ("bank_international_code", "string"), ("payment_days", "int"),
        ("internal_comments", "string"), ("phone_number", "string"), ("fax_number", "string"),
        ("website_url", "string"), ("delivery_address_line1", "string"),
        ("delivery_address_line2", "string"), ("delivery_postal_code", "string"),
        ("delivery_location", "string"), ("postal_address_line1", "string"),
        ("postal_address_line2", "string"), ("postal_postal_code", "string"),
        ("last_edited_by", "bigint"), ("valid_from", _TS), ("valid_to", _TS),
        ("folder_date", "date"),
    ],
    "stock_items": [
        ("stock_item_id", "bigint"), ("stock_item_name", "string"), ("supplier_id", "bigint"),
        ("color_id", "bigint"), ("unit_package_id", "bigint"), ("outer_package_id", "bigint"),
        ("brand", "string"), ("size", "string"), ("lead_time_days", "int"),
        ("quantity_per_outer", "int"), ("is_chiller_stock", "boolean"), ("barcode", "string"),
        ("tax_rate", _MONEY), ("unit_price", _MONEY), ("recommended_retail_price", _MONEY),
        ("typical_weight_per_unit", _MONEY), ("marketing_comments", "string"),
        ("internal_comments", "string"), ("photo", "string"), ("search_details", "string"),
    ],
    "cities": [
        ("city_id", "bigint"), ("city_name", "string"), ("state_province_id", "bigint"),
        ("location", "string"), ("latest_recorded_population", "bigint"),
        ("last_edited_by", "bigint"), ("valid_from", _TS), ("valid_to", _TS),
        ("folder_date", "date"),
    ],
    "state_provinces": [
        ("state_province_id", "bigint"), ("state_province_code", "string"),
        ("state_province_name", "string"), ("country_id", "bigint"),
        ("sales_territory", "string"), ("latest_recorded_population", "bigint"),
        ("last_edited_by", "bigint"), ("valid_from", _TS), ("valid_to", _TS),
        ("folder_date", "date"),
    ],
    "countries": [
        ("country_id", "bigint"), ("country_name", "string"), ("formal_name", "string"),
        ("iso_alpha3_code", "string"), ("iso_numeric_code", "int"), ("country_type", "string"),
        ("latest_recorded_population", "bigint"), ("continent", "string"), ("region", "string"),
        ("subregion", "string"), ("last_edited_by", "bigint"), ("valid_from", _TS),
        ("valid_to", _TS), ("folder_date", "date"),
    ],
    "lookup_codes": [
        ("lookup", "string"), ("code_id", "bigint"), ("code_name", "string"),
        ("last_edited_by", "bigint"), ("valid_from", _TS), ("valid_to", _TS),
    ],
    "people": [
        ("person_id", "bigint"), ("full_name", "string"), ("preferred_name", "string"),
        ("search_name", "string"), ("is_permitted_to_logon", "boolean"), ("logon_name", "string"),
        ("is_external_logon_provider", "boolean"), ("is_system_user", "boolean"),
        ("is_employee", "boolean"), ("is_salesperson", "boolean"), ("phone_number", "string"),
        ("fax_number", "string"), ("email_address", "string"),
    ],
}
SCHEMAS["stock_item_changes"] = [
    *SCHEMAS["stock_items"], ("last_edited_by", "bigint"), ("valid_from", _TS), ("valid_to", _TS),
    ("folder_date", "date"),
]


def schema_of(name: str) -> StructType:
    """Declared Spark schema of a source table."""
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in SCHEMAS[name]))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table ``<root>/<name>.parquet`` with its declared schema."""
    reader = spark.read.schema(schema_of(name)) if name in SCHEMAS else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows of a source with exact repeats once.

    Rows equal in the table's identity columns are exact copies, so dropping
    duplicates on those columns keeps one of each and hashes far less data.
    """
    return df.dropDuplicates(ROW_IDENTITY[name])


def load_date(folder_date: str = "folder_date"):
    """The load that brings a row: its folder date, or INITIAL_LOAD_DATE for the initial export."""
    return F.coalesce(F.col(folder_date), F.lit(INITIAL_LOAD_DATE))


@dataclass
class Sources:
    """Lazily read source tables below one root folder, in a session set up for warehouse jobs."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        apply_warehouse_conf(self.spark)
        checkpoint_root(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def distinct(self, name: str) -> DataFrame:
        return distinct_rows(self[name], name)
