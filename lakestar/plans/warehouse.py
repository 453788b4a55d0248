"""The sales warehouse computed straight from its sources (no stored state).

``SalesWarehouse`` assembles the dimensions, history views and the complete
fact the way the initial build plus every daily load would write them.  The load
jobs in ``lakestar.plans.loads`` write the same tables incrementally.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions import date_of_key
from lakestar.plans import dimensions as dims
from lakestar.plans import facts as facts_mod
from lakestar.sources.tables import Sources
from lakestar.sources.text_sources import land_text_tables


class SalesWarehouse:
    """Lazily built relations of the warehouse over one source root."""

    def __init__(self, spark: SparkSession, root: str, sources: Sources | None = None):
        self.spark = spark
        self.sources = sources or Sources(spark, root)
        self.dims = dims.Dimensions(self.sources)

    # Dimensions feed several jobs of one query (key resolution, history views,
    # reports), so each is materialised once in the checkpoint folder and every
    # later job reads it instead of repeating the conformance joins.
    @cached_property
    def customers(self) -> DataFrame:
        """Every customer version, keyed as the daily loads issue keys."""
        return self.dims.customers_all().checkpoint(eager=True)

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.dims.suppliers_all().checkpoint(eager=True)

    @cached_property
    def stock_items(self) -> DataFrame:
        return self.dims.stock_items().checkpoint(eager=True)

    @cached_property
    def dates(self) -> DataFrame:
        return self.dims.dates()

    @cached_property
    def customers_scd(self) -> DataFrame:
        return dims.scd2_customers(self.customers)

    @cached_property
    def suppliers_scd(self) -> DataFrame:
        return dims.scd2_suppliers(self.suppliers)

    @cached_property
    def fact_sales(self) -> DataFrame:
        """Historical and point-in-time facts of every folder."""
        return facts_mod.fact_sales(self.sources, self.customers, self.suppliers,
                                    self.stock_items)

    @cached_property
    def fact_sales_by_customer(self) -> DataFrame:
        """The facts with customer keys only (supplier keys null), for customer reports."""
        return facts_mod.fact_sales(self.sources, self.customers, None, self.stock_items)

    def store(self, dest: str) -> SalesWarehouse:
        """Write the dimensions and the fact as Parquet tables below ``dest``, and use those from now on."""
        for name, table in (("customers", "dim_customers"), ("suppliers", "dim_suppliers"),
                            ("stock_items", "dim_stock_items"), ("dates", "dim_date"), ("fact_sales", "fact_sales")):
            getattr(self, name).write.parquet(f"{dest}/{table}")
            setattr(self, name, self.spark.read.parquet(f"{dest}/{table}"))
        return self

    def star(self, facts: DataFrame | None = None) -> DataFrame:
        """Facts joined to the customer and supplier versions, stock items and calendar."""
        f = self.fact_sales if facts is None else facts
        cust = self.customers_scd.select(
            "customer_key", "customer_id", "customer_name", "customer_category_name",
            "buying_group_name", "sales_territory", "country_name")
        supp = self.suppliers_scd.select("supplier_key", "supplier_id", "supplier_name",
                                         "supplier_category_name")
        items = self.stock_items.select("stock_item_key", "stock_item_id", "color_name", "brand")
        # The calendar covers every order date, so its year, quarter and month
        # equal those computed from the key; no join is needed.
        d = date_of_key("order_date_key")
        return (f.join(cust, "customer_key", "left").join(supp, "supplier_key", "left")
                .join(items, "stock_item_key", "left")
                .withColumn("year", F.year(d)).withColumn("quarter", F.quarter(d))
                .withColumn("month", F.month(d))
                .select(*facts_mod.FACT_COLUMNS, *cust.columns[1:], *items.columns[1:], *supp.columns[1:],
                        "year", "quarter", "month"))


def warehouse_from_text(spark: SparkSession, text_root: str, dest: str, sep: str = ",") -> SalesWarehouse:
    """Build and store the whole warehouse below ``dest`` from delimited text exports alone."""
    land_text_tables(spark, text_root, f"{dest}/landed", sep)
    return SalesWarehouse(spark, f"{dest}/landed").store(f"{dest}/warehouse")
