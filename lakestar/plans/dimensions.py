"""Conformed dimensions, latest-row views and type 2 history views.

Customer and supplier dimensions hold one row per distinct source record.  A
record's surrogate key is its position in (load date, natural id, valid_from)
order, where the initial export loads first and every change-feed row loads on
its folder date.  Keys issued by one load therefore continue from the previous
loads, and loading days one at a time or together gives the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions import CUTOFF, INITIAL_LOAD_DATE, date_key, to_day, whole_number
from lakestar.operators.conform import (attach_geography, geography_histories, join_lookup,
                                        lookup_table)
from lakestar.operators.keys import assign_dense_keys
from lakestar.operators.temporal import close_intervals, latest_per_key
from lakestar.sources.tables import SCHEMAS, VERSIONED_TABLES, Sources, distinct_rows, load_date

CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_name", "customer_category_name",
    "buying_group_name", "delivery_method_name", "credit_limit",
    "standard_discount_percentage", "city_name", "state_province_name", "sales_territory",
    "country_name", "continent", "region", "subregion", "valid_from_date",
]
SUPPLIER_COLUMNS = [
    "supplier_key", "supplier_id", "supplier_name", "supplier_category_name", "payment_days",
    "delivery_method_name", "city_name", "phone_number", "bank_account_name", "valid_from_date",
]
STOCK_ITEM_COLUMNS = [
    "stock_item_key", "stock_item_id", "color_name", "package_type_name", "brand",
    "supplier_name", "lead_time_days", "valid_from_date",
]
DATE_COLUMNS = ["date_key", "date", "day", "week_day", "week_day_name", "month", "month_name",
                "quarter", "year"]
# Columns kept in stored dimensions beyond the published ones: the source
# timestamp that orders versions, and the load that issued the row.
LINEAGE_COLUMNS = ["valid_from", "load_date"]
# Initial stock items are valid from this day.
STOCK_ITEM_VALID_FROM = dt.date(2013, 1, 1)
# Flag of superseded versions in the type 2 views.
CUSTOMER_INACTIVE_FLAG = "F"
SUPPLIER_INACTIVE_FLAG = "N"


class Dimensions:
    """Builds the conformed dimensions of one set of sources."""

    def __init__(self, sources: Sources):
        self.sources = sources
        self._geo = None

    # -- shared inputs -------------------------------------------------------
    @property
    def geography(self) -> dict:
        if self._geo is None:
            self._geo = geography_histories(self.sources)
        return self._geo

    def lookup(self, name: str, id_name: str, label: str) -> DataFrame:
        return lookup_table(self.sources["lookup_codes"], name, id_name, label)

    def records(self, table: str, where: Column | None = None) -> DataFrame:
        """Distinct rows of a versioned source with their load date."""
        df = self.sources[table]
        if where is not None:
            df = df.where(where)
        return distinct_rows(df, table).withColumn("load_date", load_date())

    # -- customers -----------------------------------------------------------
    def conform_customers(self, records: DataFrame) -> DataFrame:
        """Denormalise customer records: lookup names and geography known on the load day."""
        df = records.select(
            "customer_id", "customer_name", "customer_category_id",
            whole_number("buying_group_id").alias("_buying_group"), "delivery_method_id",
            "credit_limit", "standard_discount_percentage", "delivery_city_id", "valid_from",
            "load_date")
        df = join_lookup(df, self.lookup("customer_categories", "_cc", "customer_category_name"),
                         "customer_category_id", "_cc")
        df = join_lookup(df, self.lookup("buying_groups", "_bg", "buying_group_name"),
                         "_buying_group", "_bg")
        df = join_lookup(df, self.lookup("delivery_methods", "_dm", "delivery_method_name"),
                         "delivery_method_id", "_dm")
        df = attach_geography(df, self.geography, "delivery_city_id", F.col("load_date"))
        return df.withColumn("valid_from_date", to_day("valid_from")).select(
            *[c for c in CUSTOMER_COLUMNS if c != "customer_key"], *LINEAGE_COLUMNS)

    def customer_versions(self, where: Column | None = None, offset: int = 0) -> DataFrame:
        """Keyed customer versions of the selected records (keys from ``offset`` + 1)."""
        records = self.records("customer_records", where)
        return assign_dense_keys(self.conform_customers(records),
                                 ["load_date", "customer_id", "valid_from"],
                                 "customer_key", offset, counted=records)

    def customers_all(self) -> DataFrame:
        return self.customer_versions()

    def customers_initial(self) -> DataFrame:
        return self.customer_versions(F.col("folder_date").isNull())

    def customers_increment(self, day: dt.date) -> DataFrame:
        offset = count_loaded_before("customer_records", self.sources, day)
        return self.customer_versions(F.col("folder_date") == F.lit(day), offset)

    # -- suppliers -----------------------------------------------------------
    def conform_suppliers(self, records: DataFrame) -> DataFrame:
        df = records.select(
            "supplier_id", "supplier_name", "supplier_category_id",
            whole_number("delivery_method_id").alias("_delivery_method"), "payment_days",
            "delivery_city_id", "phone_number", "bank_account_name", "valid_from", "load_date")
        df = join_lookup(df, self.lookup("supplier_categories", "_sc", "supplier_category_name"),
                         "supplier_category_id", "_sc")
        df = join_lookup(df, self.lookup("delivery_methods", "_dm", "delivery_method_name"),
                         "_delivery_method", "_dm")
        df = attach_geography(df, self.geography, "delivery_city_id", F.col("load_date"),
                              levels=("city",))
        return df.withColumn("valid_from_date", to_day("valid_from")).select(
            *[c for c in SUPPLIER_COLUMNS if c != "supplier_key"], *LINEAGE_COLUMNS)

    def supplier_versions(self, where: Column | None = None, offset: int = 0) -> DataFrame:
        records = self.records("supplier_records", where)
        return assign_dense_keys(self.conform_suppliers(records),
                                 ["load_date", "supplier_id", "valid_from"],
                                 "supplier_key", offset, counted=records)

    def suppliers_all(self) -> DataFrame:
        return self.supplier_versions()

    def suppliers_initial(self) -> DataFrame:
        return self.supplier_versions(F.col("folder_date").isNull())

    def suppliers_increment(self, day: dt.date) -> DataFrame:
        offset = count_loaded_before("supplier_records", self.sources, day)
        return self.supplier_versions(F.col("folder_date") == F.lit(day), offset)

    # -- stock items and dates -------------------------------------------------
    def initial_supplier_names(self) -> DataFrame:
        """Name of each supplier on its newest initial-export record."""
        initial = self.records("supplier_records", F.col("folder_date").isNull())
        return latest_per_key(initial, ["supplier_id"], [F.col("valid_from").desc()]).select(
            "supplier_id", "supplier_name")

    def stock_items(self) -> DataFrame:
        """Static stock item dimension, keyed 1..N by stock_item_id.

        Also returns ``supplier_id`` (not published) for the fact loads.
        """
        items = self.sources["stock_items"].select(
            "stock_item_id", "color_id", "outer_package_id", "brand", "supplier_id",
            "lead_time_days")
        df = join_lookup(items, self.lookup("colors", "_co", "color_name"), "color_id", "_co")
        df = join_lookup(df, self.lookup("package_types", "_pt", "package_type_name"),
                         "outer_package_id", "_pt")
        df = df.join(self.initial_supplier_names(), "supplier_id", "left")
        df = df.withColumn("valid_from_date", F.lit(STOCK_ITEM_VALID_FROM))
        keyed = assign_dense_keys(df, ["stock_item_id"], "stock_item_key",
                                  counted=self.sources["stock_items"])
        return keyed.select(*STOCK_ITEM_COLUMNS, "supplier_id")

    def dates(self) -> DataFrame:
        return dim_date(self.sources["sales_orders"])


def count_loaded_before(table: str, sources: Sources, day: dt.date) -> int:
    """Distinct records of a versioned source loaded before ``day``: the key offset for ``day``."""
    before = sources[table].where(F.col("folder_date").isNull() | (F.col("folder_date") < day))
    return distinct_rows(before, table).count()


def dim_date(orders: DataFrame) -> DataFrame:
    """Calendar of every day of every year in which an order falls (Sunday is week day 1)."""
    span = orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = span.select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("date"))
    return days.select(
        date_key("date").alias("date_key"), "date",
        F.dayofmonth("date").alias("day"), F.dayofweek("date").alias("week_day"),
        F.date_format("date", "EEEE").alias("week_day_name"), F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"), F.quarter("date").alias("quarter"),
        F.year("date").alias("year"))


def scd2(dim: DataFrame, id_col: str, key_col: str, inactive_flag: str) -> DataFrame:
    """Type 2 view: versions of an id ordered by source valid_from, then key."""
    return close_intervals(dim, id_col, ["valid_from", key_col], "valid_from_date",
                           "valid_to_date", "is_active_member", "Y", inactive_flag, key_col)


def scd2_customers(dim: DataFrame) -> DataFrame:
    return scd2(dim, "customer_id", "customer_key", CUSTOMER_INACTIVE_FLAG)


def scd2_suppliers(dim: DataFrame) -> DataFrame:
    return scd2(dim, "supplier_id", "supplier_key", SUPPLIER_INACTIVE_FLAG)


def latest_records(sources: Sources, table: str) -> DataFrame:
    """Newest row per natural key over the initial export and every feed row, as stored."""
    key = VERSIONED_TABLES[table]
    cols = [c for c, _ in SCHEMAS[table] if c != "folder_date"]
    rows = sources[table].select(*cols)
    return latest_per_key(rows, [key], [F.col("valid_from").desc()])


def geography_as_of(sources: Sources, day: dt.date) -> DataFrame:
    """City, state and country names known on ``day`` (initial export only before the feed)."""
    hist = geography_histories(sources)
    at = F.lit(day)
    cities = hist["city"].where(at.between(F.col("known_from"), F.col("known_to"))).select(
        "city_id")
    out = attach_geography(cities, hist, "city_id", at)
    return out.select("city_id", "city_name", "state_province_name", "sales_territory",
                      "country_name", "continent", "region", "subregion")


def customers_as_of(scd: DataFrame, day: dt.date) -> DataFrame:
    """Each customer's version valid on ``day`` (the day's last version on a change day)."""
    d = F.lit(day)
    return scd.where((F.col("valid_from_date") <= d) & (d <= F.col("valid_to_date")))


__all__ = ["Dimensions", "dim_date", "scd2_customers", "scd2_suppliers", "latest_records",
           "geography_as_of", "customers_as_of", "count_loaded_before", "CUTOFF",
           "INITIAL_LOAD_DATE"]
