"""Histories beyond customers and suppliers: stock item versions, and geography that changes under customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions import INITIAL_LOAD_DATE, date_key, to_day
from lakestar.operators.conform import join_lookup
from lakestar.operators.keys import assign_dense_keys
from lakestar.operators.periods import merge_equal, overlay, timeline
from lakestar.operators.temporal import as_of_history, close_intervals, join_as_of, point_in_time_keys
from lakestar.plans.dimensions import STOCK_ITEM_VALID_FROM, Dimensions
from lakestar.plans.facts import FACT_COLUMNS, VERSION_COLUMNS, join_lines, order_rows
from lakestar.sources.tables import Sources, distinct_rows, load_date

ITEM_VERSION_COLUMNS = [
    "stock_item_key", "stock_item_id", "color_name", "package_type_name", "brand", "supplier_id", "supplier_name",
    "lead_time_days", "unit_price", "valid_from_date", "valid_to_date", "is_active_member",
]
PLACE_NAMES = ["city_name", "state_province_name", "sales_territory", "country_name"]


def stock_item_versions(dims: Dimensions) -> DataFrame:
    """Every version of every stock item, keyed in (load day, item, start) order.

    The initial item rows come first and keep the keys of the static stock item dimension.
    Supplier names are those known when the version was loaded.  Two changes on one day leave
    the first with an empty interval.
    """
    sources = dims.sources
    columns = ["stock_item_id", "color_id", "outer_package_id", "brand", "supplier_id", "lead_time_days", "unit_price"]
    start = dt.datetime.combine(STOCK_ITEM_VALID_FROM, dt.time())
    initial = sources["stock_items"].select(
        *columns, F.lit(start).cast("timestamp_ntz").alias("valid_from"), F.lit(INITIAL_LOAD_DATE).alias("load_date"))
    changes = distinct_rows(sources["stock_item_changes"], "stock_item_changes").select(
        *columns, "valid_from", load_date().alias("load_date"))
    keyed = assign_dense_keys(initial.unionByName(changes), ["load_date", "stock_item_id", "valid_from"], "stock_item_key")
    rows = join_lookup(keyed, dims.lookup("colors", "_co", "color_name"), "color_id", "_co")
    rows = join_lookup(rows, dims.lookup("package_types", "_pt", "package_type_name"), "outer_package_id", "_pt")
    known = as_of_history(dims.records("supplier_records"), "supplier_id", "load_date", "valid_from", ["supplier_name"])
    rows = join_as_of(rows, known, "supplier_id", F.col("load_date")).withColumn("valid_from_date", to_day("valid_from"))
    return close_intervals(rows, "stock_item_id", ["valid_from", "stock_item_key"], "valid_from_date", "valid_to_date",
                           "is_active_member", key_col="stock_item_key")


def item_version_facts(sources: Sources, customers: DataFrame, suppliers: DataFrame, items: DataFrame) -> DataFrame:
    """Facts keyed by the item version valid on the order date, and by the supplier it had then.

    ``items`` are the rows of ``stock_item_versions``.  Keys are looked up for distinct pairs of
    item and order date, so an item on a tenth of all lines asks once a day.
    """
    orders = order_rows(sources)
    buyers = point_in_time_keys(orders.select("customer_id", "order_date").distinct(),
                                customers.select("customer_id", "customer_key", *VERSION_COLUMNS),
                                "customer_id", "order_date", None, "customer_key")
    lines = join_lines(sources, orders.join(buyers, ["customer_id", "order_date"], "left"))
    versions = point_in_time_keys(lines.select("stock_item_id", "order_date").distinct(),
                                  items.select("stock_item_id", "stock_item_key", *VERSION_COLUMNS),
                                  "stock_item_id", "order_date", None, "stock_item_key")
    # The second key depends on the first: the supplier is that of the version found.
    versions = versions.join(items.select("stock_item_key", "supplier_id"), "stock_item_key", "left")
    sellers = point_in_time_keys(versions.where("supplier_id IS NOT NULL").select("supplier_id", "order_date").distinct(),
                                 suppliers.select("supplier_id", "supplier_key", *VERSION_COLUMNS),
                                 "supplier_id", "order_date", None, "supplier_key")
    keys = versions.join(sellers, ["supplier_id", "order_date"], "left").drop("supplier_id")
    return (lines.join(keys, ["stock_item_id", "order_date"], "left")
            .withColumn("order_date_key", date_key("order_date")).select(*FACT_COLUMNS))


def customers_with_geography(dims: Dimensions) -> DataFrame:
    """Customer history in which a renamed or moved city, province or country starts a new period.

    The histories of countries, provinces, cities and customers are cut at each other's change
    days, and neighbouring periods with equal names are merged again, so a mere population
    change leaves no trace.
    """
    sources = dims.sources
    records = dims.records("customer_records").select("customer_id", "valid_from", "load_date", "delivery_city_id")
    keyed = assign_dense_keys(records, ["load_date", "customer_id", "valid_from"], "customer_key")

    def places(table: str, id_col: str, values: list[str]) -> DataFrame:
        return timeline(distinct_rows(sources[table], table), id_col, values)

    states = overlay(places("state_provinces", "state_province_id", ["state_province_name", "sales_territory", "country_id"]),
                     places("countries", "country_id", ["country_name"]), "country_id", "country_id")
    states = merge_equal(states, "state_province_id", PLACE_NAMES[1:])
    cities = overlay(places("cities", "city_id", ["city_name", "state_province_id"]), states,
                     "state_province_id", "state_province_id")
    cities = merge_equal(cities, "city_id", PLACE_NAMES)
    periods = overlay(timeline(keyed, "customer_id", ["customer_key", "delivery_city_id"]), cities, "delivery_city_id", "city_id")
    return merge_equal(periods, "customer_id", ["customer_key", *PLACE_NAMES]).select(
        "customer_id", "customer_key", *PLACE_NAMES, "valid_from_date", "valid_to_date")
