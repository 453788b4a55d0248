"""Named warehouse queries over a folder of source tables.

Every function takes a SparkSession and the folder holding the source tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame.  Parameters with a
default (a process day, a reporting day) can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions import CUTOFF, to_day, whole_number
from lakestar.operators.conform import join_lookup
from lakestar.operators.temporal import point_in_time_keys
from lakestar.plans import dimensions as dims
from lakestar.plans import facts as facts_mod
from lakestar.plans import controls, histories, order_reports, quality, reports
from lakestar.session import new_run_folder
from lakestar.sources.tables import ROW_IDENTITY, SOURCE_TABLES, Sources, distinct_rows
from lakestar.plans.warehouse import SalesWarehouse

# Days used when a query is run without its day parameter.
CUSTOMER_LOAD_DAY = dt.date(2020, 7, 1)
SUPPLIER_LOAD_DAY = dt.date(2020, 4, 20)
HISTORICAL_FOLDER_DAY = dt.date(2016, 5, 2)
INCREMENTAL_FOLDER_DAY = dt.date(2020, 3, 2)
REPORTING_DAY = dt.date(2020, 6, 30)


def _wh(spark: SparkSession, root: str) -> SalesWarehouse:
    return SalesWarehouse(spark, root)


# -- dimensions ---------------------------------------------------------------
def dim_customers_initial(spark, root):
    return _wh(spark, root).dims.customers_initial().select(*dims.CUSTOMER_COLUMNS)


def dim_suppliers_initial(spark, root):
    return _wh(spark, root).dims.suppliers_initial().select(*dims.SUPPLIER_COLUMNS)


def dim_stock_items(spark, root):
    return _wh(spark, root).stock_items.select(*dims.STOCK_ITEM_COLUMNS)


def dim_date(spark, root):
    return _wh(spark, root).dates


def dim_customers_increment(spark, root, day: dt.date = CUSTOMER_LOAD_DAY):
    return _wh(spark, root).dims.customers_increment(day).select(*dims.CUSTOMER_COLUMNS)


def dim_suppliers_increment(spark, root, day: dt.date = SUPPLIER_LOAD_DAY):
    return _wh(spark, root).dims.suppliers_increment(day).select(*dims.SUPPLIER_COLUMNS)


def dim_customers_all_versions(spark, root):
    return _wh(spark, root).customers.select(*dims.CUSTOMER_COLUMNS)


def dim_suppliers_all_versions(spark, root):
    return _wh(spark, root).suppliers.select(*dims.SUPPLIER_COLUMNS)


def scd2_customers(spark, root):
    return _wh(spark, root).customers_scd.select(
        *dims.CUSTOMER_COLUMNS, "valid_to_date", "is_active_member")


def scd2_suppliers(spark, root):
    return _wh(spark, root).suppliers_scd.select(
        *dims.SUPPLIER_COLUMNS, "valid_to_date", "is_active_member")


def max_surrogate_key(spark, root, day: dt.date = CUSTOMER_LOAD_DAY):
    """Highest key issued before ``day`` in each dimension: its count of earlier records."""
    w = _wh(spark, root)
    out = None
    for name, table in (("customers", "customer_records"), ("suppliers", "supplier_records")):
        before = w.sources[table].where(F.col("folder_date").isNull()
                                        | (F.col("folder_date") < F.lit(day)))
        part = distinct_rows(before, table).agg(F.count(F.lit(1)).alias("max_key")).select(
            F.lit(name).alias("dimension"), F.col("max_key").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def customers_as_of_date(spark, root, day: dt.date = REPORTING_DAY):
    return dims.customers_as_of(scd2_customers(spark, root), day)


# -- latest views and geography -----------------------------------------------
def latest_customers(spark, root):
    return dims.latest_records(_wh(spark, root).sources, "customer_records")


def latest_suppliers(spark, root):
    return dims.latest_records(_wh(spark, root).sources, "supplier_records")


def latest_cities(spark, root):
    return dims.latest_records(_wh(spark, root).sources, "cities")


def latest_state_provinces(spark, root):
    return dims.latest_records(_wh(spark, root).sources, "state_provinces")


def latest_countries(spark, root):
    return dims.latest_records(_wh(spark, root).sources, "countries")


def geography_as_of(spark, root, day: dt.date = REPORTING_DAY):
    return dims.geography_as_of(_wh(spark, root).sources, day)


def current_customers_latest_geography(spark, root):
    """Current customer records with lookup names and the newest known geography."""
    w = _wh(spark, root)
    cur = dims.latest_records(w.sources, "customer_records").select(
        "customer_id", "customer_name", "customer_category_id",
        whole_number("buying_group_id").alias("_bg_read"), "delivery_method_id",
        "credit_limit", "delivery_city_id", "valid_from")
    cur = join_lookup(cur, w.dims.lookup("customer_categories", "_cc", "customer_category_name"),
                      "customer_category_id", "_cc")
    cur = join_lookup(cur, w.dims.lookup("buying_groups", "_bg", "buying_group_name"),
                      "_bg_read", "_bg")
    cur = join_lookup(cur, w.dims.lookup("delivery_methods", "_dm", "delivery_method_name"),
                      "delivery_method_id", "_dm")
    cities = latest_cities(spark, root).select(
        F.col("city_id").alias("delivery_city_id"), "city_name", "state_province_id")
    states = latest_state_provinces(spark, root).select(
        "state_province_id", "state_province_name", "sales_territory", "country_id")
    countries = latest_countries(spark, root).select("country_id", "country_name")
    out = (cur.join(cities, "delivery_city_id", "left").join(states, "state_province_id", "left")
           .join(countries, "country_id", "left"))
    return out.select("customer_id", "customer_name", "customer_category_name",
                      "buying_group_name", "delivery_method_name", "credit_limit", "city_name",
                      "state_province_name", "sales_territory", "country_name",
                      to_day("valid_from").alias("valid_from_date"))


# -- facts --------------------------------------------------------------------
def fact_sales_initial(spark, root):
    w = _wh(spark, root)
    return facts_mod.fact_sales_initial(w.sources, w.customers, w.suppliers, w.stock_items)


def fact_sales_historical_day(spark, root, day: dt.date = HISTORICAL_FOLDER_DAY):
    if day > CUTOFF:
        raise ValueError("historical folders end at the cutoff")
    w = _wh(spark, root)
    return facts_mod.fact_sales(w.sources, w.customers, w.suppliers, w.stock_items, day, day)


def fact_sales_point_in_time_day(spark, root, day: dt.date = INCREMENTAL_FOLDER_DAY):
    if day <= CUTOFF:
        raise ValueError("point-in-time folders start after the cutoff")
    w = _wh(spark, root)
    load = F.col("load_date") <= F.lit(day)
    return facts_mod.fact_sales(w.sources, w.customers.where(load),
                                w.suppliers.where(load), w.stock_items, day, day)


def fact_sales_all(spark, root):
    return _wh(spark, root).fact_sales


def historical_fact_backfill(spark, root):
    """Every historical folder's facts in one job (see loads.backfill_sales for the write)."""
    w = _wh(spark, root)
    return facts_mod.fact_sales(w.sources, w.customers, w.suppliers, w.stock_items,
                                last=CUTOFF)


def sales_star(spark, root):
    return _wh(spark, root).star()


def customer_version_at_order(spark, root):
    w = _wh(spark, root)
    orders = w.sources["sales_orders"].select("order_id", "customer_id", "order_date")
    keys = point_in_time_keys(orders.select("customer_id", "order_date").distinct(),
                              w.customers, "customer_id", "order_date", None, "customer_key")
    return orders.join(keys, ["customer_id", "order_date"], "left").select(
        "order_id", "customer_id", "order_date", "customer_key")


def restated_fact_sales(spark, root):
    w = _wh(spark, root)
    return facts_mod.restated_facts(w.sources, w.customers, w.suppliers, w.stock_items)


def late_version_fact_drift(spark, root):
    """Incremental fact lines whose loaded keys differ from the keys of the final histories."""
    after = F.col("sales_order_path_date") > F.lit(CUTOFF)
    loaded = fact_sales_all(spark, root).where(after).select(
        "order_line_id", "order_id", "sales_order_path_date",
        F.col("customer_key").alias("loaded_customer_key"),
        F.col("supplier_key").alias("loaded_supplier_key"))
    restated = restated_fact_sales(spark, root).where(after).select(
        "order_line_id", F.col("customer_key").alias("restated_customer_key"),
        F.col("supplier_key").alias("restated_supplier_key"))
    both = loaded.join(restated, "order_line_id")
    differs = (~F.col("loaded_customer_key").eqNullSafe(F.col("restated_customer_key"))
               | ~F.col("loaded_supplier_key").eqNullSafe(F.col("restated_supplier_key")))
    return both.where(differs).select(
        "order_line_id", "order_id", "sales_order_path_date", "loaded_customer_key",
        "restated_customer_key", "loaded_supplier_key", "restated_supplier_key")


def fact_key_misses(spark, root):
    return reports.fact_key_misses(fact_sales_all(spark, root))


# -- reports ------------------------------------------------------------------
def sales_by_order(spark, root):
    return reports.sales_by_order(fact_sales_all(spark, root))


def sales_by_customer(spark, root):
    w = _wh(spark, root)
    return reports.sales_by_customer(w.fact_sales_by_customer, w.customers_scd)


def sales_by_product(spark, root):
    w = _wh(spark, root)
    return reports.sales_by_product(w.fact_sales, w.stock_items)


def sales_by_supplier(spark, root):
    w = _wh(spark, root)
    return reports.sales_by_supplier(w.fact_sales, w.suppliers_scd)


def sales_by_category_year(spark, root):
    w = _wh(spark, root)
    return reports.sales_by_category_year(w.fact_sales_by_customer, w.customers_scd)


def sales_by_territory_month(spark, root):
    w = _wh(spark, root)
    return reports.sales_by_territory_month(w.fact_sales_by_customer, w.customers_scd)


def sales_by_buying_group_quarter(spark, root):
    w = _wh(spark, root)
    return reports.sales_by_buying_group_quarter(w.fact_sales_by_customer, w.customers_scd)


def sales_by_supplier_category_year(spark, root):
    w = _wh(spark, root)
    return reports.sales_by_supplier_category_year(w.fact_sales, w.suppliers_scd)


def top_stock_items_per_month(spark, root):
    w = _wh(spark, root)
    return reports.top_stock_items_per_month(w.fact_sales, w.stock_items)


def sales_by_category_asof_vs_current(spark, root):
    w = _wh(spark, root)
    return reports.sales_by_category_asof_vs_current(w.fact_sales_by_customer,
                                                     w.sources["sales_orders"],
                                                     w.customers_scd)


def running_monthly_sales(spark, root):
    return reports.running_monthly_sales(fact_sales_all(spark, root))


def customer_order_span(spark, root):
    return reports.customer_order_span(_wh(spark, root).sources["sales_orders"])


def approx_distinct_customers_by_month(spark, root):
    return reports.approx_distinct_customers_by_month(_wh(spark, root).sources["sales_orders"])


def approx_line_value_quantiles(spark, root):
    return reports.approx_line_value_quantiles(sales_star(spark, root))


# -- data quality -------------------------------------------------------------
def _sources(spark, root):
    return Sources(spark, root)


def _quarantined(spark, root, table, check):
    """The problems that ``check`` finds; flagged and clean rows are written apart in a new folder."""
    sources = _sources(spark, root)
    problems = check(sources).checkpoint()
    quality.write_quarantine(sources.distinct(table), problems, ROW_IDENTITY[table],
                             new_run_folder(spark, "quarantine"))
    return problems


def validate_customer_records(spark, root):
    return _quarantined(spark, root, "customer_records", quality.validate_customer_records)


def validate_supplier_records(spark, root):
    return _quarantined(spark, root, "supplier_records", quality.validate_supplier_records)


def validate_order_lines(spark, root):
    return _quarantined(spark, root, "sales_order_lines", quality.validate_order_lines)


def lines_in_other_folder(spark, root):
    return quality.lines_in_other_folder(_sources(spark, root))


def repeated_row_counts(spark, root):
    return quality.repeated_row_counts(_sources(spark, root), SOURCE_TABLES)


def empty_version_intervals(spark, root):
    w = _wh(spark, root)
    return quality.empty_version_intervals(w.customers_scd, w.suppliers_scd)


def late_landed_versions(spark, root):
    return quality.late_landed_versions(_sources(spark, root))


def unchanged_versions(spark, root):
    return quality.unchanged_versions(_sources(spark, root))


def unknown_references(spark, root):
    return quality.unknown_references(_sources(spark, root))


def count_after_cutoff(spark, root):
    return quality.count_after_cutoff(_sources(spark, root))


def distinct_change_dates(spark, root):
    return quality.distinct_change_dates(_sources(spark, root))


def clean_stock_item_names(spark, root):
    return quality.clean_stock_item_names(_sources(spark, root))


def credit_limit_changes(spark, root):
    return quality.credit_limit_changes(_sources(spark, root))


def bi_dashboard_measures(spark, root):
    w = _wh(spark, root)
    return reports.dashboard_measures(w.fact_sales, w.customers_scd, w.stock_items,
                                      w.suppliers_scd)


# -- histories and order reports --------------------------------------------------
def stock_item_versions(spark, root):
    return histories.stock_item_versions(_wh(spark, root).dims).select(*histories.ITEM_VERSION_COLUMNS)


def fact_sales_item_versions(spark, root):
    wh = _wh(spark, root)
    items = histories.stock_item_versions(wh.dims).checkpoint(eager=True)
    return histories.item_version_facts(wh.sources, wh.customers, wh.suppliers, items)


def customer_history_with_geography(spark, root):
    return histories.customers_with_geography(_wh(spark, root).dims)


def backorder_fulfilment(spark, root):
    return order_reports.backorder_fulfilment(Sources(spark, root))


def stock_items_bought_together(spark, root):
    return order_reports.items_bought_together(Sources(spark, root))


def sales_with_tax_by_month(spark, root):
    return order_reports.sales_with_tax_by_month(Sources(spark, root))


def salesperson_performance(spark, root):
    return order_reports.salesperson_performance(Sources(spark, root))


# -- controls ------------------------------------------------------------------
def record_change_log(spark, root):
    return controls.change_log(Sources(spark, root), {"customer_records": "customer_id", "supplier_records": "supplier_id"})


def orders_over_credit_limit(spark, root):
    return controls.over_credit_limit(_wh(spark, root).dims)


def customer_monthly_snapshot(spark, root):
    wh = _wh(spark, root)
    return controls.customer_months(wh.sources, wh.customers)
