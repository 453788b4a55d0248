"""Warehouse queries against independent SQL statements of the same results (DuckDB)."""

from __future__ import annotations

import pytest

from lakestar.plans import queries as Q
from lakestar.plans import sql_equivalents as S
from tests.helpers import assert_matches_sql

CASES = [
    ("dim_customers_initial", S.DIM_CUSTOMERS_INITIAL),
    ("dim_customers_all_versions", S.DIM_CUSTOMERS_ALL_VERSIONS),
    ("dim_suppliers_initial", S.DIM_SUPPLIERS_INITIAL),
    ("dim_suppliers_all_versions", S.DIM_SUPPLIERS_ALL_VERSIONS),
    ("scd2_customers", S.SCD2_CUSTOMERS),
    ("scd2_suppliers", S.SCD2_SUPPLIERS),
    ("dim_stock_items", S.DIM_STOCK_ITEMS),
    ("dim_date", S.DIM_DATE),
    ("fact_sales_all", S.FACT_SALES_ALL),
    ("sales_by_category_year", S.SALES_BY_CATEGORY_YEAR),
    ("sales_by_supplier_category_year", S.SALES_BY_SUPPLIER_CATEGORY_YEAR),
    ("sales_by_customer", S.SALES_BY_CUSTOMER),
    ("running_monthly_sales", S.RUNNING_MONTHLY_SALES),
    ("latest_customers", S.LATEST_CUSTOMERS),
    ("customer_order_span", S.CUSTOMER_ORDER_SPAN),
    ("latest_suppliers", S.LATEST_SUPPLIERS),
    ("latest_cities", S.LATEST_CITIES),
    ("latest_state_provinces", S.LATEST_STATE_PROVINCES),
    ("latest_countries", S.LATEST_COUNTRIES),
    ("dim_customers_increment", S.DIM_CUSTOMERS_INCREMENT),
    ("dim_suppliers_increment", S.DIM_SUPPLIERS_INCREMENT),
    ("max_surrogate_key", S.MAX_SURROGATE_KEY),
    ("customers_as_of_date", S.CUSTOMERS_AS_OF_DATE),
    ("geography_as_of", S.GEOGRAPHY_AS_OF),
    ("customer_version_at_order", S.CUSTOMER_VERSION_AT_ORDER),
    ("fact_sales_initial", S.FACT_SALES_INITIAL),
    ("fact_sales_historical_day", S.FACT_SALES_HISTORICAL_DAY),
    ("fact_sales_point_in_time_day", S.FACT_SALES_POINT_IN_TIME_DAY),
    ("historical_fact_backfill", S.HISTORICAL_FACT_BACKFILL),
    ("restated_fact_sales", S.RESTATED_FACT_SALES),
    ("late_version_fact_drift", S.LATE_VERSION_FACT_DRIFT),
    ("fact_key_misses", S.FACT_KEY_MISSES),
    ("sales_by_order", S.SALES_BY_ORDER),
    ("sales_by_product", S.SALES_BY_PRODUCT),
    ("sales_by_supplier", S.SALES_BY_SUPPLIER),
    ("sales_by_territory_month", S.SALES_BY_TERRITORY_MONTH),
    ("sales_by_buying_group_quarter", S.SALES_BY_BUYING_GROUP_QUARTER),
    ("top_stock_items_per_month", S.TOP_STOCK_ITEMS_PER_MONTH),
    ("sales_by_category_asof_vs_current", S.SALES_BY_CATEGORY_ASOF_VS_CURRENT),
    ("empty_version_intervals", S.EMPTY_VERSION_INTERVALS),
    ("validate_order_lines", S.VALIDATE_ORDER_LINES),
    ("validate_customer_records", S.VALIDATE_CUSTOMER_RECORDS),
    ("validate_supplier_records", S.VALIDATE_SUPPLIER_RECORDS),
    ("lines_in_other_folder", S.LINES_IN_OTHER_FOLDER),
    ("repeated_row_counts", S.REPEATED_ROW_COUNTS),
    ("late_landed_versions", S.LATE_LANDED_VERSIONS),
    ("count_after_cutoff", S.COUNT_AFTER_CUTOFF),
    ("distinct_change_dates", S.DISTINCT_CHANGE_DATES),
    ("unknown_references", S.UNKNOWN_REFERENCES),
    ("clean_stock_item_names", S.CLEAN_STOCK_ITEM_NAMES),
    ("credit_limit_changes", S.CREDIT_LIMIT_CHANGES),
    ("unchanged_versions", S.UNCHANGED_VERSIONS),
    ("sales_star", S.SALES_STAR),
    ("current_customers_latest_geography", S.CURRENT_CUSTOMERS_LATEST_GEOGRAPHY),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_root, duck_small, name, sql):
    assert_matches_sql(getattr(Q, name)(spark, small_root), duck_small, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_mid(spark, mid_root, duck_mid, name, sql):
    assert_matches_sql(getattr(Q, name)(spark, mid_root), duck_mid, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_root, duck_odd, name, sql):
    """Tables with nulls, repeated rows and repeated keys."""
    assert_matches_sql(getattr(Q, name)(spark, odd_root), duck_odd, sql)
