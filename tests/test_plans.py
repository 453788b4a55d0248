"""Physical plans: no pairwise joins, no Python in batch queries, filters reach the scans."""

from __future__ import annotations

import re

import pytest

from lakestar.plans import queries as Q

BATCH_QUERIES = [
    "dim_customers_all_versions", "scd2_customers", "scd2_suppliers", "dim_stock_items",
    "fact_sales_all", "fact_sales_point_in_time_day", "restated_fact_sales", "sales_star",
    "sales_by_category_year", "sales_by_supplier_category_year", "top_stock_items_per_month",
    "sales_by_category_asof_vs_current", "customer_version_at_order", "validate_order_lines",
    "validate_customer_records", "unknown_references", "geography_as_of",
    "current_customers_latest_geography", "running_monthly_sales", "customer_order_span",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_pairwise_join_or_python(spark, small_root, name):
    plan = plan_text(getattr(Q, name)(spark, small_root))
    for operator in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
                     "ArrowEvalPython"):
        assert operator not in plan, f"{name} plans {operator}"


def test_single_day_facts_prune_the_scans(spark, small_root):
    plan = plan_text(Q.fact_sales_point_in_time_day(spark, small_root))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line
             and ("sales_order_lines" in line or "sales_orders" in line)]
    assert scans
    for scan in scans:
        assert "folder_date" in scan.split("PushedFilters:")[1], scan


def test_scans_read_only_needed_columns(spark, small_root):
    plan = plan_text(Q.sales_by_category_year(spark, small_root))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "sales_orders" in line:
            schema = re.search(r"ReadSchema: struct<([^>]*)>", line).group(1)
            assert "comments" not in schema and "internal_comments" not in schema, line


def test_point_in_time_windows_are_keyed(spark, small_root):
    plan = plan_text(Q.customer_version_at_order(spark, small_root))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows
    for line in windows:
        assert re.search(r"\], \[[^\]]+\], \[", line), f"window without partition keys: {line}"
