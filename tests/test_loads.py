"""Load jobs: the written warehouse equals the warehouse computed from the sources."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from lakestar.plans import dimensions as dims
from lakestar.plans import facts as facts_mod
from lakestar.plans import loads
from lakestar.plans import queries as Q
from tests.helpers import assert_same_rows, rows_of


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"lakestar-{prefix}-")


def _written_equals_computed(spark, root, store):
    cust = store.read("dim_customers").select(*dims.CUSTOMER_COLUMNS)
    supp = store.read("dim_suppliers").select(*dims.SUPPLIER_COLUMNS)
    fact = store.read("fact_sales").select(*facts_mod.FACT_COLUMNS)
    assert_same_rows(rows_of(cust), rows_of(Q.dim_customers_all_versions(spark, root)))
    assert_same_rows(rows_of(supp), rows_of(Q.dim_suppliers_all_versions(spark, root)))
    assert_same_rows(rows_of(fact), rows_of(Q.fact_sales_all(spark, root)))


def test_replay_in_ranges_equals_computed_warehouse(spark, small_root):
    wh = _fresh("replay")
    store = loads.build_initial(spark, small_root, wh)
    loads.replay(spark, small_root, wh, days_per_job=120)
    _written_equals_computed(spark, small_root, store)
    summary = {r["process_date"]: r for r in loads.replay_summary(store).collect()}
    assert len(summary) == 473
    last = summary[dt.date(2021, 4, 17)]
    assert last["max_customer_key"] == Q.dim_customers_all_versions(spark, small_root).count()


def test_resume_after_stop_mid_day(spark, small_root):
    wh = _fresh("resume")
    loads.build_initial(spark, small_root, wh)
    loads.replay(spark, small_root, wh, last=dt.date(2020, 6, 30), days_per_job=200)
    # A stop after the next day's dimensions were written, before its facts and cursor.
    loads.load_dimensions(spark, small_root, wh, dt.date(2020, 7, 1), dt.date(2020, 7, 1))
    store = loads.replay(spark, small_root, wh, days_per_job=400)
    assert store.cursor() == dt.date(2021, 4, 18)
    _written_equals_computed(spark, small_root, store)


def test_daily_load_is_idempotent(spark, small_root):
    wh = _fresh("daily")
    day = dt.date(2020, 7, 28)
    first = {r["table_name"]: r for r in
             loads.daily_incremental_load(spark, small_root, day, warehouse=wh).collect()}
    again = {r["table_name"]: r for r in
             loads.daily_load(spark, small_root, wh, day).collect()}
    assert first == again
    expected = Q.dim_customers_increment(spark, small_root, day)
    assert first["dim_customers"]["rows_added"] == expected.count()
    store = loads.WarehouseStore(spark, wh)
    written = store.read("dim_customers").where(F.col("load_date") == F.lit(day)).select(
        *dims.CUSTOMER_COLUMNS)
    assert_same_rows(rows_of(written), rows_of(expected))
    facts = store.read("fact_sales").where(F.col("sales_order_path_date") == F.lit(day))
    assert_same_rows(rows_of(facts.select(*facts_mod.FACT_COLUMNS)),
                     rows_of(Q.fact_sales_point_in_time_day(spark, small_root, day)))
    assert store.cursor() == day + dt.timedelta(days=1)
