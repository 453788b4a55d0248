"""Item and geography histories, order reports and misplaced lines against SQL and small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from lakestar.functions import OPEN_END
from lakestar.operators.periods import merge_equal, overlay, timeline
from lakestar.plans import controls, facts, history_sql, loads
from lakestar.plans import queries as Q
from lakestar.plans.order_reports import last_of_chain
from lakestar.plans.warehouse import SalesWarehouse
from lakestar.sources.tables import Sources
from tests.helpers import assert_matches_sql, rows_of

CASES = [
    ("stock_item_versions", history_sql.STOCK_ITEM_VERSIONS),
    ("fact_sales_item_versions", history_sql.FACT_SALES_ITEM_VERSIONS),
    ("customer_history_with_geography", history_sql.CUSTOMER_HISTORY_WITH_GEOGRAPHY),
    ("backorder_fulfilment", history_sql.BACKORDER_FULFILMENT),
    ("stock_items_bought_together", history_sql.STOCK_ITEMS_BOUGHT_TOGETHER),
    ("sales_with_tax_by_month", history_sql.SALES_WITH_TAX_BY_MONTH),
    ("salesperson_performance", history_sql.SALESPERSON_PERFORMANCE),
    ("record_change_log", history_sql.RECORD_CHANGE_LOG),
    ("orders_over_credit_limit", history_sql.ORDERS_OVER_CREDIT_LIMIT),
    ("customer_monthly_snapshot", history_sql.CUSTOMER_MONTHLY_SNAPSHOT),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["small", "mid", "odd"])
def test_matches_sql(spark, request, tables, name, sql):
    root, duck = (request.getfixturevalue(f) for f in (f"{tables}_root", f"duck_{tables}"))
    assert_matches_sql(getattr(Q, name)(spark, root), duck, sql)


def test_missed_facts_are_added_once(spark, small_root, duck_small, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    added = loads.catch_up_missed_facts(spark, small_root, warehouse)
    assert_matches_sql(added, duck_small, history_sql.CATCH_UP_MISSED_FACTS)
    built, store = SalesWarehouse(spark, small_root), loads.WarehouseStore(spark, warehouse)
    missed = facts.missed_facts(built.sources, built.customers, built.suppliers, built.stock_items)
    assert missed.count() > 0 and loads.catch_up_facts(store, missed) == 0
    lines = [r[0] for r in store.read("fact_sales").select("order_line_id").collect()]
    with_order = duck_small.execute("SELECT count(DISTINCT order_line_id) FROM sales_order_lines "
                                    "WHERE order_id IN (SELECT order_id FROM sales_orders)").fetchone()[0]
    assert len(lines) == len(set(lines)) == with_order


def test_every_line_is_accounted_for(spark, small_root, duck_small, tmp_path):
    found = loads.reconcile_warehouse_with_sources(spark, small_root, str(tmp_path))
    assert_matches_sql(found, duck_small, history_sql.RECONCILE_WAREHOUSE_WITH_SOURCES)
    fact = loads.WarehouseStore(spark, str(tmp_path)).read("fact_sales")
    lost = fact.agg({"order_line_id": "max"}).first()[0]
    less = controls.reconcile(Sources(spark, small_root), fact.where(fact["order_line_id"] != lost))
    assert less.agg({"unexplained": "sum"}).first()[0] == 1


def test_chains_and_circles(spark):
    # A chain of 1000 links, two that join it, a circle of three with a way into it, and a self link.
    links = [(i, i + 1) for i in range(1000)] + [(2000, 500), (2001, 2000)]
    links += [(3000, 3001), (3001, 3002), (3002, 3000), (3100, 3001), (4000, 4000)]
    found = {r.node: (r["last"], r.steps) for r in last_of_chain(spark.createDataFrame(links, "node long, next long")).collect()}
    assert all(found[i] == (1000, 1000 - i) for i in range(1000))
    assert found[2000] == (1000, 501) and found[2001] == (1000, 502)
    assert {found[i] for i in (3000, 3001, 3002, 3100, 4000)} == {(None, None)}
    assert last_of_chain(spark.createDataFrame([], "node long, next long")).count() == 0


def test_every_day_has_the_values_of_that_day(spark):
    """Periods laid over each other equal a look-up for each single day."""
    def at(day: int, hour: int = 0) -> dt.datetime:
        return dt.datetime(2020, 1, day, hour)

    # (id, place or name, start): two changes on one day, a change that changes nothing, an unknown place.
    people = [(1, 7, at(2)), (1, 8, at(5)), (1, 7, at(5, 9)), (1, 8, at(20)), (2, 9, at(3)), (3, None, at(1))]
    places = [(7, "a", at(4)), (7, "a", at(6)), (7, "b", at(10, 5)), (8, "c", at(1)), (8, "b", at(25))]

    def value(rows: list[tuple], key: int | None, day: int) -> object:
        own = [r for r in rows if r[0] == key and r[2] < at(day) + dt.timedelta(1)]
        return max(own, key=lambda r: r[2])[1] if own else None

    schema = "id long, value {}, valid_from timestamp_ntz"
    mine = timeline(spark.createDataFrame(people, schema.format("long")), "id", ["value"]).withColumnRenamed("value", "place")
    theirs = timeline(spark.createDataFrame(places, schema.format("string")), "id", ["value"]).withColumnRenamed("id", "place_id")
    found = rows_of(merge_equal(overlay(mine, theirs, "place", "place_id"), "id", ["value"]).select(
        "id", "value", "valid_from_date", "valid_to_date"))
    for person, first in ((1, 2), (2, 3), (3, 1)):
        own = sorted((r for r in found if r[0] == person), key=lambda r: r[2])
        assert own[0][2] == dt.date(2020, 1, first) and own[-1][3] == OPEN_END
        assert all(a[3] + dt.timedelta(1) == b[2] and a[1] != b[1] for a, b in zip(own, own[1:], strict=False))
        for day in range(first, 31):
            (now,) = [r[1] for r in own if r[2] <= dt.date(2020, 1, day) <= r[3]]
            assert now == value(places, value(people, person, day), day)
