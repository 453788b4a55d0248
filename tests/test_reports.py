"""Reports without an exact SQL statement: laws and accuracy bounds."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from lakestar.plans import queries as Q


def test_dashboard_levels_add_up(spark, small_root, duck_small):
    rows = Q.bi_dashboard_measures(spark, small_root).collect()
    by_level = defaultdict(lambda: [0, Decimal(0), 0.0])
    for r in rows:
        acc = by_level[r["level"]]
        acc[0] += r["line_count"]
        acc[1] += r["revenue"] or 0
        acc[2] += r["revenue_share"] or 0
    lines, revenue = duck_small.execute(
        """SELECT count(*), sum(quantity * unit_price) FROM (
             SELECT DISTINCT l.order_line_id, l.quantity, l.unit_price
             FROM sales_order_lines l JOIN sales_orders o
               ON o.order_id = l.order_id AND o.folder_date = l.folder_date)""").fetchall()[0]
    assert set(by_level) == {"order", "customer", "product", "supplier"}
    for level, (n, rev, share) in by_level.items():
        assert n == lines, level
        assert rev == revenue, level
        assert abs(share - 1.0) < 1e-9, level


def test_approx_distinct_customers_within_bound(spark, mid_root, duck_mid):
    got = {r["month"]: r["distinct_customers"]
           for r in Q.approx_distinct_customers_by_month(spark, mid_root).collect()}
    exact = dict(duck_mid.execute(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id) "
        "FROM sales_orders GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_rank_within_bound(spark, small_root):
    star = Q.sales_star(spark, small_root).where("unit_price IS NOT NULL")
    values = defaultdict(list)
    for r in star.select("sales_territory", "quantity", "unit_price").collect():
        values[r[0]].append(float(r[1] * r[2]))
    got = Q.approx_line_value_quantiles(spark, small_root).collect()
    assert {r["sales_territory"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["sales_territory"]])
        assert r["line_count"] == len(vals)
        for q, target in (("p50", 0.5), ("p90", 0.9)):
            ranks = [(i + 1) / len(vals) for i, v in enumerate(vals) if v == r[q]]
            assert any(abs(x - target) <= 0.01 + 1 / len(vals) for x in ranks), (r, q)
