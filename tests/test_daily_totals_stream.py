"""Daily sales totals from streams whose rows arrive late, early and twice."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from lakestar.sources.tables import schema_of
from lakestar.streaming import jobs


def test_totals_with_late_orders_and_repeated_lines(spark, tmp_path):
    day = dt.date(2020, 1, 1)

    def land(table, rows):
        names = schema_of(table).names
        rows = [tuple({**row, "folder_date": day}.get(name) for name in names) for row in rows]
        (spark.createDataFrame(rows, schema_of(table)).write.mode("append").partitionBy("folder_date")
         .parquet(f"{tmp_path}/landing/{table}"))

    def totals():
        jobs.stream_daily_sales_totals(spark, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/checkpoint")
        return [tuple(row) for row in jobs.daily_sales_totals(spark, f"{tmp_path}/state").orderBy("order_date").collect()]

    def line(line_id, order, price):
        return {"order_line_id": line_id, "order_id": order, "quantity": 2, "unit_price": price and Decimal(price)}

    land("sales_order_lines", [line(1, 1, "1.50"), line(2, 1, None), line(3, 2, "4.00"), line(4, 9, "5.00")])
    land("sales_orders", [{"order_id": 1, "order_date": day}])
    assert totals() == [(day, 2, 1, Decimal("3.00"))]
    # Order 2 comes after its line; a line of order 1 comes twice, and another one late.
    land("sales_orders", [{"order_id": 2, "order_date": day}])
    land("sales_order_lines", [line(1, 1, "1.50"), line(5, 1, "1.00"), line(5, 1, "1.00")])
    assert totals() == totals() == [(day, 4, 2, Decimal("13.00"))]
    # What has arrived is kept in tables that are read by ranges of orders, not in one store a partition.
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")
