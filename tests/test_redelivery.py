"""Corrected folders of past days: the reloaded warehouse equals one computed from the new sources."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from lakestar.plans import dimensions as dims
from lakestar.plans import loads
from lakestar.plans import queries as Q
from lakestar.plans.facts import FACT_COLUMNS
from lakestar.plans.redelivery import reload_changed_folders, remember_folders
from lakestar.sources.tables import SOURCE_TABLES, Sources
from tests.helpers import assert_same_rows, rows_of


def _copy(spark, root: str, dest: Path, changes: dict) -> str:
    """The tables below ``root``, with some of them passed through a function."""
    for name in SOURCE_TABLES:
        rows = Sources(spark, root)[name]
        changes.get(name, lambda same: same)(rows).write.parquet(str(dest / f"{name}.parquet"))
    return str(dest)


def _files(warehouse: str) -> dict[str, set[str]]:
    """Data files by table and day."""
    found: dict[str, set[str]] = {}
    for path in Path(warehouse).glob("*/*=*/*.parquet"):
        found.setdefault(f"{path.parts[-3]}/{path.parts[-2].split('=')[1]}", set()).add(path.name)
    return found


def _equals_computed(spark, root, store):
    for table, columns, expected in (
            ("dim_customers", dims.CUSTOMER_COLUMNS, Q.dim_customers_all_versions),
            ("dim_suppliers", dims.SUPPLIER_COLUMNS, Q.dim_suppliers_all_versions),
            ("fact_sales", FACT_COLUMNS, Q.fact_sales_all)):
        assert_same_rows(rows_of(store.read(table).select(*columns)), rows_of(expected(spark, root)))


def test_redelivered_folders(spark, small_root, tmp_path):
    day = F.col("folder_date")
    versions = [r[0] for r in Sources(spark, small_root)["customer_records"].where(day > "2020-09-01")
                .select(day).distinct().orderBy(day).limit(3).collect()]
    orders = [r[0] for r in Sources(spark, small_root)["sales_order_lines"].where(day > "2019-06-01")
              .select(day).distinct().orderBy(day).limit(2).collect()]
    # First delivery: one day lacks its customer changes, another has one of an unknown customer.
    first = _copy(spark, small_root, tmp_path / "first", {"customer_records": lambda rows: rows.where(
        day.isNull() | (day != versions[0])).withColumn("customer_id", F.when(
            day == versions[2], F.col("customer_id") + 100_000).otherwise(F.col("customer_id")))})
    warehouse = str(tmp_path / "warehouse")
    remember_folders(spark, first, warehouse)
    store = loads.build_initial(spark, first, warehouse)
    loads.replay(spark, first, warehouse, days_per_job=500)
    before, end = _files(warehouse), store.cursor() - dt.timedelta(days=1)

    assert reload_changed_folders(spark, small_root, warehouse) == {
        "versions": (versions[0], end), "facts": (versions[0], end)}
    _equals_computed(spark, small_root, store)
    after = _files(warehouse)
    assert all(after[folder] == files for folder, files in before.items()
               if folder.split("/")[1] < versions[0].isoformat())
    assert reload_changed_folders(spark, small_root, warehouse) == {} and _files(warehouse) == after

    # Then one historical folder of lines is emptied: only its facts are written again.
    second = _copy(spark, small_root, tmp_path / "second", {"sales_order_lines": lambda rows: rows.where(day != orders[0])})
    assert reload_changed_folders(spark, second, warehouse) == {"facts": (orders[0], orders[0])}
    _equals_computed(spark, second, store)
    last = _files(warehouse)
    assert {folder for folder in after if last.get(folder) != after[folder]} == {f"fact_sales/{orders[0]}"}
