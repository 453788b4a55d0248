"""Sales fact builds.

A fact row is a distinct order line whose order sits in the same landing folder
(``sales_order_path_date``).  Folders up to the cutoff are historical: their
customer and supplier keys are those of the initial-export records, with no date
condition, so later versions never multiply rows.  Later folders are loaded
point in time: the keys are the versions valid on the order date among the
versions loaded by the folder's day.

Big-table shuffles: the lines are hash-partitioned once on (order_id, folder)
for both de-duplication and the join with orders; keys that depend on the order
date are resolved on distinct (entity, order date, folder) triples and joined
back, which spreads a hot customer or stock item over many partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions import CUTOFF, INITIAL_LOAD_DATE, date_key
from lakestar.operators.temporal import latest_per_key, point_in_time_keys
from lakestar.sources.tables import Sources

FACT_COLUMNS = [
    "order_date_key", "customer_key", "stock_item_key", "supplier_key", "order_line_id",
    "order_id", "quantity", "unit_price", "sales_order_path_date",
]
VERSION_COLUMNS = ["valid_from", "valid_from_date", "load_date"]


def _folder_range(first: dt.date | None, last: dt.date | None) -> Column:
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("folder_date") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("folder_date") <= F.lit(last))
    return cond


def order_rows(sources: Sources, where: Column | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Orders with the columns the facts need, and ``more``; the folder becomes sales_order_path_date."""
    orders = sources["sales_orders"]
    if where is not None:
        orders = orders.where(where)
    return orders.select("order_id", "customer_id", "order_date", *more,
                         F.col("folder_date").alias("sales_order_path_date"))


def join_lines(sources: Sources, orders: DataFrame, line_where: Column | None = None,
               same_folder: bool = True, more: tuple[str, ...] = ()) -> DataFrame:
    """Distinct order lines, with the columns of facts and ``more``, joined to their (keyed) order rows.

    With ``same_folder`` the order must sit in the line's folder; otherwise any
    order with the line's order_id matches.  One hash partitioning of the
    lines on the join keys serves both the de-duplication and the join.
    """
    lines = sources["sales_order_lines"]
    if line_where is not None:
        lines = lines.where(line_where)
    lines = lines.select("order_line_id", F.col("order_id").alias("_oid"), "stock_item_id",
                         "quantity", "unit_price", *more, F.col("folder_date").alias("_line_folder"))
    if same_folder:
        lines = (lines.repartition("_oid", "_line_folder")
                 .dropDuplicates(["_oid", "_line_folder", "order_line_id"]))
        cond = [lines["_oid"] == orders["order_id"],
                lines["_line_folder"] == orders["sales_order_path_date"]]
    else:
        lines = lines.repartition("_oid").dropDuplicates(["_oid", "order_line_id"])
        cond = [lines["_oid"] == orders["order_id"]]
    return lines.join(orders, cond, "inner").drop("_oid", "_line_folder")


def lines_in_other_folders(sources: Sources, orders: DataFrame, line_where: Column | None = None) -> DataFrame:
    """Distinct order lines that landed in another folder than their order, joined to it."""
    lines = join_lines(sources, orders, line_where, same_folder=False, more=("folder_date",))
    return lines.where(F.col("folder_date") != F.col("sales_order_path_date")).drop("folder_date")


def matched_lines(sources: Sources, line_where: Column | None = None,
                  order_where: Column | None = None, same_folder: bool = True) -> DataFrame:
    """Distinct order lines joined to their order (customer_id, order_date, folder)."""
    return join_lines(sources, order_rows(sources, order_where), line_where, same_folder)


def initial_keys(versions: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Key of each entity's newest initial-export version (load_date of the initial load)."""
    initial = versions.where(F.col("load_date") == F.lit(INITIAL_LOAD_DATE))
    return latest_per_key(initial, [id_col], [F.col("valid_from").desc()]).select(id_col, key_col)


def _item_keys(items: DataFrame) -> DataFrame:
    return items.select("stock_item_id", "stock_item_key", "supplier_id")


def historical_facts(sources: Sources, orders: DataFrame, customers: DataFrame,
                     suppliers: DataFrame | None, items: DataFrame,
                     line_where: Column | None = None, same_folder: bool = True) -> DataFrame:
    """Facts keyed by initial-export records, whatever the order date.

    ``items`` has stock_item_id, stock_item_key and supplier_id; supplier keys
    stay null when ``suppliers`` is None.
    """
    cust = initial_keys(customers, "customer_id", "customer_key")
    keyed_orders = orders.join(cust, "customer_id", "left")
    if suppliers is None:
        item_keys = _item_keys(items).drop("supplier_id").withColumn(
            "supplier_key", F.lit(None).cast("long"))
    else:
        supp = initial_keys(suppliers, "supplier_id", "supplier_key")
        item_keys = _item_keys(items).join(supp, "supplier_id", "left").drop("supplier_id")
    out = join_lines(sources, keyed_orders, line_where, same_folder).join(
        item_keys, "stock_item_id", "left")
    return out.withColumn("order_date_key", date_key("order_date")).select(*FACT_COLUMNS)


def point_in_time_facts(sources: Sources, orders: DataFrame, customers: DataFrame,
                        suppliers: DataFrame | None, items: DataFrame,
                        line_where: Column | None = None,
                        known_by_folder: bool = True,
                        join: Callable[[Sources, DataFrame, Column | None], DataFrame] = join_lines) -> DataFrame:
    """Facts keyed by the versions valid on the order date, of the lines that ``join`` finds for the orders.

    With ``known_by_folder`` a version counts for a line only if it was loaded
    on or before the line's folder day (what a daily load could see); without
    it the final histories are used (a restatement).  Customer keys are
    resolved per distinct (customer, order date, folder) of the orders, and
    supplier keys per distinct (supplier, order date, folder) of the lines
    (left null when ``suppliers`` is None, for reports that do not use them).
    """
    known = "sales_order_path_date" if known_by_folder else None
    q_cols = ["customer_id", "order_date"] + ([known] if known else [])
    cust_keys = point_in_time_keys(orders.select(*q_cols).distinct(),
                                   customers.select("customer_id", "customer_key",
                                                    *VERSION_COLUMNS),
                                   "customer_id", "order_date", known, "customer_key")
    keyed_orders = orders.join(cust_keys, q_cols, "left")
    lines = join(sources, keyed_orders, line_where).join(
        _item_keys(items), "stock_item_id", "left")
    if suppliers is None:
        out = lines.withColumn("supplier_key", F.lit(None).cast("long"))
        return out.withColumn("order_date_key", date_key("order_date")).select(*FACT_COLUMNS)
    s_cols = ["supplier_id", "order_date"] + ([known] if known else [])
    supp_keys = point_in_time_keys(lines.where(F.col("supplier_id").isNotNull())
                                   .select(*s_cols).distinct(),
                                   suppliers.select("supplier_id", "supplier_key",
                                                    *VERSION_COLUMNS),
                                   "supplier_id", "order_date", known, "supplier_key")
    out = lines.join(supp_keys, s_cols, "left")
    return out.withColumn("order_date_key", date_key("order_date")).select(*FACT_COLUMNS)


def fact_sales(sources: Sources, customers: DataFrame, suppliers: DataFrame | None,
               items: DataFrame, first: dt.date | None = None, last: dt.date | None = None,
               cutoff: dt.date = CUTOFF) -> DataFrame:
    """Facts of every folder in [first, last] (open ends when None).

    Folders on or before ``cutoff`` are historical, later ones point in time.
    ``customers`` / ``suppliers`` are keyed versions with valid_from,
    valid_from_date and load_date; with ``suppliers`` None the supplier keys
    are not resolved (null).
    """
    parts = []
    if first is None or first <= cutoff:
        hist = _folder_range(first, min(last, cutoff) if last else cutoff)
        parts.append(historical_facts(sources, order_rows(sources, hist), customers, suppliers,
                                      items, hist))
    if last is None or last > cutoff:
        lo = max(first, cutoff + dt.timedelta(days=1)) if first else cutoff + dt.timedelta(days=1)
        pit = _folder_range(lo, last)
        parts.append(point_in_time_facts(sources, order_rows(sources, pit), customers,
                                         suppliers, items, pit))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_sales_initial(sources: Sources, customers: DataFrame, suppliers: DataFrame,
                       items: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """One-shot historical fact: every line whose order folder is on or before the cutoff."""
    orders = order_rows(sources, F.col("folder_date") <= F.lit(cutoff))
    return historical_facts(sources, orders, customers, suppliers, items, same_folder=False)


def restated_facts(sources: Sources, customers: DataFrame, suppliers: DataFrame,
                   items: DataFrame) -> DataFrame:
    """Every fact line re-keyed with the final customer and supplier histories.

    Unlike the loaded facts, versions that landed after a folder was loaded
    count too, for historical folders as well.
    """
    return point_in_time_facts(sources, order_rows(sources), customers, suppliers, items,
                               known_by_folder=False)


def missed_facts(sources: Sources, customers: DataFrame, suppliers: DataFrame, items: DataFrame) -> DataFrame:
    """Facts of the lines that no folder load picks up, keyed with the final histories."""
    return point_in_time_facts(sources, order_rows(sources), customers, suppliers, items,
                               known_by_folder=False, join=lines_in_other_folders)


__all__ = ["FACT_COLUMNS", "matched_lines", "historical_facts", "point_in_time_facts",
           "fact_sales", "fact_sales_initial", "restated_facts", "missed_facts"]
