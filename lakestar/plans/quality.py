"""Data quality checks on the sources, run before loading.

Each check reads distinct source rows (exact repeats once), flags one output
row per row and problem, and is a plain join / aggregation job.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import CUTOFF, to_day, whole_number, whole_number_text_ok
from lakestar.sources.tables import (ROW_IDENTITY, SCHEMAS, VERSIONED_TABLES, Sources,
                                     distinct_rows)


def _with_copies(df: DataFrame, name: str) -> DataFrame:
    """Distinct rows plus ``_copies``, the number of times each occurs in the table.

    Rows equal in the table's identity columns are exact copies, so one
    aggregation on them gives both.
    """
    ident = ROW_IDENTITY[name]
    others = [c for c in df.columns if c not in ident]
    return df.groupBy(*ident).agg(*[F.first(c).alias(c) for c in others],
                                  F.count(F.lit(1)).alias("_copies"))


def _ids(sources: Sources, table: str, col: str, alias: str) -> DataFrame:
    return sources[table].select(F.col(col).alias(alias)).distinct()


def _codes(sources: Sources, lookup: str, alias: str) -> DataFrame:
    return (sources["lookup_codes"].where(F.col("lookup") == lookup)
            .select(F.col("code_id").alias(alias)))


def _exists(df: DataFrame, ids: DataFrame, key: Column, alias: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the key matches a row of ``ids`` (null keys count as no match)."""
    marked = ids.withColumn(flag, F.lit(True))
    return df.join(marked, key == F.col(alias), "left").drop(alias).withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False)))


def _explode_problems(df: DataFrame, checks: list[tuple[str, Column]], keep: list[str]) -> DataFrame:
    problems = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (df.select(*keep, F.explode(F.array_compact(problems)).alias("problem")))


def write_quarantine(rows: DataFrame, problems: DataFrame, keys: list[str], dest: str) -> None:
    """Write distinct source rows to ``dest/flagged=true`` if they have problems, else ``dest/flagged=false``."""
    bad = problems.select(*[F.col(k).alias(f"_{k}") for k in keys], F.lit(True).alias("_bad")).distinct()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    (rows.join(bad, same, "left").withColumn("flagged", F.coalesce("_bad", F.lit(False)))
     .select(*rows.columns, "flagged").write.partitionBy("flagged").parquet(dest))


def validate_customer_records(sources: Sources) -> DataFrame:
    """One row per distinct customer record and problem found."""
    rows = _with_copies(sources["customer_records"], "customer_records").withColumn(
        "_bg", whole_number("buying_group_id"))
    rows = _exists(rows, _ids(sources, "cities", "city_id", "_city"),
                   F.col("delivery_city_id"), "_city", "_city_ok")
    rows = _exists(rows, _codes(sources, "customer_categories", "_cc"),
                   F.col("customer_category_id"), "_cc", "_cc_ok")
    rows = _exists(rows, _codes(sources, "delivery_methods", "_dm"),
                   F.col("delivery_method_id"), "_dm", "_dm_ok")
    rows = _exists(rows, _codes(sources, "buying_groups", "_bgc"), F.col("_bg"), "_bgc",
                   "_bg_ok")
    checks = [
        ("bad_number_text", ~whole_number_text_ok("buying_group_id")
         | ~whole_number_text_ok("alternate_contact_person_id")),
        ("unknown_city", ~F.col("_city_ok")),
        ("unknown_category", ~F.col("_cc_ok")),
        ("unknown_delivery_method", ~F.col("_dm_ok")),
        ("unknown_buying_group", F.col("_bg").isNotNull() & ~F.col("_bg_ok")),
        ("repeated", F.col("_copies") > 1),
    ]
    return _explode_problems(rows, checks, ["customer_id", "valid_from", "folder_date"]).select(
        "customer_id", "valid_from", "problem", "folder_date")


def validate_supplier_records(sources: Sources) -> DataFrame:
    rows = _with_copies(sources["supplier_records"], "supplier_records").withColumn(
        "_dmr", whole_number("delivery_method_id"))
    rows = _exists(rows, _ids(sources, "cities", "city_id", "_city"),
                   F.col("delivery_city_id"), "_city", "_city_ok")
    rows = _exists(rows, _codes(sources, "supplier_categories", "_sc"),
                   F.col("supplier_category_id"), "_sc", "_sc_ok")
    rows = _exists(rows, _codes(sources, "delivery_methods", "_dm"), F.col("_dmr"), "_dm",
                   "_dm_ok")
    checks = [
        ("bad_number_text", ~whole_number_text_ok("delivery_method_id")),
        ("unknown_city", ~F.col("_city_ok")),
        ("unknown_category", ~F.col("_sc_ok")),
        ("unknown_delivery_method", F.col("_dmr").isNotNull() & ~F.col("_dm_ok")),
        ("repeated", F.col("_copies") > 1),
    ]
    return _explode_problems(rows, checks, ["supplier_id", "valid_from", "folder_date"]).select(
        "supplier_id", "valid_from", "problem", "folder_date")


def validate_order_lines(sources: Sources) -> DataFrame:
    """Quarantine report: orphan, other_folder, unknown_stock_item, null_price, zero_quantity, repeated."""
    lines = _with_copies(sources["sales_order_lines"].select(
        "order_line_id", "order_id", "stock_item_id", "unit_price", "quantity", "folder_date"),
        "sales_order_lines")
    orders = sources["sales_orders"].select(F.col("order_id").alias("_oid"),
                                            F.col("folder_date").alias("_ofolder"))
    # order_id is unique in sales_orders, so this join adds no rows.
    lines = lines.join(orders, F.col("order_id") == F.col("_oid"), "left")
    items = sources["stock_items"].select(F.col("stock_item_id").alias("_sid"))
    lines = _exists(lines, items, F.col("stock_item_id"), "_sid", "_item_ok")
    checks = [
        ("orphan_order", F.col("_oid").isNull()),
        ("other_folder", F.col("_oid").isNotNull() & (F.col("_ofolder") != F.col("folder_date"))),
        ("unknown_stock_item", ~F.col("_item_ok")),
        ("null_price", F.col("unit_price").isNull()),
        ("zero_quantity", F.col("quantity") <= 0),
        ("repeated", F.col("_copies") > 1),
    ]
    return _explode_problems(lines, checks, ["order_line_id", "folder_date"]).select(
        "order_line_id", "problem", "folder_date")


def lines_in_other_folder(sources: Sources) -> DataFrame:
    lines = distinct_rows(sources["sales_order_lines"], "sales_order_lines").select(
        "order_line_id", "order_id", F.col("folder_date").alias("line_folder_date"))
    orders = sources["sales_orders"].select("order_id",
                                            F.col("folder_date").alias("order_folder_date"))
    both = lines.join(orders, "order_id").where(
        F.col("line_folder_date") != F.col("order_folder_date"))
    return both.select("order_line_id", "order_id", "line_folder_date", "order_folder_date",
                       F.datediff("line_folder_date", "order_folder_date").alias("days_apart"))


def repeated_row_counts(sources: Sources, tables: tuple[str, ...]) -> DataFrame:
    """Rows, distinct rows (nulls equal) and repeats of each table, one aggregation each."""
    out = None
    for name in tables:
        df = sources[name]
        part = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
                     F.count(F.lit(1)).alias("distinct_rows"))
                .select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
                        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows")))
        out = part if out is None else out.unionByName(part)
    return out


def empty_version_intervals(customers_scd: DataFrame, suppliers_scd: DataFrame) -> DataFrame:
    def pick(df, name, key, nid):
        return df.where(F.col("valid_to_date") < F.col("valid_from_date")).select(
            F.lit(name).alias("dimension"), F.col(key).alias("surrogate_key"),
            F.col(nid).alias("natural_id"), "valid_from_date", "valid_to_date")
    return pick(customers_scd, "customers", "customer_key", "customer_id").unionByName(
        pick(suppliers_scd, "suppliers", "supplier_key", "supplier_id"))


def late_landed_versions(sources: Sources) -> DataFrame:
    out = None
    for name, key in VERSIONED_TABLES.items():
        rows = distinct_rows(sources[name], name).where(
            F.col("folder_date").isNotNull() & (F.col("folder_date") > to_day("valid_from")))
        part = rows.select(F.lit(name).alias("table_name"), F.col(key).alias("natural_id"),
                           "valid_from", "folder_date",
                           F.datediff("folder_date", to_day("valid_from")).alias("lag_days"))
        out = part if out is None else out.unionByName(part)
    return out


def unchanged_versions(sources: Sources) -> DataFrame:
    """Customer rows repeating the previous version apart from validity and edit metadata."""
    ignore = {"valid_from", "valid_to", "folder_date", "last_edited_by"}
    content = [c for c, _ in SCHEMAS["customer_records"] if c not in ignore]
    rows = distinct_rows(sources["customer_records"], "customer_records")
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    cur = F.struct(*[F.col(c) for c in content])
    marked = rows.select("customer_id", "valid_from", cur.alias("_cur"),
                         F.lag(cur).over(w).alias("_prev"),
                         F.lag("valid_from").over(w).alias("previous_valid_from"))
    return marked.where(F.col("_prev").isNotNull() & F.col("_cur").eqNullSafe(F.col("_prev"))) \
        .select("customer_id", "valid_from", "previous_valid_from")


# (source table, column, referenced table, referenced column)
REFERENCES = [
    ("sales_orders", "customer_id", "customer_records", "customer_id"),
    ("sales_order_lines", "order_id", "sales_orders", "order_id"),
    ("sales_order_lines", "stock_item_id", "stock_items", "stock_item_id"),
    ("stock_items", "supplier_id", "supplier_records", "supplier_id"),
    ("customer_records", "delivery_city_id", "cities", "city_id"),
    ("supplier_records", "delivery_city_id", "cities", "city_id"),
    ("cities", "state_province_id", "state_provinces", "state_province_id"),
    ("state_provinces", "country_id", "countries", "country_id"),
]


def unknown_references(sources: Sources) -> DataFrame:
    """Rows and ids per reference column pointing at no row of the referenced table."""
    out = None
    for table, col, target, target_col in REFERENCES:
        rows = distinct_rows(sources[table], table).where(F.col(col).isNotNull())
        known = sources[target].select(F.col(target_col).alias(col)).distinct()
        bad = rows.select(col).join(known, col, "left_anti")
        part = bad.agg(F.count(F.lit(1)).alias("bad_rows"),
                       F.countDistinct(col).alias("bad_ids")).select(
            F.lit(f"{table}.{col}").alias("source"), "bad_rows", "bad_ids")
        out = part if out is None else out.unionByName(part)
    return out


def count_after_cutoff(sources: Sources, cutoff=CUTOFF) -> DataFrame:
    out = None
    for name in VERSIONED_TABLES:
        part = sources[name].agg(F.count_if(to_day("valid_from") > F.lit(cutoff)).alias(
            "rows_after_cutoff")).select(F.lit(name).alias("table_name"), "rows_after_cutoff")
        out = part if out is None else out.unionByName(part)
    return out


def distinct_change_dates(sources: Sources, cutoff=CUTOFF) -> DataFrame:
    days = None
    for name in VERSIONED_TABLES:
        part = sources[name].select(to_day("valid_from").alias("change_date")).where(
            F.col("change_date") > F.lit(cutoff)).distinct().withColumn("table_name",
                                                                        F.lit(name))
        days = part if days is None else days.unionByName(part)
    return (days.groupBy("change_date").agg(F.count(F.lit(1)).cast("int").alias("table_count"))
            .orderBy("change_date"))


def clean_stock_item_names(sources: Sources) -> DataFrame:
    from lakestar.functions import strip_quotes
    return sources["stock_items"].select("stock_item_id",
                                         strip_quotes("stock_item_name").alias("stock_item_name"))


def credit_limit_changes(sources: Sources) -> DataFrame:
    rows = distinct_rows(sources["customer_records"], "customer_records")
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    marked = rows.select("customer_id", "valid_from",
                         F.lag("credit_limit").over(w).alias("old_credit_limit"),
                         F.col("credit_limit").alias("new_credit_limit"),
                         F.row_number().over(w).alias("_n"))
    return marked.where((F.col("_n") > 1)
                        & ~F.col("old_credit_limit").eqNullSafe(F.col("new_credit_limit"))) \
        .select("customer_id", "valid_from", to_day("valid_from").alias("change_date"),
                "old_credit_limit", "new_credit_limit")
