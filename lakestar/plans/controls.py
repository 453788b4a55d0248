"""Controls over the loaded warehouse: reconciliation, audit log, credit limits and the monthly customer snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import month_start, to_day
from lakestar.operators.keys import assign_dense_keys
from lakestar.operators.temporal import point_in_time_keys
from lakestar.plans.dimensions import Dimensions
from lakestar.plans.facts import VERSION_COLUMNS, join_lines, order_rows
from lakestar.plans.reports import REVENUE_TYPE, line_value
from lakestar.sources.tables import SCHEMAS, Sources, distinct_rows

#: Columns that say when and by whom a record was written, not what it holds.
RECORD_METADATA = ("valid_from", "valid_to", "folder_date", "last_edited_by")


def _revenue(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(REVENUE_TYPE)


def reconcile(sources: Sources, fact: DataFrame) -> DataFrame:
    """Every order line received per landing folder: in the stored ``fact``, or why it is not."""
    lines = sources["sales_order_lines"].select("order_line_id", "order_id", "quantity", "unit_price", "folder_date")
    stored = fact.select("order_line_id", F.col("sales_order_path_date").alias("folder_date"), F.lit(True).alias("_stored"))
    known = sources["sales_orders"].select("order_id", F.col("folder_date").alias("_order_folder"))
    # A stored line is counted once, however often the fact holds it.
    rows = (distinct_rows(lines, "sales_order_lines").join(stored.distinct(), ["order_line_id", "folder_date"], "left")
            .join(known, "order_id", "left"))
    loaded, orphan = F.col("_stored").isNotNull(), F.col("_order_folder").isNull()
    elsewhere = F.col("_order_folder") != F.col("folder_date")
    judged = rows.groupBy("folder_date").agg(
        F.count("*").alias("_distinct"), F.count_if(loaded).alias("loaded_lines"),
        F.count_if(~loaded & orphan).alias("without_order"), F.count_if(~loaded & ~orphan & elsewhere).alias("other_folder"),
        F.count_if(~loaded & ~orphan & ~elsewhere).alias("unexplained"), _revenue(line_value()).alias("received_revenue"))
    received = lines.groupBy("folder_date").agg(F.count("*").alias("rows_received"))
    sold = fact.groupBy(F.col("sales_order_path_date").alias("folder_date")).agg(_revenue(line_value()).alias("loaded_revenue"))
    return (received.join(judged, "folder_date").join(sold, "folder_date", "left")
            .select("folder_date", "rows_received", (F.col("rows_received") - F.col("_distinct")).alias("repeated_rows"),
                    "loaded_lines", "without_order", "other_folder", "unexplained", "received_revenue",
                    F.coalesce("loaded_revenue", F.lit(0)).cast(REVENUE_TYPE).alias("loaded_revenue")))


def change_log(sources: Sources, tables: dict[str, str]) -> DataFrame:
    """Fields of versioned records that differ from the record before; ``tables`` maps a table to its id."""
    out = None
    for table, record_id in tables.items():
        fields = [name for name, _ in SCHEMAS[table] if name not in (record_id, *RECORD_METADATA)]
        texts = F.array(*(F.col(name).cast("string") for name in fields))
        order = Window.partitionBy(record_id).orderBy("valid_from")
        rows = distinct_rows(sources[table], table).select(
            record_id, "valid_from", "last_edited_by", texts.alias("new"), F.lag(texts).over(order).alias("old"))
        changed = F.explode(F.arrays_zip(F.array(*map(F.lit, fields)).alias("name"), "old", "new"))
        log = (rows.where("old IS NOT NULL AND NOT old <=> new").select(record_id, "valid_from", "last_edited_by", changed.alias("c"))
               .where("NOT c.old <=> c.new")
               .select(F.lit(table).alias("table_name"), F.col(record_id).alias("record_id"), "valid_from",
                       F.col("c.name").alias("column_name"), F.col("c.old").alias("old_value"), F.col("c.new").alias("new_value"),
                       F.col("last_edited_by").alias("changed_by")))
        out = log if out is None else out.unionByName(log)
    return out


def over_credit_limit(dims: Dimensions) -> DataFrame:
    """Orders with which a customer owed more than the limit in force, if each is paid after its payment days.

    Running totals are kept per customer and day, so their length is bounded by the calendar
    and not by how much a customer orders.
    """
    sources = dims.sources
    lines = distinct_rows(sources["sales_order_lines"], "sales_order_lines")
    values = lines.groupBy("order_id").agg(F.sum(line_value()).alias("value"))
    orders = (sources["sales_orders"].select("order_id", "customer_id", "order_date").join(values, "order_id", "left")
              .withColumn("value", F.coalesce("value", F.lit(0)).cast(REVENUE_TYPE)))
    records = assign_dense_keys(
        dims.records("customer_records").select("customer_id", "valid_from", "load_date", "credit_limit", "payment_days",
                                                to_day("valid_from").alias("valid_from_date")),
        ["load_date", "customer_id", "valid_from"], "customer_key")
    day = ["customer_id", "order_date"]
    days = orders.groupBy(*day).agg(F.sum("value").alias("_day"))
    terms = (point_in_time_keys(days.select(*day), records.select("customer_id", "customer_key", *VERSION_COLUMNS), *day, None,
                                "customer_key")
             .join(records.select("customer_key", "credit_limit", "payment_days"), "customer_key")
             .where("credit_limit IS NOT NULL").drop("customer_key"))
    upto = Window.partitionBy("customer_id").orderBy("order_date")
    totals = days.withColumn("_total", F.sum("_day").over(upto))
    # What was ordered so long ago that it is paid: the last total before the payment days began.
    paid_by = F.date_sub("order_date", F.coalesce("payment_days", F.lit(0)) + 1)
    asked = terms.select("customer_id", paid_by.alias("_t"), F.lit(1).alias("_tag"), "order_date",
                         F.lit(None).cast(REVENUE_TYPE).alias("_total"), "credit_limit")
    marks = totals.select("customer_id", F.col("order_date").alias("_t"), F.lit(0).alias("_tag"), "_total")
    carry = Window.partitionBy("customer_id").orderBy("_t", "_tag").rowsBetween(Window.unboundedPreceding, 0)
    paid = (marks.unionByName(asked, allowMissingColumns=True)
            .withColumn("_paid", F.coalesce(F.last("_total", ignorenulls=True).over(carry), F.lit(0)))
            .where("_tag = 1").select(*day, "credit_limit", "_paid"))
    same_day = Window.partitionBy(*day).orderBy("order_id")
    owed = (F.col("_total") - F.col("_day") + F.sum("value").over(same_day) - F.col("_paid")).cast(REVENUE_TYPE)
    return (orders.join(totals, day).join(paid, day).withColumn("owed", owed).where("owed > credit_limit")
            .select("order_id", *day, "credit_limit", "owed"))


def customer_months(sources: Sources, customers: DataFrame) -> DataFrame:
    """One row per customer and month from the first trace of the customer on, quiet months included."""
    orders = sources["sales_orders"]
    seen = orders.select("customer_id", F.col("order_date").alias("day")).unionByName(
        sources["customer_records"].select("customer_id", to_day("valid_from").alias("day")))
    last = orders.agg(F.max("order_date")).first()[0]
    months = (seen.groupBy("customer_id").agg(month_start(F.min("day")).alias("first")).where(F.col("first") <= F.lit(last))
              .select("customer_id", F.explode(F.sequence("first", month_start(F.lit(last)), F.expr("INTERVAL 1 MONTH"))).alias("month")))
    sold = (join_lines(sources, order_rows(sources)).groupBy("customer_id", month_start("order_date").alias("month"))
            .agg(F.countDistinct("order_id").alias("order_count"), _revenue(line_value()).alias("revenue")))
    ends = months.select("customer_id", F.last_day("month").alias("day"))
    keys = point_in_time_keys(ends, customers.select("customer_id", "customer_key", *VERSION_COLUMNS), "customer_id", "day", None,
                              "customer_key").withColumn("month", month_start("day")).drop("day")
    so_far = Window.partitionBy("customer_id").orderBy("month")
    ordered = F.last(F.when(F.col("order_count") > 0, F.col("month")), ignorenulls=True).over(so_far)
    return (months.join(sold, ["customer_id", "month"], "left").join(keys, ["customer_id", "month"], "left")
            .withColumn("order_count", F.coalesce("order_count", F.lit(0)))
            .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(REVENUE_TYPE))
            .select("month", "customer_id", "customer_key", "order_count", "revenue",
                    F.sum("revenue").over(so_far.rowsBetween(-11, 0)).cast(REVENUE_TYPE).alias("revenue_12_months"),
                    F.months_between("month", ordered).cast("int").alias("months_since_order")))
