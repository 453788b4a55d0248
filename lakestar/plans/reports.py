"""Business reports over the sales fact and its dimensions.

Measures (before tax): line_count = fact rows, order_count = distinct orders,
total_quantity = sum of quantity, revenue = exact decimal sum of quantity *
unit_price (lines without a price add nothing).

Reports keyed by a customer attribute pre-aggregate facts by customer_key
first: an order has exactly one customer key, so per-key distinct order counts
add up exactly, and only one row per key and group crosses the join with the
dimension.  Supplier attributes can split an order, so those reports keep the
order id through the join and count distinct orders afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import date_of_key, month_start

REVENUE_TYPE = "decimal(38,2)"
MEASURES = ["line_count", "order_count", "total_quantity", "revenue"]


def line_value():
    return F.col("quantity") * F.col("unit_price")


def measures() -> list:
    return [
        F.count(F.lit(1)).alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(line_value()).cast(REVENUE_TYPE).alias("revenue"),
    ]


def summed_measures() -> list:
    return [
        F.sum("line_count").cast("long").alias("line_count"),
        F.sum("order_count").cast("long").alias("order_count"),
        F.sum("total_quantity").cast("long").alias("total_quantity"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
    ]


def with_calendar(facts: DataFrame) -> DataFrame:
    """Add order_date, year, quarter and month (first day) derived from order_date_key."""
    d = date_of_key("order_date_key")
    return (facts.withColumn("order_date", d).withColumn("year", F.year(d))
            .withColumn("quarter", F.quarter(d)).withColumn("month", month_start(d)))


def by_order_key_attribute(facts: DataFrame, key: str, dim: DataFrame, attrs: list[str],
                           fact_groups: list[str], out_groups: list[str]) -> DataFrame:
    """Roll facts up to dimension attributes of a key that is constant within an order."""
    pre = facts.groupBy(key, *fact_groups).agg(*measures())
    joined = pre.join(dim.select(key, *attrs), key, "left")
    return joined.groupBy(*out_groups).agg(*summed_measures())


def by_line_key_attribute(facts: DataFrame, key: str, dim: DataFrame, attrs: list[str],
                          fact_groups: list[str], out_groups: list[str]) -> DataFrame:
    """Roll facts up to attributes of a key that may differ between lines of one order."""
    pre = facts.groupBy(key, "order_id", *fact_groups).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(line_value()).cast(REVENUE_TYPE).alias("revenue"))
    joined = pre.join(dim.select(key, *attrs), key, "left")
    return joined.groupBy(*out_groups).agg(
        F.sum("line_count").cast("long").alias("line_count"),
        F.countDistinct("order_id").alias("order_count"),
        F.sum("total_quantity").cast("long").alias("total_quantity"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))


def sales_by_order(facts: DataFrame) -> DataFrame:
    return facts.groupBy("order_id", "order_date_key", "customer_key").agg(*measures()).select(
        "order_id", "order_date_key", "customer_key", *MEASURES)


def by_member(facts: DataFrame, key: str, dim: DataFrame, attrs: list[str]) -> DataFrame:
    """Sales of each member of a dimension.

    Facts are reduced to one row per key before the join.  The distinct order count makes Spark
    aggregate by (key, order) first, which spreads a hot member over many tasks.
    """
    per_key = facts.groupBy(key).agg(*measures())
    return per_key.join(dim.select(key, *attrs), key, "left").select(key, *attrs, *MEASURES)


def sales_by_customer(facts: DataFrame, customers_scd: DataFrame) -> DataFrame:
    return by_member(facts, "customer_key", customers_scd,
                     ["customer_id", "customer_name", "customer_category_name"])


def sales_by_product(facts: DataFrame, items: DataFrame) -> DataFrame:
    return by_member(facts, "stock_item_key", items, ["stock_item_id", "color_name", "brand"])


def sales_by_supplier(facts: DataFrame, suppliers_scd: DataFrame) -> DataFrame:
    return by_member(facts, "supplier_key", suppliers_scd,
                     ["supplier_id", "supplier_name", "supplier_category_name"])


def sales_by_category_year(facts: DataFrame, customers_scd: DataFrame) -> DataFrame:
    out = by_order_key_attribute(with_calendar(facts), "customer_key", customers_scd,
                                 ["customer_category_name"], ["year"],
                                 ["customer_category_name", "year"])
    return out.select("customer_category_name", F.col("year").cast("int"), *MEASURES)


def sales_by_territory_month(facts: DataFrame, customers_scd: DataFrame) -> DataFrame:
    out = by_order_key_attribute(with_calendar(facts), "customer_key", customers_scd,
                                 ["sales_territory"], ["month"], ["sales_territory", "month"])
    return out.select("sales_territory", "month", *MEASURES)


def sales_by_buying_group_quarter(facts: DataFrame, customers_scd: DataFrame) -> DataFrame:
    out = by_order_key_attribute(with_calendar(facts), "customer_key", customers_scd,
                                 ["buying_group_name"], ["year", "quarter"],
                                 ["buying_group_name", "year", "quarter"])
    return out.select("buying_group_name", F.col("year").cast("int"),
                      F.col("quarter").cast("int"), *MEASURES)


def sales_by_supplier_category_year(facts: DataFrame, suppliers_scd: DataFrame) -> DataFrame:
    out = by_line_key_attribute(with_calendar(facts), "supplier_key", suppliers_scd,
                                ["supplier_category_name"], ["year"],
                                ["supplier_category_name", "year"])
    return out.select("supplier_category_name", F.col("year").cast("int"), *MEASURES)


def top_stock_items_per_month(facts: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` stock items by revenue in each month of order date.

    Ties are broken by stock_item_id; an item with no priced line ranks last.
    Spark applies the rank limit within each partition before the shuffle.
    """
    per_item = (with_calendar(facts).where(F.col("stock_item_key").isNotNull())
                .groupBy("month", "stock_item_key")
                .agg(F.sum(line_value()).cast(REVENUE_TYPE).alias("revenue"),
                     F.sum("quantity").cast("long").alias("total_quantity")))
    per_item = per_item.join(items.select("stock_item_key", "stock_item_id"),
                             "stock_item_key", "left")
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(),
                                            F.col("stock_item_id").asc())
    return (per_item.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int"), "stock_item_id", "revenue",
                    "total_quantity"))


def sales_by_category_asof_vs_current(facts: DataFrame, orders: DataFrame,
                                      customers_scd: DataFrame) -> DataFrame:
    """Revenue per customer category by the version at sale and by the current version."""
    per_order = facts.groupBy("order_id", "customer_key").agg(
        F.sum(line_value()).cast(REVENUE_TYPE).alias("revenue"))
    per_order = per_order.join(orders.select("order_id", "customer_id"), "order_id", "left")
    per_pair = per_order.groupBy("customer_key", "customer_id").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
    asof = (per_pair.join(customers_scd.select("customer_key", "customer_category_name"),
                          "customer_key", "left")
            .groupBy("customer_category_name")
            .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue_as_of_sale")))
    current = customers_scd.where(F.col("is_active_member") == "Y").select(
        "customer_id", F.col("customer_category_name").alias("_current"))
    cur = (per_pair.join(current, "customer_id", "left")
           .groupBy(F.col("_current").alias("customer_category_name"))
           .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue_current")))
    both = asof.join(cur, asof["customer_category_name"].eqNullSafe(
        cur["customer_category_name"]), "full")
    zero = F.lit(0).cast(REVENUE_TYPE)
    return both.select(
        F.coalesce(asof["customer_category_name"], cur["customer_category_name"]).alias(
            "customer_category_name"),
        F.coalesce("revenue_as_of_sale", zero).alias("revenue_as_of_sale"),
        F.coalesce("revenue_current", zero).alias("revenue_current"))


def running_monthly_sales(facts: DataFrame) -> DataFrame:
    """Monthly revenue with year-to-date and all-time running totals, empty months as 0."""
    monthly = with_calendar(facts).groupBy("month").agg(
        F.sum(line_value()).cast(REVENUE_TYPE).alias("revenue"))
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month")))
                         .alias("month"))
    full = months.join(monthly, "month", "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0).cast(REVENUE_TYPE)))
    # One row per month of the fixed date span: a single ordered window is fine.
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    run = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return full.select("month", "revenue",
                       F.sum("revenue").over(ytd).cast(REVENUE_TYPE).alias("revenue_ytd"),
                       F.sum("revenue").over(run).cast(REVENUE_TYPE).alias("revenue_running"))


def customer_order_span(orders: DataFrame) -> DataFrame:
    """First and last order date, orders and active days per customer id on orders.

    order_id is unique in sales_orders, so counting it is exact.
    """
    return orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count("order_id").alias("order_count"),
        F.countDistinct("order_date").alias("active_days"))


def fact_key_misses(facts: DataFrame) -> DataFrame:
    """Monthly count of fact rows without a customer, stock item or supplier key."""
    def nulls(c):
        return F.count_if(F.col(c).isNull()).alias(f"null_{c}")
    return (facts.groupBy(month_start("sales_order_path_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("fact_rows"), nulls("customer_key"),
                 nulls("stock_item_key"), nulls("supplier_key")))


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month (1% relative error)."""
    return (orders.groupBy(month_start("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("distinct_customers")))


def approx_line_value_quantiles(star: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line value per sales territory at sale."""
    priced = star.where(F.col("unit_price").isNotNull())
    value = line_value().cast("double")
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (priced.groupBy("sales_territory")
            .agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
            .select("sales_territory", "line_count", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def dashboard_measures(facts: DataFrame, customers_scd: DataFrame, items: DataFrame,
                       suppliers_scd: DataFrame) -> DataFrame:
    """Dashboard measures at order, customer, product and supplier level in one table.

    One row per level and member (order id, customer version, stock item,
    supplier version; a null member collects facts without that key) with the
    four sales measures, the average line value and the member's share of all
    revenue.  The total is one aggregate, so no window spans a whole level.
    The fact feeds five aggregations, so it is materialised once first.
    """
    facts = facts.checkpoint(eager=True)
    total = facts.agg(F.sum(line_value()).cast(REVENUE_TYPE)).first()[0]

    def level(df, name, key, label):
        return df.select(F.lit(name).alias("level"), F.col(key).cast("long").alias("member_key"),
                         F.col(label).cast("string").alias("member_name"), *MEASURES)

    orders = sales_by_order(facts).withColumn("order_label", F.col("order_id").cast("string"))
    parts = [
        level(orders, "order", "order_id", "order_label"),
        level(sales_by_customer(facts, customers_scd), "customer", "customer_key",
              "customer_name"),
        level(sales_by_product(facts, items), "product", "stock_item_key", "stock_item_id"),
        level(sales_by_supplier(facts, suppliers_scd), "supplier", "supplier_key",
              "supplier_name"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    share = (F.col("revenue").cast("double") / F.lit(float(total))) if total else F.lit(None)
    return out.select(
        "level", "member_key", "member_name", *MEASURES,
        (F.col("revenue") / F.col("line_count")).cast("decimal(38,2)").alias("average_line_value"),
        share.cast("double").alias("revenue_share"))
