"""Reports on what orders have in common: backorder chains, items bought together, taxes and salespeople."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import month_start, to_day
from lakestar.plans.facts import join_lines, order_rows
from lakestar.plans.reports import REVENUE_TYPE, line_value
from lakestar.session import checkpoint_root
from lakestar.sources.tables import Sources


def last_of_chain(links: DataFrame) -> DataFrame:
    """(node, last, steps) for every node of ``links`` (node, next), each with one next node.

    ``last`` is where following ``next`` ends, after ``steps`` links; both are null where the way
    comes back to a node already passed.  Every round doubles how far each node has looked
    ahead, so a chain of n links takes about log2(n) joins.
    """
    checkpoint_root(links.sparkSession)
    hops = links.select("node", F.col("next").alias("last"), F.lit(1).cast("long").alias("steps")).checkpoint()
    most, reach = hops.count(), 1
    while True:
        further = hops.select(F.col("node").alias("last"), F.col("last").alias("_last"), F.col("steps").alias("_steps"))
        hops = hops.join(further, "last", "left").select(
            "node", F.coalesce("_last", "last").alias("last"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.col("_last").isNotNull().alias("open")).checkpoint()
        reach *= 2
        if hops.where("open").isEmpty():
            return hops.drop("open")
        # Who still moves after as many steps as there are links is walking in a circle.
        if reach >= 2 * most:
            return hops.select("node", *(F.when(~F.col("open"), F.col(c)).alias(c) for c in ("last", "steps")))


def backorder_fulfilment(sources: Sources) -> DataFrame:
    """Each backordered order with the last order of its backorders, and the days until that was picked."""
    orders = sources["sales_orders"].select("order_id", "backorder_order_id", "order_date", "picking_completed_when")
    waiting = orders.where("backorder_order_id IS NOT NULL")
    links = waiting.join(orders.select(F.col("order_id").alias("backorder_order_id")), "backorder_order_id", "left_semi")
    chains = last_of_chain(links.select(F.col("order_id").alias("node"), F.col("backorder_order_id").alias("next")))
    found = waiting.join(chains.withColumnRenamed("node", "order_id").withColumn("_linked", F.lit(True)), "order_id", "left")
    final = F.when(F.col("_linked"), F.col("last")).otherwise(F.col("order_id"))
    count = F.when(F.col("_linked"), F.col("steps")).otherwise(0)
    picked = orders.select(F.col("order_id").alias("final_order_id"), F.col("picking_completed_when").alias("completed_when"))
    return (found.select("order_id", "order_date", final.alias("final_order_id"), count.cast("int").alias("backorder_count"))
            .join(picked, "final_order_id", "left")
            .select("order_id", "final_order_id", "backorder_count", "completed_when",
                    F.date_diff(to_day("completed_when"), "order_date").alias("days_taken")))


def items_bought_together(sources: Sources, companions: int = 10) -> DataFrame:
    """For each stock item, the other items on the same orders most often.

    Pairs are counted from the smaller id's side and mirrored afterwards.  Counts are added up
    before the shuffle, so an item on a tenth of all lines is no burden, and a very large order
    is split by adaptive execution like any skewed key.
    """
    items = sources["stock_items"].select("stock_item_id")
    bought = (join_lines(sources, order_rows(sources)).select("order_id", "stock_item_id").distinct()
              .join(items, "stock_item_id", "left_semi"))
    other = bought.select(F.col("order_id").alias("_order"), F.col("stock_item_id").alias("other_stock_item_id"))
    pairs = (bought.join(other, (F.col("order_id") == F.col("_order"))
                         & (F.col("stock_item_id") < F.col("other_stock_item_id")))
             .groupBy("stock_item_id", "other_stock_item_id").agg(F.count("*").alias("order_count")))
    both = pairs.unionByName(pairs.select(F.col("other_stock_item_id").alias("stock_item_id"),
                                          F.col("stock_item_id").alias("other_stock_item_id"), "order_count"))
    rank = F.row_number().over(Window.partitionBy("stock_item_id").orderBy(F.desc("order_count"), "other_stock_item_id"))
    return (both.withColumn("rank", rank).where(F.col("rank") <= companions)
            .select("stock_item_id", "rank", "other_stock_item_id", "order_count"))


def sales_with_tax_by_month(sources: Sources) -> DataFrame:
    """Monthly revenue, tax at each line's own rate, and both together, without any rounding."""
    taxed = (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price") * F.col("tax_rate") / 100).cast("decimal(38,6)")
    sums = join_lines(sources, order_rows(sources), more=("tax_rate",)).groupBy(month_start("order_date").alias("month")).agg(
        F.sum(line_value()).cast(REVENUE_TYPE).alias("revenue"), F.sum(taxed).cast("decimal(38,6)").alias("tax_amount"))
    return sums.withColumn("revenue_with_tax", (F.col("revenue") + F.col("tax_amount")).cast("decimal(38,6)"))


def salesperson_performance(sources: Sources) -> DataFrame:
    """Sales per salesperson named on the order; people without a record keep their row."""
    lines = join_lines(sources, order_rows(sources, more=("salesperson_person_id",)))
    # A count of distinct orders after a first aggregation by order spreads a busy salesperson.
    by_order = lines.groupBy("salesperson_person_id", "order_id").agg(
        F.count("*").alias("n"), F.sum("quantity").alias("quantity"), F.sum(line_value()).alias("value"))
    sums = by_order.groupBy("salesperson_person_id").agg(
        F.sum("n").alias("line_count"), F.count("*").alias("order_count"), F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("value").cast(REVENUE_TYPE).alias("revenue"))
    names = sources["people"].select(F.col("person_id").alias("salesperson_person_id"), "full_name")
    return sums.join(names, "salesperson_person_id", "left").select(
        "salesperson_person_id", "full_name", "line_count", "order_count", "total_quantity", "revenue")
