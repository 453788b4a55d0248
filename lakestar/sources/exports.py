"""Typed landing of raw exports and the history / change-feed split.

``land_exports`` reads every source table, reads the raw numeric text columns
as whole numbers and sends rows that fail to a quarantine with the reason.
``split_history_and_feed`` cuts versioned records at the cutoff into a
pipe-delimited history export and a change feed in one folder per change date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions import CUTOFF, to_day, whole_number, whole_number_text_ok
from lakestar.session import new_run_folder
from lakestar.sources.files import write_change_feed, write_snapshot
from lakestar.sources.tables import SOURCE_TABLES, VERSIONED_TABLES, Sources

# Columns that hold whole numbers as raw text (for example "2.0").
NUMBER_TEXT_COLUMNS = {
    "customer_records": ["buying_group_id", "alternate_contact_person_id"],
    "supplier_records": ["delivery_method_id"],
}
FEED_TABLES = {t for t in VERSIONED_TABLES} | {"sales_orders", "sales_order_lines"}


def reject_reason(table: str):
    """Why a row of ``table`` cannot be landed typed (null when it can)."""
    reason = F.lit(None).cast("string")
    for c in reversed(NUMBER_TEXT_COLUMNS.get(table, [])):
        reason = F.when(~whole_number_text_ok(c), F.lit(f"bad_number_text:{c}")).otherwise(reason)
    return reason


def typed_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows with raw number text read as longs (rows to reject not removed)."""
    for c in NUMBER_TEXT_COLUMNS.get(table, []):
        df = df.withColumn(c, whole_number(c))
    return df


def land_exports(spark: SparkSession, source_root: str, dest: str | None = None,
                 tables=SOURCE_TABLES) -> DataFrame:
    """Land each table typed under ``dest/landed/<table>`` and rejects under ``dest/quarantine``.

    Feed tables keep folder_date as a partition.  Exact repeats are kept;
    rejected rows keep their raw text and the reason.  Without ``dest`` a new folder is taken.  Returns rows read,
    landed and rejected per table, counted from what was written.
    """
    sources = Sources(spark, source_root)
    dest = dest or new_run_folder(spark, "landing")
    out = None
    for table in tables:
        raw = sources[table].withColumn("_reason", reject_reason(table))
        good = typed_rows(raw.where(F.col("_reason").isNull()).drop("_reason"), table)
        writer = good.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if table in FEED_TABLES:
            writer = writer.partitionBy("folder_date")
        writer.parquet(f"{dest}/landed/{table}")
        (raw.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
         .write.mode("overwrite").parquet(f"{dest}/quarantine/{table}"))
        landed = spark.read.parquet(f"{dest}/landed/{table}").count()
        rejected = spark.read.parquet(f"{dest}/quarantine/{table}").count()
        read = sources[table].count()
        part = spark.createDataFrame(
            [(table, read, landed, rejected)],
            "table_name string, rows_read bigint, rows_landed bigint, rows_rejected bigint")
        out = part if out is None else out.unionByName(part)
    return out


def split_history_and_feed(spark: SparkSession, source_root: str, dest: str | None = None,
                           cutoff: dt.date = CUTOFF) -> DataFrame:
    """Write history (valid_from on or before ``cutoff``) and the change feed by change date.

    History goes to ``dest/history/<table>`` as pipe-delimited text with a
    header; feed rows to ``dest/feed/<table>/change_date=<day>/``.  Exact repeats
    are kept.  Returns the row count of every (table, phase, change date) group.
    """
    sources = Sources(spark, source_root)
    dest = dest or new_run_folder(spark, "export")
    out = None
    for table in VERSIONED_TABLES:
        rows = sources[table].withColumn("_day", to_day("valid_from"))
        history = rows.where(F.col("_day") <= F.lit(cutoff)).drop("_day", "folder_date")
        feed = (rows.where(F.col("_day") > F.lit(cutoff)).drop("folder_date")
                .withColumnRenamed("_day", "change_date"))
        write_snapshot(history, f"{dest}/history/{table}", sep="|")
        write_change_feed(feed, f"{dest}/feed", table, day="change_date")
        hist_n = history.count()
        feed_counts = feed.groupBy("change_date").count()
        part = spark.createDataFrame([(table, "history", None, hist_n)],
                                     "table_name string, phase string, change_date date, "
                                     "row_count bigint").where(F.col("row_count") > 0)
        part = part.unionByName(feed_counts.select(
            F.lit(table).alias("table_name"), F.lit("feed").alias("phase"), "change_date",
            F.col("count").alias("row_count")))
        out = part if out is None else out.unionByName(part)
    return out
