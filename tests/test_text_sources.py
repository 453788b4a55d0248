"""Delimited text: every value survives landing, copying and streaming."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakestar.sources.files import reland_text, text_inventory, write_change_feed
from lakestar.sources.tables import schema_of
from lakestar.sources.text_sources import TextSources
from lakestar.streaming.jobs import ingest_new_text_folders

# Made-up texts with everything that delimited text can trip over.
TEXTS = [None, "", " ", " outer blanks ", "NULL", "null", 'say "hi"', '"', '""quoted""', "back\\slash\\", "a|b,c;d", "line\nbreak",
         "tab\there", "0042", "Łódź 日本", "'", "#", "2.0", "\\\"", "ends with quote\""]


@pytest.fixture(scope="module")
def orders(spark):
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 2, 1)]
    rows = spark.createDataFrame([(i, text, days[i % 3]) for i, text in enumerate(TEXTS)],
                                 "order_id long, comments string, folder_date date")
    names = schema_of("sales_orders").names
    full = rows.withColumns({
        "customer_id": F.col("order_id") * 7, "order_date": F.col("folder_date"), "is_undersupply_backordered": F.col("order_id") % 2 == 0,
        "last_edited_when": F.lit("2020-01-01 23:59:59.000001").cast("timestamp_ntz")})
    return full.select(*(F.col(f.name) if f.name in full.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema_of("sales_orders"))).select(*names)


def rows(frame) -> list[tuple]:
    return sorted(tuple(r) for r in frame.select(*schema_of("sales_orders").names).collect())


def test_values_survive_text_and_its_copy(spark, orders, tmp_path):
    write_change_feed(orders, str(tmp_path / "pipes"), "sales_orders", "|")
    reland_text(spark, str(tmp_path / "pipes/sales_orders"), str(tmp_path / "commas/sales_orders"))
    for folder, sep in (("pipes", "|"), ("commas", ",")):
        assert rows(TextSources(spark, str(tmp_path / folder), sep=sep)["sales_orders"]) == rows(orders)
    found = {r.folder_date: r.text_characters for r in
             text_inventory(spark, str(tmp_path / "commas/sales_orders"), ["comments"]).collect()}
    assert sum(found.values()) == sum(len(text or "") for text in TEXTS) and len(found) == 3


def test_text_is_copied_compressed_and_without_a_shuffle(spark, orders, tmp_path):
    write_change_feed(orders.withColumn("comments", F.repeat(F.lit("the same words "), 2000)), str(tmp_path / "pipes"), "sales_orders", "|")
    spark.sparkContext.setJobGroup("copy", "copy text")
    reland_text(spark, str(tmp_path / "pipes/sales_orders"), str(tmp_path / "commas/sales_orders"))
    spark.sparkContext.setJobGroup("other", "other work")
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("copy")]
    # A shuffle would put another stage before the one that writes.
    assert jobs and all(len(job.stageIds) == 1 for job in jobs)

    def size(folder: str) -> int:
        return sum(f.stat().st_size for f in (tmp_path / folder).rglob("part-*"))

    assert 0 < size("commas") < size("pipes") / 10


def test_text_folders_land_once(spark, orders, tmp_path):
    def run() -> list[tuple]:
        ingest_new_text_folders(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress"), ("sales_orders",))
        return rows(spark.read.parquet(str(tmp_path / "out/sales_orders")))

    late = F.col("folder_date") > dt.date(2020, 1, 1)
    write_change_feed(orders.where(late), str(tmp_path / "in"), "sales_orders", "|")
    assert run() == rows(orders.where(late))
    # Another folder arrives, with an earlier date, and then nothing.
    write_change_feed(orders.where(~late), str(tmp_path / "in"), "sales_orders", "|")
    assert run() == rows(orders)
    assert run() == rows(orders)
