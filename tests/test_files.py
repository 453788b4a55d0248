"""Delimited-text scans and writes on small files written by the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql.types import StructType

from lakestar.sources import files

DDL = ("CustomerID long, CustomerName string, BuyingGroupID long, CreditLimit decimal(18,2), "
       "IsOnCreditHold boolean, PhoneNumber string, ValidFrom timestamp_ntz")

# Made-up customer rows in the formats the exports use: ids written as 2.0, quoted empty
# text, a comma inside a quoted name, NULL, seven fractional digits, CRLF line ends.
ROWS = (
    'CustomerID,CustomerName,BuyingGroupID,CreditLimit,IsOnCreditHold,PhoneNumber,ValidFrom\r\n'
    '7.0,"Tailspin, Ltd","2.0",1500.00,False,"",2020-01-01 08:00:00.1234567\r\n'
    '8,Ola Nordmann,NULL,NULL,True,(012) 555-0100,2020-01-01 16:00:00\r\n'
)


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_typed_scan_reads_export_formats(spark):
    schema = StructType.fromDDL(DDL)
    root = tempfile.mkdtemp(prefix="lakestar-csv-")
    _write(f"{root}/Customers/part-0.csv", ROWS)
    rows = files.scan_csv_typed(spark, f"{root}/Customers", schema).orderBy("CustomerID").collect()
    assert [tuple(r) for r in rows] == [
        (7, "Tailspin, Ltd", 2, Decimal("1500.00"), False, "",
         dt.datetime(2020, 1, 1, 8, 0, 0, 123456)),
        (8, "Ola Nordmann", None, None, True, "(012) 555-0100", dt.datetime(2020, 1, 1, 16)),
    ]


def test_change_feed_layouts_and_missing_feed(spark):
    schema = StructType.fromDDL(DDL)
    root = tempfile.mkdtemp(prefix="lakestar-feed-")
    _write(f"{root}/2020-01-16/Customers/Customers_2020-01-16.csv", ROWS)
    feed = files.scan_change_feed(spark, root, "Customers", schema)
    assert {r["folder_date"] for r in feed.collect()} == {dt.date(2020, 1, 16)}
    assert files.scan_change_feed(spark, root, "Suppliers", schema).count() == 0

    out = tempfile.mkdtemp(prefix="lakestar-feed-out-")
    files.write_change_feed(feed, out, "Customers")
    again = files.scan_change_feed(spark, out, "Customers", schema)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, feed.collect()))


def test_dated_feed_exposes_folder_date(spark):
    schema = StructType.fromDDL(DDL)
    root = tempfile.mkdtemp(prefix="lakestar-dated-")
    _write(f"{root}/OrderDate=2020-03-05/part-0.txt", ROWS)
    df = files.scan_dated_feed(spark, root, schema, "OrderDate")
    assert df.where("folder_date = DATE'2020-03-05'").count() == 2


def test_text_with_quotes_and_line_breaks_reads_back(spark, tmp_path):
    from lakestar.sources.files import _read_text, write_snapshot
    # Made-up names with everything that delimited text has to escape.
    names = ['say "hi", ok', "back\\slash", "a|b", "two\nlines", '"', "plain"]
    write_snapshot(spark.createDataFrame([(n,) for n in names], "name string"), str(tmp_path / "out"))
    assert {r.name for r in _read_text(spark, str(tmp_path / "out"), "|").collect()} == set(names)


def test_text_sources_give_the_typed_tables(spark, small_root, tmp_path):
    from lakestar.sources.tables import Sources
    from lakestar.sources.text_sources import TextSources
    typed = Sources(spark, small_root)
    files.write_change_feed(typed["countries"], str(tmp_path), "countries")
    files.write_snapshot(typed["stock_items"], str(tmp_path / "stock_items"), ",")
    text = TextSources(spark, str(tmp_path))
    for name in ("countries", "stock_items"):
        assert text[name].schema.names == typed[name].schema.names
        assert text[name].exceptAll(typed[name]).isEmpty() and typed[name].exceptAll(text[name]).isEmpty()
    assert text["cities"].isEmpty()
