"""Source tables from delimited-text exports: read as they are, landed as Parquet, or copied as text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestar.sources.files import reland_text, scan_change_feed, text_inventory
from lakestar.sources.tables import SOURCE_TABLES, Sources, schema_of


@dataclass
class TextSources(Sources):
    """Sources whose tables lie below ``root`` as text with a header.

    Rows that landed on a day are in ``<table>/folder_date=<day>/`` or ``<day>/<table>/``, those
    of an initial export anywhere else below ``<table>/``.  A table without files has no rows.
    """

    sep: str = ","

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            declared = schema_of(name)
            fields = StructType([f for f in declared if f.name != "folder_date"])
            rows = scan_change_feed(self.spark, self.root, name, fields, self.sep)
            self._cache[name] = rows.select(*declared.names)
        return self._cache[name]


def land_text_tables(spark: SparkSession, text_root: str, dest: str, sep: str = ",") -> None:
    """Parse the text exports below ``text_root`` once, and write them as typed ``<dest>/<table>.parquet``."""
    text = TextSources(spark, text_root, sep=sep)
    for name in SOURCE_TABLES:
        text[name].write.parquet(f"{dest}/{name}.parquet")


def reland_exports(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Copy the pipe-delimited exports of all tables as comma-delimited text.

    Returns rows, null values and characters of text columns per table and folder, counted in
    the copy.
    """
    out = None
    for name in SOURCE_TABLES:
        reland_text(spark, f"{src}/{name}", f"{dst}/{name}")
        text = [f.name for f in schema_of(name) if f.dataType.typeName() == "string"]
        counts = text_inventory(spark, f"{dst}/{name}", text).select(F.lit(name).alias("table_name"), "*")
        out = counts if out is None else out.unionByName(counts)
    return out
