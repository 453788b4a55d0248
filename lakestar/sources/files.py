"""Delimited-text sources and sinks: typed scans of dated folders and change feeds.

Exports arrive as CSV with a header: date-keyed folders of orders and lines
(``<root>/<key>=<yyyy-MM-dd>/*.txt``) and change feeds in
``<root>/<yyyy-MM-dd>/<table>/*.csv`` or ``<root>/<table>/folder_date=<day>/``.
Columns are read as text and cast by name, because a CSV schema binds by
position and numbers such as ``2.0`` would not read as integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructType, TimestampNTZType)

from lakestar.functions import path_date

# Timestamps are written with microseconds so a round trip keeps them exactly.
_WRITE_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
                  "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# Text that marks a missing value in the exports; an empty quoted string stays "".
_CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"',
                "nullValue": "\u0000", "emptyValue": ""}


def _text_to(col: str, data_type) -> F.Column:
    """Cast one text column to its declared type, reading 2.0 as 2; text stays as it is.

    The word NULL is a missing value in all columns but text ones.
    """
    if isinstance(data_type, StringType):
        return F.col(col)
    raw = F.trim(F.col(col))
    missing = raw.isNull() | (F.upper(raw) == "NULL")
    if isinstance(data_type, (LongType, IntegerType)):
        value = raw.try_cast(DecimalType(38, 6)).try_cast(data_type)
    elif isinstance(data_type, BooleanType):
        value = F.when(F.lower(raw).isin("true", "1"), True).when(
            F.lower(raw).isin("false", "0"), False)
    elif isinstance(data_type, TimestampNTZType):
        # Seven fractional digits are cut to the six Spark keeps.
        value = F.regexp_replace(raw, r"(\.\d{6})\d+$", "$1").try_cast(data_type)
    else:
        value = raw.try_cast(data_type)
    return F.when(missing | (raw == ""), None).otherwise(value).alias(col)


def _read_text(spark: SparkSession, path: str, sep: str) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).option("sep", sep).csv(path)


def typed_columns(names: list[str], schema: StructType) -> list:
    """Declared columns cast from the text columns ``names``, whatever their case; absent ones are null."""
    present = {c.lower(): c for c in names}
    cols = []
    for f in schema.fields:
        if f.name.lower() in present:
            cols.append(_text_to(present[f.name.lower()], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return cols


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   sep: str = ",") -> DataFrame:
    """Read quoted CSV with a header and cast each declared column by name."""
    raw = _read_text(spark, path, sep)
    return raw.select(*typed_columns(raw.columns, schema))


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read a small lookup with inferred types (only for small, fixed tables)."""
    return spark.read.option("header", True).option("inferSchema", True).option(
        "sep", sep).csv(path)


def scan_csv_literal(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read delimited text keeping quote marks as data (no quoting rules)."""
    return spark.read.option("header", True).option("sep", sep).option("quote", "").csv(path)


def scan_dated_feed(spark: SparkSession, root: str, schema: StructType, key: str,
                    sep: str = ",") -> DataFrame:
    """Read ``<root>/<key>=<day>/`` folders; the day becomes ``folder_date``.

    Filters on ``folder_date`` prune folders, since the key is a partition column.
    """
    raw = _read_text(spark, root, sep)
    return raw.select(*typed_columns(raw.columns, schema),
                      F.col(key).cast("date").alias("folder_date"))


def scan_change_feed(spark: SparkSession, root: str, table: str, schema: StructType,
                     sep: str = ",") -> DataFrame:
    """Read a change feed laid out as ``<root>/<day>/<table>/`` or ``<root>/<table>/folder_date=<day>/``.

    Where both layouts lie below ``root``, their rows are put together.  Returns the declared
    columns plus ``folder_date``; no rows when no file matches either layout.
    """
    out = spark.createDataFrame([], StructType(list(schema.fields)).add("folder_date", DateType()))
    for pattern in (f"{root}/*/{table}", f"{root}/{table}"):
        try:
            raw = _read_text(spark, pattern, sep)
        except AnalysisException as err:
            if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                continue
            raise
        day = path_date(F.col("_metadata.file_path"), "folder_date")
        out = out.unionByName(raw.select(*typed_columns(raw.columns, schema), day.alias("folder_date")))
    return out


def write_change_feed(df: DataFrame, root: str, table: str, sep: str = ",", day: str = "folder_date",
                      compression: str = "none") -> None:
    """Write change rows as ``<root>/<table>/folder_date=<day>/`` text; empty days get no folder.

    Another ``day`` column than folder_date names the folders after itself.
    """
    (df.hint("rebalance", F.col(day)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**_WRITE_OPTIONS).option("sep", sep)
     .option("compression", compression).partitionBy(day).csv(f"{root}/{table}"))


def write_snapshot(df: DataFrame, path: str, sep: str = "|") -> None:
    """Export rows as delimited text with a header (pipe-delimited by default)."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).option("sep", sep).csv(path)


def stream_text_folders(spark: SparkSession, root: str, schema: StructType, sep: str = "|",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``<root>/folder_date=<day>/``, with the declared columns and ``folder_date``.

    Files have a header with the columns of ``schema`` in this order, which is checked.
    """
    names = [f for f in schema.fieldNames() if f != "folder_date"]
    reader = (spark.readStream.options(**_CSV_OPTIONS).option("sep", sep).option("enforceSchema", "false")
              .schema(", ".join([*(f"{name} string" for name in names), "folder_date date"])))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fields = StructType([schema[name] for name in names])
    return reader.csv(root).select(*typed_columns(names, fields), "folder_date")


def reland_text(spark: SparkSession, src: str, dst: str, src_sep: str = "|", dst_sep: str = ",",
                compression: str = "gzip") -> None:
    """Copy delimited text below ``src`` to ``dst`` with another delimiter, folder by folder.

    Every value is text from end to end, so nothing is interpreted: not a number, a date or a
    blank.  Null and empty text stay apart.  Rows are written where they are read, without a
    shuffle, so a folder gets no more files than it came with.
    """
    # A folder's name is copied as text, too.
    raw = _read_text(spark, src, src_sep).withColumn("folder_date", F.col("folder_date").cast("string"))
    (raw.write.options(**_WRITE_OPTIONS).option("sep", dst_sep).option("compression", compression)
     .partitionBy("folder_date").csv(dst))


def text_inventory(spark: SparkSession, path: str, text_columns: list[str], sep: str = ",") -> DataFrame:
    """Rows, nulls and characters of text columns in each date folder of delimited text."""
    rows = _read_text(spark, path, sep)
    fields = [c for c in rows.columns if c != "folder_date"]
    nulls = sum((F.col(c).isNull().cast("long") for c in fields), F.lit(0))
    characters = sum((F.coalesce(F.length(c), F.lit(0)) for c in text_columns), F.lit(0)).cast("long")
    return rows.groupBy(F.col("folder_date").cast("date").alias("folder_date")).agg(
        F.count("*").alias("row_count"), F.sum(nulls).alias("null_values"), F.sum(characters).alias("text_characters"))
