"""Bring a stored warehouse up to date after sources deliver corrected folders of past days again.

``remember_folders`` stores a digest of every landing folder beside the warehouse.  Later,
``reload_changed_folders`` compares the folders with what is remembered and rewrites only what
a changed folder can have influenced:

* a customer, supplier or geography folder: the versions loaded from that day on, since later
  keys continue from it, and the facts from that day on;
* an order or order-line folder: the facts between the first and the last such folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.plans import dimensions as dims
from lakestar.plans.loads import WarehouseStore, load_dimensions, load_facts
from lakestar.sources.tables import SCHEMAS, VERSIONED_TABLES, Sources

ORDER_TABLES = ("sales_orders", "sales_order_lines")
DIGESTS = "loaded_folders"


def folder_digests(sources: Sources) -> DataFrame:
    """(table_name, folder_date, row_count, digest) of every landing folder, whatever the order of its rows."""
    def digests(table: str) -> DataFrame:
        columns = [F.col(name) for name, _ in SCHEMAS[table] if name != "folder_date"]
        # Hashes skip nulls, so which columns are null is hashed too.
        row = F.xxhash64(*columns, *(column.isNull() for column in columns)).cast("decimal(20,0)")
        return (sources[table].where("folder_date IS NOT NULL").groupBy("folder_date")
                .agg(F.count(F.lit(1)).alias("row_count"), F.sum(row).alias("digest"))
                .select(F.lit(table).alias("table_name"), "folder_date", "row_count", "digest"))
    return reduce(DataFrame.unionByName, map(digests, (*VERSIONED_TABLES, *ORDER_TABLES)))


def _remember(store: WarehouseStore, digests: DataFrame) -> None:
    known = store.read(DIGESTS)
    record = 0 if known is None else known.agg(F.max("record")).first()[0] + 1
    digests.withColumn("record", F.lit(record)).coalesce(1).write.mode("append").parquet(store.path(DIGESTS))


def remember_folders(spark: SparkSession, source_root: str, warehouse: str) -> None:
    """Store the state of all landing folders; call it before the loads that read them.

    A folder that changes between this call and its load is reloaded once without need.
    """
    _remember(WarehouseStore(spark, warehouse), folder_digests(Sources(spark, source_root)))


def changed_folders(store: WarehouseStore, digests: DataFrame) -> DataFrame:
    """(table_name, folder_date) of folders that differ from the newest record, new and gone ones too.

    Without a record all folders count as changed.
    """
    known = store.read(DIGESTS)
    if known is None:
        return digests.select("table_name", "folder_date")
    newest = known.agg(F.max("record")).first()[0]
    old = known.where(F.col("record") == newest).select(
        "table_name", "folder_date", F.struct("row_count", "digest").alias("old"))
    new = digests.select("table_name", "folder_date", F.struct("row_count", "digest").alias("new"))
    return (new.join(old, ["table_name", "folder_date"], "full").where(~F.col("new").eqNullSafe(F.col("old")))
            .select("table_name", "folder_date"))


def reload_changed_folders(spark: SparkSession, source_root: str,
                           warehouse: str) -> dict[str, tuple[dt.date, dt.date]]:
    """Make a loaded warehouse what it would be had the present folders come the first time.

    Gives the first and last day rewritten of "versions" and of "facts"; nothing is written for a
    kind that is absent.  Days that no load has reached yet are left to the loads.  The new state
    is remembered last, so a run after a stop does the work again, and one after a complete run
    changes nothing.  Initial exports have no folder: when they change, build the warehouse anew.
    Facts that were added for lines apart from their order (``catch_up_facts``) have to be added
    again to the days rewritten.
    """
    store, sources = WarehouseStore(spark, warehouse), Sources(spark, source_root)
    cursor = store.cursor()
    if cursor is None:
        raise RuntimeError("no load cursor; run the initial build first")
    loaded = cursor - dt.timedelta(days=1)
    digests = folder_digests(sources).checkpoint()
    changed = changed_folders(store, digests).checkpoint()
    spans = {row["versions"]: (row["first"], row["last"]) for row in
             changed.where(F.col("folder_date") <= F.lit(loaded))
             .groupBy(F.col("table_name").isin(*VERSIONED_TABLES).alias("versions"))
             .agg(F.min("folder_date").alias("first"), F.max("folder_date").alias("last")).collect()}
    done = {}
    if True in spans:
        done["versions"] = done["facts"] = (spans[True][0], loaded)
        load_dimensions(spark, source_root, store.root, *done["versions"])
    if False in spans:
        first, last = spans[False]
        done["facts"] = (min(first, done["facts"][0]), loaded) if done else (first, last)
        store.write_table(dims.dim_date(sources["sales_orders"]), "dim_date")
    if done:
        load_facts(spark, source_root, store.root, *done["facts"])
    if not changed.isEmpty():
        _remember(store, digests)
    return done
