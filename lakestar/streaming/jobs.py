"""Streaming jobs over landed source folders.

Sources arrive as files in ``<landing>/<table>/folder_date=<day>/`` folders (the
initial export in the null partition).  Every job reads them with the declared
schema, keeps its progress in a checkpoint folder, and either writes through the
exactly-once file sink or through ``foreachBatch`` handlers that replace whole
partitions, so a batch replayed after a failure rewrites the same data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestar.functions import CUTOFF, INITIAL_LOAD_DATE
from lakestar.operators.keys import assign_dense_keys
from lakestar.plans import dimensions as dims
from lakestar.plans import facts as facts_mod
from lakestar.plans.loads import WarehouseStore
from lakestar.plans.reports import REVENUE_TYPE, line_value
from lakestar.session import apply_warehouse_conf
from lakestar.sources.files import stream_text_folders
from lakestar.sources.tables import ROW_IDENTITY, Sources, load_date, schema_of


def read_landed(spark: SparkSession, landing: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows landed for ``table``, read with its declared schema (no inference).

    The arrival folder is created when nothing has landed yet, so the stream
    can start before the first file.
    """
    _mkdirs(spark, f"{landing}/{table}")
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing}/{table}")


def read_landed_static(spark: SparkSession, landing: str, table: str) -> DataFrame:
    return spark.read.schema(schema_of(table)).parquet(f"{landing}/{table}")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    return query


# -- landing ----------------------------------------------------------------------
def ingest_new_partitions(spark: SparkSession, landing: str, dest: str, checkpoints: str,
                          tables=("sales_orders", "sales_order_lines"),
                          max_files_per_trigger: int | None = None) -> None:
    """Land newly arrived rows of each table once into ``dest/<table>`` by folder_date.

    Each run takes what has arrived and stops.  The checkpoint records the files
    processed and the file sink commits each batch once, so a run after a crash
    or with nothing new lands nothing twice and loses nothing.
    """
    for table in tables:
        _land_available(read_landed(spark, landing, table, max_files_per_trigger), table, dest, checkpoints)


def ingest_new_text_folders(spark: SparkSession, landing: str, dest: str, checkpoints: str,
                            tables=("sales_orders", "sales_order_lines"), sep: str = "|",
                            max_files_per_trigger: int | None = None) -> None:
    """Land newly arrived ``<landing>/<table>/folder_date=<day>/`` text as typed tables, each file once.

    Like ``ingest_new_partitions``, for delimited text with a header.
    """
    for table in tables:
        _mkdirs(spark, f"{landing}/{table}")
        stream = stream_text_folders(spark, f"{landing}/{table}", schema_of(table), sep, max_files_per_trigger)
        _land_available(stream, table, dest, checkpoints)


def _land_available(stream: DataFrame, table: str, dest: str, checkpoints: str) -> None:
    run_available(stream.writeStream.format("parquet").option("checkpointLocation", f"{checkpoints}/{table}")
                  .partitionBy("folder_date").trigger(availableNow=True).start(f"{dest}/{table}"))


def landed_counts(spark: SparkSession, dest: str,
                  tables=("sales_orders", "sales_order_lines")) -> DataFrame:
    out = None
    for table in tables:
        part = (spark.read.parquet(f"{dest}/{table}").groupBy("folder_date")
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(table).alias("table_name"), "folder_date", "row_count"))
        out = part if out is None else out.unionByName(part)
    return out


# -- dimension upkeep ------------------------------------------------------------------
_DIMENSIONS = {
    "customer_records": ("dim_customers", "customer_id", "customer_key",
                         dims.CUSTOMER_COLUMNS),
    "supplier_records": ("dim_suppliers", "supplier_id", "supplier_key",
                         dims.SUPPLIER_COLUMNS),
}


def merge_versions(rows: DataFrame, table: str, conform: dims.Dimensions,
                   store: WarehouseStore) -> None:
    """Add change rows (any mix of load days) to a stored dimension, keeping keys exact.

    Keys follow (load date, natural id, valid_from).  Stored versions from the
    earliest load day in ``rows`` on are merged with the new rows, exact repeats
    become one version, and that tail is renumbered from the greatest key issued
    before it and rewritten.  Loads before the tail never change.
    """
    dim_table, nid, key, columns = _DIMENSIONS[table]
    rows = rows.dropDuplicates(ROW_IDENTITY[table]).withColumn("load_date", load_date())
    first = rows.agg(F.min("load_date")).first()[0]
    if first is None:
        return
    build = conform.conform_customers if table == "customer_records" else \
        conform.conform_suppliers
    fresh = build(rows)
    stored = store.read(dim_table)
    if stored is not None:
        tail = stored.where(F.col("load_date") >= F.lit(first)).drop(key)
        fresh = tail.unionByName(fresh.select(*tail.columns))
    fresh = fresh.dropDuplicates([nid, "valid_from"])
    offset = store.max_key_before(dim_table, key, first)
    keyed = assign_dense_keys(fresh, ["load_date", nid, "valid_from"], key, offset)
    # The tail is read from the files it replaces: materialise it first.
    keyed = keyed.select(*columns, *dims.LINEAGE_COLUMNS).checkpoint(eager=True)
    store.write_partitions(keyed, dim_table, "load_date")


def maintain_dimension(spark: SparkSession, landing: str, table: str, source_root: str,
                       warehouse: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream a change feed (``customer_records`` or ``supplier_records``) into its dimension.

    Lookups and geography come from the tables under ``source_root``.  Runs
    until the available input is processed.
    """
    store = WarehouseStore(spark, warehouse)
    conform = dims.Dimensions(Sources(spark, source_root))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_versions(batch, table, conform, store)

    query = (read_landed(spark, landing, table, max_files_per_trigger).writeStream
             .foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return run_available(query)


# -- point-in-time facts -------------------------------------------------------------
def stream_facts(spark: SparkSession, landing: str, source_root: str, warehouse: str,
                 checkpoint: str, max_files_per_trigger: int | None = None,
                 cutoff: dt.date = CUTOFF) -> StreamingQuery:
    """Keep incremental facts complete while orders, lines and change rows land in any order.

    All four feeds are streamed.  Customer and supplier versions are merged into the dimensions
    from the earliest day on which a batch brings any (a late version moves all later keys), and
    the facts from that day on are rebuilt.  Late orders and lines rebuild the facts of their own
    folders only.  Whatever the batches, the result is that of loading all folders at once.
    """
    store = WarehouseStore(spark, warehouse)
    conform = dims.Dimensions(Sources(spark, source_root))
    items = conform.stock_items()

    def handle(batch: DataFrame, epoch_id: int) -> None:
        touched = {row["versions"]: row for row in batch.groupBy("versions").agg(
            F.min(load_date()).alias("first"), F.collect_set("folder_date").alias("days")).collect()}
        if not touched:
            return
        first = touched[True]["first"] if True in touched else None
        if any(store.read(dim_table) is None for dim_table, *_ in _DIMENSIONS.values()):
            # Folders that landed before any version have no facts yet.
            first = INITIAL_LOAD_DATE
        folders = F.col("folder_date").isin(touched[False]["days"] if False in touched else [])
        if first is not None:
            folders = folders | (F.col("folder_date") >= F.lit(first))
            for table in _DIMENSIONS:
                rows = read_landed_static(spark, landing, table).where(load_date() >= F.lit(first))
                merge_versions(rows, table, conform, store)
        customers, suppliers = (store.read(dim_table) for dim_table, *_ in _DIMENSIONS.values())
        if customers is None or suppliers is None:
            return
        facts = facts_mod.fact_sales(_LandedSources(spark, landing, source_root, folders), customers, suppliers,
                                     items, cutoff + dt.timedelta(days=1), cutoff=cutoff)
        store.write_partitions(facts, "fact_sales", "sales_order_path_date")

    folders = [read_landed(spark, landing, table, max_files_per_trigger).select(
        "folder_date", F.lit(table in _DIMENSIONS).alias("versions"))
        for table in (*_DIMENSIONS, "sales_orders", "sales_order_lines")]
    query = (reduce(DataFrame.union, folders).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run_available(query)


class _LandedSources(Sources):
    """Sources whose order tables come from those landing folders that fit a condition."""

    def __init__(self, spark: SparkSession, landing: str, root: str, folders: Column):
        super().__init__(spark, root)
        self.landing, self.folders = landing, folders

    def __getitem__(self, name: str) -> DataFrame:
        if name in ("sales_orders", "sales_order_lines"):
            return read_landed_static(self.spark, self.landing, name).where(self.folders)
        return super().__getitem__(name)


# -- latest records ----------------------------------------------------------------------
LATEST_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "credit_limit", "payment_days",
                           "delivery_city_id", "customer_category_id", "buying_group_id",
                           "valid_from"]


def stream_latest_customers(spark: SparkSession, landing: str, dest: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each customer's newest record (by valid_from) in streaming state.

    The state store holds one row per customer; each batch appends the
    customers it changed under its batch id, replacing that batch's folder on
    a replay.  ``current_customers`` reads the newest row per customer.
    """
    rows = read_landed(spark, landing, "customer_records", max_files_per_trigger)
    value = F.struct(*[F.col(c) for c in LATEST_CUSTOMER_COLUMNS if c != "customer_id"])
    latest = rows.groupBy("customer_id").agg(F.max_by(value, F.col("valid_from")).alias("r"))

    files = spark.sparkContext.defaultParallelism

    def handle(batch: DataFrame, epoch_id: int) -> None:
        (batch.select("customer_id", "r.*").coalesce(files).withColumn("batch_id", F.lit(epoch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(dest))

    query = (latest.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return run_available(query)


def current_customers(spark: SparkSession, dest: str) -> DataFrame:
    rows = spark.read.parquet(dest)
    w = Window.partitionBy("customer_id").orderBy(F.col("valid_from").desc(),
                                                  F.col("batch_id").desc())
    return (rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(*LATEST_CUSTOMER_COLUMNS))


# -- daily sales totals ---------------------------------------------------------------------
def stream_daily_sales_totals(spark: SparkSession, landing: str, state: str,
                              checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Per-order-date sales totals that stay right as lines and orders land in any order.

    Both feeds are streamed into a table of all rows seen so far.  Each batch looks at the range of
    orders that it brings, drops repeated lines and orders, and joins the rest.  Matches that no
    earlier batch had are written as sums per order (replaced on replay), so a line waits for its
    order and an order for its lines; ``daily_sales_totals`` adds the sums up.
    """
    apply_warehouse_conf(spark)
    orders = (read_landed(spark, landing, "sales_orders", max_files_per_trigger)
              .where("order_date IS NOT NULL AND order_id IS NOT NULL")
              .selectExpr("order_id", "order_date", "CAST(NULL AS BIGINT) AS order_line_id",
                          f"CAST(NULL AS {REVENUE_TYPE}) AS value"))
    lines = (read_landed(spark, landing, "sales_order_lines", max_files_per_trigger).where("order_id IS NOT NULL")
             .select("order_id", F.lit(None).cast("date").alias("order_date"), "order_line_id",
                     line_value().cast(REVENUE_TYPE).alias("value")))

    def keep(batch: DataFrame, epoch_id: int) -> None:
        _write_batch(batch, epoch_id, f"{state}/rows")
        seen = spark.read.schema(f"order_id long, order_date date, order_line_id long, value {REVENUE_TYPE}, "
                                 "batch_id long").parquet(f"{state}/rows")
        first, last = seen.where(F.col("batch_id") == epoch_id).agg(F.min("order_id"), F.max("order_id")).first()
        if first is None:
            return
        seen = seen.where(F.col("order_id").between(first, last))
        # One partitioning by order serves the de-duplication of the lines and the join.
        known_lines = (seen.where("order_date IS NULL").repartition("order_id").groupBy("order_id", "order_line_id")
                       .agg(F.min("batch_id").alias("line_batch"), F.first("value").alias("value")))
        known_orders = seen.where("order_date IS NOT NULL").groupBy("order_id").agg(
            F.min("batch_id").alias("order_batch"), F.min_by("order_date", "batch_id").alias("order_date"))
        matched = known_lines.join(known_orders, "order_id").where(F.greatest("line_batch", "order_batch") == epoch_id)
        _write_batch(matched.groupBy("order_id", "order_date").agg(
            F.count(F.lit(1)).alias("line_count"), F.sum("value").cast(REVENUE_TYPE).alias("revenue")),
            epoch_id, f"{state}/orders")

    query = (lines.unionByName(orders).writeStream.foreachBatch(keep)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)


def _write_batch(rows: DataFrame, epoch_id: int, dest: str) -> None:
    """Write a batch's rows to its own folder, in place of what an interrupted run left there."""
    (rows.withColumn("batch_id", F.lit(epoch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(dest))


def daily_sales_totals(spark: SparkSession, state: str) -> DataFrame:
    """Totals per order date over everything that the stream has matched."""
    return spark.read.parquet(f"{state}/orders").groupBy("order_date").agg(
        F.sum("line_count").alias("line_count"), F.countDistinct("order_id").alias("order_count"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


__all__ = ["read_landed", "ingest_new_partitions", "landed_counts", "merge_versions",
           "maintain_dimension", "stream_facts", "stream_latest_customers", "current_customers",
           "stream_daily_sales_totals", "daily_sales_totals", "INITIAL_LOAD_DATE"]
