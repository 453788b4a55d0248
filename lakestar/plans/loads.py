"""Load jobs that write the warehouse to Parquet and keep a load cursor.

Layout below a warehouse folder::

    dim_customers/load_date=<day>/     one partition per load (initial: 1900-01-01)
    dim_suppliers/load_date=<day>/
    dim_stock_items/                   static
    dim_date/
    fact_sales/sales_order_path_date=<folder day>/
    load_cursor/                       append-only; the cursor is the greatest day

Every write replaces only the partitions it produces (dynamic overwrite), so a
rerun of a day or a range rewrites exactly what it wrote before.  Key offsets
are read from loads strictly before the first day written, which makes reruns
and a restart after a stop give the keys of an uninterrupted run.  The cursor
is advanced only after a range's dimensions and facts are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.types import StructType
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakestar.functions import CUTOFF, INITIAL_LOAD_DATE
from lakestar.plans import dimensions as dims
from lakestar.plans import facts as facts_mod
from lakestar.plans.controls import reconcile
from lakestar.plans.warehouse import SalesWarehouse
from lakestar.session import new_run_folder
from lakestar.sources.tables import Sources

FACT_DDL = ("order_date_key int, customer_key bigint, stock_item_key bigint, "
            "supplier_key bigint, order_line_id bigint, order_id bigint, quantity int, "
            "unit_price decimal(18,2), sales_order_path_date date")

FIRST_FEED_DAY = CUTOFF + dt.timedelta(days=1)
# Replays run at least through this day, and further where newer folders have landed.
LAST_PLANNED_DAY = dt.date(2021, 4, 17)
# Upper bound on rows per written file, so one busy day never makes one huge file.
MAX_RECORDS_PER_FILE = 5_000_000


class WarehouseStore:
    """Paths of one written warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def partition_days(self, table: str, partition: str) -> list[dt.date]:
        """Days of the ``partition=<day>`` folders of a table (one directory listing)."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        days = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(partition + "="):
                days.append(dt.date.fromisoformat(name.split("=", 1)[1]))
        return sorted(days)

    def read_days(self, table: str, partition: str, first: dt.date,
                  last: dt.date) -> DataFrame | None:
        """Only the partitions of days ``first``..``last``, without listing the others."""
        days = [d for d in self.partition_days(table, partition) if first <= d <= last]
        if not days:
            return None
        paths = [f"{self.path(table)}/{partition}={d.isoformat()}" for d in days]
        return self.spark.read.option("basePath", self.path(table)).parquet(*paths)

    def versions(self, table: str, through: dt.date | None = None) -> DataFrame:
        df = self.read(table)
        if df is None:
            raise RuntimeError(f"{table} has not been built; run the initial build first")
        if through is not None:
            df = df.where(F.col("load_date") <= F.lit(through))
        return df

    def max_key_before(self, table: str, key: str, day: dt.date) -> int:
        """Highest key issued by loads strictly before ``day`` (0 when none).

        Every load's keys follow all earlier loads' keys, so the highest one is
        in the newest stored load before ``day``: only that partition is read.
        """
        prior = [d for d in self.partition_days(table, "load_date") if d < day]
        for newest in reversed(prior):
            rows = self.spark.read.parquet(f"{self.path(table)}/load_date={newest.isoformat()}")
            highest = rows.agg(F.max(key)).first()[0]
            # A load that was rerun after its rows had gone has an empty partition.
            if highest is not None:
                return int(highest)
        return 0

    def cursor(self) -> dt.date | None:
        df = self.read("load_cursor")
        return None if df is None else df.agg(F.max("process_date")).first()[0]

    def advance_cursor(self, day: dt.date) -> None:
        """Record ``day`` as the next day to load (appends; the greatest day wins)."""
        self.spark.createDataFrame([(day,)], "process_date date").coalesce(1).write \
            .mode("append").parquet(self.path("load_cursor"))

    def write_partitions(self, df: DataFrame, table: str, partition: str,
                         sort_by: list[str] | None = None,
                         days: tuple[dt.date, dt.date] | None = None) -> None:
        """Replace the partitions present in ``df``; other partitions stay.

        With ``days`` (first, last) every stored partition of that range is replaced: those
        without rows in ``df`` become empty.

        Rows are sorted by ``sort_by`` within each file, so Parquet min / max
        statistics let readers skip row groups when they look up ids.
        """
        stored = {day: self._files(table, partition, day)
                  for day in (self.partition_days(table, partition) if days else [])
                  if days[0] <= day <= days[1]}
        empty = self.spark.createDataFrame([], df.drop(partition).schema)
        # Small days share a task, and a large one is split over several.
        df = df.hint("rebalance", F.col(partition))
        if sort_by:
            df = df.sortWithinPartitions(partition, *sort_by)
        (df.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy(partition).parquet(self.path(table)))
        for day, files in stored.items():
            if files & self._files(table, partition, day):
                empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                    f"{self.path(table)}/{partition}={day.isoformat()}")

    def _files(self, table: str, partition: str, day: dt.date) -> set[str]:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{self.path(table)}/{partition}={day.isoformat()}")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = {status.getPath().getName() for status in fs.listStatus(folder)}
        return {name for name in names if name.startswith("part-")}

    def write_table(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE) \
            .parquet(self.path(table))


def catch_up_facts(store: WarehouseStore, missed: DataFrame) -> int:
    """Add those of ``missed`` facts to the stored fact that it lacks, and give their number.

    Rows are appended to the partitions of their orders' folders; files already there are not
    touched.  A second run finds every line stored and adds nothing.
    """
    key = ["sales_order_path_date", "order_line_id"]
    new = missed.join(store.versions("fact_sales").select(*key), key, "left_anti").checkpoint(eager=True)
    n = new.count()
    if n:
        (new.hint("rebalance", F.col("sales_order_path_date")).write.mode("append")
         .partitionBy("sales_order_path_date").parquet(store.path("fact_sales")))
    return n


def _store(spark: SparkSession, warehouse: str | None) -> WarehouseStore:
    return WarehouseStore(spark, warehouse or new_run_folder(spark, "warehouse"))


def _stock_items(store: WarehouseStore, sources: Sources) -> DataFrame:
    """Stored stock items, each with the supplier that its source names."""
    owners = sources.distinct("stock_items").select("stock_item_id", "supplier_id")
    return store.read("dim_stock_items").join(owners, "stock_item_id", "left")


def last_feed_day(sources: Sources) -> dt.date:
    """The newest day on which any source that loads read has landed, or the last planned day."""
    landed = [sources[table].agg(F.max("folder_date")).first()[0] for table in
              ("customer_records", "supplier_records", "sales_orders", "sales_order_lines")]
    return max([LAST_PLANNED_DAY, *filter(None, landed)])


def _customer_rows(df: DataFrame) -> DataFrame:
    return df.select(*dims.CUSTOMER_COLUMNS, *dims.LINEAGE_COLUMNS)


def _supplier_rows(df: DataFrame) -> DataFrame:
    return df.select(*dims.SUPPLIER_COLUMNS, *dims.LINEAGE_COLUMNS)


def build_initial(spark: SparkSession, source_root: str, warehouse: str,
                  cutoff: dt.date = CUTOFF) -> WarehouseStore:
    """Write the four dimensions from the initial exports and the historical facts."""
    store = WarehouseStore(spark, warehouse)
    d = dims.Dimensions(Sources(spark, source_root))
    initial = F.col("folder_date").isNull()
    store.write_partitions(_customer_rows(d.customer_versions(initial)), "dim_customers",
                           "load_date", ["customer_id", "valid_from"])
    store.write_partitions(_supplier_rows(d.supplier_versions(initial)), "dim_suppliers",
                           "load_date", ["supplier_id", "valid_from"])
    store.write_table(d.stock_items().select(*dims.STOCK_ITEM_COLUMNS), "dim_stock_items")
    store.write_table(d.dates(), "dim_date")
    backfill_sales(spark, source_root, store.root, cutoff)
    if store.cursor() is None:
        store.advance_cursor(cutoff + dt.timedelta(days=1))
    return store


def backfill_sales(spark: SparkSession, source_root: str, warehouse: str,
                   cutoff: dt.date = CUTOFF) -> WarehouseStore:
    """Write every historical fact partition (folders up to the cutoff) in one job."""
    store = WarehouseStore(spark, warehouse)
    sources = Sources(spark, source_root)
    facts = facts_mod.fact_sales(
        sources, store.versions("dim_customers", INITIAL_LOAD_DATE),
        store.versions("dim_suppliers", INITIAL_LOAD_DATE), _stock_items(store, sources),
        last=cutoff, cutoff=cutoff)
    store.write_partitions(facts, "fact_sales", "sales_order_path_date", ["order_id"],
                           (dt.date.min, cutoff))
    return store


def load_dimensions(spark: SparkSession, source_root: str, warehouse: str,
                    first: dt.date, last: dt.date) -> dict[str, int]:
    """Append customer and supplier versions of folders ``first``..``last``; rows written per table."""
    store = WarehouseStore(spark, warehouse)
    d = dims.Dimensions(Sources(spark, source_root))
    in_range = (F.col("folder_date") >= F.lit(first)) & (F.col("folder_date") <= F.lit(last))
    written = {}
    for table, key, nid, build, shape in (
            ("dim_customers", "customer_key", "customer_id", d.customer_versions,
             _customer_rows),
            ("dim_suppliers", "supplier_key", "supplier_id", d.supplier_versions,
             _supplier_rows)):
        offset = store.max_key_before(table, key, first)
        rows = shape(build(in_range, offset))
        store.write_partitions(rows, table, "load_date", [nid, "valid_from"], (first, last))
        done = store.read_days(table, "load_date", first, last)
        written[table] = 0 if done is None else done.count()
    return written


def load_facts(spark: SparkSession, source_root: str, warehouse: str,
               first: dt.date, last: dt.date) -> None:
    """Write point-in-time facts of folders ``first``..``last`` from the stored dimensions."""
    store = WarehouseStore(spark, warehouse)
    sources = Sources(spark, source_root)
    facts = facts_mod.fact_sales(
        sources, store.versions("dim_customers", last), store.versions("dim_suppliers", last),
        _stock_items(store, sources), first, last)
    store.write_partitions(facts, "fact_sales", "sales_order_path_date", ["order_id"], (first, last))


def written_facts(spark: SparkSession, warehouse: str, first: dt.date,
                  last: dt.date) -> DataFrame:
    """Fact rows stored for folders ``first``..``last``."""
    store = WarehouseStore(spark, warehouse)
    df = store.read_days("fact_sales", "sales_order_path_date", first, last)
    if df is None:
        return spark.createDataFrame([], StructType.fromDDL(FACT_DDL))
    return df.select(*facts_mod.FACT_COLUMNS)


def load_range(spark: SparkSession, source_root: str, warehouse: str, first: dt.date,
               last: dt.date) -> None:
    """Load days ``first``..``last`` in one job: dimensions, then facts, then the cursor.

    Gives the same dimensions and facts as the daily load run for each day in
    order.
    """
    if first <= CUTOFF:
        raise ValueError("incremental loads start after the cutoff")
    load_dimensions(spark, source_root, warehouse, first, last)
    load_facts(spark, source_root, warehouse, first, last)
    WarehouseStore(spark, warehouse).advance_cursor(last + dt.timedelta(days=1))


def daily_load(spark: SparkSession, source_root: str, warehouse: str,
               day: dt.date) -> DataFrame:
    """One scheduled day; returns rows added and the dimensions' greatest key per table."""
    store = WarehouseStore(spark, warehouse)
    written = load_dimensions(spark, source_root, warehouse, day, day)
    load_facts(spark, source_root, warehouse, day, day)
    fact_rows = written_facts(spark, warehouse, day, day).count()
    store.advance_cursor(day + dt.timedelta(days=1))
    rows = [
        ("dim_customers", written["dim_customers"],
         store.max_key_before("dim_customers", "customer_key", day + dt.timedelta(days=1))),
        ("dim_suppliers", written["dim_suppliers"],
         store.max_key_before("dim_suppliers", "supplier_key", day + dt.timedelta(days=1))),
        ("fact_sales", fact_rows, None),
    ]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint, max_key bigint")


def replay(spark: SparkSession, source_root: str, warehouse: str,
           last: dt.date | None = None, days_per_job: int = 1) -> WarehouseStore:
    """Load from the stored cursor through ``last`` (the last feed day), ``days_per_job`` days per job.

    After a stop at any point, calling it again resumes from the cursor and
    rewrites the half-loaded range, so the warehouse ends as after an
    uninterrupted run.
    """
    store = WarehouseStore(spark, warehouse)
    day = store.cursor()
    if day is None:
        raise RuntimeError("no load cursor; run the initial build first")
    last = last or last_feed_day(Sources(spark, source_root))
    while day <= last:
        end = min(day + dt.timedelta(days=days_per_job - 1), last)
        load_range(spark, source_root, warehouse, day, end)
        day = end + dt.timedelta(days=1)
    return store


def replay_summary(store: WarehouseStore, first: dt.date = FIRST_FEED_DAY,
                   last: dt.date | None = None) -> DataFrame:
    """Per day up to ``last`` (the last one loaded): versions and facts written, greatest keys after it."""
    spark = store.spark
    last = last or store.cursor() - dt.timedelta(days=1)
    days = spark.sql(f"SELECT explode(sequence(DATE'{first}', DATE'{last}')) AS process_date")

    def per_day(table, part, key=None, name="n"):
        df = store.read(table).where(F.col(part) >= F.lit(first))
        aggs = [F.count(F.lit(1)).alias(name)]
        if key:
            aggs.append(F.max(key).alias(f"_{name}_max"))
        return df.groupBy(F.col(part).alias("process_date")).agg(*aggs)

    out = (days.join(per_day("dim_customers", "load_date", "customer_key", "customer_versions"),
                     "process_date", "left")
           .join(per_day("dim_suppliers", "load_date", "supplier_key", "supplier_versions"),
                 "process_date", "left")
           .join(per_day("fact_sales", "sales_order_path_date", name="fact_rows"),
                 "process_date", "left"))
    base_c = store.max_key_before("dim_customers", "customer_key", first)
    base_s = store.max_key_before("dim_suppliers", "supplier_key", first)
    # One row per day of the replay span: a single ordered window is cheap.
    upto = Window.orderBy("process_date").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        "process_date",
        F.coalesce("customer_versions", F.lit(0)).cast("long").alias("customer_versions"),
        F.coalesce("supplier_versions", F.lit(0)).cast("long").alias("supplier_versions"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
        F.greatest(F.lit(base_c), F.max("_customer_versions_max").over(upto))
        .cast("long").alias("max_customer_key"),
        F.greatest(F.lit(base_s), F.max("_supplier_versions_max").over(upto))
        .cast("long").alias("max_supplier_key"))


def initial_summary(store: WarehouseStore) -> DataFrame:
    """Rows and greatest key of each table written by the initial build."""
    def part(table, key):
        df = store.read(table)
        if table in ("dim_customers", "dim_suppliers"):
            df = df.where(F.col("load_date") == F.lit(INITIAL_LOAD_DATE))
        if table == "fact_sales":
            df = df.where(F.col("sales_order_path_date") <= F.lit(CUTOFF))
        mk = F.max(key).cast("long") if key else F.lit(None).cast("long")
        return df.agg(F.count(F.lit(1)).alias("row_count"), mk.alias("max_key")).select(
            F.lit(table).alias("table_name"), "row_count", "max_key")
    out = part("dim_customers", "customer_key")
    for table, key in (("dim_suppliers", "supplier_key"), ("dim_stock_items", "stock_item_key"),
                       ("dim_date", None), ("fact_sales", None)):
        out = out.unionByName(part(table, key))
    return out


# Names under which publish_views registers the warehouse for SQL clients.
PUBLISHED_VIEWS = (
    "dim_customers", "dim_customers_scd", "dim_suppliers", "dim_suppliers_scd",
    "dim_stock_items", "dim_date", "fact_sales", "latest_customers", "latest_suppliers",
    "latest_cities", "latest_state_provinces", "latest_countries",
)


def publish_views(spark: SparkSession, source_root: str, warehouse: str) -> list[str]:
    """Register the stored warehouse and the latest-row views as temporary views."""
    store = WarehouseStore(spark, warehouse)
    sources = Sources(spark, source_root)
    cust = store.read("dim_customers")
    supp = store.read("dim_suppliers")
    views = {
        "dim_customers": cust.select(*dims.CUSTOMER_COLUMNS),
        "dim_customers_scd": dims.scd2_customers(cust).select(
            *dims.CUSTOMER_COLUMNS, "valid_to_date", "is_active_member"),
        "dim_suppliers": supp.select(*dims.SUPPLIER_COLUMNS),
        "dim_suppliers_scd": dims.scd2_suppliers(supp).select(
            *dims.SUPPLIER_COLUMNS, "valid_to_date", "is_active_member"),
        "dim_stock_items": store.read("dim_stock_items").select(*dims.STOCK_ITEM_COLUMNS),
        "dim_date": store.read("dim_date"),
        "fact_sales": store.read("fact_sales").select(*facts_mod.FACT_COLUMNS),
    }
    for table in ("customer_records", "supplier_records", "cities", "state_provinces",
                  "countries"):
        name = "latest_" + {"customer_records": "customers",
                            "supplier_records": "suppliers"}.get(table, table)
        views[name] = dims.latest_records(sources, table)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def published_view_counts(spark: SparkSession) -> DataFrame:
    """Rows a SQL client sees under each published name."""
    sql = " UNION ALL ".join(
        f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in PUBLISHED_VIEWS)
    return spark.sql(sql)


# -- jobs as queries over a source folder ---------------------------------------
def initial_warehouse_build(spark: SparkSession, root: str, warehouse: str | None = None):
    """Run the initial build into ``warehouse`` (a new folder when None); summary of outputs."""
    store = build_initial(spark, root, _store(spark, warehouse).root)
    return initial_summary(store)


def historical_fact_backfill(spark: SparkSession, root: str, warehouse: str | None = None):
    """Initial build with the one-job backfill; returns the historical facts as written."""
    store = build_initial(spark, root, _store(spark, warehouse).root)
    return store.read("fact_sales").where(
        F.col("sales_order_path_date") <= F.lit(CUTOFF)).select(*facts_mod.FACT_COLUMNS)


def daily_incremental_load(spark: SparkSession, root: str, day: dt.date = dt.date(2020, 7, 1),
                           warehouse: str | None = None):
    """Bring a warehouse up to the day before ``day`` if needed, then load ``day``."""
    store = _store(spark, warehouse)
    if store.cursor() is None:
        build_initial(spark, root, store.root)
    if store.cursor() < day:
        replay(spark, root, store.root, day - dt.timedelta(days=1), days_per_job=366)
    return daily_load(spark, root, store.root, day)


def range_incremental_load(spark: SparkSession, root: str,
                           first: dt.date = FIRST_FEED_DAY, last: dt.date | None = None,
                           warehouse: str | None = None):
    """Load ``first``..``last`` in one job after the days before it; the range's facts."""
    store = _store(spark, warehouse)
    if store.cursor() is None:
        build_initial(spark, root, store.root)
    last = last or last_feed_day(Sources(spark, root))
    if store.cursor() < first:
        replay(spark, root, store.root, first - dt.timedelta(days=1), days_per_job=366)
    load_range(spark, root, store.root, first, last)
    return written_facts(spark, store.root, first, last)


def replay_daily_loads(spark: SparkSession, root: str, warehouse: str | None = None,
                       days_per_job: int = 92):
    """Initial build, then every day through the last feed day; per-day summary.

    ``days_per_job`` groups consecutive days into one job; the result is the
    same as loading one day per job.
    """
    store = build_initial(spark, root, _store(spark, warehouse).root)
    replay(spark, root, store.root, days_per_job=days_per_job)
    return replay_summary(store)


def publish_warehouse_views(spark: SparkSession, root: str, warehouse: str | None = None,
                            days_per_job: int = 92):
    """Build and replay a warehouse, publish its views and count what clients see."""
    store = build_initial(spark, root, _store(spark, warehouse).root)
    replay(spark, root, store.root, days_per_job=days_per_job)
    publish_views(spark, root, store.root)
    return published_view_counts(spark)


__all__ = ["WarehouseStore", "build_initial", "backfill_sales", "load_dimensions", "load_facts",
           "load_range", "daily_load", "replay", "replay_summary", "publish_views"]


def catch_up_missed_facts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the fact of all loads, add the lines that the loads miss, and return what was added."""
    store, built = _store(spark, warehouse), SalesWarehouse(spark, root)
    store.write_partitions(built.fact_sales, "fact_sales", "sales_order_path_date")
    missed = facts_mod.missed_facts(built.sources, built.customers, built.suppliers, built.stock_items)
    missed = missed.checkpoint(eager=True)
    catch_up_facts(store, missed)
    key = ["sales_order_path_date", "order_line_id"]
    return store.read("fact_sales").join(missed.select(*key), key, "left_semi").select(*facts_mod.FACT_COLUMNS)


def reconcile_warehouse_with_sources(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store the fact of all loads, and account for every order line received against it."""
    store, built = _store(spark, warehouse), SalesWarehouse(spark, root)
    store.write_partitions(built.fact_sales, "fact_sales", "sales_order_path_date")
    return reconcile(built.sources, store.read("fact_sales"))
