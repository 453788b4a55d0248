"""Temporal operators: latest row per key, type 2 intervals and point-in-time keys.

The point-in-time lookup never pairs every fact with every version of its
entity.  It sorts query rows and version rows of one entity together and
carries the last version forward (a running window), which is linear in the
input.  Query rows are distinct (entity, date, known-by) triples, so even an
entity with a huge share of all facts sends at most one row per date pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.functions import OPEN_END, open_ended, previous_day, yes_no_flag


def latest_per_key(df: DataFrame, keys: list[str], newest_first: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``newest_first`` ordering (top-1 per group)."""
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def close_intervals(dim: DataFrame, id_col: str, order_cols: list[str], start_col: str,
                    end_col: str, active_col: str, active: str = "Y",
                    inactive: str = "N", key_col: str | None = None) -> DataFrame:
    """Type 2 validity: the end is the next version's start minus one day.

    Versions of one ``id_col`` are ordered by ``order_cols``; the last one is
    open-ended (9999-12-31) and flagged ``active``.  One window (one sort)
    computes both columns.
    """
    w = Window.partitionBy(id_col).orderBy(*order_cols)
    marker = F.col(key_col or order_cols[-1])
    return (dim
            .withColumn(end_col, open_ended(previous_day(F.lead(start_col).over(w))))
            .withColumn(active_col, yes_no_flag(F.lead(marker).over(w).isNull(), active, inactive)))


def as_of_history(rows: DataFrame, id_col: str, loaded_col: str, order_col: str,
                  value_cols: list[str]) -> DataFrame:
    """Timeline of what was known about each id, by load date.

    For every load date at which an id received rows, the known record is the
    row with the greatest ``order_col`` among rows loaded on or before it.  Returns
    ``id_col, known_from, known_to`` (inclusive) and ``value_cols``.
    """
    upto = (Window.partitionBy(id_col).orderBy(loaded_col)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order_col)).over(upto)
    # One hash partitioning on the id serves the window and both de-duplications.
    points = (rows.repartition(id_col).select(id_col, loaded_col, best.alias("_best"))
              .dropDuplicates([id_col, loaded_col]))
    nxt = Window.partitionBy(id_col).orderBy(loaded_col)
    return points.select(
        id_col,
        F.col(loaded_col).alias("known_from"),
        open_ended(previous_day(F.lead(loaded_col).over(nxt))).alias("known_to"),
        *[F.col("_best")[c].alias(c) for c in value_cols],
    )


def join_as_of(df: DataFrame, history: DataFrame, key: str, at: Column,
               history_key: str | None = None) -> DataFrame:
    """Left join ``df`` to the ``as_of_history`` row of ``key`` whose span holds ``at``.

    Every key has few spans, so the equi-join on the key with a range check
    emits about one row per input row.
    """
    hk = history_key or key
    h = history.withColumnRenamed(hk, "_hk")
    cond = (F.col(key) == F.col("_hk")) & at.between(F.col("known_from"), F.col("known_to"))
    return df.join(h, cond, "left").drop("_hk", "known_from", "known_to")


def point_in_time_keys(queries: DataFrame, versions: DataFrame, id_col: str, at_col: str,
                       known_col: str | None, key_col: str, checkpoint: bool = True) -> DataFrame:
    """Resolve, for each query row, the version valid on ``at_col`` among those known by ``known_col``.

    ``queries`` holds distinct (``id_col``, ``at_col``[, ``known_col``]) rows.
    ``versions`` holds ``id_col``, ``key_col``, ``valid_from`` (timestamp),
    ``valid_from_date`` and ``load_date`` (the load that brought the version).
    A version is valid on day d when its valid_from_date <= d and no later
    version (by valid_from, then key) starts on or before d, which is the type 2
    interval [valid_from_date, next valid_from_date - 1] with inclusive ends.
    With ``known_col``, only versions with load_date <= known count, so facts
    loaded on day F see the history as it stood on F.

    Returns the query columns plus ``key_col`` (null when no version is valid).
    """
    seq_w = Window.partitionBy(id_col).orderBy("valid_from", key_col)
    v = versions.select(id_col, key_col, "valid_from", "valid_from_date", "load_date") \
        .withColumn("_seq", F.row_number().over(seq_w))
    known = F.col(known_col) if known_col else F.lit(OPEN_END)
    q = queries.select(id_col, at_col, known.alias("_known")).dropDuplicates(
        [id_col, at_col, "_known"])

    version_rows = v.select(
        F.col(id_col), F.col("valid_from_date").alias("_t"), F.lit(0).alias("_tag"),
        F.col("_seq").alias("_order"), F.lit(None).cast("date").alias("_known"),
        F.struct(F.col("_seq").alias("seq"), F.col("load_date").alias("load_date"),
                 F.col(key_col).alias("key")).alias("_v"))
    query_rows = q.select(
        F.col(id_col), F.col(at_col).alias("_t"), F.lit(1).alias("_tag"),
        F.lit(0).alias("_order"), F.col("_known"),
        F.lit(None).cast("struct<seq:int,load_date:date,key:bigint>").alias("_v"))
    carry = (Window.partitionBy(id_col).orderBy("_t", "_tag", "_order")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cand = (version_rows.unionByName(query_rows)
            .withColumn("_c", F.last("_v", ignorenulls=True).over(carry))
            .where(F.col("_tag") == 1)
            .select(id_col, F.col("_t").alias(at_col), "_known", "_c"))

    if known_col is None:
        return cand.select(id_col, at_col, F.col("_c.key").alias(key_col))

    # Candidates are materialised once: both the resolved rows and the rare
    # pending ones are read from the checkpoint.
    if checkpoint:
        cand = cand.checkpoint(eager=True)
    visible = F.col("_c").isNull() | (F.col("_c.load_date") <= F.col("_known"))
    parts = [cand.where(visible).select(id_col, at_col, "_known",
                                        F.col("_c.key").alias(key_col))]
    # Rare case: the latest version by date had not been loaded yet when the
    # fact was.  Walk back one version at a time (an equi-join on the unique
    # (id, seq)) until a loaded version or the start of the history.
    pending = cand.where(~visible).select(id_col, at_col, "_known",
                                          (F.col("_c.seq") - 1).alias("_seq"))
    steps = v.select(id_col, "_seq", F.col("load_date").alias("_ld"), F.col(key_col).alias("_k"))
    while not pending.isEmpty():
        step = pending.join(steps, [id_col, "_seq"], "left")
        if checkpoint:
            step = step.checkpoint(eager=True)
        stop = (F.col("_seq") < 1) | (F.col("_ld") <= F.col("_known"))
        parts.append(step.where(stop).select(
            id_col, at_col, "_known", F.when(F.col("_seq") >= 1, F.col("_k")).alias(key_col)))
        pending = step.where(~stop).select(id_col, at_col, "_known",
                                           (F.col("_seq") - 1).alias("_seq"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("_known", known_col)
