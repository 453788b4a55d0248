"""Mixing sources to target weights by weighted sampling without replacement.

Each document gets an exponential key divided by its quality weight (Efraimidis and
Spirakis).  A source is taken whole as often as its target allows; what is left of the target
is filled with the documents of the smallest keys, up to the budget in words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.frames import cut

#: Steps of the key's range for which a source's sizes are summed before any row is sorted.
STEPS = 4096


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Quality weight of a text: the share of letters and white space, 0.1 at least."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.greatest(F.coalesce(F.try_divide(letters, F.length(text)), F.lit(0.0)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share`` times
    the sum of all sizes.  No target exceeds ``most`` times the source's size; what a source
    can't take is divided among the others by weight.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))).cast("int")
    limits = sizes.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1).alias("weight"),
        (F.col("source_size") * float(most)).alias("limit"),
        (F.sum("source_size").over(everything) * float(share)).alias("total"))
    # In this order the sources that reach their limit come first.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    full = F.col("limit") <= F.col("level") * F.col("weight")
    return (limits.withColumn("level", level).withColumn("full", full)
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2,
                quality: Column | None = None, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, epochs, chosen, taken) for every row of ``docs``.

    ``docs`` has doc_id, source and text; ``quality`` is a positive weight, by default the
    text's share of letters.  A document is used ``epochs`` times, and once more if
    ``chosen``; ``taken`` is that many times its ``size`` in words.  Only whole documents are
    taken, so a source's taken words lie within half a document of its ``target``.

    Keys depend on the seed and doc_id alone: reruns agree.  Null and empty texts have size 0
    and a null source is a source of its own.  Rows that repeat a doc_id count one by one.
    Other columns are ignored; no rows give no rows.
    """
    weight = letter_share(F.col("text")) if quality is None else quality
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(2**53)
    rows = cut(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                           word_count(F.col("text")).alias("size"), (-F.log(even) / weight).alias("key")))
    # Key / (1 + key) spreads the keys evenly enough over the steps for weights of 0.1 to 10.
    rows = rows.withColumn("step", F.floor(F.col("key") / (1 + F.col("key")) * STEPS).cast("int"))

    steps = cut(rows.groupBy("source", "step").agg(F.sum("size").alias("size")))
    targets = source_targets(steps.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, most)
    epochs = F.coalesce(F.floor(F.col("target") / F.expr("nullif(source_size, 0)")), F.lit(0)).cast("int")
    targets = (targets.withColumn("epochs", epochs)
               .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))

    # Steps below the budget are taken whole, and only the one that reaches it is sorted.  Rows
    # meet their step, not their source, so a large source is spread over many tasks.
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("step"))
    plan = (steps.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("size")).drop("size")
            .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("source").alias("name"), F.col("step").alias("at"), "upto", "before", "source_size",
                    "target", "epochs", "budget"))
    planned = rows.join(plan, (F.col("step") == F.col("at")) & F.col("source").eqNullSafe(F.col("name")))

    parted = (F.col("before") < F.col("budget")) & (F.col("upto") >= F.col("budget"))
    order = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0))
    sorted_step = planned.where(parted).withColumn("chosen", ahead + F.col("size") / 2 <= F.col("budget"))
    others = planned.where(~parted).withColumn("chosen", F.col("upto") < F.col("budget"))
    return others.unionByName(sorted_step).select(
        "doc_id", "source", "size", "source_size", "target", "epochs", "chosen",
        (F.col("size") * (F.col("epochs") + F.col("chosen").cast("int"))).alias("taken"))
