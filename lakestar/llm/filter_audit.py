"""What each quality filter removes in every order in which the filters could run.

A document's failures are five bits, so a part of the corpus is at most 32 mask cells however
many documents it has.  A recursive query then extends prefixes of filter orders letter by
letter, carries the bits applied so far, and joins the cells to tell what that step does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.frames import cut, text_or_empty

STEPS = 5
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 50, 65, 5
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
WHITE = " \t\n\v\f\r"

#: Each level of the recursion is one step of the filter orders that begin alike.  ``cells`` has
#: one row for each part, whose array of cells is never longer than 32.
WALK = """
WITH RECURSIVE steps AS (
  SELECT part, cells, '' AS prefix, 0 AS step, 0 AS applied, 0 AS bit FROM {cells}
  UNION ALL
  SELECT part, cells, concat(prefix, substr('ABCDE', next, 1)), step + 1, applied | bit, shiftleft(1, next - 1)
  FROM (SELECT *, explode(filter(sequence(1, 5), i -> NOT contains(prefix, substr('ABCDE', i, 1)))) AS next FROM steps)
),
effects AS (
  SELECT part, prefix, step, bit,
         filter(cells, c -> c.mask & applied = 0 AND c.mask & bit = 0) AS passed,
         filter(cells, c -> c.mask & applied = 0 AND c.mask & bit <> 0) AS failed,
         filter(cells, c -> c.mask & applied <> 0 AND c.mask & bit <> 0) AS late,
         filter(cells, c -> c.mask = bit) AS alone
  FROM steps WHERE step > 0
)
SELECT part, prefix, step, bit,
       aggregate(passed, 0L, (n, c) -> n + c.docs) AS kept,
       aggregate(failed, 0L, (n, c) -> n + c.docs) AS removed,
       aggregate(late, 0L, (n, c) -> n + c.docs) AS redundant,
       aggregate(alone, 0L, (n, c) -> n + c.docs) AS unique_fails,
       aggregate(failed, 0L, (n, c) -> n + c.good) AS good_lost,
       aggregate(failed, 0L, (n, c) -> n + c.toxic) AS toxic_lost
FROM effects
"""


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails: too short, too repetitive, too many capitals, marks."""
    # A-Z shrink to nothing, so the loss in length counts them.
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    # A text without words counts as one empty word here, which fails the same filters.
    words = F.split(F.btrim(text, F.lit(WHITE)), f"[{WHITE}]+")
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    failures = (n_words < MIN_WORDS, 100 * distinct < MIN_DISTINCT * n_words,
                100 * capitals > MAX_CAPITALS * F.length(text), text.rlike("[#$%&*|]"))
    bits = F.lit(0)
    for k, failed in enumerate(failures):
        bits = bits + F.when(failed, 1 << k).otherwise(0)
    return bits


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, docs, good, toxic): documents of each part by the filters that they fail."""
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    text = text_or_empty()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("content"), text_failures(text).alias("mask"))
    # Copies of one document first, then copies in one part: a group of copies shrinks to one
    # row for each part before the smallest doc_id of the whole group is looked for.
    rows = (rows.join(known, "doc_id", "left").groupBy("doc_id", "part", "content", "mask")
            .agg(F.count("*").alias("docs"), *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("good", "toxic"))))
    # Rows without a doc_id count as the last ones.
    rows = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    counts = ("docs", "good", "toxic")
    copies = rows.groupBy("content", "part", "mask").agg(
        *(F.sum(name).alias(name) for name in counts), F.min(F.struct("doc_id", *counts)).alias("first"))
    lowest = F.min("first.doc_id").over(Window.partitionBy("content"))
    copies = copies.withColumn("leads", F.col("first.doc_id") == lowest)
    # Only the first document of equal texts passes filter E.
    stays = [F.when(F.col("leads"), F.col("first")[name]).otherwise(0) for name in counts]
    split = F.array(
        F.struct("mask", *(s.alias(name) for name, s in zip(counts, stays, strict=True))),
        F.struct((F.col("mask") + 16).alias("mask"), *((F.col(name) - s).alias(name)
                                                      for name, s in zip(counts, stays, strict=True))))
    return (copies.select("part", F.explode(split).alias("cell")).select("part", "cell.*").where("docs > 0")
            .groupBy("part", "mask").agg(*(F.sum(name).alias(name) for name in counts)))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step of every order of the filters A to E does to each part of ``docs``.

    A document (doc_id, text, source) fails A with under 50 words, B if fewer than 65% of its
    words are distinct, C if over 5% of its characters are A-Z, D with any of ``#$%&*|`` and E
    if its text is also that of a smaller doc_id.  ``labels`` (doc_id, quality, toxic) may cover
    some documents; of repeated labels the higher one counts.

    One row for each part (source), filter_order and step has the documents kept after it,
    removed by it, redundant (failing it, but removed before), unique_fails (failing nothing
    else), good_lost and toxic_lost among those removed, and shapley: what its filter removes
    over all 120 orders.  Null texts are empty, null sources the part ''; rows without a doc_id
    come after all others, and rows that repeat a doc_id are no copies of each other.  Other
    columns are ignored.  No documents give no rows.
    """
    spark = docs.sparkSession
    cells = cut(mask_cells(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells")))
    # 326 prefixes for each part soon pass the million rows that a recursion may make unless told otherwise.
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        steps = cut(spark.sql(WALK, cells=cells))
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    whole = steps.where(F.col("step") == STEPS).select("part", F.col("prefix").alias("filter_order"))
    orders = whole.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(STEPS)))).withColumn(
        "prefix", F.expr("left(filter_order, step)"))
    return (orders.join(steps, ["part", "prefix", "step"])
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit")))
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", "shapley"))
