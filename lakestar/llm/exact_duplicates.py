"""Exact duplicates by sorting the corpus on its content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.frames import cut, partitions

#: A text that fills more than one part in so many of all rows is sorted in several pieces.
PARTS = 1000
#: Leading characters that decide where a text is sorted to, before its hash does.
LEADING = 24


def exact_duplicates(docs: DataFrame, normalised: Column | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text).

    Texts are equal when their normalised bytes are; ``normalised`` is the text as it stands
    unless given.  Of equal texts the row with the largest doc_id stays.  Null counts as empty
    text, and all empty texts are equal.  Rows that repeat both doc_id and text count in
    ``group_size`` and are judged alike.  Other columns are ignored; no rows give no rows.

    Sampled splitters range-partition the texts by their leading characters and a hash, so the
    sample stays small however long texts are.  Sorting inside the partitions spills to disk
    and puts equal texts side by side, where whole texts are compared.  The few texts that
    hold over 1/``PARTS`` of all rows are spread over pieces, and the pieces' results (fewer
    than ``PARTS`` texts, so small enough to send everywhere) are merged by SHA-256.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text") if normalised is None else normalised, F.lit("")).alias("body"))
    rows = rows.select("*", F.substring("body", 1, LEADING).alias("leading"), F.xxhash64("body").alias("hash"))
    n_rows = rows.count()
    frequent = (rows.groupBy("hash").agg(F.count("*").alias("copies"))
                .where(F.col("copies") * PARTS > n_rows)
                .select("hash", F.ceil(F.col("copies") * PARTS / n_rows).alias("pieces")))
    rows = (rows.join(F.broadcast(frequent), "hash", "left")
            .withColumn("pieces", F.coalesce("pieces", F.lit(1)))
            .withColumn("piece", F.pmod(F.xxhash64("doc_id"), "pieces")))
    # The window's key begins with the range's columns, so it reuses their partitioning.
    equal = Window.partitionBy("leading", "hash", "piece", "body")
    judged = cut(rows.repartitionByRange(partitions(docs), "leading", "hash", "piece").select(
        "doc_id", "pieces", F.max("doc_id").over(equal).alias("keep_id"),
        F.count("*").over(equal).alias("group_size"), F.sha2("body", 256).alias("text_sha256")))
    merged = (judged.where("pieces > 1").groupBy("text_sha256")
              .agg(F.max("keep_id").alias("keep_all"), F.count("*").alias("size_all")))
    return (judged.join(F.broadcast(merged), "text_sha256", "left")
            .select("doc_id", F.coalesce("keep_all", "keep_id").alias("keep_id"),
                    F.coalesce("size_all", "group_size").alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))
