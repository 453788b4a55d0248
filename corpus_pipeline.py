"""Documents to token files: the stages that turn a raw corpus into a training mix.

Each stage is a function of (spark, docs, root): ``docs`` is what the stage before it kept,
``root`` the folder of the tables.  All but the last return the columns of ``docs``.

Decisions refer to documents by doc_id.  Rows without one are left out by the first stage, and
of rows that share one the second stage keeps a single row, chosen by its text.  Null texts are
empty ones.  A table without rows gives no rows in any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestar.llm.contamination import contaminated_words
from lakestar.llm.frames import read_table
from lakestar.llm.mixing import mix_sources
from lakestar.llm.near_duplicates import near_duplicates
from lakestar.llm.quality import resample
from lakestar.llm.queries import token_digests, tokenizer_file
from lakestar.llm.token_files import write_token_files
from lakestar.session import new_run_folder


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``chosen``."""
    ids = chosen.select(F.col("doc_id").alias("chosen_doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["chosen_doc_id"], "left_semi")


def good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return _only(docs, resample(docs, read_table(spark, root, "labels")).where("kept"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its shingles, and one row of each document."""
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), *docs.columns))
    single = _only(docs, near_duplicates(docs, percent=80).where("kept")).select("*", turn.alias("turn_of_doc_id"))
    return single.where("turn_of_doc_id = 1").drop("turn_of_doc_id")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return _only(docs, contaminated_words(docs, read_table(spark, root, "benchmark")).where("NOT contaminated"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the mix of sources does: not at all, once or twice."""
    times = mix_sources(docs).select(F.col("doc_id").alias("mixed_doc_id"),
                                     (F.col("epochs") + F.col("chosen").cast("int")).alias("times")).where("times > 0")
    joined = docs.join(times, docs["doc_id"] == times["mixed_doc_id"])
    return joined.withColumn("times", F.explode(F.sequence(F.lit(1), "times"))).select(
        *(docs[name] for name in docs.columns))


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the mix as token files, and list each document's ids as read back from them."""
    folder = new_run_folder(spark, "tokens")
    write_token_files(docs, folder, tokenizer_file())
    return token_digests(spark, folder)


STAGES = [
    ("quality classifier", good_text),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark_text),
    ("source mixing", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents, each stage's result written and read again."""
    docs = read_table(spark, root, "documents")
    folder = new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
