"""The corpus operators applied to whole tables, as ``f(spark, root)``.

``root`` holds documents, pages, labels and benchmark as Parquet tables.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.contamination import contaminated_words
from lakestar.llm.exact_duplicates import exact_duplicates
from lakestar.llm.filter_audit import audit_filters
from lakestar.llm.frames import read_table
from lakestar.llm.hosts import judge_urls, url_path
from lakestar.llm.line_rules import clean_lines
from lakestar.llm.mixing import mix_sources
from lakestar.llm.near_duplicates import near_duplicates
from lakestar.llm.page_text import extract_text
from lakestar.llm.personal_data import find_personal_data
from lakestar.llm.quality import resample
from lakestar.llm.repeated_passages import repeated_passages
from lakestar.llm.token_alignment import align_tokens
from lakestar.llm.token_files import ids_crc32, read_token_files, write_token_files
from lakestar.session import new_run_folder

#: Rules of the URL filter: host, start of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def tokenizer_file() -> str:
    """The tokenizer's JSON file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_file() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one to keep."""
    return near_duplicates(read_table(spark, root, "documents"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of equal texts and the document that stays."""
    return exact_duplicates(read_table(spark, root, "documents"))


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Position, number and checksum of each document's token ids, read back from token files."""
    folder = new_run_folder(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), folder, tokenizer_file())
    return token_digests(spark, folder)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of the documents in a folder of token files."""
    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("ids")
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), pa.array([len(x.as_buffer()) // 4 for x in ids], pa.int64()),
             ids_crc32(ids)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, folder, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def main_page_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return extract_text(read_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by listed rules or else by its host's reputation.

    A page shows the document that the number in its path names; it counts as bad if that
    document is labelled as toxic or of low quality.
    """
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.greatest(F.col("toxic"), 1 - F.col("quality"))).alias("bad"))
    document = F.regexp_extract(url_path(F.col("url")), r"/(\d+)(?:\.\w+|/)?$", 1).try_cast("long")
    pages = read_table(spark, root, "pages").select("page_id", "url", document.alias("doc_id"))
    return judge_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it holds."""
    found = contaminated_words(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items")


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Each document's importance weight, and whether it is in the sample of good text."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def passages_in_several_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages that other documents have too: the spans and those documents."""
    return repeated_passages(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts and digest of pattern matches, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    order = F.expr("array('email', 'ip', 'card', 'phone')")

    def joined(spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(order, s["kind"]).alias("turn"), s["end"].alias("end"),
            s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = {f"n_{kind}": count(kind) for kind in ("email", "ip", "card", "phone")}
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", "added")).alias("spans"), joined(F.col("added")).alias("added"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how usual their pairs are."""
    return align_tokens(read_table(spark, root, "documents"), tokenizer_file(), piece_model_file())


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What each quality filter removes from each source, for every order of the filters."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each document's words, marks and repeats, and whether it stays after line cleaning."""
    return clean_lines(read_table(spark, root, "documents")).drop("cleaned")
