"""Token ids of a corpus in Huffman-coded files, and reading them back.

A folder of token files holds two tables.  ``code`` has the code length of every token id.
``blocks`` has one row for each block of whole documents, in ascending order of doc_id from
file to file:

    first      position of the block's first token in the whole sequence of ids
    doc_ids    the block's documents
    n_tokens   number of ids of each document
    offsets    bit offset of every 256th id of the block
    bits       the ids' codes, packed from the highest bit on

A block decodes without any other, and within it each bit offset is a place to start.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm.frames import cut, map_batches, partitions
from lakestar.llm.huffman import Code, code_lengths
from lakestar.llm.word_tokenizer import WordTokenizer

BLOCK_TOKENS = 1 << 18

_TOKENIZERS: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordTokenizer(path)
    return _TOKENIZERS[path]


def _ids(packed: pa.Array, kind: str) -> list[np.ndarray]:
    unzip = zstandard.ZstdDecompressor()
    return [np.frombuffer(unzip.decompress(x.as_py()), kind) for x in packed]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (doc_id, text) into the token files of a new folder.

    ``end_id`` follows each document's ids.  Null and empty texts have that id alone.  Rows
    that repeat a doc_id are written one after the other.  Other columns are ignored; an empty
    table gives an empty folder of blocks.  ``tokenizer_path`` is a tokenizers JSON file with
    byte-level BPE that every executor can read.
    """
    wide = _tokenizer(tokenizer_path).size > 1 << 16
    kind = "<u4" if wide else "<u2"

    def tokenise(batch: pa.RecordBatch) -> pa.RecordBatch:
        zip_ = zstandard.ZstdCompressor(level=1, write_checksum=False)
        ids = [np.append(x, end_id).astype(kind) for x in _tokenizer(tokenizer_path).encode(batch.column("text"))]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
             pa.array([zip_.compress(x.tobytes()) for x in ids], pa.binary())], ["doc_id", "n_tokens", "ids"])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(partitions(docs), "doc_id").sortWithinPartitions("doc_id"))
    tokens = cut(map_batches(ordered, tokenise, "doc_id long, n_tokens long, ids binary"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for x in _ids(batch.column("ids"), kind):
                own = np.bincount(x, minlength=len(counts))
                own[:len(counts)] += counts
                counts = own
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["id", "n"])

    # At most one row for each id of the vocabulary, and one for each partition.
    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    sizes = dict(tokens.groupBy(F.spark_partition_id().alias("part")).agg(F.sum("n_tokens")).collect())
    totals = np.zeros(max((r["id"] for r in counts), default=0) + 1, np.int64)
    for row in counts:
        totals[row["id"]] = row["n"]
    lengths = code_lengths(totals)
    firsts, position = {}, 0
    for part in sorted(sizes):
        firsts[part], position = position, position + sizes[part]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, first = Code(lengths), firsts.get(TaskContext.get().partitionId(), 0)
        docs_, held, n = [], [], 0

        def block() -> pa.RecordBatch:
            bits, offsets = code.encode(np.concatenate(held))
            return pa.RecordBatch.from_arrays(
                [pa.array([first]), pa.array([docs_], pa.list_(pa.int64())),
                 pa.array([[len(x) for x in held]], pa.list_(pa.int32())),
                 pa.array([offsets], pa.list_(pa.int32())), pa.array([bits], pa.binary())],
                ["first", "doc_ids", "n_tokens", "offsets", "bits"])

        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), _ids(batch.column("ids"), kind), strict=True):
                if held and n + len(ids) > BLOCK_TOKENS:
                    yield block()
                    docs_, held, first, n = [], [], first + n, 0
                docs_.append(doc)
                held.append(ids)
                n += len(ids)
        if held:
            yield block()

    spark = docs.sparkSession
    tokens.mapInArrow(blocks, "first long, doc_ids array<long>, n_tokens array<int>, offsets array<int>, bits binary") \
        .write.parquet(f"{folder}/blocks")
    table = pa.table({"id": pa.array(np.flatnonzero(lengths), pa.int64()),
                      "length": pa.array(lengths[lengths > 0], pa.int32())})
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{folder}/code")


def read_token_files(spark: SparkSession, folder: str, summary: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
                     schema: str = "doc_id long, start long, ids binary") -> DataFrame:
    """(doc_id, start, ids) for every document of a folder of token files.

    ``ids`` are little-endian unsigned 32-bit integers in one binary value; ``start`` is the
    number of ids of all documents before it.  A ``summary`` turns batches of such rows into
    rows of ``schema`` right where they are decoded, so the ids need not leave the worker.
    """
    table = spark.read.parquet(f"{folder}/code").toArrow()
    used = table.column("id").to_numpy()
    lengths = np.zeros(int(used.max(initial=0)) + 1, np.uint8)
    lengths[used] = table.column("length").to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(sizes)
                ids = code.decode(row["bits"], np.array(row["offsets"]), int(ends[-1])).astype("<u4")
                rows = pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - sizes),
                     pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "ids"])
                yield summary(rows) if summary else rows

    return spark.read.parquet(f"{folder}/blocks").mapInArrow(decode, schema)


def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each binary value."""
    return pa.array([zlib.crc32(x.as_buffer()) for x in ids], pa.int64())
