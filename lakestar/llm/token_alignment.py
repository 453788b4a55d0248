"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Byte offsets where tokens of both sides end cut a text into groups, and the tokens of a group
are linked.  How many documents hold a pair of linked ids is counted outside of memory:
records (pair, document) are dealt to radix partitions by the first id's low bits and kept as
sorted, compressed runs; a k-way merge of the runs counts the pairs; and the counts return to
the runs, where they are summed for each document.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.frames import cut
from lakestar.llm.word_tokenizer import PieceTokenizer, WordTokenizer
from lakestar.llm.words import slices, text_buffer
from lakestar.session import new_run_folder

RADIX = 16
#: Records of a block of documents, and bytes of packed runs that one task merges at once.
BLOCK_RECORDS, PIECE_BYTES = 1 << 20, 16 << 20
#: Keys that a merge takes from one run at a time.
STEP = 1 << 16

STATS = ("n_a", "n_b", "n_groups", "n_links")


def byte_level(token: str) -> bytes:
    """The bytes behind a byte-level token: printable characters stand for themselves, and the
    other 68 bytes for U+0100 onwards."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    codes = {256 + i: b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return bytes(codes.get(ord(c), ord(c) & 255) for c in token)


class _Side:
    """A tokenizer with the bytes of each of its tokens."""

    def __init__(self, tokenizer: WordTokenizer, tokens: list[bytes]) -> None:
        self.tokenizer, self.size = tokenizer, len(tokens)
        self.tokens = np.array([*tokens, None], object)[:-1]
        self.lengths = np.array([len(t) for t in tokens], np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        return self.tokenizer.encode(texts)

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return b"".join(self.tokens[ids]) == text


class Aligner:
    """Aligns the tokens of a byte-level BPE (side A) and a sentencepiece model (side B)."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        a, b = WordTokenizer(byte_path, plain=True), PieceTokenizer(piece_path)
        names = a.tokenizer.get_vocab(with_added_tokens=True)
        spelled = [b""] * a.size
        for token, i in names.items():
            spelled[i] = byte_level(token)
        pieces = [b.model.id_to_piece(i) for i in range(b.size)]
        self.a = _Side(a, spelled)
        self.b = _Side(b, [bytes([int(piece[3:5], 16)]) if b.model.is_byte(i) else piece.replace("▁", " ").encode()
                           for i, piece in enumerate(pieces)])
        # Every id in decimal, with what can follow it.
        self.decimals = np.array([f"{i}{mark}".encode() for i in range(max(a.size, b.size)) for mark in ",|;"], object)

    def _tokens(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        spaced = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts.fill_null(""), pa.scalar("", texts.type))
        raw, offsets = text_buffer(spaced)
        data, none = raw.tobytes(), np.zeros(0, np.int32)
        out = [], []
        for a, b, start, end in zip(self.a.encode(spaced), self.b.encode(spaced), offsets[:-1].tolist(),
                                    offsets[1:].tolist(), strict=True):
            text = data[start:end]
            same = end > start + 1 and self.a.spells(a, text) and self.b.spells(b, text)
            out[0].append(a if same else none)
            out[1].append(b if same else none)
        return out

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[str], tuple[np.ndarray, ...]]:
        """Counts and the digest of the groups of each text, and (pair, text, times) of all links."""
        own_a, own_b = self._tokens(texts)
        first_a, first_b = (np.cumsum([0, *map(len, own)]) for own in (own_a, own_b))
        a, b = np.concatenate(own_a).astype(np.int64), np.concatenate(own_b).astype(np.int64)
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        both = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
        both[0, ends_a], both[1, ends_b] = True, True
        last_a, last_b = both[1, ends_a], both[0, ends_b]
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        text = np.searchsorted(first_a, np.flatnonzero(last_a), "right") - 1
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        links = np.concatenate([[0], np.cumsum(size_a * size_b)])
        stats = {"n_a": np.diff(first_a), "n_b": np.diff(first_b), "n_groups": np.diff(bounds),
                 "n_links": np.diff(links[bounds])}

        # Tokens in the order of the digest: for each group its A tokens, then its B tokens.
        codes = np.empty(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = 3 * a + last_a
        codes[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = 3 * b + 2 * last_b
        cuts = (first_a + first_b).tolist()
        digests = [hashlib.sha256(b"".join(self.decimals[codes[i:j]])[:-1]).hexdigest() if j > i else ""
                   for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        return stats, digests, self._links(a, group_a, b, group_b, text)

    def _links(self, a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray,
               text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct (pair, text) of the links, sorted, and how often each occurs."""
        # Ids that a group repeats are folded first, so that only distinct ones are paired.
        keys_a, times_a = np.unique(group_a * self.a.size + a, return_counts=True)
        keys_b, times_b = np.unique(group_b * self.b.size + b, return_counts=True)
        group, start = keys_a // self.a.size, np.searchsorted(keys_b, np.arange(len(text) + 1) * self.b.size)
        n = np.diff(start)[group]
        left = np.repeat(np.arange(len(keys_a)), n)
        right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n - start[group], n)
        pairs = (keys_a[left] % self.a.size) * self.b.size + keys_b[right] % self.b.size
        texts = int(text[-1]) + 1 if len(text) else 1
        keys, times = summed(pairs * texts + text[group[left]], times_a[left] * times_b[right])
        return keys // texts, keys % texts, times


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values[order], first)


def pack(first: np.ndarray, second: np.ndarray, kind: str) -> bytes:
    """Two columns of equal length, compressed."""
    return zstandard.ZstdCompressor(level=1).compress(np.stack([first, second]).astype(kind).tobytes())


def unpack(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), kind).reshape(2, -1)


def merge_runs(runs: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs (keys, counts): distinct keys in order, with their counts over all runs.

    A heap holds the last key of each run's next stretch.  Up to the smallest of them, all runs
    are complete, so their keys can be summed and given out.
    """
    at = [0] * len(runs)

    def stretch(i: int) -> tuple[int, int]:
        keys = runs[i][0]
        return int(keys[min(at[i] + STEP, len(keys)) - 1]), i

    heap = [stretch(i) for i, (keys, _) in enumerate(runs) if len(keys)]
    heapq.heapify(heap)
    while heap:
        bound, parts = heap[0][0], []
        for _, i in heap:
            keys, counts = runs[i]
            end = at[i] + int(np.searchsorted(keys[at[i]:at[i] + STEP], bound, "right"))
            parts.append((keys[at[i]:end], counts[at[i]:end]))
            at[i] = end
        while heap and heap[0][0] == bound:
            _, i = heapq.heappop(heap)
            if at[i] < len(runs[i][0]):
                heapq.heappush(heap, stretch(i))
        keys, counts = zip(*parts, strict=True)
        yield summed(np.concatenate(keys), np.concatenate(counts))


class _Block:
    """Documents whose records are sorted and packed together."""

    def __init__(self) -> None:
        self.ids, self.digests, self.links = [], [], []
        self.stats = {name: [] for name in STATS}
        self.n = 0

    def add(self, ids: pa.Array, stats: dict[str, np.ndarray], digests: list[str], links: tuple[np.ndarray, ...]) -> None:
        pairs, texts, times = links
        self.links.append((pairs, texts + len(self.ids), times))
        self.ids += ids.to_pylist()
        self.digests += digests
        self.n += len(pairs)
        for name in STATS:
            self.stats[name] += stats[name].tolist()

    def row(self, number: int, size_b: int) -> pa.RecordBatch:
        pairs, texts, times = map(np.concatenate, zip(*self.links, strict=True))
        radix = pairs // size_b % RADIX
        order = np.lexsort((texts, pairs, radix))
        pairs, texts, times = pairs[order], texts[order], times[order]
        cuts = np.searchsorted(radix[order], np.arange(RADIX + 1)).tolist()
        counted, listed = [], []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            keys, docs = np.unique(pairs[a:b], return_counts=True)
            counted.append(pack(np.diff(keys, prepend=0), docs, "<i8"))
            listed.append(pack(texts[a:b], times[a:b], "<i4"))
        lists = {"doc_ids": self.ids, **self.stats, "digests": self.digests, "pair_runs": counted, "doc_runs": listed}
        types = {"digests": pa.string(), "pair_runs": pa.binary(), "doc_runs": pa.binary()}
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([sum(map(len, listed))]),
             *(pa.array([values], pa.list_(types.get(name, pa.int64()))) for name, values in lists.items())],
            ["block", "packed", *lists])


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _aligner(byte_path: str, piece_path: str) -> Aligner:
    if (byte_path, piece_path) not in _ALIGNERS:
        _ALIGNERS[byte_path, piece_path] = Aligner(byte_path, piece_path)
    return _ALIGNERS[byte_path, piece_path]


def _keys(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, docs = unpack(run, "<i8")
    return np.cumsum(steps), docs


def _count(runs: pa.Table) -> pa.Table:
    """The pairs of one partition's runs, and in how many documents each occurs."""
    merged = list(merge_runs([_keys(run.as_py()) for run in runs.column("pairs")]))
    keys, docs = (np.concatenate([part[k] for part in merged] or [np.zeros(0, np.int64)]) for k in (0, 1))
    return pa.table({"radix": np.full(len(keys), runs.column("radix")[0].as_py(), np.int32),
                     "piece": np.full(len(keys), runs.column("piece")[0].as_py(), np.int64), "pair": keys, "docs": docs})


def _give_back(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """For each document of each run: the links whose count is the highest, and the sum of counts."""
    order = np.argsort(counts.column("pair").to_numpy())
    known, total, best = (counts.column(name).to_numpy()[order] for name in ("pair", "total", "best"))
    blocks, sums = [], []
    for block, pairs, docs in zip(*(runs.column(name).to_pylist() for name in ("block", "pairs", "docs")), strict=True):
        keys, n = _keys(pairs)
        place = np.repeat(np.searchsorted(known, keys), n)
        texts, times = unpack(docs, "<i4").astype(np.int64)
        own = np.zeros((2, int(texts.max(initial=-1)) + 1), np.int64)
        np.add.at(own[0], texts, times * best[place])
        np.add.at(own[1], texts, times * total[place])
        blocks.append(block)
        sums.append(pack(*own, "<i8"))
    return pa.table({"block": pa.array(blocks, pa.int64()), "sums": pa.array(sums, pa.binary())})


def _finish(blocks: pa.Table, sums: pa.Table) -> pa.Table:
    """The documents of one block with the sums of all partitions."""
    (row,) = blocks.to_pylist()
    total = np.zeros((2, len(row["doc_ids"])), np.int64)
    for packed in sums.column("sums"):
        own = unpack(packed.as_py(), "<i8")
        total[:, :own.shape[1]] += own
    return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), **{name: row[name] for name in STATS},
                     "n_best": total[0], "count_sum": total[1], "groups_sha256": row["digests"]})


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How the tokens of two tokenizers match in every text of ``docs`` (doc_id, text).

    Side A is the byte-level BPE of the tokenizers JSON file at ``byte_path``, side B the
    sentencepiece model at ``piece_path``; every executor can read both.  A space goes before
    each text.  The result has doc_id, n_a, n_b and n_groups; n_links, the pairs of an A and a B
    token in one group; n_best, those of them whose ids occur together in as many documents as
    any pair with that A id; count_sum, the sum of these document counts over all links; and
    groups_sha256, a digest of the ids by group, such as ``1,2|7;3|8,9``.

    Null and empty texts, and texts that either side does not spell out exactly, have no tokens:
    zeros and an empty digest.  Rows that repeat a doc_id count as documents of their own.
    Other columns are ignored; no rows give no rows.
    """
    spark, size_b = docs.sparkSession, _aligner(byte_path, piece_path).b.size

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = _aligner(byte_path, piece_path), _Block()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for a, b in slices(texts):
                block.add(ids.slice(a, b - a), *aligner.align(texts.slice(a, b - a)))
                if block.n >= BLOCK_RECORDS:
                    yield block.row(number, size_b)
                    block, number = _Block(), number + 1
        if block.ids:
            yield block.row(number, size_b)

    folder = new_run_folder(spark, "alignment")
    docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        blocks, "block long, packed long, doc_ids array<long>, "
                f"{', '.join(f'{name} array<long>' for name in STATS)}, digests array<string>, "
                "pair_runs array<binary>, doc_runs array<binary>").write.parquet(folder)
    written = spark.read.parquet(folder)
    # A piece holds the runs of some of the blocks, so that no task merges more than it can hold.
    packed = written.agg(F.sum("packed")).first()[0] or 0
    pieces = math.ceil(packed / (RADIX * PIECE_BYTES)) or 1
    piece = F.pmod(F.xxhash64("block"), F.lit(pieces)).alias("piece")
    runs = written.select(piece, F.posexplode("pair_runs").alias("radix", "pairs"))
    counts = cut(runs.groupBy("radix", "piece").applyInArrow(_count, "radix int, piece long, pair long, docs long"))
    side = Window.partitionBy(F.expr(f"pair div {size_b}"))
    totals = counts.groupBy("pair").agg(F.sum("docs").alias("total")).withColumn(
        "best", (F.col("total") == F.max("total").over(side)).cast("long"))
    asked = counts.select("radix", "piece", "pair").join(totals, "pair")
    listed = written.select("block", piece, F.posexplode(F.arrays_zip("pair_runs", "doc_runs")).alias("radix", "run")).select(
        "block", "piece", "radix", F.col("run.pair_runs").alias("pairs"), F.col("run.doc_runs").alias("docs"))
    sums = listed.groupBy("radix", "piece").cogroup(asked.groupBy("radix", "piece")).applyInArrow(
        _give_back, "block long, sums binary")
    return written.select("block", "doc_ids", *STATS, "digests").groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        _finish, f"doc_id long, {', '.join(f'{name} long' for name in STATS)}, n_best long, count_sum long, groups_sha256 string")
