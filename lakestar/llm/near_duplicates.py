"""Near-duplicate documents by one-permutation MinHash.

Every document's set of word shingles is hashed once.  The hash space is cut into bins, the
smallest hash of each bin is kept, and empty bins borrow from bins that a fixed hash sequence
names (optimal densification).  Documents that agree on all bins of a band meet in a bucket
and are tied to the bucket's smallest document only, so a bucket of n documents gives n - 1
candidate edges.  The candidate edges split the corpus into clusters that hold every likely
link; inside a cluster, sets that share one of their rarest shingles are compared in full.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.components import connected_components
from lakestar.llm.frames import cut, map_batches
from lakestar.llm.words import mix, shingle_sets

BANDS, ROWS = 40, 8
BINS = BANDS * ROWS
#: Shingles that one block of a large cluster holds on average.
BLOCK_SHINGLES = 300_000
#: Documents that it holds at most, on average.
BLOCK_DOCUMENTS = 20_000
#: Sets in a block are first compared by their counts of hashes with equal leading bits.
COUNT_BITS = 7

_PROBES = np.stack([mix(np.arange(BINS, dtype=np.uint64) + np.uint64(1 + BINS * k)) % np.uint64(BINS)
                    for k in range(2048)]).astype(np.int64)


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a sorted, non-empty set of shingle hashes."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
    minima, filled = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    minima[bins[first]], filled[bins[first]] = shingles[first], True
    empty, done = np.flatnonzero(~filled), 0
    lent = minima.copy()
    while len(empty) and done < len(_PROBES):
        upto = min(len(_PROBES), max(16, 4 * done))
        hit = filled[_PROBES[done:upto, empty]]
        found = hit.any(0)
        source = _PROBES[done + hit.argmax(0), empty]
        lent[empty[found]] = minima[source[found]]
        empty, done = empty[~found], upto
    lent[empty] = shingles[0]
    return lent


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    weights = mix(np.arange(1, BINS + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((mix(signature) * weights).reshape(BANDS, ROWS).sum(1, dtype=np.uint64))


def _sketch(batch: pa.RecordBatch, words: int) -> pa.RecordBatch:
    sizes, digests, bands = [], [], []
    for own in shingle_sets(batch.column("text"), words):
        sizes.append(len(own))
        digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
        bands.append(band_keys(bin_minima(own)).view(np.int64) if len(own) else None)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
         pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "content", "bands"])


def _sets(batch: pa.RecordBatch, words: int) -> pa.RecordBatch:
    sets = [own.tobytes() for own in shingle_sets(batch.column("text"), words)]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("cluster"), batch.column("blocks"),
         pa.array(sets, pa.binary())], ["doc_id", "cluster", "blocks", "shingles"])


class _Sets:
    """Shingle sets from small to large, each ordered from its rarest shingle on.

    Sets that are similar enough share one of their first, rarest shingles.  Of a pair, the
    larger set has to look up a few more of its own than the smaller one has to list.
    """

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        # Sets differ in as many shingles at least as their counts by hash differ.
        self.counts = np.stack([np.bincount(s >> np.uint64(64 - COUNT_BITS), minlength=1 << COUNT_BITS).astype(np.int32)
                                for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, shingle, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rarity = np.empty(len(n), np.int64)
        rarity[np.argsort(n, kind="stable")] = np.arange(len(n))
        order = np.lexsort((rarity[shingle], owner))
        shingle, place = rarity[shingle[order]], np.arange(len(owner)) - (np.cumsum(self.sizes) - self.sizes)[owner]
        listed = place <= self.sizes[owner] + (-2 * percent * self.sizes[owner]) // (100 + percent)
        asked = np.flatnonzero(place <= self.sizes[owner] + (-percent * self.sizes[owner]) // 100)
        # Lists of sets by shingle, one after the other; lists go from small to large sets.
        keys = shingle[listed] * len(sets) + owner[listed]
        order = np.argsort(keys)
        keys, self.listed, self.places = keys[order], owner[listed][order], place[listed][order]
        # What each set has to look up: smaller sets, but not too small ones, with that shingle.
        least = np.searchsorted(self.sizes, -(-percent * self.sizes // 100))
        base, asking = shingle[asked] * len(sets), owner[asked]
        begin, end = np.searchsorted(keys, base + least[asking]), np.searchsorted(keys, base + asking)
        some = begin < end
        self.lookups = zip(asking[some].tolist(), place[asked][some].tolist(), begin[some].tolist(), end[some].tolist(),
                           strict=True)

    def possible(self, i: int, place: int, begin: int, end: int) -> np.ndarray:
        """Listed sets that can be similar to set i if this shingle is the rarest they share."""
        found = self.listed[begin:end]
        sizes = self.sizes[found]
        most = np.minimum(sizes - self.places[begin:end], self.sizes[i] - place)
        return found[(100 + self.percent) * most >= self.percent * (sizes + self.sizes[i])]

    def near(self, i: int, found: np.ndarray) -> np.ndarray:
        """Those of some sets whose counts allow them to be similar to set i."""
        both = self.sizes[found] + self.sizes[i]
        apart = np.abs(self.counts[found] - self.counts[i]).sum(1)
        return found[(100 + self.percent) * (both - apart) >= 2 * self.percent * both]

    def similar(self, i: int, j: int) -> bool:
        small, large = self.sets[j], self.sets[i]
        at = np.searchsorted(large, small)
        at[at == len(large)] = 0
        shared = int((large[at] == small).sum())
        return 100 * shared >= self.percent * (len(small) + len(large) - shared)


def _confirmed(tile: pa.Table, percent: int) -> pa.Table:
    """Links within one tile as a forest: (a, b) ties b's group to a; groups stay apart unless
    two of their sets are similar enough.  A pair whose groups are one already is skipped."""
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in tile.column("shingles")]
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, halves = tile.column("doc_id").to_numpy()[order], tile.column("half").to_numpy()[order]
    crossing = halves.min() != halves.max()
    index = _Sets([sets[i] for i in order], percent)
    group, compared = np.arange(len(ids)), np.full(len(ids), -1)
    links = []
    for i, place, begin, end in index.lookups:
        # The nearest in size first, then more and more: mostly one of the first ties the groups.
        width = 16
        while end > begin:
            start = max(begin, end - width)
            if (group[index.listed[start:end]] != group[i]).any():
                near = index.possible(i, place, start, end)
                near = near[(group[near] != group[i]) & (compared[near] != i)]
                if crossing:
                    near = near[halves[near] != halves[i]]
                compared[near] = i
                for j in index.near(i, near)[::-1].tolist():
                    if group[i] != group[j] and index.similar(i, j):
                        links.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
            end, width = start, 4 * width
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``words``-word shingles share at least ``percent``
    of their union; a component is what links connect, named by its smallest doc_id, and that
    document is kept.  Shorter texts are one shingle.  Null, empty and blank texts have no
    shingles and link with nothing.  Rows that repeat a doc_id are judged alike.  Other
    columns of ``docs`` are ignored.  An empty table gives an empty result.

    Equal shingle sets are folded into one before any comparison, so a group of copies costs
    one row per document.  Clusters of many different texts are compared in blocks.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = cut(map_batches(docs, partial(_sketch, words=words),
                               "doc_id long, n_shingles long, content binary, bands array<long>"))
    filled = sketches.where("n_shingles > 0")
    alike = filled.groupBy("content").agg(F.min("doc_id").alias("first"),
                                          F.first("bands").alias("bands"))
    banded = alike.select(F.col("first"), F.posexplode("bands").alias("band", "key"))
    buckets = (banded.groupBy("band", "key").agg(F.min("first").alias("centre"), F.max("first").alias("last"))
               .where("centre < last").drop("last"))
    edges = (banded.join(buckets, ["band", "key"]).where("first <> centre")
             .select(F.col("first").alias("a"), F.col("centre").alias("b")))
    clusters = cut(connected_components(edges)
                   .join(filled.select(F.col("doc_id").alias("node"), "n_shingles").distinct(), "node"))
    load = clusters.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    members = clusters.join(load, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks")
    sets = map_batches(docs.join(members, "doc_id"),
                       partial(_sets, words=words),
                       "doc_id long, cluster long, blocks int, shingles binary")
    # Block i meets every block j: a tile (low, high) holds the members of both.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    tiles = (sets.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     (F.col("own") > F.col("other")).alias("half"), "doc_id", "shingles"))

    def confirm(tile: pa.Table) -> pa.Table:
        return _confirmed(tile, percent)

    links = tiles.groupBy("cluster", "low", "high").applyInArrow(confirm, "a long, b long")
    found = connected_components(links)
    alike = (alike.select("content", "first")
             .join(found.withColumnRenamed("node", "first"), "first", "left")
             .select("content", F.coalesce("component", "first").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "content").join(alike, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
