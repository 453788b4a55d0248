"""Benchmark passages in documents, by a prefix-filtered join of shingles.

An item's windows of consecutive words must occur whole, so a document that has a window has
its rarest shingle too.  Only that one shingle of each window, the necessary prefix of its
shingles ordered by rarity, is joined with the documents; the words around it are carried
along, and the window is then compared word by word at the one position it can have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.frames import cut
from lakestar.llm.words import LETTERS_DIGITS, shingle_hashes, slices, text_buffer, word_hashes, word_spans

#: Shingles have so many words, or all words of a shorter window.
SHINGLE = 3
#: Documents are searched through flags of this fixed number, however large the benchmark is.
SLOTS_BITS = 22
#: So many places of a text are compared with their surroundings at a time.
PLACES = 1 << 16


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOTS_BITS)).astype(np.int64)


def _flags(slots: DataFrame) -> np.ndarray:
    """Flags of the slots in a frame's only column, 64 to a number; of fixed size."""
    packed = np.zeros(1 << SLOTS_BITS - 6, np.int64)
    for at, bits in slots.toDF("slot").groupBy(F.expr("shiftright(slot, 6)")).agg(
            F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))")).collect():
        packed[at] = bits
    return packed


def _unpacked(flags: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {size: np.unpackbits(packed.astype("<i8").view(np.uint8), bitorder="little").astype(bool)
            for size, packed in flags.items()}


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of runs of texts, and where each text's words begin (n + 1)."""
    for start, end in slices(texts):
        raw, offsets = text_buffer(texts.slice(start, end - start))
        starts, ends, first = word_spans(raw, offsets, LETTERS_DIGITS)
        yield word_hashes(raw, starts, ends), first


def _found(words: np.ndarray, first: np.ndarray, flags: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Flagged shingles of ``size`` words that lie within one text: hash and first word."""
    hashes = shingle_hashes(words, size)
    at = np.flatnonzero(flags[_slots(hashes)])
    text = np.searchsorted(first, at, "right")
    at = at[at + size <= first[text]]
    return hashes[at], at


def _runs(words: np.ndarray, first: np.ndarray, hashes: np.ndarray, at: np.ndarray, size: int,
          window: int) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """(text, shingle, first place, last place, words around) of shingles found at ``at``.

    Places with the same words around them and at most ``size`` words apart make one run: what
    occurs at one occurs at all, and as no window is shorter, without gaps.  A text that repeats
    itself therefore gives few rows, however long it is.
    """
    around = np.arange(1 - window, window)
    factors = np.random.default_rng(0).integers(1 << 63, size=len(around), dtype=np.uint64) | np.uint64(1)
    for k in range(0, len(at), PLACES):
        own, shingles = at[k:k + PLACES], hashes[k:k + PLACES]
        text = np.searchsorted(first, own, "right") - 1
        places = own[:, None] + around
        inside = (places >= first[text][:, None]) & (places < first[text + 1][:, None])
        context = np.where(inside, words[np.clip(places, 0, len(words) - 1)], np.uint64(0))
        # Equal surroundings have equal sums, which brings their places next to each other.
        order = np.lexsort((own, (context * factors).sum(axis=1), text))
        own, shingles, text, context = own[order], shingles[order], text[order], context[order]
        gap = np.diff(own)
        new = (np.diff(text) != 0) | (gap < 0) | (gap > size) | (context[1:] != context[:-1]).any(axis=1)
        begin = np.flatnonzero(np.concatenate([[True], new]))
        last = np.append(begin[1:], len(own)) - 1
        own = own - first[text]
        yield from zip(text[begin].tolist(), shingles[begin].view(np.int64).tolist(), own[begin].tolist(),
                       own[last].tolist(), context[begin].view(np.int64).tolist(), strict=True)


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """(item_id, words, size, offset, shingle): every shingle of every distinct window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, done = batch.column("item_id").to_pylist(), [], 0
            for words, first in _words(batch.column("text")):
                for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    length = min(window, b - a)
                    for i in range(a, b - length + 1) if length else ():
                        own = words[i:i + length]
                        size = min(SHINGLE, length)
                        rows += [{"item_id": ids[done + k], "words": own.view(np.int64).tolist(), "size": size,
                                  "offset": j, "shingle": int(h)}
                                 for j, h in enumerate(shingle_hashes(own, size).view(np.int64))]
                done += len(first) - 1
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("item_id", pa.string()), ("words", pa.list_(pa.int64())), ("size", pa.int32()),
                ("offset", pa.int32()), ("shingle", pa.int64())]))

    return (items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id IS NOT NULL")
            .mapInArrow(run, "item_id string, words array<long>, size int, offset int, shingle long").distinct())


def contaminated_words(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) for every row of ``docs`` (doc_id, text).

    Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
    A window is ``window`` consecutive words of an item (item_id, text), or a shorter item as
    a whole.  ``n_hit`` counts the document's words inside any occurrence of a window, and
    ``items`` are the item_ids with one, sorted as strings.  Null, empty and wordless texts
    have no words and hold no window, on either side; items without an id are left out.  Items
    that repeat count once.  Rows that repeat a doc_id are judged together.  Other columns are
    ignored; without documents there are no rows, without items nothing is hit.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = cut(item_windows(items, window))
    sizes = sorted(row[0] for row in windows.select("size").distinct().collect())
    slot = F.shiftrightunsigned("shingle", 64 - SLOTS_BITS)
    listed = {size: _flags(windows.where(F.col("size") == size).select(slot)) for size in sizes}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = _unpacked(listed)
        totals = {size: np.zeros(1 << SLOTS_BITS, np.int64) for size in flags}
        for batch in batches:
            for words, first in _words(batch.column("text")):
                for size, own in flags.items():
                    slots, n = np.unique(_slots(_found(words, first, own, size)[0]), return_counts=True)
                    totals[size][slots] += n
        for size, n in totals.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), size, np.int32)), pa.array(used),
                                              pa.array(n[used])], ["size", "slot", "n"])

    rarity = docs.select("text").mapInArrow(count, "size int, slot long, n long").groupBy("size", "slot").agg(
        F.sum("n").alias("n"))
    # A window whose shingle occurs nowhere can't occur either.
    rarest = cut(windows.withColumn("slot", slot).join(rarity, ["size", "slot"], "left")
                 .groupBy("item_id", "words")
                 .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset", "size")).alias("key"))
                 .where("key.n > 0").select("item_id", "words", "key.shingle", "key.offset", "key.size"))
    wanted = {size: _flags(rarest.where(F.col("size") == size).select(slot)) for size in sizes}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = _unpacked(wanted)
        for batch in batches:
            n_words, found = [], []
            for words, first in _words(batch.column("text")):
                n_words.append(np.diff(first))
                own: list[list[dict]] = [[] for _ in first[1:]]
                for size, flagged in flags.items():
                    for text, *place in _runs(words, first, *_found(words, first, flagged, size), size, window):
                        own[text].append(dict(zip(("size", "shingle", "at", "upto", "context"), (size, *place),
                                                  strict=True)))
                found += own
            place = pa.struct([("size", pa.int32()), ("shingle", pa.int64()), ("at", pa.int32()),
                               ("upto", pa.int32()), ("context", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0, np.int64), *n_words])),
                 pa.array(found, pa.list_(place))], ["doc_id", "n_words", "places"])

    searched = cut(docs.mapInArrow(search, "doc_id long, n_words long, places "
                                   "array<struct<size:int,shingle:long,at:int,upto:int,context:array<long>>>"))
    places = searched.select("doc_id", F.explode("places").alias("place")).select("doc_id", "place.*")
    hits = (places.join(rarest, ["size", "shingle"])
            .where(F.expr(f"slice(context, {window} - offset, size(words)) = words"))
            .select("doc_id", "item_id", (F.col("at") - F.col("offset")).alias("start"),
                    (F.col("upto") - F.col("offset") + F.size("words")).alias("end")))
    covered = F.expr("""aggregate(array_sort(spans), named_struct('upto', 0, 'n', 0L), (a, s) -> named_struct(
        'upto', greatest(a.upto, s.end), 'n', a.n + greatest(0, s.end - greatest(a.upto, s.start))), a -> a.n)""")
    by_doc = (hits.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"),
                                         F.array_sort(F.collect_set("item_id")).alias("items"))
              .select("doc_id", covered.alias("n_hit"), "items"))
    return (searched.select("doc_id", "n_words").join(by_doc, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))
