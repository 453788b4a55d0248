"""Passages that repeat across documents, by a sparse suffix array.

Of every ``least`` words in a row, only the suffix at their minimiser is kept: the place where the
run of ``SEED`` words with the smallest hash begins.  Equal passages choose equal minimisers.  The
suffixes are sorted by their first words and then by all the words around them, and each is
compared with its neighbours:

* neighbours with equal surroundings share a passage as it stands;
* where suffixes begin alike but differ further out, the first of each kind is extended to the
  left and right into every passage of ``least`` words that it is the minimiser of.  These are
  sorted and compared with their neighbours in turn, so a match is found whatever stands between.

A word counts as shared exactly if some ``least`` words in a row around it stand in another document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakestar.llm.frames import cut, partitions
from lakestar.llm.words import NOT_SPACE, mix, shingle_hashes, slices, text_buffer, word_hashes, word_spans

SEED = 16
LEAST_WORDS = 50

SUFFIX = "first long, around long, doc_id long, begin int, end int"
ORDER = ["first", "around", "doc_id", "begin"]
SPANS = "array<struct<start:int,end:int>>"


def _lowest(x: np.ndarray, size: int) -> np.ndarray:
    """Place of the first smallest of every ``size`` consecutive values, by doubling."""
    def better(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(x[b] < x[a], b, a)

    done, at = 1, np.arange(len(x))
    while done * 2 <= size:
        at, done = better(at[:-done], at[done:]), done * 2
    rest = size - done
    return better(at[:len(at) - rest], at[rest:]) if rest else at


def _passages(seeds: np.ndarray, least: int) -> np.ndarray:
    """A hash of every ``least`` words in a row, from those of the runs of ``SEED`` words in them."""
    n = max(0, len(seeds) + SEED - least)
    out = np.zeros(n, np.uint64)
    for at in [*range(0, least - SEED, SEED), least - SEED]:
        out = mix(out + seeds[at:at + n])
    return out


def _suffixes(texts: pa.Array, least: int) -> tuple[np.ndarray, ...]:
    """Index of the text, seed, hash of the surroundings, and their first word and end, for each suffix."""
    raw, offsets = text_buffer(texts)
    starts, ends, bounds = word_spans(raw, offsets, NOT_SPACE)
    seeds = shingle_hashes(word_hashes(raw, starts, ends), SEED)
    passages = _passages(seeds, least)
    if not len(passages):
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(len(passages))
    text = np.searchsorted(bounds, at, "right") - 1
    whole = at + least <= bounds[text + 1]
    at, text, owner = at[whole], text[whole], _lowest(seeds, least - SEED + 1)[whole]
    # Passages in a row with the same minimiser are the surroundings of one suffix.
    new = np.ones(len(at), bool)
    new[1:] = owner[1:] != owner[:-1]
    begins = np.flatnonzero(new)
    first, last = at[begins], at[np.append(begins[1:], len(at))[:len(begins)] - 1]
    around = mix(passages[first] + mix(passages[last] + (last - first).astype(np.uint64)))
    own = text[begins]
    return own, seeds[owner[begins]], around, first - bounds[own], last + least - bounds[own]


def _rows(*columns: np.ndarray) -> pa.RecordBatch:
    hashes = [pa.array(c.astype(np.uint64, copy=False).view(np.int64)) for c in columns[:2]]
    return pa.RecordBatch.from_arrays([*hashes, pa.array(columns[2], pa.int64()), *(
        pa.array(c.astype(np.int32)) for c in columns[3:])], ["first", "around", "doc_id", "begin", "end"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sorted suffix with the nearest ones that begin alike in other surroundings or documents.

    ``same`` says that the surroundings are equal, ``lead`` that no suffix before has the same.
    Rows with a ``turn`` are the suffixes at the partition's edges instead, for a comparison
    with those of the partitions beside it.
    """
    part, held, turn, begun = TaskContext.get().partitionId(), None, 0, False

    def rows(turns: np.ndarray, columns: list[np.ndarray], other: np.ndarray, same: np.ndarray,
             lead: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (np.full(len(turns), part, np.int32), turns, *columns, other, same, lead)],
            ["part", "turn", "first", "around", "doc_id", "begin", "end", "other", "same", "lead"])

    def edge(turns: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
        no = np.zeros(len(turns), bool)
        return rows(turns, columns, columns[2], no, no)

    for batch in batches:
        columns = [batch.column(k).to_numpy() for k in ("first", "around", "doc_id", "begin", "end")]
        if not batch.num_rows:
            continue
        known = 0
        if held is not None:
            known = len(held[0])
            columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        first, around, doc = columns[:3]
        # A document may hold the same passage many times: such a run meets the ends of the runs beside it.
        begins = np.flatnonzero(np.concatenate([[True], (around[1:] != around[:-1]) | (doc[1:] != doc[:-1])]))
        ends = np.append(begins[1:], len(first))
        before, after = np.repeat(begins - 1, ends - begins), np.repeat(ends, ends - begins)
        lead = (before < 0) | (around[before] != around)
        back = known + np.flatnonzero(before[known:] >= 0)
        ahead = np.flatnonzero((after >= known) & (after < len(first)))
        own, other = np.concatenate([back, ahead]), np.concatenate([before[back], after[ahead]])
        alike = first[own] == first[other]
        own, other = own[alike], other[alike]
        yield rows(np.full(len(own), -1), [c[own] for c in columns], doc[other], around[own] == around[other], lead[own])
        if not begun and len(begins) > 1:
            begun = True
            yield edge(np.arange(begins[1] + 1), [c[:begins[1] + 1] for c in columns])
        # The last run may go on, and has yet to meet the next one.
        start = max(0, int(begins[-1]) - 1)
        held, turn = [c[start:] for c in columns], turn + start
    if held is not None:
        yield edge(turn + np.arange(len(held[0])), held)


def _compare(suffixes: DataFrame) -> DataFrame:
    """Sort suffixes over all partitions and compare each with its neighbours."""
    schema = f"part int, turn long, {SUFFIX}, other long, same boolean, lead boolean"
    found = cut(cut(suffixes).repartitionByRange(partitions(suffixes), *ORDER).sortWithinPartitions(*ORDER)
                .mapInArrow(_neighbours, schema))
    # A few rows for each partition: its first suffixes follow the last ones of the partition before.
    edges = (found.where("turn >= 0").repartition(1).sortWithinPartitions("part", "turn")
             .select("first", "around", "doc_id", "begin", "end").mapInArrow(_neighbours, schema))
    return found.union(edges).where("turn < 0").drop("part", "turn")


def _merged(begin: np.ndarray, end: np.ndarray) -> list[dict[str, int]]:
    """The spans with those that overlap made one."""
    if not len(begin):
        return []
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.concatenate([[True], begin[1:] >= end[:-1]]))
    return [{"start": a, "end": b} for a, b in zip(
        begin[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist(), strict=True)]


def _lists(column: pa.ListArray, *fields: str) -> Iterator[list[np.ndarray]]:
    """For each row, the fields of its list of structs as arrays."""
    offsets, values = column.offsets.to_numpy(), column.values
    arrays = [values.field(name).to_numpy(zero_copy_only=False) for name in fields]
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield [x[a:b] for x in arrays]


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("doc_id", pa.int64()), ("passages", spans), ("repeats", spans), ("other_ids", pa.list_(pa.int64()))])
    for batch in batches:
        rows = []
        for doc, (begin, end, other) in zip(batch.column("doc_id").to_pylist(), _lists(
                batch.column("spans"), "begin", "end", "other"), strict=True):
            again = other < doc
            rows.append({"doc_id": doc, "passages": _merged(begin, end), "repeats": _merged(begin[again], end[again]),
                         "other_ids": np.unique(other).tolist()})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _one_row_per_id(docs: DataFrame) -> DataFrame:
    """Of rows that repeat a doc_id, the one with the greatest text; rows without a doc_id all stay."""
    again = cut(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    if again.isEmpty():
        return docs
    chosen = docs.join(again, "doc_id", "left_semi").groupBy("doc_id").agg(
        F.max_by(F.struct(*(docs[c] for c in docs.columns)), F.coalesce("text", F.lit(""))).alias("row"))
    return docs.join(again, "doc_id", "left_anti").select(*docs.columns).union(chosen.select("row.*"))


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, passages, repeats, other_ids) for documents that share ``least`` or more words in a row.

    ``passages`` are (start, end) in the document's words, runs of anything but ASCII white
    space with A-Z as a-z; those that overlap are one.  ``repeats`` are the parts that a document
    with a smaller doc_id holds too: without them, each passage stays in one document only.
    ``other_ids`` are some of the documents that hold the passages, not all.  Null, empty and
    shorter texts have no passages, and repeats within one document do not count.  Of rows that
    repeat a doc_id, the one with the greatest text counts.  Rows without a doc_id and other
    columns are ignored; no rows give no rows.
    """
    if least < SEED:
        raise ValueError(f"a passage has at least {SEED} words")
    docs = _one_row_per_id(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for start, end in slices(batch.column("text")):
                text, *columns = _suffixes(batch.column("text").slice(start, end - start), least)
                yield _rows(*columns[:2], ids[start + text], *columns[2:])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = _lists(batch.column("places"), "begin", "end", "other")
            for k, (doc, (begin, end, other)) in enumerate(zip(batch.column("doc_id").to_pylist(), places, strict=True)):
                raw, offsets = text_buffer(batch.column("text").slice(k, 1))
                starts, ends, _ = word_spans(raw, offsets, NOT_SPACE)
                passages = _passages(shingle_hashes(word_hashes(raw, starts, ends), SEED), least)
                count = end - begin - least + 1
                at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                # Another document with the same surroundings takes part, too.
                holder = np.repeat(other, count)
                others = holder != doc
                own = np.unique(at)
                hashes = passages[np.concatenate([own, at[others]])]
                first = np.concatenate([own, np.full(others.sum(), -1)])
                yield _rows(hashes, hashes, np.concatenate([np.full(len(own), doc), holder[others]]), first, first + least)

    found = _compare(docs.mapInArrow(suffixes, SUFFIX))
    mixed = found.where("NOT same").select("first").distinct()
    leads = found.where("lead")
    extended = (leads.where("NOT same").withColumn("other", F.col("doc_id"))
                .unionByName(leads.where("same").join(mixed, "first", "left_semi"))
                .groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end", "other")).alias("places")))
    further = _compare(docs.join(extended, "doc_id").select("doc_id", "text", "places").mapInArrow(extend, SUFFIX))
    return (found.unionByName(further.where("begin >= 0")).where("same")
            .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end", "other")).alias("spans"))
            .mapInArrow(_summary, f"doc_id long, passages {SPANS}, repeats {SPANS}, other_ids array<long>"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    out = []
    for text, begin, end in zip(texts, starts, ends, strict=True):
        if text is not None and begin is not None and len(begin):
            raw, offsets = text_buffer(pa.array([text]))
            # A passage goes with the white space after it.
            at = np.append(word_spans(raw, offsets, NOT_SPACE)[0], len(raw))
            edges = [0, *np.stack([at[begin], at[end]], 1).ravel().tolist(), len(raw)]
            text = b"".join(raw[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
        out.append(text)
    return pd.Series(out, dtype=object)


def without_repeats(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The documents without passages that a document with a smaller doc_id holds too.

    All columns stay.  Rows that repeat a doc_id become the one with the greatest text; rows
    without a doc_id stay as they are.
    """
    docs = _one_row_per_id(docs)
    found = repeated_passages(docs, least).select(F.col("doc_id").alias("_id"), F.col("repeats").alias("_repeats"))
    text = _without("text", F.col("_repeats.start"), F.col("_repeats.end"))
    return docs.join(found, F.col("doc_id").cast("long") == F.col("_id"), "left").select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
