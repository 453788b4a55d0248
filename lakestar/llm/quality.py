"""Quality classification by importance resampling.

Two generative models over hashed word n-grams are fitted: one of documents labelled as good,
one of all documents.  A document's importance weight is the ratio of its probabilities under
the two, and documents are sampled by that weight with the Gumbel top-k trick.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.frames import cut
from lakestar.llm.words import LETTERS_DIGITS, NOT_SPACE, shingle_hashes, slices, text_buffer, word_hashes

#: n-grams fall into two to this power buckets, whatever the size of the corpus.
BUCKET_BITS = 20
#: Counts are added up in pieces of so many buckets.
PIECE = 1 << 12
#: Labelled documents that the models' choice of buckets and the target model rest on, at most.
LABELLED_DOCUMENTS = 40_000
#: Standard deviations by which a bucket's share of documents must differ between good and
#: rejected ones to matter.
DEVIATIONS = 5.0
#: What is counted per bucket: n-grams of all and of good documents, and labelled documents.
COUNTS = ("raw", "target", "good", "rejected")

_KINDS = NOT_SPACE.astype(np.int8) + LETTERS_DIGITS


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words, marks and pairs of both in runs of texts, and the text of each.

    Letters and digits make words; other characters up to the next space or word make marks.
    Whichever word it is, a pair that follows on an equal pair of equal words has one bucket.
    """
    shift = np.uint64(64 - BUCKET_BITS)
    for start, end in slices(texts):
        raw, offsets = text_buffer(texts.slice(start, end - start))
        if not len(raw):
            continue
        kind = _KINDS[raw]
        edge = np.ones(len(raw) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[offsets] = True
        starts = np.flatnonzero(edge[:-1] & (kind > 0))
        ends = np.flatnonzero(edge[1:] & (kind > 0)) + 1
        words, text = word_hashes(raw, starts, ends), np.searchsorted(offsets, starts, "right") - 1
        pairs, together = shingle_hashes(words, 2), text[1:] == text[:-1]
        equal = words[1:] == words[:-1]
        pairs[1:][equal[1:] & equal[:-1]] = 0
        yield (np.concatenate([words >> shift, pairs[together] >> shift]).astype(np.int64),
               np.concatenate([text, text[1:][together]]) + start)


def fit_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability per bucket, 0 where the labels show no difference.

    ``labels`` (doc_id, good) says which documents are good.  A fixed pseudo-random choice of
    at most ``LABELLED_DOCUMENTS`` is used.  The raw model covers all documents.  Buckets are
    chosen by documents, not by occurrences, so that a word often used in one text or in its
    copies isn't taken for a mark of quality.  Without rejected documents, the n-grams of good
    ones are compared with those of all.
    """
    rows = (labels.where("doc_id IS NOT NULL AND good IS NOT NULL")
            .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("good").alias("good"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS).collect())
    known = [np.array([row["doc_id"] for row in rows if row["good"] == side], np.int64) for side in (True, False)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << BUCKET_BITS
        counts, seen = np.zeros((len(COUNTS), size), np.int32), np.zeros(2, np.int64)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            sides = [np.isin(ids, own) for own in known]
            seen += [side.sum() for side in sides]
            for buckets, text in _ngrams(batch.column("text")):
                np.add.at(counts[0], buckets, 1)
                np.add.at(counts[1], buckets[sides[0][text]], 1)
                for k, side in enumerate(sides, 2):
                    own = side[text]
                    np.add.at(counts[k], np.unique(text[own] * size + buckets[own]) % size, 1)
        pieces = size // PIECE
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(pieces, dtype=np.int32)), pa.array([seen.tobytes()] * pieces)]
            + [pa.array([x.tobytes() for x in own.reshape(pieces, PIECE)]) for own in counts], ["piece", "seen", *COUNTS])

    def add(piece: pa.Table) -> pa.Table:
        sums = {"seen": sum(np.frombuffer(x.as_py(), np.int64) for x in piece.column("seen"))}
        for name in COUNTS:
            sums[name] = sum(np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in piece.column(name))
        return pa.table({"piece": piece.column("piece")[:1]} | {name: [x.tobytes()] for name, x in sums.items()})

    schema = ", ".join(["piece int", "seen binary", *(f"{name} binary" for name in COUNTS)])
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, schema)
    # The counts have a fixed size of 32 MB together.
    pieces = sorted(counted.groupBy("piece").applyInArrow(add, schema).collect())
    n_good, n_rejected = np.frombuffer(pieces[0]["seen"], np.int64).tolist() if pieces else (0, 0)
    if not n_good:
        return np.zeros(1 << BUCKET_BITS, np.float32)
    raw, target, good, rejected = (np.concatenate([np.frombuffer(p[name], np.int64) for p in pieces]) for name in COUNTS)
    share = target.sum() / max(raw.sum(), 1)
    expected = raw * share
    if n_rejected:
        either = (good + rejected) / (n_good + n_rejected)
        differs = np.abs(good / n_good - rejected / n_rejected)
        chance = np.sqrt(either * (1 - either) * (1 / n_good + 1 / n_rejected))
    else:
        differs, chance = np.abs(target - expected), np.sqrt(expected * (1 - share))
    telling = differs > DEVIATIONS * np.maximum(chance, 1e-9)
    return np.where(telling, np.log((target + 0.5) / (expected + 0.5)), 0).astype(np.float32)


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(doc_id, log_weight): the sum of a document's log ratios."""
    packed = ratios.tobytes()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.frombuffer(packed, np.float32)
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for buckets, text in _ngrams(batch.column("text")):
                sums += np.bincount(text, own[buckets], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sums)], ["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, log_weight double")


def top_by_key(rows: DataFrame, k: int) -> DataFrame:
    """Add ``kept`` to rows (doc_id, key): true for the k largest keys.

    Keys are counted in steps; only the step that holds the k-th key is sorted.
    """
    rows = rows.withColumn("step", F.floor(F.greatest(F.least("key", F.lit(1e3)), F.lit(-1e3)) * 256).cast("int"))
    upto = F.sum("n").over(Window.orderBy(F.desc("step")))
    last = (rows.groupBy("step").agg(F.count("*").alias("n")).withColumn("upto", upto)
            .where(F.col("upto") >= k).orderBy(F.desc("step")).first())
    if last is None or k <= 0:
        return rows.drop("step").withColumn("kept", F.lit(k > 0))
    rank = F.row_number().over(Window.orderBy(F.desc("key"), "doc_id"))
    parted = rows.where(F.col("step") == last["step"]).withColumn("kept", rank <= k - (last["upto"] - last["n"]))
    return (rows.where(F.col("step") != last["step"]).withColumn("kept", F.col("step") > last["step"])
            .unionByName(parted).drop("step"))


def resample(docs: DataFrame, labels: DataFrame, least: float = -1.0, sharpness: float = 10.0,
             seed: int = 0) -> DataFrame:
    """(doc_id, log_weight, key, kept) for every row of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality, toxic) name good documents, of quality 1 and not toxic, and
    rejected ones, of quality 0 or toxic; rows that say neither are left out.  As many
    documents are kept as have a log weight above ``least``.  Which ones is sampled without
    replacement by weight to the power of ``sharpness``: the keys are the scaled log weights
    plus Gumbel noise, fixed by seed and doc_id, and the largest stay.

    Null and empty texts have weight 1, and so has every text where no good document
    is known.  Rows that repeat a doc_id are judged one by one.  Other columns are ignored; no
    rows give no rows.
    """
    known = labels.selectExpr(
        "doc_id", "CASE WHEN quality = 0 OR toxic = 1 THEN false WHEN quality = 1 THEN true END AS good")
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(2**53)
    scored = cut(log_weights(docs, fit_ratios(docs, known))
                 .withColumn("key", F.col("log_weight") * sharpness - F.log(-F.log(even))))
    return top_by_key(scored, scored.where(F.col("log_weight") > least).count())
