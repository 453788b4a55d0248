"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and international phone
numbers.  What they miss, such as a phone number repeated without its prefix, is found by
labelling every group of digits.  A group's label depends on its shape and surroundings, on
the label of the group before it, and on that of the last group with the same or nearly the
same digits, however far away.  Loopy belief propagation brings all of a document's labels into line.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.frames import cut

KINDS = ("email", "ip", "card", "phone")
#: Labels of digit groups; e-mail addresses have an @ and are left to their pattern.
LABELS = ("none", "ip", "card", "phone")
#: Label of a group that the patterns miss although they find its digits elsewhere in the text.
UNSURE = -1
#: Groups that the field is fitted on, at most, and the probability that a new span needs.
FITTED_GROUPS, SURE = 30_000, 0.95
FEATURES, SWEEPS = 1 << 12, 8
#: Log odds that what the patterns find is right, and that groups with seven digits in common are alike.
FOUND, ALIKE = 10.0, 6.0

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every match of the three number patterns lies in one such run, which starts where it may.
_RUN = re.compile(r"[+0-9][\x20().0-9-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_GROUP = re.compile(r"[0-9]+(?:[.-][0-9]+)*")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1, start):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all that the patterns find, by start and then by kind."""
    found = [("email", a, b) for a, b in _emails(text)]
    for run in _RUN.finditer(text):
        a, b = run.span()
        if b - a < 7:
            continue
        own = run.group()
        if own.count(".") > 2:
            found += [("ip", *m.span()) for m in _IP.finditer(text, a, b)
                      if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
        for m in _CARD.finditer(text, a, b):
            if 12 <= len(digits := _digits(m.group())) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if own[0] == "+" and (m := _PHONE.match(text, a, b)) and 9 <= len(_digits(m.group())) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def digit_groups(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, int, int, list[int]]]:
    """(start, end, key, label, features) of each group of digits.

    Groups with the same last seven digits, or shorter ones with the same digits, have equal keys:
    a phone number keeps these with and without its prefix.  A group that the patterns miss, but
    whose key they find elsewhere in the text, has the label UNSURE.
    """
    out, at = [], 0
    spans = [s for s in spans if s[0] != "email"]
    for m in _GROUP.finditer(text):
        start, end = m.span()
        own = m.group()
        digits = _digits(own)
        if len(digits) < 3:
            continue
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        label = LABELS.index(spans[at][0]) if at < len(spans) and spans[at][1] < end else 0
        shape = re.sub(r"[0-9]+", lambda g: str(min(len(g.group()), 20)), own[:80])
        before = text[max(0, start - 2):start]
        features = [f"shape {shape}", f"luhn {len(digits) if len(digits) < 20 and luhn(digits) else 0}",
                    f"before {before[-1:]}" if before[-1:].isalpha() else "before",
                    f"after {text[end:end + 1].isalpha()}"]
        out.append((start, end, zlib.crc32(digits[-7:].encode()) + (min(len(digits), 7) << 32), label,
                    [zlib.crc32(f.encode()) % FEATURES for f in features]))
    known = {key for _, _, key, label, _ in out if label}
    return [(start, end, key, UNSURE if not label and key in known else label, features)
            for start, end, key, label, features in out]


@dataclass
class Field:
    """Weights of a fitted field: of features, of neighbouring groups and of equal groups."""

    own: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def probabilities(self, features: np.ndarray, doc: np.ndarray, keys: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Marginal label probabilities of groups, given in order of document and start.

        ``found`` are the labels by pattern, below 1 where there is none.
        """
        scores = self.own[features].sum(1)
        known = np.flatnonzero(found > 0)
        scores[known, found[known]] += FOUND
        near = np.flatnonzero(doc[1:] == doc[:-1])
        order = np.lexsort((np.arange(len(doc)), keys, doc))
        same = np.flatnonzero((doc[order][1:] == doc[order][:-1]) & (keys[order][1:] == keys[order][:-1]))
        a, b = np.concatenate([near, order[same]]), np.concatenate([near + 1, order[same + 1]])
        # Few digits agree by chance.
        long = (keys[order[same]] >> 32 == 7)[:, None, None] * ALIKE * np.eye(len(LABELS))
        links = np.concatenate([np.repeat(self.chain[None], len(near), 0), self.skip + long])
        # Every link carries a message each way.
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        links = np.concatenate([links, links.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        messages, belief = np.zeros((len(source), len(LABELS))), scores
        for _ in range(SWEEPS):
            sent = (belief[source] - messages[back])[:, :, None] + links
            top = sent.max(1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(1)) + top[:, 0]
            messages = (messages + new - new.max(1, keepdims=True)) / 2
            belief = scores.copy()
            np.add.at(belief, target, messages)
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)


def fit_field(groups: list[tuple[list[int], int]], together: np.ndarray, steps: int = 150) -> Field:
    """Fit a field to labelled groups (features, label), and to the counts of label pairs of
    neighbouring groups (``together[0]``) and of groups with equal digits (``together[1]``)."""
    own = np.zeros((FEATURES, len(LABELS)))
    if groups:
        features = np.array([g[0] for g in groups])
        truth = np.eye(len(LABELS))[[g[1] for g in groups]]
        momentum = np.zeros_like(own)
        for _ in range(steps):
            scores = own[features].sum(1)
            guess = np.exp(scores - scores.max(1, keepdims=True))
            error = truth - guess / guess.sum(1, keepdims=True)
            slope = np.zeros_like(own)
            for k in range(features.shape[1]):
                np.add.at(slope, features[:, k], error)
            momentum = 0.9 * momentum + slope / (10 + np.bincount(features.ravel(), minlength=FEATURES))[:, None]
            own += 0.2 * (momentum - 1e-3 * own)

    def affinity(counts: np.ndarray) -> np.ndarray:
        counts = counts + counts.T + 1.0
        share = counts.sum(1) / counts.sum()
        return np.clip(np.log(counts / counts.sum() / np.outer(share, share)), -3, 3)

    return Field(own, affinity(together[0]) / 2, affinity(together[1]))


_GROUPS = "array<struct<start:int,end:int,key:long,label:int,features:array<int>>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added) for every row of ``docs`` (doc_id, text).

    Both are arrays of (kind, start, end) in code points, by start and then by kind: what the
    patterns find, and the spans that the field adds outside of those.  Null, empty and
    digitless texts can have e-mail addresses at most.  Rows that repeat a doc_id are judged
    one by one.  Other columns are ignored; no rows give no rows.

    The field is fitted on a fixed pseudo-random choice of at most ``FITTED_GROUPS`` groups of
    digits, labelled by the patterns; all documents are searched.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    group = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("key", pa.int64()), ("label", pa.int32()),
                                ("features", pa.list_(pa.int32()))]))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, groups = [], []
            for text in batch.column("text").to_pylist():
                own = pattern_spans(text or "")
                spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in own])
                groups.append([dict(zip(("start", "end", "key", "label", "features"), g, strict=True))
                               for g in digit_groups(text or "", own)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, span), pa.array(groups, group)],
                                             ["doc_id", "base", "groups"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    matched = cut(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        match, f"doc_id long, base {spans}, groups {_GROUPS}"))

    # Repeats that the patterns miss are what the field is for, so they are no examples of other numbers.
    single = matched.select("doc_id", F.explode("groups").alias("g")).where(F.col("g.label") != UNSURE).select(
        "g.features", "g.label", F.xxhash64("doc_id", "g.start").alias("turn"))
    sample = [(r["features"], r["label"]) for r in single.orderBy("turn").limit(FITTED_GROUPS).collect()]
    field = fit_field(sample, _label_pairs(matched))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("groups").to_pylist()
            added: list[list[dict]] = [[] for _ in rows]
            flat = [(i, g) for i, own in enumerate(rows) for g in own or ()]
            if flat:
                chances = field.probabilities(
                    np.array([g["features"] for _, g in flat]), np.array([i for i, _ in flat]),
                    np.array([g["key"] for _, g in flat]), np.array([g["label"] for _, g in flat]))
                best = chances.argmax(1)
                for k in np.flatnonzero((best > 0) & (chances.max(1) >= SURE)).tolist():
                    i, g = flat[k]
                    if g["label"] in (0, UNSURE):
                        added[i].append({"kind": LABELS[best[k]], "start": g["start"], "end": g["end"]})
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("base"), pa.array(added, span)],
                                             ["doc_id", "base", "added"])

    return matched.mapInArrow(label, f"doc_id long, base {spans}, added {spans}")


def _label_pairs(matched: DataFrame) -> np.ndarray:
    """Counts of label pairs over all documents: of neighbouring groups, and of groups with equal keys."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(LABELS), len(LABELS)), np.int64)
        for batch in batches:
            for groups in batch.column("groups").to_pylist():
                last: dict[int, int] = {}
                before = None
                for g in groups or ():
                    if g["label"] == UNSURE:
                        continue
                    if before is not None:
                        counts[0, before, g["label"]] += 1
                    if g["key"] in last:
                        counts[1, last[g["key"]], g["label"]] += 1
                    last[g["key"]] = before = g["label"]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(counts.size)), pa.array(counts.ravel())], ["cell", "n"])

    total = np.zeros((2, len(LABELS), len(LABELS)))
    for cell, n in matched.select("groups").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        total.flat[cell] = n
    return total
