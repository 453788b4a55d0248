"""Canonical length-limited Huffman codes over numpy arrays of token ids."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has two to that power entries.
MAX_BITS = 20
#: A bit offset is kept for every so many tokens; decoding runs from all of them at once.
STRIDE = 256


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Optimal code length per id under ``limit`` bits (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    row, kinds = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        even = len(row) // 2 * 2
        joined = np.concatenate([leaves, row[0:even:2] + row[1:even:2]])
        ranks = np.argsort(joined, kind="stable")
        row = joined[ranks]
        kinds.append(ranks < len(leaves))
    take = 2 * len(leaves) - 2
    for leaf in reversed(kinds):
        n = int(leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """The canonical code that a table of code lengths stands for."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        own = lengths[ids].astype(np.int64)
        self.bits = int(own.max(initial=1))
        slots = np.int64(1) << (self.bits - own)
        firsts = np.cumsum(slots) - slots
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = (firsts >> (self.bits - own)).astype(np.uint64)
        self._ids, self._slots, self._table = ids, slots, None

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits of some ids, and the bit offset of every ``STRIDE``-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        lengths = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(lengths)
        at = ends - lengths
        word = at >> 5
        placed = self.codes[ids] << (64 - (at & 31) - lengths).astype(np.uint64)
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        # Bits never overlap, so sums put them together.
        high = np.add.reduceat(placed >> np.uint64(32), first)
        low = np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
        out = np.zeros(int(ends[-1] >> 5) + 2, np.uint64)
        out[word[first]] += high
        out[word[first] + 1] += low
        return out.astype(">u4").tobytes()[:int(ends[-1] + 7 >> 3)], at[::STRIDE]

    def decode(self, packed: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids that ``encode`` packed; each bit offset starts a run of its own."""
        if self._table is None:
            self._table = np.repeat(self._ids << 5 | self.lengths[self._ids], self._slots)
        raw = np.frombuffer(packed + bytes(12 - len(packed) % 4), ">u4").astype(np.uint64)
        pairs = raw[:-1] << np.uint64(32) | raw[1:]
        out = np.empty((STRIDE, len(offsets)), np.int32)
        at, last = offsets.astype(np.int64), len(pairs) - 1
        down, mask = 64 - self.bits, np.uint64((1 << self.bits) - 1)
        top = len(self._table) - 1
        for k in range(min(STRIDE, n)):
            window = pairs[np.minimum(at >> 5, last)] >> (down - (at & 31)).astype(np.uint64) & mask
            entry = self._table[np.minimum(window.astype(np.int64), top)]
            out[k] = entry >> 5
            at += entry & 31
        return out.T.reshape(-1)[:n]
