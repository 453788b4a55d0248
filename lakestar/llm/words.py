"""Hashes of words and shingles, computed over whole Arrow batches with numpy.

Texts are read as UTF-8 bytes.  Every byte of a character beyond ASCII is 0x80 or
more, so a class of word characters that is stated over ASCII plus "all others" is
a table of 256 flags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

# Bytes of text handled at once: keeps the working arrays inside the CPU caches.
SLICE_BYTES = 1 << 19


def byte_flags(characters: bytes, others: bool = True) -> np.ndarray:
    """Flags per byte value: the given ASCII characters, and all bytes from 0x80 if ``others``."""
    flags = np.zeros(256, bool)
    flags[np.frombuffer(characters, np.uint8)] = True
    flags[128:] = others
    return flags


#: Words are runs of anything but ASCII white space.
NOT_SPACE = byte_flags(bytes(b for b in range(128) if b != 0x20 and not 9 <= b <= 13))
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
LETTERS_DIGITS = byte_flags(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")

_FOLDED = np.arange(256)
_FOLDED[65:91] += 32
_FOLDED_CODES = _BYTE_CODES[_FOLDED]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up, self.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, and the offset of each text in them (n + 1)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a string array into runs of whole texts of about ``limit`` bytes: (start, end)."""
    _, offsets = text_buffer(texts)
    start, n = 0, len(texts)
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


def word_spans(raw: np.ndarray, offsets: np.ndarray,
               flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (n + 1)."""
    inside = flags[raw]
    before = np.empty(len(raw), bool)
    before[1:] = inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(len(raw), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold_case``, A-Z count as a-z."""
    up, down = _POWERS.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; run i starts at word i."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += words[k:n + k]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int, flags: np.ndarray = NOT_SPACE) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle, none without words."""
    for start, end in slices(texts):
        raw, offsets = text_buffer(texts.slice(start, end - start))
        starts, ends, first = word_spans(raw, offsets, flags)
        words = word_hashes(raw, starts, ends)
        shingles = shingle_hashes(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= size:
                own = np.sort(shingles[a:b - size + 1])
                keep = np.empty(len(own), bool)
                keep[0] = True
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            elif b > a:
                yield shingle_hashes(words[a:b], b - a)
            else:
                yield np.zeros(0, np.uint64)
