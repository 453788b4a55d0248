"""Quality rules that clean a text line by line before they judge it.

A line fails if it is mostly marks, if it reads like a menu, or if it is boilerplate.  What is
left is the cleaned text; a document that loses too much of its text this way is rejected.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakestar.llm.frames import map_batches
from lakestar.llm.words import NOT_SPACE, byte_flags, mix, shingle_hashes, slices, text_buffer, word_hashes, word_spans

#: Fewer words than this, or more percent of them in repeated windows of WINDOW words, reject a text.
MIN_WORDS, MAX_REPEATED, WINDOW = 50, 50, 3
#: Lines of fewer words need an end mark; longer ones may lack it.
SENTENCE_WORDS = 10
#: Percent of a text's characters that failing lines may hold.
MAX_LOST = 30
#: What site furniture says, in lower case.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "licensed under",
    "log in", "lorem ipsum", "privacy policy", "read more", "share this", "sign up", "subscribe to", "terms of use",
)
#: A line with such a phrase fails if it has no more words than this.
BOILERPLATE_WORDS = 30

_LINE = byte_flags(bytes(b for b in range(128) if b != 10))
_SYMBOL = byte_flags(b"#*$%&|<>", others=False)
_MARK = byte_flags(b"#*$%&|<>{}[]\\^_=~", others=False)
_STRESS = byte_flags(b"!?", others=False)
_END = byte_flags(b".!?:;\"')", others=False)
_WIDE_ENDS = np.array([int.from_bytes(c.encode().rjust(3, b"\0")) for c in "…。！？”“’»"])
_SEPARATORS = np.array([int.from_bytes(c.encode().rjust(3, b"\0")) for c in "|/>-·•»›"])
_PHRASES = re.compile("|".join(BOILERPLATE).encode())


def _sums(flags: np.ndarray) -> np.ndarray:
    """Number of set flags before each position, and in all."""
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def _last_character(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The last UTF-8 character before each end as one number, zero above three bytes."""
    back = [raw[np.maximum(ends - k, 0)].astype(np.int64) for k in (1, 2, 3)]
    two, three = back[0] | back[1] << 8, back[0] | back[1] << 8 | back[2] << 16
    return np.where(back[0] < 128, back[0], np.where(back[1] >= 0xC0, two, np.where(back[2] >= 0xE0, three, 0)))


def _copies(hashes: np.ndarray, texts: np.ndarray, first: bool) -> np.ndarray:
    """Flags of items that equal another item of their text; the first of equal ones only if ``first``."""
    keys = mix(hashes + mix(texts.astype(np.uint64)))
    order = np.argsort(keys, kind=None if first else "stable")
    keys = keys[order]
    same = np.flatnonzero(keys[1:] == keys[:-1])
    out = np.zeros(len(keys), bool)
    out[order[same + 1]] = True
    if first:
        out[order[same]] = True
    return out


def _judge(texts: pa.Array) -> dict[str, list | np.ndarray]:
    raw, offsets = text_buffer(texts)
    starts, ends, first = word_spans(raw, offsets, NOT_SPACE)
    line_starts, line_ends, first_line = word_spans(raw, offsets, _LINE)
    own_text = np.repeat(np.arange(len(texts)), np.diff(first_line))
    word_at = np.searchsorted(starts, np.append(line_starts, len(raw)))
    n_words = np.searchsorted(starts, line_ends) - word_at[:-1]

    # Characters start at every byte that does not continue one.
    chars = _sums(NOT_SPACE[raw] & ((raw & 0xC0) != 0x80))
    symbols = _sums(_SYMBOL[raw])
    filled = np.flatnonzero(n_words)
    later = np.zeros(len(line_starts), bool)
    later[filled] = _copies(word_hashes(raw, line_starts[filled], line_ends[filled], fold_case=False),
                            own_text[filled], first=False)

    words = word_hashes(raw, starts, ends, fold_case=False)
    windows = shingle_hashes(words, WINDOW)
    word_text = np.repeat(np.arange(len(texts)), np.diff(first))
    inside = np.flatnonzero(word_text[:len(windows)] == word_text[len(words) - len(windows):])
    again = inside[_copies(windows[inside], word_text[inside], first=True)]
    repeated = np.zeros(len(words), bool)
    for k in range(WINDOW):
        repeated[again + k] = True

    def in_lines(flags: np.ndarray) -> np.ndarray:
        sums = _sums(flags)
        return sums[line_ends] - sums[line_starts]

    stressed = _STRESS[raw]
    stressed[1:] &= _STRESS[raw[:-1]]
    stressed[:1] = False
    marks = in_lines(_MARK[raw] | stressed)
    lone = _sums((ends - starts <= 3) & np.isin(_last_character(raw, ends), _SEPARATORS)
                 & (chars[ends] - chars[starts] == 1))
    separators = lone[word_at[:-1] + n_words] - lone[word_at[:-1]]
    last = ends[np.maximum(word_at[:-1] + n_words - 1, 0)] if len(ends) else np.zeros(len(line_starts), np.int64)
    closing = _last_character(raw, last) if len(raw) else last
    ended = ((closing < 128) & _END[closing & 127]) | np.isin(closing, _WIDE_ENDS)
    phrase = np.zeros(len(line_starts), bool)
    found = [m.start() for m in _PHRASES.finditer(raw.tobytes().lower())]
    phrase[np.searchsorted(line_starts, found, "right") - 1] = True

    rules = {
        "marks": 10 * marks > n_words,
        "navigation": (separators >= 3) & (10 * separators > n_words) | (n_words < SENTENCE_WORDS) & ~ended,
        "boilerplate": phrase & (n_words <= BOILERPLATE_WORDS) | later,
    }
    failed = (rules["marks"] | rules["navigation"] | rules["boilerplate"]) & (n_words > 0)
    line_chars = chars[line_ends] - chars[line_starts]

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(_sums(values)[bounds])

    out = {
        "n_words": np.diff(first), "word_chars": np.diff(chars[offsets]), "n_symbols": np.diff(symbols[offsets]),
        "n_dup_lines": per_text(later, first_line), "n_repeat_words": per_text(repeated, first),
        "lost_chars": per_text(np.where(failed, line_chars, 0), first_line),
    } | {f"{name}_lines": per_text(flags & (n_words > 0), first_line) for name, flags in rules.items()}
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED * out["n_words"])
    out["kept"] = ~out["base_failed"] & (100 * out["lost_chars"] <= MAX_LOST * out["word_chars"])
    data, stay = raw.tobytes(), np.flatnonzero(~failed)
    cuts = np.searchsorted(stay, first_line).tolist()
    spans = list(zip(line_starts[stay].tolist(), line_ends[stay].tolist(), strict=True))
    out["cleaned"] = [b"\n".join([data[a:b] for a, b in spans[low:high]]).decode()
                      for low, high in zip(cuts[:-1], cuts[1:], strict=True)]
    return out


def clean_lines(docs: DataFrame) -> DataFrame:
    """Line rules applied to every row of ``docs`` (doc_id, text).

    The result has doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines equal to an earlier one), n_repeat_words (words in windows of three that the text
    has twice or more), the characters and lines that failed by rule, base_failed, kept and
    ``cleaned``, the text without the lines that failed.

    Null counts as empty; texts without words fail.  Repeated rows are judged alike, and each
    text by itself, so ties do not arise.  Other columns are ignored; no rows give no rows.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_chars",
              "marks_lines", "navigation_lines", "boilerplate_lines")
    names = ["doc_id", *counts, "base_failed", "kept", "cleaned"]

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        parts = [_judge(texts.slice(a, b - a)) for a, b in slices(texts)]
        columns = [pa.concat_arrays([pa.array(part[name]) for part in parts]) for name in names[1:]]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return map_batches(docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text"), judge,
                       f"doc_id long, {', '.join(f'{name} long' for name in counts)}, "
                       "base_failed boolean, kept boolean, cleaned string")
