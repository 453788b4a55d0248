"""Whole texts encoded by a tokenizer of the tokenizers or sentencepiece library, each piece once.

A byte-level BPE first splits a text, and never merges across a split.  Between single white
space and the character before it there is always a split, and so there is between an ASCII
letter and ASCII punctuation.  A text's ids are therefore those of its pieces, and a worker
has to ask the library for new pieces only.  Texts with white space beyond ASCII, with two
white-space characters in a row or with one at the end are encoded as they are, and so are
those that hold an added token such as <|endoftext|>, which the library looks for first.

No piece of a sentencepiece model has a space after another character, so a text's ids are
those of its runs of spaces, each with the word that follows.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakestar.llm.words import byte_flags, slices, text_buffer, word_hashes

#: Slots of the table of known pieces, and pieces after which it starts anew.
SLOT_BITS, REMEMBERED = 21, 1_000_000

_LETTER = byte_flags(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", others=False)
_WHITE = byte_flags(b" \t\n\v\f\r", others=False)
_MARK = byte_flags(bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127)),
                   others=False)


def _wide_space(raw: np.ndarray) -> np.ndarray:
    """Flags of bytes that end white space beyond ASCII (U+0085, U+00A0, U+1680, U+2000 to
    U+200A, U+2028, U+2029, U+202F, U+205F, U+3000)."""
    out = np.zeros(len(raw), bool)
    lead = np.flatnonzero((raw[:-1] == 0xC2) & np.isin(raw[1:], (0x85, 0xA0)))
    out[lead + 1] = True
    lead = np.flatnonzero((raw[:-2] >= 0xE1) & (raw[:-2] <= 0xE3))
    first, second, third = raw[lead], raw[lead + 1], raw[lead + 2]
    found = ((first == 0xE1) & (second == 0x9A) & (third == 0x80)
             | (first == 0xE2) & (second == 0x80) & ((third <= 0x8A) | np.isin(third, (0xA8, 0xA9, 0xAF)))
             | (first == 0xE2) & (second == 0x81) & (third == 0x9F)
             | (first == 0xE3) & (second == 0x80) & (third == 0x80))
    out[lead[found] + 2] = True
    return out


class WordTokenizer:
    """Encodes Arrow arrays of texts with the tokenizer in a JSON file.

    With ``plain``, the strings of added tokens are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        self.after_space = np.zeros(self.size, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self.keys, self.places = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)
        self.ids, self.ends, self.n_ids, self.n = np.zeros(1 << 20, np.int32), np.zeros(1 << 20, np.int64), 0, 0

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """The library's ids of each text."""
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of new pieces, the number of each piece's ids, and the order in which they come."""
        spaced = np.array([p.startswith(b" ") for p in pieces], bool)
        led, rest = np.flatnonzero(spaced), np.flatnonzero(~spaced)
        joined = [b"".join([pieces[i] for i in led[k:k + 1000].tolist()]).decode() for k in range(0, len(led), 1000)]
        found = self.whole(joined)
        ids = np.concatenate([np.zeros(0, np.int32), *found])
        starts = np.flatnonzero(self.after_space[ids])
        if len(starts) != len(led):
            raise ValueError("this tokenizer merges across spaces")
        others = self.whole([pieces[i].decode() for i in rest.tolist()])
        lengths = np.concatenate([np.diff(np.append(starts, len(ids))), [len(x) for x in others]]).astype(np.int64)
        return np.concatenate([ids, *others]), lengths, np.concatenate([led, rest])

    def _learn(self, pieces: list[bytes]) -> np.ndarray:
        """Store the ids of new pieces and give their places."""
        ids, lengths, order = self._encode_pieces(pieces)
        places = np.empty(len(pieces), np.int32)
        if self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.int32)])
        if self.n + len(pieces) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(max(len(self.ends), len(pieces)), np.int64)])
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        self.ends[self.n + 1:self.n + 1 + len(pieces)] = self.n_ids + np.cumsum(lengths)
        places[order] = np.arange(self.n, self.n + len(pieces), dtype=np.int32)
        self.n_ids, self.n = self.n_ids + len(ids), self.n + len(pieces)
        return places

    def _cuts(self, texts: pa.Array, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flags of bytes where pieces start, and of texts to be encoded as they are."""
        white = _WHITE[raw]
        before = np.zeros(len(raw), bool)
        before[1:] = white[:-1]
        # Two in a row may be merged, and so may white space at the end.
        unsure = white & before | _wide_space(raw)
        last = offsets[1:] - 1
        sums = np.concatenate([[0], np.cumsum(unsure)])
        filled = offsets[1:] > offsets[:-1]
        uneven = sums[offsets[1:]] > sums[offsets[:-1]]
        uneven[filled] |= white[last[filled]]
        for token in self.added:
            uneven |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)

        cut = white.copy()
        cut[1:] |= _LETTER[raw[:-1]] & _MARK[raw[1:]]
        return cut, uneven

    def _slice(self, texts: pa.Array) -> list[np.ndarray]:
        raw, offsets = text_buffer(texts)
        cut, uneven = self._cuts(texts, raw, offsets)
        cut[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(raw))
        if self.n > REMEMBERED:
            self._forget()
        hashes = word_hashes(raw, starts, ends, fold_case=False) | np.uint64(1)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        places = self.places[slots]
        new = np.flatnonzero(self.keys[slots] != hashes)
        bounds = np.searchsorted(starts, offsets)
        if uneven.any():
            skip = np.repeat(uneven, np.diff(bounds))
            places[skip] = 0
            new = new[~skip[new]]
        if len(new):
            own, first, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            data = raw.tobytes()
            learnt = self._learn([data[a:b] for a, b in zip(starts[new[first]].tolist(), ends[new[first]].tolist(),
                                                            strict=True)])
            places[new] = learnt[inverse]
            self.keys[own >> np.uint64(64 - SLOT_BITS)], self.places[own >> np.uint64(64 - SLOT_BITS)] = own, learnt
        begin = self.ends[places]
        lengths = self.ends[places + 1] - begin
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], lengths)]
        cuts = total[bounds].tolist()
        out = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        odd = np.flatnonzero(uneven)
        for i, whole in zip(odd.tolist(), self.whole(texts.take(pa.array(odd)).to_pylist()), strict=True):
            out[i] = whole
        return out

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        texts = texts.fill_null("")
        return [ids for a, b in slices(texts) for ids in self._slice(texts.slice(a, b - a))]


class PieceTokenizer(WordTokenizer):
    """Encodes Arrow arrays of texts with a sentencepiece model.

    Each text starts with the space that the library would put before it.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        self.space = self.model.piece_to_id("\u2581")
        if any("\u2581" in piece.lstrip("\u2581") for piece in map(self.model.id_to_piece, range(self.size))):
            raise ValueError("this model has pieces with a space inside")
        self._forget()

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        # The library adds no space to an empty text.
        return [np.array(ids or [self.space], np.int32)
                for ids in self.model.encode([text[1:] for text in texts], num_threads=1)]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.whole([piece.decode() for piece in pieces])
        return np.concatenate(found), np.array([len(x) for x in found], np.int64), np.arange(len(pieces))

    def _cuts(self, texts: pa.Array, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = raw == 0x20
        cut[1:] &= raw[:-1] != 0x20
        return cut, np.zeros(len(texts), bool)
