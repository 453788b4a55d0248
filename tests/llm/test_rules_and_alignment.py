"""Line rules, the audit of filter orders and token alignment against brute-force versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakestar.llm import token_alignment
from lakestar.llm.filter_audit import audit_filters
from lakestar.llm.line_rules import clean_lines
from lakestar.llm.token_alignment import align_tokens, byte_level, merge_runs

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(PIECES), reason="no tokenizers in TOKENIZER_DIR")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The columns after the text clash with names that the operators use inside.
SCHEMA = "doc_id long, text string, source string, kept int, part int, block long, mask string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    """Made-up rows: menus, marks, repeats, copies within and between sources, odd characters, one very long."""
    rnd = random.Random(5)
    usual = [f"wort{i}" for i in range(300)] + ["Über", "日本", "été,", "OK", "a|b", "<s>", "ÿ", " x"]
    rows: list[tuple[int | None, str | None, str | None]] = []
    for i in range(150):
        lines = [" ".join(rnd.choices(usual, k=rnd.choice([1, 4, 12, 40]))) + rnd.choice([".", "", "!!", " |", "。"])
                 for _ in range(rnd.randint(1, 6))]
        lines += rnd.choices(lines, k=rnd.choice([0, 0, 1, 3])) + rnd.choice([[], [""], ["  "], ["Home | News | Shop | Help"]])
        rows.append((i * 2, "\n".join(lines), rnd.choice(["web", "books", "", None])))
    odd = [None, "", " \n\t\v ", "One", "UPPER CASE & more", "x " * 60_000, "  two  spaces ", "tab\tand\r\nreturn", "a b c a b c",
           "<|endoftext|> is text", "piece ▁ mark", " wide　space", "nul\x00byte", "🙂🙃 é" * 9]
    rows += [(1000 + i, text, "odd") for i, text in enumerate(odd)]
    rows += [(2000 + i, rows[i % 7][1], rnd.choice(["web", "copies"])) for i in range(40)]
    return [*rows, rows[3], (None, rows[0][1], "web"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, s, 1, 2, 3, "m") for i, t, s in texts], SCHEMA).repartition(3)


def test_line_rules_count_as_by_hand(docs, texts):
    def counts(text: str | None) -> tuple:
        text = text or ""
        own = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(own, own[1:], own[2:], strict=False))
        repeated = {i + k for i in range(len(own) - 2) if windows[tuple(own[i:i + 3])] > 1 for k in range(3)}
        return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                len(own) < 50 or 2 * len(repeated) > len(own))

    found = clean_lines(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in found) == Counter((i, *counts(text)) for i, text, _ in texts)
    assert not any(r.kept and r.base_failed for r in found)


def test_failing_lines_are_cut_and_decide(spark):
    # Made-up pages: an article with a menu above it, and a page that is mostly menus and marks.
    rnd = random.Random(0)
    article = "\n".join(" ".join(f"word{rnd.randint(0, 5000)}" for _ in range(40)) + "." for _ in range(4))
    menus = "\n".join(" | ".join(f"item{rnd.randint(0, 5000)}" for _ in range(30)) for _ in range(5))
    docs = spark.createDataFrame([(1, f"Home | News | Shop | Help\nSign up\n{article}\n{article[-40:]}"),
                                  (2, f"{menus}\nOne line stays here."), (3, "Read more about it. " + article)],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert found[1].kept and found[1].cleaned.startswith(article) and found[1].navigation_lines == 2
    assert not found[2].kept and not found[2].base_failed and found[2].cleaned == "One line stays here."
    assert found[3].kept and found[3].boilerplate_lines == 0, "a phrase in a long line is text"


def test_every_order_of_filters(spark, docs, texts):
    labels = {i: (i // 2 % 2, int(i % 3 == 0)) for i, *_ in texts if i is not None and i % 4 == 0}
    rows = [(i, *own) for i, own in labels.items()] + [(0, 0, 0), (999_999, 1, 1)]
    found = audit_filters(docs, spark.createDataFrame(rows, "doc_id long, quality int, toxic int")).collect()

    def failures(doc_id: int | None, text: str) -> set[str]:
        own = WORD.findall(text)
        smaller = [i for i, other, _ in texts if (other or "") == text and i is not None and (doc_id is None or i < doc_id)]
        flags = {"A": len(own) < 50, "B": 100 * len(set(own)) < 65 * len(own), "E": bool(smaller),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text))}
        return {letter for letter, failed in flags.items() if failed}

    judged = [(failures(i, text or ""), source or "", *labels.get(i, (0, 0))) for i, text, source in texts]
    expected, shares = {}, Counter()
    for part in {source for _, source, _, _ in judged}:
        for order in itertools.permutations("ABCDE"):
            left, gone = [d for d in judged if d[1] == part], []
            for step, letter in enumerate(order, 1):
                out = [d for d in left if letter in d[0]]
                again, left = sum(letter in d[0] for d in gone), [d for d in left if letter not in d[0]]
                gone += out
                shares[part, letter] += len(out)
                expected[part, "".join(order), step] = (
                    len(left), len(out), again, sum(d[0] == {letter} for d in left + gone),
                    sum(d[2] for d in out), sum(d[3] for d in out))
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r)[3:] == (*expected[r.part, r.filter_order, r.step], shares[r.part, r.filter_order[r.step - 1]])


def aligned_by_hand(texts: list[str | None]) -> list[tuple]:
    """Counts and digests of each text, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    left, right = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    left.encode_special_tokens = True
    links, rows, count = [], [], Counter()
    for text in texts:
        a = left.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        spelt_a = [byte_level(left.id_to_token(i)) for i in a]
        spelt_b = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
                   else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(spelt_a) == b"".join(spelt_b) == f" {text}".encode():
            a, b = [], []
        ends_a, ends_b = (list(itertools.accumulate(map(len, own))) for own in (spelt_a[:len(a)], spelt_b[:len(b)]))
        groups, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            to_a, to_b = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append((a[i:to_a], b[j:to_b]))
            i, j = to_a, to_b
        links.append(Counter(pair for own in groups for pair in itertools.product(*own)))
        count.update(links[-1].keys())
        digest = ";".join("|".join(",".join(map(str, side)) for side in own) for own in groups)
        rows.append((len(a), len(b), len(groups), hashlib.sha256(digest.encode()).hexdigest() if groups else ""))
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [(*row[:3], own.total(), sum(n for pair, n in own.items() if count[pair] == best[pair[0]]),
             sum(n * count[pair] for pair, n in own.items()), row[3]) for row, own in zip(rows, links, strict=True)]


@needs_tokenizers
@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_the_one_by_hand(docs, texts, small, monkeypatch):
    if small:  # many blocks, and many pieces for each radix partition
        monkeypatch.setattr(token_alignment, "BLOCK_RECORDS", 500)
        monkeypatch.setattr(token_alignment, "PIECE_BYTES", 1000)
    expected = aligned_by_hand([text for _, text, _ in texts])
    found = align_tokens(docs, BYTES, PIECES).collect()
    assert Counter(map(tuple, found)) == Counter((i, *row) for (i, *_), row in zip(texts, expected, strict=True))


def test_merge_of_runs_in_stretches(monkeypatch):
    monkeypatch.setattr(token_alignment, "STEP", 7)
    rng = np.random.default_rng(3)
    runs = [np.unique(rng.integers(0, 500, n)) for n in (0, 1, 7, 80, 300, 300)]
    merged = list(merge_runs([(keys, keys % 5 + 1) for keys in runs]))
    total = Counter()
    for keys in runs:
        for key in keys.tolist():
            total[key] += key % 5 + 1
    keys = np.concatenate([part[0] for part in merged]).tolist()
    assert keys == sorted(total)
    assert dict(zip(keys, np.concatenate([part[1] for part in merged]).tolist(), strict=True)) == total


def test_no_documents(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert clean_lines(none).count() == audit_filters(none, labels).count() == 0
    if os.path.exists(PIECES):
        assert align_tokens(none, BYTES, PIECES).count() == 0
