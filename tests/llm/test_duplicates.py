"""Near duplicates, exact duplicates and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lakestar.llm import near_duplicates as module
from lakestar.llm.exact_duplicates import exact_duplicates
from lakestar.llm.near_duplicates import near_duplicates
from lakestar.llm.repeated_passages import repeated_passages, without_repeats

SCHEMA = "doc_id long, text string, hash string, bands int, source string"


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, edited copies, a long chain of edits, blanks and a very long one."""
    rnd = random.Random(7)
    vocabulary = [f"w{i}" for i in range(3000)] + ["Über", "ça", "日本"]
    out: dict[int, str | None] = {}
    for group in range(25):
        base = rnd.choices(vocabulary, k=rnd.choice([3, 12, 120, 400]))
        for _ in range(rnd.randint(1, 6)):
            own = list(base)
            for _ in range(rnd.choice([0, 0, 1, 2, 5])):
                own[rnd.randrange(len(own))] = rnd.choice(vocabulary)
            out[len(out) * 3 + 5] = " ".join(own)
            if group % 3 == 0:
                base = own
    out |= {900: None, 901: "", 902: " \n\t ", 903: "One", 904: "one", 905: "x " * 50_000,
            906: " ".join(rnd.choices(vocabulary, k=30_000))}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The last columns clash with names that the operators use inside.
    return spark.createDataFrame([(i, t, "h", 1, "s") for i, t in texts.items()], SCHEMA).repartition(3)


def test_near_duplicates_are_the_components_of_all_links(docs, texts):
    sets = {}
    for i, text in texts.items():
        own = words(text)
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in rows.items()} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in texts}
    assert len(set(component.values())) < len(texts) - 20


def test_large_cluster_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 1000)
    rnd = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(60):
        own = list(base)
        own[rnd.randrange(200)] = f"edit{i}"
        rows.append((i, " ".join(own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_exact_duplicates_keep_the_largest_id(docs, texts):
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(text or "", []).append(i)
    expected = {i: (max(own), len(own), i == max(own), hashlib.sha256(text.encode()).hexdigest())
                for text, own in groups.items() for i in own}
    rows = exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected


def test_frequent_text_is_sorted_in_pieces(spark):
    rows = [(i, "same" if i % 3 else f"own {i}") for i in range(3000)]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    same = [r for r in found if r.doc_id % 3]
    assert {(r.keep_id, r.group_size) for r in same} == {(2999, 2000)}
    assert sum(r.kept for r in found) == 1001


def test_repeated_passages_cover_shared_runs(docs, texts, spark):
    rnd = random.Random(2)
    passage = [f"p{i}" for i in range(60)]
    own = {i: [f"d{i}x{k}" for k in range(rnd.randint(0, 90))] for i in range(40)}
    rows = {i: w + (passage if i % 4 == 0 else passage[:40]) + [f"e{i}"] * 30 for i, w in own.items()}
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], "doc_id long, text string")
    found = {r.doc_id: [(p.start, p.end) for p in r.passages] for r in repeated_passages(frame).collect()}
    assert found == {i: [(len(own[i]), len(own[i]) + 60)] for i in range(0, 40, 4)}


@pytest.mark.parametrize("batch_rows", [3, 1000])
def test_every_occurrence_of_a_passage_is_found(spark, batch_rows):
    passage = " ".join(f"p{i}" for i in range(120))
    # The first document holds the passage twelve times, between words of its own.
    many = " ".join(f"{passage} own{i}" for i in range(12))
    docs = spark.createDataFrame([(1, many), (2, f"a {passage} b")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = {r.doc_id: [(p.start, p.end) for p in r.passages] for r in repeated_passages(docs).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == {1: [(121 * i, 121 * i + 120) for i in range(12)], 2: [(1, 121)]}


def _shared_words(texts: dict[int, str], least: int = 50) -> dict[int, tuple[set[int], set[int]]]:
    """Words of each text in passages that another text has, and that one with a smaller id has."""
    split = {i: words(text) for i, text in texts.items()}
    holders = {}
    for i, own in split.items():
        for k in range(len(own) - least + 1):
            holders.setdefault(hash(tuple(own[k:k + least])), set()).add(i)
    out = {}
    for i, own in split.items():
        shared, again = set(), set()
        for k in range(len(own) - least + 1):
            others = holders[hash(tuple(own[k:k + least]))]
            if len(others) > 1:
                shared.update(range(k, k + least))
            if min(others) < i:
                again.update(range(k, k + least))
        if shared:
            out[i] = shared, again
    return out


def _found_words(frame) -> dict[int, tuple[set[int], set[int]]]:
    return {r.doc_id: tuple({k for p in spans for k in range(p.start, p.end)} for spans in (r.passages, r.repeats))
            for r in repeated_passages(frame).collect()}


@pytest.mark.parametrize("batch_rows", [7, 1000])
def test_every_shared_word_is_found(spark, batch_rows):
    # Made-up texts: cuts of a few sources in a row, so passages overlap, nest and differ at their edges.
    rnd = random.Random(batch_rows)
    sources = [[f"s{n}w{k}" for k in range(200)] for n in range(4)] + [["again"] * 120, ["tick", "tock"] * 70]
    texts = {1000: None, 1001: "", 1002: " ".join(sources[0][:49])}
    for i in range(150):
        own = []
        for _ in range(rnd.randint(1, 5)):
            source = rnd.choice(sources)
            start = rnd.randrange(len(source) - 20)
            own += source[start:start + rnd.randint(20, 120)] + [f"own{i}"] * rnd.randint(0, 2)
        texts[i] = " ".join(own)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        assert _found_words(frame) == _shared_words(texts)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_every_shared_word_of_the_documents_is_found(docs, texts):
    assert _found_words(docs) == _shared_words(texts)


def test_repeats_leave_all_texts_but_the_first(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(7, f"é\n{passage}\tend", 1), (3, f"a {passage}", 2), (9, passage, 3), (9, None, 4), (None, passage, 5), (4, None, 6)]
    out = without_repeats(spark.createDataFrame(rows, "doc_id int, text string, repeats int")).collect()
    assert {tuple(r) for r in out} == {(7, "é\nend", 1), (3, f"a {passage}", 2), (9, "", 3), (None, passage, 5), (4, None, 6)}


@pytest.mark.parametrize("operator", [near_duplicates, exact_duplicates, repeated_passages])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("operator", [near_duplicates, exact_duplicates, repeated_passages])
def test_repeated_rows(spark, operator):
    text = " ".join(f"w{i}" for i in range(80))
    rows = operator(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows} == {1, 2}


def test_many_short_texts_that_are_nearly_similar(spark):
    # Made-up error pages: each shares 6 of 8 shingles with all others, so none are linked.
    rows = [(i, f"sorry the page you asked for could not be found {i}") for i in range(20_000)]
    # And made-up notices that share 7 of 9 shingles: one group.
    rows += [(30_000 + i, f"this shop is closed today but opens again at nine tomorrow {i}") for i in range(5000)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=77).collect()
    assert sum(r.kept for r in found) == 20_001
    assert {r.component_id for r in found if r.doc_id >= 30_000} == {30_000}


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_links_of_similar_sizes_and_all_overlaps(percent):
    rng = np.random.default_rng(percent)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**64, rng.integers(1, 60), dtype=np.uint64)
        for _ in range(4):
            keep = base[rng.random(len(base)) > rng.choice([0, 0.05, 0.2])]
            sets.append(np.unique(np.concatenate([keep, rng.integers(0, 2**64, rng.integers(0, 4), dtype=np.uint64), base[:1]])))
    own = [set(s.tolist()) for s in sets]
    group = list(range(len(own)))
    for i, a in enumerate(own):
        for j, b in enumerate(own[:i]):
            if 100 * len(a & b) >= percent * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    tile = pa.table({"doc_id": range(len(own)), "half": [False] * len(own), "shingles": [s.tobytes() for s in sets]})
    found = list(range(len(own)))
    for link in module._confirmed(tile, percent).to_pylist():
        found = [found[link["a"]] if g == found[link["b"]] else g for g in found]
    assert [group.index(g) for g in group] == [found.index(g) for g in found]
