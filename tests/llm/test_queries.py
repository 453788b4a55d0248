"""Digest columns of the corpus queries against plain Python on a few texts."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from lakestar.llm import queries
from lakestar.llm.personal_data import KINDS, pattern_spans

#: Made-up texts and contact data.
TEXTS = {
    5: "Write to jo@example.com or call +44 20 7946 0958, host 10.0.0.1, card 4111 1111 1111 1111.",
    2: "é😀 ann@example.org; ann@example.org", 9: None, 1: "", 7: "a b c d e f g h i j k and x y z", 3: "X, y. Z!",
}
ITEMS = {"10": "a b c d e f g h i j k", "9": "x y z", "8": "not there at all", "7": None}


@pytest.fixture
def root(spark, tmp_path) -> str:
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_personal_data_digest(spark, root):
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, root).collect()}
    assert found.keys() == TEXTS.keys()
    for doc, text in TEXTS.items():
        spans = pattern_spans(text or "")
        assert found[doc].base_sha256 == _sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans))
        assert [found[doc][f"n_{kind}"] for kind in KINDS] == [sum(s[0] == kind for s in spans) for kind in KINDS]
    assert found[2].spans == "email:3:18,email:20:35"
    assert [part.split(":")[0] for part in found[5].spans.split(",")] == ["email", "phone", "ip", "card"]


def test_benchmark_digest(spark, root):
    found = {r.doc_id: r for r in queries.benchmark_leaks(spark, root).collect()}
    assert found.keys() == TEXTS.keys()
    held = {7: (14, "10,9"), 3: (3, "9")}
    for doc in TEXTS:
        n_hit, items = held.get(doc, (0, ""))
        assert (found[doc].n_hit, found[doc].items_sha256) == (n_hit, _sha256(items))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer in TOKENIZER_DIR")
def test_token_digest(spark, root):
    from tokenizers import Tokenizer
    tokenizer, start = Tokenizer.from_file(queries.tokenizer_file()), 0
    for row in sorted(queries.token_index(spark, root).collect()):
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
