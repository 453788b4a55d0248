"""The corpus pipeline from documents to token files on a few rows of its own."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer in TOKENIZER_DIR")
def test_stages_take_effect(spark, tmp_path):
    # Made-up corpus: plain documents, one with marks everywhere, a copy and a benchmark passage.
    rnd = random.Random(3)
    texts = {i: " ".join(f"w{rnd.randint(0, 500)}" for _ in range(80)) for i in range(200)}
    item = " ".join(f"q{i}" for i in range(15))
    texts |= {300: texts[10], 301: texts[11] + " " + item}
    for i in range(400, 440):
        texts[i] = " ".join(f"w{rnd.randint(0, 500)}!!" for _ in range(80))
    spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 400), 0) for i in texts if i % 2 == 0], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, single, clean, mixed = kept
    assert not good & set(range(400, 440)) and len(good) >= 198
    assert 300 not in single and 10 in single
    assert single - clean == {301} & single
    assert mixed <= clean and corpus_pipeline.run(spark, str(tmp_path)).count() >= len(mixed)


def test_near_copies_of_80_percent_are_one(spark):
    # Made-up texts of 96 shingles: the second shares 86 of 106 with the first, the third 75 of 117.
    base = [f"w{i}" for i in range(100)]
    edited = [*base[:30], "x", *base[31:70], "y", *base[71:]]
    far = [w if i % 20 else "z" for i, w in enumerate(base)]
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(far))],
                                 "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.one_of_near_duplicates(spark, docs, "").collect()} == {1, 3}
