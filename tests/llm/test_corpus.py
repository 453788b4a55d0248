"""Token files, mixing, quality, personal data, benchmark leaks and pages on small rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakestar.llm.contamination import contaminated_words
from lakestar.llm.hosts import host_reputation, judge_urls, public_suffix, registered_domain
from lakestar.llm.huffman import Code, code_lengths
from lakestar.llm.mixing import mix_sources
from lakestar.llm.page_text import extract_text, page_lines, shared_lines
from lakestar.llm.personal_data import KINDS, find_personal_data, luhn, pattern_spans
from lakestar.llm.quality import resample
from lakestar.llm.token_files import read_token_files, write_token_files
from lakestar.llm.word_tokenizer import WordTokenizer

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer in TOKENIZER_DIR")


@pytest.mark.parametrize("counts", [[0, 5], [1, 1], [2 ** k for k in range(40)], [0, 3, 3, 0, 9, 1] * 50])
def test_code_round_trip(counts):
    lengths = code_lengths(np.array(counts), 12)
    used = lengths[lengths > 0].astype(int)
    assert used.max() <= 12 and sum(2.0 ** -used) <= 1
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 5000)
    code = Code(lengths)
    bits, offsets = code.encode(ids)
    assert (code.decode(bits, offsets, len(ids)) == ids).all()


@needs_tokenizer
def test_word_tokenizer_equals_the_library():
    from tokenizers import Tokenizer
    rnd = random.Random(0)
    pieces = ["a", "Th", " ", " ", " ", "\n", "'s", "1", "é", ",", "!!", "\t", "\u00a0", "\u3000", "日", "<|endoftext|>"]
    texts = [None, ""] + ["".join(rnd.choices(pieces, k=rnd.randint(1, 12))) for _ in range(5000)]
    whole = Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [x.tolist() for x in WordTokenizer(TOKENIZER).encode(pa.array(texts, pa.string()))] == [x.ids for x in whole]


@needs_tokenizer
def test_token_files_round_trip(spark, tmp_path):
    texts = {7: "The end.", 2: None, 9: "", 4: "word " * 20_000, 1: "Ça va? 日本 123"}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, first int")
    write_token_files(docs, str(tmp_path / "tokens"), TOKENIZER)
    tokenizer, position = WordTokenizer(TOKENIZER).tokenizer, 0
    for row in sorted(read_token_files(spark, str(tmp_path / "tokens")).collect()):
        ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (position, ids)
        position += len(ids)
    write_token_files(docs.limit(0), str(tmp_path / "none"), TOKENIZER)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_mix_reaches_its_targets(spark):
    rnd = random.Random(4)
    rows = [(i, "w " * rnd.randint(0, 40), rnd.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (5000, None, "d")], "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    assert sorted(found) == sorted(mix_sources(docs.repartition(5)).collect()), "reruns agree"
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r.taken in (0, r["size"], 2 * r["size"])
    targets = {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] + 1e-6 and abs(taken[source] - target) <= 20
    assert mix_sources(docs.limit(0)).count() == 0


def test_quality_of_held_out_documents(spark):
    # Made-up text: good documents use plain words, bad ones add marks to each.
    rnd = random.Random(5)
    rows, labels = [], []
    for i in range(1200):
        good = i % 4 > 0
        rows.append((i, " ".join(f"word{rnd.randint(0, 300)}" + ("" if good else "!!$") for _ in range(40))))
        if i % 2:
            labels.append((i, int(good), 0))
    docs = spark.createDataFrame([*rows, (9000, None), (9001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in resample(docs, known).collect()}
    held_out = [i for i in range(0, 1200, 2)]
    assert sum(kept[i] == (i % 4 > 0) for i in held_out) >= 0.99 * len(held_out)
    assert len(kept) == 1202
    assert {r.log_weight for r in resample(docs, known.limit(0)).collect()} == {0.0}
    assert resample(docs.limit(0), known).count() == 0


def test_quality_learns_from_rejected_documents(spark):
    # Made-up text: bad documents hold one of two odd words, or repeat a word that no other has.
    rnd = random.Random(6)
    rows, labels = [], []
    for i in range(1600):
        words = [f"word{rnd.randint(0, 300)}" for _ in range(60)]
        if i % 8 == 0:
            words[rnd.randrange(60)] = rnd.choice(["grumble", "mutter"])
        if i % 8 == 1:
            words[20:40] = [f"only{i}"] * 20
        rows.append((i, " ".join(words)))
        if i < 1200:
            labels.append((i, int(i % 8 != 1), int(i % 8 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([*labels, (1300, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in resample(docs, known).collect()}
    assert sum(kept[i] == (i % 8 > 1) for i in range(1200, 1600)) >= 392


def test_patterns_equal_plain_searches():
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda d, m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda d, m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda d, m: 12 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda d, m: 9 <= len(d) <= 15),
    }
    rnd = random.Random(6)
    # Made-up numbers and addresses.
    pieces = ["1", "45", "4111111111111111", "+", "-", " ", ".", "(", ")", "@", "a", "b.c", "x@y.z", "1.2.3.4", "00"]
    for _ in range(20_000):
        text = "".join(rnd.choices(pieces, k=rnd.randint(1, 14)))
        found = [(kind, *m.span()) for kind, (pattern, fits) in plain.items() for m in re.finditer(pattern, text)
                 if fits(re.sub("[^0-9]", "", m.group()), m.group())]
        assert pattern_spans(text) == sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def test_field_finds_what_patterns_drop(spark):
    # Made-up card numbers; two in a row are too long for the pattern.
    cards = [n for n in map(str, range(4111111111110000, 4111111111114000)) if luhn(n)]
    rows = [(i, f"pay with {card} or {i + 100} now") for i, card in enumerate(cards)]
    rows += [(9000, f"both {cards[0]} {cards[1]} here"), (9001, None), (9002, "")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not found[9000].base and [(a.kind, a.start) for a in found[9000].added] == [("card", 5), ("card", 22)]
    assert not any(r.added for i, r in found.items() if i != 9000)


@pytest.mark.parametrize("again", ["1{area}{own}", "{area}{own}", "{area}-{own}"])
def test_numbers_repeated_without_their_prefix(spark, again):
    """Made-up phone numbers that every text repeats in a form the patterns miss, and order numbers."""
    rnd, rows = random.Random(1), []
    for i in range(600):
        area, own = rnd.randint(200, 999), rnd.randint(2_000_000, 9_999_999)
        rows.append((i, f"Call +1{area}{own} today. Order {rnd.randint(10_000, 99_999)} waits. Or dial "
                        + again.format(area=area, own=own) + " at noon."))
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    for r in found:
        assert [(a.kind, texts[r.doc_id][a.start:a.end].replace("-", "")[-7:]) for a in r.added] == [
            ("phone", texts[r.doc_id][r.base[0].start:r.base[0].end][-7:])]


def test_benchmark_words(spark):
    rnd = random.Random(8)
    vocabulary = [f"v{i}" for i in range(12)]
    items = [(i, " ".join(rnd.choices(vocabulary, k=n))) for i, n in enumerate([1, 2, 3, 9, 10, 14, 30])]
    items = [(i + 10, t) for i, t in items if i > 1] + [(1, None), (2, " .,")]
    docs = [(i, ", ".join(rnd.choices(vocabulary, k=rnd.randint(0, 60)) + items[i % 5][1].upper().split()))
            for i in range(300)] + [(900, None), (901, "")]
    windows = {}
    for item, text in items:
        own = re.findall("[a-z0-9]+", text or "")
        for k in range(max(1, len(own) - 9)) if own else ():
            windows.setdefault(tuple(own[k:k + 10]), set()).add(str(item))
    found = contaminated_words(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(docs)
    texts = dict(docs)
    for r in found:
        own, hit, ids = re.findall("[a-z0-9]+", (texts[r.doc_id] or "").lower()), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= names
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == (len(own), len(hit), sorted(ids), bool(hit))


@pytest.mark.parametrize("phrase", ["again", "to be", "one two three four five six seven"])
def test_benchmark_words_in_texts_that_repeat_themselves(spark, phrase):
    n = len(phrase.split())
    docs = [(1, f"start {phrase} " * 3 + f"{phrase} " * (300_000 // n) + "end"), (2, f"{phrase} end"), (3, None)]
    items = [("whole", f"{phrase} " * 12), ("short", " ".join((f"{phrase} " * 5).split()[:4]))]
    found = {r.doc_id: r for r in contaminated_words(spark.createDataFrame(docs, "doc_id long, text string"),
                                                     spark.createDataFrame(items, "item_id string, text string")).collect()}
    own, hit = docs[0][1].split(), set()
    for item in (items[0][1].split()[:10 + k][k:] for k in range(n)), [items[1][1].split()]:
        for window in item:
            for k in range(len(own) - len(window) + 1):
                if own[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
    assert found[1].n_hit == len(hit) > 299_000 and found[1]["items"] == ["short", "whole"]
    assert found[2].n_hit == (4 if n == 7 else 0) and found[3].n_words == 0


def test_page_lines_leave_out_what_is_no_text():
    html = """<html><head><title>T</title></head><body><header>Top</header><nav><ul><li>Menu</ul></nav>
        <div class="cookie-notice">Cookies</div><main><h1>Head&amp;line</h1><p>One <b>t</b>wo<br>three
        <script>var x = "</p>";</script><form>Ask</form><p>Four</main><div id="comments"><p>Me too</div>
        <aside>More</aside><footer>End</footer>"""
    assert page_lines(html) == [("Head&line", True), ("One two", True), ("three", True), ("Four", True)]
    assert page_lines(None) == page_lines("") == []


@pytest.mark.parametrize(("html", "text"), [
    ('<article><p class="ad">Buy<p>Two<p>Three</article><p>After', ["Two", "Three", "After"]),
    ('<ul><li class="share">Send<li>One<ul><li class="ad">Buy</ul><li>Two</ul><p>Three', ["One", "Two", "Three"]),
    ('<div><p class="ad">Buy</div><p>One', ["One"]),
    ('<div><span class="ad">Buy</div><p>One', ["One"]),
    ('<head><title>T</title><body><p>One', ["One"]),
    ('<table><tr><td class="ad">Buy<td>One<tr class="ad"><td>Buy<tr><td>Two</table>Three', ["One", "Two", "Three"]),
    ('<table class="ad"><tr><td>Buy</table><p>One', ["One"]),
    ('<nav><table><tr><td>Menu</nav><p>One', ["One"]),
    ('<article class="post category-social"><p>One</article>', ["One"]),
    ('<article class="comment">One</article>', ["One"]),
    ('<div class="layout has-sidebar"><p>One</div>', ["One"]),
    ('<div class="sidebar"><p>Menu</p><main><p>One</main></div>', ["Menu", "One"]),
    ('<p>Menu</p><form class="social"><article><p>One story</article></form>', ["Menu", "One story"]),
    ('<p>A long story in plain marks</p><div id="comments"><article>Me too</article></div>',
     ["A long story in plain marks"]),
    ('<div class="site-footer">End</div><p>One', ["One"]),
])
def test_asides_end_where_their_elements_do(html, text):
    assert [line for line, _ in page_lines(html)] == text


def test_shared_lines_are_a_longest_common_subsequence():
    assert shared_lines(list("axbyc"), list("zabqc")) == {0, 2, 4}
    assert shared_lines([], ["a"]) == set()


def test_shared_lines_of_random_and_long_pages():
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for line in a:
            before, row = row, [0]
            for j, other in enumerate(b):
                row.append(before[j] + 1 if line == other else max(before[j + 1], row[j]))
        return row[-1]

    rnd = random.Random(9)
    for _ in range(500):
        a, b = (rnd.choices("abcdef"[:rnd.randint(1, 6)], k=rnd.randint(0, 30)) for _ in range(2))
        found = shared_lines(a, b)
        rest = iter(b)
        assert len(found) == longest(a, b) and all(a[i] in rest for i in sorted(found))
    a = [f"line {i}" if i % 2 else f"own {i}" for i in range(20_000)]
    b = [f"line {i}" if i % 2 else f"other {i}" for i in range(20_000)]
    assert shared_lines(a, b) == set(range(1, 20_000, 2))
    # Made-up pages that hold the same lines in another order.
    rnd.shuffle(b)
    assert 100 < len(shared_lines(a, b)) < 300


def test_pages_lose_the_lines_of_their_template(spark):
    page = "<div>Site name</div><p>{}</p><div>All rights reserved</div>"
    rows = [(i, f"http://a.com/{i}", page.format(f"Story {i}")) for i in range(20)]
    rows += [(50, None, None), (51, "http://b.com/", page.format("Alone"))]
    pages = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    found = {r.page_id: r for r in pages}
    assert len(pages) == 22
    assert [found[i].text for i in range(20)] == [f"Story {i}" for i in range(20)]
    assert found[50].text == "" and found[51].text == "Site name Alone All rights reserved"


@pytest.mark.parametrize("parts", [1, 7])
def test_pages_with_a_marked_article_are_compared_too(spark, parts):
    page = "<div>Site name</div><article><p>Story {}<p>Free to copy</article><div>All rights reserved</div>"
    rows = [(i, f"http://a.com/{i}", page.format(i)) for i in range(20)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.page_id: (r.text, r.n_shared_lines) for r in found} == {i: (f"Story {i} Free to copy", 3) for i in range(20)}


@pytest.mark.parametrize("parts", [1, 7])
def test_near_copies_show_no_template(spark, parts):
    # Made-up stories of six paragraphs; each has exact copies and copies with one other paragraph.
    rows, texts = [], {}
    for story in range(3):
        for copy in range(12):
            own = [" ".join(f"s{story}p{p}w{w}" for w in range(15)) for p in range(6)]
            if copy % 2:
                own[copy % 6] = " ".join(f"s{story}edit{copy}w{w}" for w in range(15))
            page = story * 100 + copy
            texts[page] = " ".join(own)
            rows.append((page, f"http://a.com/{story}/{copy:02}", "<div>Menu</div><p>" + "<p>".join(own) + "<div>Notice</div>"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(rows) and {r.page_id: r.text for r in found} == texts


def test_url_rules_and_reputation(spark):
    rows = [(i, f"http://bad.example.org/{i}", 1) for i in range(60)]
    rows += [(100 + i, f"http://Good.example.net/x{i}?a=b://c", 0) for i in range(60)]
    rows += [(200, "http://bad.example.org/ok/1", None), (201, None, None), (202, "no url", None),
             (203, "https://new.example.net", None)]
    rules = [("example.org", "/ok/", "allow"), ("org", "/", "block"), ("bad.example.org", "/ok", "block")]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad int")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert found[200].rule == "bad.example.org/ok" and found[0].rule == "org/"
    assert found[100].host == "good.example.net" and found[100].path == "/x0" and found[100].verdict == "allow"
    assert (found[201].host, found[202].host, found[203].path) == ("", "", "")
    unruled = {r.page_id: r.verdict for r in judge_urls(pages, []).collect()}
    assert unruled[0] == "block" and unruled[100] == unruled[203] == "allow"
    assert host_reputation(pages.selectExpr("url AS host", "cast(null AS int) AS bad")).where("share <> 0").count() == 0


def test_registered_domains(spark):
    names = {"a.b.co.uk": ("co.uk", "b.co.uk"), "x.example.com": ("com", "example.com"), "h": ("h", "h"), "": ("", "")}
    hosts = spark.createDataFrame([(n,) for n in names], "host string")
    rows = hosts.select("host", public_suffix(hosts["host"]), registered_domain(hosts["host"])).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == names
