"""Main text of web pages, by what neighbouring pages of a host share.

Pages of a host are put in the order of their URL paths, and each is compared with the nearest
one that is no near copy of it.  Lines that both have, in the same order, belong to the site's
template and are deleted.
The outcome is then checked against an element marked as the article.  Shared lines stay inside
of it, since copies, quotes and licence lines are part of the text there.  Elements that say what
they are (navigation, forms, scripts, comments and so on) are never text.
"""

from __future__ import annotations

import functools
import math
import os.path
import pickle
import re
import tempfile
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import islice
from typing import IO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.llm.frames import partitions
from lakestar.llm.hosts import url_host, url_path

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin and end a line.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp
    rt s samp small span strike strong sub sup time tt u var wbr img""".split())
#: Elements that never hold main text.
ASIDE = frozenset("""nav footer aside form script style noscript template iframe object svg canvas select button
    dialog menu title textarea audio video""".split())
#: Words that mark such elements, as names in class, id or role.
MARKS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices
    pagination popup promo related replies reply search share sharing sidebar skip social sponsor sponsored
    subscribe toolbar widget complementary""".split())
#: Words that a name may have besides and still say what the element is, as in "site-footer".
PLACES = frozenset("area bar bottom box container left list page right section site top wrap wrapper".split())
#: Elements of the main text.
MAIN = frozenset(("article", "main"))

#: Elements whose start ends an open paragraph.
_ENDS_P = frozenset("""address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul""".split())
#: Elements that tags inside of them do not end, nor what is around them.
_CLOSED = frozenset("table td th caption object template button".split())
_LISTS, _TABLE = _CLOSED | {"ul", "ol", "menu"}, frozenset(("table",))
_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("tr", "caption"))
_GROUPS = _ROWS | {"thead", "tbody", "tfoot"}
#: Elements that a start tag ends, since their end tags are optional, and those that it does not look beyond.
_ENDS = {"li": (frozenset(("li",)), _LISTS)} | {tag: (frozenset(("dt", "dd")), _CLOSED | {"dl"}) for tag in ("dt", "dd")} \
    | {tag: (_CELLS, _TABLE) for tag in _CELLS} | {"tr": (_ROWS, _TABLE)} \
    | {tag: (_GROUPS, _TABLE) for tag in ("thead", "tbody", "tfoot")}

_PARTS = re.compile(r"[A-Za-z]+")


def _marked(values: dict[str, str]) -> bool:
    """Whether a whole name in class, id or role says that the element is no main text."""
    for key in ("class", "id", "role"):
        for name in values.get(key, "").lower().split():
            parts = set(_PARTS.findall(name))
            if parts & MARKS and parts <= MARKS | PLACES:
                return True
    return False


class _Lines(HTMLParser):
    """Collects the lines of text outside of asides: (line, inside the marked article).

    Elements are numbered by their start tags; those in ``spared`` are no asides, whatever
    their names.  ``around`` has the numbers of possible asides that hold a main or an article.
    """

    def __init__(self, spared: set[int]) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.spared, self.number = spared, 0
        self.around: dict[str, set[int]] = {"main": set(), "article": set()}
        #: Open elements: (tag, is an aside, is main text, number if it may be spared).
        self.open: list[tuple[str, bool, bool, int]] = []
        self.tags: Counter[str] = Counter()
        self.asides = self.inside = 0

    def _break(self) -> None:
        if self.text:
            if line := " ".join("".join(self.text).split()):
                self.lines.append((line, self.inside > 0))
            self.text = []

    def _end(self, tags: frozenset[str], closed: frozenset[str], alone: bool = False) -> bool:
        """End the innermost open element of ``tags``, with all in it unless ``alone``."""
        if not any(self.tags[tag] for tag in tags):
            return False
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                upto = k + 1 if alone else len(self.open)
                for tag, aside, main, _ in self.open[k:upto]:
                    self.tags[tag] -= 1
                    self.asides -= aside
                    self.inside -= main
                del self.open[k:upto]
                return True
            if self.open[k][0] in closed:
                return False
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._break()
        if tag in _ENDS_P:
            self._end(frozenset(("p",)), _CLOSED)
        if tag in _ENDS:
            while self._end(*_ENDS[tag]):
                pass
        if tag in VOID or tag in ("html", "head", "body"):
            return
        values = {k: v or "" for k, v in attrs}
        self.number += 1
        main = tag in MAIN or "main" in values.get("role", "").lower().split()
        named = tag == "form" or not main and _marked(values)
        if main:
            self.around["article" if tag == "article" else "main"].update(n for *_, n in self.open if n)
        aside = (tag in ASIDE and tag != "form" or tag == "header" and not self.inside or "hidden" in values
                 or named and self.number not in self.spared)
        self.open.append((tag, aside, main, self.number if named else 0))
        self.tags[tag] += 1
        self.asides += aside
        self.inside += main

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._break()
        if tag in ASIDE | MAIN or tag in ("table", "header", "section"):
            closed = frozenset()
        else:
            closed = _LISTS if tag == "li" else _TABLE if tag in _CELLS | _GROUPS else _CLOSED
        # Tags of inline elements and forms may cross those of others, which then stay open.
        self._end(frozenset((tag,)), closed, alone=tag in INLINE or tag == "form")

    def handle_data(self, data: str) -> None:
        if not self.asides:
            self.text.append(data)

    def close(self) -> None:
        super().close()
        self._break()


def _parsed(html: str, spared: set[int]) -> _Lines:
    parser = _Lines(spared)
    parser.feed(html)
    parser.close()
    return parser


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """Lines of text on a page, and whether each lies inside the marked article.

    What holds the main element is no aside, whatever its name.  Neither is what holds the
    page's only articles, unless they are shorter than the text elsewhere: then they are
    comments or previews of other pages.
    """
    found = _parsed(html or "", set())
    if found.around["main"]:
        found = _parsed(html or "", found.around["main"])
    if found.around["article"] and not any(inside for _, inside in found.lines):
        other = _parsed(html or "", found.around["main"] | found.around["article"])
        if sum(len(line) for line, inside in other.lines if inside) >= sum(len(line) for line, _ in found.lines):
            found = other
    return found.lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of the two lists.

    The table of lengths is kept as bits: bit i of row j is clear where line i of ``a`` makes the
    subsequence with the first j lines of ``b`` longer.  Only every so many rows are stored and
    those between are worked out again, so pages of 20,000 lines take a few megabytes.
    """
    start = len(os.path.commonprefix([a, b]))
    end = len(os.path.commonprefix([a[start:][::-1], b[start:][::-1]]))
    x, y = a[start:len(a) - end], b[start:len(b) - end]
    common = set(x) & set(y)
    at, x = [start + i for i, line in enumerate(x) if line in common], [line for line in x if line in common]
    y = [line for line in y if line in common]
    places: dict[str, list[int]] = {}
    for i, line in enumerate(x):
        places.setdefault(line, []).append(i)
    full, step = (1 << len(x)) - 1, math.isqrt(len(y)) + 1

    @functools.lru_cache(maxsize=step)
    def mask(line: str) -> int:
        bits = bytearray(len(x) // 8 + 1)
        for i in places[line]:
            bits[i >> 3] |= 1 << (i & 7)
        return int.from_bytes(bits, "little")

    def rows_after(row: int, lines: list[str]) -> list[int]:
        rows = [row]
        for line in lines:
            equal = row & mask(line)
            row = (row + equal | row - equal) & full
            rows.append(row)
        return rows

    stored = [full]
    for k in range(0, len(y), step):
        stored.append(rows_after(stored[-1], y[k:k + step])[-1])
    found, i = set(range(start)) | set(range(len(a) - end, len(a))), len(x)
    for k in reversed(range(0, len(y), step)):
        rows = rows_after(stored[k // step], y[k:k + step])
        j = len(rows) - 1
        while i and j:
            if rows[j] >> (i - 1) & 1:
                i -= 1
            elif not rows[j - 1] >> (i - 1) & 1:
                j -= 1
            else:
                i, j = i - 1, j - 1
                found.add(at[i])
    return found


def template_lines(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> set[int]:
    """Places of the lines that a page shares with its neighbour.

    A neighbour that has all of the page's lines shows nothing about the template.
    """
    shared = shared_lines([line for line, _ in lines], [line for line, _ in neighbour or ()])
    return set() if len(shared) == len(lines) else shared


def main_text(lines: list[tuple[str, bool]], template: set[int]) -> str:
    """A page's text without the lines of its template.

    What the comparison found is checked against a marked article: its lines are text although a
    neighbour has them too, and lines around it are none although no neighbour has them.
    """
    marked = any(inside for _, inside in lines)
    return " ".join(line for i, (line, inside) in enumerate(lines) if (inside if marked else i not in template))


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64()),
                     ("n_shared_lines", pa.int64())])
_EDGES = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("host", pa.string()), ("path", pa.string()),
                    ("html", pa.string()), ("wanted", pa.bool_())])
#: Bytes of waiting pages that a worker keeps in memory; more go to a temporary file.
HELD_BYTES = 16 << 20


class _Page(NamedTuple):
    page_id: int
    url: str | None
    host: str
    path: str
    html: str | None
    lines: list[tuple[str, bool]]

    def result(self, neighbours: list[_Page]) -> dict:
        nearest = max(neighbours, key=lambda other: len(os.path.commonprefix([other.path, self.path])), default=None)
        template = template_lines(self.lines, nearest and nearest.lines)
        text = main_text(self.lines, template)
        return {"page_id": self.page_id, "url": self.url, "text": text, "n_chars": len(text),
                "n_shared_lines": len(template)}

    def edge(self, wanted: bool) -> dict:
        return dict(zip(_EDGES.names, (*self[:5], wanted), strict=True))


def look(lines: list[tuple[str, bool]]) -> set[tuple[str, ...]]:
    """Runs of five words in a page's paragraphs; in all of its lines if none has ten words."""
    split = [line.split() for line, _ in lines]
    words = [word for line in [own for own in split if len(own) >= 10] or split for word in line]
    return set(zip(*(words[k:] for k in range(5)), strict=False)) or {tuple(words)}


def near_copies(a: set[tuple[str, ...]], b: set[tuple[str, ...]]) -> bool:
    """Whether two looks have a third of their runs in common, as two edits of one text may have."""
    return 3 * len(a & b) >= len(a | b)


@dataclass
class _Run:
    """Pages of a host in a row, each a near copy of the first or of the one before it.

    ``looks`` are those of the first and the last page; ``waiting`` has the pages to be judged.
    """

    host: str
    looks: list[set[tuple[str, ...]]]
    before: _Page | None
    at_start: bool
    last: _Page
    waiting: IO[bytes] = field(default_factory=lambda: tempfile.SpooledTemporaryFile(HELD_BYTES))

    def pages(self) -> Iterator[_Page]:
        end = self.waiting.tell()
        self.waiting.seek(0)
        while self.waiting.tell() < end:
            yield _Page(*pickle.load(self.waiting))
        self.waiting.close()


def _judged(batches: Iterator[pa.RecordBatch], part: bool, edges: bool) -> Iterator[dict]:
    """Results for sorted pages, which are all pages or ``part`` of them.

    A part leaves out pages that have nothing but near copies of their host beside them, if
    the host may go on in another part.  With ``edges`` it gives those pages instead, and the
    ones that they may have to be compared with.
    """
    run, runs = None, 0

    def settled(after: _Page | None, at_end: bool) -> Iterator[dict]:
        neighbours = [page for page in (run.before, after) if page]
        is_open = part and not neighbours and (run.at_start or at_end)
        if edges == is_open:
            for page in run.pages():
                yield page.edge(True) if edges else page.result(neighbours)

    for batch in batches:
        rows = zip(*(batch.column(k).to_pylist() for k in ("page_id", "url", "host", "path", "html")), strict=True)
        wanted = [True] * batch.num_rows if part else batch.column("wanted").to_pylist()
        for row, is_wanted in zip(rows, wanted, strict=True):
            page = _Page(*row, page_lines(row[4]))
            if not page.lines:
                if is_wanted and not edges:
                    yield page.result([])
                continue
            own, same_host = look(page.lines), run is not None and run.host == page.host
            if not same_host or not any(near_copies(own, other) for other in run.looks):
                if run:
                    yield from settled(page if same_host else None, False)
                run, runs = _Run(page.host, [own, own], run.last if same_host else None, not runs, page), runs + 1
                if edges and runs <= 2:
                    yield page.edge(False)
            run.last, run.looks[1] = page, own
            if is_wanted:
                pickle.dump(tuple(page), run.waiting)
    if run:
        yield from settled(None, True)
        if edges:
            yield from (page.edge(False) for page in (run.before, run.last) if page)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 100)):
        yield pa.RecordBatch.from_pylist(some, schema=schema)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars, n_shared_lines) for every row of ``pages`` (page_id, url, html).

    Every page is compared with a neighbour; ``n_shared_lines`` counts the lines that both have.
    Lines are the text of block elements, white space turned into single spaces, and are
    joined by a space.  Null, empty and textless pages have an empty text.  Pages without a
    url form a host of their own.  A page whose host has no others, or near copies of it only,
    is compared with none and keeps all lines.  Rows that repeat a page are copies of each
    other.  Other columns are ignored; no rows, no result.

    Pages are range-partitioned by host and path, so a large host fills many partitions.
    Pages that have only near copies beside them in their partition are judged by host, among
    the pages at the partitions' edges.
    """
    order = "host", "path", "page_id"
    result = "page_id long, url string, text string, n_chars long, n_shared_lines long"
    ranged = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", url_host(F.col("url")).alias("host"),
                           url_path(F.col("url")).alias("path"), "html")
              .repartitionByRange(partitions(pages), *order).sortWithinPartitions(*order))
    edges = ranged.mapInArrow(lambda batches: _batches(_judged(batches, part=True, edges=True), _EDGES),
                              "page_id long, url string, host string, path string, html string, wanted boolean")
    return ranged.mapInArrow(lambda batches: _batches(_judged(batches, part=True, edges=False), _SCHEMA), result).union(
        edges.repartition("host").sortWithinPartitions(*order).mapInArrow(
            lambda batches: _batches(_judged(batches, part=False, edges=False), _SCHEMA), result))
