"""Extract the main text of web pages by comparing pages of one host.

Pages of a site are filled into one template, so the lines that a page shares with another
page of its host are the template's: menus, notices and footers. The page to compare with
is the one whose URL path is nearest, as it likely has the same template. Both pages'
lines are aligned by their longest common subsequence and the shared lines are deleted.

What a page marks is used as well. Text in elements for navigation, adverts, comments,
forms and the like goes even if no other page has it. Text in an ``article`` or ``main``
element stays even if another page has it too, since articles quote and copy each other;
if a page has such an element, all its other text goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others begin and end one.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_MAIN = {"article", "main"}
#: Elements that never hold main text.
_OTHER = set("aside audio button canvas dialog footer form head iframe menu nav noscript object select style script svg template textarea video".split())
#: Words in the class, id or role of an element that holds no main text.
_OTHER_NAMES = set(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus dialog footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
#: A new one of these ends an open one of the same group.
_ENDED_BY = [{"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
_NAME = re.compile(r"[a-z]+")
_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)"


class _Lines(HTMLParser):
    """The lines of a page, each with whether it lies in a main element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.text: list[str] = []
        # Open elements: tag, whether their text is left out, and whether it is main text.
        self.open: list[tuple[str, bool, bool]] = []

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.open[-1][2] if self.open else False))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in _INLINE:
            self.end_line()
            self.end_implied(tag)
        if tag in _VOID:
            return
        _, left_out, main = self.open[-1] if self.open else ("", False, False)
        named = {x for key, value in attrs if key in ("class", "id", "role") and value for x in _NAME.findall(value.lower())}
        marked = tag in _OTHER or bool(named & _OTHER_NAMES) or any(key == "hidden" for key, _ in attrs)
        # A page's header is none of its text, but that of an article holds the headline.
        marked |= tag == "header" and not main
        if tag in _MAIN and not marked and not main and not any(x in _OTHER for x, *_ in self.open):
            # The main element may lie in one that is named after something beside it.
            left_out, main = False, True
        self.open.append((tag, left_out or (marked and tag not in ("html", "body")), main))

    def end_implied(self, tag: str) -> None:
        group = next((x for x in _ENDED_BY if tag in x), {"p"})
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in group:
                del self.open[i:]
                return
            if self.open[i][0] not in _INLINE and not (self.open[i][0] == "p" and group != {"p"}):
                return

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in _INLINE and self.open[i][0] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """The lines of a page that may be main text, and whether the page marks them as such."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    main = [line for line, inside in parser.lines if inside]
    return (main, True) if main else ([line for line, _ in parser.lines], False)


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """The places in ``lines`` of a longest common subsequence with ``others``.

    Each row of the usual table is one integer whose bits tell where the length grows.
    """
    common = {*lines} & {*others}
    mine, theirs = [i for i, x in enumerate(lines) if x in common], [x for x in others if x in common]
    places: dict[str, int] = {}
    for i, at in enumerate(mine):
        places[lines[at]] = places.get(lines[at], 0) | 1 << i
    full = (1 << len(mine)) - 1
    row, rows = full, []
    for line in theirs:
        matched = row & places[line]
        row = ((row + matched) | (row - matched)) & full
        rows.append(row)
    out: set[int] = set()
    i, j = len(mine), len(rows)
    while i and j:
        if rows[j - 1] >> (i - 1) & 1:
            i -= 1
        elif j > 1 and not rows[j - 2] >> (i - 1) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            out.add(mine[i])
    return out


def without_template(lines: list[str], others: list[str]) -> list[str]:
    """``lines`` without those shared with another page.

    If they are half of the text or more, the other page is a copy and tells nothing.
    """
    shared = shared_lines(lines, others)
    if 2 * sum(len(lines[i]) for i in shared) >= sum(map(len, lines)):
        return lines
    return [x for i, x in enumerate(lines) if i not in shared]


def _nearness(path: str, other: str) -> int:
    """How many characters two paths begin with alike."""
    return next((i for i, (a, b) in enumerate(zip(path, other)) if a != b), min(len(path), len(other)))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` for each row of ``pages`` (with ``html``).

    Character references are decoded, white space inside a line becomes one blank, and lines
    are joined by a line feed. A NULL or empty page has an empty text. Pages are sorted by
    host and path over all tasks, so a host with most of the pages fills many tasks; each
    page is compared with the nearer one of its neighbours there. Pages without a URL are
    compared with none. Repeated rows are copies and keep their text.
    """
    parts = [F.lower(F.regexp_extract("url", _URL, 1)).alias("host"), F.regexp_extract("url", _URL, 2).alias("path")]
    by = ["host", "path", "page_id"]
    kind = dict(pages.dtypes)["page_id"]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = page = None  # each: host, path, lines, row
        for batch in batches:
            out = []
            for i in range(len(batch)):
                host, path, html = (batch[x][i].as_py() for x in ("host", "path", "html"))
                after = host, path or "", page_lines(html), batch.slice(i, 1).select(["page_id", "url"])
                if page:
                    out.append(_finished(before, page, after))
                before, page = page, after
            yield from out
        if page:
            yield _finished(before, page, None)

    rows = pages.select("page_id", "url", "html", *parts).repartitionByRange(*by).sortWithinPartitions(*by)
    return rows.mapInArrow(extracted, f"page_id {kind}, url string, text string, n_chars long")


def _finished(before: tuple | None, page: tuple, after: tuple | None) -> pa.RecordBatch:
    """The result of one page, compared with the nearer one of its neighbours on its host."""
    host, path, (lines, marked), row = page
    near = [x for x in (before, after) if x and host and x[0] == host]
    if near and not marked:
        lines = without_template(lines, max(near, key=lambda x: _nearness(path, x[1]))[2][0])
    text = "\n".join(lines)
    return pa.record_batch([*row.columns, pa.array([text]), pa.array([len(text)])], names=["page_id", "url", "text", "n_chars"])


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet"))
