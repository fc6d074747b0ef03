"""The main text of web pages, by markup and by difference from the nearest page.

Pages of one site share their frame, and pages with close addresses share most
of it. Each page is compared with its nearest neighbour by URL path on the same
host; lines that both have in the same order are frame and are deleted. Lines
inside an element that the page itself marks as the article stay even then: the
same article often stands under two addresses. Where nothing is marked and most
of a page is shared, more neighbours tell the frame from a copied article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.tables import read

ARTICLE = {"article", "main"}
DROPPED = {"aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript", "script", "select", "style",
           "svg", "template", "textarea"}
DROPPED_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
                 "disclaimer", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
                 "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe", "toolbar"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
COPY_SHARE = 0.5
AROUND = 2


class Lines(HTMLParser):
    """Collects (line, marked as article) from a page, frame elements left out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.held: list[str] = []
        self.articles = 0
        self.dropped, self.depth = "", 0

    def break_line(self) -> None:
        if line := " ".join("".join(self.held).split()):
            self.lines.append((line, self.articles > 0))
        self.held.clear()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.dropped:
            if tag == self.dropped:
                self.depth += 1
            if tag not in ARTICLE or self.articles:
                return
            self.dropped = ""  # an element that was never closed does not swallow the article
        if tag not in INLINE:
            self.break_line()
        names = {n for k, v in attrs if k in ("class", "id") and v for n in v.lower().split()}
        if tag not in VOID and (tag in DROPPED and not (tag == "header" and self.articles) or names & DROPPED_NAMES):
            self.dropped, self.depth = tag, 1
        elif tag in ARTICLE:
            self.articles += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if not self.dropped and tag not in INLINE:
            self.break_line()

    def handle_endtag(self, tag: str) -> None:
        if self.dropped:
            if tag == self.dropped:
                self.depth -= 1
                if not self.depth:
                    self.dropped = ""
            elif tag in ARTICLE and self.articles:  # the article ends, whatever was left open in it
                self.dropped = ""
            if self.dropped or tag not in ARTICLE:
                return
        if tag not in INLINE:
            self.break_line()
        if tag in ARTICLE and self.articles:
            self.articles -= 1

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.held.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.break_line()
    return parser.lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``, by bit-parallel rows."""
    places: dict[str, int] = {}
    for i, line in enumerate(own):
        places[line] = places.get(line, 0) | 1 << i
    every = (1 << len(own)) - 1
    rows = [every]
    for line in other:
        row, same = rows[-1], places.get(line, 0)
        rows.append((row + (row & same) | row & ~same) & every)
    found, i, j = set(), len(own), len(other)
    while i and j:
        if own[i - 1] == other[j - 1]:
            found.add(i - 1)
            i, j = i - 1, j - 1
        elif rows[j] >> i - 1 & 1:
            i -= 1
        else:
            j -= 1
    return found


def text_of(lines: list[tuple[str, bool]], near: list[list[tuple[str, bool]]]) -> str:
    """The page's text without the unmarked lines that its neighbours, nearest first, share.

    A nearest neighbour that shares more than half of a page without marks is a
    copy of it or a sibling in a large frame. Then only lines go that several
    neighbours share, and more than half of them, unless that is the whole page.
    """
    loose = [i for i, (_, marked) in enumerate(lines) if not marked]

    def shared(page: list[tuple[str, bool]]) -> set[int]:
        return {loose[k] for k in shared_lines([lines[i][0] for i in loose], [t for t, marked in page if not marked])}

    frame = shared(near[0]) if loose and near else set()
    size = sum(len(lines[i][0]) for i in loose)
    if len(loose) == len(lines) and sum(len(lines[i][0]) for i in frame) > COPY_SHARE * size:
        often = Counter(frame)
        for page in near[1:]:
            often.update(shared(page))
        frame = {i for i, n in often.items() if n > 1 and 2 * n > len(near)}
        if len(frame) == len(lines):
            frame = set()
    return " ".join(t for i, (t, _) in enumerate(lines) if i not in frame)


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages``; text is empty where a page has none.

    Neighbours are the two pages before and after in path order within a host,
    those with the longer common path first; equal pages count as one.
    At the border between two partitions a page only sees its own side, so a
    host of any size is spread over tasks. A null html or url is empty;
    repeated rows each get a row; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Runs of equal pages: (host, path, lines, [(page_id, url)]); the first ``done`` have their text.
        runs, done = [], 0
        for batch in batches:
            out: list[tuple] = []
            for page_id, url, host, path, html in zip(*(batch[c].array for c in ("page_id", "url", "host", "path", "html"))):
                lines = page_lines(html)
                if runs and runs[-1][0] == host and runs[-1][2] == lines:
                    runs[-1][3].append((page_id, url))
                    continue
                runs.append((host, path, lines, [(page_id, url)]))
                if len(runs) > done + AROUND:
                    out += finish(runs, done)
                    done += 1
                if done > AROUND:
                    runs.pop(0)
                    done -= 1
            yield table(out)
        yield table([row for at in range(done, len(runs)) for row in finish(runs, at)])

    def finish(runs: list[tuple], at: int) -> Iterator[tuple]:
        host, path, lines, rows = runs[at]
        near = []
        for k in (k for step in range(1, AROUND + 1) for k in (at - step, at + step) if 0 <= k < len(runs)):
            if runs[k][0] == host and runs[k][2] != lines and all(runs[k][2] != p[2] for p in near):
                near.append(runs[k])
        near.sort(key=lambda p: -len(commonprefix([p[1], path])))
        text = text_of(lines, [p[2] for p in near])
        yield from ((page_id, url, text) for page_id, url in rows)

    def table(rows: list) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["page_id", "url", "text"]).astype({"page_id": "Int64"})

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    keyed = pages.select(F.col("page_id").cast("string"), F.col("url").cast("string"), F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
                         F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"), F.col("html").cast("string"))
    order = ["host", "path", "url", "page_id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return main_texts(read(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
