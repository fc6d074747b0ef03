"""Benchmark leaks: documents that hold a benchmark item, small edits allowed.

An item within ``e`` edits of a passage, cut into ``e + 1`` pieces, has at
least one piece that stands in the passage unchanged. So one pass finds exact
pieces, and only the text around a hit is compared with the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.tables import read

EDIT_SHARE = 0.05
ITEMS_AT_ONCE = 20_000


def clean(text: str | None) -> str:
    """Lower-cased text with single blanks, so layout and case are no edits."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """(offset, piece) of ``edits + 1`` pieces of nearly equal length."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def closest(item: str, text: str) -> tuple[int, int]:
    """(edits, end) of the passage of ``text`` nearest to ``item``, by Myers' bit-parallel distance."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    top, every = 1 << len(item) - 1, (1 << len(item)) - 1
    up, down, edits, best = every, 0, len(item), (len(item), 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & every, up & diagonal
        edits += bool(right & top) - bool(left & top)
        right, left = right << 1 & every, left << 1 & every
        up, down = left | ~(diagonal | right) & every, right & diagonal
        if edits < best[0]:
            best = edits, end
    return best


class Items:
    """A block of benchmark items, ready to search texts for."""

    def __init__(self, items: list[tuple[int, str]], share: float):
        self.items, self.finder = items, ahocorasick.Automaton()
        for n, (_, text) in enumerate(items):
            for at, piece in pieces(text, int(len(text) * share)):
                found = self.finder.get(piece, None)
                if found is None:
                    self.finder.add_word(piece, found := [])
                found.append((n, at, len(piece)))
        self.finder.make_automaton()
        self.share = share

    def search(self, text: str) -> Iterator[tuple[int, int]]:
        """(item_id, edits) of every item that the text holds."""
        text, looked_at, best = clean(text), set(), {}
        for last, found in self.finder.iter(text):
            for n, at, size in found:
                item = self.items[n][1]
                budget = int(len(item) * self.share)
                start = last + 1 - size - at
                # Starts are looked at in blocks, each once: one passage covers all that begin a budget around the block.
                block = start // (budget + 1)
                if best.get(n) == 0 or (n, block) in looked_at:
                    continue
                looked_at.add((n, block))
                start = block * (budget + 1)
                passage = text[max(0, start - budget):start + len(item) + 3 * budget]
                edits, _ = closest(item, passage)
                if edits <= budget and edits < best.get(n, budget + 1):
                    best[n] = edits
        return ((self.items[n][0], edits) for n, edits in best.items())


def leaks(docs: DataFrame, benchmark: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """(doc_id, item_id, edits) of every benchmark item found in a document.

    An item may differ by one edit in ``1 / share`` characters, letter case and
    white space aside. Items are searched for in blocks of fixed size, so a
    large benchmark means more passes, never a larger task. Null and empty texts
    and items match nothing; repeated rows each count; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    found, block = [], []

    def search(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            block = Items(shared.value, share)
            for batch in batches:
                rows = [(d, i, e) for d, t in zip(batch["doc_id"].array, batch["text"]) for i, e in block.search(t)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"]).astype({"doc_id": "Int64"})

        return texts.mapInPandas(run, "doc_id long, item_id long, edits int")

    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null").toLocalIterator():
        if text := clean(row["text"]):
            block.append((row["item_id"], text))
        if len(block) == ITEMS_AT_ONCE:
            found.append(search(block))
            block = []
    if block or not found:
        found.append(search(block))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document of the corpus holds."""
    return leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
