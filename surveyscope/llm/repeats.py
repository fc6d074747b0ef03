"""Passages that occur more than once in a corpus, found and removed byte by byte.

A sorted list of all suffixes finds repeats, but sorting a whole corpus moves
it many times over. Here content decides which short pieces can share a passage:

1. Every window of ``length`` bytes picks an anchor, its smallest hashed
   k-gram. Equal windows pick equal anchors, so neighbouring windows with one
   anchor travel as one region, and regions whose anchor is unique are done.
2. Regions around one anchor are aligned at it and indexed together, column by
   column from the right: each round inserts one symbol per region into the
   collection's Burrows-Wheeler order and updates the common prefixes between
   neighbours. A prefix of ``length`` bytes is a repeat.

Spark's exchange files carry the regions from one step to the next.

Passages counted in words are found by the same anchors, over words instead of
bytes: windows around an anchor that occurs once are done, all others are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.tables import partitions, read, stored

LENGTH = 400
REGIONS = 8192
ROWS = 8192  # of regions that a task hands on at once
AT_ONCE = 1 << 19
SYMBOLS = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15

BACK = pow(BASE, -1, 1 << 64)
CHARS_AT_ONCE = 1 << 20

# Scripts written without blanks: about 2 Chinese or Japanese characters make a
# word, about 4 Thai, Lao, Tibetan, Burmese or Khmer ones.
PAIRED = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
QUARTERED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff"
SPACE, MARK, LETTER, PAIR, QUARTER = range(5)
SILENT = 8  # added to characters of those scripts that are no letters, such as vowel signs


def _grams(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes or word hashes, joined from runs of doubling length."""
    parts, step, power = [], 1, BASE
    run, left = SYMBOLS[data] if data.dtype == np.uint8 else data, size
    while True:
        if left & 1:
            parts.append((run, step, power))
        left >>= 1
        if not left:
            break
        run = run[:-step] * np.uint64(power) + run[step:]
        step, power = 2 * step, power * power % (1 << 64)
    count, at = len(data) - size + 1, 0
    total = np.zeros(count, np.uint64)
    for run, step, power in parts:
        total = total * np.uint64(power) + run[at:at + count]
        at += step
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ total >> np.uint64(29)


def anchors(whole: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first window, last window, anchor place, anchor hash) of all regions of a text, in batches.

    Of equal hashes in a window the leftmost is the anchor. Very long texts are
    taken in overlapping slices; a region cut by a slice becomes two.
    """
    size = length // 4
    span, low = length - size + 1, np.uint64((1 << 20) - 1)
    for start in range(0, max(len(whole) - length + 1, 0), AT_ONCE):
        grams = _grams(whole[start:start + AT_ONCE + length - 1], size)
        least, step = grams & ~low | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * step <= span:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        if span > step:
            least = np.minimum(least[:step - span], least[span - step:])
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        last = np.append(first[1:], len(place)) - 1
        yield first + start, last + start, place[first] + start, grams[place[first]].view(np.int64)


def _regions(docs: DataFrame, length: int) -> DataFrame:
    """(doc, text, first, last, place, anchor, content) of every region; content is a hash of its bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            # One body at a time leaves the batch, so that a task holds no second copy of it.
            for doc, body in zip(batch["doc"].to_pylist(), batch["body"]):
                value = body.as_py()
                text = _key(value)
                for first, last, place, anchor in anchors(np.frombuffer(value, np.uint8), length):
                    content = [xxhash.xxh3_64_intdigest(value[a:b + length], p - a) for a, b, p in zip(first.tolist(), last.tolist(), place.tolist())]
                    held.append((np.full(len(first), doc), np.full(len(first), text), *(x.astype(np.int32) for x in (first, last, place)),
                                 anchor, np.array(content, np.uint64).view(np.int64)))
                    n += len(first)
                    if n >= ROWS:
                        yield joined(held)
                        held, n = [], 0
        if held:
            yield joined(held)

    def joined(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], ["doc", "text", "first", "last", "place", "anchor", "content"])

    return _bodies(docs).where(F.octet_length("body") >= length) \
        .mapInArrow(run, "doc long, text long, first int, last int, place int, anchor long, content long")


def _batched(run, rows: int = 50_000):
    """Join the small frames of ``run`` into larger ones."""
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for frame in run(batches):
            held.append(frame)
            n += len(frame)
            if n >= rows:
                yield pd.concat(held, ignore_index=True)
                held, n = [], 0
        if held:
            yield pd.concat(held, ignore_index=True)

    return joined


def _key(body: bytes) -> int:
    return xxhash.xxh3_64_intdigest(body) - (1 << 63)


def _bodies(docs: DataFrame) -> DataFrame:
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long")).alias("doc")
    return docs.select(doc, F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8").alias("body"))


def _squeezed(docs: DataFrame) -> DataFrame:
    """(row, doc, text, body): the other columns, and the body compressed for its way through an exchange."""
    @F.arrow_udf("struct<text: bigint, body: binary>")
    def run(bodies: pa.Array) -> pa.Array:
        pack, keys, packed = zstandard.ZstdCompressor(level=1), [], []
        for body in bodies:
            value = body.as_py()
            keys.append(_key(value))
            packed.append(pack.compress(value))
        return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array(packed, pa.binary())], ["text", "body"])

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row")
    body = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    return docs.select(row, F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long")).alias("doc"), run(body).alias("packed")) \
        .select("row", "doc", "packed.*")


def repeated_starts(groups: np.ndarray, bodies: list[bytes], places: np.ndarray, length: int) -> np.ndarray:
    """Which windows of aligned regions occur in another region of the same group.

    ``places`` is where each region's anchor starts. Row i, column j of the
    result tells of the window that starts j bytes after the widest left edge.
    """
    left, n = int(places.max()), len(bodies)
    width = max(left - p + len(b) for p, b in zip(places.tolist(), bodies))
    symbols = np.full((n, width), 256, np.int64)
    for i, (p, body) in enumerate(zip(places.tolist(), bodies)):
        symbols[i, left - p:left - p + len(body)] = np.frombuffer(body, np.uint8)
    symbols = np.ascontiguousarray(symbols.T)
    order = np.argsort(groups, kind="stable")
    group = np.unique(groups, return_inverse=True)[1] * 512
    found = np.zeros((width, n), bool)
    common = np.zeros(n + 1, np.int64)  # with the row before in this order
    for column in range(width - 1, -1, -1):
        key = (group + symbols[column])[order]
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        same = np.flatnonzero((key[1:] == key[:-1]) & (key[1:] & 511 != 256)) + 1
        fresh = np.zeros(n + 1, np.int64)
        if len(same):
            ends = np.stack([moved[same - 1] + 1, moved[same] + 1], 1).ravel()
            fresh[same] = np.minimum.reduceat(common, ends)[::2] + 1
        order, common = order[moved], fresh
        # Neighbours in the order with no row between them share their whole prefix.
        repeat = common >= length
        found[column, order[repeat[:-1] | repeat[1:]]] = True
    return found.T


def _spans(starts: np.ndarray, length: int) -> list[int]:
    """Flat (from, to) pairs of the bytes that windows at ``starts`` cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)] + length], 1).ravel().tolist()


def repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, text, spans) of the documents with bytes covered by a repeated string of ``length`` bytes."""
    spark = docs.sparkSession
    regions = _regions(docs, length)
    # Anchors that occur once hold no repeat; one content around an anchor is a repeat as a whole.
    known = stored(regions.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
                   .where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("whole")), "anchors")
    regions = stored(regions.join(known, "anchor"), "regions")
    whole = regions.where("whole").select("doc", "text", F.array("first", F.col("last") + length).alias("spans"))

    # One document speaks for all regions of equal content; equal regions repeat as a whole too.
    open_ = regions.where("not whole").groupBy("anchor", "content").agg(F.min(F.struct("doc", "text", "first", "last", "place")).alias("at"), F.count("*").alias("n"))
    open_ = stored(open_.select("anchor", "content", "n", "at.*"), "contents")
    copied = open_.where("n > 1").select("anchor", "content", F.array(F.lit(0), F.col("last") - F.col("first") + length).alias("found"))
    sizes = open_.groupBy("anchor").agg(F.count("*").alias("rivals"))
    wanted = open_.join(stored(sizes, "rivals"), "anchor").groupBy("doc", "text") \
        .agg(F.collect_list(F.struct("anchor", "content", "first", "last", "place", "rivals")).alias("cuts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for body, cuts in zip(batch["body"], batch["cuts"]):
                body = zstandard.decompress(body)
                yield pd.DataFrame([(c["anchor"], c["content"], c["place"] - c["first"], c["rivals"], body[c["first"]:c["last"] + length]) for c in cuts],
                                   columns=["anchor", "content", "place", "rivals", "body"])

    bodies = _squeezed(docs).join(wanted, ["doc", "text"]).select("body", "cuts") \
        .mapInPandas(_batched(cut, 10_000), "anchor long, content long, place int, rivals long, body binary")
    bodies = stored(bodies, "bodies")

    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["anchor", "content"])
        places = rows["place"].to_numpy()
        starts = repeated_starts(rows["anchor"].to_numpy(), list(rows["body"]), places, length)
        left = places.max()
        found = [_spans(np.flatnonzero(s) - left + p, length) for s, p in zip(starts, places)]
        return pd.DataFrame({"anchor": rows["anchor"], "content": rows["content"], "found": found})[[bool(f) for f in found]]

    schema = "anchor long, content long, found array<int>"
    bins = partitions(spark, open_.count(), REGIONS)
    some = bodies.where(F.col("rivals") <= REGIONS).withColumn("bin", F.pmod(F.xxhash64("anchor"), F.lit(bins))).groupBy("bin").applyInPandas(index, schema)
    partly = some.union(_crowded(bodies.where(F.col("rivals") > REGIONS), length)).union(copied)
    partly = regions.where("not whole").join(stored(partly, "found"), ["anchor", "content"]) \
        .select("doc", "text", F.transform("found", lambda x: x + F.col("first")).alias("spans"))
    return whole.union(partly).groupBy("doc", "text").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _crowded(bodies: DataFrame, length: int) -> DataFrame:
    """Repeats around an anchor with too many different regions for one task.

    Their windows are counted one by one, by hash, which combines before the
    exchange and needs no region to meet another.
    """
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, content, body in zip(batch["anchor"], batch["content"], batch["body"]):
                hashes = [xxhash.xxh3_64_intdigest(body[i:i + length]) for i in range(len(body) - length + 1)]
                yield pd.DataFrame({"anchor": anchor, "content": content, "start": range(len(hashes)), "window": np.array(hashes, np.uint64).view(np.int64)})

    rows = bodies.mapInPandas(_batched(windows), "anchor long, content long, start int, window long").distinct()
    often = stored(rows.groupBy("window").count().where("count > 1").select("window"), "windows")
    starts = rows.join(often, "window").groupBy("anchor", "content").agg(F.array_sort(F.collect_list("start")).alias("starts"))
    return starts.select("anchor", "content", F.flatten(F.transform("starts", lambda s: F.array(s, s + length))).alias("found"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(row, n_bytes, n_removed, n_spans, kept) of every row of ``docs``.

    ``row`` holds the columns of ``docs`` but text, ``kept`` the bytes that stay.
    Removed is each byte covered by a string of ``length`` bytes that also
    starts elsewhere, in the same document or another; overlapping strings
    count, and all are judged on the texts as given. Strings never cross
    documents. Null and empty texts have no bytes; each of several equal rows
    loses what the others repeat.
    """
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def run(bodies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [_cut(zstandard.decompress(b), s) for b, s in zip(bodies, spans)]
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    both = _squeezed(docs).join(repeats(docs, length), ["doc", "text"], "left")
    return both.select("row", run("body", "spans").alias("cut")).select("row", "cut.*")


def _cut(body: bytes, spans: np.ndarray | None) -> tuple[int, int, int, bytes]:
    """(bytes, removed bytes, removed runs, rest) of a body without its spans, flat (from, to) pairs."""
    spans = np.asarray(spans if spans is not None else [], np.int64).reshape(-1, 2)
    out, at, runs = [], 0, 0
    for start, stop in spans[np.argsort(spans[:, 0], kind="stable")].tolist():
        if start > at or not runs:
            out.append(body[at:start])
            runs += 1
        at = max(at, stop)
    kept = b"".join([*out, body[at:]])
    return len(body), len(body) - len(kept), runs, kept


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """The kind and a random number of every character."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(every), MARK, np.uint8)
    for kind, pattern in ((LETTER, r"\w+"), (SPACE, r"\s+"), (PAIR, f"[{PAIRED}]+"), (QUARTER, f"[{QUARTERED}]+")):
        for m in re.finditer(pattern, every):
            part = kinds[m.start():m.end()]
            part[:] = np.where(part == MARK, kind + SILENT, kind) if kind >= PAIR else kind
    return kinds, np.random.default_rng(2).integers(0, 1 << 63, len(every), np.uint64) * np.uint64(2) + np.uint64(1)


class Passages(NamedTuple):
    """The units of some texts, and the shortest passage of over so many words from each unit on."""

    codes: np.ndarray   # the characters of all texts, a line feed after each
    starts: np.ndarray  # where each unit starts and ends there
    ends: np.ndarray
    last: np.ndarray    # the last unit of the passage from each unit on
    whole: np.ndarray   # whether that passage ends within its text


def _units(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, quarters of a word) of all units.

    A unit is one character of a script without blanks, or a word less the
    marks around it, or marks that stand alone between blanks.
    """
    letters = np.flatnonzero(kinds == LETTER)
    run = np.cumsum((kinds == SPACE) | (kinds >= PAIR), dtype=np.int32)[letters]
    new = np.flatnonzero(run[1:] != run[:-1]) + 1
    starts, ends = letters[np.append(0, new)[:len(letters)]], letters[np.append(new, len(letters))[:len(letters)] - 1] + 1
    edges = np.flatnonzero(np.diff((kinds == MARK) | (kinds >= SILENT), prepend=False, append=False))
    a, b = edges[::2], edges[1::2]
    alone = (kinds[a] == MARK) & ((a == 0) | (kinds[a - 1] == SPACE)) & (kinds[np.minimum(b, len(kinds) - 1)] == SPACE)
    a, b = a[alone], b[alone]
    single = np.flatnonzero(kinds >= PAIR)
    if len(a) and len(single):
        at = np.searchsorted(a, single, "right") - 1
        single = single[(at < 0) | (single >= b[at])]
    size = np.concatenate([np.full(len(starts) + len(a), 4), np.where(kinds[single] % SILENT == PAIR, 2, 1)])
    starts, ends = np.concatenate([starts, a, single]), np.concatenate([ends, b, single + 1])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], size[order]


def passages(texts: list[str], words: int) -> Passages:
    codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le"), np.uint32)
    starts, ends, size = _units(_characters()[0][codes])
    total = np.append(0, np.cumsum(size))
    last = np.searchsorted(total, total[:-1] + 4 * words, "right") - 1
    stops = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))  # each text's units end there
    return Passages(codes, starts, ends, last, last < np.repeat(stops, np.diff(stops, prepend=0)))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(29)


def _hashes(found: Passages) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every unit, and of every passage's characters, from running sums over characters and units."""
    codes, starts, ends, last, whole = found
    sums = np.append(np.uint64(0), np.cumsum(_characters()[1][codes] * _powers(BASE, len(codes))))
    back = _powers(BACK, len(codes))[starts]
    units = _mixed((sums[ends] - sums[starts]) * back)
    # A passage is its units with what stands behind each, and its last unit.
    spaced = _mixed((sums[np.append(starts[1:], len(codes))] - sums[starts]) * back)
    sums = np.append(np.uint64(0), np.cumsum(spaced * _powers(BASE, len(spaced))))
    first = np.flatnonzero(whole)
    windows = np.zeros(len(starts), np.uint64)
    windows[first] = _mixed((sums[last[first]] - sums[first]) * _powers(BACK, len(starts))[first] + _mixed(units[last[first]]))
    return units, windows


def _word_regions(docs: DataFrame, words: int, whole: bool) -> DataFrame:
    """(anchor) of every run of passages with one anchor; if ``whole``, also where they are and their hashes."""
    def regions(ids: list[int], texts: list[str]) -> Iterator[pa.RecordBatch]:
        found = passages(texts, words)
        units, windows = _hashes(found)
        begins = np.searchsorted(found.starts, np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]))
        if whole:
            ids, keys = np.array(ids, np.int64), np.array([_key(t.encode()) for t in texts], np.int64)
        # A passage holds more than ``words`` units, so its first ones choose the anchor.
        for first, last, _, anchor in anchors(units, words + 1):
            # Passages that end within their text are the first ones of its units.
            inside = np.append(0, np.cumsum(found.whole[first[0]:last[-1] + 1]))
            count = inside[last + 1 - first[0]] - inside[first - first[0]]
            some = np.flatnonzero(count)
            columns = {"anchor": anchor[some]}
            if whole:
                kept = np.flatnonzero(found.whole[first[0]:last[-1] + 1]) + first[0]
                offsets = np.append(0, np.cumsum(count[some]))
                start = kept[offsets[:-1]]
                text = np.searchsorted(begins, start, "right") - 1
                columns |= {"doc": ids[text], "text": keys[text], "first": (start - begins[text]).astype(np.int32),
                            "windows": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(windows[kept].view(np.int64)))}
            yield pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch["doc"].to_pylist(), batch["body"].to_pylist()):
                ids.append(doc)
                texts.append(text)
                size += len(text)
                if size >= CHARS_AT_ONCE:
                    yield from regions(ids, texts)
                    ids, texts, size = [], [], 0
            if texts:
                yield from regions(ids, texts)

    body = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(0).cast("long"))
    return docs.select(doc.alias("doc"), body.alias("body")) \
        .mapInArrow(run, "anchor long" + ", doc long, text long, first int, windows array<long>" * whole)


def without_passages(docs: DataFrame, words: int) -> DataFrame:
    """(row, kept) of every row of ``docs``: the text without repeated passages of over ``words`` words.

    ``row`` holds the columns of ``docs`` but text. A passage goes from the start
    of a word to the end of one and is repeated if the same characters stand
    elsewhere, in the same document or another. Null texts are empty; each of
    several equal rows loses what the others repeat.
    """
    known = stored(_word_regions(docs, words, False).groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    windows = _word_regions(docs, words, True).join(known, "anchor", "left_semi") \
        .select("doc", "text", "first", F.posexplode("windows").alias("at", "window")) \
        .select("doc", "text", (F.col("first") + F.col("at")).alias("start"), "window")
    windows = stored(windows, "windows")
    often = stored(windows.groupBy("window").count().where("count > 1").select("window"), "repeated")
    found = windows.join(often, "window", "left_semi").groupBy("doc", "text").agg(F.collect_set("start").alias("found"))

    @F.pandas_udf("string")
    def run(bodies: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_without(zstandard.decompress(b).decode(), f, words) for b, f in zip(bodies, found)], dtype=object)

    return _squeezed(docs).join(found, ["doc", "text"], "left").select("row", run("body", "found").alias("kept"))


def _without(text: str, found: np.ndarray | None, words: int) -> str:
    """The text without the passages that start at the words ``found``."""
    if found is None:
        return text
    all_ = passages([text], words)
    found, out, at = np.sort(found), [], 0
    for start, end in zip(all_.starts[found].tolist(), all_.ends[all_.last[found]].tolist()):
        out.append(text[at:start])
        at = end
    return "".join([*out, text[at:]])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document.

    ``text`` reads the bytes that stay; a character that lost some of its bytes
    shows as a replacement character there.
    """
    return without_repeats(read(spark, tables_dir, "documents")) \
        .select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
