"""Fill-in-the-middle training texts.

A text is cut in two places between its words and its parts are reordered, so
that a model learns to write the middle from what stands before and after it.
The places where a cut may fall are kept as a compressed set of offsets. The
set is split into containers, each stored as a plain list, a bitmap or runs,
whichever is smallest, with the number of offsets before each container. The
n-th offset is then found by one search over containers and a select inside.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.tables import read

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
CONTAINER = 1 << 16
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


class Listed:
    """Offsets of one container as 16-bit numbers."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.offsets[k])


class Bitmap:
    """One bit for each place of a container."""

    def __init__(self, offsets: np.ndarray):
        bits = np.zeros(CONTAINER, np.uint8)
        bits[offsets] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")

    def select(self, k: int) -> int:
        ends = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        word = int(np.searchsorted(ends, k, "right"))
        left = k - (int(ends[word - 1]) if word else 0)
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[left])


class Runs:
    """First offset of each run of neighbours, with the number of offsets before it."""

    def __init__(self, offsets: np.ndarray, starts: np.ndarray):
        self.first, self.before = offsets[starts].astype(np.uint16), starts.astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.first[run]) + k - int(self.before[run])


class Boundaries:
    """The offsets at which the units of a text begin, and the offset of its end.

    A unit is a run of the letters A to Z in either case, or any other single
    character. Offsets count code points.
    """

    def __init__(self, text: str):
        self.containers: list[Listed | Bitmap | Runs] = []
        counts, inside = [], False
        for at in range(0, len(text), CONTAINER):
            points = np.frombuffer(text[at:at + CONTAINER].encode("utf-32-le", "surrogatepass"), "<u4")
            letters = (points | 32) - np.uint32(97) < 26
            within = letters & np.concatenate([[inside], letters[:-1]])
            offsets, inside = np.flatnonzero(~within), bool(letters[-1])
            self.containers.append(self.smallest(offsets))
            counts.append(len(offsets))
        self.length, self.ends = len(text), np.cumsum(counts, dtype=np.int64)

    @staticmethod
    def smallest(offsets: np.ndarray) -> Listed | Bitmap | Runs:
        starts = np.flatnonzero(np.diff(offsets, prepend=-2) != 1)
        listed, bitmap, runs = 2 * len(offsets), CONTAINER // 8, 4 * len(starts)
        if runs < min(listed, bitmap):
            return Runs(offsets, starts)
        return Listed(offsets) if listed <= bitmap else Bitmap(offsets)

    def __len__(self) -> int:
        """Number of units."""
        return int(self.ends[-1]) if len(self.ends) else 0

    def offset(self, units: int) -> int:
        """The offset after the first ``units`` units."""
        if units == len(self):
            return self.length
        k = int(np.searchsorted(self.ends, units, "right"))
        return k * CONTAINER + self.containers[k].select(units - (int(self.ends[k - 1]) if k else 0))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the document and the seed alone."""
    name = "" if doc_id is None else int(doc_id)
    digest = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearranged(doc_id: int | None, text: str | None, seed: int = 1, plain: int = PLAIN_PERCENT,
               suffix_first: int = SUFFIX_FIRST_PERCENT) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, code points of the prefix and of the middle, output) of one document."""
    text = text or ""
    places, (one, two, form, order) = Boundaries(text), draws(doc_id, seed)
    n = len(places)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or form % 100 >= 100 - plain:
        return n, "plain", None, None, text
    a, b = sorted((places.offset(one % (n + 1)), places.offset(two % (n + 1))))
    before, middle, after = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return n, "spm", a, b - a, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return n, "psm", a, b - a, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def infilling_texts(docs: DataFrame, seed: int = 1, plain: int = PLAIN_PERCENT, suffix_first: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row.

    ``plain`` percent of the documents stay as they are, and so do empty and
    null texts (output empty) and texts that hold one of the marks themselves.
    Of the others, ``suffix_first`` percent begin with their suffix. The cuts
    follow from doc_id and ``seed``, so a repeated row comes out the same; rows
    without a doc_id share their draws. Other columns are ignored.
    """
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].astype("Int64")
            rows = [rearranged(None if pd.isna(d) else d, t, seed, plain, suffix_first) for d, t in zip(ids, batch["text"])]
            out = pd.DataFrame(rows, columns=names).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
            yield out.assign(doc_id=ids.array)[["doc_id", *names]]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInPandas(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, MARKS)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text rebuilt from it."""
    texts = infilling_texts(read(spark, tables_dir, "documents"))
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
