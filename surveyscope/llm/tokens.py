"""Token ids of whole texts from a published vocabulary file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# A blank with something on either side; what stands around others is told from runs of white space.
CUT = re.compile(r"(?<=\S) (?=\S)")
# Marks that are tokens of their own after letters and digits, except after a letter whose lower case ends in a mark.
MARKS = ".,;:!?"
REMEMBERED = 1_000_000


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """32-bit token ids of texts.

    No token reaches across a single blank into the word before it, so the ids
    of a text are those of its words in turn, each with its blank. Words repeat
    far more often than texts; each is encoded once and remembered, up to a
    fixed number.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.marks = {mark: self.encode(mark) for mark in MARKS}

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[-1] in MARKS and word[:-1].isalnum() and word[-2] != "\u0130":
            return self[word[:-1]] + self.marks[word[-1]]
        ids = self.encode(" " + word)
        if len(word) < 100:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        words = text.split(" ")
        if "" in words:
            words = CUT.split(text)
        return self.encode(words[0]) + b"".join(map(self.__getitem__, words[1:]))


@lru_cache(1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def encoded(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """(doc_id, part, start, n_tokens, ids) of every row, ``end_id`` appended.

    ``ids`` holds 16-bit ids where the vocabulary has at most 65,536 entries,
    else 32-bit ones. ``start`` counts the ids before the row in its partition
    ``part``. A null text is empty.
    """
    narrow = Tokenizer.from_file(path).get_vocab_size() <= 1 << 16

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, start = encoder(path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                ids = np.concatenate([np.frombuffer(words.ids(text), "<u4"), end])
                rows.append((doc_id, part, start, len(ids), ids.astype("<u2" if narrow else "<u4").tobytes()))
                start += len(ids)
            yield pd.DataFrame(rows, columns=["doc_id", "part", "start", "n_tokens", "ids"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .mapInPandas(run, "doc_id long, part int, start long, n_tokens long, ids binary")


def numbers(ids: bytes, n_tokens: int) -> np.ndarray:
    """The ids of one encoded row as 32-bit numbers."""
    return np.frombuffer(ids, f"<u{len(ids) // n_tokens}").astype("<u4")
