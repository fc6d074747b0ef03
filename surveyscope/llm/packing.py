"""Packing tokenised documents into training sequences: concatenate and cut."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.tables import part_starts, read, stored
from surveyscope.llm.tokens import encoded, numbers, vocabulary

SEQUENCE = 2048
END_ID = 1


def packed(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, length: int = SEQUENCE) -> DataFrame:
    """One row per piece of a document in a sequence, with the piece's token ids.

    All documents form one stream of tokens, cut every ``length`` tokens, so
    only the last sequence can need padding. The first pass tokenises and
    totals each partition; the prefix sums of the totals (one number per
    partition) give every document its place in the stream, and the second
    pass cuts the documents at the window borders.

    Columns: doc_id, start (the document's ids before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence) and ids (32-bit
    little-endian). A null or empty text is one end id. Rows that repeat a
    doc_id are packed each; a null doc_id stays null; other columns are ignored.
    """
    tokens = stored(encoded(docs, tokenizer_file, end_id), "tokens")
    bases = part_starts(tokens, "n_tokens")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, at, n, data in zip(batch["doc_id"].array, batch["at"], batch["n_tokens"], batch["ids"]):
                ids, first = numbers(data, n), 0
                while first < n:
                    sequence, offset = divmod(at + first, length)
                    size = min(length - offset, n - first)
                    rows.append((doc_id, first, size, n, sequence, offset, ids[first:first + size].tobytes()))
                    first += size
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]) \
                .astype({"doc_id": "Int64"})

    placed = tokens.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("start")).alias("at"), "n_tokens", "ids")
    return placed.mapInPandas(cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return piece_digests(packed(read(spark, tables_dir, "documents"), tokenizer_file or vocabulary("word_bpe_49k.json")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
