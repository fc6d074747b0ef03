"""Token-id files compressed with a range asymmetric numeral system (rANS).

One frequency table, counted over all documents, serves every file. A file is
a run of independent blocks of whole documents in ascending doc_id order:

    block   header, doc ids, document lengths, start states, code words
    header  magic, documents, tokens, code words, crc32 of the ids

The places of the blocks are the checkpoints: each block decodes by itself,
in any task, and proves its checksum.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.tables import new_folder, open_file, part_starts, partitions, read, stored
from surveyscope.llm.tokens import encoded, numbers, vocabulary
from surveyscope.sources.storage import write_file

END_ID = 0
LANES = 1024
PRECISION = 20
BLOCK_TOKENS = 1 << 19
HEADER = struct.Struct("<4sqqqI")
MAGIC = b"rANS"
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


def frequencies(counts: np.ndarray, precision: int = PRECISION) -> np.ndarray:
    """Scale counts to shares of 2**precision, at least 1 for every id that occurs."""
    total, used = int(counts.sum()), counts > 0
    if not total:
        return np.zeros(len(counts), np.int64)
    room = (1 << precision) - int(used.sum())
    if room < 0:
        raise ValueError(f"{used.sum()} ids need more than {precision} bits of precision")
    shares = (counts / total * room).astype(np.int64) + used
    shares[np.argmax(counts)] += (1 << precision) - int(shares.sum())
    return shares


def encode(ids: np.ndarray, shares: np.ndarray, precision: int = PRECISION) -> tuple[np.ndarray, np.ndarray]:
    """(start states, code words) of a block; id i belongs to lane i % LANES."""
    ends = np.cumsum(shares)
    f, c = shares[ids].astype(np.uint64), (ends - shares)[ids].astype(np.uint64)
    states, words = np.full(LANES, LOW), []
    bits, limit = np.uint64(precision), np.uint64(63 - precision)
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES) if len(ids) else ():
        share, first = f[at:at + LANES], c[at:at + LANES]
        x = states[:len(share)]
        full = x >= share << limit
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> WORD, x)
        q, r = np.divmod(x, share)
        states[:len(share)] = (q << bits) + r + first
    return states, np.concatenate(words[::-1]) if words else np.empty(0, "<u4")


def decode(states: np.ndarray, words: np.ndarray, n: int, shares: np.ndarray, slots: np.ndarray,
           precision: int = PRECISION) -> np.ndarray:
    """The ``n`` ids of a block; ``slots`` names the id that owns each share of the range."""
    starts = (np.cumsum(shares) - shares).astype(np.uint64)
    wide, states, out, at = shares.astype(np.uint64), states.copy(), np.empty(n, "<u4"), 0
    bits, mask = np.uint64(precision), np.uint64((1 << precision) - 1)
    for i in range(0, n, LANES):
        x = states[:min(LANES, n - i)]
        slot = x & mask
        ids = slots[slot]
        out[i:i + LANES] = ids
        x = wide[ids] * (x >> bits) + slot - starts[ids]
        short = x < LOW
        k = int(short.sum())
        x[short] = x[short] << WORD | words[at:at + k]
        at += k
        states[:len(x)] = x
    return out


def pack_block(doc_ids: list[int], docs: list[np.ndarray], shares: np.ndarray) -> bytes:
    ids = np.concatenate(docs)
    states, words = encode(ids, shares)
    return b"".join([HEADER.pack(MAGIC, len(docs), len(ids), len(words), zlib.crc32(ids.astype("<u4"))),
                     np.array(doc_ids, "<i8").tobytes(), np.fromiter(map(len, docs), "<i8").tobytes(),
                     states.astype("<u8").tobytes(), words.tobytes()])


def unpack_block(data: bytes, shares: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(doc ids, their token ids) of a block; raises ValueError if it is damaged."""
    magic, n_docs, n, n_words, crc = HEADER.unpack_from(data)
    at, parts = HEADER.size, []
    for kind, size in (("<i8", n_docs), ("<i8", n_docs), ("<u8", LANES), ("<u4", n_words)):
        parts.append(np.frombuffer(data, kind, size, at))
        at += parts[-1].nbytes
    ids = decode(parts[2], parts[3], n, shares, slots)
    if magic != MAGIC or zlib.crc32(ids) != crc:
        raise ValueError("damaged block")
    return parts[0], np.split(ids, np.cumsum(parts[1])[:-1])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> tuple[DataFrame, np.ndarray]:
    """Write the ids of every document; return (block index, frequency table).

    Files in name order hold the documents in ascending doc_id order. The index
    has one row a block: file, offset, size, start (the ids of all documents
    before it) and n_tokens. Null and empty texts are one end id. Rows that
    repeat a doc_id are written each; a row without a doc_id is left out, as
    nothing could name it on reading. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism * 4, size >> 25)
    ordered = docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    tokens = stored(encoded(ordered, tokenizer_file, end_id), "tokens")

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for n, data in zip(batch["n_tokens"], batch["ids"]):
                own = np.bincount(numbers(data, n), minlength=len(counts))
                own[:len(counts)] += counts
                counts = own
        yield pd.DataFrame({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    # At most one count for each entry of the vocabulary comes to the driver.
    found = tokens.select("n_tokens", "ids").mapInPandas(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in found), default=0) + 1, np.int64)
    for row in found:
        counts[row["id"]] = row["n"]
    shares = frequencies(counts)
    table = spark.sparkContext.broadcast(shares)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(b["part"].tolist(), b["start"].tolist(), b["doc_id"].tolist(), b["n_tokens"].tolist(), b["ids"]))
        for part, run in groupby(rows, itemgetter(0)):
            first = next(run)
            name, index = f"{part:06d}-{first[1]:015d}.tokens", []
            write_file(folder, name, _blocks(chain([first], run), table.value, index))
            yield pd.DataFrame(index, columns=["offset", "size", "start", "n_tokens"]).assign(part=part, file=name)

    index = stored(tokens.mapInPandas(write, "part int, file string, offset long, size long, start long, n_tokens long"), "token-index")
    index = index.join(F.broadcast(part_starts(index, "n_tokens")), "part")
    return index.select("file", "offset", "size", (F.col("base") + F.col("start")).alias("start"), "n_tokens"), shares


def _blocks(rows: Iterator[tuple], shares: np.ndarray, index: list) -> Iterator[bytes]:
    """Blocks of whole documents, each noted in ``index`` as it is made."""
    offset, held = 0, []
    for row in chain(rows, [None]):
        if held and (row is None or row[1] + row[3] - start > BLOCK_TOKENS):
            block = pack_block([h[0] for h in held], [h[1] for h in held], shares)
            index.append((offset, len(block), start, sum(len(h[1]) for h in held)))
            offset, held = offset + len(block), []
            yield block
        if row is not None:
            if not held:
                start = row[1]
            held.append((row[2], numbers(row[4], row[3])))


def read_token_files(index: DataFrame, folder: str, shares: np.ndarray) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files, block by block in parallel."""
    spark = index.sparkSession
    table = spark.sparkContext.broadcast(shares)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = np.repeat(np.arange(len(table.value), dtype="<u4"), table.value)
        for batch in batches:
            for name, offset, size, start in zip(batch["file"], batch["offset"], batch["size"], batch["start"]):
                with open_file(folder, name) as f:
                    doc_ids, docs = unpack_block(f.read_at(size, offset), table.value, slots)
                sizes = np.fromiter(map(len, docs), np.int64)
                yield pd.DataFrame({"doc_id": doc_ids, "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes,
                                    "ids": [d.tobytes() for d in docs]})

    spread = index.repartition(partitions(spark, index.count(), 16), F.xxhash64("file", "offset"))
    return spread.mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back, and describe what each holds."""
    folder = new_folder(spark, "token-files")
    index, shares = write_token_files(read(spark, tables_dir, "documents"), folder, tokenizer_file or vocabulary("byte_bpe_50k.json"))
    return read_token_files(index, folder, shares).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
