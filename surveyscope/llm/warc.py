"""Web archives: write pages as WARC files and make every record readable alone.

Crawlers often leave archives as one gzip stream, which must be inflated from
the start to reach any record. The normaliser reads such a stream once, writes
each record as a gzip member of its own, and notes where each member lies.
"""

from __future__ import annotations

import base64
import gzip
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.tables import new_folder, open_file, partitions, read, stored
from surveyscope.sources.storage import write_file

REVISIT_BYTES = 1000
CHUNK = 1 << 20
ID = "<urn:x-page:{}>"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, sha1: str, refers_to: int | None) -> bytes:
    """One WARC record: the page's response, or a revisit of the page that has the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    target = "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {ID.format('' if page_id is None else page_id)}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {ID.format(refers_to)}", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """(headers in lower case, block) of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    fields = {k.lower(): v for k, v in fields.items()}
    return fields, rest[:int(fields["content-length"])]


def records(stream: Iterator[bytes]) -> Iterator[bytes]:
    """Cut a run of record bytes, given in chunks, into whole records."""
    held = bytearray()
    for chunk in stream:
        held += chunk
        while (end := held.find(b"\r\n\r\n")) >= 0:
            lengths = [line[15:] for line in bytes(held[:end]).split(b"\r\n") if line.lower().startswith(b"content-length:")]
            size = end + 4 + int(lengths[0]) + 4
            if len(held) < size:
                break
            yield bytes(held[:size])
            del held[:size]
    if held:
        raise ValueError("archive ends inside a record")


def inflate(file) -> Iterator[bytes]:
    """The bytes of a gzip file, whatever number of members it has."""
    member = zlib.decompressobj(31)
    while data := file.read(CHUNK):
        while data:
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)
            else:
                break


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to gzip archives of one stream each; return their (file) names.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one
    with the largest page_id is stored whole and the others refer to it. A null
    html is an empty payload. Rows that repeat that page_id are stored whole
    too; rows without a page_id are stored whole and never referred to.
    """
    page = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    page = page.withColumn("sha1", F.sha1("payload"))
    same = page.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("sha1") \
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first")
    page = page.join(stored(same, "same-payloads"), "sha1", "left")
    page = page.withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def stream() -> Iterator[bytes]:
            member = zlib.compressobj(1, zlib.DEFLATED, 31)
            for batch in batches:
                for page_id, url, payload, sha1, first in zip(*(batch[c].array for c in ("page_id", "url", "payload", "sha1", "refers_to"))):
                    yield member.compress(record(None if pd.isna(page_id) else int(page_id), url, payload, sha1, None if pd.isna(first) else int(first)))
            yield member.flush()

        name = f"crawl-{TaskContext.get().partitionId():06d}.warc.gz"
        write_file(folder, name, stream())
        yield pd.DataFrame({"file": [name]})

    columns = page.select(F.col("page_id").cast("string"), "url", "payload", "sha1", F.col("refers_to").cast("string"))
    return stored(columns.mapInPandas(run, "file string"), "archives")


def normalise(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives with one gzip member a record; return (file, offset, size) of every record.

    The same index lies beside each archive as a text file, one
    "offset size record-id" line a record.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["file"]:
                index, offset = [], 0

                def members() -> Iterator[bytes]:
                    nonlocal offset
                    with open_file(source, name) as file:
                        for item in records(inflate(file)):
                            member = gzip.compress(item, 6, mtime=0)
                            index.append((offset, len(member), parse(item)[0]["warc-record-id"]))
                            offset += len(member)
                            yield member

                write_file(target, name, members())
                write_file(target, f"{name}.idx", (f"{a} {n} {i}\n".encode() for a, n, i in index))
                yield pd.DataFrame({"file": name, "offset": [i[0] for i in index], "size": [i[1] for i in index]})

    spread = archives.repartition(partitions(archives.sparkSession, archives.count(), 1), "file")
    return stored(spread.mapInPandas(run, "file string, offset long, size long"), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read records at their offsets: page_id, url, record_type, payload_digest, payload_bytes, refers_to, html.

    A revisit has no html of its own; its digest and size are those of the whole payload.
    """
    def number(uri: str | None) -> int | None:
        digits = (uri or "")[len("<urn:x-page:"):-1]
        return int(digits) if digits else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, places in batch.groupby("file"):
                with open_file(folder, name) as file:
                    rows = []
                    for offset, size in zip(places["offset"], places["size"]):
                        fields, block = parse(gzip.decompress(file.read_at(size, offset)))
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        kind = fields["warc-type"]
                        rows.append((number(fields["warc-record-id"]), fields["warc-target-uri"], kind,
                                     base64.b32decode(fields["warc-payload-digest"][5:]).hex(), length, number(fields.get("warc-refers-to")),
                                     payload.decode() if kind == "response" else None))
                        if len(rows) == 500:
                            yield table(rows)
                            rows = []
                    yield table(rows)

    def table(rows: list) -> pd.DataFrame:
        names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "html"]
        return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    return index.mapInPandas(run, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, html string")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and describe every record read back."""
    raw, final = new_folder(spark, "crawl"), new_folder(spark, "warc")
    index = normalise(write_archives(read(spark, tables_dir, "pages"), raw), raw, final)
    return read_records(index, final).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
