"""File-system helpers over the Hadoop FileSystem API of the session.

Jobs that publish tables use these to test for commit markers and to write
small pointer files, on whatever shared storage the cluster uses (HDFS,
object stores, or a local folder in tests).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from surveyscope.session import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def _numbered(spark: SparkSession, path: str) -> list[str]:
    """The complete texts written to ``path``, oldest first."""
    folder, _, name = path.rpartition("/")
    return [n for n in list_names(spark, folder) if n.startswith(f"{name}.") and n[len(name) + 1:].isdigit()]


def _read(spark: SparkSession, path: str) -> str:
    fs, p, _ = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text last written to ``path`` by ``write_text``, or None."""
    names = _numbered(spark, path)
    return _read(spark, f"{path.rpartition('/')[0]}/{names[-1]}") if names else None


def read_texts(spark: SparkSession, path: str) -> list[str]:
    """Every text ever written to ``path`` by ``write_text``, oldest first."""
    return [_read(spark, f"{path.rpartition('/')[0]}/{name}") for name in _numbered(spark, path)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text so that readers see the old or the new one, never none.

    Each write makes a new numbered file beside the earlier ones, complete
    before it takes its name; the highest number counts.
    """
    names = _numbered(spark, path)
    number = int(names[-1].rpartition(".")[2]) + 1 if names else 0
    fs, target, jvm = _fs(spark, f"{path}.{number:012d}")
    part = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.part")
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(part, target):
        raise OSError(f"could not write {path}")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_file(folder: str, name: str, chunks: Iterable[bytes]) -> int:
    """Write a file from a task and return its size.

    The bytes go to a name of this attempt's own and are renamed when complete,
    so a repeated or lost attempt never leaves half a file under ``name``.
    """
    store, root = arrow_fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    part = f"{root}/.{name}.{uuid.uuid4().hex}"
    size = 0
    with store.open_output_stream(part, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    store.move(part, f"{root}/{name}")
    return size


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for this run below the shared ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only, and nothing is computed twice.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
