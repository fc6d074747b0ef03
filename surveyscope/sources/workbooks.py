"""Ingest a folder of survey export workbooks (.xlsx) into a typed table.

Workbooks are read with Spark's ``binaryFile`` source and decoded on the
executors with ``mapInArrow``, each file in one task: an .xlsx file is a zip
archive of XML parts, so the first sheet is found through the workbook and
its relationships, and its cells are read with the shared-string table.
Cells come out as text; Spark then casts them to the declared column types.

Row identity is ``(source_file, row_number)``: the file name and the data
row's position below the header row (1 for the first data row), which is
the same on every run over the same files.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple
from xml.etree import ElementTree as ET

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyscope.sources.tables import RESPONSE_SCHEMA

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Text cells read as missing values (the usual spreadsheet missing markers).
NULL_MARKERS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])

_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# What follows the reference of a cell as spreadsheet programs write it.
_CELL_END = re.compile(r'(?: s="[0-9]+")?(?: t="([A-Za-z]+)")?(/?)>')
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&amp;": "&"}
PIECE = 1 << 21  # bytes of a sheet read at once

# The tags of a plain sheet, and which may follow each.
ROW, CELL, EMPTY, VALUE, INLINE, TEXT, TEXT_END, INLINE_END, VALUE_END, CELL_END, ROW_END = range(11)
_TAGS = {"<v>": VALUE, "<is>": INLINE, "<t>": TEXT, '<t xml:space="preserve">': TEXT, "</t>": TEXT_END,
         "</is>": INLINE_END, "</v>": VALUE_END, "</c>": CELL_END, "</row>": ROW_END}
_FOLLOWS = np.zeros((11, 11), bool)
for _tag, _next in {ROW: [CELL, EMPTY, ROW_END], CELL: [VALUE, INLINE], EMPTY: [CELL, EMPTY, ROW_END], VALUE: [VALUE_END], INLINE: [TEXT],
                    TEXT: [TEXT_END], TEXT_END: [INLINE_END], INLINE_END: [CELL_END], VALUE_END: [CELL_END],
                    CELL_END: [CELL, EMPTY, ROW_END], ROW_END: [ROW]}.items():
    _FOLLOWS[_tag, _next] = True


class Cells(NamedTuple):
    """Some rows of a sheet: their numbers, and row, column and place in ``values`` of each cell."""

    numbers: np.ndarray
    row: np.ndarray
    column: np.ndarray
    place: np.ndarray
    values: pa.Array


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of all <t> elements below ``node`` (plain or rich text)."""
    return "".join(t.text or "" for t in node.iter(_q("t")))


def first_sheet_path(archive: zipfile.ZipFile) -> str:
    """Archive path of the workbook's first sheet, following its relationship."""
    workbook = ET.fromstring(archive.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_q('sheets')}/{_q('sheet')}")
    rid = sheet.get(f"{{{REL_NS}}}id")
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no relationship for its first sheet")


def shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ET.fromstring(archive.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(_q("si"))]


def _cell_value(c, strings: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "s":
        v = c.find(_q("v"))
        text = strings[int(v.text)] if v is not None and v.text is not None else ""
        return None if text in NULL_MARKERS else text
    if kind == "inlineStr":
        node = c.find(_q("is"))
        text = _text_of(node) if node is not None else ""
        return None if text in NULL_MARKERS else text
    v = c.find(_q("v"))
    value = v.text if v is not None else None
    if kind == "str" and value in NULL_MARKERS:
        return None
    if kind == "b" and value is not None:
        return "true" if value == "1" else "false"
    if kind == "e":
        return None
    return value


def _slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between ascending ``starts`` and ``ends``."""
    if not len(starts):
        return pa.array([], pa.string())
    # Every other text of this array lies between two of the wanted ones.
    offsets = np.stack([starts, ends], 1).ravel().astype(np.int32)
    every = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
    return every.take(pa.array(np.arange(0, len(offsets), 2)))


def _known(texts: pa.Array, code: Callable[[str], int]) -> np.ndarray:
    """``code`` of every text, called once for each different one."""
    found = texts.dictionary_encode()
    return np.array([code(t) for t in found.dictionary.to_pylist()] or [0], np.int8)[found.indices.to_numpy()]


def _plain_cells(piece: bytes, shared: pa.Array) -> Cells | None:
    """The cells of a piece of a sheet, or None if it holds anything but plain rows and cells."""
    if b"\r" in piece or b"&#" in piece:
        return None
    piece.decode()
    data = np.frombuffer(piece, np.uint8)
    start, end = np.flatnonzero(data == ord("<")), np.flatnonzero(data == ord(">"))
    if len(start) != len(end) or (start >= end).any() or (end[:-1] >= start[1:]).any():
        return None
    first, second = data[start + 1], data[start + 2]
    is_row, is_cell = (first == ord("r")) & (second == ord("o")), (first == ord("c")) & (second == ord(" "))
    numbers = np.array(re.findall(rb'<row r="([0-9]{1,9})"(?:[^>]*[^>/])?>', piece), dtype="S9").astype(np.int64)
    if len(numbers) != is_row.sum():
        return None
    tags = np.full(len(start), ROW)
    others = np.flatnonzero(~is_row & ~is_cell)
    tags[others] = _known(_slices(piece, start[others], end[others] + 1), lambda t: _TAGS.get(t, -1))

    cells = np.flatnonzero(is_cell)
    row, at = np.cumsum(is_row)[cells] - 1, start[cells]
    if (row < 0).any() or (data[at + 3] != ord("r")).any() or (data[at + 5] != ord('"')).any():
        return None
    # Up to three letters name the column; the row's own number follows.
    letters = np.stack([data[at + 6], data[at + 7], data[at + 8]]).astype(np.int64) - 64
    letters = np.where(np.logical_and.accumulate((letters > 0) & (letters < 27)), letters, 0)
    count, column = (letters > 0).sum(0), letters[0]
    for more in letters[1:]:
        column = np.where(more > 0, column * 26 + more, column)
    digits = np.char.str_len(numbers.astype("S9")) if len(numbers) else numbers
    close = at + 6 + count + digits[row]
    if (count == 0).any() or (close >= end[cells]).any() or (data[close] != ord('"')).any():
        return None

    def kind(text: str) -> int:
        found = _CELL_END.fullmatch(text)
        known = {None: 0, "n": 0, "s": 1, "inlineStr": 2}.get(found[1]) if found else None
        return -1 if known is None else known + 4 * (found[2] == "/")

    kinds = _known(_slices(piece, close + 1, end[cells] + 1), kind)
    tags[cells] = np.where(kinds >= 4, EMPTY, CELL)
    if (kinds < 0).any() or (tags < 0).any() or len(tags) and (tags[0] != ROW or tags[-1] != ROW_END) or not _FOLLOWS[tags[:-1], tags[1:]].all():
        return None
    inline = kinds == 2
    if (inline != (tags[np.minimum(cells + 1, len(tags) - 1)] == INLINE))[kinds < 4].any():
        return None
    # A value stands behind its cell's second tag, an inline text behind the third.
    opened = cells + np.where(kinds >= 4, 0, np.where(inline, 2, 1))
    begins = end[opened] + 1
    ends = np.where(kinds >= 4, begins, start[np.minimum(opened + 1, len(start) - 1)])
    values = _slices(piece, begins, ends)

    by_index, as_text = np.flatnonzero((kinds == 1) & (ends > begins)), np.flatnonzero(inline)
    texts = values.take(pa.array(as_text))
    if b"&" in piece:
        for entity, mark in _ENTITIES.items():
            texts = pc.replace_substring(texts, entity, mark)
    place = np.arange(len(cells))
    place[by_index] = len(cells) + np.arange(len(by_index))
    place[as_text] = len(cells) + len(by_index) + np.arange(len(as_text))
    strings = shared.take(values.take(pa.array(by_index)).cast(pa.int64()))
    # Cells without a value are missing, like texts that are a missing marker.
    return Cells(numbers, row, column - 1, place, pa.concat_arrays([_without(values, [""]), strings, _without(texts, NULL_MARKERS)]))


def _without(texts: pa.Array, missing: Iterable[str]) -> pa.Array:
    return pc.if_else(pc.is_in(texts, pa.array(list(missing), pa.string())), pa.scalar(None, pa.string()), texts)


def _plain_pieces(sheet, strings: list[str]) -> Iterator[Cells | None]:
    """The cells of a plainly written sheet, piece by piece; None where it is not plain."""
    shared = pa.array([None if s in NULL_MARKERS else s for s in strings], pa.string())
    rest, inside = b"", False
    while piece := sheet.read(PIECE):
        rest += piece
        if not inside:
            head, inside, rows = rest.partition(b"<sheetData>")
            if not inside:
                continue
            if f'xmlns="{MAIN_NS}"'.encode() not in head or b"<!" in head or b"encoding=" in head and b'encoding="UTF-8"' not in head:
                yield None
            rest = rows
        cut = rest.rfind(b"</row>") + len(b"</row>")
        if cut >= len(b"</row>"):
            yield _plain_cells(rest[:cut], shared)
            rest = rest[cut:]
    if not inside or b"<row" in rest:
        yield None


def iter_sheet_cells(data: bytes, rows_at_once: int = 10_000) -> Iterator[Cells]:
    """The cells of the first sheet, some rows at a time, header first.

    Sheets have millions of cells. Plainly written ones are read as whole
    columns of tags; from the first other piece on, an XML parser takes over.
    Either way memory stays bounded by a piece of the sheet plus the shared
    strings.  Text cells that are empty or a missing marker are null.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        strings, path, n = shared_strings(archive), first_sheet_path(archive), 0
        with archive.open(path) as sheet:
            for cells in _plain_pieces(sheet, strings):
                if cells is None:
                    break
                yield cells
                n += len(cells.numbers)
            else:
                return
        with archive.open(path) as sheet:
            rows = islice(_parsed_rows(sheet, strings), n, None)
            while some := list(islice(rows, rows_at_once)):
                found = [(i, column, value) for i, (_, cells) in enumerate(some) for column, value in cells.items()]
                row, column = (np.array([f[k] for f in found], np.int64) for k in (0, 1))
                yield Cells(np.array([number for number, _ in some], np.int64), row, column, np.arange(len(found)), pa.array([f[2] for f in found], pa.string()))


def iter_sheet_rows(data: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """``(row_number, {column: text})`` for every row of the first sheet, header first.

    Absent cells are missing from the row's dict.
    """
    for cells in iter_sheet_cells(data):
        rows: list[dict[int, str | None]] = [{} for _ in cells.numbers]
        for row, column, value in zip(cells.row.tolist(), cells.column.tolist(), cells.values.take(pa.array(cells.place)).to_pylist()):
            rows[row][column] = value
        yield from zip(cells.numbers.tolist(), rows)


def _parsed_rows(sheet, strings: list[str]) -> Iterator[tuple[int, dict[int, str | None]]]:
    """The rows of any sheet; each row element is released once read."""
    for _, row in ET.iterparse(sheet, events=("end",)):
        if row.tag != _q("row"):
            continue
        cells: dict[int, str | None] = {}
        for pos, c in enumerate(row.iter(_q("c"))):
            ref = c.get("r")
            col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
            cells[col] = _cell_value(c, strings)
        yield int(row.get("r")), cells
        row.clear()


def sheet_rows(data: bytes) -> tuple[list[str], list[tuple[int, dict[int, str | None]]]]:
    """Header names and ``(row_number, {column: text})`` data rows of the first sheet."""
    rows = iter_sheet_rows(data)
    header: list[str] = []
    out: list[tuple[int, dict[int, str | None]]] = []
    header_row = None
    for r, cells in rows:
        if header_row is None:
            width = max(cells) + 1 if cells else 0
            header = [cells.get(i) or f"column_{i + 1}" for i in range(width)]
            header_row = r
            continue
        out.append((r - header_row, cells))
    return header, out


def read_workbooks(spark: SparkSession, folder: str, schema: T.StructType = RESPONSE_SCHEMA,
                   pattern: str = "*.xlsx") -> DataFrame:
    """One typed row per data row of each workbook's first sheet under ``folder``.

    Columns: ``source_file``, ``row_number`` and the columns of ``schema``
    (matched to the header by name; absent ones are null).
    """
    names = schema.names
    text_schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("row_number", T.LongType())]
        + [T.StructField(n, T.StringType()) for n in names])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name, header = posixpath.basename(path.as_py()), None
                for cells in iter_sheet_cells(content.as_py()):
                    if not len(cells.numbers):
                        continue
                    # The place of every cell's value by column and row; -1 where there is no cell.
                    places = np.full((cells.column.max(initial=-1) + 1, len(cells.numbers)), -1)
                    places[cells.column, cells.row] = cells.place
                    begin = 0
                    if header is None:
                        begin, header = 1, cells.numbers[0]
                        width = cells.column[cells.row == 0].max(initial=-1) + 1
                        titles = [cells.values[p].as_py() if p >= 0 else None for p in places[:width, 0].tolist()]
                        index = {title or f"column_{i + 1}": i for i, title in enumerate(titles)}
                    if begin < len(cells.numbers):
                        yield frame(name, index, cells.numbers[begin:] - header, places[:, begin:], cells.values)

    def frame(name: str, index: dict[str, int], numbers: np.ndarray, places: np.ndarray, values: pa.Array) -> pa.RecordBatch:
        absent = np.full(len(numbers), -1)
        found = [places[index[n]] if index.get(n, len(places)) < len(places) else absent for n in names]
        return pa.RecordBatch.from_arrays([pa.array([name] * len(numbers), pa.string()), pa.array(numbers),
                                           *(values.take(pa.array(f, mask=f < 0)) for f in found)], ["source_file", "row_number", *names])

    # Spark deals whole files out to tasks by their sizes.
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "false").load(folder).select("path", "content"))
    text = files.mapInArrow(decode, text_schema)
    typed = [F.col("source_file"), F.col("row_number")]
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            typed.append(c.alias(f.name))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            # Integral cells may be written as '12' or '12.0'.
            typed.append(c.cast("decimal(38,10)").cast(f.dataType).alias(f.name))
        else:
            typed.append(c.cast(f.dataType).alias(f.name))
    return text.select(*typed)
