"""Result comparison helpers: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("survey_responses", "sites", "theme_keywords", "theme_questions", "likert_scale",
          "sentiment_scale", "stop_words", "channels")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_rows, duck_rows_, tol: float = 1e-6) -> list[str]:
    """Differences between two row multisets (floats compared with ``tol``)."""
    a, b = normalise(spark_rows), normalise(duck_rows_)
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y):
            out.append(f"widths differ: {x} vs {y}")
            continue
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > tol:
                    out.append(f"{x} vs {y}")
                    break
            elif u != v:
                out.append(f"{x} vs {y}")
                break
        if len(out) > 10:
            break
    return out
