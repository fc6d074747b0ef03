"""DuckDB SQL stating what several reports return, used to test the Spark jobs.

Each ``<report>.sql`` file is a standalone query over the survey tables
registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def load(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
