"""Standalone SQL statements for the analysis results, from ``exam_analysis.sql``.

The SQL file states each result as plain SQL over views named after the
input tables; it serves as an independent specification to test the Spark
plans against (DuckDB dialect).
"""

from __future__ import annotations

import functools
import os
import re

SQL_FILE = os.path.join(os.path.dirname(__file__), "exam_analysis.sql")


@functools.cache
def sections() -> dict[str, str]:
    """Named sections of the SQL file, in file order."""
    text = open(SQL_FILE, encoding="utf-8").read()
    parts = re.split(r"^-- name: (\w+)\s*$", text, flags=re.M)
    out: dict[str, str] = {}
    for name, body in zip(parts[1::2], parts[2::2]):
        out[name] = body.strip()
    return out


def statement(name: str) -> str:
    """``name`` as one statement: the sections before it as CTEs, then its query."""
    secs = sections()
    names = list(secs)
    idx = names.index(name)
    ctes = ",\n".join(f"{n} AS (\n{secs[n]}\n)" for n in names[:idx])
    head = f"WITH {ctes}\n" if ctes else ""
    return f"{head}SELECT * FROM (\n{secs[name]}\n)"


def names() -> list[str]:
    return list(sections())
