"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

INPUTS = (
    "problem_scores", "student", "exam", "exam_question", "exam_question_point", "exam_questiontype",
    "syllabus_points", "syllabus_top_point", "questiontype_analysis", "score_interval", "sheet_lines",
)
# Columns whose values are not fixed by a result's definition (the run time).
UNFIXED = {"createtime"}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUTS:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6) -> str | None:
    """None when both frames hold the same rows (floats within ``rel``), else a message."""
    a_cols = [c for c in spark_pdf.columns if c not in UNFIXED]
    b_cols = [c for c in duck_pdf.columns if c not in UNFIXED]
    if a_cols != b_cols:
        return f"columns differ: {a_cols} vs {b_cols}"
    a, b = rows(spark_pdf, a_cols), rows(duck_pdf, b_cols)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(a_cols, x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=1e-9):
                    return f"row {i} col {c}: {u} vs {v}\n{x}\n{y}"
            elif isinstance(v, float) and isinstance(u, int):
                if not math.isclose(float(u), v, rel_tol=rel, abs_tol=1e-9):
                    return f"row {i} col {c}: {u} vs {v}"
            elif u != v:
                return f"row {i} col {c}: {u!r} vs {v!r}\n{x}\n{y}"
    return None
