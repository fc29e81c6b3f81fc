"""A plain-Python model of score-sheet parsing, used to check the Spark parser."""

from __future__ import annotations

import csv
import re

_WHOLE = re.compile(r"^[+-]?[0-9]+(\.0*)?$")
_NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_VALID = re.compile(r'^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$')


def fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def parse(lines: list[tuple[str, int, str]]):
    """(long rows, rejects) for (sheetname, lineno, line) tuples."""
    files: dict[str, dict[int, str]] = {}
    for s, n, l in lines:
        files.setdefault(s, {})[n] = l
    long_rows, rejects = [], []
    for s, f in files.items():
        header = fields(f[1]) if 1 in f else None
        accepted = []
        for n in sorted(f):
            line = f[n]
            if n < 3 or line.strip() == "":
                continue
            if header is None:
                rejects.append((s, n, line, "no_header"))
            elif not _VALID.match(line):
                rejects.append((s, n, line, "bad_quotes"))
            elif len(fields(line)) > len(header):
                rejects.append((s, n, line, "too_many_fields"))
            else:
                accepted.append((n, fields(line)))
        if header is None:
            continue
        cols: dict[int, int] = {}
        for pos, label in enumerate(header[4:], start=4):
            t = label.strip()
            if _WHOLE.match(t):
                cols.setdefault(int(float(t)), pos)
        parsed = []
        for n, fs in accepted:
            cells = {}
            for q, pos in cols.items():
                v = fs[pos].strip() if pos < len(fs) else ""
                if _NUMBER.match(v):
                    cells[q] = float(v)
            get = lambda i: fs[i] if i < len(fs) else None
            parsed.append((n, get(0), get(1), get(3), sum(cells.values()), cells))
        for n, ex, st, nm, total, cells in parsed:
            rank = sum(1 for p in parsed if p[4] >= total)
            for q, v in cells.items():
                long_rows.append((s, n, ex, st, nm, total, rank, q, v))
    return long_rows, rejects
