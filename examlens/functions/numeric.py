"""Scalar helpers shared by all operators.

Rates and gaps often land exactly on a rounding tie (0.145, 0.29 x 100, ...),
where binary doubles drift to either side. Every rounding, truncation and
threshold therefore first *snaps* the double to 9 decimals as a DECIMAL
(half away from zero, on the shortest decimal form of the double), then rounds
or truncates the decimal. All helpers are built-in Spark expressions, so they
stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SNAP = "decimal(38,9)"


def snap(c: Column) -> Column:
    """Round a double to 9 decimals, half away from zero, as a DECIMAL."""
    return c.cast(SNAP)


def round_half_up(c: Column, digits: int) -> Column:
    """ROUND(c, digits) half away from zero after snapping; returns a double."""
    return F.round(snap(c), digits).cast("double")


def trunc_int(c: Column) -> Column:
    """Truncate toward zero after snapping; returns an int (NULL stays NULL)."""
    return snap(c).cast("long").cast("int")


def percent_int(c: Column) -> Column:
    """INT(c x 100): a whole percentage, truncated toward zero after snapping."""
    return trunc_int(c * F.lit(100.0))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (never an error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def recode_frequency(level: Column) -> Column:
    """Map an exam-frequency level to its weight.

    Levels 1, 2, 3, 4 weigh 1, 10, 50, 250. The recode works on the decimal
    text of the level, replacing every 2 by 10, then every 3 by 50, then
    every 4 by 250, so other values follow the same text rule (12 -> 110).
    """
    text = level.cast("string")
    text = F.replace(text, F.lit("2"), F.lit("10"))
    text = F.replace(text, F.lit("3"), F.lit("50"))
    text = F.replace(text, F.lit("4"), F.lit("250"))
    return text.try_cast("int")


def study_cost(x: Column) -> Column:
    """C(x) = x^3/3 - x^2/2 + x/4, the integral of (x - 1/2)^2.

    Raising a rate from s to b costs C(b) - C(s) in units of a point's
    teaching hours: progress is cheapest near 50% mastery and going from
    0 to 1 costs exactly one classhour budget.
    """
    return F.pow(x, 3) / 3.0 - F.pow(x, 2) / 2.0 + x / 4.0


def study_hours(s: Column, b: Column, classhour: Column) -> Column:
    """Hours to move a rate from s to b, in half-hour steps plus half an hour."""
    raw = (study_cost(b) - study_cost(s)) * F.lit(12.0) * classhour * F.lit(2.0)
    return F.round(snap(raw), 0).cast("double") / 2.0 + 0.5


def row_id(report: str, *keys: str | Column) -> Column:
    """Stable 32-hex-character row id from the report name and its key.

    NULL key parts are encoded distinctly from any string, so ids are
    distinct whenever keys are, and a rerun over the same input yields the
    same ids (safe to retry and to overwrite).
    """
    parts = [F.lit(report)]
    for k in keys:
        col = F.col(k) if isinstance(k, str) else k
        parts.append(F.coalesce(F.concat(F.lit("v"), col.cast("string")), F.lit("n")))
    return F.md5(F.concat_ws("\u001f", *parts))
