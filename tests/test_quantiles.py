"""Approximate exam quantiles: each value sits within 1% of n ranks of its exact position."""

import math

from examlens.plans import jobs


def test_quantile_positions(spark, small_dir):
    roster = jobs.class_roster(spark, small_dir).select("examid", "totalscore").toPandas()
    got = jobs.exam_total_quantiles(spark, small_dir).toPandas().set_index("examid")
    assert set(got.index) == set(roster["examid"])
    for exam, totals in roster.groupby("examid")["totalscore"]:
        values = sorted(totals)
        n = len(values)
        row = got.loc[exam]
        assert row["students"] == n
        slack = max(1, math.floor(0.01 * n))
        previous = -math.inf
        for p, col in [(0.1, "q10"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")]:
            v = row[col]
            target = max(1, math.ceil(p * n))
            # positions (1-based) where v stands; equal totals may stand anywhere in their run
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - slack <= target <= last + slack, (exam, col, v, target, first, last)
            assert v >= previous
            previous = v
