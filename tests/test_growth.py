"""Marker effects against a dense solution, study plans against all choices, and mastery over a looped tree, on made-up rows."""

import itertools
import random

import numpy as np
import pytest

from examlens.operators import growth, severity


def test_marker_effects_match_a_dense_solution(spark):
    rng = random.Random(1)
    strict = {f"m{k}": rng.uniform(-0.2, 0.2) for k in range(7)}
    rows = []
    for exam in range(5):
        ease = [rng.uniform(0.2, 0.8) for _ in range(6)]
        for student in range(25):
            for q in range(6):
                if rng.random() < 0.85:
                    # in the last exam one marker has each question to themselves
                    marker = f"m{q}" if exam == 4 else f"m{(student // 5 + q + exam) % 7}"
                    rows.append((f"E{exam}", f"s{student}", f"E{exam}q{q}", marker, ease[q] + strict[marker] + student / 50 + rng.gauss(0, 0.05)))
    columns = [{r: i for i, r in enumerate(sorted({f(r) for r in rows}))} for f in (lambda r: r[:2], lambda r: r[2], lambda r: r[3])]
    design = np.zeros((len(rows) + 7, sum(map(len, columns))))
    for i, r in enumerate(rows):
        at = 0
        for names, key in zip(columns, (r[:2], r[2], r[3]), strict=True):
            design[i, at + names[key]] = 1
            at += len(names)
    design[len(rows) + np.arange(7), -7 + np.arange(7)] = 10**0.5
    solved = np.linalg.lstsq(design, np.array([r[4] for r in rows] + [0] * 7), rcond=None)[0][-7:]
    unused = [("E0", "s0", "q", "m0", None), ("E0", "s0", "q", None, 0.5)]
    got = severity.marker_severity(spark.createDataFrame(rows + unused, "examid string, studentid string, problemid string, markerid string, problemrate double"))
    for r in got.collect():
        given = [x[4] for x in rows if x[3] == r["markerid"]]
        assert r["cells"] == len(given) and r["meanrate"] == pytest.approx(np.mean(given))
        assert r["fairrate"] == pytest.approx(np.mean(given) - solved[columns[2][r["markerid"]]], abs=1e-4)
    assert got.count() == 7


def test_best_plan_within_hours(spark):
    rng = random.Random(2)
    rows, plans = [], {}
    for s in range(40):
        plans[f"s{s}"] = [(f"p{i}", rng.choice([0.5, 1.0, 1.5, 2.0, 3.0, 4.5, None]), rng.choice([0.1, 0.2, 0.3, 1.0, 2.5])) for i in range(rng.randint(1, 8))]
        rows += [("E", "C", f"s{s}", p, t, g, i + 1) for i, (p, t, g) in enumerate(plans[f"s{s}"])]
    plans["s"] = [("p", 9.0, 5.0)]
    rows.append(("E", "C", "s", "p", 9.0, 5.0, 1))
    df = spark.createDataFrame(rows, "examid string, classesid string, studentid string, pointid string, t_value double, differencescore double, rank int")
    for r in growth.plan_within_hours(df).collect():
        items = [x for x in plans[r["studentid"]] if x[1] is not None]
        choices = [c for n in range(len(items) + 1) for c in itertools.combinations(items, n) if sum(x[1] for x in c) <= 4]
        gain, hours = max((round(sum(x[2] for x in c), 9), -sum(x[1] for x in c)) for c in choices)
        assert (round(r["gain"], 9), r["hours"]) == (gain, -hours)
        assert r["points"] in [[x[0] for x in c] for c in choices if (round(sum(x[2] for x in c), 9), -sum(x[1] for x in c)) == (gain, hours)]


def test_points_in_a_loop_count_once(spark):
    tree = [("S", "a", "b"), ("S", "b", "c"), ("S", "c", "a"), ("S", "d", "c"), ("S", "e", "gone"), ("T", "a", None)]
    reach = growth.subtrees(spark.createDataFrame(tree, "syllabusid string, pointid string, parentid string"))
    got = {(r["syllabusid"], r["pointid"], r["above"]) for r in reach.collect()}
    assert got == {("S", x, y) for x in "abcd" for y in "abc"} | {("S", "d", "d"), ("S", "e", "e"), ("T", "a", "a")} and reach.count() == len(got)
