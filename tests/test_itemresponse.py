"""The response model against a plain minimisation of the same sum, on made-up answers."""

import numpy as np
import pytest

from examlens.operators.itemresponse import item_response


def _plain(student, question, rate):
    """(d, ln a) by gradient steps with momentum over all values at once."""
    n, m = student.max() + 1, question.max() + 1
    x, v = np.zeros(n + 2 * m), np.zeros(n + 2 * m)
    for _ in range(30000):
        t, d, log = x[:n], x[n : n + m], x[n + m :]
        a = np.exp(log[question])
        miss = 1 / (1 + np.exp(-a * (t[student] - d[question]))) - rate
        g = np.r_[np.bincount(student, a * miss, n) + t, np.bincount(question, -a * miss, m) + d,
                  np.bincount(question, a * (t[student] - d[question]) * miss, m) + 10 * log]
        v = 0.95 * v - 0.004 * g
        x = x + v
    assert np.abs(g).max() < 1e-6
    return x[n : n + m], x[n + m :]


def test_item_response_matches_a_plain_minimisation(spark):
    rng = np.random.default_rng(5)
    rows, want = [], {}
    for syllabus, (students, questions) in {"A": (60, 9), "B": (25, 5)}.items():
        student, question = (x.ravel() for x in np.meshgrid(np.arange(students), np.arange(questions)))
        some = rng.random(len(student)) < 0.8
        student, question = student[some], question[some]
        ease, sharp, skill = rng.normal(-1, 1, questions), rng.uniform(0.5, 2.5, questions), rng.normal(0.5, 1, students)
        rate = np.round(np.clip(1 / (1 + np.exp(-sharp[question] * (skill[student] - ease[question]))) + rng.normal(0, 0.1, len(student)), 0, 1), 2)
        if syllabus == "B":
            rate[question == 0] = 1.0  # a question that everyone got right
        d, log = _plain(student, question, rate)
        for q in range(questions):
            want[syllabus, f"q{q}"] = ((question == q).sum(), 1 / (1 + np.exp(np.exp(log[q]) * d[q])), np.exp(log[q]))
        rows += [(syllabus, f"s{s}", f"q{q}", float(r)) for s, q, r in zip(student, question, rate, strict=True)]
    got = item_response(spark.createDataFrame(rows, "syllabusid string, studentid string, problemid string, rate double")).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r["answers"], r["averagerate"], r["sharpness"]) == pytest.approx(want[r["syllabusid"], r["problemid"]], rel=3e-3)
