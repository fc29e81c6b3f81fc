"""The hand-worked case: every headline number checked against values worked by hand."""

import pytest

import golden
from examlens.plans.analysis import ExamAnalysis
from examlens.sources.tables import with_tables


@pytest.fixture(scope="module")
def a(spark):
    return ExamAnalysis(with_tables(spark, golden.tables(spark)))


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_cells_clean_loads_and_remarks(a):
    cells = by(a.clean_score_cells, "studentid", "problemnumber")
    assert len(cells) == 13  # 11 answered cells, the unknown student, the off-paper number
    assert cells[("s2", 2)]["studentscore"] == 60.0 and cells[("s2", 2)]["studentname"] == "Bo"
    assert ("s3", 3) not in cells
    rejects = by(a.score_cell_rejects, "studentid", "problemnumber")
    assert rejects[("s3", 3)]["reason"] == "blank_score"
    assert rejects[("ghost", 1)]["reason"] == "unknown_student"
    assert rejects[("s1", 9)]["reason"] == "not_on_paper"


def test_roster_totals_and_worst_ranks(a):
    r = by(a.class_roster, "studentid")
    assert {s: (r[s]["totalscore"], r[s]["classrank"]) for s in r} == {
        # s1 also has 5 marks on a number not on the paper, which still count in the total
        "s1": (105.0, 2), "s2": (100.0, 3), "s3": (60.0, 4), "s4": (120.5, 1),
    }


def test_values_and_mastery(a):
    pv = by(a.point_values, "pointid")
    assert {p: pv[p]["pointscore"] for p in pv} == {"A": 70.0, "B": 30.0, "C": 50.0}
    tv = by(a.type_values, "questiontypeid")
    assert {t: tv[t]["questiontypescore"] for t in tv} == {"X": 65.0, "Y": 85.0}
    m = by(a.student_point_mastery, "studentid", "pointid")
    assert m[("s1", "A")]["pointrate"] == pytest.approx(55 / 70)
    assert m[("s2", "B")]["pointrate"] == pytest.approx(1.0)
    assert m[("s4", "C")]["pointrate"] == pytest.approx(0.61)
    assert ("s3", "C") not in m
    w = by(a.point_weights, "problemid", "pointid")
    assert w[("q2", "A")]["proportion"] == 0.5


def test_difficulty(a):
    d = by(a.problem_difficulty, "problemid")
    assert {q: (d[q]["studentscorerate_avg"], d[q]["problemtag"]) for q in d} == {
        "q1": (0.81, 1), "q2": (0.71, 1), "q3": (0.54, 0),
    }
    p = by(a.difficulty_profile, "studentid", "problemtag")
    assert p[("s1", 1)]["studentscore"] == 70.0
    assert ("s3", 0) not in p  # s3 left the only hard question blank
    assert p[("s1", 1)]["studentscore_avg"] == pytest.approx(75.0)
    assert p[("s1", 1)]["studentscore_std"] == pytest.approx(5.1)
    assert p[("s1", 0)]["studentscore_avg"] == pytest.approx(27.0)


def test_cohorts_and_study_plan(a):
    base = by(a.cohort_point_baseline, "totalscore", "pointid")
    assert (base[(60, "A")]["student"], base[(60, "A")]["pointrate_avg"]) == (1, pytest.approx(0.4))
    plan = by(a.study_plan, "studentid", "pointid")
    # s1's total is 105 here, so s1 matches the anchor-105 band only if one exists: none does
    assert ("s2", "A") in plan and ("s2", "C") in plan
    s2a = plan[("s2", "A")]
    assert (s2a["difference"], s2a["t_value"], s2a["frequency"]) == (0.04, 0.5, 250)
    assert s2a["differencescore"] == pytest.approx(2.8) and s2a["priority"] == pytest.approx(1400)
    s2c = plan[("s2", "C")]
    assert (s2c["difference"], s2c["t_value"], s2c["frequency"], s2c["priority"]) == (0.1, 0.5, 10, pytest.approx(100))
    assert (s2a["rank"], s2c["rank"]) == (1, 2)
    # 120.5 matches no anchor, so s4 gets no advice; rounded down it does
    assert not any(k[0] == "s4" for k in plan)
    floor = by(a.weak_points_floor_total, "studentid", "pointid")
    assert ("s4", "C") in floor and floor[("s4", "C")]["totalscore"] == 120


def test_forecast(a):
    f = by(a.forecast_score, "studentid")
    assert f["s2"]["gaokao_score"] == pytest.approx(108.0)
    assert f["s3"]["gaokao_score"] == pytest.approx(120.0)
    assert f["s4"]["gaokao_score"] == pytest.approx(124.95)
    c = by(a.forecast_ceiling, "studentid", "topid")
    assert c[("s2", "T1")]["gaokao_promote_score"] == pytest.approx(110.1)
    assert c[("s2", "T2")]["gaokao_promote_score"] == pytest.approx(112.5)
    per = by(a.forecast_ceiling_per_student, "studentid")
    assert per["s2"]["gaokao_promote_score"] == pytest.approx(108.0 + 2.1 + 4.5)


def test_legacy_fanout_weights(a):
    top = by(a.top_point_values_legacy, "pointid")
    assert top["T1"]["pointscore"] == pytest.approx(170.0)
    base = by(a.cohort_point_baseline_legacy, "totalscore", "pointid")
    assert (base[(60, "A")]["student"], base[(60, "A")]["pointrate_avg"]) == (2, pytest.approx(0.642857, abs=1e-6))
    weak_types = by(a.weak_types_legacy, "studentid", "questiontypeid")
    assert ("s3", "Y") not in weak_types
    assert ("s3", "Y") in by(a.weak_types, "studentid", "questiontypeid")


def test_reports(a):
    spread = a.report_class_spread.collect()
    assert len(spread) == 1 and len(spread[0]["id"]) == 32
    plan = by(a.report_study_plan, "studentid", "pointid")
    assert plan[("s2", "A")]["gap_pct"] == 3  # raw gap 0.0357
    ids = [r["id"] for r in a.report_student_point_rates.collect()]
    assert len(ids) == len(set(ids))


def test_report_card(a):
    cards = by(a.student_report_card, "studentid")
    assert set(cards) == {"s1", "s2", "s3", "s4"}
    bo = cards["s2"]
    assert (bo["targetscore"], bo["studypoints"], bo["studyhours"]) == (105.0, ["A", "C"], 1.0)
    assert bo["gaokao_promote_score"] == pytest.approx(114.6)
    di = cards["s4"]  # no band, so no advice
    assert (di["studypoints"], di["studyhours"], di["studytypes"]) == ([], 0.0, [])


def test_result_changes(a):
    # before T1 only s2's first mark (10) and s3's later blanked one (45) were known
    changed = by(a.result_changes(golden.T0), "studentid")
    assert {s: (r["oldtotalscore"], r["oldclassrank"], r["newtotalscore"], r["newclassrank"]) for s, r in changed.items()} == {
        "s2": (10.0, 2, 100.0, 3), "s3": (45.0, 1, 60.0, 4)}
