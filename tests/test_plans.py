"""Plan shape: no cartesian products or Python UDFs, pruned scans, broadcast band joins."""

import contextlib
import io
import re

import pytest

from examlens.plans import jobs
from examlens.session import materialized, tasks_for


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["study_plan", "forecast_ceiling", "cohort_point_baseline", "report_knowledge_map"])
def test_no_cartesian_or_python(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scores_scan_is_pruned(spark, small_dir):
    lazy = jobs.analysis(spark, small_dir, materialize=False)
    text = plan_text(lazy.student_point_mastery)
    scans = [l for l in text.splitlines() if "ReadSchema" in l and "problemnumber" in l]
    assert scans and all("markerid" not in l and "sourcefile" not in l for l in scans)


def test_band_join_is_a_broadcast_hash_join(spark, small_dir):
    text = plan_text(jobs.band_membership(spark, small_dir))
    assert "BroadcastHashJoin" in text and "BroadcastNestedLoopJoin" not in text


def shuffled_by(df):
    """The columns that each shuffle of the plan deals rows out by."""
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan_text(df))]


@pytest.mark.parametrize("name", ["cohort_point_baseline", "cohort_type_baseline_legacy", "weak_points", "forecast_ceiling"])
def test_rows_are_not_shuffled_once_they_are_multiplied_by_bands(spark, small_dir, name):
    keys = shuffled_by(getattr(jobs, name)(spark, small_dir))
    assert keys and not any("classesid" in k and {"anchor", "_anchor"} & set(k) for k in keys)


@pytest.mark.parametrize("name", ["cohort_point_baseline", "cohort_type_baseline"])
def test_a_cohort_is_summed_once(spark, small_dir, name):
    keys = re.findall(r"Keys \[\d+\]: \[(.*)\]", plan_text(getattr(jobs, name)(spark, small_dir)))
    assert any("classesid#" in k for k in keys) and not any("classesid#" in k and "totalscore#" in k for k in keys)


def test_many_rows_are_spread_over_more_tasks(spark):
    assert tasks_for(spark.range(5000), 1) == 5000
    assert tasks_for(spark.range(5000), 5000) is None


def test_a_file_of_a_stored_table_has_a_limited_number_of_rows(spark):
    stored = materialized(spark.range(1000).coalesce(1), "numbers", rows_a_file=100)
    assert stored.count() == 1000 and len(stored.inputFiles()) == 10
