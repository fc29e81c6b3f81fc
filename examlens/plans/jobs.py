"""One job per result: each takes (spark, tables_dir) and returns a lazy DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(see :mod:`examlens.sources.tables`). Each job builds a fresh
:class:`~examlens.plans.analysis.ExamAnalysis` over it and returns one of its
outputs; nothing is computed until an action. Jobs that write tables or run
streams live in :mod:`examlens.plans.run` and :mod:`examlens.streaming`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from examlens.plans import run as runs
from examlens.plans import warehouse
from examlens.plans.analysis import ExamAnalysis
from examlens.session import output_dir
from examlens.sources import sheets
from examlens.sources.tables import ExamTables


# When results were last published, unless a caller says otherwise.
PUBLISHED_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def analysis(spark: SparkSession, tables_dir: str, **params) -> ExamAnalysis:
    """The analysis over the tables in ``tables_dir``."""
    return ExamAnalysis(ExamTables(spark, tables_dir), **params)


def shared(spark: SparkSession, tables_dir: str) -> ExamAnalysis:
    """The analysis with roster, rates and mastery written once as tables.

    For results whose plans read those intermediates in several branches
    (the student row against its cohort, forecasts against plans): each
    branch would otherwise recompute them from the score rows.
    """
    return analysis(spark, tables_dir, materialize=True)


def _result(name: str, description: str, materialize: bool = False, store_papers: bool = False) -> Callable[[SparkSession, str], DataFrame]:
    """The job for one result of the analysis.

    With ``materialize``, roster, rates and mastery are first written as tables
    (:func:`shared`), as the result reads them in several branches. With
    ``store_papers`` only the smaller tables that students' rows look up are:
    papers, points, types, and one total per student and exam.
    """

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return getattr(analysis(spark, tables_dir, materialize=materialize, store_papers=store_papers), name)

    job.__name__, job.__doc__ = name, description
    return job


class_roster = _result("class_roster", "Per exam, each student with total and class rank.")
exam_context = _result("exam_context", "Paper total and syllabus of every scored exam.")
class_context = _result("class_context", "Schools and classes that sat each exam.")
target_scores = _result("target_scores", "Each student's next target.")
exam_papers = _result("exam_papers", "The questions on each scored exam's paper.")
problem_rates = _result("problem_rates", "Each student's score and rate on each question.", store_papers=True)
point_weights = _result("point_weights", "Share of a question's marks for each of its knowledge points.")
point_catalog = _result("point_catalog", "Knowledge points tested on each exam.")
point_values = _result("point_values", "Marks that each tested point is worth.")
top_point_values = _result("top_point_values", "Marks that each topic is worth.")
top_point_values_legacy = _result("top_point_values_legacy", "As before, with the original scripts' repeated rows.")
type_weights = _result("type_weights", "Share of a question's marks for each of its types.")
type_catalog_tested = _result("type_catalog_tested", "Question types tested on each exam.")
type_values = _result("type_values", "Marks that each tested type is worth.")
student_point_mastery = _result("student_point_mastery", "Each student's marks and rate on each tested point.", store_papers=True)
student_type_mastery = _result("student_type_mastery", "Each student's marks and rate on each question type.", store_papers=True)
class_top_point_rates = _result("class_top_point_rates", "Each class's mean rate on each topic.", store_papers=True)
class_top_point_rates_legacy = _result("class_top_point_rates_legacy", "As before, with the original scripts' repeated rows.", store_papers=True)
student_top_point_mastery = _result("student_top_point_mastery", "Each student's marks and rate on each topic.", store_papers=True)
student_top_point_mastery_legacy = _result("student_top_point_mastery_legacy", "As before, with the original scripts' repeated rows.", store_papers=True)
band_membership = _result("band_membership", "The score bands that hold each student's total.")
cohort_point_baseline = _result("cohort_point_baseline", "Mean rate on each point, per class and score band.", materialize=True)
cohort_point_baseline_legacy = _result("cohort_point_baseline_legacy", "As before, with the original scripts' repeated rows.", materialize=True)
cohort_type_baseline = _result("cohort_type_baseline", "Mean rate on each type, per class and score band.", materialize=True)
cohort_type_baseline_legacy = _result("cohort_type_baseline_legacy", "As before, with the original scripts' repeated rows.", materialize=True)
weak_points = _result("weak_points", "Points in which a student trails classmates with the same total.", materialize=True)
weak_points_floor_total = _result("weak_points_floor_total", "The same, with half-mark totals rounded down.", materialize=True)
weak_types = _result("weak_types", "Question types in which a student trails such classmates.", materialize=True)
weak_types_legacy = _result("weak_types_legacy", "As before, with the original scripts' repeated rows.", materialize=True)
study_plan = _result("study_plan", "Weak points with hours of study, marks at stake and priority.", materialize=True)
type_priorities = _result("type_priorities", "Question types ranked by marks at stake.", materialize=True)
problem_difficulty = _result("problem_difficulty", "Each question's mean rate per class, and whether it was easy.", store_papers=True)
difficulty_profile = _result("difficulty_profile", "Each student's marks on easy and on hard questions.", materialize=True)
syllabus_blueprint = _result("syllabus_blueprint", "Weights of the entrance exam's topics.")
forecast_score = _result("forecast_score", "Forecast entrance-exam score.", materialize=True)
forecast_score_legacy = _result("forecast_score_legacy", "As before, with the original scripts' repeated rows.", materialize=True)
forecast_ceiling = _result("forecast_ceiling", "The forecast if a topic's gaps were closed.", materialize=True)
forecast_ceiling_legacy = _result("forecast_ceiling_legacy", "As before, with the original scripts' repeated rows.", materialize=True)
forecast_ceiling_per_student = _result("forecast_ceiling_per_student", "The forecast if all gaps were closed.", materialize=True)
exam_total_quantiles = _result("exam_total_quantiles", "Quartiles and deciles of totals.")
report_study_plan = _result("report_study_plan", "Report: study plan.", materialize=True)
report_type_recommendations = _result("report_type_recommendations", "Report: type recommendations.", materialize=True)
report_student_summary = _result("report_student_summary", "Report: student summary.")
report_tested_topics = _result("report_tested_topics", "Report: tested topics.")
report_class_spread = _result("report_class_spread", "Report: class spread.")
report_exam_question_rates = _result("report_exam_question_rates", "Report: exam question rates.", store_papers=True)
report_class_question_rates = _result("report_class_question_rates", "Report: class question rates.", store_papers=True)
report_exam_topic_rates = _result("report_exam_topic_rates", "Report: exam topic rates.", store_papers=True)
report_student_question_rates = _result("report_student_question_rates", "Report: student question rates.", store_papers=True)
report_student_point_rates = _result("report_student_point_rates", "Report: student point rates.", store_papers=True)
report_student_type_rates = _result("report_student_type_rates", "Report: student type rates.", store_papers=True)
report_knowledge_map = _result("report_knowledge_map", "Report: knowledge map.", materialize=True)
report_knowledge_map_parents = _result("report_knowledge_map_parents", "Report: knowledge map parents.", materialize=True)
report_school_scores = _result("report_school_scores", "Report: school scores.")
student_performance_labels = _result("student_performance_labels", "Label each student from their marks on easy and on hard questions.", materialize=True)
exam_trend = _result("exam_trend", "Each student's change of total rate and class rank between exams on one syllabus.")
class_point_heatmap = _result("class_point_heatmap", "Per class and tested knowledge point, the share of students who are weak in it.", materialize=True)
exam_setup_issues = _result("exam_setup_issues", "Faults in papers, links and syllabus names that would lose or invent marks.")
question_discrimination = _result("question_discrimination", "How well each question separates strong from weak students.", materialize=True)
student_report_card = _result("student_report_card", "One report card per student and exam.", materialize=True)
marker_severity = _result("marker_severity", "How strict each marker is, allowing for the students and questions they marked.")
point_subtree_mastery = _result("point_subtree_mastery", "Each student's mastery at every level of the syllabus tree.", store_papers=True)
study_plan_within_hours = _result("study_plan_within_hours", "What each student should study in four hours to gain the most marks.", materialize=True)
knowledge_tracing = _result("knowledge_tracing", "The chance that each student knows each point by now.", store_papers=True)
exam_equating = _result("exam_equating", "Totals of one exam translated into those of another on the same syllabus.")
point_prerequisites = _result("point_prerequisites", "Knowledge points that students tend to be weak in together.", materialize=True)
answer_copying = _result("answer_copying", "Pairs of students who lost the same marks on the same questions too often for chance.", store_papers=True)
question_item_response = _result("question_item_response", "How hard and how sharp each question is, whoever sat it.", store_papers=True)


def clean_score_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current score cells, stored as a table of their own."""
    out = output_dir(spark, "score_cells", tables_dir)
    return runs.store_result(analysis(spark, tables_dir), "clean_score_cells", out)


def score_cell_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells that fail a check, stored in a quarantine table."""
    out = output_dir(spark, "score_cells", tables_dir)
    return runs.store_result(analysis(spark, tables_dir), "score_cell_rejects", out)


def sheet_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score-sheet lines that cannot be parsed against their file's header."""
    return sheets.sheet_line_rejects(ExamTables(spark, tables_dir).sheet_lines)


def score_sheet_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse score sheets into long rows, written as headerless CSV in its own folder."""
    out = output_dir(spark, "score_sheet_ingest", tables_dir)
    return runs.ingest_score_sheets(ExamTables(spark, tables_dir).sheet_lines, f"{out}/long", f"{out}/rejects")


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the twelve reports partitioned by exam into their own folder; return the manifest."""
    return runs.publish_reports(analysis(spark, tables_dir), output_dir(spark, "publish_reports", tables_dir))


def exam_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every working table and report into their own folder; return the manifest."""
    return runs.exam_analysis_run(analysis(spark, tables_dir), output_dir(spark, "exam_analysis_run", tables_dir))


def sheet_exam_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest score sheets and run the whole analysis on them; return the manifest."""
    return runs.sheet_exam_analysis(ExamTables(spark, tables_dir), output_dir(spark, "sheet_exam_analysis", tables_dir))


def analysis_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the analysis as tables of the current database; return the description of their columns."""
    folder = output_dir(spark, "analysis_warehouse", tables_dir)
    return warehouse.store(shared(spark, tables_dir), spark.catalog.currentDatabase(), folder)


def result_changes(spark: SparkSession, tables_dir: str, published_at: dt.datetime = PUBLISHED_AT) -> DataFrame:
    """Students whose total or class rank has changed since results were published."""
    return analysis(spark, tables_dir).result_changes(published_at)


def sheet_cell_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score-sheet cells that can't count, written to their own quarantine folder."""
    t = ExamTables(spark, tables_dir)
    out = output_dir(spark, "sheet_cell_rejects", tables_dir)
    return runs.quarantine_sheet_cells(t, out)


def practice_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A practice paper for each student after an exam, stored by exam."""
    return runs.store_result(shared(spark, tables_dir), "practice_papers", output_dir(spark, "practice_papers", tables_dir))


def student_year_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's record per topic over all exams and quizzes, from loaded marks and score sheets."""
    return runs.student_year_record(ExamTables(spark, tables_dir), output_dir(spark, "student_year_record", tables_dir))
