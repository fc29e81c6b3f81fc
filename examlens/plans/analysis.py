"""ExamAnalysis: every working table of the exam analysis as one lazy plan.

Each attribute is a DataFrame built on first access from the operators in
:mod:`examlens.operators`; nothing runs until an action. Whether a catalog
or paper-level table is broadcast is left to Spark, which knows its size in
bytes; any other join is a shuffle join that adaptive execution can convert,
or split for a skewed exam.

The analysis starts from *cells* (one current score per exam, student and
question). By default they come from the loaded score rows; a sheet-based run
passes the cells parsed from score sheets instead.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.operators import attribution as at
from examlens.operators import cells as ce
from examlens.operators import cohorts as co
from examlens.operators import comparison as cm
from examlens.operators import copying as cp
from examlens.operators import difficulty as di
from examlens.operators import forecast as fc
from examlens.operators import growth as gr
from examlens.operators import itemresponse as ir
from examlens.operators import quality as qu
from examlens.operators import recommend as rc
from examlens.operators import reports as rp
from examlens.operators import progress as pg
from examlens.operators import roster as ro
from examlens.operators import severity as sv
from examlens.session import materialized, tasks_for
from examlens.sources import sheets
from examlens.sources.tables import ExamTables

cached = functools.cached_property

# Rows for one task: score rows, and students with all their marks, who each meet about a dozen score bands.
SCORES_A_TASK = 500_000
STUDENTS_A_TASK = 20_000
# Rows in one file of a stored table with a row per student and question.
ROWS_A_FILE = 100_000


class ExamAnalysis:
    """The full analysis over one set of input tables.

    Parameters mirror the original analysis: ``step`` (target increment),
    ``full_mark`` (divisor of the singleton-cohort fallback, whatever the
    paper is worth), ``min_gap`` (minimum rounded gap for a weak point),
    ``easy_above`` (mean rate above which a question is easy),
    ``missing_rate`` (rate assumed for an untested forecast topic).
    """

    def __init__(self, tables: ExamTables, cells: DataFrame | None = None, *, step: float = 5.0,
                 full_mark: float = 150.0, min_gap: float = 0.039, easy_above: float = 0.7,
                 missing_rate: float = 1.0, as_of=None, materialize: bool = False, store_papers: bool = False):
        self.t = tables
        self._cells = cells
        self.step = step
        self.full_mark = full_mark
        self.min_gap = min_gap
        self.easy_above = easy_above
        self.missing_rate = missing_rate
        self.as_of = as_of
        self.materialize = materialize
        self.store_papers = store_papers

    def _shared(self, df: DataFrame) -> DataFrame:
        """A large intermediate that several branches of a plan read.

        Catalyst prunes each branch's copy differently, so the copies do not
        share an exchange and would each be recomputed from the score rows.
        With ``materialize`` the intermediate is written once as a table in the
        session's checkpoint folder (shared storage on a cluster) and read
        back, which also cuts its lineage: a lost executor costs a re-read,
        not a recompute.
        """
        if not self.materialize:
            return df
        return materialized(df, "shared", ROWS_A_FILE)

    def _paper_level(self, df: DataFrame) -> DataFrame:
        """A table of papers, points or types that student-level tables look up.

        With ``materialize`` or ``store_papers`` it is stored, so that Spark
        knows its true size when it plans. What it guesses for a chain of joins is far too large,
        and it would then shuffle every student's rows to meet a few papers.
        """
        return materialized(df, "papers") if self.materialize or self.store_papers else df

    @cached
    def _tasks(self) -> int | None:
        """How many tasks compare stored students with their bands; None leaves it to Spark."""
        return tasks_for(self.totals, STUDENTS_A_TASK) if self.materialize else None

    # ----- cells and roster -------------------------------------------------
    @cached
    def current_cells(self) -> DataFrame:
        """The newest row of every score cell, blank ones included (given cells as they are)."""
        if self._cells is not None:
            return self._cells
        stored = not self.t.has_overrides
        return ce.current_cells(self.t.problem_scores, parts=tasks_for(self.t.problem_scores, SCORES_A_TASK) if stored else None)

    @cached
    def all_exams(self) -> DataFrame:
        """Ids of every exam with a score cell, blank ones included."""
        return self.current_cells.select("examid").distinct()

    @cached
    def clean_score_cells(self) -> DataFrame:
        return ce.scored_cells(self.current_cells)

    @cached
    def score_cell_rejects(self) -> DataFrame:
        paper = self.t.exam_question
        return ce.score_cell_rejects(self.current_cells, self.t.student, paper)

    @cached
    def totals(self) -> DataFrame:
        """Each student's total and marks: what all later steps read instead of the score rows."""
        totals = ro.student_totals(self.clean_score_cells, self.t.student)
        return materialized(totals, "totals", STUDENTS_A_TASK) if self.materialize or self.store_papers else totals

    @cached
    def roster(self) -> DataFrame:
        return self._shared(ro.ranked_roster(self.totals))

    @cached
    def class_roster(self) -> DataFrame:
        return self.roster.select("examid", "studentid", "classesid", "studentname", "totalscore", "classrank")

    @cached
    def scored_exams(self) -> DataFrame:
        """Exam ids with at least one roster student: a score of a student with a class."""
        placed = self.t.student.where(F.col("classesid").isNotNull())
        return self.clean_score_cells.join(placed, "studentid", "left_semi").select("examid").distinct()

    def _scored(self, df: DataFrame) -> DataFrame:
        """Restrict a paper-level table to exams with roster scores."""
        return df.join(self.scored_exams, "examid", "left_semi")

    @cached
    def exam_info(self) -> DataFrame:
        """Paper total and syllabus of every exam (before restricting to scored exams)."""
        return self.t.exam.select(F.col("id").alias("examid"), "examtotalscore", "syllabusid")

    @cached
    def exam_context(self) -> DataFrame:
        return self._scored(self.exam_info)

    @cached
    def class_context(self) -> DataFrame:
        return ro.class_context(self.roster)

    @cached
    def target_scores(self) -> DataFrame:
        return ro.target_scores(self.roster, self.t.exam, self.step)

    # Paper-level tables are built from the dimension tables alone, over every
    # exam with an exam row: they stay small (bounded by papers and links, not
    # by score rows) and broadcastable, and student-level joins restrict them
    # to scored exams for free. Published paper-level outputs are restricted
    # explicitly.
    @cached
    def papers_all(self) -> DataFrame:
        return self._paper_level(ro.exam_papers(self.t.exam_question, self.exam_info))

    @cached
    def exam_papers(self) -> DataFrame:
        return self._scored(self.papers_all)

    @cached
    def problem_rates_full(self) -> DataFrame:
        return self._shared(ro.rated_cells(ro.student_cells(self.totals), self.papers_all))

    @cached
    def problem_rates(self) -> DataFrame:
        return self.problem_rates_full.select(
            "examid", "classesid", "studentid", "problemnumber", "problemid", "problemscore",
            "studentscore", "problemrate",
        )

    @cached
    def exam_total_quantiles(self) -> DataFrame:
        return ro.exam_total_quantiles(self.roster)

    # ----- knowledge points -----------------------------------------------------
    @cached
    def _point_links(self) -> DataFrame:
        return at.tag_links(self.papers_all, self.t.exam_question_point, "pointid")

    @cached
    def point_weights_all(self) -> DataFrame:
        return self._paper_level(at.tag_weights(self._point_links, "pointid"))

    @cached
    def point_weights(self) -> DataFrame:
        return self._scored(self.point_weights_all)

    @cached
    def point_multiplicity(self) -> DataFrame:
        return self._paper_level(at.tag_multiplicity(self._point_links, "pointid"))

    @cached
    def point_catalog_all(self) -> DataFrame:
        return self._paper_level(at.point_catalog(
            self.point_weights_all, self.exam_info, self.t.syllabus_points,
        ))

    @cached
    def point_catalog(self) -> DataFrame:
        return self._scored(self.point_catalog_all)

    @cached
    def point_values_all(self) -> DataFrame:
        values = at.tag_values(self.point_weights_all, self.papers_all, self.point_catalog_all, "pointid", "pointscore")
        topics = self.point_catalog_all.select("examid", "pointid", "topid")
        return self._paper_level(values.join(topics, ["examid", "pointid"]).select("examid", "pointid", "topid", "pointscore"))

    @cached
    def point_values(self) -> DataFrame:
        return self._scored(self.point_values_all)

    @cached
    def top_point_values_all(self) -> DataFrame:
        return self._paper_level(at.top_point_values(self.point_values_all, self.exam_info, self.t.syllabus_points))

    @cached
    def top_point_values(self) -> DataFrame:
        return self._scored(self.top_point_values_all)

    @cached
    def top_point_values_legacy_all(self) -> DataFrame:
        return self._paper_level(at.top_point_values(
            self.point_values_all, self.exam_info, self.t.syllabus_points, self.point_multiplicity
        ))

    @cached
    def top_point_values_legacy(self) -> DataFrame:
        return self._scored(self.top_point_values_legacy_all)

    @cached
    def tagged_points(self) -> DataFrame:
        return self._paper_level(at.tagged_papers(self.papers_all, self.point_weights_all, self.point_values_all, "pointid", "pointscore"))

    @cached
    def student_point_mastery(self) -> DataFrame:
        marks = at.marks_by_tag(self.totals, self.tagged_points)
        return at.tag_mastery(marks, "pointid", "pointscore", "studentpointscore", "pointrate").select(
            "examid", "classesid", "studentid", "studentname", "pointid",
            "studentpointscore", "pointscore", "pointrate",
        )

    @cached
    def class_top_point_rates(self) -> DataFrame:
        return at.class_top_point_rates(
            self.student_point_mastery, self.point_values_all, self.top_point_values_all, ["examid", "classesid"]
        )

    @cached
    def class_top_point_rates_legacy(self) -> DataFrame:
        return at.class_top_point_rates(
            self.student_point_mastery, self.point_values_all, self.top_point_values_legacy_all,
            ["examid", "classesid"], self.point_multiplicity,
        )

    @cached
    def exam_top_point_rates(self) -> DataFrame:
        return at.class_top_point_rates(
            self.student_point_mastery, self.point_values_all, self.top_point_values_all, ["examid"]
        )

    @cached
    def student_top_point_mastery(self) -> DataFrame:
        return at.student_top_point_mastery(
            self.student_point_mastery, self.point_values_all, self.top_point_values_all
        )

    @cached
    def student_top_point_mastery_legacy(self) -> DataFrame:
        return at.student_top_point_mastery(
            self.student_point_mastery, self.point_values_all, self.top_point_values_legacy_all,
            self.point_multiplicity,
        )

    # ----- question types --------------------------------------------------------
    @cached
    def _type_links(self) -> DataFrame:
        return at.tag_links(self.papers_all, self.t.exam_questiontype, "questiontypeid")

    @cached
    def type_weights_all(self) -> DataFrame:
        return self._paper_level(at.tag_weights(self._type_links, "questiontypeid"))

    @cached
    def type_weights(self) -> DataFrame:
        return self._scored(self.type_weights_all)

    @cached
    def type_multiplicity(self) -> DataFrame:
        return self._paper_level(at.tag_multiplicity(self._type_links, "questiontypeid"))

    @cached
    def type_catalog_all(self) -> DataFrame:
        return self._paper_level(at.type_catalog(
            self.type_weights_all, self.t.questiontype_analysis
        ))

    @cached
    def type_catalog_tested(self) -> DataFrame:
        return self._scored(self.type_catalog_all)

    @cached
    def type_values_all(self) -> DataFrame:
        return self._paper_level(at.tag_values(
            self.type_weights_all, self.papers_all, self.type_catalog_all, "questiontypeid", "questiontypescore"
        ))

    @cached
    def type_values(self) -> DataFrame:
        return self._scored(self.type_values_all)

    @cached
    def tagged_types(self) -> DataFrame:
        return self._paper_level(at.tagged_papers(self.papers_all, self.type_weights_all, self.type_values_all, "questiontypeid", "questiontypescore"))

    @cached
    def student_type_mastery(self) -> DataFrame:
        marks = at.marks_by_tag(self.totals, self.tagged_types)
        return at.tag_mastery(marks, "questiontypeid", "questiontypescore", "studentquestiontypescore", "questiontyperate").select(
            "examid", "classesid", "studentid", "studentname", "questiontypeid",
            "studentquestiontypescore", "questiontypescore", "questiontyperate",
        )

    # ----- cohorts and recommendations ------------------------------------------------
    @cached
    def score_bands(self) -> DataFrame:
        return co.score_bands(self.t.score_interval)

    @cached
    def bands(self) -> DataFrame:
        """The score bands, cut into cells for an equi-join."""
        return co.band_cells(self.score_bands)

    @cached
    def band_membership(self) -> DataFrame:
        return co.band_membership(self.roster, self.bands)

    def _by_class(self, tagged: DataFrame) -> DataFrame:
        """Students dealt out by class, then with their marks on each tag: the marks as given are fewer to move."""
        return at.marks_by_tag(co.by_class(self.totals, self._tasks), tagged)

    def _point_baseline(self, multiplicity=None) -> DataFrame:
        return co.cohort_baseline(
            self._by_class(self.tagged_points), self.bands, "pointid", "pointrate", "pointrate_avg", self.full_mark, multiplicity)

    def _type_baseline(self, multiplicity=None) -> DataFrame:
        return co.cohort_baseline(
            self._by_class(self.tagged_types), self.bands, "questiontypeid", "questiontyperate", "questiontyperate_avg", self.full_mark, multiplicity)

    @cached
    def cohort_point_baseline(self) -> DataFrame:
        return self._point_baseline()

    @cached
    def cohort_point_baseline_legacy(self) -> DataFrame:
        return self._point_baseline(self.point_multiplicity)

    @cached
    def cohort_type_baseline(self) -> DataFrame:
        return self._type_baseline()

    @cached
    def cohort_type_baseline_legacy(self) -> DataFrame:
        return self._type_baseline(self.type_multiplicity)

    def _weak_points(self, multiplicity=None, floor_total: bool = False) -> DataFrame:
        anchored = co.anchored_bands(self.totals, self.score_bands, self.point_catalog_all, "pointid", floor_total)
        return co.weak_tags(
            self._by_class(self.tagged_points), self.score_bands, anchored, self.point_catalog_all, "pointid", "pointname",
            "studentpointrate", "scoreintervalpointrate", self.full_mark, multiplicity, self.min_gap, floor_total, self._tasks)

    def _weak_types(self, multiplicity=None) -> DataFrame:
        anchored = co.anchored_bands(self.totals, self.score_bands, self.type_catalog_all, "questiontypeid")
        return co.weak_tags(
            self._by_class(self.tagged_types), self.score_bands, anchored, self.type_catalog_all, "questiontypeid", "questiontypename",
            "studentquestiontyperate", "scoreintervalquestiontyperate", self.full_mark, multiplicity, parts=self._tasks)

    @cached
    def weak_points(self) -> DataFrame:
        return self._weak_points()

    @cached
    def weak_points_floor_total(self) -> DataFrame:
        return self._weak_points(floor_total=True)

    @cached
    def weak_points_legacy(self) -> DataFrame:
        return self._weak_points(self.point_multiplicity)

    @cached
    def weak_types(self) -> DataFrame:
        return self._weak_types()

    @cached
    def weak_types_legacy(self) -> DataFrame:
        return self._weak_types(self.type_multiplicity)

    @cached
    def study_plan_full(self) -> DataFrame:
        return rc.study_plan(
            self.weak_points, self.point_catalog_all, self.point_values_all
        )

    @cached
    def study_plan(self) -> DataFrame:
        return self.study_plan_full.drop("pointscore", "topid")

    @cached
    def type_priorities(self) -> DataFrame:
        return rc.type_priorities(
            self.weak_types, self.type_catalog_all,
            self.type_values_all,
        )

    # ----- difficulty -------------------------------------------------------------------
    @cached
    def problem_difficulty(self) -> DataFrame:
        return di.problem_difficulty(self.problem_rates_full, self.easy_above)

    @cached
    def difficulty_profile(self) -> DataFrame:
        return di.difficulty_profile(self.problem_rates_full, self.problem_difficulty)

    @cached
    def student_performance_labels(self) -> DataFrame:
        return di.performance_labels(self.roster, self.difficulty_profile)

    # ----- forecast ---------------------------------------------------------------------
    @cached
    def blueprint_all(self) -> DataFrame:
        return self._paper_level(fc.syllabus_blueprint(self.exam_info, self.t.syllabus_top_point))

    @cached
    def syllabus_blueprint(self) -> DataFrame:
        return self._scored(self.blueprint_all)

    @cached
    def forecast_score(self) -> DataFrame:
        return fc.forecast_score(self.roster, self.blueprint_all, self.student_top_point_mastery, self.missing_rate)

    @cached
    def forecast_score_legacy(self) -> DataFrame:
        return fc.forecast_score(
            self.roster, self.blueprint_all, self.student_top_point_mastery_legacy, self.missing_rate
        )

    @cached
    def forecast_ceiling(self) -> DataFrame:
        return fc.forecast_ceiling(
            self.study_plan_full, self.point_values_all, self.top_point_values_all,
            self.blueprint_all, self.forecast_score,
        )

    @cached
    def forecast_ceiling_legacy(self) -> DataFrame:
        return fc.forecast_ceiling(
            self.weak_points_legacy, self.point_values_all,
            self.top_point_values_legacy_all,
            self.blueprint_all, self.forecast_score_legacy, self.point_multiplicity,
        )

    @cached
    def forecast_ceiling_per_student(self) -> DataFrame:
        return fc.forecast_ceiling_per_student(self.forecast_ceiling, self.forecast_score)

    # ----- reports ------------------------------------------------------------------------
    @cached
    def report_study_plan(self) -> DataFrame:
        return rp.report_study_plan(self.study_plan)

    @cached
    def report_type_recommendations(self) -> DataFrame:
        return rp.report_type_recommendations(self.type_priorities, self.as_of)

    @cached
    def report_student_summary(self) -> DataFrame:
        return rp.report_student_summary(self.roster)

    @cached
    def report_tested_topics(self) -> DataFrame:
        return rp.report_tested_topics(self.class_context, self.point_values_all)

    @cached
    def report_class_spread(self) -> DataFrame:
        return rp.report_class_spread(self.roster)

    @cached
    def report_exam_question_rates(self) -> DataFrame:
        return rp.report_exam_question_rates(self.problem_rates_full)

    @cached
    def report_class_question_rates(self) -> DataFrame:
        return rp.report_class_question_rates(self.problem_difficulty)

    @cached
    def report_exam_topic_rates(self) -> DataFrame:
        return rp.report_exam_topic_rates(self.exam_top_point_rates)

    @cached
    def report_student_question_rates(self) -> DataFrame:
        return rp.report_student_question_rates(self.problem_rates_full)

    @cached
    def report_student_point_rates(self) -> DataFrame:
        return rp.report_student_point_rates(self.student_point_mastery)

    @cached
    def report_student_type_rates(self) -> DataFrame:
        return rp.report_student_type_rates(self.student_type_mastery)

    @cached
    def report_knowledge_map(self) -> DataFrame:
        return rp.report_knowledge_map(self.study_plan, self.point_catalog_all)

    @cached
    def report_knowledge_map_parents(self) -> DataFrame:
        return rp.report_knowledge_map_parents(
            self.student_point_mastery, self.study_plan, self.point_catalog_all
        )

    @cached
    def report_school_scores(self) -> DataFrame:
        return rp.report_school_scores(self.roster, self.exam_info)

    @cached
    def exam_trend(self) -> DataFrame:
        return pg.exam_trend(self.roster, self.t.exam)

    @cached
    def class_point_heatmap(self) -> DataFrame:
        return pg.class_point_heatmap(self.roster, self.weak_points, self.point_catalog)

    def result_changes(self, published_at: dt.datetime) -> DataFrame:
        """Students whose total or rank has changed since results were published."""
        known = ce.clean_score_cells(self.t.problem_scores.where(F.col("loadedat") <= F.lit(published_at)))
        return pg.result_changes(ro.class_roster(known, self.t.student), self.roster)

    @cached
    def student_report_card(self) -> DataFrame:
        return pg.student_report_card(
            self.class_roster, self.target_scores, self.forecast_score, self.forecast_ceiling_per_student,
            self.study_plan, self.type_priorities,
        )

    # ----- over exams and students ------------------------------------------------------
    @cached
    def marker_severity(self) -> DataFrame:
        marked = materialized(ce.current_cells(self.t.problem_scores, ("markerid",)).where("studentscore is not null"), "marked-cells")
        return sv.marker_severity(ro.problem_rates(marked, ro.class_roster(marked, self.t.student), self.papers_all, ("markerid",)))

    @cached
    def point_subtree_mastery(self) -> DataFrame:
        return gr.subtree_mastery(self.student_point_mastery, self.point_values_all, self.exam_info, self.t.syllabus_points)

    @cached
    def knowledge_tracing(self) -> DataFrame:
        return gr.knowledge_tracing(self.student_point_mastery, self.t.exam)

    @cached
    def study_plan_within_hours(self) -> DataFrame:
        return gr.plan_within_hours(self.study_plan)

    @cached
    def exam_equating(self) -> DataFrame:
        return cm.exam_equating(self.roster, self.t.exam)

    @cached
    def point_prerequisites(self) -> DataFrame:
        return cm.point_prerequisites(self.student_point_mastery, self.weak_points, self.t.exam)

    @cached
    def answer_copying(self) -> DataFrame:
        return cp.answer_copying(self.problem_rates)

    @cached
    def question_item_response(self) -> DataFrame:
        rates = self.problem_rates.where("problemrate is not null").join(self.exam_info, "examid")
        cut = F.least(F.greatest("problemrate", F.lit(0.0)), F.lit(1.0))
        rated = ir.item_response(rates.select("syllabusid", "studentid", "problemid", cut.alias("rate")))
        return rated.join(self.papers_all.select("examid", "problemid"), "problemid").select(
            "syllabusid", "examid", "problemid", "answers", "averagerate", "sharpness")

    @cached
    def practice_papers(self) -> DataFrame:
        """Questions for each student to practise, none from an exam or quiz they have sat."""
        sheet = sheets.score_sheet_long(self.t.sheet_lines).select("examid", "studentid")
        sat = self.clean_score_cells.select("examid", "studentid").union(sheet).distinct()
        return rc.practice_papers(self.study_plan, sat, self.point_weights_all, self.t.exam)

    @cached
    def student_year_record(self) -> DataFrame:
        return pg.year_record(self.student_top_point_mastery, self.t.exam)

    # ----- papers ---------------------------------------------------------------------------
    @cached
    def exam_setup_issues(self) -> DataFrame:
        t = self.t
        return qu.exam_setup_issues(
            t.exam, t.exam_question, t.exam_question_point, t.exam_questiontype,
            t.syllabus_points, t.syllabus_top_point, t.questiontype_analysis,
        )

    @cached
    def question_discrimination(self) -> DataFrame:
        return qu.question_discrimination(self.problem_rates_full, self.roster)

    def output(self, name: str) -> DataFrame:
        """The working table or report called ``name``."""
        return getattr(self, name)


# Paper-level tables that several outputs look up.
PAPER_TABLES = (
    "papers_all", "point_weights_all", "point_multiplicity", "point_catalog_all", "point_values_all",
    "tagged_points", "top_point_values_all", "top_point_values_legacy_all", "type_weights_all", "type_multiplicity",
    "type_catalog_all", "type_values_all", "tagged_types", "blueprint_all",
)
# Outputs of a full run in dependency order; every one carries examid.
WORKING_TABLES = (
    "clean_score_cells", "score_cell_rejects", "class_roster", "exam_context", "class_context",
    "target_scores", "exam_papers", "problem_rates", "point_weights", "point_catalog", "point_values",
    "top_point_values", "top_point_values_legacy", "type_weights", "type_catalog_tested", "type_values",
    "student_point_mastery", "student_type_mastery", "class_top_point_rates", "class_top_point_rates_legacy",
    "student_top_point_mastery", "student_top_point_mastery_legacy", "band_membership",
    "cohort_point_baseline", "cohort_point_baseline_legacy", "cohort_type_baseline",
    "cohort_type_baseline_legacy", "weak_points", "weak_points_floor_total", "weak_types",
    "weak_types_legacy", "study_plan", "type_priorities", "problem_difficulty", "difficulty_profile",
    "syllabus_blueprint", "forecast_score", "forecast_score_legacy", "forecast_ceiling",
    "forecast_ceiling_legacy", "forecast_ceiling_per_student", "exam_total_quantiles",
)
REPORT_TABLES = rp.REPORTS
