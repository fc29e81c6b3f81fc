"""Input tables: declared schemas and a lazy reader over a folder of Parquet files.

Each input is read with its declared schema (no inference) from
``<tables_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "problem_scores": _schema(
        ("examid", S), ("studentid", S), ("studentname", S), ("problemnumber", I),
        ("studentscore", D), ("markerid", S), ("markedat", TS), ("sourcefile", S), ("loadedat", TS),
    ),
    "student": _schema(
        ("studentid", S), ("schoolid", S), ("classesid", S), ("studentnumber", S), ("studentname", S),
    ),
    "exam": _schema(
        ("id", S), ("examname", S), ("examtotalscore", D), ("syllabusid", S), ("examdate", TS),
    ),
    "exam_question": _schema(("id", S), ("examid", S), ("questionno", I), ("score", D)),
    "exam_question_point": _schema(("examquestionid", S), ("pointid", S)),
    "exam_questiontype": _schema(("examquestionid", S), ("questiontypeid", S)),
    "syllabus_points": _schema(
        ("syllabusid", S), ("pointid", S), ("pointname", S), ("parentid", S), ("topid", S),
        ("classhour", D), ("frequency", I),
    ),
    "syllabus_top_point": _schema(("syllabusid", S), ("toppointname", S), ("syllabusrate", D)),
    "questiontype_analysis": _schema(
        ("id", S), ("questiontype_name", S), ("parent_id", S), ("top_id", S), ("exam_frequency", I),
    ),
    "score_interval": _schema(("totalscore", I), ("interval_min", I), ("interval_max", I)),
    "sheet_lines": _schema(("sheetname", S), ("lineno", I), ("line", S)),
}

class ExamTables:
    """Lazy access to the input tables of one dataset folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    @property
    def has_overrides(self) -> bool:
        return bool(self._overrides)

    def path(self, name: str) -> str:
        return os.path.join(self.tables_dir, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._cache:
            self._cache[name] = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def with_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> ExamTables:
    """ExamTables over in-memory DataFrames (tests, derived inputs)."""
    return ExamTables(spark, "", overrides=tables)
