"""Score sheets: wide CSV files (one per class and quiz) to long score rows.

A sheet's line 1 holds four identity labels, then one question label per
column; line 2 is a second header whose contents mean nothing; each later line
is exam id, student id, seat number, name, then one cell per question.

Files are read whole (``read_sheet_files``) and split into numbered lines, so
every file is parsed by one task with its own header, whatever its width; a
folder of files parses in parallel. CSV fields are split with a regular
expression (double quotes enclose commas, doubled quotes escape), all in
built-in Spark expressions, so parsing stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlens.functions.plan import sum_of_marks, worst_rank

# One CSV field after its comma: a quoted field ("" escapes a quote) or a run of non-commas.
_FIELD = r',("(?:[^"]|"")*+"|[^,]*+)'
# A line whose quotes parse: fields that are either fully quoted or hold no quote.
_VALID = r'^(?:"(?:[^"]|"")*+"|[^,"]*+)(?:,(?:"(?:[^"]|"")*+"|[^,"]*+))*+$'
# White space for "empty line" checks, including Unicode spaces.
_BLANK = r'(?U)^[\s\x{1c}-\x{1f}]*$'
# What is trimmed from labels and cells: white space of any kind.
_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
# A whole-number question label (3 or 3.0) and a numeric cell.
_WHOLE = r'^[+-]?[0-9]+(\.0*)?$'
_NUMBER = r'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'

SHEET_LONG_COLUMNS = [
    "sheetname", "lineno", "examid", "studentid", "studentname", "totalscore", "classrank",
    "problemnumber", "studentscore",
]


def read_sheet_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files whole into (sheetname, lineno, line) rows, lines numbered from 1.

    ``wholetext`` gives one row per file, so a file never straddles tasks and
    line numbers are exact; a trailing line break does not add a line.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("sheetname"), F.col("value")
    )
    body = F.regexp_replace("value", r"\r?\n$", "")
    return files.select(
        "sheetname", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line")
    ).select("sheetname", (F.col("pos") + 1).cast("int").alias("lineno"), "line")


def csv_fields(line: Column) -> Column:
    """The line's CSV fields as an array of strings, quotes removed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )


def _trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(_SPACES))


def _considered(sheet_lines: DataFrame) -> DataFrame:
    return sheet_lines.where((F.col("lineno") >= 3) & ~F.col("line").rlike(_BLANK))


def _headers(sheet_lines: DataFrame) -> DataFrame:
    return sheet_lines.where(F.col("lineno") == 1).select(
        "sheetname", csv_fields(F.col("line")).alias("_header")
    ).dropDuplicates(["sheetname"])


def sheet_line_rejects(sheet_lines: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed against their file's header, with the reason.

    Lines 3 onward that are not blank are checked: 'no_header' when the file
    has no line 1, 'bad_quotes' when the quotes do not parse as CSV,
    'too_many_fields' when the line has more fields than line 1. Columns:
    sheetname, lineno, line, reason.
    """
    checked = _considered(sheet_lines).join(_headers(sheet_lines), "sheetname", "left")
    reason = (
        F.when(F.col("_header").isNull(), "no_header")
        .when(~F.col("line").rlike(_VALID), "bad_quotes")
        .when(F.size(csv_fields(F.col("line"))) > F.size("_header"), "too_many_fields")
    )
    return checked.select("sheetname", "lineno", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _question_columns(headers: DataFrame) -> DataFrame:
    """Per sheet: (position, problemnumber) of each kept question column.

    A label is kept when, trimmed, it is a whole number; a repeated label
    keeps only its first column.
    """
    labels = headers.select(
        "sheetname", F.posexplode(F.slice("_header", F.lit(5), F.greatest(F.size("_header") - 4, F.lit(0)))).alias("_i", "_label")
    ).select("sheetname", (F.col("_i") + 5).alias("_pos"), _trimmed(F.col("_label")).alias("_label"))
    numbered = labels.where(F.col("_label").rlike(_WHOLE)).select(
        "sheetname", "_pos", F.col("_label").try_cast("double").try_cast("int").alias("problemnumber")
    ).where(F.col("problemnumber").isNotNull())
    return numbered.groupBy("sheetname", "problemnumber").agg(F.min("_pos").alias("_pos"))


def accepted_sheet_lines(sheet_lines: DataFrame) -> DataFrame:
    """Parsed data lines that pass :func:`sheet_line_rejects`, with their fields."""
    headers = _headers(sheet_lines)
    lines = _considered(sheet_lines).join(headers, "sheetname").where(F.col("line").rlike(_VALID))
    parsed = lines.select("sheetname", "lineno", "_header", csv_fields(F.col("line")).alias("_f"))
    return parsed.where(F.size("_f") <= F.size("_header")).select("sheetname", "lineno", "_f")


def sheet_exams(sheet_lines: DataFrame) -> DataFrame:
    """(examid) of every exam with an accepted line, whether or not it has a score."""
    return accepted_sheet_lines(sheet_lines).select(F.get("_f", F.lit(0)).alias("examid")).distinct()


def score_sheet_long(sheet_lines: DataFrame) -> DataFrame:
    """Long score rows of score sheets, with each line's sheet total and rank.

    One row per non-blank cell under a kept question label: sheetname,
    lineno, examid, studentid, studentname, totalscore (sum of the line's
    non-blank cells, 0 if none), classrank (lines of the same file with a
    total at least as high; ties share the worst place), problemnumber,
    studentscore. Students with all cells blank are ranked but give no row.
    Ranks are per file, so files are independent of one another.
    """
    lines = accepted_sheet_lines(sheet_lines)
    columns = _question_columns(_headers(sheet_lines))
    ident = lines.select(
        "sheetname", "lineno",
        F.get(F.col("_f"), 0).alias("examid"),
        F.get(F.col("_f"), 1).alias("studentid"),
        F.get(F.col("_f"), 3).alias("studentname"),
    )
    cell_text = _trimmed(F.get(F.col("_f"), F.col("_pos") - 1))
    cells = lines.join(columns, "sheetname").select(
        "sheetname", "lineno", "problemnumber",
        F.when(cell_text.rlike(_NUMBER), cell_text.try_cast("double")).alias("studentscore"),
    ).where(F.col("studentscore").isNotNull())
    totals = cells.groupBy("sheetname", "lineno").agg(sum_of_marks("studentscore").alias("_sum"))
    ranked = worst_rank(
        ident.join(totals, ["sheetname", "lineno"], "left").withColumn(
            "totalscore", F.coalesce(F.col("_sum"), F.lit(0.0))
        ),
        ["sheetname"], "totalscore", "classrank",
    )
    return ranked.join(cells, ["sheetname", "lineno"]).select(*SHEET_LONG_COLUMNS)


def sheet_cell_rejects(sheet_lines: DataFrame, student: DataFrame, exam_question: DataFrame) -> DataFrame:
    """Cells of accepted lines that can't count, with file, line, text and the first reason.

    Reasons, in order: not_a_number, unknown_student, no_class, not_on_paper,
    out_of_range (below 0, or above the marks of every question with that
    number). Missing and blank cells are skipped.
    """
    columns = _question_columns(_headers(sheet_lines))
    text = F.get(F.col("_f"), F.col("_pos") - 1)
    cells = accepted_sheet_lines(sheet_lines).join(columns, "sheetname").select(
        "sheetname", "lineno", "problemnumber", F.get("_f", F.lit(0)).alias("examid"), F.get("_f", F.lit(1)).alias("studentid"),
        text.alias("celltext"), F.when(_trimmed(text).rlike(_NUMBER), _trimmed(text).try_cast("double")).alias("_score"),
    ).where(~F.col("celltext").rlike(_BLANK))
    register = student.groupBy("studentid").agg(F.max(F.col("classesid").isNotNull()).alias("_placed"))
    paper = exam_question.groupBy("examid", F.col("questionno").alias("problemnumber")).agg(F.max("score").alias("_marks"), F.lit(True).alias("_asked"))
    reason = (
        F.when(F.col("_score").isNull(), "not_a_number")
        .when(F.col("_placed").isNull(), "unknown_student")
        .when(~F.col("_placed"), "no_class")
        .when(F.col("_asked").isNull(), "not_on_paper")
        .when((F.col("_score") < 0) | (F.col("_score") > F.col("_marks")), "out_of_range")
    )
    checked = cells.join(register, "studentid", "left").join(paper, ["examid", "problemnumber"], "left")
    return checked.select("sheetname", "lineno", "problemnumber", "examid", "studentid", "celltext", reason.alias("reason")).where(F.col("reason").isNotNull())


def sheet_cells(long_rows: DataFrame) -> DataFrame:
    """Analysis cells from sheet rows: one per (examid, studentid, problemnumber).

    When a cell appears on several accepted lines, the line with the greatest
    (sheetname, lineno) wins. Columns as the cells of loaded score rows.
    """
    latest = long_rows.groupBy("examid", "studentid", "problemnumber").agg(
        F.max(F.struct("sheetname", "lineno", "studentscore", "studentname")).alias("_w")
    )
    return latest.select(
        "examid", "studentid", "problemnumber",
        F.col("_w.studentname").alias("studentname"),
        F.col("_w.studentscore").alias("studentscore"),
        F.lit(None).cast("timestamp").alias("loadedat"),
    )

