"""Reports kept current by a stream hold what a whole run over the same rows publishes."""

import golden
import pytest
from pyspark.sql import functions as F
from examlens.plans.analysis import REPORT_TABLES
from examlens.streaming import ingest
from test_plans import plan_text


def _two_exams(spark):
    """The hand-worked exam, and a copy of it under another id whose only scores are blanked later."""
    t = golden.tables(spark)
    rows = t["problem_scores"]
    other = rows.where("studentid = 's1'").withColumn("examid", F.lit("E9"))
    blank = other.withColumn("studentscore", F.lit(None).cast("double")).withColumn("loadedat", F.lit(golden.T2))
    t["exam"] = t["exam"].union(t["exam"].withColumn("id", F.lit("E9")))
    paper = t["exam_question"]
    t["exam_question"] = paper.union(paper.withColumn("examid", F.lit("E9")).withColumn("id", F.concat(F.lit("9"), "id")))
    return t, [rows.where("studentid <> 's2'").union(other), rows.where("studentid = 's2'"), blank, blank]


def _published(spark, out):
    return {n: sorted(map(str, spark.read.parquet(f"{out}/{n}").drop("createtime").collect())) for n in REPORT_TABLES}


def test_only_the_files_of_touched_exams_are_read(spark, tmp_path):
    t, _ = _two_exams(spark)
    ingest.store_batch(spark, t["problem_scores"].union(t["problem_scores"].withColumn("examid", F.lit("E2"))), 0, str(tmp_path), 16)
    stored = ingest.stored_cells(spark, str(tmp_path))
    some = ingest.cells_of(spark.createDataFrame([("E2",)], "examid string"), stored)
    assert {r["examid"] for r in some.collect()} == {"E2"} and some.count() == stored.count() // 2
    pruned = [line for line in plan_text(some).splitlines() if line.startswith("PartitionFilters")]
    assert any("examgroup" in line for line in pruned)
