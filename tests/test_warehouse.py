"""Catalog tables: described columns, replacement, and dropping only what the analysis wrote."""

import golden
import pytest

from examlens.plans import warehouse
from examlens.plans.analysis import ExamAnalysis
from examlens.sources.tables import with_tables

SOME = ("clean_score_cells", "class_roster", "study_plan")


@pytest.fixture
def database(spark, tmp_path):
    spark.sql(f"CREATE DATABASE warehouse_test LOCATION '{tmp_path}/db'")
    yield "warehouse_test"
    spark.sql("DROP DATABASE warehouse_test CASCADE")


@pytest.mark.parametrize("own_folder", [True, False])
def test_store_again_and_drop(spark, tmp_path, database, own_folder):
    analysis = lambda: ExamAnalysis(with_tables(spark, golden.tables(spark)))
    folder = str(tmp_path / "files") if own_folder else None
    spark.sql(f"CREATE TABLE {database}.notes (a int) USING parquet")
    warehouse.store(analysis(), database, folder, SOME)
    told = warehouse.store(analysis(), database, folder, SOME[:2]).collect()
    assert {(r["tablename"], r["rows"]) for r in told} == {("clean_score_cells", 13), ("class_roster", 4)}
    assert [(r["position"], r["columnname"], r["columntype"]) for r in told if r["tablename"] == "class_roster"][-1] == (6, "classrank", "int")
    assert all(r["columncomment"] for r in told)
    assert not spark.catalog.tableExists(f"{database}.study_plan")  # an earlier build's
    assert spark.table(f"{database}.class_roster").count() == 4
    assert {tuple(r) for r in warehouse.drop(spark, database).collect()} == {(n, True) for n in SOME[:2]}
    assert [t.name for t in spark.catalog.listTables(database) if not t.isTemporary] == ["notes"]


def test_other_tables_are_not_replaced(spark, database):
    spark.sql(f"CREATE TABLE {database}.class_roster (a int) USING parquet")
    with pytest.raises(ValueError, match="class_roster"):
        warehouse.store(ExamAnalysis(with_tables(spark, golden.tables(spark))), database, names=SOME)
    assert spark.table(f"{database}.class_roster").columns == ["a"]


def test_every_column_has_a_comment(spark):
    a = ExamAnalysis(with_tables(spark, golden.tables(spark)))
    assert {c for n in warehouse.TABLES for c in a.output(n).columns} <= set(warehouse.COMMENTS)
