"""Rounding at exact ties, truncation and the frequency recode."""

from pyspark.sql import functions as F

from examlens.functions import numeric as N


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_round_half_up_at_ties(spark):
    assert one(spark, N.round_half_up(F.lit(0.145), 2)) == 0.15
    assert one(spark, N.round_half_up(F.lit(0.035714285714), 2)) == 0.04
    assert one(spark, N.round_half_up(F.lit(0.75) - F.lit(0.71), 2)) == 0.04


def test_percent_truncates_after_snapping(spark):
    assert one(spark, N.percent_int(F.lit(0.29))) == 29
    assert one(spark, N.percent_int(F.lit(0.999999999999))) == 100
    assert one(spark, N.percent_int(F.lit(-0.015))) == -1
    assert one(spark, N.percent_int(F.lit(None).cast("double"))) is None


def test_recode_frequency(spark):
    got = [one(spark, N.recode_frequency(F.lit(v).cast("int"))) for v in (1, 2, 3, 4, 12, None)]
    assert got == [1, 10, 50, 250, 110, None]


def test_study_hours_half_steps(spark):
    # going from 0 to 1 costs exactly the classhour budget: 12 * 2h * 1/12 * 2 / 2 + 0.5
    assert one(spark, N.study_hours(F.lit(0.0), F.lit(1.0), F.lit(2.0))) == 2.5
    assert one(spark, N.ratio(F.lit(1.0), F.lit(0.0))) is None


def test_row_id_is_stable_and_null_safe(spark):
    a = one(spark, N.row_id("r", F.lit("x"), F.lit(None).cast("string")))
    b = one(spark, N.row_id("r", F.lit("x"), F.lit("")))
    assert len(a) == 32 and a != b and a == one(spark, N.row_id("r", F.lit("x"), F.lit(None).cast("string")))
