"""Scalar expressions on hand-made edge cases."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from touchline.functions import is_valid_score, match_date_is_valid, safe_ratio, score_goals, trimmed_int
from touchline.operators.constraints import column_rule_violations


def test_scores_split_on_the_colon(spark):
    rows = spark.createDataFrame([("10:0",), ("1:10",), ("2:1",), (None,)], "r string")
    got = rows.select(score_goals("r", 1).alias("h"), score_goals("r", 2).alias("a")).collect()
    assert [(r.h, r.a) for r in got] == [(10, 0), (1, 10), (2, 1), (None, None)]


def test_score_validation(spark):
    cases = {"2:1": True, None: True, "10:0": True, "abc": False, "2-1": False, "P-P": False, "1:": False,
             "3:1:0": False, " 4:4": False, ":0": False, "1:0\n": False}
    rows = spark.createDataFrame([(k,) for k in cases], "r string")
    got = {r.r: r.ok for r in rows.select("r", is_valid_score("r").alias("ok")).collect()}
    assert got == cases


def test_match_dates_need_exact_month_case_and_a_real_day(spark):
    cases = {"09-Sep-2030": True, "29-Feb-2032": True, "31-Feb-2031": False, "09-SEP-2030": False,
             "2031-08-09": False, "9-Sep-2030": False, None: False}
    rows = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.ok for r in rows.select("d", match_date_is_valid("d").alias("ok")).collect()}
    assert got == cases


def test_ratios_round_half_up_and_guard_zero(spark):
    rows = spark.createDataFrame([(57, 800), (1, 3), (2, 3), (None, 0), (1, None), (5, 0), (1, 20000)],
                                 "n bigint, d bigint")
    got = [r.x for r in rows.select(safe_ratio("n", "d").alias("x")).collect()]
    want = ["0.0713", "0.3333", "0.6667", "0.0000", None, "0.0000", "0.0001"]
    assert got == [decimal.Decimal(w) if w is not None else None for w in want]


def test_trimmed_integer_positions(spark):
    rows = spark.createDataFrame([("12",), ("3 ",), (" 7",), ("",), (None,), ("x",)], "p string")
    assert [r.i for r in rows.select(trimmed_int("p").alias("i")).collect()] == [12, 3, 7, None, None, None]


def test_column_rules_count_long_and_missing_values(spark):
    # Made-up names for the test; the second is 51 characters long.
    rows = spark.createDataFrame([("Alpha", "Ada"), (None, "x" * 51), ("Beta", None)], "team string, player string")
    got = {(r.column_name, r.rule): r.violations for r in column_rule_violations(
        rows, [("team", "not_null"), ("player", "not_null"), ("player", "max_50_chars")]).collect()}
    assert got == {("team", "not_null"): 1, ("player", "not_null"): 1, ("player", "max_50_chars"): 1}


def test_ratio_stays_exact_for_large_denominators(spark):
    rows = spark.range(1, 2000).select((F.col("id") * 7).alias("n"), (F.col("id") * 9 + 1).alias("d"))
    got = rows.select("n", "d", safe_ratio("n", "d").alias("x")).collect()
    for r in got:
        exact = (decimal.Decimal(r.n) / decimal.Decimal(r.d)).quantize(decimal.Decimal("0.0001"),
                                                                       rounding=decimal.ROUND_HALF_UP)
        assert r.x == exact
