"""Inputs that once failed or lost rows without a word."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.functions.parsing import parse_time_text
from riskloom.functions.ranking import running_totals
from riskloom.operators.binning import woe_iv_table


def test_time_with_a_final_newline_does_not_parse(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00\n",), ("2024-01-01 00:00:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_time_text(F.col("t"))).collect()] == [True, False]


def test_running_totals_keep_null_groups(spark):
    df = spark.createDataFrame([(None, 1.0, 2), (None, 2.0, 3), ("a", 1.0, 5)], "g string, v double, n long")
    got = {(r.g, r.v): r.n_cum for r in running_totals(df, "v", ["n"], descending=False, group_cols=["g"]).collect()}
    assert got == {(None, 1.0): 2, (None, 2.0): 5, ("a", 1.0): 5}


def test_weight_of_evidence_of_one_class_is_null(spark):
    df = spark.range(30).select(F.col("id").cast("double").alias("x"), F.lit(0).alias("label"))
    assert all(r.woe is None and r.bad == 0 for r in woe_iv_table(df, ["x"]).collect())
