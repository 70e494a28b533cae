"""Saved models on new rows: with account history, as a stream, on text columns and as a scorecard. Small tables are made up."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F
from riskloom.operators import cleaning as cl
from riskloom.operators.transactions import account_daily_features, normalize_transactions
from riskloom.plans.jobs import ModelColumns, train_with_history
from riskloom.sources.tables import  read_table


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    """A model of the table-plus-log job: its folder, the scores it reported, applications and log."""
    folder = str(tmp_path_factory.mktemp("training") / "run")
    apps, log = read_table(spark, sf001, "loan_applications"), read_table(spark, sf001, "account_txns")
    scores = {r.application_id: r.score for r in train_with_history(apps, log, ModelColumns(), folder).collect()}
    return folder, scores, apps, log


def _near(a, b):
    return a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def _cases(spark, n=1200):
    """Made-up cases: ``dealer`` separates the classes, but for a few nulls; ``noise`` and ``town`` say nothing."""
    draw, rows = random.Random(3), []
    for i in range(n):
        bad = int(draw.random() < 0.2)
        rows.append((i, f"{'lax' if bad else 'strict'} {draw.randrange(12)}" if i % 50 else None, f"town {draw.randrange(900)}", draw.random(), bad))
    return spark.createDataFrame(rows, "id long, dealer string, town string, noise double, bad long")


def test_learned_steps_clean_new_rows_alike(spark):
    rows = [(i, i % 4 if i % 3 else None, f" {i}.5" if i % 7 else "none", "east" if i % 5 else None, 1) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, visits long, spent string, region string, same int")
    plan = [{"priority": 3, "action": "drop_sparse_columns", "column_name": "same"}, {"priority": 4, "action": "missing_indicators", "column_name": "visits"},
            {"priority": 5, "action": "impute_numeric", "column_name": "visits"}, {"priority": 5, "action": "impute_categorical", "column_name": "region"},
            {"priority": 6, "action": "clip_outliers", "column_name": "visits", "lower": 1.0, "upper": 2.0},
            {"priority": 7, "action": "convert_types", "column_name": "spent", "target_type": "double"},
            {"priority": 7, "action": "convert_types", "column_name": "region"}]
    result = cl.apply_cleaning(df, plan)
    assert [r.status for r in result.log.orderBy("step_no").collect()] == ["done"] * 5 + ["failed", "done"]
    steps = json.loads(json.dumps(result.row_steps))
    assert sorted(cl.apply_row_steps(df, steps).collect()) == sorted(result.table.collect())
    assert dict(result.table.dtypes)["spent"] == "double"
