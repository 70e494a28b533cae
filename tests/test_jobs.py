"""End-to-end jobs: what they write, and that barred and flagged columns never reach a score."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from riskloom.plans.jobs import ModelColumns, train_on_table, train_with_history, transaction_log_job


def _cases(spark):
    """Made-up cases whose label follows ``income``; ``overdue_sum`` and ``closing`` tell the outcome."""
    draw = random.Random(5)
    rows = []
    for i in range(400):
        income, late = draw.random(), None
        late = int(draw.random() < 0.9 - 0.8 * income)
        rows.append((i, f"2024-{1 + i // 40:02d}-{1 + i % 28:02d}", income * 1e4, draw.random(), late * 30, late))
    return spark.createDataFrame(rows, "ref long, decided string, income double, height double, overdue_sum long, "
                                       "late long")


def test_own_columns_and_no_leak(spark, tmp_path):
    cols = ModelColumns(label="late", id="ref", time="decided", barred=("height",))
    cases = _cases(spark)
    first = {r.ref: r.score for r in train_on_table(cases, cols, str(tmp_path / "a")).collect()}
    assert sorted(first) == list(range(320, 400)) and all(0 <= s <= 1 for s in first.values())
    written = {p.name for p in (tmp_path / "a").iterdir()}
    assert written >= {"quality", "cleaning_plan", "cleaning_log", "cleaned", "screening", "model", "metrics", "deciles",
                       "thresholds", "feature_importance"}
    assert spark.read.parquet(str(tmp_path / "a" / "metrics")).first().auc > 0.65
    # Gaps in a flagged and in a barred column would become indicator columns.
    gaps = F.col("ref") % 5 == 0
    changed = cases.withColumns({"overdue_sum": F.when(~gaps, F.col("ref")), "height": F.when(~gaps, -F.col("height"))})
    second = {r.ref: r.score for r in train_on_table(changed, cols, str(tmp_path / "b")).collect()}
    assert first == second


def test_log_job_returns_daily_features(spark, sf0001):
    daily = transaction_log_job(spark, sf0001)
    assert daily.count() == daily.select("account_id", "transaction_date").distinct().count() > 0


def test_later_transactions_change_no_score(spark, tmp_path):
    """Made-up accounts, two cases each; those who are late later spend more before."""
    cases = _cases(spark).withColumn("holder", F.format_string("a%03d", F.col("ref") % 200)).drop("overdue_sum", "income", "height")
    spent = F.when(F.col("late") == 1, 90.0).otherwise(30.0) + F.col("ref") % 7
    row = lambda day, amount: cases.select(F.col("holder").alias("account_id"), F.date_format(day, "yyyy-MM-dd 10:00:00").alias("txn_time"),
                                           amount.alias("txn_amount"), F.lit("D").alias("dc_flag"), F.lit("POS").alias("channel"))
    log = row(F.date_sub("decided", 3), spent).union(row(F.date_sub("decided", 20), spent))
    latest = F.greatest(F.to_date("decided"), F.lit("2024-10-28").cast("date"))         # no case is decided after this day
    later = log.union(row(latest, F.lit(1e6))).union(row(F.date_add(latest, 40), F.lit(5.0)))
    cols = ModelColumns(label="late", id="ref", time="decided", account="holder")
    first, second = ({r.ref: r.score for r in train_with_history(cases, rows, cols, str(tmp_path / name)).collect()}
                     for name, rows in (("a", log), ("b", later)))
    assert sorted(first) == list(range(320, 400)) and first == second
    written = {p.name for p in (tmp_path / "a").iterdir()}
    assert written >= {"daily_features", "window_features", "cutoff_audit", "merged", "screening", "model", "metrics"}
    assert spark.read.parquet(str(tmp_path / "a" / "metrics")).first().auc > 0.65
    audits = [spark.read.parquet(str(tmp_path / n / "cutoff_audit")).first().pairs_after_cutoff for n in "ab"]
    assert audits[1] > audits[0]
