"""Balances before a date, subtotals, policies, delivery differences and retention. Small tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.operators.comparison import compare_deliveries
from riskloom.operators.history import latest_before, monthly_summaries, retention
from riskloom.operators.rules import RULE_SCHEMA, first_failing_rule
from riskloom.plans import decisions
from riskloom.session import materialize
from tests.conftest import assert_same_rows


def test_reports_match_sql(spark, sf001, oracle):
    for job, sql, key in ((decisions.balance_at_application, decisions.BALANCE_AT_APPLICATION_SQL, ["application_id"]),
                          (decisions.credit_decision_job, decisions.CREDIT_DECISION_SQL, ["application_id"]),
                          (decisions.default_rate_report, decisions.DEFAULT_RATE_REPORT_SQL, ["level", "app_channel", "region_code", "month"])):
        assert_same_rows(job(spark, sf001).collect(), oracle(sql), key)


def test_every_level_adds_up_and_null_regions_stay_apart(spark, sf001):
    rows = decisions.default_rate_report(spark, sf001).collect()
    totals = Counter()
    for r in rows:
        totals[r.level] += r.n
    assert len(totals) == 8 and len(set(totals.values())) == 1
    assert any(r.level == "month" and r.month is None for r in rows)


def test_latest_value_before_a_date(spark):
    draw, start = random.Random(1), dt.datetime(2024, 1, 1)
    values = [(draw.choice(["a", "b", None]), start + dt.timedelta(hours=draw.randrange(0, 24 * 60, 6)), draw.randrange(3), i) for i in range(300)]
    values += [("late", start + dt.timedelta(days=90), 0, 1)]
    asked = [(k, (start + dt.timedelta(days=d)).date()) for k in ("a", "b", "late", "none", None) for d in (-1, 0, 1, 30, 31, 500)] + [("a", None)]
    got = latest_before(spark.createDataFrame(asked * 2, "account_id string, observation_date date"),
                        spark.createDataFrame(values, "account_id string, ts timestamp_ntz, tie int, v int"), "ts", ["tie", "v"], {"v": F.col("v")})
    expected = {}
    for k, d in asked:
        if k and d:
            earlier = [(t, tie, v) for key, t, tie, v in values if key == k and t.date() < d]
            expected[k, d] = max(earlier)[2] if earlier else None
    assert {(r.account_id, r.observation_date): r.v for r in got.collect()} == expected and got.count() == len(expected)


def test_policies_are_data_and_misfits_are_refused(spark):
    people = spark.createDataFrame([(1, 17, "x", None), (2, None, "unknown", 5.0), (3, 40, "Unknown", 1.0), (4, 18, None, 9.5)],
                                   "id long, age int, job string, income double")
    policy = [(3, "income", "≥", "9.5", "rich"), (1, "age", "<", "18", "young"), (2, "job", "=", "unknown", "no job"), (4, "job", "missing", None, "no answer")]
    for rules in (policy, policy[::-1]):
        failed = people.select("id", first_failing_rule(people, spark.createDataFrame(rules, RULE_SCHEMA)).alias("f"))
        assert {r.id: r.f and (r.f.rule_no, r.f.reason) for r in failed.collect()} == {1: (1, "young"), 2: (2, "no job"), 3: None, 4: (3, "rich")}
    for rule, message in (((1, "height", "<", "1", ""), "no column"), ((1, "age", "~", "1", ""), "unknown comparison"),
                          ((1, "age", "<", "old", ""), "not a number"), ((1, "job", "<", "a", ""), "text column"),
                          ((1, "age", "<", None, ""), "value"), ((1, "age", "missing", "1", ""), "takes no value"), ((None, "age", "<", "1", ""), "number")):
        with pytest.raises(ValueError, match=message):
            first_failing_rule(people, spark.createDataFrame([rule], RULE_SCHEMA))
    with pytest.raises(ValueError, match="number of its own"):
        first_failing_rule(people, spark.createDataFrame([policy[0]] * 2, RULE_SCHEMA))


def test_differences_of_deliveries_and_their_reverse(spark):
    schema = "id long, a string, b double"
    old = [(1, "x", None), (2, "x", 1.0), (2, "x", 1.0), (3, None, 1.0), (4, "x ", 0.1), (5, "same", None), (None, "n", 1.0)]
    new = [(2, "x", 1.0), (3, "", 2.0), (4, "x", 0.1), (5, "same", None), (6, "new", 0.0), (6, "new", 0.0), (None, "n", 1.0)]
    a, b = (spark.createDataFrame(rows, schema) for rows in (old, new))
    got = {r.id: tuple(r)[1:] for r in compare_deliveries(a, b, "id").collect()}
    assert got == {1: ("removed", 1, 0, []), 2: ("recounted", 2, 1, []), 3: ("changed", 1, 1, ["a", "b"]),
                   4: ("changed", 1, 1, ["a"]), 6: ("added", 0, 2, [])}
    swap = {"added": "removed", "removed": "added"}
    assert {r.id: tuple(r)[1:] for r in compare_deliveries(b, a, "id").collect()} == {
        i: (swap.get(c, c), n, o, cols) for i, (c, o, n, cols) in got.items()}


def test_retention_is_exact_for_few_and_close_for_many(spark):
    for scale, allowed in ((1, 0.0), (100, 0.05)):
        # Members 0-599 in January, 300-899 in February, none in March, 0-99 in April, all times the scale.
        parts = [spark.range(low * scale, high * scale).select("id", F.lit(day).cast("timestamp_ntz").alias("t"))
                 for low, high, day in ((0, 600, "2024-01-31"), (300, 900, "2024-02-01"), (0, 100, "2024-04-09"))]
        rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[0].limit(50))
        stored = materialize(monthly_summaries(rows.withColumn("id", F.col("id").cast("string")), "id", "t"), "summaries")
        got = {r.month.month: (r.active, r.kept, r.gained, r.lost) for r in retention(stored).collect()}
        expected = {1: (600, 0, 600, 0), 2: (600, 300, 300, 300), 4: (100, 0, 100, 0)}
        assert got.keys() == expected.keys()
        assert all(abs(x - y * scale) <= allowed * 900 * scale for m in got for x, y in zip(got[m], expected[m]))
