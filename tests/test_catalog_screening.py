"""Screening and catalog rules on hand-built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskloom.plans import catalog_screening as cs
from tests.conftest import assert_same_rows


def _card_requests(spark):
    # Made-up card requests: two fair columns, and one column for each way to be unfit for a model.
    rows = [(f"M{i}", f"2023/05/{1 + i % 30:02d}", int(i % 6 == 0), i % 4, 250.5 * (i % 17), float(i % 3), f"K{i * 37}",
             "note" if i % 12 == 0 else None, f"2023-09-{1 + i % 30:02d}") for i in range(60)]
    return spark.createDataFrame(rows, "member string, asked_on string, turned_bad bigint, children bigint, savings double, "
                                       "overdue_amount double, device_id string, branch_note string, closing_day string")


def test_screen_gives_each_unfit_column_its_reason(spark):
    screen = {r.column_name: r for r in cs.screen_table(_card_requests(spark), "turned_bad", "member", "asked_on").collect()}
    assert {c for c, r in screen.items() if r.status == "safe"} == {"children", "savings"}
    assert screen["member"].status == "protected"
    reasons = {"overdue_amount": "leakage", "device_id": "id_field", "branch_note": "high_missing", "closing_day": "time_leakage"}
    assert all(reason in screen[c].categories for c, reason in reasons.items())


def test_later_dates_need_more_than_ten_pairs(spark):
    def table(n):
        rows = [(f"2024-01-{1 + i:02d}", f"2024-02-{1 + i:02d}") for i in range(n)]
        return spark.createDataFrame(rows, "apply_date string, review_day string")
    from riskloom.operators import screening as sc
    assert sc.time_leak_screen(table(10), "apply_date", ["apply_date"]).count() == 0
    hit = sc.time_leak_screen(table(11), "apply_date", ["apply_date"]).first()
    assert hit.column_name == "review_day" and hit.later_share == 1.0


@pytest.mark.parametrize("name,sql,key", [
    ("label_leak_screen", cs.LABEL_LEAK_SCREEN_SQL, ["column_name"]),
    ("sparse_column_screen", cs.SPARSE_COLUMN_SCREEN_SQL, ["column_name"]),
    ("id_column_screen", cs.ID_COLUMN_SCREEN_SQL, ["column_name"]),
    ("time_leak_screen", cs.TIME_LEAK_SCREEN_SQL, ["column_name"]),
    ("dictionary_roles", cs.DICTIONARY_ROLES_SQL, ["table_name", "column_name"]),
    ("dictionary_coverage", cs.DICTIONARY_COVERAGE_SQL, ["table_name", "column_name"]),
    ("inferred_column_roles", cs.INFERRED_COLUMN_ROLES_SQL, ["table_name", "column_name"]),
    ("merged_column_roles", cs.MERGED_COLUMN_ROLES_SQL, ["table_name", "column_name"]),
    ("feature_screen", cs.FEATURE_SCREEN_SQL, ["column_name"]),
])
def test_rule_reports_match_sql(spark, sf001, oracle, name, sql, key):
    got = getattr(cs, name)(spark, sf001).collect()
    want = oracle(sql)
    assert len(got) == len(want) > 0
    assert_same_rows(got, want, key)
