"""Profiling, quality and cleaning reports against the DuckDB reference SQL, plus hand-built cases."""

from __future__ import annotations

import pytest

from riskloom import session
from riskloom.operators import cleaning as cl
from riskloom.operators import profiling as pr
from riskloom.operators import quality as qa
from riskloom.plans import application_quality as aq
from tests.conftest import assert_same_multiset, assert_same_rows

KEYED = [
    ("column_profile", aq.COLUMN_PROFILE_SQL, ["table_name", "column_name"]),
    ("numeric_profile", aq.NUMERIC_PROFILE_SQL, ["table_name", "column_name"]),
    ("top_values", aq.TOP_VALUES_SQL, ["table_name", "column_name", "rank"]),
    ("masked_samples", aq.MASKED_SAMPLES_SQL, ["table_name", "column_name", "sample_rank"]),
    ("missing_stats", aq.MISSING_STATS_SQL, ["column_name"]),
    ("outliers_iqr", aq.OUTLIERS_IQR_SQL, ["column_name"]),
    ("outliers_zscore", aq.OUTLIERS_ZSCORE_SQL, ["column_name"]),
    ("type_mismatches", aq.TYPE_MISMATCHES_SQL, ["column_name"]),
    ("label_quality", aq.LABEL_QUALITY_SQL, ["n_classes"]),
    ("key_quality", aq.KEY_QUALITY_SQL, ["key_column"]),
    ("duplicate_stats", aq.DUPLICATE_STATS_SQL, ["check"]),
    ("dedupe_rows", aq.DEDUPE_ROWS_SQL, ["application_id"]),
    ("dedupe_keys", aq.DEDUPE_KEYS_SQL, ["customer_id"]),
    ("latest_application_per_customer", aq.LATEST_APPLICATION_SQL, ["customer_id"]),
    ("drop_sparse_columns", aq.SPARSE_COLUMNS_SQL, ["column_name"]),
    ("drop_constant_columns", aq.CONSTANT_COLUMNS_SQL, ["column_name"]),
]

UNKEYED = [
    ("missing_indicators", aq.MISSING_INDICATORS_SQL),
    ("impute_numeric", aq.IMPUTE_NUMERIC_SQL),
    ("impute_categorical", aq.IMPUTE_CATEGORICAL_SQL),
    ("clip_outliers", aq.CLIP_OUTLIERS_SQL),
    ("percentile_clipping", aq.PERCENTILE_CLIPPING_SQL),
    ("convert_types", aq.CONVERT_TYPES_SQL),
]


@pytest.mark.parametrize("name,sql,key", KEYED)
def test_keyed_reports_match_sql(spark, sf001, oracle, name, sql, key):
    got = getattr(aq, name)(spark, sf001).collect()
    want = oracle(sql)
    assert len(got) == len(want) > 0
    assert_same_rows(got, want, key)


@pytest.mark.parametrize("name,sql", UNKEYED)
def test_row_level_steps_match_sql(spark, sf001, oracle, name, sql):
    got = getattr(aq, name)(spark, sf001).collect()
    want = oracle(sql)
    assert_same_multiset(got, want, list(want[0].keys()))


def test_quality_score_of_planted_defects(spark):
    # Made-up table: 100 rows plus a copy of the first, three null ages, two income outliers.
    rows = [(i, None if i in (3, 4, 5) else 30.0 + i % 20, 50000.0 + (i % 7) * 100, f"2024-01-{1 + i % 28:02d}",
             1 if i % 5 == 0 else 0) for i in range(100)]
    rows[10] = (10, 40.0, 999999.0, "2024-01-11", 0)
    rows[11] = (11, 40.0, -50000.0, "2024-01-12", 0)
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "customer_id bigint, age double, income double, apply_date string, bad_flag bigint")
    dup = qa.duplicate_stats(df, ["customer_id"]).collect()
    assert {r.check: r.surplus_rows for r in dup} == {"all_columns": 1, "customer_id": 1}
    miss = {r.column_name: r for r in qa.missing_stats(df).collect()}
    assert miss["age"].missing_count == 4 - 1 + (1 if rows[0][1] is None else 0)
    label = qa.label_quality(df).first()
    assert label.n_classes == 2 and label.warnings == []
    report = aq.QualityReport(
        qa.duplicate_stats(df, ["customer_id"]), qa.missing_stats(df),
        qa.outliers_iqr(df, protected=("bad_flag", "customer_id")), qa.type_mismatches(df), qa.label_quality(df),
        qa.key_quality(df, {"customer_id": "customer_key"}))
    score = report.score().first()
    # surplus rate > 0 (5), mismatch of apply_date (3), customer key not unique (5)
    assert score.score == 100 - 5 - 3 - 5 and score.needs_review


def test_label_quality_without_label(spark):
    df = spark.createDataFrame([(1,)], "x bigint")
    assert qa.label_quality(df, "bad_flag").first().warnings == ["no_label_column"]


def test_imputation_edge_cases(spark):
    df = spark.createDataFrame([(1, None, "b"), (2, None, "a"), (3, None, "a"), (4, None, "b"), (5, None, None)],
                               "id bigint, empty double, cat string")
    out = cl.impute_categorical(cl.impute_numeric(df, ["empty"]), ["cat"]).orderBy("id").collect()
    assert [r.cat for r in out] == ["b", "a", "a", "b", "a"]       # tie between a and b goes to a
    assert all(r.empty is None for r in out)                       # no values: stays null
    allnull = spark.createDataFrame([(1, None)], "id bigint, t string")
    assert cl.impute_categorical(allnull, ["t"]).first().t == "UNKNOWN"


def test_clip_keeps_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, -5.0), (3, 50.0), (4, 5.0)], "id bigint, v double")
    got = {r.id: r.v for r in cl.clip_outliers(df, {"v": (0.0, 10.0)}).collect()}
    assert got == {1: None, 2: 0.0, 3: 10.0, 4: 5.0}


def test_apply_cleaning_logs_every_step(spark):
    # Made-up card requests: one row three times, a nearly empty note, one branch for all, gaps in two numbers.
    rows = [(f"M{i}", i % 5 if i % 7 else None, 3.5 * i if i % 9 else None, "called" if i == 4 else None, "north", i % 3 == 0)
            for i in range(63)]
    df = spark.createDataFrame(rows + [rows[8]] * 2, "member string, children bigint, savings double, branch_note string, "
                                                     "branch string, turned_bad boolean")
    plan = [
        {"priority": 2, "action": "dedupe_rows", "column_name": None},
        {"priority": 3, "action": "missing_indicators", "column_name": "children"},
        {"priority": 4, "action": "impute_numeric", "column_name": "savings", "fill": "median"},
        {"priority": 5, "action": "polish", "column_name": None},
        {"priority": 6, "action": "impute_numeric", "column_name": "height", "fill": "median"},
        {"priority": 7, "action": "drop_sparse_columns", "column_name": "branch_note"},
        {"priority": 9, "action": "drop_constant_columns", "column_name": None},
    ]
    result = cl.apply_cleaning(df, plan, protected=("turned_bad", "member"))
    log = result.log.orderBy("step_no").collect()
    assert [r.status for r in log] == ["done", "done", "done", "failed", "skipped", "done", "done"]
    assert (log[0].rows_before, log[0].rows_after) == (65, 63)
    assert set(result.table.columns) == {"member", "children", "children_missing", "savings", "turned_bad"}
    assert result.table.where("savings is null").count() == 0 and result.table.where("children is null").count() == 9


def test_feature_profile_matches_sql(spark, sf001, oracle):
    got = aq.feature_profile(spark, sf001).collect()
    want = oracle(aq.FEATURE_PROFILE_SQL)
    assert_same_rows(got, want, ["feature"])


def test_plan_names_the_type_of_each_conversion(spark, sf001):
    plan = aq.cleaning_plan(spark, sf001).collect()
    targets = {r.column_name: r.suggested_type for r in aq.type_mismatches(spark, sf001).collect()}
    assert {r.column_name: r.target_type for r in plan if r.action == "convert_types"} == {
        c: t for c, t in targets.items() if c not in aq.CLEANING_PROTECTED}
    assert all(r.target_type is None for r in plan if r.action != "convert_types")


def test_a_larger_table_has_its_values_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(pr, "materialize", lambda df, job, tasks: stored.append(session.materialize(df, job, tasks)) or stored[-1])
    stored, coalesce, usual = [], "spark.sql.adaptive.coalescePartitions.enabled", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(coalesce, "false")
    try:
        top = pr.top_values({"t": spark.range(900).selectExpr("cast(id % 300 as string) as word")}).collect()
    finally:
        spark.conf.set(coalesce, "true")
    assert [(r["rank"], r.value, r["count"]) for r in sorted(top, key=lambda r: r["rank"])] == [
        (1, "0", 3), (2, "1", 3), (3, "10", 3), (4, "100", 3), (5, "101", 3)]
    assert len(stored[0].inputFiles()) == 9 and spark.conf.get("spark.sql.shuffle.partitions") == usual
