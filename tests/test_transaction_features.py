"""Transaction features against the DuckDB reference SQL, plus hand-built cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from riskloom.operators import transactions as tx
from riskloom.operators.monitoring import bin_counts
from riskloom.operators.profiling import feature_correlations
from riskloom.plans import transaction_features as tf
from riskloom.session import materialize, spread
from tests.conftest import assert_same_rows


def test_daily_features_match_sql(spark, sf001, oracle):
    got = tf.account_daily_features(spark, sf001).collect()
    want = oracle(tf.DAILY_FEATURES_SQL)
    assert len(got) > 1000
    assert_same_rows(got, want, ["account_id", "transaction_date"])


def test_normalized_rows_match_sql(spark, sf001, oracle):
    got = tf.normalize_txns(spark, sf001).collect()
    want = oracle(tf.NORMALIZED_TXNS_SQL)
    assert len(got) == len(want)
    key = ["txn_id", "ingest_ts", "account_id", "txn_ts", "amount_abs", "is_debit", "is_credit", "channel"]
    got_set = sorted(tuple(str(r[k]) for k in key) for r in got)
    want_set = sorted(tuple(str(r[k]) for k in key) for r in want)
    assert got_set == want_set


def test_night_weekend_match_sql(spark, sf001, oracle):
    got = tf.night_weekend_daily_features(spark, sf001).collect()
    assert_same_rows(got, oracle(tf.NIGHT_WEEKEND_DAILY_SQL), ["account_id", "transaction_date"])


def test_window_features_match_sql(spark, sf001, oracle):
    got = tf.account_window_features(spark, sf001).collect()
    assert_same_rows(got, oracle(tf.WINDOW_FEATURES_SQL), ["account_id", "observation_date"])


def test_extended_window_features_match_sql(spark, sf001, oracle):
    got = tf.extended_window_features(spark, sf001).collect()
    assert_same_rows(got, oracle(tf.EXTENDED_WINDOW_FEATURES_SQL), ["account_id", "observation_date"])


def test_cutoff_audit_matches_sql(spark, sf001, oracle):
    got = tf.cutoff_audit(spark, sf001).collect()
    assert_same_rows(got, oracle(tf.CUTOFF_AUDIT_SQL), ["pairs_checked"])


def test_cutoff_violations_match_sql(spark, sf001, oracle):
    got = tf.cutoff_violations(spark, sf001).collect()
    assert_same_rows(got, oracle(tf.CUTOFF_VIOLATIONS_SQL), ["account_id", "transaction_date", "observation_date"])


def test_late_data_audit_matches_sql(spark, sf001, oracle):
    got = tf.late_data_leak_audit(spark, sf001).collect()
    assert_same_rows(got, oracle(tf.LATE_DATA_LEAK_AUDIT_SQL), ["account_id", "observation_date"])


def test_correlations_ignore_scale_and_skip_constants(spark):
    values = [(1.0, 1e9 + 2, 5.0, -3.0), (2.0, 1e9 + 4, 5.0, 1.0), (4.0, 1e9 + 8, 5.0, 0.0)]
    got = {(r.feature_a, r.feature_b): r.correlation
           for r in feature_correlations(spark.createDataFrame(values, "a double, b double, c double, d double"),
                                         ["d", "c", "b", "a"]).collect()}
    assert len(got) == 6 and got["a", "b"] == pytest.approx(1.0)
    assert got["a", "d"] == pytest.approx(np.corrcoef([1, 2, 4], [-3, 1, 0])[0, 1])
    assert got["a", "c"] is None and got["c", "d"] is None


def _log(spark, rows):
    schema = "account_id string, txn_time string, txn_amount double, dc_flag string, channel string"
    return spark.createDataFrame(rows, schema)


def test_parsing_and_direction_edge_cases(spark):
    log = _log(spark, [
        ("A1", "2024-01-05 10:00:00", 1.0, "D", "POS"),
        ("A1", "2024-01-05T11:00:00", -1.0, "d", "POS"),
        ("A1", "2024/01/05 12:00:00", None, " D", None),
        ("A1", "2024-02-30 10:00:00", 5.0, "借", "ATM"),    # impossible date
        ("A1", "1700000000", 5.0, "C", "ATM"),             # epoch text
        ("A1", "", 5.0, "2", "ATM"),
        (None, "2024-01-05 10:00:00", 5.0, "C", "ATM"),    # no account
    ])
    norm = tx.normalize_transactions(log, keep=()).collect()
    parsed = [r.txn_ts for r in norm]
    assert parsed[:3] == [dt.datetime(2024, 1, 5, h) for h in (10, 11, 12)]
    assert parsed[3:6] == [None, None, None]
    assert [r.is_debit for r in norm] == [True, True, False, True, False, False, False]
    assert [r.is_credit for r in norm][4:] == [True, True, True]
    assert norm[2].amount_abs == 0.0
    daily = tx.account_daily_features(tx.normalize_transactions(log, keep=())).collect()
    assert len(daily) == 1
    d = daily[0]
    assert d.txn_count == 3 and d.debit_count == 2 and d.credit_count == 0
    assert d.unique_channels == 1 and d.txn_time_span_hours == pytest.approx(2.0)
    assert d.max_single_ratio == pytest.approx(0.5)


def test_large_transactions_use_the_day_mean(spark):
    one_large = _log(spark, [("A", f"2024-01-01 0{i}:00:00", a, "D", "POS") for i, a in enumerate([1.0, 1.0, 5.0])])
    none_large = _log(spark, [("A", f"2024-01-01 0{i}:00:00", a, "D", "POS") for i, a in enumerate([1.0, 1.0, 4.0])])
    assert tx.account_daily_features(tx.normalize_transactions(one_large, keep=())).first().large_txn_count == 1
    assert tx.account_daily_features(tx.normalize_transactions(none_large, keep=())).first().large_txn_count == 0


def test_window_edges_and_no_look_ahead(spark):
    obs_day = dt.date(2024, 3, 31)
    days = [obs_day - dt.timedelta(days=k) for k in (8, 7, 1, 0)] + [obs_day + dt.timedelta(days=3)]
    log = _log(spark, [("A", f"{d} 09:00:00", 10.0, "D", "POS") for d in days])
    daily = tx.account_daily_features(tx.normalize_transactions(log, keep=()))
    obs = spark.createDataFrame(
        [("A", "2024-03-31 10:00:00"), ("A", "2024-03-31"), ("B", "2024-03-31"), ("A", None)],
        "account_id string, apply_date string")
    feats = {(r.account_id, r.observation_date): r for r in
             tx.account_window_features(daily, tx.observations(obs), windows=(7, 30)).collect()}
    a = feats[("A", obs_day)]
    assert a.w7d_active_days == 2 and a.w30d_active_days == 3      # obs-7 and obs-1 in; obs-8 only in 30
    assert a.w7d_txn_count_sum == 2 and a.w7d_amount_sum == 20.0
    b = feats[("B", obs_day)]
    assert b.w7d_txn_count_sum == 0 and b.w30d_amount_std == 0.0
    assert feats[("A", None)].w7d_txn_count_sum is None
    assert len(feats) == 3
    audit = tx.cutoff_audit(daily, tx.observations(obs)).first()
    assert audit.pairs_checked == 5 * 2 and audit.pairs_after_cutoff == 2 and not audit.is_valid


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from riskloom.functions.stats import exact_quantiles
    from riskloom.sources.tables import read_table

    log = read_table(spark, sf001, "account_txns")
    a = tx.account_daily_features(tx.normalize_transactions(log, keep=()))
    b = tx.account_daily_features(tx.normalize_transactions(log.repartition(13), keep=()))
    cols = ["account_id", "transaction_date", "txn_count", "large_txn_count", "unique_channels"]
    assert sorted(tuple(r[c] for c in cols) for r in a.collect()) == sorted(tuple(r[c] for c in cols) for r in b.collect())
    q1 = exact_quantiles(log, "txn_amount", [0.1, 0.5, 0.9]).first()
    q2 = exact_quantiles(log.repartition(5), "txn_amount", [0.1, 0.5, 0.9]).first()
    assert tuple(q1) == tuple(q2)


def test_later_transactions_change_no_window_feature(spark):
    # Made-up log: history before the observations, then activity on and after them.
    obs = spark.createDataFrame([("A", "2024-03-01"), ("A", "2024-05-15"), ("B", "2024-04-10")],
                                "account_id string, apply_date string")
    before = [(acct, f"2024-{m:02d}-{d:02d} 1{h}:00:00", float(10 * m + d), "D" if d % 2 else "C", "POS")
              for acct in ("A", "B") for m in (1, 2) for d in (3, 9, 27) for h in (0, 5)]
    later = [("A", "2024-03-01 09:00:00", 999.0, "D", "ATM"), ("A", "2024-05-15 00:00:01", 5.0, "C", "POS"),
             ("B", "2024-04-10 23:59:59", 7.0, "D", "ONLINE"), ("B", "2024-06-01 12:00:00", 1.0, "D", "POS")]
    def feats(rows):
        daily = tx.account_daily_features(tx.normalize_transactions(_log(spark, rows), keep=()))
        out = tx.account_window_features(daily, tx.observations(obs))
        return {(r.account_id, r.observation_date): r for r in out.collect()}
    base, more = feats(before), feats(before + later)
    # every observation keeps its features, although later rows fall into other observations' windows
    assert base[("A", dt.date(2024, 3, 1))] == more[("A", dt.date(2024, 3, 1))]
    assert base[("B", dt.date(2024, 4, 10))] == more[("B", dt.date(2024, 4, 10))]
    assert base[("A", dt.date(2024, 5, 15))] != more[("A", dt.date(2024, 5, 15))]


def test_attached_features_match_sql(spark, sf001, oracle):
    from tests.conftest import assert_same_multiset

    got = tf.attach_features(spark, sf001)
    want = oracle(tf.ATTACH_FEATURES_SQL)
    assert got.count() == len(want) == spark.read.parquet(f"{sf001}/loan_applications.parquet").count()
    cols = ["application_id", "account_id", "apply_date", "w7d_txn_count_sum", "w30d_amount_sum", "w180d_amount_cv"]
    assert_same_multiset(got.select(*cols).collect(), [{c: r[c] for c in cols} for r in want], cols)


def test_transaction_feature_drift_covers_every_month(spark, sf001, oracle):
    rows = tf.transaction_feature_drift(spark, sf001).collect()
    feats = {r.feature for r in rows}
    assert feats == set(tx.DAILY_MEASURES)
    months = oracle("SELECT date_trunc('month', CAST(txn_ts AS DATE))::DATE AS m, count(*) AS n FROM ("
                    + tf.DAILY_FEATURES_SQL.replace("SELECT account_id, d AS transaction_date",
                                                    "SELECT account_id, d AS txn_ts", 1) + ") GROUP BY 1")
    per_month = {r["m"]: r["n"] for r in months}
    first = min(per_month)
    for r in rows:
        assert r.n == per_month[r.month]
        assert (r.csi == 0.0) if r.month == first else r.csi >= 0.0


def test_values_are_binned_without_a_sort(spark, capsys):
    rows = spark.createDataFrame([("a", None), ("a", 1.0), ("a", 1.5), ("b", 2.0), ("b", 9.0), ("b", float("nan"))], "month string, x double")
    edges = spark.createDataFrame([("x", [1.0, 2.0])], "feature string, _edges array<double>")
    counts = bin_counts(rows, ["x"], "month", edges, 9)
    assert {(r.month, r.bin): r.n for r in counts.collect()} == {("a", 0): 1, ("a", 1): 1, ("a", 2): 1, ("b", 2): 1, ("b", 3): 2}
    counts.explain()
    assert "Sort" not in capsys.readouterr().out


def test_drift_reads_the_log_once(spark, sf0001, monkeypatch):
    stored = []
    monkeypatch.setattr(tf, "materialize", lambda df, job: stored.append(job) or materialize(df, job))
    plan = tf.transaction_feature_drift(spark, sf0001)
    assert stored == ["dated_features"] and not any("account_txns" in f for f in plan.inputFiles())


def test_a_large_log_is_dealt_over_all_its_tasks(spark):
    setting, tasks = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 1
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "200")
    try:
        assert spread(spark.range(100, numPartitions=2), tasks, "id").rdd.getNumPartitions() == tasks
    finally:
        spark.conf.set(setting, usual)
