"""Score evaluation, drift monitors and WOE binning against SQL and hand-computed cases."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from riskloom.operators import binning as bn
from riskloom.operators import evaluation as ev
from riskloom.operators.monitoring import model_health
from riskloom.plans import model_evaluation as me
from tests.conftest import assert_same_rows

CASES = [
    ("roc_auc", me.ROC_AUC_SQL, ["n"]),
    ("ks_statistic", me.KS_STATISTIC_SQL, ["ks_score"]),
    ("score_deciles", me.SCORE_DECILES_SQL, ["bin"]),
    ("confusion_metrics", me.CONFUSION_METRICS_SQL, ["tn"]),
    ("approval_thresholds", me.APPROVAL_THRESHOLDS_SQL, ["threshold"]),
    ("gini_by_segment", me.GINI_BY_SEGMENT_SQL, ["app_channel"]),
    ("score_psi_monitor", me.SCORE_PSI_SQL, ["model_name", "month"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_reports_match_sql(spark, sf001, oracle, name, sql, key):
    got = getattr(me, name)(spark, sf001).collect()
    want = oracle(sql)
    assert len(got) == len(want) > 0
    if name == "approval_thresholds":
        got = [dict(r.asDict(), threshold=round(r.threshold, 10)) for r in got]
        want = [dict(r, threshold=round(float(r["threshold"]), 10)) for r in want]
    assert_same_rows(got, want, key)


def _scored(spark, labels, scores):
    rows = [(i, float(s), int(y)) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "application_id bigint, score double, label bigint")


def test_auc_and_ks_with_ties(spark):
    df = _scored(spark, [1, 0, 1, 0, 1, 0], [.9, .8, .8, .4, .3, .1])
    assert ev.roc_auc(df).first().auc == pytest.approx(0.7222222, abs=1e-6)
    ks = ev.ks_statistic(df).first()
    assert ks.ks == pytest.approx(1 / 3) and ks.ks_score == pytest.approx(0.9)   # reached at .9, .8 and .3
    perfect = _scored(spark, [1, 1, 1, 0, 0, 0], [.9, .8, .7, .3, .2, .1])
    assert ev.ks_statistic(perfect).first().ks == pytest.approx(1.0)
    one_class = _scored(spark, [0, 0, 0], [.1, .2, .3])
    assert tuple(ev.ks_statistic(one_class).first()) == (0.0, 0.5)
    assert ev.roc_auc(one_class).first().auc is None
    assert ev.score_deciles(one_class).count() == 0


def test_auc_is_rank_invariant(spark):
    labels = [i % 3 == 0 for i in range(200)]
    scores = [((i * 37) % 101) / 100 for i in range(200)]
    a = ev.roc_auc(_scored(spark, labels, scores)).first().auc
    b = ev.roc_auc(_scored(spark, labels, [math.exp(5 * s) for s in scores])).first().auc
    assert a == pytest.approx(b)


def test_deciles_put_the_remainder_last(spark):
    df = _scored(spark, [i % 2 for i in range(25)], [i / 25 for i in range(25)])
    bins = ev.score_deciles(df).orderBy("bin").collect()
    assert [b["count"] for b in bins] == [2] * 9 + [7]
    assert bins[-1].cum_pos_share == pytest.approx(1.0) and bins[-1].cum_neg_share == pytest.approx(1.0)


def test_thresholds_reject_scores_equal_to_the_cut(spark):
    df = _scored(spark, [1, 0, 0], [0.15, 0.05, 0.5])
    rows = {round(r.threshold, 2): r for r in ev.approval_thresholds(df).collect()}
    assert rows[0.15].n_pass == 1 and rows[0.15].n_reject == 2        # 0.15 itself is rejected
    passes = [r.pass_rate for _, r in sorted(rows.items())]
    assert passes == sorted(passes)


def test_woe_matches_a_pandas_computation(spark):
    # Made-up data: one feature with nulls and a label that rises with the value.
    vals = [None if i % 17 == 0 else float(i % 50) for i in range(400)]
    labels = [1 if (v or 0) > 35 or i % 11 == 0 else 0 for i, v in enumerate(vals)]
    df = spark.createDataFrame(list(zip(vals, labels)), "x double, label bigint")
    got = {r.bin: r for r in bn.woe_iv_table(df, ["x"]).collect()}
    pdf = pd.DataFrame({"x": vals, "y": labels})
    edges = sorted(set(pdf["x"].dropna().quantile([i / 10 for i in range(1, 10)]).tolist()))
    def bin_of(v):
        return 0 if pd.isna(v) else 1 + sum(e < v for e in edges)
    pdf["bin"] = pdf["x"].map(bin_of)
    g = pdf.groupby("bin").agg(n=("y", "size"), bad=("y", "sum"))
    G, B = (pdf["y"] == 0).sum(), pdf["y"].sum()
    for b, row in g.iterrows():
        good = row.n - row.bad
        woe = math.log((max(good, 0.5) if good else 0.5) / G / ((row.bad if row.bad else 0.5) / B))
        assert got[b].n == row.n and got[b].bad == row.bad
        assert got[b].woe == pytest.approx(woe)
    merged = bn.monotone_bins(bn.bin_counts(df, ["x"], bn.quantile_edges(df, ["x"]))).where("bin > 0")
    rates = [r.bad / r.n for r in merged.orderBy("bin").collect()]
    assert rates == sorted(rates)
    assert sum(r.n for r in merged.collect()) == sum(1 for v in vals if v is not None)


def test_champion_challenger_and_woe_match_sql(spark, sf001, oracle):
    got = me.champion_challenger_eval(spark, sf001).collect()
    assert_same_rows(got, oracle(me.CHAMPION_CHALLENGER_SQL), ["model_name"])
    got = me.woe_iv_table(spark, sf001).collect()
    assert_same_rows(got, oracle(me.WOE_IV_SQL), ["feature", "bin"])


def test_calibration_is_the_monotone_least_squares_fit(spark):
    labels = {0.1: [0, 0, 1], 0.2: [0], 0.35: [1, 1], 0.4: [0, 1], 0.7: [0], 0.9: [1, 1]}
    scored = spark.createDataFrame([(s, y) for s, ys in labels.items() for y in ys], "score double, label int")
    got = {r.score: r for r in ev.score_calibration(scored).collect()}
    groups = list(labels.values())

    def mean(a, b):
        joined = sum(groups[a:b + 1], [])
        return sum(joined) / len(joined)

    for i, score in enumerate(labels):
        best = max(min(mean(a, b) for b in range(i, len(groups))) for a in range(i + 1))
        assert abs(got[score].calibrated_pd - best) < 1e-12
        assert (got[score].n, got[score].positives) == (len(groups[i]), sum(groups[i]))
    assert ev.score_calibration(scored.limit(0)).count() == 0


def test_model_health_matches_sql(spark, sf001, oracle):
    got = me.model_monitoring_job(spark, sf001).collect()
    assert_same_rows(got, oracle(me.MODEL_HEALTH_SQL), ["model_name", "month"])
    assert {x for r in got for x in r.alerts} <= {"drift", "weak_auc", "suspected_leak", "weak_ks"}


def test_model_health_alerts_and_months_without_labels(spark):
    # Made-up scores: January separates perfectly, February drifts and has no labels.
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    scores = spark.createDataFrame([(1, 1, "m", jan, 0.1), (2, 2, "m", jan, 0.9), (3, 3, "m", feb, 0.9)],
                                   "score_id long, application_id long, model_name string, scored_at timestamp_ntz, score double")
    apps = spark.createDataFrame([(1, 0), (2, 1), (3, None)], "application_id long, bad_flag long")
    first, second = model_health(scores, apps).orderBy("month").collect()
    assert (first.labelled, first.expected_rate, first.actual_rate, first.auc, first.ks) == (2, 0.5, 0.5, 1.0, 1.0)
    assert first.alerts == ["suspected_leak"] and second.alerts == ["drift"]
    assert (second.labelled, second.expected_rate, second.auc, second.ks) == (0, None, None, None)
