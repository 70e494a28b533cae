"""Evaluation and monitoring of the production default scores in ``score_log``
against the labels of ``loan_applications``, and WOE binning of key features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.parsing import parse_date_text
from riskloom.operators import binning as bn
from riskloom.operators import evaluation as ev
from riskloom.operators import monitoring as mon
from riskloom.session import materialize
from riskloom.sources.tables import APPLICATION_TABLE, SCORE_TABLE, read_table

PRODUCTION_MODEL = "app_risk_v3"
SEGMENT = "app_channel"
BINNED_FEATURES = ("credit_score", "income", "age", "monthly_debt", "loan_amount")


def production_scored_set(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """(application_id, score, label) of the production model's latest scores."""
    return ev.scored_set(read_table(spark, data_dir, SCORE_TABLE), read_table(spark, data_dir, APPLICATION_TABLE),
                         PRODUCTION_MODEL, extra)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the production score against the default label."""
    return ev.roc_auc(production_scored_set(spark, data_dir))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS separation of the production score and the score where it peaks."""
    return ev.ks_statistic(production_scored_set(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile table of the production score."""
    return ev.score_deciles(production_scored_set(spark, data_dir))


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and ratios of the production score at 0.5."""
    return ev.confusion_metrics(production_scored_set(spark, data_dir), 0.5)


def approval_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval strategy table at cut-offs 0.05 to 0.95."""
    return ev.approval_thresholds(production_scored_set(spark, data_dir))


def gini_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and Gini of the production score within each application channel."""
    return ev.gini_by_segment(production_scored_set(spark, data_dir, extra=(SEGMENT,)), SEGMENT)


def champion_challenger_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, KS and Gini of every production model on the applications all of them scored."""
    return ev.champion_challenger(read_table(spark, data_dir, SCORE_TABLE),
                                  read_table(spark, data_dir, APPLICATION_TABLE))


def score_psi_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly population stability of each model's scores against its first month."""
    return mon.score_psi(read_table(spark, data_dir, SCORE_TABLE))


def model_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly health report of every production model to the shared folder and return it."""
    return materialize(mon.model_health(read_table(spark, data_dir, SCORE_TABLE), read_table(spark, data_dir, APPLICATION_TABLE)),
                       "model_health")


def feature_psi_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly characteristic stability of key application features against the first month."""
    apps = read_table(spark, data_dir, APPLICATION_TABLE).dropDuplicates()
    dated = apps.withColumn("month", F.trunc(parse_date_text("apply_date"), "month")).where(
        F.col("month").isNotNull())
    return mon.feature_csi(dated, BINNED_FEATURES, "month")


def _labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = read_table(spark, data_dir, APPLICATION_TABLE).dropDuplicates()
    return apps.where(F.col("bad_flag").isNotNull()).withColumn("label", F.col("bad_flag"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated default probability of every production score, for pricing and provisioning."""
    return ev.score_calibration(production_scored_set(spark, data_dir))


def woe_iv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile-bin weight of evidence and information value of key features."""
    return bn.woe_iv_table(_labelled_rows(spark, data_dir), BINNED_FEATURES)


def monotone_woe_binning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decile bins merged until the bad rate is monotone, with WOE recomputed."""
    rows = _labelled_rows(spark, data_dir)
    bins = bn.bin_counts(rows, BINNED_FEATURES, bn.quantile_edges(rows, BINNED_FEATURES))
    return bn.monotone_bins(bins)


# Reference SQL (DuckDB) for the exact reports above.
SCORED_SET_SQL = f"""
SELECT s.application_id, s.score, l.label FROM (
  SELECT application_id, arg_max(score, scored_at) AS score FROM score_log
  WHERE score IS NOT NULL AND model_name = '{PRODUCTION_MODEL}' GROUP BY 1) s
JOIN (SELECT DISTINCT application_id, bad_flag AS label FROM loan_applications WHERE bad_flag IS NOT NULL) l
  USING (application_id)
"""

ROC_AUC_SQL = f"""
WITH s AS ({SCORED_SET_SQL}),
r AS (SELECT label, avg(rn) OVER (PARTITION BY score) AS mid FROM (
        SELECT *, row_number() OVER (ORDER BY score) AS rn FROM s))
SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
       (sum(mid) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2)
         / nullif(count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0), 0) AS auc
FROM r
"""

KS_STATISTIC_SQL = f"""
WITH s AS ({SCORED_SET_SQL}),
h AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY 1),
t AS (SELECT sum(pos) AS P, sum(neg) AS N FROM h),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS cp, sum(neg) OVER (ORDER BY score DESC) AS cn FROM h),
g AS (SELECT score, abs(cp * t.N - cn * t.P) AS gap, t.P, t.N FROM c, t)
SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN max(gap) / (max(P) * max(N)) ELSE 0 END AS ks,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN arg_max(score, (gap, score)) ELSE 0.5 END AS ks_score
FROM g
"""

SCORE_DECILES_SQL = f"""
WITH s AS (SELECT *, row_number() OVER (ORDER BY score DESC, application_id) AS rn, count(*) OVER () AS n,
                  count(*) FILTER (WHERE label = 1) OVER () AS P FROM ({SCORED_SET_SQL})),
b AS (SELECT *, least((rn - 1) // (n // least(10, n)), least(10, n) - 1) + 1 AS bin FROM s),
g AS (SELECT bin, count(*) AS count, count(*) FILTER (WHERE label = 1) AS positives, min(score) AS min_score,
             max(score) AS max_score, max(P) AS P, max(n) AS n FROM b GROUP BY bin)
SELECT bin, count, positives, positives / count AS positive_rate, min_score, max_score,
       sum(positives) OVER (ORDER BY bin) / P AS cum_pos_share,
       sum(count - positives) OVER (ORDER BY bin) / (n - P) AS cum_neg_share
FROM g WHERE P > 0 AND n - P > 0
"""

CONFUSION_METRICS_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn,
                  count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
                  count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
                  count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp FROM ({SCORED_SET_SQL})),
m AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT tn, fp, fn, tp, coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM m
"""

APPROVAL_THRESHOLDS_SQL = f"""
WITH s AS ({SCORED_SET_SQL}), t AS (SELECT i / 20 AS threshold FROM range(1, 20) r(i)),
c AS (SELECT threshold, count(*) FILTER (WHERE score < threshold) AS n_pass,
             count(*) FILTER (WHERE score >= threshold) AS n_reject, count(*) AS n,
             count(*) FILTER (WHERE score < threshold AND label = 1) AS bad_pass,
             count(*) FILTER (WHERE label = 1) AS bad FROM t, s GROUP BY threshold)
SELECT threshold, n_pass, n_reject, coalesce(n_pass / nullif(n, 0), 0) AS pass_rate,
       coalesce(n_reject / nullif(n, 0), 0) AS reject_rate, coalesce(bad_pass / nullif(n_pass, 0), 0) AS pass_bad_rate,
       coalesce((bad - bad_pass) / nullif(bad, 0), 0) AS capture_rate
FROM c
"""

GINI_BY_SEGMENT_SQL = f"""
WITH s AS (SELECT x.*, a.app_channel FROM ({SCORED_SET_SQL}) x
           JOIN (SELECT DISTINCT application_id, app_channel FROM loan_applications) a USING (application_id)),
r AS (SELECT app_channel, label, avg(rn) OVER (PARTITION BY app_channel, score) AS mid FROM (
        SELECT *, row_number() OVER (PARTITION BY app_channel ORDER BY score) AS rn FROM s)),
g AS (SELECT app_channel, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label = 0) AS negatives, sum(mid) FILTER (WHERE label = 1) AS rs FROM r GROUP BY 1)
SELECT app_channel, n, positives, (rs - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
       2 * (rs - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) - 1 AS gini
FROM g
"""

SCORE_PSI_SQL = """
WITH r AS (SELECT DISTINCT * FROM score_log WHERE score IS NOT NULL),
b AS (SELECT model_name, date_trunc('month', scored_at)::DATE AS month,
             (score >= 0.1)::INT + (score >= 0.2)::INT + (score >= 0.3)::INT + (score >= 0.4)::INT + (score >= 0.5)::INT
             + (score >= 0.6)::INT + (score >= 0.7)::INT + (score >= 0.8)::INT + (score >= 0.9)::INT AS bin FROM r),
m AS (SELECT model_name, month, count(*) AS n FROM b GROUP BY 1, 2),
base AS (SELECT model_name, min(month) AS bm FROM m GROUP BY 1),
grid AS (SELECT m.model_name, m.month, m.n, k.bin FROM m, range(0, 10) k(bin)),
sh AS (SELECT g.model_name, g.month, g.n, g.bin,
              (SELECT count(*) FROM b WHERE b.model_name = g.model_name AND b.month = g.month AND b.bin = g.bin) / g.n AS a
       FROM grid g),
j AS (SELECT sh.*, e.a AS e, base.bm FROM sh JOIN base USING (model_name)
      JOIN sh e ON e.model_name = sh.model_name AND e.month = base.bm AND e.bin = sh.bin)
SELECT model_name, month, n,
       CASE WHEN month = bm THEN 0 ELSE sum((greatest(a, 0.0001) - greatest(e, 0.0001)) * ln(greatest(a, 0.0001) / greatest(e, 0.0001))) END AS psi
FROM j GROUP BY model_name, month, n, bm
"""

MODEL_HEALTH_SQL = f"""
WITH x AS (SELECT s.model_name, CAST(date_trunc('month', s.scored_at) AS DATE) AS month, s.score, l.bad_flag
           FROM (SELECT DISTINCT * FROM score_log WHERE score IS NOT NULL) s
           JOIN (SELECT DISTINCT application_id, bad_flag FROM loan_applications WHERE bad_flag IS NOT NULL) l USING (application_id)),
h AS (SELECT model_name, month, score, count(*) FILTER (WHERE bad_flag = 1) AS p, count(*) FILTER (WHERE bad_flag = 0) AS q
      FROM x GROUP BY ALL),
c AS (SELECT *, sum(p) OVER w AS cp, sum(q) OVER w AS cq, sum(p) OVER g AS tp, sum(q) OVER g AS tq
      FROM h WINDOW w AS (PARTITION BY model_name, month ORDER BY score DESC), g AS (PARTITION BY model_name, month)),
m AS (SELECT model_name, month, CAST(sum(p + q) AS BIGINT) AS labelled, sum(score * (p + q)) / sum(p + q) AS expected_rate,
             sum(p) / sum(p + q) AS actual_rate, sum(p * (tq - cq + q / 2.0)) / nullif(max(tp) * max(tq), 0) AS auc,
             max(abs(cp / nullif(tp, 0) - cq / nullif(tq, 0))) AS ks FROM c GROUP BY ALL)
SELECT d.model_name, d.month, d.n, d.psi, coalesce(labelled, 0) AS labelled, expected_rate, actual_rate, auc, ks,
       list_filter([CASE WHEN round(psi, 6) > 0.25 THEN 'drift' END, CASE WHEN round(auc, 6) < 0.7 THEN 'weak_auc' END,
                    CASE WHEN round(auc, 6) > 0.95 THEN 'suspected_leak' END, CASE WHEN round(ks, 6) < 0.2 THEN 'weak_ks' END],
                   lambda a : a IS NOT NULL) AS alerts
FROM ({SCORE_PSI_SQL}) d LEFT JOIN m USING (model_name, month)
"""

CHAMPION_CHALLENGER_SQL = """
WITH s AS (SELECT application_id, model_name, arg_max(score, scored_at) AS score FROM score_log
           WHERE score IS NOT NULL GROUP BY 1, 2),
m AS (SELECT count(DISTINCT model_name) AS k FROM s),
c AS (SELECT application_id FROM s GROUP BY 1 HAVING count(*) = (SELECT k FROM m)),
l AS (SELECT DISTINCT application_id, bad_flag AS label FROM loan_applications WHERE bad_flag IS NOT NULL),
x AS (SELECT s.model_name, s.score, l.label FROM s JOIN c USING (application_id) JOIN l USING (application_id)),
r AS (SELECT model_name, label, score,
             avg(rn) OVER (PARTITION BY model_name, score) AS mid FROM (
               SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score) AS rn FROM x)),
a AS (SELECT model_name, count(*) AS rows_n, count(*) FILTER (WHERE label = 1) AS pos_n,
             count(*) FILTER (WHERE label = 0) AS neg_n, sum(mid) FILTER (WHERE label = 1) AS rank_sum
      FROM r GROUP BY 1),
h AS (SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM x GROUP BY 1, 2),
k AS (SELECT h.model_name, max(abs(h.cp * a.neg_n - h.cn * a.pos_n)) / (a.pos_n * a.neg_n) AS ks FROM (
        SELECT model_name, score, sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS cp,
               sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS cn FROM h) h
      JOIN a USING (model_name) GROUP BY h.model_name, a.pos_n, a.neg_n)
SELECT a.model_name, a.rows_n AS n, (a.rank_sum - a.pos_n * (a.pos_n + 1) / 2) / (a.pos_n * a.neg_n) AS auc, k.ks,
       2 * (a.rank_sum - a.pos_n * (a.pos_n + 1) / 2) / (a.pos_n * a.neg_n) - 1 AS gini
FROM a JOIN k USING (model_name)
"""


def _woe_sql() -> str:
    feats = BINNED_FEATURES
    long = " UNION ALL ".join(f"SELECT '{f}' AS feature, {f}::DOUBLE AS v, bad_flag AS y FROM d" for f in feats)
    q = ", ".join(f"quantile_cont(v, {i / 10})" for i in range(1, 10))
    return f"""
WITH d AS (SELECT DISTINCT * FROM loan_applications WHERE bad_flag IS NOT NULL),
l AS ({long}),
e AS (SELECT feature, list_sort(list_distinct([{q}])) AS edges FROM l WHERE v IS NOT NULL GROUP BY 1),
b AS (SELECT l.feature, l.y, e.edges,
             CASE WHEN l.v IS NULL THEN 0 ELSE len(list_filter(e.edges, lambda x: x < l.v)) + 1 END AS bin
      FROM l JOIN e USING (feature)),
c AS (SELECT feature, bin, any_value(edges) AS edges, count(*) AS n, count(*) FILTER (WHERE y = 1) AS bad,
             count(*) FILTER (WHERE y <> 1) AS good FROM b GROUP BY 1, 2),
t AS (SELECT feature, sum(good) AS G, sum(bad) AS B FROM c GROUP BY 1),
w AS (SELECT c.*, t.G, t.B,
             ln((CASE WHEN good = 0 THEN 0.5 ELSE good END / t.G) / (CASE WHEN bad = 0 THEN 0.5 ELSE bad END / t.B)) AS woe
      FROM c JOIN t USING (feature))
SELECT feature, bin, CASE WHEN bin >= 2 THEN edges[bin - 1] END AS lower,
       CASE WHEN bin >= 1 AND bin <= len(edges) THEN edges[bin] END AS upper, n, bad, good, woe,
       (good / G - bad / B) * woe AS iv_part, sum((good / G - bad / B) * woe) OVER (PARTITION BY feature) AS iv
FROM w
"""


WOE_IV_SQL = _woe_sql()
