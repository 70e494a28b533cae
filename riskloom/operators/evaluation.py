"""Evaluation of default scores: exact AUC and KS under ties, decile tables,
confusion metrics, approval thresholds and per-segment discrimination.

All ranking work runs on a score histogram (one row per distinct score and
group) with bucketed running sums, so ties are evaluated together, row order
never matters, and no step sorts the whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import count_where, ratio_or_null, ratio_or_zero, with_scalars
from riskloom.functions.ranking import global_row_number, running_totals
from riskloom.session import materialize

# Default approval cut-offs: i / 20 for i = 1 .. 19.
DEFAULT_THRESHOLDS = tuple(i / 20 for i in range(1, 20))


def latest_scores(score_log: DataFrame, model: str | None = None) -> DataFrame:
    """Each (application, model)'s score from its latest row with a non-null score.

    Rows tied on ``scored_at`` are copies, so ``max_by`` picks either. The
    aggregate combines map-side, so a busy application never lands whole
    in one task.
    """
    rows = score_log.where(F.col("score").isNotNull())
    if model is not None:
        rows = rows.where(F.col("model_name") == model)
    return rows.groupBy("application_id", "model_name").agg(
        F.max_by("score", "scored_at").alias("score"))


def application_labels(apps: DataFrame, label: str = "bad_flag") -> DataFrame:
    """One label per application (copies collapse); null labels dropped."""
    return (apps.where(F.col(label).isNotNull()).select("application_id", F.col(label).alias("label"))
            .dropDuplicates(["application_id"]))


def scored_set(score_log: DataFrame, apps: DataFrame, model: str = "app_risk_v3",
               extra: Sequence[str] = ()) -> DataFrame:
    """(application_id, score, label[, extra columns]) for one production model."""
    labels = application_labels(apps)
    if extra:
        info = apps.select("application_id", *extra).dropDuplicates(["application_id"])
        labels = labels.join(info, "application_id")
    return latest_scores(score_log, model).drop("model_name").join(labels, "application_id")


def score_histogram(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return scored.groupBy(*group_cols, "score").agg(
        count_where(F.col("label") == 1).alias("pos"), count_where(F.col("label") == 0).alias("neg"))


def auc_by(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC per group (ties count half): n, positives, negatives, auc (null for one class)."""
    groups = list(group_cols)
    hist = score_histogram(scored, groups)
    cum = running_totals(hist, "score", ["neg"], descending=False, group_cols=groups)
    part = cum.select(*groups, "pos", "neg", (F.col("pos") * (F.col("neg_cum") - F.col("neg") / 2.0)).alias("_w"))
    out = part.groupBy(*groups).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                    F.sum("_w").alias("_w"))
    return out.select(*groups, (F.col("positives") + F.col("negatives")).cast("bigint").alias("n"),
                      F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      ratio_or_null(F.col("_w"), F.col("positives") * F.col("negatives")).alias("auc"))


def roc_auc(scored: DataFrame) -> DataFrame:
    """One row: n, positives, negatives and the exact AUC (zeros and null on empty input)."""
    one = with_scalars(scored.sparkSession.range(1), auc_by(scored))
    return one.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n", "positives", "negatives")],
                      "auc")


def ks_by(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """KS separation per group at distinct scores (``>= s`` flagged) and the highest score reaching it.

    Gaps compare exactly as integers ``|cum_pos * N - cum_neg * P|`` before
    division. With one class, ks = 0 and ks_score = 0.5.
    """
    groups = list(group_cols)
    hist = score_histogram(scored, groups)
    totals = hist.groupBy(*groups).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    cum = running_totals(hist, "score", ["pos", "neg"], descending=True, group_cols=groups)
    cum = cum.join(F.broadcast(totals), groups) if groups else cum.join(F.broadcast(totals))
    dec = "decimal(38,0)"
    gap = F.abs(F.col("pos_cum").cast(dec) * F.col("_N").cast(dec) - F.col("neg_cum").cast(dec) * F.col("_P").cast(dec))
    best = cum.withColumn("_gap", gap).groupBy(*groups).agg(
        F.max("_gap").alias("_gap"), F.max_by("score", F.struct("_gap", "score")).alias("_s"),
        F.first("_P").alias("_P"), F.first("_N").alias("_N"))
    two = (F.col("_P") > 0) & (F.col("_N") > 0)
    return best.select(*groups,
                       F.when(two, F.col("_gap").cast("double") / (F.col("_P").cast("double") * F.col("_N")))
                       .otherwise(F.lit(0.0)).alias("ks"),
                       F.when(two, F.col("_s")).otherwise(F.lit(0.5)).alias("ks_score"))


def ks_statistic(scored: DataFrame) -> DataFrame:
    out = ks_by(scored)
    empty = scored.sparkSession.createDataFrame([(0.0, 0.5)], "ks double, ks_score double")
    return empty.join(out.withColumnRenamed("ks", "_ks").withColumnRenamed("ks_score", "_kss"), how="left").select(
        F.coalesce("_ks", "ks").alias("ks"), F.coalesce("_kss", "ks_score").alias("ks_score"))


def score_deciles(scored: DataFrame, bins: int = 10, key: str = "application_id") -> DataFrame:
    """Bins of equal size by score descending (ties by key), the remainder in the last bin.

    Empty when only one class is present. Not ``ntile``: with ``n`` rows and
    ``b = min(bins, n)`` each bin takes ``n div b`` rows and the last also the rest.
    """
    ranked = global_row_number(scored, [F.col("score").desc(), F.col(key).asc()], "_rn")
    totals = scored.agg(F.count(F.lit(1)).alias("_n"), count_where(F.col("label") == 1).alias("_P"))
    j = with_scalars(ranked, totals)
    b = F.least(F.lit(bins), F.col("_n"))
    size = F.floor(F.col("_n") / b)
    j = j.withColumn("bin", (F.least(F.floor((F.col("_rn") - 1) / size), b - 1) + 1).cast("bigint"))
    per = j.groupBy("bin").agg(
        F.count(F.lit(1)).alias("count"), count_where(F.col("label") == 1).alias("positives"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"),
        F.first("_n").alias("_n"), F.first("_P").alias("_P"))
    upto = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("_cp", F.sum("positives").over(upto)).withColumn(
        "_cn", F.sum(F.col("count") - F.col("positives")).over(upto))
    neg_total = F.col("_n") - F.col("_P")
    out = per.where((F.col("_P") > 0) & (neg_total > 0))
    return out.select("bin", "count", "positives", ratio_or_null(F.col("positives"), F.col("count"))
                      .alias("positive_rate"), "min_score", "max_score",
                      ratio_or_null(F.col("_cp"), F.col("_P")).alias("cum_pos_share"),
                      ratio_or_null(F.col("_cn"), neg_total).alias("cum_neg_share"))


def confusion_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Counts and ratios with ``score >= threshold`` predicted positive; 0 on a zero denominator."""
    pred = F.col("score") >= F.lit(threshold)
    pos = F.col("label") == 1
    c = scored.agg(count_where(~pred & ~pos).alias("tn"), count_where(pred & ~pos).alias("fp"),
                   count_where(~pred & pos).alias("fn"), count_where(pred & pos).alias("tp"))
    tp, tn, fp, fn = (F.col(x) for x in ("tp", "tn", "fp", "fn"))
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    return c.select("tn", "fp", "fn", "tp", ratio_or_zero(tp + tn, tp + tn + fp + fn).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    ratio_or_zero(2 * precision * recall, precision + recall).alias("f1"))


def approval_thresholds(scored: DataFrame, thresholds: Sequence[float] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per cut-off t (pass when score < t): volumes, rates, bad rate among passed and bad capture.

    One aggregation computes every threshold; the result is unpivoted.
    """
    bad = F.col("label") == 1
    aggs = [F.count(F.lit(1)).alias("_n"), count_where(bad).alias("_bad")]
    for i, t in enumerate(thresholds):
        passed = F.col("score") < F.lit(float(t))
        aggs += [count_where(passed).alias(f"_p{i}"), count_where(passed & bad).alias(f"_pb{i}")]
    one = scored.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_p{i}").alias("n_pass"),
                              F.col(f"_pb{i}").alias("bad_pass")) for i, t in enumerate(thresholds)])
    long = one.select("_n", "_bad", F.inline(rows))
    n_reject = F.col("_n") - F.col("n_pass")
    return long.select(
        "threshold", "n_pass", n_reject.alias("n_reject"), ratio_or_zero(F.col("n_pass"), F.col("_n")).alias("pass_rate"),
        ratio_or_zero(n_reject, F.col("_n")).alias("reject_rate"),
        ratio_or_zero(F.col("bad_pass"), F.col("n_pass")).alias("pass_bad_rate"),
        ratio_or_zero(F.col("_bad") - F.col("bad_pass"), F.col("_bad")).alias("capture_rate"))


def gini_by_segment(scored: DataFrame, segment: str) -> DataFrame:
    """AUC and Gini (2 AUC - 1) of the score within each segment; null for a one-class segment."""
    a = auc_by(scored, [segment])
    return a.select(segment, "n", "positives", "auc", (2 * F.col("auc") - 1).alias("gini"))


def champion_challenger(score_log: DataFrame, apps: DataFrame) -> DataFrame:
    """AUC, KS and Gini per model over the applications every model scored (with a label)."""
    scores = latest_scores(score_log)
    models = scores.select("model_name").distinct().agg(F.count(F.lit(1)).alias("_models"))
    per_app = scores.groupBy("application_id").agg(F.count(F.lit(1)).alias("_k"))
    common = with_scalars(per_app, models).where(F.col("_k") == F.col("_models")).select("application_id")
    scored = scores.join(common, "application_id").join(application_labels(apps), "application_id")
    auc = auc_by(scored, ["model_name"])
    ks = ks_by(scored, ["model_name"])
    out = auc.join(ks, "model_name")
    return out.select("model_name", "n", "auc", "ks", (2 * F.col("auc") - 1).alias("gini"))


def score_calibration(scored: DataFrame) -> DataFrame:
    """Default probability per distinct score that never falls as the score rises (isotonic least squares).

    The fit runs on the score histogram, weighted by the applications at each score.
    """
    hist = score_histogram(scored).select("score", (F.col("pos") + F.col("neg")).alias("n"),
                                          F.col("pos").alias("positives"))
    hist = materialize(hist.withColumn("_rate", F.col("positives") / F.col("n")), "score_histogram")
    if hist.isEmpty():
        return hist.withColumnRenamed("_rate", "calibrated_pd")
    fit = IsotonicRegression(featuresCol="score", labelCol="_rate", weightCol="n", predictionCol="calibrated_pd")
    return fit.fit(hist).transform(hist).select("score", "n", "positives", "calibrated_pd")
