"""Stability monitoring: population stability of scores and characteristic
stability of features, month by month against a baseline month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.exprs import col, count_where
from riskloom.functions.stats import exact_quantiles, with_rank_in
from riskloom.operators.evaluation import application_labels, auc_by, ks_by
from riskloom.operators.profiling import long_values
from riskloom.session import materialize

FLOOR_SHARE = 0.0001


def _psi_term(a: Column, e: Column) -> Column:
    a = F.greatest(a, F.lit(FLOOR_SHARE))
    e = F.greatest(e, F.lit(FLOOR_SHARE))
    return (a - e) * F.log(a / e)


def stability_index(counts: DataFrame, group_cols: Sequence[str], period: str, n_bins_col: str) -> DataFrame:
    """Stability of each period against the group's earliest period.

    ``counts`` has (group..., period, bin, n) for non-empty bins and a
    column ``n_bins_col`` listing every bin id of the group. Every bin is
    scored, empty ones at the floor share.
    """
    groups = list(group_cols)
    periods = counts.groupBy(*groups, period).agg(F.sum("n").alias("_rows"), F.first(n_bins_col).alias("_bins"))
    base = periods.groupBy(*groups).agg(F.min(period).alias("_base"))
    grid = periods.select(*groups, period, "_rows", F.explode("_bins").alias("bin"))
    shares = grid.join(counts.select(*groups, period, "bin", "n"), [*groups, period, "bin"], "left")
    shares = shares.withColumn("_share", F.coalesce(F.col("n"), F.lit(0)) / F.col("_rows"))
    shares = shares.join(F.broadcast(base), groups) if groups else shares.join(F.broadcast(base))
    baseline = shares.where(F.col(period) == F.col("_base")).select(*groups, "bin", F.col("_share").alias("_e"))
    j = shares.join(baseline, [*groups, "bin"], "left")
    out = j.groupBy(*groups, period).agg(F.first("_rows").alias("n"),
                                         F.sum(_psi_term(F.col("_share"), F.coalesce("_e", F.lit(0.0)))).alias("idx"),
                                         F.first("_base").alias("_base"))
    return out.select(*groups, period, F.col("n").cast("bigint"),
                      F.when(F.col(period) == F.col("_base"), F.lit(0.0)).otherwise(F.col("idx")).alias("idx"))


def score_psi(score_log: DataFrame, bins: int = 10) -> DataFrame:
    """Monthly PSI per model on fixed score bins [0, 0.1), ..., [0.9, 1.0] against the first month."""
    rows = score_log.where(F.col("score").isNotNull()).dropDuplicates()
    edges = [i / bins for i in range(1, bins)]
    bin_id = sum((F.col("score") >= F.lit(e)).cast("int") for e in edges)
    binned = rows.select("model_name", F.trunc("scored_at", "month").alias("month"), bin_id.alias("bin"))
    counts = binned.groupBy("model_name", "month", "bin").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("_all_bins", F.sequence(F.lit(0), F.lit(bins - 1)))
    out = stability_index(counts, ["model_name"], "month", "_all_bins")
    return out.select("model_name", "month", "n", F.col("idx").alias("psi"))


def model_health(score_log: DataFrame, apps: DataFrame, label: str = "bad_flag", drift: float = 0.25, least_auc: float = 0.7,
                 most_auc: float = 0.95, least_ks: float = 0.2) -> DataFrame:
    """Monthly report per model: drift, expected and actual default rate, AUC, KS and the alerts they raise.

    Rates are null in months without labels, AUC and KS where a class is missing; nulls raise no alert.
    """
    month = ["model_name", "month"]
    rows = score_log.where(F.col("score").isNotNull()).dropDuplicates().withColumn("month", F.trunc("scored_at", "month"))
    known = rows.select("application_id", *month, "score").join(application_labels(apps, label), "application_id")
    rates = known.groupBy(*month).agg(F.count(F.lit(1)).alias("labelled"), F.avg("score").alias("expected_rate"),
                                      (count_where(F.col("label") == 1) / F.count(F.lit(1))).alias("actual_rate"))
    report = score_psi(score_log).join(rates, month, "left").join(auc_by(known, month).select(*month, "auc"), month, "left")
    report = report.join(ks_by(known, month).select(*month, "ks"), month, "left")
    raised = {"drift": F.round("psi", 6) > drift, "weak_auc": F.round("auc", 6) < least_auc,
              "suspected_leak": F.round("auc", 6) > most_auc, "weak_ks": F.round("ks", 6) < least_ks}
    return report.select(*month, "n", "psi", F.coalesce("labelled", F.lit(0)).alias("labelled"), "expected_rate", "actual_rate",
                         "auc", F.when(F.col("auc").isNotNull(), F.col("ks")).alias("ks")).withColumn(
        "alerts", F.array_compact(F.array(*[F.when(found, name) for name, found in raised.items()])))


def bin_counts(df: DataFrame, features: Sequence[str], month_col: str, edges: DataFrame, most_edges: int) -> DataFrame:
    """Rows per (feature, month, bin): bin 0 holds nulls, any other value's bin is one more than the edges below it.

    ``edges`` has the ascending ``_edges`` of each feature, at most ``most_edges`` of them.
    """
    long = long_values("t", df, features, as_type="double", ids=[month_col]).withColumnRenamed("column_name", "feature")
    placed = with_rank_in(long.join(F.broadcast(edges), "feature", "left"), "_edges", "value", "_below", most_edges)
    bin_id = F.when(F.col("value").isNull(), F.lit(0)).otherwise(F.col("_below") + 1)
    # The edges stay out of the aggregation: Spark sorts all rows to aggregate an array.
    return placed.groupBy("feature", month_col, bin_id.alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def feature_csi(df: DataFrame, features: Sequence[str], month_col: str = "month",
                quantiles: Sequence[float] = tuple(i / 10 for i in range(1, 10))) -> DataFrame:
    """Monthly CSI per feature on the baseline month's quantile bins (nulls their own bin 0).

    ``df`` is read several times; pass a stored table.
    """
    feats = list(features)
    base_month = df.agg(F.min(month_col).alias("_bm"))
    first = df.join(F.broadcast(base_month), F.col(month_col) == F.col("_bm"))
    base = long_values("t", first, feats, as_type="double").withColumnRenamed("column_name", "feature")
    edges = exact_quantiles(base.select("feature", "value"), "value", list(quantiles), ["feature"],
                            names=[f"q{i}" for i in range(len(quantiles))])
    edges = edges.select("feature", F.array_distinct(F.array(*[F.col(f"q{i}") for i in range(len(quantiles))]))
                         .alias("_edges"))
    # Both tables are small and read several times.
    edges = materialize(edges, "bin_edges")
    counts = materialize(bin_counts(df, feats, month_col, edges, len(quantiles)), "bin_counts")
    counts = counts.join(F.broadcast(edges), "feature", "left")
    counts = counts.withColumn("_all_bins", F.sequence(F.lit(0), F.size(F.coalesce(
        "_edges", F.array().cast("array<double>"))) + 1))
    out = stability_index(counts, ["feature"], month_col, "_all_bins")
    return out.select("feature", F.col(month_col).alias("month"), "n", F.col("idx").alias("csi"))
