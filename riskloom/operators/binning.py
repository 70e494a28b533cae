"""Weight-of-evidence binning: quantile bins, WOE and information value, and
monotone merging of adjacent bins for scorecards.

Bin edges come from exact quantiles computed on the cluster; the per-bin
counts are one aggregation. Merging adjacent bins is an iterative search
over at most a dozen rows per feature, so it runs per feature in
``applyInPandas`` on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.shipping import ship_module
from riskloom.functions.stats import exact_quantiles
from riskloom.operators.profiling import long_values

ship_module(__name__)

DECILES = tuple(i / 10 for i in range(1, 10))
ZERO_COUNT = 0.5

BIN_SCHEMA = ("feature string, bin bigint, lower double, upper double, n bigint, bad bigint, good bigint, "
              "woe double, iv_part double")


def quantile_edges(df: DataFrame, features: Sequence[str], probs: Sequence[float] = DECILES) -> DataFrame:
    """(feature, edges): distinct quantile edges of each feature's non-null values, ascending."""
    long = long_values("t", df, list(features), as_type="double").withColumnRenamed("column_name", "feature")
    q = exact_quantiles(long, "value", list(probs), ["feature"], names=[f"q{i}" for i in range(len(probs))])
    return q.select("feature", F.array_distinct(F.array(*[F.col(f"q{i}") for i in range(len(probs))])).alias("edges"))


def bin_index(value: Column, edges: Column) -> Column:
    """0 for null; else 1 + number of edges below the value (bin k holds (edge k-1, edge k])."""
    return F.when(value.isNull(), F.lit(0)).otherwise(F.size(F.filter(edges, lambda e: e < value)) + 1)


def bin_counts(df: DataFrame, features: Sequence[str], edges: DataFrame, label: str = "label") -> DataFrame:
    """Per (feature, bin): bounds, rows, bads and goods; only non-empty bins."""
    long = long_values("t", df, list(features), as_type="double", ids=[label]).withColumnRenamed(
        "column_name", "feature")
    j = long.join(F.broadcast(edges), "feature", "left").withColumn(
        "_edges", F.coalesce("edges", F.array().cast("array<double>")))
    j = j.withColumn("bin", bin_index(F.col("value"), F.col("_edges")).cast("bigint"))
    counts = j.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("bad"),
        F.first("_edges").alias("_edges"))
    k = F.col("bin")
    lower = F.when(k >= 2, F.try_element_at("_edges", (k - 1).cast("int")))
    upper = F.when((k >= 1) & (k <= F.size("_edges")), F.try_element_at("_edges", k.cast("int")))
    return counts.select("feature", "bin", lower.alias("lower"), upper.alias("upper"), "n", "bad",
                         (F.col("n") - F.col("bad")).alias("good"))


def with_woe(bins: DataFrame) -> DataFrame:
    """Add woe = ln((good/G)/(bad/B)) (0.5 replacing a zero count) and iv_part per bin, and iv per feature."""
    totals = bins.groupBy("feature").agg(F.sum("good").alias("_G"), F.sum("bad").alias("_B"))
    j = bins.join(F.broadcast(totals), "feature")
    good = F.when(F.col("good") == 0, F.lit(ZERO_COUNT)).otherwise(F.col("good"))
    bad = F.when(F.col("bad") == 0, F.lit(ZERO_COUNT)).otherwise(F.col("bad"))
    # With one class only there is nothing to compare: woe and iv are null.
    woe = F.log(F.try_divide(F.try_divide(good, F.col("_G")), F.try_divide(bad, F.col("_B"))))
    j = j.withColumn("woe", woe).withColumn(
        "iv_part", (F.try_divide("good", "_G") - F.try_divide("bad", "_B")) * F.col("woe"))
    iv = j.groupBy("feature").agg(F.sum("iv_part").alias("iv"))
    out = j.join(iv, "feature")
    return out.select("feature", "bin", "lower", "upper", F.col("n").cast("bigint"), F.col("bad").cast("bigint"),
                      F.col("good").cast("bigint"), "woe", "iv_part", "iv")


def woe_iv_table(df: DataFrame, features: Sequence[str], label: str = "label",
                 edges: DataFrame | None = None) -> DataFrame:
    """Decile-bin WOE and IV of each feature against a 0/1 label (bin 0 holds nulls)."""
    edges = edges if edges is not None else quantile_edges(df, features)
    return with_woe(bin_counts(df, features, edges, label))


def _merge_monotone(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent non-null bins of one feature until bad rates are monotone."""
    null_bin = pdf[pdf["bin"] == 0]
    bins = pdf[pdf["bin"] != 0].sort_values("bin")
    rows = [dict(lower=r.lower, upper=r.upper, n=int(r.n), bad=int(r.bad)) for r in bins.itertuples()]
    if len(rows) > 1:
        rising = rows[-1]["bad"] / rows[-1]["n"] > rows[0]["bad"] / rows[0]["n"]
        while True:
            rates = [r["bad"] / r["n"] for r in rows]
            breaks = [i for i in range(len(rows) - 1)
                      if (rates[i] > rates[i + 1] if rising else rates[i] < rates[i + 1])]
            if not breaks:
                break
            i = min(breaks, key=lambda j: (abs(rates[j] - rates[j + 1]), j))
            a, b = rows[i], rows[i + 1]
            rows[i: i + 2] = [dict(lower=a["lower"], upper=b["upper"], n=a["n"] + b["n"], bad=a["bad"] + b["bad"])]
    out = pd.DataFrame(rows, columns=["lower", "upper", "n", "bad"])
    out.insert(0, "bin", np.arange(1, len(out) + 1, dtype="int64"))
    if len(null_bin):
        out = pd.concat([null_bin[["bin", "lower", "upper", "n", "bad"]], out], ignore_index=True)
    out.insert(0, "feature", pdf["feature"].iloc[0])
    out["good"] = out["n"] - out["bad"]
    return out[["feature", "bin", "lower", "upper", "n", "bad", "good"]]


def monotone_bins(bins: DataFrame) -> DataFrame:
    """Merge adjacent bins per feature until the bad rate is monotone; recompute WOE and IV parts."""
    base = bins.select("feature", "bin", "lower", "upper", "n", "bad")
    merged = base.groupBy("feature").applyInPandas(
        _merge_monotone, "feature string, bin bigint, lower double, upper double, n bigint, bad bigint, good bigint")
    return with_woe(merged).drop("iv")
