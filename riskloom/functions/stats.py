"""Exact quantiles computed without gathering a column into one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, which does not scale to a log of billions of amounts. Here the
values are first counted per distinct value (map-side combined), the
distinct values are cut into buckets by approximate quantiles, bucket totals
give offsets, and a window per bucket yields the exact cumulative count of
every distinct value. The p-quantile is then read off with linear
interpolation at 0-based position ``p * (n - 1)`` of the sorted values (the
pandas / DuckDB ``quantile_cont`` definition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import col as qcol
from riskloom.functions.exprs import join_groups
from riskloom.session import materialize as materialize_table


def with_rank_in(df: DataFrame, edges: str, value: str, out: str, n_edges: int) -> DataFrame:
    """Add ``out`` = number of elements of the ascending array ``edges`` strictly below ``value``.

    A binary search of ``ceil(log2(n_edges + 1))`` comparisons, one
    projection per step, so it stays inside whole-stage code generation (a
    lambda over the array would be interpreted for every element).
    """
    step = 1
    while step * 2 <= n_edges:
        step *= 2
    df = df.withColumn(out, F.lit(0))
    while step >= 1:
        probe = F.try_element_at(F.col(edges), (F.col(out) + step).cast("int"))
        df = df.withColumn(out, F.when(F.coalesce(probe < F.col(value), F.lit(False)), F.col(out) + step)
                           .otherwise(F.col(out)))
        step //= 2
    return df


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = (),
                    names: Sequence[str] | None = None, buckets: int = 128,
                    weight_col: str | None = None, materialize: bool = True) -> DataFrame:
    """One row per group with ``n`` (non-null values) and one column per probability.

    Groups with no non-null value are absent. ``names`` default to ``q_<i>``.
    With ``weight_col``, ``df`` is already a histogram: each row stands for
    that many copies of its value. The histogram feeds three consumers (cut
    points, bucket totals, running counts), so it is written to the
    shared folder once instead of being recomputed from the input by each;
    pass ``materialize=False`` when ``df`` is an already materialized
    histogram with one row per (group, value).
    """
    names = list(names or [f"q_{i}" for i in range(len(probs))])
    groups = list(group_cols)
    weight = qcol(weight_col) if weight_col else F.lit(1)
    vals = df.select(*[qcol(g).alias(g) for g in groups], qcol(value_col).cast("double").alias("_v"),
                     weight.cast("long").alias("_w"))
    vals = vals.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    if weight_col and not materialize:
        # Already a histogram with one row per (group, value), materialized by the caller.
        hist = vals.withColumnRenamed("_w", "_c")
    else:
        hist = vals.groupBy(*groups, "_v").agg(F.sum("_w").alias("_c"))
    if materialize:
        hist = materialize_table(hist, "quantile_histogram")
    cut = [i / buckets for i in range(1, buckets)]
    edges = hist.groupBy(*groups).agg(F.percentile_approx("_v", cut, 10 * buckets).alias("_edges"),
                                      F.sum("_c").alias("_n"))
    hb = join_groups(hist, edges, groups)
    hb = with_rank_in(hb, "_edges", "_v", "_b", len(cut))
    totals = hb.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bt"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_b", F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"))
    hb = join_groups(hb, offsets, [*groups, "_b"])
    upto = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    hb = hb.withColumn("_cum", F.col("_off") + F.sum("_c").over(upto))
    aggs = [F.first("_n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        aggs.append(F.min(F.when(F.col("_cum") > F.floor(pos), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when(F.col("_cum") > F.ceil(pos), F.col("_v"))).alias(f"_hi{i}"))
    res = hb.groupBy(*groups).agg(*aggs)
    out = [F.col(g) for g in groups] + [F.col("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(F.when(lo == hi, lo).otherwise(lo + (hi - lo) * frac).alias(names[i]))
    return res.select(*out)
