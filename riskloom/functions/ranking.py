"""Exact global ranks and running sums that never funnel data into one task.

An unpartitioned window (``Window.orderBy``) moves every row to a single
task. These helpers keep the work spread out:

* ``global_row_number`` range-partitions on the full sort key (ties split by
  a unique key, so no value can pin a third of the rows to one task), sorts
  within partitions, numbers rows locally with ``monotonically_increasing_id``
  and adds per-partition offsets. The offset table has one row per
  partition, so broadcasting it is bounded by the partition count.
* ``running_totals`` works on a table with one row per distinct sort value
  (already aggregated, so no hot value exists): approximate quantiles cut it
  into buckets, bucket totals give offsets, and a window per bucket finishes
  the prefix sums exactly whatever the cut points are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import join_groups
from riskloom.functions.stats import with_rank_in
from riskloom.session import materialize


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number following ``order``, which must be a total order.

    The ranked table is written to the shared folder so that the numbering
    is computed once and stays fixed if executors are lost.
    """
    n = partitions or _partitions(df)
    ranked = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("_pid", F.shiftright("_mid", 33))
    ranked = ranked.withColumn("_loc", F.col("_mid") - F.shiftleft(F.col("_pid"), 33))
    ranked = materialize(ranked, "ranked")
    counts = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = ranked.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(name, F.col("_off") + F.col("_loc") + F.lit(1))
    return out.drop("_mid", "_pid", "_loc", "_off")


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str], descending: bool = True,
                   group_cols: Sequence[str] = (), buckets: int = 64, suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``value_cols`` along ``order_col`` within each group.

    ``df`` must hold one row per (group, distinct non-null ``order_col``)
    value, e.g. a score histogram, so that no sort key can hold a large share
    of the rows. Adds ``<value>_cum``: the sum over rows at or before this one
    in the given direction. Everything stays lazy: the cut points come from
    ``percentile_approx`` per group and are joined back, not collected.
    """
    groups = list(group_cols)
    df = materialize(df, "running_totals")      # read by three consumers below; computed once
    cut = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*groups).agg(F.percentile_approx(order_col, cut, 10 * buckets).alias("_edges"))
    hb = join_groups(df, edges, groups)
    hb = with_rank_in(hb, "_edges", order_col, "_b", len(cut))
    if descending:
        hb = hb.withColumn("_b", -F.col("_b"))
    totals = hb.groupBy(*groups, "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_b", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                             for c in value_cols])
    ordering = F.col(order_col).desc() if descending else F.col(order_col).asc()
    within = Window.partitionBy(*groups, "_b").orderBy(ordering).rowsBetween(Window.unboundedPreceding, 0)
    out = join_groups(hb, offsets, [*groups, "_b"])
    return out.select(*df.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(within)).alias(f"{c}{suffix}")
                                     for c in value_cols])
