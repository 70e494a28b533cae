"""What changed between two full deliveries of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.exprs import col


def compare_deliveries(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per key that was added, removed, changed or delivered a different number of times.

    Both deliveries have the same columns, and rows of one key within a delivery are copies. Values compare
    exactly; null equals null only. Both sides go through a single grouping, which combines copies before
    the shuffle, so a key delivered very often does no harm.
    """
    values = [c for c in old.columns if c != key]
    packed = F.struct(*[col(c).alias(f"v{i}") for i, c in enumerate(values)])
    side = lambda df, is_new: df.select(col(key).alias("key"), packed.alias("row"), F.lit(is_new).alias("is_new"))
    is_new, row = F.col("is_new"), F.col("row")
    both = side(old, False).unionByName(side(new, True)).groupBy("key").agg(
        F.count_if(~is_new).alias("copies_old"), F.count_if(is_new).alias("copies_new"),
        F.first(F.when(~is_new, row), ignorenulls=True).alias("a"), F.first(F.when(is_new, row), ignorenulls=True).alias("b"))
    there = (F.col("copies_old") > 0) & (F.col("copies_new") > 0)
    differing = F.array_compact(F.array(*[F.when(~F.col(f"a.v{i}").eqNullSafe(F.col(f"b.v{i}")), F.lit(c))
                                          for i, c in enumerate(values)])).cast("array<string>")
    compared = both.withColumn("changed_columns", F.when(there, differing).otherwise(F.array().cast("array<string>")))
    change = (F.when(F.col("copies_old") == 0, "added").when(F.col("copies_new") == 0, "removed")
              .when(F.size("changed_columns") > 0, "changed").when(F.col("copies_old") != F.col("copies_new"), "recounted"))
    return compared.withColumn("change", change).where("change is not null").select(
        F.col("key").alias(key), "change", "copies_old", "copies_new", "changed_columns")
