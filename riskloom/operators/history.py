"""The latest earlier value of an account, and approximate retention from stored monthly summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(observations: DataFrame, values: DataFrame, time: str, ties: Sequence[str], take: dict[str, Column],
                  key: str = "account_id", date: str = "observation_date") -> DataFrame:
    """Each distinct (key, date) of ``observations`` with what ``take`` names of the key's latest row before that date.

    ``time`` orders the rows of ``values``, ``ties`` those of one time; there is no limit on a value's age. The
    values are first cut down to the last one of each day, which combines before the shuffle; then one sorted
    pass per key carries the last value forward. So however busy a key is, a task holds at most two rows
    per calendar day of it.
    """
    order = F.struct(time, *ties)
    days = values.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, F.to_date(time).alias(date)).agg(
        F.max_by(F.struct(*[c.alias(n) for n, c in take.items()]), order).alias("_value"))
    asked = observations.where(F.col(key).isNotNull() & F.col(date).isNotNull()).select(key, date).distinct()
    stacked = days.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    # A day's question comes before its value: only earlier days count.
    so_far = Window.partitionBy(key).orderBy(date, F.desc("_asked")).rowsBetween(Window.unboundedPreceding, 0)
    carried = stacked.withColumn("_value", F.last("_value", ignorenulls=True).over(so_far)).where("_asked")
    return carried.select(key, date, *[F.col("_value")[n].alias(n) for n in take])


def monthly_summaries(rows: DataFrame, member: str, time: str, lg_entries: int = 14) -> DataFrame:
    """One set summary of the members active in each calendar month, of at most some 130 KB whatever their number.

    Summaries of up to ``2 ** lg_entries`` members are exact; beyond, estimates are off by under 1 % in two of three cases.
    """
    used = rows.where(F.col(member).isNotNull() & F.col(time).isNotNull())
    return used.groupBy(F.trunc(time, "month").alias("month")).agg(F.theta_sketch_agg(member, lg_entries).alias("members"))


def retention(summaries: DataFrame) -> DataFrame:
    """Members active, kept, gained and lost per month against the calendar month before, from stored summaries alone."""
    before = summaries.select(F.add_months("month", 1).alias("month"), F.col("members").alias("earlier"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    both = summaries.join(before, "month", "left")
    zero = F.lit(0.0)
    return both.select(
        "month", size("members").alias("active"),
        F.coalesce(size(F.theta_intersection("members", "earlier")), zero).alias("kept"),
        F.coalesce(size(F.theta_difference("members", "earlier")), size("members")).alias("gained"),
        F.coalesce(size(F.theta_difference("earlier", "members")), zero).alias("lost"))
