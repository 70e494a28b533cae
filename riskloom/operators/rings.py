"""Rings: records that share a detail, such as a phone number, directly or through other records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize


def linked_groups(details: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id reachable, of every id in ``details`` (``id``, ``detail``).

    Each round every group joins the smallest one that it shares a detail with and stands for its
    members from then on; details left with one group link nothing more and drop out. So the table
    shrinks by half or more a round, however long the chains are, and a detail that very many records
    give costs one row for each of them, never a pair. Null details link nothing; null ids drop out.
    """
    details = details.where("id is not null").distinct()
    groups = materialize(details.select("id", F.col("id").alias("group")).distinct(), "rings")
    held = details.where("detail is not null").withColumnRenamed("id", "group")
    while True:
        shared = held.groupBy("detail").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        held = materialize(held.join(shared.select("detail", "low"), "detail"), "shared_details")
        if held.isEmpty():
            return groups
        joins = materialize(held.groupBy("group").agg(F.min("low").alias("to")), "ring_joins")
        # A group goes on to where its new group goes in the same round.
        onward = joins.select(F.col("group").alias("to"), F.col("to").alias("further"))
        joins = materialize(joins.join(onward, "to").select("group", F.col("further").alias("to")), "ring_joins")
        groups = materialize(groups.join(joins, "group", "left").select("id", F.coalesce("to", "group").alias("group")), "rings")
        held = held.join(joins, "group").select(F.col("to").alias("group"), "detail").distinct()


def ring_report(records: DataFrame, details: DataFrame, key: str, label: str) -> DataFrame:
    """Each record's ring: ``ring_id`` (smallest key), ``ring_size`` and ``ring_defaults`` (members with label 1).

    ``details`` has one row per record and detail: ``id``, ``detail``. Records without any are rings of one.
    """
    members = records.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.max(F.col(label) == 1).alias("_bad"))
    members = members.join(linked_groups(details), "id", "left").withColumn("ring_id", F.coalesce("group", "id"))
    sizes = members.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size"), F.count_if("_bad").alias("ring_defaults"))
    return members.join(sizes, "ring_id").select(F.col("id").alias(key), "ring_id", "ring_size", "ring_defaults")
