"""Every version of the daily features, by the month from which it was known."""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.transactions import account_daily_features
from riskloom.session import spread, tasks_for


def feature_versions(norm: DataFrame, after: datetime.date | None = None, tasks: int = 0) -> DataFrame:
    """Daily features of each account-day once per month in which rows of it landed, with ``known_from``.

    ``known_from`` is the first day of the month after the landing. A version covers all rows of its
    account-day that landed before it. ``norm`` must carry ``ingest_ts``; rows without one never landed.
    Only versions known after the day ``after`` are built, from the account-days that have one.
    A large log needs ``tasks`` (see :func:`riskloom.session.tasks_for`).
    """
    landed = norm.withColumn("_landed", F.add_months(F.trunc("ingest_ts", "month"), 1)).where(
        "_landed is not null and account_id is not null and txn_ts is not null")
    landed = spread(landed, tasks, "account_id", "txn_date")
    versions = landed.select("account_id", "txn_date", F.col("_landed").alias("known_from")).distinct()
    if after is not None:
        versions = versions.where(F.col("known_from") > F.lit(after))
    seen = landed.join(versions, ["account_id", "txn_date"]).where("_landed <= known_from").drop("_landed", "ingest_ts")
    return account_daily_features(seen, by=("known_from",), tasks=tasks)


def take_in(norm: DataFrame, folder: str) -> DataFrame:
    """Add the months that ``folder`` does not hold yet; returns the history as stored.

    Run it once a month is over: months that are held already are not taken in again, so a repeated
    run adds nothing.
    """
    spark, schema = norm.sparkSession, feature_versions(norm).schema
    try:
        last = spark.read.schema(schema).parquet(folder).agg(F.max("known_from")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    feature_versions(norm, last, tasks_for(norm)).write.mode("append").partitionBy("known_from").parquet(folder)
    return with_ends(spark.read.schema(schema).parquet(folder))


def with_ends(versions: DataFrame) -> DataFrame:
    """Add ``known_until``: when the account-day's next version replaced this one, null for the current one."""
    order = Window.partitionBy("account_id", "transaction_date").orderBy("known_from")
    measures = [c for c in versions.columns if c not in ("account_id", "transaction_date", "known_from")]
    versions = spread(versions, tasks_for(versions), "account_id", "transaction_date")
    return versions.withColumn("known_until", F.lead("known_from").over(order)).select(
        "account_id", "transaction_date", "known_from", "known_until", *measures)


def known_at(history: DataFrame, day: datetime.date) -> DataFrame:
    """The daily features as they were known on a past day."""
    day = F.lit(day)
    return history.where((F.col("known_from") <= day) & (F.col("known_until").isNull() | (F.col("known_until") > day))).drop(
        "known_from", "known_until")
