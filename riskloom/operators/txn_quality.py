"""Quality checks of a transaction log: times, accounts, amounts, directions,
calendar coverage, arrival delays and the combined score.

Every check is one aggregation (two for per-account or per-day statistics);
order-dependent checks use range partitioning instead of a global window.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import col, count_where, ratio_or_null, ratio_or_zero, with_scalars
from riskloom.functions.parsing import CREDIT_CODES, DEBIT_CODES, micros_between, parse_time_text
from riskloom.functions.shipping import ship_module
from riskloom.functions.stats import exact_quantiles

ship_module(__name__)

HOUR_MICROS = 3.6e9
DAY_MICROS = 86_400_000_000


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _order_summary(batches):
    """Per sorted partition: time decreases between neighbours, and the first and last time.

    Runs once per range partition in arrival order; an empty partition emits
    nothing, so the edge check compares neighbouring non-empty partitions.
    """
    from pyspark import TaskContext

    drops, first, last = 0, None, None
    for pdf in batches:
        ts = pdf["_ts"].to_numpy()
        if len(ts) == 0:
            continue
        if first is None:
            first = ts[0]
        if last is not None and ts[0] < last:
            drops += 1
        drops += int((ts[1:] < ts[:-1]).sum())
        last = ts[-1]
    if first is not None:
        yield pd.DataFrame({"_pid": [TaskContext.get().partitionId()], "_drops": [drops],
                            "_first": [first], "_last": [last]})


def txn_time_counts(txns: DataFrame, time: str = "txn_time") -> DataFrame:
    """Unparseable and null counts, first and last time and span in whole days, in one aggregation."""
    raw = col(time)
    stats = txns.select(raw.alias("_raw"), parse_time_text(raw).alias("_ts")).agg(
        count_where(F.col("_raw").isNotNull() & F.col("_ts").isNull()).alias("unparseable_count"),
        count_where(F.col("_raw").isNull()).alias("null_count"),
        F.min("_ts").alias("min_time"),
        F.max("_ts").alias("max_time"),
    )
    return stats.withColumn(
        "span_days", F.floor(micros_between(F.col("min_time"), F.col("max_time")) / DAY_MICROS
                             ).cast("bigint"))


def txn_time_quality(txns: DataFrame, time: str = "txn_time", order: tuple[str, ...] = ("ingest_ts", "txn_id")
                     ) -> DataFrame:
    """Unparseable and null counts, first and last time, span in whole days, arrival-order check.

    ``in_order`` asks whether parsed times never decrease when rows are taken
    in ``order``. The log is range-partitioned on ``order`` and sorted within
    partitions; one pass per partition counts decreases and reports its first
    and last time, and the partition edges are checked on that small table.
    """
    ts, stats = parse_time_text(col(time)), txn_time_counts(txns, time)
    keys = [F.col(f"_o{i}") for i in range(len(order))]
    valid = txns.select(*[col(c).alias(f"_o{i}") for i, c in enumerate(order)], ts.alias("_ts"))
    valid = valid.where(F.col("_ts").isNotNull())
    ranged = valid.repartitionByRange(_partitions(txns), *keys).sortWithinPartitions(*keys).select("_ts")
    per_part = ranged.mapInPandas(_order_summary, "_pid int, _drops bigint, _first timestamp_ntz, _last timestamp_ntz")
    edge = Window.orderBy("_pid")
    per_part = per_part.withColumn("_prev_last", F.lag("_last").over(edge))
    order_ok = per_part.agg(
        (F.coalesce(F.sum("_drops"), F.lit(0)) + count_where(F.col("_first") < F.col("_prev_last")) == 0
         ).alias("in_order"))
    out = with_scalars(stats, order_ok)
    return out.select("unparseable_count", "null_count", "min_time", "max_time", "span_days",
                      F.coalesce(F.col("in_order"), F.lit(True)).alias("in_order"))


def txn_account_activity(txns: DataFrame, account: str = "account_id") -> DataFrame:
    """Accounts, rows per account (mean, median, extremes) and single-transaction accounts."""
    per = (txns.where(col(account).isNotNull()).groupBy(col(account).alias("_acct"))
           .agg(F.count(F.lit(1)).alias("_rows")))
    stats = per.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg("_rows").alias("mean_per_account"),
        F.min("_rows").alias("min_per_account"),
        F.max("_rows").alias("max_per_account"),
        count_where(F.col("_rows") == 1).alias("single_txn_accounts"),
    )
    median = exact_quantiles(per, "_rows", [0.5], names=["median_per_account"]).select("median_per_account")
    out = with_scalars(stats, median)
    return out.select(
        "accounts", "mean_per_account", "median_per_account",
        F.col("min_per_account").cast("bigint"), F.col("max_per_account").cast("bigint"),
        "single_txn_accounts",
        ratio_or_null(F.col("single_txn_accounts"), F.col("accounts")).alias("single_txn_rate"))


def txn_amount_stats(txns: DataFrame, amount: str = "txn_amount") -> DataFrame:
    """Signed amounts: count, mean, median, sample std, extremes, zero and negative counts."""
    a = col(amount).cast("double")
    vals = txns.select(a.alias("_a")).where(F.col("_a").isNotNull())
    stats = vals.agg(
        F.count(F.lit(1)).alias("n_values"),
        F.avg("_a").alias("mean"),
        F.stddev_samp("_a").alias("std"),
        F.min("_a").alias("min"),
        F.max("_a").alias("max"),
        count_where(F.col("_a") == 0).alias("zero_count"),
        count_where(F.col("_a") < 0).alias("negative_count"),
    )
    median = exact_quantiles(vals, "_a", [0.5], names=["median"]).select("median")
    out = with_scalars(stats, median)
    return out.select("n_values", "mean", "median", "std", "min", "max", "zero_count", "negative_count",
                      ratio_or_null(F.col("zero_count"), F.col("n_values")).alias("zero_rate"))


def txn_direction_stats(txns: DataFrame, direction: str = "dc_flag", top: int = 10) -> DataFrame:
    """Most frequent raw direction values, the number of distinct values and whether it is binary."""
    counts = (txns.where(col(direction).isNotNull()).groupBy(col(direction).alias("value"))
              .agg(F.count(F.lit(1)).alias("count")))
    distinct = counts.agg(F.count(F.lit(1)).alias("distinct_count"))
    head = counts.orderBy(F.col("count").desc(), F.col("value").asc()).limit(top)
    ranked = head.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("count").desc(), F.col("value").asc())).cast("bigint"))
    out = with_scalars(ranked, distinct)
    return out.select("rank", "value", "count", "distinct_count",
                      (F.col("distinct_count") == 2).alias("is_binary"))


def txn_calendar_gaps(txns: DataFrame, time: str = "txn_time") -> DataFrame:
    """Active days, rows per active day and empty days between the first and last day."""
    day = F.to_date(parse_time_text(col(time)))
    per_day = txns.select(day.alias("_d")).where(F.col("_d").isNotNull()).groupBy("_d").agg(
        F.count(F.lit(1)).alias("_rows"))
    s = per_day.agg(
        F.count(F.lit(1)).alias("_days"), F.sum("_rows").alias("_total"), F.avg("_rows").alias("_mean"),
        F.min("_rows").alias("_min"), F.max("_rows").alias("_max"), F.min("_d").alias("_first"),
        F.max("_d").alias("_last"))
    enough = F.coalesce(F.col("_total"), F.lit(0)) >= 2
    span = F.datediff(F.col("_last"), F.col("_first")) + 1
    empty = (span - F.col("_days")).cast("bigint")
    return s.select(
        F.when(enough, F.col("_days")).cast("bigint").alias("active_days"),
        F.when(enough, F.col("_mean")).alias("mean_per_day"),
        F.when(enough, F.col("_min")).cast("bigint").alias("min_per_day"),
        F.when(enough, F.col("_max")).cast("bigint").alias("max_per_day"),
        F.when(enough, empty).alias("empty_days"),
        F.when(enough, ratio_or_zero(empty, span)).alias("empty_rate"),
    )


def txn_quality_score(time_quality: DataFrame, activity: DataFrame, amounts: DataFrame,
                      has_direction: bool = True) -> DataFrame:
    """Combine the time, account and amount checks into a 0-100 score, review flag and issue codes."""
    j = with_scalars(with_scalars(time_quality, activity), amounts)
    bad = F.coalesce(F.col("unparseable_count"), F.lit(0))
    nulls = F.coalesce(F.col("null_count"), F.lit(0))
    single = F.coalesce(F.col("single_txn_rate"), F.lit(0.0))
    zero = F.coalesce(F.col("zero_rate"), F.lit(0.0))
    deduction = (
        F.least(F.floor(bad / 10), F.lit(20)) + F.when(bad > 0, 5).otherwise(0)
        + F.least(F.floor(nulls / 100), F.lit(10))
        + F.when(single > 0.5, 15).when(single > 0.3, 10).otherwise(0)
        + F.when(zero > 0.1, 10).otherwise(0)
    )
    score = F.greatest(F.lit(100) - deduction, F.lit(0)).cast("bigint")
    issues = F.filter(F.array(
        F.when(bad > 0, F.lit("unparseable_times")),
        F.when(nulls > 0, F.lit("null_times")),
        F.when(single > 0.3, F.lit("many_single_txn_accounts")),
        F.when(zero > 0.1, F.lit("many_zero_amounts")),
    ), lambda x: x.isNotNull())
    out = j.select(score.alias("score"), issues.alias("issues"), bad.alias("_bad"))
    return out.select("score", ((F.col("score") < 80) | (F.col("_bad") > 0)).alias("needs_review"), "issues")


def late_arrival_audit(txns: DataFrame, time: str = "txn_time", arrival: str = "ingest_ts",
                       grace_hours: float = 24.0) -> DataFrame:
    """Per transaction day: rows, rows landing after the day closed (end of day + grace), longest delay."""
    ts = parse_time_text(col(time))
    rows = txns.select(ts.alias("_ts"), col(arrival).cast("timestamp_ntz").alias("_in")).where(
        F.col("_ts").isNotNull())
    rows = rows.withColumn("txn_date", F.to_date("_ts"))
    close = F.date_add("txn_date", 1).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(float(grace_hours) * 3600))
    out = rows.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("_in") > close).alias("late_rows"),
        (F.max(micros_between(F.col("_ts"), F.col("_in"))) / HOUR_MICROS).alias("max_lag_hours"),
    )
    return out.select("txn_date", "rows", "late_rows", ratio_or_null(F.col("late_rows"), F.col("rows"))
                      .alias("late_share"), "max_lag_hours")


def daily_active_accounts_approx(txns: DataFrame, time: str = "txn_time", account: str = "account_id",
                                 lg_config_k: int = 14) -> DataFrame:
    """Rows and an HLL estimate of distinct accounts per transaction day.

    Each day keeps a mergeable HLL sketch, so weekly or monthly figures come
    from unioning sketches instead of re-reading the log.
    """
    return (daily_account_sketches(txns, time, account, lg_config_k)
            .select("txn_date", "rows", F.hll_sketch_estimate("sketch").cast("double").alias("active_accounts")))


def daily_account_sketches(txns: DataFrame, time: str = "txn_time", account: str = "account_id",
                           lg_config_k: int = 14) -> DataFrame:
    """Per transaction day: rows and an HLL sketch of the account ids."""
    ts = parse_time_text(col(time))
    rows = txns.select(F.to_date(ts).alias("txn_date"), col(account).alias("_acct")).where(
        F.col("txn_date").isNotNull() & F.col("_acct").isNotNull())
    return rows.groupBy("txn_date").agg(F.count(F.lit(1)).alias("rows"),
                                        F.hll_sketch_agg("_acct", lg_config_k).alias("sketch"))


def approx_amount_quantiles(txns: DataFrame, amount: str = "txn_amount", group: str = "channel",
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and IQR bounds of absolute amounts per group (nulls form a group).

    ``percentile_approx`` keeps a bounded summary per group, so the rank
    error is at most ``n / accuracy`` whatever the data size.
    """
    a = F.abs(col(amount).cast("double"))
    rows = txns.select(col(group).alias(group), a.alias("_a")).where(F.col("_a").isNotNull())
    out = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("_a", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    return out.select(group, "n_values", q1.alias("q1"), med.alias("median"), q3.alias("q3"),
                      (q1 - F.lit(1.5) * (q3 - q1)).alias("lower"), (q3 + F.lit(1.5) * (q3 - q1)).alias("upper"))


def txn_log_coverage(apps: DataFrame, txns: DataFrame, account: str = "account_id", txn_id: str = "txn_id",
                     amount: str = "txn_amount", direction: str = "dc_flag") -> DataFrame:
    """How many applicant accounts the log covers, and duplicate, missing, negative and direction rates."""
    applicant = apps.where(col(account).isNotNull()).select(col(account).alias("_acct")).distinct()
    log_accounts = txns.where(col(account).isNotNull()).select(col(account).alias("_acct")).distinct()
    covered = applicant.join(log_accounts, "_acct", "left_semi")
    cover = with_scalars(applicant.agg(F.count(F.lit(1)).alias("applicant_accounts")),
                         covered.agg(F.count(F.lit(1)).alias("covered_accounts")))
    known = F.upper(col(direction)).isin(*DEBIT_CODES, *CREDIT_CODES)
    log_stats = txns.agg(
        F.count(F.lit(1)).alias("_rows"),
        count_where(col(account).isNull()).alias("_no_acct"),
        count_where(col(amount) < 0).alias("_neg"),
        count_where(known).alias("_known"),
    )
    distinct_ids = txns.select(col(txn_id).alias("_id")).distinct().agg(F.count(F.lit(1)).alias("_ids"))
    j = with_scalars(with_scalars(cover, log_stats), distinct_ids)
    rows = F.col("_rows")
    return j.select(
        "applicant_accounts", "covered_accounts",
        ratio_or_null(F.col("covered_accounts"), F.col("applicant_accounts")).alias("coverage_rate"),
        ratio_or_null(rows - F.col("_ids"), rows).alias("duplicate_txn_id_rate"),
        ratio_or_null(F.col("_no_acct"), rows).alias("missing_account_rate"),
        ratio_or_null(F.col("_neg"), rows).alias("negative_amount_rate"),
        ratio_or_null(F.col("_known"), rows).alias("known_direction_rate"),
    )
