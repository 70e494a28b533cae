"""Transaction features: normalised rows, daily account measures and
point-in-time look-back windows.

Daily measures group the log by (account, calendar day): one shuffle, with
partial aggregation on the map side, and the per-day mean needed for the
large-transaction count computed by a window on the same keys, so both share
that shuffle. A busy account is split across its days.

Window measures never pair every observation with every day of its account:
day rows are cut into fixed day buckets and each observation joins only the
buckets its widest look-back covers, so it meets at most ``widest + 32`` day
rows, and all windows are computed in one aggregation over those pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.exprs import col, count_where, ratio_or_zero
from riskloom.functions.parsing import credit_flag, debit_flag, micros_between, parse_date_text, parse_time_text
from riskloom.session import spread

DEFAULT_WINDOWS = (7, 14, 30, 60, 90, 180)

DAILY_MEASURES = (
    "txn_count", "txn_amount_sum", "txn_amount_mean", "txn_amount_max", "txn_amount_min", "txn_amount_std",
    "debit_count", "credit_count", "debit_amount_sum", "credit_amount_sum", "net_amount", "large_txn_count",
    "unique_channels", "max_single_ratio", "txn_time_span_hours",
)

WINDOW_SUFFIXES = (
    "txn_count_sum", "active_days", "amount_sum", "amount_max", "amount_mean", "credit_sum", "debit_sum",
    "net_sum", "amount_std", "amount_cv", "large_txn_count_sum", "large_txn_ratio", "max_single_ratio_mean",
    "unique_channels_mean",
)

EXTENDED_SUFFIXES = ("amount_median", "active_day_ratio", "night_share", "weekend_share", "online_share")

# Channels counted as remote (online) activity, compared upper-cased.
ONLINE_CHANNELS = ("ONLINE", "MOBILE")


@dataclass(frozen=True)
class TxnColumns:
    """Which columns of a log hold the account, time, amount, direction and channel."""

    account: str = "account_id"
    time: str = "txn_time"
    amount: str = "txn_amount"
    direction: str | None = "dc_flag"
    channel: str | None = "channel"


def _as_timestamp(df: DataFrame, name: str, parser) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parser(col(name))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return col(name).cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


def _direction_text(df: DataFrame, name: str) -> Column:
    """Direction as text; whole numbers render without a fraction (1.0 -> '1')."""
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(c == F.floor(c), F.floor(c).cast("bigint").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def normalize_transactions(txns: DataFrame, cols: TxnColumns = TxnColumns(),
                           keep: Sequence[str] = ("txn_id", "ingest_ts")) -> DataFrame:
    """One row per log row: parsed time and date, absolute amount, direction flags.

    Output: ``account_id, txn_ts, txn_date, amount_abs, is_debit, is_credit,
    channel`` plus any ``keep`` columns present in the input. A null amount
    counts as 0. Without a direction column, negative amounts are debits.
    """
    ts = _as_timestamp(txns, cols.time, parse_time_text)
    amount = col(cols.amount).cast("double")
    if cols.direction and cols.direction in txns.columns:
        text = _direction_text(txns, cols.direction)
        is_debit, is_credit = debit_flag(text), credit_flag(text)
    else:
        signed = F.coalesce(amount, F.lit(0.0))
        is_debit, is_credit = signed < 0, signed >= 0
    has_channel = bool(cols.channel) and cols.channel in txns.columns
    passthrough = [col(k).alias(k) for k in keep if k in txns.columns and k not in ("account_id", "channel")]
    out = txns.select(
        *passthrough,
        col(cols.account).cast("string").alias("account_id"),
        ts.alias("txn_ts"),
        F.to_date(ts).alias("txn_date"),
        F.coalesce(F.abs(amount), F.lit(0.0)).alias("amount_abs"),
        is_debit.alias("is_debit"),
        is_credit.alias("is_credit"),
        (col(cols.channel).cast("string") if has_channel else F.lit(None).cast("string")).alias("channel"),
    )
    return out if has_channel else out.withColumn("_no_channel", F.lit(True))


def _day_rows(norm: DataFrame) -> DataFrame:
    return (norm.where(F.col("account_id").isNotNull() & F.col("txn_ts").isNotNull())
            .withColumnRenamed("txn_date", "transaction_date"))


def account_daily_features(norm: DataFrame, large_factor: float = 2.0, by: Sequence[str] = (),
                           tasks: int = 0) -> DataFrame:
    """Fifteen measures per (account_id, transaction_date) from normalised rows.

    Rows without an account or a parseable time drop out. ``large_txn_count``
    counts rows whose absolute amount exceeds ``large_factor`` times the
    day's mean. Columns named in ``by`` split an account's day further. A large
    log needs ``tasks`` (see :func:`riskloom.session.tasks_for`).
    """
    keys = ["account_id", "transaction_date", *by]
    a, n, day = F.col("amount_abs"), F.col("_n"), Window.partitionBy(*keys)
    # Equal amounts are counted first, so that a very busy account-day is spread over many tasks.
    amounts = spread(_day_rows(norm), tasks, *keys, "amount_abs", "channel").groupBy(*keys, "amount_abs", "channel").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("is_debit").alias("_debits"),
        F.count_if("is_credit").alias("_credits"),
        F.min("txn_ts").alias("_first"),
        F.max("txn_ts").alias("_last"),
    )
    amounts = spread(amounts, tasks, *keys).withColumn("_day_mean", F.sum(a * n).over(day) / F.sum(n).over(day))
    channels = F.lit(1).cast("bigint") if "_no_channel" in norm.columns else F.count_distinct("channel")
    apart = a - F.col("_day_mean")
    total_of = lambda count: F.coalesce(F.sum(F.when(F.col(count) > 0, a * F.col(count))), F.lit(0.0))
    daily = amounts.groupBy(*keys).agg(
        F.sum(n).alias("txn_count"),
        F.sum(a * n).alias("txn_amount_sum"),
        F.max("_day_mean").alias("txn_amount_mean"),
        F.max(a).alias("txn_amount_max"),
        F.min(a).alias("txn_amount_min"),
        F.when(F.sum(n) > 1, F.sqrt(F.sum(n * apart * apart) / (F.sum(n) - 1))).otherwise(0.0).alias("txn_amount_std"),
        F.sum("_debits").alias("debit_count"),
        F.sum("_credits").alias("credit_count"),
        total_of("_debits").alias("debit_amount_sum"),
        total_of("_credits").alias("credit_amount_sum"),
        F.sum(F.when(a > F.lit(large_factor) * F.col("_day_mean"), n).otherwise(0)).alias("large_txn_count"),
        channels.alias("unique_channels"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    )
    return daily.select(
        *keys, "txn_count", "txn_amount_sum", "txn_amount_mean", "txn_amount_max",
        "txn_amount_min", "txn_amount_std", "debit_count", "credit_count", "debit_amount_sum",
        "credit_amount_sum",
        (F.col("credit_amount_sum") - F.col("debit_amount_sum")).alias("net_amount"),
        "large_txn_count", "unique_channels",
        ratio_or_zero(F.col("txn_amount_max"), F.col("txn_amount_sum")).alias("max_single_ratio"),
        (micros_between(F.col("_first"), F.col("_last")) / F.lit(3.6e9)).alias(
            "txn_time_span_hours"),
    )


def _is_night(ts: Column) -> Column:
    hour = F.hour(ts)
    return (hour >= 22) | (hour < 6)


def _is_weekend(day: Column) -> Column:
    return F.dayofweek(day).isin(1, 7)


def night_weekend_daily_features(norm: DataFrame) -> DataFrame:
    """Extra daily measures: night count, weekend flag, income/expense ratio, merchant categories.

    ``norm`` must carry ``merchant_category`` (pass it in ``keep``).
    """
    rows = _day_rows(norm)
    a = F.col("amount_abs")
    daily = rows.groupBy("account_id", "transaction_date").agg(
        count_where(_is_night(F.col("txn_ts"))).alias("night_count"),
        F.coalesce(F.sum(F.when(F.col("is_credit"), a)), F.lit(0.0)).alias("_credit"),
        F.coalesce(F.sum(F.when(F.col("is_debit"), a)), F.lit(0.0)).alias("_debit"),
        F.count_distinct("merchant_category").alias("merchant_categories"),
    )
    return daily.select(
        "account_id", "transaction_date", "night_count",
        _is_weekend(F.col("transaction_date")).alias("is_weekend"),
        ratio_or_zero(F.col("_credit"), F.col("_debit")).alias("income_expense_ratio"),
        "merchant_categories",
    )


def daily_mix(norm: DataFrame) -> DataFrame:
    """Per account-day row counts, amount sum and night/online counts for the extended windows."""
    rows = _day_rows(norm)
    return rows.groupBy("account_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount_abs").alias("txn_amount_sum"),
        count_where(_is_night(F.col("txn_ts"))).alias("night_count"),
        count_where(F.upper(F.col("channel")).isin(*ONLINE_CHANNELS)).alias("online_count"),
    )


def observations(main: DataFrame, account: str = "account_id", time: str = "apply_date") -> DataFrame:
    """Distinct (account_id, observation_date) of a main table.

    The observation is truncated to its calendar date, so a window never
    reaches into the observation day itself.
    """
    ts = _as_timestamp(main, time, parse_date_text)
    return main.select(col(account).cast("string").alias("account_id"),
                       F.to_date(ts).alias("observation_date")).distinct()


# Width of the day buckets used to pair observations with the day rows of their look-back span.
BUCKET_DAYS = 32


def _window_pairs(daily: DataFrame, obs: DataFrame, widest: int, tasks: int = 0) -> DataFrame:
    """(observation, day row) pairs with ``obs - widest <= day < obs`` and the day's age in days.

    Each observation is exploded into the few day buckets its look-back
    covers and joined on (account, bucket), so an observation meets at most
    ``widest + BUCKET_DAYS`` day rows of its own account; the join never
    pairs every observation with every day of an account. A busy account is
    split across its buckets, and AQE can split a hot (account, bucket) key.
    """
    days = daily.withColumn("_dn", F.unix_date("transaction_date")).withColumn(
        "_bk", F.floor(F.col("_dn") / BUCKET_DAYS))
    on = F.unix_date("observation_date")
    dated = obs.where(F.col("account_id").isNotNull() & F.col("observation_date").isNotNull())
    dated = dated.withColumn("_on", on).withColumn(
        "_bk", F.explode(F.sequence(F.floor((F.col("_on") - widest) / BUCKET_DAYS),
                                    F.floor((F.col("_on") - 1) / BUCKET_DAYS))))
    pairs = spread(dated, tasks, "account_id", "_bk").join(spread(days, tasks, "account_id", "_bk"), ["account_id", "_bk"])
    pairs = pairs.where((F.col("_dn") >= F.col("_on") - widest) & (F.col("_dn") < F.col("_on")))
    return pairs.withColumn("_age", F.col("_on") - F.col("_dn"))


def _finish(obs: DataFrame, features: DataFrame, names: list[str]) -> DataFrame:
    """Every observation with its features: zeros for empty windows, nulls for undated observations."""
    out = obs.join(features, ["account_id", "observation_date"], "left")
    dated = F.col("observation_date").isNotNull()
    types = {f.name: f.dataType for f in features.schema.fields}
    return out.select("account_id", "observation_date",
                      *[F.when(dated, F.coalesce(F.col(n), F.lit(0).cast(types[n]))).alias(n) for n in names])


def account_window_features(daily: DataFrame, obs: DataFrame,
                            windows: Sequence[int] = DEFAULT_WINDOWS, tasks: int = 0) -> DataFrame:
    """Fourteen measures per look-back window, strictly before each observation date.

    Window ``w`` covers daily rows with ``obs - w <= day < obs``. Columns are
    named ``w{w}d_<measure>``. An empty window gives zeros; an observation
    without a date gives nulls. All windows come from one aggregation over
    the pairs of the widest window. ``tasks`` is that of the daily features.
    """
    pairs = _window_pairs(daily, obs, max(windows), tasks)
    aggs, names = [], []
    for w in windows:
        inside = F.col("_age") <= w

        def v(c: str):
            return F.when(inside, F.col(c))

        p = f"w{w}d_"
        n_tx = F.sum(v("txn_count"))
        mean_sum = F.avg(v("txn_amount_sum"))
        std_sum = F.coalesce(F.stddev_samp(v("txn_amount_sum")), F.lit(0.0))
        large = F.sum(v("large_txn_count"))
        exprs = {
            "txn_count_sum": n_tx,
            "active_days": F.count(v("txn_count")),
            "amount_sum": F.sum(v("txn_amount_sum")),
            "amount_max": F.max(v("txn_amount_max")),
            "amount_mean": F.avg(v("txn_amount_mean")),
            "credit_sum": F.sum(v("credit_amount_sum")),
            "debit_sum": F.sum(v("debit_amount_sum")),
            "net_sum": F.sum(v("net_amount")),
            "amount_std": std_sum,
            "amount_cv": ratio_or_zero(std_sum, mean_sum),
            "large_txn_count_sum": large,
            "large_txn_ratio": ratio_or_zero(large, n_tx),
            "max_single_ratio_mean": F.avg(v("max_single_ratio")),
            "unique_channels_mean": F.avg(v("unique_channels").cast("double")),
        }
        for suffix in WINDOW_SUFFIXES:
            aggs.append(exprs[suffix].alias(p + suffix))
            names.append(p + suffix)
    features = pairs.groupBy("account_id", "observation_date").agg(*aggs)
    return _finish(obs, features, names)


def extended_window_features(mix: DataFrame, obs: DataFrame,
                             windows: Sequence[int] = DEFAULT_WINDOWS) -> DataFrame:
    """Median daily amount, active-day ratio and night, weekend and online shares per window.

    ``mix`` comes from :func:`daily_mix`. Shares are of transaction rows in
    the window; an empty window gives zeros. The median holds at most ``w``
    daily sums per observation.
    """
    mix = mix.withColumn("weekend_count", F.when(_is_weekend(F.col("transaction_date")), F.col("txn_count"))
                         .otherwise(F.lit(0).cast("bigint")))
    pairs = _window_pairs(mix, obs, max(windows))
    aggs, names = [], []
    for w in windows:
        inside = F.col("_age") <= w

        def v(c: str):
            return F.when(inside, F.col(c))

        p = f"w{w}d_"
        n_tx = F.sum(v("txn_count"))
        exprs = {
            "amount_median": F.percentile(v("txn_amount_sum"), 0.5),
            "active_day_ratio": F.count(v("txn_count")) / F.lit(float(w)),
            "night_share": ratio_or_zero(F.sum(v("night_count")), n_tx),
            "weekend_share": ratio_or_zero(F.sum(v("weekend_count")), n_tx),
            "online_share": ratio_or_zero(F.sum(v("online_count")), n_tx),
        }
        for suffix in EXTENDED_SUFFIXES:
            aggs.append(exprs[suffix].cast("double").alias(p + suffix))
            names.append(p + suffix)
    features = pairs.groupBy("account_id", "observation_date").agg(*aggs)
    return _finish(obs, features, names)


def cutoff_audit(daily: DataFrame, obs: DataFrame) -> DataFrame:
    """Pairs of (daily row, observation) of one account, and those on or after the observation date.

    Counted without building the pairs: per account, day rows and
    observations are stacked in descending day order and a running count of
    day rows gives, at each observation, the day rows on or after it.
    """
    day_rows = daily.select("account_id", F.col("transaction_date").alias("_day"), F.lit(1).alias("_is_day"))
    obs_rows = obs.where(F.col("account_id").isNotNull()).select(
        "account_id", F.col("observation_date").alias("_day"), F.lit(0).alias("_is_day"))
    stacked = day_rows.unionByName(obs_rows)
    later_first = (Window.partitionBy("account_id")
                   .orderBy(F.col("_day").desc_nulls_last(), F.col("_is_day").desc())
                   .rowsBetween(Window.unboundedPreceding, 0))
    stacked = stacked.withColumn("_days_on_or_after", F.sum("_is_day").over(later_first))
    per_account = stacked.groupBy("account_id").agg(
        F.sum("_is_day").alias("_days"),
        F.count_if(F.col("_is_day") == 0).alias("_obs"),
        F.sum(F.when((F.col("_is_day") == 0) & F.col("_day").isNotNull(), F.col("_days_on_or_after"))
              ).alias("_after"),
    )
    total = per_account.agg(
        F.coalesce(F.sum(F.col("_days") * F.col("_obs")), F.lit(0)).cast("bigint").alias("pairs_checked"),
        F.coalesce(F.sum("_after"), F.lit(0)).cast("bigint").alias("pairs_after_cutoff"),
    )
    return total.withColumn("is_valid", F.col("pairs_after_cutoff") == 0)


def cutoff_violations(daily: DataFrame, obs: DataFrame) -> DataFrame:
    """Every (account-day, observation) pair of one account with the day on or after the observation date."""
    later = F.col("transaction_date") >= F.col("observation_date")
    return (daily.select("account_id", "transaction_date").join(obs, "account_id").where(later)
            .select("account_id", "transaction_date", "observation_date"))


def late_data_leak_audit(norm: DataFrame, obs: DataFrame, window: int = 180) -> DataFrame:
    """Per dated observation of an account: look-back rows and amounts, and those that arrived too late to be used.

    A row is unseen when it arrived on or after the observation date. ``norm`` must carry ``ingest_ts``;
    rows without an arrival time count as seen. The log is summed by day and arrival day before the join.
    """
    days = _day_rows(norm).groupBy("account_id", "transaction_date", F.to_date("ingest_ts").alias("_arrived")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount_abs").alias("_amount"))
    unseen = F.col("_arrived") >= F.col("observation_date")
    features = _window_pairs(days, obs, window).groupBy("account_id", "observation_date").agg(
        F.sum("_n").alias("txn_rows"), F.sum(F.when(unseen, F.col("_n"))).alias("unseen_rows"),
        F.sum("_amount").alias("txn_amount"), F.sum(F.when(unseen, F.col("_amount"))).alias("unseen_amount"))
    dated = obs.where(F.col("account_id").isNotNull() & F.col("observation_date").isNotNull())
    return _finish(dated, features, ["txn_rows", "unseen_rows", "txn_amount", "unseen_amount"])


def attach_features(main: DataFrame, features: DataFrame, account: str = "account_id",
                    time: str = "apply_date") -> DataFrame:
    """Left-join per-observation features to a main table on (account, observation date).

    Row count is unchanged because ``features`` has one row per observation;
    the main table wins where column names clash.
    """
    ts = _as_timestamp(main, time, parse_date_text)
    keyed = main.withColumn("_acct", col(account).cast("string")).withColumn("_obs", F.to_date(ts))
    feature_cols = [c for c in features.columns
                    if c not in ("account_id", "observation_date") and c not in main.columns]
    right = features.select(F.col("account_id").alias("_acct"), F.col("observation_date").alias("_obs"),
                            *feature_cols)
    return keyed.join(right, ["_acct", "_obs"], "left").drop("_acct", "_obs")
