"""Transaction feature jobs over ``account_txns`` (and ``loan_applications`` for observations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profiling as pr
from riskloom.operators import transactions as tx
from riskloom.operators.feature_history import take_in
from riskloom.session import materialize, new_run_dir, tasks_for
from riskloom.sources.tables import APPLICATION_TABLE, TRANSACTION_TABLE, read_table


def _normalized(spark: SparkSession, data_dir: str, keep=("txn_id", "ingest_ts")) -> DataFrame:
    return tx.normalize_transactions(read_table(spark, data_dir, TRANSACTION_TABLE), keep=keep)


def normalize_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with parsed time and date, absolute amount and direction flags."""
    n = _normalized(spark, data_dir)
    return n.select("txn_id", "account_id", "txn_ts", "txn_date", "amount_abs", "is_debit", "is_credit",
                    "channel", "ingest_ts")


def account_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen measures per account and calendar day."""
    log = _normalized(spark, data_dir, keep=())
    return tx.account_daily_features(log, tasks=tasks_for(log))


def feature_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the daily features as late and corrected transactions landed, month by month."""
    return take_in(_normalized(spark, data_dir, keep=("ingest_ts",)), new_run_dir(spark, "feature_history"))


def night_weekend_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night count, weekend flag, income/expense ratio and merchant categories per account-day."""
    return tx.night_weekend_daily_features(_normalized(spark, data_dir, keep=("merchant_category",)))


def application_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (account_id, observation_date) of the applications."""
    return tx.observations(read_table(spark, data_dir, APPLICATION_TABLE))


def account_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time look-back features (7 to 180 days) for every application observation."""
    log = _normalized(spark, data_dir, keep=())
    tasks = tasks_for(log)
    daily = tx.account_daily_features(log, tasks=tasks)
    return tx.account_window_features(daily, application_observations(spark, data_dir), tasks=tasks)


def extended_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median daily amount, active-day ratio and night, weekend and online shares per window."""
    mix = tx.daily_mix(_normalized(spark, data_dir, keep=()))
    return tx.extended_window_features(mix, application_observations(spark, data_dir))


def attach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application row with its account's look-back features as of its application date.

    One row per application row (copies kept); applications without an
    account or a parseable date get null features, accounts without history zeros.
    """
    apps = read_table(spark, data_dir, APPLICATION_TABLE)
    return tx.attach_features(apps, account_window_features(spark, data_dir))


def transaction_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly stability index of each daily transaction feature against its first month.

    Bins are the first month's deciles of each feature (exact quantiles);
    each later month's share of account-days per bin is compared with the
    first month's, as the application-feature monitor does.
    """
    from pyspark.sql import functions as F

    from riskloom.operators.monitoring import feature_csi

    daily = account_daily_features(spark, data_dir)
    dated = daily.select(F.trunc("transaction_date", "month").alias("month"), *tx.DAILY_MEASURES)
    return feature_csi(materialize(dated, "dated_features"), tx.DAILY_MEASURES, "month")


def cutoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account-day and observation pairs, and those not before the observation date."""
    daily = account_daily_features(spark, data_dir)
    return tx.cutoff_audit(daily, application_observations(spark, data_dir))


def cutoff_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account-days on or after an observation of their account: the evidence behind a failed cutoff audit."""
    return tx.cutoff_violations(account_daily_features(spark, data_dir), application_observations(spark, data_dir))


def late_data_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per observation, the 180-day history that landed only once the application was already decided."""
    return tx.late_data_leak_audit(_normalized(spark, data_dir), application_observations(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of look-back features across dated observations, to find redundant ones."""
    features = account_window_features(spark, data_dir).where("observation_date IS NOT NULL")
    names = [c for c in features.columns if c not in ("account_id", "observation_date")]
    return pr.feature_correlations(materialize(features, "window_features"), names)


# Reference SQL (DuckDB) for the deterministic reports above, over views
# named after the tables. Tests compare the Spark jobs with them.
PARSED_TXNS_SQL = r"""
SELECT txn_id, account_id, channel, merchant_category, ingest_ts,
       CASE WHEN regexp_matches(txn_time, '^(\d{4}-\d{2}-\d{2}[ T]|\d{4}/\d{2}/\d{2} )\d{2}:\d{2}:\d{2}$')
            THEN try_strptime(txn_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d %H:%M:%S'])
       END AS txn_ts,
       coalesce(abs(txn_amount), 0) AS a,
       coalesce(upper(dc_flag) IN ('D', 'DEBIT', '借', '1'), false) AS is_debit,
       coalesce(upper(dc_flag) IN ('C', 'CREDIT', '贷', '0', '2'), false) AS is_credit
FROM account_txns
"""

NORMALIZED_TXNS_SQL = f"""
SELECT txn_id, account_id, txn_ts, CAST(txn_ts AS DATE) AS txn_date, a AS amount_abs, is_debit, is_credit,
       channel, ingest_ts
FROM ({PARSED_TXNS_SQL}) p
"""

DAILY_FEATURES_SQL = f"""
WITH r AS (
  SELECT *, CAST(txn_ts AS DATE) AS d,
         avg(a) OVER (PARTITION BY account_id, CAST(txn_ts AS DATE)) AS day_mean
  FROM ({PARSED_TXNS_SQL}) p
  WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL)
SELECT account_id, d AS transaction_date, count(*) AS txn_count, sum(a) AS txn_amount_sum,
       avg(a) AS txn_amount_mean, max(a) AS txn_amount_max, min(a) AS txn_amount_min,
       coalesce(stddev_samp(a), 0) AS txn_amount_std,
       count(*) FILTER (WHERE is_debit) AS debit_count, count(*) FILTER (WHERE is_credit) AS credit_count,
       coalesce(sum(a) FILTER (WHERE is_debit), 0) AS debit_amount_sum,
       coalesce(sum(a) FILTER (WHERE is_credit), 0) AS credit_amount_sum,
       coalesce(sum(a) FILTER (WHERE is_credit), 0) - coalesce(sum(a) FILTER (WHERE is_debit), 0) AS net_amount,
       count(*) FILTER (WHERE a > 2 * day_mean) AS large_txn_count,
       count(DISTINCT channel) AS unique_channels,
       CASE WHEN sum(a) = 0 THEN 0 ELSE max(a) / sum(a) END AS max_single_ratio,
       (epoch_us(max(txn_ts)) - epoch_us(min(txn_ts))) / 3.6e9 AS txn_time_span_hours
FROM r GROUP BY account_id, d
"""

NIGHT_WEEKEND_DAILY_SQL = f"""
SELECT account_id, CAST(txn_ts AS DATE) AS transaction_date,
       count(*) FILTER (WHERE hour(txn_ts) >= 22 OR hour(txn_ts) < 6) AS night_count,
       dayofweek(CAST(txn_ts AS DATE)) IN (0, 6) AS is_weekend,
       CASE WHEN coalesce(sum(a) FILTER (WHERE is_debit), 0) = 0 THEN 0
            ELSE coalesce(sum(a) FILTER (WHERE is_credit), 0) / sum(a) FILTER (WHERE is_debit) END
         AS income_expense_ratio,
       count(DISTINCT merchant_category) AS merchant_categories
FROM ({PARSED_TXNS_SQL}) p
WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL
GROUP BY 1, 2
"""

OBSERVATIONS_SQL = r"""
SELECT DISTINCT account_id,
       CAST(CASE WHEN regexp_matches(apply_date, '^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})$')
                 THEN try_strptime(apply_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%d %H:%M:%S']) END AS DATE)
         AS observation_date
FROM loan_applications
"""

CUTOFF_AUDIT_SQL = f"""
WITH d AS ({DAILY_FEATURES_SQL}), o AS ({OBSERVATIONS_SQL})
SELECT count(*) AS pairs_checked,
       count(*) FILTER (WHERE d.transaction_date >= o.observation_date) AS pairs_after_cutoff,
       count(*) FILTER (WHERE d.transaction_date >= o.observation_date) = 0 AS is_valid
FROM d JOIN o ON d.account_id = o.account_id
"""


CUTOFF_VIOLATIONS_SQL = f"""
WITH d AS ({DAILY_FEATURES_SQL}), o AS ({OBSERVATIONS_SQL})
SELECT d.account_id, d.transaction_date, o.observation_date
FROM d JOIN o ON d.account_id = o.account_id AND d.transaction_date >= o.observation_date
"""

LATE_DATA_LEAK_AUDIT_SQL = f"""
WITH t AS ({NORMALIZED_TXNS_SQL}), o AS ({OBSERVATIONS_SQL})
SELECT o.account_id, o.observation_date, count(t.account_id) AS txn_rows,
       count(*) FILTER (WHERE t.ingest_ts >= o.observation_date) AS unseen_rows,
       coalesce(sum(t.amount_abs), 0) AS txn_amount,
       coalesce(sum(t.amount_abs) FILTER (WHERE t.ingest_ts >= o.observation_date), 0) AS unseen_amount
FROM o LEFT JOIN t ON t.account_id = o.account_id AND t.txn_date < o.observation_date
                  AND t.txn_date >= o.observation_date - INTERVAL 180 DAY
WHERE o.account_id IS NOT NULL AND o.observation_date IS NOT NULL
GROUP BY 1, 2
"""


def _window_select(w: int) -> str:
    inw = f"d.transaction_date >= o.observation_date - {w} AND d.transaction_date < o.observation_date"
    s = f"sum(d.txn_amount_sum) FILTER (WHERE {inw})"
    n = f"sum(d.txn_count) FILTER (WHERE {inw})"
    sd = f"coalesce(stddev_samp(d.txn_amount_sum) FILTER (WHERE {inw}), 0)"
    m = f"avg(d.txn_amount_sum) FILTER (WHERE {inw})"
    lg = f"sum(d.large_txn_count) FILTER (WHERE {inw})"
    parts = {
        "txn_count_sum": f"coalesce({n}, 0)",
        "active_days": f"count(d.txn_count) FILTER (WHERE {inw})",
        "amount_sum": f"coalesce({s}, 0)",
        "amount_max": f"coalesce(max(d.txn_amount_max) FILTER (WHERE {inw}), 0)",
        "amount_mean": f"coalesce(avg(d.txn_amount_mean) FILTER (WHERE {inw}), 0)",
        "credit_sum": f"coalesce(sum(d.credit_amount_sum) FILTER (WHERE {inw}), 0)",
        "debit_sum": f"coalesce(sum(d.debit_amount_sum) FILTER (WHERE {inw}), 0)",
        "net_sum": f"coalesce(sum(d.net_amount) FILTER (WHERE {inw}), 0)",
        "amount_std": sd,
        "amount_cv": f"coalesce(CASE WHEN {m} = 0 THEN 0 ELSE {sd} / {m} END, 0)",
        "large_txn_count_sum": f"coalesce({lg}, 0)",
        "large_txn_ratio": f"coalesce(CASE WHEN {n} = 0 THEN 0 ELSE {lg} / {n} END, 0)",
        "max_single_ratio_mean": f"coalesce(avg(d.max_single_ratio) FILTER (WHERE {inw}), 0)",
        "unique_channels_mean": f"coalesce(avg(d.unique_channels) FILTER (WHERE {inw}), 0)",
    }
    return ",\n".join(f"CASE WHEN o.observation_date IS NULL THEN NULL ELSE {v} END AS w{w}d_{k}"
                      for k, v in parts.items())


def _extended_select(w: int) -> str:
    inw = f"d.transaction_date >= o.observation_date - {w} AND d.transaction_date < o.observation_date"
    n = f"sum(d.txn_count) FILTER (WHERE {inw})"
    parts = {
        "amount_median": f"coalesce(median(d.txn_amount_sum) FILTER (WHERE {inw}), 0)",
        "active_day_ratio": f"count(d.txn_count) FILTER (WHERE {inw}) / {w}.0",
        "night_share": f"coalesce(sum(d.night_count) FILTER (WHERE {inw}) / nullif({n}, 0), 0)",
        "weekend_share": f"coalesce(sum(d.weekend_count) FILTER (WHERE {inw}) / nullif({n}, 0), 0)",
        "online_share": f"coalesce(sum(d.online_count) FILTER (WHERE {inw}) / nullif({n}, 0), 0)",
    }
    return ",\n".join(f"CASE WHEN o.observation_date IS NULL THEN NULL ELSE {v} END AS w{w}d_{k}"
                      for k, v in parts.items())


WINDOW_FEATURES_SQL = f"""
WITH d AS ({DAILY_FEATURES_SQL}), o AS ({OBSERVATIONS_SQL})
SELECT o.account_id, o.observation_date,
{", ".join(_window_select(w) for w in tx.DEFAULT_WINDOWS)}
FROM o LEFT JOIN d ON d.account_id = o.account_id
GROUP BY o.account_id, o.observation_date
"""

EXTENDED_WINDOW_FEATURES_SQL = f"""
WITH d AS (
  SELECT account_id, CAST(txn_ts AS DATE) AS transaction_date, count(*) AS txn_count, sum(a) AS txn_amount_sum,
         count(*) FILTER (WHERE hour(txn_ts) >= 22 OR hour(txn_ts) < 6) AS night_count,
         count(*) FILTER (WHERE upper(channel) IN ('ONLINE', 'MOBILE')) AS online_count,
         CASE WHEN dayofweek(CAST(txn_ts AS DATE)) IN (0, 6) THEN count(*) ELSE 0 END AS weekend_count
  FROM ({PARSED_TXNS_SQL}) p
  WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL GROUP BY 1, 2),
o AS ({OBSERVATIONS_SQL})
SELECT o.account_id, o.observation_date,
{", ".join(_extended_select(w) for w in tx.DEFAULT_WINDOWS)}
FROM o LEFT JOIN d ON d.account_id = o.account_id
GROUP BY o.account_id, o.observation_date
"""

ATTACH_FEATURES_SQL = f"""
WITH w AS ({WINDOW_FEATURES_SQL})
SELECT a.*, w.* EXCLUDE (account_id, observation_date)
FROM loan_applications a
LEFT JOIN w ON a.account_id = w.account_id
  AND CAST(CASE WHEN regexp_matches(a.apply_date,
             '^(\\d{{4}}-\\d{{2}}-\\d{{2}}|\\d{{4}}/\\d{{2}}/\\d{{2}}|\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}})$')
           THEN try_strptime(a.apply_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%d %H:%M:%S']) END AS DATE) = w.observation_date
"""
