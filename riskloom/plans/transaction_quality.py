"""Quality reports over the transaction log ``account_txns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import txn_quality as tq
from riskloom.sources.tables import APPLICATION_TABLE, TRANSACTION_TABLE, read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRANSACTION_TABLE)


def txn_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable and null times, first and last time, span, and whether arrival keeps time order."""
    return tq.txn_time_quality(_log(spark, data_dir))


def txn_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, rows per account and single-transaction accounts."""
    return tq.txn_account_activity(_log(spark, data_dir))


def txn_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of signed amounts."""
    return tq.txn_amount_stats(_log(spark, data_dir))


def txn_direction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent raw direction values, distinct count and binary flag."""
    return tq.txn_direction_stats(_log(spark, data_dir))


def txn_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days, rows per day and empty days between the first and last day."""
    return tq.txn_calendar_gaps(_log(spark, data_dir))


def txn_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, account and amount checks combined into a score, review flag and issues."""
    log = _log(spark, data_dir)
    return tq.txn_quality_score(tq.txn_time_counts(log), tq.txn_account_activity(log), tq.txn_amount_stats(log))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction day, rows that landed after the day closed (24 h grace) and the longest delay."""
    return tq.late_arrival_audit(_log(spark, data_dir))


def daily_active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and estimated distinct accounts per transaction day."""
    return tq.daily_active_accounts_approx(_log(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and outlier bounds of absolute amounts per channel."""
    return tq.approx_amount_quantiles(_log(spark, data_dir))


def txn_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant accounts covered by the log, with the log's defect rates."""
    return tq.txn_log_coverage(read_table(spark, data_dir, APPLICATION_TABLE), _log(spark, data_dir))


# Reference SQL (DuckDB) for the exact reports above.
_TS = r"""CASE WHEN regexp_matches(txn_time, '^(\d{4}-\d{2}-\d{2}[ T]|\d{4}/\d{2}/\d{2} )\d{2}:\d{2}:\d{2}$')
          THEN try_strptime(txn_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d %H:%M:%S']) END"""

TXN_TIME_QUALITY_SQL = f"""
WITH p AS (SELECT txn_time, {_TS} AS ts, ingest_ts, txn_id FROM account_txns),
o AS (SELECT ts, lag(ts) OVER (ORDER BY ingest_ts, txn_id) AS prev FROM p WHERE ts IS NOT NULL)
SELECT (SELECT count(*) FROM p WHERE txn_time IS NOT NULL AND ts IS NULL) AS unparseable_count,
       (SELECT count(*) FROM p WHERE txn_time IS NULL) AS null_count,
       (SELECT min(ts) FROM p) AS min_time, (SELECT max(ts) FROM p) AS max_time,
       (SELECT floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 86400000000)::BIGINT FROM p) AS span_days,
       (SELECT count(*) FILTER (WHERE ts < prev) = 0 FROM o) AS in_order
"""

TXN_ACCOUNT_ACTIVITY_SQL = """
WITH c AS (SELECT account_id, count(*) AS n FROM account_txns WHERE account_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS accounts, avg(n) AS mean_per_account, quantile_cont(n, 0.5) AS median_per_account,
       min(n) AS min_per_account, max(n) AS max_per_account,
       count(*) FILTER (WHERE n = 1) AS single_txn_accounts,
       count(*) FILTER (WHERE n = 1) / count(*) AS single_txn_rate
FROM c
"""

TXN_AMOUNT_STATS_SQL = """
SELECT count(txn_amount) AS n_values, avg(txn_amount) AS mean, quantile_cont(txn_amount, 0.5) AS median,
       stddev_samp(txn_amount) AS std, min(txn_amount) AS min, max(txn_amount) AS max,
       count(*) FILTER (WHERE txn_amount = 0) AS zero_count, count(*) FILTER (WHERE txn_amount < 0) AS negative_count,
       count(*) FILTER (WHERE txn_amount = 0) / nullif(count(txn_amount), 0) AS zero_rate
FROM account_txns
"""

TXN_DIRECTION_STATS_SQL = """
WITH c AS (SELECT dc_flag AS value, count(*) AS count FROM account_txns WHERE dc_flag IS NOT NULL GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY count DESC, value) AS rank, value, count FROM c)
SELECT rank, value, count, (SELECT count(*) FROM c) AS distinct_count, (SELECT count(*) FROM c) = 2 AS is_binary
FROM r WHERE rank <= 10
"""

TXN_CALENDAR_GAPS_SQL = f"""
WITH d AS (SELECT CAST({_TS} AS DATE) AS d FROM account_txns),
c AS (SELECT d, count(*) AS n FROM d WHERE d IS NOT NULL GROUP BY 1),
s AS (SELECT count(*) AS days, sum(n) AS total, avg(n) AS mean, min(n) AS mn, max(n) AS mx,
             date_diff('day', min(d), max(d)) + 1 AS span FROM c)
SELECT CASE WHEN total >= 2 THEN days END AS active_days, CASE WHEN total >= 2 THEN mean END AS mean_per_day,
       CASE WHEN total >= 2 THEN mn END AS min_per_day, CASE WHEN total >= 2 THEN mx END AS max_per_day,
       CASE WHEN total >= 2 THEN span - days END AS empty_days,
       CASE WHEN total >= 2 THEN (span - days) / span END AS empty_rate
FROM s
"""

TXN_QUALITY_SCORE_SQL = f"""
WITH t AS ({TXN_TIME_QUALITY_SQL}), a AS ({TXN_ACCOUNT_ACTIVITY_SQL}), m AS ({TXN_AMOUNT_STATS_SQL}),
s AS (
  SELECT greatest(100 - (least(t.unparseable_count // 10, 20) + CASE WHEN t.unparseable_count > 0 THEN 5 ELSE 0 END
                  + least(t.null_count // 100, 10)
                  + CASE WHEN a.single_txn_rate > 0.5 THEN 15 WHEN a.single_txn_rate > 0.3 THEN 10 ELSE 0 END
                  + CASE WHEN m.zero_rate > 0.1 THEN 10 ELSE 0 END), 0)::BIGINT AS score,
         t.unparseable_count AS bad, t.null_count AS nulls, a.single_txn_rate AS single, m.zero_rate AS zero
  FROM t, a, m)
SELECT score, score < 80 OR bad > 0 AS needs_review,
       list_filter([CASE WHEN bad > 0 THEN 'unparseable_times' END, CASE WHEN nulls > 0 THEN 'null_times' END,
                    CASE WHEN single > 0.3 THEN 'many_single_txn_accounts' END,
                    CASE WHEN zero > 0.1 THEN 'many_zero_amounts' END], lambda x: x IS NOT NULL) AS issues
FROM s
"""

LATE_ARRIVAL_AUDIT_SQL = f"""
WITH p AS (SELECT {_TS} AS ts, ingest_ts FROM account_txns)
SELECT CAST(ts AS DATE) AS txn_date, count(*) AS rows,
       count(*) FILTER (WHERE ingest_ts > CAST(ts AS DATE) + INTERVAL 1 DAY + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (WHERE ingest_ts > CAST(ts AS DATE) + INTERVAL 1 DAY + INTERVAL 24 HOUR) / count(*) AS late_share,
       max(epoch_us(ingest_ts) - epoch_us(ts)) / 3.6e9 AS max_lag_hours
FROM p WHERE ts IS NOT NULL GROUP BY 1
"""

TXN_LOG_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT account_id FROM loan_applications WHERE account_id IS NOT NULL),
c AS (SELECT count(*) AS covered FROM a WHERE account_id IN (SELECT account_id FROM account_txns WHERE account_id IS NOT NULL)),
l AS (SELECT count(*) AS n, count(DISTINCT txn_id) AS ids, count(*) FILTER (WHERE account_id IS NULL) AS no_acct,
             count(*) FILTER (WHERE txn_amount < 0) AS neg,
             count(*) FILTER (WHERE upper(dc_flag) IN ('D', 'DEBIT', '借', '1', 'C', 'CREDIT', '贷', '0', '2')) AS known
      FROM account_txns)
SELECT (SELECT count(*) FROM a) AS applicant_accounts, c.covered AS covered_accounts,
       c.covered / (SELECT count(*) FROM a) AS coverage_rate, (l.n - l.ids) / l.n AS duplicate_txn_id_rate,
       l.no_acct / l.n AS missing_account_rate, l.neg / l.n AS negative_amount_rate, l.known / l.n AS known_direction_rate
FROM c, l
"""
