"""Reports and decisions over the applications and their accounts' history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.exprs import col, ratio_or_null
from riskloom.functions.parsing import parse_date_text, parse_time_text
from riskloom.operators.history import latest_before, monthly_summaries, retention
from riskloom.operators.rules import RULE_SCHEMA, first_failing_rule
from riskloom.session import new_run_dir
from riskloom.sources.tables import APPLICATION_TABLE, SCORE_TABLE, TRANSACTION_TABLE, read_table, write_table

PRODUCTION_MODEL = "app_risk_v3"

# The standing credit policy, as delivered by the risk department: the first failing rule is the reason.
CREDIT_POLICY = (
    (1, "age", "<", "18", "under_age"),
    (2, "income", "missing", None, "no_income"),
    (3, "employment_years", "=", "unknown", "unverified_job"),
    (4, "production_score", "missing", None, "unscored"),
    (5, "production_score", ">=", "0.3", "high_risk"),
)


def balance_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every application with the latest known balance of its account before the application date, however old."""
    apps = read_table(spark, data_dir, APPLICATION_TABLE).select(
        "application_id", "account_id", F.to_date(parse_date_text("apply_date")).alias("observation_date")).distinct()
    log = read_table(spark, data_dir, TRANSACTION_TABLE).where("balance_after_txn is not null").select(
        "account_id", parse_time_text("txn_time").alias("ts"), "ingest_ts", "txn_id", "balance_after_txn")
    known = latest_before(apps, log, "ts", ["ingest_ts", "txn_id"], {"balance": F.col("balance_after_txn"), "balance_ts": F.col("ts")})
    return apps.join(known, ["account_id", "observation_date"], "left").select(
        "application_id", "account_id", "observation_date", "balance", "balance_ts")


def default_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rates by channel, region and month, with every subtotal, from one aggregation over all levels."""
    apps = read_table(spark, data_dir, APPLICATION_TABLE).select(
        "application_id", "app_channel", "region_code", "bad_flag",
        F.to_date(F.trunc(parse_date_text("apply_date"), "month")).alias("month")).distinct().where("bad_flag is not null")
    dims = ["app_channel", "region_code", "month"]
    # Bits of the grouping number tell a subtotal's null from a value that is null.
    level = F.concat_ws("+", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims])
    totals = apps.cube(*dims).agg(level.alias("level"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("bad_flag") == 1).alias("bad"))
    return totals.select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *dims, "n", "bad",
                         ratio_or_null(F.col("bad"), F.col("n")).alias("default_rate"))


def account_retention_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts active, kept, gained and lost per month, estimated from one stored summary per month."""
    log = read_table(spark, data_dir, TRANSACTION_TABLE).select("account_id", parse_time_text("txn_time").alias("ts"))
    return retention(write_table(monthly_summaries(log, "account_id", "ts"), new_run_dir(spark, "monthly_accounts")))


def _latest_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    scores = read_table(spark, data_dir, SCORE_TABLE).where((F.col("model_name") == model) & F.col("score").isNotNull())
    return scores.groupBy("application_id").agg(F.max_by("score", F.struct("scored_at", "score_id")).alias("production_score"))


def credit_decision_job(spark: SparkSession, data_dir: str, policy: DataFrame | None = None) -> DataFrame:
    """Approve or decline every application by the rules of ``policy`` (``rule_no, column_name, comparison, value, reason``).

    Writes the decisions, and a report of applications and default rate per reason.
    """
    out = new_run_dir(spark, "credit_decisions")
    policy = policy if policy is not None else spark.createDataFrame(list(CREDIT_POLICY), RULE_SCHEMA)
    rules = write_table(policy, f"{out}/policy")
    apps = read_table(spark, data_dir, APPLICATION_TABLE).dropDuplicates(["application_id"]).join(
        _latest_scores(spark, data_dir, PRODUCTION_MODEL), "application_id", "left")
    failed = F.col("failed")
    decided = apps.select("application_id", "bad_flag", first_failing_rule(apps, rules).alias("failed")).select(
        "application_id", F.when(failed.isNull(), "approved").otherwise("declined").alias("decision"), "failed.rule_no", "failed.reason", "bad_flag")
    decided = write_table(decided, f"{out}/decisions")
    write_table(decided.groupBy("decision", "rule_no", "reason").agg(
        F.count(F.lit(1)).alias("applications"), F.avg("bad_flag").alias("default_rate")), f"{out}/reasons")
    return decided.drop("bad_flag")


# Reference SQL (DuckDB).
_DATE_RE = r"^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})$"
_TIME_RE = r"^(\d{4}-\d{2}-\d{2}[ T]|\d{4}/\d{2}/\d{2} )\d{2}:\d{2}:\d{2}$"
_APPLY = (f"CASE WHEN regexp_matches(apply_date, '{_DATE_RE}') "
          "THEN try_strptime(apply_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%d %H:%M:%S']) END")
_TS = (f"CASE WHEN regexp_matches(txn_time, '{_TIME_RE}') "
       "THEN try_strptime(txn_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d %H:%M:%S']) END")

BALANCE_AT_APPLICATION_SQL = f"""
WITH a AS (SELECT DISTINCT application_id, account_id, CAST({_APPLY} AS DATE) AS observation_date FROM loan_applications),
t AS (SELECT account_id, {_TS} AS ts, ingest_ts, txn_id, balance_after_txn FROM account_txns WHERE balance_after_txn IS NOT NULL),
m AS (SELECT a.application_id, t.balance_after_txn AS balance, t.ts AS balance_ts,
             row_number() OVER (PARTITION BY a.application_id ORDER BY t.ts DESC, t.ingest_ts DESC, t.txn_id DESC) AS rn
      FROM a JOIN t ON a.account_id = t.account_id AND t.ts < a.observation_date)
SELECT a.*, m.balance, m.balance_ts FROM a LEFT JOIN m ON a.application_id = m.application_id AND m.rn = 1
"""

DEFAULT_RATE_REPORT_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM loan_applications WHERE bad_flag IS NOT NULL),
d AS (SELECT app_channel, region_code, CAST(date_trunc('month', {_APPLY}) AS DATE) AS month, bad_flag FROM a)
SELECT CASE WHEN grouping(app_channel, region_code, month) = 7 THEN 'total' ELSE concat_ws('+',
         CASE WHEN grouping(app_channel) = 0 THEN 'app_channel' END, CASE WHEN grouping(region_code) = 0 THEN 'region_code' END,
         CASE WHEN grouping(month) = 0 THEN 'month' END) END AS level,
       app_channel, region_code, month, count(*) AS n, count(*) FILTER (WHERE bad_flag = 1) AS bad,
       count(*) FILTER (WHERE bad_flag = 1) / count(*) AS default_rate
FROM d GROUP BY CUBE (app_channel, region_code, month)
"""

CREDIT_DECISION_SQL = """
WITH s AS (SELECT application_id, score, row_number() OVER (PARTITION BY application_id ORDER BY scored_at DESC, score_id DESC) AS rn
           FROM score_log WHERE model_name = 'app_risk_v3' AND score IS NOT NULL),
a AS (SELECT DISTINCT l.*, s.score AS production_score FROM loan_applications l LEFT JOIN s ON s.application_id = l.application_id AND rn = 1),
r AS (SELECT application_id, CASE WHEN age < 18 THEN 1 WHEN income IS NULL THEN 2 WHEN employment_years = 'unknown' THEN 3
                                  WHEN production_score IS NULL THEN 4 WHEN production_score >= 0.3 THEN 5 END AS rule_no FROM a)
SELECT application_id, CASE WHEN rule_no IS NULL THEN 'approved' ELSE 'declined' END AS decision, rule_no,
       ['under_age', 'no_income', 'unverified_job', 'unscored', 'high_risk'][rule_no] AS reason FROM r
"""
