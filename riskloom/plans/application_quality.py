"""Profiling, quality and cleaning reports over the landing tables,
centred on the application table ``loan_applications``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.exprs import col
from riskloom.operators import cleaning as cl
from riskloom.operators import profiling as pr
from riskloom.operators import quality as qa
from riskloom.operators import transactions as tx
from riskloom.session import new_run_dir, tasks_for
from riskloom.sources.tables import (
    APPLICATION_SCHEMA, APPLICATION_TABLE, DATA_TABLES, SCHEMAS, TRANSACTION_TABLE, read_table, read_tables,
)

LABEL = "bad_flag"
ID_COLUMN = "application_id"
OBSERVATION_TIME = "apply_date"
# Columns cleaning never drops or alters: label, ID, observation time and the join key to the log.
CLEANING_PROTECTED = (LABEL, ID_COLUMN, OBSERVATION_TIME, "account_id")
KEY_ROLES = {ID_COLUMN: "id_col", "customer_id": "customer_key", "account_id": "account_key"}
DUPLICATE_KEYS = (ID_COLUMN, "customer_id")
# Row order used when sampling values of each table.
SAMPLE_ORDERS = {"loan_applications": ["application_id"], "account_txns": ["txn_id", "ingest_ts"],
                 "score_log": ["score_id"], "customer_info": ["customer_id"]}


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPLICATION_TABLE)


# ---------------------------------------------------------------- profiling

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared type, missing and distinct counts of every column of the four data tables."""
    return pr.column_profile(read_tables(spark, data_dir, DATA_TABLES))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, extremes and exact quartiles of every numeric column of the data tables."""
    return pr.numeric_profile(read_tables(spark, data_dir, DATA_TABLES))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values and mean length of every text column of the data tables."""
    return pr.top_values(read_tables(spark, data_dir, DATA_TABLES))


def masked_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five values of each text column, long values partly masked."""
    return pr.masked_samples(read_tables(spark, data_dir, DATA_TABLES), SAMPLE_ORDERS)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row and missing counts with estimated distinct counts for every column of the log."""
    return pr.approx_column_profile(read_table(spark, data_dir, TRANSACTION_TABLE))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and zero rates, distinct counts and moments of the 15 daily transaction features."""
    log = read_table(spark, data_dir, TRANSACTION_TABLE)
    daily = tx.account_daily_features(tx.normalize_transactions(log, keep=()), tasks=tasks_for(log))
    return pr.feature_profile(daily)


# ---------------------------------------------------------------- quality

@dataclass
class QualityReport:
    duplicates: DataFrame
    missing: DataFrame
    outliers: DataFrame
    mismatches: DataFrame
    label: DataFrame
    keys: DataFrame

    def cached(self) -> "QualityReport":
        """The same report with each (small) finding table cached, for reuse by several consumers."""
        return QualityReport(*[getattr(self, n).cache() for n in
                               ("duplicates", "missing", "outliers", "mismatches", "label", "keys")])

    def score(self) -> DataFrame:
        return qa.table_quality_score(self.duplicates, self.missing, self.outliers, self.mismatches, self.label,
                                      self.keys)


def quality_report(df: DataFrame, label: str = LABEL, id_col: str = ID_COLUMN,
                   key_roles: dict[str, str] = KEY_ROLES) -> QualityReport:
    """The six analyses of a modelling table with the given label, ID and keys."""
    return QualityReport(
        duplicates=qa.duplicate_stats(df, [k for k in dict.fromkeys((*DUPLICATE_KEYS, id_col)) if k in df.columns]),
        missing=qa.missing_stats(df),
        outliers=qa.outliers_iqr(df, protected=(label, id_col)),
        mismatches=qa.type_mismatches(df),
        label=qa.label_quality(df, label),
        keys=qa.key_quality(df, {k: r for k, r in ({id_col: KEY_ROLES[ID_COLUMN]} | key_roles).items()
                                 if k in df.columns}),
    )


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus duplicate rows over all columns and per application and customer key."""
    return qa.duplicate_stats(_apps(spark, data_dir), DUPLICATE_KEYS)


def missing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column missing count, rate and band, plus the overall missing rate."""
    return qa.missing_stats(_apps(spark, data_dir))


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outlier bounds, counts, rates and bands of the numeric application columns."""
    return qa.outliers_iqr(_apps(spark, data_dir), protected=(LABEL, ID_COLUMN))


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-sigma outlier bounds, counts, rates and bands of the numeric application columns."""
    return qa.outliers_zscore(_apps(spark, data_dir), protected=(LABEL, ID_COLUMN))


def type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns that mostly hold numbers or dates."""
    return qa.type_mismatches(_apps(spark, data_dir))


def label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes, missing labels, positive rate and warnings of the default label."""
    return qa.label_quality(_apps(spark, data_dir), LABEL)


def key_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values and uniqueness of the application, customer and account keys."""
    return qa.key_quality(_apps(spark, data_dir), KEY_ROLES)


def table_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 quality score and review flag of the application table.

    The per-analysis findings are written beside the score under the run folder.
    """
    report = quality_report(_apps(spark, data_dir))
    out = new_run_dir(spark, "table_quality")
    names = ("duplicates", "missing", "outliers", "mismatches", "label", "keys")
    for name in names:
        getattr(report, name).write.parquet(f"{out}/{name}")
    written = QualityReport(*[spark.read.parquet(f"{out}/{name}") for name in names])
    return written.score()


# ---------------------------------------------------------------- cleaning

def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application rows with exact copies collapsed."""
    return cl.dedupe_rows(_apps(spark, data_dir))


def dedupe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One application per customer: the one with the smallest application number."""
    return cl.dedupe_keys(_apps(spark, data_dir), ["customer_id"], keep="first", order=ID_COLUMN)


def latest_application_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent application by application date."""
    return cl.latest_per_key(_apps(spark, data_dir), "customer_id", OBSERVATION_TIME, ID_COLUMN)


def _write_without(spark: SparkSession, df: DataFrame, decisions: DataFrame, job: str) -> None:
    cl.drop_decided(df, decisions).write.parquet(new_run_dir(spark, job))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns to drop for a missing rate of 0.3 or more; writes the table without them."""
    apps = _apps(spark, data_dir)
    decisions = cl.sparse_column_decisions(apps, 0.3, CLEANING_PROTECTED).cache()
    _write_without(spark, apps, decisions, "drop_sparse_columns")
    return decisions


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns hold at most one distinct value; writes the table without them."""
    apps = _apps(spark, data_dir)
    decisions = cl.constant_column_decisions(apps, CLEANING_PROTECTED).cache()
    _write_without(spark, apps, decisions, "drop_constant_columns")
    return decisions


INDICATOR_COLUMNS = ("age", "income", "credit_score", "monthly_debt", "education")
IMPUTE_NUMERIC_COLUMNS = ("age", "income", "credit_score", "monthly_debt")
IMPUTE_TEXT_COLUMNS = ("education", "marital_status")
CLIP_COLUMNS = ("age", "income")
CONVERSIONS = {"employment_years": "double", "apply_date": "timestamp", "settle_date": "timestamp",
               "last_review_date": "timestamp"}
PERCENTILE_CLIP_COLUMNS = ("income", "loan_amount", "monthly_debt")


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 missing-value indicators for chosen application columns."""
    out = cl.missing_indicators(_apps(spark, data_dir), INDICATOR_COLUMNS)
    return out.select(ID_COLUMN, *[f"{c}_missing" for c in INDICATOR_COLUMNS])


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen numeric columns with nulls filled by the exact median."""
    out = cl.impute_numeric(_apps(spark, data_dir), IMPUTE_NUMERIC_COLUMNS, "median")
    return out.select(ID_COLUMN, *IMPUTE_NUMERIC_COLUMNS)


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen text columns with nulls filled by the mode (or UNKNOWN)."""
    out = cl.impute_categorical(_apps(spark, data_dir), IMPUTE_TEXT_COLUMNS)
    return out.select(ID_COLUMN, *IMPUTE_TEXT_COLUMNS)


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and income clipped to their IQR bounds, rounded to 4 places."""
    apps = _apps(spark, data_dir)
    bounds = qa.outlier_bounds_iqr(apps, CLIP_COLUMNS).select(
        "column_name", F.round("lower", 4).alias("lower"), F.round("upper", 4).alias("upper"))
    out = cl.clip_to_bounds(apps, CLIP_COLUMNS, bounds)
    return out.select(ID_COLUMN, *[col(c).cast("double").alias(c) for c in CLIP_COLUMNS])


def percentile_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income, loan amount and monthly debt winsorised at their 1st and 99th percentiles."""
    apps = _apps(spark, data_dir)
    bounds = cl.percentile_bounds(apps, PERCENTILE_CLIP_COLUMNS, 0.01, 0.99)
    out = cl.clip_to_bounds(apps, PERCENTILE_CLIP_COLUMNS, bounds)
    return out.select(ID_COLUMN, *[col(c).cast("double").alias(c) for c in PERCENTILE_CLIP_COLUMNS])


def convert_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment years as numbers and the three date columns as timestamps; failures null."""
    out = cl.convert_types(_apps(spark, data_dir), CONVERSIONS)
    return out.select(ID_COLUMN, *CONVERSIONS)


def recommended_plan(df: DataFrame, report: QualityReport | None = None,
                     protected: Sequence[str] = CLEANING_PROTECTED, id_col: str = ID_COLUMN) -> DataFrame:
    """The cleaning plan for a modelling table from its quality findings."""
    report = report or quality_report(df).cached()
    return cl.cleaning_plan(df, report.duplicates, report.missing, report.outliers, report.mismatches,
                            protected, id_col=id_col)


def cleaning_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered, editable cleaning actions for the application table."""
    return recommended_plan(_apps(spark, data_dir))


def run_cleaning(spark: SparkSession, df: DataFrame) -> cl.CleaningResult:
    """Recommend and apply the cleaning plan; writes the cleaned table and the step log."""
    plan = recommended_plan(df)
    result = cl.apply_cleaning(df, plan, CLEANING_PROTECTED, id_col=ID_COLUMN)
    out = new_run_dir(spark, "apply_cleaning")
    result.table.write.parquet(f"{out}/cleaned")
    cleaned = spark.read.parquet(f"{out}/cleaned")
    result.log.write.parquet(f"{out}/step_log")
    return cl.CleaningResult(cleaned, spark.read.parquet(f"{out}/step_log"), result.row_steps)


def apply_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step log of applying the recommended plan to the application table."""
    return run_cleaning(spark, _apps(spark, data_dir)).log


def quality_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and shape of the application table before and after cleaning."""
    raw = _apps(spark, data_dir)
    cleaned = run_cleaning(spark, raw).table
    rows = []
    for stage, df in (("raw", raw), ("cleaned", cleaned)):
        score = quality_report(df).score().first()
        rows.append((stage, score.score, score.needs_review, df.count(), len(df.columns)))
    return spark.createDataFrame(rows, "stage string, score bigint, needs_review boolean, rows bigint, columns bigint")


# Reference SQL (DuckDB) for the deterministic reports above, generated from
# the declared schemas of the landing tables. Tests compare the jobs with it.
_NUMERIC = ("bigint", "double")
_DECIMAL_RE = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
_DATE_RE = r"^(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})$"


def _sql_date(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '{_DATE_RE}') "
            f"THEN try_strptime({x}, ['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%d %H:%M:%S']) END")


def _union_all(parts) -> str:
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _union_all(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, '{ty}' AS data_type, "
    f"count(*) AS row_count, count(*) - count(\"{c}\") AS missing_count, "
    f"(count(*) - count(\"{c}\")) / count(*) AS missing_rate, count(DISTINCT \"{c}\") AS distinct_count, "
    f"count(DISTINCT \"{c}\") / count(*) AS unique_rate FROM {t}"
    for t, schema in SCHEMAS.items() for i, (c, ty) in enumerate(schema))

NUMERIC_PROFILE_SQL = _union_all(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(\"{c}\") AS n_values, avg(\"{c}\") AS mean, "
    f"stddev_samp(\"{c}\" - (SELECT min(\"{c}\") FROM {t})) AS std, min(\"{c}\")::DOUBLE AS min, max(\"{c}\")::DOUBLE AS max, "
    f"quantile_cont(\"{c}\", 0.25) AS q25, quantile_cont(\"{c}\", 0.5) AS median, "
    f"quantile_cont(\"{c}\", 0.75) AS q75 FROM {t}"
    for t, schema in SCHEMAS.items() for c, ty in schema if ty in _NUMERIC)

TOP_VALUES_SQL = _union_all(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"row_number() OVER (ORDER BY count(*) DESC, \"{c}\") AS rank, \"{c}\" AS value, count(*) AS count, "
    f"sum(length(\"{c}\") * count(*)) OVER () / sum(count(*)) OVER () AS mean_length "
    f"FROM {t} WHERE \"{c}\" IS NOT NULL GROUP BY \"{c}\") WHERE rank <= 5"
    for t, schema in SCHEMAS.items() for c, ty in schema if ty == "string")

_ORDER_SQL = {"loan_applications": "application_id", "account_txns": "txn_id, ingest_ts", "score_log": "score_id",
              "customer_info": "customer_id"}

MASKED_SAMPLES_SQL = _union_all(
    f"SELECT table_name, column_name, sample_rank, CASE WHEN length(v) <= 20 THEN v "
    f"ELSE substr(v, 1, 6) || '***' || right(v, 4) END AS sample FROM ("
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, \"{c}\" AS v, "
    f"row_number() OVER (ORDER BY {_ORDER_SQL[t]}, \"{c}\") AS sample_rank FROM {t} WHERE \"{c}\" IS NOT NULL) "
    f"WHERE sample_rank <= 5"
    for t, schema in SCHEMAS.items() for c, ty in schema if ty == "string")

MISSING_STATS_SQL = (
    "WITH m AS (" + _union_all(
        f"SELECT '{c}' AS column_name, {i} AS pos, count(*) - count(\"{c}\") AS missing_count, count(*) AS n "
        f"FROM loan_applications" for i, (c, _) in enumerate(APPLICATION_SCHEMA)) + ")\n"
    "SELECT column_name, missing_count, missing_count / n AS missing_rate, "
    "CASE WHEN missing_count = 0 THEN 'none' WHEN missing_count / n < 0.05 THEN 'low' "
    "WHEN missing_count / n >= 0.3 THEN 'high' ELSE 'medium' END AS band, "
    f"sum(missing_count) OVER () / (n * {len(APPLICATION_SCHEMA)}) AS overall_missing_rate FROM m")

_OUTLIER_COLUMNS = [c for c, ty in APPLICATION_SCHEMA if ty in _NUMERIC and c not in (LABEL, ID_COLUMN)]


def _outlier_sql(bounds: str) -> str:
    parts = []
    for c in _OUTLIER_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column_name, b.lower, b.upper, "
            f"count(*) FILTER (WHERE \"{c}\" < b.lower OR \"{c}\" > b.upper) AS outlier_count, "
            f"count(*) FILTER (WHERE \"{c}\" < b.lower OR \"{c}\" > b.upper) / count(\"{c}\") AS outlier_rate "
            f"FROM loan_applications, (SELECT {bounds.format(c=c)} FROM loan_applications) b "
            f"WHERE \"{c}\" IS NOT NULL GROUP BY b.lower, b.upper")
    return ("SELECT *, CASE WHEN outlier_rate > 0.1 THEN 'high' WHEN outlier_rate > 0.01 THEN 'medium' "
            "ELSE 'low' END AS band FROM (" + _union_all(parts) + ")")


OUTLIERS_IQR_SQL = _outlier_sql(
    'quantile_cont("{c}", 0.25) - 1.5 * (quantile_cont("{c}", 0.75) - quantile_cont("{c}", 0.25)) AS lower, '
    'quantile_cont("{c}", 0.75) + 1.5 * (quantile_cont("{c}", 0.75) - quantile_cont("{c}", 0.25)) AS upper')

OUTLIERS_ZSCORE_SQL = _outlier_sql(
    'avg("{c}") - 3 * stddev_samp("{c}") AS lower, avg("{c}") + 3 * stddev_samp("{c}") AS upper')

TYPE_MISMATCHES_SQL = (
    "WITH r AS (" + _union_all(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NOT NULL AND trim(\"{c}\") <> '') AS v, "
        f"count(*) FILTER (WHERE trim(\"{c}\") <> '' AND regexp_matches(trim(\"{c}\"), '{_DECIMAL_RE}')) AS num, "
        f"count(*) FILTER (WHERE trim(\"{c}\") <> '' AND ({_sql_date(f'trim(\"{c}\")')}) IS NOT NULL) AS dates "
        f"FROM loan_applications" for c, ty in APPLICATION_SCHEMA if ty == "string") + ")\n"
    "SELECT column_name, CASE WHEN num / v > 0.9 THEN 'double' ELSE 'timestamp' END AS suggested_type, "
    "CASE WHEN num / v > 0.9 THEN num / v ELSE dates / v END AS conversion_rate FROM r "
    "WHERE v > 0 AND (num / v > 0.9 OR dates / v > 0.9)")

LABEL_QUALITY_SQL = """
WITH c AS (SELECT bad_flag, count(*) AS n FROM loan_applications WHERE bad_flag IS NOT NULL GROUP BY 1),
s AS (SELECT count(*) AS k, sum(n) AS labelled, max(bad_flag) AS top FROM c),
p AS (SELECT CASE WHEN s.k = 2 THEN (SELECT n FROM c WHERE bad_flag = s.top) END AS pos, s.k, s.labelled FROM s),
m AS (SELECT count(*) FILTER (WHERE bad_flag IS NULL) AS miss FROM loan_applications)
SELECT p.k AS n_classes, m.miss AS missing_count, p.pos AS positive_count, p.pos / p.labelled AS positive_rate,
       list_filter([CASE WHEN p.k > 2 THEN 'more_than_two_classes' END, CASE WHEN p.k < 2 THEN 'fewer_than_two_classes' END,
                    CASE WHEN p.pos / p.labelled < 0.01 THEN 'positive_rate_below_0_01' END,
                    CASE WHEN p.pos / p.labelled > 0.5 THEN 'positive_rate_above_0_5' END,
                    CASE WHEN m.miss > 0 THEN 'missing_labels' END], lambda x: x IS NOT NULL) AS warnings
FROM p, m
"""

KEY_QUALITY_SQL = _union_all(
    f"SELECT '{k}' AS key_column, '{r}' AS role, count(*) - count({k}) AS missing_count, "
    f"count(DISTINCT {k}) AS distinct_count, count(DISTINCT {k}) / count(*) AS distinct_rate, "
    f"count(*) - count({k}) > 0 AS warn_missing, count(DISTINCT {k}) < count(*) AS warn_not_unique "
    f"FROM loan_applications" for k, r in KEY_ROLES.items())

DUPLICATE_STATS_SQL = _union_all(
    [("SELECT 'all_columns' AS \"check\", n - d AS surplus_rows, (n - d) / n AS surplus_rate FROM "
      "(SELECT count(*) AS n FROM loan_applications), (SELECT count(*) AS d FROM (SELECT DISTINCT * FROM "
      "loan_applications))")] +
    [f"SELECT '{k}' AS \"check\", n - d AS surplus_rows, (n - d) / n AS surplus_rate FROM "
     f"(SELECT count(*) AS n FROM loan_applications), (SELECT count(*) AS d FROM (SELECT DISTINCT {k} FROM "
     f"loan_applications))" for k in DUPLICATE_KEYS])

DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM loan_applications"

DEDUPE_KEYS_SQL = "SELECT DISTINCT ON (customer_id) * FROM loan_applications ORDER BY customer_id, application_id"

LATEST_APPLICATION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY ({_sql_date('apply_date')}) DESC NULLS LAST, application_id DESC) AS rn
  FROM loan_applications WHERE customer_id IS NOT NULL) WHERE rn = 1
"""

SPARSE_COLUMNS_SQL = _union_all(
    f"SELECT '{c}' AS column_name, (count(*) - count(\"{c}\")) / count(*) AS missing_rate, "
    f"(count(*) - count(\"{c}\")) / count(*) >= 0.3 AND '{c}' NOT IN {tuple(CLEANING_PROTECTED)} AS dropped "
    f"FROM loan_applications" for c, _ in APPLICATION_SCHEMA)

CONSTANT_COLUMNS_SQL = _union_all(
    f"SELECT '{c}' AS column_name, count(DISTINCT \"{c}\") AS distinct_values, "
    f"count(DISTINCT \"{c}\") <= 1 AND '{c}' NOT IN {tuple(CLEANING_PROTECTED)} AS dropped "
    f"FROM loan_applications" for c, _ in APPLICATION_SCHEMA)

MISSING_INDICATORS_SQL = ("SELECT application_id, " + ", ".join(
    f"CAST(\"{c}\" IS NULL AS INTEGER) AS {c}_missing" for c in INDICATOR_COLUMNS) + " FROM loan_applications")

IMPUTE_NUMERIC_SQL = ("SELECT application_id, " + ", ".join(
    f"coalesce(\"{c}\"::DOUBLE, (SELECT quantile_cont(\"{c}\", 0.5) FROM loan_applications)) AS {c}"
    for c in IMPUTE_NUMERIC_COLUMNS) + " FROM loan_applications")

IMPUTE_CATEGORICAL_SQL = ("SELECT application_id, " + ", ".join(
    f"coalesce(\"{c}\", (SELECT coalesce(max(v), 'UNKNOWN') FROM (SELECT \"{c}\" AS v FROM loan_applications "
    f"WHERE \"{c}\" IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1))) AS {c}"
    for c in IMPUTE_TEXT_COLUMNS) + " FROM loan_applications")


def _clip_sql(c: str, lo: str, hi: str) -> str:
    return (f"CASE WHEN \"{c}\" < ({lo}) THEN ({lo}) WHEN \"{c}\" > ({hi}) THEN ({hi}) "
            f"ELSE \"{c}\"::DOUBLE END AS {c}")


CLIP_OUTLIERS_SQL = ("SELECT application_id, " + ", ".join(_clip_sql(
    c,
    f"SELECT round(quantile_cont(\"{c}\", 0.25) - 1.5 * (quantile_cont(\"{c}\", 0.75) - quantile_cont(\"{c}\", 0.25)), 4) "
    f"FROM loan_applications",
    f"SELECT round(quantile_cont(\"{c}\", 0.75) + 1.5 * (quantile_cont(\"{c}\", 0.75) - quantile_cont(\"{c}\", 0.25)), 4) "
    f"FROM loan_applications") for c in CLIP_COLUMNS) + " FROM loan_applications")

PERCENTILE_CLIPPING_SQL = ("SELECT application_id, " + ", ".join(_clip_sql(
    c, f"SELECT quantile_cont(\"{c}\", 0.01) FROM loan_applications",
    f"SELECT quantile_cont(\"{c}\", 0.99) FROM loan_applications") for c in PERCENTILE_CLIP_COLUMNS)
    + " FROM loan_applications")

CONVERT_TYPES_SQL = (
    f"SELECT application_id, CASE WHEN regexp_matches(trim(employment_years), '{_DECIMAL_RE}') "
    f"THEN trim(employment_years)::DOUBLE END AS employment_years, "
    + ", ".join(f"{_sql_date(f'trim({c})')} AS {c}" for c in ("apply_date", "settle_date", "last_review_date"))
    + " FROM loan_applications")

_DAILY_MEASURES = ("txn_count", "txn_amount_sum", "txn_amount_mean", "txn_amount_max", "txn_amount_min",
                   "txn_amount_std", "debit_count", "credit_count", "debit_amount_sum", "credit_amount_sum",
                   "net_amount", "large_txn_count", "unique_channels", "max_single_ratio", "txn_time_span_hours")


def _feature_profile_sql() -> str:
    from riskloom.plans.transaction_features import DAILY_FEATURES_SQL

    parts = [f"SELECT '{m}' AS feature, (count(*) - count({m})) / count(*) AS missing_rate, "
             f"count(DISTINCT round({m}, 6)) AS distinct_count, avg({m}) AS mean, stddev_samp({m}) AS std, "
             f"min({m})::DOUBLE AS min, max({m})::DOUBLE AS max, count(*) FILTER (WHERE round({m}, 6) = 0) / count(*) AS zero_rate "
             f"FROM d" for m in _DAILY_MEASURES]
    return (f"WITH d AS ({DAILY_FEATURES_SQL}) SELECT *, zero_rate > 0.9 AS high_zero, missing_rate > 0.5 AS "
            f"high_missing FROM (" + " UNION ALL ".join(parts) + ")")


FEATURE_PROFILE_SQL = _feature_profile_sql()
