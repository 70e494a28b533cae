"""Column catalog and feature screening jobs over the landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import catalog as cat
from riskloom.operators import profiling as pr
from riskloom.operators import screening as sc
from riskloom.plans import application_quality as pr_sql
from riskloom.sources.tables import (
    APPLICATION_SCHEMA, APPLICATION_TABLE, DATA_TABLES, DICTIONARY_TABLE, SCHEMAS, read_table, read_tables,
)

LABEL = "bad_flag"
ID_COLUMN = "application_id"
OBSERVATION_TIME = "apply_date"
# Screening never flags the label, the ID or the observation time.
SCREEN_PROTECTED = (LABEL, ID_COLUMN, OBSERVATION_TIME)


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPLICATION_TABLE)


# ---------------------------------------------------------------- screening

def label_leak_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application columns whose names suggest they record the loan outcome."""
    return sc.label_leak_screen(_apps(spark, data_dir), LABEL)


def id_column_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application columns that act as identifiers, by name or near-unique text."""
    return sc.id_column_screen(_apps(spark, data_dir), SCREEN_PROTECTED)


def sparse_column_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unprotected application columns with a missing rate of 0.3 or more."""
    return sc.sparse_column_screen(_apps(spark, data_dir), SCREEN_PROTECTED)


def time_leak_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application columns dated after the application: post-event names or mostly later dates."""
    return sc.time_leak_screen(_apps(spark, data_dir), OBSERVATION_TIME, SCREEN_PROTECTED)


def screen_table(df: DataFrame, label: str = LABEL, id_col: str = ID_COLUMN,
                 observation: str = OBSERVATION_TIME) -> DataFrame:
    """All four screens of a modelling table stacked per column."""
    protected = (label, id_col, observation)
    return sc.feature_screen(df, protected, sc.label_leak_screen(df, label), sc.id_column_screen(df, protected),
                             sc.sparse_column_screen(df, protected), sc.time_leak_screen(df, observation, protected))


def feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per application column: protected, flagged or safe, with categories and risk."""
    return screen_table(_apps(spark, data_dir))


# ---------------------------------------------------------------- catalog

def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.column_profile(read_tables(spark, data_dir, DATA_TABLES))


def dictionary_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and risk level of every data dictionary entry."""
    return cat.dictionary_roles(read_table(spark, data_dir, DICTIONARY_TABLE))


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entries matched to the declared columns of the data tables, with coverage per table."""
    tables = read_tables(spark, data_dir, DATA_TABLES)
    catalog = pr.schema_rows(tables)
    return cat.dictionary_coverage(read_table(spark, data_dir, DICTIONARY_TABLE), catalog)


def inferred_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role, confidence and risk of every data column from its name, type and unique rate."""
    return cat.inferred_roles(_profile(spark, data_dir)).drop("position")


def merged_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary roles where the dictionary has an entry, inferred roles elsewhere."""
    return cat.merged_roles(dictionary_roles(spark, data_dir), inferred_column_roles(spark, data_dir))


def table_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind of each landing table with scores, role bindings, confidence and the job that suits it."""
    tables = read_tables(spark, data_dir, DATA_TABLES + (DICTIONARY_TABLE,))
    profile = pr.column_profile(tables).cache()
    return cat.classify_tables(profile, cat.inferred_roles(profile))


def txn_column_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account, time, amount and direction column of each data table and whether it can feed features."""
    return cat.txn_column_resolution(cat.inferred_roles(_profile(spark, data_dir)))


# Reference SQL (DuckDB) for the rule-based reports above, generated from the declared schemas.
def _sql_first(name: str, words) -> str:
    return "CASE " + " ".join(f"WHEN contains({name}, '{w}') THEN '{w}'" for w in words) + " END"


def _sql_any(name: str, words) -> str:
    return "(" + " OR ".join(f"contains({name}, '{w}')" for w in words) + ")"


_APP_COLS = [c for c, _ in APPLICATION_SCHEMA]
_APP_TYPES = dict(APPLICATION_SCHEMA)
_UNPROTECTED = [c for c in _APP_COLS if c not in SCREEN_PROTECTED]

LABEL_LEAK_SCREEN_SQL = (
    "SELECT column_name, keyword, 'high' AS risk_level FROM (SELECT column_name, "
    + _sql_first("lower(column_name)", sc.LEAKAGE_KEYWORDS) + " AS keyword FROM (VALUES "
    + ", ".join(f"('{c}')" for c in _APP_COLS if c != LABEL) + ") v(column_name)) WHERE keyword IS NOT NULL")

SPARSE_COLUMN_SCREEN_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(*) - count(\"{c}\")) / count(*) AS missing_rate, 'medium' AS risk_level "
    f"FROM loan_applications" for c in _UNPROTECTED) + ") WHERE missing_rate >= 0.3"


def _sql_id_name(name: str) -> str:
    ends = " OR ".join(f"suffix({name}, '{s}')" for s in sc.ID_SUFFIXES)
    has = " OR ".join(f"contains({name}, '{s}')" for s in sc.ID_CONTAINS)
    return f"({name} = 'id' OR prefix({name}, 'id_') OR {ends} OR {has})"


ID_COLUMN_SCREEN_SQL = "SELECT column_name, reason, CASE WHEN reason = 'id_name' THEN 'high' ELSE 'medium' END AS " \
    "risk_level, unique_rate FROM (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT \"{c}\") / count(*) AS unique_rate, "
        f"CASE WHEN {_sql_id_name(repr(c.lower()))} THEN 'id_name' "
        f"WHEN {'true' if _APP_TYPES[c] == 'string' else 'false'} AND count(DISTINCT \"{c}\") / count(*) > 0.9 "
        f"THEN 'unique_text' END AS reason FROM loan_applications" for c in _UNPROTECTED) + ") WHERE reason IS NOT NULL"

_SQL_DATE = (r"CASE WHEN regexp_matches({x}, '^(\d{{4}}-\d{{2}}-\d{{2}}|\d{{4}}/\d{{2}}/\d{{2}}|\d{{4}}-\d{{2}}-\d{{2}} "
             r"\d{{2}}:\d{{2}}:\d{{2}})$') THEN try_strptime({x}, ['%Y-%m-%d', '%Y/%m/%d', '%Y-%m-%d %H:%M:%S']) END")

TIME_LEAK_SCREEN_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'post_event_name' AS reason, 'high' AS risk_level, NULL::DOUBLE AS later_share"
     for c in _UNPROTECTED if any(k in c.lower() for k in sc.POST_EVENT_NAMES)]
    + [f"SELECT column_name, reason, risk_level, later_share FROM (SELECT '{c}' AS column_name, 'later_than_observation' AS reason, 'medium' AS risk_level, "
       f"count(*) FILTER (WHERE t > o) / count(*) AS later_share, count(*) AS pairs FROM (SELECT "
       f"{_SQL_DATE.format(x=chr(34) + c + chr(34))} AS t, {_SQL_DATE.format(x='apply_date')} AS o "
       f"FROM loan_applications) WHERE t IS NOT NULL AND o IS NOT NULL) WHERE pairs > 10 AND later_share > 0.8"
       for c in _UNPROTECTED if _APP_TYPES[c] == "string" and not any(k in c.lower() for k in sc.POST_EVENT_NAMES)])
TIME_LEAK_SCREEN_SQL = ("SELECT column_name, reason, risk_level, later_share FROM (" + TIME_LEAK_SCREEN_SQL + ")")


def _sql_flag(c: str) -> str:
    return f"lower(trim({c})) IN ('yes', 'true', '1', '是')"


DICTIONARY_ROLES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM field_dictionary WHERE column_name IS NOT NULL AND trim(column_name) <> ''),
r AS (SELECT *, lower(column_name) AS n,
             coalesce(lower(trim(available_time)) IN ('after_loan', 'post_loan', '贷后'), false) AS post FROM d),
s AS (SELECT *, CASE WHEN {_sql_flag('is_label')} THEN 'label'
        WHEN {_sql_flag('is_id')} THEN CASE WHEN contains(n, 'customer') THEN 'customer_key'
             WHEN contains(n, 'account') THEN 'account_key' WHEN contains(n, 'loan') THEN 'loan_key' ELSE 'customer_key' END
        WHEN {_sql_flag('is_time')} THEN CASE WHEN contains(n, 'transaction') OR contains(n, 'txn')
             THEN 'transaction_time' ELSE 'observation_time' END
        WHEN {_sql_flag('is_sensitive')} THEN 'sensitive'
        WHEN post THEN CASE WHEN {_sql_any('n', sc.LEAKAGE_KEYWORDS)} THEN 'possible_leakage_feature' ELSE 'post_loan_feature' END
        ELSE 'normal' END AS role FROM r)
SELECT table_name, column_name, role,
       CASE WHEN role IN ('possible_leakage_feature', 'post_loan_feature') OR {_sql_any('n', sc.LEAKAGE_KEYWORDS)} THEN 'high'
            WHEN post THEN 'medium' ELSE 'normal' END AS risk_level,
       1.0 AS confidence, coalesce(business_meaning, column_cn_name) AS meaning
FROM s
"""

_DATASET_COLUMNS = ", ".join(f"('{t}', '{c}')" for t, schema in SCHEMAS.items() for c, _ in schema)

DICTIONARY_COVERAGE_SQL = f"""
WITH d AS (SELECT DISTINCT table_name, column_name FROM field_dictionary
           WHERE column_name IS NOT NULL AND trim(column_name) <> ''),
x AS (SELECT * FROM (VALUES {_DATASET_COLUMNS}) v(table_name, column_name)),
b AS (SELECT coalesce(d.table_name, x.table_name) AS table_name, coalesce(d.column_name, x.column_name) AS column_name,
             CASE WHEN d.column_name IS NOT NULL AND x.column_name IS NOT NULL THEN 'matched'
                  WHEN d.column_name IS NOT NULL THEN 'dictionary_only' ELSE 'dataset_only' END AS status,
             x.column_name IS NOT NULL AS in_data
      FROM d FULL OUTER JOIN x ON d.table_name = x.table_name AND d.column_name = x.column_name)
SELECT table_name, column_name, status,
       count(*) FILTER (WHERE status = 'matched') OVER (PARTITION BY table_name)
         / nullif(count(*) FILTER (WHERE in_data) OVER (PARTITION BY table_name), 0) AS coverage
FROM b
"""

_OTHER_LEAK = ("dpd", "催收", "还款结果", "结清", "核销", "风险结果", "collection", "writeoff", "settlement", "repay_result")
_ROLE_RULES = [
    ("n IN ('customer_id', 'cust_id', 'cid')", "customer_key", 0.95),
    ("n IN ('account_id', 'acct_id', 'acc_id')", "account_key", 0.95),
    ("n IN ('loan_id', 'loan_no')", "loan_key", 0.95),
    ("n IN ('bad_flag', 'label', 'target', 'is_default', 'is_overdue')", "label", 0.90),
    (_sql_any("n", ("bad", "default", "overdue", "逾期", "违约")), "possible_leakage_feature", 0.85),
    ("n IN ('apply_date', 'application_date', '申请日期')", "observation_time", 0.90),
    (_sql_any("n", ("transaction_time", "txn_time")), "transaction_time", 0.90),
    ("(suffix(n, '_date') OR suffix(n, '_time'))", "observation_time", 0.60),
    (_sql_any("n", ("amount", "amt")), "amount", 0.85),
    ("n IN ('debit_credit_flag', 'dc_flag', 'direction')", "direction", 0.90),
    (_sql_any("n", _OTHER_LEAK), "possible_leakage_feature", 0.80),
    ("(unique_rate > 0.95 AND data_type IN ('string', 'bigint'))", "customer_key", 0.50),
]

INFERRED_COLUMN_ROLES_SQL = f"""
WITH p AS ({pr_sql.COLUMN_PROFILE_SQL}),
q AS (SELECT table_name, column_name, lower(column_name) AS n, data_type, unique_rate FROM p),
r AS (SELECT table_name, column_name, n,
             CASE {" ".join(f"WHEN {c} THEN '{r}'" for c, r, _ in _ROLE_RULES)} ELSE 'normal' END AS role,
             CASE {" ".join(f"WHEN {c} THEN {v}" for c, _, v in _ROLE_RULES)} ELSE 0.70 END::DOUBLE AS confidence
      FROM q)
SELECT table_name, column_name, role, confidence,
       CASE WHEN role = 'possible_leakage_feature' OR {_sql_any('n', sc.LEAKAGE_KEYWORDS)} THEN 'high' ELSE 'normal' END
         AS risk_level
FROM r
"""

MERGED_COLUMN_ROLES_SQL = f"""
WITH d AS ({DICTIONARY_ROLES_SQL}), i AS ({INFERRED_COLUMN_ROLES_SQL}),
dp AS (SELECT table_name, column_name,
              arg_min(struct_pack(role := role, risk_level := risk_level, confidence := confidence),
                      (role IS NULL, role, risk_level IS NULL, risk_level, meaning IS NULL, meaning)) AS s
       FROM d GROUP BY 1, 2)
SELECT table_name, column_name, s.role AS role, s.risk_level AS risk_level, s.confidence::DOUBLE AS confidence,
       true AS from_dictionary FROM dp
UNION ALL
SELECT i.table_name, i.column_name, i.role, i.risk_level, i.confidence, false AS from_dictionary
FROM i ANTI JOIN dp USING (table_name, column_name)
"""

FEATURE_SCREEN_SQL = f"""
WITH f AS (
  SELECT column_name, 'leakage' AS category, 0 AS o, risk_level FROM ({LABEL_LEAK_SCREEN_SQL})
  UNION ALL SELECT column_name, 'id_field', 1, risk_level FROM ({ID_COLUMN_SCREEN_SQL})
  UNION ALL SELECT column_name, 'high_missing', 2, risk_level FROM ({SPARSE_COLUMN_SCREEN_SQL})
  UNION ALL SELECT column_name, 'time_leakage', 3, risk_level FROM ({TIME_LEAK_SCREEN_SQL})),
g AS (SELECT column_name, list(category ORDER BY o) AS categories,
             max(CASE risk_level WHEN 'high' THEN 2 WHEN 'medium' THEN 1 END) AS r FROM f GROUP BY 1),
c AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in _APP_COLS)}) v(column_name))
SELECT c.column_name,
       CASE WHEN c.column_name IN {tuple(SCREEN_PROTECTED)} THEN 'protected'
            WHEN g.column_name IS NOT NULL THEN 'flagged' ELSE 'safe' END AS status,
       coalesce(g.categories, []::VARCHAR[]) AS categories,
       CASE g.r WHEN 2 THEN 'high' WHEN 1 THEN 'medium' END AS risk_level,
       (SELECT coalesce(max(risk_level = 'high'), false) FROM f) AS needs_review
FROM c LEFT JOIN g USING (column_name)
"""
