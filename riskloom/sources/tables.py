"""Reading the landing tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The credit-risk landing tables this library works on.
APPLICATION_TABLE = "loan_applications"
TRANSACTION_TABLE = "account_txns"
SCORE_TABLE = "score_log"
CUSTOMER_TABLE = "customer_info"
DICTIONARY_TABLE = "field_dictionary"
DATA_TABLES = (APPLICATION_TABLE, TRANSACTION_TABLE, SCORE_TABLE, CUSTOMER_TABLE)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, limit: int | None = None) -> DataFrame:
    """One Parquet table of a data folder; Spark prunes columns and pushes filters.

    ``limit`` reads only the first rows, for a preview.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.limit(limit) if limit is not None else df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a result table to a new location as Parquet (default) or CSV with a header; returns it read back.

    The write fails rather than replace anything already at ``path``, so an
    input table is never overwritten.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
        return df.sparkSession.read.option("header", True).option("escape", '"').csv(path)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_tables(spark: SparkSession, data_dir: str, names=DATA_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}

# Declared columns of the landing tables, in order, with their SQL types.
APPLICATION_SCHEMA = (
    ("application_id", "bigint"), ("customer_id", "string"), ("account_id", "string"), ("loan_id", "string"),
    ("apply_date", "string"), ("age", "bigint"), ("income", "double"), ("loan_amount", "double"),
    ("loan_term", "bigint"), ("credit_score", "bigint"), ("monthly_debt", "double"), ("employment_years", "string"),
    ("education", "string"), ("marital_status", "string"), ("housing_status", "string"), ("app_channel", "string"),
    ("region_code", "string"), ("mobile", "string"), ("id_number", "string"), ("prior_overdue_count", "bigint"),
    ("bureau_inquiries_6m", "double"), ("product_code", "string"), ("dpd_30", "bigint"), ("overdue_days", "bigint"),
    ("settle_date", "string"), ("last_review_date", "string"), ("remark", "string"), ("bad_flag", "bigint"),
)
TRANSACTION_SCHEMA = (
    ("txn_id", "string"), ("account_id", "string"), ("customer_id", "string"), ("txn_time", "string"),
    ("txn_amount", "double"), ("dc_flag", "string"), ("channel", "string"), ("merchant_category", "string"),
    ("balance_after_txn", "double"), ("record_type", "string"), ("memo", "string"), ("ingest_ts", "timestamp"),
)
SCORE_SCHEMA = (
    ("score_id", "bigint"), ("application_id", "bigint"), ("model_name", "string"), ("scored_at", "timestamp"),
    ("score", "double"),
)
CUSTOMER_SCHEMA = (
    ("customer_id", "string"), ("full_name", "string"), ("gender", "string"), ("birth_date", "string"),
    ("mobile", "string"), ("id_number", "string"), ("email", "string"), ("city", "string"), ("occupation", "string"),
    ("home_address", "string"), ("registered_at", "timestamp"),
)
SCHEMAS = {APPLICATION_TABLE: APPLICATION_SCHEMA, TRANSACTION_TABLE: TRANSACTION_SCHEMA, SCORE_TABLE: SCORE_SCHEMA,
           CUSTOMER_TABLE: CUSTOMER_SCHEMA}


def ddl(schema) -> str:
    """Spark DDL string of a declared schema (timestamps without time zone)."""
    return ", ".join(f"`{n}` {'timestamp_ntz' if t == 'timestamp' else t}" for n, t in schema)
