"""Feature screening: columns that leak the label, act as identifiers, are
mostly missing, or are dated after the observation.

Name rules run as Spark expressions over a small table of column names;
value rules are one aggregation over the data for all columns together.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.exprs import col, count_where, ratio_or_null, with_scalars
from riskloom.functions.parsing import parse_date_text
from riskloom.operators.cleaning import missing_rates
from riskloom.operators.profiling import long_values

# Name fragments that suggest a column records the loan outcome, in priority order.
LEAKAGE_KEYWORDS = ("bad", "overdue", "default", "dpd", "逾期", "违约", "催收", "还款结果", "结清", "核销", "风险结果",
                    "collection", "writeoff", "settlement", "repay_result")

# Identifier-like names: exact, prefix, suffixes and contained fragments.
ID_EXACT = ("id",)
ID_PREFIXES = ("id_",)
ID_SUFFIXES = ("_id", "_key", "_no", "_num", "编号", "号码")
ID_CONTAINS = ("customer_id", "account_id", "loan_id", "app_id")

# Names of dates that only exist after the loan event.
POST_EVENT_NAMES = ("还款日期", "结清日期", "催收日期", "核销日期", "repay_date", "settle_date", "close_date",
                    "collection_date", "end_date", "maturity_date", "completion_date")

SCREEN_CATEGORIES = ("leakage", "id_field", "high_missing", "time_leakage")


def column_names(df: DataFrame) -> DataFrame:
    """(column_name, position, data_type) of a table, as a small DataFrame."""
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, data_type string")


def first_keyword(name: Column, keywords: Sequence[str]) -> Column:
    """The first keyword (in list order) contained in ``name``, else null."""
    return F.coalesce(*[F.when(name.contains(k), F.lit(k)) for k in keywords], F.lit(None).cast("string"))


def is_id_name(name: Column) -> Column:
    checks = ([name == e for e in ID_EXACT] + [name.startswith(p) for p in ID_PREFIXES]
              + [name.endswith(s) for s in ID_SUFFIXES] + [name.contains(c) for c in ID_CONTAINS])
    return reduce(lambda a, b: a | b, checks)


def label_leak_screen(df: DataFrame, label: str = "bad_flag", keywords: Sequence[str] = LEAKAGE_KEYWORDS) -> DataFrame:
    """Columns other than the label whose lower-cased name holds a leakage keyword (risk high)."""
    names = column_names(df).where(F.col("column_name") != label)
    hit = names.select("column_name", first_keyword(F.lower("column_name"), keywords).alias("keyword"))
    return hit.where(F.col("keyword").isNotNull()).select("column_name", "keyword", F.lit("high").alias("risk_level"))


def id_column_screen(df: DataFrame, protected: Sequence[str], unique_threshold: float = 0.9) -> DataFrame:
    """ID-like names (high) or text columns with near-unique values (medium), with their unique rate."""
    names = column_names(df).where(~F.col("column_name").isin(*protected))
    text = F.col("data_type") == "string"
    asked = names.where(is_id_name(F.lower("column_name")) | text).select("column_name", text.alias("_text"))
    columns = [r.column_name for r in asked.collect()]
    values = long_values("t", df, columns) if columns else df.sparkSession.createDataFrame(
        [], "column_name string, value string")
    counts = values.groupBy("column_name").agg(
        ratio_or_null(F.count_distinct("value"), F.count(F.lit(1))).alias("unique_rate"))
    rates = asked.join(counts, "column_name", "left")
    name = F.lower("column_name")
    flagged = rates.select(
        "column_name", "unique_rate",
        F.when(is_id_name(name), F.lit("id_name"))
        .when(F.col("_text") & (F.col("unique_rate") > unique_threshold), F.lit("unique_text")).alias("reason"))
    out = flagged.where(F.col("reason").isNotNull())
    return out.select("column_name", "reason",
                      F.when(F.col("reason") == "id_name", "high").otherwise("medium").alias("risk_level"),
                      "unique_rate")


def sparse_column_screen(df: DataFrame, protected: Sequence[str], threshold: float = 0.3) -> DataFrame:
    """Unprotected columns whose unrounded missing rate reaches the threshold (risk medium)."""
    rates = missing_rates(df)
    out = rates.where((F.col("missing_rate") >= threshold) & ~F.col("column_name").isin(*protected))
    return out.select("column_name", "missing_rate", F.lit("medium").alias("risk_level"))


def _as_time(df: DataFrame, name: str) -> Column | None:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_date_text(col(name))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return col(name).cast("timestamp_ntz")
    return None


def time_leak_screen(df: DataFrame, observation: str, protected: Sequence[str], min_pairs: int = 10,
                     later_threshold: float = 0.8) -> DataFrame:
    """Post-event date names (high), else text or time columns mostly later than the observation (medium)."""
    names = column_names(df).where(~F.col("column_name").isin(*protected))
    by_name = names.select("column_name", first_keyword(F.lower("column_name"), POST_EVENT_NAMES).alias("_hit"))
    by_name = by_name.where(F.col("_hit").isNotNull()).select(
        "column_name", F.lit("post_event_name").alias("reason"), F.lit("high").alias("risk_level"),
        F.lit(None).cast("double").alias("later_share"))
    name_hits = {c for c in df.columns if any(k in c.lower() for k in POST_EVENT_NAMES)}
    obs = _as_time(df, observation) if observation in df.columns else None
    candidates = [c for c in df.columns if c not in protected and c not in name_hits and _as_time(df, c) is not None]
    if obs is None or not candidates:
        return by_name
    aggs = []
    for i, c in enumerate(candidates):
        t = _as_time(df, c)
        both = t.isNotNull() & obs.isNotNull()
        aggs += [count_where(both).alias(f"_p{i}"), count_where(both & (t > obs)).alias(f"_l{i}")]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("_p"), F.col(f"_l{i}").alias("_l"))
                      for i, c in enumerate(candidates)])
    shares = df.agg(*aggs).select(F.inline(pairs)).select(
        "column_name", "_p", ratio_or_null(F.col("_l"), F.col("_p")).alias("later_share"))
    by_value = shares.where((F.col("_p") > min_pairs) & (F.col("later_share") > later_threshold)).select(
        "column_name", F.lit("later_than_observation").alias("reason"), F.lit("medium").alias("risk_level"),
        "later_share")
    return by_name.unionByName(by_value)


def feature_screen(df: DataFrame, protected: Sequence[str], leakage: DataFrame, ids: DataFrame,
                   sparse: DataFrame, time_leaks: DataFrame) -> DataFrame:
    """Stack the findings per column: status, ordered categories, highest risk, and the review flag."""
    findings = reduce(lambda a, b: a.unionByName(b), [
        frame.select("column_name", F.lit(cat).alias("category"), F.lit(i).alias("_order"), "risk_level")
        for i, (cat, frame) in enumerate(zip(SCREEN_CATEGORIES, (leakage, ids, sparse, time_leaks)))])
    per = findings.groupBy("column_name").agg(
        F.array_sort(F.collect_set(F.struct("_order", "category"))).alias("_cats"),
        F.max(F.when(F.col("risk_level") == "high", 2).when(F.col("risk_level") == "medium", 1)).alias("_risk"))
    review = findings.agg(F.coalesce(F.max(F.col("risk_level") == "high"), F.lit(False)).alias("needs_review"))
    names = column_names(df).join(per, "column_name", "left")
    out = with_scalars(names, review)
    status = (F.when(F.col("column_name").isin(*protected), "protected")
              .when(F.col("_cats").isNotNull(), "flagged").otherwise("safe"))
    categories = F.coalesce(F.transform("_cats", lambda s: s["category"]), F.array().cast("array<string>"))
    risk = F.when(F.col("_risk") == 2, "high").when(F.col("_risk") == 1, "medium")
    return out.orderBy("position").select("column_name", status.alias("status"), categories.alias("categories"),
                                          risk.alias("risk_level"), "needs_review")


def flagged_columns(screen: DataFrame) -> list[str]:
    """Names of the flagged columns of a screen result (one row per column, so small)."""
    return [r.column_name for r in screen.where(F.col("status") == "flagged").select("column_name").collect()]
