"""Quality checks of a modelling table: duplicates, missing values, outliers,
type mismatches, label and keys, and the combined 0-100 score.

Each check returns a small DataFrame. Column-wise checks compute every
column in one aggregation and unpivot the result, so the number of passes
does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.exprs import col, count_where, is_numeric, ratio_or_null, with_scalars
from riskloom.functions.parsing import is_decimal_text, parse_date_text
from riskloom.functions.stats import exact_quantiles
from riskloom.operators.profiling import long_values

KEY_ROLES_CHECKED_FOR_UNIQUENESS = ("id_col", "customer_key", "account_key")


def _spark(df: DataFrame):
    return df.sparkSession


def _rows_to_long(one_row: DataFrame, names: Sequence[str], fields: Mapping[str, str]) -> DataFrame:
    """Turn a one-row frame with ``<field><i>`` columns into one row per name."""
    structs = [F.struct(F.lit(n).alias("column_name"), *[F.col(f"{p}{i}").alias(f) for f, p in fields.items()])
               for i, n in enumerate(names)]
    return one_row.select(F.inline(F.array(*structs)))


def duplicate_stats(df: DataFrame, key_columns: Sequence[str] = ()) -> DataFrame:
    """Surplus rows (rows minus distinct values) over all columns and per key column.

    Nulls compare equal. Key columns the table lacks give no row.
    """
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    checks = [("all_columns", list(df.columns))] + [(k, [k]) for k in key_columns if k in df.columns]
    parts = []
    for name, cols in checks:
        distinct = df.select(*[col(c) for c in cols]).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
        parts.append(with_scalars(rows, distinct).select(
            F.lit(name).alias("check"), (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("surplus_rows"),
            F.col("_rows")))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("check", "surplus_rows", ratio_or_null(F.col("surplus_rows"), F.col("_rows"))
                      .alias("surplus_rate"))


def missing_stats(df: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per column missing count, rate and band, with the missing rate over all cells."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[count_where(col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    total = reduce(lambda a, b: a + b, [F.col(f"_m{i}") for i in range(len(df.columns))])
    one = one.withColumn("_total", total)
    long = with_scalars(_rows_to_long(one, df.columns, {"missing_count": "_m"}), one.select("_rows", "_total"))
    rate = ratio_or_null(F.col("missing_count"), F.col("_rows"))
    return long.select(
        "column_name", F.col("missing_count").cast("bigint"), rate.alias("missing_rate"),
        F.when(F.col("missing_count") == 0, "none").when(rate < 0.05, "low").when(rate >= threshold, "high")
        .otherwise("medium").alias("band"),
        ratio_or_null(F.col("_total"), F.col("_rows") * F.lit(len(df.columns))).alias("overall_missing_rate"))


def default_outlier_columns(df: DataFrame, protected: Sequence[str]) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in protected]


def _band(rate):
    return F.when(rate > 0.1, "high").when(rate > 0.01, "medium").otherwise("low")


def _outlier_counts(df: DataFrame, columns: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Count values strictly outside per-column bounds; ``bounds`` has one row per column."""
    long = long_values("t", df, columns, as_type="double").where(F.col("value").isNotNull())
    joined = long.join(F.broadcast(bounds), "column_name")
    return joined.groupBy("column_name").agg(
        count_where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("outlier_count"),
        F.count(F.lit(1)).alias("_n"))


def outlier_bounds_iqr(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per column exact q1, q3 and the bounds q1 - k*IQR, q3 + k*IQR (all-null columns absent)."""
    long = long_values("t", df, columns, as_type="double")
    q = exact_quantiles(long, "value", [0.25, 0.75], ["column_name"], names=["q1", "q3"])
    iqr = F.col("q3") - F.col("q1")
    return q.select("column_name", (F.col("q1") - F.lit(k) * iqr).alias("lower"),
                    (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def outliers_iqr(df: DataFrame, columns: Sequence[str] | None = None,
                 protected: Sequence[str] = ("bad_flag", "application_id"), k: float = 1.5) -> DataFrame:
    """IQR outlier bounds, counts, rates and bands per numeric column."""
    columns = list(columns or default_outlier_columns(df, protected))
    bounds = outlier_bounds_iqr(df, columns, k)
    counts = _outlier_counts(df, columns, bounds)
    out = bounds.join(counts, "column_name")
    rate = ratio_or_null(F.col("outlier_count"), F.col("_n"))
    return out.select("column_name", "lower", "upper", "outlier_count", rate.alias("outlier_rate"),
                      _band(rate).alias("band"))


def outliers_zscore(df: DataFrame, columns: Sequence[str] | None = None,
                    protected: Sequence[str] = ("bad_flag", "application_id"), z: float = 3.0) -> DataFrame:
    """Mean +- z sample standard deviations: bounds, counts, rates and bands per numeric column."""
    columns = list(columns or default_outlier_columns(df, protected))
    long = long_values("t", df, columns, as_type="double").where(F.col("value").isNotNull())
    m = long.groupBy("column_name").agg(F.avg("value").alias("_mean"), F.stddev_samp("value").alias("_std"))
    bounds = m.select("column_name", (F.col("_mean") - F.lit(z) * F.col("_std")).alias("lower"),
                      (F.col("_mean") + F.lit(z) * F.col("_std")).alias("upper"))
    counts = _outlier_counts(df, columns, bounds)
    out = bounds.join(counts, "column_name")
    rate = ratio_or_null(F.col("outlier_count"), F.col("_n"))
    return out.select("column_name", "lower", "upper", "outlier_count", rate.alias("outlier_rate"),
                      _band(rate).alias("band"))


def type_mismatches(df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Text columns whose trimmed values mostly read as numbers (else dates), with the conversion rate."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not texts:
        return _spark(df).createDataFrame([], "column_name string, suggested_type string, conversion_rate double")
    aggs = []
    for i, c in enumerate(texts):
        present = col(c).isNotNull() & (F.trim(col(c)) != "")
        aggs += [count_where(present).alias(f"_v{i}"),
                 count_where(present & is_decimal_text(col(c))).alias(f"_n{i}"),
                 count_where(present & parse_date_text(col(c), trim=True).isNotNull()).alias(f"_d{i}")]
    long = _rows_to_long(df.agg(*aggs), texts, {"values": "_v", "numeric": "_n", "dates": "_d"})
    num_rate = ratio_or_null(F.col("numeric"), F.col("values"))
    date_rate = ratio_or_null(F.col("dates"), F.col("values"))
    out = long.where(F.col("values") > 0).select(
        "column_name",
        F.when(num_rate > threshold, "double").when(date_rate > threshold, "timestamp").alias("suggested_type"),
        F.when(num_rate > threshold, num_rate).otherwise(date_rate).alias("conversion_rate"))
    return out.where(F.col("suggested_type").isNotNull())


def label_quality(df: DataFrame, label: str = "bad_flag", low: float = 0.01, high: float = 0.5) -> DataFrame:
    """Classes, missing labels, positive count and rate (larger of exactly two values), and warnings."""
    schema = ("n_classes bigint, missing_count bigint, positive_count bigint, positive_rate double, "
              "warnings array<string>")
    if label not in df.columns:
        return _spark(df).createDataFrame([(None, None, None, None, ["no_label_column"])], schema)
    lab = col(label)
    classes = df.where(lab.isNotNull()).groupBy(lab.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    cls = classes.agg(F.count(F.lit(1)).alias("n_classes"), F.max_by("_c", "_v").alias("_top_count"),
                      F.sum("_c").alias("_labelled"))
    missing = df.agg(count_where(lab.isNull()).alias("missing_count"))
    j = with_scalars(missing, cls)
    two = F.col("n_classes") == 2
    pos = F.when(two, F.col("_top_count")).cast("bigint")
    rate = F.when(two, ratio_or_null(F.col("_top_count"), F.col("_labelled")))
    warnings = F.filter(F.array(
        F.when(F.col("n_classes") > 2, F.lit("more_than_two_classes")),
        F.when(F.col("n_classes") < 2, F.lit("fewer_than_two_classes")),
        F.when(rate < low, F.lit("positive_rate_below_0_01")),
        F.when(rate > high, F.lit("positive_rate_above_0_5")),
        F.when(F.col("missing_count") > 0, F.lit("missing_labels")),
    ), lambda x: x.isNotNull())
    return j.select(F.col("n_classes").cast("bigint"), F.col("missing_count").cast("bigint"),
                    pos.alias("positive_count"), rate.alias("positive_rate"), warnings.alias("warnings"))


def key_quality(df: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Per key column: missing count, distinct count and rate, and the two warnings."""
    present = [(k, r) for k, r in keys.items() if k in df.columns]
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    parts = []
    for key, role in present:
        stats = df.agg(count_where(col(key).isNull()).alias("missing_count"),
                       F.count_distinct(col(key)).alias("distinct_count"))
        parts.append(with_scalars(stats, rows).select(F.lit(key).alias("key_column"), F.lit(role).alias("role"),
                                                      "missing_count", "distinct_count", "_rows"))
    if not parts:
        return _spark(df).createDataFrame([], "key_column string, role string, missing_count bigint, "
                                              "distinct_count bigint, distinct_rate double, warn_missing boolean, "
                                              "warn_not_unique boolean")
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select(
        "key_column", "role", F.col("missing_count").cast("bigint"), F.col("distinct_count").cast("bigint"),
        ratio_or_null(F.col("distinct_count"), F.col("_rows")).alias("distinct_rate"),
        (F.col("missing_count") > 0).alias("warn_missing"),
        (F.col("role").isin(*KEY_ROLES_CHECKED_FOR_UNIQUENESS) & (F.col("distinct_count") < F.col("_rows")))
        .alias("warn_not_unique"))


def table_quality_score(duplicates: DataFrame, missing: DataFrame, outliers: DataFrame, mismatches: DataFrame,
                        label: DataFrame, keys: DataFrame) -> DataFrame:
    """Combine the six analyses into a 0-100 score and a review flag."""
    dup = duplicates.where(F.col("check") == "all_columns").agg(
        F.max("surplus_rows").alias("_surplus"), F.max("surplus_rate").alias("_dup_rate"))
    mis = missing.agg(F.max("overall_missing_rate").alias("_overall"), count_where(F.col("band") == "high")
                      .alias("_high_missing"))
    out = outliers.agg(count_where(F.col("outlier_rate") > 0.1).alias("_outlier_cols"))
    typ = mismatches.agg(F.count(F.lit(1)).alias("_mismatches"))
    lab = label.agg(F.coalesce(F.sum(F.size("warnings")), F.lit(0)).alias("_label_warnings"))
    key = keys.agg(F.coalesce(F.sum(F.least(
        (F.col("warn_missing").cast("int") + F.col("warn_not_unique").cast("int")) * 5, F.lit(10))), F.lit(0))
        .alias("_key_deduction"))
    j = reduce(with_scalars, [dup, mis, out, typ, lab, key])
    dup_rate = F.coalesce(F.col("_dup_rate"), F.lit(0.0))
    overall = F.coalesce(F.col("_overall"), F.lit(0.0))
    deduction = (
        F.when(dup_rate > 0.1, 20).when(dup_rate > 0.01, 10).when(dup_rate > 0, 5).otherwise(0)
        + F.when(overall > 0.2, 20).when(overall > 0.05, 10).otherwise(0)
        + F.least(F.col("_high_missing") * 3, F.lit(15))
        + F.least(F.col("_outlier_cols") * 5, F.lit(15))
        + F.least(F.col("_mismatches") * 3, F.lit(10))
        + F.least(F.col("_label_warnings") * 5, F.lit(15))
        + F.col("_key_deduction")
    )
    score = F.greatest(F.lit(100) - deduction, F.lit(0)).cast("bigint")
    return j.select(score.alias("score"), F.col("_surplus"), F.col("_high_missing")).select(
        "score", ((F.col("score") < 80) | (F.coalesce(F.col("_surplus"), F.lit(0)) > 0)
                  | (F.col("_high_missing") > 0)).alias("needs_review"))
