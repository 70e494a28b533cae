"""Column profiles of any number of tables.

Tables are unpivoted to (column, value) rows, so one aggregation covers
every column whatever the table width, and distinct counts run as a single
distinct aggregate keyed by (column, value), which Spark spreads across the
cluster. Exact quartiles come from :func:`riskloom.functions.stats.exact_quantiles`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.exprs import col, count_where, is_numeric, ratio_or_null, type_name
from riskloom.functions.stats import exact_quantiles
from riskloom.session import materialize, tasks_for


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def long_values(table: str, df: DataFrame, columns: Sequence[str] | None = None, as_type: str = "string",
                ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` of ``df`` to (table_name, column_name, value) rows, nulls kept."""
    columns = list(columns if columns is not None else df.columns)
    casted = df.select(*[col(i).alias(f"_id{k}") for k, i in enumerate(ids)],
                       *[col(c).cast(as_type).alias(f"_c{k}") for k, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{k}").alias("value"))
                      for k, c in enumerate(columns)])
    # A table may have no column of the wanted kind; an empty array needs its type named.
    pairs = pairs.cast(f"array<struct<column_name: string, value: {as_type}>>")
    out = casted.select(*[F.col(f"_id{k}") for k in range(len(ids))], F.inline(pairs))
    return out.select(F.lit(table).alias("table_name"), *[F.col(f"_id{k}").alias(i) for k, i in enumerate(ids)],
                      "column_name", "value")


def schema_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = [(t, f.name, i + 1, type_name(f.dataType)) for t, df in tables.items()
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position bigint, data_type string")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): position, declared type, rows, missing count and rate, distinct count, unique rate."""
    parts = []
    for name, df in tables.items():
        long = long_values(name, df)
        parts.append(long.groupBy("table_name", "column_name").agg(
            F.count(F.lit(1)).alias("row_count"),
            count_where(F.col("value").isNull()).alias("missing_count"),
            F.count_distinct("value").alias("distinct_count"),
        ))
    stats = _union(parts)
    out = schema_rows(tables).join(stats, ["table_name", "column_name"], "left")
    return out.select(
        "table_name", "column_name", "position", "data_type",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("missing_count", F.lit(0)).cast("bigint").alias("missing_count"),
        ratio_or_null(F.col("missing_count"), F.col("row_count")).alias("missing_rate"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        ratio_or_null(F.col("distinct_count"), F.col("row_count")).alias("unique_rate"),
    )


def numeric_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per numeric column: count, mean, sample std, extremes and exact quartiles of non-null values.

    The data is read once into a value histogram per column (map-side
    combined); moments, extremes and quartiles all come from that histogram.
    The spread is taken about the column minimum, which keeps full precision
    for large-magnitude values such as numeric ids.
    """
    parts = []
    for name, df in tables.items():
        nums = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
        if nums:
            parts.append(long_values(name, df, nums, as_type="double"))
    keys = ["table_name", "column_name"]
    long = _union(parts).where(F.col("value").isNotNull())
    hist = materialize(long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c")), "numeric_histogram")
    lo = hist.groupBy(*keys).agg(F.min("value").alias("_lo"))
    shifted = hist.join(F.broadcast(lo), keys).withColumn("_d", F.col("value") - F.col("_lo"))
    c, d = F.col("_c"), F.col("_d")
    moments = shifted.groupBy(*keys).agg(
        F.sum(c).alias("n_values"), F.first("_lo").alias("min"), F.max("value").alias("max"),
        F.sum(c * d).alias("_s1"), F.sum(c * d * d).alias("_s2"))
    n = F.col("n_values")
    mean_d = F.col("_s1") / n
    var = (F.col("_s2") - F.col("_s1") * mean_d) / (n - 1)
    moments = moments.select(*keys, "n_values", (F.col("min") + mean_d).alias("mean"),
                             F.when(n > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("std"), "min", "max")
    quarts = exact_quantiles(hist.select(*keys, "value", "_c"), "value", [0.25, 0.5, 0.75], keys,
                             names=["q25", "median", "q75"], weight_col="_c", materialize=False).drop("n")
    schema = schema_rows(tables)
    numeric_cols = schema.where(F.col("data_type").isin("bigint", "double", "int", "smallint", "tinyint", "float")
                                | F.col("data_type").startswith("decimal"))
    out = numeric_cols.join(moments, keys, "left").join(quarts, keys, "left")
    return out.select("table_name", "column_name", F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
                      "mean", "std", "min", "max", "q25", "median", "q75")


def top_values(tables: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """Per text column: the ``k`` most frequent values (ties by value) and the mean value length.

    Distinct values are counted once, by more tasks for larger ``tables``, which must be stored ones.
    """
    parts, tasks = [], 0
    for name, df in tables.items():
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if texts:
            parts.append(long_values(name, df, texts))
            tasks += tasks_for(df)
    counts = (_union(parts).where(F.col("value").isNotNull())
              .groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    counts = materialize(counts, "value_counts", tasks)
    lengths = counts.groupBy("table_name", "column_name").agg(
        (F.sum(F.length("value") * F.col("count")) / F.sum("count")).alias("mean_length"))
    rank = Window.partitionBy("table_name", "column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    top = counts.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
    out = top.join(lengths, ["table_name", "column_name"])
    return out.select("table_name", "column_name", F.col("rank").cast("bigint"), "value", "count", "mean_length")


def mask_value(value) -> "F.Column":
    """Keep values of at most 20 characters; otherwise first 6 + ``***`` + last 4."""
    v = value if not isinstance(value, str) else F.col(value)
    return F.when(F.length(v) <= 20, v).otherwise(F.concat(F.substring(v, 1, 6), F.lit("***"), F.right(v, F.lit(4))))


def masked_samples(tables: Mapping[str, DataFrame], orders: Mapping[str, Sequence[str]], k: int = 5) -> DataFrame:
    """First ``k`` non-null values of each text column in the given row order, long values masked."""
    parts = []
    for name, df in tables.items():
        texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not texts:
            continue
        order = list(orders.get(name) or [df.columns[0]])
        long = long_values(name, df, texts, ids=order).where(F.col("value").isNotNull())
        w = Window.partitionBy("table_name", "column_name").orderBy(*[F.col(c).asc_nulls_last() for c in order],
                                                                    F.col("value"))
        parts.append(long.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= k)
                     .select("table_name", "column_name", "sample_rank", "value"))
    out = _union(parts)
    return out.select("table_name", "column_name", F.col("sample_rank").cast("bigint"),
                      mask_value(F.col("value")).alias("sample"))


def feature_profile(features: DataFrame, exclude: Sequence[str] = ("account_id", "transaction_date"),
                    zero_flag: float = 0.9, missing_flag: float = 0.5) -> DataFrame:
    """Per feature: missing and zero rates, distinct count, mean, std, extremes, and two flags.

    Values are told apart, and from zero, after rounding to 6 decimals, so that the order in which a day's
    amounts were summed makes no difference.
    """
    names = [c for c in features.columns if c not in exclude]
    long = long_values("features", features, names, as_type="double").withColumnRenamed("column_name", "feature")
    rounded = F.round("value", 6) + F.lit(0.0)              # -0.0 and 0.0 are one value
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_rows"),
        count_where(F.col("value").isNull()).alias("_missing"),
        F.count_distinct(rounded).alias("distinct_count"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        count_where(rounded == 0).alias("_zeros"),
    )
    out = stats.select(
        "feature", ratio_or_null(F.col("_missing"), F.col("_rows")).alias("missing_rate"), "distinct_count",
        "mean", "std", "min", "max", ratio_or_null(F.col("_zeros"), F.col("_rows")).alias("zero_rate"))
    return out.select("feature", "missing_rate", "distinct_count", "mean", "std", "min", "max", "zero_rate",
                      (F.col("zero_rate") > zero_flag).alias("high_zero"),
                      (F.col("missing_rate") > missing_flag).alias("high_missing"))


def approx_column_profile(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact row and missing counts with HLL distinct estimates per column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(count_where(col(c).isNull()).alias(f"_m{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(col(c).cast("string"), lg_config_k)).alias(f"_d{i}"))
    one = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("m"), F.col(f"_d{i}").alias("d"))
                      for i, c in enumerate(df.columns)])
    long = one.select(F.col("_rows"), F.inline(pairs))
    rows = F.col("_rows").cast("double")
    return long.select("column_name", rows.alias("row_count"), F.col("m").cast("double").alias("missing_count"),
                       F.col("d").cast("double").alias("distinct_estimate"),
                       (F.col("d") / rows).alias("unique_rate_estimate"))


def feature_correlations(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of numeric columns without nulls, null where a column never varies.

    Columns are standardised first, so that neither their scale nor a large mean costs digits. The matrix
    has one row per feature, whatever the size of ``table``; ``table`` is read twice.
    """
    names = sorted(features)
    stats = table.agg(*[f(col(c).cast("double")).alias(f"{k}{i}") for i, c in enumerate(names) for k, f in (
        ("mean", F.avg), ("std", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    varying = [i for i in range(len(names)) if stats[f"low{i}"] != stats[f"high{i}"] and stats[f"std{i}"]]
    place, matrix = {names[i]: k for k, i in enumerate(varying)}, None
    if varying:
        scaled = F.array(*[(col(names[i]).cast("double") - stats[f"mean{i}"]) / stats[f"std{i}"] for i in varying])
        matrix = Correlation.corr(table.select(array_to_vector(scaled).alias("v")), "v").first()[0].toArray()
    rows = [(a, b, float(matrix[place[a], place[b]]) if a in place and b in place else None)
            for a, b in combinations(names, 2)]
    return table.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, correlation double")
