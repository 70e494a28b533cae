"""Cleaning steps, the recommended plan, and the logged executor.

Row-level steps are single DataFrame transformations. Fill values and bounds
are computed by aggregations and attached as one-row broadcasts, so a step
never needs the data on the driver. De-duplication per key uses ``min_by`` /
``max_by`` aggregates, which combine on the map side, so one key holding a
large share of the rows never lands whole in one task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.exprs import col, count_where, is_numeric, ratio_or_null, with_scalars
from riskloom.functions.parsing import is_decimal_text, parse_date_text, parse_decimal_text
from riskloom.functions.stats import exact_quantiles
from riskloom.operators.profiling import long_values

log = logging.getLogger(__name__)

UNKNOWN = "UNKNOWN"

PLAN_SCHEMA = ("priority bigint, action string, column_name string, fill string, lower double, upper double, "
               "target_type string")
LOG_SCHEMA = ("step_no bigint, action string, column_name string, status string, rows_before bigint, "
              "rows_after bigint, columns_before bigint, columns_after bigint")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows (nulls equal)."""
    return df.dropDuplicates()


def dedupe_keys(df: DataFrame, keys: Sequence[str], keep: str = "first", order: str | None = None) -> DataFrame:
    """One row per key (null keys form one group).

    ``keep='first'`` keeps the row with the smallest ``order`` value, ``'last'``
    the largest; ``'none'`` drops every row whose key repeats. Rows tied on
    ``order`` must be identical copies.
    """
    keys = list(keys)
    order = order or df.columns[0]
    if keep == "none":
        counts = df.groupBy(*[col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(
            F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
        cond = reduce(lambda a, b: a & b, [col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
        return df.join(counts, cond, "left_semi")
    picker = F.min_by if keep == "first" else F.max_by
    row = F.struct(*[col(c).alias(c) for c in df.columns])
    picked = df.groupBy(*[col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(picker(row, col(order)).alias("_r"))
    return picked.select(*[F.col("_r")[c].alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, key: str, time: str, tie: str) -> DataFrame:
    """Each key's row with the latest parsed ``time`` (undated rows rank lowest), ties to the largest ``tie``."""
    dtype = df.schema[time].dataType
    ts = parse_date_text(col(time)) if isinstance(dtype, T.StringType) else col(time).cast("timestamp_ntz")
    rank_key = F.struct(ts.isNotNull().alias("_dated"), F.coalesce(ts, F.lit("0001-01-01").cast("timestamp_ntz"))
                        .alias("_ts"), col(tie).alias("_tie"))
    row = F.struct(*[col(c).alias(c) for c in df.columns])
    picked = df.where(col(key).isNotNull()).groupBy(col(key).alias("_k")).agg(F.max_by(row, rank_key).alias("_r"))
    return picked.select(*[F.col("_r")[c].alias(c) for c in df.columns])


def missing_rates(df: DataFrame) -> DataFrame:
    """Per column missing rate (column_name, missing_rate)."""
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[count_where(col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("_m"))
                      for i, c in enumerate(df.columns)])
    return one.select("_rows", F.inline(pairs)).select(
        "column_name", ratio_or_null(F.col("_m"), F.col("_rows")).alias("missing_rate"))


def sparse_column_decisions(df: DataFrame, threshold: float = 0.3, protected: Sequence[str] = ()) -> DataFrame:
    """Per column missing rate and whether it is dropped (rate >= threshold, unprotected)."""
    return missing_rates(df).select(
        "column_name", "missing_rate",
        ((F.col("missing_rate") >= threshold) & ~F.col("column_name").isin(*protected)).alias("dropped"))


def constant_column_decisions(df: DataFrame, protected: Sequence[str] = ()) -> DataFrame:
    """Per column distinct non-null values and whether it is dropped (at most one, unprotected)."""
    long = long_values("t", df)
    counts = long.groupBy("column_name").agg(F.count_distinct("value").alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column_name string, _pos int")
    out = names.join(counts, "column_name", "left").orderBy("_pos")
    dv = F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
    return out.select("column_name", dv.alias("distinct_values"),
                      ((dv <= 1) & ~F.col("column_name").isin(*protected)).alias("dropped"))


def drop_decided(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the columns a decision table marks as dropped (the decision table is one row per column)."""
    dropped = [r.column_name for r in decisions.where("dropped").select("column_name").collect()]
    return df.drop(*dropped)


def missing_indicators(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<col>_missing`` = 1 when the value is null, else 0."""
    return df.withColumns({f"{c}_missing": col(c).isNull().cast("int") for c in columns if c in df.columns})


def numeric_fill_values(df: DataFrame, columns: Sequence[str], method: str = "median",
                        stats_from: DataFrame | None = None) -> DataFrame:
    """One row with ``_fill_<i>`` per column: median (exact), mean or zero of the non-null values."""
    src = stats_from if stats_from is not None else df
    if method == "zero":
        return src.sparkSession.range(1).select(*[F.lit(0.0).alias(f"_fill_{i}") for i in range(len(columns))])
    if method == "mean":
        return src.agg(*[F.avg(col(c).cast("double")).alias(f"_fill_{i}") for i, c in enumerate(columns)])
    long = long_values("t", src, columns, as_type="double")
    med = exact_quantiles(long, "value", [0.5], ["column_name"], names=["m"])
    return med.agg(*[F.max(F.when(F.col("column_name") == c, F.col("m"))).alias(f"_fill_{i}")
                     for i, c in enumerate(columns)])


def fill_literals(df: DataFrame, numeric: dict[str, str], text: Sequence[str]) -> dict[str, object]:
    """Fill values for several columns from one pass: numeric columns by method, text columns by mode."""
    values: dict[str, object] = {}
    by_method: dict[str, list[str]] = {}
    for c, m in numeric.items():
        by_method.setdefault(m, []).append(c)
    for m, cols in by_method.items():
        row = numeric_fill_values(df, cols, m).first()
        values.update({c: (row[f"_fill_{i}"] if row is not None else None) for i, c in enumerate(cols)})
    if text:
        row = category_modes(df, list(text)).first()
        values.update({c: row[f"_mode_{i}"] for i, c in enumerate(text)})
    return values


def impute_numeric(df: DataFrame, columns: Sequence[str], method: str = "median",
                   stats_from: DataFrame | None = None) -> DataFrame:
    """Fill nulls of numeric columns (widened to DOUBLE) with the median, mean or zero."""
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return df
    fills = numeric_fill_values(df, columns, method, stats_from)
    j = with_scalars(df, fills)
    filled = {c: F.coalesce(col(c).cast("double"), F.col(f"_fill_{i}")) for i, c in enumerate(columns)}
    return j.withColumns(filled).select(*[col(c) for c in df.columns])


def category_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``_mode_<i>``: most frequent non-null value, ties to the smallest, else UNKNOWN."""
    long = long_values("t", df, columns).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("_n")).alias("_neg"), F.col("value").alias("_v"))).alias("_mode"))
    return best.agg(*[F.coalesce(F.max(F.when(F.col("column_name") == c, F.col("_mode"))), F.lit(UNKNOWN))
                      .alias(f"_mode_{i}") for i, c in enumerate(columns)])


def impute_categorical(df: DataFrame, columns: Sequence[str], stats_from: DataFrame | None = None) -> DataFrame:
    """Fill nulls of text columns with their mode, or UNKNOWN when the column has no values."""
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return df
    modes = category_modes(stats_from if stats_from is not None else df, columns)
    j = with_scalars(df, modes)
    return j.withColumns({c: F.coalesce(col(c).cast("string"), F.col(f"_mode_{i}"))
                          for i, c in enumerate(columns)}).select(*[col(c) for c in df.columns])


def clip(c: Column, lower, upper) -> Column:
    """Clip to [lower, upper]; nulls stay null (``least``/``greatest`` would replace them)."""
    v = c.cast("double")
    return F.when(v < lower, lower).when(v > upper, upper).otherwise(v).cast("double")


def clip_outliers(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Clip columns to given (lower, upper) bounds."""
    return df.withColumns({c: clip(col(c), F.lit(lo), F.lit(hi)) for c, (lo, hi) in bounds.items() if c in df.columns})


def clip_to_bounds(df: DataFrame, columns: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Clip columns to bounds given as a table (column_name, lower, upper), attached by broadcast."""
    wide = bounds.agg(*[x for i, c in enumerate(columns) for x in (
        F.max(F.when(F.col("column_name") == c, F.col("lower"))).alias(f"_lo{i}"),
        F.max(F.when(F.col("column_name") == c, F.col("upper"))).alias(f"_hi{i}"))])
    j = with_scalars(df, wide)
    return j.withColumns({c: clip(col(c), F.col(f"_lo{i}"), F.col(f"_hi{i}")) for i, c in enumerate(columns)}
                         ).select(*[col(c) for c in df.columns])


def percentile_bounds(df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Exact lower and upper percentiles per column (column_name, lower, upper)."""
    long = long_values("t", df, columns, as_type="double")
    return exact_quantiles(long, "value", [lower, upper], ["column_name"], names=["lower", "upper"]).drop("n")


def convert_types(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Convert text columns to DOUBLE (decimal text) or TIMESTAMP (date layouts); failures become null."""
    exprs = {}
    for c, t in targets.items():
        if c not in df.columns:
            continue
        exprs[c] = parse_decimal_text(col(c)) if t == "double" else parse_date_text(col(c), trim=True)
    return df.withColumns(exprs)


def cleaning_plan(df: DataFrame, duplicates: DataFrame, missing: DataFrame, outliers: DataFrame,
                  mismatches: DataFrame, protected: Sequence[str], id_col: str | None = None,
                  sparse_threshold: float = 0.3, indicator_threshold: float = 0.1,
                  clip_threshold: float = 0.01) -> DataFrame:
    """Turn quality findings into prioritised actions, one row each with the columns of ``PLAN_SCHEMA``."""
    spark = df.sparkSession
    prot = list(protected)
    types = spark.createDataFrame(
        [(f.name, "numeric" if is_numeric(f.dataType) else
          "text" if isinstance(f.dataType, T.StringType) else "other") for f in df.schema.fields],
        "column_name string, _kind string")

    def rows(frame: DataFrame, priority: int, action: str, column: Column | None = None,
             fill: Column | None = None, lower: Column | None = None, upper: Column | None = None,
             target_type: Column | None = None) -> DataFrame:
        return frame.select(
            F.lit(priority).cast("bigint").alias("priority"), F.lit(action).alias("action"),
            (column if column is not None else F.lit(None)).cast("string").alias("column_name"),
            (fill if fill is not None else F.lit(None)).cast("string").alias("fill"),
            (lower if lower is not None else F.lit(None)).cast("double").alias("lower"),
            (upper if upper is not None else F.lit(None)).cast("double").alias("upper"),
            (target_type if target_type is not None else F.lit(None)).cast("string").alias("target_type"))

    unprotected = ~F.col("column_name").isin(*prot)
    parts = [
        rows(duplicates.where((F.col("check") == "all_columns") & (F.col("surplus_rows") > 0)), 1, "dedupe_rows"),
    ]
    if id_col:
        parts.append(rows(duplicates.where((F.col("check") == id_col) & (F.col("surplus_rows") > 0)), 2,
                          "dedupe_keys", F.lit(id_col)))
    rate = F.col("missing_rate")
    parts += [
        rows(missing.where(unprotected & (rate >= sparse_threshold)), 3, "drop_sparse_columns", F.col("column_name")),
        rows(missing.where(unprotected & (rate > indicator_threshold) & (rate < sparse_threshold)), 4,
             "missing_indicators", F.col("column_name")),
    ]
    fillable = missing.join(types, "column_name").where(
        unprotected & (F.col("missing_count") > 0) & (rate < sparse_threshold))
    parts += [
        rows(fillable.where(F.col("_kind") == "numeric"), 5, "impute_numeric", F.col("column_name"), F.lit("median")),
        rows(fillable.where(F.col("_kind") == "text"), 5, "impute_categorical", F.col("column_name"), F.lit("mode")),
        rows(outliers.where(unprotected & (F.col("outlier_rate") > clip_threshold) & (F.col("lower") < F.col("upper"))),
             6, "clip_outliers", F.col("column_name"), None, F.round("lower", 4), F.round("upper", 4)),
        rows(mismatches.where(unprotected), 7, "convert_types", F.col("column_name"), target_type=F.col("suggested_type")),
        rows(spark.range(1), 8, "drop_constant_columns"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _batch_fills(df: DataFrame, upcoming: list[dict], enabled) -> dict[str, object]:
    """Fill values for the run of consecutive imputation steps starting here, from one table state."""
    numeric: dict[str, str] = {}
    text: list[str] = []
    for step in upcoming:
        action, column = step["action"], step.get("column_name")
        if action not in ("impute_numeric", "impute_categorical"):
            break
        if column not in df.columns or (enabled is not None and (action, column) not in enabled):
            continue
        if action == "impute_numeric":
            numeric[column] = step.get("fill") or "median"
        else:
            text.append(column)
    return fill_literals(df, numeric, text)


@dataclass
class CleaningResult:
    """``row_steps`` are the steps that work row by row, with the values they learned, as plain data."""

    table: DataFrame
    log: DataFrame
    row_steps: list[dict]


def apply_row_step(df: DataFrame, step: dict) -> DataFrame:
    """One learned step; it looks at nothing but the row itself."""
    action, columns = step["action"], step["columns"]
    if action == "drop":
        return df.drop(*columns)
    if action == "missing_indicators":
        return missing_indicators(df, columns)
    column = columns[0]
    if action == "impute_numeric":
        return df.withColumn(column, F.coalesce(col(column).cast("double"), F.lit(step["value"]).cast("double")))
    if action == "impute_categorical":
        return df.withColumn(column, F.coalesce(col(column).cast("string"), F.lit(step["value"])))
    if action == "clip_outliers":
        return clip_outliers(df, {column: (step["lower"], step["upper"])})
    if action == "convert_types":
        return convert_types(df, {column: step["target_type"]})
    raise ValueError(f"unknown row step {action!r}")


def apply_row_steps(df: DataFrame, steps: Sequence[dict]) -> DataFrame:
    """Clean new rows exactly as the rows that the steps were learned from."""
    return reduce(apply_row_step, steps, df)


def _written(df: DataFrame) -> DataFrame:
    """The table written to the shared folder and read back, so later steps start from it."""
    from riskloom.session import materialize

    return materialize(df, "cleaning_step")


def apply_cleaning(df: DataFrame, plan: DataFrame | list, protected: Sequence[str] = (),
                   id_col: str | None = None, enabled: set[tuple[str, str | None]] | None = None,
                   sparse_threshold: float = 0.3) -> CleaningResult:
    """Apply plan steps in (priority, action, column_name) order and log each one.

    The plan has at most a few rows per column, so it is read on the driver.
    Each step builds on the previous output; fill values are computed from
    the table as it stands when the step runs. Row counts change only in
    de-duplication, so the table is written out and counted only there.
    ``enabled`` may switch steps off by (action, column_name).
    """
    steps = plan if isinstance(plan, list) else [r.asDict() for r in plan.collect()]
    steps = sorted(steps, key=lambda r: (r["priority"] is not None, r["priority"] or 0,
                                         r["action"] is not None, r["action"] or "",
                                         r["column_name"] is not None, r["column_name"] or ""))
    current = df
    rows = current.count()
    entries = []
    fills: dict[str, object] = {}
    row_steps: list[dict] = []
    for no, step in enumerate(steps, start=1):
        action, column = step["action"], step.get("column_name")
        if enabled is not None and (action, column) not in enabled:
            continue
        before_rows, before_cols = rows, len(current.columns)
        status = "done"
        nxt, learned = current, None
        try:
            if column is not None and column not in current.columns:
                status = "skipped"
            elif action == "dedupe_rows":
                nxt = _written(dedupe_rows(current))
            elif action == "dedupe_keys":
                nxt = _written(dedupe_keys(current, [column], "first", order=id_col or column))
            elif action == "drop_sparse_columns":
                learned = {"action": "drop", "columns": [column]}
            elif action == "missing_indicators":
                learned = {"action": action, "columns": [column]}
            elif action in ("impute_numeric", "impute_categorical"):
                if column not in fills:
                    fills = _batch_fills(current, steps[no - 1:], enabled)
                learned = {"action": action, "columns": [column], "value": fills.get(column)}
            elif action == "clip_outliers":
                if step.get("lower") is None or step.get("upper") is None:
                    raise ValueError("clip_outliers needs both bounds")
                learned = {"action": action, "columns": [column], "lower": step["lower"], "upper": step["upper"]}
            elif action == "convert_types":
                if step.get("target_type") not in ("double", "timestamp"):
                    raise ValueError("convert_types needs the target type double or timestamp")
                learned = {"action": action, "columns": [column], "target_type": step["target_type"]}
            elif action == "drop_constant_columns":
                decisions = constant_column_decisions(current, protected).where("dropped").select("column_name")
                learned = {"action": "drop", "columns": [r.column_name for r in decisions.collect()]}
            else:
                raise ValueError(f"unknown cleaning action {action!r}")
            if learned:
                nxt = apply_row_step(current, learned)
            nxt.schema  # analyse now so that a bad step fails here, not later
            if action in ("dedupe_rows", "dedupe_keys"):
                rows = nxt.count()
            current = nxt
            row_steps += [learned] if learned else []
        except Exception as exc:
            log.warning("cleaning step %s %s failed: %s", action, column, exc)
            status = "failed"
        entries.append((no, action, column, status, before_rows, rows, before_cols, len(current.columns)))
    log_df = df.sparkSession.createDataFrame(entries, LOG_SCHEMA)
    return CleaningResult(current, log_df, row_steps)
