"""Small expression helpers: quoting, guarded division, counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def q(name: str) -> str:
    """Back-quote a column name so dots, blanks and CJK names resolve."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column by exact name, safe for any characters."""
    return F.col(q(name))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (nulls count as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_model_numeric(dtype: T.DataType) -> bool:
    """BIGINT or DOUBLE-like columns a model may use as features."""
    return isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.FloatType, T.DoubleType, T.DecimalType))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def type_name(dtype: T.DataType) -> str:
    """Declared type in lower case, as SQL spells it (string, bigint, double, timestamp)."""
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return dtype.simpleString().lower()


def nan_to_null(c: Column) -> Column:
    """Treat NaN like a missing value."""
    return F.when(~F.isnan(c), c)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row of ``df``.

    ``one_row`` is a global aggregate (exactly one row, or none), so the
    broadcast carries one row whatever the data size. Left semantics keep
    ``df``'s rows when it is empty.
    """
    return df.join(F.broadcast(one_row), how="left")


def join_groups(left: DataFrame, right: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Inner join on ``groups`` in which null equals null; without groups, ``right`` is one row for all."""
    if not groups:
        return left.join(F.broadcast(right))
    renamed = right.withColumnsRenamed({g: f"_g_{g}" for g in groups})
    same = [F.col(f"`{g}`").eqNullSafe(F.col(f"`_g_{g}`")) for g in groups]
    return left.join(renamed, same).drop(*[f"_g_{g}" for g in groups])
