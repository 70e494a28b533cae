"""Decision rules kept as data: rows of column, comparison, value and reason, compiled into one expression.

A rule fails a row when its condition holds. Null meets only ``missing``; text compares exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.exprs import col, is_numeric

RULE_SCHEMA = "rule_no bigint, column_name string, comparison string, value string, reason string"

COMPARISONS: dict[str, Callable[[Column, Column], Column]] = {
    "<": lambda a, b: a < b, "<=": lambda a, b: a <= b, "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b, ">=": lambda a, b: a >= b, ">": lambda a, b: a > b,
}
SPELLINGS = {"≤": "<=", "≥": ">=", "≠": "!="}


def _value(rule: dict, kind: T.DataType) -> Column:
    text, where = rule["value"], f"rule {rule['rule_no']} on {rule['column_name']}"
    if text is None:
        raise ValueError(f"{where}: a value to compare with is needed")
    if isinstance(kind, T.StringType):
        return F.lit(text)
    try:
        number = float(text)
    except ValueError:
        number = math.nan
    if not math.isfinite(number):
        raise ValueError(f"{where}: {text!r} is not a number")
    # Whole numbers stay whole, so that long ids compare exactly.
    return F.lit(int(text)) if text.strip().lstrip("+-").isdigit() else F.lit(number)


def condition(df: DataFrame, rule: dict) -> Column:
    """True where the rule fails a row; a clear error where the rule does not fit the table."""
    name, comparison = rule["column_name"], SPELLINGS.get(rule["comparison"], rule["comparison"])
    if name not in df.columns:
        raise ValueError(f"rule {rule['rule_no']}: there is no column {name!r}")
    kind, c = df.schema[name].dataType, col(name)
    if comparison == "missing":
        if rule["value"] is not None:
            raise ValueError(f"rule {rule['rule_no']} on {name}: 'missing' takes no value")
        return c.isNull()
    if comparison not in COMPARISONS:
        raise ValueError(f"rule {rule['rule_no']}: unknown comparison {rule['comparison']!r}")
    if isinstance(kind, T.StringType) and comparison not in ("=", "!="):
        raise ValueError(f"rule {rule['rule_no']}: text column {name} can only be compared by = and !=")
    if not (isinstance(kind, T.StringType) or is_numeric(kind)):
        raise ValueError(f"rule {rule['rule_no']}: column {name} of type {kind.simpleString()} can only be tested for 'missing'")
    return F.coalesce(COMPARISONS[comparison](c, _value(rule, kind)), F.lit(False))


def first_failing_rule(df: DataFrame, rules: DataFrame) -> Column:
    """``rule_no`` and ``reason`` of the lowest-numbered rule that fails a row; null if none does.

    A policy is a short table, so it is read on the driver and becomes one expression.
    """
    listed = sorted((r.asDict() for r in rules.collect()), key=lambda r: (r["rule_no"] is None, r["rule_no"]))
    numbers = [r["rule_no"] for r in listed]
    if None in numbers or len(set(numbers)) < len(numbers):
        raise ValueError("every rule needs a number of its own")
    outcome = lambda r: F.struct(F.lit(r["rule_no"]).cast("bigint").alias("rule_no"), F.lit(r["reason"]).cast("string").alias("reason"))
    tried = [F.when(condition(df, r), outcome(r)) for r in listed]
    none = F.lit(None).cast("struct<rule_no: bigint, reason: string>")
    return F.coalesce(*tried, none)
