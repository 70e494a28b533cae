"""Queries against all vectors, block by block: dealing them out, and picking the best of a block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole(vector: Column) -> Column:
    """True for vectors that hold no null, NaN or infinite component and are not null themselves."""
    x = vector.cast("array<double>")
    return F.coalesce(~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))), F.lit(False))


def meet(queries: DataFrame, candidates: DataFrame, query_rows: int, candidate_rows: int):
    """Both sides in blocks of about so many rows, with every pair of blocks brought together once.

    Both hold a column ``id``. Large blocks of queries keep the copying low: a candidate is sent once per
    block of queries.
    """
    across, down = (max(1, -(-df.count() // rows)) for df, rows in ((candidates, candidate_rows), (queries, query_rows)))
    part = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.withColumn("q", part(down)).withColumn("c", each(across)).groupBy("q", "c")
    right = candidates.withColumn("c", part(across)).withColumn("q", each(down)).groupBy("q", "c")
    return left.cogroup(right)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Arrays of whole numbers as rows, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def exact(*parts: np.ndarray) -> list[np.ndarray]:
    """Doubles are exact, and much faster, while no inner product can reach 2**53."""
    top = parts[0].shape[1] * float(np.prod([float(np.abs(p).max(initial=0)) for p in parts]))
    return [p.astype(float) if top < 2**53 else p for p in parts]


def least(kind: np.dtype) -> float | int:
    """Stands for "no score" in a table of scores."""
    return -np.inf if kind.kind == "f" else np.iinfo(kind).min


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of each row's k highest scores, the first of equal ones first. Changes ``scores``."""
    rows, none, found = np.arange(len(scores)), least(scores.dtype), []
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        value = scores[rows, at]
        there = value > none
        found.append((rows[there], at[there], value[there]))
        scores[rows, at] = none
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
