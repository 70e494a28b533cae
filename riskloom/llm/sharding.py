"""Shards that follow a Hilbert curve through several metadata columns.

Each column is cut into 32 classes at its own quantiles, text in the order of its whole values; the
classes are the coordinates of a cell, and rows are sorted by the cell's index on the Hilbert curve. Neighbours on
the curve are neighbours in every column, so each shard covers a small box of all columns and
readers can skip shards by the minimum and maximum of any of them.

Shards hold row counts at most one apart, whatever the values: a frequent value is cut between
shards. Nulls and NaN form the lowest class, repeated rows keep a place each, and an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.functions.ranking import global_row_number, running_totals

BITS = 5


def _curve(dims: int) -> tuple[list[int], list[int]]:
    """The curve as a state machine: for state and cell corner, the corner's place on the curve and the next state."""
    n, size = dims, 1 << dims
    turn = lambda x, k: ((x >> k % n) | (x << (n - k % n))) & (size - 1)
    gray = lambda i: i ^ (i >> 1)
    ones = lambda i: (~i & (i + 1)).bit_length() - 1      # ones at the end of i
    place = {gray(i): i for i in range(size)}
    places, following = [], []
    for entry in range(size):
        for axis in range(n):
            for corner in range(size):
                w = place[turn(corner ^ entry, axis + 1)]
                start = 0 if w == 0 else gray(2 * ((w - 1) // 2))
                step = 0 if w == 0 else ones(w - 1 if w % 2 == 0 else w) % n
                places.append(w)
                following.append((entry ^ turn(start, n - (axis + 1) % n)) * n + (axis + step + 1) % n)
    return places, following


def hilbert_index(coordinates: Sequence[Column], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of a cell with coordinates from 0 to ``2**bits - 1``."""
    dims = len(coordinates)
    places, following = (F.lit(x) for x in _curve(dims))
    corners = F.array(*[sum((F.shiftright(c.cast("int"), i).bitwiseAND(1) * (1 << k) for k, c in enumerate(coordinates)),
                            F.lit(0)) for i in reversed(range(bits))])

    def step(a: Column, corner: Column) -> Column:
        at = a["state"] * (1 << dims) + corner
        return F.struct((a["index"] * (1 << dims) + F.get(places, at)).alias("index"), F.get(following, at).alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(corners, start, step, lambda a: a["index"])


def _text_edges(df: DataFrame, name: str, cuts: Sequence[float]) -> list[str]:
    """Values of a text column that cut its rows into equal parts, found in the sorted table of distinct values."""
    counts = df.select(F.col(f"`{name}`").alias("value")).where("value is not null").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_row_number(counts, [F.col("value")], "place")
    total = ranked.agg(F.sum("n")).first()[0] or 0
    summed = running_totals(ranked, "place", ["n"], descending=False)
    edges = summed.agg(*[F.min(F.when(F.col("n_cum") > cut * total, F.col("value"))).alias(f"e{i}") for i, cut in enumerate(cuts)]).first()
    return [e for e in edges if e is not None]


def _class(value: Column, edges: list, kind: str) -> Column:
    """How many edges the value reaches; 0 for null."""
    reached = F.filter(F.lit(edges).cast(f"array<{kind}>") if edges else F.array().cast(f"array<{kind}>"), lambda edge: edge <= value)
    return F.when(value.isNull(), 0).otherwise(F.size(reached))


def hilbert_shards(df: DataFrame, dims: Sequence[str], tie: Sequence[str], shards: int = 16) -> DataFrame:
    """``df`` packed into ``row``, with ``curve_index``, ``shard`` and ``slot``.

    ``tie`` names columns that order rows of one cell. Select only the columns you need first:
    the ranked rows are written to the shared folder once.
    """
    cuts = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    texts = [d for d in dims if isinstance(df.schema[d].dataType, StringType)]
    numbers = {d: F.nanvl(F.col(f"`{d}`").cast("double"), F.lit(None).cast("double")) for d in dims if d not in texts}
    found = df.agg(F.lit(0), *[F.percentile_approx(x, cuts, 2000).alias(f"e{i}") for i, x in enumerate(numbers.values())]).first()[1:]
    edges = {d: list(e or []) for d, e in zip(numbers, found)} | {d: _text_edges(df, d, cuts) for d in texts}
    cells = [_class(numbers.get(d, F.col(f"`{d}`")), edges[d], "string" if d in texts else "double") for d in dims]
    keyed = df.select(F.struct("*").alias("row"), hilbert_index(cells).alias("curve_index"))
    order = [F.col("curve_index"), *[F.col(f"row.`{c}`") for c in tie]]
    ranked = global_row_number(keyed, order, "place").withColumn("place", F.col("place") - 1)
    n = df.count()
    shard = F.expr(f"(place * {shards}) div {max(n, 1)}")
    first = F.expr(f"(((place * {shards}) div {max(n, 1)}) * {n} + {shards - 1}) div {shards}")
    return ranked.select("row", "curve_index", shard.cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
