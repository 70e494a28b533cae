"""Mixing sources to target weights in equal-token blocks.

Sources get whole blocks by the Sainte-Lague method: a source with target ``t`` that holds ``s``
blocks has the quotient ``t / (2 s + 1)``, and each block goes to the highest one. The method is
house-monotone, so the blocks of the first ``k`` shards are the allocation of a smaller total, and
each shard keeps the mix. Blocks are small enough that the smallest target is worth several, so
small sources get their share too. A source's documents stand in a seeded random order and are cut into
blocks; it gives its blocks in that order, starting over after the last one.

Null and empty texts have size 0 and give nothing. Null is a source of its own. Repeated rows count
one by one; rows that agree in source, key and text are interchangeable. Empty tables give empty
results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.text import let
from riskloom.session import materialize

BLOCK = 256
LEAST_BLOCKS = 8        # in the smallest target, unless blocks of one token are still too large


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """Target tokens per source, from ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times the
    whole size. No target exceeds ``most_repeats`` times its source; what is cut off is shared again.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())          # one row per source
    weight = F.element_at(F.lit([float(w) for w in weights]), ((F.row_number().over(ordered) - 1) % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_repeats))
    # Sources reach their cap in the order cap / weight; all others get the same tokens per weight.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy(F.lit(0))
    level = (F.sum("source_size").over(whole) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = capped.withColumn("level", level).withColumn("fits", F.col("cap") / F.col("weight") >= F.col("level"))
    final = F.min(F.when(F.col("fits"), F.struct(F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(whole)["level"]
    return leveled.select("source", "source_size", F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap"))).alias("target"))


def apportion(targets: DataFrame, shards: int, block: int = BLOCK) -> DataFrame:
    """Blocks of each source in the first 1, 2, .. ``shards`` shards together, as the array ``blocks``.

    Each total is split by highest quotients. Rounding at a slightly lower level settles all but a
    few seats, so only about two quotients per source are ever compared.
    """
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy(F.lit(0))
    one = targets.withColumn("all", F.sum("target").over(whole)).withColumn("n", F.count(F.lit(1)).over(whole))
    one = one.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    seats = F.round(F.col("all") / block * F.col("shard") / shards)
    one = one.withColumn("seats", seats).withColumn("part", F.coalesce(F.try_divide(F.col("target"), F.col("all")), F.lit(0.0)))
    at = lambda total: F.floor(F.greatest(total, F.lit(0.0)) * F.col("part") + 0.5).cast("long")
    one = one.withColumn("sure", at(F.col("seats") - F.col("n") / 2 - 1)).withColumn("open", at(F.col("seats") + F.col("n") / 2 + 1))
    per_shard = Window.partitionBy("shard")
    tried = one.withColumn("rest", F.col("seats") - F.sum("sure").over(per_shard)).where("open > sure")
    tried = tried.withColumn("seat", F.explode(F.sequence(F.col("sure"), F.col("open") - 1)))
    rank = F.row_number().over(per_shard.orderBy((F.col("target") / (2 * F.col("seat") + 1)).desc(), F.col("source").asc_nulls_last(), "seat"))
    won = tried.withColumn("rank", rank).where("rank <= rest").groupBy("source", "shard").agg(F.count(F.lit(1)).alias("won"))
    got = one.alias("o").join(won.alias("w"), F.col("o.source").eqNullSafe(F.col("w.source")) & (F.col("o.shard") == F.col("w.shard")), "left")
    got = got.select("o.source", "o.source_size", "o.target", "o.shard", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("blocks"))
    return got.groupBy("source", "source_size", "target").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("shard", "blocks"))), lambda x: x["blocks"]).alias("blocks"))


def mix_sources(df: DataFrame, size: Column, source_col: str = "source", key_cols: Sequence[str] = ("doc_id",),
                shards: int = 16, seed: int = 17, block: int = BLOCK, rows_per_bucket: int = 50_000, **rules) -> DataFrame:
    """``df`` packed into ``row``, with ``size``, ``source_size``, ``target``, ``taken`` and ``first_shard``.

    ``block`` is the largest size of a block. ``taken`` counts the tokens that the mix takes of a row, repeats included; ``first_shard`` is the
    first shard they go to, null if none. ``rules`` go to ``source_targets``. Select only the columns
    you need first: the rows are written to the shared folder once.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in key_cols])
    rows = df.select(F.struct("*").alias("row"), F.col(f"`{source_col}`").alias("source"), size.cast("long").alias("size"),
                     order.alias("turn"))
    rows = materialize(rows, "mix_rows")
    # A source's rows are numbered through in buckets of the random order, so a large source is many tasks.
    buckets = max(1, rows.count() // rows_per_bucket) * 16
    rows = rows.withColumn("bucket", F.pmod(F.shiftright("turn", 20), F.lit(buckets)))
    parts = materialize(rows.groupBy("source", "bucket").agg(F.sum("size").alias("part")), "mix_parts")
    along = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "bucket", F.coalesce(F.sum("part").over(along), F.lit(0)).alias("start"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")), **rules)
    targets = materialize(targets, "mix_targets")
    least = targets.where("target > 0").agg(F.min("target")).first()[0]
    block = max(1, min(block, int((least or 0) / LEAST_BLOCKS)))
    plan = apportion(targets, shards, block)
    starts = materialize(starts.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
                         .select("s.source", "bucket", "start", "source_size", "target", "blocks"), "mix_plan")
    placed = rows.alias("r").join(starts.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.bucket") == F.col("p.bucket")))
    within = Window.partitionBy("r.source", "r.bucket").orderBy("turn", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("at", F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    # The source's stream is read from its start, again and again, up to its last block.
    whole_size = F.greatest("source_size", F.lit(1))
    read = F.least(F.element_at("blocks", -1) * block, F.ceil("target").cast("long"))
    placed = placed.withColumn("rounds", F.floor(read / whole_size)).withColumn("rest", read % whole_size)
    taken = F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("rest") - F.col("at"), F.col("size")))
    first = let(F.col("at"), lambda at: F.size(F.filter("blocks", lambda b: b * block <= at)))
    return placed.select("row", "size", "source_size", "target", taken.cast("long").alias("taken"),
                         F.when(taken > 0, first).alias("first_shard"))
