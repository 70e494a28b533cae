"""Exact near-duplicate groups: a Jaccard join in regions around pivots.

A document is its set of word shingles; two documents link when their sets' Jaccard similarity
reaches a limit. The pivots are single shingles: a set's nearest pivots are its own shingles, with
rare ones first. A set that reaches the limit with another one shares so many shingles that they
meet within the first few, so each document is copied into the regions of that many pivots and no
link can fall between regions. A second bound drops most of the rest: the parities of the counts of
a set's shingles in equal parts of the hash range differ in at most as many parts as the sets differ
in shingles. What remains is joined region by region, in ever smaller groups:

1. regions with the same members are one; their likely links give groups of related documents;
2. each group is joined exactly, in one task if it is small;
3. a large group gets pivots of its own, some of its documents. Each document lives in the region of
   its nearest pivot and also asks in every region that the triangle inequality leaves open. It need
   not ask around a pivot that it links with: whatever lives there either links with that pivot too or
   asks itself. So a mass of near copies is joined by its links with the pivots alone.

Documents under ``size`` words have one shingle, the whole text; null texts and texts without words
have none and link with nothing. Equal texts are one set throughout. Rows of one key count as one
document that links wherever one of its texts does. Rows of a null key take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.pieces import text_ranges
from riskloom.llm.text import WordNumbers
from riskloom.session import materialize

_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes() -> WordNumbers:
    """64-bit hashes of words, the same in every task."""
    return WordNumbers(lambda words: np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64))


def shingle_sets(numbers: WordNumbers, texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    word, lengths = numbers.of(texts)
    hashes, out, start = numbers.values[word], [], 0
    for n in lengths:
        h, start = hashes[start:start + n], start + n
        code = np.full(max(n - size + 1, min(n, 1)), n if n < size else size, np.uint64)
        for k in range(min(n, size)):
            code = (code ^ h[k:k + len(code)]) * _MIX
            code ^= code >> np.uint64(29)
        out.append(np.unique(code))
    return out


def parities(shingles: np.ndarray) -> bytes:
    """One bit for each of about as many parts as there are shingles: whether it holds an odd number of them."""
    bits = max(6, int(len(shingles)).bit_length())
    parts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1
    return np.packbits(parts.astype(np.uint8)).tobytes()


def clusters(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """First member of each of ``n`` items' cluster; ``near(i, rest)`` marks those of the items ``rest`` that link with ``i``.

    An item is compared only with those that are in no cluster yet, so a mass of near copies costs a few comparisons each.
    """
    root, rest = np.arange(n), np.arange(n)
    while len(rest):
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            hit = near(reached.pop(), rest)
            if hit.any():
                root[rest[hit]] = first
                reached.extend(rest[hit])
                rest = rest[~hit]
    return root


def likely_clusters(sizes: np.ndarray, signs: list[bytes], percent: int) -> np.ndarray:
    """First member of each set's cluster, by the links that sizes and parities allow: no link that reaches the limit is missing."""
    if len(sizes) == 2 and len(signs[0]) == len(signs[1]):            # by far the most frequent case
        apart, both = (int.from_bytes(signs[0]) ^ int.from_bytes(signs[1])).bit_count(), int(sizes.sum())
        near = (both - apart) * 100 >= percent * (both + apart) and 100 * sizes.min() >= percent * sizes.max()
        return np.array([0, 0 if near else 1])
    order = np.argsort(sizes, kind="stable")
    ordered, widths = sizes[order], np.array([len(signs[i]) for i in order])
    # For each width, the parities of all sets that have as many or more, the larger ones folded: larger sets come last.
    tables, wider = {}, np.zeros((0, 0), np.uint8)
    for w in np.unique(widths)[::-1]:
        bits = np.unpackbits(wider, axis=1)
        while bits.shape[1] > 8 * w:
            bits = bits[:, ::2] ^ bits[:, 1::2]
        own = np.frombuffer(b"".join(signs[i] for i in order[widths == w]), np.uint8).reshape(-1, w)
        wider = np.concatenate([own, np.packbits(bits, axis=1).reshape(-1, w)])
        tables[w] = (len(order) - len(wider), wider.view(np.uint64))

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        hit, size = np.zeros(len(rest), bool), ordered[i]
        low, high = np.searchsorted(ordered[rest], [-(-percent * size // 100), size * 100 // percent + 1])
        while low < high:
            w = min(widths[rest[low]], widths[i])
            stop = high if w == widths[i] else min(high, np.searchsorted(widths[rest], w, side="right"))
            before, table = tables[w]
            some = rest[low:stop]
            apart = np.bitwise_count(table[some - before] ^ table[i - before]).sum(axis=1, dtype=np.int64)
            both = ordered[some] + size
            hit[low:stop] = (both - apart) * 100 >= percent * (both + apart)
            low = stop
        return hit

    root = np.empty(len(order), np.int64)
    root[order] = order[clusters(len(order), near)]
    return root


def shared_shingles(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    """For each of the sets ``a`` (positions), how many shingles it shares with each of the sets ``b``."""
    lengths = np.array([len(s) for s in sets])
    every, at = np.unique(np.concatenate(sets), return_inverse=True)
    held, row = np.split(at, np.cumsum(lengths)[:-1]), np.zeros(len(every), bool)
    other, owner = np.concatenate([held[j] for j in b]), np.repeat(np.arange(len(b)), lengths[b])
    for i in a:
        row[held[i]] = True
        yield np.bincount(owner[row[other]], minlength=len(b))
        row[held[i]] = False


def exact_clusters(sets: list[np.ndarray], asks: np.ndarray, answers: np.ndarray, percent: int) -> np.ndarray:
    """First member of each set's cluster, by links between a set that ``asks`` and one that ``answers``."""
    n, lengths = len(sets), np.array([len(s) for s in sets])
    every, at = np.unique(np.concatenate(sets), return_inverse=True)
    held, row = np.split(at, np.cumsum(lengths)[:-1]), np.zeros(len(every), bool)
    owner, left = np.repeat(np.arange(n), lengths), n

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        nonlocal at, owner, left
        if 2 * len(rest) < left:                              # leave out the sets that a cluster holds
            kept = np.isin(np.arange(n), rest)[owner]
            at, owner, left = at[kept], owner[kept], len(rest)
        row[held[i]] = True
        shared = np.bincount(owner[row[at]], minlength=n)[rest]
        row[held[i]] = False
        meet = (asks[i] & answers[rest]) | (answers[i] & asks[rest])
        return meet & (shared > 0) & (100 * shared >= percent * (lengths[i] + lengths[rest] - shared))

    return clusters(n, near)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id reachable, for every id in ``links`` (``a``, ``b``).

    Each round every cluster joins its smallest neighbour, then clusters replace their members in
    the links, so that links shrink fast. Every round is a written table.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    roots = materialize(links.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("root")), "roots")
    while not links.isEmpty():
        step = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("to")),
                                              F.struct(F.col("b").alias("id"), F.col("a").alias("to")))).alias("x")).select("x.*")
        step = materialize(step.groupBy("id").agg(F.least("id", F.min("to")).alias("to")), "steps")
        # Two jumps: a cluster joins what its neighbour joins.
        onward = step.select(F.col("id").alias("to"), F.col("to").alias("further"))
        step = materialize(step.join(onward, "to").select("id", F.col("further").alias("to")), "steps")
        moved = lambda df, name: df.join(step.select(F.col("id").alias(name), "to"), name, "left").withColumn(
            name, F.coalesce("to", name)).drop("to")
        roots = materialize(moved(roots, "root"), "roots")
        links = moved(moved(links, "a"), "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = materialize(links.distinct(), "links")
    return roots.select("id", "root")


def _links_of(df: DataFrame, percent: int) -> DataFrame:
    """Spanning links of each cell: ``lot``, ``cell``, ``id``, ``shingles``, ``asks`` (boolean), ``answers`` (boolean).

    The cells of a lot are joined in one call: for a few documents a call costs more than the work.
    """

    def join(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values("cell", kind="stable")
        ids, sets = lot["id"].to_numpy(), [np.frombuffer(x, np.uint64) for x in lot["shingles"]]
        asks, answers, low = lot["asks"].to_numpy(bool), lot["answers"].to_numpy(bool), ids.copy()
        cuts = np.flatnonzero(np.diff(lot["cell"].to_numpy())) + 1
        for i, j in zip([0, *cuts], [*cuts, len(ids)]):
            low[i:j] = ids[i:j][exact_clusters(sets[i:j], asks[i:j], answers[i:j], percent)]
        return pd.DataFrame({"a": ids, "b": low})[ids != low]

    return df.groupBy("lot").applyInPandas(join, "a long, b long")


def _parts(rows: str, size: str, task_rows: int, task_bytes: int) -> Column:
    """How many tasks the column ``rows`` of sets, of ``size`` bytes together, needs."""
    return F.greatest(F.ceil(F.col(rows) / task_rows), F.ceil(F.col(size) / task_bytes), F.lit(1)).cast("long")


def pivot_regions(sets: DataFrame, percent: int, task_rows: int, task_bytes: int, pivots: int = 16) -> tuple[DataFrame, DataFrame]:
    """Links with pivots (``a``, ``b``) and the cells left to join, of groups too large for one task.

    ``sets`` has ``root`` (the group), ``id``, ``key`` (which of the id's texts), ``shingles`` and
    ``parts``, the tasks that the group needs. Up to ``pivots`` sets of each group are its pivots. A cell holds sets that live in one
    region (``answers``) and sets that may have a link there (``asks``), a bounded number of each.
    """
    reach = 1 - percent / 100
    chosen = sets.groupBy("root", "parts", F.pmod(F.xxhash64("id"), F.lit(pivots))).agg(F.min(F.struct("id", "key")).alias("x"))
    chosen = chosen.select(F.col("root").alias("of"), F.col("parts").alias("tasks"), "x.*").join(sets.select("id", "key", F.col("shingles").alias("centre")), ["id", "key"])
    chosen = chosen.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
    dealt = sets.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")))

    def place(some: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
        centres = centres.sort_values(["id", "key"])
        k, names = len(centres), centres["id"].to_numpy()
        held = [np.frombuffer(x, np.uint64) for x in [*centres["centre"], *some["shingles"]]]
        sizes, those = np.array([len(x) for x in held]), np.arange(k, len(held))
        if not len(those):
            return pd.DataFrame({"id": [], "key": [], "size": [], "home": [], "away": [], "links": [], "visits": []})
        shared = np.array(list(shared_shingles(held, np.arange(k), those)))
        union = sizes[:k, None] + sizes[None, k:] - shared
        away, linked = 1 - shared / union, 100 * shared >= percent * union
        home = away.argmin(axis=0)
        nearest = away[home, np.arange(len(those))]
        open_to = ~linked & (away <= nearest + 2 * reach + 1e-9)
        return pd.DataFrame({
            "id": some["id"].to_numpy(), "key": some["key"].to_numpy(), "size": 8 * sizes[k:], "home": names[home], "away": nearest,
            "links": [names[x] for x in linked.T],
            "visits": [[{"region": int(names[j]), "away": float(away[j, x])} for j in np.flatnonzero(open_to[:, x])] for x in range(len(those))]})

    placed = materialize(dealt.groupBy("root", "part").cogroup(chosen.groupBy("of", "part")).applyInPandas(
        place, "id long, key long, size long, home long, away double, links array<long>, visits array<struct<region: long, away: double>>"),
        "pivot_distances")
    links = placed.select(F.col("id").alias("a"), F.explode("links").alias("b")).where("a <> b")
    lives = placed.groupBy(F.col("home").alias("region")).agg(F.count("id").alias("n"), F.sum("size").alias("bytes"), F.max("away").alias("radius"))
    lives = lives.select("region", "radius", _parts("n", "bytes", task_rows, task_bytes).alias("answer_parts"))
    visits = placed.select("id", "key", "size", F.explode("visits").alias("v")).select("id", "key", "size", "v.*").join(lives, "region")
    visits = visits.where(F.col("away") <= F.col("radius") + reach + 1e-9)
    asked = visits.groupBy("region").agg(F.count("id").alias("n"), F.sum("size").alias("bytes"))
    asked = asked.select("region", _parts("n", "bytes", task_rows, task_bytes).alias("ask_parts"))
    yes, no, upto = F.lit(True), F.lit(False), lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    part_of = lambda n: F.pmod(F.xxhash64("id", F.lit(2)), F.col(n))
    asks = visits.join(asked, "region").withColumn("x", part_of("ask_parts")).withColumn("y", upto("answer_parts"))
    answers = placed.withColumnRenamed("home", "region").join(lives.drop("radius"), "region").join(asked, "region")
    answers = answers.withColumn("y", part_of("answer_parts")).withColumn("x", upto("ask_parts"))
    cells = asks.select("region", "x", "y", "id", "key", yes.alias("asks"), no.alias("answers")).union(
        answers.select("region", "x", "y", "id", "key", no.alias("asks"), yes.alias("answers")))
    return links, cells


def sent_if_small(few: DataFrame, most: int = 500_000) -> DataFrame:
    """A stored table, sent to all tasks if it is small: texts and pivots that are joined with it then stay where they are."""
    return F.broadcast(few) if few.count() <= most else few


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, size: int = 5,
                    group_rows: int = 3000, group_bytes: int = 1 << 26, sample: int = 4000) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, of every row.

    ``sample`` rows, or one in 250 if that is more, tell which shingles are frequent. That only orders the
    pivots: the result does not depend on it. ``group_rows`` and ``group_bytes`` (8 a shingle) bound the sets
    that one task joins. A region is compared by sizes and parities alone, so it may have eight times as many.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    share = min(1.0, max(sample / max(1, docs.count()), 1 / 250))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = word_hashes()
        for batch in batches:
            sets = shingle_sets(numbers, batch.column(0).to_pylist(), size)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))], ["g"])

    few = docs.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1_000_000)) < share * 1_000_000).select("text")
    often = few.mapInArrow(count, "g long").groupBy("g").count().where("count > 2").orderBy(F.desc("count"), "g").limit(100_000)
    often = np.array([r.g for r in often.collect()], np.int64).view(np.uint64)      # most frequent first
    by_hash = np.argsort(often)
    schema = "id long, n long, text_key binary, first array<long>, signs binary"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, known = word_hashes(), often[by_hash]
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for start, stop in text_ranges(texts):
                sets, first, keys = shingle_sets(numbers, texts.slice(start, stop - start).to_pylist(), size), [], []
                for s in sets:
                    late = np.zeros(len(s), np.int64)             # 0, or higher the more frequent
                    if len(known):
                        at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                        late = np.where(known[at] == s, len(known) - by_hash[at], 0)
                    n = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    first.append(s[np.argsort(late, kind="stable")[:n]].view(np.int64))
                    keys.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, stop - start), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.binary()),
                     pa.array(first, pa.list_(pa.int64())), pa.array([parities(s) for s in sets], pa.binary())],
                    ["id", "n", "text_key", "first", "signs"])
            del batch, ids, texts                             # else they stay while the next batch is read
        pa.default_memory_pool().release_unused()             # the worker goes on to other tasks

    described = materialize(docs.mapInArrow(describe, schema), "shingle_pivots")
    # Equal sets are joined once, as the row of the smallest id.
    same = materialize(described.where("n > 0").groupBy("text_key", "n").agg(F.min("id").alias("id")), "equal_sets")
    again = described.select("id", "text_key", "n").join(same.withColumnRenamed("id", "low"), ["text_key", "n"]).where("id > low")
    again = materialize(again.select("id", "text_key").distinct(), "further_copies")
    # Pivots are most of the data here, so they are looked up by the copies, which are few, and dealt out once.
    alone = described.where("n > 0").join(sent_if_small(again), ["id", "text_key"], "left_anti")
    pivots = (described.agg(F.sum("n")).first()[0] or 0) * (100 - percent) // 100
    regions = alone.select("id", F.explode("first").alias("pivot")).repartition(1 + pivots // 500_000, "pivot")
    kinds = regions.groupBy("pivot").agg(F.count("id").alias("members"), F.min("id").alias("low"), F.max("id").alias("high"),
                                         F.bit_xor(F.xxhash64("id")).alias("mark")).where("members > 1")
    named = kinds.select("pivot", "members", "low", F.xxhash64("members", "low", "high", "mark").alias("region"))
    inside = regions.join(named.hint("shuffle_hash"), "pivot").select(F.col("region").alias("pivot"), "id", "members", "low").distinct()
    inside = materialize(inside, "region_members")
    # A region too large for one task is a group of related documents as a whole.
    whole = inside.where(F.col("members") > 8 * group_rows).select(F.col("id").alias("a"), F.col("low").alias("b"))

    def relate(some: pd.DataFrame) -> pd.DataFrame:
        """Likely links of several regions; one call each would cost more than the work."""
        some = some.sort_values("pivot", kind="stable")
        ids, sizes, signs, low = some["id"].to_numpy(), some["n"].to_numpy(), list(some["signs"]), some["id"].to_numpy().copy()
        cuts = np.flatnonzero(np.diff(some["pivot"].to_numpy())) + 1
        for i, j in zip([0, *cuts], [*cuts, len(ids)]):
            low[i:j] = ids[i:j][likely_clusters(sizes[i:j], signs[i:j], percent)]
        return pd.DataFrame({"a": ids, "b": low})[ids != low]

    tasks = 16 + inside.count() // 10_000
    small = inside.where(F.col("members") <= 8 * group_rows).select("pivot", "id").join(alone.select("id", "n", "signs"), "id")
    related = components(whole.union(small.groupBy(F.pmod(F.xxhash64("pivot"), F.lit(tasks))).applyInPandas(relate, "a long, b long")))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = word_hashes()
        for batch in batches:
            sets = shingle_sets(numbers, batch.column(2).to_pylist(), size)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["id", "root", "shingles"])

    texts = docs.join(sent_if_small(related), "id").select("id", "root", "text")
    sets = materialize(texts.mapInArrow(sets_of, "id long, root long, shingles binary"), "related_sets")
    groups = materialize(sets.groupBy("root").agg(F.count("id").alias("n"), F.sum(F.length("shingles")).alias("bytes")), "group_sizes")
    little = F.col("bytes") * 64 < group_bytes
    lots = 1 + 2 * (groups.where(little).agg(F.sum("bytes")).first()[0] or 0) // group_bytes
    lot = F.struct(little.alias("little"), F.when(little, F.pmod(F.xxhash64("root"), F.lit(lots))).otherwise(F.col("root")).alias("number"))
    sets = sets.join(groups.select("root", _parts("n", "bytes", group_rows, group_bytes).alias("parts"), lot.alias("lot")), "root")
    yes = F.lit(True)
    links = _links_of(sets.where("parts = 1").select("lot", F.col("root").alias("cell"), "id", "shingles",
                                                     yes.alias("asks"), yes.alias("answers")), percent)
    if not groups.where((F.col("n") > group_rows) | (F.col("bytes") > group_bytes)).isEmpty():
        large = sets.where("parts > 1").drop("lot").withColumn("key", F.xxhash64("shingles")).dropDuplicates(["id", "key"])
        large = materialize(large, "large_groups")
        with_pivots, cells = pivot_regions(large, percent, group_rows, group_bytes)
        cells = cells.join(large.select("id", "key", "shingles"), ["id", "key"]).select(
            F.struct("region", "x", "y").alias("lot"), F.lit(0).alias("cell"), "id", "shingles", "asks", "answers")
        links = links.union(with_pivots).union(_links_of(cells, percent))
    groups = components(links)
    roots = same.join(groups, "id", "left").select("text_key", F.col("n").alias("kind_n"), F.coalesce("root", "id").alias("component_id"))
    found = described.select("id", "n", "text_key").join(
        roots.withColumnRenamed("text_key", "kind"), (F.col("text_key") == F.col("kind")) & (F.col("n") == F.col("kind_n")), "left")
    return found.select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
