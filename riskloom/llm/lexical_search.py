"""Ranked lexical search: the best documents for each item, by presence masks.

One pass over the documents keeps an inverted index of the items' terms, in blocks of documents. In
every block, bitmap operations give each document the mask of the item's terms it holds. Documents of
one mask share a highest possible score, the sum of the best that its terms reach in the block. Masks
are evaluated by descending highest score, and an item is finished with the block as soon as that
cannot reach its k-th best score so far. Scores are whole numbers and exact.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z. A term's
weight is ``floor(1000 ln((2 N + 2) / (2 df + 1)))``, N being the documents with a term and df those that hold
this one. Null texts have no terms. Equal scores go to the smaller id; documents without an id count in N and
df but are not ranked. Items without terms find nothing, and items that share an id are ranked each on its own.
Items are searched for in groups of bounded size, each with a pass of its own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import materialize

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_NO_ID = np.iinfo(np.int64).min
_INDEX = "n_docs long, n_terms long, terms array<int>, holders array<int>, ids binary, lengths binary, docs binary, times binary"


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str, block_docs: int = 16384,
                    block_terms: int = 2_000_000) -> DataFrame:
    """An inverted index of the vocabulary's terms, one row per block of documents."""

    def block(ids: list, lengths: list[int], found: list[int], counts: list[int]) -> pa.RecordBatch:
        n = len(ids)
        place = np.array(found, np.int64) * n + np.repeat(np.arange(n), counts)
        place, times = np.unique(place, return_counts=True)
        terms, holders = np.unique(place // n, return_counts=True)
        lengths = np.array(lengths, np.int64)
        ids = np.array([_NO_ID if i is None else i for i in ids], np.int64)
        columns = [np.count_nonzero(lengths), lengths.sum(), terms, holders, ids.tobytes(), lengths.tobytes(),
                   (place % n).astype("<i4").tobytes(), times.astype("<i4").tobytes()]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())] + [pa.binary()] * 4
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(columns, kinds)],
                                          [x.split()[0] for x in _INDEX.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, ids, lengths, found, counts = vocabulary.get, [], [], [], []
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                known = [n for n in map(get, terms) if n is not None]
                ids.append(key)
                lengths.append(len(terms))
                found.extend(known)
                counts.append(len(known))
                if len(ids) >= block_docs or len(found) >= block_terms:
                    yield block(ids, lengths, found, counts)
                    ids, lengths, found, counts = [], [], [], []
        if ids:
            yield block(ids, lengths, found, counts)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, _INDEX)


class Ranking:
    """The k best documents of one item so far."""

    def __init__(self, terms: dict[int, int], k: int):
        self.terms, self.times = np.array(list(terms), np.int64), np.array(list(terms.values()), np.int64)
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """What a document must reach to be ranked."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores[scores > 0]), np.append(self.ids, ids[scores > 0])
        best = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[best], ids[best]

    def search(self, slots: np.ndarray, starts: np.ndarray, docs: np.ndarray, worth: np.ndarray, most: np.ndarray, ids: np.ndarray) -> None:
        """One block: term t holds ``docs`` and their ``worth`` from ``starts[slots[t]]`` on, ``most`` at best."""
        at = slots[self.terms]
        at, times = at[at >= 0], self.times[at >= 0]
        lists = [slice(starts[i], starts[i + 1]) for i in at]
        group = np.zeros(len(ids), np.int64)                        # number of each document's mask
        highest = np.zeros(1, np.int64)                             # by mask
        for first in range(0, len(at), 64):                         # a word of 64 terms at a time
            word = np.zeros(len(ids), np.uint64)
            for bit, x in enumerate(lists[first:first + 64]):
                word[docs[x]] |= np.uint64(1 << bit)
            masks, of = np.unique(word, return_inverse=True)
            value = np.zeros(len(masks), np.int64)
            for bit, best in enumerate((times * most[at])[first:first + 64]):
                value += ((masks >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) * best
            both, group = np.unique(group * len(masks) + of, return_inverse=True)
            highest = highest[both // len(masks)] + value[both % len(masks)]
        bound = np.where(ids == _NO_ID, 0, highest[group])
        open_ = np.flatnonzero(bound >= self.least())
        open_ = open_[np.argsort(-bound[open_], kind="stable")]
        done, step = 0, 128
        while done < len(open_) and bound[open_[done]] >= self.least():
            some = open_[done:done + step]
            scores = np.zeros(len(some), np.int64)
            for x, n in zip(lists, times):
                place = np.minimum(np.searchsorted(docs[x], some), x.stop - x.start - 1)
                scores += np.where(docs[x][place] == some, n * worth[x][place], 0)
            self.add(scores, ids[some])
            done, step = done + step, 2 * step


def _search_items(index: DataFrame, items: list[Counter], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``item`` (its place in ``items``), ``id`` and ``score``: the k best of each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = [Ranking(terms, k) for terms in items]
        for batch in batches:
            for row in range(batch.num_rows):
                _, _, terms, holders, ids, lengths, docs, times = (c[row].as_py() for c in batch.columns)
                if not terms:
                    continue
                ids, lengths = np.frombuffer(ids, np.int64), np.frombuffer(lengths, np.int64)
                docs, times = np.frombuffer(docs, "<i4"), np.frombuffer(times, "<i4").astype(np.int64)
                starts = np.cumsum([0, *holders])
                damping = 12 * (75 + 25 * lengths * n_docs // n_terms)
                worth = np.repeat(weights[terms], holders) * (10**9 * times // (1000 * times + damping[docs]))
                slots = np.full(len(weights), -1)
                slots[terms] = np.arange(len(terms))
                most = np.maximum.reduceat(worth, starts[:-1])
                for item in ranked:
                    item.search(slots, starts, docs, worth, most, ids)
        found = [(i, x.ids, x.scores) for i, x in enumerate(ranked) if len(x.ids)]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([i for i, *_ in found], [len(x) for _, x, _ in found]).astype(np.int32)),
                 pa.array(np.concatenate([x for _, x, _ in found])), pa.array(np.concatenate([x for *_, x in found]))],
                ["item", "id", "score"])

    return index.mapInArrow(run, "item int, id long, score long")


def search(items: DataFrame, docs: DataFrame, k: int = 20, item_id: str = "item_id", item_text: str = "text", id_col: str = "doc_id",
           text_col: str = "text", group_chars: int = 4_000_000) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``id`` and ``score`` of each item's k best documents."""
    spark = items.sparkSession
    asked = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = chars // group_chars + 1
    asked = materialize(asked.withColumn("group", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))), "search_items")
    found = []
    for group in range(groups):
        rows = asked.where(F.col("group") == group).collect()       # about group_chars characters
        vocabulary: dict[bytes, int] = {}
        counted = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(r.text)) for r in rows]
        index = materialize(index_documents(docs, vocabulary, id_col, text_col), "lexical_index")
        n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        if not vocabulary or not n_terms:
            continue
        holders = np.zeros(len(vocabulary), np.int64)
        pairs = index.select(F.inline(F.arrays_zip("terms", "holders"))).groupBy("terms").agg(F.sum("holders")).collect()
        for term, n in pairs:                                       # one number per term of this group of items
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        best = _search_items(index, counted, weights, n_docs, n_terms, k)
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
        found.append(best.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "item")
                     .select("item_id", "rank", "id", "score"))
    empty = asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found) if found else empty
