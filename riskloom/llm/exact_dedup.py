"""Exact duplicates through counting quotient filters.

Every partition packs the 64-bit fingerprints of its texts into counting quotient filters, one for each
range of fingerprints: the high bits of a fingerprint are its place, the low ones, its remainder, are
stored in sorted order beside a count. Nothing is lost, so the filters of all partitions merge exactly, by
merging sorted remainders and adding up counts. Fingerprints counted once belong to unique texts, which are
done. Texts behind the others are grouped by their bytes, so equal fingerprints of different texts do no harm.

Texts are equal when they are identical after lower-casing A-Z; null counts as empty. The row with the
largest key stays, and rows that repeat both key and text stay or go together. A null key is the smallest.
Copies are combined before they are moved, so a text that fills a third of the table costs no more than others.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize

_FILTER = "segment long, bits int, places binary, run_ends binary, remainders binary, counts binary"
BROADCAST_ROWS = 1_000_000      # a table of keys and numbers up to this length is sent to all tasks


def pack(prints: np.ndarray, counts: np.ndarray, width: int) -> tuple[int, bytes, bytes, bytes, bytes]:
    """A filter of sorted, distinct fingerprints of ``width`` bits: its place bits and its four parts."""
    bits = min(width - 1, max(1, int(len(prints) - 1).bit_length()))
    rest = np.uint64(width - bits)
    place, remainder = (prints >> rest).astype(np.int64), prints & ((np.uint64(1) << rest) - np.uint64(1))
    taken = np.zeros(1 << bits, bool)
    taken[place] = True
    run_end = np.append(place[1:] != place[:-1], True)
    size = -(-(width - bits) // 8)
    return (bits, np.packbits(taken).tobytes(), np.packbits(run_end).tobytes(),
            np.ascontiguousarray(remainder.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]).tobytes(),
            np.where(counts < 255, counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype("<i8").tobytes())


def unpack(bits: int, places: bytes, run_ends: bytes, remainders: bytes, counts: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter, and their counts."""
    size = -(-(width - bits) // 8)
    n = len(remainders) // size
    remainder = np.zeros((n, 8), np.uint8)
    remainder[:, :size] = np.frombuffer(remainders, np.uint8).reshape(n, size)
    run_end = np.unpackbits(np.frombuffer(run_ends, np.uint8), count=n).astype(np.int64)
    place = np.flatnonzero(np.unpackbits(np.frombuffer(places, np.uint8)))[np.cumsum(run_end) - run_end]
    number = np.frombuffer(counts[:n], np.uint8).astype(np.int64)
    number[number == 255] = np.frombuffer(counts[n:], "<i8")
    return place.astype(np.uint64) << np.uint64(width - bits) | remainder.view("<u8").ravel(), number


def add_up(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints with their summed counts. Sorted runs in ``prints`` are merged, not sorted anew."""
    order = np.argsort(prints, kind="stable")
    prints = prints[order]
    starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[:len(prints)])
    return prints[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


def repeated_fingerprints(df: DataFrame, column: str, segments_log2: int) -> DataFrame:
    """``column`` and ``n`` of the fingerprints that occur more than once, each range of them merged by a task."""
    width = 64 - segments_log2
    low = np.uint64((1 << width) - 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [add_up(b.column(0).to_numpy().view(np.uint64), np.ones(b.num_rows, np.int64)) for b in batches if b.num_rows]
        if parts:
            prints, counts = add_up(*map(np.concatenate, zip(*parts)))
            segment = (prints >> np.uint64(width)).astype(np.int64) if segments_log2 else np.zeros(len(prints), np.int64)
            cuts = np.flatnonzero(np.diff(segment)) + 1
            rows = [(int(s[0]), *pack(p & low, c, width)) for s, p, c in zip(*(np.split(x, cuts) for x in (segment, prints, counts)))]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=[x.split()[0] for x in _FILTER.split(", ")]),
                                             pa.schema([("segment", pa.int64()), ("bits", pa.int32()), *[
                                                 (x, pa.binary()) for x in ("places", "run_ends", "remainders", "counts")]]),
                                             preserve_index=False)

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack(*row, width) for row in filters.drop(columns="segment").itertuples(index=False)]
        prints, counts = add_up(*map(np.concatenate, zip(*parts)))
        again = counts > 1
        top = np.uint64(int(filters["segment"].iloc[0]) << width)
        return pd.DataFrame({column: (prints[again] | top).view(np.int64), "n": counts[again]})

    return df.select(column).mapInArrow(build, _FILTER).groupBy("segment").applyInPandas(merge, f"{column} long, n long")


def _attach(rows: DataFrame, listed: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """Left join with a table that says in ``n`` how many of the ``total`` rows it matches.

    A short table is sent to all tasks. Of a long one only the keys of more than a thousandth of all
    rows are, a thousand at most, so that no task of the shuffled join gets a large group.
    """
    keys = list(keys)
    if listed.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(listed), keys, "left")
    large = F.col("n") > total / 1000
    tried = rows.join(F.broadcast(listed.where(large)), keys, "left")
    rest = tried.where("n is null").select(*rows.columns).join(listed.where(~large), keys, "left")
    return tried.where("n is not null").unionByName(rest)


def exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", segment_rows: int = 2_000_000) -> DataFrame:
    """``id``, ``keep_id`` (of the row that stays), ``group_size``, ``kept`` and ``text_sha256`` of every row."""
    lowered = F.translate(F.coalesce(F.col(text_col), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    texts = df.select(F.col(id_col).cast("long").alias("id"), lowered.alias("text")).withColumn("print", F.xxhash64("text"))
    rows = materialize(texts.select("id", "print", F.sha2("text", 256).alias("text_sha256")), "fingerprints")
    total = rows.count()
    again = materialize(repeated_fingerprints(rows, "print", (total // segment_rows).bit_length()), "repeated_fingerprints")
    checked = _attach(texts, again, ["print"], total).where("n is not null").groupBy("print", "text").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # From here on the digest tells apart the few different texts under one fingerprint.
    groups = materialize(checked.select("print", F.sha2("text", 256).alias("text_sha256"), "keep_id", "n"), "equal_texts")
    keep = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return _attach(rows, groups, ["print", "text_sha256"], total).select(
        "id", keep.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")
