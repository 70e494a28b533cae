"""Token ids on disk as compressed byte planes with a chunk index.

Each row of the written table is one chunk: whole documents in ascending key order. Its ids are cut
into blocks of fixed size (the last one filled up with zeros); the bytes of a block are transposed,
so that first bytes lie together, then second bytes, and so on, and each of these planes is
compressed with zstandard by itself. The other columns are the chunk index: shard, chunk, place of
its first id in the shard, keys and lengths of its documents. Reading the index alone skips the planes.

The table is written by Spark's Parquet writer, so a lost executor leaves no half-written chunk and
any storage that Spark reaches will do. Null texts hold the end id only; null keys come first;
documents of one key stand in the order of their text. An empty table writes an empty index.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers.models import BPE

from riskloom.llm.bpe import PieceEncoder, byte_letters
from riskloom.llm.pieces import PieceIds, encode_batches, packed

BLOCK = 1 << 16
CHUNK = 1 << 20       # a chunk ends with the document that takes it to so many ids
_SCHEMA = ("shard int, chunk int, first_id long, n_ids long, keys array<long>, lengths array<long>, "
           "planes array<binary>")


def to_planes(ids: bytes, block: int = BLOCK) -> list[bytes]:
    """The four byte planes of each block, compressed."""
    pack = zstandard.ZstdCompressor(level=3).compress
    data = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [pack(np.ascontiguousarray(np.pad(part, ((0, block - len(part)), (0, 0)))[:, k]).tobytes())
            for part in (data[i:i + block] for i in range(0, len(data), block)) for k in range(4)]


def from_planes(planes: list[bytes], n_ids: int) -> bytes:
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[i:i + 4]], axis=1) for i in range(0, len(planes), 4)]
    return np.concatenate(blocks).tobytes()[:4 * n_ids] if blocks else b""


def library_encoder(spec: str) -> PieceEncoder:
    """Encodes words with the tokenizers library. Its own word memory is off: every word comes once."""
    whole = json.loads(spec)
    model, specials = whole["model"], {t["content"]: t["id"] for t in whole["added_tokens"]}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    tokenize = BPE(model["vocab"], merges, cache_capacity=0).tokenize
    letters = {b: letter for letter, b in byte_letters().items()}
    spell = lambda word: word.encode("utf-8", "replace").decode("latin-1").translate(letters)
    return PieceEncoder(specials, lambda words: [packed([t.id for t in tokenize(spell(w))]) for w in words])


def write_tokens(df: DataFrame, path: str, tokenizer_file: str, key_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 2, shards: int | None = None) -> None:
    """Encode every text with the tokenizers library, add ``end_id`` and write the token table to a new folder."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    end = packed([end_id])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(spec)
        shard = chunk = first = size = 0
        keys, ids = [], []

        def row() -> pa.RecordBatch:
            whole = b"".join(ids)
            values = [shard, chunk, first, len(whole) // 4, keys, [len(x) // 4 for x in ids], to_planes(whole)]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              [x.split()[0] for x in _SCHEMA.split(", ")])

        for batch in encode_batches(batches, "text", PieceIds(encode), end):
            for number, key, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                shard, size = number, size + len(tokens) // 4
                keys.append(key)
                ids.append(tokens)
                if size >= CHUNK:
                    yield row()
                    chunk, first, size, keys, ids = chunk + 1, first + size, 0, [], []
        if keys:
            yield row()

    docs = df.select(F.col(key_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    n = shards or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.repartitionByRange(n, "key").sortWithinPartitions("key", "text")
    ordered.select(F.spark_partition_id().alias("shard"), "key", "text").mapInArrow(chunks, _SCHEMA).write.option(
        "compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``start`` (ids of all documents before it) and ``token_ids`` of each document of a token table."""
    table = spark.read.parquet(path)
    # One number per shard, from the index alone.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    sizes = table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    starts = {r.shard: r.before or 0 for r in sizes.select("shard", before.alias("before")).collect()}

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, _, first, n_ids, keys, lengths, planes = (c[i].as_py() for c in batch.columns)
                ids, ends = from_planes(planes, n_ids), np.cumsum([0, *lengths])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(starts[shard] + first + ends[:-1], pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["key", "start", "token_ids"])

    return table.mapInArrow(documents, "key long, start long, token_ids binary")
