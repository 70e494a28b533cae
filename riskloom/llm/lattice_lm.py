"""Document likelihood over all ways to cut words into subword pieces.

The pieces come from an existing sentencepiece vocabulary; their scores are log shares of the
pieces that its own segmentation gives the distinct training words. A word's lattice sums, over every
segmentation, the product of its pieces, by a forward recursion in log space; a character outside the
vocabulary costs its byte pieces. One more arc spans a whole training word: it weighs the word's
discounted share of the training tokens, and the pieces share what the discount leaves over. Words are
independent, and each document ends with one end token, so its probability is the product of all.

Each distinct word of the corpus is scored once. Documents look up the most frequent words (at most
``head``) in memory and get the rest by a join. Case: A-Z count as a-z. Null texts count as empty: the end token
alone. Words unseen in training have a likelihood too. Repeated rows are scored alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.text import blocks
from riskloom.session import materialize

END = b"\n"               # cannot be a word
_LOG10 = log(10)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def _key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _batch(schema: str, *columns) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "double": pa.float64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def word_counts(df: DataFrame, text_col: str, trained: Column) -> DataFrame:
    """``word``, ``trained`` and ``seen``: how often it occurs in training texts and in all texts."""
    schema = "word binary, trained long, seen long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, other = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            every = list(learned.keys() | other.keys())
            return _batch(schema, every, [learned[w] for w in every], [learned[w] + other[w] for w in every])

        for batch in batches:
            for text, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (learned if own else other).update(_words(text) + [END])
                if len(learned) + len(other) > 600_000:
                    yield rows()
                    learned.clear()
                    other.clear()
        yield rows()

    parts = df.select(F.col(text_col), trained).mapInArrow(count, schema)
    return parts.groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))


def piece_scores(counts: DataFrame, vocabulary: bytes, smoothing: float = 0.1) -> dict[str, float]:
    """Log share of each piece in the distinct training words; one entry per piece of the vocabulary."""

    schema = "piece long, n long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        seen = np.zeros(pieces.get_piece_size(), np.int64)
        for batch in batches:
            ids = pieces.encode([w.decode() for w in batch.column(0).to_pylist() if w != END], num_threads=1)
            seen += np.bincount(np.array([i for x in ids for i in x], np.int64), minlength=len(seen))
        k = seen.nonzero()[0]
        yield _batch(schema, k, seen[k])

    total = counts.where("trained > 0").select("word").mapInArrow(count, schema)
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    size = pieces.get_piece_size()
    share = np.full(size + 1, smoothing)
    share[-1] = 1                       # the end token counts as one more word
    for r in total.groupBy("piece").agg(F.sum("n").alias("n")).collect():
        share[r.piece] += r.n
    used = [i for i in range(size) if not (pieces.is_control(i) or pieces.is_unknown(i))]
    scores = np.log(share) - log(share[used].sum() + share[-1])
    return {pieces.id_to_piece(i): float(scores[i]) for i in used} | {END.decode(): float(scores[-1])}


def lattice_score(word: bytes, scores: dict[str, float], longest: int) -> float:
    """Log probability of a word: the sum over all its segmentations."""
    if word == END:
        return scores[END.decode()]
    text = "▁" + word.decode("utf-8", "replace")
    n = len(text)
    ahead: list[float | None] = [None] * (n + 1)
    ahead[0] = 0.0
    for i in range(n):
        here = ahead[i]
        for j in range(i + 1, min(n, i + longest) + 1):
            score = scores.get(text[i:j])
            if score is None:
                if j > i + 1:
                    continue
                score = sum(scores.get(f"<0x{b:02X}>", -20.0) for b in text[i].encode("utf-8", "replace"))
            way, known = here + score, ahead[j]
            if known is None:
                ahead[j] = way
            else:
                ahead[j] = known + log1p(exp(way - known)) if known > way else way + log1p(exp(known - way))
    return ahead[n]


@dataclass
class LatticeModel:
    words: DataFrame                    # key, known, base, score: one row per distinct word
    head: dict[bytes, tuple]            # known, base and score of the most frequent words
    tokens: int                         # training tokens


def fit(df: DataFrame, vocabulary_file: str, trained: Column, text_col: str = "text", head: int = 500_000,
        discount: float = 0.7) -> LatticeModel:
    """Learn from the rows where ``trained`` holds; words of all rows are scored."""
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()
    counts = materialize(word_counts(df, text_col, trained), "word_counts")
    total = counts.agg(F.coalesce(F.sum("trained"), F.lit(0)).alias("n"), F.count_if(F.col("trained") > 0).alias("kinds")).first()
    tokens, kinds = total.n, total.kinds
    scores = piece_scores(counts, vocabulary)
    longest, spare = max(map(len, scores)), log(discount * kinds / tokens) if tokens else 0.0
    schema = "word binary, key long, seen long, known long, base double, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            pieces = spare + np.array([lattice_score(w, scores, longest) for w in words])
            whole = np.log(np.maximum(n - discount, 1e-300) / max(tokens, 1))
            yield _batch(schema, words, [_key(w) for w in words], batch.column(2), (n > 0).astype(int),
                         np.log10((n + 0.1) / (tokens + 0.1 * (kinds + 1))),
                         np.where(n > 0, np.logaddexp(whole, pieces), pieces) / _LOG10)

    words = materialize(counts.mapInArrow(score, schema), "word_scores")
    # No more than ``head`` words can each hold one part in ``head`` of all tokens.
    every = words.agg(F.sum("seen")).first()[0] or 0
    top = words.where(F.col("seen") * head >= every).select("word", "known", "base", "score").collect()
    return LatticeModel(words.select("key", "known", "base", "score"), {bytes(r.word): tuple(r)[1:] for r in top}, tokens)


def likelihood(df: DataFrame, model: LatticeModel, text_col: str = "text", keep: Sequence[str] = ("*",)) -> DataFrame:
    """The columns ``keep`` packed into ``row``, with ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10).

    ``base_score`` is the plain word model for comparison: each token's smoothed share of the
    training tokens. The rows are written to the shared folder once, so keep only what you need.
    """
    head = {w: i for i, w in enumerate(model.head)}
    table = np.array(list(model.head.values()) or np.zeros((1, 3)), float)
    sums_of = "id long, n_tokens long, n_known long, base double, score double, rare array<long>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, texts = batch.column(0), batch.column(1), batch.column(2).to_pylist()
            for a, b in blocks(texts):
                sums, sizes, rare = np.zeros((b - a, 3)), [], []
                for i, text in enumerate(texts[a:b]):
                    words = _words(text) + [END]
                    at = np.array([head.get(w, -1) for w in words])
                    sums[i] = table[at[at >= 0]].sum(axis=0)
                    sizes.append(len(words))
                    rare.append([_key(words[k]) for k in np.flatnonzero(at < 0)])
                out = _batch(sums_of, ids.slice(a, b - a), sizes, sums[:, 0].astype(int), sums[:, 1], sums[:, 2], rare)
                yield out.append_column("row", rows.slice(a, b - a))

    packed = df.select(F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("id"), F.col(text_col).alias("text"))
    schema = StructType([*StructType.fromDDL(sums_of).fields, packed.schema["row"]])
    parts = materialize(packed.mapInArrow(score, schema), "lattice_parts")
    rare = parts.select("id", F.explode("rare").alias("key")).join(model.words, "key").groupBy("id").agg(
        F.sum("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("score").alias("more_score"))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return parts.drop("rare").join(rare, "id", "left").select(
        "row", "n_tokens", plus("n_known", "more_known").alias("n_known"), plus("base", "more_base").alias("base_score"),
        plus("score", "more_score").alias("score"))
