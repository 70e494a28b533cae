"""Language identification by error-correcting output codes.

Every language has a codeword; one binary classifier per bit tells from character n-grams whether a
text belongs to the languages whose bit is set. A text gets the language whose codeword costs the
least: the logistic loss of each bit, weighted by how well that bit's classifier recognised the
language in training. A narrow lead over the second codeword marks the text as ambiguous.

The classifiers are fitted on at most about ``sample`` documents of each language. Null texts and
texts without a letter are ``und`` with score 0, as is everything when there is nothing to learn
from. Rows with a null language are not learned from. Texts are read whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from riskloom.llm.text import WordNumbers, blocks

BUCKETS = 1 << 15
_LETTER = regex.compile(r"\p{L}")


def ngrams(words: list[bytes], longest: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams within each blank-padded word, and the word each belongs to."""
    text = np.frombuffer(b"".join(b" " + w + b" " for w in words), np.uint8).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words], np.int64)
    word, left = np.repeat(np.arange(len(words)), lengths), np.repeat(np.cumsum(lengths), lengths) - np.arange(len(text))
    found, owner, code = [], [], np.zeros(len(text), np.uint64)
    for n in range(1, longest + 1):
        code[:len(text) - n + 1] = code[:len(text) - n + 1] * np.uint64(257) + text[n - 1:] + np.uint64(1)
        inside = left >= n
        found.append((code[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int32))
        owner.append(word[inside])
    return np.concatenate(found), np.concatenate(owner)


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 per class: every way to split up to six classes, else random rows far apart."""
    if n < 2:
        return np.zeros((n, 0), np.float32)
    if n <= 6:
        bits = [[1 if c == 0 or not (k >> (c - 1)) & 1 else -1 for k in range(1, 1 << (n - 1))] for c in range(n)]
        return np.array(bits, np.float32)
    rng, length, best, apart = np.random.default_rng(seed), math.ceil(10 * math.log2(n)), None, -1.0
    for _ in range(50):
        code = np.where(rng.permuted(np.tile(np.arange(n) % 2, (length, 1)), axis=1).T > 0, 1, -1).astype(np.float32)
        distance = (length - code @ code.T) / 2 + length * np.eye(n)
        if distance.min() > apart:
            best, apart = code, distance.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray          # language x bit
    weights: np.ndarray       # n-gram bucket x bit: log odds of the bit
    trust: np.ndarray         # language x bit: sums to 1 for each language

    def margins(self, numbers: WordNumbers, texts: list[str | None]) -> np.ndarray:
        """Each bit's evidence in each text, over the root of its number of n-grams."""
        word, lengths = numbers.of(texts)
        sums = np.zeros((len(texts), self.code.shape[1] + 1))
        some = lengths > 0
        if some.any():
            sums[some] = np.add.reduceat(numbers.values[word], (np.cumsum(lengths) - lengths)[some], axis=0, dtype=np.float64)
        return sums[:, :-1] / np.sqrt(np.maximum(sums[:, -1:], 1))

    def numbers(self) -> WordNumbers:
        def describe(words: list[bytes]) -> np.ndarray:
            out = np.zeros((len(words), self.code.shape[1] + 1), np.float32)
            if words:
                bucket, word = ngrams(words)
                for b in range(self.code.shape[1]):
                    out[:, b] = np.bincount(word, self.weights[bucket, b], len(words))
                out[:, -1] = np.bincount(word, minlength=len(words))
            return out
        return WordNumbers(describe)

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best language, its share of the weight, and its lead over the second."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None])
        cost = (loss * self.trust[None]).sum(axis=2) * max(1, self.code.shape[1])
        share = np.exp(cost.min(axis=1, keepdims=True) - cost)
        share /= share.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        return share.argmax(axis=1), ranked[:, -1], ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)


def fit(df: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
        sample: int = 8000) -> LanguageModel:
    """Learn from rows with a language; ``sample`` bounds the documents taken of each, by a hash of their key and text."""
    known = df.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                                                         F.xxhash64(F.col(key_col), F.lit(3)).alias("turn"))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    code = codewords(len(languages))
    if not languages:
        return LanguageModel([], code, np.zeros((BUCKETS, 0)), code)
    part = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))])
    chosen = known.where(F.pmod("turn", F.lit(1_000_000)) < F.element_at(part, F.col("lang")) * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(languages), BUCKETS))
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            for k, lang in enumerate(languages):
                words: dict[bytes, int] = {}
                for x, t in zip(langs, texts):
                    if x == lang:
                        for w in (t or "").encode("utf-8", "replace").lower().split():
                            words[w] = words.get(w, 0) + 1
                if words:
                    bucket, word = ngrams(list(words))
                    seen[k] += np.bincount(bucket, np.array(list(words.values()), float)[word], BUCKETS)
        k, bucket = seen.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(bucket), pa.array(seen[k, bucket])], ["k", "bucket", "n"])

    total = chosen.mapInArrow(count, "k long, bucket long, n double").groupBy("k", "bucket").agg(F.sum("n").alias("n")).toPandas()
    seen = np.full((len(languages), BUCKETS), 0.5)
    seen[total["k"], total["bucket"]] += total["n"]
    rate = seen / seen.sum(axis=1, keepdims=True)
    side = lambda s: ((code == s).T @ rate) / np.maximum((code == s).sum(axis=0), 1)[:, None]
    weights = (np.log(side(1)) - np.log(side(-1))).T.astype(np.float32) if code.shape[1] else np.zeros((BUCKETS, 0), np.float32)
    model = LanguageModel(languages, code, weights, np.ones_like(code))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, right = model.numbers(), np.zeros((len(languages), code.shape[1] + 1))
        for batch in batches:
            langs, texts = (c.to_pylist() for c in batch.columns)
            at = np.array([languages.index(x) for x in langs], np.int64)
            ok = model.margins(numbers, texts) * code[at] > 0
            np.add.at(right, at, np.column_stack([ok, np.ones(len(at))]))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(languages)), pa.int64()), pa.array(list(right), pa.list_(pa.float64()))],
                                         ["k", "right"])

    tallies = chosen.mapInArrow(hits, "k long, right array<double>").select("k", F.posexplode("right").alias("b", "n"))
    right = np.zeros((len(languages), code.shape[1] + 1))
    for r in tallies.groupBy("k", "b").agg(F.sum("n").alias("n")).collect():
        right[r.k, r.b] = r.n
    model.trust = (right[:, :-1] + 1) / (right[:, -1:] + 2)
    model.trust = model.trust / np.maximum(model.trust.sum(axis=1, keepdims=True), 1e-9)
    return model


def identify(df: DataFrame, model: LanguageModel, text_col: str = "text", keep: Sequence[str] = ("*",),
             lead: float = 0.2) -> DataFrame:
    """The columns ``keep`` packed into ``row``, with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = model.numbers()
        for batch in batches:
            texts, names, scores, unsure = batch.column(1).to_pylist(), [], [], []
            for a, b in blocks(texts):
                part = texts[a:b]
                known = np.array([bool(model.languages) and bool(_LETTER.search(t or "")) for t in part])
                if known.any():
                    best, score, ahead = model.decode(model.margins(numbers, part))
                else:
                    best, score, ahead = (np.zeros(len(part), int),) * 3
                names += [model.languages[k] if ok else "und" for k, ok in zip(best, known)]
                scores.append(np.where(known, score, 0.0))
                unsure.append(known & (ahead < lead))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64()),
                 pa.array(np.concatenate(unsure or [[]]).astype(bool))], ["row", "lang_pred", "score", "ambiguous"])

    packed = df.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    schema = StructType([packed.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("ambiguous", BooleanType())])
    return packed.mapInArrow(run, schema)
