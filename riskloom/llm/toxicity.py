"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

The field tags each word as toxic or not. Its features are the word itself, its first three to six
bytes and its last three. Labelled words come from document labels: word beginnings that occur in
toxic documents far beyond chance, chosen one after the other until each toxic document holds several, so
that a passage copied many times does not mark all of its words. All words of clean documents are clean; the
other words of toxic documents may be either and teach nothing.

A document's score is the probability that it holds a toxic word at all, calibrated on the
training sample; its spans are runs of words whose forward-backward marginal is over a half.
Words are labelled on about ``toxic`` toxic and ``clean`` clean documents at most, and the field is
fitted on ``field_docs`` of them. Null and empty texts score as
texts without toxic words. Without toxic examples every text scores 0. Texts are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm.text import WordNumbers, blocks
from riskloom.session import materialize

SIZE = 1 << 18
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = b".,;:!?'\"()[]{}*#$%&|<>-_"


def features(words: list[bytes]) -> np.ndarray:
    """Six feature buckets per word; the last holds the ending."""
    out = np.empty((len(words), 6), np.int32)
    for i, w in enumerate(words):
        w = w.strip(_EDGES)
        out[i] = [crc32(x) % SIZE for x in (b"=" + w, w[:3], w[:4], w[:5], w[:6], b"-" + w[-3:])]
    return out


def softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


class Chains:
    """Sequences laid out step by step, so that each step of a recursion is one array operation."""

    def __init__(self, lengths: np.ndarray):
        self.by_length = np.argsort(-lengths, kind="stable")
        self.first = (np.cumsum(lengths) - lengths)[self.by_length]
        self.lengths = lengths[self.by_length]
        steps = int(self.lengths.max(initial=0))
        self.active = np.searchsorted(-self.lengths, -np.arange(steps), side="left") if steps else np.zeros(0, int)

    def forward(self, e: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of toxic given the words so far, per word; log of the total weight, per sequence.

        ``e``: each word's weight for toxic. ``t``: weights of the steps clean-toxic, toxic-clean,
        toxic-toxic. A sequence that is clean throughout weighs 1.
        """
        odds, total, now = np.zeros(len(e)), np.zeros(len(self.lengths)), None
        for s, n in enumerate(self.active):
            at = self.first[:n] + s
            if s == 0:
                now = e[at]
            else:
                now = now[:n]
                clean = softplus(now + t[1])
                total[:n] += clean
                now = e[at] + np.logaddexp(t[0], now + t[2]) - clean
            odds[at] = now
        some = self.lengths > 0
        total[some] += softplus(odds[(self.first + self.lengths - 1)[some]])
        out = np.zeros(len(total))
        out[self.by_length] = total
        return odds, out

    def backward(self, e: np.ndarray, t: np.ndarray) -> np.ndarray:
        """Log odds of toxic given the words after each word."""
        odds, now = np.zeros(len(e)), np.zeros(len(self.lengths))
        for s in range(len(self.active) - 2, -1, -1):
            n = self.active[s + 1]
            after = e[self.first[:n] + s + 1] + now[:n]
            now[:n] = np.logaddexp(t[1], t[2] + after) - softplus(t[0] + after)
            odds[self.first[:n] + s] = now[:n]
        return odds


@dataclass
class ToxicModel:
    weights: np.ndarray = field(default_factory=lambda: np.full(SIZE, -5.0, np.float32))
    steps: np.ndarray = field(default_factory=lambda: np.zeros(3))
    scale: tuple[float, float] = (1.0, -30.0)       # of the log odds that a document holds a toxic word

    def numbers(self) -> WordNumbers:
        return WordNumbers(lambda words: self.weights[features(words)].sum(axis=1) if words else np.zeros(0, np.float32))

    def read(self, numbers: WordNumbers, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document scores; each word's marginal; number of words of each text."""
        word, lengths = numbers.of(texts)
        e, chains = numbers.values[word].astype(float), Chains(lengths)
        odds, total = chains.forward(e, self.steps)
        marginal = 1 / (1 + np.exp(-np.clip(odds + chains.backward(e, self.steps), -50, 50)))
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * any_odds(total) + self.scale[1], -50, 50))), marginal, lengths


def any_odds(total: np.ndarray) -> np.ndarray:
    """Log odds that not all words are clean, from the log total weight."""
    return np.log(np.maximum(np.expm1(np.minimum(total, 50)), 1e-12))


def label_words(word: np.ndarray, doc: np.ndarray, toxic: np.ndarray, marks: np.ndarray, chance: float = 1e-2,
                lift: float = 5.0, enough: int = 8) -> np.ndarray:
    """Feature buckets that mark toxic words. ``marks``: buckets of each distinct word.

    The odds of a toxic document are ``lift`` times higher or more where a mark occurs, and a bucket that has
    nothing to do with toxicity is taken with a probability of at most ``chance``.
    """
    toxic = toxic.astype(bool)
    open_, found, rate = toxic * enough, [], toxic.mean()         # marks that each document still takes

    def holders(docs: np.ndarray, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of a document and a bucket that it holds."""
        inside = docs[doc]
        at, bucket = np.repeat(doc[inside].astype(np.int64), marks.shape[1]), marks[word[inside]].ravel()
        if only is not None:
            at, bucket = at[only[bucket]], bucket[only[bucket]]
        pair = np.unique(at * SIZE + bucket)
        return pair // SIZE, pair % SIZE

    def parts(docs: np.ndarray) -> Iterator[np.ndarray]:
        """The documents ``docs`` some hundreds at a time, in order: keeps the work arrays small."""
        for part in np.array_split(np.flatnonzero(docs), 1 + docs.sum() // 500):
            chosen = np.zeros(len(docs), bool)
            chosen[part] = True
            yield chosen

    pairs = tuple(map(np.concatenate, zip(*map(holders, parts(toxic)))))
    often, clean = np.bincount(pairs[1], minlength=SIZE) > 3, np.zeros(SIZE, np.int64)
    for chosen in parts(~toxic):
        clean += np.bincount(holders(chosen, often)[1], minlength=SIZE)
    limit = -np.log(chance / max(1, len(np.unique(pairs[1]))))
    while True:
        hits = np.bincount(pairs[1][open_[pairs[0]] > 0], minlength=SIZE)
        hits[found] = 0
        n = np.maximum(hits + clean, 1)
        share = np.clip(hits / n, 1e-9, 1 - 1e-9)
        # Chernoff bound on the chance of such a share among documents that have nothing to do with it.
        proof = np.where(share / (1 - share) > lift * rate / (1 - rate), n * (share * np.log(share / rate) + (1 - share) * np.log((1 - share) / (1 - rate))), 0)
        best = int(proof.argmax())
        if proof[best] < limit:
            return np.array(found, np.int64)
        found.append(best)
        open_[pairs[0][pairs[1] == best]] -= 1


def fit(df: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", key_col: str = "doc_id",
        toxic: int = 3000, clean: int = 12000, field_docs: int = 2000, rounds: int = 20) -> ToxicModel:
    """Learn from the documents that ``labels`` marks 0 or 1; they are taken by a hash of their key."""
    turn = F.pmod(F.xxhash64(F.col(key_col), F.lit(11)), F.lit(1_000_000))
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(key_col).alias("key"), turn.alias("turn")).agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("high")).where("label = high").drop("high")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if not counts.get(1) or not counts.get(0):
        return ToxicModel()
    part = F.when(F.col("label") == 1, toxic / counts[1]).otherwise(clean / counts[0])
    # A small written table, so the texts are filtered where they are read.
    keys = materialize(known.where(F.col("turn") < part * 1_000_000).select("key", "label"), "toxic_sample")
    # The chosen texts are written by tasks and numbered here in small lots: only word numbers stay in memory.
    sample = materialize(df.select(F.col(key_col).alias("key"), F.col(text_col).alias("text")).join(keys, "key").select(
        "text", F.col("label").cast("int").alias("label")), "toxic_texts")
    numbers, words, lengths, label = WordNumbers(features, most=1 << 30), [], [], []
    rows = sample.toLocalIterator()
    while lot := list(islice(rows, 200)):
        word, n = numbers.of([r.text for r in lot])
        words.append(word)
        lengths.append(n)
        label += [r.label for r in lot]
    if not 0 < sum(label) < len(label):
        return ToxicModel()
    return learn(numbers, np.concatenate(words), np.concatenate(lengths), np.array(label), counts, field_docs, rounds)


def learn(numbers: WordNumbers, word: np.ndarray, lengths: np.ndarray, label: np.ndarray, counts: dict[int, int],
          field_docs: int, rounds: int) -> ToxicModel:
    """The model of a sample: its word numbers one text after the other, the length and label of each text.

    ``counts`` says how many documents have each label in all.
    """
    every, every_length, doc = word, lengths, np.repeat(np.arange(len(label)), lengths)
    marks = label_words(word, doc, label, numbers.values[:, [0, 2, 3, 4]])
    is_mark = np.isin(numbers.values[:, [0, 2, 3, 4]], marks).any(axis=1)
    tag = is_mark[word] & (label[doc] == 1)
    # Toxic documents in which no word was labelled teach nothing.
    marked = np.bincount(doc[tag], minlength=len(label)) > 0
    told = ((label == 0) & (np.cumsum(label == 0) <= field_docs / 2)) | (marked & (np.cumsum(marked) <= field_docs / 2))
    keep = told[doc]
    e_of, chains, tag, word = numbers.values[word[keep]], Chains(lengths[told]), tag[keep], word[keep]
    model = ToxicModel(np.zeros(SIZE, np.float32), np.zeros(3))
    weights, steps = np.full(SIZE, -0.5), np.array([0.0, 0.0, 0.0])
    speed, step_speed = np.full(SIZE, 1e-3), np.full(3, 1e-3)
    own = np.ones(len(tag), bool)                      # the next word belongs to the same document
    own[np.cumsum(lengths[told])[lengths[told] > 0] - 1] = False
    sure = tag | (label[doc[keep]] == 0)               # the other words of toxic documents may be either
    here = np.flatnonzero(own)
    here = here[sure[here] & sure[here + 1]]
    for _ in range(rounds):
        e = weights[e_of].sum(axis=1)
        forward, _ = chains.forward(e, steps)
        back = chains.backward(e, steps)
        miss = tag - 1 / (1 + np.exp(-np.clip(forward + back, -50, 50)))
        grad = np.bincount(e_of.ravel(), np.repeat(np.where(sure, miss, 0), 6), SIZE) - 1e-3 * weights
        after = e[here + 1] + back[here + 1]
        ways = np.stack([np.zeros(len(here)), steps[0] + after, forward[here] + steps[1], forward[here] + steps[2] + after])
        ways = np.exp(ways - ways.max(axis=0))
        ways /= ways.sum(axis=0)
        a, b = tag[here], tag[here + 1]
        step_grad = np.array([(~a & b).sum(), (a & ~b).sum(), (a & b).sum()]) - ways[1:].sum(axis=1)
        speed += grad**2
        step_speed += step_grad**2
        weights += 0.5 * grad / np.sqrt(speed)
        steps += 0.5 * step_grad / np.sqrt(step_speed)
    model.weights, model.steps = weights.astype(np.float32), steps
    # Calibration: a logistic curve through the sample's own document odds, at the labels' true shares.
    emit = weights[numbers.values].sum(axis=1)
    ends, odds = np.cumsum(every_length), []
    for part in np.array_split(np.arange(len(label)), 1 + len(label) // 500):
        if len(part):
            emitted = emit[every[ends[part[0]] - every_length[part[0]]:ends[part[-1]]]]
            odds.append(any_odds(Chains(every_length[part]).forward(emitted, steps)[1]))
    x = np.concatenate(odds)
    weight = np.where(label == 1, counts[1] / (label == 1).sum(), counts[0] / (label == 0).sum())
    weight, a, b = weight / weight.sum(), 1.0, 0.0
    for _ in range(500):
        miss = weight * (label - 1 / (1 + np.exp(-np.clip(a * x + b, -50, 50))))
        a, b = max(0.05, a + 0.05 * (miss * x).sum()), b + 2.0 * miss.sum()
    model.scale = (float(a), float(b))
    return model


def score_toxicity(df: DataFrame, model: ToxicModel, text_col: str = "text", keep: Sequence[str] = ("*",)) -> DataFrame:
    """The columns ``keep`` packed into ``row``, with ``score`` and ``spans``: first and end character of each toxic run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = model.numbers()
        for batch in batches:
            texts, scores, spans = batch.column(1).to_pylist(), [np.zeros(0)], []
            for a, b in blocks(texts):
                score, marginal, lengths = model.read(numbers, texts[a:b])
                scores.append(score)
                ends = np.cumsum(lengths)
                hot = np.split(marginal > 0.5, ends[:-1])
                for text, flags in zip(texts[a:b], hot):
                    places, found = [], np.flatnonzero(flags)
                    if len(found):
                        at = [m.span() for m in _WORD.finditer(text)]
                        runs = np.split(found, np.flatnonzero(np.diff(found) > 1) + 1)
                        places = [{"start": at[r[0]][0], "end": at[r[-1]][1]} for r in runs]
                    spans.append(places)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores)), pa.array(spans, kind)],
                                             ["row", "score", "spans"])

    packed = df.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    result = StructType.fromDDL("score double, spans array<struct<start: int, end: int>>")
    return packed.mapInArrow(run, StructType([packed.schema["row"], *result.fields]))
