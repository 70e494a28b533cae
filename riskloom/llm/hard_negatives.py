"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Vectors are turned by a fixed random rotation and stored as one-bit codes: the signs of the turned
vector, then the signs of what that leaves over, and so on. With each code goes its alignment, the inner
product of code and vector, and at the end the length of the rest. An anchor's inner product with the
codes is estimated by popcounts over the bit planes of its own, rounded components. The rounding error is
known, and by Cauchy-Schwarz the rest adds at most the product of both lengths, so every score lies in a
known interval. Only rows whose interval can still matter are scored, exactly, in whole numbers.

Vectors are arrays of whole numbers. Rows without an id or a label take no part, nor do null vectors and
those holding null; shorter vectors count as filled up with zeros. Higher scores come first, ties go to the
smaller id, and no row is its own positive. Copies under other ids each take a place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.vectors import exact, matrix, meet
from riskloom.session import materialize

LEVELS, PLANES = 5, 6


def rotation(width: int, seed: int = 11) -> np.ndarray:
    """A random rotation of so many dimensions, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words; the row length is a multiple of 64."""
    return np.packbits(bits, axis=-1).view(np.uint64)


def encode(turned: np.ndarray, levels: int = LEVELS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (row, level, word), their alignments (row, level) and the length of what they leave over."""
    rest, codes, aligned = turned.copy(), [], []
    for _ in range(levels):
        up = rest >= 0
        unit = np.where(up, 1.0, -1.0) / np.sqrt(rest.shape[1])
        along = (rest * unit).sum(axis=1)
        rest -= along[:, None] * unit
        codes.append(_words(up))
        aligned.append(along)
    return np.stack(codes, axis=1), np.stack(aligned, axis=1), np.sqrt((rest ** 2).sum(axis=1))


def intervals(turned: np.ndarray, codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest inner product that one turned vector can have with each coded one."""
    low, width = turned.min(), len(turned)
    step = max(float(turned.max() - low) / (2 ** PLANES - 1), 1e-12)
    rounded = np.rint((turned - low) / step).astype(np.uint8)
    known = low + step * rounded
    total = low * np.bitwise_count(codes).sum(axis=2, dtype=np.int64)      # sum of the rounded components under each code
    for bit in range(PLANES):
        plane = _words((rounded >> bit) & 1)
        total = total + step * 2 ** bit * np.bitwise_count(codes & plane).sum(axis=2, dtype=np.int64)
    estimate = (aligned * (2 * total - known.sum())).sum(axis=1) / np.sqrt(width)
    length = np.sqrt((turned ** 2).sum())
    slack = np.abs(turned - known).sum() / np.sqrt(width) * np.abs(aligned).sum(axis=1) + length * rest
    slack = slack * (1 + 1e-9) + 1e-9 * length * np.abs(aligned).sum(axis=1) + 1e-6
    return estimate - slack, estimate + slack


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th highest value; no bound if there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


class Block:
    """Anchors and candidates of one task."""

    def __init__(self, rows: pd.DataFrame, anchors: pd.DataFrame):
        codes = np.frombuffer(b"".join(rows["codes"]), np.uint64)
        self.codes = codes.reshape(len(rows), LEVELS, -1)
        width = 64 * self.codes.shape[2]
        self.aligned, self.rest = np.array(rows["aligned"].tolist()), rows["rest"].to_numpy()
        self.ids = rows["id"].to_numpy()
        self.vectors, self.asked = exact(matrix(rows["v"], width), matrix(anchors["v"], width))
        self.turned = self.asked @ rotation(width)

    def scores(self, anchor: int, rows: np.ndarray) -> np.ndarray:
        return (self.vectors[rows] @ self.asked[anchor]).astype(np.int64)

    def intervals(self, anchor: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return intervals(self.turned[anchor], self.codes[rows], self.aligned[rows], self.rest[rows])

    def positives(self, anchor: int, own: int, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best of ``rows`` but the anchor's own."""
        rows = rows[self.ids[rows] != own]
        low, high = self.intervals(anchor, rows)
        rows = rows[high >= _kth(low, k)]
        scores = self.scores(anchor, rows)
        best = _best(scores, self.ids[rows], k)
        return self.ids[rows[best]], scores[best]

    def negatives(self, anchor: int, rows: np.ndarray, bands: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each band of scores, the k best of ``rows`` within it."""
        low, high = self.intervals(anchor, rows)
        open_ = np.zeros(len(rows), bool)
        for least, most in bands:
            sure = low[(low >= least) & (high <= most)]
            open_ |= (low <= most) & (high >= max(least, _kth(sure, k)))
        rows = rows[open_]
        scores, found = self.scores(anchor, rows), []
        for least, most in bands:
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            best = inside[_best(scores[inside], self.ids[rows[inside]], k)]
            found.append((self.ids[rows[best]], scores[best]))
        return found


def _coded(df: DataFrame) -> DataFrame:
    """``df`` with the codes of its vectors ``v``, written to the shared folder."""
    width = 64 * max(1, -(-(df.agg(F.max(F.size("v"))).first()[0] or 0) // 64))

    def run(batches):
        turn = rotation(width)
        for rows in batches:
            codes, aligned, rest = encode(matrix(rows["v"], width) @ turn)
            yield rows.assign(codes=[c.tobytes() for c in codes], aligned=list(aligned), rest=rest)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    return materialize(df.mapInPandas(run, f"{fields}, codes binary, aligned array<double>, rest double"), "coded_vectors")


def mine(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
         id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label", anchor_rows: int = 16384,
         candidate_rows: int = 8192) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score
    between ``least_percent`` and ``most_percent`` of that row's score.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("v"),
                     F.col(label_col).cast("string").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = _coded(rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull()
                             & ~F.exists("v", lambda x: x.isNull())))
    anchors, rows = rows.where("anchor").select("id", "v", "label"), rows.drop("anchor")

    def find_positives(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"id": [], "positive_id": [], "positive_score": []}, dtype="int64")]
        if len(asked) and len(block):
            b, by_label = Block(block, asked), block.groupby("label").indices
            for i, (own, label) in enumerate(zip(asked["id"], asked["label"])):
                ids, scores = b.positives(i, own, by_label.get(label, np.zeros(0, int)), positives)
                found.append(pd.DataFrame({"id": own, "positive_id": ids, "positive_score": scores}))
        return pd.concat(found)

    near = meet(anchors, rows, anchor_rows, candidate_rows).applyInPandas(find_positives, "id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives).groupBy("id").agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    asked = materialize(anchors.join(near, "id"), "anchors_with_positives")

    def find_negatives(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: [] for c in ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")}, dtype="int64")]
        if len(asked) and len(block):
            b, labels = Block(block, asked), block["label"].to_numpy()
            others = {x: np.flatnonzero(labels != x) for x in asked["label"].unique()}
            for i, (own, label, ids, scores) in enumerate(zip(asked["id"], asked["label"], asked["positive_ids"], asked["positive_scores"])):
                # The lowest and highest whole number within the shares of each positive's score.
                bands = [(-(-least_percent * int(s) // 100), most_percent * int(s) // 100) for s in scores]
                for other, score, (negative_ids, negative_scores) in zip(ids, scores, b.negatives(i, others[label], bands, negatives)):
                    found.append(pd.DataFrame({"anchor_id": own, "positive_id": other, "negative_id": negative_ids,
                                               "positive_score": score, "negative_score": negative_scores}))
        return pd.concat(found)

    found = meet(asked, rows, anchor_rows, candidate_rows).applyInPandas(
        find_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
