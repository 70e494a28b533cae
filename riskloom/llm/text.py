"""Words of a text: as column expressions, and numbered for numpy inside tasks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def without(text: Column, chars: str) -> Column:
    """The text with all ``chars`` taken out."""
    return F.translate(text, chars, "")


class WordNumbers:
    """Numbers the distinct words a task meets and keeps one row of numbers for each.

    ``describe`` turns new words (bytes) into an array with one row per word. The table starts
    anew once it holds ``most`` words, which bounds its memory and changes no result.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], most: int = 600_000):
        self.describe, self.most = describe, most
        self._start()

    def _start(self) -> None:
        self.index: defaultdict[bytes, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.values = self.describe([])

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, one after the other, and the number of words of each. A-Z count as a-z."""
        if len(self.index) > self.most:
            self._start()
        number, known = self.index.__getitem__, len(self.index)
        found = [np.fromiter(map(number, (t or "").encode("utf-8", "replace").lower().split()), np.int32) for t in texts]
        new = list(islice(reversed(self.index), len(self.index) - known))[::-1]
        if new:
            rows = self.describe(new)
            if known + len(new) > len(self.values):      # grow by doubling
                grown = np.zeros((max(2 * len(self.values), known + len(new)), *rows.shape[1:]), rows.dtype)
                grown[:known] = self.values[:known]
                self.values = grown
            self.values[known:known + len(new)] = rows
        return (np.concatenate(found) if found else np.zeros(0, np.int32)), np.array([len(x) for x in found], np.int64)


def blocks(texts: list[str | None], chars: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``chars`` characters each, so that work arrays stay small."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "") + 1
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
