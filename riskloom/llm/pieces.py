"""Token ids of whole texts, with each distinct blank-led piece encoded once per task.

Byte-level tokenizers with the usual split pattern never join characters across a single blank
between two visible characters, so a text's ids are those of its pieces in a row. Texts with white
space next to a blank are encoded as one piece.

Arrow splits the texts, numbers their distinct pieces and lays the ids out in order; Python sees
each distinct piece of a block once.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = r"\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_JOINED = f"[{SPACE}] | [{SPACE}]"


def lay_out(ids: list[bytes], numbers: pa.Array) -> tuple[np.ndarray, memoryview]:
    """The bytes of ``ids[n]`` for all ``numbers``, one after the other, and where each begins."""
    taken = pa.array(ids, pa.binary()).take(numbers)
    if not len(taken):
        return np.zeros(1, np.int32), memoryview(b"")
    return np.frombuffer(taken.buffers()[1], np.int32), memoryview(taken.buffers()[2] or b"")


def as_list(values: pa.Array) -> list:
    """Like ``to_pylist``, without its detour over one scalar object per value."""
    return values.to_numpy(zero_copy_only=False).tolist()


class PieceIds:
    """``encode`` turns a list of pieces into their ids, packed as little-endian 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = 400_000):
        self.encode, self.most = encode, most
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}        # by the piece without its leading blank

    def _of(self, pieces: list[str], known: dict[str, bytes], lead: str = "") -> list[bytes]:
        new = list(set(pieces).difference(known))
        known.update(zip(new, self.encode([lead + x for x in new])))
        return [known[x] for x in pieces]

    def of(self, texts: pa.Array) -> list[bytes]:
        if len(self.first) + len(self.later) > self.most:       # bounds the memory, not the result
            self.first, self.later = {}, {}
        texts = pc.fill_null(texts, "")
        joined = pc.match_substring_regex(texts, _JOINED)
        split = pc.split_pattern(texts.filter(pc.invert(joined)), " ")
        starts, pieces = split.offsets.to_numpy(), split.flatten()
        heads = self._of(as_list(pieces.take(pa.array(starts[:-1]))), self.first)
        numbered = pieces.dictionary_encode()
        ends, data = lay_out(self._of(as_list(numbered.dictionary), self.later, " "), numbered.indices)
        plain = iter([h + data[ends[a + 1]:ends[b]] for h, a, b in zip(heads, starts[:-1], starts[1:])])
        whole = iter(self.encode(as_list(texts.filter(joined))))
        return [next(whole if x else plain) for x in as_list(joined)]


def text_ranges(texts: pa.Array, size: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each, so that work arrays stay small."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = before = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, stop
        start, before = stop, int(ends[stop - 1])


def encode_batches(batches: Iterator[pa.RecordBatch], column: str, pieces: PieceIds,
                   end: bytes = b"") -> Iterator[pa.RecordBatch]:
    """Each batch with its texts replaced by ``token_ids``, in blocks of bounded size."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        for start, stop in text_ranges(batch.column(at)):
            part = batch.slice(start, stop - start)
            ids = pa.array([x + end for x in pieces.of(part.column(at))], pa.binary())
            yield part.set_column(at, "token_ids", ids)
            del part, ids
            pa.default_memory_pool().release_unused()
        del batch                                               # else it stays while the next one is read


def packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()
