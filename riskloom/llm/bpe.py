"""Byte-pair encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array. Each round finds the rank of every neighbouring
pair by binary search over the sorted keys of all merges, and merges each word's lowest-ranked pair.
Words that have no pair left leave the array.

Ids equal those of the ``tokenizers`` library for byte-level files with the usual split pattern,
special tokens in the text included. Null texts count as empty and give no ids. Texts of any length
are encoded whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from riskloom.llm.pieces import SPACE, PieceIds, as_list, encode_batches, lay_out

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NONE = np.int32(2**31 - 1)


def byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class Codec:
    """Merges and vocabulary of a byte-level tokenizer, as arrays."""

    byte_ids: np.ndarray       # id of each byte
    keys: np.ndarray           # left id * width + right id of each merge, sorted
    ranks: np.ndarray          # its rank, and the id it makes
    made: np.ndarray
    width: int
    specials: dict[str, int]
    spelled: list[bytes]       # bytes of each id
    in_order: bool             # no merge can follow a later one, so equal pairs may merge at once


def load(path: str) -> Codec:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab, letters = spec["model"]["vocab"], byte_letters()
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    width = 1 + max([*vocab.values(), *specials.values()])
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
    made = np.array([vocab[a + b] for a, b in pairs], np.int32)
    keys = left * width + right
    order = np.argsort(keys)
    first_use = np.full(width, len(pairs))
    np.minimum.at(first_use, left, np.arange(len(pairs)))
    np.minimum.at(first_use, right, np.arange(len(pairs)))
    spelled = [b""] * width
    for token, i in vocab.items():
        spelled[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    for token, i in specials.items():
        spelled[i] = token.encode()
    byte_ids = np.zeros(256, np.int32)
    for letter, b in letters.items():
        byte_ids[b] = vocab[letter]
    return Codec(byte_ids, keys[order], np.arange(len(pairs), dtype=np.int32)[order], made[order], width, specials, spelled,
                 bool((first_use[made] > np.arange(len(pairs))).all()))


def merge_words(words: list[bytes], codec: Codec) -> list[bytes]:
    """Token ids of each word, packed."""
    if not words:
        return []
    lengths = np.array([len(w) for w in words])
    ids = codec.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), lengths)
    done_ids, done_word = [], []
    while len(ids):
        inside = word[:-1] == word[1:]
        key = ids[:-1].astype(np.int64) * codec.width + ids[1:]
        at = np.minimum(np.searchsorted(codec.keys, key), len(codec.keys) - 1)
        found = inside & (codec.keys[at] == key)
        rank = np.append(np.where(found, codec.ranks[at], _NONE), _NONE).astype(np.int32)
        starts = np.flatnonzero(np.append(True, ~inside))
        best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
        over = best == _NONE
        if over.any():
            done_ids.append(ids[over])
            done_word.append(word[over])
        hit = (rank == best) & ~over
        # Of hits that overlap (the same symbol again and again) every second one merges, from the left.
        spot = np.flatnonzero(hit)
        run = np.append(True, np.diff(spot) > 1)[:len(spot)]
        nth = np.arange(len(spot)) - np.maximum.accumulate(np.where(run, np.arange(len(spot)), 0))
        spot = spot[nth % 2 == 0]
        if not codec.in_order:                       # then only the leftmost pair of each word is sure
            spot = spot[np.append(True, word[spot][1:] != word[spot][:-1])[:len(spot)]]
        ids[spot] = codec.made[at[spot]]
        stay = ~over
        stay[spot + 1] = False
        ids, word = ids[stay], word[stay]
    ids, word = np.concatenate(done_ids), np.concatenate(done_word)
    ids = ids[np.argsort(word, kind="stable")]
    ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
    data = ids.astype("<u4").tobytes()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


class PieceEncoder:
    """Packed ids of pieces: special tokens first, then words by the split pattern, each distinct word once.

    ``encode`` gives the packed ids of a list of words.
    """

    def __init__(self, specials: dict[str, int], encode: Callable[[list[str]], list[bytes]], most: int = 500_000):
        self.encode, self.most, self.words = encode, most, {}
        self.specials = {(name,): np.array([i], "<u4").tobytes() for name, i in specials.items()}
        names = sorted(specials, key=len, reverse=True)              # the longest first, as the library does
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self.split = regex.compile(SPLIT).findall

    def __call__(self, pieces: list[str]) -> list[bytes]:
        if len(self.words) > self.most:                              # bounds the memory, not the result
            self.words = {}
        texts = pa.array(pieces, pa.string())
        single = pc.match_substring_regex(texts, r"^ ?\p{L}+$")       # one word each
        several = pc.and_not(pc.match_substring_regex(texts, f"^ ?[^{SPACE}]+$"), single)
        for (name,) in self.specials:
            several = pc.and_not(several, pc.match_substring(texts, name))
        # Pieces of several words, without white space inside, are split in one go: a line end between them is a word of its own.
        lines, alone = as_list(texts.filter(several)), as_list(texts.filter(single))
        numbered = pa.array(self.split("\n".join([*lines, ""])) if lines else [], pa.string()).dictionary_encode()
        words = as_list(numbered.dictionary)
        odd = [self._parts(x) for x in as_list(texts.filter(pc.invert(pc.or_(single, several))))]
        new = [w for w in set(words).union(alone, *odd).difference(self.words) if isinstance(w, str)]
        self.words.update(zip(new, self.encode(new)))
        self.words.update(self.specials)
        ids = self.words.__getitem__
        starts, data = lay_out([b"" if w == "\n" else ids(w) for w in words], numbered.indices)
        ends = starts[np.flatnonzero(numbered.indices.to_numpy() == words.index("\n"))].tolist() if lines else []
        found = [iter([b"".join(map(ids, x)) for x in odd]), map(ids, alone),
                 iter([bytes(data[a:b]) for a, b in zip([0, *ends], ends)])]
        kinds = as_list(single.cast(pa.int8())), as_list(several.cast(pa.int8()))
        return [next(found[a + 2 * b]) for a, b in zip(*kinds)]

    def _parts(self, piece: str) -> list:
        """Words, and special tokens as one-element tuples."""
        cut = self.special.split(piece) if self.special else [piece]
        return [w for k, x in enumerate(cut) for w in ([(x,)] if k % 2 else self.split(x))]


def merged(codec: Codec) -> Callable[[list[str]], list[bytes]]:
    return lambda words: merge_words([w.encode("utf-8", "replace") for w in words], codec)


def _decoded(batches: Iterator[pa.RecordBatch], column: str, codec: Codec) -> Iterator[pa.RecordBatch]:
    table = pa.array(codec.spelled, pa.binary())
    for batch in batches:
        packed = [x or b"" for x in batch.column(batch.schema.get_field_index(column)).to_pylist()]
        bytes_of = table.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
        offsets = np.frombuffer(bytes_of.buffers()[1], np.int32)[:len(bytes_of) + 1]
        ends = offsets[np.cumsum([0] + [len(x) // 4 for x in packed])]
        data = memoryview(bytes_of.buffers()[2] or b"")
        texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
        yield batch.append_column("decoded", pa.array(texts, pa.string()))


def encode_texts(df: DataFrame, codec: Codec, text_col: str = "text", decode: bool = False) -> DataFrame:
    """``df`` with its text replaced by ``token_ids``: the ids packed as little-endian 32-bit integers.

    With ``decode``, the text decoded from these ids is added as ``decoded`` in the same pass.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encode_batches(batches, text_col, PieceIds(PieceEncoder(codec.specials, merged(codec))))
        return _decoded(encoded, "token_ids", codec) if decode else encoded

    fields = [StructField("token_ids", BinaryType()) if f.name == text_col else f for f in df.schema.fields]
    return df.mapInArrow(run, StructType(fields + [StructField("decoded", StringType())] * decode))


def decode_ids(df: DataFrame, codec: Codec, ids_col: str = "token_ids") -> DataFrame:
    """``df`` with the column ``decoded``: the text of its packed ids, bad bytes as replacement characters."""
    return df.mapInArrow(lambda batches: _decoded(batches, ids_col, codec),
                         StructType([*df.schema.fields, StructField("decoded", StringType())]))
