"""Texts of Arrow batches as byte arrays: slices of bounded size, their words and word hashes.

Words are runs of bytes other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return), so they never split a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
LONG_WORD = 64

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
# One random odd-looking weight per byte value; white space weighs nothing.
_BYTE_WEIGHTS = np.array([0 if _SPACE[b] else xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_PLACE_WEIGHTS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(LONG_WORD + 1)], np.uint64)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut the batches so that none holds over ``max_bytes`` of ``column``, unless it is a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(row, end - row)
            row = end


@dataclass
class Texts:
    """Texts as one byte array; text i is ``data[bounds[i]:bounds[i + 1]]``. A null text is empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = pa.concat_arrays([pc.fill_null(column.cast(pa.string()), "")])
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
        return cls(data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()

    def take(self, kept: np.ndarray) -> Texts:
        """The texts that ``kept`` marks."""
        sizes = np.diff(self.bounds)
        return Texts(self.data[np.repeat(kept, sizes)], np.concatenate([[0], np.cumsum(sizes[kept])]))

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked."""
        return sums_between(marked, self.bounds)


@dataclass
class Words:
    """The words of some texts: byte ranges, and per text the number of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each of the adjoining ranges that ``bounds`` delimit."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def find_words(texts: Texts) -> Words:
    inside = ~_SPACE[texts.data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(inside))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, texts.bounds))


def mix(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit hash of two hashes, which depends on their order."""
    out = left * np.uint64(0x9E3779B97F4A7C15) + right
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word: weighted byte sums; long words are hashed one by one."""
    if not len(words.starts):
        return np.empty(0, np.uint64)
    place = np.zeros(len(texts.data), np.int32)
    place[words.starts] = words.starts
    np.maximum.accumulate(place, out=place)
    np.subtract(np.arange(len(place), dtype=np.int32), place, out=place)
    np.clip(place, 0, LONG_WORD, out=place)
    sums = np.add.reduceat(_BYTE_WEIGHTS[texts.data] * _PLACE_WEIGHTS[place], words.starts)
    lengths = words.ends - words.starts
    for i in np.flatnonzero(lengths > LONG_WORD):
        sums[i] = xxhash.xxh3_64_intdigest(texts.data[words.starts[i] : words.ends[i]])
    return mix(sums, lengths.astype(np.uint64))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` neighbours, from windows of half the length while that is whole."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    if length == 1:
        return hashes
    if length % 2:
        out = hashes[: len(hashes) - length + 1]
        for i in range(1, length):
            out = mix(out, hashes[i : len(hashes) - length + 1 + i])
        return out
    half = window_hashes(hashes, length // 2)
    return mix(half[: -(length // 2)], half[length // 2 :])


def strings_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings in ``data`` between the given bytes."""
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    taken = np.repeat((starts - offsets[:-1]).astype(np.int32), ends - starts)
    taken += np.arange(len(taken), dtype=np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[taken])))


def text_of_word(words: Words) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(words.counts)), words.counts)


def windows_within(words: Words, length: int) -> np.ndarray:
    """The first words of all windows of ``length`` words that lie within one text."""
    starts = np.arange(max(len(words.starts) - length + 1, 0))
    text = text_of_word(words)
    return starts[text[starts] == text[starts + length - 1]]


def equal_earlier(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occurred before, and which occur again later."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    before, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:][same]] = True
    again[order[:-1][same]] = True
    return before, again


def equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where in it each run of equal keys begins."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    return order, np.flatnonzero(new)


def covered(first: np.ndarray, length: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a window that begins at ``first`` and has ``length`` words."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, np.minimum(first + length, size), -1)
    return np.cumsum(change[:-1]) > 0
