"""Statistics of documents, computed for many texts at once and only when asked for."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from auditlake.llm.texts import (
    Texts,
    Words,
    covered,
    equal_earlier,
    find_words,
    mix,
    sums_between,
    text_of_word,
    window_hashes,
    windows_within,
    word_hashes,
)

REPEAT_WINDOW = 8


def _marks(values: bytes | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_SYMBOLS = _marks(b"#*$%&|<>")
_SPACES = _marks(b" \t\n\v\f\r")
_CONTINUED = _marks(range(0x80, 0xC0))  # the later bytes of a UTF-8 character
_CAPITALS = _marks(range(ord("A"), ord("Z") + 1))
_SMALL = _marks(range(ord("a"), ord("z") + 1))
_DIGITS = _marks(range(ord("0"), ord("9") + 1))
_FOREIGN = _marks(range(0xC0, 0x100))
_MARKS = _marks(b"!?")


class Measures:
    """Each property holds one number per text."""

    def __init__(self, texts: Texts):
        self.texts = texts

    def take(self, kept: np.ndarray) -> Measures:
        """The same for the texts that ``kept`` marks; what is known of them is not computed again."""
        part = Measures(self.texts.take(kept))
        part.__dict__ |= {k: v[kept] for k, v in self.__dict__.items() if isinstance(v, np.ndarray) and len(v) == len(kept) and k in PER_TEXT}
        return part

    @cached_property
    def words(self) -> Words:
        return find_words(self.texts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return word_hashes(self.texts, self.words)

    def _count(self, table: np.ndarray) -> np.ndarray:
        return self.texts.count(table[self.texts.data])

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self._count(~(_SPACES | _CONTINUED))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count(_SYMBOLS)

    @cached_property
    def capitals(self) -> np.ndarray:
        return self._count(_CAPITALS)

    @cached_property
    def letters(self) -> np.ndarray:
        return self._count(_CAPITALS | _SMALL | _FOREIGN)

    @cached_property
    def foreign(self) -> np.ndarray:
        return self._count(_FOREIGN)

    @cached_property
    def digits(self) -> np.ndarray:
        return self._count(_DIGITS)

    @cached_property
    def marks(self) -> np.ndarray:
        return self._count(_MARKS)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Lines with a word."""
        return self._lines[0]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the text."""
        return self._lines[1]

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros((2, len(self.texts)), np.int64)
        for i in range(len(self.texts)):
            lines = [line for line in self.texts[i].split(b"\n") if line.strip()]
            counts[:, i] = len(lines), len(lines) - len(set(lines))
        return counts[0], counts[1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in windows of eight words that occur twice or more in the text."""
        windows = windows_within(self.words, REPEAT_WINDOW)
        text = text_of_word(self.words)[windows]
        keys = mix(window_hashes(self.hashes, REPEAT_WINDOW)[windows], text.astype(np.uint64))
        before, again = equal_earlier(keys)
        marked = covered(windows[before | again], REPEAT_WINDOW, len(self.hashes))
        return sums_between(marked, self.words.first)

    @cached_property
    def _word_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text, its number of different words and the count of its most frequent one."""
        text = text_of_word(self.words)
        order = np.lexsort((self.hashes, text))
        new = np.ones(len(order), bool)
        new[1:] = (self.hashes[order[1:]] != self.hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
        first = np.flatnonzero(new)
        most = np.zeros(len(self.texts), np.int64)
        np.maximum.at(most, text[order[first]], np.diff(np.append(first, len(order))))
        return np.bincount(text[order[first]], minlength=len(most)), most

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        return self._word_counts[0]

    @cached_property
    def most_frequent(self) -> np.ndarray:
        return self._word_counts[1]


PER_TEXT = frozenset(k for k, v in vars(Measures).items() if isinstance(v, cached_property) and not k.startswith("_")) - {"words", "hashes"}
