"""Packing tokenised documents into training sequences without changing their order.

The documents of each task form one stream of tokens. It is cut into sequences at ends of documents or sentences
where that leaves little padding and cuts few documents apart: the cheapest cuts are found by dynamic programming over
all such places. Nothing is shuffled, so neighbours in the table stay neighbours in training.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from auditlake.llm.sequence_packing import encoder
from auditlake.llm.texts import slices

SEQUENCE = 1024
END_ID = 0
# What a cut within a document costs, in tokens of padding: between sentences, and within a long sentence.
SENTENCE_CUT = 4
INNER_CUT = 16
# Sentences longer than this part of a sequence may be cut within, at steps of this part of it.
LONG_SENTENCE = 1 / 16
INNER_STEP = 1 / 128

_ENDS = (".", "!", "?", "。", "！", "？", "…")
_CLOSING = "\"'”’»)]"


@lru_cache(maxsize=2)
def _sentence_marks(rank_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By token id: whether it ends a line, whether it ends a sentence if white space follows, and whether it begins with that."""
    tokens = encoder(rank_file).tokens()
    texts = [tokens.get(i, b"").decode("utf-8", "ignore") for i in range(max(tokens) + 1)]
    line = np.array([t.endswith("\n") for t in texts])
    sentence = np.array([t.rstrip(_CLOSING).endswith(_ENDS) for t in texts])
    return line, sentence, np.array([t[:1].isspace() for t in texts])


def cut_places(ids: np.ndarray, ends: np.ndarray, marks: tuple[np.ndarray, ...], sequence: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, from 0 to its end, and what each cut costs.

    ``ends`` are the places after each document. Long sentences, or text without any, get places within, so two
    neighbouring places are never further apart than a sequence is long.
    """
    line, sentence_end, space = marks
    cost = np.full(len(ids) + 1, -1, np.int32)
    cost[1:-1][(line[ids[:-1]] & ~line[ids[1:]]) | (sentence_end[ids[:-1]] & space[ids[1:]])] = SENTENCE_CUT
    cost[0] = 0
    cost[ends] = 0
    place = np.flatnonzero(cost >= 0)
    step = max(1, int(INNER_STEP * sequence))
    for i in np.flatnonzero(np.diff(place) > max(1, LONG_SENTENCE * sequence)):
        cost[place[i] + step : place[i + 1] : step] = INNER_CUT
    place = np.flatnonzero(cost >= 0)
    return place, cost[place]


def cheapest_cuts(place: np.ndarray, cost: np.ndarray, sequence: int) -> list[int]:
    """The cuts, first and last place included, that make padding and cuts together cheapest.

    A sequence is padded to ``sequence`` tokens unless its length is a power of two. The best start of a padded one is the
    least ``total + place`` within reach, which a queue of rising values holds at its head; a start at a
    power of two before the end is looked up.
    """
    number = np.full(place[-1] + 1, -1, np.int64)
    number[place] = np.arange(len(place))
    sizes = [1 << k for k in range(sequence.bit_length()) if 1 << k <= sequence]
    exact = [(i, number[place[i] - size]) for size in sizes for i in [np.flatnonzero(place >= size)]]
    later, earlier = (np.concatenate(c) for c in zip(*exact))
    later, earlier = later[earlier >= 0], earlier[earlier >= 0]
    order = np.argsort(later, kind="stable")
    later, earlier = [*later[order].tolist(), len(place)], earlier[order].tolist()

    places, costs = place.tolist(), cost.tolist()
    total, back = [0] * len(places), [0] * len(places)
    queue = deque([(0, 0, 0)])  # value, place and number of each start that may still be the best one
    at = 0
    for i in range(1, len(places)):
        end = places[i]
        while queue[0][1] < end - sequence:
            queue.popleft()
        value, _, start = queue[0]
        value += sequence - end
        while later[at] == i:
            if total[earlier[at]] < value:
                start = earlier[at]
                value = total[start]
            at += 1
        back[i] = start
        value += costs[i]
        total[i] = value
        value += end
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end, i))
    chosen = [len(places) - 1]
    while chosen[-1]:
        chosen.append(back[chosen[-1]])
    return [places[i] for i in reversed(chosen)]


PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_NAMES = [field.split()[0] for field in PACKED.split(", ")]


class Stream:
    """Tokens that are not in a sequence yet, and which documents they belong to."""

    def __init__(self) -> None:
        self.ids = np.empty(0, np.uint32)
        self.docs: list[tuple[int | None, int, int]] = []  # id, place of the first token (below 0 if already packed), tokens

    def add(self, doc_ids: list[int | None], encoded: list[bytes]) -> None:
        begin = len(self.ids)
        for doc_id, ids in zip(doc_ids, encoded):
            self.docs.append((doc_id, begin, len(ids) // 4))
            begin += len(ids) // 4
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), "<u4")])

    def pack(self, cuts: list[int], first_sequence: int) -> pa.RecordBatch:
        """The pieces between the cuts, which leave the stream."""
        data, rows, at = self.ids.astype("<u4", copy=False).tobytes(), [], 0
        for sequence_id, (begin, end) in enumerate(zip(cuts, cuts[1:]), first_sequence):
            here = begin
            while here < end:
                doc_id, first, tokens = self.docs[at]
                stop = min(end, first + tokens)
                rows.append((doc_id, here - first, stop - here, zlib.crc32(data[4 * here : 4 * stop]), tokens, sequence_id, here - begin))
                at += stop == first + tokens
                here = stop
        self.ids = self.ids[cuts[-1] :]
        self.docs = [(doc_id, first - cuts[-1], tokens) for doc_id, first, tokens in self.docs[at:]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], _NAMES)


def pack_in_order(docs: DataFrame, rank_file: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document goes: its sequence and its offset there.

    Each text's ids are followed by ``end_id``, so a null or empty text is one piece of one token. Rows with a null or
    repeated id are packed like any other, other columns are ignored, and no documents give no rows. ``rank_file`` must
    exist on every executor.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, end = encoder(rank_file), np.array([end_id], "<u4").tobytes()
        marks = _sentence_marks(rank_file)
        next_sequence = TaskContext.get().partitionId() << 36
        stream = Stream()

        def cuts() -> list[int]:
            ends = np.array([first + tokens for _, first, tokens in stream.docs])
            return cheapest_cuts(*cut_places(stream.ids, ends, marks, sequence), sequence)

        for batch in slices(batches, "text"):
            stream.add(batch.column("doc_id").to_pylist(), [model.encode(t or "") + end for t in batch.column("text").to_pylist()])
            ready = cuts()[:-1]  # the last sequence may still grow
            if len(ready) > 1:
                yield stream.pack(ready, next_sequence)
                next_sequence += len(ready) - 1
        if stream.docs:
            yield stream.pack(cuts(), next_sequence)

    return docs.select("doc_id", "text").mapInArrow(run, PACKED)
