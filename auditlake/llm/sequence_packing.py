"""Packing tokenised documents into training sequences of fixed length.

Texts are cut into pieces no longer than a sequence. Which pieces share a sequence depends on their
lengths alone, and there are at most as many lengths as a sequence has tokens. So only the count of
each length goes to the driver, which plans the sequences by bin completion; the executors number the
pieces of each length and look up their places in the plan.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.bin_completion import Pattern, pack
from auditlake.llm.texts import slices
from auditlake.llm.work_tables import stored

SEQUENCE = 1024
END_ID = 2
PIECES_A_PART = 200_000

# How byte-level BPE splits a text before it merges bytes.
LONG_TEXT = 100_000
LONG_SPACE = re.compile(rf"\s{{{LONG_TEXT}}}")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Token ids of texts by byte-level BPE, with special tokens' names as ordinary text.

    Long runs of white space overflow the stack of the usual tokeniser. Texts with such a run are given to another one,
    which reads the same vocabulary from the ``.json`` file beside the rank file.
    """

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.rank_file = rank_file
        self.model = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @functools.cached_property
    def spacious_model(self) -> tokenizers.Tokenizer:
        model = tokenizers.Tokenizer.from_file(os.path.splitext(self.rank_file)[0] + ".json")
        model.encode_special_tokens = True  # their names in a text are ordinary text
        return model

    def tokens(self) -> dict[int, bytes]:
        """The bytes of each token."""
        return {rank: token for token, rank in self.ranks.items()}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if len(text) > LONG_TEXT and LONG_SPACE.search(text):
            ids = self.spacious_model.encode(text, add_special_tokens=False).ids
        else:
            ids = self.model.encode_ordinary(text)
        return array("I", ids).tobytes()


@functools.lru_cache(maxsize=2)
def encoder(rank_file: str) -> ByteEncoder:
    """One encoder per worker and vocabulary, so that later tasks need not load it again."""
    return ByteEncoder(rank_file)


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, rank_file: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """The pieces of each tokenised text, ended by ``end_id``: whole if it fits a sequence, else the last ones full."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, end = encoder(rank_file), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text"):
            rows: list[tuple[int | None, int, int, int, int]] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = model.encode(text or "") + end
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % sequence + 1, n + 1, sequence)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def places(patterns: list[Pattern]) -> dict[str, np.ndarray]:
    """For each length in each pattern: the number of its first item there, and where its items go.

    The n-th item of a length, counted from ``number``, goes to sequence ``sequence + n // each`` at
    ``offset + n % each * length``.
    """
    rows, sequence, seen = [], 0, Counter()
    for lengths, times in patterns:
        offset = 0
        for length, each in Counter(lengths).items():
            rows.append((length, seen[length], each, sequence, offset))
            seen[length] += each * times
            offset += each * length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "number", "each", "sequence", "offset"), table.T))


def _numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0. Parts of bounded size are numbered apart and then follow each other."""
    part = F.pmod(F.xxhash64("row"), F.lit(total // PIECES_A_PART + 1))
    pieces = pieces.withColumn("part", part)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    numbered = pieces.withColumn("within", within).join(offsets, ["length", "part"])
    return numbered.withColumn("number", F.col("before") + F.col("within")).drop("part", "before", "within")


PACKED = PIECES + ", sequence_id long, offset long"


def pack_documents(docs: DataFrame, rank_file: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document goes: its sequence and its offset there.

    A null or empty text is one piece with only ``end_id``. Rows with a null or repeated id are packed
    like any other; other columns are ignored. ``rank_file`` must exist on every executor.
    """
    numbered = cut_documents(docs, rank_file, sequence, end_id).withColumn("row", F.monotonically_increasing_id())
    pieces = stored(numbered, "pieces")
    counts = Counter({r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()})
    plan = places(pack(counts, sequence))
    names = [field.split()[0] for field in PACKED.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan["length"] << 40 | plan["number"]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(keys, length << 40 | number, side="right") - 1
            number = number - plan["number"][at]
            sequence_id = plan["sequence"][at] + number // plan["each"][at]
            offset = plan["offset"][at] + number % plan["each"][at] * length
            columns = [*(batch.column(c) for c in names[:5]), pa.array(sequence_id), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return _numbered(pieces, counts.total()).mapInArrow(run, PACKED)
