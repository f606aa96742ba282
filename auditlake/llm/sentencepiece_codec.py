"""SentencePiece encoding and decoding of whole texts.

No piece of the usual vocabularies crosses a white-space marker, so the chunks between
markers are segmented independently. Each task keeps a table of distinct chunks with their
ids, segments only chunks that are not in it, and joins the ids back by position. A table over
the whole corpus would shuffle every word of every text to save those repeated segmentations,
so the table is per Python worker and of bounded size.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from auditlake.llm.chunk_table import ChunkTable
from auditlake.llm.texts import slices

MARKER = "▁"


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


class ChunkEncoder:
    """Ids of texts, equal to those of the library's ``encode``, by a table of distinct chunks."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.separable = not any(MARKER in p.lstrip(MARKER) for p in pieces)
        # The chunk tables rely on a marker being put before the text and on white space being kept.
        self.separable &= self.model.encode("a  b ", out_type=str)[0].startswith(MARKER)
        self.separable &= self.model.decode(self.model.encode("a  b ")) == "a  b "
        self.table = ChunkTable(self._segment)
        self.begin, self.end = packed([self.model.bos_id()]), packed([self.model.eos_id()])

    def _segment(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks, each given without its first marker, which ``encode`` puts back."""
        marker = packed([self.model.piece_to_id(MARKER)])
        return [packed(ids) if c else marker for c, ids in zip(chunks, self.model.encode(chunks, num_threads=1))]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers, without begin and end ids."""
        if not text:
            return b""
        if not self.separable:
            return packed(self.model.encode(text))
        text = text.replace(MARKER, " ")
        chunks = text.split(" ")
        if "" in chunks:  # runs of markers belong to the chunk after them
            chunks = [c[1:] for c in re.findall(" +[^ ]*", " " + text)]
        return self.table.ids(chunks)

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@functools.lru_cache(maxsize=2)
def encoder(model_file: str) -> ChunkEncoder:
    """One encoder per worker and model, so that its table serves later tasks too."""
    return ChunkEncoder(model_file)


ENCODED = "doc_id long, ids array<int>"


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """The ids of each text, with begin and end ids.

    A null or empty text has only those two. Rows with a null or repeated id are encoded like
    any other; columns besides ``doc_id`` and ``text`` are ignored. ``model_file`` must exist on
    every executor.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(model_file)
        for batch in slices(batches, "text"):
            ids = [codec.begin + codec.encode(t or "") + codec.end for t in batch.column("text").to_pylist()]
            bounds = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(bounds, values)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """The text of each row's ``ids``; null or no ids give an empty text. Unknown ids are an error."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(model_file)
        for batch in batches:
            texts = [codec.model.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def round_trip_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode each text in one pass and return digests of both results.

    Ids are hashed as little-endian unsigned 32-bit integers, begin and end ids included, the
    decoded text as UTF-8. Null texts count as empty.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(model_file)
        for batch in slices(batches, "text"):
            counts, encoded, decoded = [], [], []
            for text in batch.column("text").to_pylist():
                ids = codec.begin + codec.encode(text or "") + codec.end
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, DIGESTS)
