"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Every distinct fingerprint emits all values within half the greatest distance. Two fingerprints
are close exactly if their balls meet, so a shuffle on the emitted values brings every close pair
together. All fingerprints that share a value are within the full distance of each other, so each
is linked to just one of them and no pairs are enumerated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.components import least_reachable
from auditlake.llm.texts import slices
from auditlake.llm.work_tables import free_name, stored

SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
_LANES = (np.arange(8) * 256).astype(np.uint16)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z count as a-z and any white space as one space. A bit is 1 if it is set in over half of the
    shingles' XXH64 values. A text with fewer words than a shingle is one shingle; one without
    words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, count = iter([b" ".join(words)]), 1
    else:
        shingles, count = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    hashed = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    values = np.bincount((hashed + _LANES).ravel(), minlength=2048).reshape(8, 256)
    return int(np.packbits(2 * (values @ _BITS).ravel() > count).view(">i8")[0])


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The fingerprint of each text, as a long after the columns ``keys``, which are longs too."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keys), pa.array(found, pa.int64())], [*keys, "fingerprint"])

    return docs.select(*keys, "text").mapInArrow(run, ", ".join(f"{name} long" for name in [*keys, "fingerprint"]))


def ball_masks(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed integers."""
    masks = [sum(1 << bit for bit in bits) for size in range(radius + 1) for bits in combinations(range(64), size)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` (node long, fingerprint long) within ``max_distance`` bits.

    Fingerprints must be distinct and the distance even, so that it can be halved.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    masks = F.array(*(F.lit(m).cast("long") for m in ball_masks(max_distance // 2)))
    balls = nodes.select("node", "fingerprint", F.explode(masks).alias("mask")).select(
        "node", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value")
    )
    # At most as many fingerprints as a ball has values meet in one value, so the groups are small.
    meeting = Window.partitionBy("value").orderBy("node")
    paired = balls.select(
        "node", "fingerprint", F.first("node").over(meeting).alias("first"), F.first("fingerprint").over(meeting).alias("its")
    ).where(F.col("node") != F.col("first"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("its"))) <= max_distance
    return paired.where(close).select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Each document's fingerprint and the least id reachable over links, as (doc_id, fingerprint, component_id).

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; texts without
    words share fingerprint 0. A document without links is its own component. Rows with a repeated id are
    fingerprinted each on their own; rows with a null id get the component of their fingerprint's other
    documents, or null if there are none. Other columns are ignored.
    """
    found = stored(fingerprint_documents(docs, shingle_words), "fingerprints")
    nodes = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "nodes")
    # An id that repeats with other texts can stand for several fingerprints; all of them are linked through it.
    least = least_reachable(link_fingerprints(nodes, max_distance))
    groups = nodes.join(least, "node", "left").select("fingerprint", F.coalesce("least", "node").alias("component_id"))
    return found.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of ``docs``, with all its columns, for each component: the one with the least id.

    Rows are told apart by a number of their own, so ids may repeat or be null. Of rows with the same id any one
    is kept, and one with a null id only if its component has no other.
    """
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_rows")
    found = fingerprint_documents(numbered, shingle_words, [row, "doc_id"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row)).alias("first")
    nodes = stored(found.groupBy("fingerprint").agg(first).select(F.col(f"first.{row}").alias("node"), "fingerprint", "first"), "nodes")
    least = least_reachable(link_fingerprints(nodes, max_distance))
    components = nodes.join(least, "node", "left").groupBy(F.coalesce("least", "node")).agg(F.min("first").alias("first"))
    return numbered.join(components.select(f"first.{row}"), row, "left_semi").select(docs.columns)
