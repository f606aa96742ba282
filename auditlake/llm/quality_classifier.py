"""A quality classifier: histogram gradient-boosted trees over document statistics.

The trees are trained on a bounded sample of labelled documents. All trees are complete and
lie in flat arrays, so a batch of documents walks down all of them with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.measures import Measures
from auditlake.llm.texts import Texts, slices

MOST_LABELLED = 20_000
THRESHOLD = 0.7
BINS = 64


def features(m: Measures) -> np.ndarray:
    """One row per text: its length and shares that do not depend on it."""
    words, chars, letters = np.maximum(m.n_words, 1), np.maximum(m.word_chars, 1), np.maximum(m.letters, 1)
    columns = [
        np.log1p(m.n_words), m.word_chars / words, m.n_symbols / words, m.marks / words, m.capitals / letters,
        m.foreign / letters, m.digits / chars, letters / chars, m.n_dup_lines / np.maximum(m.n_lines, 1),
        m.n_lines / words, m.n_repeat_words / words, m.n_distinct_words / words, m.most_frequent / words,
    ]
    return np.column_stack(columns).astype(np.float32)


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth. Node i's children are 2i + 1 and 2i + 2; leaves follow the inner nodes."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; a row goes right if its value is greater
    leaf: np.ndarray  # trees x leaves

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        trees, inner = self.feature.shape
        at = np.zeros((len(rows), trees), np.int64)
        tree, row = np.arange(trees)[None, :], np.arange(len(rows))[:, None]
        for _ in range(inner.bit_length()):
            at = 2 * at + 1 + (rows[row, self.feature[tree, at]] > self.threshold[tree, at])
        total = self.base + self.leaf[tree, at - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, penalty: float = 1.0) -> BoostedTrees:
    """Fit trees to the log loss. Values are binned once; each level needs one histogram of gradients.

    Without rows every score is near 1, as nothing speaks against a document then.
    """
    n, width = rows.shape
    share = (labels.sum() + 1) / (n + 1 + (labels == 0).any())
    base = float(np.log(share / (1 - share))) if share < 1 else 10.0
    inner = 2**depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    leaf = np.zeros((trees, inner + 1))
    if not n:
        return BoostedTrees(base, feature[:0], threshold[:0], leaf[:0])
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").astype(np.float32)
    bins = np.column_stack([np.searchsorted(cuts[:, f], rows[:, f], side="left") for f in range(width)])
    cell = bins + BINS * np.arange(width)
    total = np.full(n, base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, curvature = labels - chance, chance * (1 - chance)
        at = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            place = (cell + ((at - first) * width * BINS)[:, None]).ravel()
            shape = (nodes, width, BINS)
            g = np.bincount(place, np.repeat(gradient, width), nodes * width * BINS).reshape(shape).cumsum(axis=2)
            h = np.bincount(place, np.repeat(curvature, width), nodes * width * BINS).reshape(shape).cumsum(axis=2)
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (whole_g - g) ** 2 / (whole_h - h + penalty) - whole_g**2 / (whole_h + penalty)
            gain = gain[:, :, :-1].reshape(nodes, -1)
            best = gain.argmax(axis=1)
            splits = gain[np.arange(nodes), best] > 1e-6
            f, cut = best // (BINS - 1), best % (BINS - 1)
            feature[t, first : first + nodes] = f
            threshold[t, first : first + nodes] = np.where(splits, cuts[cut, f], np.inf)
            at = 2 * at + 1 + (rows[np.arange(n), feature[t, at]] > threshold[t, at])
        sums = [np.bincount(at - inner, x, inner + 1) for x in (gradient, curvature)]
        leaf[t] = rate * sums[0] / (sums[1] + penalty)
        total += leaf[t, at - inner]
    return BoostedTrees(base, feature, threshold, leaf)


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in slices(batches, "text"):
        yield batch, features(Measures(Texts.of(batch.column("text"))))


def is_held_out(doc_id: str = "doc_id"):
    """A quarter of all ids, whose labels are never learned, so that they can test the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> BoostedTrees:
    """Learn ``labels.quality`` from at most ``most`` labelled documents, drawn by a hash of their id.

    Held-out ids and null labels are left out.
    """
    usable = labels.select("doc_id", "quality").where(~is_held_out() & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    sample = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _measured(batches):
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))
            columns = [batch.column("doc_id"), batch.column("quality"), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "quality", "features"])

    # The sample has at most `most` rows, so sending it to every executor is safe.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = labelled.selectExpr("doc_id", "cast(quality as int) quality", "text").mapInArrow(
        run, "doc_id long, quality int, features array<float>"
    )
    rows = sorted((r.doc_id, r.quality, r.features) for r in found.collect())
    width = features(Measures(Texts.of(pa.array([], pa.string())))).shape[1]
    matrix = np.array([r[2] for r in rows], np.float32).reshape(-1, width)
    return train(matrix, np.array([r[1] for r in rows], np.float64))


SCORED = "doc_id long, score double"


def score_documents(docs: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD) -> DataFrame:
    """The score of each text, whether its id is held out, and the label predicted from the score.

    Null texts count as empty and get a score too. Rows with a null or repeated id are scored like any
    other; columns besides ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _measured(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(rows))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, SCORED)
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted"))


def keep_likely_good(docs: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is at least ``threshold``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in _measured(batches):
            yield batch.filter(pa.array(model.scores(rows) >= threshold))

    return docs.mapInArrow(run, docs.schema)
