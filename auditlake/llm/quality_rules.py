"""Quality rules for documents, applied as a short-circuit cascade.

Each task tries all rules on its first documents, which gives every rule's cost and the share
of documents it rejects. It then applies the rule with most rejections per second first and
shows later rules only the documents still standing. The order never changes a verdict, as a
document is kept only if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from auditlake.llm.measures import Measures
from auditlake.llm.texts import Texts, slices

FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
SAMPLE_TEXTS = 200

Rule = Callable[[Measures], np.ndarray]

# Each rule marks the texts it rejects.
RULES: dict[str, Rule] = {
    "symbols": lambda m: m.n_symbols > 0.3 * m.n_words,
    "word_length": lambda m: m.word_chars > 15 * m.n_words,
    "capitals": lambda m: m.capitals > 0.4 * m.letters,
    "digits": lambda m: m.digits > 0.5 * m.word_chars,
    "repeated_lines": lambda m: m.n_dup_lines > 0.5 * m.n_lines,
    "dominant_word": lambda m: m.most_frequent > 0.3 * m.n_words,
}


def order_rules(rules: dict[str, Rule], sample: Callable[[], Measures]) -> list[str]:
    """Rule names by rejected texts per second on a sample, most first."""
    gains = {}
    for name, rule in rules.items():
        measures = sample()
        began = time.perf_counter()
        rejected = np.count_nonzero(rule(measures))
        gains[name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda name: -gains[name])


def base_failures(measures: Measures) -> np.ndarray:
    """Texts with too few words or too many repeated ones."""
    repeated = 100 * measures.n_repeat_words > MOST_REPEATED_PERCENT * measures.n_words
    return (measures.n_words < FEWEST_WORDS) | repeated


def passing(measures: Measures, rules: dict[str, Rule], order: list[str]) -> np.ndarray:
    """Which texts no rule rejects."""
    standing = np.arange(len(measures.texts))
    for name in order:
        if not len(standing):
            break
        kept = ~rules[name](measures)
        if not kept.all():
            standing, measures = standing[kept], measures.take(kept)
    return standing


def _judged(batches: Iterable[pa.RecordBatch], rules: dict[str, Rule]) -> Iterator[tuple[pa.RecordBatch, Measures, np.ndarray, np.ndarray]]:
    """For slices of the batches: their measures, which texts fail the base rule, and which are kept."""
    order: list[str] = []
    for batch in slices(batches, "text"):
        texts = Texts.of(batch.column("text"))
        measures = Measures(texts)
        failed = base_failures(measures)
        order = order or order_rules(rules, lambda: measures.take(np.arange(len(texts)) < SAMPLE_TEXTS))
        standing = np.flatnonzero(~failed)
        kept = np.zeros(len(texts), bool)
        kept[standing[passing(measures.take(~failed), rules, order)]] = True
        yield batch, measures, failed, kept


JUDGED = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean"
)


def judge_documents(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """Word, symbol and repetition counts of each text and whether it is kept.

    A null or empty text has no words and fails. Rows with a null or repeated id are judged like any
    other; columns besides ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, m, failed, kept in _judged(batches, rules):
            counts = [m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words]
            columns = [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(failed), pa.array(kept)]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in JUDGED.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(run, JUDGED)


def keep_good_documents(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is kept by :func:`judge_documents`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, kept in _judged(batches, rules):
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)
