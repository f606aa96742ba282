"""Removal of word sequences that already occur earlier in a corpus.

Windows grow by doubling: only short windows that repeat are looked at again at the full length.

1. Of the short windows in each full one, the one with the least hash stands for it. Neighbouring
   full windows with the same short window form a run, so a text gives about one run for nine words.
   Runs whose short window occurs once cannot repeat and are dropped.
2. A run that equals one of an earlier document is removed as a whole.
3. Of the other runs, whose short window repeats in different surroundings, every window is hashed
   at full length, by doubling, and compared on its own.

Repeats within one document are found while its text is cut, so hot passages cost one row for each
document at most, and all comparisons are joins and partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.texts import (
    Texts,
    Words,
    covered,
    equal_earlier,
    find_words,
    mix,
    slices,
    sums_between,
    text_of_word,
    window_hashes,
    windows_within,
    word_hashes,
)
from auditlake.llm.work_tables import free_name, stored

WINDOW = 20


def short_length(window: int) -> int:
    """The full length halved while it is even, at most twice, so that doubling leads back to it."""
    for _ in range(2):
        window = window // 2 if window % 2 == 0 else window
    return window


def _hashed(column: pa.Array) -> tuple[Texts, Words, np.ndarray]:
    texts = Texts.of(column)
    words = find_words(texts)
    return texts, words, word_hashes(texts, words)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def find_runs(column: pa.Array, window: int) -> dict[str, np.ndarray]:
    """Runs of full windows that share their least short window, each only once for a text.

    ``content`` is a hash of all windows of the run, ``first`` counts words from the text's start.
    """
    _, words, hashes = _hashed(column)
    starts = windows_within(words, window)
    if not len(starts):
        return {k: np.empty(0, np.int64) for k in ("text", "short", "content", "first", "windows")}
    short = short_length(window)
    least = _sliding_least(window_hashes(hashes, short), window - short + 1)[starts]
    text = text_of_word(words)[starts]
    begins = np.ones(len(starts), bool)
    begins[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(begins)
    windows = np.diff(np.append(at, len(starts)))
    place = (np.arange(len(starts)) - np.repeat(at, windows)).astype(np.uint64)
    content = np.add.reduceat(mix(window_hashes(hashes, window)[starts], place), at)
    again, _ = equal_earlier(mix(mix(least[at], content), text[at].astype(np.uint64)))
    at, windows, content = at[~again], windows[~again], content[~again]
    first = starts[at] - words.first[text[at]]
    return {"text": text[at], "short": least[at].view(np.int64), "content": content.view(np.int64), "first": first, "windows": windows}


def _runs(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = find_runs(batch.column("text"), window)
            ids = batch.column("doc_id").take(pa.array(found["text"]))
            counts = [pa.array(found[k].astype(np.int32)) for k in ("first", "windows")]
            columns = [ids, pa.array(found["short"]), pa.array(found["content"]), *counts]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "short", "content", "first", "windows"])

    return docs.mapInArrow(run, "doc_id long, short long, content long, first int, windows int")


def _spans_of(column: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, first word and number of windows of each listed span, as far as the text has such words."""
    lists = pa.concat_arrays([column])
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    spans = lists.flatten()
    first, windows = (spans.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    return text, first + words.first[text], windows


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Hashes of all full windows of the listed spans, each only once for a document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, words, hashes = _hashed(batch.column("text"))
            text, first, windows = _spans_of(batch.column("spans"), words)
            place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            starts, text = np.repeat(first, windows) + place, np.repeat(text, windows)
            inside = starts + window <= words.first[text + 1]
            starts, text = starts[inside], text[inside]
            full = window_hashes(hashes, window)[starts]
            again, _ = equal_earlier(mix(full, text.astype(np.uint64)))
            starts, text, full = starts[~again], text[~again], full[~again]
            relative = pa.array((starts - words.first[text]).astype(np.int32))
            ids = batch.column("doc_id").take(pa.array(text))
            yield pa.RecordBatch.from_arrays([ids, pa.array(full.view(np.int64)), relative], ["doc_id", "full", "first"])

    return docs.mapInArrow(run, "doc_id long, full long, first int")


def _by_document(spans: DataFrame) -> DataFrame:
    """One row per document with its spans, of which it has no more than words."""
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("spans"))


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, the spans of windows that a document with a smaller id holds too."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    runs = stored(_runs(docs, window), "runs")
    repeated = runs.groupBy("short").agg(F.count("*").alias("n")).where("n > 1").select("short")
    runs = stored(runs.join(repeated, "short", "left_semi"), "repeated_runs")
    equal = stored(runs.groupBy("short", "content").agg(F.min("doc_id").alias("earliest")), "equal_runs")
    varied = equal.groupBy("short").agg(F.count("*").alias("n")).where("n > 1").select("short")
    later = F.col("doc_id") > F.col("earliest")
    whole = runs.join(equal, ["short", "content"]).where(later).select("doc_id", "first", "windows")
    # The earliest copy of each run stands for the others here.
    open_runs = runs.join(equal.join(varied, "short", "left_semi"), ["short", "content"]).where(~later)
    windows = stored(_windows(docs.join(_by_document(open_runs), "doc_id"), window), "windows")
    earliest = windows.groupBy("full").agg(F.min("doc_id").alias("earliest"), F.count("*").alias("n")).where("n > 1")
    single = windows.join(earliest, "full").where(later).select("doc_id", "first", F.lit(1).alias("windows"))
    return stored(_by_document(whole.union(single)), "repeated_spans")


def mark_repeats(column: pa.Array, spans: pa.Array, window: int) -> tuple[Texts, Words, np.ndarray]:
    """Which words lie in a window that is listed in ``spans`` or occurs earlier in the same text."""
    texts, words, hashes = _hashed(column)
    starts = windows_within(words, window)
    keys = mix(window_hashes(hashes, window)[starts], text_of_word(words)[starts].astype(np.uint64))
    again, _ = equal_earlier(keys)
    text, first, windows = _spans_of(spans, words)
    fits = first + windows + window - 1 <= words.first[text + 1]  # else the span is another text's with the same id
    first, windows = first[fits], windows[fits]
    first = np.concatenate([starts[again], first])
    lengths = np.concatenate([np.full(again.sum(), window), windows + window - 1])
    return texts, words, covered(first, lengths, len(hashes))


def _with_spans(docs: DataFrame, window: int) -> tuple[DataFrame, str]:
    """``docs`` with one more column for the spans of :func:`repeated_spans`, and its name."""
    span_id, name = free_name(docs, "span_id"), free_name(docs, "spans")
    spans = repeated_spans(docs, window).select(F.col("doc_id").alias(span_id), F.col("spans").alias(name))
    return docs.join(spans, F.col("doc_id") == F.col(span_id), "left").drop(span_id), name


DEDUPED = "doc_id long, n_words long, n_removed long, kept_text string"


def kept_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each text's words without repeats, joined by one space, and how many words it had and lost.

    A word goes if it lies in a window of ``window`` words of its document that also starts earlier: in a
    document with a smaller id, or earlier in the same one. Null texts have no words. A row with a null
    id only loses repeats within itself. Rows with the same id do not remove each other's words. Other
    columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, words, removed = mark_repeats(batch.column("text"), batch.column(spans), window)
            kept = []
            for i in range(len(texts)):
                found = texts[i].split()
                gone = removed[words.first[i] : words.first[i + 1]]
                kept.append(b" ".join([w for w, g in zip(found, gone.tolist()) if not g] if gone.any() else found))
            counts = [pa.array(words.counts, pa.int64()), pa.array(sums_between(removed, words.first), pa.int64())]
            columns = [batch.column("doc_id"), *counts, pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])

    marked, spans = _with_spans(docs.select("doc_id", "text"), window)
    return marked.mapInArrow(run, DEDUPED)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the words that :func:`kept_words` drops cut out of ``text``, each with the white space after it.

    Texts without repeats stay as they are. ``n_chars``, if there is such a column, is counted anew for texts that
    change. All rows and other columns are kept.
    """

    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, words, removed = mark_repeats(batch.column("text"), batch.column(spans), window)
            new = batch.column("text").to_pylist()
            changed = np.flatnonzero(sums_between(removed, words.first))
            for i in changed:
                mine = slice(words.first[i], words.first[i + 1])
                bounds = np.append(words.starts[mine], texts.bounds[i + 1])
                new[i] = texts.data[bounds[0] : bounds[-1]][np.repeat(~removed[mine], np.diff(bounds))].tobytes().decode()
            columns = {name: batch.column(name) for name in names}
            columns["text"] = pa.array(new, pa.string())
            if "n_chars" in columns:
                counts = columns["n_chars"].to_pylist()
                for i in changed:
                    counts[i] = len(new[i])
                columns["n_chars"] = pa.array(counts, columns["n_chars"].type)
            yield pa.RecordBatch.from_pydict(columns)

    marked, spans = _with_spans(docs, window)
    return marked.mapInArrow(run, docs.schema)
