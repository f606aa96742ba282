"""Phrases of two to four words whose words occur together more often than apart.

Counting every phrase of a corpus costs many times its size. But a phrase can only be frequent if its parts
are, so a sample of the documents proposes frequent phrases first. A pass over all documents then counts
every phrase whose two shorter parts are proposed: the proposed phrases and those just beyond them. It tells them apart by
hashes, so that no text is shuffled. Where one of those turns out to be frequent without having been proposed, longer
phrases around it were left out. A further pass counts these and the frequent ones by their text, so neither the sample
nor a hash ever changes the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.texts import Texts, Words, equal_runs, find_words, mix, slices, strings_at, text_of_word, word_hashes
from auditlake.llm.work_tables import stored

LONGEST = 4
LEAST_COUNT = 30
TOP = 2000
SCALE = 2_000_000
DROP_SHARE = 80  # per cent of a phrase's occurrences that may lie within one longer phrase
NO_LANG = "und"

SAMPLED = 8  # one document in so many proposes phrases
SAMPLE_COUNT = 2  # and has to hold a phrase so often in all
BITS_A_PHRASE = 16
MOST_BITS = 1 << 30
SLICE_BYTES = 4 << 20
ROWS_A_BATCH = 50_000
TOP_PARTS = 64
HASH_PARTS = 1 << 10
HELD_HASHES = 8 << 20

_BREAK = ord("\n")
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[ord("\t")] = ord(" ")
_FOLD[list(b".,;:!?\n\v\f\r")] = _BREAK


@dataclass(frozen=True)
class PhraseSet:
    """Phrases as bits at places given by their hashes. It may seem to hold more than was put in, never less."""

    bits: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(64 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


@dataclass
class Slice:
    """The phrases of some texts: word ranges in lower-cased text, and a hash of each phrase by its length."""

    data: np.ndarray
    words: Words
    piece: np.ndarray
    lang: np.ndarray
    hashes: list[np.ndarray]

    def within_piece(self, length: int) -> np.ndarray:
        """Which words begin a phrase of that length."""
        return self.piece[: len(self.hashes[length])] == self.piece[length - 1 :]


def _folded(texts: Texts) -> Texts:
    """Lower case, one space between words and a line feed at every mark that ends a piece of text."""
    data = _FOLD[texts.data]
    space = data == ord(" ")
    again = np.zeros(len(data), bool)
    again[1:] = space[1:] & space[:-1]
    if not again.any():
        return Texts(data, texts.bounds)
    place = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~again, out=place[1:])
    return Texts(data[~again], place[texts.bounds])


def read_phrases(langs: pa.Array, column: pa.Array, longest: int = LONGEST) -> Slice:
    """All phrases up to ``longest`` words. Their hashes depend on the language too."""
    texts = _folded(Texts.of(column))
    words = find_words(texts)
    text = text_of_word(words)
    piece = np.cumsum(texts.data == _BREAK)[words.starts] + text if len(words.starts) else text
    named = langs.dictionary_encode()
    lang_hashes = np.array([xxhash.xxh3_64_intdigest(name) for name in named.dictionary.to_pylist()], np.uint64)
    lang = named.indices.to_numpy()[text]
    hashes = [np.empty(0, np.uint64), mix(word_hashes(texts, words), lang_hashes[lang]) if len(lang) else np.empty(0, np.uint64)]
    for length in range(2, longest + 1):
        shorter = hashes[-1]
        hashes.append(mix(shorter[:-1], hashes[1][length - 1 :]) if len(shorter) > 1 else shorter[:0])
    return Slice(texts.data, words, piece, lang, hashes)


def _with_lang(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), "text")


HASH_COUNTS = "part int, hashes binary, counts binary"


def _hash_counts(hashes: np.ndarray) -> pa.RecordBatch:
    """How often each hash occurs, in one row for each part of all possible hashes."""
    different, counts = np.unique(hashes, return_counts=True)
    borders = np.arange(1, HASH_PARTS, dtype=np.uint64) << np.uint64(64 - HASH_PARTS.bit_length() + 1)
    offsets = np.concatenate([[0], np.searchsorted(different, borders), [len(different)]]).astype(np.int32)

    def cut(values: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets * np.int32(values.itemsize)), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), HASH_PARTS, buffers)

    parts = pa.array(np.arange(HASH_PARTS, dtype=np.int32))
    return pa.RecordBatch.from_arrays([parts, cut(different), cut(counts.astype(np.uint32))], ["part", "hashes", "counts"])


def _frequent_hashes(counts: DataFrame, least: int) -> DataFrame:
    """The hashes that occur ``least`` times or more. Each part of all possible hashes is added up in one place."""

    def add_up(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys, times = np.concatenate(hashes), np.concatenate(counts)
        order, first = equal_runs(keys)
        return keys[order[first]], np.add.reduceat(times[order], first) if len(first) else times

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, held = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
        for batch in batches:
            hashes += [np.frombuffer(h, np.uint64) for h in batch.column("hashes").to_pylist()]
            counts += [np.frombuffer(c, np.uint32).astype(np.int64) for c in batch.column("counts").to_pylist()]
            held += sum(map(len, hashes[1:]))
            if held > HELD_HASHES:
                hashes, counts = ([c] for c in add_up(hashes, counts))
                held = 0
        keys, times = add_up(hashes, counts)
        yield pa.RecordBatch.from_arrays([pa.array(keys[times >= least].view(np.int64))], ["hash"])

    return counts.repartition("part").mapInArrow(run, "hash long")


def propose(docs: DataFrame) -> DataFrame:
    """Hashes of the phrases that sampled documents hold often enough to look frequent."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = read_phrases(batch.column("lang"), batch.column("text"), LONGEST - 1)
            if len(found.words.starts):
                yield _hash_counts(np.concatenate([found.hashes[k][found.within_piece(k)] for k in range(1, LONGEST)]))

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    return _frequent_hashes(_with_lang(sample).mapInArrow(run, HASH_COUNTS), SAMPLE_COUNT)


def phrase_set(hashes: DataFrame, n_bits: int) -> PhraseSet:
    """The set of these hashes, of a size that does not depend on how many there are."""
    place = F.col("hash").bitwiseAND(n_bits - 1)
    word, bit = F.shiftright(place, 6), F.expr("shiftleft(1L, cast(hash & 63 as int))")
    held = hashes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(n_bits // 64, np.uint64)
    bits[held["word"].to_numpy()] = held["bits"].to_numpy().view(np.uint64)
    return PhraseSet(bits)


def _likely(docs: DataFrame, parts: PhraseSet, least: int) -> DataFrame:
    """Hashes that ``least`` or more phrases have, among all words and the phrases whose shorter parts are in ``parts``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            found = read_phrases(batch.column("lang"), batch.column("text"))
            if len(found.words.starts):
                counted = [found.hashes[1]]
                for length in range(2, LONGEST + 1):
                    held = parts.holds(found.hashes[length - 1])
                    counted.append(found.hashes[length][held[:-1] & held[1:] & found.within_piece(length)])
                yield _hash_counts(np.concatenate(counted))

    return _frequent_hashes(_with_lang(docs).mapInArrow(run, HASH_COUNTS), least)


def _chosen(found: Slice, parts: PhraseSet, likely: PhraseSet) -> Iterator[np.ndarray]:
    """For each length from 1, the first words of the phrases that are likely to be frequent or were not counted yet."""
    new = np.zeros(len(found.hashes[1]), bool)
    yield np.flatnonzero(likely.holds(found.hashes[1]))
    for length in range(2, LONGEST + 1):
        shorter = found.hashes[length - 1]
        held = parts.holds(shorter)
        wider = held | new | likely.holds(shorter)
        new = wider[:-1] & wider[1:] & ~(held[:-1] & held[1:]) & found.within_piece(length)
        yield np.flatnonzero(new | (likely.holds(found.hashes[length]) & found.within_piece(length)))


def count_phrases(docs: DataFrame, parts: PhraseSet, likely: PhraseSet) -> DataFrame:
    """Exact counts, per language, of the phrases in ``likely`` and of those around them whose parts ``parts`` lacked.

    The count of the empty phrase is the number of all words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "n"]
        for batch in slices(batches, "text", SLICE_BYTES):
            found = read_phrases(batch.column("lang"), batch.column("text"))
            langs = batch.column("lang").dictionary_encode().dictionary
            n_words = pa.array(np.bincount(found.lang, minlength=len(langs)))
            yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(langs)), n_words], names)
            for length, begin in enumerate(_chosen(found, parts, likely) if len(found.words.starts) else [], 1):
                order, first = equal_runs(found.hashes[length][begin])
                one, times = begin[order[first]], np.diff(np.append(first, len(order)))
                for i in range(0, len(one), ROWS_A_BATCH):
                    some = one[i : i + ROWS_A_BATCH]
                    text = strings_at(found.data, found.words.starts[some], found.words.ends[some + length - 1])
                    columns = [langs.take(pa.array(found.lang[some])), text, pa.array(times[i : i + ROWS_A_BATCH])]
                    yield pa.RecordBatch.from_arrays(columns, names)

    counts = _with_lang(docs).mapInArrow(run, "lang string, phrase string, n long")
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Every phrase of one to four words that occurs ``least`` times or more in a language, and its exact count.

    The empty phrase stands for all words of the language.
    """
    proposed = stored(propose(docs), "proposed-phrases")
    n_bits = min(MOST_BITS, 1 << max(16, (BITS_A_PHRASE * proposed.count()).bit_length()))
    parts = phrase_set(proposed, n_bits)
    likely = phrase_set(stored(_likely(docs, parts, least), "likely-phrases"), n_bits)
    counts = count_phrases(docs, parts, likely)
    return stored(counts.where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")


def _whole(value: str | int) -> Column:
    """An integer of up to 19 digits whose products stay exact."""
    return F.lit(value).cast("decimal(19,0)") if isinstance(value, int) else F.col(value).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    A phrase that occurs ``a`` times is cut after each of its words; ``l`` and ``r`` are the counts of both parts and
    2,000,000 * a / (l + r), rounded down, is the cut's score. The lowest one counts. Phrases of which 80 % or more lie within
    one longer phrase are left out. ``n`` is the number of words in the language.

    A null language is ``und``, a null or empty text has no phrases, repeated documents count again, and no
    documents give no rows. Other columns are ignored.
    """
    found = frequent_phrases(docs, least)
    size = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1
    counts = found.where("phrase != ''").withColumn("size", size)
    several = counts.where("size > 1")

    def part(first: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")

    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": part(1, F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    cuts = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"])
    cuts = cuts.withColumns({"over": _whole(SCALE) * _whole("n"), "under": _whole("l") + _whole("r")})
    lowest = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(lowest).select("lang", "phrase", "a", "cut.*")

    # A phrase within one of two more words also lies within one of one more word, which is no rarer.
    inner = F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1)))
    longer = several.where("size > 2").select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < DROP_SHARE * F.col("a"), F.lit(True)))

    # Each part of a language ranks its own phrases first, so no task sorts a whole language.
    best_first = [F.desc("score"), F.desc("a"), "phrase"]
    dealt = own.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS)))
    ahead = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best_first))
    ranked = dealt.withColumn("rank", ahead).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first)).cast("long"))
    totals = found.where("phrase = ''").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
