"""How the vocabulary of each source differs from that of the other sources and of its whole language.

The tasks read texts once. Each builds the postings of a block in memory, where a posting is a source's count of a term,
and writes them as a run sorted by term once the block is full. A shuffle deals the runs by the hash of the term, Spark's
sort merges the runs of a shard through a heap, and equal terms that then follow each other are added up.

Two sources are compared over all kept terms, but most terms occur in few sources. So a pair starts with the value
it would have if neither source held any term, and only terms that occur correct it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.texts import Texts, equal_runs, find_words, mix, slices, strings_at, text_of_word, word_hashes
from auditlake.llm.work_tables import stored

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
BLOCK_BYTES = 96 << 20

# Letters of ASCII and all other characters beyond it make up terms; everything else separates them.
_FOLD = np.full(256, ord(" "), np.uint8)
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[128:] = np.arange(128, 256)

POSTINGS = "lang string, term string, source string, n long, documents long"
_KEY = ["lang", "term", "source"]


def _grouped(lang: pa.Array, source: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """The number of each row's source, and the language and name of each source."""
    lang, source = lang.dictionary_encode(), source.dictionary_encode()
    both = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    different, group = np.unique(both, return_inverse=True)
    langs, sources = np.divmod(different, max(len(source.dictionary), 1))
    return group, lang.dictionary.take(pa.array(langs)), source.dictionary.take(pa.array(sources))


def _postings(batch: pa.RecordBatch) -> pa.Table:
    """The postings of one slice of texts, and for each of its sources one of the empty term, which counts nothing."""
    group, lang, source = _grouped(batch.column("lang"), batch.column("source"))
    texts = Texts.of(batch.column("text"))
    texts = Texts(_FOLD[texts.data], texts.bounds)
    words = find_words(texts)
    hashes, text = word_hashes(texts, words), text_of_word(words)
    order, first = equal_runs(mix(hashes, text.astype(np.uint64)))  # one entry per text and term
    times, word = np.diff(np.append(first, len(order))), order[first]
    order, first = equal_runs(mix(hashes[word], group[text[word]].astype(np.uint64)))  # one per source and term
    documents = np.diff(np.append(first, len(order)))
    counts = np.add.reduceat(times[order], first) if len(first) else first
    word = word[order[first]]
    at = pa.array(group[text[word]])
    terms = strings_at(texts.data, words.starts[word], words.ends[word])
    found = pa.table([lang.take(at), terms, source.take(at), pa.array(counts), pa.array(documents)], names=[*_KEY, "n", "documents"])
    none = pa.array(np.zeros(len(lang), np.int64))
    return pa.concat_tables([found, pa.table([lang, pa.array([""] * len(lang)), source, none, none], names=found.column_names)])


def _run(block: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """The postings of a full block, added up and sorted by term."""
    merged = pa.concat_tables(block).group_by(_KEY, use_threads=False).aggregate([("n", "sum"), ("documents", "sum")])
    merged = merged.rename_columns([*_KEY, "n", "documents"])
    yield from merged.sort_by([(c, "ascending") for c in _KEY]).to_batches(max_chunksize=50_000)


def index_terms(docs: DataFrame) -> DataFrame:
    """Per language and term: the documents that hold it, and its count in each source that does."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in slices(batches, "text"):
            block.append(_postings(batch))
            held += block[-1].nbytes
            if held > BLOCK_BYTES:
                yield from _run(block)
                block, held = [], 0
        if block:
            yield from _run(block)

    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    runs = named.mapInArrow(run, POSTINGS).repartition("lang", "term").sortWithinPartitions(*_KEY)
    sources = runs.groupBy(*_KEY).agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    postings = F.collect_list(F.struct("source", "n")).alias("postings")
    return sources.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), postings)


def share(count: Column | str, total: str = "total", terms: str = "terms") -> Column:
    """A count's smoothed share of all counts, in billionths, as an exact integer of 1 or more."""
    digits = "decimal(19,0)"
    over = F.lit(UNIT).cast(digits) * ((F.col(count) if isinstance(count, str) else count) + 1).cast(digits)
    under = F.greatest(F.col(total) + F.col(terms), F.lit(1)).cast(digits)
    return 1 + F.call_function("div", over, under)


def divergence(p: Column | str, q: Column | str) -> Column:
    """How far the share ``p`` lies from ``q``; at most 10^18, so it fits a long."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_terms(kept: DataFrame) -> DataFrame:
    """For each pair of sources, what the terms that both hold add to the sum of their separate corrections.

    Each task sums up the pairs of a batch of terms, so the shuffle gets a row per pair and batch, not per term.
    """

    def far(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            postings = batch.column("postings")
            sizes = postings.value_lengths().to_numpy()
            term = np.repeat(np.arange(len(sizes)), sizes)
            source, p, none = postings.flatten().flatten()
            group, lang, source = _grouped(batch.column("lang").take(pa.array(term)), source)
            p, none = p.to_numpy(), none.to_numpy()
            for apart in range(1, int(sizes.max(initial=0))):  # the postings of a term follow each other
                a = np.flatnonzero(term[:-apart] == term[apart:])
                for x, y in ((a, a + apart), (a + apart, a)):
                    value = far(p[x], p[y]) - far(p[x], none[y]) - far(none[x], p[y]) + far(none[x], none[y])
                    order, first = equal_runs(group[x] * len(lang) + group[y])
                    one = order[first]
                    sums = pa.array(np.add.reduceat(value[order], first))
                    columns = [lang.take(pa.array(group[x[one]])), source.take(pa.array(group[x[one]])), source.take(pa.array(group[y[one]])), sums]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    return kept.select("lang", "postings").mapInArrow(run, "lang string, source string, item string, value long")


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Ranks, for each source of each language, the other sources by distance and the terms that mark the source.

    Each source and each language gives every term kept its smoothed share ``p`` in billionths; terms in fewer than
    ``least_documents`` documents of the language are dropped. The distance of ``p`` from another share ``q`` is
    (p - q)^2 / q, rounded down. Part ``pair`` has the sum over all terms for every other source, part ``term`` the
    ``top_terms`` terms that the source uses more than its language does.

    Null texts, languages and sources count as empty ones; repeated rows are documents of their own. A source without
    any term is compared too. Without kept terms all pairs get 0. No documents give no rows.
    """
    index = stored(index_terms(docs), "term-index")
    groups = index.where("term = ''").select("lang", F.explode("postings.source").alias("source"))
    kept = index.where((F.col("term") != "") & (F.col("documents") >= least_documents))
    counts = kept.select("lang", "term", F.inline("postings"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0)
    groups = stored(groups.withColumn("none", share(F.lit(0))), "sources")
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share("n"))
    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("postings"))
    usual = kept.select("lang", "term", F.aggregate("postings", F.lit(0).cast("long"), lambda s, x: s + x["n"]).alias("lang_n"))
    usual = usual.join(terms, "lang").join(langs, "lang").select("lang", "term", share("lang_n", "lang_total").alias("q"))
    marks = shares.join(usual, ["lang", "term"]).where("p > q")
    marks = marks.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence("p", "q").alias("value"))

    # Terms of equal share in a source correct its pairs alike.
    alike = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    own = groups.select("lang", "source", "none", "terms")
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    pairs = own.join(other, "lang").where("source != item")
    empty = divergence("none", "item_none")
    start = pairs.select("lang", "source", "item", (F.col("terms") * empty).alias("value"))
    mine = alike.join(pairs, ["lang", "source"])
    mine = mine.select("lang", "source", "item", (F.col("n") * (divergence("p", "item_none") - empty)).alias("value"))
    theirs = alike.withColumnRenamed("source", "item").join(pairs, ["lang", "item"])
    theirs = theirs.select("lang", "source", "item", (F.col("n") * (divergence("none", "p") - empty)).alias("value"))
    summed = start.union(mine).union(theirs).union(_shared_terms(by_term)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    summed = summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    best = marks.withColumn("rank", place).where(F.col("rank") <= top_terms)
    return summed.withColumn("rank", place).union(best)
