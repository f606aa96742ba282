"""Allow and block lists for page addresses.

Every address has a few keys that a list entry could equal: its host or a domain above it, with a
beginning of its path. A blocked Bloom filter of the listed entries lets through the keys that may be
listed, and an exact join with the list removes false positives. All of it is DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ENTRY = 16
PROBES = 5
# A filter is read in parts of 8 MB. Lists that need more parts than this, over 60 million entries, are joined without one.
PART_WORDS = 1 << 20
MOST_PARTS = 16

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def _word_and_bits(key: Column, words: int) -> tuple[Column, Column]:
    """The key's word in the filter and the bits it sets there."""
    hashed = F.xxhash64(key)
    bits = F.lit(0).cast("long")
    for i in range(PROBES):
        place = F.shiftrightunsigned(hashed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.shiftrightunsigned(hashed, 32), F.lit(words)).cast("int"), bits


def bloom_words(entries: DataFrame, words: int, part: int = 0) -> DataFrame:
    """Part ``part`` of a filter of ``words`` 64-bit words over ``entries.entry``, as one row with the array ``words``.

    Every entry sets all its bits in one word, so a lookup reads a single word.
    """
    first, last = part * PART_WORDS, min((part + 1) * PART_WORDS, words)
    word, bits = _word_and_bits(F.col("entry"), words)
    empty = entries.sparkSession.range(first, last).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    filled = entries.select(word.alias("word"), bits.alias("bits")).where(F.col("word").between(first, last - 1))
    ordered = F.sort_array(F.collect_list(F.struct("word", "bits")))
    filled = filled.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return filled.agg(F.transform(ordered, lambda w: w["bits"]).alias("words"))


def _may_be_listed(entries: DataFrame, n: int) -> Column:
    """Whether the column ``entry`` may be one of the ``n`` entries. The filter grows with them, so few others pass."""
    words = n * BITS_PER_ENTRY // 64 + 1
    parts = -(-words // PART_WORDS)
    if parts > MOST_PARTS:
        return F.lit(True)
    word, bits = _word_and_bits(F.col("entry"), words)
    found = F.lit(0).cast("long")
    for part in range(parts):
        own = F.get(bloom_words(entries, words, part).scalar(), word - part * PART_WORDS)
        found = own if parts == 1 else F.when(F.floor(word / PART_WORDS) == part, own).otherwise(found)
    return found.bitwiseAND(bits) == bits


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """The host and each domain above it, with each beginning of the path that has a listed length."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.filter(F.array(*(F.lit(n) for n in lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(domains, lambda d: F.transform(beginnings, lambda n: F.concat(d, F.substr(path, F.lit(1), n)))))


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The listed entry that fits each page's address best, and its verdict.

    ``listed`` has ``entry``, a host alone or followed by the beginning of a path such as ``example.org/en/``, and
    ``verdict``. An entry fits its host and all subdomains if the path starts with its own; the longest
    that fits wins, and of equally long ones the last in text order. Addresses that no entry fits get ``otherwise``,
    and so do null addresses and those without ``://``, whose host and path are empty. Of entries listed twice the
    lesser verdict counts.
    Repeated rows and null ids are kept; columns besides ``page_id`` and ``url`` are ignored.
    """
    entries = listed.where("entry is not null").groupBy("entry").agg(F.min("verdict").alias("verdict"))
    slash = F.instr("entry", "/")
    path_length = F.when(slash > 0, F.length("entry") - slash + 1).otherwise(0)
    known = entries.agg(F.count("*").alias("n"), F.collect_set(path_length).alias("lengths")).first()
    pages = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    keys = _keys(F.col("host"), F.col("path"), sorted(known.lengths) or [0])
    possible = pages.where("host != ''").select("url", F.explode(keys).alias("entry")).where(_may_be_listed(entries, known.n))
    best = F.max(F.struct(F.length("entry"), "entry", "verdict"))
    found = possible.join(entries, "entry").groupBy("url").agg(best.alias("best")).select("url", "best.entry", "best.verdict")
    judged = pages.join(found, "url", "left")
    return judged.select("page_id", "host", "path", F.col("entry").alias("rule"), F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
