"""Phrase mining and the comparison of sources against plain counting; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from auditlake.llm import phrase_mining, source_divergence
from auditlake.llm.phrase_mining import collocations
from auditlake.llm.source_divergence import audit_sources

SMALL_LETTERS = str.maketrans({chr(i): chr(i + 32) for i in range(ord("A"), ord("Z") + 1)})
SCHEMA = "doc_id long, text string, lang string, source string, phrase string, n long, term string"


def _documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, "x", 1, "y") for i, (text, lang, source) in enumerate(rows)], SCHEMA)


def _random_texts(n, seed):
    """Texts of few words, so that many phrases repeat, with odd spaces, marks and letters among them."""
    rng = random.Random(seed)
    words = ["New", "york", "City", "the", "of", "É", "漢字", "x1", "#", "a b", "new", "YORK"]
    gaps = [" ", " ", " ", " ", "  ", "\t", " \t ", ". ", "\n", ",", "\x0b", "\r\n"]
    return ["".join(rng.choice(words[: rng.choice([2, 5, 12])]) + rng.choice(gaps) for _ in range(rng.randrange(40))) for _ in range(n)]


def _rows(n, seed=1):
    rng = random.Random(seed)
    rows = [(t, rng.choice(["en", "en", "de", None, ""]), rng.choice(["s1", "s1", "s1", "s2", None, "ß"])) for t in _random_texts(n, seed)]
    odd = [None, "", "   ", "\n.\n", "one", "long " * 3000, "y" * 70_000]
    return rows + [(t, "en", "odd") for t in odd] + [("New york New york New york", "fr", "copies")] * 40


def _plain_collocations(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(SMALL_LETTERS)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    longest, found = Counter(), defaultdict(list)
    for (lang, *words), a in counts.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = (lang, *words[i : i + size])
                longest[inner] = max(longest[inner], a if a >= least else 0)
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least or (longest[lang, *words] and 100 * longest[lang, *words] >= 80 * a):
            continue
        parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(parts))
        found[lang].append((-score, -a, " ".join(words).encode(), *parts[k]))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], 1)
    )


@pytest.mark.parametrize("sampled", [1, 3, 10**6])
def test_phrases_equal_plain_counts_whatever_the_sample(spark, monkeypatch, sampled):
    """With a step of a million hardly any document is sampled, so later passes have to find all longer phrases."""
    monkeypatch.setattr(phrase_mining, "SAMPLED", sampled)
    monkeypatch.setattr(phrase_mining, "SLICE_BYTES", 5000)
    rows = _rows(300)
    got = sorted(map(tuple, collocations(_documents(spark, rows), least=10, top=25).collect()))
    want = _plain_collocations(rows, 10, 25)
    assert got == want and {len(r[2].split(" ")) for r in want} == {2, 3, 4}


def test_scores_of_counts_beyond_32_bits_stay_exact(spark):
    a, rest = 3 * 10**14, 4 * 10**14 + 1
    row = spark.createDataFrame([(a, rest)], "n long, l long").selectExpr("n", "l", "0L as r")
    over, under = phrase_mining._whole(phrase_mining.SCALE) * phrase_mining._whole("n"), phrase_mining._whole("l") + phrase_mining._whole("r")
    assert row.select(over.alias("over"), under.alias("under")).selectExpr("over div under").first()[0] == 2_000_000 * a // rest


def test_no_documents_have_no_phrases(spark):
    assert collocations(_documents(spark, [])).collect() == []
    assert collocations(_documents(spark, [(None, None, None)])).collect() == []


def _plain_audit(rows, least, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = Counter(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(SMALL_LETTERS)))
        sources[lang].add(source)
        counts[lang, source] += found
        documents[lang].update(found.keys())
    result = []
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        usual = shares(sum((counts[lang, s] for s in names), Counter()))
        own = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o.encode()) for o in names - {s}]
            marks = [(-((own[s][t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


@pytest.mark.parametrize("block_bytes", [1, 96 << 20])
def test_sources_equal_plain_shares(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(source_divergence, "BLOCK_BYTES", block_bytes)
    rows = _rows(200, seed=2) + [("only here", "it", "s1"), (None, "it", "s2")]
    got = sorted(map(tuple, audit_sources(_documents(spark, rows), top_terms=4).collect()))
    assert got == _plain_audit(rows, 3, 4)


def test_no_documents_have_no_sources(spark):
    assert audit_sources(_documents(spark, [])).collect() == []
