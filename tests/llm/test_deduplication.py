"""Duplicates found equal those of brute-force versions."""

import random
import re

import numpy as np
import pytest
import xxhash

from auditlake.llm import components, simhash_dedup, substring_dedup
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts_with_shared_passages(n):
    rnd = random.Random(7)
    passages = [" ".join(rnd.choice("abcdefgh") + str(rnd.randint(0, 99)) for _ in range(rnd.randint(15, 60))) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = [rnd.choice(passages) if rnd.random() < 0.5 else " ".join(rnd.choice("abc") for _ in range(rnd.randint(0, 40))) for _ in range(4)]
        texts.append("\n".join(parts))
    return texts + texts[:5]


def _brute_repeats(texts, window):
    seen, result = set(), {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for start in range(len(words) - window + 1):
            key = tuple(words[start : start + window])
            if key in seen:
                gone[start : start + window] = [True] * window
            seen.add(key)
        result[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return result


@pytest.mark.parametrize("window", [20, 7])
def test_repeated_passages(documents, window):
    texts = ODD_TEXTS + _texts_with_shared_passages(60)
    got = substring_dedup.kept_words(documents(texts), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == _brute_repeats(texts, window)


def test_cut_texts_keep_their_rows_columns_and_white_space(documents):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = documents([f"first\n{passage}", f"second\t line\n{passage}\nend", None])
    got = substring_dedup.remove_repeats(docs).orderBy("doc_id")
    assert got.columns == docs.columns
    assert [r.text for r in got.collect()] == [f"first\n{passage}", "second\t line\nend", None]


def test_rows_without_ids_and_empty_tables(documents):
    passage = " ".join(f"w{i}" for i in range(25))
    got = substring_dedup.kept_words(documents([passage, passage], ids=[None, None])).collect()
    assert [r.n_removed for r in got] == [0, 0]
    assert substring_dedup.kept_words(documents([])).collect() == []
    assert simhash_dedup.group_near_duplicates(documents([])).collect() == []


def _brute_fingerprint(text):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(documents):
    rnd = random.Random(1)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = [str(rnd.randint(0, 10_000)) for _ in range(400)]
        for _ in range(8):
            words[rnd.randrange(400)] = "changed"
            texts.append(" ".join(words))
    prints = [_brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_dedup.group_near_duplicates(documents(texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    kept = simhash_dedup.keep_one_of_each_group(documents(texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(group))


def test_one_copy_is_kept_whatever_the_ids(documents):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(50)) for letter in "abc")
    docs = documents([a, a, b, b, b, c, a], ids=[5, 5, None, None, 7, 5, 1])
    kept = simhash_dedup.keep_one_of_each_group(docs)
    assert kept.schema == docs.schema
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, a), (5, c), (7, b)]
    assert simhash_dedup.keep_one_of_each_group(documents([a, a], ids=[None, None])).count() == 1


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 1)]
    got = {r.node: r.least for r in components.least_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([7, *range(200, 260)], 7)}


def test_linked_fingerprints_are_close():
    masks = np.array(simhash_dedup.ball_masks(1)).astype(np.uint64)
    assert len(set(masks.tolist())) == 65 and np.bitwise_count(masks).max() == 1
