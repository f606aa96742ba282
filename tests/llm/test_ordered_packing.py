"""Packing in order against an exhaustive search and the library's ids; all texts are made up for the tests."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from auditlake.llm import ordered_packing
from auditlake.llm.ordered_packing import cheapest_cuts, cut_places, pack_in_order
from tests.llm.conftest import ODD_TEXTS

RANKS = "byte_bpe_50k.tiktoken"


def _padding(length, sequence):
    return 0 if length & (length - 1) == 0 else sequence - length


def _cost(cuts, costs, sequence):
    return sum(_padding(b - a, sequence) + costs[b] for a, b in zip(cuts, cuts[1:]))


def test_cuts_are_the_cheapest_of_all():
    rng = np.random.default_rng(5)
    for _ in range(200):
        sequence = int(rng.choice([5, 16, 32]))
        place = np.concatenate([[0], np.cumsum(rng.integers(1, sequence, size=rng.integers(1, 40)))])
        cost = rng.integers(0, 6, size=len(place))
        costs = dict(zip(place.tolist(), cost.tolist()))
        least = {0: 0}
        for end in place[1:].tolist():
            least[end] = min(least[a] + _padding(end - a, sequence) for a in least if end - a <= sequence) + costs[end]
        cuts = cheapest_cuts(place, cost, sequence)
        assert cuts[0] == 0 and cuts[-1] == place[-1] and max(np.diff(cuts)) <= sequence
        assert _cost(cuts, costs, sequence) == least[place[-1]]


@pytest.mark.parametrize("sequence", [1, 16, 1024])
def test_every_token_has_one_place(spark, documents, vocabulary, sequence):
    prose = "The first sentence is short. Is the second one? It is! " * 40
    texts = [*ODD_TEXTS, *[prose[i:] for i in range(50)], "word " * 5000, "\n" * 300]
    ids = [*range(len(texts) - 2), None, 3]
    rows = pack_in_order(documents(texts, ids), vocabulary(RANKS), sequence).collect()
    library = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    want = defaultdict(list)
    for i, text in zip(ids, texts):
        want[i].append(np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"))

    pieces, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id, r.doc_tokens].append((r.start, r.length, r.ids_crc32))
        filled[r.sequence_id].append((r.offset, r.length))
    for i, documents_of_id in want.items():
        for tokens in documents_of_id:
            found, at = sorted(pieces.pop((i, len(tokens)))), 0
            for start, length, crc in found:
                assert start == at and length > 0 and crc == zlib.crc32(tokens[start : start + length].tobytes())
                at += length
            assert at == len(tokens)
    assert not pieces
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= sequence


def test_padding_is_little_and_most_cuts_end_sentences(vocabulary):
    rng = np.random.default_rng(7)
    model = ordered_packing.encoder(vocabulary(RANKS))
    sentences = [" ".join(rng.choice(["one", "two", "three", "longer", "words"], size=rng.integers(3, 30))) + "." for _ in range(4000)]
    encoded = [model.encode(" ".join(sentences[i : i + 40])) + bytes(4) for i in range(0, 4000, 40)]
    ids, ends = np.frombuffer(b"".join(encoded), "<u4"), np.cumsum([len(e) // 4 for e in encoded])
    place, cost = cut_places(ids, ends, ordered_packing._sentence_marks(vocabulary(RANKS)), 1024)
    cuts = cheapest_cuts(place, cost, 1024)
    costs = dict(zip(place.tolist(), cost.tolist()))
    assert sum(_padding(b - a, 1024) for a, b in zip(cuts, cuts[1:])) < 0.01 * len(ids)
    assert all(costs[c] < ordered_packing.INNER_CUT for c in cuts)


def test_no_documents(spark, documents, vocabulary):
    assert pack_in_order(documents([]).where("false"), vocabulary(RANKS)).collect() == []
