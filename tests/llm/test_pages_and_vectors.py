"""Extraction, archives, address rules and nearest neighbours against expected results. All pages are made up."""

import base64
import gzip
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlake.llm import url_filter, vector_search, warc_archive
from auditlake.llm.html_extraction import extract_main_text, main_text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain  text &amp; more", "plain text & more"),
        ("<nav><a href=x>Menu</a></nav><article><h1>T</h1><p>One,\n two<br>three<p>&copy; four</article><footer>f</footer>", "T\nOne, two three\n© four"),
        ("<div class='ad'>buy</div><div><p>one, two<p>three</div>", "one, two\nthree"),
        ("<body class=has-sidebar><div><h1>T</h1><div><p>aaa, bbb<p>ccc</div></div><ul><li><a href=x>l</a></ul>", "T\naaa, bbb\nccc"),
        ("<article><p>x</p><div class=comments><p>no, no, no</p></div><form><p>mail</p></form></article>", "x"),
        ("<script>var t='</p>'</script><style>p{}</style><p>a <b>bo</b>ld", "a bold"),
        ("<div>" * 3000 + "deep", "deep"),
        ("<h6>Site</h6><div class='content has-sidebar'><article><p>one, two, three<p>four, five</article><div class=sidebar>more</div></div>", "one, two, three\nfour, five"),
        ("<p>Site</p><article class='post tag-social'><p>one, two, three<p>four, five</article>", "one, two, three\nfour, five"),
        ("<form id=page><div class=menu><a href=x>Home</a></div><div><h1>T</h1><p>one, two<p>three</div></form>", "T\none, two\nthree"),
        ("<article><p>one, two</article><div id=comments><ol><li class=comment><article><p>no, no, no, no, no, no, no, no</article></ol></div>", "one, two"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_extraction_keeps_all_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<p>a", "x"), (2, "u", "<p>é", "x")], "page_id long, url string, html string, text string")
    got = {(r.page_id, r.url, r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert got == {(1, None, "", 0), (None, "u", "a", 1), (2, "u", "é", 1)}


def test_archives_round_trip(spark, scratch):
    payloads = ["<p>a", "<p>b\r\n\r\nWARC/1.1", "<p>a", None, "", "é" * 3000, "<p>a"]
    rows = [(i, f"http://x/{i} \n" if i else None, p) for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc_archive.write_archives(pages, f"{scratch}/archives")
    got = {r.page_id: r for r in warc_archive.read_records(index).collect()}
    latest = {p or "": i for i, p in enumerate(payloads)}
    for i, payload in enumerate(payloads):
        data, r = (payload or "").encode(), got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        original = latest[payload or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert r.payload == (None if r.refers_to is not None else payload or "")
    one = index.where("page_id = 5").first()
    with open(one.archive, "rb") as archive:
        archive.seek(one.offset)
        assert gzip.decompress(archive.read(one.length)).startswith(b"WARC/1.1\r\n")
    assert [r.page_id for r in warc_archive.read_records(index.where("page_id = 5")).collect()] == [5]
    assert warc_archive.archive_and_read_back(pages.limit(0)).count() == 0


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "a")], "page_id long, url string, html string")
    assert {r.record_type for r in warc_archive.archive_and_read_back(pages, least_bytes=2).collect()} == {"response"}


def test_reads_are_coalesced():
    records = [(0, 10), (10, 5), (100, 10), (5000, 1)]
    assert list(warc_archive.coalesce_ranges(records, gap=90)) == [[(0, 10), (10, 5), (100, 10)], [(5000, 1)]]


def test_url_rules(spark):
    listed = spark.createDataFrame([("org/", "allow"), ("a.org/x", "block"), ("a.org/xy/", "allow"), (None, "block")], "entry string, verdict string")
    urls = {
        "http://B.org/": ("b.org", "/", "org/", "allow"),
        "http://w.a.org/x1?q": ("w.a.org", "/x1", "a.org/x", "block"),
        "http://a.org/xy/z#f": ("a.org", "/xy/z", "a.org/xy/", "allow"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "deny"),
        "http://x.com/x/": ("x.com", "/x/", None, "deny"),
        "no address": ("", "", None, "deny"),
        None: ("", "", None, "deny"),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)] * 2, "page_id long, url string, rule string")
    got = sorted(tuple(r) for r in url_filter.judge_urls(pages, listed, otherwise="deny").collect())
    assert [r[1:] for r in got] == [v for v in urls.values() for _ in range(2)]
    empty = url_filter.judge_urls(pages, listed.limit(0)).select("rule", "verdict").distinct().collect()
    assert [tuple(r) for r in empty] == [(None, "allow")]


def test_rules_for_whole_hosts(spark):
    listed = spark.createDataFrame([("a.org", "block"), ("a.org/x", "allow")], "entry string, verdict string")
    urls = ["http://a.org", "http://w.A.org/y", "http://a.org/x", "http://ba.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, listed).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [("a.org", "block"), ("a.org", "block"), ("a.org/x", "allow"), (None, "allow")]


def _judge_one(url, listed):
    """The longest entry that fits, by trying all of them; of equally long ones the greatest."""
    host, path = re.match(r"[^:]*://([^/?#]*)([^?#]*)", url).groups()
    fitting = []
    for entry in listed:
        name, slash, rest = entry.partition("/")
        if f".{host.lower()}".endswith(f".{name}") and path.startswith(slash + rest):
            fitting.append(entry)
    best = max(fitting, key=lambda entry: (len(entry), entry), default=None)
    return best, listed.get(best, "allow")


@pytest.mark.parametrize("part_words, most_parts", [(1 << 20, 16), (4, 100), (4, 2)])
def test_verdicts_equal_those_of_trying_every_rule(spark, monkeypatch, part_words, most_parts):
    """With one filter, with one in many parts, and with a list too long for any."""
    monkeypatch.setattr(url_filter, "PART_WORDS", part_words)
    monkeypatch.setattr(url_filter, "MOST_PARTS", most_parts)
    pick = random.Random(5)

    def address():
        host = ".".join(pick.choices(["a", "b", "ab", "org", "com"], k=pick.randint(1, 4)))
        return host + pick.choice(["", "/"]) + "/".join(pick.choices(["", "x", "xy", "y"], k=pick.randint(0, 3)))

    listed = {entry: pick.choice(["allow", "block"]) for entry in {address() for _ in range(150)}}
    urls = [f"http://{address()}{pick.choice(['', '?x', '#/y'])}" for _ in range(600)]
    rules = spark.createDataFrame(list(listed.items()), "entry string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [_judge_one(url, listed) for url in urls]


def test_nearest_neighbours(spark):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((3000, 24)).astype(np.float32)
    vectors[1000:1400] = vectors[0]  # a large group of equal vectors
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5100, [0.0] * 24, 1), (5200, [float("nan")] * 24, 1), (5300, [None] + [1.0] * 23, 1), (5400, [1.0], 1), (None, [1.0] * 24, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 100))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        assert [r for r, _, _ in near] == list(range(1, 11))
        assert all(abs(distance[i] - score) < 1e-12 for _, i, score in near)
        hits += len({i for _, i, _ in near} & set(best.tolist()))
        if distance[best[0]] == 0:
            assert [i for _, i, _ in near] == best.tolist()
    assert hits >= 0.9 * 10 * len(found)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 3.0]), (2, [1.0, 2.5])], schema)
    got = vector_search.nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(2, 0.5), (1, 1.0)]
    assert vector_search.nearest_neighbours(few.limit(0), F.col("vec_id") == 0).collect() == []


@pytest.mark.parametrize(
    "html, text",
    [
        ("<div><section><p>{long}</p></section><section><h2>Part two</h2><p>Short close, with a point.</p></section></div>", "{long}\nPart two\nShort close, with a point."),
        ("<div><div>{long}</div><div>One.</div><div><div>Two.</div></div></div>", "{long}\nOne.\nTwo."),
        ("<p>Let <math><mi>x</mi><annotation>\\x</annotation></math> be two. {long}</p>", "Let x be two. {long}"),
    ],
)
def test_short_sections_and_formulas_stay(html, text):
    long = "A long sentence, with commas, goes on and on. " * 60
    assert main_text(html.replace("{long}", long)) == text.replace("{long}", long.strip())


@pytest.mark.parametrize("mean, spread", [(0, 1), (1000, 1), (3000, 1), (0, 1e19), (0, 1e-12)])
def test_neighbours_are_found_wherever_the_vectors_lie(spark, mean, spread):
    vectors = np.random.default_rng(9).standard_normal((2000, 16)) * spread + mean
    vectors[7] *= 1e6  # far from all others
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = vector_search.nearest_neighbours(table, F.expr("vec_id % 100 = 0 or vec_id = 7")).collect()
    assert len(got) == 210
    hits = 0
    for query in {r.query_id for r in got}:
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(np.argsort(distance, kind="stable")[:10]) & {r.vec_id for r in got if r.query_id == query})
    assert hits >= 0.9 * len(got)
