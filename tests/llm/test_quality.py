"""Counts equal brute force; rules and classifier keep clean prose and reject junk."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from auditlake.llm import quality_classifier, quality_rules
from tests.conftest import tables_dir
from tests.llm.conftest import ODD_TEXTS


def _counts(text):
    words, seen, repeated_lines, covered = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), 0, set()
    for line in (text or "").split("\n"):
        repeated_lines += line in seen and re.search(r"[^\x20\x09-\x0D]", line) is not None
        seen.add(line)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    for i in range(len(words) - 7):
        if windows[tuple(words[i : i + 8])] > 1:
            covered.update(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered)


def test_counts_and_verdicts(documents):
    rnd = random.Random(2)
    prose = " ".join("".join(rnd.choice("etaoinshr") for _ in range(rnd.randint(2, 9))) for _ in range(200))
    texts = [*ODD_TEXTS, prose, prose.replace(" ", "### "), prose.upper(), f"{prose}\n{prose}", "a b\nc\na b\n \n "]
    got = {r.doc_id: r for r in quality_rules.judge_documents(documents(texts)).collect()}
    for i, text in enumerate(texts):
        r, n = got[i], _counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n, repr(text)
        assert r.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])
    assert [texts[i] for i in sorted(got) if got[i].kept] == [prose]
    docs = documents(texts)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.schema == docs.schema and [r.text for r in kept.collect()] == [prose]


def test_the_order_of_rules_changes_no_verdict(documents):
    rules = dict(reversed(quality_rules.RULES.items()))
    docs = documents(ODD_TEXTS)
    assert quality_rules.judge_documents(docs, rules).collect() == quality_rules.judge_documents(docs).collect()


def test_held_out_accuracy(spark):
    docs, labels = (spark.read.parquet(f"{tables_dir('sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.score_documents(docs, quality_classifier.train_on(docs, labels))
    rows = scored.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert rows[0] > 0.95 and rows[1] > 50


def test_scores_without_labels_and_for_odd_texts(spark, documents):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    docs = documents(ODD_TEXTS)
    model = quality_classifier.train_on(docs, none)
    assert {r.predicted for r in quality_classifier.score_documents(docs, model).collect()} == {1}
    assert quality_classifier.keep_likely_good(docs, model).count() == len(ODD_TEXTS)


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(0).random((4000, 3)).astype(np.float32)
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    model = quality_classifier.train(rows[:3000], labels[:3000])
    assert ((model.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
