"""The corpus pipeline as a whole, and where work tables go; all texts are made up for the tests."""

import os
import random

import corpus_pipeline
from auditlake.llm import warc_archive, work_tables

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds watch from their old tree near the river".split()


def _prose(rng, n=120):
    sentences = [" ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed"]) for _ in range(rng.randrange(6, 14))).capitalize() for _ in range(n // 10)]
    return ". ".join(sentences) + "."


def test_stages_keep_clashing_columns_and_leave_one_table(spark, scratch):
    rng = random.Random(8)
    texts = [_prose(rng) for _ in range(120)]
    texts[50] = texts[10]  # an exact copy
    texts[60] += " " + texts[20]  # a passage of another text
    texts[70] = "$$$ ### buy buy buy " * 30
    docs = [(i, t, "en", f"s{i}", len(t), f"r{i}", f"p{i}", f"i{i}", i * 1.5) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _row string, _spans string, _span_id string, row double"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 0 if i == 70 else 1, 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    def kept(stage, frame):
        found = work_tables.stored(stage(spark, frame, scratch), "stage")
        assert found.columns == frame.columns
        given = {d[0]: d for d in docs}
        assert all((r["_row"], r["_spans"], r["_span_id"], r["row"]) == given[r.doc_id][5:] for r in found.collect())
        return found

    frame = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        frame = kept(stage, frame)
    left = {r.doc_id: r.text for r in frame.collect()}
    assert 10 in left and not {50, 70} & set(left)
    assert len(left) > 100 and left[20] == texts[20] and texts[20] not in left.get(60, "")

    folder = work_tables.work_folder(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(left)
    assert [name.split("-")[0] for name in set(os.listdir(folder)) - before] == ["packing"]


def test_archive_addresses():
    assert warc_archive.file_system("file:/tmp/x")[1] == warc_archive.file_system("file:///tmp/x")[1] == warc_archive.file_system("/tmp/x")[1] == "/tmp/x"
    for scheme in ("s3a", "s3n", "s3"):
        store, path = warc_archive.file_system(f"{scheme}://key:secret@bucket/work/x?region=eu-west-1")  # made up for the test
        assert (store.type_name, path) == ("s3", "bucket/work/x")
