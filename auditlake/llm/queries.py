"""The operators applied to a folder of tables, with production settings.

Each function takes ``(spark, tables_dir)`` and reads the whole tables ``documents``, ``pages``,
``embeddings`` and ``labels`` there, as far as it needs them. Vocabulary files are taken from the folder
that the environment variable ``TOKENIZER_DIR`` names, which must exist on all machines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import (
    html_extraction,
    ordered_packing,
    phrase_mining,
    quality_classifier,
    quality_rules,
    sentencepiece_codec,
    sequence_packing,
    simhash_dedup,
    source_divergence,
    substring_dedup,
    url_filter,
    vector_search,
    warc_archive,
)

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
QUERY_STEP = 100

# Hosts with beginnings of paths, and whether pages there may be used.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return sentencepiece_codec.round_trip_digests(_table(spark, tables_dir, "documents"), vocabulary(PIECE_MODEL))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_main_text(_table(spark, tables_dir, "pages"))


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses as repeats of earlier text, and a digest of the rest."""
    kept = substring_dedup.kept_words(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    is_query = F.col("vec_id") % QUERY_STEP == 0
    return vector_search.nearest_neighbours(_table(spark, tables_dir, "embeddings"), is_query)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from WARC archives, without its payload."""
    return warc_archive.archive_and_read_back(_table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.group_near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document by a classifier trained on the labels."""
    docs = _table(spark, tables_dir, "documents")
    return quality_classifier.score_documents(docs, quality_classifier.train_on(docs, _table(spark, tables_dir, "labels")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address may be used, and by which rule."""
    listed = spark.createDataFrame(URL_RULES, "entry string, verdict string")
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), listed)


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1,024 tokens."""
    return sequence_packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary(BYTE_RANKS))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    return phrase_mining.collocations(_table(spark, tables_dir, "documents"))


def ordered_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences that keep the documents' order."""
    return ordered_packing.pack_in_order(_table(spark, tables_dir, "documents"), vocabulary(BYTE_RANKS))


def source_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabulary of each source lies from the others', and the terms that mark it."""
    return source_divergence.audit_sources(_table(spark, tables_dir, "documents"))
