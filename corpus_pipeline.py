"""From raw documents to packed training sequences.

Each stage gets the documents that the stage before it kept. Its result is written as Parquet and read
again as the next stage's input, so a lost executor never sets a run back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.llm import quality_classifier, quality_rules, sequence_packing, simhash_dedup, substring_dedup
from auditlake.llm.queries import BYTE_RANKS, vocabulary
from auditlake.llm.work_tables import drop, new_table, stored, tables_dropped


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules."""
    return quality_rules.keep_good_documents(docs)


def drop_low_scores(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on the folder's labels scores as good."""
    model = quality_classifier.train_on(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_classifier.keep_likely_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages out of texts that an earlier text holds too."""
    return substring_dedup.remove_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the texts and place them in training sequences."""
    return sequence_packing.pack_documents(docs, vocabulary(BYTE_RANKS))


STAGES = [
    ("quality rules", drop_rule_breakers),
    ("quality classifier", drop_low_scores),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the last one's result.

    Only that stays in the work folder. What a stage stored meanwhile goes with its end, and its result once the next one is
    stored.
    """
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = new_table(spark, name.replace(" ", "_"))
        with tables_dropped(spark):
            docs = stored(stage(spark, docs, tables_dir), name, path)
        if before:
            drop(spark, before)
        before = path
    return docs
